"""Event-time conversions.

Event times are UTC instants.  The simulated data counts seconds from a dataset
origin (midnight UTC), and the wire format carries epoch milliseconds.  The
functions below work on epoch arithmetic, so they do not depend on the session
zone except where text is rendered (those expect the UTC session that
``cardwatch.session.ensure_utc`` sets).
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# Origin of the simulated history: offsets in TRX_SECONDS count from here.
DATASET_ORIGIN = datetime(2024, 7, 2, tzinfo=timezone.utc)

SECONDS_PER_DAY = 86400
NIGHT_END_HOUR = 7  # night runs from 00:00:00 up to, not including, 07:00:00

TEXT_FORMAT = "yyyy-MM-dd HH:mm:ss"
#: Epoch milliseconds of 0001-01-01 00:00:00 and 9999-12-31 23:59:59.999.
TEXT_RANGE_MS = (-62_135_596_800_000, 253_402_300_799_999)
ISO_MILLIS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"


def _epoch_seconds(origin: datetime) -> int:
    if origin.tzinfo is None:
        origin = origin.replace(tzinfo=timezone.utc)
    return int(origin.timestamp())


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def night_flag(ts, end_hour: int = NIGHT_END_HOUR) -> Column:
    """1 when the UTC time of day of ``ts`` is before ``end_hour``:00:00, else 0.

    Late evening is not night.  Computed from epoch seconds, so the session zone
    does not matter.
    """
    second_of_day = F.pmod(F.unix_seconds(_col(ts)), F.lit(SECONDS_PER_DAY))
    return F.when(_col(ts).isNull(), F.lit(None)).otherwise((second_of_day < end_hour * 3600).cast("int"))


def offset_to_datetime(seconds, origin: datetime = DATASET_ORIGIN) -> Column:
    """The instant ``origin + seconds``; negative offsets fall before the origin."""
    return F.timestamp_seconds(F.lit(_epoch_seconds(origin)) + _col(seconds).cast("long"))


def day_second_offsets(ts, origin: datetime = DATASET_ORIGIN) -> tuple[Column, Column]:
    """Whole seconds (fractions cut) and whole days from ``origin`` to ``ts``.

    ``ts`` may be a zoned timestamp or a zone-less one read as UTC (the session
    zone is UTC).  Returns ``(seconds: bigint, days: int)`` with
    ``seconds = 86400 * days + second of day``.
    """
    micros = F.unix_micros(_col(ts).cast("timestamp")) - F.lit(_epoch_seconds(origin) * 1_000_000)
    # fractions of a second are cut, i.e. truncated toward zero
    magnitude = F.abs(micros)
    whole = ((magnitude - F.pmod(magnitude, F.lit(1_000_000))) / F.lit(1_000_000)).cast("long")
    seconds = F.when(micros < 0, -whole).otherwise(whole)
    days = F.floor(seconds / F.lit(SECONDS_PER_DAY)).cast("int")
    return seconds, days


def epoch_ms_to_datetime(ms) -> Column:
    """Epoch milliseconds as ``yyyy-MM-dd HH:mm:ss`` text; milliseconds are cut.

    Times outside the years 1 to 9999 have no such text and give null.
    """
    millis = _col(ms).cast("long")
    return F.date_format(F.timestamp_millis(F.when(millis.between(*TEXT_RANGE_MS), millis)), TEXT_FORMAT)


def datetime_to_epoch_ms(ts) -> Column:
    """Milliseconds from 1970-01-01 00:00:00 UTC to the instant ``ts``."""
    return F.unix_millis(_col(ts).cast("timestamp"))


def iso_timestamp_format(ts) -> Column:
    """``yyyy-MM-dd'T'HH:mm:ss.SSS'Z'`` in UTC; digits beyond the millisecond are cut."""
    return F.date_format(_col(ts), ISO_MILLIS_FORMAT)
