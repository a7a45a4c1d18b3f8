"""Decoding messages of the payments topic.

A message value is one JSON object with the eight wire fields and the ingest
time ``@timestamp``.  Decoding is strict about types (a numeric string or a
fraction for an integer field gives null for that field) and never fails:
junk, truncated or non-object bodies decode to nulls and are quarantined with
their raw text before scoring.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardwatch.schemas import WIRE_FIELDS, WIRE_SCHEMA
from cardwatch.sources.records import is_json_object, json_object

DECODED_FIELDS = WIRE_FIELDS + ["at_timestamp"]

# The ingest time is read as text: read as a time, a bare number would count as seconds.
_MESSAGE = T.StructType([*WIRE_SCHEMA.fields, T.StructField("@timestamp", T.StringType())])


def decode_message(messages: DataFrame, keep: list[str] | None = None, value: str = "value") -> DataFrame:
    """Decode ``value`` (string or UTF-8 bytes) into the nine-field stream record.

    Unknown keys are ignored; missing, mistyped or null fields are null; a body
    that is not a JSON object gives all nulls.  ``@timestamp`` is exposed as
    ``at_timestamp``.  Columns in ``keep`` are carried through.
    """
    keep = keep if keep is not None else ["msg_offset"]
    text = F.col(value).cast("string")
    # decode once into a column, then read its fields; non-objects (arrays,
    # scalars, junk) decode to all nulls
    staged = messages.select(*keep, json_object(text, _MESSAGE).alias("__msg"))
    decoded = F.col("__msg")
    return staged.select(
        *keep,
        *[decoded[n].alias(n) for n in WIRE_FIELDS],
        F.when(decoded["@timestamp"].rlike(r"^\d{4}-\d"), decoded["@timestamp"].try_cast("timestamp")).alias("at_timestamp"),
    )


def with_quarantine_reason(decoded: DataFrame, features: list[str] | None = None, value: str = "value") -> DataFrame:
    """Add ``reason``: why a decoded message cannot be scored, or null when it can.

    ``'undecodable'`` when the body is not a JSON object, else ``'missing_key'``
    when ``TRX_ID`` is null, else ``'missing_feature'`` when a feature is null.
    """
    features = features or ["TRX_AMOUNT"]
    missing_feature = F.lit(False)
    for f in features:
        missing_feature = missing_feature | F.col(f).isNull()
    # the object test parses the body again, so it only runs for rows without a key
    no_key = F.col("TRX_ID").isNull()
    reason = (
        F.when(no_key & ~is_json_object(F.col(value).cast("string")), F.lit("undecodable"))
        .when(no_key, F.lit("missing_key"))
        .when(missing_feature, F.lit("missing_feature"))
    )
    return decoded.withColumn("reason", reason)


def quarantine_bad_messages(
    messages: DataFrame, features: list[str] | None = None, keep: list[str] | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split messages into scorable decoded rows and a quarantine with raw text.

    Every message lands on exactly one side.  The quarantine holds the ``keep``
    columns, the raw ``value`` and the ``reason``.
    """
    keep = keep if keep is not None else ["msg_offset"]
    decoded = decode_message(messages, keep=[*keep, "value"])
    flagged = with_quarantine_reason(decoded, features)
    good = flagged.where(F.col("reason").isNull()).drop("reason", "value")
    bad = flagged.where(F.col("reason").isNotNull()).select(*keep, F.col("value").cast("string").alias("value"), "reason")
    return good, bad
