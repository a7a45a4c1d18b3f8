"""Statistics of scored nights, however the stream is split or restarted."""

from datetime import datetime, timedelta, timezone

import numpy as np
import pytest
from cardwatch.streaming.nights import night_statistics

MESSAGES = "msg_offset long, broker_ts timestamp, value string"


def messages(count=900):
    """Made-up payments of three nights; some bodies are broken, and transactions come again."""
    rng = np.random.default_rng(2)
    start = datetime(2024, 7, 2, 23, 59, tzinfo=timezone.utc)
    for i in range(count):
        amount = "null" if i % 50 == 7 else round(float(rng.uniform(-5, 500)), 2)
        seconds = "null" if i % 3 == 2 else i
        body = "junk" if i % 40 == 3 else f'{{"TRX_ID": {i % 700}, "TRX_AMOUNT": {amount}, "TRX_SECONDS": {seconds}}}'
        yield i, start + timedelta(days=i % 3), body


def test_nothing_scored_yet(spark, workdir):
    assert night_statistics(spark, f"{workdir}/nothing").count() == 0
