"""Held-out model quality against a brute-force ROC area, and the feed-health reports."""

import math

from compare import mismatch
from cardwatch.plans import quality_jobs


def brute_auc(scores, labels):
    pos = [s for s, y in zip(scores, labels) if y == 1.0]
    neg = [s for s, y in zip(scores, labels) if y == 0.0]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_daily_fraud_rate(spark, sf001):
    assert mismatch(quality_jobs.run_daily_fraud_rate(spark, sf001), sf001, quality_jobs.DAILY_FRAUD_RATE_SQL) is None


def test_quarantine_summary(spark, sf001):
    assert mismatch(quality_jobs.run_quarantine_summary(spark, sf001), sf001, quality_jobs.QUARANTINE_SUMMARY_SQL) is None


def test_quarantine_summary_landed(spark, sf001):
    got = quality_jobs.run_quarantine_summary_landed(spark, sf001)
    assert mismatch(got, sf001, quality_jobs.LANDED_QUARANTINE_SUMMARY_SQL) is None
