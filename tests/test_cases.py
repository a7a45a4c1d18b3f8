"""Linked frauds, compromise reviews, the daily work list and index repairs; small rows are made up for the test."""

import random

import pytest

from compare import mismatch
from cardwatch.operators.groups import connected_groups
from cardwatch.plans import case_jobs
from cardwatch.plans.tables import table

JOBS = [
    (case_jobs.run_linked_fraud_cases, case_jobs.LINKED_FRAUD_CASES_SQL),
    (case_jobs.run_compromise_case_review, case_jobs.COMPROMISE_CASE_REVIEW_SQL),
]


@pytest.mark.parametrize("job,sql", JOBS, ids=[c[0].__name__ for c in JOBS])
def test_job_matches_expected_sql(spark, sf001, job, sql):
    assert mismatch(job(spark, sf001), sf001, sql) is None


def smallest_reachable(links):
    smallest = {x: x for pair in links for x in pair}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(smallest[a], smallest[b])
            changed |= smallest[a] != low or smallest[b] != low
            smallest[a] = smallest[b] = low
    return smallest


def test_connected_groups_equal_a_search(spark):
    rng = random.Random(3)
    chain = [(i, i + 1) for i in range(1000, 1060)]
    star = [(2099, i) for i in range(2000, 2040)]
    links = [(rng.randrange(150), rng.randrange(150)) for _ in range(90)] + chain + star + [(5000, 5000)]
    rng.shuffle(links)
    found = connected_groups(spark.createDataFrame([*links, (None, 7), links[0]], "a long, b long"), "a", "b")
    assert sorted(map(tuple, found.collect())) == sorted(smallest_reachable(links).items())


def test_cases_keep_frauds_without_card_or_terminal(spark):
    rows = [
        (1, 1, None, 0, 5.0, 1.0), (2, 1, 8, 13, None, 1.0), (3, 2, 8, 40, 1.0, 1.0), (4, 1, None, 27, 1.0, 1.0),
        (5, None, None, 0, 1.0, 1.0), (6, None, 9, None, 1.0, 1.0), (7, 3, 9, 5, 1.0, 1.0), (8, 1, 8, 13, 1.0, 0.0),
    ]
    history = spark.createDataFrame(rows, "trx_id long, client_id long, terminal_id long, trx_days int, trx_amount double, is_fraud double")
    assert {r.trx_id: r.case_id for r in case_jobs.fraud_cases(history).collect()} == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 6, 7: 7}
    assert case_jobs.fraud_cases(history.limit(0)).count() == 0


def test_work_list_equals_working_through_all_cards(spark):
    rng = random.Random(4)
    rows = [(day, card, rng.randrange(6) / 5, rng.random() < 0.5) for day in range(2, 14) for card in range(40) if rng.random() < 0.7]
    caught, expected = set(), []
    for day in range(2, 14):
        cards = sorted((r for r in rows if r[0] == day and r[1] not in caught), key=lambda r: (-r[2], r[1]))[:3]
        expected += cards
        caught |= {r[1] for r in cards if r[3]}
    risks = spark.createDataFrame(rows, "trx_days int, client_id long, risk double, confirmed boolean")
    assert sorted(map(tuple, case_jobs.work_list(risks, 3).collect())) == sorted(expected)
    assert case_jobs.work_list(risks.limit(0)).count() == 0


def test_investigation_queue_lists_each_caught_card_once(spark, sf001):
    listed = case_jobs.run_investigation_queue(spark, sf001).toPandas()
    assert listed.groupby("trx_days").size().max() <= case_jobs.CARDS_PER_DAY
    caught = listed[listed.confirmed]
    assert len(caught) and not caught.client_id.duplicated().any()
    for card, day in zip(caught.client_id, caught.trx_days):
        assert listed.trx_days[listed.client_id == card].max() == day
