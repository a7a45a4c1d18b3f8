"""The physical plans keep the properties the design relies on at scale."""

import contextlib
import io

from cardwatch.plans import label_jobs, payment_jobs, scored_jobs, spatial_jobs


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_radius_join_is_an_equi_join(spark, sf001):
    plan = plan_text(spatial_jobs.run_radius_join(spark, sf001))
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan
    assert "HashJoin" in plan or "SortMergeJoin" in plan


def test_no_python_in_hot_paths(spark, sf001):
    for job in (label_jobs.run_label_transactions, scored_jobs.run_fraud_dashboard, spatial_jobs.run_reachable_transactions):
        plan = plan_text(job(spark, sf001))
        assert "EvalPython" not in plan and "PythonUDF" not in plan, job.__name__


def test_reports_prune_columns(spark, sf001):
    plan = plan_text(scored_jobs.run_avg_amount_by_terminal(spark, sf001))
    schema_lines = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert schema_lines and all("ingest_ts" not in line and "trx_datetime" not in line for line in schema_lines)


def test_watch_filters_reach_the_scan(spark, sf001):
    plan = plan_text(label_jobs.run_terminal_window_join(spark, sf001))
    assert "PushedFilters: [IsNotNull(terminal_id)]" in plan


def test_numbering_has_no_single_task_window_over_rows(spark, sf001):
    plan = plan_text(payment_jobs.run_assign_transaction_ids(spark, sf001))
    # ids come from per-partition positions and offsets, never from a row_number over all rows
    assert "row_number" not in plan
    assert "monotonically_increasing_id" in plan or "Scan ExistingRDD" in plan
