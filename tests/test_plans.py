"""Physical plan shapes of the core operators."""

from compare import data_dir
from storepulse.operators import anomaly, dedup, reports
from storepulse.sources import tables as io


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_dedup_shuffles_once_after_partial_aggregate(spark):
    plan = _plan(dedup.keep_latest(io.read_fact(spark, data_dir("sf0.001"))))
    assert plan.count("Exchange hashpartitioning(date") == 1
    assert "partial_max" in plan
    assert "EvalPython" not in plan


def test_reports_aggregate_before_joining(spark):
    base = data_dir("sf0.001")
    clean = dedup.keep_latest(io.read_fact(spark, base))
    plan = _plan(reports.store_performance(clean, io.read_dim_store(spark, base)))
    join_at = plan.find("Join")
    assert join_at > 0
    assert "HashAggregate" in plan[join_at:] or "SortAggregate" in plan[join_at:]
    assert "EvalPython" not in plan


def test_scoring_stays_in_the_jvm(spark):
    base = data_dir("sf0.001")
    clean = dedup.keep_latest(io.read_fact(spark, base))
    scored = anomaly.anomaly_results(clean, io.read_dim_date(spark, base), "2025-07-01 06:00:00")
    plan = _plan(scored)
    assert "EvalPython" not in plan and "BroadcastHashJoin" in plan


def test_daily_job_shuffles_raw_sales_once_for_gate_and_dedup(spark):
    from storepulse.operators import quality
    from storepulse.plans import jobs
    raw = io.read_fact(spark, data_dir("sf0.001"))
    plan = _plan(jobs.key_versions(raw))
    assert plan.count("Exchange hashpartitioning(date") == 1
    versions = jobs.key_versions(raw)
    report = quality.report_from_profile(quality.fold_key_stats(versions))
    assert _plan(report).count("Exchange hashpartitioning(date") == 1


def test_coverage_gap_deduplicates_once(spark):
    base = data_dir("sf0.001")
    clean = dedup.keep_latest(io.read_fact(spark, base))
    gap = reports.coverage_gap(clean, io.read_dim_date(spark, base), io.read_dim_store(spark, base),
                               io.read_dim_product(spark, base))
    import re
    dedup_exchanges = re.findall(r"hashpartitioning\(date#\d+, store_id#\d+L, product_id#\d+L", _plan(gap))
    assert len(dedup_exchanges) == 1
