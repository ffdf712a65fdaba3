"""Gate rules at their boundaries, on small hand-built tables."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from storepulse.operators import anomaly, quality
from storepulse.schemas import FACT, ddl


def _rows(n, surplus=0, override=None):
    base = date(2025, 1, 1)
    rows = [(base + timedelta(days=i % 300), i % 7, i, 1, Decimal("10.00"), 1, datetime(2025, 2, 1))
            for i in range(n - surplus)]
    rows += [rows[i] for i in range(surplus)]
    for idx, (col, value) in (override or {}).items():
        r = list(rows[idx])
        r[[c for c, _ in FACT].index(col)] = value
        rows[idx] = tuple(r)
    return rows


def _report(spark, rows):
    return {r.position: r for r in quality.gate_report(spark.createDataFrame(rows, ddl(FACT))).collect()}


@pytest.mark.parametrize("n,passed", [(0, False), (999, False), (1000, True)])
def test_row_count_boundary(spark, n, passed):
    assert _report(spark, _rows(n))[1].passed is passed


def test_nulls_and_bounds(spark):
    rows = _rows(1000, override={0: ("net_sales", None), 1: ("transaction_count", None), 2: ("units_sold", 0),
                                 3: ("net_sales", Decimal("0.00"))})
    rep = _report(spark, rows)
    assert not rep[6].passed and rep[6].observed == 1.0
    assert all(rep[i].passed for i in (2, 3, 4, 5, 7, 8))
    rep = _report(spark, _rows(1000, override={4: ("net_sales", Decimal("-0.01"))}))
    assert not rep[8].passed and rep[8].observed == -0.01


@pytest.mark.parametrize("surplus,passed", [(50, True), (51, False)])
def test_duplicate_rate_boundary(spark, surplus, passed):
    rep = _report(spark, _rows(1000, surplus))
    assert rep[9].passed is passed


def test_first_failure_is_named(spark):
    report = quality.gate_report(spark.createDataFrame(_rows(10, override={0: ("date", None)}), ddl(FACT)))
    rows = report.collect()
    assert not rows[0].passed and not [r for r in rows if r.position == 2][0].passed
    with pytest.raises(quality.QualityGateError, match="min_row_count"):
        quality.enforce(report)


def test_headline_without_flagged_days(spark):
    rows = [(date(2025, 1, d), "x", Decimal("100.00")) for d in range(1, 6)]
    days = spark.createDataFrame(rows, "date date, weekday string, daily_sales decimal(38,2)")
    scored = anomaly.score_trailing(days, "date", "daily_sales")
    head = anomaly.headline(scored).first()
    assert (head.spike_days, head.drop_days, head.spike_impact, head.drop_impact) == (0, 0, Decimal("0.00"), Decimal("0.00"))


def test_duplicate_check_reads_small_splits(spark, tmp_path):
    from storepulse.plans import catalog
    rows = spark.createDataFrame(_rows(10), ddl(FACT))
    rows.write.parquet(str(tmp_path / "fact_daily_sales.parquet"))
    name = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(name)
    assert catalog.dq_duplicate_rate(spark, str(tmp_path)).first()["rows"] == 10
    assert int(spark.conf.get(name)) <= 32 << 20  # its keys are hashed in memory, one split per task
    spark.conf.set(name, before)
