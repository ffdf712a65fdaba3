"""Withdrawn loads and stopped file loads. All rows are made up for the tests."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from storepulse import schemas
from storepulse.operators import anomaly, dedup
from storepulse.plans import corrections, jobs
from storepulse.session import fresh_location
from storepulse.sources import tables as io

T = datetime(2025, 7, 1, 6)
SINCE, UNTIL = datetime(2025, 3, 10), datetime(2025, 3, 12)
FACT = schemas.ddl(schemas.FACT)


def sale(day, store, sales, loaded):
    return (date(2025, 3, day) if day else None, store, 1, 1, Decimal(sales), None, loaded and datetime(2025, 3, loaded))


ROWS = [sale(1, 1, 10, 2), sale(1, 1, 12, 10), sale(1, 1, 12, 10), sale(2, 1, 20, 11), sale(3, 1, 30, 4), sale(3, 1, 31, 12),
        sale(None, 1, 5, 11), sale(4, None, 7, None), sale(4, None, 8, 10), sale(5, 1, 9, 11), sale(5, 1, 9, 13)]


def warehouse_with(spark, rows):
    warehouse = fresh_location(spark, "corrections_test")
    raw = spark.createDataFrame(rows, FACT)
    calendar = spark.createDataFrame([(date(2025, 3, d), 2025, 3, d, "day") for d in range(1, 8)], schemas.ddl(schemas.DIM_DATE))
    io.replace_table(raw.selectExpr("*", "coalesce(cast(day(load_timestamp) as string), 'none') as load_id"),
                     io.table_path(warehouse, "fact_daily_sales"), ["load_id"])
    io.replace_table(calendar, io.table_path(warehouse, "dim_date"))
    jobs.store_scores(spark, jobs.store_clean(spark, raw, warehouse, by_date=True), calendar, warehouse, T)
    return warehouse, calendar


def state(spark, warehouse):
    tables = [("fact_daily_sales", schemas.FACT), (jobs.CLEAN, schemas.FACT), (jobs.SCORED, schemas.ANOMALY),
              (corrections.WITHDRAWN, schemas.FACT)]
    return [sorted(map(tuple, io.read_table(spark, warehouse, *t).collect()), key=str) for t in tables]


def expected(spark, calendar):
    inside = [r for r in ROWS if r[6] and SINCE <= r[6] < UNTIL]
    left = spark.createDataFrame([r for r in ROWS if r not in inside], FACT)
    clean = dedup.keep_latest(left)
    scores = io.conform(anomaly.anomaly_results(clean, calendar, T), schemas.ANOMALY)
    return [sorted(rows, key=str) for rows in (map(tuple, left.collect()), map(tuple, clean.collect()),
                                               map(tuple, scores.collect()), inside)]


def test_withdrawal_restores_and_repeats(spark):
    warehouse, calendar = warehouse_with(spark, ROWS)
    changes = corrections.withdraw_load(spark, warehouse, SINCE, UNTIL, T).collect()
    assert sorted((str(r.date), r.outcome, r.old_net_sales, r.new_net_sales) for r in changes) == [
        ("2025-03-01", "RESTORED", 12, 10), ("2025-03-02", "REMOVED", 20, None), ("2025-03-04", "RESTORED", 8, 7),
        ("None", "REMOVED", 5, None)]
    after = state(spark, warehouse)
    assert after == expected(spark, calendar)
    assert corrections.withdraw_load(spark, warehouse, SINCE, UNTIL, T).collect() == []
    assert state(spark, warehouse) == after


@pytest.mark.parametrize("stop_at", range(3))
def test_stopped_withdrawal_is_completed(spark, monkeypatch, stop_at):
    warehouse, calendar = warehouse_with(spark, ROWS)
    calls, replace = [], io.replace_from

    def stop(*args, **kwargs):
        if len(calls) == stop_at:
            raise RuntimeError("stopped")
        calls.append(args)
        return replace(*args, **kwargs)

    with monkeypatch.context() as patch:
        patch.setattr(io, "replace_from", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            corrections.withdraw_load(spark, warehouse, SINCE, UNTIL, T)
    assert len(corrections.withdraw_load(spark, warehouse, SINCE, UNTIL, T).collect()) == 4
    assert state(spark, warehouse) == expected(spark, calendar)


@pytest.mark.parametrize("writes", range(5))
def test_stopped_file_load_is_completed(spark, monkeypatch, writes):
    header = ",".join(schemas.FACT_COLUMNS)
    lines = spark.createDataFrame([(f, i + 1, line, T) for f, line2 in (("a", "2025-03-01,1,1,1,5,,"), ("b", "x,1,1,1,5,,"))
                                   for i, line in enumerate((header, line2))], schemas.ddl(schemas.FEED_LINES))
    warehouse, done = fresh_location(spark, "file_load_test"), []

    def stopping(write):
        def run(*args, **kwargs):
            if len(done) == writes:
                raise RuntimeError("stopped")
            done.append(args)
            return write(*args, **kwargs)
        return run

    with monkeypatch.context() as patch:
        for name in ("replace_table", "replace_partitions", "write_marker"):
            patch.setattr(io, name, stopping(getattr(io, name)))
        with pytest.raises(RuntimeError, match="stopped"):
            jobs.load_sales_files(spark, lines, warehouse, T)
    jobs.load_sales_files(spark, lines, warehouse, T)
    assert io.read_table(spark, warehouse, "fact_daily_sales", schemas.FACT).count() == 1
    audit = io.read_table(spark, warehouse, jobs.FEED_AUDIT).where("load_status = 'SUCCESS'").collect()
    assert [(r.file_name, r.row_count) for r in audit] == [("a", 1)]
