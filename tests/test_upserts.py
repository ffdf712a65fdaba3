"""Upserts into a clean table kept by date and key bucket. Late rows are made up for the tests."""

import os
from datetime import date, datetime
from decimal import Decimal

from compare import data_dir, diff
from storepulse import schemas
from storepulse.operators import dedup
from storepulse.plans import corrections, jobs, upserts
from storepulse.session import fresh_location
from storepulse.sources import tables as io


def _files(path):
    return {os.path.relpath(os.path.join(folder, name), path) for folder, _, names in os.walk(path)
            for name in names if name.startswith("part-")}


def test_one_late_row_rewrites_one_bucket(spark):
    fact = io.read_fact(spark, data_dir("sf0.001")).where("date >= '2025-06-20' or date is null")
    warehouse = fresh_location(spark, "buckets")
    jobs.store_clean(spark, fact, warehouse, by_date=True, buckets=4)
    path = io.table_path(warehouse, jobs.CLEAN)
    before = _files(path)
    late = spark.createDataFrame([(date(2025, 6, 21), 1, 1, 3, Decimal("9.99"), None, datetime(2025, 7, 9))],
                                 schemas.ddl(schemas.FACT))
    assert upserts.upsert_latest(spark, path, late) == [date(2025, 6, 21)]
    changed = {os.path.dirname(name) for name in before ^ _files(path)}
    assert len(changed) == 1 and changed.pop().startswith("date=2025-06-21/bucket=")
    expected = dedup.keep_latest(fact.unionByName(late)).collect()
    assert diff(spark.read.parquet(path).select(*schemas.FACT_COLUMNS).collect(), expected) == ""


def test_withdrawal_empties_buckets(spark):
    rows = [(date(2025, 3, d), s, 1, 1, Decimal(5), None, datetime(2025, 3, load))
            for d, s, load in ((1, 1, 2), (1, 2, 10), (2, 1, 10), (2, 3, 10), (3, 1, 4))]
    raw = spark.createDataFrame(rows, schemas.ddl(schemas.FACT))
    calendar = spark.createDataFrame([(date(2025, 3, d), 2025, 3, d, "day") for d in (1, 2, 3)], schemas.ddl(schemas.DIM_DATE))
    warehouse = fresh_location(spark, "buckets")
    io.replace_table(raw.selectExpr("*", "'a' as load_id"), io.table_path(warehouse, "fact_daily_sales"), ["load_id"])
    io.replace_table(calendar, io.table_path(warehouse, "dim_date"))
    clean = jobs.store_clean(spark, raw, warehouse, by_date=True, buckets=4)
    jobs.store_scores(spark, clean, calendar, warehouse, datetime(2025, 7, 1))
    corrections.withdraw_load(spark, warehouse, datetime(2025, 3, 10), datetime(2025, 3, 11), datetime(2025, 7, 1))
    left = io.read_table(spark, warehouse, jobs.CLEAN, schemas.FACT).collect()
    assert diff(left, [rows[0], rows[4]]) == ""
    corrections.withdraw_load(spark, warehouse, datetime(2025, 3, 1), datetime(2025, 3, 11), datetime(2025, 7, 1))
    path = io.table_path(warehouse, jobs.CLEAN)
    assert upserts.stored_buckets(spark, path) == 4 and spark.read.parquet(path).count() == 0
    upserts.upsert_latest(spark, path, raw.limit(1))
    assert spark.read.parquet(path).count() == 1


def test_stored_rows_are_shuffled_once(spark, monkeypatch):
    late = spark.createDataFrame([(date(2025, 6, 21), 1, 1, 3, Decimal("9.99"), None, datetime(2025, 7, 9))],
                                 schemas.ddl(schemas.FACT))
    path = io.table_path(fresh_location(spark, "one_shuffle"), jobs.CLEAN)
    upserts.upsert_latest(spark, path, late)
    written = []
    monkeypatch.setattr(io, "replace_safely", lambda *args: written.append(args))
    upserts.upsert_latest(spark, path, late)
    (rows, _, keys), = written  # no order is asked for, which would shuffle the rows again
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert keys == ["date"] and plan.count("Exchange rangepartitioning") == 1
    assert plan.count("Exchange hashpartitioning") == 1  # the new rows alone
