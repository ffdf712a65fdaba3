"""Taking back faulty loads."""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse import schemas
from storepulse.operators import anomaly, dedup
from storepulse.plans import history, jobs
from storepulse.plans.upserts import in_buckets, on_dates, stored_buckets, touched_dates
from storepulse.session import fresh_location
from storepulse.sources import tables as io

WITHDRAWN = "withdrawn_sales"
CHANGES = """date date, store_id bigint, product_id bigint, outcome string, old_net_sales decimal(12,2),
    old_load_timestamp timestamp_ntz, new_net_sales decimal(12,2), new_load_timestamp timestamp_ntz"""


def loaded_in(since: datetime, until: datetime, at: str = "load_timestamp") -> Column:
    """Whether a row was loaded from ``since`` up to but excluding ``until``; never without a load time."""
    at = F.col(at)
    return F.coalesce((at >= F.lit(since)) & (at < F.lit(until)), F.lit(False))


def withdrawal_changes(raw: DataFrame, since: datetime, until: datetime) -> DataFrame:
    """What happens to every key whose latest version was loaded in the period.

    One aggregate finds the latest version of a key with and without the period's rows.
    """
    version = F.struct(*schemas.VERSION_ORDER)
    keys = raw.groupBy(*schemas.BUSINESS_KEY).agg(
        F.max(version).alias("old"), F.max(F.when(~loaded_in(since, until), version)).alias("new"))
    return keys.where(loaded_in(since, until, "old.load_timestamp")).select(
        *schemas.BUSINESS_KEY, F.when(F.col("new").isNull(), "REMOVED").otherwise("RESTORED").alias("outcome"),
        F.col("old.net_sales").alias("old_net_sales"), F.col("old.load_timestamp").alias("old_load_timestamp"),
        F.col("new.net_sales").alias("new_net_sales"), F.col("new.load_timestamp").alias("new_load_timestamp"))


def withdraw_load(spark: SparkSession, warehouse: str, since: datetime, until: datetime,
                  run_ts: datetime) -> DataFrame:
    """Take back the raw sales loaded in a period and restore what they had replaced.

    Their rows move from raw sales to ``withdrawn_sales``, and the clean sales (kept by date) and day
    scores of the touched dates follow. Only partitions that hold such rows are rewritten. Returns
    the changes by key; where no row was loaded in the period, there are none and no table changes.
    A withdrawal that was stopped is completed by the next call, which then returns its changes if
    it names the same period.
    """
    marker, period = f"{warehouse.rstrip('/')}/_withdrawal.json", [since.isoformat(), until.isoformat()]
    opened = io.read_marker(spark, marker) or {}
    if opened.get("stage"):
        _complete(spark, warehouse, marker, opened)
        if opened["period"] == period:
            return spark.read.parquet(f"{opened['stage']}/changes")
    raw_path = io.table_path(warehouse, "fact_daily_sales")
    io.finish_replace(spark, raw_path)
    raw = spark.read.parquet(raw_path).select(*schemas.FACT_COLUMNS, "load_id")
    stage = fresh_location(spark, "withdrawal")
    io.replace_table(raw.where(loaded_in(since, until)), f"{stage}/rows")
    dates = touched_dates(spark.read.parquet(f"{stage}/rows"))
    if not dates:
        return spark.createDataFrame([], CHANGES)
    io.replace_table(withdrawal_changes(raw.where(on_dates(dates)), since, until), f"{stage}/changes")
    opened = {"stage": stage, "period": period, "run_ts": run_ts.isoformat(), "id": uuid.uuid4().hex[:12]}
    io.write_marker(spark, marker, opened)
    _complete(spark, warehouse, marker, opened)
    return spark.read.parquet(f"{stage}/changes")


def _complete(spark: SparkSession, warehouse: str, marker: str, opened: dict) -> None:
    """Bring all tables up to date with a staged withdrawal; may run again after a stop."""
    since, until, run_ts = map(datetime.fromisoformat, (*opened["period"], opened["run_ts"]))
    path = lambda name: io.table_path(warehouse, name)
    for name in ("fact_daily_sales", jobs.CLEAN, jobs.SCORED):
        io.finish_replace(spark, path(name))
    rows = spark.read.parquet(f"{opened['stage']}/rows")
    io.replace_partitions(rows.withColumn("withdrawal", F.lit(opened["id"])), path(WITHDRAWN), ["withdrawal"])
    dates, loads = touched_dates(rows), [r[0] for r in rows.select("load_id").distinct().collect()]
    left = (spark.read.parquet(path("fact_daily_sales")).select(*schemas.FACT_COLUMNS, "load_id")
            .where(~loaded_in(since, until)))

    clean = dedup.keep_latest(left.select(*schemas.FACT_COLUMNS).where(on_dates(dates)))
    clean = in_buckets(clean, stored_buckets(spark, path(jobs.CLEAN)))
    io.replace_exactly(clean, path(jobs.CLEAN), "date", dates, schemas.BUSINESS_KEY)
    calendar = io.read_table(spark, warehouse, "dim_date", schemas.DIM_DATE)
    kept = spark.read.parquet(path(jobs.CLEAN)).where(on_dates(dates))
    stored = spark.read.parquet(path(jobs.SCORED)).select(*[c for c, _ in schemas.ANOMALY])
    io.replace_safely(history.rescored(stored, anomaly.daily_totals(kept, calendar), dates, run_ts), path(jobs.SCORED))

    io.replace_exactly(left.where(F.col("load_id").isin(loads)), path("fact_daily_sales"), "load_id", loads)
    io.write_marker(spark, marker, {})
