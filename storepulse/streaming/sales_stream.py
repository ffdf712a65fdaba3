"""Continuous loading, deduplication, daily totals and anomaly labels.

Each stream reads Parquet files as they land and applies every micro-batch
with ``foreachBatch``. The stored tables are the state: a batch upserts the
sale dates it touches in the date-partitioned clean table, and derived tables
are refreshed only for the days that changed. Upserts keep the latest
version per key, so replaying a batch after a restart (the checkpoint
records which files were taken) changes nothing: no row is lost or counted
twice.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse import schemas
from storepulse.operators import anomaly
from storepulse.plans import jobs
from storepulse.plans.upserts import on_dates, upsert_latest
from storepulse.sources import feed
from storepulse.sources import tables as io

TOTALS = "daily_totals"
TOTALS_UPDATES = "daily_totals_updates"
LABELS = "day_labels"
LABEL_CHANGES = "day_label_changes"


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(p).isDirectory()


def stream_source(spark: SparkSession, path: str, columns, max_files: int | None = None) -> DataFrame:
    """A streaming read of Parquet at ``path`` with a declared schema.

    A folder is watched for new files. A single file is turned into a glob
    that matches only itself (the last character as a one-letter class),
    because the file source watches folders or globs.
    """
    reader = spark.readStream.schema(schemas.ddl(columns))
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if not _is_dir(spark, path):
        path = f"{path[:-1]}[{path[-1]}]"
    return reader.parquet(path)


def run_until_drained(stream: DataFrame, handler, checkpoint: str) -> None:
    """Apply ``handler(batch, batch_id)`` to everything available, then stop."""
    query = (stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def refresh_totals(spark: SparkSession, warehouse: str, calendar: DataFrame, dates: list,
                   batch_id: int) -> DataFrame:
    """Recompute totals of the touched calendar days from the clean table.

    The changed rows are written to the updates log under the batch id (a
    replayed batch rewrites its own partition), and the small per-day
    totals table is rewritten with them. Returns the
    current totals.
    """
    clean = spark.read.parquet(io.table_path(warehouse, jobs.CLEAN))
    touched = clean.where(on_dates([d for d in dates if d is not None]))
    fresh = anomaly.daily_totals(touched, calendar)
    io.replace_partitions(fresh.withColumn("batch_id", F.lit(batch_id).cast("bigint")),
                          io.table_path(warehouse, TOTALS_UPDATES), ["batch_id"])
    path = io.table_path(warehouse, TOTALS)
    io.finish_replace(spark, path)
    if io.exists(spark, path):
        kept = spark.read.parquet(path).join(fresh.select("date"), "date", "left_anti")
        fresh = kept.unionByName(fresh)
    io.replace_safely(fresh, path)
    return spark.read.parquet(path)


def stream_dedup(spark: SparkSession, source: str, warehouse: str, max_files: int | None = None) -> DataFrame:
    """Keep the clean table current as raw sales files arrive."""
    clean_path = io.table_path(warehouse, jobs.CLEAN)

    def apply(batch: DataFrame, batch_id: int) -> None:
        upsert_latest(batch.sparkSession, clean_path, batch)

    run_until_drained(stream_source(spark, source, schemas.FACT, max_files), apply,
                      f"{warehouse}/_checkpoints/dedup")
    return spark.read.parquet(clean_path).select(*schemas.FACT_COLUMNS)


def stream_daily_totals(spark: SparkSession, source: str, calendar: DataFrame, warehouse: str,
                        max_files: int | None = None, relabel: bool = False) -> DataFrame:
    """Keep each calendar day's clean total current; optionally relabel days.

    With ``relabel`` the (one row per day) series is rescored after each
    batch and every day whose label changed is appended to the change log.
    """
    clean_path = io.table_path(warehouse, jobs.CLEAN)

    def apply(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        dates = upsert_latest(s, clean_path, batch)
        totals = refresh_totals(s, warehouse, calendar, dates, batch_id)
        if relabel:
            relabel_days(s, warehouse, totals, batch_id)

    run_until_drained(stream_source(spark, source, schemas.FACT, max_files), apply,
                      f"{warehouse}/_checkpoints/{'labels' if relabel else 'totals'}")
    return spark.read.parquet(io.table_path(warehouse, TOTALS))


def relabel_days(spark: SparkSession, warehouse: str, totals: DataFrame, batch_id: int) -> None:
    """Rescore the day series and log days whose label or figures changed."""
    scored = anomaly.score_trailing(totals, "date", "daily_sales", base_type="decimal(15,2)",
                                    dev_type="decimal(8,4)")
    scored = scored.select(F.col("date").alias("sale_date"), "weekday",
                           F.col("daily_sales").cast("decimal(15,2)").alias("daily_sales"),
                           "rolling_7day", "pct_deviation", "anomaly_type")
    path = io.table_path(warehouse, LABELS)
    io.finish_replace(spark, path)
    if io.exists(spark, path):
        before = spark.read.parquet(path).select("sale_date", F.col("anomaly_type").alias("_before"))
        changed = scored.join(before, "sale_date", "left").where(
            ~F.col("anomaly_type").eqNullSafe(F.col("_before"))).drop("_before")
    else:
        changed = scored
    io.replace_partitions(changed.withColumn("batch_id", F.lit(batch_id).cast("bigint")),
                          io.table_path(warehouse, LABEL_CHANGES), ["batch_id"])
    io.replace_safely(scored, path)


def stream_anomaly_monitor(spark: SparkSession, source: str, calendar: DataFrame, warehouse: str,
                           max_files: int | None = None) -> DataFrame:
    """Keep day labels current as sales arrive; returns the current labels."""
    stream_daily_totals(spark, source, calendar, warehouse, max_files, relabel=True)
    return spark.read.parquet(io.table_path(warehouse, LABELS))


def stream_feed_ingest(spark: SparkSession, source: str, warehouse: str, load_ts: datetime,
                       max_files: int | None = None) -> DataFrame:
    """Load delivered files continuously, as the batch file load does.

    Each micro-batch holds whole files and is loaded under its own load id:
    files loaded by earlier batches are skipped, and a replayed batch
    overwrites only its own partitions, so nothing is lost or loaded twice.
    Returns the raw sales rows loaded, with file_name and line_no.
    """
    loaded_path = io.table_path(warehouse, "feed_rows")

    def apply(batch: DataFrame, batch_id: int) -> None:
        load_id = f"{load_ts:%Y%m%dT%H%M%S}-{batch_id}"
        accepted = jobs.load_sales_files(batch.sparkSession, batch, warehouse, load_ts, load_id)
        io.replace_partitions(accepted.withColumn("load_id", F.lit(load_id)), loaded_path, ["load_id"])

    run_until_drained(stream_source(spark, source, schemas.FEED_LINES, max_files), apply,
                      f"{warehouse}/_checkpoints/feed")
    return spark.read.parquet(loaded_path).select("file_name", "line_no", *feed.DECLARED)
