"""The daily sales jobs: load, gate, clean, score and publish.

A job takes its input folder, an output folder (the warehouse) and a run
time. Tables are Parquet folders in the warehouse:

- ``dim_date``, ``dim_store``, ``dim_product``, ``fact_daily_sales``: inputs,
  replaced on every load
- ``data_load_log``: the table load audit, appended to and never replaced
- ``feed_load_log``: the file load audit, one row per delivered file
- ``quality_report``: the nine gate rules of the last run
- ``fact_daily_sales_clean``: latest version per key (partitioned by date where
  upserts maintain it)
- ``anomaly_results``: scored days, partitioned by sale date
- ``dashboard``: the dashboard document as one JSON record

Every derived table is written once and read back, so later stages start from
stored data instead of recomputing the lineage, and a lost executor only
repeats the stage it was in.
"""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from storepulse import schemas
from storepulse.operators import anomaly, dedup, quality, reconcile, reports
from storepulse.plans import upserts
from storepulse.session import fresh_location, size_partitions
from storepulse.sources import csv_tables, feed
from storepulse.sources import tables as io

AUDIT = "data_load_log"
FEED_AUDIT = "feed_load_log"
CLEAN = "fact_daily_sales_clean"
SCORED = "anomaly_results"
REPORT = "quality_report"
DOCUMENT = "dashboard"
MONEY = "decimal(38,2)"


def _path(warehouse: str, name: str) -> str:
    return io.table_path(warehouse, name)


def _audit_frame(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, schemas.ddl(schemas.LOAD_LOG))


def _failure_status(error: Exception) -> str:
    return ("FAILED: " + str(error))[:feed.MAX_STATUS]


# ---- loading --------------------------------------------------------------

def _new_load_id(kind: str, load_ts: datetime) -> str:
    """An id no other load has, even one with the same load time."""
    return f"{kind}-{load_ts:%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"


def ingest_star_schema(spark: SparkSession, source: str, warehouse: str, load_ts: datetime,
                       read=io.read_table) -> DataFrame:
    """Replace calendar, stores, products and raw sales, in that order.

    ``read(spark, source, name, columns)`` gives each input table: Parquet by default,
    ``csv_tables.read_table`` for a folder of CSV files.

    Each table is conformed to its declared schema (a missing column fails
    the load), written with overwrite, and counted while it is written. One
    audit row per table is appended; on failure a FAILED row names the table,
    later tables stay untouched and the error is raised again. Raw sales are
    stored as one load of the table that :func:`load_sales_files` adds to, so
    a refresh replaces delivered rows too; their files can then load again.
    """
    done = []
    for name, columns in schemas.STAR_TABLES.items():
        try:
            df = read(spark, source, name, columns)
            seen = Observation(f"rows_{name}")
            counted = df.observe(seen, F.count(F.lit(1)).alias("rows"))
            if name == "fact_daily_sales":
                io.replace_table(counted.withColumn("load_id", F.lit(_new_load_id("refresh", load_ts))),
                                 _path(warehouse, name), ["load_id"])
            else:
                io.replace_table(counted, _path(warehouse, name))
            done.append((name, load_ts, int(seen.get["rows"]), "SUCCESS"))
        except Exception as error:
            failed = _audit_frame(spark, [(name, load_ts, 0, _failure_status(error))])
            io.append_table(_audit_frame(spark, done).unionByName(failed) if done else failed,
                            _path(warehouse, AUDIT))
            raise
    io.append_table(_audit_frame(spark, done), _path(warehouse, AUDIT))
    return _audit_frame(spark, done)


def load_sales_history(spark: SparkSession, path: str, warehouse: str, load_ts: datetime) -> DataFrame:
    """Replace all raw sales by those of one CSV file of any size; returns them.

    Every record is read and checked before the stored table is touched, so a missing column or an
    unreadable value leaves it as it was. Either way one audit row tells the outcome. A replacement
    that was stopped halfway is completed by the next call.
    """
    stored = _path(warehouse, "fact_daily_sales")
    io.finish_replace(spark, stored)
    try:
        rows = csv_tables.read_file(spark, path, schemas.FACT)
        stage = fresh_location(spark, "sales_history")
        seen = Observation("history_rows")
        io.replace_table(rows.observe(seen, F.count(F.lit(1)).alias("rows"))
                         .withColumn("load_id", F.lit(_new_load_id("history", load_ts))), stage)
        io.replace_from(spark, stage, stored, ["load_id"], whole=True)
    except Exception as error:
        io.append_table(_audit_frame(spark, [("fact_daily_sales", load_ts, 0, _failure_status(error))]),
                        _path(warehouse, AUDIT))
        raise
    io.append_table(_audit_frame(spark, [("fact_daily_sales", load_ts, int(seen.get["rows"]), "SUCCESS")]),
                    _path(warehouse, AUDIT))
    return io.read_table(spark, warehouse, "fact_daily_sales", schemas.FACT)


def load_sales_files(spark: SparkSession, lines: DataFrame, warehouse: str, load_ts: datetime,
                     load_id: str | None = None) -> DataFrame:
    """Load delivered files into raw sales, rejecting bad files whole.

    Files whose rows an earlier load left in raw sales are skipped, so a file
    name is never loaded twice. Every load gets an id of its own. Typed lines
    and the per-file verdicts are staged first. Accepted rows go to
    ``fact_daily_sales`` and one audit row per file to ``feed_load_log``; both
    tables are partitioned by ``load_id``, and a load overwrites only its own
    partition. A load that stops after staging is completed by the next call,
    for which its files then count as loaded. Returns the accepted rows of this
    call with file_name and line_no.
    """
    _complete_file_load(spark, warehouse)
    load_id = load_id or _new_load_id("files", load_ts)
    audit_path, raw_path = _path(warehouse, FEED_AUDIT), _path(warehouse, "fact_daily_sales")
    if io.exists(spark, audit_path) and io.exists(spark, raw_path):
        present = spark.read.parquet(raw_path).select("load_id").distinct()
        loaded = (spark.read.parquet(audit_path)
                  .where((F.col("load_status") == "SUCCESS") & (F.col("load_id") != load_id))
                  .join(present, "load_id", "left_semi").select("file_name").distinct())
        lines = lines.join(loaded, "file_name", "left_anti")
    stage = _path(warehouse, f"_stage_feed_{load_id}")
    io.replace_table(feed.typed(feed.scan(lines)), f"{stage}/lines")
    io.replace_table(feed.file_verdicts(lines, spark.read.parquet(f"{stage}/lines")), f"{stage}/verdicts")
    io.write_marker(spark, _open_file_load(warehouse),
                    {"stage": stage, "load_id": load_id, "load_ts": load_ts.isoformat()})
    return _complete_file_load(spark, warehouse)


def _open_file_load(warehouse: str) -> str:
    return f"{warehouse.rstrip('/')}/_file_load.json"


def _complete_file_load(spark: SparkSession, warehouse: str) -> DataFrame | None:
    """Store the rows and audit of a staged file load; None if no load is open."""
    opened = io.read_marker(spark, _open_file_load(warehouse)) or {}
    if not opened.get("stage"):
        return None
    verdicts = spark.read.parquet(f"{opened['stage']}/verdicts")
    accepted = feed.accepted_rows(spark.read.parquet(f"{opened['stage']}/lines"), verdicts)
    tag = F.lit(opened["load_id"]).alias("load_id")
    io.replace_partitions(accepted.select(*schemas.FACT_COLUMNS, tag), _path(warehouse, "fact_daily_sales"), ["load_id"])
    audit = feed.audit_rows(verdicts, datetime.fromisoformat(opened["load_ts"]))
    io.replace_partitions(audit.select("*", tag), _path(warehouse, FEED_AUDIT), ["load_id"])
    io.write_marker(spark, _open_file_load(warehouse), {})
    return accepted


def merge_feed(spark: SparkSession, clean_path: str, source: DataFrame) -> None:
    """Upsert source rows into the clean table stored at ``clean_path``.

    Only the dates and key buckets that the source touches are read, merged under the
    latest-version rule and rewritten. A merge stopped while it overwrites them is completed by
    the next one.
    """
    upserts.upsert_latest(spark, clean_path, feed.merge_source(source))


# ---- transform ------------------------------------------------------------

def store_clean(spark: SparkSession, raw: DataFrame, warehouse: str, by_date: bool = False,
                buckets: int | None = None) -> DataFrame:
    """Replace the clean table with the latest version per key; read it back.

    A full refresh writes one flat table. ``by_date`` lays it out by date instead, and by
    ``buckets`` of keys within a date (default: as many as the data need), for tables that later
    upserts rewrite in part.
    """
    path = _path(warehouse, CLEAN)
    if by_date:
        rows = upserts.in_buckets(dedup.keep_latest(raw), buckets or upserts.default_buckets(spark))
        io.replace_table(upserts.by_date_ranges(rows), path, upserts.partitions(rows))
    else:
        io.replace_table(dedup.keep_latest(raw), path)
    return spark.read.parquet(path).select(*schemas.FACT_COLUMNS)


def store_scores(spark: SparkSession, clean: DataFrame, calendar: DataFrame, warehouse: str,
                 run_ts: datetime) -> DataFrame:
    """Replace the anomaly table (declared types) and read it back."""
    path = _path(warehouse, SCORED)
    scored = io.conform(anomaly.anomaly_results(clean, calendar, run_ts), schemas.ANOMALY)
    io.replace_table(scored, path)
    return spark.read.parquet(path).select(*[c for c, _ in schemas.ANOMALY])


def transform_summary(raw: DataFrame, clean: DataFrame, scored: DataFrame) -> DataFrame:
    """Reconciliation and anomaly summary of a transform run, one row."""
    raw_t = raw.agg(F.count(F.lit(1)).cast("bigint").alias("raw_rows"),
                    F.sum("net_sales").cast(MONEY).alias("raw_revenue"))
    clean_t = clean.agg(F.count(F.lit(1)).cast("bigint").alias("clean_rows"),
                        F.sum("net_sales").cast(MONEY).alias("clean_revenue"))
    gap = F.col("daily_sales") - F.col("rolling_7day")
    flags = scored.agg(
        F.count_if(F.col("anomaly_type") == anomaly.SPIKE).cast("bigint").alias("spike_days"),
        F.round(F.sum(F.when(F.col("anomaly_type") == anomaly.SPIKE, gap)), 2).cast(MONEY).alias("spike_impact"),
        F.count_if(F.col("anomaly_type") == anomaly.DROP).cast("bigint").alias("drop_days"),
        F.round(F.sum(F.when(F.col("anomaly_type") == anomaly.DROP, gap)), 2).cast(MONEY).alias("drop_impact"))
    both = reports.with_scalars(reports.with_scalars(raw_t, clean_t), flags)
    infl = reconcile.inflation(both).select("inflation_pct")
    return reports.with_scalars(both, infl).select(
        "raw_rows", "raw_revenue", "clean_rows", "clean_revenue", "inflation_pct",
        "spike_days", "spike_impact", "drop_days", "drop_impact")


def clean_and_score(spark: SparkSession, raw: DataFrame, calendar: DataFrame, warehouse: str,
                    run_ts: datetime) -> DataFrame:
    """The transform stage: store clean and scored tables, return the summary."""
    clean = store_clean(spark, raw, warehouse)
    scored = store_scores(spark, clean, calendar, warehouse, run_ts)
    return transform_summary(raw, clean, scored)


# ---- dashboard ------------------------------------------------------------

def _section(df: DataFrame, order, fields: list, name: str) -> DataFrame:
    """Collapse an ordered report into one array column, keeping its order.

    Reports here have one row per day, store, category, region or month, so
    the array is bounded by dimension sizes, not by sales volume.
    """
    ranked = df.withColumn("_pos", F.row_number().over(Window.orderBy(*order)))
    item = F.struct(F.col("_pos"), F.struct(*fields).alias("v"))
    return ranked.agg(F.transform(F.array_sort(F.collect_list(item)), lambda x: x["v"]).alias(name))


def key_versions(raw: DataFrame) -> DataFrame:
    """One row per business key: gate statistics, raw revenue and the kept version.

    A single shuffle of raw sales serves the quality gate, the clean table
    and the raw-against-clean counts.
    """
    others = [c for c in raw.columns if c not in schemas.BUSINESS_KEY and c not in schemas.VERSION_ORDER]
    stats = quality.per_key_stats(raw)
    per_key = raw.groupBy(*schemas.BUSINESS_KEY).agg(
        *stats, F.sum("net_sales").alias("_raw_sales"),
        dedup.latest_version(schemas.VERSION_ORDER, others).alias("_kept"))
    return per_key.select(*schemas.BUSINESS_KEY, "_n", "_null_units", "_null_sales", "_min_units",
                          "_min_sales", "_raw_sales", "_kept.*")


def clean_from_versions(versions: DataFrame) -> DataFrame:
    """The clean rows held by a key_versions table, in declared column order."""
    return versions.select(*schemas.FACT_COLUMNS)


def counts_from_versions(versions: DataFrame) -> DataFrame:
    """raw_count, clean_count, dupes and clean total_revenue from key versions."""
    return versions.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("raw_count"),
        F.count(F.lit(1)).cast("bigint").alias("clean_count"),
        F.sum("net_sales").cast(MONEY).alias("total_revenue")).select(
        "raw_count", "clean_count", (F.col("raw_count") - F.col("clean_count")).alias("dupes"), "total_revenue")


def stored_counts(raw: DataFrame, clean: DataFrame) -> DataFrame:
    """raw_count, clean_count, dupes and clean total_revenue from two scans.

    ``clean`` is the deduplicated table already stored, so no key shuffle
    is repeated.
    """
    raw_t = raw.agg(F.count(F.lit(1)).cast("bigint").alias("raw_count"))
    clean_t = clean.agg(F.count(F.lit(1)).cast("bigint").alias("clean_count"),
                        F.sum("net_sales").cast(MONEY).alias("total_revenue"))
    return reports.with_scalars(raw_t, clean_t).select(
        "raw_count", "clean_count", (F.col("raw_count") - F.col("clean_count")).alias("dupes"),
        "total_revenue")


def dashboard_record(raw: DataFrame, clean: DataFrame, scored: DataFrame, stores: DataFrame,
                     products: DataFrame, generated_at: datetime, counts: DataFrame | None = None) -> DataFrame:
    """The dashboard document as one row with 14 columns in document order.

    Money and deviations become doubles; null measures become 0 while null
    labels and names stay null.
    """
    money = lambda c: F.coalesce(F.col(c).cast("double"), F.lit(0.0))
    units = lambda c: F.coalesce(F.col(c).cast("bigint"), F.lit(0).cast("bigint"))
    counts = counts if counts is not None else stored_counts(raw, clean)
    totals = counts.select(
        "raw_count", "clean_count", "dupes", money("total_revenue").alias("total_revenue"))
    head = anomaly.headline(scored).select(
        "spike_days", "drop_days", money("spike_impact").alias("spike_impact"),
        money("drop_impact").alias("drop_impact"))
    tl = _section(anomaly.timeline(scored), [F.asc("date")],
                  [F.col("date"), F.col("weekday"), money("sales").alias("sales"),
                   money("rolling").alias("rolling"), money("dev").alias("dev"), F.col("type")], "timeline")
    store_cols = [F.desc_nulls_last("sales"), F.asc_nulls_first("store_id"), F.asc_nulls_first("name"),
                  F.asc_nulls_first("region"), F.asc_nulls_first("city")]
    st = _section(reports.store_performance(clean, stores), store_cols,
                  [F.col("store_id"), F.col("name"), F.col("region"), F.col("city"),
                   money("sales").alias("sales"), units("units").alias("units")], "store_data")
    ct = _section(reports.category_breakdown(clean, products),
                  [F.desc_nulls_last("sales"), F.asc_nulls_first("cat")],
                  [F.col("cat"), money("sales").alias("sales"), units("units").alias("units")], "cat_data")
    rg = _section(reports.region_breakdown(clean, stores),
                  [F.desc_nulls_last("sales"), F.asc_nulls_first("region")],
                  [F.col("region"), money("sales").alias("sales")], "region_data")
    mo = _section(reports.monthly_trend(clean), [F.asc_nulls_first("month")],
                  [F.col("month"), money("sales").alias("sales")], "monthly_data")
    record = totals
    for part in (head, tl, st, ct, rg, mo):
        record = reports.with_scalars(record, part)
    return record.select(F.lit(generated_at.isoformat()).alias("generated_at"), "raw_count", "clean_count",
                         "dupes", "total_revenue", "spike_days", "drop_days", "spike_impact", "drop_impact",
                         "timeline", "store_data", "cat_data", "region_data", "monthly_data")


def document_path(warehouse: str) -> str:
    return f"{warehouse.rstrip('/')}/{DOCUMENT}.json"


def read_document(spark: SparkSession, path: str) -> DataFrame:
    """The document that :func:`write_document` stored, with its declared columns."""
    return spark.read.schema(schemas.DASHBOARD).json(path)


def write_document(record: DataFrame, path: str) -> None:
    """Write the one-row document as JSON, keeping null fields."""
    record.coalesce(1).write.mode("overwrite").option("ignoreNullFields", "false").json(path)


# ---- the daily job --------------------------------------------------------

def _stage_marker(warehouse: str, run_ts: datetime, stage: str) -> str:
    return f"{warehouse.rstrip('/')}/_runs/{run_ts:%Y%m%dT%H%M%S}/{stage}.done"


def run_summary_row(raw: DataFrame, clean: DataFrame, scored: DataFrame,
                    counts: DataFrame | None = None) -> DataFrame:
    """The job's returned row: counts, revenue and headline anomaly figures."""
    counts = (counts if counts is not None else stored_counts(raw, clean)).select(
        "raw_count", "clean_count", "dupes",
        F.coalesce(F.col("total_revenue").cast("double"), F.lit(0.0)).alias("total_revenue"))
    head = anomaly.headline(scored).select(
        "spike_days", "drop_days", F.col("spike_impact").cast("double").alias("spike_impact"),
        F.col("drop_impact").cast("double").alias("drop_impact"))
    return reports.with_scalars(counts, head)


def sales_refresh(spark: SparkSession, source: str, warehouse: str, run_ts: datetime,
                  min_rows: int = quality.MIN_ROWS, bound=quality.LOWER_BOUND,
                  max_pct=quality.MAX_DUPLICATE_PCT, resume: bool = False, read=io.read_table) -> DataFrame:
    """The daily job end to end, from the tables that ``read`` finds in ``source`` (see :func:`ingest_star_schema`).

    Stages: load the four input tables (audited), reduce raw sales per
    business key once (staged; it feeds the gate, the clean table and the
    counts), write and enforce the quality gate, store clean and scored
    tables, write the dashboard document. Nothing derived is written when
    the gate fails. With ``resume``, stages completed for ``run_ts``
    (recorded by a marker after their outputs are fully written) are
    skipped; an unfinished stage is redone with overwrite, so no table holds
    rows twice. A run without ``resume`` starts a new attempt, and markers of
    earlier attempts no longer count. The reduced rows are staged outside the
    warehouse.
    """
    attempt_path = _stage_marker(warehouse, run_ts, "attempt")
    if resume:
        attempt = (io.read_marker(spark, attempt_path) or {}).get("attempt")
    else:
        attempt = uuid.uuid4().hex
        io.write_marker(spark, attempt_path, {"attempt": attempt})

    def marker(stage):
        found = io.read_marker(spark, _stage_marker(warehouse, run_ts, stage)) if resume else None
        return found if found and found.get("attempt") == attempt else None

    def done(stage):
        return marker(stage) is not None

    def mark(stage, **more):
        io.write_marker(spark, _stage_marker(warehouse, run_ts, stage),
                        {"stage": stage, "run_ts": run_ts.isoformat(), "attempt": attempt, **more})

    size_partitions(spark, [f"{source.rstrip('/')}/{name}.{kind}" for name in schemas.STAR_TABLES
                            for kind in ("parquet", "csv")])
    if not done("ingest"):
        ingest_star_schema(spark, source, warehouse, run_ts, read)
        mark("ingest")
    raw = io.read_table(spark, warehouse, "fact_daily_sales", schemas.FACT)
    calendar = io.read_table(spark, warehouse, "dim_date", schemas.DIM_DATE)
    stores = io.read_table(spark, warehouse, "dim_store", schemas.DIM_STORE)
    products = io.read_table(spark, warehouse, "dim_product", schemas.DIM_PRODUCT)

    versions_path = (marker("keys") or {}).get("path")
    if versions_path is None or not io.exists(spark, versions_path):
        versions_path = fresh_location(spark, "key_versions")
        io.replace_table(key_versions(raw), versions_path)
        mark("keys", path=versions_path)
    versions = spark.read.parquet(versions_path)
    if not done("gate"):
        report = quality.report_from_profile(quality.fold_key_stats(versions), min_rows, bound, max_pct)
        io.replace_table(report, _path(warehouse, REPORT))
    quality.enforce(spark.read.parquet(_path(warehouse, REPORT)))
    mark("gate")

    if not done("clean"):
        io.replace_table(clean_from_versions(versions), _path(warehouse, CLEAN))
        mark("clean")
    clean = spark.read.parquet(_path(warehouse, CLEAN)).select(*schemas.FACT_COLUMNS)
    counts = counts_from_versions(versions)
    if not done("score"):
        store_scores(spark, clean, calendar, warehouse, run_ts)
        mark("score")
    scored = spark.read.parquet(_path(warehouse, SCORED))
    if not done("export"):
        write_document(dashboard_record(raw, clean, scored, stores, products, run_ts, counts), document_path(warehouse))
        mark("export")
    return run_summary_row(raw, clean, scored, counts)
