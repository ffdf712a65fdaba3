"""Streams over files arriving in waves, stopped and restarted in between."""

import tempfile
from datetime import datetime

from pyspark.sql import functions as F

from compare import data_dir, diff
from storepulse.operators import anomaly, dedup
from storepulse.sources import tables as io
from storepulse.streaming import sales_stream

T = datetime(2025, 7, 1, 6, 0)


def _waves(spark, base, folder):
    """Write the raw sales as eight files, in two waves of four."""
    fact = io.read_fact(spark, base).withColumn("_wave", (F.abs(F.hash("store_id", "product_id", "date")) % 8))
    for wave in range(8):
        part = fact.where(F.col("_wave") == wave).drop("_wave")
        part.coalesce(1).write.mode("append").parquet(folder)
        if wave == 3:
            yield


def test_dedup_and_labels_survive_a_restart(spark):
    base = data_dir("sf0.001")
    src = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/in"
    wh = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    cal = io.read_dim_date(spark, base)
    waves = _waves(spark, base, src)
    next(waves)
    first = sales_stream.stream_anomaly_monitor(spark, src, cal, wh, max_files=2).count()
    for _ in waves:
        pass
    labels = sales_stream.stream_anomaly_monitor(spark, src, cal, wh, max_files=2)
    fact = io.read_fact(spark, base)
    clean = dedup.keep_latest(fact)
    expected = anomaly.anomaly_results(clean, cal, T).drop("run_date")
    assert first > 0
    assert diff(labels.collect(), expected.collect()) == ""
    stored_clean = spark.read.parquet(io.table_path(wh, "fact_daily_sales_clean")).select(*fact.columns)
    assert diff(stored_clean.collect(), clean.collect()) == ""
    changes = spark.read.parquet(io.table_path(wh, sales_stream.LABEL_CHANGES))
    assert changes.select("batch_id").distinct().count() >= 2


def test_feed_stream_loads_every_file_once_across_a_restart(spark):
    from storepulse.plans import jobs
    base = data_dir("sf0.001")
    lines = io.read_feed_lines(spark, base)
    names = sorted(r[0] for r in lines.select("file_name").distinct().collect())
    src = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/in"
    wh, batch_wh = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))
    half = len(names) // 2
    for part in (names[:half], names[half:]):
        lines.where(F.col("file_name").isin(part)).coalesce(1).write.mode("append").parquet(src)
        streamed = sales_stream.stream_feed_ingest(spark, src, wh, T, max_files=1)
    expected = jobs.load_sales_files(spark, lines, batch_wh, T)
    assert diff(streamed.collect(), expected.collect()) == ""
    raw = spark.read.parquet(io.table_path(wh, "fact_daily_sales"))
    assert raw.count() == expected.count()
    audit = spark.read.parquet(io.table_path(wh, jobs.FEED_AUDIT))
    assert audit.count() == len(names) and audit.select("file_name").distinct().count() == len(names)
