"""The daily job: gate, rerun, resume, audited failures and the document."""

import json
import os
import tempfile
from datetime import datetime

import pytest
from compare import data_dir
from storepulse.operators.quality import QualityGateError
from storepulse.plans import jobs
from storepulse.sources import tables as io

T = datetime(2025, 7, 1, 6, 0)


def _warehouse():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_refresh_rerun_and_resume(spark):
    base, wh = data_dir("sf0.001"), _warehouse()
    first = jobs.sales_refresh(spark, base, wh, T).collect()
    clean_rows = spark.read.parquet(io.table_path(wh, jobs.CLEAN)).count()
    again = jobs.sales_refresh(spark, base, wh, T).collect()
    assert first == again
    assert spark.read.parquet(io.table_path(wh, jobs.CLEAN)).count() == clean_rows
    assert spark.read.parquet(io.table_path(wh, jobs.AUDIT)).count() == 8
    resumed = jobs.sales_refresh(spark, base, wh, T, resume=True).collect()
    assert resumed == first
    marker = io.read_marker(spark, jobs._stage_marker(wh, T, "export"))
    assert (marker["stage"], marker["run_ts"]) == ("export", T.isoformat())
    doc_dir = io.table_path(wh, jobs.DOCUMENT).replace(".parquet", ".json")
    part = [f for f in os.listdir(doc_dir) if f.startswith("part-")][0]
    doc = json.loads(open(os.path.join(doc_dir, part)).readline())
    assert list(doc)[:3] == ["generated_at", "raw_count", "clean_count"] and len(doc) == 14
    assert doc["raw_count"] == first[0].raw_count


def test_failed_gate_writes_nothing_derived(spark):
    wh = _warehouse()
    with pytest.raises(QualityGateError, match="not_null"):
        jobs.sales_refresh(spark, data_dir("odd"), wh, T)
    assert io.exists(spark, io.table_path(wh, jobs.REPORT))
    assert not io.exists(spark, io.table_path(wh, jobs.CLEAN))
    assert not io.exists(spark, io.table_path(wh, jobs.SCORED))


def test_missing_column_is_audited(spark, tmp_path):
    src = str(tmp_path / "src")
    base = data_dir("sf0.001")
    for name in ("dim_date", "dim_store", "fact_daily_sales"):
        spark.read.parquet(io.table_path(base, name)).write.parquet(io.table_path(src, name))
    spark.read.parquet(io.table_path(base, "dim_product")).drop("price").write.parquet(io.table_path(src, "dim_product"))
    wh = _warehouse()
    with pytest.raises(Exception):
        jobs.ingest_star_schema(spark, src, wh, T)
    audit = spark.read.parquet(io.table_path(wh, jobs.AUDIT)).orderBy("load_status").collect()
    assert sorted(r.table_name for r in audit if r.load_status == "SUCCESS") == ["dim_date", "dim_store"]
    failed = [r for r in audit if r.load_status.startswith("FAILED: ")]
    assert len(failed) == 1 and failed[0].table_name == "dim_product" and len(failed[0].load_status) <= 200
    assert not io.exists(spark, io.table_path(wh, "fact_daily_sales"))


def test_file_load_never_loads_a_name_twice(spark):
    base, wh = data_dir("sf0.01"), _warehouse()
    lines = spark.read.parquet(io.table_path(base, "sales_feed_lines"))
    raw = lambda: spark.read.parquet(io.table_path(wh, "fact_daily_sales")).count()
    first = jobs.load_sales_files(spark, lines, wh, T, "first").count()
    assert first > 0 and raw() == first
    # Replaying the same load (as after a crash) rewrites only its own partitions.
    assert jobs.load_sales_files(spark, lines, wh, T, "first").count() == first
    assert raw() == first
    later = datetime(2025, 7, 2, 6, 0)
    assert jobs.load_sales_files(spark, lines, wh, later).count() == 0
    assert raw() == first
    audit = spark.read.parquet(io.table_path(wh, jobs.FEED_AUDIT))
    assert audit.where("load_id = 'first'").count() == lines.select("file_name").distinct().count()


def test_refresh_and_file_loads_share_raw_sales(spark):
    base, wh = data_dir("sf0.001"), _warehouse()
    lines = spark.read.parquet(io.table_path(base, "sales_feed_lines"))
    names = [r[0] for r in lines.select("file_name").distinct().orderBy("file_name").collect()]
    parts = [lines.where(lines.file_name.isin(names[i::2])) for i in (0, 1)]
    raw = lambda: spark.read.parquet(io.table_path(wh, "fact_daily_sales")).count()
    refreshed = io.read_fact(spark, base).count()
    for turn in (1, 2):  # the second refresh replaces the loaded rows, so all files load again
        jobs.ingest_star_schema(spark, base, wh, T)
        assert raw() == refreshed
        loaded = sum(jobs.load_sales_files(spark, part, wh, T).count() for part in parts)
        assert loaded > 0 and raw() == refreshed + loaded
        audit = spark.read.parquet(io.table_path(wh, jobs.FEED_AUDIT))
        assert audit.count() == turn * len(names)


def test_resume_ignores_markers_of_earlier_attempts(spark, monkeypatch):
    base, wh = data_dir("sf0.001"), _warehouse()
    jobs.sales_refresh(spark, base, wh, T).collect()
    changed = _warehouse()
    for name in ("dim_date", "dim_store", "dim_product"):
        spark.read.parquet(io.table_path(base, name)).write.parquet(io.table_path(changed, name))
    io.read_fact(spark, base).where("store_id > 1").write.parquet(io.table_path(changed, "fact_daily_sales"))
    with monkeypatch.context() as stop:
        stop.setattr(jobs, "key_versions", lambda raw: 1 / 0)  # stops the second run after its load
        with pytest.raises(ZeroDivisionError):
            jobs.sales_refresh(spark, changed, wh, T)
    resumed = jobs.sales_refresh(spark, changed, wh, T, resume=True).collect()
    assert resumed == jobs.sales_refresh(spark, changed, _warehouse(), T).collect()


def test_resume_after_a_stop_mid_run(spark):
    from datetime import date
    from decimal import Decimal
    from storepulse import schemas
    base, wh, fresh_wh = data_dir("sf0.001"), _warehouse(), _warehouse()
    jobs.ingest_star_schema(spark, base, wh, T)
    io.write_marker(spark, jobs._stage_marker(wh, T, "ingest"), {"stage": "ingest", "run_ts": T.isoformat()})
    # A half-written clean table left by the stopped attempt (made up for the test).
    spark.createDataFrame([(date(2025, 1, 1), 1, 1, 1, Decimal("1.00"), 1, T)], schemas.ddl(schemas.FACT)) \
        .write.parquet(io.table_path(wh, jobs.CLEAN))
    resumed = jobs.sales_refresh(spark, base, wh, T, resume=True).collect()
    assert resumed == jobs.sales_refresh(spark, base, fresh_wh, T).collect()
    clean = lambda w: sorted(map(tuple, spark.read.parquet(io.table_path(w, jobs.CLEAN)).collect()))
    assert clean(wh) == clean(fresh_wh)
    assert spark.read.parquet(io.table_path(wh, jobs.AUDIT)).count() == 4
