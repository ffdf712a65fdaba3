"""Upserts stopped while partitions are being replaced, then started again."""

import os
import shutil
import tempfile
from datetime import datetime

import pytest
from compare import data_dir, diff
from storepulse.operators import anomaly, dedup
from storepulse.plans import history, jobs
from storepulse.sources import tables as io
from storepulse.streaming import sales_stream

T = datetime(2025, 7, 1, 6, 0)


def _stop_midway(monkeypatch, table):
    """The next partition overwrite of ``table`` removes one old partition and then stops."""
    def stop(df, path, partition_by):
        if not path.endswith(f"{table}.parquet"):
            return replace(df, path, partition_by)
        old = sorted(name for name in os.listdir(path) if "=" in name)[5]
        shutil.rmtree(os.path.join(path, old))
        raise RuntimeError("stopped")

    replace = io.replace_partitions
    monkeypatch.setattr(io, "replace_partitions", stop)


def _halves(spark):
    fact = io.read_fact(spark, data_dir("sf0.001")).where("date >= '2025-06-10'")
    return fact, fact.where("product_id % 2 = 0"), fact.where("product_id % 2 = 1")


def test_stream_and_merge(spark, monkeypatch):
    fact, first, second = _halves(spark)
    expected = dedup.keep_latest(fact).collect()
    src, wh = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))
    first.coalesce(1).write.mode("append").parquet(src)
    sales_stream.stream_dedup(spark, src, wh)
    second.coalesce(1).write.mode("append").parquet(src)
    with monkeypatch.context() as patch:
        _stop_midway(patch, jobs.CLEAN)
        with pytest.raises(Exception, match="stopped"):
            sales_stream.stream_dedup(spark, src, wh)
    assert diff(sales_stream.stream_dedup(spark, src, wh).collect(), expected) == ""

    wh = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    jobs.store_clean(spark, first, wh, by_date=True)
    path = io.table_path(wh, jobs.CLEAN)
    with monkeypatch.context() as patch:
        _stop_midway(patch, jobs.CLEAN)
        with pytest.raises(RuntimeError, match="stopped"):
            jobs.merge_feed(spark, path, second)
    jobs.merge_feed(spark, path, second)
    assert diff(spark.read.parquet(path).select(*fact.columns).collect(), expected) == ""


def test_scores(spark, monkeypatch):
    fact, first, second = _halves(spark)
    calendar = io.read_dim_date(spark, data_dir("sf0.001"))
    wh = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    state = anomaly.anomaly_results(jobs.store_clean(spark, first, wh, by_date=True), calendar, T)
    io.replace_table(state, io.table_path(wh, jobs.SCORED), ["sale_date"])
    with monkeypatch.context() as patch:
        _stop_midway(patch, jobs.SCORED)
        with pytest.raises(RuntimeError, match="stopped"):
            history.refresh_scores(spark, second, calendar, wh, T)
    scores = history.refresh_scores(spark, second, calendar, wh, T)
    assert diff(scores.collect(), anomaly.anomaly_results(dedup.keep_latest(fact), calendar, T).collect()) == ""
