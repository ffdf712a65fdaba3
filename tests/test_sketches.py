"""Approximate sketches against exact brute-force values."""

import math

from pyspark.sql import functions as F

from compare import data_dir
from storepulse.operators import approx, dedup, quality
from storepulse.sources import tables as io


def test_reach_and_duplicate_rate_within_two_percent(spark):
    fact = io.read_fact(spark, data_dir("odd"))
    exact = {r.store_id: r.n for r in fact.groupBy("store_id").agg(F.count_distinct("product_id").alias("n")).collect()}
    for r in approx.store_product_reach(fact).collect():
        assert abs(r.approx_products - exact[r.store_id]) <= 0.02 * exact[r.store_id]
    keys = fact.select("date", "store_id", "product_id").distinct().count()
    est = quality.approx_duplicate_rate(fact).first()
    assert abs(est.approx_distinct_keys - keys) <= 0.02 * keys


def test_quantiles_are_values_with_rank_bound(spark):
    clean = dedup.keep_latest(io.read_fact(spark, data_dir("sf0.01")))
    per_day = (clean.where(F.col("date").isNotNull()).groupBy("store_id", "date")
               .agg(F.sum("net_sales").alias("s")).where(F.col("s").isNotNull()))
    values = {}
    for r in per_day.collect():
        values.setdefault(r.store_id, []).append(r.s)
    for r in approx.store_day_quantiles(clean).collect():
        v = sorted(values[r.store_id])
        assert r.days == len(v)
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * len(v))
            ranks = [i + 1 for i, x in enumerate(v) if x == got]
            assert ranks and min(abs(k - target) for k in ranks) <= math.ceil(0.01 * len(v))


def test_top_products_bounds(spark):
    clean = dedup.keep_latest(io.read_fact(spark, data_dir("sf0.01")))
    exact = {r.product_id: r.u or 0 for r in clean.where(F.col("product_id").isNotNull())
             .groupBy("product_id").agg(F.sum("units_sold").alias("u")).collect()}
    n = sum(exact.values())
    k = 20
    top = approx.top_items(clean, "product_id", "units_sold", k, counters=50).collect()
    kth = sorted(exact.values(), reverse=True)[k - 1]
    got = {r.product_id for r in top}
    assert len(top) == k
    for r in top:
        assert abs(r.approx_units - exact[r.product_id]) <= 0.02 * n
    for p, u in exact.items():
        if u > kth + 0.04 * n:
            assert p in got


def test_load_delay_profile_against_exact_delays(spark):
    import datetime as dt
    fact = io.read_fact(spark, data_dir("odd"))
    delays = {}
    timed = fact.where(F.col("date").isNotNull() & F.col("load_timestamp").isNotNull())
    for r in timed.select("store_id", "date", "load_timestamp").collect():
        end = dt.datetime.combine(r.date + dt.timedelta(days=1), dt.time())
        delays.setdefault(r.store_id, []).append((r.load_timestamp - end).total_seconds() / 3600)
    for r in approx.load_delay_profile(fact).collect():
        v = sorted(delays[r.store_id])
        assert r.rows == len(v)
        assert abs(r.max_delay_hours - v[-1]) < 1e-6
        assert abs(r.after_run_pct - 100 * sum(x > 6 for x in v) / len(v)) < 1e-9
        for q, got in ((0.5, r.p50_hours), (0.9, r.p90_hours), (0.99, r.p99_hours)):
            target = math.ceil(q * len(v))
            ranks = [i + 1 for i, x in enumerate(v) if abs(x - got) < 1e-6]
            assert ranks and min(abs(k - target) for k in ranks) <= math.ceil(0.01 * len(v))


def test_top_products_with_negative_units(spark):
    # Made-up rows for the test: item 3 has returns that cut its total.
    rows = [(1, 10)] * 30 + [(2, 10)] * 20 + [(3, 10)] * 25 + [(3, -10)] * 10 + [(4, 1)] * 5
    df = spark.createDataFrame(rows, "product_id bigint, units_sold bigint").repartition(3)
    top = approx.top_items(df, "product_id", "units_sold", 3, counters=3).collect()
    assert [r.product_id for r in top][:2] == [1, 2]
    est = {r.product_id: r.approx_units for r in top}
    assert est.get(3, 150) <= 150
