"""Approximate sketches for reporting at scale.

- distinct products per store: HyperLogLog++ (``approx_count_distinct``)
- daily-sales quantiles per store: Greenwald-Khanna (``percentile_approx``)
- top products by units: mergeable Misra-Gries summaries

Each keeps a fixed-size summary per task and per group, so the shuffle
carries summaries, not rows.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MONEY = "decimal(38,2)"


def store_product_reach(raw: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Raw rows and estimated distinct products per store (null store one group)."""
    return raw.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("product_id", rsd).cast("double").alias("approx_products"))


def store_day_quantiles(clean: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Days and approximate p50, p90, p99 of each store's daily sales.

    Rank error is at most days / accuracy; every returned value is one of
    the store's daily totals.
    """
    per_day = (clean.where(F.col("date").isNotNull()).groupBy("store_id", "date")
               .agg(F.sum("net_sales").alias("sales")).where(F.col("sales").isNotNull()))
    q = F.percentile_approx("sales", [0.5, 0.9, 0.99], accuracy)
    agg = per_day.groupBy("store_id").agg(F.count(F.lit(1)).alias("days"), q.alias("_q"))
    return agg.select("store_id", "days", *[F.col("_q")[i].cast(MONEY).alias(n)
                                            for i, n in enumerate(("p50", "p90", "p99"))])


def _misra_gries(counters: int):
    """Per-partition Misra-Gries summary over (item, weight) batches.

    Exact per-item sums are folded batch by batch; whenever more than
    ``counters`` items are held, the (counters+1)-th largest count is taken
    from every item and non-positive items are dropped. The total taken is
    emitted with the summary, bounding the error of any estimate.
    """
    def summarise(batches):
        held = pd.Series(dtype="float64")
        taken = 0.0
        for pdf in batches:
            part = pdf.dropna(subset=["item"]).groupby("item")["weight"].sum()
            held = held.add(part, fill_value=0.0)
            if len(held) > counters:
                cut = float(held.nlargest(counters + 1).iloc[-1])
                held = held - cut
                held = held[held > 0]
                taken += cut
        out = pd.DataFrame({"item": held.index.astype("int64"), "count": held.values.astype("float64")})
        out["taken"] = taken
        yield out
    return summarise


def top_items(rows: DataFrame, item: str, weight: str, k: int = 100, counters: int = 2000) -> DataFrame:
    """The ``k`` heaviest items with estimates within total/(counters+1).

    Partition summaries are merged by summing counts per item; each
    estimate undercounts by at most the sum of amounts taken, which is at
    most the total non-negative weight / (counters + 1). Negative weights
    (returns, rare) are summed exactly per item and added to the estimates.
    """
    pairs = rows.select(F.col(item).cast("bigint").alias("item"),
                        F.coalesce(F.col(weight), F.lit(0)).cast("double").alias("weight"))
    positive = pairs.where((F.col("weight") >= 0) & F.col("item").isNotNull())
    summaries = positive.mapInPandas(_misra_gries(counters), "item bigint, count double, taken double")
    negative = (pairs.where((F.col("weight") < 0) & F.col("item").isNotNull())
                .groupBy("item").agg(F.sum("weight").alias("count")))
    merged = (summaries.select("item", "count").unionByName(negative)
              .groupBy("item").agg(F.sum("count").alias("estimate")))
    order = Window.orderBy(F.desc("estimate"), F.asc("item"))
    return (merged.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select(F.col("rank").cast("int"), F.col("item").alias(item),
                    F.round("estimate").cast("bigint").alias("approx_units")))


def load_delay_profile(raw: DataFrame, run_hour: int = 6, accuracy: int = 10000) -> DataFrame:
    """Per store: how long after the end of the sale day its rows load.

    delay_hours = hours from the end of the sale day (midnight) to the
    load time, over raw rows with a date and a load time. Exact: rows,
    share loaded after the daily run (``run_hour`` on the next day) and
    the largest delay; approximate: p50, p90 and p99 (rank error at most
    rows / accuracy; values are actual delays).
    """
    timed = raw.where(F.col("date").isNotNull() & F.col("load_timestamp").isNotNull())
    day_end = F.to_timestamp_ntz(F.date_add("date", 1).cast("string"))
    delay = ((F.unix_micros(F.col("load_timestamp").cast("timestamp_ltz"))
              - F.unix_micros(day_end.cast("timestamp_ltz"))) / 3.6e9).alias("delay_hours")
    rows = timed.select("store_id", delay)
    q = F.percentile_approx("delay_hours", [0.5, 0.9, 0.99], accuracy)
    agg = rows.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg((F.col("delay_hours") > run_hour).cast("double")).alias("_after"),
        F.max("delay_hours").alias("max_delay_hours"), q.alias("_q"))
    return agg.select("store_id", "rows", (F.col("_after") * 100).alias("after_run_pct"),
                      F.col("_q")[0].alias("p50_hours"), F.col("_q")[1].alias("p90_hours"),
                      F.col("_q")[2].alias("p99_hours"), "max_delay_hours")
