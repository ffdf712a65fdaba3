"""Anomaly scores over time: category drivers of flagged days, incremental
refresh after late rows, and replay of what each daily run reported.
"""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storepulse import schemas
from storepulse.functions.exact import WHOLE, div_half_away, scaled, unscale
from storepulse.operators import anomaly, dedup, reports
from storepulse.plans import jobs
from storepulse.plans.upserts import on_dates, upsert_latest
from storepulse.sources import tables as io

FRAME = 7


def spike_drivers(clean: DataFrame, calendar: DataFrame, products: DataFrame, scored: DataFrame) -> DataFrame:
    """Rank categories by how far each flagged day moved from their baseline.

    Scored days get a running index; each (category, day) total is fanned
    out to the at most seven flagged days whose frame holds it (a bounded
    range join), and frame sums are aggregated per flagged day and category.
    """
    days = scored.select("sale_date", "anomaly_type",
                         F.row_number().over(Window.orderBy("sale_date")).alias("i"))
    per_product = clean.groupBy("product_id", "date").agg(F.sum("net_sales").alias("_s"))
    per_cat = (per_product.join(products.select("product_id", "category"), "product_id")
               .groupBy("category", "date").agg(F.sum("_s").alias("sales"))
               .join(days.select(F.col("sale_date").alias("date"), "i"), "date"))
    fanned = per_cat.select("category", "sales", "i",
                            F.explode(F.sequence(F.col("i"), F.col("i") + (FRAME - 1))).alias("j"))
    flagged = days.where(F.col("anomaly_type") != anomaly.NORMAL).select(
        F.col("i").alias("j"), "sale_date", "anomaly_type")
    framed = fanned.join(flagged, "j").groupBy("sale_date", "anomaly_type", "j", "category").agg(
        F.sum("sales").alias("frame_sum"),
        F.sum(F.when(F.col("i") == F.col("j"), F.col("sales"))).alias("day_sum"),
        F.max(F.col("i") == F.col("j")).alias("on_day"))
    frame_days = F.least(F.col("j"), F.lit(FRAME)).cast(WHOLE)
    baseline = unscale(div_half_away(scaled(F.col("frame_sum"), 2), frame_days), 2, "decimal(38,2)")
    day_sales = F.when(F.col("on_day"), F.col("day_sum")).otherwise(F.lit(Decimal("0.00")))
    out = framed.select("sale_date", "anomaly_type", F.col("category").alias("cat"),
                        F.coalesce(day_sales, F.lit(Decimal("0.00"))).cast("decimal(38,2)").alias("day_sales"),
                        baseline.alias("baseline"))
    out = out.withColumn("contribution", (F.col("day_sales") - F.col("baseline")).cast("decimal(38,2)"))
    rank = Window.partitionBy("sale_date").orderBy(F.desc_nulls_last(F.abs("contribution")),
                                                   F.asc_nulls_first("cat"))
    return out.withColumn("rank", F.row_number().over(rank).cast("int"))


def incremental_refresh(spark: SparkSession, raw: DataFrame, calendar: DataFrame, warehouse: str,
                        cut: datetime, state_ts: datetime, run_ts: datetime) -> DataFrame:
    """Build clean and scored tables as of ``cut`` with run time ``state_ts``, then add the rows loaded later."""
    loaded = F.col("load_timestamp").isNotNull() & (F.col("load_timestamp") <= F.lit(cut))
    clean = jobs.store_clean(spark, raw.where(loaded), warehouse, by_date=True)
    scores_path = io.table_path(warehouse, jobs.SCORED)
    state = io.conform(anomaly.anomaly_results(clean, calendar, state_ts), schemas.ANOMALY)
    io.replace_table(state, scores_path, ["sale_date"])

    return refresh_scores(spark, raw.where(~loaded), calendar, warehouse, run_ts)


def rescored(stored: DataFrame, fresh: DataFrame, dates: list, run_ts: datetime) -> DataFrame:
    """The anomaly table after the totals of ``dates`` changed to ``fresh``.

    Days whose figures and label stay the same keep their run time; the others get ``run_ts``.
    """
    columns = [c for c, _ in schemas.ANOMALY]
    known = [d for d in dates if d is not None]
    kept = (stored.where(~F.col("sale_date").isin(known) if known else F.lit(True))
            .select(F.col("sale_date").alias("date"), "weekday", "daily_sales"))
    series = kept.unionByName(fresh.select("date", "weekday", F.col("daily_sales").cast("decimal(15,2)")))
    scores = io.conform(anomaly.anomaly_results_from_totals(series, run_ts), schemas.ANOMALY)
    before = stored.select("sale_date", F.struct(*columns[2:]).alias("_before"), F.col("run_date").alias("_run_date"))
    same = F.struct(*columns[2:]).eqNullSafe(F.col("_before"))
    return (scores.join(before, "sale_date", "left")
            .withColumn("run_date", F.when(same, F.col("_run_date")).otherwise(F.col("run_date"))).select(*columns))


def refresh_scores(spark: SparkSession, new_rows: DataFrame, calendar: DataFrame, warehouse: str,
                   run_ts: datetime) -> DataFrame:
    """Bring the stored clean and anomaly tables up to date with new raw rows.

    New rows are upserted into the touched date partitions of the clean
    table; only those days' totals are recomputed, the day series (one row
    per day) is rescored, and only days whose values changed are rewritten.
    After a stop, call it again with the same rows.
    """
    scores_path = io.table_path(warehouse, jobs.SCORED)
    io.finish_replace(spark, scores_path)
    dates = upsert_latest(spark, io.table_path(warehouse, jobs.CLEAN), new_rows)
    stored = spark.read.parquet(scores_path).select(*[c for c, _ in schemas.ANOMALY])
    clean = spark.read.parquet(io.table_path(warehouse, jobs.CLEAN))
    fresh = anomaly.daily_totals(clean.where(on_dates([d for d in dates if d is not None])), calendar)
    # A day that kept its row is equal to the stored one in every column.
    changed = rescored(stored, fresh, dates, run_ts).exceptAll(stored)
    io.replace_safely(changed, scores_path, ["sale_date"])
    return spark.read.parquet(scores_path).select(*[c for c, _ in schemas.ANOMALY])


def run_day(ts, run_hour: int) -> F.Column:
    """First daily run (a date D, run at D + 1 day + run_hour) that sees ``ts``."""
    shifted = ts - F.expr(f"INTERVAL {24 + run_hour} HOURS") - F.expr("INTERVAL 1 MICROSECOND")
    return F.date_add(F.to_date(shifted), 1)


def point_in_time(raw: DataFrame, calendar: DataFrame, run_hour: int = 6,
                  final_run_ts: datetime | None = None) -> DataFrame:
    """What each daily run reported for its own day, against the final picture.

    The run for date D sees rows loaded by D + 1 day + ``run_hour``. Per key,
    the winning version of each run day becomes a delta on its sale day;
    running sums of those deltas give every day's total as of any run. For
    each run only days that can be in its seven-row frame are considered: a
    day stays a candidate from its first visible run until the run by which
    seven later days are visible, an exact bound found with a window.
    """
    seen = raw.where(F.col("load_timestamp").isNotNull()).withColumn("r", run_day(F.col("load_timestamp"), run_hour))
    others = [c for c in raw.columns if c not in schemas.BUSINESS_KEY and c not in schemas.VERSION_ORDER]
    per_run = seen.groupBy(*schemas.BUSINESS_KEY, "r").agg(
        dedup.latest_version(schemas.VERSION_ORDER, others).alias("_w"))
    key_w = Window.partitionBy(*schemas.BUSINESS_KEY).orderBy("r")
    net = F.col("_w.net_sales")
    prev = F.lag(net).over(key_w)
    first = F.lag("r").over(key_w).isNull()
    deltas = per_run.select(
        "date", "r",
        (F.coalesce(net, F.lit(Decimal(0))) - F.coalesce(prev, F.lit(Decimal(0)))).alias("d_sum"),
        (net.isNotNull().cast("int") - F.when(first, 0).otherwise(prev.isNotNull().cast("int"))).alias("d_nn"))
    cal_dates = calendar.select("date")
    events = (deltas.groupBy("date", "r").agg(F.sum("d_sum").alias("d_sum"), F.sum("d_nn").alias("d_nn"))
              .join(F.broadcast(cal_dates), "date"))

    last_run = calendar.agg(F.max("date").alias("last"))
    visible = (events.groupBy("date").agg(F.min("r").alias("v"))
               .withColumn("m", F.greatest("date", "v")))
    nxt = Window.orderBy("date").rowsBetween(1, FRAME)
    visible = (visible.withColumn("_u", F.max("m").over(nxt))
               .withColumn("_later", F.count("m").over(nxt)))
    visible = reports.with_scalars(visible, last_run)
    upper = F.when(F.col("_later") >= FRAME, F.col("_u")).otherwise(F.greatest("last", "m"))
    runs = F.when(upper >= F.col("m"), F.sequence("m", upper)).otherwise(F.array().cast("array<date>"))
    candidates = visible.select("date", F.explode(runs).alias("r"))
    candidates = candidates.join(F.broadcast(cal_dates.select(F.col("date").alias("r"))), "r")

    stacked = (events.select("date", "r", "d_sum", "d_nn", F.lit(0).alias("kind"))
               .unionByName(candidates.select("date", "r", F.lit(None).cast(events.schema["d_sum"].dataType)
                                              .alias("d_sum"), F.lit(None).cast("bigint").alias("d_nn"),
                                              F.lit(1).alias("kind"))))
    run_w = Window.partitionBy("date").orderBy("r", "kind").rowsBetween(Window.unboundedPreceding, 0)
    asof = (stacked.withColumn("total", F.sum("d_sum").over(run_w))
            .withColumn("nn", F.sum("d_nn").over(run_w))
            .where(F.col("kind") == 1)
            .select("date", "r", F.when(F.col("nn") > 0, F.col("total")).cast("decimal(15,2)").alias("x")))
    frame_w = Window.partitionBy("r").orderBy(F.desc("date"))
    framed = (asof.withColumn("_k", F.row_number().over(frame_w)).where(F.col("_k") <= FRAME)
              .groupBy("r").agg(F.max("date").alias("top"), F.sum("x").alias("s"), F.count("x").alias("n"),
                                F.max(F.when(F.col("date") == F.col("r"), F.col("x"))).alias("x")))
    framed = framed.where(F.col("top") == F.col("r"))
    cols = anomaly.score_columns(F.col("x"), F.col("s"), F.col("n"), base_type="decimal(15,2)",
                                 dev_type="decimal(8,4)")
    reported = framed.select(F.col("r").alias("sale_date"), F.col("x").alias("reported_sales"),
                             cols["anomaly_type"].alias("reported_type"))
    final = anomaly.anomaly_results(dedup.keep_latest(raw), calendar, final_run_ts or datetime(1970, 1, 1))
    final = final.select("sale_date", F.col("daily_sales").alias("final_sales"),
                         F.col("anomaly_type").alias("final_type"))
    return (reported.join(final, "sale_date", "full")
            .select("sale_date", "reported_sales", "reported_type", "final_sales", "final_type",
                    (~F.col("reported_type").eqNullSafe(F.col("final_type"))).alias("changed")))


def flagged_day_breadth(scored: DataFrame, store_scores: DataFrame, category_scores: DataFrame) -> DataFrame:
    """How widely each SPIKE or DROP day moved across stores and categories.

    Per flagged day: series scored that day in each breakdown, and how many
    carry the same label as the day or the opposite one. Series scores are
    reduced per day first, so the join sees one row per day and breakdown.
    """
    opposite = F.when(F.col("anomaly_type") == anomaly.SPIKE, F.lit(anomaly.DROP)).otherwise(F.lit(anomaly.SPIKE))
    days = scored.where(F.col("anomaly_type") != anomaly.NORMAL).select(
        "sale_date", "anomaly_type", opposite.alias("_opposite"))

    def per_day(series: DataFrame, prefix: str) -> DataFrame:
        return series.groupBy("sale_date").agg(
            F.count(F.lit(1)).alias(f"{prefix}_scored"),
            F.count_if(F.col("anomaly_type") == anomaly.SPIKE).alias(f"_{prefix}_spike"),
            F.count_if(F.col("anomaly_type") == anomaly.DROP).alias(f"_{prefix}_drop"))

    joined = (days.join(per_day(store_scores, "stores"), "sale_date", "left")
              .join(per_day(category_scores, "categories"), "sale_date", "left"))

    def counts(prefix):
        spike, drop = F.coalesce(F.col(f"_{prefix}_spike"), F.lit(0)), F.coalesce(F.col(f"_{prefix}_drop"), F.lit(0))
        same = F.when(F.col("anomaly_type") == anomaly.SPIKE, spike).otherwise(drop)
        other = F.when(F.col("anomaly_type") == anomaly.SPIKE, drop).otherwise(spike)
        return [F.coalesce(F.col(f"{prefix}_scored"), F.lit(0)).cast("bigint").alias(f"{prefix}_scored"),
                same.cast("bigint").alias(f"{prefix}_same"), other.cast("bigint").alias(f"{prefix}_opposite")]

    return joined.select("sale_date", "anomaly_type", *counts("stores"), *counts("categories"))


def late_load_impact(replay: DataFrame) -> DataFrame:
    """Per month of sale days: how much later loads revised what runs reported.

    ``replay`` is the output of :func:`point_in_time`. days: days with a
    final score; relabelled: days whose label changed; unreported: days the
    daily run had no row for; revised_sales: final minus reported totals
    over days with both; abs_revised_sales: the same in absolute value.
    """
    both = F.col("reported_sales").isNotNull() & F.col("final_sales").isNotNull()
    delta = F.col("final_sales") - F.col("reported_sales")
    zero = F.lit(Decimal("0.00"))
    return (replay.where(F.col("final_type").isNotNull())
            .groupBy(F.date_format("sale_date", "yyyy-MM").alias("month"))
            .agg(F.count(F.lit(1)).alias("days"),
                 F.count_if(F.col("changed")).cast("bigint").alias("relabelled"),
                 F.count_if(F.col("reported_type").isNull()).cast("bigint").alias("unreported"),
                 F.coalesce(F.sum(F.when(both, delta)), zero).cast("decimal(38,2)").alias("revised_sales"),
                 F.coalesce(F.sum(F.when(both, F.abs(delta))), zero).cast("decimal(38,2)")
                 .alias("abs_revised_sales")))
