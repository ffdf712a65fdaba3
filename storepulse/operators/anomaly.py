"""Trailing-baseline anomaly scoring of daily sales series.

A day is compared with the mean of its own total and up to six preceding
totals of the same series (rows, not calendar days). Deviation and labels are
computed exactly on scaled integers and rounded once, half away from zero.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storepulse.functions.exact import WHOLE, div_half_away, scaled, unscale

SPIKE, DROP, NORMAL = "SPIKE", "DROP", "NORMAL"


def daily_totals(clean: DataFrame, calendar: DataFrame) -> DataFrame:
    """Total clean sales per calendar day: (date, weekday, daily_sales).

    Sales are summed per date first (partial aggregation, one row per date
    per task), then joined to the calendar, whose size is fixed. Dates the
    calendar lacks, and days without clean rows, give no row.
    """
    per_day = clean.groupBy("date").agg(F.sum("net_sales").alias("daily_sales"))
    days = calendar.select("date", "weekday")
    return (per_day.join(F.broadcast(days), "date")
            .select("date", "weekday", F.col("daily_sales").cast("decimal(38,2)").alias("daily_sales")))


def score_columns(value: Column, frame_sum: Column, frame_count: Column,
                  threshold=7, base_type="decimal(38,2)", dev_type="decimal(38,4)") -> dict:
    """Baseline, deviation and label columns for a value and its frame.

    baseline = S / n; deviation = (x - S/n) / (S/n) * 100 = 100 (n x - S) / S.
    Labels compare the exact deviation with the threshold (strictly).
    """
    x = scaled(value, 2)
    s = scaled(frame_sum, 2)
    n = frame_count.cast(WHOLE)
    baseline = unscale(div_half_away(s, n), 2, base_type)
    gap = x * n - s
    deviation = unscale(div_half_away((gap * F.lit(Decimal(10) ** 6)).cast(WHOLE), s), 4, dev_type)
    limit = F.abs(s) * F.lit(Decimal(str(threshold)))
    signed_gap = F.when(s < 0, -gap).otherwise(gap) * F.lit(100)
    label = (F.when((s != 0) & (signed_gap > limit), F.lit(SPIKE))
             .when((s != 0) & (signed_gap < -limit), F.lit(DROP))
             .otherwise(F.lit(NORMAL)))
    return {"rolling_7day": baseline, "pct_deviation": deviation, "anomaly_type": label}


def score_trailing(series: DataFrame, time_col: str, value_col: str, by=(), rows: int = 7,
                   threshold=7, base_type="decimal(38,2)", dev_type="decimal(38,4)") -> DataFrame:
    """Add rolling_7day, pct_deviation and anomaly_type to a daily series.

    ``by`` names the series columns; each series is ordered by ``time_col``
    and framed over the current and ``rows - 1`` preceding rows. Rows are one
    per series and day, so a window partition never exceeds the number of
    days, whatever the fact volume.
    """
    w = Window.partitionBy(*[F.col(c) for c in by]).orderBy(time_col).rowsBetween(-(rows - 1), 0)
    framed = (series.withColumn("_s", F.sum(value_col).over(w))
              .withColumn("_n", F.count(value_col).over(w)))
    cols = score_columns(F.col(value_col), F.col("_s"), F.col("_n"), threshold, base_type, dev_type)
    return framed.select(*series.columns, *[c.alias(k) for k, c in cols.items()])


def anomaly_results(clean: DataFrame, calendar: DataFrame, run_ts, threshold=7) -> DataFrame:
    """The stored anomaly table: one scored row per calendar day with sales."""
    days = daily_totals(clean, calendar)
    scored = score_trailing(days, "date", "daily_sales", threshold=threshold,
                            base_type="decimal(15,2)", dev_type="decimal(8,4)")
    return scored.select(
        F.lit(run_ts).cast("timestamp_ntz").alias("run_date"),
        F.col("date").alias("sale_date"), "weekday",
        F.col("daily_sales").cast("decimal(15,2)").alias("daily_sales"),
        "rolling_7day", "pct_deviation", "anomaly_type")


def anomaly_results_from_totals(days: DataFrame, run_ts, threshold=7) -> DataFrame:
    """Score a stored (date, weekday, daily_sales) series as the anomaly table."""
    scored = score_trailing(days, "date", "daily_sales", threshold=threshold,
                            base_type="decimal(15,2)", dev_type="decimal(8,4)")
    return scored.select(
        F.lit(run_ts).cast("timestamp_ntz").alias("run_date"),
        F.col("date").alias("sale_date"), "weekday",
        F.col("daily_sales").cast("decimal(15,2)").alias("daily_sales"),
        "rolling_7day", "pct_deviation", "anomaly_type")


def impact(scored: DataFrame) -> DataFrame:
    """Per non-NORMAL label: days and signed sales above or below baseline."""
    return (scored.where(F.col("anomaly_type") != NORMAL)
            .groupBy("anomaly_type")
            .agg(F.count(F.lit(1)).alias("days_count"),
                 F.sum(F.col("daily_sales") - F.col("rolling_7day")).alias("_impact"))
            .select("anomaly_type", "days_count",
                    F.round("_impact", 2).cast("decimal(38,2)").alias("impact")))


def headline(scored: DataFrame) -> DataFrame:
    """spike_days, drop_days, spike_impact and drop_impact in one row.

    A label that occurs on no day gives 0 days and 0.00 impact.
    """
    gap = F.col("daily_sales") - F.col("rolling_7day")
    zero = F.lit(Decimal("0.00")).cast("decimal(38,2)")
    return scored.agg(
        F.count_if(F.col("anomaly_type") == SPIKE).cast("bigint").alias("spike_days"),
        F.count_if(F.col("anomaly_type") == DROP).cast("bigint").alias("drop_days"),
        F.coalesce(F.sum(F.when(F.col("anomaly_type") == SPIKE, gap)).cast("decimal(38,2)"), zero)
        .alias("spike_impact"),
        F.coalesce(F.sum(F.when(F.col("anomaly_type") == DROP, gap)).cast("decimal(38,2)"), zero)
        .alias("drop_impact"))


def threshold_sweep(days: DataFrame, frames=(7, 14, 28), thresholds=tuple(range(1, 16))) -> DataFrame:
    """Flagged days and their impact for every frame length and threshold (whole percentages).

    ``days`` are daily totals. Each day is scored once per frame length, by how many of the
    thresholds its deviation passes. A day passes all lower thresholds too, so sums that run from
    the highest threshold down answer all of them.
    """
    ordered = Window.orderBy("date")
    value = F.col("daily_sales")
    over = lambda rows: ordered.rowsBetween(-(rows - 1), 0)
    framed = days.select("daily_sales", F.array(*[
        F.struct(F.lit(rows).alias("frame_rows"), F.sum(value).over(over(rows)).alias("s"),
                 F.count(value).over(over(rows)).alias("n")) for rows in frames]).alias("f")).select(
        value, F.inline("f"))
    x, s, n = scaled(value, 2), scaled(F.col("s"), 2), F.col("n").cast(WHOLE)
    gap = F.when(s == 0, F.lit(0)).when(s < 0, s - x * n).otherwise(x * n - s) * 100
    limits = F.array(*[F.lit(t).cast(WHOLE) for t in sorted(thresholds)])
    scored = framed.select(
        "frame_rows", (gap > 0).alias("up"),
        F.size(F.filter(limits, lambda t: F.abs(gap) > F.abs(s) * t)).alias("passed"),
        (value - unscale(div_half_away(s, n), 2, "decimal(15,2)")).cast("decimal(38,2)").alias("gap"))
    either = lambda up, column: F.coalesce(F.sum(F.when(F.col("up") == up, column)), F.lit(0))
    counts = scored.where("passed > 0").groupBy("frame_rows", "passed").agg(
        either(True, F.lit(1)).alias("spike_days"), either(False, F.lit(1)).alias("drop_days"),
        either(True, F.col("gap")).alias("spike_impact"), either(False, F.col("gap")).alias("drop_impact"))
    settings = days.sparkSession.createDataFrame(
        [(f, i + 1, t) for f in frames for i, t in enumerate(sorted(thresholds))], "frame_rows int, passed int, threshold int")
    down = Window.partitionBy("frame_rows").orderBy(F.desc("passed"))
    total = lambda c, kind: F.coalesce(F.sum(c).over(down), F.lit(0)).cast(kind).alias(c)
    return settings.join(counts, ["frame_rows", "passed"], "left").select(
        "frame_rows", "threshold", total("spike_days", "bigint"), total("drop_days", "bigint"),
        total("spike_impact", "decimal(38,2)"), total("drop_impact", "decimal(38,2)"))


def flagged(scored: DataFrame) -> DataFrame:
    """Days labelled SPIKE or DROP, in date order, without the run time."""
    return (scored.where(F.col("anomaly_type") != NORMAL)
            .select("sale_date", "weekday", "daily_sales", "rolling_7day", "pct_deviation",
                    "anomaly_type")
            .orderBy("sale_date"))


def weekday_profile(scored: DataFrame) -> DataFrame:
    """Scored, spike and drop days per weekday, with the mean deviation."""
    dev_units = scaled(F.col("pct_deviation"), 4)
    agg = scored.groupBy("weekday").agg(
        F.count(F.lit(1)).alias("days"),
        F.count_if(F.col("anomaly_type") == SPIKE).cast("bigint").alias("spike_days"),
        F.count_if(F.col("anomaly_type") == DROP).cast("bigint").alias("drop_days"),
        F.sum(dev_units).alias("_dev_sum"),
        F.count("pct_deviation").alias("_dev_n"))
    mean = unscale(div_half_away(F.col("_dev_sum").cast(WHOLE), F.col("_dev_n").cast(WHOLE)),
                   4, "decimal(12,4)")
    return agg.select("weekday", "days", "spike_days", "drop_days", mean.alias("mean_deviation"))


def timeline(scored: DataFrame) -> DataFrame:
    """Scored days in date order with the dashboard's field names."""
    return (scored.select(F.date_format("sale_date", "yyyy-MM-dd").alias("date"), "weekday",
                          F.col("daily_sales").alias("sales"),
                          F.col("rolling_7day").alias("rolling"),
                          F.col("pct_deviation").alias("dev"),
                          F.col("anomaly_type").alias("type"))
            .orderBy("date"))


def score_by(clean_joined: DataFrame, series_col: str, out_name: str, threshold=7) -> DataFrame:
    """Per-series scoring: one series per value of ``series_col``.

    Input rows must already carry ``date`` and ``net_sales``; totals are per
    (series, date) and each series is framed on its own rows.
    """
    per_day = (clean_joined.groupBy(series_col, "date")
               .agg(F.sum("net_sales").cast("decimal(38,2)").alias("daily_sales")))
    scored = score_trailing(per_day, "date", "daily_sales", by=(series_col,), threshold=threshold)
    return scored.select(F.col(series_col).alias(out_name), F.col("date").alias("sale_date"),
                         "daily_sales", "rolling_7day", "pct_deviation", "anomaly_type")


def calendar_frame_scores(clean: DataFrame, calendar: DataFrame, days: int = 7,
                          threshold=7) -> DataFrame:
    """Score against the last seven calendar days, missing sales as zero.

    The series is every calendar date between the first and last date with
    joined sales; the frame is a RANGE over day numbers, so it covers
    calendar days, not rows.
    """
    totals = daily_totals(clean, calendar)
    whole = Window.partitionBy()
    has_sales = F.col("_has")
    series = (calendar.select("date", "weekday")
              .join(totals.select("date", "daily_sales", F.lit(True).alias("_has")), "date", "left")
              .withColumn("_lo", F.min(F.when(has_sales, F.col("date"))).over(whole))
              .withColumn("_hi", F.max(F.when(has_sales, F.col("date"))).over(whole))
              .where((F.col("date") >= F.col("_lo")) & (F.col("date") <= F.col("_hi")))
              .select("date", "weekday",
                      F.coalesce("daily_sales", F.lit(Decimal("0.00"))).cast("decimal(38,2)")
                      .alias("daily_sales"),
                      F.unix_date("date").alias("_day")))
    w = Window.orderBy("_day").rangeBetween(-(days - 1), 0)
    framed = (series.withColumn("_s", F.sum("daily_sales").over(w))
              .withColumn("_n", F.count("daily_sales").over(w)))
    cols = score_columns(F.col("daily_sales"), F.col("_s"), F.col("_n"), threshold,
                         "decimal(15,2)", "decimal(8,4)")
    return framed.select(F.col("date").alias("sale_date"), "weekday",
                         F.col("daily_sales").cast("decimal(15,2)").alias("daily_sales"),
                         *[c.alias(k) for k, c in cols.items()])


def streaks(series_scores: DataFrame, series_col: str) -> DataFrame:
    """Runs of consecutive scored rows with the same SPIKE or DROP label.

    Rows are consecutive within a series' own scored days (rows, not
    calendar days). Islands are found by the difference of two row numbers
    (within the series, and within the series and label); windows are per
    series, bounded by its days.
    """
    by_series = Window.partitionBy(series_col).orderBy("sale_date")
    by_label = Window.partitionBy(series_col, "anomaly_type").orderBy("sale_date")
    marked = series_scores.withColumn("_island", F.row_number().over(by_series) - F.row_number().over(by_label))
    flagged_rows = marked.where(F.col("anomaly_type") != NORMAL)
    return (flagged_rows.groupBy(series_col, "anomaly_type", "_island")
            .agg(F.min("sale_date").alias("start_date"), F.max("sale_date").alias("end_date"),
                 F.count(F.lit(1)).alias("days"),
                 F.sum(F.col("daily_sales") - F.col("rolling_7day")).cast("decimal(38,2)").alias("gap_sales"))
            .drop("_island"))
