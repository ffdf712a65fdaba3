"""Seasonal expectations of daily sales: learned baselines and forecasts.

Both work on daily series (one row per series and day), so their windows
and per-weekday aggregates are bounded by the calendar, not by sales volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storepulse.operators.anomaly import DROP, NORMAL, SPIKE
from storepulse.operators.reports import with_scalars

LEVEL_ROWS = 28


def _ratio(num, den):
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def learned_baseline(days: DataFrame, threshold: float = 7.0, level_rows: int = LEVEL_ROWS) -> DataFrame:
    """Label days against weekday and week-of-year effects on a trailing level.

    ``days`` is (date, weekday, daily_sales). Factors are learned from the
    whole history: a weekday factor is the mean ratio of a day to its
    centred 28-row mean, and a season factor (ISO week of year) the mean
    ratio left after the weekday effect. The expectation multiplies both
    factors onto the mean of the previous 28 deseasonalised days, so a day
    never damps its own deviation.
    """
    s = days.select("date", "weekday", F.col("daily_sales").cast("double").alias("y"),
                    F.weekofyear("date").alias("woy"))
    half = level_rows // 2
    centred = Window.orderBy("date").rowsBetween(-half, half - 1)
    s = s.withColumn("_wd_ratio", _ratio(F.col("y"), F.avg("y").over(centred)))
    s = s.withColumn("weekday_factor", F.avg("_wd_ratio").over(Window.partitionBy("weekday")))
    s = s.withColumn("weekday_factor", F.col("weekday_factor") / F.avg("weekday_factor").over(Window.partitionBy()))
    s = s.withColumn("_dw", _ratio(F.col("y"), F.col("weekday_factor")))
    s = s.withColumn("_season_ratio", _ratio(F.col("_dw"), F.avg("_dw").over(centred)))
    s = s.withColumn("season_factor", F.coalesce(F.avg("_season_ratio").over(Window.partitionBy("woy")), F.lit(1.0)))
    factor = F.col("weekday_factor") * F.col("season_factor")
    s = s.withColumn("_ds", _ratio(F.col("y"), factor))
    trailing = Window.orderBy("date").rowsBetween(-level_rows, -1)
    s = s.withColumn("expected_sales", F.avg("_ds").over(trailing) * factor)
    dev = _ratio((F.col("y") - F.col("expected_sales")) * 100, F.col("expected_sales"))
    label = (F.when(dev > threshold, F.lit(SPIKE)).when(dev < -threshold, F.lit(DROP)).otherwise(F.lit(NORMAL)))
    return s.select(F.col("date").alias("sale_date"), "weekday", F.col("y").alias("daily_sales"),
                    F.round("expected_sales", 2).alias("expected_sales"),
                    F.round("weekday_factor", 6).alias("weekday_factor"),
                    F.round("season_factor", 6).alias("season_factor"),
                    F.round(dev, 4).alias("pct_deviation"), label.alias("anomaly_type"))


def daily_series(clean: DataFrame) -> DataFrame:
    """(series, store_id, date, sales): the whole business and every store."""
    dated = clean.where(F.col("date").isNotNull())
    per_store = dated.groupBy("store_id", "date").agg(F.sum("net_sales").alias("sales"))
    overall = per_store.groupBy("date").agg(F.sum("sales").alias("sales"))
    return (overall.select(F.lit("overall").alias("series"), F.lit(None).cast("bigint").alias("store_id"),
                           "date", "sales")
            .unionByName(per_store.select(F.lit("store").alias("series"), "store_id", "date", "sales")))


def forecast(series: DataFrame, horizon: int = 28, level_days: int = LEVEL_ROWS) -> DataFrame:
    """Daily forecasts for ``horizon`` days after the last day of all series.

    Forecast = recent level (mean of the last ``level_days`` calendar days)
    times the weekday's share of the series' whole history, relative to an
    even share. Days without sales count as zero. Series without sales among
    the level days are inactive and get no forecast.
    """
    keys = ["series", "store_id"]
    s = with_scalars(series, series.agg(F.max("date").alias("_last")))
    sales = F.coalesce(F.sum("sales").cast("double"), F.lit(0.0))
    level = (s.where(F.datediff("_last", "date") < level_days).groupBy(*keys, "_last")
             .agg((sales / level_days).alias("level")))
    per_day = s.groupBy(*keys, F.dayofweek("date").alias("_dow")).agg(sales.alias("_sales"))
    total = F.sum("_sales").over(Window.partitionBy(*keys))
    profile = per_day.select(F.col("series").alias("_p_series"), F.col("store_id").alias("_p_store"),
                             F.col("_dow").alias("_p_dow"), _ratio(F.col("_sales") * 7, total).alias("weekday_factor"))
    ahead = level.select(*keys, "level", F.explode(F.sequence(F.date_add("_last", 1),
                                                              F.date_add("_last", horizon))).alias("forecast_date"))
    cond = ((F.col("series") == F.col("_p_series")) & F.col("store_id").eqNullSafe(F.col("_p_store"))
            & (F.dayofweek("forecast_date") == F.col("_p_dow")))
    factor = F.coalesce(F.col("weekday_factor"), F.lit(1.0))
    return ahead.join(profile, cond, "left").select(
        "series", "store_id", "forecast_date", F.date_format("forecast_date", "EEEE").alias("weekday"),
        F.round(F.col("level") * factor, 2).cast("decimal(38,2)").alias("forecast_sales"))


def backtest(series: DataFrame, horizon: int = 28, origins: int = 8, step_days: int = 7,
             level_days: int = LEVEL_ROWS) -> DataFrame:
    """Rolling-origin accuracy of :func:`forecast`, per series and horizon day.

    Origins lie ``step_days`` apart, the latest ``horizon`` days before a
    series' last day, so every forecast has actuals. Each daily row is
    fanned out to the origins that it precedes (at most
    ``origins`` copies), level and weekday profile are aggregated per
    origin, and forecasts are joined to actuals (days without sales count
    as zero). Returns errors of the forecast and of the flat recent level.
    """
    keys = ["series", "store_id"]
    last = series.groupBy(*keys).agg(F.max("date").alias("_last"), F.min("date").alias("_first"))
    ks = F.explode(F.sequence(F.lit(0), F.lit(origins - 1))).alias("k")
    origin_rows = (last.select(*keys, "_first", "_last", ks)
                   .withColumn("origin", F.date_sub(F.date_add(F.col("_last"), -horizon), F.col("k") * step_days))
                   .where(F.col("origin") >= F.col("_first")))
    lb = origin_rows.select(*[F.col(k).alias(f"_o_{k}") for k in keys], "k", "origin")
    hist_cond = ((F.col("series") == F.col("_o_series")) & F.col("store_id").eqNullSafe(F.col("_o_store_id"))
                 & (F.col("date") <= F.col("origin")))
    hist = series.join(lb, hist_cond)
    hist = hist.withColumn("_age", F.datediff("origin", "date")).withColumn("_dow", F.dayofweek("date"))
    sales = F.coalesce(F.col("sales").cast("double"), F.lit(0.0))
    per_origin = hist.groupBy(*keys, "k", "origin").agg(
        (F.sum(F.when(F.col("_age") < level_days, sales).otherwise(0.0)) / level_days).alias("level"),
        (F.sum(sales) / 7).alias("_mean"))
    per_dow = hist.groupBy(*keys, "k", "_dow").agg(F.sum(sales).alias("_dow_mean"))
    ahead = per_origin.select(*keys, "k", "level", "_mean",
                              F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("horizon_day"),
                              "origin")
    ahead = ahead.withColumn("date", F.date_add("origin", F.col("horizon_day"))) \
        .withColumn("_dow", F.dayofweek("date"))
    prof = per_dow.select(*[F.col(k).alias(f"_p_{k}") for k in keys], F.col("k").alias("_p_k"),
                          F.col("_dow").alias("_p_dow"), "_dow_mean")
    cond = ((F.col("series") == F.col("_p_series")) & F.col("store_id").eqNullSafe(F.col("_p_store_id"))
            & (F.col("k") == F.col("_p_k")) & (F.col("_dow") == F.col("_p_dow")))
    ahead = ahead.join(prof, cond, "left")
    factor = F.coalesce(_ratio(F.col("_dow_mean"), F.col("_mean")), F.lit(1.0))
    ahead = ahead.withColumn("forecast", F.col("level") * factor)
    actual = series.select(*[F.col(k).alias(f"_a_{k}") for k in keys], F.col("date").alias("_a_date"),
                           F.col("sales").cast("double").alias("actual"))
    acond = ((F.col("series") == F.col("_a_series")) & F.col("store_id").eqNullSafe(F.col("_a_store_id"))
             & (F.col("date") == F.col("_a_date")))
    scored = ahead.join(actual, acond, "left").withColumn("actual", F.coalesce("actual", F.lit(0.0)))
    err = F.abs(F.col("actual") - F.col("forecast"))
    flat_err = F.abs(F.col("actual") - F.col("level"))
    out = scored.groupBy(*keys, "horizon_day").agg(
        F.count(F.lit(1)).alias("origins"),
        F.avg(err).alias("mae"), F.avg(flat_err).alias("mae_flat"),
        F.sum("actual").alias("_actual"), F.sum(err).alias("_err"), F.sum(flat_err).alias("_flat"))
    return out.select(*keys, "horizon_day", "origins", F.round("mae", 2).alias("mae"),
                      F.round("mae_flat", 2).alias("mae_flat"),
                      F.round(_ratio(F.col("_err") * 100, F.col("_actual")), 4).alias("wape_pct"),
                      F.round(_ratio(F.col("_flat") * 100, F.col("_actual")), 4).alias("wape_flat_pct"))
