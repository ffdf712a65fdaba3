"""Seasonal models: held-out accuracy and basic shape."""

import datetime as dt

from pyspark.sql import functions as F

from compare import data_dir
from storepulse.operators import dedup, forecast
from storepulse.sources import tables as io


def test_forecast_holds_up_on_held_out_weeks(spark):
    clean = dedup.keep_latest(io.read_fact(spark, data_dir("sf0.01")))
    series = forecast.daily_series(clean).where(F.col("series") == "overall")
    last = series.agg(F.max("date")).first()[0]
    cut = last - dt.timedelta(days=28)
    history, held = series.where(F.col("date") <= cut), series.where(F.col("date") > cut)
    pred = forecast.forecast(history, horizon=28).select("forecast_date", "forecast_sales")
    rows = held.join(pred, held.date == pred.forecast_date).select("sales", "forecast_sales").collect()
    assert len(rows) >= 25
    flat = sum(float(r.forecast_sales) for r in rows) / len(rows)
    err = sum(abs(float(r.sales) - float(r.forecast_sales)) for r in rows)
    flat_err = sum(abs(float(r.sales) - flat) for r in rows)
    # The weekday profile must not do worse than the flat recent level it scales.
    assert err <= flat_err * 1.05
    assert err / sum(float(r.sales) for r in rows) < 0.25


def test_learned_baseline_labels_every_scored_day(spark):
    base = data_dir("sf0.01")
    from storepulse.plans import catalog
    out = catalog.learned_anomaly_baseline(spark, base)
    days = catalog.daily_totals(spark, base)
    assert out.count() == days.count()
    labels = {r[0] for r in out.select("anomaly_type").distinct().collect()}
    assert labels <= {"SPIKE", "DROP", "NORMAL"}
    factors = out.select("weekday", "weekday_factor").distinct().collect()
    assert len(factors) == 7
    assert abs(sum(r.weekday_factor for r in factors) / 7 - 1.0) < 1e-3


def test_backtest_matches_a_forecast_from_the_origin(spark):
    clean = dedup.keep_latest(io.read_fact(spark, data_dir("sf0.01")))
    series = forecast.daily_series(clean).where(F.col("series") == "overall").cache()
    last = series.agg(F.max("date")).first()[0]
    origin = last - dt.timedelta(days=14)
    bt = {r.horizon_day: r.mae for r in forecast.backtest(series, horizon=14, origins=1).collect()}
    pred = forecast.forecast(series.where(F.col("date") <= origin), horizon=14).collect()
    actual = {r.date: float(r.sales) for r in series.collect()}
    for p in pred:
        h = (p.forecast_date - origin).days
        assert abs(bt[h] - abs(actual.get(p.forecast_date, 0.0) - float(p.forecast_sales))) <= 0.02
