"""Trailing-baseline scoring on hand-built series (expected values worked by hand)."""

from datetime import date, timedelta
from decimal import Decimal

import pytest

from storepulse.operators import anomaly

CASES = [
    # daily totals, expected baseline, deviation, label of the last day
    (["100"], "100.00", "0.0000", "NORMAL"),
    (["100", "200"], "150.00", "33.3333", "SPIKE"),
    (["100"] * 6 + ["170"], "110.00", "54.5455", "SPIKE"),
    (["900"] + ["100"] * 7, "100.00", "0.0000", "NORMAL"),
    (["93", "107"], "100.00", "7.0000", "NORMAL"),
    (["107", "93"], "100.00", "-7.0000", "NORMAL"),
    (["930000.00", "1070000.01"], "1000000.01", "7.0000", "SPIKE"),
    (["100.00", "100.01"], "100.01", "0.0050", "NORMAL"),
    (["0"] * 6 + ["70"], "10.00", "600.0000", "SPIKE"),
    (["0", "0"], "0.00", None, "NORMAL"),
]


def _series(spark, values, gap_days=1):
    start = date(2025, 1, 1)
    rows = [(start + timedelta(days=i * gap_days), Decimal(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "date date, daily_sales decimal(38,2)")


@pytest.mark.parametrize("values,baseline,deviation,label", CASES)
def test_last_day(spark, values, baseline, deviation, label):
    out = anomaly.score_trailing(_series(spark, values), "date", "daily_sales").orderBy("date").collect()[-1]
    assert out["rolling_7day"] == Decimal(baseline)
    assert out["pct_deviation"] == (None if deviation is None else Decimal(deviation))
    assert out["anomaly_type"] == label


def test_frame_counts_rows_not_days(spark):
    near = anomaly.score_trailing(_series(spark, ["100", "200"]), "date", "daily_sales")
    far = anomaly.score_trailing(_series(spark, ["100", "200"], gap_days=19), "date", "daily_sales")
    pick = lambda df: [(r.rolling_7day, r.pct_deviation, r.anomaly_type) for r in df.orderBy("date").collect()]
    assert pick(near) == pick(far)


def test_series_are_scored_separately(spark):
    rows = [("a", date(2025, 1, 1), Decimal("100")), ("a", date(2025, 1, 2), Decimal("200")),
            ("b", date(2025, 1, 2), Decimal("50"))]
    df = spark.createDataFrame(rows, "k string, date date, daily_sales decimal(38,2)")
    out = {(r.k, r.date.day): r for r in anomaly.score_trailing(df, "date", "daily_sales", by=("k",)).collect()}
    assert out[("b", 2)].rolling_7day == Decimal("50.00")
    assert out[("a", 2)].anomaly_type == "SPIKE"
