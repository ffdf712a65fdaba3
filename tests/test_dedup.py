"""Latest-version rule, ties, null load times and its properties."""

from datetime import date, datetime
from decimal import Decimal

from storepulse.operators import dedup
from storepulse.schemas import ddl, FACT

D = date(2025, 1, 30)


def _fact(spark, rows):
    return spark.createDataFrame(rows, ddl(FACT))


def test_latest_wins_with_all_columns(spark):
    rows = [(D, 1, 1, 5, Decimal("90.00"), 2, datetime(2025, 1, 31, 1)),
            (D, 1, 1, 1, Decimal("10.00"), 1, datetime(2025, 2, 3, 1)),
            (D, 1, 1, 3, Decimal("70.00"), 1, datetime(2025, 2, 1, 1))]
    out = dedup.keep_latest(_fact(spark, rows)).collect()
    assert [tuple(r) for r in out] == [rows[1]]


def test_ties_and_null_load_time(spark):
    rows = [(D, 1, 1, 1, Decimal("10.00"), 1, datetime(2025, 1, 31)),
            (D, 1, 1, 1, Decimal("11.00"), 1, datetime(2025, 1, 31)),
            (D, 2, 1, 9, Decimal("99.00"), 9, None),
            (D, 2, 1, 1, Decimal("1.00"), 1, datetime(2025, 1, 31)),
            (None, None, 1, 1, None, None, None),
            (None, None, 1, 2, None, None, None)]
    out = {(r.store_id, r.date): r for r in dedup.keep_latest(_fact(spark, rows)).collect()}
    assert out[(1, D)].net_sales == Decimal("11.00")
    assert out[(2, D)].net_sales == Decimal("1.00")
    assert out[(None, None)].units_sold == 2
    assert len(out) == 3


def test_idempotent_and_order_free(spark):
    rows = [(D, s % 3, p % 2, s, Decimal(s * 10 + p), p, datetime(2025, 2, 1, s % 4)) for s in range(12) for p in range(3)]
    df = _fact(spark, rows)
    once = sorted(map(tuple, dedup.keep_latest(df).collect()))
    twice = sorted(map(tuple, dedup.keep_latest(dedup.keep_latest(df)).collect()))
    shuffled = sorted(map(tuple, dedup.keep_latest(df.repartition(7).orderBy("units_sold", ascending=False)).collect()))
    assert once == twice == shuffled


def test_superseded_is_multiset_difference(spark):
    rows = [(D, 1, 1, 1, Decimal("10.00"), 1, datetime(2025, 1, 31))] * 3 + \
           [(D, 1, 1, 1, Decimal("5.00"), 1, datetime(2025, 1, 30))]
    df = _fact(spark, rows)
    out = dedup.superseded_rows(df, dedup.keep_latest(df)).collect()
    assert sorted(r.net_sales for r in out) == [Decimal("5.00"), Decimal("10.00"), Decimal("10.00")]



def test_superseded_copies_are_split_into_chunks(spark):
    rows = [(D, 1, 1, 1, Decimal("10.00"), 1, datetime(2025, 1, 31))] * 25 + \
           [(D, 1, 1, 1, Decimal("5.00"), None, None)] * 3 + [(None, None, None, None, None, None, None)] * 2
    df = _fact(spark, rows)
    out = dedup.superseded_rows(df, dedup.keep_latest(df), chunk=4).collect()
    assert sorted((r.net_sales is None, r.net_sales or 0) for r in out) == \
        sorted([(False, Decimal("10.00"))] * 24 + [(False, Decimal("5.00"))] * 3 + [(True, 0)])
