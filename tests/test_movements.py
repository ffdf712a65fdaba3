"""Queries that explain revenue and judge prices. All rows are made up for the tests."""

from datetime import date, timedelta
from decimal import Decimal

import pytest

from compare import data_dir, diff, duck
from storepulse import schemas
from storepulse.operators import prices
from storepulse.plans import catalog
from storepulse.plans.movement_sql import SQL_BY_QUERY


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL_BY_QUERY))
def test_query_matches_sql(spark, name, scale):
    base = data_dir(scale)
    expected = duck(base).execute(SQL_BY_QUERY[name]).fetchall()
    assert diff(getattr(catalog, name)(spark, base).collect(), expected) == ""


D = date(2025, 1, 6)  # a Monday


def sales(spark, rows):
    """Clean sales from (date, store, product, units, net_sales)."""
    full = [(d, s, p, u, None if n is None else Decimal(str(n)), None, None) for d, s, p, u, n in rows]
    return spark.createDataFrame(full, schemas.ddl(schemas.FACT))


def test_usual_price_is_the_exact_median(spark):
    few = [(D, s, 1, 3, n) for s, n in enumerate(("3.00", "3.01", "3.02", "900"))]
    far = [(D, s, 2, 1, n) for s, n in enumerate((1, 9))]
    priced = prices.unit_prices(sales(spark, few + far + [(D, 9, 3, 0, 5), (D, 9, None, 1, 5), (D, 9, 4, 1, None)]))
    got = {r.product_id: r.usual_price for r in prices.usual_prices(priced).collect()}
    assert got == {1: pytest.approx(6.03 / 6), 2: 5.0}


def test_prices_at_the_limit_are_plausible(spark):
    rows = [(D, s, 1, 3, 10) for s in range(5)] + [(D, 8, 1, 3, 50), (D, 9, 1, 3, 2), (D, 10, 1, 3, "50.01"), (None, None, 1, 3, "1.99")]
    found = prices.implausible_prices(prices.unit_prices(sales(spark, rows))).collect()
    assert sorted(float(r.net_sales) for r in found) == [1.99, 50.01]
