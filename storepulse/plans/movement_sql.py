"""Independent DuckDB SQL for the queries that explain revenue and judge prices, used to test them."""

from __future__ import annotations

from storepulse.plans.duck_sql import (_agreed, _cents, _from_units, _half_away, _titled, CLEAN_ROWS_CTE,
                                       SCORED_DAYS_PREFIX, STORE_SERIES_SQL)

LIKE_FOR_LIKE_SQL = "WITH " + CLEAN_ROWS_CTE + f""",
m AS (SELECT store_id, date_trunc('month', date) AS month, SUM(net_sales) AS sales FROM clean
      WHERE date IS NOT NULL AND store_id IS NOT NULL GROUP BY ALL),
t AS (SELECT a.month, COUNT(*) AS stores, SUM(a.sales) AS now, SUM(b.sales) AS before
      FROM m a JOIN m b ON a.store_id = b.store_id AND b.month = a.month - INTERVAL 1 YEAR GROUP BY a.month)
SELECT strftime(month, '%Y-%m'), stores, now, before,
       {_from_units(_half_away(f"({_cents('now - before')} * 10000)", _cents('before')), 2, 'DECIMAL(38,2)')}
FROM t"""

REVENUE_BRIDGE_SQL = "WITH " + CLEAN_ROWS_CTE + f""",
m AS (SELECT COALESCE(product_id, -1) AS product, date_trunc('month', date) AS month,
             {_cents('COALESCE(SUM(net_sales), 0)')} AS s, CAST(COALESCE(SUM(units_sold), 0) AS HUGEINT) AS u
      FROM clean WHERE date IS NOT NULL GROUP BY ALL),
pairs AS (SELECT month, month - INTERVAL 1 MONTH AS prev FROM (SELECT DISTINCT month FROM m)
          WHERE month - INTERVAL 1 MONTH IN (SELECT month FROM m)),
kept AS (SELECT p.month, SUM(a.s) AS s, SUM(b.s) AS s0, SUM(a.u) AS u, SUM(b.u) AS u0,
                SUM({_half_away('(b.s * a.u)', 'b.u')}) AS carried
         FROM pairs p JOIN m a ON a.month = p.month JOIN m b ON b.month = p.prev AND a.product = b.product
         WHERE a.u > 0 AND b.u > 0 GROUP BY p.month),
t AS (SELECT p.month, (SELECT SUM(s) FROM m WHERE m.month = p.month) AS sales,
             (SELECT SUM(s) FROM m WHERE m.month = p.prev) AS prev_sales,
             COALESCE(k.s, 0) AS s, COALESCE(k.s0, 0) AS s0, COALESCE(k.carried, 0) AS carried,
             COALESCE({_half_away('(CAST(k.s0 AS HUGEINT) * CAST(k.u AS HUGEINT))', 'CAST(k.u0 AS HUGEINT)')}, 0) AS joint
      FROM pairs p LEFT JOIN kept k ON p.month = k.month)
SELECT strftime(month, '%Y-%m'), """ + ", ".join(_from_units(f"({e})", 2, "DECIMAL(38,2)") for e in (
    "sales", "prev_sales", "s - carried", "joint - s0", "carried - joint", "sales - s", "s0 - prev_sales")) + " FROM t"

# Sums the squared distances anew for every split.
LEVEL_SHIFTS_SQL = "WITH " + CLEAN_ROWS_CTE + """,
w AS (SELECT store_id, date_trunc('week', date) AS week, COALESCE(SUM(net_sales), 0) AS sales
      FROM clean WHERE date IS NOT NULL GROUP BY ALL),
totals AS (SELECT week, SUM(sales) AS total FROM w GROUP BY week HAVING SUM(sales) <> 0),
ends AS (SELECT store_id, MIN(week) AS a, MAX(week) AS b FROM w WHERE store_id IS NOT NULL GROUP BY store_id),
series AS (SELECT e.store_id, t.week, CAST(COALESCE(w.sales, 0) AS DOUBLE) / CAST(total AS DOUBLE) * 100 AS share
           FROM ends e JOIN totals t ON t.week BETWEEN a AND b
           LEFT JOIN w ON w.store_id = e.store_id AND w.week = t.week),
splits AS (SELECT s.store_id, s.week, AVG(o.share) FILTER (o.week < s.week) AS before,
                  AVG(o.share) FILTER (o.week >= s.week) AS after, AVG(o.share) AS mean
           FROM series s JOIN series o ON s.store_id = o.store_id GROUP BY s.store_id, s.week
           HAVING COUNT(*) FILTER (o.week < s.week) >= 8 AND COUNT(*) FILTER (o.week >= s.week) >= 8),
costs AS (SELECT p.store_id, p.week, before, after,
                 SUM(power(o.share - CASE WHEN o.week < p.week THEN before ELSE after END, 2)) AS cost,
                 SUM(power(o.share - mean, 2)) AS spread
          FROM splits p JOIN series o ON p.store_id = o.store_id GROUP BY ALL)
SELECT store_id, CAST(week AS DATE), before, after, CASE WHEN spread > 1e-20 THEN 1 - cost / spread END
FROM costs QUALIFY ROW_NUMBER() OVER (PARTITION BY store_id ORDER BY round(cost, 14), week) = 1"""

SCORECARD_SQL = f"WITH labels AS ({STORE_SERIES_SQL}), " + CLEAN_ROWS_CTE + """,
sums AS (SELECT store_id, date_trunc('week', date) AS week, SUM(net_sales) AS sales, SUM(units_sold) AS units,
                SUM(transaction_count) AS transactions FROM clean GROUP BY ALL),
flags AS (SELECT store_id, date_trunc('week', sale_date) AS week, COUNT(*) FILTER (anomaly_type = 'SPIKE') AS up,
                 COUNT(*) FILTER (anomaly_type = 'DROP') AS down FROM labels GROUP BY ALL),
t AS (SELECT s.*, r.region, COALESCE(up, 0) AS up, COALESCE(down, 0) AS down
      FROM sums s LEFT JOIN (SELECT DISTINCT store_id, region FROM dim_store) r ON s.store_id = r.store_id
      LEFT JOIN flags f ON s.store_id IS NOT DISTINCT FROM f.store_id AND s.week = f.week)
SELECT store_id, region, CAST(week AS DATE), sales, units, transactions, up, down,
       CASE WHEN region IS NOT NULL AND SUM(sales) OVER g <> 0
            THEN CAST(sales * 100 AS DOUBLE) / CAST(SUM(sales) OVER g AS DOUBLE) END
FROM t WINDOW g AS (PARTITION BY region, week)"""

_FRAMED = """
numbered AS (SELECT *, ROW_NUMBER() OVER (ORDER BY date) AS i FROM scored),
rows_of AS (SELECT a.date AS sale_date, c.date = a.date AS own, COALESCE(c.net_sales, 0) AS sales, c.store_id,
                   c.product_id, st.region, pr.category
            FROM numbered a JOIN numbered b ON b.i BETWEEN a.i - 6 AND a.i JOIN clean c ON c.date = b.date
            LEFT JOIN st ON c.store_id = st.store_id LEFT JOIN pr ON c.product_id = pr.product_id
            WHERE a.anomaly_type <> 'NORMAL')"""


def _slice_sql(place: str, goods: str) -> str:
    levels = {"ALL": (), "REGION": ("region",), "STORE": ("store_id",), "CATEGORY": ("category",),
              "PRODUCT": ("product_id",)}
    own = levels[place] + levels[goods]
    columns = ", ".join(c if c in own else f"NULL AS {c}" for c in ("region", "store_id", "category", "product_id"))
    order = ("ALL", "REGION", "STORE").index(place), ("ALL", "CATEGORY", "PRODUCT").index(goods)
    return (f"SELECT sale_date, '{place}' AS place, '{goods}' AS goods, {order[0]} AS p, {order[1]} AS g, {columns}, "
            f"COALESCE(SUM(sales) FILTER (own), 0) AS day_sales, SUM(sales) AS frame_sales "
            f"FROM rows_of GROUP BY {', '.join(('sale_date', *own))}")


ROOT_CAUSES_SQL = SCORED_DAYS_PREFIX + f""",
st AS ({_agreed("dim_store", "store_id", {"region": f"NULLIF({_titled('region')}, '')"})}),
pr AS ({_agreed("dim_product", "product_id", {"category": f"NULLIF({_titled('category')}, '')"})}),""" + _FRAMED + """,
slices AS (""" + " UNION ALL ".join(_slice_sql(p, g) for p in ("ALL", "REGION", "STORE")
                                    for g in ("ALL", "CATEGORY", "PRODUCT")) + f"""),
rest AS (SELECT v.*, f.anomaly_type, f.x - {_cents('v.day_sales')} AS x1, f.s - {_cents('v.frame_sales')} AS s1, f.n
         FROM slices v JOIN scored f ON v.sale_date = f.date)
SELECT sale_date, anomaly_type, place, region, store_id, goods, category, product_id, day_sales, frame_sales
FROM rest WHERE s1 = 0 OR abs(x1 * n - s1) * 100 <= 7 * abs(s1)
QUALIFY ROW_NUMBER() OVER (PARTITION BY sale_date ORDER BY frame_sales, p, g, region NULLS FIRST,
  store_id NULLS FIRST, category NULLS FIRST, product_id NULLS FIRST) = 1"""

IMPLAUSIBLE_PRICES_SQL = "WITH " + CLEAN_ROWS_CTE + """,
priced AS (SELECT *, CAST(net_sales AS DOUBLE) / units_sold AS price FROM clean
           WHERE product_id IS NOT NULL AND net_sales IS NOT NULL AND units_sold > 0),
usual AS (SELECT product_id, median(price) AS usual FROM priced GROUP BY product_id)
SELECT date, store_id, p.product_id, units_sold, net_sales, price, usual, usual * units_sold
FROM priced p JOIN usual u ON p.product_id = u.product_id
WHERE price > 5 * usual + 1e-9 * abs(usual) OR price < usual / 5 - 1e-9 * abs(usual)"""

SQL_BY_QUERY = {
    "anomaly_root_causes": ROOT_CAUSES_SQL,
    "implausible_unit_prices": IMPLAUSIBLE_PRICES_SQL,
    "like_for_like_growth": LIKE_FOR_LIKE_SQL,
    "revenue_bridge": REVENUE_BRIDGE_SQL,
    "store_level_shifts": LEVEL_SHIFTS_SQL,
    "weekly_store_scorecard": SCORECARD_SQL,
}
