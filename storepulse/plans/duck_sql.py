"""Independent DuckDB SQL for the named queries, used to test them.

The tables are expected as views named after themselves. Money is handled in
whole cents (HUGEINT) and every rounding is an explicit integer division, so
the results are exact and do not depend on DuckDB's decimal division. The
latest-version rule is written as a ROW_NUMBER window, a different
formulation from the Spark aggregate it checks.
"""

from __future__ import annotations


def _half_away(num: str, den: str) -> str:
    """SQL for num / den rounded half away from zero (integers)."""
    return (f"(CASE WHEN ({den}) = 0 THEN NULL ELSE sign({num}) * sign({den}) * "
            f"((2 * abs({num}) + abs({den})) // (2 * abs({den}))) END)")


def _from_units(whole: str, places: int, kind: str) -> str:
    """SQL turning a whole number of 10**-places units into a decimal."""
    return f"CAST(CAST({whole} AS DECIMAL(38,0)) * CAST({10 ** -places:.{places}f} AS DECIMAL(10,{places})) AS {kind})"


def _cents(expr: str) -> str:
    return f"CAST(({expr}) * 100 AS HUGEINT)"


RUN_TS = "TIMESTAMP '2025-07-01 06:00:00'"

CLEAN_ROWS_CTE = """
clean AS (
  SELECT date, store_id, product_id, units_sold, net_sales, transaction_count, load_timestamp
  FROM (SELECT *, ROW_NUMBER() OVER (
          PARTITION BY date, store_id, product_id
          ORDER BY load_timestamp DESC NULLS LAST, net_sales DESC NULLS LAST,
                   units_sold DESC NULLS LAST, transaction_count DESC NULLS LAST) AS rn
        FROM fact_daily_sales)
  WHERE rn = 1)"""


def _scored_cte(series_cols: str = "", value_source: str = "", frame: str = "ROWS BETWEEN 6 PRECEDING AND CURRENT ROW",
                base_kind: str = "DECIMAL(15,2)", dev_kind: str = "DECIMAL(8,4)") -> str:
    part = f"PARTITION BY {series_cols}" if series_cols else ""
    s, n, x = "s", "n", "x"
    baseline = _from_units(_half_away(s, n), 2, base_kind)
    dev = _from_units(_half_away(f"(({x}) * {n} - {s}) * 1000000", s), 4, dev_kind)
    gap = f"((({x}) * {n} - {s}) * 100 * sign({s}))"
    return f"""
framed AS (
  SELECT *, {_cents('daily_sales')} AS x,
         SUM({_cents('daily_sales')}) OVER w AS s, COUNT(daily_sales) OVER w AS n
  FROM {value_source}
  WINDOW w AS ({part} ORDER BY date {frame})),
scored AS (
  SELECT *, {baseline} AS rolling_7day, {dev} AS pct_deviation,
         CASE WHEN s <> 0 AND {gap} > 7 * abs(s) THEN 'SPIKE'
              WHEN s <> 0 AND {gap} < -7 * abs(s) THEN 'DROP' ELSE 'NORMAL' END AS anomaly_type
  FROM framed)"""


DAYS_CTE = """
days AS (
  SELECT c.date, d.weekday, SUM(c.net_sales) AS daily_sales
  FROM clean c JOIN dim_date d ON c.date = d.date
  GROUP BY c.date, d.weekday)"""

SCORED_DAYS_PREFIX = "WITH " + CLEAN_ROWS_CTE + "," + DAYS_CTE + "," + _scored_cte(value_source="days")

SCORED_DAYS_SQL = SCORED_DAYS_PREFIX + f"""
SELECT {RUN_TS} AS run_date, date AS sale_date, weekday, CAST(daily_sales AS DECIMAL(15,2)) AS daily_sales,
       rolling_7day, pct_deviation, anomaly_type
FROM scored"""

CLEAN_ROWS_SQL = "WITH " + CLEAN_ROWS_CTE + " SELECT * FROM clean"

SUPERSEDED_ROWS_SQL = """
SELECT date, store_id, product_id, units_sold, net_sales, transaction_count, load_timestamp
FROM (SELECT *, ROW_NUMBER() OVER (
        PARTITION BY date, store_id, product_id
        ORDER BY load_timestamp DESC NULLS LAST, net_sales DESC NULLS LAST,
                 units_sold DESC NULLS LAST, transaction_count DESC NULLS LAST) AS rn
      FROM fact_daily_sales)
WHERE rn > 1"""

CORRECTION_AUDIT_SQL = "WITH " + CLEAN_ROWS_CTE + """,
grp AS (
  SELECT date, store_id, product_id, COUNT(*) AS versions,
         COUNT(DISTINCT (date, store_id, product_id, units_sold, net_sales, transaction_count, load_timestamp))
           AS distinct_versions,
         MIN(load_timestamp) AS first_load, MAX(load_timestamp) AS last_load,
         MIN(net_sales) AS min_net_sales, MAX(net_sales) AS max_net_sales
  FROM fact_daily_sales GROUP BY ALL HAVING COUNT(*) >= 2)
SELECT g.date, g.store_id, g.product_id, g.versions, g.distinct_versions, g.first_load, g.last_load,
       g.min_net_sales, g.max_net_sales, c.net_sales AS kept_net_sales
FROM grp g JOIN clean c
  ON g.date IS NOT DISTINCT FROM c.date AND g.store_id IS NOT DISTINCT FROM c.store_id
 AND g.product_id IS NOT DISTINCT FROM c.product_id"""

DAILY_TOTALS_SQL = "WITH " + CLEAN_ROWS_CTE + "," + DAYS_CTE + """
SELECT date, weekday, CAST(daily_sales AS DECIMAL(38,2)) AS daily_sales FROM days"""

ANOMALY_IMPACT_SQL = SCORED_DAYS_PREFIX + """
SELECT anomaly_type, COUNT(*) AS days_count,
       CAST(SUM(CAST(daily_sales AS DECIMAL(15,2)) - rolling_7day) AS DECIMAL(38,2)) AS impact
FROM scored WHERE anomaly_type <> 'NORMAL' GROUP BY anomaly_type"""

ANOMALY_HEADLINE_SQL = SCORED_DAYS_PREFIX + """
SELECT COUNT(*) FILTER (WHERE anomaly_type = 'SPIKE') AS spike_days,
       COUNT(*) FILTER (WHERE anomaly_type = 'DROP') AS drop_days,
       CAST(COALESCE(SUM(daily_sales - rolling_7day) FILTER (WHERE anomaly_type = 'SPIKE'), 0) AS DECIMAL(38,2))
         AS spike_impact,
       CAST(COALESCE(SUM(daily_sales - rolling_7day) FILTER (WHERE anomaly_type = 'DROP'), 0) AS DECIMAL(38,2))
         AS drop_impact
FROM scored"""

FLAGGED_DAYS_SQL = SCORED_DAYS_PREFIX + """
SELECT date AS sale_date, weekday, CAST(daily_sales AS DECIMAL(15,2)) AS daily_sales, rolling_7day,
       pct_deviation, anomaly_type
FROM scored WHERE anomaly_type <> 'NORMAL' ORDER BY sale_date"""

TIMELINE_SQL = SCORED_DAYS_PREFIX + """
SELECT strftime(date, '%Y-%m-%d') AS date, weekday, CAST(daily_sales AS DECIMAL(15,2)) AS sales,
       rolling_7day AS rolling, pct_deviation AS dev, anomaly_type AS type
FROM scored ORDER BY 1"""

WEEKDAY_PROFILE_SQL = SCORED_DAYS_PREFIX + f"""
SELECT weekday, COUNT(*) AS days,
       COUNT(*) FILTER (WHERE anomaly_type = 'SPIKE') AS spike_days,
       COUNT(*) FILTER (WHERE anomaly_type = 'DROP') AS drop_days,
       {_from_units(_half_away('SUM(CAST(pct_deviation * 10000 AS HUGEINT))', 'COUNT(pct_deviation)'), 4,
                    'DECIMAL(12,4)')} AS mean_deviation
FROM scored GROUP BY weekday"""

CALENDAR_FRAME_SQL = "WITH " + CLEAN_ROWS_CTE + "," + DAYS_CTE + """,
bounds AS (SELECT MIN(date) AS lo, MAX(date) AS hi FROM days),
span AS (
  SELECT d.date, d.weekday, COALESCE(t.daily_sales, 0) AS daily_sales
  FROM dim_date d CROSS JOIN bounds b LEFT JOIN days t ON t.date = d.date
  WHERE d.date BETWEEN b.lo AND b.hi),""" + _scored_cte(
    value_source="span", frame="RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW") + """
SELECT date AS sale_date, weekday, CAST(daily_sales AS DECIMAL(15,2)) AS daily_sales, rolling_7day,
       pct_deviation, anomaly_type
FROM scored"""


def _series_sql(series_expr: str, out_name: str, joins: str) -> str:
    return "WITH " + CLEAN_ROWS_CTE + f""",
per_day AS (
  SELECT {series_expr} AS series, c.date, SUM(c.net_sales) AS daily_sales
  FROM clean c JOIN dim_date d ON c.date = d.date {joins}
  GROUP BY ALL),""" + _scored_cte("series", "per_day", base_kind="DECIMAL(38,2)", dev_kind="DECIMAL(38,4)") + f"""
SELECT series AS {out_name}, date AS sale_date, CAST(daily_sales AS DECIMAL(38,2)) AS daily_sales,
       rolling_7day, pct_deviation, anomaly_type
FROM scored"""


STORE_SERIES_SQL = _series_sql("c.store_id", "store_id", "")
PRODUCT_SERIES_SQL = _series_sql("c.product_id", "product_id", "")
CATEGORY_SERIES_SQL = _series_sql("p.category", "cat", "JOIN dim_product p ON c.product_id = p.product_id")
REGION_SERIES_SQL = _series_sql("s.region", "region", "JOIN dim_store s ON c.store_id = s.store_id")

RAW_CLEAN_TOTALS_SQL = "WITH " + CLEAN_ROWS_CTE + """
SELECT 'RAW' AS source, COUNT(*) AS row_count, CAST(SUM(net_sales) AS DECIMAL(38,2)) AS total_revenue
FROM fact_daily_sales
UNION ALL
SELECT 'CLEAN', COUNT(*), CAST(SUM(net_sales) AS DECIMAL(38,2)) FROM clean"""

REVENUE_INFLATION_SQL = "WITH " + CLEAN_ROWS_CTE + f""",
t AS (SELECT (SELECT SUM(net_sales) FROM fact_daily_sales) AS raw_revenue,
             (SELECT SUM(net_sales) FROM clean) AS clean_revenue)
SELECT CAST(raw_revenue AS DECIMAL(38,2)) AS raw_revenue, CAST(clean_revenue AS DECIMAL(38,2)) AS clean_revenue,
       {_from_units(_half_away(f"({_cents('raw_revenue')} - {_cents('clean_revenue')}) * 10000",
                               _cents('clean_revenue')), 2, 'DECIMAL(38,2)')} AS inflation_pct
FROM t"""

RUN_SUMMARY_SQL = "WITH " + CLEAN_ROWS_CTE + """
SELECT (SELECT COUNT(*) FROM fact_daily_sales) AS raw_count, (SELECT COUNT(*) FROM clean) AS clean_count,
       (SELECT COUNT(*) FROM fact_daily_sales) - (SELECT COUNT(*) FROM clean) AS dupes,
       (SELECT CAST(SUM(net_sales) AS DECIMAL(38,2)) FROM clean) AS total_revenue"""

STORE_PERFORMANCE_SQL = "WITH " + CLEAN_ROWS_CTE + """
SELECT s.store_id, s.store_name AS name, s.region, s.city,
       CAST(SUM(c.net_sales) AS DECIMAL(38,2)) AS sales, CAST(SUM(c.units_sold) AS BIGINT) AS units
FROM clean c JOIN dim_store s ON c.store_id = s.store_id
GROUP BY s.store_id, s.store_name, s.region, s.city
ORDER BY sales DESC NULLS LAST, store_id NULLS FIRST, name NULLS FIRST, region NULLS FIRST, city NULLS FIRST"""

CATEGORY_BREAKDOWN_SQL = "WITH " + CLEAN_ROWS_CTE + """
SELECT p.category AS cat, CAST(SUM(c.net_sales) AS DECIMAL(38,2)) AS sales,
       CAST(SUM(c.units_sold) AS BIGINT) AS units
FROM clean c JOIN dim_product p ON c.product_id = p.product_id
GROUP BY p.category ORDER BY sales DESC NULLS LAST, cat NULLS FIRST"""

REGION_BREAKDOWN_SQL = "WITH " + CLEAN_ROWS_CTE + """
SELECT s.region, CAST(SUM(c.net_sales) AS DECIMAL(38,2)) AS sales
FROM clean c JOIN dim_store s ON c.store_id = s.store_id
GROUP BY s.region ORDER BY sales DESC NULLS LAST, region NULLS FIRST"""

MONTHLY_TREND_SQL = "WITH " + CLEAN_ROWS_CTE + """
SELECT strftime(date, '%Y-%m') AS month, CAST(SUM(net_sales) AS DECIMAL(38,2)) AS sales
FROM clean GROUP BY 1 ORDER BY 1 NULLS FIRST"""

MONTHLY_GROWTH_SQL = "WITH " + CLEAN_ROWS_CTE + f""",
m AS (SELECT strftime(date, '%Y-%m') AS month, SUM(net_sales) AS sales FROM clean
      WHERE date IS NOT NULL GROUP BY 1),
j AS (SELECT a.month, a.sales, b.sales AS prev_sales FROM m a
      LEFT JOIN m b ON b.month = strftime(CAST(a.month || '-01' AS DATE) - INTERVAL 1 MONTH, '%Y-%m'))
SELECT month, CAST(sales AS DECIMAL(38,2)) AS sales, CAST(prev_sales AS DECIMAL(38,2)) AS prev_sales,
       {_from_units(_half_away(f"({_cents('sales')} - {_cents('prev_sales')}) * 10000", _cents('prev_sales')),
                    2, 'DECIMAL(38,2)')} AS growth_pct
FROM j ORDER BY month"""

CATEGORY_MONTH_TREND_SQL = "WITH " + CLEAN_ROWS_CTE + """,
g AS (SELECT p.category AS cat, strftime(c.date, '%Y-%m') AS month, SUM(c.net_sales) AS sales
      FROM clean c JOIN dim_product p ON c.product_id = p.product_id GROUP BY ALL)
SELECT cat, month, CAST(sales AS DECIMAL(38,2)) AS sales,
       CASE WHEN SUM(sales) OVER (PARTITION BY month) <> 0
            THEN CAST(sales * 100 AS DOUBLE) / CAST(SUM(sales) OVER (PARTITION BY month) AS DOUBLE) END
         AS share_pct
FROM g"""

SALES_CUBE_SQL = "WITH " + CLEAN_ROWS_CTE + """
SELECT s.region, p.category, strftime(c.date, '%Y-%m') AS month,
       GROUPING(s.region) = 1 AS all_regions, GROUPING(p.category) = 1 AS all_categories,
       GROUPING(strftime(c.date, '%Y-%m')) = 1 AS all_months,
       CAST(SUM(c.net_sales) AS DECIMAL(38,2)) AS sales, CAST(SUM(c.units_sold) AS BIGINT) AS units
FROM clean c JOIN dim_store s ON c.store_id = s.store_id JOIN dim_product p ON c.product_id = p.product_id
GROUP BY CUBE (s.region, p.category, strftime(c.date, '%Y-%m'))"""

STORE_MONTH_SALES_SQL = "WITH " + CLEAN_ROWS_CTE + """
SELECT store_id, strftime(date, '%Y-%m') AS month, COUNT(*) AS rows,
       CAST(SUM(net_sales) AS DECIMAL(38,2)) AS sales, CAST(SUM(units_sold) AS BIGINT) AS units,
       CAST(SUM(transaction_count) AS BIGINT) AS transactions
FROM clean GROUP BY 1, 2"""

PRODUCT_PERFORMANCE_SQL = "WITH " + CLEAN_ROWS_CTE + """,
g AS (SELECT product_id, CAST(SUM(net_sales) AS DECIMAL(38,2)) AS sales,
             CAST(SUM(units_sold) AS BIGINT) AS units, COUNT(DISTINCT date) AS days_sold
      FROM clean GROUP BY product_id)
SELECT *, ROW_NUMBER() OVER (ORDER BY sales DESC NULLS LAST, product_id NULLS FIRST) AS sales_rank FROM g"""

TOP_STORES_PER_REGION_SQL = "WITH " + CLEAN_ROWS_CTE + """,
sp AS (SELECT s.store_id, s.store_name AS name, s.region, s.city,
              CAST(SUM(c.net_sales) AS DECIMAL(38,2)) AS sales, CAST(SUM(c.units_sold) AS BIGINT) AS units
       FROM clean c JOIN dim_store s ON c.store_id = s.store_id GROUP BY ALL),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY region ORDER BY sales DESC NULLS LAST,
             store_id NULLS FIRST, name NULLS FIRST, city NULLS FIRST) AS rank FROM sp)
SELECT region, CAST(rank AS INTEGER) AS rank, store_id, name, city, sales, units FROM r WHERE rank <= 3"""

BASKET_SIZE_SQL = "WITH " + CLEAN_ROWS_CTE + """,
g AS (SELECT store_id, SUM(transaction_count) AS transactions, SUM(net_sales) AS s, SUM(units_sold) AS u
      FROM clean WHERE transaction_count IS NOT NULL GROUP BY store_id)
SELECT store_id, CAST(transactions AS BIGINT) AS transactions,
       CASE WHEN transactions <> 0 THEN CAST(s AS DOUBLE) / transactions END AS avg_basket,
       CASE WHEN transactions <> 0 THEN CAST(u AS DOUBLE) / transactions END AS units_per_transaction
FROM g"""

DISCOUNT_DEPTH_SQL = "WITH " + CLEAN_ROWS_CTE + """,
g AS (SELECT p.category AS cat, SUM(c.units_sold) AS units, SUM(c.units_sold * p.price) AS list_value,
             SUM(c.net_sales) AS net_sales
      FROM clean c JOIN dim_product p ON c.product_id = p.product_id
      WHERE p.price IS NOT NULL AND c.units_sold IS NOT NULL AND c.net_sales IS NOT NULL
      GROUP BY p.category)
SELECT cat, CAST(units AS BIGINT) AS units, CAST(list_value AS DECIMAL(38,2)) AS list_value,
       CAST(net_sales AS DECIMAL(38,2)) AS net_sales,
       CASE WHEN list_value <> 0 THEN (1 - CAST(net_sales AS DOUBLE) / CAST(list_value AS DOUBLE)) * 100 END
         AS discount_pct
FROM g"""

TOP_CONTRIBUTOR_SQL = "WITH " + CLEAN_ROWS_CTE + """,
rev AS (SELECT SUM(net_sales) AS r FROM clean),
cat AS (SELECT p.category AS member, SUM(c.net_sales) AS sales
        FROM clean c JOIN dim_product p ON c.product_id = p.product_id GROUP BY 1
        ORDER BY sales DESC NULLS LAST, member NULLS FIRST LIMIT 1),
reg AS (SELECT s.region AS member, SUM(c.net_sales) AS sales
        FROM clean c JOIN dim_store s ON c.store_id = s.store_id GROUP BY 1
        ORDER BY sales DESC NULLS LAST, member NULLS FIRST LIMIT 1),
u AS (SELECT 'category' AS dimension, * FROM cat UNION ALL SELECT 'region', * FROM reg)
SELECT dimension, member, CAST(sales AS DECIMAL(38,2)) AS sales,
       CASE WHEN rev.r <> 0 THEN CAST(sales * 100 AS DOUBLE) / CAST(rev.r AS DOUBLE) END AS share_pct
FROM u, rev"""

LATE_ARRIVALS_SQL = """
SELECT date, COUNT(*) AS rows, COUNT(*) FILTER (WHERE load_timestamp IS NULL) AS null_load_rows,
       COUNT(*) FILTER (WHERE CAST(load_timestamp AS DATE) - date > 1) AS late_rows,
       CAST(COALESCE(SUM(net_sales) FILTER (WHERE CAST(load_timestamp AS DATE) - date > 1), 0) AS DECIMAL(38,2))
         AS late_sales,
       CAST(MAX(CAST(load_timestamp AS DATE) - date) AS INTEGER) AS max_lag_days
FROM fact_daily_sales WHERE date IS NOT NULL GROUP BY date"""

CALENDAR_GAP_DAYS_SQL = """
SELECT d.date, d.weekday FROM dim_date d
WHERE NOT EXISTS (SELECT 1 FROM fact_daily_sales f WHERE f.date = d.date)"""

COVERAGE_GAP_SQL = "WITH " + CLEAN_ROWS_CTE + """
SELECT 'date_not_in_calendar' AS reason, COUNT(*) AS rows, CAST(COALESCE(SUM(net_sales), 0) AS DECIMAL(38,2)) AS net_sales
FROM clean c WHERE NOT EXISTS (SELECT 1 FROM dim_date d WHERE d.date = c.date)
UNION ALL
SELECT 'store_not_in_dimension', COUNT(*), CAST(COALESCE(SUM(net_sales), 0) AS DECIMAL(38,2))
FROM clean c WHERE NOT EXISTS (SELECT 1 FROM dim_store s WHERE s.store_id = c.store_id)
UNION ALL
SELECT 'product_not_in_dimension', COUNT(*), CAST(COALESCE(SUM(net_sales), 0) AS DECIMAL(38,2))
FROM clean c WHERE NOT EXISTS (SELECT 1 FROM dim_product p WHERE p.product_id = c.product_id)"""

ROW_COUNT_CHECK_SQL = """
SELECT COUNT(*) AS row_count, CAST(1000 AS BIGINT) AS min_rows, COUNT(*) >= 1000 AS passed
FROM fact_daily_sales"""

NOT_NULL_CHECK_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, COUNT(*) FILTER (WHERE {c} IS NULL) AS null_count, "
    f"COUNT(*) FILTER (WHERE {c} IS NULL) = 0 AS passed FROM fact_daily_sales"
    for c in ("date", "store_id", "product_id", "units_sold", "net_sales"))

LOWER_BOUND_CHECK_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(MIN({c}) AS DECIMAL(22,2)) AS min_value, "
    f"CAST(0 AS DECIMAL(22,2)) AS bound, COALESCE(MIN({c}) >= 0, false) AS passed FROM fact_daily_sales"
    for c in ("units_sold", "net_sales"))

STRICT_BOUND_CHECK_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(MIN({c}) AS DECIMAL(22,2)) AS min_value, "
    f"COUNT(*) FILTER (WHERE {c} <= 0) AS rows_not_positive, COALESCE(MIN({c}) > 0, false) AS passed "
    f"FROM fact_daily_sales" for c in ("units_sold", "net_sales"))

DUPLICATE_RATE_SQL = """
WITH t AS (SELECT COUNT(*) AS rows,
                  (SELECT COUNT(*) FROM (SELECT DISTINCT date, store_id, product_id FROM fact_daily_sales))
                    AS distinct_keys
           FROM fact_daily_sales)
SELECT rows, distinct_keys, rows - distinct_keys AS surplus_rows,
       CASE WHEN rows > 0 THEN CAST((rows - distinct_keys) * 100 AS DOUBLE) / CAST(rows AS DOUBLE) END AS duplicate_pct,
       COALESCE(CASE WHEN rows > 0 THEN CAST((rows - distinct_keys) * 100 AS DOUBLE) / CAST(rows AS DOUBLE) END <= 5, false)
         AS passed
FROM t"""

ORPHANS_SQL = """
SELECT 'store' AS dimension, COUNT(*) AS orphan_rows, COUNT(DISTINCT store_id) AS orphan_ids,
       COUNT(*) = 0 AS passed
FROM fact_daily_sales f WHERE NOT EXISTS (SELECT 1 FROM dim_store s WHERE s.store_id = f.store_id)
UNION ALL
SELECT 'product', COUNT(*), COUNT(DISTINCT product_id), COUNT(*) = 0
FROM fact_daily_sales f WHERE NOT EXISTS (SELECT 1 FROM dim_product p WHERE p.product_id = f.product_id)"""


def _dimension_sql(table: str, key: str) -> str:
    return f"""
SELECT '{table}' AS table_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE {key} IS NULL) AS null_keys,
       (SELECT COUNT(DISTINCT {key}) FROM {table}) AS distinct_keys,
       (SELECT COUNT(*) FROM (SELECT {key} FROM {table} WHERE {key} IS NOT NULL
                              GROUP BY {key} HAVING COUNT(*) > 1)) AS repeated_keys,
       (SELECT COUNT(*) FROM (SELECT {key} FROM (SELECT DISTINCT * FROM {table}) WHERE {key} IS NOT NULL
                              GROUP BY {key} HAVING COUNT(*) > 1)) AS conflicting_keys
FROM {table}"""


DIMENSION_QUALITY_SQL = " UNION ALL ".join(
    _dimension_sql(t, k) for t, k in (("dim_date", "date"), ("dim_store", "store_id"),
                                      ("dim_product", "product_id")))

GATE_REPORT_SQL = """
WITH t AS (
  SELECT COUNT(*) AS rows,
         (SELECT COUNT(*) FROM (SELECT DISTINCT date, store_id, product_id FROM fact_daily_sales)) AS k,
         COUNT(*) FILTER (WHERE date IS NULL) AS n1, COUNT(*) FILTER (WHERE store_id IS NULL) AS n2,
         COUNT(*) FILTER (WHERE product_id IS NULL) AS n3, COUNT(*) FILTER (WHERE units_sold IS NULL) AS n4,
         COUNT(*) FILTER (WHERE net_sales IS NULL) AS n5,
         MIN(units_sold) AS mu, MIN(net_sales) AS ms
  FROM fact_daily_sales)
SELECT 1 AS position, 'min_row_count' AS rule, CAST(NULL AS VARCHAR) AS column_name,
       CAST(rows AS DOUBLE) AS observed, 1000.0::DOUBLE AS threshold, rows >= 1000 AS passed FROM t
UNION ALL SELECT 2, 'not_null', 'date', n1, 0.0, n1 = 0 FROM t
UNION ALL SELECT 3, 'not_null', 'store_id', n2, 0.0, n2 = 0 FROM t
UNION ALL SELECT 4, 'not_null', 'product_id', n3, 0.0, n3 = 0 FROM t
UNION ALL SELECT 5, 'not_null', 'units_sold', n4, 0.0, n4 = 0 FROM t
UNION ALL SELECT 6, 'not_null', 'net_sales', n5, 0.0, n5 = 0 FROM t
UNION ALL SELECT 7, 'min_value', 'units_sold', mu, 0.0, COALESCE(mu >= 0, false) FROM t
UNION ALL SELECT 8, 'min_value', 'net_sales', ms, 0.0, COALESCE(ms >= 0, false) FROM t
UNION ALL SELECT 9, 'max_duplicate_rate', 'date,store_id,product_id',
       CASE WHEN rows > 0 THEN CAST((rows - k) * 100 AS DOUBLE) / CAST(rows AS DOUBLE) END, 5.0,
       COALESCE(CASE WHEN rows > 0 THEN CAST((rows - k) * 100 AS DOUBLE) / CAST(rows AS DOUBLE) END <= 5, false) FROM t"""

# Query name -> DuckDB SQL stating its result.
SQL_BY_QUERY = {
    "dedup_latest": CLEAN_ROWS_SQL,
    "superseded_rows": SUPERSEDED_ROWS_SQL,
    "correction_audit": CORRECTION_AUDIT_SQL,
    "anomaly_scoring": SCORED_DAYS_SQL,
    "daily_totals": DAILY_TOTALS_SQL,
    "anomaly_impact": ANOMALY_IMPACT_SQL,
    "anomaly_headline": ANOMALY_HEADLINE_SQL,
    "flagged_days": FLAGGED_DAYS_SQL,
    "timeline": TIMELINE_SQL,
    "weekday_profile": WEEKDAY_PROFILE_SQL,
    "calendar_frame_anomalies": CALENDAR_FRAME_SQL,
    "store_anomalies": STORE_SERIES_SQL,
    "product_anomalies": PRODUCT_SERIES_SQL,
    "category_anomalies": CATEGORY_SERIES_SQL,
    "region_anomalies": REGION_SERIES_SQL,
    "reconcile_totals": RAW_CLEAN_TOTALS_SQL,
    "revenue_inflation": REVENUE_INFLATION_SQL,
    "run_summary": RUN_SUMMARY_SQL,
    "store_performance": STORE_PERFORMANCE_SQL,
    "category_breakdown": CATEGORY_BREAKDOWN_SQL,
    "region_breakdown": REGION_BREAKDOWN_SQL,
    "monthly_trend": MONTHLY_TREND_SQL,
    "monthly_growth": MONTHLY_GROWTH_SQL,
    "category_month_trend": CATEGORY_MONTH_TREND_SQL,
    "sales_cube": SALES_CUBE_SQL,
    "store_month_sales": STORE_MONTH_SALES_SQL,
    "product_performance": PRODUCT_PERFORMANCE_SQL,
    "top_stores_per_region": TOP_STORES_PER_REGION_SQL,
    "basket_size_by_store": BASKET_SIZE_SQL,
    "discount_depth": DISCOUNT_DEPTH_SQL,
    "top_contributor": TOP_CONTRIBUTOR_SQL,
    "late_arrivals": LATE_ARRIVALS_SQL,
    "calendar_gap_days": CALENDAR_GAP_DAYS_SQL,
    "report_coverage_gap": COVERAGE_GAP_SQL,
    "dq_row_count": ROW_COUNT_CHECK_SQL,
    "dq_not_null": NOT_NULL_CHECK_SQL,
    "dq_lower_bound": LOWER_BOUND_CHECK_SQL,
    "dq_strict_bound": STRICT_BOUND_CHECK_SQL,
    "dq_duplicate_rate": DUPLICATE_RATE_SQL,
    "dq_orphans": ORPHANS_SQL,
    "dimension_quality": DIMENSION_QUALITY_SQL,
    "quality_gate": GATE_REPORT_SQL,
}

SCORED_DAYS_NO_RUN_SQL = SCORED_DAYS_PREFIX + """
SELECT date AS sale_date, weekday, CAST(daily_sales AS DECIMAL(15,2)) AS daily_sales, rolling_7day,
       pct_deviation, anomaly_type
FROM scored"""

SPIKE_DRIVERS_SQL = SCORED_DAYS_PREFIX + f""",
idx AS (SELECT date AS sale_date, anomaly_type, ROW_NUMBER() OVER (ORDER BY date) AS i FROM scored),
cat AS (SELECT p.category AS cat, c.date, SUM(c.net_sales) AS sales
        FROM clean c JOIN dim_product p ON c.product_id = p.product_id GROUP BY ALL),
cati AS (SELECT cat.*, idx.i FROM cat JOIN idx ON cat.date = idx.sale_date),
f AS (SELECT * FROM idx WHERE anomaly_type <> 'NORMAL'),
pairs AS (SELECT f.sale_date, f.anomaly_type, f.i AS j, cati.cat, cati.sales, cati.i
          FROM f JOIN cati ON cati.i BETWEEN f.i - 6 AND f.i),
agg AS (SELECT sale_date, anomaly_type, j, cat, SUM(sales) AS fs, SUM(sales) FILTER (WHERE i = j) AS ds,
               bool_or(i = j) AS on_day
        FROM pairs GROUP BY ALL),
res AS (SELECT sale_date, anomaly_type, cat,
               CAST(CASE WHEN on_day THEN COALESCE(ds, 0) ELSE 0 END AS DECIMAL(38,2)) AS day_sales,
               {_from_units(_half_away(_cents('fs'), 'least(j, 7)'), 2, 'DECIMAL(38,2)')} AS baseline
        FROM agg)
SELECT sale_date, anomaly_type, cat, day_sales, baseline, CAST(day_sales - baseline AS DECIMAL(38,2)) AS contribution,
       CAST(ROW_NUMBER() OVER (PARTITION BY sale_date ORDER BY abs(day_sales - baseline) DESC NULLS LAST,
                               cat NULLS FIRST) AS INTEGER) AS rank
FROM res"""

POINT_IN_TIME_SQL = "WITH " + CLEAN_ROWS_CTE + "," + DAYS_CTE + "," + _scored_cte(value_source="days") + """,
final AS (SELECT date AS sale_date, CAST(daily_sales AS DECIMAL(15,2)) AS final_sales, anomaly_type AS final_type
          FROM scored),
runs AS (SELECT date AS run, CAST(date AS TIMESTAMP) + INTERVAL 30 HOUR AS rt FROM dim_date),
vis AS (SELECT r.run, f.* FROM runs r JOIN fact_daily_sales f
        ON f.load_timestamp IS NOT NULL AND f.load_timestamp <= r.rt),
vclean AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (
              PARTITION BY run, date, store_id, product_id
              ORDER BY load_timestamp DESC NULLS LAST, net_sales DESC NULLS LAST,
                       units_sold DESC NULLS LAST, transaction_count DESC NULLS LAST) AS rn FROM vis) WHERE rn = 1),
vdays AS (SELECT c.run, c.date, SUM(c.net_sales) AS daily_sales
          FROM vclean c JOIN dim_date d ON c.date = d.date GROUP BY ALL),""" + _scored_cte(
    "run", "vdays").replace("framed AS", "vframed AS").replace("FROM framed", "FROM vframed").replace(
    "scored AS", "vscored AS") + """,
reported AS (SELECT run AS sale_date, CAST(daily_sales AS DECIMAL(15,2)) AS reported_sales,
                    anomaly_type AS reported_type FROM vscored WHERE date = run)
SELECT COALESCE(r.sale_date, f.sale_date) AS sale_date, r.reported_sales, r.reported_type, f.final_sales,
       f.final_type, r.reported_type IS DISTINCT FROM f.final_type AS changed
FROM reported r FULL JOIN final f ON r.sale_date = f.sale_date"""

TRANSFORM_SUMMARY_SQL = SCORED_DAYS_PREFIX + f""",
t AS (SELECT (SELECT COUNT(*) FROM fact_daily_sales) AS raw_rows,
             (SELECT SUM(net_sales) FROM fact_daily_sales) AS raw_revenue,
             (SELECT COUNT(*) FROM clean) AS clean_rows, (SELECT SUM(net_sales) FROM clean) AS clean_revenue),
a AS (SELECT COUNT(*) FILTER (WHERE anomaly_type = 'SPIKE') AS spike_days,
             SUM(daily_sales - rolling_7day) FILTER (WHERE anomaly_type = 'SPIKE') AS spike_impact,
             COUNT(*) FILTER (WHERE anomaly_type = 'DROP') AS drop_days,
             SUM(daily_sales - rolling_7day) FILTER (WHERE anomaly_type = 'DROP') AS drop_impact
      FROM scored)
SELECT raw_rows, CAST(raw_revenue AS DECIMAL(38,2)) AS raw_revenue, clean_rows,
       CAST(clean_revenue AS DECIMAL(38,2)) AS clean_revenue,
       {_from_units(_half_away(f"({_cents('raw_revenue')} - {_cents('clean_revenue')}) * 10000",
                               _cents('clean_revenue')), 2, 'DECIMAL(38,2)')} AS inflation_pct,
       spike_days, CAST(spike_impact AS DECIMAL(38,2)) AS spike_impact,
       drop_days, CAST(drop_impact AS DECIMAL(38,2)) AS drop_impact
FROM t, a"""

_STATE_SQL = SCORED_DAYS_SQL.replace(
    "fact_daily_sales", "(SELECT * FROM fact_daily_sales WHERE load_timestamp <= TIMESTAMP '2025-06-01')")

INCREMENTAL_SCORES_SQL = f"""
SELECT CASE WHEN s.sale_date IS NULL THEN {RUN_TS} ELSE TIMESTAMP '2025-06-01 06:00:00' END AS run_date, f.* EXCLUDE run_date
FROM ({SCORED_DAYS_SQL}) f LEFT JOIN ({_STATE_SQL}) s
  ON f.sale_date = s.sale_date AND f.weekday = s.weekday AND f.daily_sales IS NOT DISTINCT FROM s.daily_sales
 AND f.rolling_7day IS NOT DISTINCT FROM s.rolling_7day AND f.pct_deviation IS NOT DISTINCT FROM s.pct_deviation
 AND f.anomaly_type = s.anomaly_type"""

_WITHDRAWN = "COALESCE(load_timestamp >= TIMESTAMP '2025-03-28' AND load_timestamp < TIMESTAMP '2025-04-04', FALSE)"

WITHDRAWN_LOAD_SQL = "WITH " + CLEAN_ROWS_CTE + ", " + CLEAN_ROWS_CTE.replace("clean AS", "rest AS").replace(
    "FROM fact_daily_sales", f"FROM fact_daily_sales WHERE NOT {_WITHDRAWN}") + f"""
SELECT c.date, c.store_id, c.product_id, CASE WHEN r.there THEN 'RESTORED' ELSE 'REMOVED' END AS outcome,
       c.net_sales, c.load_timestamp, r.net_sales, r.load_timestamp
FROM clean c LEFT JOIN (SELECT *, TRUE AS there FROM rest) r
  ON c.date IS NOT DISTINCT FROM r.date AND c.store_id IS NOT DISTINCT FROM r.store_id
 AND c.product_id IS NOT DISTINCT FROM r.product_id
WHERE {_WITHDRAWN.replace("load_timestamp", "c.load_timestamp")}"""

THRESHOLD_SWEEP_SQL = "WITH " + CLEAN_ROWS_CTE + "," + DAYS_CTE + ", framed AS (" + " UNION ALL ".join(f"""
  SELECT {rows} AS frame_rows, {_cents('daily_sales')} AS x, SUM({_cents('daily_sales')}) OVER w AS s,
         COUNT(daily_sales) OVER w AS n
  FROM days WINDOW w AS (ORDER BY date ROWS BETWEEN {rows - 1} PRECEDING AND CURRENT ROW)""" for rows in (7, 14, 28)) + f"""),
labelled AS (
  SELECT frame_rows, threshold, x - {_half_away('s', 'n')} AS gap, s <> 0 AND (x * n - s) * 100 * sign(s) > threshold * abs(s) AS up,
         s <> 0 AND (x * n - s) * 100 * sign(s) < -threshold * abs(s) AS down
  FROM framed, range(1, 16) t(threshold))
SELECT g.frame_rows, t.threshold, COUNT(*) FILTER (WHERE up), COUNT(*) FILTER (WHERE down),
       {_from_units("COALESCE(SUM(gap) FILTER (WHERE up), 0)", 2, 'DECIMAL(38,2)')},
       {_from_units("COALESCE(SUM(gap) FILTER (WHERE down), 0)", 2, 'DECIMAL(38,2)')}
FROM (VALUES (7), (14), (28)) g(frame_rows), range(1, 16) t(threshold)
LEFT JOIN labelled l ON l.frame_rows = g.frame_rows AND l.threshold = t.threshold
GROUP BY ALL"""

STOCKOUTS_SQL = "WITH " + CLEAN_ROWS_CTE + f""",
pd AS (SELECT product_id, date, COALESCE(SUM(units_sold), 0) > 0 AS sold, COALESCE(SUM({_cents('net_sales')}), 0) AS x
       FROM clean WHERE product_id IS NOT NULL AND date IS NOT NULL GROUP BY ALL),
t AS (SELECT date, ROW_NUMBER() OVER (ORDER BY date) AS i FROM (SELECT DISTINCT date FROM pd WHERE sold)),
p AS (SELECT pd.*, i FROM pd JOIN t USING (date)),
g AS (SELECT product_id, i, LEAD(i) OVER (PARTITION BY product_id ORDER BY i) AS j FROM p WHERE sold),
e AS (SELECT g.*, j - i - 1 AS days, least(i, 7) AS span,
             (SELECT SUM(x) FROM p WHERE p.product_id = g.product_id AND p.i BETWEEN g.i - 6 AND g.i) AS x,
             (SELECT COUNT(*) FROM p WHERE p.product_id = g.product_id AND p.i BETWEEN g.i - 6 AND g.i AND sold) AS n
      FROM g WHERE j - i - 1 >= 7)
SELECT product_id, a.date, b.date, days, {_from_units(_half_away('x', 'span'), 2, 'DECIMAL(38,2)')},
       {_from_units(_half_away('x * days', 'span'), 2, 'DECIMAL(38,2)')}
FROM e JOIN t a ON a.i = e.i + 1 JOIN t b ON b.i = e.j - 1 WHERE n >= 4"""

SQL_BY_QUERY.update({
    "withdraw_sales_load": WITHDRAWN_LOAD_SQL,
    "anomaly_threshold_sweep": THRESHOLD_SWEEP_SQL,
    "suspected_stockouts": STOCKOUTS_SQL,
    "streaming_dedup_upsert": CLEAN_ROWS_SQL,
    "streaming_daily_totals": DAILY_TOTALS_SQL,
    "streaming_anomaly_monitor": SCORED_DAYS_NO_RUN_SQL,
    "incremental_anomaly_refresh": INCREMENTAL_SCORES_SQL,
    "spike_drivers": SPIKE_DRIVERS_SQL,
    "point_in_time_anomalies": POINT_IN_TIME_SQL,
    "clean_and_score": TRANSFORM_SUMMARY_SQL,
})


def _field(col: str) -> str:
    return (f"CASE WHEN h.pos_{col} > 0 THEN d.fields[h.pos_{col}] END AS {col}")


_SPLIT = ("list_transform(regexp_extract_all({line} || ',', '((?:[^,\"]*\"[^\"]*\")*[^,\"]*|[^,]*),', 1), "
          "lambda f: CASE WHEN regexp_full_match(f, '\"(?:[^\"]|\"\")*\"') "
          "THEN replace(substring(f, 2, length(f) - 2), '\"\"', '\"') ELSE f END)")

_COLS = ("date", "store_id", "product_id", "units_sold", "net_sales", "transaction_count", "load_timestamp")

FEED_FIELDS_SQL = f"""
WITH h AS (
  SELECT file_name, {', '.join(f"COALESCE(list_position(hdr, '{c}'), 0) AS pos_{c}" for c in _COLS)}
  FROM (SELECT file_name, {_SPLIT.format(line='line')} AS hdr FROM sales_feed_lines WHERE line_no = 1)),
d AS (SELECT file_name, line_no, {_SPLIT.format(line='line')} AS fields
      FROM sales_feed_lines WHERE line_no > 1 AND line <> '')
SELECT d.file_name, d.line_no, {', '.join(_field(c) for c in _COLS)}
FROM d LEFT JOIN h ON d.file_name = h.file_name"""

SQL_BY_QUERY["csv_scan"] = FEED_FIELDS_SQL

_TEXT_FORMS = {
    "date": ("^[0-9]{4}-[0-9]{2}-[0-9]{2}$", "DATE"),
    "store_id": ("^-?[0-9]+$", "BIGINT"),
    "product_id": ("^-?[0-9]+$", "BIGINT"),
    "units_sold": ("^-?[0-9]+$", "BIGINT"),
    "net_sales": ("^-?[0-9]+([.][0-9]{1,2})?$", "DECIMAL(12,2)"),
    "transaction_count": ("^-?[0-9]+$", "BIGINT"),
    "load_timestamp": ("^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?$", "TIMESTAMP"),
}


def _typed(col: str) -> str:
    form, kind = _TEXT_FORMS[col]
    t = f"trim({col}, ' ')"
    return f"CASE WHEN regexp_matches({t}, '{form}') THEN TRY_CAST({t} AS {kind}) END"


def _bad(col: str) -> str:
    return f"({col} IS NOT NULL AND trim({col}, ' ') <> '' AND ({_typed(col)}) IS NULL)"


TYPED_LINES_CTE = f"""
scan AS ({FEED_FIELDS_SQL}),
typed AS (
  SELECT file_name, line_no, {', '.join(f'{_typed(c)} AS {c}' for c in _COLS)},
         list_filter([{', '.join(f"CASE WHEN {_bad(c)} THEN '{c}' END" for c in _COLS)}], lambda x: x IS NOT NULL)
           AS bad_columns
  FROM scan)"""

TYPED_LINES_SQL = "WITH " + TYPED_LINES_CTE + f"""
SELECT file_name, line_no, {', '.join(_COLS)} FROM typed"""

FILE_VERDICT_CTE = TYPED_LINES_CTE + f""",
hdr AS (SELECT file_name, {_SPLIT.format(line='line')} AS header FROM sales_feed_lines WHERE line_no = 1),
files AS (
  SELECT DISTINCT l.file_name,
         COALESCE(list_bool_and([{', '.join(f"list_contains(h.header, '{c}')" for c in _COLS)}]), false) AS has_all
  FROM sales_feed_lines l LEFT JOIN hdr h ON l.file_name = h.file_name),
accepted AS (
  SELECT f.file_name FROM files f
  WHERE f.has_all AND NOT EXISTS (SELECT 1 FROM typed t WHERE t.file_name = f.file_name
                                                       AND len(t.bad_columns) > 0))"""

ACCEPTED_ROWS_SQL = "WITH " + FILE_VERDICT_CTE + f"""
SELECT t.file_name, t.line_no, {', '.join('t.' + c for c in _COLS)}
FROM typed t JOIN accepted a ON t.file_name = a.file_name"""

QUARANTINE_SQL = "WITH " + FILE_VERDICT_CTE + """
SELECT t.file_name, t.line_no, l.line, t.bad_columns
FROM typed t JOIN files f ON t.file_name = f.file_name
JOIN sales_feed_lines l ON l.file_name = t.file_name AND l.line_no = t.line_no
WHERE f.has_all AND len(t.bad_columns) > 0"""

_DECLARED_LIST = "[" + ", ".join(f"'{c}'" for c in _COLS) + "]"

SCHEMA_DRIFT_SQL = f"""
WITH hdr AS (SELECT file_name, {_SPLIT.format(line='line')} AS header FROM sales_feed_lines WHERE line_no = 1),
cnt AS (SELECT file_name, COUNT(*) FILTER (WHERE line_no > 1 AND line <> '') AS data_lines
        FROM sales_feed_lines GROUP BY file_name),
j AS (SELECT c.file_name, h.header, COALESCE(h.header, []) AS hh, c.data_lines
      FROM cnt c LEFT JOIN hdr h ON c.file_name = h.file_name),
k AS (SELECT *, list_filter(hh, lambda x: list_contains({_DECLARED_LIST}, x)) AS hf FROM j)
SELECT file_name, header AS header_columns,
       list_filter({_DECLARED_LIST}, lambda x: NOT list_contains(hh, x)) AS missing_columns,
       list_filter(hh, lambda x: NOT list_contains({_DECLARED_LIST}, x)) AS extra_columns,
       list_filter(hf, lambda x, i: list_position(hf, x) = i)
         <> list_filter({_DECLARED_LIST}, lambda x: list_contains(hh, x)) AS reordered,
       data_lines
FROM k"""

SQL_BY_QUERY.update({
    "typed_load": TYPED_LINES_SQL,
    "load_sales_files": ACCEPTED_ROWS_SQL,
    "streaming_feed_ingest": ACCEPTED_ROWS_SQL,
    "feed_quarantine": QUARANTINE_SQL,
    "feed_schema_drift": SCHEMA_DRIFT_SQL,
})

MERGED_CLEAN_SQL = "WITH " + FILE_VERDICT_CTE + f""",
src AS (SELECT {', '.join('t.' + c for c in _COLS)} FROM typed t JOIN accepted a ON t.file_name = a.file_name
        WHERE t.date IS NOT NULL AND t.store_id IS NOT NULL AND t.product_id IS NOT NULL),
{CLEAN_ROWS_CTE.strip()},
both_sides AS (SELECT * FROM clean UNION ALL SELECT * FROM src)
SELECT {', '.join(_COLS)}
FROM (SELECT *, ROW_NUMBER() OVER (
        PARTITION BY date, store_id, product_id
        ORDER BY load_timestamp DESC NULLS LAST, net_sales DESC NULLS LAST,
                 units_sold DESC NULLS LAST, transaction_count DESC NULLS LAST) AS rn
      FROM both_sides)
WHERE rn = 1"""

STAR_LOAD_AUDIT_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, {RUN_TS} AS load_timestamp, COUNT(*) AS row_count, 'SUCCESS' AS load_status "
    f"FROM {t}" for t in ("dim_date", "dim_store", "dim_product", "fact_daily_sales"))

REFRESH_SUMMARY_SQL = SCORED_DAYS_PREFIX + """
SELECT (SELECT COUNT(*) FROM fact_daily_sales) AS raw_count, (SELECT COUNT(*) FROM clean) AS clean_count,
       (SELECT COUNT(*) FROM fact_daily_sales) - (SELECT COUNT(*) FROM clean) AS dupes,
       COALESCE((SELECT CAST(SUM(net_sales) AS DOUBLE) FROM clean), 0.0) AS total_revenue,
       COUNT(*) FILTER (WHERE anomaly_type = 'SPIKE') AS spike_days,
       COUNT(*) FILTER (WHERE anomaly_type = 'DROP') AS drop_days,
       CAST(COALESCE(SUM(daily_sales - rolling_7day) FILTER (WHERE anomaly_type = 'SPIKE'), 0) AS DOUBLE)
         AS spike_impact,
       CAST(COALESCE(SUM(daily_sales - rolling_7day) FILTER (WHERE anomaly_type = 'DROP'), 0) AS DOUBLE)
         AS drop_impact
FROM scored"""

DASHBOARD_DOCUMENT_SQL = SCORED_DAYS_PREFIX + """,
sp AS (SELECT s.store_id, s.store_name AS name, s.region, s.city, SUM(c.net_sales) AS sales,
              SUM(c.units_sold) AS units
       FROM clean c JOIN dim_store s ON c.store_id = s.store_id GROUP BY ALL),
cb AS (SELECT p.category AS cat, SUM(c.net_sales) AS sales, SUM(c.units_sold) AS units
       FROM clean c JOIN dim_product p ON c.product_id = p.product_id GROUP BY ALL),
rb AS (SELECT s.region, SUM(c.net_sales) AS sales
       FROM clean c JOIN dim_store s ON c.store_id = s.store_id GROUP BY ALL),
mt AS (SELECT strftime(date, '%Y-%m') AS month, SUM(net_sales) AS sales FROM clean GROUP BY 1)
SELECT '2025-07-01T06:00:00' AS generated_at,
       (SELECT COUNT(*) FROM fact_daily_sales) AS raw_count, (SELECT COUNT(*) FROM clean) AS clean_count,
       (SELECT COUNT(*) FROM fact_daily_sales) - (SELECT COUNT(*) FROM clean) AS dupes,
       COALESCE((SELECT CAST(SUM(net_sales) AS DOUBLE) FROM clean), 0.0) AS total_revenue,
       (SELECT COUNT(*) FROM scored WHERE anomaly_type = 'SPIKE') AS spike_days,
       (SELECT COUNT(*) FROM scored WHERE anomaly_type = 'DROP') AS drop_days,
       COALESCE((SELECT CAST(SUM(daily_sales - rolling_7day) AS DOUBLE) FROM scored WHERE anomaly_type = 'SPIKE'), 0.0)
         AS spike_impact,
       COALESCE((SELECT CAST(SUM(daily_sales - rolling_7day) AS DOUBLE) FROM scored WHERE anomaly_type = 'DROP'), 0.0)
         AS drop_impact,
       (SELECT list({'date': strftime(date, '%Y-%m-%d'), 'weekday': weekday,
                     'sales': COALESCE(CAST(daily_sales AS DOUBLE), 0.0),
                     'rolling': COALESCE(CAST(rolling_7day AS DOUBLE), 0.0),
                     'dev': COALESCE(CAST(pct_deviation AS DOUBLE), 0.0), 'type': anomaly_type} ORDER BY date)
        FROM scored) AS timeline,
       (SELECT list({'store_id': store_id, 'name': name, 'region': region, 'city': city,
                     'sales': COALESCE(CAST(sales AS DOUBLE), 0.0), 'units': COALESCE(CAST(units AS BIGINT), 0)}
                    ORDER BY sales DESC NULLS LAST, store_id NULLS FIRST, name NULLS FIRST, region NULLS FIRST,
                             city NULLS FIRST)
        FROM sp) AS store_data,
       (SELECT list({'cat': cat, 'sales': COALESCE(CAST(sales AS DOUBLE), 0.0),
                     'units': COALESCE(CAST(units AS BIGINT), 0)} ORDER BY sales DESC NULLS LAST, cat NULLS FIRST)
        FROM cb) AS cat_data,
       (SELECT list({'region': region, 'sales': COALESCE(CAST(sales AS DOUBLE), 0.0)}
                    ORDER BY sales DESC NULLS LAST, region NULLS FIRST) FROM rb) AS region_data,
       (SELECT list({'month': month, 'sales': COALESCE(CAST(sales AS DOUBLE), 0.0)} ORDER BY month NULLS FIRST)
        FROM mt) AS monthly_data"""

SQL_BY_QUERY.update({
    "merge_feed_into_fact": MERGED_CLEAN_SQL,
    "ingest_star_schema": STAR_LOAD_AUDIT_SQL,
    "sales_refresh": REFRESH_SUMMARY_SQL,
    "resume_sales_refresh": REFRESH_SUMMARY_SQL,
    "dashboard_export": DASHBOARD_DOCUMENT_SQL,
})

STORE_OPENING_GAPS_SQL = "WITH " + CLEAN_ROWS_CTE + """,
opened AS (SELECT DISTINCT store_id, store_open_date FROM dim_store WHERE store_open_date IS NOT NULL)
SELECT o.store_id, o.store_open_date, MIN(c.date) AS first_sale_date,
       COUNT(*) FILTER (WHERE c.date < o.store_open_date) AS rows_before_open,
       CAST(COALESCE(SUM(c.net_sales) FILTER (WHERE c.date < o.store_open_date), 0) AS DECIMAL(38,2))
         AS sales_before_open
FROM clean c JOIN opened o ON c.store_id = o.store_id
WHERE c.date IS NOT NULL
GROUP BY o.store_id, o.store_open_date
HAVING COUNT(*) FILTER (WHERE c.date < o.store_open_date) > 0"""

SQL_BY_QUERY["store_opening_gaps"] = STORE_OPENING_GAPS_SQL


def _renamed_scoring(series_cols: str, source: str, tag: str) -> str:
    return _scored_cte(series_cols, source, base_kind="DECIMAL(38,2)", dev_kind="DECIMAL(38,4)").replace(
        "framed AS", f"{tag}_framed AS").replace("FROM framed", f"FROM {tag}_framed").replace(
        "scored AS", f"{tag}_scored AS")


FLAGGED_DAY_BREADTH_SQL = SCORED_DAYS_PREFIX + """,
st AS (SELECT c.store_id AS series, c.date, SUM(c.net_sales) AS daily_sales
       FROM clean c JOIN dim_date d ON c.date = d.date GROUP BY ALL),""" + _renamed_scoring("series", "st", "st") + """,
ct AS (SELECT p.category AS series, c.date, SUM(c.net_sales) AS daily_sales
       FROM clean c JOIN dim_date d ON c.date = d.date JOIN dim_product p ON c.product_id = p.product_id
       GROUP BY ALL),""" + _renamed_scoring("series", "ct", "ct") + """,
sd AS (SELECT date, COUNT(*) AS n, COUNT(*) FILTER (WHERE anomaly_type = 'SPIKE') AS sp,
              COUNT(*) FILTER (WHERE anomaly_type = 'DROP') AS dr FROM st_scored GROUP BY date),
cd AS (SELECT date, COUNT(*) AS n, COUNT(*) FILTER (WHERE anomaly_type = 'SPIKE') AS sp,
              COUNT(*) FILTER (WHERE anomaly_type = 'DROP') AS dr FROM ct_scored GROUP BY date)
SELECT s.date AS sale_date, s.anomaly_type,
       COALESCE(sd.n, 0) AS stores_scored,
       COALESCE(CASE WHEN s.anomaly_type = 'SPIKE' THEN sd.sp ELSE sd.dr END, 0) AS stores_same,
       COALESCE(CASE WHEN s.anomaly_type = 'SPIKE' THEN sd.dr ELSE sd.sp END, 0) AS stores_opposite,
       COALESCE(cd.n, 0) AS categories_scored,
       COALESCE(CASE WHEN s.anomaly_type = 'SPIKE' THEN cd.sp ELSE cd.dr END, 0) AS categories_same,
       COALESCE(CASE WHEN s.anomaly_type = 'SPIKE' THEN cd.dr ELSE cd.sp END, 0) AS categories_opposite
FROM scored s LEFT JOIN sd ON sd.date = s.date LEFT JOIN cd ON cd.date = s.date
WHERE s.anomaly_type <> 'NORMAL'"""

SQL_BY_QUERY["flagged_day_breadth"] = FLAGGED_DAY_BREADTH_SQL

STORE_DISCOUNT_DEPTH_SQL = "WITH " + CLEAN_ROWS_CTE + """,
g AS (SELECT c.store_id, strftime(c.date, '%Y-%m') AS month, SUM(c.units_sold) AS units,
             SUM(c.units_sold * p.price) AS list_value, SUM(c.net_sales) AS net_sales
      FROM clean c JOIN dim_product p ON c.product_id = p.product_id
      WHERE p.price IS NOT NULL AND c.units_sold IS NOT NULL AND c.net_sales IS NOT NULL
      GROUP BY 1, 2)
SELECT store_id, month, CAST(units AS BIGINT) AS units, CAST(list_value AS DECIMAL(38,2)) AS list_value,
       CAST(net_sales AS DECIMAL(38,2)) AS net_sales,
       CASE WHEN list_value <> 0 THEN (1 - CAST(net_sales AS DOUBLE) / CAST(list_value AS DOUBLE)) * 100 END
         AS discount_pct
FROM g"""

SQL_BY_QUERY["store_discount_depth"] = STORE_DISCOUNT_DEPTH_SQL

LATE_LOAD_IMPACT_SQL = "WITH replay AS (" + POINT_IN_TIME_SQL + """)
SELECT strftime(sale_date, '%Y-%m') AS month, COUNT(*) AS days,
       COUNT(*) FILTER (WHERE changed) AS relabelled,
       COUNT(*) FILTER (WHERE reported_type IS NULL) AS unreported,
       CAST(COALESCE(SUM(final_sales - reported_sales)
            FILTER (WHERE final_sales IS NOT NULL AND reported_sales IS NOT NULL), 0) AS DECIMAL(38,2))
         AS revised_sales,
       CAST(COALESCE(SUM(abs(final_sales - reported_sales))
            FILTER (WHERE final_sales IS NOT NULL AND reported_sales IS NOT NULL), 0) AS DECIMAL(38,2))
         AS abs_revised_sales
FROM replay WHERE final_type IS NOT NULL GROUP BY 1"""

SQL_BY_QUERY["late_load_impact"] = LATE_LOAD_IMPACT_SQL

STORE_STREAKS_SQL = "WITH s AS (" + STORE_SERIES_SQL + """),
m AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY store_id ORDER BY sale_date)
               - ROW_NUMBER() OVER (PARTITION BY store_id, anomaly_type ORDER BY sale_date) AS island
      FROM s)
SELECT store_id, anomaly_type, MIN(sale_date) AS start_date, MAX(sale_date) AS end_date, COUNT(*) AS days,
       CAST(SUM(daily_sales - rolling_7day) AS DECIMAL(38,2)) AS gap_sales
FROM m WHERE anomaly_type <> 'NORMAL' GROUP BY store_id, anomaly_type, island"""

SQL_BY_QUERY["store_anomaly_streaks"] = STORE_STREAKS_SQL

REGION_SHARE_SHIFT_SQL = "WITH " + CLEAN_ROWS_CTE + """,
g AS (SELECT s.region, strftime(c.date, '%Y-%m') AS month, SUM(c.net_sales) AS sales
      FROM clean c JOIN dim_store s ON c.store_id = s.store_id WHERE c.date IS NOT NULL GROUP BY ALL),
sh AS (SELECT *, CASE WHEN SUM(sales) OVER (PARTITION BY month) <> 0
                      THEN CAST(sales * 100 AS DOUBLE) / CAST(SUM(sales) OVER (PARTITION BY month) AS DOUBLE)
                 END AS share_pct
       FROM g)
SELECT a.region, a.month, CAST(a.sales AS DECIMAL(38,2)) AS sales, a.share_pct, b.share_pct AS prev_share_pct,
       a.share_pct - b.share_pct AS share_change_pts
FROM sh a LEFT JOIN sh b ON a.region IS NOT DISTINCT FROM b.region
 AND b.month = strftime(CAST(a.month || '-01' AS DATE) - INTERVAL 1 MONTH, '%Y-%m')"""

SQL_BY_QUERY["region_share_shift"] = REGION_SHARE_SHIFT_SQL

FEED_RETURNS_SQL = "WITH " + TYPED_LINES_CTE + "," + CLEAN_ROWS_CTE.replace("clean AS", "sent AS").replace(
    "fact_daily_sales", "typed") + """,
r AS (SELECT *, (units_sold < 0 OR net_sales < 0) AS is_return FROM sent
      WHERE date IS NOT NULL AND store_id IS NOT NULL),
g AS (SELECT store_id, strftime(date, '%Y-%m') AS month,
             COUNT(*) FILTER (WHERE is_return) AS return_lines,
             CAST(COALESCE(SUM(abs(units_sold)) FILTER (WHERE is_return), 0) AS BIGINT) AS returned_units,
             CAST(COALESCE(SUM(abs(net_sales)) FILTER (WHERE is_return), 0) AS DECIMAL(38,2)) AS returned_sales,
             CAST(COALESCE(SUM(net_sales) FILTER (WHERE is_return IS NOT TRUE), 0) AS DECIMAL(38,2)) AS gross_sales
      FROM r GROUP BY 1, 2)
SELECT *, CASE WHEN gross_sales <> 0 THEN CAST(returned_sales AS DOUBLE) * 100 / CAST(gross_sales AS DOUBLE) END
            AS return_share_pct
FROM g"""

SQL_BY_QUERY["feed_returns"] = FEED_RETURNS_SQL

FILE_LOAD_AUDIT_SQL = "WITH " + FILE_VERDICT_CTE + f""",
miss AS (SELECT f.file_name,
                list_filter({_DECLARED_LIST}, lambda x: NOT list_contains(COALESCE(h.header, []), x)) AS missing
         FROM (SELECT DISTINCT file_name FROM sales_feed_lines) f LEFT JOIN hdr h ON f.file_name = h.file_name),
firstbad AS (SELECT file_name, arg_min(bad_columns[1], line_no) AS col, MIN(line_no) AS line_no
             FROM typed WHERE len(bad_columns) > 0 GROUP BY file_name),
cnt AS (SELECT file_name, COUNT(*) AS n FROM typed GROUP BY file_name),
v AS (SELECT m.file_name, COALESCE(c.n, 0) AS data_lines,
             CASE WHEN len(m.missing) > 0 THEN 'missing column ' || array_to_string(m.missing, ', ')
                  WHEN b.line_no IS NOT NULL
                  THEN 'unreadable value in line ' || CAST(b.line_no AS VARCHAR) || ' column ' || b.col END AS cause
      FROM miss m LEFT JOIN cnt c ON m.file_name = c.file_name LEFT JOIN firstbad b ON m.file_name = b.file_name)
SELECT file_name, {RUN_TS} AS load_timestamp,
       CAST(CASE WHEN cause IS NULL THEN data_lines ELSE 0 END AS BIGINT) AS row_count,
       CASE WHEN cause IS NULL THEN 'SUCCESS' ELSE substring('FAILED: ' || cause, 1, 200) END AS load_status
FROM v"""

SQL_BY_QUERY["load_audit"] = FILE_LOAD_AUDIT_SQL

CATEGORY_MIX_SHIFT_SQL = "WITH " + CLEAN_ROWS_CTE + """,
g AS (SELECT s.region, p.category, strftime(c.date, '%Y-%m') AS month, SUM(c.net_sales) AS sales
      FROM clean c JOIN dim_store s ON c.store_id = s.store_id JOIN dim_product p ON c.product_id = p.product_id
      WHERE c.date IS NOT NULL GROUP BY ALL),
sh AS (SELECT *, CASE WHEN SUM(sales) OVER (PARTITION BY region, month) <> 0
                      THEN CAST(sales * 100 AS DOUBLE) / CAST(SUM(sales) OVER (PARTITION BY region, month) AS DOUBLE)
                 END AS share_pct
       FROM g)
SELECT a.region, a.category, a.month, CAST(a.sales AS DECIMAL(38,2)) AS sales, a.share_pct,
       b.share_pct AS prev_share_pct, a.share_pct - b.share_pct AS share_change_pts
FROM sh a LEFT JOIN sh b ON a.region IS NOT DISTINCT FROM b.region AND a.category IS NOT DISTINCT FROM b.category
 AND b.month = strftime(CAST(a.month || '-01' AS DATE) - INTERVAL 1 MONTH, '%Y-%m')"""

SQL_BY_QUERY["category_mix_shift"] = CATEGORY_MIX_SHIFT_SQL


def _titled(column: str) -> str:
    words = f"string_split(lower(trim({column})), ' ')"
    return f"array_to_string(list_transform({words}, lambda w: upper(w[1]) || w[2:]), ' ')"


def _agreed(table: str, key: str, columns: dict[str, str]) -> str:
    values = ", ".join(f"{value} AS {name}" for name, value in columns.items())
    picks = ", ".join(f"CASE WHEN COUNT(DISTINCT {name}) = 1 THEN MIN({name}) END AS {name}" for name in columns)
    return f"SELECT {key}, {picks} FROM (SELECT {key}, {values} FROM {table}) GROUP BY {key}"


SALES_MART_SQL = "WITH " + CLEAN_ROWS_CTE + f""",
s AS ({_agreed("dim_store", "store_id", {"store_name": "NULLIF(trim(store_name), '')",
                                         "region": f"NULLIF({_titled('region')}, '')",
                                         "city": "NULLIF(trim(city), '')", "store_open_date": "store_open_date"})}),
p AS ({_agreed("dim_product", "product_id", {"product_name": "NULLIF(trim(product_name), '')",
                                             "category": f"NULLIF({_titled('category')}, '')", "price": "price"})})
SELECT c.date, c.store_id, c.product_id, units_sold, net_sales, transaction_count, year, month, weekday,
       store_name, region, city, store_open_date, product_name, category, price
FROM clean c LEFT JOIN dim_date d ON c.date = d.date LEFT JOIN s ON c.store_id = s.store_id
LEFT JOIN p ON c.product_id = p.product_id"""

ROW_QUARANTINE_SQL = """
SELECT * FROM (
  SELECT date, store_id, product_id, units_sold, net_sales, transaction_count, load_timestamp,
         list_filter([CASE WHEN date IS NULL THEN 'null date' END,
                      CASE WHEN store_id IS NULL THEN 'null store_id' END,
                      CASE WHEN product_id IS NULL THEN 'null product_id' END,
                      CASE WHEN units_sold IS NULL THEN 'null units_sold' END,
                      CASE WHEN net_sales IS NULL THEN 'null net_sales' END,
                      CASE WHEN units_sold < 0 THEN 'negative units_sold' END,
                      CASE WHEN net_sales < 0 THEN 'negative net_sales' END,
                      CASE WHEN store_id NOT IN (SELECT store_id FROM dim_store WHERE store_id IS NOT NULL)
                           THEN 'unknown store_id' END,
                      CASE WHEN product_id NOT IN (SELECT product_id FROM dim_product WHERE product_id IS NOT NULL)
                           THEN 'unknown product_id' END], lambda x: x IS NOT NULL) AS reasons
  FROM fact_daily_sales)
WHERE len(reasons) > 0"""

FEED_RECONCILIATION_SQL = "WITH " + FILE_VERDICT_CTE + f""",
src AS (SELECT t.* FROM typed t JOIN accepted a ON t.file_name = a.file_name),
{CLEAN_ROWS_CTE.strip()},
{CLEAN_ROWS_CTE.strip().replace("clean AS", "sent AS").replace("fact_daily_sales", "src")},
met AS (
  SELECT COALESCE(f.date, c.date) AS date, f.date IS NOT NULL AS f, c.date IS NOT NULL AS c,
         f.units_sold IS NOT DISTINCT FROM c.units_sold AND f.net_sales IS NOT DISTINCT FROM c.net_sales AS same,
         COALESCE(f.net_sales, 0) - COALESCE(c.net_sales, 0) AS gap
  FROM (SELECT * FROM sent WHERE date IS NOT NULL AND store_id IS NOT NULL AND product_id IS NOT NULL) f
  FULL JOIN (SELECT * FROM clean WHERE date IS NOT NULL AND store_id IS NOT NULL AND product_id IS NOT NULL) c
    ON f.date = c.date AND f.store_id = c.store_id AND f.product_id = c.product_id)
SELECT date, COUNT(*) FILTER (f), COUNT(*) FILTER (c), COUNT(*) FILTER (f AND NOT c), COUNT(*) FILTER (c AND NOT f),
       COUNT(*) FILTER (f AND c AND same), COUNT(*) FILTER (f AND c AND NOT same),
       CAST(COALESCE(SUM(gap) FILTER (f AND c AND NOT same), 0) AS DECIMAL(38,2))
FROM met GROUP BY date"""

# Deduplicates all raw sales anew for every closing.
MONTHLY_CLOSE_SQL = """
WITH raw AS (SELECT *, date_trunc('month', date) AS sale FROM fact_daily_sales WHERE date IS NOT NULL),
months AS (SELECT CAST(unnest(generate_series(
             CAST(MIN(sale) AS TIMESTAMP),
             CAST(GREATEST(MAX(sale), MAX(date_trunc('month', load_timestamp))) AS TIMESTAMP),
             INTERVAL 1 MONTH)) AS DATE) AS m FROM raw),
kept AS (
  SELECT m, sale, net_sales, ROW_NUMBER() OVER (
           PARTITION BY m, date, store_id, product_id
           ORDER BY load_timestamp DESC NULLS LAST, net_sales DESC NULLS LAST) AS rn
  FROM raw JOIN months ON load_timestamp IS NULL OR load_timestamp < m + INTERVAL 1 MONTH + INTERVAL 4 DAY),
balances AS (SELECT m, sale, SUM(COALESCE(net_sales, 0)) AS balance FROM kept WHERE rn = 1 GROUP BY m, sale),
amounts AS (
  SELECT m, s.sale, COALESCE(balance, 0) - CASE WHEN m = s.sale THEN 0 ELSE COALESCE(
           LAG(balance) OVER (PARTITION BY s.sale ORDER BY m), 0) END AS amount
  FROM months JOIN (SELECT DISTINCT sale FROM raw) s ON TRUE LEFT JOIN balances b USING (m, sale))
SELECT strftime(m, '%Y-%m'), strftime(sale, '%Y-%m'), CAST(amount AS DECIMAL(38,2))
FROM amounts WHERE m = sale OR (m > sale AND amount <> 0)"""

SQL_BY_QUERY.update({
    "monthly_close": MONTHLY_CLOSE_SQL,
    "sales_mart": SALES_MART_SQL,
    "sales_row_quarantine": ROW_QUARANTINE_SQL,
    "feed_fact_reconciliation": FEED_RECONCILIATION_SQL,
})
