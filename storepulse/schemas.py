"""Declared table schemas as ordered (column, Spark type) pairs."""

from __future__ import annotations

FACT = (("date", "date"), ("store_id", "bigint"), ("product_id", "bigint"),
        ("units_sold", "bigint"), ("net_sales", "decimal(12,2)"),
        ("transaction_count", "bigint"), ("load_timestamp", "timestamp_ntz"))
DIM_DATE = (("date", "date"), ("year", "bigint"), ("month", "bigint"), ("day", "bigint"),
            ("weekday", "string"))
DIM_STORE = (("store_id", "bigint"), ("store_name", "string"), ("region", "string"),
             ("city", "string"), ("store_open_date", "date"))
DIM_PRODUCT = (("product_id", "bigint"), ("product_name", "string"), ("category", "string"),
               ("price", "decimal(10,2)"))
FEED_LINES = (("file_name", "string"), ("line_no", "bigint"), ("line", "string"),
              ("received_at", "timestamp_ntz"))
LOAD_LOG = (("table_name", "string"), ("load_timestamp", "timestamp_ntz"),
            ("row_count", "bigint"), ("load_status", "string"))
ANOMALY = (("run_date", "timestamp_ntz"), ("sale_date", "date"), ("weekday", "string"),
           ("daily_sales", "decimal(15,2)"), ("rolling_7day", "decimal(15,2)"),
           ("pct_deviation", "decimal(8,4)"), ("anomaly_type", "string"))
DASHBOARD = """generated_at string, raw_count bigint, clean_count bigint, dupes bigint, total_revenue double,
    spike_days bigint, drop_days bigint, spike_impact double, drop_impact double,
    timeline array<struct<date: string, weekday: string, sales: double, rolling: double, dev: double, type: string>>,
    store_data array<struct<store_id: bigint, name: string, region: string, city: string, sales: double, units: bigint>>,
    cat_data array<struct<cat: string, sales: double, units: bigint>>,
    region_data array<struct<region: string, sales: double>>,
    monthly_data array<struct<month: string, sales: double>>"""

# Stored input tables in load order, with their declared schemas.
STAR_TABLES = {
    "dim_date": DIM_DATE,
    "dim_store": DIM_STORE,
    "dim_product": DIM_PRODUCT,
    "fact_daily_sales": FACT,
}

# The sales business key and the order that decides which version is latest.
BUSINESS_KEY = ("date", "store_id", "product_id")
VERSION_ORDER = ("load_timestamp", "net_sales", "units_sold", "transaction_count")
FACT_COLUMNS = tuple(name for name, _ in FACT)

# Columns that must never be null in raw sales.
REQUIRED_COLUMNS = ("date", "store_id", "product_id", "units_sold", "net_sales")


def ddl(columns) -> str:
    """DDL text for a column list, usable as a DataFrame schema."""
    return ", ".join(f"`{name}` {kind}" for name, kind in columns)
