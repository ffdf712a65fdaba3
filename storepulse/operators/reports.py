"""Sales breakdowns for the dashboard and for analysts.

Each breakdown aggregates clean rows by the dimension key first (a partial,
map-side aggregate), then joins the few resulting rows to the dimension and
groups again. The result equals joining every fact row, including the way a
repeated dimension row multiplies sales, but the join never sees fact volume
and a hot store or product cannot skew it.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storepulse.functions.exact import pct_change_half_away
from storepulse.session import fresh_location

MONEY = "decimal(38,2)"


def month_of(col: str = "date") -> Column:
    """The date as 'yyyy-MM' text; null for a null date."""
    return F.date_format(F.col(col), "yyyy-MM")


def with_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row frame to every row of ``df``.

    The broadcast side is a single aggregate row, so the join costs one pass.
    """
    return (df.withColumn("_one", F.lit(1))
            .join(F.broadcast(one_row.withColumn("_one", F.lit(1))), "_one")
            .drop("_one"))


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den as a double; null when den is 0 or null."""
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def global_row_number(df: DataFrame, order: list, name: str) -> DataFrame:
    """Add 1-based positions in a total ``order`` without a one-task window.

    Rows are range-partitioned on the order and sorted within partitions;
    a row's position is its index inside its partition plus the row count
    of all earlier partitions, taken from a per-partition count table of
    at most one row per partition (broadcast). Range bounds come from a
    sample, so the partitioned rows are stored once and both the counts and
    the result are read from that copy.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_in_part", F.monotonically_increasing_id()))
    stage = fresh_location(df.sparkSession, "ordered")
    ranged.write.parquet(stage)
    ranged = df.sparkSession.read.parquet(stage)
    local = F.col("_in_part") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_rows"))
    offsets = counts.select("_pid", F.coalesce(F.sum("_rows").over(
        Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"))
    return (ranged.join(F.broadcast(offsets), "_pid")
            .withColumn(name, (F.col("_offset") + local + 1).cast("bigint"))
            .drop("_pid", "_in_part", "_offset"))


def store_performance(clean: DataFrame, stores: DataFrame) -> DataFrame:
    """Sales and units per store row, best-selling first."""
    per_store = clean.groupBy("store_id").agg(F.sum("net_sales").alias("_s"),
                                              F.sum("units_sold").alias("_u"))
    joined = per_store.join(stores.select("store_id", "store_name", "region", "city"), "store_id")
    return (joined.groupBy("store_id", "store_name", "region", "city")
            .agg(F.sum("_s").cast(MONEY).alias("sales"), F.sum("_u").cast("bigint").alias("units"))
            .select("store_id", F.col("store_name").alias("name"), "region", "city", "sales", "units")
            .orderBy(F.desc_nulls_last("sales"), F.asc_nulls_first("store_id"),
                     F.asc_nulls_first("name"), F.asc_nulls_first("region"),
                     F.asc_nulls_first("city")))


def category_breakdown(clean: DataFrame, products: DataFrame) -> DataFrame:
    """Sales and units per category text, largest first."""
    per_product = clean.groupBy("product_id").agg(F.sum("net_sales").alias("_s"),
                                                  F.sum("units_sold").alias("_u"))
    joined = per_product.join(products.select("product_id", "category"), "product_id")
    return (joined.groupBy("category")
            .agg(F.sum("_s").cast(MONEY).alias("sales"), F.sum("_u").cast("bigint").alias("units"))
            .select(F.col("category").alias("cat"), "sales", "units")
            .orderBy(F.desc_nulls_last("sales"), F.asc_nulls_first("cat")))


def region_breakdown(clean: DataFrame, stores: DataFrame) -> DataFrame:
    """Sales per region text, largest first."""
    per_store = clean.groupBy("store_id").agg(F.sum("net_sales").alias("_s"))
    joined = per_store.join(stores.select("store_id", "region"), "store_id")
    return (joined.groupBy("region").agg(F.sum("_s").cast(MONEY).alias("sales"))
            .orderBy(F.desc_nulls_last("sales"), F.asc_nulls_first("region")))


def monthly_trend(clean: DataFrame) -> DataFrame:
    """Sales per 'yyyy-MM' month over all clean rows, in month order."""
    return (clean.groupBy(month_of().alias("month"))
            .agg(F.sum("net_sales").cast(MONEY).alias("sales"))
            .orderBy(F.asc_nulls_first("month")))


def monthly_growth(monthly: DataFrame) -> DataFrame:
    """Month-over-month change of monthly sales, rounded once to 2 places."""
    months = monthly.where(F.col("month").isNotNull()).select("month", "sales")
    prev = months.select(
        F.date_format(F.add_months(F.to_date(F.concat("month", F.lit("-01"))), 1), "yyyy-MM")
        .alias("month"), F.col("sales").alias("prev_sales"))
    joined = months.join(prev, "month", "left")
    growth = F.when(F.col("prev_sales") != 0,
                    pct_change_half_away(F.col("sales"), F.col("prev_sales"), 2, MONEY))
    return joined.select("month", "sales", F.col("prev_sales").cast(MONEY).alias("prev_sales"),
                         growth.alias("growth_pct")).orderBy("month")


def category_month_trend(clean: DataFrame, products: DataFrame) -> DataFrame:
    """Sales per (category, month) and the category's share of that month."""
    per_product = clean.groupBy("product_id", month_of().alias("month")) \
        .agg(F.sum("net_sales").alias("_s"))
    joined = per_product.join(products.select("product_id", "category"), "product_id")
    grouped = joined.groupBy("category", "month").agg(F.sum("_s").cast(MONEY).alias("sales"))
    month_total = F.sum("sales").over(Window.partitionBy("month"))
    return grouped.select(F.col("category").alias("cat"), "month", "sales",
                          safe_ratio(F.col("sales") * 100, month_total).alias("share_pct"))


def sales_cube(clean: DataFrame, stores: DataFrame, products: DataFrame) -> DataFrame:
    """Sales and units for every subset of {region, category, month}."""
    per_cell = clean.groupBy("store_id", "product_id", month_of().alias("month")) \
        .agg(F.sum("net_sales").alias("_s"), F.sum("units_sold").alias("_u"))
    joined = (per_cell.join(stores.select("store_id", "region"), "store_id")
              .join(products.select("product_id", "category"), "product_id"))
    return (joined.cube("region", "category", "month")
            .agg(F.sum("_s").cast(MONEY).alias("sales"), F.sum("_u").cast("bigint").alias("units"),
                 F.grouping("region").alias("_gr"), F.grouping("category").alias("_gc"),
                 F.grouping("month").alias("_gm"))
            .select("region", "category", "month",
                    (F.col("_gr") == 1).alias("all_regions"),
                    (F.col("_gc") == 1).alias("all_categories"),
                    (F.col("_gm") == 1).alias("all_months"), "sales", "units"))


def store_month_sales(clean: DataFrame) -> DataFrame:
    """Rows, sales, units and transactions per (store_id, month)."""
    return (clean.groupBy("store_id", month_of().alias("month"))
            .agg(F.count(F.lit(1)).alias("rows"), F.sum("net_sales").cast(MONEY).alias("sales"),
                 F.sum("units_sold").cast("bigint").alias("units"),
                 F.sum("transaction_count").cast("bigint").alias("transactions")))


def product_performance(clean: DataFrame) -> DataFrame:
    """Sales, units and selling days per product, with a gap-free rank.

    Rows are first reduced to one per (product, date), then per product;
    the rank is assigned by a distributed global ordering.
    """
    per_day = clean.groupBy("product_id", "date").agg(F.sum("net_sales").alias("_s"),
                                                      F.sum("units_sold").alias("_u"))
    per_product = per_day.groupBy("product_id").agg(
        F.sum("_s").cast(MONEY).alias("sales"), F.sum("_u").cast("bigint").alias("units"),
        F.count("date").alias("days_sold"))
    order = [F.desc_nulls_last("sales"), F.asc_nulls_first("product_id")]
    return global_row_number(per_product, order, "sales_rank")


def top_stores_per_region(store_perf: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` best-selling store rows of each region text."""
    order = Window.partitionBy("region").orderBy(
        F.desc_nulls_last("sales"), F.asc_nulls_first("store_id"), F.asc_nulls_first("name"),
        F.asc_nulls_first("city"))
    return (store_perf.withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k)
            .select("region", "rank", "store_id", "name", "city", "sales", "units"))


def basket_size_by_store(clean: DataFrame) -> DataFrame:
    """Average revenue and units per transaction for each store."""
    counted = clean.where(F.col("transaction_count").isNotNull())
    agg = counted.groupBy("store_id").agg(
        F.sum("transaction_count").cast("bigint").alias("transactions"),
        F.sum("net_sales").alias("_s"), F.sum("units_sold").alias("_u"))
    return agg.select("store_id", "transactions",
                      safe_ratio(F.col("_s"), F.col("transactions")).alias("avg_basket"),
                      safe_ratio(F.col("_u"), F.col("transactions")).alias("units_per_transaction"))


def discount_depth(clean: DataFrame, products: DataFrame) -> DataFrame:
    """Per category: realised revenue against list price times units."""
    priced = clean.where(F.col("units_sold").isNotNull() & F.col("net_sales").isNotNull())
    per_product = priced.groupBy("product_id").agg(F.sum("units_sold").alias("_u"),
                                                   F.sum("net_sales").alias("_s"))
    listed = products.where(F.col("price").isNotNull()).select("product_id", "category", "price")
    joined = per_product.join(listed, "product_id")
    agg = joined.groupBy("category").agg(
        F.sum("_u").cast("bigint").alias("units"),
        F.sum(F.col("_u") * F.col("price")).cast(MONEY).alias("list_value"),
        F.sum("_s").cast(MONEY).alias("net_sales"))
    ratio = F.col("net_sales").cast("double") / F.col("list_value").cast("double")
    pct = F.when(F.col("list_value") != 0, (F.lit(1.0) - ratio) * 100)
    return agg.select(F.col("category").alias("cat"), "units", "list_value", "net_sales",
                      pct.alias("discount_pct"))


def top_contributor(categories: DataFrame, regions: DataFrame, clean_revenue: DataFrame) -> DataFrame:
    """Best category and best region, each with its share of clean revenue.

    ``categories`` and ``regions`` are the ordered breakdowns; their first
    rows are the leaders. ``clean_revenue`` is a one-row frame.
    """
    def first_of(df, member, dimension):
        order = Window.orderBy(F.desc_nulls_last("sales"), F.asc_nulls_first(member))
        return (df.withColumn("_r", F.row_number().over(order)).where(F.col("_r") == 1)
                .select(F.lit(dimension).alias("dimension"), F.col(member).alias("member"), "sales"))

    leaders = first_of(categories, "cat", "category").unionByName(first_of(regions, "region", "region"))
    joined = with_scalars(leaders, clean_revenue.select(F.col("total_revenue").alias("_rev")))
    return joined.select("dimension", "member", "sales",
                         safe_ratio(F.col("sales") * 100, F.col("_rev")).alias("share_pct"))


def late_arrivals(raw: DataFrame) -> DataFrame:
    """Per sale day: rows, null load times and rows loaded after the next day."""
    lag = F.datediff(F.to_date("load_timestamp"), F.col("date"))
    late = lag > 1
    return (raw.where(F.col("date").isNotNull()).groupBy("date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("load_timestamp").isNull()).cast("bigint").alias("null_load_rows"),
        F.count_if(late).cast("bigint").alias("late_rows"),
        F.coalesce(F.sum(F.when(late, F.col("net_sales"))), F.lit(Decimal("0.00")))
        .cast(MONEY).alias("late_sales"),
        F.max(lag).cast("int").alias("max_lag_days")))


def calendar_gap_days(calendar: DataFrame, raw: DataFrame) -> DataFrame:
    """Calendar days on which no raw sales row was recorded."""
    sold = raw.select("date").where(F.col("date").isNotNull()).distinct()
    return calendar.join(sold, "date", "left_anti").select("date", "weekday")


def coverage_gap(clean: DataFrame, calendar: DataFrame, stores: DataFrame,
                 products: DataFrame) -> DataFrame:
    """Clean rows and revenue that each report join leaves out.

    One pass: every clean row is flagged by left joins against the distinct
    keys of the three dimensions (small sets that adaptive execution
    broadcasts after checking their size), then one aggregate counts the
    rows and revenue missing from each. A row may count under several
    reasons.
    """
    def flag(df, dim, key, name):
        keys = dim.select(key).where(F.col(key).isNotNull()).distinct().withColumn(name, F.lit(True))
        return df.join(keys, key, "left")

    flagged = flag(flag(flag(clean.select("date", "store_id", "product_id", "net_sales"),
                             calendar, "date", "_in_calendar"),
                        stores, "store_id", "_in_stores"),
                   products, "product_id", "_in_products")
    zero = F.lit(Decimal("0.00"))
    parts = []
    for reason, name in (("date_not_in_calendar", "_in_calendar"), ("store_not_in_dimension", "_in_stores"),
                         ("product_not_in_dimension", "_in_products")):
        lost = F.col(name).isNull()
        parts.append((reason, F.count_if(lost).cast("bigint"),
                      F.coalesce(F.sum(F.when(lost, F.col("net_sales"))), zero).cast(MONEY)))
    agg = flagged.agg(*[c.alias(f"{r}_{i}") for r, rows, sales in parts for i, c in enumerate((rows, sales))])
    return agg.select(F.inline(F.array(*[
        F.struct(F.lit(r).alias("reason"), F.col(f"{r}_0").alias("rows"), F.col(f"{r}_1").alias("net_sales"))
        for r, _, _ in parts])))


def store_opening_gaps(clean: DataFrame, stores: DataFrame) -> DataFrame:
    """Stores with clean sales dated before their recorded opening day.

    One row per distinct (store_id, store_open_date) of the store table
    with a known opening day and at least one earlier sale: first sale day,
    rows and revenue before opening. Clean rows are reduced per store and
    day before the join.
    """
    per_day = (clean.where(F.col("store_id").isNotNull() & F.col("date").isNotNull())
               .groupBy("store_id", "date")
               .agg(F.count(F.lit(1)).alias("_n"), F.sum("net_sales").alias("_s")))
    opened = (stores.where(F.col("store_open_date").isNotNull())
              .select("store_id", "store_open_date").distinct())
    joined = per_day.join(opened, "store_id")
    early = F.col("date") < F.col("store_open_date")
    agg = joined.groupBy("store_id", "store_open_date").agg(
        F.min("date").alias("first_sale_date"),
        F.sum(F.when(early, F.col("_n")).otherwise(0)).cast("bigint").alias("rows_before_open"),
        F.coalesce(F.sum(F.when(early, F.col("_s"))), F.lit(Decimal("0.00"))).cast(MONEY)
        .alias("sales_before_open"))
    return agg.where(F.col("rows_before_open") > 0)


def store_discount_depth(clean: DataFrame, products: DataFrame) -> DataFrame:
    """Per store and month: realised revenue against list price times units.

    Same rules as the category discount depth (rows with units, sales and a
    price; repeated product rows multiply), grouped by store and month.
    Clean rows are reduced per (store, product, month) before the join.
    """
    priced = clean.where(F.col("units_sold").isNotNull() & F.col("net_sales").isNotNull())
    per_cell = priced.groupBy("store_id", "product_id", month_of().alias("month")).agg(
        F.sum("units_sold").alias("_u"), F.sum("net_sales").alias("_s"))
    listed = products.where(F.col("price").isNotNull()).select("product_id", "price")
    agg = per_cell.join(listed, "product_id").groupBy("store_id", "month").agg(
        F.sum("_u").cast("bigint").alias("units"),
        F.sum(F.col("_u") * F.col("price")).cast(MONEY).alias("list_value"),
        F.sum("_s").cast(MONEY).alias("net_sales"))
    ratio = F.col("net_sales").cast("double") / F.col("list_value").cast("double")
    return agg.select("store_id", "month", "units", "list_value", "net_sales",
                      F.when(F.col("list_value") != 0, (F.lit(1.0) - ratio) * 100).alias("discount_pct"))


def region_share_shift(clean: DataFrame, stores: DataFrame) -> DataFrame:
    """Each region's share of monthly revenue and its change from the month before.

    Revenue per (region, month) comes from clean rows joined to the store
    table (reduced per store and month first); the share divides by the
    month's total over regions. prev_share_pct is the share in the previous
    calendar month (null if the region had no row then).
    """
    per_store = clean.where(F.col("date").isNotNull()).groupBy("store_id", month_of().alias("month")) \
        .agg(F.sum("net_sales").alias("_s"))
    grouped = (per_store.join(stores.select("store_id", "region"), "store_id")
               .groupBy("region", "month").agg(F.sum("_s").cast(MONEY).alias("sales")))
    total = F.sum("sales").over(Window.partitionBy("month"))
    shares = grouped.withColumn("share_pct", safe_ratio(F.col("sales") * 100, total))
    prev = shares.select(
        F.col("region").alias("_p_region"),
        F.date_format(F.add_months(F.to_date(F.concat("month", F.lit("-01"))), 1), "yyyy-MM").alias("_p_month"),
        F.col("share_pct").alias("prev_share_pct"))
    cond = F.col("region").eqNullSafe(F.col("_p_region")) & (F.col("month") == F.col("_p_month"))
    return (shares.join(prev, cond, "left")
            .select("region", "month", "sales", "share_pct", "prev_share_pct",
                    (F.col("share_pct") - F.col("prev_share_pct")).alias("share_change_pts")))


def category_mix_shift(clean: DataFrame, stores: DataFrame, products: DataFrame) -> DataFrame:
    """Each category's share of revenue within its region and month, and its change.

    Clean rows are reduced per (store, product, month), joined to both
    dimensions (repeated rows multiply) and grouped by region, category
    and month; the share divides by the region's total that month and
    prev_share_pct is the share in the previous calendar month.
    """
    per_cell = (clean.where(F.col("date").isNotNull())
                .groupBy("store_id", "product_id", month_of().alias("month"))
                .agg(F.sum("net_sales").alias("_s")))
    grouped = (per_cell.join(stores.select("store_id", "region"), "store_id")
               .join(products.select("product_id", "category"), "product_id")
               .groupBy("region", "category", "month").agg(F.sum("_s").cast(MONEY).alias("sales")))
    total = F.sum("sales").over(Window.partitionBy("region", "month"))
    shares = grouped.withColumn("share_pct", safe_ratio(F.col("sales") * 100, total))
    prev = shares.select(
        F.col("region").alias("_p_region"), F.col("category").alias("_p_category"),
        F.date_format(F.add_months(F.to_date(F.concat("month", F.lit("-01"))), 1), "yyyy-MM").alias("_p_month"),
        F.col("share_pct").alias("prev_share_pct"))
    cond = (F.col("region").eqNullSafe(F.col("_p_region")) & F.col("category").eqNullSafe(F.col("_p_category"))
            & (F.col("month") == F.col("_p_month")))
    return (shares.join(prev, cond, "left")
            .select("region", "category", "month", "sales", "share_pct", "prev_share_pct",
                    (F.col("share_pct") - F.col("prev_share_pct")).alias("share_change_pts")))
