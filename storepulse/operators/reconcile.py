"""Raw-against-clean reconciliation: counts, revenue and inflation.

Raw and clean totals come from the deduplication aggregate itself: each key
row carries its raw row count and raw revenue beside the kept version, so a
single shuffle yields both sides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.functions.exact import pct_change_half_away
from storepulse.operators.dedup import latest_version
from storepulse.schemas import BUSINESS_KEY, VERSION_ORDER

MONEY = "decimal(38,2)"


def totals(raw: DataFrame, key=BUSINESS_KEY, order=VERSION_ORDER) -> DataFrame:
    """One row: raw_rows, raw_revenue, clean_rows, clean_revenue."""
    others = [c for c in raw.columns if c not in key and c not in order]
    per_key = raw.groupBy(*key).agg(
        F.count(F.lit(1)).alias("_n"), F.sum("net_sales").alias("_raw"),
        latest_version(order, others).alias("_kept"))
    return per_key.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("raw_rows"),
        F.sum("_raw").cast(MONEY).alias("raw_revenue"),
        F.count(F.lit(1)).cast("bigint").alias("clean_rows"),
        F.sum("_kept.net_sales").cast(MONEY).alias("clean_revenue"))


def reconcile_rows(t: DataFrame) -> DataFrame:
    """Two rows, RAW and CLEAN, with row_count and total_revenue."""
    def row(source, count, revenue):
        return F.struct(F.lit(source).alias("source"), F.col(count).alias("row_count"),
                        F.col(revenue).alias("total_revenue"))
    return t.select(F.inline(F.array(row("RAW", "raw_rows", "raw_revenue"),
                                     row("CLEAN", "clean_rows", "clean_revenue"))))


def inflation(t: DataFrame) -> DataFrame:
    """raw_revenue, clean_revenue and the inflation percentage, rounded once."""
    pct = F.when(F.col("clean_revenue") != 0,
                 pct_change_half_away(F.col("raw_revenue"), F.col("clean_revenue"), 2, MONEY))
    return t.select("raw_revenue", "clean_revenue", pct.alias("inflation_pct"))


def summary(t: DataFrame) -> DataFrame:
    """raw_count, clean_count, dupes and clean total_revenue."""
    return t.select(F.col("raw_rows").alias("raw_count"), F.col("clean_rows").alias("clean_count"),
                    (F.col("raw_rows") - F.col("clean_rows")).alias("dupes"),
                    F.col("clean_revenue").alias("total_revenue"))
