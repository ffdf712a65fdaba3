"""Gaps in products' sales on an index of trading days."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storepulse.functions.exact import WHOLE, div_half_away, scaled, unscale

#: Trading days before a gap that tell whether and how well a product sold.
FRAME = 7
#: Of these days, those it must have sold on.
LEAST_SOLD = 4


def product_days(clean: DataFrame) -> DataFrame:
    """Sales of every product and date over all stores: ``product_id``, ``date``, ``sold``, ``net_sales``."""
    return (clean.where(F.col("product_id").isNotNull() & F.col("date").isNotNull()).groupBy("product_id", "date")
            .agg(F.coalesce(F.sum("units_sold") > 0, F.lit(False)).alias("sold"),
                 F.coalesce(F.sum("net_sales"), F.lit(0)).cast("decimal(38,2)").alias("net_sales")))


def suspected_stockouts(days: DataFrame, min_days: int = 7) -> DataFrame:
    """Periods without any sale of a product that sold regularly before, with the revenue likely lost.

    ``days`` comes from :func:`product_days`. Days are numbered over all dates on which any product
    sold, so holidays and missing dates don't count. Each series has one row for each day with
    sales, and a gap is a jump in its day numbers; days without rows are never made.
    """
    trading = days.where("sold").agg(F.array_sort(F.collect_set("date")).alias("dates"))  # one row: the calendar
    number = trading.select(F.posexplode("dates").alias("i", "date"))
    series = Window.partitionBy("product_id").orderBy("i")
    before = series.rangeBetween(-(FRAME - 1), 0)
    gaps = (days.join(number, "date")
            .withColumns({"recent": F.sum("net_sales").over(before), "recent_sold": F.count_if("sold").over(before)})
            .where("sold").withColumn("days", F.lead("i").over(series) - F.col("i") - 1)
            .where((F.col("days") >= min_days) & (F.col("recent_sold") >= LEAST_SOLD)))
    total, span = scaled(F.col("recent"), 2), F.least(F.col("i") + 1, F.lit(FRAME)).cast(WHOLE)
    money = lambda cents: unscale(div_half_away(cents.cast(WHOLE), span), 2, "decimal(38,2)")
    at = lambda shift: F.col("i") + shift
    edges = (gaps.select("product_id", at(1).alias("first"), at(F.col("days")).alias("last"),
                         F.col("days").cast("bigint").alias("days"), money(total).alias("baseline"),
                         money(total * F.col("days")).alias("lost_sales")))
    return (edges.join(number.select(F.col("i").alias("first"), F.col("date").alias("gap_start")), "first")
            .join(number.select(F.col("i").alias("last"), F.col("date").alias("gap_end")), "last")
            .select("product_id", "gap_start", "gap_end", "days", "baseline", "lost_sales"))
