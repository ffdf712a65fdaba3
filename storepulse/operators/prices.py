"""Unit prices that can't be right, judged by what each product usually sells for."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storepulse.operators.curate import lookup

#: Share by which a price must pass a limit, so that rounding doesn't decide between equal values.
SLACK = 1e-12


def unit_prices(clean: DataFrame) -> DataFrame:
    """Sales with a known product, revenue and at least one unit, with their ``unit_price``."""
    priced = clean.where(F.col("product_id").isNotNull() & F.col("net_sales").isNotNull() & (F.col("units_sold") > 0))
    return priced.withColumn("unit_price", F.col("net_sales").cast("double") / F.col("units_sold"))


def usual_prices(priced: DataFrame) -> DataFrame:
    """The exact median ``unit_price`` of every product, as ``usual_price``.

    Sales are counted per whole unit of money first. Running counts tell which of these steps hold
    the middle sales, and only prices inside them are put in order, so a product with a third of all
    sales needs no task that sees them all.
    """
    step = F.floor("unit_price").alias("step")
    steps = priced.groupBy("product_id", step).agg(F.count(F.lit(1)).alias("sold"))
    product = Window.partitionBy("product_id")
    up_to = product.orderBy("step").rowsBetween(Window.unboundedPreceding, 0)
    n = F.col("n")
    middle = (steps.withColumns({"n": F.sum("sold").over(product), "last": F.sum("sold").over(up_to)})
              .withColumns({"skipped": F.col("last") - F.col("sold"), "low": F.floor((n + 1) / 2),
                            "high": F.floor(n / 2) + 1})
              .where("(low > skipped AND low <= last) OR (high > skipped AND high <= last)")
              .select("product_id", "step", "skipped", "low", "high"))
    near = (priced.groupBy("product_id", step, "unit_price").agg(F.count(F.lit(1)).alias("sold"))
            .join(middle, ["product_id", "step"]))
    in_step = (Window.partitionBy("product_id", "step").orderBy("unit_price")
               .rowsBetween(Window.unboundedPreceding, 0))
    placed = near.withColumn("last", F.col("skipped") + F.sum("sold").over(in_step))
    holds = lambda place: (F.col(place) > F.col("last") - F.col("sold")) & (F.col(place) <= F.col("last"))
    at = lambda place: F.max(F.when(holds(place), F.col("unit_price")))
    return placed.groupBy("product_id").agg(((at("low") + at("high")) / 2).alias("usual_price"))


def implausible_prices(priced: DataFrame, factor: float = 5) -> DataFrame:
    """Sales whose unit price is over ``factor`` times the product's usual one, or under its ``factor``-th part.

    ``priced`` comes from :func:`unit_prices` and is read three times. ``usual_sales`` is what the
    units would have brought at the usual price.
    """
    judged = lookup(priced, usual_prices(priced), "product_id", ["date", "store_id"])
    price, usual = F.col("unit_price"), F.col("usual_price")
    room = F.abs(usual) * SLACK
    return (judged.where((price > (usual + room) * factor) | (price < (usual - room) / factor))
            .select("date", "store_id", "product_id", "units_sold", "net_sales", "unit_price", "usual_price",
                    (usual * F.col("units_sold")).alias("usual_sales")))
