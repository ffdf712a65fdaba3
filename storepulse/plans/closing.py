"""Monthly closing of sales: published months never change, later corrections go to the open month.

A month closes at midnight on ``close_day`` of the month after it. The job keeps one row for every
version of a sale that was the latest at some closing, with the closings it stood for (``closed_from``
up to but excluding ``closed_until``), so the clean sales of any closing are one filter away.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storepulse.schemas import BUSINESS_KEY, VERSION_ORDER
from storepulse.sources import snapshots
from storepulse.sources import tables as io

CLOSED = "closed_sales"
# Closing of rows that count as loaded before every closing.
ALWAYS = date(1900, 1, 1)


def closing_month(load_timestamp, close_day: int) -> Column:
    """First month whose closing sees a row loaded at ``load_timestamp``."""
    shifted = F.date_sub(F.to_date(load_timestamp), close_day - 1)
    return F.coalesce(F.trunc(shifted, "month"), F.lit(ALWAYS))


def closing_time(month: date, close_day: int) -> datetime:
    """When ``month`` (its first day) closes."""
    following = (month + timedelta(days=31)).replace(day=1)
    return datetime(following.year, following.month, close_day)


def standing_versions(rows: DataFrame) -> DataFrame:
    """The latest version of every key at each closing that changed it.

    ``rows`` has the business key, ``closed_from`` and the struct ``version``. Versions of one
    closing are reduced before the window, which so sees one row per key and closing.
    """
    per_closing = rows.groupBy(*BUSINESS_KEY, "closed_from").agg(F.max("version").alias("version"))
    order = Window.partitionBy(*BUSINESS_KEY).orderBy("closed_from")
    standing = per_closing.withColumn("version", F.max("version").over(order))
    changed = standing.withColumn("_before", F.lag("version").over(order)).where(~F.col("version").eqNullSafe(F.col("_before")))
    return changed.drop("_before").withColumn("closed_until", F.lead("closed_from").over(order))


def close_months(spark: SparkSession, raw: DataFrame, warehouse: str, close_day: int = 5,
                 month: date | None = None) -> DataFrame:
    """Close all months up to ``month`` (its first day; default: all that loads reach); returns the postings.

    Only rows loaded since the last closing are read and set against the versions that stood then.
    Closing a month again changes nothing. The new state replaces the old one in one step.
    """
    path = io.table_path(warehouse, CLOSED)
    last = snapshots.details(spark, path)
    reached = month or raw.agg(F.max(closing_month(F.col("load_timestamp"), close_day))).first()[0] or ALWAYS
    if last and reached <= date.fromisoformat(last["month"]):
        return postings(snapshots.read(spark, path), date.fromisoformat(last["month"]) if month else None)
    if last:
        since = closing_time(date.fromisoformat(last["month"]), close_day)
        raw = raw.where(F.col("load_timestamp") >= F.lit(since).cast("timestamp_ntz"))
    rows = (raw.where(F.col("date").isNotNull())
            .select(*BUSINESS_KEY, closing_month(F.col("load_timestamp"), close_day).alias("closed_from"),
                    F.struct(*VERSION_ORDER).alias("version"))
            .where(F.col("closed_from") <= F.lit(reached)))
    if last:
        stored = snapshots.read(spark, path)
        current = stored.where(F.col("closed_until").isNull()).drop("closed_until")
        versions = stored.where(F.col("closed_until").isNotNull()).unionByName(standing_versions(current.unionByName(rows)))
    else:
        versions = standing_versions(rows)
    return postings(snapshots.publish(versions, path, month=reached.isoformat()), month)


def sales_at(spark: SparkSession, warehouse: str, month: date) -> DataFrame:
    """The clean sales as they stood when ``month`` (its first day) closed."""
    versions = snapshots.read(spark, io.table_path(warehouse, CLOSED))
    at = F.lit(month)
    return versions.where((F.col("closed_from") <= at) & (F.col("closed_until").isNull() | (F.col("closed_until") > at))) \
        .select(*BUSINESS_KEY, "version.*")


def postings(versions: DataFrame, month: date | None = None) -> DataFrame:
    """Revenue by posting month and sale month: the whole month at its own closing, then only changes.

    A version adds its sales at its first closing and takes them back at the one that replaces it.
    """
    sale_month = F.trunc("date", "month")
    sales = F.coalesce("version.net_sales", F.lit(0).cast("decimal(12,2)"))
    entries = F.array(F.struct(sale_month.alias("at"), F.lit(0).cast("decimal(13,2)").alias("amount")),
                      F.struct(F.greatest("closed_from", sale_month).alias("at"), sales.cast("decimal(13,2)").alias("amount")),
                      F.struct(F.when(F.col("closed_until").isNotNull(), F.greatest("closed_until", sale_month)).alias("at"),
                               (-sales).cast("decimal(13,2)").alias("amount")))
    booked = (versions.select(sale_month.alias("sale"), F.inline(entries)).where(F.col("at").isNotNull())
              .groupBy("at", "sale").agg(F.sum("amount").cast("decimal(38,2)").alias("amount"))
              .where((F.col("amount") != 0) | (F.col("at") == F.col("sale"))))
    if month:
        booked = booked.where(F.col("at") <= F.lit(month))
    return booked.select(F.date_format("at", "yyyy-MM").alias("posting_month"),
                         F.date_format("sale", "yyyy-MM").alias("sale_month"), "amount")
