"""Upserts into the clean sales table, which is kept by date and, where days are large, by key bucket.

A bucket holds the keys of a day whose hash falls into it. Its folder name, such as ``3of16``, also
tells how many buckets the table has, so an upsert finds the layout in the table itself and
rewrites only the buckets that its rows touch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse import schemas
from storepulse.operators import dedup
from storepulse.sources import tables as io
from storepulse.sources.tables import BUCKET

# Days that a history spans at least; shuffle partitions beyond that number split days into buckets.
DAYS = 365


def default_buckets(spark: SparkSession) -> int:
    """Buckets per day so that one holds about as much as a shuffle partition."""
    return -(-int(spark.conf.get("spark.sql.shuffle.partitions")) // DAYS)


def stored_buckets(spark: SparkSession, path: str) -> int:
    """Buckets per day of the table at ``path``; the default where it has no rows yet."""
    if not io.exists(spark, path):
        return default_buckets(spark)
    table = spark.read.parquet(path)
    if BUCKET not in table.columns:
        return 1
    first = table.select(BUCKET).first()
    bucket = first[0] if first else table.inputFiles()[0].rsplit(f"/{BUCKET}=", 1)[1].split("/")[0]
    return int(bucket.split("of")[1])


def in_buckets(rows: DataFrame, count: int) -> DataFrame:
    """``rows`` with the bucket of each key; unchanged for a table without buckets."""
    if count == 1:
        return rows
    place = F.pmod(F.xxhash64("store_id", "product_id"), F.lit(count)).cast("string")
    return rows.withColumn(BUCKET, F.concat(place, F.lit(f"of{count}")))


def partitions(rows: DataFrame) -> list[str]:
    """Partition columns of a clean table with these rows."""
    return ["date"] + [c for c in rows.columns if c == BUCKET]


def by_date_ranges(rows: DataFrame) -> DataFrame:
    """Range-partition on date, bucket if any, store and product before a date-partitioned write.

    Each task then writes a contiguous run of dates, so the file count stays
    near tasks + dates instead of tasks x dates, and a hot date or store is
    still split across tasks.
    """
    n = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartitionByRange(n, *partitions(rows), "store_id", "product_id")


def touched_dates(rows: DataFrame) -> list:
    """Distinct sale dates of ``rows``; bounded by the calendar."""
    return [r[0] for r in rows.select("date").distinct().collect()]


def on_dates(dates: list) -> Column:
    """A partition-pruning filter for the given dates (None matches null)."""
    known = [d for d in dates if d is not None]
    cond = F.col("date").isin(known) if known else F.lit(False)
    return cond | F.col("date").isNull() if None in dates else cond


def upsert_latest(spark: SparkSession, clean_path: str, rows: DataFrame) -> list:
    """Merge raw rows into the clean table; returns the touched dates.

    Only the dates and buckets that ``rows`` touch are read and rewritten, null dates included. A
    write stopped halfway is completed before the table is read. The new rows are reduced first, so
    no key has more than two versions when stored and new rows are dealt out by date and key. That
    one shuffle serves both the choice of the version and the layout of the table.
    """
    io.finish_replace(spark, clean_path)
    rows = in_buckets(rows.select(*schemas.FACT_COLUMNS), stored_buckets(spark, clean_path))
    keys = partitions(rows)
    touched = [tuple(r) for r in rows.select(*keys).distinct().collect()]
    dates = list({t[0] for t in touched})
    rows = dedup.keep_latest(rows)
    if io.exists(spark, clean_path):
        target = spark.read.parquet(clean_path).select(*rows.columns).where(on_dates(dates))
        if BUCKET in keys:
            by_bucket = {}
            for day, bucket in touched:
                by_bucket.setdefault(bucket, []).append(day)
            either = F.lit(False)
            for bucket, days in by_bucket.items():
                either = either | ((F.col(BUCKET) == bucket) & on_dates(days))
            target = target.where(either)
        rows = target.unionByName(rows)
    key = list(dict.fromkeys([*keys, *schemas.BUSINESS_KEY]))  # the bucket follows from the others
    io.replace_safely(dedup.keep_latest(by_date_ranges(rows), key), clean_path, keys)
    return dates
