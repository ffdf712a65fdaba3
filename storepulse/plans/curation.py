"""Jobs that store sales for analysts and set aside what needs repair.

Tables that split rows by outcome are written in one pass, partitioned by ``outcome``; the folder
of each outcome is a table of its own, read with :func:`rows_of`. Tables in the warehouse:

- ``sales_mart``: wide sales, which readers see whole during a rebuild; ``dimension_disputes``: ids whose dimension rows disagree
- ``checked_sales``: raw rows, ``accepted`` or ``quarantined``
- ``compared_sales``: keys of delivered and stored sales, ``equal``, ``differing`` or on one side only
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse import schemas
from storepulse.operators import curate
from storepulse.sources import snapshots
from storepulse.sources import tables as io

MART = "sales_mart"
DISPUTES = "dimension_disputes"
CHECKED = "checked_sales"
COMPARED = "compared_sales"


def rows_of(spark: SparkSession, warehouse: str, name: str, outcome: str, schema) -> DataFrame:
    """The rows of one outcome of a split table; none if no row had it."""
    path = f"{io.table_path(warehouse, name)}/outcome={outcome}"
    return spark.read.schema(schema).parquet(path) if io.exists(spark, path) else spark.createDataFrame([], schema)


def _store_split(df: DataFrame, warehouse: str, name: str) -> DataFrame:
    path = io.table_path(warehouse, name)
    io.replace_table(df, path, ["outcome"])
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def build_mart(spark: SparkSession, clean: DataFrame, calendar: DataFrame, stores: DataFrame, products: DataFrame,
               warehouse: str) -> DataFrame:
    """Store the wide sales table and the dimension ids to repair; returns the wide sales."""
    dims = {"dim_date": (calendar, "date"), "dim_store": (stores, "store_id"), "dim_product": (products, "product_id")}
    ranges = {name: (curate.value_ranges(df, key), key) for name, (df, key) in dims.items()}
    disputes = [curate.disputed(df, key, name) for name, (df, key) in ranges.items()]
    io.replace_table(disputes[0].unionByName(disputes[1]).unionByName(disputes[2]), io.table_path(warehouse, DISPUTES))
    wide = curate.wide_sales(clean, *[curate.settled(df, key) for df, key in ranges.values()])
    return snapshots.publish(wide, io.table_path(warehouse, MART))


def quarantine_sales(spark: SparkSession, raw: DataFrame, stores: DataFrame, products: DataFrame,
                     warehouse: str) -> DataFrame:
    """Split raw sales into accepted and quarantined rows; returns the latter with their reasons."""
    judged = curate.with_reasons(raw, stores, products)
    outcome = F.when(F.size("reasons") > 0, "quarantined").otherwise("accepted")
    _store_split(judged.withColumn("outcome", outcome), warehouse, CHECKED)
    return rows_of(spark, warehouse, CHECKED, "quarantined", schemas.ddl(schemas.FACT) + ", reasons array<string>")


def reconcile_feed(delivered: DataFrame, stored: DataFrame, warehouse: str) -> DataFrame:
    """Store how delivered and stored sales compare key by key; returns the differences per day."""
    return curate.daily_differences(_store_split(curate.compared_keys(delivered, stored), warehouse, COMPARED))
