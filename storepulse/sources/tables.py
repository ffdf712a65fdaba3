"""Reading and writing the stored tables.

Tables are Parquet folders. A replace writes the whole table with overwrite
mode; an append adds files. Inputs are conformed to their declared column
order and types, so a reordered or widened source still binds by name.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse import schemas


# Partition column of tables that keep the keys of a day in several buckets.
BUCKET = "bucket"


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` inside folder ``base``."""
    return f"{base.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, columns) -> DataFrame:
    """Select the declared columns by name, in order, cast to their types.

    A missing declared column raises an AnalysisException naming it.
    """
    return df.select(*[F.col(f"`{name}`").cast(kind).alias(name) for name, kind in columns])


def read_table(spark: SparkSession, base: str, name: str, columns=None) -> DataFrame:
    """Read stored table ``name`` from ``base``, conformed when ``columns`` is given."""
    df = spark.read.parquet(table_path(base, name))
    return conform(df, columns) if columns is not None else df


def read_fact(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "fact_daily_sales", schemas.FACT)


def read_dim_date(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "dim_date", schemas.DIM_DATE)


def read_dim_store(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "dim_store", schemas.DIM_STORE)


def read_dim_product(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "dim_product", schemas.DIM_PRODUCT)


def read_feed_lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "sales_feed_lines", schemas.FEED_LINES)


def replace_table(df: DataFrame, path: str, partition_by=None) -> None:
    """Replace the table at ``path`` with ``df``."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def replace_partitions(df: DataFrame, path: str, partition_by) -> None:
    """Replace only the partitions of ``path`` that ``df`` holds rows for."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


def replace_safely(df: DataFrame, path: str, partition_by=None, order=None) -> None:
    """Replace the table at ``path``, or the partitions ``df`` holds rows for, so that a stop loses nothing.

    The rows are staged first, and a marker beside the table names the stage
    until the table holds them. Callers run :func:`finish_replace` before they
    read the table, which completes a write that was stopped halfway. ``order``
    names columns to range-partition the rows by.
    """
    stage = path.rstrip("/") + "_stage"
    replace_table(df, stage)
    replace_from(df.sparkSession, stage, path, partition_by, order)


def replace_from(spark: SparkSession, stage: str, path: str, partition_by=None, order=None,
                 whole: bool = False, emptied=()) -> None:
    """Second half of :func:`replace_safely`, for rows already stored at ``stage``.

    ``whole`` replaces all partitions, also those that the rows don't touch; ``emptied`` names
    partition folders to leave without rows.
    """
    write_marker(spark, _pending(path), {"stage": stage, "partition_by": list(partition_by or ()),
                                         "order": list(order or ()), "whole": whole, "emptied": list(emptied)})
    finish_replace(spark, path)


def replace_exactly(df: DataFrame, path: str, column: str, values: list, order=None) -> None:
    """Replace the partitions of ``path`` for ``values`` of ``column``, those that ``df`` has no rows for too."""
    stage = path.rstrip("/") + "_stage"
    replace_table(df, stage)
    spark = df.sparkSession
    keys = [column] + [c for c in df.columns if c == BUCKET]
    held = {tuple(r) for r in spark.read.parquet(stage).select(*keys).distinct().collect()}
    old = {(v,) for v in values}
    if BUCKET in keys:
        old = {tuple(r) for r in spark.read.parquet(path).select(*keys).distinct().collect() if r[0] in values}
    emptied = ["/".join(f"{k}={'__HIVE_DEFAULT_PARTITION__' if v is None else v}" for k, v in zip(keys, part))
               for part in sorted(old - held, key=str)]
    replace_from(spark, stage, path, keys, order, emptied=emptied)


def finish_replace(spark: SparkSession, path: str) -> None:
    """Complete a write of :func:`replace_safely` that was stopped; nothing to do otherwise."""
    pending = read_marker(spark, _pending(path)) or {}
    if not pending.get("stage"):
        return
    rows = spark.read.parquet(pending["stage"])
    if pending["order"]:
        n = int(spark.conf.get("spark.sql.shuffle.partitions"))
        rows = rows.repartitionByRange(n, *dict.fromkeys([*pending["partition_by"], *pending["order"]]))
    for folder in pending.get("emptied", ()):
        replace_table(rows.drop(*pending["partition_by"]).limit(0), f"{path.rstrip('/')}/{folder}")
    if pending["partition_by"] and not pending.get("whole"):
        replace_partitions(rows, path, pending["partition_by"])
    else:
        replace_table(rows, path, pending["partition_by"])
    write_marker(spark, _pending(path), {"stage": None})


def _pending(path: str) -> str:
    return path.rstrip("/") + "_pending.json"


def append_table(df: DataFrame, path: str) -> None:
    """Add the rows of ``df`` to the table at ``path`` (created if absent)."""
    df.write.mode("append").parquet(path)


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a stored table or file exists at ``path``."""
    fs, hpath = _fs(spark, path)
    return fs.exists(hpath)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def write_marker(spark: SparkSession, path: str, payload: dict) -> None:
    """Write a small JSON marker file (used to record completed stages).

    Written through the Hadoop file system of ``path`` in one call, so it
    works on any shared store and costs no Spark job.
    """
    fs, hpath = _fs(spark, path)
    stream = fs.create(hpath, True)
    try:
        stream.write(bytearray(json.dumps(payload, sort_keys=True).encode("utf-8")))
    finally:
        stream.close()


def read_marker(spark: SparkSession, path: str) -> dict | None:
    """Read a marker written by :func:`write_marker`, or None when absent or cut short."""
    if not exists(spark, path):
        return None
    fs, hpath = _fs(spark, path)
    stream = fs.open(hpath)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        return json.loads(reader.readLine() or "null")
    except ValueError:
        return None
    finally:
        stream.close()
