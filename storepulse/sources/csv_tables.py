"""Whole tables delivered as CSV files, read by many tasks however large one file is.

Columns are found by header name, in any order, and others are ignored. Fields may hold commas,
quotes and line breaks in double quotes. Reading is strict: a missing column or a value that
doesn't fit its declared type is an error, never a null.

A split of a file can begin inside a quoted field, where line breaks don't end the record. The
number of double quotes before a place tells: it is odd inside quotes. So quotes are counted per
split first, and each split then knows how it begins. Records that cross splits are put together
from their parts, at most two for each split.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storepulse.functions.csv import split_fields
from storepulse.session import fresh_location
from storepulse.sources.feed import parse_value
from storepulse.sources.tables import replace_table

#: Double quotes delimit fields and stand doubled inside them; text keeps its spaces and line breaks.
FORMAT = {"quote": '"', "escape": '"', "multiLine": "true", "mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_bad",
          "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "maxCharsPerColumn": "-1"}

PARTS = "file string, split bigint, opens boolean, whole boolean, record string"


def _lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.option("lineSep", "\n").text(path).select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"))


def _quotes(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit('"'), F.lit("")))


def _record_parts(batches: Iterator[pa.RecordBatch], inside: set[tuple[str, int]]) -> Iterator[pa.RecordBatch]:
    """Records of every split; a part of one where it began before or goes on after the split.

    ``inside`` names the splits that begin inside quotes. Lines of a split come in order.
    """
    place, held, opens, quoted = None, [], True, False

    def part(whole: bool) -> tuple:
        return *place, opens, whole, "\n".join(held)

    for batch in batches:
        rows = []
        for value, *at in zip(*(column.to_pylist() for column in batch.columns)):
            if at != place:
                if held:
                    rows.append(part(False))
                place, held, quoted = at, [], tuple(at) in inside
                opens = not quoted
            held.append(value)
            quoted ^= value.count('"') % 2 == 1
            if not quoted:
                rows.append(part(opens))
                held, opens = [], True
        yield _as_batch(rows)
    if held:
        yield _as_batch([part(False)])


def _as_batch(rows: list[tuple]) -> pa.RecordBatch:
    names = [part.split()[0] for part in PARTS.split(", ")]
    types = [pa.string(), pa.int64(), pa.bool_(), pa.bool_(), pa.string()]
    columns = zip(*rows) if rows else [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)


def records(spark: SparkSession, path: str) -> DataFrame:
    """``record``: every record of the CSV files at ``path``, headers included, without its line end."""
    lines = _lines(spark, path)
    earlier = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    odd = lines.groupBy("file", "split").agg(F.sum(_quotes(F.col("value")) % 2).alias("odd"))
    broken = (odd.withColumn("inside", F.coalesce(F.sum("odd").over(earlier) % 2 == 1, F.lit(False)))
              .where("odd > 0 or inside").collect())  # one row per split at most
    if broken:
        found = _joined_lines(lines, {(r["file"], r["split"]) for r in broken if r["inside"]})
    else:  # no field holds a line break
        found = lines.select(F.col("value").alias("record"))
    return found.select(F.regexp_replace("record", r"\r\z", "").alias("record")).where("record != ''")


def _joined_lines(lines: DataFrame, inside: set[tuple[str, int]]) -> DataFrame:
    """Records of files in which quoted fields hold line breaks."""
    parts = lines.mapInArrow(lambda batches: _record_parts(batches, inside), PARTS)
    in_file = Window.partitionBy("file").orderBy("split", "opens").rowsBetween(Window.unboundedPreceding, 0)
    crossing = (parts.where(~F.col("whole")).withColumn("number", F.sum(F.col("opens").cast("int")).over(in_file))
                .groupBy("file", "number")
                .agg(F.array_sort(F.collect_list(F.struct("split", "opens", "record"))).alias("parts"))
                .select(F.array_join(F.col("parts.record"), "\n").alias("record")))
    return parts.where("whole").select("record").unionByName(crossing)


def _typed(field: Column, name: str, kind: str) -> Column:
    """The exact value of a field; null where it is empty, an error where it doesn't fit."""
    text = F.nullif(field, F.lit(""))
    if kind == "string":
        return text.alias(name)
    value = parse_value(text, kind)
    unreadable = F.raise_error(F.concat(F.lit(f"unreadable value in column {name}: "), F.substring(text, 1, 80)))
    return F.when(text.isNotNull() & value.isNull(), unreadable.cast(kind)).otherwise(value).alias(name)


def read_file(spark: SparkSession, path: str, columns) -> DataFrame:
    """The declared ``columns`` of every data record at ``path``, a file or a folder of files with equal headers.

    All records are read and checked before this returns; the result comes from a typed copy in
    the shared folder. Empty fields are null. Records equal to the header, as joined files hold,
    are skipped.
    """
    first = _lines(spark, path).where("split = 0").select("value").head()
    header = first["value"].removesuffix("\r") if first else ""
    names = spark.range(1).select(split_fields(F.lit(header.removeprefix("\ufeff")))).head()[0]
    missing = [name for name, _ in columns if name not in names]
    if missing:
        raise ValueError(f"missing column {', '.join(missing)}")
    schema = ", ".join([*(f"c{i} string" for i in range(len(names))), "_bad string"])
    fields = records(spark, path).where(F.col("record") != header).select(F.from_csv("record", schema, FORMAT).alias("f"))
    malformed = F.raise_error(F.concat(F.lit("wrong number of fields: "), F.substring("f._bad", 1, 80))).cast("boolean")
    rows = fields.where(F.when(F.col("f._bad").isNotNull(), malformed).otherwise(True)).select(
        *[_typed(F.col(f"f.c{names.index(name)}"), name, kind) for name, kind in columns])
    copy = fresh_location(spark, "csv")
    replace_table(rows, copy)
    return spark.read.parquet(copy)


def read_table(spark: SparkSession, folder: str, name: str, columns) -> DataFrame:
    """Table ``name`` of a folder of CSV files, as :func:`read_file` reads it."""
    return read_file(spark, f"{folder.rstrip('/')}/{name}.csv", columns)
