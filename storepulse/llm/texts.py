"""Shared ways to read, sample, map and store tables of texts."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from storepulse.session import fresh_location

SAMPLE_GRAIN = 1_000_000
#: Texts vary in length a thousandfold, so batches for Python are bounded by bytes too.
BATCH_SETTINGS = {"spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
                  "spark.sql.execution.arrow.maxBytesPerBatch": "8m"}


def bound_batches(spark: SparkSession) -> None:
    """Bound the batches of texts that Spark hands to Python."""
    for key, value in BATCH_SETTINGS.items():
        spark.conf.set(key, value)


def text_function(schema: str, rows_of: Callable[[list], list[tuple]]) -> Callable[..., Column]:
    """A column function that maps batches of texts to one struct per text.

    ``rows_of`` gets the values of a batch and returns one tuple of the
    fields in ``schema`` for each. Nulls arrive as None. The function counts as
    non-deterministic, which keeps Spark from running it again for every filter
    on its result.
    """
    def apply(column: Column) -> Column:
        arrow = to_arrow_type(T._parse_datatype_string(schema))

        def run(values: pa.Array) -> pa.Array:
            rows = rows_of(values.to_pylist())
            columns = zip(*rows) if rows else ([] for _ in arrow)
            arrays = [pa.array(list(c), field.type) for c, field in zip(columns, arrow)]
            return pa.StructArray.from_arrays(arrays, [field.name for field in arrow])

        run.__annotations__ = {"values": pa.Array, "return": pa.Array}
        bound_batches(SparkSession.active())
        return F.arrow_udf(run, schema).asNondeterministic()(column)

    return apply


def each(one: Callable, *args) -> Callable[[list], list[tuple]]:
    """Apply ``one`` to every text of a batch."""
    return lambda values: [one(v, *args) for v in values]


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared folder and read it back, cutting its lineage."""
    path = fresh_location(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def id_remainder(doc_id: str, divisor: int) -> Column:
    """CRC-32 of the id as text, modulo ``divisor``; splits rows for training (null: as empty)."""
    return F.pmod(F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")),
                  F.lit(divisor))


def ascii_lower(text) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def sample_by_label(df: DataFrame, key: str, label: str, per_label: int) -> DataFrame:
    """About ``per_label`` rows of every value of ``label``, all where there are fewer.

    Rows are picked by a hash of ``key``, so a repeated run picks the same
    ones; one scan counts the labels and the next filters, without a shuffle
    of the rows. The result never exceeds twice the asked number.
    """
    counts = {r[0]: r[1] for r in df.where(F.col(label).isNotNull()).groupBy(label).count().collect()}
    if not counts:
        return df.limit(0)
    share = F.lit(0)
    for value, n in counts.items():
        share = F.when(F.col(label) == F.lit(value),
                       min(SAMPLE_GRAIN, SAMPLE_GRAIN * per_label // n + 1)).otherwise(share)
    picked = F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(SAMPLE_GRAIN)) < share
    return df.where(picked).limit(2 * per_label * len(counts))


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int, doc_id: str, text: str, label: str) -> DataFrame:
    """``text`` and ``label`` of about ``rows`` labelled documents, picked by a hash of their id.

    Only ids are sorted and broadcast. Where ids repeat, the result may hold
    more rows, twice as many at most.
    """
    picked = (labels.where(F.col(label).isNotNull()).select(F.col(doc_id).alias("_id"), F.col(label).alias(label))
              .orderBy(F.xxhash64("_id"), label).limit(rows))
    return (docs.select(F.col(doc_id).alias("_own"), text).join(F.broadcast(picked), F.col("_own") == F.col("_id"))
            .select(text, label).limit(2 * rows))
