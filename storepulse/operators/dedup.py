"""Latest-version deduplication of sales rows and its audit views."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.schemas import BUSINESS_KEY, VERSION_ORDER


def latest_version(order=VERSION_ORDER, others=()) -> F.Column:
    """Aggregate picking the greatest version of a group.

    Structs compare field by field with null below any value, so the winner
    is the row with the latest ``load_timestamp`` (null oldest), then the
    higher ``net_sales``, ``units_sold`` and ``transaction_count``.
    """
    return F.max(F.struct(*[F.col(c) for c in (*order, *others)]))


def keep_latest(df: DataFrame, key=BUSINESS_KEY, order=VERSION_ORDER) -> DataFrame:
    """One whole row per business key: its latest loaded version.

    Planned as one aggregate with a map-side partial step, so a key repeated
    millions of times is reduced before the shuffle and never lands whole in
    one task. Null key parts group together. Idempotent and independent of
    input order and partitioning.
    """
    others = [c for c in df.columns if c not in key and c not in order]
    return (df.groupBy(*key)
            .agg(latest_version(order, others).alias("_kept"))
            .select(*key, "_kept.*")
            .select(*df.columns))


COPY_CHUNK = 100_000


def superseded_rows(raw: DataFrame, clean: DataFrame, chunk: int = COPY_CHUNK) -> DataFrame:
    """Raw rows minus kept rows, as multisets: what deduplication discards.

    Identical raw rows are counted per distinct row (partial aggregation);
    the kept copy is subtracted through a null-safe join with the clean
    rows. Each remaining count is cut into chunks of at most ``chunk`` rows
    that are spread over tasks before being expanded, so a row repeated a
    huge number of times is written by many tasks, not one.
    """
    cols = raw.columns
    copies = raw.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    kept = clean.select(*[F.col(c).alias(f"_k_{c}") for c in cols]).withColumn("_kept", F.lit(1))
    same = [copies[c].eqNullSafe(kept[f"_k_{c}"]) for c in cols]
    surplus = (copies.join(kept, same, "left")
               .select(*cols, (F.col("_n") - F.coalesce(F.col("_kept"), F.lit(0))).alias("_surplus"))
               .where(F.col("_surplus") > 0))
    pieces = F.sequence(F.lit(0), F.expr(f"CAST((_surplus - 1) DIV {chunk} AS INT)"))
    chunks = (surplus.select(*cols, "_surplus", F.explode(pieces).alias("_piece"))
              .withColumn("_rows", F.least(F.lit(chunk), F.col("_surplus") - F.col("_piece") * chunk)))
    n = int(raw.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = chunks.repartition(n, *cols, "_piece")
    return spread.select(*cols, F.explode(F.sequence(F.lit(1), F.col("_rows").cast("int"))).alias("_copy")) \
        .select(*cols)


def correction_audit(raw: DataFrame, key=BUSINESS_KEY, order=VERSION_ORDER) -> DataFrame:
    """Per business key loaded more than once: versions and the kept value.

    Identical rows are first collapsed with a count (partial aggregation), so
    the second aggregate sees distinct versions only.
    """
    cols = raw.columns
    versions = raw.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    others = [c for c in cols if c not in key and c not in order]
    return (versions.groupBy(*key)
            .agg(F.sum("_copies").alias("versions"),
                 F.count(F.lit(1)).alias("distinct_versions"),
                 F.min("load_timestamp").alias("first_load"),
                 F.max("load_timestamp").alias("last_load"),
                 F.min("net_sales").alias("min_net_sales"),
                 F.max("net_sales").alias("max_net_sales"),
                 latest_version(order, others).alias("_kept"))
            .where(F.col("versions") >= 2)
            .select(*key, F.col("versions").cast("bigint").alias("versions"),
                    "distinct_versions", "first_load", "last_load",
                    "min_net_sales", "max_net_sales",
                    F.col("_kept.net_sales").alias("kept_net_sales")))
