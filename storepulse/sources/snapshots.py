"""Tables that readers see whole while they are being replaced.

Every version of such a table is a folder of its own that never changes once it is published. A
small numbered file names the current version; it appears under its final name in one rename, so a
reader gets the old version or the new one, and keeps what it got for as long as it reads.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from storepulse.sources import tables as io


def _published(spark: SparkSession, path: str) -> list[str]:
    fs, pattern = io._fs(spark, f"{path.rstrip('/')}/published-*.json")
    return sorted(str(found.getPath()) for found in fs.globStatus(pattern) or [])


def details(spark: SparkSession, path: str) -> dict | None:
    """What was published last: the version's folder and the writer's notes; None before the first."""
    published = _published(spark, path)
    return io.read_marker(spark, published[-1]) if published else None


def publish(df: DataFrame, path: str, **notes) -> DataFrame:
    """Write ``df`` as the next version of the table at ``path`` and switch readers to it.

    ``df`` may read the current version. A writer that is stopped leaves the old version in place;
    of two writers at once, the later one fails.
    """
    spark, root = df.sparkSession, path.rstrip("/")
    number = len(_published(spark, root)) + 1
    folder = f"{root}/version-{number:08d}-{uuid.uuid4().hex[:8]}"
    io.replace_table(df, folder)
    draft, final = f"{folder}.json", f"{root}/published-{number:08d}.json"
    io.write_marker(spark, draft, {"folder": folder, **notes})
    fs, source = io._fs(spark, draft)
    target = io._fs(spark, final)[1]
    if fs.exists(target) or not fs.rename(source, target):
        raise RuntimeError(f"{path} was replaced by another writer")
    return read(spark, root)


def read(spark: SparkSession, path: str) -> DataFrame:
    """The version of the table that is current now."""
    return spark.read.parquet(details(spark, path)["folder"])
