"""Session settings and shared storage locations."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall clock for naive timestamps, ANSI
# arithmetic (overflow raises instead of wrapping) and adaptive execution.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.timestampType": "TIMESTAMP_NTZ",
}


def get_session(master: str | None = None, app_name: str = "storepulse",
                extra: dict[str, str] | None = None) -> SparkSession:
    """Build (or reuse) a session with the settings the jobs assume."""
    builder = (SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_DEFAULTS, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_defaults(spark)
    return spark


def apply_defaults(spark: SparkSession) -> None:
    """Apply the runtime SQL settings to an existing session."""
    for key, value in SESSION_DEFAULTS.items():
        spark.conf.set(key, value)


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Intermediate and stored tables go below it so that every executor sees
    them and they survive the loss of any one machine. When the setting is
    absent, a local session gets a fresh temporary folder; a cluster session
    must name one.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
        root = tempfile.mkdtemp(prefix="storepulse-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_location(spark: SparkSession, name: str) -> str:
    """A new, unused folder below the shared root for one run's outputs."""
    return f"{shared_root(spark)}/storepulse/{name}-{uuid.uuid4().hex[:12]}"


# Compressed input bytes per task. Sales take about 12 bytes a row when stored and over 100 in
# the hash table of an aggregate, so a task holds a few hundred MB at most.
SHUFFLE_TARGET_BYTES = 16 << 20
SCAN_SPLIT_BYTES = 16 << 20


def input_bytes(spark: SparkSession, paths) -> int:
    """Total size of the files below ``paths`` (missing paths count as 0)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    total = 0
    for path in paths:
        p = jvm.org.apache.hadoop.fs.Path(path)
        fs = p.getFileSystem(conf)
        if fs.exists(p):
            total += fs.getContentSummary(p).getLength()
    return total


def size_partitions(spark: SparkSession, paths, shuffle_target: int = SHUFFLE_TARGET_BYTES,
                    scan_split: int = SCAN_SPLIT_BYTES) -> int:
    """Size shuffles and scan splits for the inputs of a job.

    Shuffle partitions are raised to about one per ``shuffle_target`` bytes
    of input (never lowered, so a smaller explicit setting for small data
    stays); adaptive execution then coalesces partitions that turn out
    small, to ``shuffle_target`` bytes at most, and splits skewed ones.
    Scan splits are ``scan_split`` bytes.
    Returns the shuffle partition count in effect.
    """
    wanted = -(-input_bytes(spark, paths) // shuffle_target)
    current = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if wanted > current:
        spark.conf.set("spark.sql.shuffle.partitions", str(wanted))
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(scan_split))
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", str(shuffle_target))
    return max(wanted, current)
