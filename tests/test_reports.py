"""Report helpers."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from storepulse.operators.reports import global_row_number


def test_global_row_number_matches_a_single_window(spark):
    rows = [(i, None if i % 7 == 0 else (i * 37) % 11) for i in range(500)]
    df = spark.createDataFrame(rows, "id bigint, v bigint").repartition(5)
    order = [F.desc_nulls_last("v"), F.asc_nulls_first("id")]
    got = {r.id: r.pos for r in global_row_number(df, order, "pos").collect()}
    want = {r.id: r.pos for r in df.withColumn("pos", F.row_number().over(Window.orderBy(*order))).collect()}
    assert got == want


def test_partition_sizing_never_lowers_the_setting(spark, tmp_path):
    from storepulse.session import input_bytes, size_partitions
    path = str(tmp_path / "t")
    spark.range(1000).write.parquet(path)
    before = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert input_bytes(spark, [path, str(tmp_path / "missing")]) > 0
    assert size_partitions(spark, [path]) == before
    assert size_partitions(spark, [path], shuffle_target=1) > before
    spark.conf.set("spark.sql.shuffle.partitions", str(before))


def test_tasks_stay_small_as_tables_grow(spark, tmp_path):
    from storepulse.session import size_partitions
    with open(tmp_path / "sales.parquet", "wb") as file:
        file.truncate(1600 << 20)  # only the size counts
    settings = ("spark.sql.shuffle.partitions", "spark.sql.files.maxPartitionBytes")
    before = [spark.conf.get(name) for name in settings]
    assert size_partitions(spark, [str(tmp_path / "sales.parquet")]) >= 50
    assert int(spark.conf.get(settings[1])) <= 32 << 20
    for name, value in zip(settings, before):
        spark.conf.set(name, value)


def test_small_shuffle_partitions_are_not_joined_into_large_ones(spark, tmp_path):
    from storepulse.session import size_partitions
    with open(tmp_path / "sales.parquet", "wb") as file:
        file.truncate(40 << 20)  # only the size counts
    settings = ("spark.sql.shuffle.partitions", "spark.sql.files.maxPartitionBytes",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes")
    before = [spark.conf.get(name) for name in settings]
    size_partitions(spark, [str(tmp_path / "sales.parquet")], shuffle_target=1 << 20)
    keys = spark.range(3_000_000).selectExpr("id * 7 % 2999999 AS key")
    assert keys.groupBy("key").count().rdd.getNumPartitions() > 8
    for name, value in zip(settings, before):
        spark.conf.set(name, value)


def test_global_positions_have_no_gaps(spark):
    from pyspark.sql import functions as F
    from storepulse.operators.reports import global_row_number
    rows = spark.range(200_000).select("id", F.xxhash64("id").alias("k"), F.repeat(F.lit("x"), 20).alias("extra"))
    out = global_row_number(rows, [F.col("k"), F.col("id")], "rank")
    assert out.agg(F.min("rank"), F.max("rank"), F.count_distinct("rank")).first()[0:3] == (1, 200_000, 200_000)
