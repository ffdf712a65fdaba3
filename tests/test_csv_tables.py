"""Whole tables from CSV files. All content is made up for the tests."""

import random
from datetime import datetime

import pytest

from storepulse import schemas
from storepulse.plans import jobs
from storepulse.session import fresh_location
from storepulse.sources import csv_tables
from storepulse.sources import tables as io

STORES = schemas.DIM_STORE
TS = datetime(2025, 7, 1, 6)


def write(tmp_path, text, name="stores.csv"):
    path = tmp_path / name
    path.write_bytes(text.encode())
    return str(path)


def test_fields_keep_quotes_commas_and_line_breaks(spark, tmp_path):
    path = write(tmp_path, 'note,city,store_id,store_name,store_open_date,region\r\n'
                 '"a\r\n""x"", b"," Ulm ",1,"Ob, ""en""\n\nunten",2024-02-29,\r\n'
                 '\r\n,"",-2,"\r",,"East"\r\n')
    rows = sorted(map(tuple, csv_tables.read_file(spark, path, STORES).collect()))
    assert rows == [(-2, "\r", "East", None, None),
                    (1, 'Ob, "en"\n\nunten', None, " Ulm ", datetime(2024, 2, 29).date())]


@pytest.mark.parametrize("text, cause", [
    ("store_id,store_name,region,city\n1,a,b,c\n", "missing column store_open_date"),
    ("store_id,store_name,region,city,store_open_date\n1,a,b,c,2024-02-30\n", "unreadable value in column store_open_date"),
    ("store_id,store_name,region,city,store_open_date\n1x,a,b,c,\n", "unreadable value in column store_id"),
    ("store_id,store_name,region,city,store_open_date\n1,a,b\n", "wrong number of fields"),
    ("", "missing column")])
def test_wrong_files_fail(spark, tmp_path, text, cause):
    with pytest.raises(Exception, match=cause):
        csv_tables.read_file(spark, write(tmp_path, text), STORES)


def test_records_cross_splits(spark, tmp_path):
    random.seed(7)
    names = ["".join(random.choices(['"', "\n", ",", "a", "é", "\r\n", " "], k=random.choice([0, 3, 40, 3000]))) for _ in range(400)]
    quoted = lambda name: '"' + name.replace('"', '""') + '"'
    path = write(tmp_path, "store_id,store_name,region,city,store_open_date\n"
                 + "".join(f"{i},{quoted(name)},,,\n" for i, name in enumerate(names)))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        assert spark.read.text(path).rdd.getNumPartitions() > 50
        found = csv_tables.read_file(spark, path, STORES).select("store_id", "store_name").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted(map(tuple, found)) == [(i, name or None) for i, name in enumerate(names)]


def test_bad_history_leaves_stored_sales(spark, tmp_path):
    header = "load_timestamp,note,net_sales,date,store_id,product_id,units_sold,transaction_count\n"
    good = "2025-01-02 03:04:05.123456,,12.30,2025-01-01,1,2,3,\n"
    warehouse = fresh_location(spark, "history_test")
    for text in (header + good * 2, header + good + good.replace("12.30", "12.345"), header.replace("date", "day") + good):
        path = write(tmp_path, text, "sales.csv")
        if text == header + good * 2:
            rows = jobs.load_sales_history(spark, path, warehouse, TS)
            assert rows.count() == 2
        else:
            with pytest.raises(Exception):
                jobs.load_sales_history(spark, path, warehouse, TS)
    stored = io.read_fact(spark, warehouse)
    assert stored.dtypes == [(n, k) for n, k in schemas.FACT]
    assert {r.load_timestamp for r in stored.collect()} == {datetime(2025, 1, 2, 3, 4, 5, 123456)} and stored.count() == 2
    audit = io.read_table(spark, warehouse, jobs.AUDIT).collect()
    assert sorted((r.row_count, r.load_status[:7]) for r in audit) == [(0, "FAILED:"), (0, "FAILED:"), (2, "SUCCESS")]
