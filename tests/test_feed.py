"""Delivered CSV lines against Python's csv module and hand-built files."""

from pyspark.sql import functions as F
import csv
from datetime import datetime
from decimal import Decimal

import duckdb
import pytest

from compare import data_dir
from storepulse.schemas import FEED_LINES, ddl
from storepulse.sources import feed

DECLARED = feed.DECLARED


def _brute_scan(rows):
    files = {}
    for f, n, line, _ in rows:
        files.setdefault(f, {})[n] = line
    out = []
    for f, lines in files.items():
        header = next(csv.reader([lines.get(1, "")])) if 1 in lines else []
        for n, line in lines.items():
            if n == 1 or line == "":
                continue
            fields = next(csv.reader([line])) if line else [""]
            vals = []
            for c in DECLARED:
                i = header.index(c) if c in header else -1
                vals.append(fields[i] if 0 <= i < len(fields) else None)
            out.append((f, n, *vals))
    return sorted(out, key=lambda r: (r[0], r[1]))


def test_csv_scan_matches_csv_module(spark):
    base = data_dir("sf0.01")
    rows = duckdb.execute(f"SELECT * FROM read_parquet('{base}/sales_feed_lines.parquet')").fetchall()
    got = sorted((tuple(r) for r in feed.csv_scan(spark.read.parquet(f"{base}/sales_feed_lines.parquet")).collect()),
                 key=lambda r: (r[0], r[1]))
    assert got == _brute_scan(rows)


# Made-up delivered files for the test: a reordered header with an extra
# quoted column, a file missing a column, and a file with one unreadable value.
T = datetime(2025, 1, 2)
LINES = [
    ("a.csv", 1, "store_id,product_id,date,net_sales,units_sold,load_timestamp,transaction_count,channel", T),
    ("a.csv", 2, '1,2,2025-01-01, 10.50 ,3,2025-01-02T01:02:03.5,1,"web, ""app"""', T),
    ("a.csv", 3, "1,3,2025-01-01,,-1,2025-01-02 01:02:03,", T),
    ("a.csv", 4, "", T),
    ("b.csv", 1, "date,store_id,product_id,units_sold,net_sales,load_timestamp", T),
    ("b.csv", 2, "2025-01-01,1,2,1,1.00,2025-01-02 00:00:00", T),
    ("c.csv", 1, "date,store_id,product_id,units_sold,net_sales,transaction_count,load_timestamp", T),
    ("c.csv", 2, "2025-01-01,1,2,1,1.00,1,2025-01-02 00:00:00", T),
    ("c.csv", 3, '31/01/2025,1,2,5.0,"1,234.00",1,2025-01-02 00:00:00', T),
]


@pytest.fixture
def lines(spark):
    return spark.createDataFrame(LINES, ddl(FEED_LINES))


def test_typed_values(lines):
    rows = {(r.file_name, r.line_no): r for r in feed.typed_load(lines).collect()}
    a2 = rows[("a.csv", 2)]
    assert (a2.store_id, a2.product_id, a2.units_sold, a2.net_sales) == (1, 2, 3, Decimal("10.50"))
    assert a2.load_timestamp == datetime(2025, 1, 2, 1, 2, 3, 500000)
    a3 = rows[("a.csv", 3)]
    assert a3.net_sales is None and a3.units_sold == -1 and a3.transaction_count is None
    assert rows[("b.csv", 2)].transaction_count is None
    c3 = rows[("c.csv", 3)]
    assert c3.date is None and c3.units_sold is None and c3.net_sales is None
    assert ("a.csv", 4) not in rows


def test_verdicts_quarantine_and_drift(lines):
    verdicts = {r.file_name: r for r in feed.file_verdicts(lines).collect()}
    assert verdicts["a.csv"].accepted and verdicts["a.csv"].data_lines == 2
    assert not verdicts["b.csv"].accepted and "transaction_count" in verdicts["b.csv"].cause
    assert not verdicts["c.csv"].accepted and "line 3" in verdicts["c.csv"].cause
    q = feed.quarantine(feed.typed(feed.scan(lines))).collect()
    assert [(r.file_name, r.line_no, r.bad_columns) for r in q] == [("c.csv", 3, ["date", "units_sold", "net_sales"])]
    drift = {r.file_name: r for r in feed.schema_drift(lines).collect()}
    assert drift["a.csv"].reordered and drift["a.csv"].extra_columns == ["channel"]
    assert drift["b.csv"].missing_columns == ["transaction_count"] and not drift["b.csv"].reordered
    assert drift["c.csv"].data_lines == 2


def test_delivered_files_round_trip(spark, tmp_path):
    base = data_dir("sf0.001")
    rows = duckdb.execute(f"SELECT file_name, line_no, line FROM read_parquet('{base}/sales_feed_lines.parquet') "
                          "ORDER BY file_name, line_no").fetchall()
    folder = tmp_path / "drop"
    folder.mkdir()
    files = {}
    for f, n, line in rows:
        files.setdefault(f, []).append(line)
    for f, lines in files.items():
        (folder / f).write_text("\n".join(lines) + "\n", encoding="utf-8")
    got = feed.read_delivered_files(spark, str(folder)).select("file_name", "line_no", "line").collect()
    assert sorted(map(tuple, got)) == sorted(rows)


def test_quotes_anywhere_and_very_long_fields(spark):
    from storepulse.functions.csv import split_fields
    long = "x," * 500_000 + '""' * 1000  # made up: one quoted field of a million characters
    lines = [f'a,"{long}",b', ' "1,234.00",2', 'open"quote,2', '"a ""b"", c",', ""]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(lines)], "i int, line string")
    got = {r.i: list(r.f) for r in df.select("i", split_fields(F.col("line")).alias("f")).collect()}
    assert got == {0: ["a", long.replace('""', '"'), "b"], 1: [' "1,234.00"', "2"], 2: ['open"quote', "2"],
                   3: ['a "b", c', ""], 4: [""]}
