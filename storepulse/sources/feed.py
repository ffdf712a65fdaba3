"""Delivered CSV sales files, stored one row per line.

``sales_feed_lines`` holds (file_name, line_no, line, received_at). Line 1 of
a file is its header; later non-empty lines are data. Columns bind by header
name, so files may reorder, add or drop columns. Headers are parsed once per
file and joined to the data lines; the header side is one row per file.
"""

from __future__ import annotations


from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.functions.csv import field_at, split_fields
from storepulse.schemas import FACT, FACT_COLUMNS

DECLARED = FACT_COLUMNS

INT_TEXT = r"^-?[0-9]+$"
MONEY_TEXT = r"^-?[0-9]+(\.[0-9]{1,2})?$"
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$"
TEXT_RULES = {"bigint": INT_TEXT, "decimal(12,2)": MONEY_TEXT, "decimal(10,2)": MONEY_TEXT, "date": DATE_TEXT,
              "timestamp_ntz": TIMESTAMP_TEXT}
MAX_STATUS = 200


def headers(lines: DataFrame) -> DataFrame:
    """One row per file: its header names and each declared column's position."""
    head = lines.where(F.col("line_no") == 1).select("file_name", split_fields(F.col("line")).alias("header"))
    return head.select("file_name", "header",
                       *[F.array_position("header", F.lit(c)).alias(f"_pos_{c}") for c in DECLARED])


def data_lines(lines: DataFrame) -> DataFrame:
    """Lines after the header that are not empty."""
    return lines.where((F.col("line_no") > 1) & (F.col("line") != ""))


def scan(lines: DataFrame) -> DataFrame:
    """Untyped fields of every data line, bound to declared names by header.

    (file_name, line_no, line, has_all, <declared columns as text>); a column
    the header lacks, or a line too short for it, gives null.
    """
    data = data_lines(lines).select("file_name", "line_no", "line",
                                    split_fields(F.col("line")).alias("_fields"))
    head = headers(lines)
    joined = data.join(head, "file_name", "left")
    has_all = F.coalesce(F.forall(F.array(*[F.col(f"_pos_{c}") > 0 for c in DECLARED]), lambda x: x),
                         F.lit(False))
    return joined.select("file_name", "line_no", "line", has_all.alias("has_all"),
                         *[field_at(F.col("_fields"), F.col(f"_pos_{c}")).alias(c) for c in DECLARED])


def csv_scan(lines: DataFrame) -> DataFrame:
    """The seven declared columns of every data line, as text."""
    return scan(lines).select("file_name", "line_no", *DECLARED)


def parse_value(text: Column, kind: str) -> Column:
    """Lenient typing: trimmed text in the accepted form, else null."""
    t = F.trim(text)
    return F.when(t.rlike(TEXT_RULES[kind]), t.try_cast(kind))


def blank(text: Column) -> Column:
    return text.isNull() | (F.trim(text) == "")


def typed(scanned: DataFrame) -> DataFrame:
    """Typed columns plus an array of declared columns whose text is unreadable."""
    kinds = dict(FACT)
    values = {c: parse_value(F.col(c), kinds[c]) for c in DECLARED}
    bad = F.filter(F.array(*[F.when(~blank(F.col(c)) & values[c].isNull(), F.lit(c)) for c in DECLARED]),
                   lambda x: x.isNotNull())
    return scanned.select("file_name", "line_no", "line", "has_all",
                          *[v.alias(c) for c, v in values.items()], bad.alias("bad_columns"))


def typed_load(lines: DataFrame) -> DataFrame:
    """Every data line as typed sales columns; unreadable values are null."""
    return typed(scan(lines)).select("file_name", "line_no", *DECLARED)


def file_verdicts(lines: DataFrame, typed_rows: DataFrame | None = None) -> DataFrame:
    """One row per file: accepted, data line count and the rejection cause.

    A file is rejected whole when its header lacks a declared column or any
    data line holds a non-blank value of a declared column that cannot be
    read. Line flags are reduced per file with a partial aggregate.
    """
    rows = typed_rows if typed_rows is not None else typed(scan(lines))
    first_bad = F.min(F.when(F.size("bad_columns") > 0,
                             F.struct(F.col("line_no"), F.col("bad_columns")[0].alias("column"))))
    per_file = rows.groupBy("file_name").agg(F.count(F.lit(1)).alias("data_lines"),
                                             first_bad.alias("first_bad"))
    head = headers(lines).select(
        "file_name",
        F.filter(F.array(*[F.when(F.col(f"_pos_{c}") == 0, F.lit(c)) for c in DECLARED]),
                 lambda x: x.isNotNull()).alias("missing"))
    files = lines.select("file_name").distinct()
    joined = files.join(head, "file_name", "left").join(per_file, "file_name", "left")
    missing = F.coalesce(F.col("missing"), F.array(*[F.lit(c) for c in DECLARED]))
    cause = (F.when(F.size(missing) > 0, F.concat(F.lit("missing column "), F.array_join(missing, ", ")))
             .when(F.col("first_bad").isNotNull(),
                   F.concat(F.lit("unreadable value in line "), F.col("first_bad.line_no").cast("string"),
                            F.lit(" column "), F.col("first_bad.column"))))
    return joined.select("file_name", F.coalesce("data_lines", F.lit(0)).cast("bigint").alias("data_lines"),
                         cause.isNull().alias("accepted"), cause.alias("cause"))


def audit_rows(verdicts: DataFrame, load_ts) -> DataFrame:
    """Load audit rows: one per file with its outcome."""
    status = F.when(F.col("accepted"), F.lit("SUCCESS")).otherwise(
        F.substring(F.concat(F.lit("FAILED: "), F.col("cause")), 1, MAX_STATUS))
    return verdicts.select(F.col("file_name").alias("file_name"),
                           F.lit(load_ts).cast("timestamp_ntz").alias("load_timestamp"),
                           F.when(F.col("accepted"), F.col("data_lines")).otherwise(F.lit(0)).cast("bigint")
                           .alias("row_count"),
                           status.alias("load_status"))


def accepted_rows(typed_rows: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Typed rows of accepted files only."""
    ok = verdicts.where("accepted").select("file_name")
    return typed_rows.join(ok, "file_name", "left_semi").select("file_name", "line_no", *DECLARED)


def quarantine(typed_rows: DataFrame) -> DataFrame:
    """Data lines of complete-header files with unreadable declared values."""
    return (typed_rows.where(F.col("has_all") & (F.size("bad_columns") > 0))
            .select("file_name", "line_no", "line", "bad_columns"))


def schema_drift(lines: DataFrame) -> DataFrame:
    """Per file: header names, missing, extra and reordered declared columns."""
    declared = F.array(*[F.lit(c) for c in DECLARED])
    head = headers(lines).select("file_name", "header")
    counts = data_lines(lines).groupBy("file_name").agg(F.count(F.lit(1)).alias("data_lines"))
    files = lines.select("file_name").distinct()
    joined = files.join(head, "file_name", "left").join(counts, "file_name", "left")
    header = F.coalesce(F.col("header"), F.array().cast("array<string>"))
    in_header_order = F.array_distinct(F.filter(header, lambda h: F.array_contains(declared, h)))
    in_declared_order = F.filter(declared, lambda c: F.array_contains(header, c))
    return joined.select(
        "file_name", F.col("header").alias("header_columns"),
        F.filter(declared, lambda c: ~F.array_contains(header, c)).alias("missing_columns"),
        F.filter(header, lambda h: ~F.array_contains(declared, h)).alias("extra_columns"),
        (in_header_order != in_declared_order).alias("reordered"),
        F.coalesce("data_lines", F.lit(0)).cast("bigint").alias("data_lines"))


def merge_source(accepted: DataFrame) -> DataFrame:
    """Accepted feed rows ready to merge: key parts present, fact columns only."""
    return (accepted.where(F.col("date").isNotNull() & F.col("store_id").isNotNull()
                           & F.col("product_id").isNotNull())
            .select(*DECLARED))




def read_delivered_files(spark, path: str) -> DataFrame:
    """Delivered CSV files at ``path`` (a folder or glob) as one row per line.

    Returns (file_name, line_no, line, received_at) like the stored feed
    table: the base file name, 1-based line numbers, the line without its
    terminator and the file's modification time. Each file is read whole;
    drop files hold at most a few hundred rows. The terminator of the last
    line does not create an extra empty line.
    """
    files = (spark.read.text(path, wholetext=True)
             .select(F.col("_metadata.file_name").alias("file_name"),
                     F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("received_at"),
                     F.regexp_replace("value", r"\r?\n\z", "").alias("_text")))
    return files.select("file_name", "received_at",
                        F.posexplode(F.split("_text", r"\r?\n")).alias("_pos", "line")) \
        .select("file_name", (F.col("_pos") + 1).cast("bigint").alias("line_no"), "line", "received_at")


def returns(typed_rows: DataFrame) -> DataFrame:
    """Returns in delivered lines (negative units or sales) per store and month.

    Over typed lines of every file with a readable date and store: return
    lines and their units and sales (as positive amounts), gross sales of
    the other lines, and the returned share of gross sales.
    """
    rows = typed_rows.where(F.col("date").isNotNull() & F.col("store_id").isNotNull())
    is_return = F.coalesce(F.col("units_sold") < 0, F.lit(False)) | F.coalesce(F.col("net_sales") < 0, F.lit(False))
    agg = rows.groupBy("store_id", F.date_format("date", "yyyy-MM").alias("month")).agg(
        F.count_if(is_return).cast("bigint").alias("return_lines"),
        F.coalesce(F.sum(F.when(is_return, F.abs("units_sold"))), F.lit(0)).cast("bigint").alias("returned_units"),
        F.coalesce(F.sum(F.when(is_return, F.abs("net_sales"))), F.lit(0)).cast("decimal(38,2)")
        .alias("returned_sales"),
        F.coalesce(F.sum(F.when(~is_return, F.col("net_sales"))), F.lit(0)).cast("decimal(38,2)")
        .alias("gross_sales"))
    share = F.when(F.col("gross_sales") != 0,
                   F.col("returned_sales").cast("double") * 100 / F.col("gross_sales").cast("double"))
    return agg.select("store_id", "month", "return_lines", "returned_units", "returned_sales", "gross_sales",
                      share.alias("return_share_pct"))
