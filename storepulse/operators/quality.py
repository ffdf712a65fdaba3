"""Data-quality rules over raw sales and the gate that enforces them.

All nine gate rules come from one pass: rows are first reduced per business
key (partial aggregation), which yields the exact distinct-key count along
with null counts and minimums, and a second, global aggregate folds those.
Only the nine-row report reaches the driver.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.schemas import BUSINESS_KEY, REQUIRED_COLUMNS

MIN_ROWS = 1000
LOWER_BOUND = 0
MAX_DUPLICATE_PCT = 5


class QualityGateError(RuntimeError):
    """Raised when a gate rule fails; the message names the first failure."""


def _rows(names, *rows) -> Column:
    """Generator turning tuples of columns into rows with the given names."""
    return F.inline(F.array(*[F.struct(*[c.alias(n) for n, c in zip(names, r)]) for r in rows]))


REPORT_FIELDS = ("position", "rule", "column_name", "observed", "threshold", "passed")


def per_key_stats(raw: DataFrame, key=BUSINESS_KEY) -> list:
    """Aggregates per business key that the gate folds (rows, nulls, minimums)."""
    return [F.count(F.lit(1)).alias("_n"),
            F.count_if(F.col("units_sold").isNull()).alias("_null_units"),
            F.count_if(F.col("net_sales").isNull()).alias("_null_sales"),
            F.min("units_sold").alias("_min_units"), F.min("net_sales").alias("_min_sales")]


def fold_key_stats(per_key: DataFrame, key=BUSINESS_KEY) -> DataFrame:
    """One global row from per-key statistics: rows, distinct keys, nulls, minimums."""
    nulls = {c: F.sum(F.when(F.col(c).isNull(), F.col("_n")).otherwise(0)) for c in key}
    return per_key.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_keys"),
        *[F.coalesce(v, F.lit(0)).cast("bigint").alias(f"null_{c}") for c, v in nulls.items()],
        F.coalesce(F.sum("_null_units"), F.lit(0)).cast("bigint").alias("null_units_sold"),
        F.coalesce(F.sum("_null_sales"), F.lit(0)).cast("bigint").alias("null_net_sales"),
        F.min("_min_units").alias("min_units_sold"), F.min("_min_sales").alias("min_net_sales"))


def key_profile(raw: DataFrame, key=BUSINESS_KEY) -> DataFrame:
    """One global row: row count, distinct keys, null counts and minimums."""
    return fold_key_stats(raw.groupBy(*key).agg(*per_key_stats(raw, key)), key)


def duplicate_pct(rows: Column, distinct_keys: Column) -> Column:
    """Surplus rows on the key as a percentage of all rows; null for none."""
    return F.when(rows > 0, ((rows - distinct_keys) * 100).cast("double") / rows.cast("double"))


def gate_report(raw: DataFrame, min_rows: int = MIN_ROWS, bound=LOWER_BOUND,
                max_pct=MAX_DUPLICATE_PCT) -> DataFrame:
    """The nine gate rules, one row each, in gate order.

    (position, rule, column_name, observed, threshold, passed); a null
    observed value fails.
    """
    return report_from_profile(key_profile(raw), min_rows, bound, max_pct)


def report_from_profile(p: DataFrame, min_rows: int = MIN_ROWS, bound=LOWER_BOUND,
                        max_pct=MAX_DUPLICATE_PCT) -> DataFrame:
    """The nine gate rules from a folded key profile (see fold_key_stats)."""
    rules = [(F.lit(1), F.lit("min_row_count"), F.lit(None).cast("string"),
              F.col("rows").cast("double"), F.lit(float(min_rows)), F.col("rows") >= min_rows)]
    for i, c in enumerate(REQUIRED_COLUMNS):
        rules.append((F.lit(2 + i), F.lit("not_null"), F.lit(c),
                      F.col(f"null_{c}").cast("double"), F.lit(0.0), F.col(f"null_{c}") == 0))
    for i, c in enumerate(("units_sold", "net_sales")):
        observed = F.col(f"min_{c}")
        rules.append((F.lit(7 + i), F.lit("min_value"), F.lit(c), observed.cast("double"),
                      F.lit(float(bound)),
                      F.coalesce(observed >= F.lit(Decimal(str(bound))), F.lit(False))))
    dup = duplicate_pct(F.col("rows"), F.col("distinct_keys"))
    rules.append((F.lit(9), F.lit("max_duplicate_rate"), F.lit(",".join(BUSINESS_KEY)), dup,
                  F.lit(float(max_pct)), F.coalesce(dup <= F.lit(float(max_pct)), F.lit(False))))
    return p.select(_rows(REPORT_FIELDS, *rules)).select(
        F.col("position").cast("int"), "rule", "column_name", "observed", "threshold", "passed")


def first_failure(report_rows) -> str | None:
    """Text describing the lowest-position failed rule, or None."""
    failed = sorted((r for r in report_rows if not r["passed"]), key=lambda r: r["position"])
    if not failed:
        return None
    r = failed[0]
    where = f" on {r['column_name']}" if r["column_name"] else ""
    return (f"quality rule {r['position']} '{r['rule']}'{where} failed: "
            f"observed {r['observed']}, threshold {r['threshold']}")


def enforce(report: DataFrame) -> list:
    """Collect the (nine-row) report and raise on the first failed rule."""
    rows = report.orderBy("position").collect()
    message = first_failure(rows)
    if message:
        raise QualityGateError(message)
    return rows


def row_count_check(raw: DataFrame, min_rows: int = MIN_ROWS) -> DataFrame:
    """(row_count, min_rows, passed)."""
    return raw.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
        "row_count", F.lit(min_rows).cast("bigint").alias("min_rows"),
        (F.col("row_count") >= min_rows).alias("passed"))


def not_null_check(raw: DataFrame, columns=REQUIRED_COLUMNS) -> DataFrame:
    """Null count per required column; each must be zero."""
    counts = raw.agg(*[F.count_if(F.col(c).isNull()).cast("bigint").alias(c) for c in columns])
    return counts.select(_rows(("column_name", "null_count"),
                               *[(F.lit(c), F.col(c)) for c in columns])) \
        .select("column_name", "null_count", (F.col("null_count") == 0).alias("passed"))


def lower_bound_check(raw: DataFrame, bound=LOWER_BOUND) -> DataFrame:
    """Minimum of units_sold and net_sales against an inclusive bound."""
    b = F.lit(Decimal(str(bound))).cast("decimal(22,2)")
    mins = raw.agg(F.min("units_sold").cast("decimal(22,2)").alias("units_sold"),
                   F.min("net_sales").cast("decimal(22,2)").alias("net_sales"))
    return mins.select(_rows(("column_name", "min_value"),
                             *[(F.lit(c), F.col(c)) for c in ("units_sold", "net_sales")])) \
        .select("column_name", "min_value", b.alias("bound"),
                F.coalesce(F.col("min_value") >= b, F.lit(False)).alias("passed"))


def strict_bound_check(raw: DataFrame) -> DataFrame:
    """Documented rule: units and sales strictly positive; count offenders."""
    agg = raw.agg(
        F.min("units_sold").cast("decimal(22,2)").alias("m_units"),
        F.min("net_sales").cast("decimal(22,2)").alias("m_sales"),
        F.count_if(F.col("units_sold") <= 0).cast("bigint").alias("n_units"),
        F.count_if(F.col("net_sales") <= 0).cast("bigint").alias("n_sales"))
    rows = _rows(("column_name", "min_value", "rows_not_positive"),
                 (F.lit("units_sold"), F.col("m_units"), F.col("n_units")),
                 (F.lit("net_sales"), F.col("m_sales"), F.col("n_sales")))
    return agg.select(rows).select("column_name", "min_value", "rows_not_positive",
                                   F.coalesce(F.col("min_value") > 0, F.lit(False)).alias("passed"))


def duplicate_rate_check(raw: DataFrame, max_pct=MAX_DUPLICATE_PCT, key=BUSINESS_KEY) -> DataFrame:
    """Exact surplus rows on the key as a share of all rows, against a limit."""
    per_key = raw.groupBy(*key).agg(F.count(F.lit(1)).alias("_n"))
    agg = per_key.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows"),
                      F.count(F.lit(1)).cast("bigint").alias("distinct_keys"))
    pct = duplicate_pct(F.col("rows"), F.col("distinct_keys"))
    return agg.select("rows", "distinct_keys",
                      (F.col("rows") - F.col("distinct_keys")).alias("surplus_rows"),
                      pct.alias("duplicate_pct"),
                      F.coalesce(pct <= F.lit(float(max_pct)), F.lit(False)).alias("passed"))


def approx_duplicate_rate(raw: DataFrame, key=BUSINESS_KEY, rsd: float = 0.005) -> DataFrame:
    """Duplicate rate from a HyperLogLog++ distinct-key estimate, one pass.

    With relative standard deviation 0.5%, the 2% error budget is four
    standard deviations. No shuffle of keys happens: each task keeps one
    fixed-size sketch.
    """
    agg = raw.agg(F.count(F.lit(1)).cast("bigint").alias("rows"),
                  F.approx_count_distinct(F.struct(*key), rsd).cast("double").alias("approx_distinct_keys"))
    return agg.select("rows", "approx_distinct_keys",
                      F.when(F.col("rows") > 0,
                             (F.col("rows") - F.col("approx_distinct_keys")) / F.col("rows") * 100)
                      .alias("approx_duplicate_pct"))


def orphans(raw: DataFrame, stores: DataFrame, products: DataFrame) -> DataFrame:
    """Raw rows whose store or product is missing from its dimension.

    Fact rows are counted per id first, so only distinct ids meet the
    dimension keys in the anti join.
    """
    def check(name, key, dim):
        per_id = raw.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
        lost = per_id.join(dim.select(key).distinct(), key, "left_anti")
        return lost.agg(F.lit(name).alias("dimension"),
                        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("orphan_rows"),
                        F.count(key).cast("bigint").alias("orphan_ids")) \
            .withColumn("passed", F.col("orphan_rows") == 0)

    return check("store", "store_id", stores).unionByName(check("product", "product_id", products))


def dimension_quality(dims: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Rows, null keys, distinct, repeated and conflicting keys per dimension.

    ``dims`` maps a table name to (frame, key column). Rows are reduced to
    distinct full rows with counts before the per-key fold.
    """
    parts = []
    for name, (df, key) in dims.items():
        full = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
        per_key = full.groupBy(key).agg(F.sum("_copies").alias("_rows"),
                                        F.count(F.lit(1)).alias("_variants"))
        keyed = F.col(key).isNotNull()
        parts.append(per_key.agg(
            F.lit(name).alias("table_name"),
            F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("rows"),
            F.coalesce(F.sum(F.when(~keyed, F.col("_rows"))), F.lit(0)).cast("bigint").alias("null_keys"),
            F.count_if(keyed).cast("bigint").alias("distinct_keys"),
            F.count_if(keyed & (F.col("_rows") > 1)).cast("bigint").alias("repeated_keys"),
            F.count_if(keyed & (F.col("_variants") > 1)).cast("bigint").alias("conflicting_keys")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
