"""Named queries over a folder of stored tables.

Every function takes ``(spark, base)``, where ``base`` is a folder holding
``fact_daily_sales``, ``dim_date``, ``dim_store``, ``dim_product`` and
``sales_feed_lines`` as Parquet, and returns a DataFrame. Queries whose job
is to store a table write it below the session's shared folder and return
what they read back.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse import schemas
from storepulse.operators import (anomaly, approx, curate, dedup, forecast, movements, prices, quality, reconcile,
                                  reports, stockouts)
from storepulse.plans import closing, corrections, curation, history, jobs
from storepulse.sources import feed
from storepulse.streaming import sales_stream
from storepulse.session import apply_defaults, fresh_location, size_partitions
from storepulse.sources import tables as io

# Run time stamped on scored rows when the caller gives none: the scheduled
# 06:00 UTC run, fixed so that repeated runs give identical tables.
DEFAULT_RUN_TS = datetime(2025, 7, 1, 6, 0, 0)


def _prepare(spark: SparkSession, base: str) -> None:
    apply_defaults(spark)
    size_partitions(spark, [io.table_path(base, name) for name in schemas.STAR_TABLES])


def _inputs(spark: SparkSession, base: str):
    _prepare(spark, base)
    return (io.read_fact(spark, base), io.read_dim_date(spark, base),
            io.read_dim_store(spark, base), io.read_dim_product(spark, base))


def _fact(spark: SparkSession, base: str) -> DataFrame:
    """Raw sales, with shuffles sized for the tables in ``base``."""
    _prepare(spark, base)
    return io.read_fact(spark, base)


def _clean(spark: SparkSession, base: str) -> DataFrame:
    _prepare(spark, base)
    return dedup.keep_latest(io.read_fact(spark, base))


def _calendar_sales(spark: SparkSession, base: str) -> DataFrame:
    """Clean sales of calendar days; a mistyped date can't move a series' end."""
    dates = io.read_dim_date(spark, base).select("date").distinct()
    return _clean(spark, base).join(dates, "date", "left_semi")


def _scored(spark: SparkSession, base: str, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    fact, cal, _, _ = _inputs(spark, base)
    return anomaly.anomaly_results(dedup.keep_latest(fact), cal, run_ts)


def _staged_clean(spark: SparkSession, base: str) -> DataFrame:
    """Deduplicate once into a staged table for queries that read clean rows
    several times; the read-back cuts the lineage."""
    return _stored(spark, _clean(spark, base), "clean_stage")


def _stored(spark: SparkSession, df: DataFrame, name: str, partition_by=None) -> DataFrame:
    path = f"{fresh_location(spark, name)}/{name}.parquet"
    io.replace_table(df, path, partition_by)
    return spark.read.parquet(path).select(*df.columns)


# ---- cleaning -------------------------------------------------------------

def dedup_latest(spark, base):
    """Latest version per business key, stored as the clean sales table."""
    return _stored(spark, _clean(spark, base), "fact_daily_sales_clean")


def superseded_rows(spark, base):
    """Raw rows that deduplication discards, repeated copies included."""
    fact = _fact(spark, base)
    return dedup.superseded_rows(fact, dedup.keep_latest(fact))


def correction_audit(spark, base):
    """Versions of every business key loaded more than once."""
    return dedup.correction_audit(_fact(spark, base))


# ---- scoring --------------------------------------------------------------

def anomaly_scoring(spark, base, run_ts=DEFAULT_RUN_TS):
    """Scored days, stored as the anomaly results table in declared types."""
    scored = io.conform(_scored(spark, base, run_ts), schemas.ANOMALY)
    return _stored(spark, scored, "anomaly_results")


def daily_totals(spark, base):
    """Clean sales per calendar day with its weekday."""
    fact, cal, _, _ = _inputs(spark, base)
    return anomaly.daily_totals(dedup.keep_latest(fact), cal)


def anomaly_impact(spark, base):
    """Per SPIKE or DROP label: flagged days and signed sales above or below baseline."""
    return anomaly.impact(_scored(spark, base))


def anomaly_headline(spark, base):
    """Spike days, drop days and their impacts in one row (0 when a label never occurs)."""
    return anomaly.headline(_scored(spark, base))


def flagged_days(spark, base):
    """Days labelled SPIKE or DROP, in date order, with totals, baselines and deviations."""
    return anomaly.flagged(_scored(spark, base))


def timeline(spark, base):
    """Every scored day in date order, named as in the dashboard timeline."""
    return anomaly.timeline(_scored(spark, base))


def weekday_profile(spark, base):
    """Scored, spike and drop days per weekday, with the mean deviation."""
    return anomaly.weekday_profile(_scored(spark, base))


def anomaly_threshold_sweep(spark, base):
    """Flagged days and their impact under other thresholds and baseline lengths."""
    fact, cal, _, _ = _inputs(spark, base)
    return anomaly.threshold_sweep(anomaly.daily_totals(dedup.keep_latest(fact), cal))


def suspected_stockouts(spark, base, min_days: int = 7):
    """Periods in which a product that normally sells was sold nowhere, with the revenue likely lost."""
    days = _stored(spark, stockouts.product_days(_clean(spark, base)), "product_days")
    return stockouts.suspected_stockouts(days, min_days)


def calendar_frame_anomalies(spark, base):
    """Days scored against the last seven calendar days, missing sales counting as zero."""
    fact, cal, _, _ = _inputs(spark, base)
    return anomaly.calendar_frame_scores(dedup.keep_latest(fact), cal)


def store_anomalies(spark, base):
    """Each store's own daily series, scored; unknown stores included."""
    fact, cal, _, _ = _inputs(spark, base)
    joined = dedup.keep_latest(fact).join(F.broadcast(cal.select("date")), "date")
    return anomaly.score_by(joined, "store_id", "store_id")


def product_anomalies(spark, base):
    """Each product's daily series over all stores, scored."""
    fact, cal, _, _ = _inputs(spark, base)
    joined = dedup.keep_latest(fact).join(F.broadcast(cal.select("date")), "date")
    return anomaly.score_by(joined, "product_id", "product_id")


def category_anomalies(spark, base):
    """Each category's daily series, scored; repeated product rows multiply."""
    fact, cal, _, prod = _inputs(spark, base)
    per_key = (dedup.keep_latest(fact).groupBy("product_id", "date")
               .agg(F.sum("net_sales").alias("net_sales"))
               .join(F.broadcast(cal.select("date")), "date")
               .join(prod.select("product_id", "category"), "product_id"))
    return anomaly.score_by(per_key, "category", "cat")


def region_anomalies(spark, base):
    """Each region's daily series, scored; repeated store rows multiply."""
    fact, cal, store, _ = _inputs(spark, base)
    per_key = (dedup.keep_latest(fact).groupBy("store_id", "date")
               .agg(F.sum("net_sales").alias("net_sales"))
               .join(F.broadcast(cal.select("date")), "date")
               .join(store.select("store_id", "region"), "store_id"))
    return anomaly.score_by(per_key, "region", "region")


# ---- reconciliation -------------------------------------------------------

def reconcile_totals(spark, base):
    """Row counts and revenue of raw and clean sales, side by side."""
    return reconcile.reconcile_rows(reconcile.totals(_fact(spark, base)))


def revenue_inflation(spark, base):
    """How much repeated and superseded rows inflate revenue, as a percentage of clean revenue."""
    return reconcile.inflation(reconcile.totals(_fact(spark, base)))


def run_summary(spark, base):
    """Raw rows, clean rows, removed duplicates and clean revenue in one row."""
    return reconcile.summary(reconcile.totals(_fact(spark, base)))


# ---- reports --------------------------------------------------------------

def store_performance(spark, base):
    """Clean sales and units per store row, best-selling first."""
    fact, _, store, _ = _inputs(spark, base)
    return reports.store_performance(dedup.keep_latest(fact), store)


def category_breakdown(spark, base):
    """Clean sales and units per product category, largest first."""
    fact, _, _, prod = _inputs(spark, base)
    return reports.category_breakdown(dedup.keep_latest(fact), prod)


def region_breakdown(spark, base):
    """Clean sales per store region, largest first."""
    fact, _, store, _ = _inputs(spark, base)
    return reports.region_breakdown(dedup.keep_latest(fact), store)


def monthly_trend(spark, base):
    """Clean sales per month over all clean rows, in month order."""
    return reports.monthly_trend(_clean(spark, base))


def monthly_growth(spark, base):
    """Month-over-month change of clean revenue."""
    return reports.monthly_growth(reports.monthly_trend(_clean(spark, base)))


def category_month_trend(spark, base):
    """Clean sales per category and month, with the category's share of the month."""
    fact, _, _, prod = _inputs(spark, base)
    return reports.category_month_trend(dedup.keep_latest(fact), prod)


def sales_cube(spark, base):
    """Clean sales and units for every subset of region, category and month."""
    fact, _, store, prod = _inputs(spark, base)
    return reports.sales_cube(dedup.keep_latest(fact), store, prod)


def store_month_sales(spark, base):
    """Rows, sales, units and transactions per store and month, unknown stores included."""
    return reports.store_month_sales(_clean(spark, base))


def product_performance(spark, base):
    """Sales, units and selling days per product, ranked by sales."""
    return reports.product_performance(_clean(spark, base))


def top_stores_per_region(spark, base, k: int = 3):
    """The k best-selling stores of every region."""
    fact, _, store, _ = _inputs(spark, base)
    return reports.top_stores_per_region(reports.store_performance(dedup.keep_latest(fact), store), k)


def basket_size_by_store(spark, base):
    """Average revenue and units per transaction for each store."""
    return reports.basket_size_by_store(_clean(spark, base))


def discount_depth(spark, base):
    """Per category: realised revenue against list price times units."""
    fact, _, _, prod = _inputs(spark, base)
    return reports.discount_depth(dedup.keep_latest(fact), prod)


def top_contributor(spark, base):
    """The best-selling category and region, each with its share of clean revenue."""
    _, _, store, prod = _inputs(spark, base)
    clean = _staged_clean(spark, base)
    revenue = clean.agg(F.sum("net_sales").cast("decimal(38,2)").alias("total_revenue"))
    return reports.top_contributor(reports.category_breakdown(clean, prod),
                                   reports.region_breakdown(clean, store), revenue)


def late_arrivals(spark, base):
    """Per sale day: rows, null load times and rows loaded after the next day."""
    return reports.late_arrivals(_fact(spark, base))


def calendar_gap_days(spark, base):
    """Calendar days without any raw sales row."""
    fact, cal, _, _ = _inputs(spark, base)
    return reports.calendar_gap_days(cal, fact)


def report_coverage_gap(spark, base):
    """Clean rows and revenue that the calendar, store and product joins leave out."""
    fact, cal, store, prod = _inputs(spark, base)
    return reports.coverage_gap(dedup.keep_latest(fact), cal, store, prod)


# ---- quality --------------------------------------------------------------

def dq_row_count(spark, base, min_rows: int = quality.MIN_ROWS):
    """Whether raw sales hold at least ``min_rows`` rows."""
    return quality.row_count_check(_fact(spark, base), min_rows)


def dq_not_null(spark, base):
    """Null count of each required raw sales column."""
    return quality.not_null_check(_fact(spark, base))


def dq_lower_bound(spark, base, bound=quality.LOWER_BOUND):
    """Minimum units and sales against an inclusive lower bound."""
    return quality.lower_bound_check(_fact(spark, base), bound)


def dq_duplicate_rate(spark, base, max_pct=quality.MAX_DUPLICATE_PCT):
    """Surplus rows on the business key as a percentage of all rows, against a limit."""
    return quality.duplicate_rate_check(_fact(spark, base), max_pct)


def dq_strict_bound(spark, base):
    """The documented strictly-positive rule for units and sales, with offending rows."""
    return quality.strict_bound_check(_fact(spark, base))


def dq_orphans(spark, base):
    """Raw rows whose store or product is missing from its dimension."""
    fact, _, store, prod = _inputs(spark, base)
    return quality.orphans(fact, store, prod)


def dimension_quality(spark, base):
    """Rows, null, distinct, repeated and conflicting keys of each dimension."""
    _, cal, store, prod = _inputs(spark, base)
    return quality.dimension_quality({"dim_date": (cal, "date"), "dim_store": (store, "store_id"),
                                      "dim_product": (prod, "product_id")})


def approx_duplicate_rate(spark, base):
    """Duplicate rate from a one-pass distinct-key estimate."""
    return quality.approx_duplicate_rate(_fact(spark, base))


def quality_gate(spark, base, min_rows=quality.MIN_ROWS, bound=quality.LOWER_BOUND,
                 max_pct=quality.MAX_DUPLICATE_PCT):
    """Write the nine-rule report, then fail on the first failed rule."""
    report = quality.gate_report(_fact(spark, base), min_rows, bound, max_pct)
    stored = _stored(spark, report, "quality_report")
    quality.enforce(stored)
    return stored


# ---- delivered files ------------------------------------------------------

def csv_scan(spark, base):
    """Declared columns of every delivered data line, as text."""
    apply_defaults(spark)
    return feed.csv_scan(io.read_feed_lines(spark, base))


def typed_load(spark, base):
    """Every delivered data line as typed sales columns, leniently."""
    apply_defaults(spark)
    return feed.typed_load(io.read_feed_lines(spark, base))


def feed_schema_drift(spark, base):
    """Per file: how its header differs from the declared columns."""
    apply_defaults(spark)
    return feed.schema_drift(io.read_feed_lines(spark, base))


def feed_quarantine(spark, base):
    """Unreadable data lines of complete-header files, stored on their own."""
    apply_defaults(spark)
    rows = feed.quarantine(feed.typed(feed.scan(io.read_feed_lines(spark, base))))
    return _stored(spark, rows, "feed_quarantine")


def load_sales_files(spark, base, load_ts=DEFAULT_RUN_TS):
    """Load the delivered files into a fresh warehouse; accepted rows."""
    apply_defaults(spark)
    warehouse = fresh_location(spark, "load_sales_files")
    return jobs.load_sales_files(spark, io.read_feed_lines(spark, base), warehouse, load_ts)


def load_audit(spark, base, load_ts=DEFAULT_RUN_TS):
    """The file load audit of loading the delivered files once."""
    apply_defaults(spark)
    warehouse = fresh_location(spark, "load_audit")
    jobs.load_sales_files(spark, io.read_feed_lines(spark, base), warehouse, load_ts)
    return io.read_table(spark, warehouse, jobs.FEED_AUDIT,
                         (("file_name", "string"),) + schemas.LOAD_LOG[1:])


def merge_feed_into_fact(spark, base, load_ts=DEFAULT_RUN_TS):
    """Clean sales with the accepted delivered rows merged in, latest wins."""
    apply_defaults(spark)
    warehouse = fresh_location(spark, "merge_feed_into_fact")
    jobs.store_clean(spark, _fact(spark, base), warehouse, by_date=True)
    feed_wh = fresh_location(spark, "merge_feed_source")
    accepted = jobs.load_sales_files(spark, io.read_feed_lines(spark, base), feed_wh, load_ts)
    clean_path = io.table_path(warehouse, jobs.CLEAN)
    jobs.merge_feed(spark, clean_path, accepted)
    return spark.read.parquet(clean_path).select(*schemas.FACT_COLUMNS)


def feed_fact_reconciliation(spark, base, load_ts=DEFAULT_RUN_TS):
    """Delivered against stored sales per day: missing, extra, equal and differing keys."""
    delivered = load_sales_files(spark, base, load_ts)
    return curation.reconcile_feed(delivered, _fact(spark, base), fresh_location(spark, "feed_reconciliation"))


# ---- curated tables -------------------------------------------------------

def sales_mart(spark, base):
    """Every clean sale once with its calendar, store and product attributes, stored for analysts."""
    fact, cal, store, prod = _inputs(spark, base)
    return curation.build_mart(spark, dedup.keep_latest(fact), cal, store, prod, fresh_location(spark, "sales_mart"))


def sales_row_quarantine(spark, base):
    """Raw sales rows at fault, with every reason, set apart from the accepted rows."""
    fact, _, store, prod = _inputs(spark, base)
    return curation.quarantine_sales(spark, fact, store, prod, fresh_location(spark, "sales_quarantine"))


def monthly_close(spark, base, close_day: int = 5):
    """Revenue posted at each monthly closing, later corrections in the month still open."""
    return closing.close_months(spark, _fact(spark, base), fresh_location(spark, "monthly_close"), close_day)


# ---- jobs -----------------------------------------------------------------

def ingest_star_schema(spark, base, load_ts=DEFAULT_RUN_TS):
    """Full refresh of the four input tables into a fresh warehouse; audit rows."""
    apply_defaults(spark)
    return jobs.ingest_star_schema(spark, base, fresh_location(spark, "ingest"), load_ts)


def clean_and_score(spark, base, run_ts=DEFAULT_RUN_TS):
    """The transform stage over the raw tables; reconciliation summary."""
    fact, cal, _, _ = _inputs(spark, base)
    return jobs.clean_and_score(spark, fact, cal, fresh_location(spark, "clean_and_score"), run_ts)


def dashboard_export(spark, base, run_ts=DEFAULT_RUN_TS):
    """The dashboard document, written as JSON and read back."""
    fact, cal, store, prod = _inputs(spark, base)
    clean = _staged_clean(spark, base)
    scored = anomaly.anomaly_results(clean, cal, run_ts)
    record = jobs.dashboard_record(fact, clean, scored, store, prod, run_ts)
    path = f"{fresh_location(spark, 'dashboard')}/dashboard.json"
    jobs.write_document(record, path)
    return spark.read.schema(record.schema).json(path)


def sales_refresh(spark, base, run_ts=DEFAULT_RUN_TS):
    """The daily job end to end into a fresh warehouse; its summary row."""
    apply_defaults(spark)
    return jobs.sales_refresh(spark, base, fresh_location(spark, "sales_refresh"), run_ts)


def resume_sales_refresh(spark, base, run_ts=DEFAULT_RUN_TS, warehouse=None):
    """Finish (or run) the daily job for ``run_ts``, skipping completed stages."""
    apply_defaults(spark)
    warehouse = warehouse or fresh_location(spark, "sales_refresh")
    return jobs.sales_refresh(spark, base, warehouse, run_ts, resume=True)


# ---- streams --------------------------------------------------------------

def streaming_dedup_upsert(spark, base):
    """Clean table maintained from a stream of raw sales."""
    apply_defaults(spark)
    return sales_stream.stream_dedup(spark, io.table_path(base, "fact_daily_sales"),
                                     fresh_location(spark, "stream_dedup"))


def streaming_daily_totals(spark, base):
    """Per-day clean totals maintained from a stream of raw sales."""
    apply_defaults(spark)
    cal = io.read_dim_date(spark, base)
    return sales_stream.stream_daily_totals(spark, io.table_path(base, "fact_daily_sales"), cal,
                                            fresh_location(spark, "stream_totals"))


def streaming_anomaly_monitor(spark, base):
    """Day labels maintained from a stream of raw sales."""
    apply_defaults(spark)
    cal = io.read_dim_date(spark, base)
    return sales_stream.stream_anomaly_monitor(spark, io.table_path(base, "fact_daily_sales"), cal,
                                               fresh_location(spark, "stream_labels"))


def streaming_feed_ingest(spark, base, load_ts=DEFAULT_RUN_TS):
    """Raw sales rows loaded from a stream of delivered file lines."""
    apply_defaults(spark)
    return sales_stream.stream_feed_ingest(spark, io.table_path(base, "sales_feed_lines"),
                                           fresh_location(spark, "stream_feed"), load_ts)


# ---- approximate ----------------------------------------------------------

def approx_store_product_reach(spark, base):
    """Estimated distinct products sold per store."""
    apply_defaults(spark)
    return approx.store_product_reach(_fact(spark, base))


def store_day_sales_quantiles(spark, base):
    """Approximate median, p90 and p99 of each store's daily clean sales."""
    return approx.store_day_quantiles(_clean(spark, base))


def approx_top_products(spark, base, k: int = 100):
    """The k best-selling products by units, from mergeable summaries."""
    return approx.top_items(_clean(spark, base), "product_id", "units_sold", k)


# ---- history --------------------------------------------------------------

# Load-time cut used when replaying a refresh: rows loaded later arrive as new.
INCREMENTAL_CUT = datetime(2025, 6, 1, 0, 0, 0)
INCREMENTAL_STATE_TS = datetime(2025, 6, 1, 6, 0, 0)


def spike_drivers(spark, base, run_ts=DEFAULT_RUN_TS):
    """Categories ranked by their move from baseline on each flagged day."""
    _, cal, _, prod = _inputs(spark, base)
    clean = _staged_clean(spark, base)
    return history.spike_drivers(clean, cal, prod, anomaly.anomaly_results(clean, cal, run_ts))


def incremental_anomaly_refresh(spark, base, cut=INCREMENTAL_CUT, state_ts=INCREMENTAL_STATE_TS, run_ts=DEFAULT_RUN_TS):
    """Scores built from rows loaded by ``cut``, then brought up to date; unchanged days keep run time ``state_ts``."""
    fact, cal, _, _ = _inputs(spark, base)
    return history.incremental_refresh(spark, fact, cal, fresh_location(spark, "incremental"), cut, state_ts, run_ts)


def withdraw_sales_load(spark, base, since=datetime(2025, 3, 28), until=datetime(2025, 4, 4), run_ts=DEFAULT_RUN_TS):
    """Sales restored or removed by taking back what was loaded in a period.

    The warehouse holds raw sales in monthly loads, clean sales by date and the day scores.
    """
    fact, cal, _, _ = _inputs(spark, base)
    warehouse = fresh_location(spark, "withdraw")
    month = F.coalesce(F.date_format("load_timestamp", "yyyy-MM"), F.lit("undated"))
    io.replace_table(fact.withColumn("load_id", month), io.table_path(warehouse, "fact_daily_sales"), ["load_id"])
    io.replace_table(cal, io.table_path(warehouse, "dim_date"))
    jobs.store_scores(spark, jobs.store_clean(spark, fact, warehouse, by_date=True), cal, warehouse, run_ts)
    return corrections.withdraw_load(spark, warehouse, since, until, run_ts)


def point_in_time_anomalies(spark, base, run_hour: int = 6):
    """What each daily run reported for its day against the final labels."""
    fact, cal, _, _ = _inputs(spark, base)
    return history.point_in_time(fact, cal, run_hour)


# ---- seasonal models ------------------------------------------------------

def learned_anomaly_baseline(spark, base):
    """Days labelled against learned weekday and season effects."""
    fact, cal, _, _ = _inputs(spark, base)
    return forecast.learned_baseline(anomaly.daily_totals(dedup.keep_latest(fact), cal))


def sales_forecast(spark, base, horizon: int = 28):
    """Daily clean sales forecast, overall and per store."""
    return forecast.forecast(forecast.daily_series(_calendar_sales(spark, base)), horizon)


def store_opening_gaps(spark, base):
    """Stores with clean sales dated before their recorded opening day."""
    fact, _, store, _ = _inputs(spark, base)
    return reports.store_opening_gaps(dedup.keep_latest(fact), store)


def sales_forecast_accuracy(spark, base, horizon: int = 28, origins: int = 8):
    """Rolling-origin error of the daily forecast, per series and horizon day."""
    return forecast.backtest(forecast.daily_series(_calendar_sales(spark, base)), horizon, origins)


def flagged_day_breadth(spark, base, run_ts=DEFAULT_RUN_TS):
    """Stores and categories moving with each flagged day."""
    _, cal, _, prod = _inputs(spark, base)
    clean = _staged_clean(spark, base)
    joined = clean.join(F.broadcast(cal.select("date")), "date")
    stores = anomaly.score_by(joined, "store_id", "store_id")
    per_cat = (clean.groupBy("product_id", "date").agg(F.sum("net_sales").alias("net_sales"))
               .join(F.broadcast(cal.select("date")), "date")
               .join(prod.select("product_id", "category"), "product_id"))
    cats = anomaly.score_by(per_cat, "category", "cat")
    return history.flagged_day_breadth(anomaly.anomaly_results(clean, cal, run_ts), stores, cats)


def store_discount_depth(spark, base):
    """Discount depth per store and month."""
    fact, _, _, prod = _inputs(spark, base)
    return reports.store_discount_depth(dedup.keep_latest(fact), prod)


def late_load_impact(spark, base, run_hour: int = 6):
    """Per month: days relabelled or left unreported by late loads, and revisions."""
    fact, cal, _, _ = _inputs(spark, base)
    return history.late_load_impact(history.point_in_time(fact, cal, run_hour))


def store_anomaly_streaks(spark, base):
    """Runs of consecutive flagged days in each store's own series."""
    fact, cal, _, _ = _inputs(spark, base)
    joined = dedup.keep_latest(fact).join(F.broadcast(cal.select("date")), "date")
    return anomaly.streaks(anomaly.score_by(joined, "store_id", "store_id"), "store_id")


def region_share_shift(spark, base):
    """Monthly revenue share per region and its change from the month before."""
    fact, _, store, _ = _inputs(spark, base)
    return reports.region_share_shift(dedup.keep_latest(fact), store)


def feed_returns(spark, base):
    """Returns found in delivered sales, per store and month; resent and corrected sales count once."""
    apply_defaults(spark)
    rows = feed.typed_load(io.read_feed_lines(spark, base)).select(*schemas.FACT_COLUMNS)
    return feed.returns(dedup.keep_latest(rows))


def load_delay_profile(spark, base, run_hour: int = 6):
    """Per store: delay between the end of the sale day and the load time."""
    apply_defaults(spark)
    return approx.load_delay_profile(_fact(spark, base), run_hour)


def category_mix_shift(spark, base):
    """Category share of revenue within each region and month, and its change."""
    fact, _, store, prod = _inputs(spark, base)
    return reports.category_mix_shift(dedup.keep_latest(fact), store, prod)


# ---- what moved revenue ---------------------------------------------------

def like_for_like_growth(spark, base):
    """Year-over-year growth per month of the stores that sold in both years."""
    return movements.like_for_like_growth(_clean(spark, base))


def revenue_bridge(spark, base):
    """Each month's change in revenue by price, volume, mix, new and dropped products."""
    return movements.revenue_bridge(_clean(spark, base))


def store_level_shifts(spark, base, min_weeks: int = 8):
    """The week in which each store's share of revenue rose or fell for good."""
    return movements.store_level_shifts(_clean(spark, base), min_weeks)


def weekly_store_scorecard(spark, base):
    """Sales, units, transactions, flagged days and regional share per store and week."""
    fact, cal, store, _ = _inputs(spark, base)
    return movements.weekly_store_scorecard(dedup.keep_latest(fact), cal, store)


def anomaly_root_causes(spark, base):
    """The smallest slice of the business without which a flagged day would be normal."""
    _, cal, store, prod = _inputs(spark, base)
    clean = _staged_clean(spark, base)
    days = _stored(spark, anomaly.daily_totals(clean, cal), "daily_totals")
    settled = [curate.settled(curate.value_ranges(df, key), key) for df, key in ((store, "store_id"), (prod, "product_id"))]
    return movements.root_causes(clean, days, *settled)


def implausible_unit_prices(spark, base, factor: float = 5):
    """Sales whose revenue per unit is far from the product's usual one."""
    return prices.implausible_prices(prices.unit_prices(_staged_clean(spark, base)), factor)
