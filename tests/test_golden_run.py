"""A seven-row run of the daily job, with every figure worked out by hand."""

import json
import os
from datetime import date, datetime
from decimal import Decimal

from storepulse import schemas
from storepulse.plans import jobs
from storepulse.sources import tables as io

T = datetime(2025, 2, 3, 6, 0)

FACT_ROWS = [
    (date(2025, 1, 30), 1, 1, 1, Decimal("90.00"), 1, datetime(2025, 1, 31, 1)),
    (date(2025, 1, 30), 1, 1, 1, Decimal("100.00"), 1, datetime(2025, 1, 31, 2)),
    (date(2025, 1, 31), 1, 2, 2, Decimal("120.00"), 1, datetime(2025, 2, 1, 1)),
    (date(2025, 1, 31), 2, 1, 1, Decimal("80.00"), 1, datetime(2025, 2, 1, 1)),
    (date(2025, 2, 1), 2, 2, 1, Decimal("50.00"), 1, datetime(2025, 2, 2, 1)),
    (date(2025, 2, 1), 9, 1, 1, Decimal("10.00"), 1, datetime(2025, 2, 2, 1)),
    (date(2025, 2, 2), 1, 1, 3, Decimal("40.00"), 1, datetime(2025, 2, 3, 1)),
]


def _source(spark, folder):
    # Stores, products and sales are made up for the test.
    cal = [(date(2025, 1, 30), 2025, 1, 30, "Thursday"), (date(2025, 1, 31), 2025, 1, 31, "Friday"),
           (date(2025, 2, 1), 2025, 2, 1, "Saturday")]
    stores = [(1, "One", "North", "A", None), (2, "Two", "South", "B", None)]
    products = [(1, "Lamp", "Home", Decimal("100.00")), (2, "Shirt", "Clothing", Decimal("60.00"))]
    for name, rows, cols in (("dim_date", cal, schemas.DIM_DATE), ("dim_store", stores, schemas.DIM_STORE),
                             ("dim_product", products, schemas.DIM_PRODUCT),
                             ("fact_daily_sales", FACT_ROWS, schemas.FACT)):
        spark.createDataFrame(rows, schemas.ddl(cols)).write.parquet(io.table_path(folder, name))


def test_golden_run(spark, tmp_path):
    src, wh = str(tmp_path / "src"), str(tmp_path / "wh")
    _source(spark, src)
    summary = jobs.sales_refresh(spark, src, wh, T, min_rows=1, max_pct=20).first()
    assert (summary.raw_count, summary.clean_count, summary.dupes) == (7, 6, 1)
    assert summary.total_revenue == 400.0
    assert (summary.spike_days, summary.drop_days) == (1, 1)
    assert (summary.spike_impact, summary.drop_impact) == (50.0, -60.0)

    scored = {r.sale_date.day: (r.daily_sales, r.rolling_7day, r.pct_deviation, r.anomaly_type)
              for r in spark.read.parquet(io.table_path(wh, jobs.SCORED)).collect()}
    assert scored == {30: (Decimal("100.00"), Decimal("100.00"), Decimal("0.0000"), "NORMAL"),
                      31: (Decimal("200.00"), Decimal("150.00"), Decimal("33.3333"), "SPIKE"),
                      1: (Decimal("60.00"), Decimal("120.00"), Decimal("-50.0000"), "DROP")}

    doc_dir = io.table_path(wh, jobs.DOCUMENT).replace(".parquet", ".json")
    part = [f for f in os.listdir(doc_dir) if f.startswith("part-")][0]
    doc = json.loads(open(os.path.join(doc_dir, part)).readline())
    assert [(s["store_id"], s["sales"], s["units"]) for s in doc["store_data"]] == [(1, 260.0, 6), (2, 130.0, 2)]
    assert [(c["cat"], c["sales"], c["units"]) for c in doc["cat_data"]] == [("Home", 230.0, 6), ("Clothing", 170.0, 3)]
    assert [(r["region"], r["sales"]) for r in doc["region_data"]] == [("North", 260.0), ("South", 130.0)]
    assert [(m["month"], m["sales"]) for m in doc["monthly_data"]] == [("2025-01", 300.0), ("2025-02", 100.0)]
    assert [t["type"] for t in doc["timeline"]] == ["NORMAL", "SPIKE", "DROP"]


def test_golden_reconciliation(spark, tmp_path):
    from storepulse.operators import reconcile
    fact = spark.createDataFrame(FACT_ROWS, schemas.ddl(schemas.FACT))
    t = reconcile.totals(fact)
    row = reconcile.inflation(t).first()
    assert (row.raw_revenue, row.clean_revenue, row.inflation_pct) == (
        Decimal("490.00"), Decimal("400.00"), Decimal("22.50"))
