"""Wide sales, rows at fault and compared feeds. All rows are made up for the tests."""

from datetime import date, datetime
from decimal import Decimal

from storepulse import schemas
from storepulse.plans import curation
from storepulse.session import fresh_location

D, T = date(2025, 3, 1), datetime(2025, 3, 2)


def sales(spark, rows):
    full = [(d, s, p, u, None if n is None else Decimal(n), None, t) for d, s, p, u, n, t in rows]
    return spark.createDataFrame(full, schemas.ddl(schemas.FACT))


def dims(spark, stores=(), products=()):
    return (spark.createDataFrame(list(stores), schemas.ddl(schemas.DIM_STORE)),
            spark.createDataFrame(list(products), schemas.ddl(schemas.DIM_PRODUCT)))


def test_mart_settles_columns_one_by_one(spark):
    stores, products = dims(spark, [(1, " A ", "SOUTH", "Bonn", None), (1, "A", " south", "Köln", D), (2, " ", None, "X", D)],
                            [(5, "é", "personal CARE ", None)] * 3)
    calendar = spark.createDataFrame([(D, 2025, 3, 1, "Saturday")], schemas.ddl(schemas.DIM_DATE))
    clean = sales(spark, [(D, 1, 5, 1, 10, T), (None, 2, 6, 1, 20, T), (date(2030, 1, 1), None, 5, None, None, T)])
    warehouse = fresh_location(spark, "mart_test")
    got = {r.store_id: tuple(r)[6:] for r in curation.build_mart(spark, clean, calendar, stores, products, warehouse).collect()}
    assert got == {1: (2025, 3, "Saturday", "A", "South", None, D, "é", "Personal Care", None),
                   2: (None, None, None, None, None, "X", D, None, None, None),
                   None: (None,) * 7 + ("é", "Personal Care", None)}
    disputes = spark.read.parquet(f"{warehouse}/{curation.DISPUTES}.parquet").collect()
    assert [tuple(r) for r in disputes] == [("dim_store", "1", "city", "Bonn", "Köln")]


def test_both_outcomes_together_are_the_raw_rows(spark):
    stores, products = dims(spark, [(1, "A", None, None, None)] * 2, [(5, "P", None, None)])
    raw = sales(spark, [(D, 1, 5, 0, 0, None)] * 3 + [(None, 1, 6, -1, -2, T)] * 2 + [(D, None, 5, None, None, T), (D, 9, 5, 1, 1, T)])
    warehouse = fresh_location(spark, "quarantine_test")
    held = curation.quarantine_sales(spark, raw, stores, products, warehouse)
    kept = curation.rows_of(spark, warehouse, curation.CHECKED, "accepted", schemas.ddl(schemas.FACT))
    assert sorted(r.reasons for r in held.collect()) == sorted([
        ["null date", "negative units_sold", "negative net_sales", "unknown product_id"]] * 2 + [
        ["null store_id", "null units_sold", "null net_sales"], ["unknown store_id"]])
    assert kept.count() == 3
    together = held.drop("reasons").unionAll(kept)
    assert together.exceptAll(raw).count() == raw.exceptAll(together).count() == 0


def test_no_row_at_fault_and_no_rows_at_all(spark):
    stores, products = dims(spark, [(1, "A", None, None, None)], [(5, "P", None, None)])
    for rows in ([(D, 1, 5, 1, 1, T)], []):
        held = curation.quarantine_sales(spark, sales(spark, rows), stores, products, fresh_location(spark, "quarantine_test"))
        assert held.count() == 0 and held.columns[-1] == "reasons"
