"""Monthly closings and tables that are replaced under their readers. All rows are made up for the tests."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from compare import diff
from storepulse import schemas
from storepulse.plans import closing
from storepulse.session import fresh_location
from storepulse.sources import snapshots
from storepulse.sources import tables as io

JAN, FEB, MAR = (date(2025, m, 1) for m in (1, 2, 3))


def raw(spark, rows):
    return spark.createDataFrame([(d, s, 1, 1, None if n is None else Decimal(n), None, t) for d, s, n, t in rows],
                                 schemas.ddl(schemas.FACT))


ROWS = [(date(2025, 1, 9), 1, 10, datetime(2025, 1, 10)), (date(2025, 1, 9), 1, 13, datetime(2025, 2, 5)),
        (date(2025, 1, 9), 2, 5, None), (date(2025, 1, 8), None, 7, datetime(2025, 2, 4, 23, 59)),
        (date(2025, 2, 3), 1, 20, datetime(2025, 2, 4)), (date(2025, 2, 3), 1, 18, datetime(2025, 3, 20)),
        (None, 1, 99, datetime(2025, 1, 3))]


def test_closing_month_by_month_equals_closing_all_at_once(spark):
    rows, one, all_at_once = raw(spark, ROWS), fresh_location(spark, "close"), fresh_location(spark, "close")
    january = [("2025-01", "2025-01", Decimal(22))]
    assert diff(closing.close_months(spark, rows, one, month=JAN).collect(), january) == ""
    february = january + [("2025-02", "2025-01", Decimal(3)), ("2025-02", "2025-02", Decimal(20))]
    assert diff(closing.close_months(spark, rows, one, month=FEB).collect(), february) == ""
    everything = february + [("2025-03", "2025-02", Decimal(-2))]
    assert diff(closing.close_months(spark, rows, one).collect(), everything) == ""
    assert diff(closing.close_months(spark, rows, all_at_once).collect(), everything) == ""
    for month, total in ((JAN, 42), (FEB, 45), (MAR, 43)):
        for warehouse in (one, all_at_once):
            assert sum(r.net_sales for r in closing.sales_at(spark, warehouse, month).collect()) == total


def test_closing_again_changes_nothing(spark):
    warehouse = fresh_location(spark, "close")
    first = closing.close_months(spark, raw(spark, ROWS), warehouse, month=FEB).collect()
    more = ROWS + [(date(2025, 1, 9), 1, 500, datetime(2025, 2, 6))]
    assert diff(closing.close_months(spark, raw(spark, more), warehouse, month=FEB).collect(), first) == ""
    assert diff(closing.close_months(spark, raw(spark, []), fresh_location(spark, "close")).collect(), []) == ""


def test_readers_keep_a_whole_version(spark, monkeypatch):
    path = fresh_location(spark, "snapshot")
    assert snapshots.details(spark, path) is None
    before = snapshots.publish(spark.range(3), path)
    with monkeypatch.context() as patch:
        patch.setattr(io, "write_marker", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError, match="stopped"):
            snapshots.publish(spark.range(9), path)
    assert snapshots.read(spark, path).count() == 3
    after = snapshots.publish(snapshots.read(spark, path).selectExpr("id + 10 as id"), path)
    assert sorted(r.id for r in before.collect()) == [0, 1, 2]
    assert sorted(r.id for r in after.collect()) == sorted(r.id for r in snapshots.read(spark, path).collect()) == [10, 11, 12]
