"""Every named query equals its DuckDB statement on the shipped tables."""

import pytest

from compare import data_dir, diff, duck
from storepulse.plans import catalog
from storepulse.plans.duck_sql import GATE_REPORT_SQL, SQL_BY_QUERY

# Queries that must fail when the quality gate fails.
GATED = {"quality_gate", "sales_refresh", "resume_sales_refresh"}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL_BY_QUERY))
def test_query_matches_sql(spark, name, scale):
    base = data_dir(scale)
    con = duck(base)
    if name in GATED and any(not r[-1] for r in con.execute(GATE_REPORT_SQL).fetchall()):
        with pytest.raises(Exception, match="quality rule"):
            getattr(catalog, name)(spark, base)
        return
    expected = con.execute(SQL_BY_QUERY[name]).fetchall()
    got = getattr(catalog, name)(spark, base).collect()
    assert diff(got, expected) == ""
