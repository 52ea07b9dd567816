"""Jobs against their reference SQL: each job's result must equal, row for row, what the
plain SQL beside its code computes with DuckDB over the same landed tables."""

import pytest

from freightlake import jobs
from freightlake.plans import  loads


EXACT_DAILY_PAYERS_SQL = """
SELECT CAST(timezone('UTC', service_at) - INTERVAL 3 HOUR AS DATE) AS day,
  count(DISTINCT regexp_replace(payer_doc, '[^0-9]', '', 'g')) AS payers
FROM shipment_feed GROUP BY 1
"""


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_daily_distinct_payers_within_five_percent(spark, data_dir, scale):
    import os

    from sqlcheck import duckdb_result

    base = os.path.join(data_dir, scale)
    exact = {r.day: r.payers for r in duckdb_result(EXACT_DAILY_PAYERS_SQL, base).itertuples()}
    got = {r["day"]: r["payers"] for r in jobs.daily_distinct_payers_approx(spark, base).collect()}
    assert set(got) == {d.date() if hasattr(d, "date") else d for d in exact}
    for d, n in exact.items():
        day = d.date() if hasattr(d, "date") else d
        assert abs(got[day] - n) <= 0.05 * n, (day, got[day], n)
