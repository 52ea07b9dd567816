"""Sketches, sessions and linked customers against exact results, on landed and on made-up rows."""

import datetime as dt
import os
import random
from collections import Counter, defaultdict

import pytest

from freightlake import jobs
from freightlake.operators.asof import asof_join
from freightlake.operators.sessions import with_sessions
from freightlake.plans import loads, summaries
from freightlake.sources.feeds import Feeds

from sqlcheck import duckdb_result

MONTHLY_PAYERS_SQL = """
SELECT DISTINCT CAST(date_trunc('month', timezone('UTC', service_at) - INTERVAL 3 HOUR) AS DATE) AS month, customer_key
FROM (SELECT *, CASE WHEN regexp_full_match(doc, '[0-9]{14}') THEN 'cnpj:' || doc WHEN trim(payer_name) <> '' THEN 'nome:' || lower(trim(payer_name)) END
  AS customer_key FROM (SELECT *, regexp_replace(payer_doc, '[-./ \\t\u00a0]', '', 'g') AS doc FROM shipment_feed))
WHERE customer_key IS NOT NULL
"""


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_returning_payers_are_close(spark, data_dir, scale):
    base = os.path.join(data_dir, scale)
    active = defaultdict(set)
    for row in duckdb_result(MONTHLY_PAYERS_SQL, base).itertuples():
        active[row.month.date() if hasattr(row.month, "date") else row.month].add(row.customer_key)
    got = {r.month: r for r in jobs.returning_payers(spark, base).collect()}
    assert set(got) == set(active)
    for month, payers in active.items():
        before = [(month.replace(day=1) - dt.timedelta(days=days)).replace(day=1) for days in (1, 32)]
        groups = [payers, *[active.get(m, set()) for m in before]]
        assert abs(got[month].payers - len(payers)) <= max(1, 0.05 * len(payers))
        assert abs(got[month].returning - len(set.intersection(*groups))) <= max(1, 0.05 * len(set.union(*groups)))


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_delivery_percentiles_have_right_ranks(spark, data_dir, scale):
    base = os.path.join(data_dir, scale)
    hours = defaultdict(list)
    for r in loads.current_shipments(Feeds(spark, base).shipment_feed).collect():
        end = r.performance_finished_at or r.finished_at
        if end:
            day = (end - dt.timedelta(hours=3)).date().replace(day=1)
            branch = (r.branch_name or "").strip() or None
            for period in (("month", day), ("quarter", day.replace(month=(day.month - 1) // 3 * 3 + 1))):
                hours[*period, branch].append((end - r.service_at).total_seconds() / 3600)
    got = jobs.delivery_time_percentiles(spark, base).collect()
    assert len(got) == len(hours)
    for r in got:
        times = hours[r.grain, r.period, r.branch]
        assert r.shipments == len(times) and r.p50 <= r.p90 <= r.p99
        for share, value in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert sum(t < value - 1e-6 for t in times) <= (share + 0.03) * len(times)
            assert sum(t <= value + 1e-6 for t in times) >= (share - 0.03) * len(times)


def groups_of(links):
    """Union-find: the smallest node that each one reaches."""
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        parent[b] = a
    return {x: find(x) for x in list(parent)}


def moments(rng, count, days=40):
    start = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    return [start + dt.timedelta(hours=rng.choice([rng.randint(0, 24 * days), rng.randint(0, 30), 2 * rng.randint(0, 20)])) for _ in range(count)]


def test_sessions_equal_a_walk_over_sorted_times(spark):
    rng = random.Random(3)
    rows = [(rng.choice("ab"), at) for at in moments(rng, 300)]
    got = with_sessions(spark.createDataFrame(rows, "k string, at timestamp"), ["k"], "at", 7200).collect()
    want = Counter()
    for key in "ab":
        session, before = 0, None
        for at in sorted(at for k, at in rows if k == key):
            session += before is None or at - before >= dt.timedelta(hours=2)
            before = at
            want[key, at, session] += 1
    assert Counter((r.k, r["at"].astimezone(dt.timezone.utc), r.session) for r in got) == want


def test_asof_join_equals_brute_force(spark):
    """Matches lie many days back, on the same instant, or nowhere."""
    rng = random.Random(5)
    left = [(i, rng.choice(["a", "b", "none", None]), rng.choice([at, at, at, None])) for i, at in enumerate(moments(rng, 200))]
    right = [(rng.choice("ab"), at, rng.randint(0, 3), i) for i, at in enumerate(moments(rng, 25))]
    out = asof_join(
        spark.createDataFrame(left, "i long, k string, left_at timestamp"),
        spark.createDataFrame(right, "k string, right_at timestamp, rank int, j long"),
        ["k"], "left_at", "right_at", ["rank", "j"],
    )
    got = {r.i: r.match and r.match.j for r in out.collect()}
    want = {}
    for i, key, at in left:
        fits = [(time, rank, j) for k, time, rank, j in right if k == key and at is not None and time <= at]
        want[i] = max(fits)[2] if fits else None
    assert got == want and len(got) == len(left)
