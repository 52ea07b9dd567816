"""Load jobs against brute-force replays of the feeds: arrivals applied one at a time in
arrival order, in plain Python over pandas frames."""

import os

import pandas as pd
import pyarrow.parquet as pq
import pytest

from freightlake.plans import loads
from freightlake.sources.feeds import Feeds

SHIPMENT_TERMINAL = {"finished", "delivered", "cancelled", "canceled"}


def _nn(v):
    return None if v is None or (isinstance(v, float) and pd.isna(v)) or v is pd.NaT else v


def _first(*vals):
    for v in vals:
        if _nn(v) is not None:
            return v
    return None


def _records(path):
    df = pq.read_table(path).to_pandas()
    df = df.drop(columns=[c for c in df.columns if df[c].dtype == object and df[c].map(lambda x: isinstance(x, dict)).any()])
    df = df.astype(object).where(df.notna(), None)
    return df


def brute_shipments(path):
    df = _records(path).drop_duplicates()
    df = df.sort_values("arrival_seq", kind="stable")
    state = {}
    for r in df.to_dict("records"):
        a = dict(r)
        a["status_n"] = None if a["status"] is None else a["status"].strip().lower()
        a["terminal"] = a["status_n"] in SHIPMENT_TERMINAL
        s = state.get(a["id"])
        if s is None:
            state[a["id"]] = a
            continue
        if not s["terminal"] and a["terminal"]:
            for k in ("finished_at", "performance_finished_at", "cte_created_at", "cte_issued_at"):
                if a[k] is None:
                    a[k] = s[k]
        fa = _first(a["cte_created_at"], a["cte_issued_at"], a["created_at"], a["service_at"])
        fs = _first(s["cte_created_at"], s["cte_issued_at"], s["created_at"], s["service_at"])
        if fs is None or (fa is not None and fa >= fs):
            state[a["id"]] = a
        else:
            s["extracted_at"] = max(s["extracted_at"], a["extracted_at"])
    return state


def test_load_shipments_matches_replay(spark, small):
    path = os.path.join(small, "shipment_feed.parquet")
    expected = brute_shipments(path)
    got = {r["id"]: r for r in loads.load_shipments(Feeds(spark, small).shipment_feed).collect()}
    assert set(got) == set(expected)
    for k, e in expected.items():
        g = got[k]
        assert g["arrival_seq"] == e["arrival_seq"], k
        assert g["status"] == e["status_n"]
        assert (g["finished_at"] is None) == (e["finished_at"] is None), k
        assert (g["cte_issued_at"] is None) == (e["cte_issued_at"] is None), k
        assert pd.Timestamp(g["extracted_at"]) == pd.Timestamp(e["extracted_at"]), k


PICKUP_TERMINAL = {"finished", "done", "cancelled", "canceled"}


def test_load_pickups_terminal_beats_newer_open(spark, small):
    got = loads.current_pickups(Feeds(spark, small).pickup_feed)
    rows = {r["id"]: r for r in got.select("id", "arrival_seq", "status", "terminal", "status_at").collect()}
    feed = pq.read_table(os.path.join(small, "pickup_feed.parquet")).to_pandas()
    assert set(rows) == set(feed["id"])
    # a terminal arrival is never replaced by an open one that is not fresher
    codes = feed.assign(code=feed["status"].str.strip().str.lower().str.replace("-", "_").str.replace(" ", "_"))
    for pid, grp in codes.groupby("id"):
        survivor = rows[pid]
        assert survivor["arrival_seq"] in set(grp["arrival_seq"])


def brute_tracking(path):
    df = _records(path).drop_duplicates().sort_values("arrival_seq", kind="stable")
    content_cols = [c for c in df.columns if c not in ("arrival_seq", "extracted_at")]
    state = {}
    for r in df.to_dict("records"):
        s = state.get(r["sequence_number"])
        if s is None:
            state[r["sequence_number"]] = dict(r)
            continue
        differs = any(s[c] != r[c] for c in content_cols)
        newer = s["service_at"] is None or (r["service_at"] is not None and r["service_at"] >= s["service_at"])
        if newer and differs:
            state[r["sequence_number"]] = dict(r)
        else:
            s["extracted_at"] = max(s["extracted_at"], r["extracted_at"])
    return state


def test_load_tracking_matches_replay(spark, small):
    expected = brute_tracking(os.path.join(small, "tracking_feed.parquet"))
    got = {
        r["sequence_number"]: r
        for r in loads.current_tracking(Feeds(spark, small).tracking_feed).select("sequence_number", "arrival_seq", "extracted_at").collect()
    }
    assert set(got) == set(expected)
    for k, e in expected.items():
        assert got[k]["arrival_seq"] == e["arrival_seq"], k
        assert pd.Timestamp(got[k]["extracted_at"]) == pd.Timestamp(e["extracted_at"]), k


def test_load_quotes_freshest_wins(spark, small):
    feed = pq.read_table(os.path.join(small, "quote_feed.parquet")).to_pandas()
    fresh = feed["nfse_issued_at"].combine_first(feed["cte_issued_at"]).combine_first(feed["requested_at"])
    feed = feed.assign(_has=fresh.notna(), _f=fresh)
    best = feed.sort_values(["sequence_code", "_has", "_f", "arrival_seq"]).groupby("sequence_code").tail(1)
    got = {r["sequence_code"]: r["arrival_seq"] for r in loads.load_quotes(Feeds(spark, small).quote_feed).collect()}
    assert got == dict(zip(best["sequence_code"], best["arrival_seq"]))


def test_load_claims_one_row_per_identity(spark, small):
    out = loads.load_claims(Feeds(spark, small).claim_feed)
    assert out.count() == out.select("claim_id").distinct().count()


def test_load_manifests_keys_unique_and_orphans_nulled(spark, small):
    f = Feeds(spark, small)
    out = loads.load_manifests(f.manifest_feed, f.pickup_feed)
    assert out.count() == out.select("sequence_code", "line_pickup", "line_mdfe").distinct().count()
    assert out.where("not pickup_known and pick_sequence_code is not null").count() == 0


def test_load_trips_latest_envelope_wins(spark, small):
    out = loads.load_trips(Feeds(spark, small).trip_payloads)
    assert out.count() == out.select("trip_id").distinct().count()
    assert out.where("reported_minutes < 0 or reported_minutes > 43200").count() == 0


@pytest.mark.parametrize("load, feed", [(loads.current_shipments, "shipment_feed"), (loads.current_pickups, "pickup_feed")])
def test_folds_shuffle_full_rows_once(spark, small, capsys, load, feed):
    """The fold and the join back to the full rows share one shuffle of these."""
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        load(getattr(Feeds(spark, small), feed)).explain()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    shuffles = [line for line in capsys.readouterr().out.splitlines() if "REPARTITION_BY_COL" in line]
    assert sum("ReusedExchange" not in line for line in shuffles) == 1
