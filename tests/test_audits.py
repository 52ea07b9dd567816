"""Audits, restated facts and margins on small rows; all rows are made up for these tests."""

import datetime as dt
import json
import os
from decimal import Decimal

from pyspark.sql import functions as F

from freightlake import jobs
from freightlake.plans import audits, enrich, facts, margins, quality, restate
from freightlake.sources.feeds import Feeds
from freightlake.sources.pages import load_pages


def test_record_is_right_if_it_matches_any_reading(spark):
    def payload(**fields):
        return json.dumps({"id": 1, "at": "2026-01-01T10:00:00-03:00", "sizes": [1, 2], **fields})

    rows = [
        ("twice", "source", payload(status="open")),
        ("twice", "source", payload(status="closed")),
        ("twice", "stored", '{"status":"open","sizes":[1.0,2],"at":"2026-01-01T13:00:00Z","id":"1"}'),
        ("order", "source", payload()),
        ("order", "stored", payload(sizes=[2, 1])),
        ("hours", "source", payload()),
        ("hours", "stored", payload(at="2026-01-01T10:00:00Z")),
        ("lost", "source", payload(note="x")),
        ("lost", "stored", payload()),
        ("null", "source", payload(note=None)),
        ("null", "stored", payload(note="null")),
        ("blank", "source", None),
        ("blank", "stored", " "),
        ("cut", "source", payload()),
        ("cut", "stored", payload()[:20]),
        *[(f"m{i:02}", "source", "{}") for i in range(20)],
        ("extra", "stored", "{}"),
    ]
    records = spark.createDataFrame([(7, "quotes", *r) for r in rows * 2], "audit_id long, entity string, record_key string, side string, payload string")
    found = audits.changed_records(records).collect()
    assert len(found) == 1
    r = found[0]
    assert (r.source_keys, r.stored_keys, r.missing, r.extra, r.changed) == (27, 8, 20, 1, 5)
    assert r.missing_sample == [f"m{i:02}" for i in range(15)] and r.extra_sample == ["extra"]
    assert r.changed_sample == ["cut", "hours", "lost", "null", "order"]


def test_overlapping_runs_both_count_a_row(spark):
    def at(hour):
        return dt.datetime(2026, 1, 1) + dt.timedelta(hours=hour)

    runs = spark.createDataFrame(
        [("quotes", "a", at(0), at(30), 3), ("quotes", "b", at(20), at(72), 9), ("quotes", "c", at(80), None, 1), ("quotes", "d", at(73), at(74), 0)],
        "entity string, execution_uuid string, started_at timestamp_ntz, finished_at timestamp_ntz, written_count int",
    )
    rows = [(1, at(0)), (2, at(25)), (2, at(25)), (3, at(30)), (4, at(60)), (5, at(73)), (6, at(90)), (7, at(-1))]
    feed = spark.createDataFrame(rows, "arrival_seq long, extracted_at timestamp_ntz")
    got = {(r.entity, r.execution_uuid): (r.landed, r.verdict) for r in audits.trace_rows_to_runs(runs, {"quotes": feed, "claims": feed.limit(0)}).collect()}
    assert got == {
        ("quotes", "a"): (3, "equal"),
        ("quotes", "b"): (3, "short"),
        ("quotes", "c"): (0, "unfinished"),
        ("quotes", "d"): (1, "surplus"),
        ("quotes", None): (2, "untraced"),
        ("claims", None): (0, "untraced"),
    }


def test_restating_recomputes_affected_shipments_only(spark, small, tmp_path):
    published, first, second = (str(tmp_path / name) for name in ("published", "first", "second"))
    since = dt.datetime(2026, 6, 20)
    jobs.publish_revenue_fact(spark, small, published, since)
    changes, monthly = jobs.write_restated_revenue(spark, small, published, first, since)
    f = Feeds(spark, small)
    affected, everything = spark.read.parquet(f"{first}/affected").count(), f.shipment_feed.select("id").distinct().count()
    assert 0 < affected < everything / 2 and spark.read.parquet(f"{first}/fresh").count() == affected
    whole = jobs.refresh_revenue_fact(spark, small)
    stored = spark.read.parquet(f"{first}/fact").select(*whole.columns)
    assert stored.exceptAll(whole).isEmpty() and whole.exceptAll(stored).isEmpty()
    delta = changes.agg(F.sum(F.coalesce("new_revenue", F.lit(0)) - F.coalesce("old_revenue", F.lit(0)))).first()[0]
    old, new = monthly.agg(F.sum("published"), F.sum("restated")).first()
    assert changes.count() > 0 and old + delta == new
    assert jobs.write_restated_revenue(spark, small, f"{first}/fact", second, since)[0].count() == 0


def test_shares_add_up_to_the_cost(spark):
    manifests = spark.createDataFrame([(1, Decimal("10.00")), (2, Decimal("0.05")), (3, None), (4, Decimal("7.00"))], "sequence_code long, total_cost decimal(18,2)")
    weights = {(1, 1): "1", (1, 2): "1", (1, 3): "1", (2, 1): "0", (2, 4): "-3", (2, 5): None, (3, 1): "2"}
    carried = spark.createDataFrame([(m, i, w and Decimal(w)) for (m, i), w in weights.items()], "sequence_code long, id long, taxed_weight decimal(18,3)")
    shares = {(r.sequence_code, r.id): r.cost for r in margins.cost_shares(manifests, carried).collect()}
    assert shares == {k: Decimal(v) for k, v in {(1, 1): "3.34", (1, 2): "3.33", (1, 3): "3.33", (2, 1): "0.02", (2, 4): "0.02", (2, 5): "0.01", (3, 1): "0.00"}.items()}
    assert [tuple(r) for r in margins.unshared_costs(manifests, carried).collect()] == [(4, Decimal("7.00"))]


def test_open_shipments_of_a_waybill_rank_by_extraction(spark, tiny):
    """A promise alone makes no shipment the better one while both are open."""
    c = jobs.current(spark, tiny)
    open_row = c.shipments.where("freight_type = 'NORMAL'").limit(1).withColumns(
        {"finished_at": F.lit(None).cast("timestamp"), "performance_finished_at": F.lit(None).cast("timestamp"), "branch_name": F.lit("X"), "waybill": F.lit(-5).cast("long")}
    )

    def shipment(number, promised, extracted, value):
        values = {"id": F.lit(number).cast("long"), "promised_date": F.lit(promised).cast("date"), "extracted_at": F.lit(extracted).cast("timestamp_ntz")}
        return open_row.withColumns(values | {"total_value": F.lit(value).cast("decimal(18,2)")})

    both = shipment(1, "2026-01-05", "2026-01-01", 11).unionAll(shipment(2, None, "2026-01-02", 22))
    fact = facts.service_fact(both, c.tracking.limit(0)).collect()
    assert {r.total_value for r in fact} == {Decimal("22.00")}


def test_branch_rule_overrides_the_branch(spark, tiny):
    c = jobs.current(spark, tiny)
    shipments = c.shipments.where("length(payer_doc_digits) = 14").limit(20)
    payer = shipments.orderBy("id").first().payer_doc_digits
    rules = spark.createDataFrame([(payer, "Zeta", True), (payer, "Alfa", True), (payer, "Aaa", False)], "payer_doc_digits string, branch string, active boolean")
    fact = facts.revenue_fact(shipments, c.invoices.limit(0), jobs.billing_calendar(spark, tiny), rules)
    got = {r.id: r.branch for r in fact.collect()}
    for r in shipments.collect():
        assert got[r.id] == ("Alfa" if r.payer_doc_digits == payer else (r.branch_name or "").strip() or None)


def test_fleet_classes(spark):
    cases = {
        ("Frota Norte", "agregado", "agregado"): ("own", "Agregado"),
        ("Ana", "exclusivo", "funcionário"): ("aggregated", "Frota"),
        ("Ana", "driver", "terceiro"): ("third_party", "Frota + PX"),
        ("Ana", "agreg.", ""): ("aggregated", "Terceiro"),
        ("Ana", "terceiro", "agregado"): ("third_party", None),
    }
    rows = [(i, *case, "{}") for i, case in enumerate(cases)]
    lines = spark.createDataFrame(rows, "sequence_code long, vehicle_owner string, contract_type string, driver_contract_type string, payload string")
    got = {r.sequence_code: (r.driver_type, r.contract_class) for r in enrich.fleet_classification(lines, ["1"], ["owner.doc"]).collect()}
    assert got == dict(enumerate(cases.values()))


def test_field_classes(spark):
    source = {"same": 1, "number": "1.50", "gone": "x", "empty": "x", "cut": "a long note", "zone": "2026-01-01T10:00:00Z", "other": "a"}
    stored = {"same": 1, "number": 1.5, "empty": None, "cut": "a long", "zone": "2026-01-01T13:00:00Z", "other": "b"}
    feed = spark.createDataFrame([(1, 5, None, None, 9, json.dumps(source))], "arrival_seq long, sequence_code long, pick_sequence_code long, mdfe_number int, line_id long, payload string")
    lines = spark.createDataFrame([(5, 9, -1, json.dumps(stored))], "sequence_code long, line_pickup long, line_mdfe int, payload string")
    got = {r.path: r["class"] for r in quality.diff_fields(feed, lines).collect()}
    assert got == {
        "same": "equal", "number": "numeric_equal", "gone": "source_only", "empty": "unexpected_null",
        "cut": "truncated", "zone": "zone_drift", "other": "different",
    }


def test_pages_with_faults(spark, tmp_path):
    def page(records, cursor, more=True):
        return json.dumps({"data": {"x": {"edges": [{"node": r} for r in records], "pageInfo": {"hasNextPage": more, "endCursor": cursor}}}})

    bodies = [
        (1, page([{"id": 1}, {"id": "two"}, 3], "a")),
        (1, page([], "b")),
        (1, page([{"id": 4}], None)),
        (2, page([{"id": 5}], "a", more=False)),
        (2, json.dumps([{"id": 6}, {"id": 6}])),
        (2, "{cut off"),
    ]
    records = load_pages(spark.createDataFrame(bodies, "batch long, body string"), str(tmp_path / "out"), "batch", "id long", "$.data.x")
    assert sorted((r.id, r.fault or "") for r in records.collect()) == [
        (1, "repeated_cursor"), (4, "missing_cursor"), (5, "repeated_cursor"), (6, ""), (6, ""),
    ]
    report = {(r.batch, r.page_cursor, r.records): (r.fault, r.min_id, r.max_id) for r in spark.read.parquet(os.path.join(tmp_path, "out/report")).collect()}
    assert report[1, "b", 0][0] == "empty_page" and report[2, None, None][0] == "unreadable_page" and report[2, None, 2] == (None, 6, 6)
    assert sorted(r.unreadable for r in spark.read.parquet(os.path.join(tmp_path, "out/unreadable")).collect()) == ["3", '{"id":"two"}']
