"""Readers of landed API pages and windowed tables, on small files the tests write.

The page bodies below are made up for the tests; they mimic the shapes fetchers land.
"""

import datetime as dt
import json

from pyspark.sql import functions as F

from freightlake import jobs
from freightlake.sources.feeds import Feeds
from freightlake.sources.pages import read_connection_pages, read_report_pages, read_windowed_table


def _write(folder, name, body):
    p = folder / name
    p.write_text(body if isinstance(body, str) else json.dumps(body), encoding="utf-8")
    return p


def test_connection_pages_edges_and_bare_arrays(spark, tmp_path):
    _write(
        tmp_path,
        "p1.json",
        {
            "data": {
                "pickups": {
                    "edges": [{"node": {"id": "a", "sequenceCode": 1}}, {"node": {"id": "b", "sequenceCode": 2}}],
                    "pageInfo": {"hasNextPage": True, "endCursor": "c1"},
                }
            }
        },
    )
    _write(tmp_path, "p2.json", [{"id": "c", "sequenceCode": 3}])
    _write(tmp_path, "p3.json", "{not json")
    _write(tmp_path, "p4.json", {"data": {"pickups": {"edges": [], "pageInfo": {"hasNextPage": False}}}})
    out = read_connection_pages(spark, str(tmp_path), "pickups", "id string, sequenceCode bigint")
    rows = sorted((r["id"], r["sequenceCode"], r["has_next_page"], r["end_cursor"], r["position"]) for r in out.collect())
    assert rows == [("a", 1, True, "c1", 0), ("b", 2, True, "c1", 1), ("c", 3, None, None, 0)]


def test_report_pages_keep_the_window(spark, tmp_path):
    _write(
        tmp_path,
        "r1.json",
        {
            "data": [
                {"sequence_code": 1, "issue_date": "2026-01-31"},
                {"sequence_code": 2, "issue_date": "2026-02-01T10:00:00-03:00"},
                {"sequence_code": 3, "issue_date": None},
            ]
        },
    )
    _write(tmp_path, "r2.json", [{"sequence_code": 4, "issue_date": "2026-02-28"}])
    out = read_report_pages(
        spark, str(tmp_path), "sequence_code bigint", "issue_date", dt.date(2026, 2, 1), dt.date(2026, 2, 28)
    )
    assert sorted(r["sequence_code"] for r in out.collect()) == [2, 4]


def test_windowed_table_hides_deleted_rows(spark, tmp_path):
    rows = [
        (1, dt.date(2026, 1, 1), None),
        (2, dt.date(2026, 1, 2), False),
        (3, dt.date(2026, 1, 2), True),
        (4, dt.date(2026, 1, 3), False),
    ]
    path = str(tmp_path / "table")
    spark.createDataFrame(rows, "id int, day date, is_deleted boolean").write.parquet(path)
    out = read_windowed_table(spark, path, "day", dt.date(2026, 1, 1), dt.date(2026, 1, 2))
    assert sorted(r["id"] for r in out.collect()) == [1, 2]


def test_exports_hold_every_feed(spark, tiny):
    feeds = Feeds(spark, tiny)
    names = {
        "shipments": "shipment", "pickups": "pickup", "manifests": "manifest", "quotes": "quote", "payables": "payable",
        "claims": "claim", "tracking": "tracking", "invoices": "invoice", "scan_orders": "scan",
    }
    got = {r["entity"]: r["n"] for r in jobs.count_csv_exports(spark, tiny).groupBy("entity").agg(F.sum("rows").alias("n")).collect()}
    assert got == {entity: getattr(feeds, f"{name}_feed").count() for entity, name in names.items()}
