"""Merging new arrivals into stored tables, on landed rows and on rows made up for these tests."""

import os

import pytest
from pyspark.sql import functions as F

from freightlake import jobs
from freightlake.plans import facts, merges
from freightlake.sources.feeds import Feeds

# Where the merge rule looks at a stored row as at any arrival, merging equals loading at once.
SAME_AS_LOAD = ["shipments", "pickups", "tracking", "quotes", "invoices", "payables", "scan_orders", "claims"]


def test_merge_equals_load_and_repeats_safely(spark, small, tmp_path):
    first = str(tmp_path / "first")
    rows = {r["entity"]: r for r in jobs.write_new_arrivals(spark, small, first).collect()}
    f = Feeds(spark, small)
    tables = merges.stored_tables(f.pickup_feed)
    assert set(rows) == set(tables)
    for entity, table in tables.items():
        feed, r = getattr(f, table.feed), rows[entity]
        assert r["raw"] == feed.where("extracted_at >= timestamp_ntz'2026-06-01'").select("arrival_seq").distinct().count() > 0
        assert r["row_keys"] == r["inserted"] + r["updated"] + r["unchanged"]
        before, after = (spark.read.parquet(os.path.join(first, at, entity)) for at in ("before", "."))
        assert after.count() == before.count() + r["inserted"]
        if entity in SAME_AS_LOAD:
            merged = after.select(table.load(feed).columns)
            assert merged.exceptAll(table.load(feed)).isEmpty(), entity
    again = jobs.write_new_arrivals(spark, small, str(tmp_path / "second"), stored=first)
    assert all(r["raw"] == r["inserted"] == r["updated"] == 0 for r in again.collect())


def test_stored_rows_keep_what_later_arrivals_lack(spark, small):
    """A made-up scan line whose proof is only in the stored row."""
    f = Feeds(spark, small)
    table = merges.stored_tables(f.pickup_feed)["scan_orders"]
    line = f.scan_feed.limit(1).withColumn("finished_at", F.lit(None).cast("timestamp"))

    def arrival(number, day, occurrence):
        return line.withColumns(
            {"arrival_seq": F.lit(number).cast("long"), "performance_finished_at": F.lit(day).cast("timestamp"), "last_occurrence": F.lit(occurrence)}
        )

    stored = table.current(arrival(1, "2026-01-01", "comprovante de entrega anexado").union(arrival(2, "2026-01-02", "em rota")))
    merged = merges.merge_arrivals(table, stored, arrival(3, "2026-01-03", "em rota"))
    assert [(r["arrival_seq"], r["proof"]) for r in merged.collect()] == [(3, True)]
    counts = merges.merge_counts(table, stored, f.scan_feed.limit(0), stored).first()
    assert (counts["raw"], counts["row_keys"], counts["updated"]) == (0, 0, 0)


def test_merging_touched_rows_equals_load(spark, small):
    """Stored rows are split by the keys that arrived again; merging these alone gives the whole next table."""
    f = Feeds(spark, small)
    table = merges.stored_tables(f.pickup_feed)["quotes"]
    is_new = F.col("extracted_at") >= F.expr("timestamp_ntz'2026-06-01'")
    stored, batch = table.current(f.quote_feed.where(~is_new)), f.quote_feed.where(is_new)
    touched, settled = merges.split_stored(table, stored, merges.arrived_keys(table, stored, batch))
    assert 0 < touched.count() < batch.count() and touched.count() + settled.count() == stored.count()
    loaded, after = table.current(f.quote_feed), settled.unionByName(merges.merge_arrivals(table, touched, batch))
    assert after.count() == loaded.count() and after.exceptAll(loaded).isEmpty()


def test_merge_and_counts_read_only_the_rows_they_need(spark, small, tmp_path, monkeypatch):
    """Neither reads the whole feed or stored table. Some quotes are made to lack their key, and some rows land twice."""
    f, base, root = Feeds(spark, small), str(tmp_path / "landed"), str(tmp_path / "merged")
    quotes = f.quote_feed.withColumn("sequence_code", F.expr("if(arrival_seq % 10 = 0, null, sequence_code)"))
    quotes.unionAll(quotes.where("arrival_seq % 4 = 0")).write.parquet(f"{base}/quote_feed.parquet")
    f.pickup_feed.limit(0).write.parquet(f"{base}/pickup_feed.parquet")
    table, read = merges.stored_tables(f.pickup_feed)["quotes"], set()
    monkeypatch.setattr(merges, "stored_tables", lambda pickup_feed: {"quotes": table})
    for name in ("merge_arrivals", "merge_counts"):

        def noted(table, stored, batch, *merged, step=getattr(merges, name)):
            read.update(path.removeprefix(f"file://{root}/").split("/")[0] for path in stored.inputFiles() + batch.inputFiles())
            return step(table, stored, batch, *merged)

        monkeypatch.setattr(merges, name, noted)
    counts = jobs.write_new_arrivals(spark, base, root).first()
    assert read == {"batch", "touched"}
    new = quotes.where("extracted_at >= timestamp_ntz'2026-06-01'")
    assert (counts["raw"], counts["row_keys"]) == (new.count(), new.select("sequence_code").distinct().count())
    loaded, after = table.current(quotes), spark.read.parquet(f"{root}/quotes")
    assert after.count() == loaded.count() and after.exceptAll(loaded).isEmpty()


def test_deleted_and_returning_revenue(spark):
    """A made-up fact row is deleted, stays deleted and returns."""
    fact = spark.sql("SELECT 1L AS id, date'2026-01-05' AS business_date, 10.00BD AS total_value, CAST(9 AS DECIMAL(18,2)) AS revenue")
    schema = "source_key string, deleted_at timestamp_ntz, returned boolean"
    gone = spark.sql("SELECT '1' AS source_key, timestamp_ntz'2026-06-01 00:00:00' AS deleted_at, false AS returned")
    back = spark.sql("SELECT '1' AS source_key, CAST(NULL AS timestamp_ntz) AS deleted_at, true AS returned")
    state, actions = None, []
    for deletions in (spark.createDataFrame([], schema), gone, gone, back):
        merged = facts.merge_by_hash(state, facts.revenue_after_deletions(fact, deletions), ["id"])
        row = merged.first()
        actions.append((row["action"], int(row["revenue"]), int(row["total_value"])))
        state = merged.drop("action")
    assert actions == [("insert", 9, 10), ("deleted", 0, 10), ("unchanged", 0, 10), ("update", 9, 10)]
