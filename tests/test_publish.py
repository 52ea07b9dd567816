"""Writers: current tables with rejects and audits, fact refreshes by change hash, tombstones."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from freightlake import jobs
from freightlake.plans import loads, publish, quality
from freightlake.sources.feeds import Feeds


def test_write_current_table_with_rejects_and_audit(spark, tiny, tmp_path):
    feed = Feeds(spark, tiny).shipment_feed
    rejected = [r["key"] for r in quality.reject_rows("shipment_feed", feed).select("key").distinct().limit(2).collect()]
    feed = feed.where(F.col("id").isNotNull())
    current = loads.current_shipments(feed)
    rejects = quality.reject_rows("shipment_feed", feed).where(F.col("key").isin(rejected))
    root = str(tmp_path / "shipments")
    audit = publish.write_current_table(feed, current, rejects, root, "run-1", dt.datetime(2026, 7, 1, 3))
    row = audit.first()
    stored_ids = {str(r["id"]) for r in spark.read.parquet(os.path.join(root, "current")).select("id").collect()}
    assert len(stored_ids) == row["written"] == current.count() - row["invalid"] and not stored_ids & set(rejected)
    assert spark.read.parquet(os.path.join(root, "rejects")).columns[:3] == ["table_name", "arrival_seq", "rule"]
    stored = spark.read.parquet(os.path.join(root, "run_audit")).first()
    assert stored["raw"] == feed.count() and stored["run_id"] == "run-1"
    assert row["written"] + row["noop"] + row["invalid"] == row["unique_ids"]


def test_fact_refresh_twice_changes_nothing(spark, tmp_path):
    # made-up fact rows
    src = spark.createDataFrame(
        [(1, dt.date(2026, 1, 5), 10.0), (2, dt.date(2026, 1, 20), 20.0), (3, dt.date(2026, 2, 2), 30.0)],
        "id int, day date, value double",
    )
    v1, v2, v3 = (str(tmp_path / f"v{i}") for i in (1, 2, 3))
    first = publish.refresh_fact_table(src, None, v1, ["id"], "day").first()
    assert (first["inserted"], first["updated"], first["deleted"]) == (3, 0, 0)
    prev = spark.read.parquet(v1).drop("month", "action")
    again = publish.refresh_fact_table(src, prev, v2, ["id"], "day").first()
    assert (again["inserted"], again["updated"], again["deleted"]) == (0, 0, 0)
    # one row changes, one disappears inside the window and is tombstoned
    changed = src.where("id <> 3").withColumn("value", F.when(F.col("id") == 1, 11.0).otherwise(F.col("value")))
    prev = spark.read.parquet(v2).drop("month", "action")
    window = (F.lit(dt.date(2026, 1, 1)), F.lit(dt.date(2026, 2, 28)))
    third = publish.refresh_fact_table(changed, prev, v3, ["id"], "day", window=window, mark_absent=True).first()
    assert (third["inserted"], third["updated"], third["deleted"]) == (0, 1, 1)
    stored = {r["id"]: r for r in spark.read.parquet(v3).collect()}
    assert stored[3]["deleted"] and stored[1]["value"] == 11.0
    assert sorted({r["month"] for r in stored.values()}) == ["2026-01", "2026-02"]


def test_tombstones_honor_dry_run(spark, tmp_path):
    missing = spark.createDataFrame([("pickups", "k1", dt.datetime(2026, 1, 1))], "entity string, source_key string, deleted_at timestamp_ntz")
    path = str(tmp_path / "tombstones")
    publish.write_tombstones(missing, path, dry_run=True)
    assert not os.path.exists(path)
    publish.write_tombstones(missing, path, dry_run=False)
    assert spark.read.parquet(path).count() == 1


def test_revenue_fact_refresh_is_idempotent(spark, tiny, tmp_path):
    v1, v2 = str(tmp_path / "v1"), str(tmp_path / "v2")
    first = jobs.write_revenue_fact(spark, tiny, v1).first()
    assert first["inserted"] == jobs.refresh_revenue_fact(spark, tiny).count() and first["updated"] == 0
    again = jobs.write_revenue_fact(spark, tiny, v2, previous=v1).first()
    assert (again["inserted"], again["updated"], again["deleted"]) == (0, 0, 0)


def test_replay_twice_equals_once(spark, small, tmp_path):
    from freightlake.plans import incremental

    feed = Feeds(spark, small).shipment_feed
    start, end = dt.date(2026, 4, 1), dt.date(2026, 6, 30)
    # a state loaded before the period's later arrivals: everything up to the median arrival
    cut = feed.agg(F.percentile_approx("arrival_seq", 0.5)).first()[0]
    state0 = loads.merge_shipments(loads.prepare_shipments(feed.where(F.col("arrival_seq") <= cut)))
    p0, p1, p2 = (str(tmp_path / f"s{i}") for i in range(3))
    state0.write.parquet(p0)
    incremental.replay_into(spark.read.parquet(p0), feed, start, end).write.parquet(p1)
    once = spark.read.parquet(p1)
    incremental.replay_into(once, feed, start, end).write.parquet(p2)
    twice = spark.read.parquet(p2)
    assert once.count() == twice.count() == once.select("id").distinct().count()
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
    # ids without arrivals in the period keep their stored row
    outside = spark.read.parquet(p0).join(
        incremental.replay_slice(feed, start, end).select("id").distinct(), "id", "left_anti"
    )
    assert outside.exceptAll(once.join(outside.select("id"), "id", "left_semi")).count() == 0


def test_bad_load_fails_and_keeps_the_table(spark, tiny, tmp_path):
    feed = Feeds(spark, tiny).shipment_feed.where(F.col("id").isNotNull())
    current = loads.current_shipments(feed)
    none, root = quality.reject_rows("shipment_feed", feed).limit(0), str(tmp_path / "shipments")
    publish.write_current_table(feed, current, none, root, "good", dt.datetime(2026, 7, 1))
    broken = feed.withColumn("total_value", F.lit(-1).cast("decimal(18,2)"))
    with pytest.raises(publish.TooManyInvalidRows):
        publish.write_current_table(broken, current, quality.reject_rows("shipment_feed", broken), root, "bad", dt.datetime(2026, 7, 2))
    assert spark.read.parquet(f"{root}/current").count() == current.count()
    audit = {r["run_id"]: r for r in spark.read.parquet(f"{root}/run_audit").collect()}
    assert audit["bad"]["status"] == "bad_data" and audit["bad"]["written"] == 0 and audit["good"]["status"] == "complete"


def test_loads_write_what_they_return(spark, tiny, tmp_path):
    out = str(tmp_path)
    assert jobs.write_pickup_load(spark, tiny, out, "run").first()["written"] == spark.read.parquet(f"{out}/pickups/current").count()
    orphans = jobs.write_manifest_load(spark, tiny, out)
    assert orphans.count() == jobs.load_manifests(spark, tiny).where("not pickup_known").count()
    assert orphans.where("orphan_pick_sequence_code is null").count() == 0
    assert jobs.write_trip_load(spark, tiny, out).first()["bodies"] == Feeds(spark, tiny).trip_payloads.count()
    stops = spark.read.parquet(f"{out}/trips/current").agg(F.sum("stops")).first()[0]
    assert spark.read.parquet(f"{out}/trips/stops").count() == stops
    history = jobs.apply_user_snapshots(spark, tiny)
    assert jobs.write_user_load(spark, tiny, out).count() == history.select("user_id").distinct().count()
    last = history.agg(F.max("snapshot_id")).first()[0]
    jobs.write_user_load(spark, tiny, out, after=last)
    assert spark.read.parquet(f"{out}/users/history").count() == history.count()


def test_replay_job_writes_a_stable_state(spark, tiny, tmp_path):
    start, end = dt.date(2026, 4, 1), dt.date(2026, 6, 30)
    first, second, third = (str(tmp_path / n) for n in ("first", "second", "third"))
    loads.current_shipments(Feeds(spark, tiny).shipment_feed).write.parquet(first)
    jobs.write_replay(spark, tiny, first, second, start, end)
    blocks = jobs.write_replay(spark, tiny, second, third, start, end)
    twice = spark.read.parquet(third)
    assert spark.read.parquet(second).exceptAll(twice).count() == 0 and twice.count() == spark.read.parquet(first).count()
    assert [r["block_start"] for r in blocks.orderBy("block_start").collect()] == [start + dt.timedelta(days=30 * i) for i in range(4)]


def test_rekeyed_receivables_have_unique_keys(spark, tiny, tmp_path):
    after = jobs.write_rekeyed_receivables(spark, tiny, str(tmp_path / "next"), dt.datetime(2026, 7, 1))
    assert after.count() == after.select("unique_id").distinct().count() == Feeds(spark, tiny).stored_receivables.count()
    assert jobs.rekey_invoice_aliases(spark, tiny).where("action = 'rename'").count() > 0


def test_soft_deletes_mark_the_stored_table(spark, tiny, tmp_path):
    stored, target = str(tmp_path / "stored"), str(tmp_path / "next")
    loads.current_pickups(Feeds(spark, tiny).pickup_feed).write.parquet(stored)
    dry = jobs.write_soft_deletes(spark, tiny, stored, target, "pickups", dry_run=True).first()
    assert not os.path.exists(target)
    done = jobs.write_soft_deletes(spark, tiny, stored, target, "pickups").first()
    assert done == dry and spark.read.parquet(target).where("is_deleted").count() == done["missing"]


def test_date_windows_reach_the_scan(spark, tiny, capsys):
    from freightlake.plans import incremental

    feed = Feeds(spark, tiny).shipment_feed
    start, end = dt.date(2026, 4, 1), dt.date(2026, 4, 30)
    incremental.replay_slice(feed, start, end).explain("formatted")
    plan = capsys.readouterr().out
    assert "GreaterThanOrEqual(service_at" in plan and "LessThan(service_at" in plan
