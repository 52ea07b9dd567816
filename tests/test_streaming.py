"""Streaming jobs: several micro-batches and a restart give the batch result."""

import os
import tempfile

from pyspark.sql import functions as F

from freightlake.plans import loads
from freightlake.sources.feeds import Feeds
from freightlake.streaming import jobs as streaming


def _land_in_chunks(df, path, chunks):
    """Land a feed as several files in arrival order (one append per chunk)."""
    bounds = df.agg(F.min("arrival_seq"), F.max("arrival_seq")).first()
    lo, hi = bounds[0], bounds[1]
    step = (hi - lo) // chunks + 1
    for i in range(chunks):
        part = df.where((F.col("arrival_seq") >= lo + i * step) & (F.col("arrival_seq") < lo + (i + 1) * step))
        part.coalesce(1).write.mode("append").parquet(path)
        import time

        time.sleep(0.05)


def test_stream_merge_equals_batch_load_with_restart(spark, small):
    """Copies of early arrivals land again in a later file, after a restart."""
    work = tempfile.mkdtemp(prefix="stream-merge-")
    feed = Feeds(spark, small).shipment_feed
    landing = os.path.join(work, "landing")
    cols = ["id", "status", "service_at", "finished_at", "total_value", "extracted_at", "arrival_seq"]
    half = feed.agg(F.percentile_approx("arrival_seq", 0.5)).first()[0]
    _land_in_chunks(feed.where(F.col("arrival_seq") <= half), landing, 2)
    streaming.stream_shipment_merge(spark, landing, os.path.join(work, "job"), max_files=1)
    _land_in_chunks(feed.where(F.col("arrival_seq") > half), landing, 2)
    first = feed.groupBy("id").agg(F.min("arrival_seq").alias("arrival_seq"))
    feed.join(first, ["id", "arrival_seq"]).select(*feed.columns).coalesce(1).write.mode("append").parquet(landing)
    out = streaming.stream_shipment_merge(spark, landing, os.path.join(work, "job"), max_files=1).select(*cols)
    batch = loads.load_shipments(feed).select(*cols)
    assert out.count() == batch.count()
    assert out.exceptAll(batch).count() == 0 and batch.exceptAll(out).count() == 0


def test_neighbouring_shipments_share_state_and_merge_apart(spark, tiny, tmp_path):
    """Arrivals dealt to 64 neighbouring ids and one without an id, some landed twice; two batches."""
    landing, job = str(tmp_path / "landing"), str(tmp_path / "job")
    feed = Feeds(spark, tiny).shipment_feed.withColumn("id", F.expr("nullif(6400 + arrival_seq % 65, 6464)"))
    _land_in_chunks(feed.unionAll(feed.where("arrival_seq % 5 = 0")), landing, 2)
    out = streaming.stream_shipment_merge(spark, landing, job, max_files=1)
    batch = loads.current_shipments(feed).select(*out.columns)
    assert out.count() == 64 and out.exceptAll(batch).isEmpty() and batch.exceptAll(out).isEmpty()
    with streaming.rocksdb_state(spark):
        state = spark.read.format("statestore").option("stateVarName", "stored").load(f"{job}/checkpoint")
        assert state.count() == 2


def test_stream_daily_volume_counts_copies_once(spark, small):
    work = tempfile.mkdtemp(prefix="stream-volume-")
    feed = Feeds(spark, small).shipment_feed
    landing = os.path.join(work, "landing")
    _land_in_chunks(feed, landing, 3)
    got = streaming.stream_daily_volume(spark, landing, os.path.join(work, "job"), max_files=1)
    from freightlake.functions.times import local_date

    expected = (
        feed.dropDuplicates(["arrival_seq"])
        .groupBy(local_date("service_at").alias("day"))
        .agg(F.count(F.lit(1)).alias("arrivals"), F.sum("total_value").cast("decimal(18,2)").alias("value"))
    )
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_stream_absence_events(spark):
    work = tempfile.mkdtemp(prefix="stream-absence-")
    # made-up listings: k1 missing twice then back; k2 missing once in an incomplete listing
    rows = [
        (1, "k1", True, True), (1, "k2", True, True),
        (2, "k1", False, True), (2, "k2", True, True),
        (3, "k1", False, True), (3, "k2", False, False),
        (4, "k1", True, True), (4, "k2", True, True),
    ]
    obs = spark.createDataFrame(rows, "snapshot_id long, source_key string, present boolean, complete boolean")
    path = os.path.join(work, "obs")
    streaming.land_observations(obs, path, per_listing=True)
    events = streaming.stream_absence_state(spark, path, work, max_files=1)
    got = sorted((r["source_key"], r["snapshot_id"], r["event"]) for r in events.collect())
    assert got == [("k1", 2, "candidate"), ("k1", 3, "deleted"), ("k1", 4, "revived")]


def test_absence_state_is_kept_for_groups_of_keys(spark, tmp_path, monkeypatch):
    """Made-up listings: all keys share one group and its state, also after a restart."""
    monkeypatch.setattr(streaming, "KEY_GROUPS", 1)
    path, work = str(tmp_path / "obs"), str(tmp_path / "job")

    def land(listing, **present):
        rows = [(listing, key, here, True) for key, here in present.items()]
        obs = spark.createDataFrame(rows, "snapshot_id long, source_key string, present boolean, complete boolean")
        streaming.land_observations(obs, path)
        events = streaming.stream_absence_state(spark, path, work, max_files=None)
        return sorted((r["source_key"], r["event"]) for r in events.where(F.col("snapshot_id") == listing).collect())

    assert land(1, a=True, b=True, c=False) == [("c", "candidate")]
    assert land(2, a=False, b=True, c=False) == [("a", "candidate"), ("c", "deleted")]
    assert land(3, a=True, b=False) == [("a", "revived"), ("b", "candidate")]


def test_stalled_shipments_with_late_news_and_restart(spark, tmp_path):
    """Made-up news: late rows split a reported wait, take a report back, and end another."""
    import datetime as dt

    from freightlake.streaming.stalled import stream_stalled_shipments

    def at(day):
        return dt.datetime(2026, 1, 1) + dt.timedelta(days=day)

    def land(*rows):
        news = [(number, status, at(day)) for number, status, day in rows]
        spark.createDataFrame(news, "sequence_number long, status string, extracted_at timestamp_ntz").coalesce(1).write.mode("append").parquet(feed)

    def stalled():
        found = stream_stalled_shipments(spark, feed, str(tmp_path / "job"), days=3, max_files=1)
        return {(r.sequence_number, r.last_news_at, r.resumed_at) for r in found.collect()}

    feed = str(tmp_path / "feed")
    land((1, "Em trânsito", 0), (2, "Em trânsito", 0), (3, "Finalizado", 0), (4, "pendente", 0), (5, None, 3))
    assert stalled() == set()
    land((9, "x", 3.5), (2, "x", 3))
    assert stalled() == {(1, at(0), None), (4, at(0), None)}
    land((1, "x", 2), (4, "x", 9), (9, "x", 3.5))
    assert stalled() == {(1, at(2), None), (2, at(3), None), (4, at(0), at(9)), (5, at(3), None), (9, at(3.5), None)}
    land((4, "finalizado", 3), (9, "cancelado", 3.5))
    assert stalled() == {(1, at(2), None), (2, at(3), None), (5, at(3), None)}


def test_neighbouring_waybills_share_state_and_keep_their_own_reports(spark, tmp_path):
    """Made-up news of 64 neighbours and one more, with a copy and rows that lack a number or a time."""
    import datetime as dt

    from freightlake.streaming.stalled import stream_stalled_shipments

    feed, job, start = str(tmp_path / "feed"), str(tmp_path / "job"), dt.datetime(2026, 1, 1)
    news = [(number, None, start + dt.timedelta(hours=number)) for number in range(65)]
    news += [news[7], (None, None, start), (3, None, None), (64, "finalizado", start + dt.timedelta(days=5))]
    spark.createDataFrame(news, "sequence_number long, status string, extracted_at timestamp_ntz").write.parquet(feed)
    found = stream_stalled_shipments(spark, feed, job, days=3).collect()
    assert sorted((r.sequence_number, r.last_news_at, r.resumed_at) for r in found) == [(n, at, None) for n, _, at in news[:48]]
    with streaming.rocksdb_state(spark):
        state = spark.read.format("statestore").option("stateVarName", "news").load(f"{job}/checkpoint")
        assert state.count() == 2


def test_scan_sessions_over_batches_equal_one_read(spark, small, tmp_path):
    from freightlake.streaming import scans

    feed = Feeds(spark, small).scan_feed
    landing, job = str(tmp_path / "landing"), str(tmp_path / "job")
    for part in (1, 0, 2):
        feed.where(F.col("arrival_seq") % 3 == part).coalesce(1).write.mode("append").parquet(landing)
        out = scans.stream_scan_sessions(spark, landing, job, max_files=1)
    whole = scans.scan_sessions(scans.branch_scans(feed))
    assert out.count() == whole.count() > 0 and out.exceptAll(whole).isEmpty()
