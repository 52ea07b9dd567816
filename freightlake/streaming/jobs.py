"""Structured Streaming jobs over landed feeds.

Landed files are read with the file source; progress lives in a checkpoint under the
shared checkpoint folder.  Results go through ``foreachBatch`` to a folder named by batch id, so
a batch re-run after a failure replaces its own.  Nothing is dropped as late: there are no
watermarks on these merge paths.
"""

from __future__ import annotations

import time
from collections.abc import Iterator
from contextlib import contextmanager

import pandas as pd
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.streaming.stateful_processor import StatefulProcessor
from pyspark.sql.types import LongType, StringType, StructField, StructType

from freightlake.functions.times import local_date
from freightlake.plans.loads import (
    CARRIED_TIMES,
    fold_columns,
    merge_shipment,
    prepare_shipments,
    with_carried_times,
    with_shipment_columns,
)
from freightlake.session import ship_package


PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def rocksdb_state(spark: SparkSession):
    """Queries started inside keep their state in RocksDB, which state by key needs; others are left as they are."""
    before = spark.conf.get(PROVIDER)
    spark.conf.set(PROVIDER, ROCKSDB)
    try:
        yield
    finally:
        spark.conf.set(PROVIDER, before)


def key_block(key: str) -> Column:
    """The block of 64 consecutive numbers that ``key`` lies in.

    Python reaches state by calls to the JVM. With a state for each key they cost more than the work itself, so
    neighbours, which often arrive together, share one. A block never outgrows its 64 keys, however many there are.
    Fixed for the life of a checkpoint.
    """
    return F.shiftright(key, 6)


def glob_of(path: str) -> str:
    """A glob matching exactly ``path``; lets the file source take a single landed file."""
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def read_landed_stream(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(glob_of(path))


# --------------------------------------------------------------------------- shipment merge


_STORED = ["id", "arrival_seq", "terminal", "c1", "c2", "c3", "c4", "f", "p", "e"]
_MERGED = "id long, arrival_seq long, f long, p long, c1 long, c2 long, e long"
_MERGED_ROW = Row("id", "arrival_seq", "f", "p", "c1", "c2", "e")


class ShipmentMerge(StatefulProcessor):
    """Keeps the stored rows of a block of shipments as far as merging needs them, and the last applied arrival of each.

    Arrivals up to that one were applied by an earlier batch. When they land again they are skipped,
    or an old copy could undo a newer row.
    """

    def init(self, handle) -> None:
        columns = [f"{name} array<{'boolean' if name == 'terminal' else 'long'}>" for name in _STORED]
        self.stored = handle.getValueState("stored", ", ".join([*columns, "applied array<long>"]))

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        stored, applied = {}, {}
        for *values, last in zip(*(self.stored.get() or ()), strict=True):
            stored[values[0]], applied[values[0]] = dict(zip(_STORED, values, strict=True)), last
        arrived = set()
        for arrival in sorted(rows, key=lambda r: r.arrival_seq):
            number = arrival.id
            arrived.add(number)
            if arrival.arrival_seq > applied.get(number, -1):
                stored[number], applied[number] = merge_shipment(stored.get(number), arrival.asDict()), arrival.arrival_seq
        self.stored.update((*[[row[name] for row in stored.values()] for name in _STORED], list(applied.values())))
        for number in arrived:
            yield _MERGED_ROW(*[stored[number][name] for name in _MERGED_ROW])

    def close(self) -> None:
        pass


def stream_shipment_merge(
    spark: SparkSession, feed_path: str, work_dir: str, max_files: int | None = None
) -> DataFrame:
    """Merge the landed shipment feed, read as a stream, into current shipments.

    State holds a few numbers per shipment, and a batch reads and writes those of its own ids and their neighbours only.
    The merge follows the freshness guard and carry-forward of the batch load, so the final state
    equals the batch load of the same feed. Each batch writes which arrival its ids now stand at;
    the full rows are looked up in the landed feed. Running again with the same ``work_dir``
    resumes from its checkpoint.
    """
    merged = f"{work_dir.rstrip('/')}/merged"
    ship_package(spark)
    arrivals = prepare_shipments(read_landed_stream(spark, feed_path, max_files)).select(key_block("id").alias("block"), *fold_columns())
    changes = arrivals.groupBy("block").transformWithState(ShipmentMerge(), _MERGED, "update", "none")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{merged}/batch={batch_id}")

    with rocksdb_state(spark):
        started = changes.writeStream.outputMode("update").foreachBatch(write)
        query = started.option("checkpointLocation", f"{work_dir.rstrip('/')}/checkpoint").trigger(availableNow=True).start()
    query.awaitTermination()

    written = spark.read.schema(f"{_MERGED}, batch long").parquet(merged)
    values = F.struct(*[c for c in written.columns if c not in ("id", "batch")])
    latest = written.groupBy("id").agg(F.max_by(values, "batch").alias("now")).select("id", "now.*")
    rows = prepare_shipments(spark.read.parquet(feed_path)).drop(*CARRIED_TIMES)
    joined = rows.join(latest, ["id", "arrival_seq"]).distinct()
    return with_shipment_columns(with_carried_times(joined, rows.columns))


# --------------------------------------------------------------------------- daily volume


def stream_daily_volume(
    spark: SparkSession, feed_path: str, work_dir: str, max_files: int | None = None
) -> DataFrame:
    """Arrivals and value per local service day from the feed read as a stream.

    Identical re-landed rows share an ``arrival_seq`` and count once (streaming dedupe on
    that key; state is one long per arrival).  Day totals are kept by the stateful
    aggregation and emitted in update mode; each batch's changed days are written to a
    folder named by batch id, and the newest emission per day is the result.
    """
    out_root = f"{work_dir.rstrip('/')}/days"
    checkpoint = f"{work_dir.rstrip('/')}/checkpoint"
    stream = read_landed_stream(spark, feed_path, max_files)
    counted = (
        stream.dropDuplicates(["arrival_seq"])
        .groupBy(local_date("service_at").alias("day"))
        .agg(F.count(F.lit(1)).alias("arrivals"), F.sum("total_value").alias("value"))
    )

    def emit(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch", F.lit(batch_id)).write.mode("overwrite").parquet(f"{out_root}/batch={batch_id}")

    q = (
        counted.writeStream.outputMode("update")
        .foreachBatch(emit)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    emitted = spark.read.parquet(out_root)
    latest = emitted.groupBy("day").agg(F.max_by(F.struct("arrivals", "value"), "batch").alias("_r"))
    return latest.select(
        "day", F.col("_r.arrivals").cast("bigint").alias("arrivals"), F.col("_r.value").cast("decimal(18,2)").alias("value")
    )


# --------------------------------------------------------------------------- absence state

_EVENT_SCHEMA = StructType(
    [StructField("source_key", StringType()), StructField("snapshot_id", LongType()), StructField("event", StringType())]
)
_STATE_SCHEMA = "source_keys array<string>, absences array<long>"
#: Groups of source keys in the stream's state. Every listing tells of every key, so all groups change with it,
#: and one call for thousands of keys costs little more than one for a single key. Fixed for the life of a checkpoint.
KEY_GROUPS = 1024


def _absence_events(group, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Events of the keys in one group; the state holds how often in a row each missing key was absent."""
    missing = dict(zip(*state.get, strict=True)) if state.exists else {}
    rows = pd.concat(list(pdfs)).sort_values("snapshot_id", kind="stable")
    rows = rows[rows["complete"]]
    events = []
    for key, listing, present in zip(rows["source_key"], rows["snapshot_id"], rows["present"], strict=True):
        if present:
            if missing.pop(key, None):
                events.append((key, listing, "revived"))
        else:
            missing[key] = missing.get(key, 0) + 1
            if missing[key] <= 2:
                events.append((key, listing, "candidate" if missing[key] == 1 else "deleted"))
    if missing:
        state.update((list(missing), list(missing.values())))
    elif state.exists:
        state.remove()
    if events:
        yield pd.DataFrame(events, columns=["source_key", "snapshot_id", "event"])


def absence_observations(snapshots: DataFrame, entity: str = "pickups") -> DataFrame:
    """(snapshot_id, source_key, present, complete) for every key listed at or before each
    listing: listed keys are present; earlier-listed keys a listing omits are absent.

    Keys are paired with later listings by a range join against the broadcast
    one-row-per-listing table."""
    s = snapshots.where(F.col("entity") == entity)
    lists = s.groupBy("snapshot_id").agg(F.bool_and("complete").alias("complete"))
    listed = s.select("snapshot_id", "source_key").distinct()
    first = listed.groupBy("source_key").agg(F.min("snapshot_id").alias("_first"))
    grid = first.join(F.broadcast(lists), lists["snapshot_id"] >= first["_first"]).select(
        "snapshot_id", "source_key", "complete"
    )
    return grid.join(listed.withColumn("present", F.lit(True)), ["snapshot_id", "source_key"], "left").select(
        "snapshot_id", "source_key", F.coalesce("present", F.lit(False)).alias("present"), "complete"
    )


def stream_absence_state(
    spark: SparkSession, observations_path: str, work_dir: str, max_files: int | None = 1
) -> DataFrame:
    """Keyed streaming state over presence observations, emitting candidate, deleted and
    revived events.  State is checkpointed; nothing is inferred from elapsed time.  It is kept
    for groups of keys, and of these only the missing ones take room."""
    out = f"{work_dir.rstrip('/')}/events"
    checkpoint = f"{work_dir.rstrip('/')}/checkpoint"
    schema = spark.read.parquet(observations_path).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    obs = reader.parquet(observations_path)
    ship_package(spark)
    grouped = obs.withColumn("key_group", F.pmod(F.xxhash64("source_key"), F.lit(KEY_GROUPS))).groupBy("key_group")
    events = grouped.applyInPandasWithState(
        _absence_events, _EVENT_SCHEMA, _STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout
    )
    q = (
        events.writeStream.format("parquet")
        .option("path", out)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return spark.read.schema(_EVENT_SCHEMA).parquet(out)


def land_observations(observations: DataFrame, path: str, per_listing: bool = False) -> None:
    """Land observations for the file source.

    By default they are written once; a stream reading them without a file limit per
    trigger takes them in one batch, and the state function orders each key's rows by
    listing.  With ``per_listing`` they are computed once into a staging folder beside
    ``path`` and appended one listing at a time in listing order, as listings land in
    production, so any file limit per trigger still sees listings in order.
    """
    if not per_listing:
        observations.write.mode("append").parquet(path)
        return
    staged_path = f"{path.rstrip('/')}_staged"
    observations.write.mode("overwrite").partitionBy("snapshot_id").parquet(staged_path)
    staged = observations.sparkSession.read.parquet(staged_path)
    # one id per listing taken: bounded by the number of listings, not by the data
    ids = [r[0] for r in staged.select("snapshot_id").distinct().orderBy("snapshot_id").collect()]
    for sid in ids:
        # partition pruning: each append reads only its listing's folder
        staged.where(F.col("snapshot_id") == sid).select(*observations.columns).write.mode("append").parquet(path)
        time.sleep(0.02)
