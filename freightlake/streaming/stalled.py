"""Watch the tracking feed for open shipments without news.

State holds the moments of each waybill's news and whether each was final, together for a small
block of neighbouring waybills. A timer goes off when the feed's clock, the latest extraction time
read so far, has passed the limit of a last open moment. News corrects earlier reports at any
time, however late it comes, so a batch costs what its own blocks cost.

Spark fires timers by the watermark and drops rows behind it. The watermark therefore trails the
clock by ``LATEST_BY`` days, more than any row can be late, and timers are set as much earlier.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor

from freightlake.functions.times import micros_to_ntz, ntz_micros
from freightlake.plans.loads import tracking_status_code
from freightlake.session import ship_package
from freightlake.streaming.jobs import key_block, read_landed_stream, rocksdb_state

LATEST_BY = 7300
DAY = 86_400_000_000
FINAL = ["finalizado", "cancelado"]
CHANGE = "sequence_number long, last_news long, resumed long, withdrawn boolean"
CHANGED = Row("sequence_number", "last_news", "resumed", "withdrawn")


def waits(moments: dict[int, bool], limit: int, told: bool) -> dict[int, int | None]:
    """Open moments that no news follows within ``limit``, each with the next news; the last
    moment only counts once its timer has ``told`` so. All times in microseconds."""
    times = sorted(moments)
    found = {at: after for at, after in zip(times, times[1:]) if not moments[at] and after - at > limit}
    if told and times and not moments[times[-1]]:
        found[times[-1]] = None
    return found


class StalledShipments(StatefulProcessor):
    """Emits a row for each report, and one marked as withdrawn when news takes it back.

    Handles the waybills of one block, each as its moments and whether the last one's timer has told.
    """

    def __init__(self, days: int):
        self.limit = days * DAY

    def init(self, handle) -> None:
        self.handle = handle
        columns = "number array<long>, times array<array<long>>, final array<array<boolean>>, told array<boolean>"
        self.news = handle.getValueState("news", columns)

    def load(self) -> dict[int, tuple[dict[int, bool], bool]]:
        columns = self.news.get() or ()
        return {number: (dict(zip(times, final, strict=True)), told) for number, times, final, told in zip(*columns, strict=True)}

    def due(self, moments: dict[int, bool], told: bool) -> int | None:
        """The watermark in milliseconds at which the last moment is to be reported, if it still is."""
        newest = max(moments)
        if told or moments[newest]:
            return None
        # One millisecond early: the watermark has no finer steps.
        return (newest + self.limit) // 1000 - 1 - LATEST_BY * DAY // 1000

    def store(self, waybills: dict[int, tuple[dict[int, bool], bool]]) -> None:
        """Keeps the block, and sets a timer for the first of its waybills that will be due."""
        rows = [(number, list(moments), list(moments.values()), told) for number, (moments, told) in waybills.items()]
        self.news.update(tuple(list(column) for column in zip(*rows, strict=True)))
        due = [at for state in waybills.values() if (at := self.due(*state)) is not None]
        if due:
            self.handle.registerTimer(min(due))

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        waybills = self.load()
        earlier = {}
        for row in rows:
            number = row.sequence_number
            moments, told = waybills.setdefault(number, ({}, False))
            if number not in earlier:
                earlier[number] = waits(moments, self.limit, told), max(moments, default=None)
            moments[row.news_at] = moments.get(row.news_at, False) or row.is_final
        changes = []
        for number, (before, last) in earlier.items():
            moments, told = waybills[number]
            newest = max(moments)
            told = told and newest == last and not moments[newest]
            waybills[number] = moments, told
            after = waits(moments, self.limit, told)
            changes += [(number, at, None, True) for at in before.keys() - after.keys()]
            changes += [(number, at, resumed, False) for at, resumed in after.items() if before.get(at, 0) != resumed]
        self.store(waybills)
        for change in changes:
            yield CHANGED(*change)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        waybills, now = self.load(), timerValues.getCurrentWatermarkInMs()
        expired = [number for number, state in waybills.items() if (at := self.due(*state)) is not None and at <= now]
        if expired:
            waybills |= {number: (waybills[number][0], True) for number in expired}
            self.store(waybills)
        for number in expired:
            yield CHANGED(number, max(waybills[number][0]), None, False)

    def close(self) -> None:
        pass


def stream_stalled_shipments(spark: SparkSession, feed_path: str, work_dir: str, days: int = 3, max_files: int | None = None) -> DataFrame:
    """Open shipments without news for more than ``days``, from the tracking feed read as a stream.

    Every batch writes its reports and withdrawals to ``work_dir``/changes, in a folder named by
    batch id, so a batch that runs again replaces its own. A restart goes on from the
    checkpoint. Returns what stands at the end: (sequence_number, last_news_at, stalled_at,
    resumed_at).
    """
    out = f"{work_dir.rstrip('/')}/changes"
    ship_package(spark)
    news = read_landed_stream(spark, feed_path, max_files).where("sequence_number is not null and extracted_at is not null").select(
        "sequence_number",
        key_block("sequence_number").alias("block"),
        ntz_micros("extracted_at").alias("news_at"),
        tracking_status_code("status").isin(FINAL).alias("is_final"),
        F.timestamp_micros(ntz_micros("extracted_at")).alias("clock"),
    )
    changes = (
        news.withWatermark("clock", f"{LATEST_BY} days")
        .groupBy("block")
        .transformWithState(StalledShipments(days), CHANGE, "update", "eventtime")
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/batch={batch_id}")

    with rocksdb_state(spark):
        started = changes.writeStream.outputMode("update").foreachBatch(write)
        query = started.option("checkpointLocation", f"{work_dir.rstrip('/')}/checkpoint").trigger(availableNow=True).start()
    query.awaitTermination()

    clock = spark.read.parquet(feed_path).agg(ntz_micros(F.max("extracted_at")).alias("clock"))
    written = spark.read.schema(f"{CHANGE}, batch long").parquet(out)
    # A timer writes after the rows of its batch, and only of a moment that they left open.
    order = F.struct("batch", ~F.col("withdrawn"), F.col("resumed").isNull())
    last = written.groupBy("sequence_number", "last_news").agg(F.max_by(F.struct("resumed", "withdrawn"), order).alias("now"))
    limit = F.col("last_news") + days * DAY
    stands = last.crossJoin(F.broadcast(clock)).where(~F.col("now.withdrawn") & (limit < F.col("clock")))
    return stands.select(
        "sequence_number",
        micros_to_ntz("last_news").alias("last_news_at"),
        micros_to_ntz(limit).alias("stalled_at"),
        micros_to_ntz("now.resumed").alias("resumed_at"),
    )


STALLED_SHIPMENTS_SQL = """
WITH news AS (
  SELECT sequence_number, extracted_at AS moment, bool_or(coalesce(
    regexp_replace(lower(trim(strip_accents(status))), '\\s+', '_', 'g') IN ('finalizado', 'cancelado'), false)) AS final
  FROM tracking_feed GROUP BY ALL),
waits AS (SELECT *, lead(moment) OVER (PARTITION BY sequence_number ORDER BY moment) AS next FROM news)
SELECT sequence_number, moment AS last_news_at, moment + INTERVAL 3 DAY AS stalled_at, next AS resumed_at
FROM waits
WHERE NOT final AND coalesce(next, (SELECT max(extracted_at) FROM tracking_feed)) > moment + INTERVAL 3 DAY
"""
