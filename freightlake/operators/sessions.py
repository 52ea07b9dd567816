"""Sessions: events of one key that follow each other without a long pause."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_sessions(events: DataFrame, by: Sequence[str], at: str, pause_seconds: int) -> DataFrame:
    """``events`` with the number of their ``session`` within ``by``, from 1 in order of time.

    A session starts where the event before lies ``pause_seconds`` or more back; it may last any
    time. Events are ordered day by day, so a busy key is spread over many tasks. Small tables with
    one row per key and day carry over the last event and the number of sessions so far.
    """
    keys = list(by)
    days = events.withColumn("_day", F.to_date(at))
    earlier = Window.partitionBy(*keys).orderBy("_day")
    last = days.groupBy(*keys, "_day").agg(F.max(at).alias("_last"))
    last = last.select(*keys, "_day", F.lag("_last").over(earlier).alias("_carried"))
    today = Window.partitionBy(*keys, "_day").orderBy(at)
    before = F.coalesce(F.lag(at).over(today), "_carried")
    starts = before.isNull() | (F.unix_micros(at) - F.unix_micros(before) >= pause_seconds * 1_000_000)
    marked = days.join(last, [*keys, "_day"]).withColumn("_starts", starts.cast("int"))
    counts = marked.groupBy(*keys, "_day").agg(F.sum("_starts").alias("_begun"))
    so_far = F.sum("_begun").over(earlier.rowsBetween(Window.unboundedPreceding, -1))
    counts = counts.select(*keys, "_day", F.coalesce(so_far, F.lit(0)).alias("_so_far"))
    numbered = marked.join(counts, [*keys, "_day"]).withColumn("session", F.col("_so_far") + F.sum("_starts").over(today))
    return numbered.select(*events.columns, "session")
