"""Work sessions of warehouse scans, from the scan feed read as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlake.functions.text import fold
from freightlake.operators.sessions import with_sessions
from freightlake.plans.loads import scan_line_key, scan_started_at
from freightlake.streaming.jobs import read_landed_stream

PAUSE_SECONDS = 7200
SCAN = "branch string, line_id string, order_number long, started_at timestamp"


def branch_scans(feed: DataFrame) -> DataFrame:
    """(branch, line_id, order_number, started_at) of the rows with a readable start."""
    rows = scan_line_key(feed).select(
        fold("branch_nickname").alias("branch"), "line_id", "order_number", scan_started_at("started_at_text").alias("started_at")
    )
    return rows.where("started_at is not null")


def scan_sessions(scans: DataFrame, pause_seconds: int = PAUSE_SECONDS) -> DataFrame:
    """One row per session of a branch. A line that arrived several times is one scan."""
    lines = with_sessions(scans.dropDuplicates(["branch", "line_id"]), ["branch"], "started_at", pause_seconds)
    return lines.groupBy("branch", "session").agg(
        F.min("started_at").alias("started_at"),
        F.max("started_at").alias("ended_at"),
        F.count("*").alias("scans"),
        F.count_distinct("order_number").alias("orders"),
    ).drop("session")


def stream_scan_sessions(
    spark: SparkSession, feed_path: str, work_dir: str, pause_seconds: int = PAUSE_SECONDS, max_files: int | None = None
) -> DataFrame:
    """Sessions of all scans read so far.

    The stream keeps only what sessions need, in a folder for each batch: a batch that runs again
    replaces its own, and a restart goes on from the checkpoint, so nothing counts twice. Sessions
    are formed from what is kept, so a late row joins, extends or merges them like any other.
    """
    kept = f"{work_dir.rstrip('/')}/scans"

    def keep(batch: DataFrame, batch_id: int) -> None:
        batch.dropDuplicates(["branch", "line_id"]).write.mode("overwrite").parquet(f"{kept}/batch={batch_id}")

    query = branch_scans(read_landed_stream(spark, feed_path, max_files)).writeStream.foreachBatch(keep)
    query.option("checkpointLocation", f"{work_dir.rstrip('/')}/checkpoint").trigger(availableNow=True).start().awaitTermination()
    return scan_sessions(spark.read.schema(SCAN).parquet(kept), pause_seconds)


SCAN_SESSIONS_SQL = """
WITH parsed AS (
  SELECT DISTINCT lower(trim(strip_accents(branch_nickname))) AS branch, order_number, waybill, invoice_numbers, started_at_text,
    CASE WHEN regexp_full_match(trim(started_at_text), '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}')
         THEN CAST(try_strptime(trim(started_at_text), '%m/%d/%Y %H:%M') + INTERVAL 3 HOUR AS TIMESTAMP) AT TIME ZONE 'UTC'
         ELSE try_strptime(regexp_replace(trim(started_at_text), 'Z$', '+00:00'), '%Y-%m-%dT%H:%M:%S%z') END AS started_at
  FROM scan_feed),
marked AS (
  SELECT *, coalesce(started_at - lag(started_at) OVER (PARTITION BY branch ORDER BY started_at) >= INTERVAL 2 HOUR, true) AS begins
  FROM parsed WHERE started_at IS NOT NULL),
numbered AS (
  SELECT *, sum(CAST(begins AS INTEGER)) OVER (PARTITION BY branch ORDER BY started_at) AS session FROM marked)
SELECT branch, min(started_at) AS started_at, max(started_at) AS ended_at, count(*) AS scans, count(DISTINCT order_number) AS orders
FROM numbered GROUP BY branch, session
"""
