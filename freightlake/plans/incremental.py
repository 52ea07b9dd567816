"""Incremental processing: windows to process, watermark advance and period replay.

A watermark records confirmed progress only; it never causes late rows to be dropped.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightlake.functions.times import local_date, on_local_dates
from freightlake.operators.dedupe import latest_by
from freightlake.plans.loads import merge_into_state, prepare_shipments
from freightlake.plans.quality import in_business_window

LOOKBACK_DAYS = 7
USERS_DEFAULT_LOOKBACK_DAYS = 90
REPLAY_BLOCK_DAYS = 30


def incremental_slice(
    feeds: Mapping[str, DataFrame],
    users: DataFrame,
    as_of: dt.date,
    user_watermark: dt.datetime | None = None,
) -> DataFrame:
    """Rows each entity's incremental run at day ``as_of`` must process: filter dates in
    D-7..D whatever the watermark; users from their watermark, else D-90."""
    start = as_of - dt.timedelta(days=LOOKBACK_DAYS)
    out = None
    for entity, df in feeds.items():
        row = df.where(in_business_window(entity, start, as_of)).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(entity).alias("entity"), F.lit(start).alias("window_start"), F.lit(as_of).alias("window_end"), "rows"
        )
        out = row if out is None else out.unionByName(row)
    ustart = user_watermark.date() if user_watermark is not None else as_of - dt.timedelta(days=USERS_DEFAULT_LOOKBACK_DAYS)
    u = (
        users.where(F.col("entity") == "users")
        .where(F.to_date("taken_at").between(F.lit(ustart), F.lit(as_of)))
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit("users").alias("entity"), F.lit(ustart).alias("window_start"), F.lit(as_of).alias("window_end"), "rows")
    )
    return out.unionByName(u)


def advance_watermarks(run_log: DataFrame, current: DataFrame) -> DataFrame:
    """Next watermark per entity: forward to the latest run's window end only when that run
    had a complete source and a complete or reconciled status."""
    latest = latest_by(
        run_log.select("entity", "started_at", "finished_at", "execution_uuid", "api_complete", "status", "window_end"),
        ["entity"],
        [F.col("started_at"), F.col("finished_at").isNotNull(), F.col("finished_at"), F.col("execution_uuid")],
    )
    ok = F.coalesce(F.col("api_complete"), F.lit(False)) & F.col("status").isin("COMPLETO", "RECONCILIADO")
    cur = current.select("entity", F.col("watermark").alias("_cur"))
    j = latest.join(cur, "entity", "full_outer")
    new = F.when(ok, F.greatest(F.col("_cur"), F.col("window_end"))).otherwise(F.col("_cur"))
    return j.select(
        "entity",
        new.alias("watermark"),
        F.coalesce(new > F.col("_cur"), new.isNotNull() & F.col("_cur").isNull(), F.lit(False)).alias("advanced"),
    )


def replay_slice(feed: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    return feed.where(on_local_dates("service_at", start, end))


def replay_into(state: DataFrame, feed: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Next merged state after replaying ``start..end``.

    Only ids with arrivals in the period are re-folded, each starting from its stored row;
    every other stored row passes through untouched, so a replay rewrites only the state
    it affects.  An arrival at or before the stored row's arrival is already reflected in
    that row and is not applied again, so replaying a period twice changes nothing.
    """
    sliced = replay_slice(feed, start, end)
    stored_seq = state.select("id", F.col("arrival_seq").alias("_stored_seq"))
    pending = (
        sliced.join(stored_seq, "id", "left")
        .where(F.col("_stored_seq").isNull() | (F.col("arrival_seq") > F.col("_stored_seq")))
        .drop("_stored_seq")
    )
    return merge_into_state(prepare_shipments(pending), state)


def replay_blocks(feed: DataFrame, start: dt.date, end: dt.date, days: int = REPLAY_BLOCK_DAYS) -> DataFrame:
    """Rows read and distinct ids per block of ``days`` counted from ``start``; blocks
    without rows count zero."""
    block = F.floor(F.datediff(local_date("service_at"), F.lit(start)) / days)
    found = replay_slice(feed, start, end).groupBy(block.alias("id")).agg(F.count("*").alias("rows"), F.countDistinct("id").alias("ids"))
    blocks = feed.sparkSession.range((end - start).days // days + 1).join(found, "id", "left")
    first = F.date_add(F.lit(start), (F.col("id") * days).cast("int"))
    return blocks.select(
        first.alias("block_start"),
        F.least(F.date_add(first, days - 1), F.lit(end)).alias("block_end"),
        F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
        F.coalesce("ids", F.lit(0)).cast("long").alias("ids"),
    )
