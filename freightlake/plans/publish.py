"""Writing results: current tables with rejects and run audits, facts merged by change
hash and written by month, and tombstones of keys deleted at the source.

Every writer writes to a location the caller names (on a cluster, shared storage) and
never rewrites the location it reads from: a fact refresh reads the previous version
and writes the next one elsewhere, which also cuts the lineage of long refresh chains.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightlake.plans.facts import action_counts, merge_by_hash, write_partitioned
from freightlake.plans.quality import invalid_tolerated, summarize_load


class TooManyInvalidRows(RuntimeError):
    """A load was refused; its current table is as it was before."""


def write_current_table(
    feed: DataFrame,
    current: DataFrame,
    rejects: DataFrame,
    root: str,
    run_id: str,
    started_at: dt.datetime,
) -> DataFrame:
    """Write a load's rejects (reason, key, payload), its current table without the rejected
    ids, and one run-audit row that counts what was written.  Returns the audit row.

    A load with too many invalid ids leaves the current table alone, is audited as
    ``bad_data`` and raises ``TooManyInvalidRows``.
    """
    spark, base = feed.sparkSession, root.rstrip("/")
    rejects.write.mode("overwrite").parquet(f"{base}/rejects")
    rejects = spark.read.parquet(f"{base}/rejects")
    bad = rejects.select("key").distinct()
    invalid, ids = bad.count(), feed.agg(F.countDistinct("id")).first()[0]
    accepted = invalid_tolerated(invalid, ids)
    if accepted:
        valid = current.where(F.col("id").isNotNull()).join(bad, current["id"].cast("string") == bad["key"], "left_anti")
        valid.write.mode("overwrite").parquet(f"{base}/current")
    written = spark.read.parquet(f"{base}/current") if accepted else current.limit(0)
    audit = summarize_load(feed, written, rejects)
    audit.select(F.lit(run_id).alias("run_id"), F.lit(started_at).alias("started_at"), "*").write.mode("append").parquet(f"{base}/run_audit")
    if not accepted:
        raise TooManyInvalidRows(f"{invalid} of {ids} ids are invalid")
    return spark.read.parquet(f"{base}/run_audit").where(F.col("run_id") == run_id)


def refresh_fact_table(
    source: DataFrame,
    previous: DataFrame | None,
    target_path: str,
    keys: Sequence[str],
    date_col: str,
    window: tuple[Column, Column] | None = None,
    mark_absent: bool = False,
) -> DataFrame:
    """Merge ``source`` into the previous version of a fact by change hash and write the
    next version to ``target_path`` partitioned by month, each row with the action that
    produced it.  Returns one row with the inserted, updated and deleted counts."""
    merged = merge_by_hash(previous, source, keys, window=window, date_col=date_col, mark_absent=mark_absent)
    write_partitioned(merged, target_path, date_col)
    # counted from the written version (one column scan), so the merge runs once
    return action_counts(source.sparkSession.read.parquet(target_path).select("action"))


def write_tombstones(missing: DataFrame, path: str, dry_run: bool) -> DataFrame:
    """Append the keys a safe listing no longer contains (entity, source_key, deleted_at)
    to the tombstone table unless ``dry_run``; returns the rows either way."""
    if not dry_run:
        missing.write.mode("append").parquet(path)
    return missing
