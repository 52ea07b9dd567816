"""Merging newly landed rows into stored current tables.

A stored row takes part in the merge as one more arrival of its key, the one before all new
ones. The rules of the loads therefore hold for merges too, and there is one set of them.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightlake.functions.hashing import sha_fields
from freightlake.plans import loads

#: Taken off the arrival numbers of stored rows during a merge, which puts them first.
STORED_FIRST = 1 << 50


@dataclass(frozen=True)
class StoredTable:
    """How one feed becomes a current table: its key, and the load with all or with published columns."""

    feed: str
    keys: tuple[str, ...]
    current: Callable[[DataFrame], DataFrame]
    load: Callable[[DataFrame], DataFrame]
    with_keys: Callable[[DataFrame], DataFrame] = lambda feed: feed
    #: Stored rows that are looked at again without an arrival of their key.
    unsettled: str = "false"


def stored_tables(pickup_feed: DataFrame) -> dict[str, StoredTable]:
    """The current tables by entity; manifest lines look their pickups up in ``pickup_feed``."""
    manifests = [partial(load, pickup_feed=pickup_feed) for load in (loads.current_manifest_lines, loads.load_manifests)]
    return {
        "shipments": StoredTable("shipment_feed", ("id",), loads.current_shipments, loads.load_shipments),
        "pickups": StoredTable("pickup_feed", ("id",), loads.current_pickups, loads.load_pickups),
        "manifests": StoredTable("manifest_feed", ("sequence_code", "line_pickup", "line_mdfe"), *manifests, loads.manifest_line_key, "not pickup_known"),
        "tracking": StoredTable("tracking_feed", ("sequence_number",), loads.current_tracking, loads.load_tracking),
        "quotes": StoredTable("quote_feed", ("sequence_code",), loads.current_quotes, loads.load_quotes),
        "invoices": StoredTable("invoice_feed", ("unique_id",), loads.current_invoices, loads.load_invoices, loads.invoice_identity),
        "payables": StoredTable("payable_feed", ("sequence_code",), loads.current_payables, loads.load_payables),
        "scan_orders": StoredTable("scan_feed", ("line_id",), loads.current_scan_lines, loads.load_scan_orders, loads.scan_line_key),
        "claims": StoredTable("claim_feed", ("claim_id",), loads.current_claims, loads.load_claims, loads.claim_key),
    }


def as_arrivals(stored: DataFrame, feed_columns: list[str]) -> DataFrame:
    """Rows of a stored table in the form of its feed, numbered before all arrivals."""
    values: dict[str, Column] = {"arrival_seq": F.col("arrival_seq") - STORED_FIRST}
    if "orphan_pick_sequence_code" in stored.columns:
        values["pick_sequence_code"] = F.coalesce("pick_sequence_code", "orphan_pick_sequence_code")
    kept = [*feed_columns, *(["proof"] if "proof" in stored.columns else [])]
    return stored.select(*[values.get(c, F.col(c)).alias(c) for c in kept])


def _same_key(table: StoredTable) -> Column:
    return reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in table.keys])


def arrived_keys(table: StoredTable, stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Keys of ``stored`` that arrived again in ``batch``, as ``_<key>``; reads and moves keys only."""
    arrived = table.with_keys(batch).select(*[F.col(k).alias(f"_{k}") for k in table.keys]).distinct()
    return arrived.join(stored.select(*table.keys), _same_key(table), "left_semi")


def split_stored(table: StoredTable, stored: DataFrame, arrived: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows of ``stored`` that a merge has to look at, those of ``arrived`` keys and unsettled ones, and all others.

    When ``arrived`` is read from storage, Spark knows its size, and the stored rows stay in place if it is small.
    """
    marked = stored.join(arrived.withColumn("_arrived", F.lit(True)), _same_key(table), "left")
    marked = marked.withColumn("_touched", F.coalesce("_arrived", F.expr(table.unsettled)))
    return marked.where("_touched").select(*stored.columns), marked.where("not _touched").select(*stored.columns)


def merge_arrivals(table: StoredTable, stored: DataFrame, batch: DataFrame) -> DataFrame:
    """The next state of the ``stored`` rows after the arrivals of ``batch``.

    Of a large table, pass only the rows that ``split_stored`` finds touched; the others stay as they are.
    """
    merged = table.current(as_arrivals(stored, batch.columns).unionByName(batch, allowMissingColumns=True))
    number = F.col("arrival_seq")
    merged = merged.withColumn("arrival_seq", F.when(number < 0, number + STORED_FIRST).otherwise(number))
    return merged.select(*stored.columns)


def merge_counts(table: StoredTable, stored: DataFrame, batch: DataFrame, merged: DataFrame) -> DataFrame:
    """One row: raw arrivals, keys among them, and how many of these were inserted, updated or
    left as they were. Extraction times and arrival numbers alone are no update. Only rows of keys
    in ``batch`` count, so ``stored`` and ``merged`` may lack others."""
    published = [c for c in table.load(batch).columns if c not in ("extracted_at", "arrival_seq")]
    nothing = F.lit(None).cast("string")

    def side(rows: DataFrame, old: Column = nothing, new: Column = nothing, landed: bool = False) -> DataFrame:
        return rows.select(*table.keys, old.alias("old"), new.alias("new"), F.lit(landed).alias("landed"))

    content = sha_fields(*published, empty_token=True)
    sides = side(stored, old=content).unionAll(side(merged, new=content)).unionAll(side(table.with_keys(batch), landed=True))
    by_key = sides.groupBy(*table.keys).agg(F.max("old").alias("old"), F.max("new").alias("new"), F.bool_or("landed").alias("landed"))
    counts = by_key.where("landed and new is not null").agg(
        F.count("*").alias("row_keys"),
        F.count_if(F.col("old").isNull()).alias("inserted"),
        F.count_if(F.col("old") != F.col("new")).alias("updated"),
    )
    raw = batch.agg(F.countDistinct("arrival_seq").alias("raw"), F.max("arrival_seq").alias("last_arrival"))
    both = raw.unionByName(counts, allowMissingColumns=True)
    both = both.agg(*[F.max(c).alias(c) for c in both.columns])
    unchanged = F.col("row_keys") - F.col("inserted") - F.col("updated")
    return both.select("raw", "row_keys", "inserted", "updated", unchanged.alias("unchanged"), "last_arrival")
