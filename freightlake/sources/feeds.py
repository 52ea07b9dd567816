"""Readers for the landed feed tables (one Parquet dataset per feed under a base folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FEED_TABLES = (
    "shipment_feed",
    "pickup_feed",
    "manifest_feed",
    "tracking_feed",
    "quote_feed",
    "invoice_feed",
    "payable_feed",
    "scan_feed",
    "claim_feed",
    "trip_payloads",
    "source_snapshots",
    "run_log",
    "stored_receivables",
    "audit_records",
)


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet``; filters and projections push into the scan."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


class Feeds:
    """Lazy access to the landed tables of one base folder."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in FEED_TABLES:
            return read_table(self.spark, self.base_dir, name)
        raise AttributeError(name)
