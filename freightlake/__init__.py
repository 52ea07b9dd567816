"""Spark jobs for road-freight logistics feeds.

The package turns landed feeds of pickups, shipments, manifests, quotes, tracking,
receivables, payables, warehouse scans, claims and vehicle trips into current-state
tables, facts, dimensions, serving tables, KPIs and data-quality audits.  Every job is a
DataFrame-to-DataFrame function; the ``*_job(spark, base_dir)`` wrappers read the
landed Parquet tables under ``base_dir`` and return the job's result.
"""

LOCAL_OFFSET = "-03:00"
"""Business time zone of the carrier: a fixed UTC-3 offset."""

LOCAL_OFFSET_SECONDS = -3 * 3600
