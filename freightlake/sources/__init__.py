"""Readers and writers: landed Parquet feeds, delimited exports, partitioned facts."""
