"""Readers for landed API pages: connection pages, report pages and windowed tables.

Fetchers land each API response as one JSON file.  These readers turn a folder of such
files into one row per record with Spark alone: each file is read whole, parsed to
VARIANT, and its records exploded with their position, so a page is never handled
outside the executors and records of many pages parse in parallel.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from freightlake.operators.joins import left_join_keyed


def _whole_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per landed file: its path and parsed body (NULL when not JSON)."""
    raw = spark.read.text(path, wholetext=True)
    return raw.select(F.col("_metadata.file_path").alias("source_file"), F.try_parse_json("value").alias("body"))


def typed_fields(record: Column, schema: StructType | str) -> list[Column]:
    """Typed columns read from a VARIANT record by field name; absent or mistyped is NULL."""
    st = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
    return [F.try_variant_get(record, f"$.{f.name}", f.dataType.simpleString()).alias(f.name) for f in st.fields]


def read_connection_pages(spark: SparkSession, path: str, root: str, schema: StructType | str) -> DataFrame:
    """Records of landed connection pages: ``data.<root>.edges[].node`` or a bare array.

    Each record keeps its page's ``has_next_page`` and ``end_cursor`` (NULL for a bare
    array), the file it came from and its position on the page.
    """
    files = _whole_files(spark, path)
    conn = F.try_variant_get("body", f"$.data.{root}", "variant")
    edges = F.try_variant_get(conn, "$.edges", "array<variant>")
    nodes = F.transform(edges, lambda e: F.try_variant_get(e, "$.node", "variant"))
    bare = F.try_variant_get("body", "$", "array<variant>")
    pages = files.select(
        "source_file",
        F.coalesce(nodes, bare).alias("records"),
        F.try_variant_get(conn, "$.pageInfo.hasNextPage", "boolean").alias("has_next_page"),
        F.try_variant_get(conn, "$.pageInfo.endCursor", "string").alias("end_cursor"),
    )
    rows = pages.select(
        "source_file", "has_next_page", "end_cursor", F.posexplode("records").alias("position", "record")
    ).where(F.col("record").isNotNull())
    return rows.select(
        *typed_fields(F.col("record"), schema), "has_next_page", "end_cursor", "source_file", "position"
    )


def open_pages(pages: DataFrame, root: str = "$") -> DataFrame:
    """Landed connection pages with their ``body`` text opened, one row per page.

    A body is a connection (``edges`` with a ``node`` each, and ``pageInfo``), under the path
    ``root``, or a bare array of records, which promises no next page. The other columns of ``pages``
    stay. Added are ``page_cursor``, ``has_next``, ``records`` and ``content_hash``, which tells whether
    a page was sent again unchanged; a body that can't be read has NULL records.
    """
    body = F.try_parse_json("body")
    edges = F.try_variant_get(body, f"{root}.edges", "array<variant>")
    nodes = F.transform(edges, lambda edge: F.try_variant_get(edge, "$.node", "variant"))
    others = [c for c in pages.columns if c != "body"]
    return pages.select(
        *others,
        F.try_variant_get(body, f"{root}.pageInfo.endCursor", "string").alias("page_cursor"),
        F.coalesce(F.try_variant_get(body, f"{root}.pageInfo.hasNextPage", "boolean"), F.lit(False)).alias("has_next"),
        F.coalesce(nodes, F.try_variant_get(body, "$", "array<variant>")).alias("records"),
        F.sha2("body", 256).alias("content_hash"),
    )


def page_records(opened: DataFrame, schema: StructType | str) -> DataFrame:
    """One row per record of opened pages with its fields typed, and ``unreadable``: the record's
    text if it is no object or a field doesn't fit its type, else NULL."""
    st = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
    rows = opened.select(*[c for c in opened.columns if c != "records"], F.posexplode("records").alias("position", "record"))
    misfit = F.try_variant_get("record", "$", "map<string,variant>").isNull()
    for field, typed in zip(st.fields, typed_fields(F.col("record"), st), strict=True):
        misfit = misfit | (F.try_variant_get("record", f"$.{field.name}", "string").isNotNull() & typed.isNull())
    kept = [c for c in rows.columns if c != "record"]
    return rows.select(*kept, *typed_fields(F.col("record"), st), F.when(misfit, F.to_json("record")).alias("unreadable"))


def page_report(opened: DataFrame, batch: str, key: str = "id") -> DataFrame:
    """One row per page of a ``batch``: number of records, range of their ids, content hash and fault.

    Faults are ``unreadable_page``, ``missing_cursor`` (a next page is promised, but no cursor leads
    there), ``repeated_cursor`` (another batch has the same one) and ``empty_page`` (no records, but a
    next page is promised).
    """
    ids = F.transform("records", lambda r: F.try_variant_get(r, f"$.{key}", "bigint"))
    pages = opened.select(
        batch, "page_cursor", "has_next", "content_hash", F.size("records").alias("records"),
        F.array_min(ids).alias("min_id"), F.array_max(ids).alias("max_id"),
    )
    cursors = pages.where("page_cursor is not null").groupBy("page_cursor").agg(F.count_distinct(batch).alias("batches"))
    fault = (
        F.when(F.col("records").isNull(), "unreadable_page")
        .when(F.col("page_cursor").isNull() & F.col("has_next"), "missing_cursor")
        .when(F.col("batches") > 1, "repeated_cursor")
        .when((F.col("records") == 0) & F.col("has_next"), "empty_page")
    )
    return left_join_keyed(pages, cursors, "page_cursor", [batch, "content_hash"]).select(*pages.columns, fault.alias("fault"))


def load_pages(pages: DataFrame, target: str, batch: str, schema: StructType | str, root: str = "$") -> DataFrame:
    """Read landed pages into ``target``: ``records`` with their page's fault, ``unreadable`` records
    set aside, and a ``report`` with one row per page. Returns the records."""
    spark, opened = pages.sparkSession, open_pages(pages, root)
    page_report(opened, batch).write.parquet(f"{target}/report")
    page_records(opened, schema).write.parquet(f"{target}/all")
    rows, report = spark.read.parquet(f"{target}/all"), spark.read.parquet(f"{target}/report")
    rows.where("unreadable is not null").select(batch, "page_cursor", "position", "unreadable").write.parquet(f"{target}/unreadable")
    faults = report.where("fault is not null").select(batch, "content_hash", "fault").distinct()
    return rows.where("unreadable is null").drop("unreadable").join(faults, [batch, "content_hash"], "left")


def read_report_pages(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    date_field: str,
    start: dt.date,
    end: dt.date,
) -> DataFrame:
    """Records of landed report pages (a ``data`` array or a bare array) whose
    ``date_field`` (ISO date or date-time text) lies in ``start..end``."""
    files = _whole_files(spark, path)
    records = F.coalesce(
        F.try_variant_get("body", "$.data", "array<variant>"), F.try_variant_get("body", "$", "array<variant>")
    )
    rows = files.select("source_file", F.posexplode(records).alias("position", "record"))
    day = F.to_date(F.substring(F.try_variant_get("record", f"$.{date_field}", "string"), 1, 10))
    rows = rows.where(day.between(F.lit(start), F.lit(end)))
    return rows.select(*typed_fields(F.col("record"), schema), "source_file", "position")


def read_windowed_table(
    spark: SparkSession,
    path: str,
    date_col: str,
    start: dt.date,
    end: dt.date,
    deleted_col: str = "is_deleted",
) -> DataFrame:
    """Rows of a stored Parquet table with ``date_col`` in ``[start, end + 1 day)``, hiding
    soft-deleted rows (a NULL flag is active).  The window filter reaches the scan, so
    a table partitioned by that column reads only the partitions in the window."""
    df = spark.read.parquet(path)
    upper = F.lit(end + dt.timedelta(days=1))
    out = df.where((F.col(date_col) >= F.lit(start)) & (F.col(date_col) < upper))
    if deleted_col in df.columns:
        out = out.where(~F.coalesce(F.col(deleted_col), F.lit(False)))
    return out
