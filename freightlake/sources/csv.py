"""Delimited text exports: key-ordered export of a table and row counts of exports.

Export format: header line, ';' separator, CRLF line ends, fields holding ';', quotes or
line breaks quoted with inner quotes doubled, NULL as an empty field, UTF-8 without a
byte-order mark.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

CSV_OPTIONS = {
    "header": "true",
    "sep": ";",
    "quote": '"',
    "escape": '"',
    "lineSep": "\r\n",
    "nullValue": "",
    "emptyValue": '""',
    "encoding": "UTF-8",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def export_csv(df: DataFrame, path: str, order_by: Sequence[str], single_file: bool = True) -> None:
    """Write ``df`` in key order.

    The rows are range-partitioned by the key in parallel.  ``single_file`` then writes
    one file: a single writer is inherent to one output file, so the final write runs in
    one task, which takes the sorted ranges one after another (each range is sorted on its
    own, so memory is bounded by a range, not by the table).  With ``single_file=False``
    every range is written by its own task, and the part files, taken in name order, are
    the key-ordered export.
    """
    ordered = df.orderBy(*order_by)
    if single_file:
        ordered = ordered.coalesce(1)
    ordered.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_export(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read an export back with its schema (quoted fields may span lines)."""
    return spark.read.options(**{k: v for k, v in CSV_OPTIONS.items() if k != "emptyValue"}).option(
        "multiLine", "true"
    ).schema(schema).csv(path)


def export_windows(df: DataFrame, entity: str, date_col, path: str) -> None:
    """Export a feed as delimited files per business-date month window, under
    ``<path>/entity=<entity>/window=<yyyy-MM>``."""
    out = df.withColumn("window", F.date_format(F.trunc(date_col, "month"), "yyyy-MM"))
    cols = [c for c in out.columns if c != "window"]
    flat = out.select(*[F.to_json(F.col(c)).alias(c) if _is_nested(out, c) else F.col(c) for c in cols], "window")
    flat.write.mode("overwrite").options(**CSV_OPTIONS).partitionBy("window").csv(f"{path.rstrip('/')}/entity={entity}")


def _is_nested(df: DataFrame, c: str) -> bool:
    return df.schema[c].dataType.typeName() in ("struct", "array", "map")


def count_csv_exports(spark: SparkSession, path: str) -> DataFrame:
    """Rows per (entity, window) of the delimited exports under ``path``: an independent
    count of what the source holds, read back from the files themselves."""
    raw = (
        spark.read.options(**{k: v for k, v in CSV_OPTIONS.items() if k != "emptyValue"})
        .option("multiLine", "true")
        .option("recursiveFileLookup", "false")
        .csv(path)
    )
    return raw.groupBy("entity", F.col("window").cast("string").alias("window")).agg(F.count(F.lit(1)).alias("rows"))
