"""Joins whose left side often has no key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def left_join_keyed(left: DataFrame, right: DataFrame, key: str, spread_by: Sequence[str]) -> DataFrame:
    """Left join on ``key``; rows without one match nothing.

    Such rows would all meet in one task. They are spread by a hash of ``spread_by`` instead.
    """
    text = F.concat(F.lit("="), F.col(key).cast("string"))
    nowhere = F.pmod(F.xxhash64(*spread_by), F.lit(4096)).cast("string")
    named = left.withColumn("_match", F.coalesce(text, nowhere))
    return named.join(right.withColumn("_match", text).drop(key), "_match", "left").drop("_match")
