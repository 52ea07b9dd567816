"""Content hashes with explicit NULL and empty sentinels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from freightlake.functions.text import col_

NULL_TOKEN = "<null>"
EMPTY_TOKEN = "<empty>"


def token(c, empty_token: bool = False) -> Column:
    """Text form of a value for hashing: NULL is ``<null>``; optionally empty text is ``<empty>``."""
    s = col_(c).cast("string")
    if empty_token:
        s = F.when(s == F.lit(""), F.lit(EMPTY_TOKEN)).otherwise(s)
    return F.coalesce(s, F.lit(NULL_TOKEN))


def sha_fields(*cols, empty_token: bool = False) -> Column:
    """Lower-case hex SHA-256 of the values joined by '|'."""
    return F.sha2(F.concat_ws("|", *[token(c, empty_token) for c in cols]), 256)


def hex_prefix_value(hex_col, digits: int = 15) -> Column:
    """Integer value of the first ``digits`` hex digits (fits a long for up to 15 digits)."""
    return F.conv(F.substring(col_(hex_col), 1, digits), 16, 10).cast("decimal(38,0)")
