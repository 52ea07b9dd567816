"""Keep one row per key by an ordering: the closed-form deduplications.

``latest_by`` is a ``groupBy().agg(max_by(struct, order))``: it aggregates partially on
the map side, so a hot key is reduced before the shuffle instead of being sorted whole in
one task, unlike a ``row_number`` window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_by(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The row with the greatest ``order`` (compared as a struct, left to right) per key.

    The order must be total within a key (end it with a unique column such as
    ``arrival_seq``) so that the survivor is deterministic.
    """
    cols = df.columns
    order_struct = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)])
    return (
        df.groupBy(*keys)
        .agg(F.max_by(F.struct(*[F.col(c) for c in cols]), order_struct).alias("_r"))
        .select("_r.*")
    )


def first_by(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The row with the smallest ``order`` per key."""
    cols = df.columns
    order_struct = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)])
    return (
        df.groupBy(*keys)
        .agg(F.min_by(F.struct(*[F.col(c) for c in cols]), order_struct).alias("_r"))
        .select("_r.*")
    )
