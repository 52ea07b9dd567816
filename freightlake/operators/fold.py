"""Ordered per-key folds that stream through sorted partitions.

Some merge rules are sequential: each arrival is tested against the row stored before
it, and the test can move the stored row backwards (a terminal status beats a newer open
one, a carried-forward date changes freshness).  Such a fold has no associative form, so
we use the secondary-sort pattern: hash-partition by key, sort each partition by key and
order columns (Spark's external sort spills as needed), then walk the rows of each
partition once in Arrow batches, keeping O(1) state for the current key.  No key's rows
are ever gathered in memory at once, unlike ``applyInPandas``.

Callers pass compact numeric columns (instants as epoch microseconds, flags, ids) and join
the surviving arrival back to the full rows on the JVM side.  Keys that arrived only once
need no fold: with ``single`` their output is computed on the JVM, and only keys with
several arrivals reach Python.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.window import Window

from freightlake.session import ship_package

Row = dict[str, Any]

_NO_KEY = object()


def _records(pdf: pd.DataFrame) -> list[Row]:
    return pdf.astype(object).where(pdf.notna(), None).to_dict("records")


def ordered_fold(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    step: Callable[[Row | None, Row], Row],
    finish: Callable[[Row], Row | list[Row] | None],
    schema: StructType,
    single: Callable[[DataFrame], DataFrame] | None = None,
    partitioned: bool = False,
) -> DataFrame:
    """Fold ``step`` over each key's rows in ``order``; ``finish`` turns the final state
    into zero, one or several output rows matching ``schema``.

    ``single``, when given, maps the rows of keys with exactly one arrival to their output
    rows (``finish(step(None, row))``) with Spark expressions.  ``partitioned`` says the
    rows are already hash-partitioned by ``keys`` (for instance by the caller's own
    shuffle of the full rows), so no shuffle is added here."""
    names = [f.name for f in schema.fields]

    def emit(out: list[Row], state: Row) -> None:
        res = finish(state)
        if res is None:
            return
        if isinstance(res, list):
            out.extend(res)
        else:
            out.append(res)

    def run(batches):
        current = _NO_KEY
        state = None
        for pdf in batches:
            out: list[Row] = []
            for rec in _records(pdf):
                k = tuple(rec[c] for c in keys)
                if k != current:
                    if current is not _NO_KEY:
                        emit(out, state)
                    current, state = k, None
                state = step(state, rec)
            if out:
                yield pd.DataFrame(out, columns=names)
        if current is not _NO_KEY:
            out = []
            emit(out, state)
            if out:
                yield pd.DataFrame(out, columns=names)

    ship_package(df.sparkSession)
    clustered = df if partitioned else df.repartition(*[F.col(k) for k in keys])
    if single is None:
        return clustered.sortWithinPartitions(*keys, *order).mapInPandas(run, schema)
    # one sort by (keys, order) serves both the arrival count and the fold's order
    every = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    counted = clustered.withColumn("_arrivals", F.count(F.lit(1)).over(every))
    once = single(counted.where(F.col("_arrivals") == 1).drop("_arrivals")).select(*names)
    several = (
        counted.where(F.col("_arrivals") > 1)
        .drop("_arrivals")
        .sortWithinPartitions(*keys, *order)
        .mapInPandas(run, schema)
    )
    return once.unionByName(several)


def join_survivors(rows: DataFrame, survivors: DataFrame, keys: Sequence[str], match: Sequence[str]) -> DataFrame:
    """Full rows that survived a fold, with the fold's other output columns added.

    The join key is ``keys`` alone; the numeric ``match`` columns (the surviving arrival)
    are compared as a residual condition, so rows already hash-partitioned by ``keys`` are
    not shuffled again; only the compact survivors move.
    """
    s = survivors.select(*[F.col(c).alias(f"_s_{c}") for c in survivors.columns])
    cond = None
    for k in keys:
        c = rows[k] == s[f"_s_{k}"]
        cond = c if cond is None else cond & c
    for m in match:
        cond = cond & ((rows[m] - s[f"_s_{m}"]) == 0)
    extra = [c for c in survivors.columns if c not in keys and c not in match]
    return rows.join(s, cond, "inner").select(*rows.columns, *[F.col(f"_s_{c}").alias(c) for c in extra])


def project_to(schema: StructType) -> Callable[[DataFrame], DataFrame]:
    """A ``single`` for folds whose one-row result is the row itself: keep the schema's
    columns, cast to its types."""
    return lambda d: d.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def ge(a, b) -> bool:
    """``a >= b`` where NULL compares false."""
    return a is not None and b is not None and a >= b


def first_present(*vals):
    for v in vals:
        if v is not None:
            return v
    return None
