"""What both vector searches share: usable vectors, and queries that meet candidates in blocks."""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 8192
QUERY_ROWS = 1024
#: Blocks at least, so that small tables use the cluster too.
LEAST_BLOCKS = 32


def usable(vectors: DataFrame) -> DataFrame:
    """(vec_id, v) of the vectors that take part, in double precision.

    Left out are NULL ids, and vectors that are NULL, empty or hold NULL, NaN or infinite
    components. An id that occurs again counts once, with its smallest vector.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return (
        vectors.filter(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & finite)
        .groupBy("vec_id")
        .agg(F.min(F.col("embedding").cast("array<double>")).alias("v"))
    )


def matrix(vectors: pd.Series, width: int | None = None) -> np.ndarray:
    """One row per vector; shorter vectors end in zeros."""
    width = width or max(map(len, vectors), default=0)
    if all(len(v) == width for v in vectors):
        return np.array(vectors.tolist(), np.float64).reshape(-1, width)
    return np.array([np.pad(v[:width], (0, width - min(width, len(v)))) for v in vectors], np.float64).reshape(-1, width)


def block_of(vec_id: str, blocks: int) -> Column:
    return F.pmod(F.xxhash64(vec_id), F.lit(blocks)).cast("int")


def search_blocks(candidates: DataFrame, queries: DataFrame, find: Callable, schema: str) -> DataFrame:
    """``find(candidates, queries)`` for each block of candidates and each block of queries.

    Both sides are cut by a hash of ``vec_id`` into blocks of bounded size, and each pair of
    blocks is a task's group: neither side is ever held as a whole.
    """
    blocks = max(LEAST_BLOCKS, math.ceil(candidates.count() / BLOCK_ROWS))
    parts = max(1, math.ceil(queries.count() / QUERY_ROWS))
    left = candidates.withColumn("block", block_of("vec_id", blocks)).withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    right = queries.withColumn("part", block_of("vec_id", parts)).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    return left.groupBy("block", "part").cogroup(right.groupBy("block", "part")).applyInPandas(find, schema)


def best_of(found: DataFrame, k: int) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` highest scores of each query, ties to the smaller vec_id."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def answers(found: list[tuple[int, np.ndarray, np.ndarray]], kind: type) -> pd.DataFrame:
    """(query_id, vec_id, score) rows from (query, ids, scores)."""
    queries, ids, scores = zip(*found, strict=True) if found else ((), (), ())
    return pd.DataFrame(
        {
            "query_id": np.repeat(np.array(queries, np.int64), [len(x) for x in ids]),
            "vec_id": np.concatenate([np.empty(0, np.int64), *ids]),
            "score": np.concatenate([np.empty(0, kind), *scores]),
        }
    )


def top(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores, ties to the smaller id."""
    if len(scores) > k:
        near = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
    else:
        near = np.arange(len(scores))
    return near[np.lexsort((ids[near], -scores[near]))][:k]
