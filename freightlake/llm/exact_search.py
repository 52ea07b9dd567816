"""Exact top-k search by inner product with a table of pivot distances.

The distances of every vector to the same few pivots are computed once. For a query and a
candidate, the largest difference between their distances to a pivot bounds their own
distance from below, and so their inner product from above. Candidates are scored in the
order of that bound, and the search ends when the bound of the next one is under the k-th
best score: nothing that follows can enter the result.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlake.llm.common import any_order, landed, read_table
from freightlake.llm.vectors import answers, best_of, matrix, search_blocks, top, usable
from freightlake.session import ship_package

PIVOTS = 48
FOUND = "query_id long, vec_id long, score long"


def with_pivot_distances(vectors: DataFrame, pivots: int = PIVOTS) -> DataFrame:
    """``vectors`` with ``far``: their distances to a fixed choice of at most ``pivots`` of them."""
    chosen = [row["v"] for row in vectors.orderBy(any_order("vec_id"), "vec_id").limit(pivots).collect()]
    width = max(map(len, chosen), default=1)
    points = matrix(pd.Series(chosen, dtype=object), width)

    @F.pandas_udf("array<double>")
    def distances(batch: pd.Series) -> pd.Series:
        rows = matrix(batch, max(width, batch.map(len).max()))
        padded = np.pad(points, ((0, 0), (0, rows.shape[1] - width)))
        return pd.Series(list(np.stack([np.sqrt(((rows - p) ** 2).sum(1)) for p in padded], axis=1)))

    return vectors.withColumn("far", distances("v"))


def exact_products(rows: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Integer inner products, exact also where doubles would round."""
    if np.abs(rows).max(initial=0) * np.abs(query).max(initial=0) * len(query) < 2**53:
        return (rows @ query).astype(np.int64)
    exact = [sum(int(a) * int(b) for a, b in zip(row, query, strict=True)) for row in rows]
    return np.array([max(-(2**63), min(2**63 - 1, x)) for x in exact], np.int64)


def nearest(candidates: pd.DataFrame, queries: pd.DataFrame, k: int) -> pd.DataFrame:
    found = []
    if len(candidates) and len(queries):
        width = max(candidates["v"].map(len).max(), queries["v"].map(len).max())
        rows, asked = matrix(candidates["v"], width), matrix(queries["v"], width)
        table, far = matrix(candidates["far"]).T.copy(), matrix(queries["far"])
        ids, norms = candidates["vec_id"].to_numpy(), (rows**2).sum(1)
        for query_id, query, distances in zip(queries["vec_id"], asked, far, strict=True):
            apart = np.abs(table - distances[:, None]).max(0)
            total = norms + query @ query
            bound = (total - apart**2) / 2 + 1e-9 * total + 1  # the last terms cover rounding
            bound[ids == query_id] = -np.inf
            order = np.argsort(-bound, kind="stable")[: len(ids) - np.count_nonzero(ids == query_id)]
            best, scores, done, step = np.empty(0, np.int64), np.empty(0, np.int64), 0, 16 * k
            while done < len(order) and (len(best) < k or bound[order[done]] >= scores[-1]):
                new = order[done : done + step]
                done += len(new)
                best, scores = np.append(best, ids[new]), np.append(scores, exact_products(rows[new], query))
                kept = top(scores, best, k)
                best, scores = best[kept], scores[kept]
            found.append((query_id, best, scores))
    return answers(found, np.int64)


def exact_top_k(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """(query_id, rank, vec_id, score) of the ``k`` highest integer inner products.

    ``vectors`` has (vec_id, v) with whole numbers in ``v``; every row but the query's own is
    a candidate. A query with fewer candidates returns them all; an empty table nothing.
    Scores beyond the range of long stop at its ends.
    """
    ship_package(vectors.sparkSession)
    table = landed(with_pivot_distances(landed(vectors, "search-vectors")), "search-pivots")
    return best_of(search_blocks(table, table.filter(is_query), partial(nearest, k=k), FOUND), k)


def search_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten vectors with the highest integer scores for every hundredth vector."""
    scaled = F.transform("v", lambda x: F.floor(x * 1024).cast("double"))
    vectors = usable(read_table(spark, base_dir, "embeddings")).select("vec_id", scaled.alias("v"))
    return exact_top_k(vectors, F.col("vec_id") % 100 == 0)
