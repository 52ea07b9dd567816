"""Approximate nearest neighbours with balanced posting lists.

Centroids fitted on a bounded sample stand for posting lists. They are linked into a graph
of neighbours that each task holds in memory and walks best-first. A vector goes into the
list of its nearest centroid and, near a boundary, into those hardly farther. A query opens
the lists whose distance is within a ratio of the nearest one, so an easy query opens few and
a hard one many, and always enough to fill its answer. Lists longer than a block are cut into
slices that are all searched, which keeps tasks even when one vector is very common.

Nearness is the inner product, so a long vector may be near to a query that points elsewhere. Each
centroid therefore has one list for every doubling of length, and a list's distance is that of the
best one's vectors with the same inner product: long vectors come nearer, short ones go farther.
"""

from __future__ import annotations

import heapq
import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlake.llm.common import any_order, landed, read_table
from freightlake.llm.vectors import BLOCK_ROWS, LEAST_BLOCKS, QUERY_ROWS, answers, best_of, matrix, top, usable
from freightlake.session import ship_package

#: Vectors that the centroids are fitted on, at most.
SAMPLE = 20_000
MOST_LISTS = 2048
#: How much farther than the nearest centroid a list may be to hold a vector, and to be searched.
STORE_RATIO, STORE_LISTS = 1.08, 4
SEARCH_RATIO = 1.5
#: Share of the nearest list's score that a list must promise: distances near a right angle tell little.
SEARCH_SHARE = 0.1
#: Centroids that a query looks at beyond the best one found, at least.
PATIENCE = 40
#: Vectors that the lists opened by a query hold together, at least.
LEAST_SCORED = 4096
#: More than there can be doublings between the shortest and the longest vector.
SHELLS = 4096
FOUND = "query_id long, vec_id long, score double"


def directions(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-300)


@dataclass
class Centroids:
    """Unit centroids, and for each the nearest others."""

    points: np.ndarray
    links: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, lists: int, rounds: int = 12, degree: int = 16) -> Centroids:
        """Spherical k-means in which crowded lists become less attractive."""
        rows = directions(sample)
        points = rows[np.linspace(0, len(rows) - 1, min(lists, len(rows))).astype(int)]
        crowding = np.zeros(len(points))
        for _ in range(rounds):
            owner = np.argmax(rows @ points.T - crowding, axis=1)
            sizes = np.bincount(owner, minlength=len(points))
            crowding = np.clip(crowding + 0.02 * (sizes * len(points) / len(rows) - 1), 0, 0.2)
            sums = np.zeros_like(points)
            np.add.at(sums, owner, rows)
            points = np.where((sizes > 0)[:, None], directions(sums), points)
        near = np.argsort(-(points @ points.T), axis=1, kind="stable")[:, 1 : degree + 1]
        # A ring through all centroids keeps the graph connected.
        ring = (np.arange(len(points)) + 1) % len(points)
        return cls(points, np.column_stack([near, ring]))

    def nearest_first(self, row: np.ndarray) -> Iterator[tuple[float, int]]:
        """(distance, centroid) in the order in which a best-first walk of the graph meets them."""
        seen = np.zeros(len(self.points), bool)
        seen[0] = True
        ahead = [(float(np.linalg.norm(self.points[0] - row)), 0)]
        while ahead:
            distance, at = heapq.heappop(ahead)
            yield distance, at
            new = self.links[at][~seen[self.links[at]]]
            seen[new] = True
            for away, i in zip(np.sqrt(((self.points[new] - row) ** 2).sum(1)).tolist(), new.tolist(), strict=True):
                heapq.heappush(ahead, (away, i))

    def close_to(self, row: np.ndarray, ratio: float) -> list[int]:
        """Centroids within ``ratio`` times the distance of the nearest one found, nearest first."""
        passed: list[tuple[float, int]] = []
        nearest, idle = math.inf, 0
        for distance, at in self.nearest_first(row):
            passed.append((distance, at))
            nearest, idle = (distance, 0) if distance < nearest else (nearest, idle + 1)
            if distance > ratio * nearest and idle > 8:
                break
        return [at for distance, at in sorted(passed) if distance <= ratio * nearest]


@dataclass
class Lists:
    """The posting lists: their centroids and shells of length, sizes and longest vectors."""

    centroids: Centroids
    at: np.ndarray
    shell: np.ndarray
    held: np.ndarray
    length: np.ndarray

    def __post_init__(self):
        order = np.argsort(self.at, kind="stable")
        ends = np.searchsorted(self.at[order], np.arange(len(self.centroids.points) + 1))
        self.of_centroid = [order[a:b] for a, b in itertools.pairwise(ends)]

    def opened(self, row: np.ndarray, ratio: float, least: int) -> np.ndarray:
        """Lists within ``ratio`` times the distance of the nearest one, and more until they hold
        ``least`` vectors, nearest first."""
        longest = self.length.max(initial=0)
        found: list[np.ndarray] = []
        best, scale, gathered, idle = -math.inf, 1.0, 0, 0
        for distance, centroid in self.centroids.nearest_first(row):
            cosine = 1 - distance**2 / 2
            lists = self.of_centroid[centroid]
            found.append(np.column_stack([self.length[lists] * cosine, lists]))
            gathered += self.held[lists].sum()
            idle += 1
            if len(lists) and (most := self.length[lists].max() * cosine) > best:
                best, scale, idle = most, self.length[lists].max(), 0
            # Not even the longest vectors would bring a list at this distance near enough.
            if idle > PATIENCE and gathered >= least and not self.near(longest * cosine, best, scale, ratio):
                break
        scores, lists = np.concatenate(found).T
        order = np.argsort(-scores, kind="stable")
        lists = lists[order].astype(np.int64)
        near = self.near(scores[order], best, scale, ratio)
        return lists[near | (np.cumsum(self.held[lists]) - self.held[lists] < least)]

    @staticmethod
    def near(score, best: float, scale: float, ratio: float):
        """Whether vectors of length ``scale`` with this score are hardly farther than with the ``best``."""
        apart, least = np.sqrt(np.maximum(0, 2 - 2 * score / scale)), math.sqrt(max(0, 2 - 2 * best / scale))
        return (apart <= ratio * least) & (score >= SEARCH_SHARE * best)


def posting_lists(vectors: DataFrame, centroids: Centroids) -> DataFrame:
    """(vec_id, v, length, centroid, shell): every vector, in each list that holds it."""

    @F.pandas_udf("array<int>")
    def close(batch: pd.Series) -> pd.Series:
        rows = directions(matrix(batch, centroids.points.shape[1]))
        return pd.Series([centroids.close_to(row, STORE_RATIO)[:STORE_LISTS] for row in rows], dtype=object)

    length = F.sqrt(F.aggregate("v", F.lit(0.0), lambda total, x: total + x * x))
    placed = vectors.select("vec_id", "v", length.alias("length"), F.explode(close("v")).alias("centroid"))
    # The small addition keeps rounded lengths of a power of two together.
    return placed.withColumn("shell", F.floor(F.log2("length") + 0.01).cast("int"))


def score_block(postings: pd.DataFrame, queries: pd.DataFrame, k: int) -> pd.DataFrame:
    """The best ``k`` of each query among the lists of this block that it opens."""
    found = []
    if len(postings) and len(queries):
        width = max(postings["v"].map(len).max(), queries["v"].map(len).max())
        rows, ids, lists = matrix(postings["v"], width), postings["vec_id"].to_numpy(), postings["list"].to_numpy()
        asked, names, opened = matrix(queries["v"], width), queries["vec_id"].to_numpy(), queries["lists"].tolist()
        enough = min(len(ids), STORE_LISTS * (k + 1))  # a vector may be in several lists, and the query in them too
        for first in range(0, len(asked), step := max(1, 2_000_000 // len(ids))):
            part = asked[first : first + step]
            is_open = np.zeros((len(part), lists.max() + 1), bool)
            for row, open_lists in zip(is_open, opened[first : first + step], strict=True):
                row[[i for i in open_lists if i < is_open.shape[1]]] = True
            rough = np.where(is_open[:, lists], part @ rows.T, -np.inf)
            least = np.partition(rough, -enough, axis=1)[:, -enough]
            for query_id, query, scores, bound in zip(names[first : first + step], part, rough, least, strict=True):
                bound = bound - 1e-9 * (1 + abs(bound)) if np.isfinite(bound) else np.finfo(float).min
                at = np.flatnonzero((scores >= bound) & (ids != query_id))
                at = at[np.unique(ids[at], return_index=True)[1]]
                # Summed row by row, so that equal vectors get equal scores wherever they lie.
                exact = (rows[at] * query).sum(1)
                best = top(exact, ids[at], k)
                found.append((query_id, ids[at][best], exact[best]))
    return answers(found, np.float64)


def approximate_top_k(vectors: DataFrame, is_query: Column, k: int = 20, search_ratio: float = SEARCH_RATIO) -> DataFrame:
    """(query_id, rank, vec_id, score) of the ``k`` nearest vectors found, by inner product.

    Every row of (vec_id, v) is indexed; every row but the query's own is a candidate. Scores
    use the vectors as they are. Zero vectors take no part, and an empty table gives an empty
    result.
    """
    ship_package(vectors.sparkSession)
    vectors = landed(vectors.filter(F.exists("v", lambda x: x != 0)), "index-vectors")
    total = vectors.count()
    sample = vectors.orderBy(any_order("vec_id"), "vec_id").limit(SAMPLE).select("v").toPandas()["v"]
    centroids = Centroids.fit(matrix(sample) if total else np.zeros((1, 1)), min(MOST_LISTS, max(16, 2 * math.isqrt(total))))

    postings = landed(posting_lists(vectors, centroids), "index-postings")
    # One row per list: as many as centroids times doublings of length.
    about = postings.groupBy("centroid", "shell").agg(F.count("*").alias("held"), F.max("length").alias("length"))
    about = about.orderBy("centroid", "shell").toPandas()
    index = Lists(centroids, *(about[c].to_numpy() for c in ("centroid", "shell", "held", "length")))
    slices = np.maximum(1, -(-index.held // BLOCK_ROWS))
    blocks = max(LEAST_BLOCKS, math.ceil(sum(slices) / 4))
    first = np.cumsum(slices) - slices

    @F.pandas_udf("array<struct<block: int, lists: array<int>>>")
    def opened(batch: pd.Series) -> pd.Series:
        """The blocks a query must visit, with the lists it opens there."""
        visits = []
        for row in directions(matrix(batch, centroids.points.shape[1])):
            by_block: dict[int, list[int]] = {}
            for at in index.opened(row, search_ratio, max(LEAST_SCORED, STORE_LISTS * (k + 1))).tolist():
                for block in {int(first[at] + n) % blocks for n in range(slices[at])}:
                    by_block.setdefault(block, []).append(at)
            visits.append([{"block": b, "lists": x} for b, x in by_block.items()])
        return pd.Series(visits, dtype=object)

    queries = vectors.filter(is_query).withColumn("visit", F.explode(opened("v")))
    queries = landed(queries.select("vec_id", "v", "visit.block", "visit.lists"), "index-queries")
    # A block is copied once for every QUERY_ROWS queries that open it, and not at all without any.
    parts = queries.groupBy("block").agg(F.ceil(F.count("*") / QUERY_ROWS).cast("int").alias("parts"))
    queries = queries.join(parts, "block").withColumn("part", F.pmod(F.xxhash64("vec_id"), "parts").cast("int")).drop("parts")

    @F.pandas_udf("struct<list: int, block: int>")
    def home(ids: pd.Series, centroid: pd.Series, shell: pd.Series) -> pd.DataFrame:
        at = np.searchsorted(index.at * SHELLS + index.shell, centroid.to_numpy(np.int64) * SHELLS + shell.to_numpy())
        return pd.DataFrame({"list": at, "block": (first[at] + ids.to_numpy() % slices[at]) % blocks}).astype("int32")

    placed = postings.select("vec_id", "v", home(F.xxhash64("vec_id"), "centroid", "shell").alias("home")).select("vec_id", "v", "home.*")
    placed = placed.join(parts, "block").select("*", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))

    def find(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        return score_block(left, right, k)

    found = placed.groupBy("block", "part").cogroup(queries.groupBy("block", "part")).applyInPandas(find, FOUND)
    return best_of(found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score")), k)


def search_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The twenty nearest vectors found for every twentieth vector."""
    return approximate_top_k(usable(read_table(spark, base_dir, "embeddings")), F.col("vec_id") % 20 == 0)
