"""Mine hard negatives: vectors of other labels that score almost as high as the positives.

Anchors are grouped by direction. No anchor u of a group scores a candidate c higher than
|u| |c| cos(t - r), where t is the angle from the group's centre to c and r the widest angle to a
member. So one list of candidates, sorted by |c| cos(t - r), serves the whole group: each member
walks it from the top and stops once the bound of the next entry rules out a better answer.

The same bound keeps most candidates from travelling: a candidate goes to a group only if it may
still matter to a member. For positives that is decided by scores on a bounded sample, for
negatives by the lowest score that the anchor's positives allow. Lists are cut into blocks by a
hash, so no task holds more than one block of a list.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freightlake.llm.common import any_order, landed
from freightlake.llm.exact_search import exact_products
from freightlake.llm.posting_lists import Centroids
from freightlake.llm.vectors import BLOCK_ROWS, block_of, matrix, top
from freightlake.session import ship_package

#: Anchors that the groups' centres are fitted on, and rows that first scores are taken from, at most.
SAMPLE = 4096
#: Anchors to a group, about, and groups at most.
GROUP_ROWS, MOST_GROUPS = 64, 1024
#: Anchors that one task holds, about: larger groups are cut into parts that walk the same list.
PART_ROWS = 2048
POSITIVES = NEGATIVES = 5
#: Hundredths of the positive's score that a negative must reach, and may not exceed.
LEAST_SHARE, MOST_SHARE = 80, 100
FIRST_STEP = 256


def angles(rows: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lengths of the rows, and their angle to each centre (a right one for zero vectors)."""
    lengths = np.linalg.norm(rows, axis=1)
    cosines = rows @ centres.T / np.maximum(lengths, 1e-300)[:, None]
    return lengths, np.arccos(np.clip(cosines, -1, 1))


@dataclass
class Groups:
    """Centres of the anchors' groups, the widest angle and greatest length of the members, the
    lowest score that still matters to one of them, and the parts that the members are cut into."""

    centres: np.ndarray
    width: np.ndarray
    length: np.ndarray
    limit: np.ndarray
    parts: np.ndarray

    @classmethod
    def of(cls, centres: np.ndarray, anchors: DataFrame) -> Groups:
        """From anchors with their place; collects one row per group."""
        about = cls(centres, *np.zeros((2, len(centres))), np.full(len(centres), np.inf), np.zeros(len(centres), np.int64))
        for at, *values, rows in anchors.groupBy("group").agg(F.max("apart"), F.max("length"), F.min("limit"), F.count("*")).collect():
            about.width[at], about.length[at], about.limit[at] = values
            about.parts[at] = math.ceil(rows / PART_ROWS)
        return about

    def bounds(self, rows: np.ndarray, groups: slice | int = slice(None)) -> np.ndarray:
        """Highest possible score of each row with a member of length one, by group."""
        lengths, apart = angles(rows, np.atleast_2d(self.centres[groups]))
        apart = np.maximum(0, apart - np.atleast_1d(self.width[groups]) - 1e-7)
        return lengths[:, None] * np.cos(apart)

    def wanted(self, rows: np.ndarray) -> np.ndarray:
        best = self.bounds(rows)
        return np.where(best > 0, best * self.length, 0) + 1 >= self.limit


def walk(pool: pd.DataFrame, rows: np.ndarray, bound: np.ndarray, anchor, floor: Callable) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the list's entries, read until ``floor(ids, scores)`` lies above the bound of the next."""
    ids, scores = np.empty(0, np.int64), np.empty(0, np.int64)
    done, step, size = 0, FIRST_STEP, float(np.linalg.norm(anchor))
    while done < len(rows) and bound[done] * size + 1 >= floor(ids, scores):
        ids = np.append(ids, pool[done : done + step])
        scores = np.append(scores, exact_products(rows[done : done + step], anchor))
        done, step = done + step, 2 * step
    return ids, scores


def kth(scores: np.ndarray, k: int) -> float:
    return np.partition(scores, -k)[-k] if len(scores) >= k else -math.inf


def lists_by_label(candidates: pd.DataFrame, anchors: pd.DataFrame, groups: Groups, same: bool):
    """For each label among the anchors: its anchors, and the sorted list of candidates with the
    ``same`` label or with another one."""
    if not len(candidates) or not len(anchors):
        return
    group, width = int(anchors["group"].iloc[0]), groups.centres.shape[1]
    rows, ids, labels = matrix(candidates["v"], width), candidates["vec_id"].to_numpy(), candidates["label"].to_numpy()
    bound = groups.bounds(rows, group)[:, 0]
    order = np.argsort(-bound, kind="stable")
    rows, ids, labels, bound = rows[order], ids[order], labels[order], bound[order]
    for label, members in anchors.groupby("label"):
        use = (labels == label) == same
        yield members, matrix(members["v"], width), ids[use], rows[use], bound[use]


def frame(found: list[tuple], columns: list[str]) -> pd.DataFrame:
    return pd.DataFrame(found, columns=columns).astype("int64")


def find_positives(candidates: pd.DataFrame, anchors: pd.DataFrame, groups: Groups, k: int) -> pd.DataFrame:
    found = []
    for members, asked, ids, rows, bound in lists_by_label(candidates, anchors, groups, same=True):
        for anchor_id, limit, anchor in zip(members["vec_id"], members["limit"], asked, strict=True):
            # The anchor is in its own list, so one more score is needed.
            near, scores = walk(ids, rows, bound, anchor, lambda _, s, limit=limit: max(limit, kth(s, k + 1)))
            near, scores = near[near != anchor_id], scores[near != anchor_id]
            found += [(anchor_id, near[i], scores[i]) for i in top(scores, near, k)]
    return frame(found, ["anchor_id", "positive_id", "positive_score"])


def find_negatives(candidates: pd.DataFrame, anchors: pd.DataFrame, groups: Groups, k: int) -> pd.DataFrame:
    found = []
    for members, asked, ids, rows, bound in lists_by_label(candidates, anchors, groups, same=False):
        for anchor_id, positives, anchor in zip(members["vec_id"], members["positives"], asked, strict=True):
            ranges = {p["score"]: (-(-LEAST_SHARE * p["score"] // 100), MOST_SHARE * p["score"] // 100) for p in positives}

            def floor(_, scores, ranges=ranges):
                return min(max(low, kth(scores[scores <= high], k)) if low <= high else math.inf for low, high in ranges.values())

            near, scores = walk(ids, rows, bound, anchor, floor)
            for p in positives:
                low, high = ranges[p["score"]]
                fits = np.flatnonzero((scores >= low) & (scores <= high))
                best = fits[top(scores[fits], near[fits], k)]
                found += [(anchor_id, p["id"], p["score"], near[i], scores[i]) for i in best]
    return frame(found, ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])


def meet(table: DataFrame, anchors: DataFrame, groups: Groups, blocks: int, find: Callable, schema: str) -> DataFrame:
    """``find(candidates, anchors)`` for each part of a group and each block of the candidates it may need."""
    ends = np.cumsum(groups.parts)

    @F.pandas_udf("array<int>")
    def wanted(batch: pd.Series) -> pd.Series:
        needed = np.repeat(groups.wanted(matrix(batch, groups.centres.shape[1])), groups.parts, axis=1)
        return pd.Series(list(map(np.flatnonzero, needed)), dtype=object)

    @F.pandas_udf("int")
    def part(group: pd.Series, spread: pd.Series) -> pd.Series:
        return (ends[group] - 1 - spread % groups.parts[group]).astype("int32")

    left = table.select("*", F.explode(wanted("v")).alias("part")).withColumn("block", block_of("vec_id", blocks))
    right = anchors.withColumn("part", part("group", F.xxhash64("vec_id"))).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    return left.groupBy("part", "block").cogroup(right.groupBy("part", "block")).applyInPandas(find, schema)


def first_of(found: DataFrame, keys: list[str], score: str, vec_id: str, k: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc(score), vec_id)
    return found.withColumn("rank", F.row_number().over(order).cast("int")).filter(F.col("rank") <= k)


def mine_negatives(vectors: DataFrame, is_anchor: Column) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    ``vectors`` has (vec_id, label, v) with whole numbers in ``v`` and no NULLs; scores are
    inner products, and ties go to the smaller id. An anchor's positives are the five highest
    other rows of its label. Each positive gets the five highest rows of other labels that
    score 80 to 100 hundredths of what it does, so none if its score is below zero. An id that
    occurs again counts once, with its smallest label and vector; an empty table gives an empty
    result.
    """
    ship_package(vectors.sparkSession)
    rows = vectors.groupBy("vec_id").agg(F.min(F.struct("label", "v")).alias("row"))
    table = landed(rows.select("vec_id", "row.label", "row.v"), "negative-vectors")
    blocks = max(8, math.ceil(table.count() / BLOCK_ROWS))
    asked = table.filter(is_anchor)
    sample = table.orderBy(any_order("vec_id"), "vec_id").limit(SAMPLE).toPandas()
    fitted = asked.orderBy(any_order("vec_id"), "vec_id").limit(SAMPLE).select("v").toPandas()["v"]
    width = table.agg(F.max(F.size("v"))).first()[0] or 1
    centres = np.zeros((1, width))
    if len(fitted):
        count = min(MOST_GROUPS, max(8, math.ceil(asked.count() / GROUP_ROWS)))
        centres = Centroids.fit(matrix(fitted, width), count).points
    rows, ids, labels = matrix(sample["v"], width), sample["vec_id"].to_numpy(), sample["label"].to_numpy()

    @F.pandas_udf("struct<group: int, apart: double, length: double, limit: double>")
    def placed(anchor: pd.Series, vec_id: pd.Series, label: pd.Series) -> pd.DataFrame:
        """The group of an anchor, and a score that its positives reach at least."""
        asked = matrix(anchor, width)
        lengths, apart = angles(asked, centres)
        limits = [
            kth(exact_products(rows[(labels == at) & (ids != me)], row).astype(float), POSITIVES)
            for row, me, at in zip(asked, vec_id, label, strict=True)
        ]
        return pd.DataFrame({"group": apart.argmin(1).astype("int32"), "apart": apart.min(1), "length": lengths, "limit": limits})

    anchors = landed(asked.select("*", placed("v", "vec_id", "label").alias("place")).select("vec_id", "label", "v", "place.*"), "anchors")

    near = Groups.of(centres, anchors)
    positives = meet(
        table, anchors, near, blocks, lambda c, a: find_positives(c, a, near, POSITIVES), "anchor_id long, positive_id long, positive_score long"
    )
    best = first_of(positives, ["anchor_id"], "positive_score", "positive_id", POSITIVES)
    pair = F.struct(F.col("positive_id").alias("id"), F.col("positive_score").alias("score"))
    found = best.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(pair).alias("positives"))
    lowest = F.array_min("positives.score") * (LEAST_SHARE / 100)
    mining = landed(anchors.drop("limit").join(found, "vec_id").withColumn("limit", lowest), "anchor-positives")

    hard = Groups.of(centres, mining)
    schema = "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long"
    negatives = meet(table, mining, hard, blocks, lambda c, a: find_negatives(c, a, hard, NEGATIVES), schema)
    ranked = first_of(negatives, ["anchor_id", "positive_id"], "negative_score", "negative_id", NEGATIVES)
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
