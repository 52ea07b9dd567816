"""Recall of the posting lists on vectors of very different lengths, made up for this test."""

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from freightlake.llm import posting_lists


def test_recall_with_most_lists_closed(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(200, 24))
    vectors = centres[rng.integers(0, 200, 50_000)] + 0.4 * rng.normal(size=(50_000, 24))
    vectors *= rng.lognormal(sigma=1, size=50_000)[:, None]
    table = spark.createDataFrame(pd.DataFrame({"vec_id": range(50_000), "v": vectors.tolist()}), "vec_id long, v array<double>")
    found = posting_lists.approximate_top_k(table, F.col("vec_id") % 250 == 0, 10).toPandas()
    hits = 0
    for query in range(0, 50_000, 250):
        scores = vectors @ vectors[query]
        scores[query] = -np.inf
        hits += len(set(np.argsort(-scores)[:10]) & set(found.vec_id[found.query_id == query]))
    assert hits / (200 * 10) >= 0.9


def test_queries_open_few_lists():
    """Also where a few vectors are much longer than the others."""
    rng = np.random.default_rng(3)
    rows = rng.normal(size=(200, 24))[rng.integers(0, 200, 20_000)] + 0.4 * rng.normal(size=(20_000, 24))
    for lengths in (np.ones(20_000), rng.lognormal(sigma=1, size=20_000)):
        unit = posting_lists.directions(rows)
        centroids = posting_lists.Centroids.fit(unit, 280)
        owner, shell = np.argmax(unit @ centroids.points.T, axis=1), np.floor(np.log2(lengths)).astype(int)
        keys, of, held = np.unique(np.column_stack([owner, shell]), axis=0, return_inverse=True, return_counts=True)
        longest = np.zeros(len(keys))
        np.maximum.at(longest, of.ravel(), lengths)
        lists = posting_lists.Lists(centroids, *keys.T, held, longest)
        scored = [held[lists.opened(row, posting_lists.SEARCH_RATIO, 500)].sum() for row in unit[::400]]
        assert np.mean(scored) < 0.2 * len(rows)
