"""Hard negatives against a brute-force search, on vectors made up for these tests."""

import random

from pyspark.sql import functions as F

from freightlake.llm import negatives

ROWS = "vec_id long, label int, v array<double>, group int, part string, limit long"


def brute_force(rows):
    rows = {r[0]: r[:3] for r in sorted(rows, reverse=True)}.values()
    found = set()
    for anchor, label, v in rows:
        if anchor % 10:
            continue
        scored = sorted((-sum(int(a) * int(b) for a, b in zip(v, w)), i, other) for i, other, w in rows if i != anchor)
        for score, positive, _ in [s for s in scored if s[2] == label][:5]:
            fits = [s for s in scored if s[2] != label and -80 * score <= -100 * s[0] <= -100 * score][:5]
            found |= {(anchor, positive, rank, i, -score, -s) for rank, (s, i, _) in enumerate(fits, 1)}
    return found


def made_up_vectors(count):
    """One label holds most rows; some vectors are equal, zero, opposite or much longer."""
    rng = random.Random(4)
    shared = [[float(rng.randint(-9, 9)) for _ in range(6)] for _ in range(8)]
    for i in range(count):
        near = [x + rng.randint(-2, 2) for x in rng.choice(shared)]
        v = rng.choice([near, near, near, shared[0], [0.0] * 6, [x * 40 for x in near], [-x for x in near]])
        yield i, rng.choice([1, 1, 1, 2, 3]), v, 7, "x", 8


def test_negatives_equal_brute_force(spark, monkeypatch):
    rows = list(made_up_vectors(600))
    rows += [rows[20], (30, 9, [50.0] * 6, 7, "x", 8)]  # a repeated row and a repeated id
    vectors = spark.createDataFrame(rows, ROWS)
    want = brute_force(rows)
    got = negatives.mine_negatives(vectors, F.col("vec_id") % 10 == 0).collect()
    assert len(got) == len(want) > 500 and {tuple(r) for r in got} == want
    monkeypatch.setattr(negatives, "PART_ROWS", 3)
    monkeypatch.setattr(negatives, "BLOCK_ROWS", 50)
    monkeypatch.setattr(negatives, "SAMPLE", 20)
    assert {tuple(r) for r in negatives.mine_negatives(vectors, F.col("vec_id") % 10 == 0).collect()} == want


def test_no_anchor_and_no_row(spark):
    vectors = spark.createDataFrame([(1, 1, [1.0], 7, "x", 8), (2, 1, [2.0, 3.0], 7, "x", 8), (10, 2, [1.0], 7, "x", 8)], ROWS)
    assert negatives.mine_negatives(vectors, F.col("vec_id") < 0).count() == 0
    assert negatives.mine_negatives(vectors, F.col("vec_id") == 10).count() == 0
    assert negatives.mine_negatives(vectors.limit(0), F.col("vec_id") > 0).count() == 0
