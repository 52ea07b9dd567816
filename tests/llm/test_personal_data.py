"""Personal data of texts made up for these tests; no address or number in them is real."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from freightlake.llm import personal_data

#: The patterns as plain regular expressions, with the check of each kind.
PLAIN = [
    (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m, digits: True),
    (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m, digits: all(int(x) < 256 for x in m.split("."))),
    (r"[0-9]([\x20-]?[0-9])+", lambda m, digits: 12 <= len(digits) <= 19 and luhn_sum(digits) % 10 == 0),
    (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m, digits: 9 <= len(digits) <= 15),
]
#: Forms that no pattern has, each with the kind it should be found as.
HIDDEN = {
    "843-555-4223": "phone",
    "(843) 555-4223": "phone",
    "843.555.4223": "phone",
    "0018435554223": "phone",
    "4111.1111.1111.1111": "card",
    "4111/1111/1111/1111": "card",
    "ann.12@mail7": "email",
}


def luhn_sum(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits)))


def test_patterns_equal_plain_expressions():
    rng = random.Random(1)
    parts = ["a", "b.", "@", "@", "1", "12", "0", "255", ".", ".", "+", "-", " ", "(", ")", "4111111111111111", "é", "%"]
    for _ in range(5000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 25)))
        want = sorted(
            (m.start(), kind, m.end())
            for kind, (pattern, fits) in enumerate(PLAIN)
            for m in re.finditer(pattern, text)
            if fits(m[0], re.sub("[^0-9]", "", m[0]))
        )
        assert sorted((start, kind, end) for start, kind, end, valid in personal_data.matches(text) if valid) == want, text


def corpus():
    """Words with everyday numbers, and in each third text one thing that a pattern finds."""
    rng = random.Random(2)
    words = "the of and to in is was for on with by from at this order ship goods late call write".split()

    def card():
        start = "4" + "".join(rng.choices("0123456789", k=14))
        return next(start + d for d in "0123456789" if luhn_sum(start + d) % 10 == 0)

    def private():
        digits = "".join(rng.choices("0123456789", k=10))
        phone = f"+1 ({digits[:3]}) {digits[3:6]}-{digits[6:]}"
        address = ".".join(str(rng.randint(1, 255)) for _ in range(4))
        return rng.choice([phone, card(), address, f"{rng.choice(words)}.{rng.randint(10, 99)}@mail{rng.randint(0, 9)}.example.com"])

    for i in range(900):
        text = rng.choices([*words, str(rng.randint(1, 3000)), f"{rng.randint(1, 28)}/{rng.randint(1, 12)}"], k=30)
        yield i, " ".join([*text[:15], *([private()] * (i % 3 == 0)), *text[15:]])


@pytest.fixture(scope="module")
def field(spark):
    return personal_data.train(spark.createDataFrame(list(corpus()), "doc_id long, text string"))


def found(text, field):
    return [(text[s:e], kind) for s, e, kind in next(personal_data.find_spans([text], field))]


def test_field_finds_forms_without_a_pattern(field):
    caught = [kind == "likely_" + want for hidden, want in HIDDEN.items() for _, kind in found(f"goods late call {hidden} or write", field)]
    assert sum(caught) >= len(HIDDEN) - 1
    plain = "in 2024 the 12 ships of 5/6 were late by 10:30 and 3,500 goods cost 45.00 to 60.00 on 2024-05-06"
    assert found(plain, field) == []


def test_repeated_words_agree(field):
    text = "call +1 (843) 555-4223 for goods " + "late order " * 50 + "and then 555-4223 was late"
    assert found(text, field) == [("+1 (843) 555-4223", "phone"), ("555-4223", "likely_phone")]


def test_messages_are_exact_on_a_chain():
    """On a graph without loops, beliefs are the exact shares."""
    import itertools

    import numpy as np

    rng = np.random.default_rng(3)
    scores, shared = rng.normal(size=(4, 3)), rng.normal(size=(2, 3, 3))
    links = np.array([(0, 1, 0), (1, 2, 1), (2, 3, 0)])
    exact, pairs = np.zeros((4, 3)), np.zeros((3, 3, 3))
    for labels in itertools.product(range(3), repeat=4):
        share = np.exp(sum(scores[i, y] for i, y in enumerate(labels)) + sum(shared[k, labels[a], labels[b]] for a, b, k in links))
        for i, y in enumerate(labels):
            exact[i, y] += share
        for n, (a, b, _) in enumerate(links):
            pairs[n, labels[a], labels[b]] += share
    single, double = personal_data.pass_messages(scores, links, shared, rounds=60)
    assert np.allclose(personal_data.shares(single), exact / exact.sum(1, keepdims=True))
    assert np.allclose(personal_data.shares(double), pairs / pairs.sum((1, 2), keepdims=True))


def test_odd_rows(spark, field):
    long = "word " * 40_000 + "a@b.example " + "7" * 50_000 + "@" * 1000
    texts = [None, "", " \n", "@", "+", "a@b.c", "a@b.c", long, "é🙂 a@b.c"]
    docs = spark.createDataFrame([(i, t, 7, "x") for i, t in enumerate(texts)], "doc_id long, text string, spans int, kind string")
    got = {r.doc_id: r.spans for r in docs.select("doc_id", personal_data.personal_data(F.col("text"), field).alias("spans")).collect()}
    assert [got[i] for i in range(5)] == [[]] * 5
    assert got[5] == got[6] == [("email", 0, 5)] and got[8] == [("email", 3, 8)]
    assert got[7][0] == ("email", 200_000, 200_011)
    nothing = personal_data.train(docs.limit(0))
    assert next(personal_data.find_spans(["call 843-555-4223 or a@b.c"], nothing)) == [(21, 26, "email")]


def test_counts_and_digests_of_a_table(spark, tmp_path):
    rows = [*corpus(), (-1, None), (-2, "a@b.c 1.2.3.4 a@b.c")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    got = {r.doc_id: r for r in personal_data.scan_documents(spark, str(tmp_path)).collect()}
    assert len(got) == len(rows)
    for doc_id, text in rows:
        spans = [
            (m.start(), kind, m.end())
            for kind, (pattern, fits) in enumerate(PLAIN)
            for m in re.finditer(pattern, text or "")
            if fits(m[0], re.sub("[^0-9]", "", m[0]))
        ]
        written = [f"{personal_data.KINDS[kind]}:{start}:{end}" for start, kind, end in sorted(spans)]
        row = got[doc_id]
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [sum(s[1] == kind for s in spans) for kind in range(4)]
        assert row.base_sha256 == hashlib.sha256(",".join(written).encode()).hexdigest()
        assert set(written) <= set(row.spans.split(",") if row.spans else [])
