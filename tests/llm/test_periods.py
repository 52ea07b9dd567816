"""Periodic runs against a brute-force search, on words made up for these tests."""

import random

from freightlake.llm import periods


def brute_force(words):
    found = {}
    for period in range(1, len(words) // 3 + 1):
        equal = [a == b for a, b in zip(words, words[period:])] + [False]
        start = 0
        for at, same in enumerate(equal):
            if not same:
                if at - start + period >= max(24, 3 * period):
                    found.setdefault((start, at - start + period), period)
                start = at + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def made_up_texts(count, seed=5):
    rng = random.Random(seed)
    for _ in range(count):
        words = []
        for _ in range(rng.randint(0, 9)):
            part = [rng.choice(rng.choice(["ab", "abcdefgh"])) for _ in range(rng.randint(1, 12))]
            words += (part * 12)[: rng.randint(1, 90)]
        yield words


def test_runs_equal_brute_force():
    texts = list(made_up_texts(300))
    for together in (1, 7, 300):
        for first in range(0, len(texts), together):
            part = texts[first : first + together]
            for words, runs in zip(part, periods.runs_of(part), strict=True):
                assert sorted(map(tuple, runs.tolist())) == brute_force(words)


def test_small_steps_change_nothing(monkeypatch):
    texts = list(made_up_texts(40, seed=6))
    whole = periods.runs_of(texts)
    monkeypatch.setattr(periods, "PLACES_AT_ONCE", 50)
    assert all((a == b).all() for a, b in zip(whole, periods.runs_of(texts), strict=True))


def test_collapsed_texts_and_odd_rows(spark):
    texts = {
        1: "start " + "one two three " * 9 + "end",
        2: None,
        3: "",
        4: " \t\n",
        5: "a " * 23,
        6: "a\n" * 24,
        7: "so " * 200_000,
        8: "one  two three\x00 ▁",
    }
    rows = [(i, text, 7, "x") for i, text in texts.items()] + [(1, texts[1], 8, "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int, found string")
    got = docs.select("doc_id", periods.periodic_runs(docs["text"]).alias("f")).select("doc_id", "f.*").collect()
    found = {r.doc_id: r for r in got}
    assert len(got) == len(rows)
    assert found[1].collapsed == "start one two three end" and found[1].runs == [(1, 27, 3)]
    assert [found[i].collapsed for i in (2, 3, 4)] == ["", "", ""] and found[2].strongest is None
    assert found[5].runs == [] and found[5].collapsed == ("a " * 23).strip()
    assert found[6].collapsed == "a" and found[7].strongest == (0, 200_000, 1)
    assert found[8].collapsed == "one two three\x00 ▁"
    summary = {r.doc_id: r for r in periods.summarize_runs(docs).collect()}
    assert summary[1].exponent_milli == 9000 and summary[2].n_runs == 0 and summary[2].start is None
    assert periods.summarize_runs(docs.limit(0)).count() == 0
