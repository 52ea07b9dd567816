"""Toxicity of documents and their offending sentences, by multiple-instance learning.

Labels say which documents are toxic, not which sentences. Each sentence gets a logistic
score from its words, and a document is toxic unless all of its sentences are harmless
(noisy-or): ``1 - prod(1 - p)``. Training that product on document labels makes the weights
settle on the sentences that matter, so the same scores point them out.

Words count once a sentence, by themselves and by their runs of five characters, so that
inflected forms and compounds of a known word are recognised. Passages without blanks, as in
Chinese or Thai, are one word each and count with all their runs; what punctuation joins also
counts part by part.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlake.llm.common import any_order, fold_of, prepare_workers, read_table

#: Labelled documents that the classifier is fitted on, at most, of either label.
TRAINING_DOCUMENTS = 1500
FEATURES = 4096
SENTENCE_END = re.compile(r"[.!?]+\s+|\n+")
EDGES = ".,;:!?\"'()[]{}<>*#$%&"
#: Signs between words: those of ASCII, of typography, and of scripts without blanks.
PUNCTUATION = re.compile(
    r"[!-/:-@\[-`{-~¡«·»¿\u2010-\u2027\u2030-\u205e"
    r"\u3001-\u3003\u3008-\u3011\u3014-\u301f\u30fb\uff01-\uff0f\uff1a-\uff20\uff3b-\uff40\uff5b-\uff65]+"
)
KNOWN_WORDS = 100_000


def word_features(word: str) -> set[str]:
    word = word.strip(EDGES)
    features = set()
    for part in {word, *PUNCTUATION.split(word)} - {""}:
        marked = f"<{part}>"
        features.add(part)
        features.update([marked[i : i + 5] for i in range(len(marked) - 4)])
    return features


def sentences(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of each sentence or line that isn't empty."""
    start = 0
    for end in SENTENCE_END.finditer(text):
        if end.start() > start:
            yield start, end.end()
        start = end.end()
    if start < len(text):
        yield start, len(text)


@dataclass
class Model:
    """Weights of features; ``bias`` is the log-odds of a sentence without any."""

    weights: dict[str, float]
    bias: float

    def scorer(self):
        """Weight of a word, remembered for words seen before."""
        weights, known = self.weights, {}

        def weight(word: str) -> float:
            value = known.get(word)
            if value is None:
                if len(known) > KNOWN_WORDS:
                    known.clear()
                value = known[word] = sum(weights.get(f, 0.0) for f in word_features(word))
            return value

        return weight

    def score(self, text: str | None, weight) -> tuple[float, list[dict]]:
        """Probability that a text is toxic, and its sentences that are."""
        harmless, offending = 0.0, []
        text = (text or "").lower()
        for start, end in sentences(text):
            odds = self.bias + sum(map(weight, set(text[start:end].split())))
            harmless -= np.logaddexp(0.0, odds) if odds > -30 else np.exp(odds)
            if odds >= 0:
                offending.append({"start": start, "end": end})
        return float(-np.expm1(harmless)), offending


def choose_features(bags: list[list[list[str]]], toxic: np.ndarray) -> dict[str, int]:
    """The features whose share among toxic documents differs most from that among others."""
    counts: dict[str, list[int]] = {}
    for words, label in zip(bags, toxic, strict=True):
        for feature in set().union(*(word_features(w) for w in {w for sentence in words for w in sentence})):
            counts.setdefault(feature, [0, 0])[int(label)] += 1
    names = [f for f, (a, b) in counts.items() if a + b >= 4]
    seen = np.array([counts[f] for f in names], float).reshape(-1, 2)
    sizes = np.array([(~toxic).sum(), toxic.sum()], float)
    share, overall = seen / sizes, seen.sum(1) / sizes.sum()
    contrast = np.abs(share[:, 1] - share[:, 0]) / np.sqrt(overall * (1 - overall) * (1 / sizes).sum() + 1e-9)
    chosen = [i for i in np.argsort(-contrast, kind="stable")[:FEATURES] if contrast[i] > 3.5]
    return {names[i]: n for n, i in enumerate(chosen)}


def fit(texts: list[str], toxic: np.ndarray, steps: int = 400, rate: float = 0.1, decay: float = 1e-4) -> Model:
    """Gradient descent (Adam) on the noisy-or likelihood of the document labels."""
    if not toxic.any() or toxic.all():
        return Model({}, 20.0 if len(toxic) and toxic.all() else -20.0)
    bags = [[sorted(set(text[s:e].split())) for s, e in sentences(text)] for text in map(str.lower, texts)]
    features = choose_features(bags, toxic)
    document, entries = [], []
    for n, words in enumerate(bags):
        for sentence in words:
            found = [features[f] for w in sentence for f in word_features(w) if f in features]
            entries += [(len(document), f) for f in found]
            document.append(n)
    document = np.array(document, np.int64)
    sentence, feature = np.array(entries, np.int64).reshape(-1, 2).T
    weights = np.zeros(len(features) + 1)
    weights[-1] = -4.0
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        odds = weights[-1] + np.bincount(sentence, weights[feature], len(document))
        harm = np.bincount(document, np.logaddexp(0, odds), len(toxic))
        pull = np.where(toxic, -1 / np.expm1(np.maximum(harm, 1e-9)), 1.0)
        slope = pull[document] / (1 + np.exp(-odds))
        gradient = np.append(np.bincount(feature, slope[sentence], len(features)), slope.sum()) / len(toxic)
        gradient[:-1] += decay * weights[:-1]
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        weights -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return Model({f: float(weights[n]) for f, n in features.items()}, float(weights[-1]))


def train(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> Model:
    """A model from at most ``most`` toxic and ``most`` other documents of (doc_id, toxic) ``labels``."""
    order = any_order("doc_id")
    chosen = [
        labels.filter(F.col("toxic") == value).select("doc_id", "toxic").distinct().orderBy(order, "doc_id").limit(most) for value in (0, 1)
    ]
    # Two bounded lists of ids: small enough for every executor, so the texts stay where they are.
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen[0].unionAll(chosen[1])), "doc_id")
    rows = sorted(sample.select("doc_id", F.coalesce("text", F.lit("")), "toxic").toArrow().to_pylist(), key=lambda r: tuple(r.values()))
    return fit([list(r.values())[1] for r in rows], np.array([r["toxic"] == 1 for r in rows], bool))


def toxicity(text: Column, model: Model) -> Column:
    """struct(score, offending): the probability that a text is toxic, and where.

    Sentences that are toxic by themselves are listed by start and end in characters of the
    lower-cased text. A text without sentences (NULL, empty) scores 0.
    """

    @F.pandas_udf("struct<score: double, offending: array<struct<start: int, end: int>>>")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        weight = model.scorer()
        for texts in batches:
            yield pd.DataFrame([model.score(t, weight) for t in texts], columns=["score", "offending"])

    return scored(text)


def score_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document, by a model that a fifth of the documents had no part in."""
    prepare_workers(spark)
    docs, labels = read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels")
    held_out = fold_of(F.col("doc_id"), 5) == 0
    model = train(docs, labels.filter(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity(F.col("text"), model).alias("found"))
    return scored.select(
        "doc_id", "held_out", F.col("found.score").alias("score"), (F.col("found.score") >= 0.5).cast("int").alias("predicted"), "found.offending"
    )
