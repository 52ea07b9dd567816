"""Score texts with a subword unigram model that sums over all segmentations.

The pieces of an existing vocabulary get probabilities from the corpus. A text's probability
is the sum over every way to cut it into pieces, computed by a forward recursion in log space.
Pieces do not cross blanks, so a text's lattice is a chain of its words' lattices, and a word
is summed once for the whole corpus.

Beside it stands a plain word model with add-one smoothing. The table of words grows with the
corpus and is joined, not broadcast. Frequent words, which hold most of the text and would
crowd single tasks of that join, are the exception: those with at least one in
``FREQUENT_WORDS`` tokens, which can't be more than that many, go to every task, and only the
other words are shuffled.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from freightlake.llm.common import fold_of, landed, prepare_workers, read_table
from freightlake.llm.pieces import MARKER, default_model

FREQUENT_WORDS = 200_000
WORDS_AT_ONCE = 150_000

ROW = pa.schema(
    [
        ("words", pa.int64()),
        ("known", pa.int64()),
        ("base", pa.float64()),
        ("score", pa.float64()),
        ("rare", pa.list_(pa.struct([("word", pa.string()), ("n", pa.int64())]))),
    ]
)


def text_words(text: bytes | None) -> list[bytes]:
    """Words between ASCII white space, with A-Z in lower case."""
    return (text or b"").lower().split()


def count_words(docs: DataFrame, learn: Column) -> DataFrame:
    """(word, n): every word of ``docs``, and how often texts with ``learn`` hold it.

    Each task adds up what it reads before the shuffle.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[bytes] = Counter()

        def flush() -> pa.RecordBatch:
            words, numbers = pa.array(list(seen), pa.binary()).cast(pa.string()), pa.array(list(seen.values()), pa.int64())
            seen.clear()
            return pa.RecordBatch.from_arrays([words, numbers], ["word", "n"])

        for batch in batches:
            for text, learned in zip(batch.column("text"), batch.column("learn").to_pylist(), strict=True):
                words = text_words(text.as_py())
                seen.update(words if learned else dict.fromkeys(words, 0))
                if len(seen) > WORDS_AT_ONCE:
                    yield flush()
        yield flush()

    texts = docs.select(F.col("text").cast("binary").alias("text"), learn.alias("learn"))
    return texts.mapInArrow(counted, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


class Lattice:
    """Probabilities of marked words under a unigram model of pieces."""

    def __init__(self, pieces: dict[str, float], unseen_byte: float):
        self.pieces, self.unseen_byte = pieces, unseen_byte
        self.longest = max(map(len, pieces), default=1)

    def sum_paths(self, text: str) -> float:
        """Natural log of the summed probability of all segmentations of a marked text.

        A character that is no piece is spelled in bytes.
        """
        pieces, longest = self.pieces, self.longest
        forward = [0.0]
        for end in range(1, len(text) + 1):
            paths = []
            for start in range(max(0, end - longest), end):
                weight = pieces.get(text[start:end])
                if weight is not None:
                    paths.append(forward[start] + weight)
            if len(paths) == 1:
                forward.append(paths[0])
            elif paths:
                most = max(paths)
                forward.append(most + math.log(sum([math.exp(p - most) for p in paths])))
            else:
                forward.append(forward[end - 1] + self.unseen_byte * len(text[end - 1].encode()))
        return forward[-1]


def piece_weights(words: DataFrame, texts: int, model: str) -> tuple[dict[str, float], float, float]:
    """Natural-log weights of the vocabulary's pieces, of a byte, and of the end of a text.

    ``words`` are (word, n) counts. Each distinct word is segmented once; one is added to
    every piece. The result has one entry per piece of the vocabulary.
    """
    content = Path(model).read_bytes()

    def segmented(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library = SentencePieceProcessor(model_proto=content)
        seen: Counter[int] = Counter()
        for batch in batches:
            for ids, n in zip(library.encode(batch.column("word").to_pylist()), batch.column("n").to_pylist(), strict=True):
                for i in ids:
                    seen[i] += n
        yield pa.RecordBatch.from_arrays([pa.array(list(seen), pa.int32()), pa.array(list(seen.values()), pa.int64())], ["piece", "n"])

    counts = {r["piece"]: r["n"] for r in words.mapInArrow(segmented, "piece int, n long").groupBy("piece").agg(F.sum("n").alias("n")).collect()}
    library = SentencePieceProcessor(model_proto=content)
    size = library.get_piece_size()
    total = math.log(sum(counts.values()) + texts + size + 1)
    ordinary = [i for i in range(size) if not (library.is_control(i) or library.is_unknown(i) or library.is_byte(i))]
    in_bytes = sum(n for i, n in counts.items() if library.is_byte(i))
    return (
        {library.id_to_piece(i): math.log(counts.get(i, 0) + 1) - total for i in ordinary},
        math.log(in_bytes / 256 + 1) - total,
        math.log(texts + 1) - total,
    )


def word_table(words: DataFrame, lattice: Lattice) -> DataFrame:
    """(word, n) counts with ``log_p``, the log10 probability of the word's pieces."""

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = [lattice.sum_paths(MARKER + word) / math.log(10) for word in batch.column("word").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(paths, pa.float64())], ["word", "n", "log_p"])

    return words.mapInArrow(summed, "word string, n long, log_p double")


def score_texts(docs: DataFrame, learn: Column, model: str | None = None) -> DataFrame:
    """(doc_id, n_tokens, n_known, train_tokens, base_score, score) for every row of ``docs``.

    Scores are log10 probabilities under models of the rows with ``learn``. Tokens are words
    and one end for each text; a NULL or empty text is its end alone. Where nothing was
    learned, all words are equally unknown.
    """
    prepare_workers(docs.sparkSession)
    counts = landed(count_words(docs, learn), "word-counts")
    texts = docs.filter(learn).count()
    distinct, total = counts.filter("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    pieces, unseen_byte, end = piece_weights(counts.filter("n > 0"), texts, model or default_model())
    table = landed(word_table(counts, Lattice(pieces, unseen_byte)), "word-table")
    often = table.filter(F.col("n") * FREQUENT_WORDS >= max(total, 1)).collect()
    frequent = {r["word"].encode(): (r["n"], math.log10(r["n"] + 1), r["log_p"]) for r in often}

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                words = Counter(text_words(text.as_py()))
                known, base, score, rare = 0, 0.0, end / math.log(10), []
                for word, n in words.items():
                    if found := frequent.get(word):
                        known += n
                        base += n * found[1]
                        score += n * found[2]
                    else:
                        rare.append((word.decode(), n))
                rows.append({"words": words.total(), "known": known, "base": base, "score": score, "rare": rare})
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *pa.RecordBatch.from_pylist(rows, ROW).columns], ["doc_id", *ROW.names])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    first = docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
        scored, f"doc_id {id_type}, words long, known long, base double, score double, rare array<struct<word: string, n: long>>"
    )
    first = landed(first.withColumn("line", F.monotonically_increasing_id()), "word-scores")
    rest = (
        first.select("line", F.explode("rare").alias("rare"))
        .select("line", "rare.word", F.col("rare.n").alias("times"))
        .join(table, "word")
        .groupBy("line")
        .agg(
            F.sum(F.when(F.col("n") > 0, F.col("times")).otherwise(0)).alias("more"),
            F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("more_base"),
            F.sum(F.col("times") * F.col("log_p")).alias("more_score"),
        )
    )
    tokens = F.col("words") + 1
    spread = math.log10(total + texts + distinct + (texts > 0) + 1)
    return first.join(rest, "line", "left").select(
        "doc_id",
        tokens.alias("n_tokens"),
        (F.col("known") + F.coalesce("more", F.lit(0)) + int(texts > 0)).alias("n_known"),
        F.lit(total + texts).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("more_base", F.lit(0.0)) + math.log10(texts + 1) - tokens * spread).alias("base_score"),
        (F.col("score") + F.coalesce("more_score", F.lit(0.0))).alias("score"),
    )


def score_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log probabilities of every document, learned from six sevenths of them."""
    docs = read_table(spark, base_dir, "documents")
    held_out = fold_of(F.col("doc_id"), 7) == 2
    scores = score_texts(docs, ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
