"""Remove repeated passages by windows of three consecutive sentences.

Texts are cut at line breaks and at the ends of sentences, so that a passage is found wherever
it stands in a line. Every window of three sentences is hashed. A window found more than once in
the corpus keeps its first occurrence, by document and position; the sentences that later ones
cover are removed. Windows overlap, so a repeated passage goes as a whole, while a single
sentence that many documents share stays. A text of fewer than three sentences is one window, so
that only copies of it as a whole go. Where a passage repeats itself, its later turns go,
even if they overlap the first.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from hashlib import blake2b

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlake.llm.common import landed, prepare_workers, read_table

WINDOW = 3
#: Full stops of scripts that put no blank after them, or have signs of their own.
WIDE_STOPS = b"|".join(stop.encode() for stop in "。！？｡।؟۔")
#: The end of a sentence with the blanks after it. Initials and numbers of one digit end none.
SENTENCE_END = re.compile(rb"(?:[.!?](?<=[^\s.!?][^\s.!?].)[.!?\"')\]]*\s|" + WIDE_STOPS + rb")\s*")


def sentences(line: bytes) -> Iterator[bytes]:
    """The sentences of a line, each with the blanks after it; together they are the line."""
    start = 0
    for end in SENTENCE_END.finditer(line):
        yield line[start : end.end()]
        start = end.end()
    yield line[start:]


def window_hashes(text: bytes | None, size: int) -> list[bytes]:
    """128-bit hashes of each run of ``size`` trimmed sentences that aren't blank; fewer are one run."""
    filled = [s for line in (text or b"").split(b"\n") for part in sentences(line) if (s := part.strip())]
    return [blake2b(b"\n".join(filled[i : i + size]), digest_size=16).digest() for i in range(max(len(filled) - size + 1, bool(filled)))]


def without_windows(text: bytes, starts: Iterable[int], size: int) -> tuple[bytes, int]:
    """``text`` without the windows that begin at ``starts``, and how many lines lost text.

    A line goes with its line break when nothing is left of it.
    """
    gone = {start + i for start in starts for i in range(size)}
    lines, shortened, at = [], 0, 0
    for line in text.split(b"\n"):
        kept, lost = [], False
        for part in sentences(line):
            filled = bool(part.strip())
            if filled and at in gone:
                lost = True
            else:
                kept.append(part)
            at += filled
        rest = b"".join(kept)
        shortened += lost
        if not lost or rest.strip():
            lines.append(rest)
    return b"\n".join(lines), shortened


def sentence_windows(docs: DataFrame, size: int = WINDOW) -> DataFrame:
    """(doc_id, text_hash, first, window): each run of ``size`` sentences, from the ``first`` on."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, first, windows = [], [], []
            for row, text in enumerate(batch.column("text")):
                found = window_hashes(text.as_py(), size)
                rows += [row] * len(found)
                first += range(len(found))
                windows += found
            at = pa.array(rows, pa.int64())
            columns = [batch.column("doc_id").take(at), batch.column("text_hash").take(at), pa.array(first, pa.int32()), pa.array(windows, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_hash", "first", "window"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(hashed, f"doc_id {id_type}, text_hash long, first int, window binary")


def repeated_windows(docs: DataFrame, size: int = WINDOW) -> DataFrame:
    """(doc_id, text_hash, starts): where the later occurrences of windows begin."""
    windows = landed(sentence_windows(docs, size), "sentence-windows")
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash", "first")
    repeated = (
        windows.groupBy("window").agg(F.count("*").alias("times"), F.min(place).alias("kept")).filter("times > 1").select("window", "kept")
    )
    # Landed, and joined by sorting, so that a very common window is split over several tasks.
    repeated = landed(repeated, "repeated-windows").hint("merge")
    later = windows.join(repeated, "window").filter(place != F.col("kept"))
    return later.groupBy("doc_id", "text_hash").agg(F.collect_set("first").alias("starts"))


def drop_repeated_lines(docs: DataFrame, size: int = WINDOW) -> DataFrame:
    """(row, text, n_lines, n_removed): each row of ``docs``, as ``row``, with its text without repeats.

    ``n_removed`` counts the lines that lost text, wholly or in part. NULL texts stay
    NULL, blank lines and the text between removed passages stay as they are, and a document that
    only repeats others is left with an empty text. Rows equal in id and text are one document and keep the same.
    """
    prepare_workers(docs.sparkSession)

    @F.pandas_udf("struct<text: binary, shortened: int>")
    def cut(texts: pd.Series, starts: pd.Series) -> pd.DataFrame:
        rows = [(None, 0) if s is None else without_windows(t, s, size) for t, s in zip(texts, starts, strict=True)]
        return pd.DataFrame(rows, columns=["text", "shortened"])

    repeats = landed(repeated_windows(docs, size), "window-repeats")
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("hash"))
    # Documents and repeats both grow with the corpus, so neither is broadcast at any size.
    joined = rows.join(repeats.hint("merge"), F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("hash") == F.col("text_hash")), "left")
    changed = F.when(F.col("starts").isNotNull(), F.col("row.text").cast("binary"))
    return joined.select("row", cut(changed, "starts").alias("cut")).select(
        "row",
        F.coalesce(F.col("cut.text").cast("string"), "row.text").alias("text"),
        F.coalesce(F.array_size(F.split("row.text", "\n")), F.lit(0)).alias("n_lines"),
        F.col("cut.shortened").alias("n_removed"),
    )


def clean_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without its repeated passages, with the number of lines it had and of those that lost text."""
    return drop_repeated_lines(read_table(spark, base_dir, "documents")).select("row.doc_id", "n_lines", "n_removed", "text")
