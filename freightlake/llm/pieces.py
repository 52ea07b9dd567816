"""SentencePiece encoding and decoding with a table of distinct marked words.

The library marks each blank as ``▁`` and merges pieces inside the marked text. Where no
piece of the vocabulary holds a marker after another character, no merge can cross from one
marked word into the next. A text is then the sequence of its marked words, each word is
segmented once, and its ids are put back at all of its positions.

The table belongs to the task that fills it and is emptied when it has grown to
``TABLE_CHARACTERS``; a table for the whole corpus would mean shuffling every word of it.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterable, Iterator
from pathlib import Path

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from freightlake.llm.common import prepare_workers, read_table

TABLE_CHARACTERS = 1_000_000
MARKER = "▁"
MARKED_WORD = re.compile(" +[^ ]*")


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class WordTable:
    """Ids of marked words as little-endian 32-bit numbers."""

    def __init__(self, model: bytes):
        self.library = SentencePieceProcessor(model_proto=model)
        pieces = map(self.library.id_to_piece, range(self.library.get_piece_size()))
        if any(re.search(f"[^{MARKER}]{MARKER}", piece) for piece in pieces):
            raise ValueError("pieces of this vocabulary cross blanks: words cannot be segmented one by one")
        self.start, self.end = ([i] if i >= 0 else [] for i in (self.library.bos_id(), self.library.eos_id()))
        self.ids: dict[str, bytes] = {}
        self.characters = 0

    def learn(self, words: set[str]) -> None:
        # The library puts a marker before each text, so a word goes in without its first one.
        # A marker alone would be an empty text, which gets none; there it is a piece itself.
        new = list(words - self.ids.keys())
        for word, ids in zip(new, self.library.encode([w[1:] for w in new], num_threads=1), strict=True):
            self.ids[word] = packed(ids if len(word) > 1 else [self.library.piece_to_id(MARKER)])
            self.characters += len(word)

    def encode(self, texts: Iterable[str | None]) -> list[bytes]:
        """The tokens of each text. Words that are new to the table are segmented in one call."""
        marked = [MARKED_WORD.findall(" " + text.replace(MARKER, " ")) if text else [] for text in texts]
        if self.characters > TABLE_CHARACTERS:
            self.ids, self.characters = {}, 0
        self.learn(set().union(*marked))
        start, end = packed(self.start), packed(self.end)
        return [start + b"".join(map(self.ids.__getitem__, words)) + end for words in marked]

    def decode(self, tokens: Iterable[bytes]) -> list[str]:
        return [self.library.decode(list(struct.unpack(f"<{len(t) // 4}I", t))) for t in tokens]


def encode(text: Column, model: str | None = None) -> Column:
    """struct(tokens, decoded) of a text.

    ``tokens`` are its ids, begin and end included, as packed little-endian 32-bit numbers;
    ``decoded`` is the text that the library decodes from them. A NULL or empty text has the
    begin and the end id only. The model file is read by the caller and sent along, so
    executors need no copy of it.
    """
    content = Path(model or default_model()).read_bytes()

    @F.pandas_udf("struct<tokens: binary, decoded: string>")
    def coded(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        table = WordTable(content)
        for texts in batches:
            tokens = table.encode(texts)
            yield pd.DataFrame({"tokens": tokens, "decoded": table.decode(tokens)}, dtype=object)

    return coded(text)


def tokenize(docs: DataFrame, model: str | None = None) -> DataFrame:
    """(doc_id, n_tokens, tokens, decoded) for every row of ``docs``."""
    prepare_workers(docs.sparkSession)
    coded = docs.select("doc_id", encode(F.col("text"), model).alias("coded"))
    return coded.select("doc_id", (F.octet_length("coded.tokens") / 4).cast("long").alias("n_tokens"), "coded.tokens", "coded.decoded")


def encode_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token counts and digests of the ids and of the decoded text of every document."""
    return tokenize(read_table(spark, base_dir, "documents")).select(
        "doc_id", "n_tokens", F.sha2("tokens", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )
