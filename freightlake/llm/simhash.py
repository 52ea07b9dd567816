"""Near-duplicate documents by SimHash, found through a Gray-order hierarchical index.

Copies share a fingerprint, so only distinct fingerprints are compared. Two of them that
differ in few bits agree on whole blocks of bits; fingerprints that share such a masked
pattern form an upper node of the index, and Spark spreads the nodes over the cluster. A
node that is still large is divided by further patterns, which bounds it at 65,536
fingerprints whatever the data. Inside a node the fingerprints are sorted by their Gray rank,
which puts similar ones side by side, and runs of neighbours are factored into a tree: every
tree node keeps the bits that all below it share. A search adds up the differences on the
way down and drops a whole group once they exceed the distance.

Each node reports a spanning forest of its links, never all pairs, and the forests are
joined into components.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlake.llm.common import landed, prepare_workers, read_table
from freightlake.llm.components import connected_components

SHINGLE_WORDS = 3
MAX_BITS = 2
#: Fingerprints of a node above which it is divided further.
NODE_SIZE = 2048
FAN_OUT = 8


def fingerprint(text: bytes | None, words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a UTF-8 text as a signed number; 0 without words.

    A bit is set if over half of the shingles' XXH64 values have it. ASCII letters count in
    lower case. A text of fewer words than a shingle is one shingle.
    """
    tokens = (text or b"").lower().split()
    if not tokens:
        return 0
    ends = np.cumsum([len(t) + 1 for t in tokens]).tolist()
    starts = [0, *ends]
    joined = b" ".join(tokens)
    if len(tokens) <= words:
        return int(np.uint64(xxhash.xxh64_intdigest(joined, 42)).astype(np.int64))
    digest = xxhash.xxh64_digest
    set_bits, shingles = np.zeros(64, np.int64), len(tokens) - words + 1
    for block in range(0, shingles, 50_000):
        hashes = b"".join(
            [digest(joined[s : e - 1], 42) for s, e in zip(starts[block : min(block + 50_000, shingles)], ends[block + words - 1 :], strict=False)]
        )
        set_bits += np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * set_bits > shingles).tobytes(), "big", signed=True)


def text_hash() -> Column:
    return F.xxhash64("text")


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, text_hash, fp) for every row of ``docs``."""
    prepare_workers(docs.sparkSession)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [fingerprint(text.as_py(), words) for text in batch.column("text")]
            columns = [batch.column("doc_id"), batch.column("text_hash"), pa.array(values, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_hash", "fp"])

    return docs.select("doc_id", text_hash().alias("text_hash"), F.col("text").cast("binary").alias("text")).mapInArrow(
        hashed, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, text_hash long, fp long"
    )


def block_masks(bits: int, blocks: int, agree: int) -> list[int]:
    """Masks of every choice of ``agree`` out of ``blocks`` equal blocks of the lowest ``bits`` bits."""
    width = bits // blocks
    return [sum(((1 << width) - 1) << (width * b) for b in chosen) for chosen in combinations(range(blocks), agree)]


def finer_masks(mask: int) -> list[int]:
    """``mask`` with two more of the four blocks that its 32 free bits form."""
    free = [1 << i for i in range(64) if not mask >> i & 1]
    return [mask | sum(bit for n, bit in enumerate(free) if low >> n & 1) for low in block_masks(32, 4, 2)]


def signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def mask_column(masks: list[int]) -> Column:
    return F.explode(F.array(*[F.lit(signed(m)) for m in masks]))


def shared(nodes: DataFrame) -> DataFrame:
    """(fp, mask) rows with their pattern, where others share it, and the number that do."""
    nodes = nodes.withColumn("pattern", F.col("fp").bitwiseAND(F.col("mask")))
    sizes = nodes.groupBy("mask", "pattern").agg(F.count("*").alias("members")).filter("members > 1")
    return nodes.join(sizes, ["mask", "pattern"])


def shared_patterns(distinct: DataFrame, max_bits: int, node_size: int) -> DataFrame:
    """(mask, pattern, fp): the upper nodes that hold at least two fingerprints.

    With four blocks, fingerprints at most two bits apart agree on two of them. Nodes over
    ``node_size`` are divided in the same way by the 32 bits that they don't share yet.
    """
    if not 0 <= max_bits <= 2:
        raise ValueError("the block patterns find links of at most two bits")
    upper = block_masks(64, 4, 2)
    nodes = landed(shared(distinct.select("fp", mask_column(upper).alias("mask"))), "simhash-nodes")
    finer = F.create_map(*[x for mask in upper for x in (F.lit(signed(mask)), F.array(*[F.lit(signed(m)) for m in finer_masks(mask)]))])
    divided = nodes.filter(F.col("members") > node_size).select("fp", F.explode(finer[F.col("mask")]).alias("mask")).distinct()
    return nodes.filter(F.col("members") <= node_size).unionByName(shared(divided)).select("mask", "pattern", "fp")


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Position of each 64-bit code in the reflected Gray sequence."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def index_levels(codes: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """The tree over sorted codes, leaves first: per tree node, its shared bits as a mask and their values."""
    levels = [(np.full(len(codes), ~np.uint64(0)), codes)]
    while len(levels[-1][1]) > FAN_OUT:
        mask, value = levels[-1]
        starts = np.arange(0, len(value), FAN_OUT)
        all_one = np.bitwise_and.reduceat(value & mask, starts)
        any_one = np.bitwise_or.reduceat(value & mask, starts)
        shared = np.bitwise_and.reduceat(mask, starts) & ~(all_one ^ any_one)
        levels.append((shared, all_one & shared))
    return levels


def close_pairs(codes: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions (i, j) of Gray-sorted distinct codes at most ``max_bits`` apart, in blocks of i."""
    levels = index_levels(codes)
    for first in range(0, len(codes), 512):
        queries = codes[first : first + 512]
        top = len(levels[-1][1])
        who, node = np.repeat(np.arange(len(queries)), top), np.tile(np.arange(top), len(queries))
        spent = np.zeros(len(who), np.uint8)
        counted = np.zeros(len(who), np.uint64)
        for depth in range(len(levels) - 1, -1, -1):
            mask, value = levels[depth]
            # Only bits that the groups above did not share are new differences.
            spent = spent + np.bitwise_count((queries[who] ^ value[node]) & mask[node] & ~counted)
            keep = spent <= max_bits
            who, node, spent = who[keep], node[keep], spent[keep]
            counted = mask[node]
            if depth:
                below = len(levels[depth - 1][1])
                who, spent, counted = (np.repeat(x, FAN_OUT) for x in (who, spent, counted))
                node = (node[:, None] * FAN_OUT + np.arange(FAN_OUT)).ravel()
                inside = node < below
                who, node, spent, counted = who[inside], node[inside], spent[inside], counted[inside]
        yield who + first, node


def spanning_links(codes: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Each linked code with the smallest code, read as a signed number, of its component."""
    codes = np.unique(codes)
    codes = codes[np.argsort(gray_rank(codes), kind="stable")]
    parent = list(range(len(codes)))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    for left, right in close_pairs(codes, max_bits):
        linked = left < right
        for i, j in zip(left[linked].tolist(), right[linked].tolist(), strict=True):
            i, j = root(i), root(j)
            parent[max(i, j)] = min(i, j)
    roots = np.array([root(i) for i in range(len(codes))], dtype=np.int64)
    values = codes.view(np.int64)
    least = values.copy()
    np.minimum.at(least, roots, values)
    linked = least[roots] != values
    return values[linked], least[roots][linked]


def fingerprint_links(distinct: DataFrame, max_bits: int = MAX_BITS, node_size: int = NODE_SIZE) -> DataFrame:
    """(a, b) edges that connect all distinct ``fp`` at most ``max_bits`` apart."""

    def links(node: pd.DataFrame) -> pd.DataFrame:
        a, b = spanning_links(node["fp"].to_numpy(np.int64).view(np.uint64), max_bits)
        return pd.DataFrame({"a": a, "b": b})

    # Small rows, but much work: a fixed number of partitions keeps them from being merged.
    parts = int(distinct.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    nodes = shared_patterns(distinct, max_bits, node_size).repartition(parts, "mask", "pattern")
    return nodes.groupBy("mask", "pattern").applyInPandas(links, "a long, b long")


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, text_hash, fp, group, component_id) for every row of ``docs``.

    Rows of one ``group`` are near-duplicates, directly or through others.
    ``component_id`` is the smallest doc_id that links of at most ``max_bits`` bits lead to,
    the row's own included. Texts without words (NULL, empty, blank) have fingerprint 0 and
    are linked like any other; NULL ids are never the smallest.
    """
    hashed = landed(fingerprints(docs, words), "simhash")
    distinct = landed(hashed.groupBy("fp").agg(F.min("doc_id").alias("least")), "simhash-distinct")
    roots = connected_components(fingerprint_links(distinct.select("fp"), max_bits))
    classes = distinct.join(roots, distinct["fp"] == roots["node"], "left").select(
        F.col("fp").alias("code"), "least", F.coalesce("root", "fp").alias("root")
    )
    classes = landed(classes, "simhash-classes")
    smallest = classes.groupBy("root").agg(F.min("least").alias("component_id"))
    named = classes.join(smallest, "root").select("code", F.col("root").alias("group"), "component_id")
    return hashed.join(named, hashed["fp"] == named["code"]).select("doc_id", "text_hash", "fp", "group", "component_id")


def keep_one(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: the one with the smallest id.

    NULL ids come last, and equal ids by a hash of the text. All columns are kept. The groups
    are settled on ids and hashes; texts are only joined to the rows that stay.
    """
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")
    first = near_duplicates(docs, words, max_bits).groupBy("group").agg(F.min(place).alias("first")).select("first.*")
    # Rows with the same text are in one group, so a NULL id may pass for an empty one here.
    # Plain equality lets the join and the last step share one shuffle of the texts.
    name = F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("name")
    rows = docs.select(F.struct("*").alias("row"), name, text_hash().alias("text_hash"))
    return rows.join(first.select(name, "text_hash"), ["name", "text_hash"]).dropDuplicates(["name", "text_hash"]).select("row.*")


def group_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(read_table(spark, base_dir, "documents")).select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id"
    )
