"""Clean a corpus, mix its sources and tokenize it, stage by stage.

Each stage takes (spark, docs, sf_dir) and works on all that the stage before it kept. ``run``
applies them to the ``documents`` table; every stage's output is written under
``spark.checkpoint.dir`` and read again as the next one's input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlake.llm import lines, mixing, pieces, simhash, toxicity
from freightlake.llm.common import landed, prepare_workers, read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a classifier trained on ``labels`` does not call toxic."""
    prepare_workers(spark)
    model = toxicity.train(docs, read_table(spark, sf_dir, "labels"))
    scored = docs.select(F.struct("*").alias("row"), toxicity.toxicity(F.col("text"), model).alias("found"))
    return scored.filter("found.score < 0.5").select("row.*")


def drop_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that repeat earlier ones; ``n_chars`` follows the text."""
    cleaned = lines.drop_repeated_lines(docs)
    changed = F.col("n_removed") > 0
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        row = row.withField("n_chars", F.when(changed, length).otherwise(F.col("row.n_chars")))
    return cleaned.select(row.alias("row")).select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest id."""
    return simhash.keep_one(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the source mix takes them."""
    return mixing.mix(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, packed as little-endian 32-bit numbers, and their decoded text."""
    return pieces.tokenize(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeats),
    ("simhash_near_dedup", drop_near_duplicates),
    ("source_mix", mix_sources),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the whole ``documents`` table."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = landed(stage(spark, docs, sf_dir), name)
    return docs
