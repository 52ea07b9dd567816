"""Mix sources to target weights: whole epochs first, then a weighted sample of documents.

Each source gets a word budget. As many complete epochs as fit are taken; the rest of the
budget is filled with an Efraimidis-Spirakis sample: a document draws the key
``-ln(u) / quality``, documents are taken in key order, and a running sum of their words
says where the budget ends.

The order is never sorted as a whole. Keys fall into buckets that preserve their order, the
bucket sums show in which bucket a source's budget ends, and only that bucket is sorted. A
source that holds most of the corpus is therefore spread like any other, and the documents
themselves are never shuffled: each is compared with its source's cut.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from freightlake.llm.common import WORD, landed, read_table

SOURCE_WEIGHTS = (3, 1, 2)
BUCKETS = 4096


def word_count(text: Column) -> Column:
    """Number of words; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def text_quality(text: Column, size: Column) -> Column:
    """Sampling weight from 0.1 to 1: the share of words without a run of symbols."""
    noisy = F.coalesce(F.regexp_count(text, F.lit(r"[!#$%&*+<=>?@^_~|-]{2,}+")), F.lit(0))
    return F.greatest(F.lit(0.1), F.lit(1.0) - noisy / F.greatest(size, F.lit(1)))


def draw_keys(docs: DataFrame, quality: Column | None = None, seed: int = 42) -> DataFrame:
    """Each document as ``row`` with its source, size, key and key bucket.

    ``quality`` is an expression over the columns of ``docs``. The key comes from the id and
    the text, so reruns agree and repeated rows share their fate.
    """
    rows = docs.select(
        F.struct("*").alias("row"),
        F.col("source").alias("origin"),
        word_count(F.col("text")).alias("words"),
        *([quality.cast("double").alias("weight")] if quality is not None else []),
    )
    weight = F.col("weight") if quality is not None else text_quality(F.col("row.text"), F.col("words"))
    bits = F.xxhash64(F.lit(seed), F.col("row.doc_id"), F.col("row.text")).bitwiseAND(F.lit((1 << 53) - 1))
    uniform = (bits + F.lit(0.5)) / F.lit(float(1 << 53))
    return rows.withColumn("key", -F.log(uniform) / F.greatest(weight, F.lit(1e-6))).withColumn(
        "bucket", F.floor((1 - F.exp(-F.col("key"))) * BUCKETS).cast("int")
    )


def source_targets(sizes: DataFrame, weights=SOURCE_WEIGHTS, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Word targets for (origin, source_size) rows.

    Sources in code-point order, NULL last, take the weights in turn. Together the targets
    are ``share`` of all words. None exceeds ``most`` times its source: what is over goes to
    the others by weight, until none is above. With sources sorted by the level at which
    they fill up, the common level follows from running sums.

    The windows below run over one row per source.
    """
    by_name = Window.orderBy(F.col("origin").asc_nulls_last())
    by_level = Window.orderBy("full_at", F.col("origin").asc_nulls_last())
    everything = Window.partitionBy()
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights)))
    ranked = sizes.withColumn("share", F.element_at(F.array(*map(F.lit, weights)), turn + 1).cast("double"))
    ranked = ranked.withColumn("full_at", most * F.col("source_size") / F.col("share"))
    filled = F.coalesce(F.sum(most * F.col("source_size")).over(by_level.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    sharing = F.sum("share").over(by_level.rowsBetween(0, Window.unboundedFollowing))
    level = (share * F.sum("source_size").over(everything) - filled) / sharing
    levels = ranked.withColumn("level", level)
    common = F.min(F.when(F.col("level") < F.col("full_at"), F.struct("full_at", "level"))).over(everything)["level"]
    target = F.least(most * F.col("source_size"), F.coalesce(common * F.col("share"), most * F.col("source_size")))
    return levels.select("origin", "source_size", target.alias("target"))


def source_cuts(keyed: DataFrame, **target_rules) -> DataFrame:
    """One row per source: its size and target, its whole epochs, and the bucket and key
    where the sample of one more, partial epoch ends."""
    bucket_words = landed(keyed.groupBy("origin", "bucket").agg(F.sum("words").alias("held")), "mix-buckets")
    targets = source_targets(bucket_words.groupBy("origin").agg(F.sum("held").alias("source_size")), **target_rules)
    epochs = F.coalesce(F.floor(F.try_divide(F.col("target"), F.col("source_size"))), F.lit(0)).cast("int")
    targets = landed(
        targets.withColumn("epochs", epochs).withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size")),
        "mix-targets",
    )

    so_far = Window.partitionBy("origin").orderBy("bucket")
    ends = (
        bucket_words.withColumn("before", F.sum("held").over(so_far) - F.col("held"))
        .alias("b")
        .join(targets.alias("t"), F.col("b.origin").eqNullSafe(F.col("t.origin")))
        .filter("before < rest and rest <= before + held")
        .select(F.col("b.origin").alias("at_origin"), F.col("bucket").alias("cut_bucket"), (F.col("rest") - F.col("before")).alias("room"))
    )
    ends = landed(ends, "mix-ends")

    in_key_order = Window.partitionBy("at_origin", "cut_bucket").orderBy("key")
    last_key = (
        keyed.join(ends, F.col("origin").eqNullSafe(F.col("at_origin")) & (F.col("bucket") == F.col("cut_bucket")))
        .groupBy("at_origin", "cut_bucket", "room", "key")
        .agg(F.sum("words").alias("words"))
        .withColumn("middle", F.sum("words").over(in_key_order) - F.col("words") / 2)
        .groupBy("at_origin", "cut_bucket")
        .agg(F.max(F.when(F.col("middle") <= F.col("room"), F.col("key"))).alias("cut_key"))
    )
    return landed(
        targets.join(last_key, F.col("origin").eqNullSafe(F.col("at_origin")), "left").select(
            F.col("origin").alias("of"), "source_size", "target", "epochs", "cut_bucket", "cut_key"
        ),
        "mix-cuts",
    )


def with_copies(keyed: DataFrame, cuts: DataFrame) -> DataFrame:
    """``keyed`` with its source's figures and ``copies``, the times the mix takes the row."""
    sampled = (F.col("bucket") < F.col("cut_bucket")) | ((F.col("bucket") == F.col("cut_bucket")) & (F.col("key") <= F.col("cut_key")))
    return keyed.join(cuts, F.col("origin").eqNullSafe(F.col("of"))).withColumn(
        "copies", F.col("epochs") + F.coalesce(sampled, F.lit(False)).cast("int")
    )


def mix(docs: DataFrame, quality: Column | None = None, seed: int = 42, **target_rules) -> DataFrame:
    """The mixed corpus: the rows of ``docs``, each as often as the mix takes it.

    Texts are taken whole; a source misses its target by half of its last document at most.
    NULL texts have size 0, NULL sources form one source, and an empty table gives an empty
    mix. All columns of ``docs`` are kept, whatever their names.
    """
    keyed = draw_keys(docs, quality, seed)
    cuts = source_cuts(keyed.drop("row"), **target_rules)
    copies = with_copies(keyed, cuts).filter("copies > 0")
    return copies.select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies"))).alias("copy")).select("row.*")


def mix_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words the mix takes from every document, with its source's size and target."""
    keyed = draw_keys(read_table(spark, base_dir, "documents"))
    keyed = landed(keyed.select(F.col("row.doc_id").alias("doc_id"), "origin", "words", "key", "bucket"), "mix-keys")
    return with_copies(keyed, source_cuts(keyed)).select(
        "doc_id",
        F.col("words").alias("size"),
        "source_size",
        "target",
        (F.col("copies") * F.col("words")).cast("long").alias("taken"),
        "copies",
    )
