"""Rebuild chats from an event log and format them for training.

A log row is an event of one message: ``message`` begins it, ``delta`` appends streamed text,
``edit`` replaces the text so far, and ``regenerate`` discards it so that following deltas
write it anew. Messages are folded by themselves first, so a long conversation is spread over
the cluster until its turns are put in order. The formatted conversation is one value, and so
has to fit into a row.

The template marks turns with control strings. A text may hold them too: inside texts every
``<|`` is written ``<\\|``, and those with backslashes get one more, which is undone exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"
TRAINED_ROLE = "assistant"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", "<$1|")


def fold_events(events: DataFrame) -> DataFrame:
    """(conv_id, message_id, seq, role, text): the final state of every message.

    Events are (conv_id, message_id, seq, kind, role, text), applied by ``seq``. A message
    stands where its first event does and has the role given first; NULL texts add nothing. An
    edit or a regeneration makes what came before it void, so the text is that of the last
    such event and all deltas after it.
    """
    ordered = F.array_sort(F.collect_list(F.struct("seq", (F.col("kind") == "delta").alias("adds"), "text", "role")))
    folded = events.withColumn("text", F.coalesce("text", F.lit(""))).groupBy("conv_id", "message_id").agg(ordered.alias("log"))
    last_whole = F.array_max(F.transform("log", lambda e, i: F.when(~e["adds"], i)))
    live = F.filter("log", lambda e, i: i >= F.coalesce(F.col("whole"), F.lit(0)))
    return folded.withColumn("whole", last_whole).select(
        "conv_id",
        "message_id",
        F.col("log")[0]["seq"].alias("seq"),
        F.coalesce(F.get(F.filter("log", lambda e: e["role"].isNotNull()), F.lit(0))["role"], F.lit("")).alias("role"),
        F.array_join(F.transform(live, lambda e: e["text"]), "").alias("text"),
    )


def format_chats(events: DataFrame) -> DataFrame:
    """(conv_id, formatted, segments) for every conversation of an event log.

    ``segments`` are the formatted text in pieces, each with ``loss``: true for the texts of
    the assistant, which a model is trained to write, and false for everything else. Turns are
    ordered by ``seq``, equal ones by role and text. Roles are taken as they are and must not
    hold line breaks. Without events there is no conversation.
    """
    turns = fold_events(events).groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("seq", "role", "text"))).alias("turns"))

    def pieces(turn: Column) -> Column:
        head = F.concat(F.lit(TURN_START), turn["role"], F.lit("\n"))
        return F.array(
            F.struct(head.alias("text"), F.lit(False).alias("loss")),
            F.struct(escape(turn["text"]).alias("text"), (turn["role"] == TRAINED_ROLE).alias("loss")),
            F.struct(F.lit(TURN_END + "\n").alias("text"), F.lit(False).alias("loss")),
        )

    segments = turns.select("conv_id", F.flatten(F.transform("turns", pieces)).alias("segments"))
    return segments.select("conv_id", F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("formatted"), "segments")


def read_turns(formatted: Column) -> Column:
    """The (role, text) turns that a formatted conversation holds."""
    parts = F.filter(F.split(formatted, r"<\|im_start\|>"), lambda part, i: i > 0)

    def turn(part: Column) -> Column:
        head = F.instr(part, "\n")
        text = F.substring(part, head + 1, F.length(part) - head - len(TURN_END) - 1)
        return F.struct(F.substring(part, F.lit(1), head - 1).alias("role"), unescape(text).alias("text"))

    return F.transform(parts, turn)


def digest_chats(events: DataFrame) -> DataFrame:
    """Counts and digests of every conversation, read back from its formatted text."""
    trained = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
    back = format_chats(events).select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"), trained.alias("trained"))
    whole = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(whole, 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
