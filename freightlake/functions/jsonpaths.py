"""JSON payload expressions.

Fingerprints and flattening must keep every number exactly as written (``295.0`` stays
``295.0``), which Spark's VARIANT type does not do (it prints ``295``).  So both are small
Arrow-batched pandas UDFs: each payload is parsed once with its number literals kept as
text; fingerprints write it back with keys sorted at every depth and compact separators,
flattening lists its leaves, which Spark then explodes.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlake.functions.text import col_
from freightlake.session import ship_package

class _Number(str):
    """A JSON number literal kept exactly as written."""


def _write(o) -> str:
    if isinstance(o, dict):
        return "{" + ",".join(json.dumps(k, ensure_ascii=False) + ":" + _write(o[k]) for k in sorted(o)) + "}"
    if isinstance(o, list):
        return "[" + ",".join(_write(v) for v in o) + "]"
    if isinstance(o, _Number):
        return str(o)
    return json.dumps(o, ensure_ascii=False)


def canonical_text(text: str | None, drop_top_level=()) -> str | None:
    """Keys sorted at every depth, array order kept, numbers and strings as written,
    compact separators; top-level keys in ``drop_top_level`` removed.  NULL when the text
    is not JSON."""
    if text is None:
        return None
    try:
        o = json.loads(text, parse_float=_Number, parse_int=_Number)
    except ValueError:
        return None
    if isinstance(o, dict):
        for k in drop_top_level:
            o.pop(k, None)
    return _write(o)


def canonical_json(text, drop_top_level=()) -> Column:
    """Canonical JSON text of a text column (see ``canonical_text``), or NULL when the
    text is not JSON."""
    drop = tuple(drop_top_level)
    session = SparkSession.getActiveSession()
    if session is not None:
        ship_package(session)

    @F.pandas_udf("string")
    def canon(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: canonical_text(t, drop))

    return canon(col_(text))


def fingerprint(text, drop_top_level=()) -> Column:
    """SHA-256 (hex) of the canonical JSON; unparseable text is hashed after trimming."""
    canon = canonical_json(text, drop_top_level)
    return F.sha2(F.coalesce(canon, F.trim(col_(text))), 256)


def leaves(text: str | None) -> list[tuple[str, str | None]]:
    """(path, JSON text) of every leaf: keys joined with '.', array positions as ``[i]``,
    NULLs and empty arrays or objects kept as leaves, numbers as written.  A root scalar
    has path ``$``; text that is not JSON gives one leaf ``$raw`` with the text."""
    if text is None:
        return [("$raw", None)]
    try:
        root = json.loads(text, parse_float=_Number, parse_int=_Number)
    except ValueError:
        return [("$raw", text)]
    out: list[tuple[str, str | None]] = []
    stack = [("", root)]
    while stack:
        path, v = stack.pop()
        if isinstance(v, dict) and v:
            prefix = f"{path}." if path else ""
            stack.extend((prefix + k, v[k]) for k in reversed(list(v)))
        elif isinstance(v, list) and v:
            stack.extend((f"{path}[{i}]", v[i]) for i in reversed(range(len(v))))
        else:
            out.append((path or "$", _write(v)))
    return out


def leaf_list(text) -> Column:
    """The leaves of a JSON text as ``array<struct<path, value>>`` (see ``leaves``)."""

    @F.pandas_udf("array<struct<path:string,value:string>>")
    def walk(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: [{"path": p, "value": v} for p, v in leaves(t)])

    return walk(col_(text))


def flatten_json(df: DataFrame, text_col: str, keep: list[str]) -> DataFrame:
    """One row per leaf of the JSON in ``text_col``: ``keep`` columns plus ``path`` and
    ``value`` (see ``leaves``).

    Each payload is walked once by an Arrow-batched pandas UDF that returns its leaves as
    an array, exploded on the executors; numbers keep their written form, which Spark's
    VARIANT type would normalize (``0.0`` to ``0``).
    """
    ship_package(df.sparkSession)
    return df.select(*keep, F.explode(leaf_list(text_col)).alias("_leaf")).select(
        *keep, F.col("_leaf.path").alias("path"), F.col("_leaf.value").alias("value")
    )


def generic_path(path) -> Column:
    """Path with array positions replaced by ``[*]``."""
    return F.regexp_replace(col_(path), r"\[[0-9]+\]", "[*]")
