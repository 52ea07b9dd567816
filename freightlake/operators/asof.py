"""As-of join: for each row of one table, the latest row of another at or before its time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def asof_join(left: DataFrame, right: DataFrame, by: Sequence[str], left_at: str, right_at: str, ties: Sequence[str] = ()) -> DataFrame:
    """``left`` with ``match``, the row of ``right`` with equal ``by`` and the latest ``right_at``
    at or before ``left_at``; NULL without one. Of equal times the row with the greatest ``ties``
    counts.

    Both tables are cut into days, so a busy key is spread over many tasks. What a day finds in
    no earlier row of its own comes from a small table with each day's last row, carried forward
    over any number of days. Rows of ``left`` without a key or a time stay, unmatched.
    """
    keys = list(by)
    complete = F.lit(True)
    for column in (*keys, left_at):
        complete = complete & F.col(column).isNotNull()
    others = [c for c in right.columns if c not in (right_at, *ties)]
    found = right.where(F.col(right_at).isNotNull()).select(
        *keys, F.col(right_at).alias("_at"), F.struct(right_at, *ties, *others).alias("match")
    )
    kind = found.schema["match"].dataType
    asked = left.where(complete).select(*keys, F.col(left_at).alias("_at"), F.lit(None).cast(kind).alias("match"), F.struct("*").alias("_row"))
    line = asked.unionByName(found, allowMissingColumns=True).withColumn("_day", F.to_date("_at"))

    earlier = Window.partitionBy(*keys).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    last = line.groupBy(*keys, "_day").agg(F.max("match").alias("_last"))
    carried = last.select(*keys, "_day", F.max("_last").over(earlier).alias("_carried"))
    today = Window.partitionBy(*keys, "_day").orderBy("_at")
    matched = line.withColumn("match", F.max("match").over(today)).where("_row is not null").join(carried, [*keys, "_day"])
    return matched.select("_row.*", F.coalesce("match", "_carried").alias("match")).unionByName(
        left.where(~complete).withColumn("match", F.lit(None).cast(kind))
    )
