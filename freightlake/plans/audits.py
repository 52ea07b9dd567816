"""Audits that hold whole tables against each other: records against their source, landed rows
against the runs that loaded them."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freightlake.functions.jsonpaths import leaf_list
from freightlake.functions.text import blank_to_null
from freightlake.session import ship_package

SAMPLE_KEYS = 15
#: A run may fall this many rows short before it counts as ``short``.
SMALL_SHORTFALL = 5


# --------------------------------------------------------------------------- changed records


def payload_digest(payload) -> Column:
    """A number that is equal for payloads with the same fields and the same values.

    Numbers count by value and times as instants, however they are spelled, quoted or not. The
    order of fields doesn't matter, that of lists does. NULL and blank texts are equal.
    """

    def value(text: Column) -> Column:
        plain = F.regexp_replace(text, '^"|"$', "")
        number, instant = plain.try_cast("decimal(38,10)"), F.try_to_timestamp(plain)
        return (
            F.when(number.isNotNull(), F.concat(F.lit("number "), number.cast("string")))
            .when(instant.isNotNull(), F.concat(F.lit("instant "), F.unix_micros(instant).cast("string")))
            .otherwise(text)
        )

    fields = F.transform(leaf_list(blank_to_null(payload)), lambda leaf: F.struct(leaf["path"].alias("path"), value(leaf["value"]).alias("value")))
    # A struct inside an array is hashed with its NULL values left out, so they get a text here.
    texts = F.transform(F.array_sort(fields), lambda f: F.to_json(F.struct(f["path"], F.coalesce(f["value"], F.lit("<null>")))))
    return F.xxhash64(texts)


def changed_records(records: DataFrame) -> DataFrame:
    """Missing, extra and changed records per audit, with the first keys of each in text order.

    A stored record is right if it matches any reading of its key at the source. Payloads are
    digested where they are read, so the shuffle by key carries one number for each.
    """
    ship_package(records.sparkSession)
    audit = ["audit_id", "entity"]
    digests = records.select(*audit, "record_key", "side", payload_digest("payload").alias("digest"))

    def side(name: str) -> Column:
        return F.collect_set(F.when(F.col("side") == name, F.col("digest"))).alias(name)

    by_key = digests.groupBy(*audit, "record_key").agg(side("source"), side("stored"))
    at_source, is_stored = F.size("source") > 0, F.size("stored") > 0
    finding = (
        F.when(~is_stored, "missing").when(~at_source, "extra").when(~F.arrays_overlap("source", "stored"), "changed")
    )
    judged = by_key.select(*audit, "record_key", at_source.alias("at_source"), is_stored.alias("is_stored"), finding.alias("finding"))
    kinds = ("missing", "extra", "changed")
    counts = judged.groupBy(*audit).agg(
        F.count_if("at_source").alias("source_keys"),
        F.count_if("is_stored").alias("stored_keys"),
        *[F.count_if(F.col("finding") == kind).alias(kind) for kind in kinds],
    )
    # The filter on the rank lets each task send on its first keys only.
    first = F.row_number().over(Window.partitionBy(*audit, "finding").orderBy("record_key"))
    sample = judged.where("finding is not null").withColumn("place", first).where(F.col("place") <= SAMPLE_KEYS)

    def keys(kind: str) -> Column:
        return F.array_sort(F.collect_list(F.when(F.col("finding") == kind, F.col("record_key")))).alias(f"{kind}_sample")

    sampled = sample.groupBy(*audit).agg(*map(keys, kinds))
    none = F.array().cast("array<string>")
    return counts.join(sampled, audit, "left").select(
        *counts.columns, *[F.coalesce(f"{kind}_sample", none).alias(f"{kind}_sample") for kind in kinds]
    )


CHANGED_RECORDS_SQL = """
WITH rows AS (
  SELECT row_number() OVER () AS row, audit_id, entity, record_key, side, nullif(trim(payload), '') AS payload FROM audit_records),
fields AS (
  SELECT r.row, j.fullkey AS path, CAST(j.value AS VARCHAR) AS value
  FROM rows r, json_tree(r.payload) j
  WHERE json_valid(r.payload) AND (j.type NOT IN ('OBJECT', 'ARRAY') OR CAST(j.value AS VARCHAR) IN ('{}', '[]'))
  UNION ALL
  SELECT row, 'raw', payload FROM rows WHERE NOT coalesce(json_valid(payload), false)),
plain AS (SELECT row, path, value, regexp_replace(value, '^"|"$', '', 'g') AS text FROM fields),
contents AS (
  SELECT row, list_sort(list(path || '=' || coalesce(
    'number ' || CAST(TRY_CAST(text AS DECIMAL(38,10)) AS VARCHAR), 'instant ' || epoch_us(TRY_CAST(text AS TIMESTAMPTZ)), value, 'none'))) AS content
  FROM plain GROUP BY row),
records AS (SELECT * FROM rows JOIN contents USING (row)),
record_keys AS (
  SELECT audit_id, entity, record_key, bool_or(side = 'source') AS at_source, bool_or(side = 'stored') AS is_stored
  FROM records GROUP BY ALL),
matched AS (
  SELECT DISTINCT s.audit_id, s.entity, s.record_key FROM records s JOIN records t
  ON s.audit_id = t.audit_id AND s.entity = t.entity AND s.record_key = t.record_key AND s.content = t.content
  WHERE s.side = 'source' AND t.side = 'stored'),
judged AS (
  SELECT k.*, CASE WHEN NOT is_stored THEN 'missing' WHEN NOT at_source THEN 'extra' WHEN m.record_key IS NULL THEN 'changed' END AS finding
  FROM record_keys k LEFT JOIN matched m USING (audit_id, entity, record_key))
SELECT audit_id, entity, count_if(at_source) AS source_keys, count_if(is_stored) AS stored_keys,
  count(*) FILTER (finding = 'missing') AS missing, count(*) FILTER (finding = 'extra') AS extra, count(*) FILTER (finding = 'changed') AS changed,
  coalesce(list_sort(list(record_key) FILTER (finding = 'missing'))[:15], []) AS missing_sample,
  coalesce(list_sort(list(record_key) FILTER (finding = 'extra'))[:15], []) AS extra_sample,
  coalesce(list_sort(list(record_key) FILTER (finding = 'changed'))[:15], []) AS changed_sample
FROM judged GROUP BY audit_id, entity
"""


# --------------------------------------------------------------------------- rows and runs


def trace_rows_to_runs(run_log: DataFrame, feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Landed rows of every run, judged against its log, and those that no run accounts for.

    Starts, rows and ends of an entity form one line of time. Rows up to an end less those
    before its start are the run's, and a row that no open run precedes is untraced. The line
    is summed by day first, so that each day of an entity is worked on by itself, however long
    the runs and however many of them overlap.
    """
    spark = run_log.sparkSession
    runs = run_log.where(F.col("entity").isin(*feeds)).select(
        "entity", "execution_uuid", "started_at", "finished_at", F.col("written_count").cast("bigint").alias("logged")
    )
    landed = reduce(
        DataFrame.unionByName,
        [feed.select(F.lit(entity).alias("entity"), "arrival_seq", "extracted_at") for entity, feed in feeds.items()],
    ).dropDuplicates(["entity", "arrival_seq"])

    def event(place: int, at: str, rows: Column = F.lit(0), open_runs: int = 0, run: Column = F.lit(None).cast("string")) -> list[Column]:
        kinds = F.lit(place).alias("place"), rows.cast("bigint").alias("rows"), F.lit(open_runs).alias("open_runs"), run.alias("execution_uuid")
        return [F.col("entity"), F.col(at).alias("at"), *kinds]

    whole = runs.where(F.col("finished_at") >= F.col("started_at"))
    name = F.col("execution_uuid")
    times = landed.groupBy("entity", F.col("extracted_at").alias("at")).agg(F.count("*").alias("n"))
    events = (
        whole.select(*event(0, "started_at", open_runs=1, run=name))
        .unionAll(times.select(*event(1, "at", rows=F.col("n"))))
        .unionAll(whole.select(*event(2, "finished_at", open_runs=-1, run=name)))
        .withColumn("day", F.to_date("at"))
    )
    before = Window.partitionBy("entity").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = events.groupBy("entity", "day").agg(F.sum("rows").alias("rows"), F.sum("open_runs").alias("open_runs"))
    days = days.select("entity", "day", F.sum("rows").over(before).alias("earlier_rows"), F.sum("open_runs").over(before).alias("earlier_open"))
    today = Window.partitionBy("entity", "day").orderBy("at", "place")
    line = events.join(days, ["entity", "day"], "left").select(
        "entity",
        "execution_uuid",
        "place",
        "rows",
        (F.sum("rows").over(today) + F.coalesce("earlier_rows", F.lit(0))).alias("so_far"),
        (F.sum("open_runs").over(today) + F.coalesce("earlier_open", F.lit(0))).alias("open_now"),
    )
    found = line.groupBy("entity", "execution_uuid").agg(
        F.sum(F.when(F.col("place") == 2, F.col("so_far")).when(F.col("place") == 0, -F.col("so_far"))).alias("covered"),
        F.sum(F.when((F.col("place") == 1) & (F.col("open_now") == 0), F.col("rows"))).alias("untraced"),
    )
    judged = runs.join(found.where("execution_uuid is not null").select("execution_uuid", "covered"), "execution_uuid", "left")
    landed_rows = F.coalesce("covered", F.lit(0))
    short = F.col("logged") - landed_rows
    verdict = (
        F.when(F.col("finished_at").isNull(), "unfinished")
        .when(short == 0, "equal")
        .when(short < 0, "surplus")
        .when(short <= SMALL_SHORTFALL, "short_small")
        .otherwise("short")
    )
    by_run = judged.select("entity", "execution_uuid", "logged", landed_rows.alias("landed"), verdict.alias("verdict"))
    rest = spark.createDataFrame([(e,) for e in feeds], "entity string").join(found.where("execution_uuid is null"), "entity", "left")
    return by_run.unionAll(
        rest.select("entity", F.lit(None).cast("string"), F.lit(None).cast("bigint"), F.coalesce("untraced", F.lit(0)), F.lit("untraced"))
    )


def trace_rows_sql(feeds: Mapping[str, str]) -> str:
    """Reference SQL of ``trace_rows_to_runs``, with the feed table of each entity."""
    landed = " UNION ALL ".join(
        f"SELECT DISTINCT '{entity}' AS entity, arrival_seq, extracted_at FROM {table}" for entity, table in feeds.items()
    )
    entities = ", ".join(f"('{entity}')" for entity in feeds)
    return f"""
WITH entities AS (SELECT * FROM (VALUES {entities}) AS e(entity)),
landed AS ({landed}),
covers AS (
  SELECT r.execution_uuid, l.entity, l.arrival_seq FROM run_log r JOIN landed l
  ON r.entity = l.entity AND l.extracted_at BETWEEN r.started_at AND r.finished_at),
runs AS (
  SELECT r.entity, r.execution_uuid, CAST(r.written_count AS BIGINT) AS logged, r.finished_at,
    (SELECT count(*) FROM covers c WHERE c.execution_uuid = r.execution_uuid) AS landed
  FROM run_log r JOIN entities USING (entity))
SELECT entity, execution_uuid, logged, landed,
  CASE WHEN finished_at IS NULL THEN 'unfinished' WHEN logged = landed THEN 'equal' WHEN logged < landed THEN 'surplus'
       WHEN logged - landed <= 5 THEN 'short_small' ELSE 'short' END AS verdict
FROM runs
UNION ALL
SELECT entity, NULL, NULL, (
  SELECT count(*) FROM landed l WHERE l.entity = e.entity AND NOT EXISTS (
    SELECT 1 FROM covers c WHERE c.entity = l.entity AND c.arrival_seq = l.arrival_seq)), 'untraced'
FROM entities e
"""
