"""Data-quality and audit jobs: row validation, parsers, redaction, key checks, NULL
profiles, date coverage, freshness, payload schema census, page audit, load summary,
scorecard, promoted fields, manifest measures, table fingerprints and drift checks."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from freightlake.functions.amounts import parse_amount
from freightlake.functions.hashing import hex_prefix_value, sha_fields
from freightlake.functions.jsonpaths import generic_path, leaf_list
from freightlake.functions.text import customer_key, status_code
from freightlake.functions.times import local_date, local_time_of_day, micros, ntz_micros, on_local_dates
from freightlake.plans.loads import CURRENT_SHIPMENTS_CTE, pickup_status_at, scan_started_at
from freightlake.session import ship_package

MIN_DATE = dt.date(2000, 1, 1)
MAX_DATE = dt.date(2100, 12, 31)
INVALID_MAX_ROWS = 500
INVALID_MAX_SHARE = 0.025
ORPHAN_MAX_ROWS = 500
ORPHAN_MAX_SHARE = 0.35
ORPHAN_SAMPLE = 15
BACKFILL_LEAD_DAYS = 7
BACKFILL_MAX_DAYS = 30
FRESHNESS_MAX_LAG_MINUTES = 180


# --------------------------------------------------------------------------- row validation


def _date_rule(df: DataFrame) -> Column:
    checks = []
    for f in df.schema.fields:
        t = f.dataType.typeName()
        if t in ("date", "timestamp", "timestamp_ntz"):
            d = F.col(f.name).cast("date") if t != "timestamp" else local_date(f.name)
            checks.append(F.coalesce((d < F.lit(MIN_DATE)) | (d > F.lit(MAX_DATE)), F.lit(False)))
    out = F.lit(False)
    for c in checks:
        out = out | c
    return out


def _tax_id_rule(doc: Column) -> Column:
    stripped = F.regexp_replace(doc, "[.\\-/ \\t\u00a0]", "")
    return doc.isNotNull() & ~stripped.rlike(r"^([0-9]{14}|[0-9]{11})$")


def reject_rows(table_name: str, df: DataFrame) -> DataFrame:
    """One row per failing (table, arrival_seq, rule) with the key as text and the payload."""
    if table_name == "shipment_feed":
        key = F.col("id")
        rules = [
            ("required_key", key.isNull()),
            ("positive_key", key <= 0),
            ("non_negative_amount", F.col("total_value") < 0),
            ("tax_id", _tax_id_rule(F.col("payer_doc"))),
        ]
        key_text = key.cast("string")
    elif table_name == "invoice_feed":
        ids = [F.col("nfse_number"), F.col("cte_key"), F.col("invoice_number"), F.col("billing_id")]
        rules = [
            ("required_key", F.coalesce(*[i.cast("string") for i in ids]).isNull()),
            ("positive_key", (F.col("billing_id") <= 0) | (F.col("nfse_number") <= 0) | (F.col("cte_number") <= 0)),
            (
                "non_negative_amount",
                (F.col("title_value") < 0) | (F.col("invoice_value") < 0) | (F.col("freight_value") < 0),
            ),
            ("tax_id", _tax_id_rule(F.col("payer_doc"))),
        ]
        key_text = F.coalesce(*[i.cast("string") for i in ids])
    elif table_name == "pickup_feed":
        rules = [("required_key", F.coalesce(F.trim("id"), F.lit("")) == "")]
        key_text = F.col("id")
    elif table_name == "payable_feed":
        key = F.col("sequence_code")
        rules = [
            ("required_key", key.isNull()),
            ("positive_key", key <= 0),
            ("non_negative_amount", parse_amount("amount_due_text") < 0),
        ]
        key_text = key.cast("string")
    else:
        raise ValueError(table_name)
    rules.append(("date_range", _date_rule(df)))
    failing = F.array_compact(F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules]))
    payload = F.to_json(F.struct(*[F.col(c) for c in df.columns]))
    return (
        df.select(
            F.lit(table_name).alias("table_name"), "arrival_seq", key_text.alias("key"), payload.alias("payload"),
            F.explode(failing).alias("rule"),
        )
        .select("table_name", "arrival_seq", "rule", "key", "payload")
        .dropDuplicates(["table_name", "arrival_seq", "rule"])
    )


def split_invalid(table_name: str, df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows, rejects): valid rows are those without any reject row."""
    rejects = reject_rows(table_name, df)
    valid = df.join(rejects.select("arrival_seq").distinct(), "arrival_seq", "left_anti")
    return valid, rejects


def invalid_tolerated(invalid: int, total: int) -> bool:
    """A load passes with at most 500 invalid rows and at most 2.5% of its rows."""
    return invalid <= INVALID_MAX_ROWS and (total == 0 or invalid / total <= INVALID_MAX_SHARE)


# --------------------------------------------------------------------------- parsers


def parse_status_times(pickup_feed: DataFrame) -> DataFrame:
    at = pickup_status_at("status_updated_text")
    return pickup_feed.select("arrival_seq", at.alias("status_at")).withColumn(
        "time_of_day", local_time_of_day("status_at")
    )


def parse_amounts(tracking_feed: DataFrame, payable_feed: DataFrame) -> DataFrame:
    t = tracking_feed.select(
        F.lit("tracking_feed").alias("table_name"),
        "arrival_seq",
        parse_amount("taxed_weight_text", 3).alias("weight"),
        parse_amount("invoices_value_text", 2).alias("amount"),
    )
    p = payable_feed.select(
        F.lit("payable_feed").alias("table_name"),
        "arrival_seq",
        F.lit(None).cast("decimal(18,3)").alias("weight"),
        parse_amount("amount_due_text", 2).alias("amount"),
    )
    return t.unionByName(p)


def customer_keys(invoice_feed: DataFrame) -> DataFrame:
    return invoice_feed.select("arrival_seq", customer_key("payer_doc", "payer_name").alias("customer_key"))


# Fields whose values are secret. Longer names that end in one, such as access_token, count too.
SECRET_FIELD = r"(?:token|password|passwd|senha|secret|api[_-]?key)"
USER_FIELD = r"\b(?:user(?:_?name|_?id)?|login)"
# Patterns that reveal secrets in run messages, applied in order; each keeps its prefix.
# An unquoted value ends at white space or '&'. It may hold commas and semicolons, so text that
# follows one without a blank is masked with it.
SECRET_PATTERNS = [
    (rf'(?i)((?:{SECRET_FIELD}|{USER_FIELD}|authorization)["\']?\s*[:=]\s*")(?:[^"\\]|\\.)*+', "$1***"),
    (rf"(?i)((?:{SECRET_FIELD}|{USER_FIELD}|authorization)[\"']?\s*[:=]\s*')(?:[^'\\]|\\.)*+", "$1***"),
    (r"(?i)(\bBearer\s+)[A-Za-z0-9\-._~+/]+=*", "$1***"),
    (r"(?i)(\bauthorization\s*[:=]\s*(?:(?:bearer|basic|digest|token|apikey)\s+)?+)(?![\"'*])[^\s&]+", "$1***"),
    (r"(\b[Bb]asic\s+)(?=[A-Za-z+/]*[0-9A-Z=])[A-Za-z0-9+/]{8,}=*", "$1***"),
    (rf"(?i)({SECRET_FIELD}\s*[:=]\s*)(?![\"'*])[^\s&]*[^\s&,;.)\]}}]", "$1***"),
    (rf"(?i)({USER_FIELD}\s*=\s*)(?![\"'*])[^\s&]*[^\s&,;.)\]}}]", "$1***"),
    (r"(?<![0-9])[0-9]{2}\.?[0-9]{3}\.?[0-9]{3}/?[0-9]{4}-?[0-9]{2}(?![0-9])", "***"),
    (r"(?<![0-9])[0-9]{3}\.?[0-9]{3}\.?[0-9]{3}-?[0-9]{2}(?![0-9])", "***"),
]


def redact(c: Column) -> Column:
    out = c
    for pattern, repl in SECRET_PATTERNS:
        out = F.regexp_replace(out, pattern, repl)
    return out


def redact_run_errors(run_log: DataFrame) -> DataFrame:
    return run_log.select("execution_uuid", redact(F.col("error_message")).alias("error_message"))


# --------------------------------------------------------------------------- key checks and profiles


def check_keys(shipments: DataFrame, pickups: DataFrame, manifest_lines: DataFrame) -> DataFrame:
    def key_stats(df: DataFrame, table: str, keys: list[str]) -> DataFrame:
        null_cond = F.lit(False)
        for k in keys:
            null_cond = null_cond | F.col(k).isNull()
        per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
        return per_key.agg(
            F.sum(F.when(null_cond, F.col("_n")).otherwise(0)).alias("null_keys"),
            F.count_if(F.col("_n") > 1).alias("duplicate_groups"),
        ).select(
            F.lit(table).alias("table_name"),
            F.inline(
                F.array(
                    F.struct(F.lit("null_keys").alias("check"), F.coalesce("null_keys", F.lit(0)).cast("bigint").alias("value")),
                    F.struct(F.lit("duplicate_groups").alias("check"), F.col("duplicate_groups").cast("bigint").alias("value")),
                )
            ),
        )

    multi = (
        pickups.where(F.col("sequence_code").isNotNull())
        .groupBy("sequence_code")
        .agg(F.countDistinct("id").alias("_ids"))
        .agg(F.count_if(F.col("_ids") > 1).cast("bigint").alias("value"))
        .select(F.lit("pickups").alias("table_name"), F.lit("multi_identity").alias("check"), "value")
    )
    return (
        key_stats(shipments, "shipments", ["id"])
        .unionByName(key_stats(pickups, "pickups", ["id"]))
        .unionByName(multi)
        .unionByName(key_stats(manifest_lines, "manifests", ["sequence_code", "line_pickup", "line_mdfe"]))
    )


def profile_nulls(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows, NULLs and NULL share of every column of every table, one scan per table."""
    out = None
    for name, df in tables.items():
        aggs = [F.count(F.lit(1)).alias("_rows")] + [
            F.count_if(F.col(f"`{c}`").isNull()).alias(f"_n{i}") for i, c in enumerate(df.columns)
        ]
        counted = df.agg(*aggs)
        rows = counted.select(
            F.lit(name).alias("table_name"),
            F.inline(
                F.array(
                    *[
                        F.struct(F.lit(c).alias("column_name"), F.col("_rows").alias("rows"), F.col(f"_n{i}").alias("nulls"))
                        for i, c in enumerate(df.columns)
                    ]
                )
            ),
        ).withColumn("share", F.when(F.col("rows") > 0, F.col("nulls") / F.col("rows")))
        out = rows if out is None else out.unionByName(rows)
    return out


# Columns that hold each entity's business date, as an instant or as a date.
BUSINESS_INSTANTS = {
    "shipments": "service_at",
    "manifests": "created_at",
    "tracking": "service_at",
    "quotes": "requested_at",
    "invoices": "cte_issued_at",
}
BUSINESS_DATES = {"pickups": "request_date", "payables": "issue_date", "claims": "opening_date"}


def entity_business_dates(feeds: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Per entity, a one-column frame ``d`` with each arrival's business (filter) date."""
    rules = {e: local_date(c) for e, c in BUSINESS_INSTANTS.items()} | {e: F.col(c) for e, c in BUSINESS_DATES.items()}
    rules["scan_orders"] = local_date(scan_started_at("started_at_text"))
    return {e: feeds[e].select(rules[e].alias("d")) for e in rules if e in feeds}


def in_business_window(entity: str, start: dt.date, end: dt.date) -> Column:
    """Whether a feed row's business date is in ``start..end``, as bounds on the stored column.

    Scan orders keep their start as text, which has to be parsed first.
    """
    if entity in BUSINESS_DATES:
        return F.col(BUSINESS_DATES[entity]).between(F.lit(start), F.lit(end))
    if entity in BUSINESS_INSTANTS:
        return on_local_dates(BUSINESS_INSTANTS[entity], start, end)
    return on_local_dates(scan_started_at("started_at_text"), start, end)


def date_coverage(dates: Mapping[str, DataFrame], start: dt.date, end: dt.date) -> DataFrame:
    out = None
    for entity, df in dates.items():
        d = F.col("d")
        row = df.agg(
            F.count_if(d < F.lit(start)).alias("before"),
            F.count_if(d.between(F.lit(start), F.lit(end))).alias("inside"),
            F.count_if(d > F.lit(end)).alias("after"),
            F.count_if(d.isNull()).alias("null_dates"),
            F.min(d).alias("min_date"),
            F.max(d).alias("max_date"),
        ).select(F.lit(entity).alias("entity"), "*")
        out = row if out is None else out.unionByName(row)
    return out


def check_freshness(
    run_log: DataFrame, as_of: dt.datetime, expected: Sequence[str], max_lag: int = FRESHNESS_MAX_LAG_MINUTES
) -> DataFrame:
    spark = run_log.sparkSession
    exp = spark.createDataFrame([(e,) for e in expected], "entity string")
    last = run_log.groupBy("entity").agg(F.max("finished_at").alias("last_run"))
    j = exp.join(last, "entity", "left")
    lag = F.greatest(
        F.floor(F.timestamp_diff("SECOND", F.col("last_run"), F.lit(as_of).cast("timestamp_ntz")) / 60), F.lit(0)
    ).cast("bigint")
    return j.select(
        "entity",
        "last_run",
        lag.alias("lag_minutes"),
        F.when(F.col("last_run").isNull() | (lag > max_lag), "fail").otherwise("pass").alias("verdict"),
    )


def payload_schema_drift(payloads: Mapping[str, DataFrame], required: Mapping[str, Sequence[str]]) -> DataFrame:
    spark = next(iter(payloads.values())).sparkSession
    ship_package(spark)
    seen = None
    for table, df in payloads.items():
        # A path counts once per payload, so a long list sends on one row.
        paths = F.array_distinct(F.transform(leaf_list("payload"), lambda leaf: generic_path(leaf["path"])))
        s = (
            df.select(F.lit(table).alias("table_name"), F.explode(paths).alias("path"), "arrival_seq")
            .where(F.col("path") != "$raw")
            .groupBy("table_name", "path")
            .agg(F.countDistinct("arrival_seq").alias("rows"))
        )
        seen = s if seen is None else seen.unionByName(s)
    req = spark.createDataFrame(
        [(t, p) for t, paths in required.items() for p in paths], "table_name string, path string"
    ).withColumn("required", F.lit(True))
    j = seen.join(req, ["table_name", "path"], "full_outer")
    required_flag = F.coalesce(F.col("required"), F.lit(False))
    status = F.when(required_flag & F.col("rows").isNull(), "missing").when(~required_flag, "unexpected").otherwise("ok")
    return j.select(
        "table_name", "path", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"), required_flag.alias("required"),
        status.alias("status"),
    )


def audit_pages(shipment_feed: DataFrame) -> DataFrame:
    """Per landed page: distinct rows, id range, and cursor faults."""
    pages = shipment_feed.groupBy("batch_id", "page_cursor").agg(
        F.countDistinct("arrival_seq").alias("rows"),
        F.min("id").alias("min_id"),
        F.max("id").alias("max_id"),
        F.bool_or(F.coalesce(F.col("has_next_page"), F.lit(False))).alias("has_next"),
    )
    repeated = (
        pages.where(F.col("page_cursor").isNotNull())
        .groupBy("page_cursor")
        .agg(F.countDistinct("batch_id").alias("_batches"))
        .where(F.col("_batches") > 1)
        .select("page_cursor", F.lit(True).alias("_repeated"))
    )
    j = pages.join(repeated, "page_cursor", "left")
    fault = F.when(F.col("page_cursor").isNull() & F.col("has_next"), "missing_cursor").when(
        F.coalesce(F.col("_repeated"), F.lit(False)), "repeated_cursor"
    )
    return j.select("batch_id", "page_cursor", "rows", "min_id", "max_id", fault.alias("fault"))


def summarize_load(feed: DataFrame, current: DataFrame, rejects: DataFrame, cap: int | None = None) -> DataFrame:
    """Raw, unique, written, no-op and invalid counts of a load and its status."""
    raw = feed.agg(F.count(F.lit(1)).alias("raw"), F.countDistinct("id").alias("unique_ids"))
    bad_ids = rejects.select(F.col("key").alias("_bad")).distinct()
    invalid = bad_ids.agg(F.count(F.lit(1)).alias("invalid"))
    written = (
        current.join(bad_ids, current["id"].cast("string") == bad_ids["_bad"], "left_anti")
        .agg(F.count(F.lit(1)).alias("written"))
    )
    # three one-row aggregates side by side
    j = raw.withColumn("_k", F.lit(1)).join(invalid.withColumn("_k", F.lit(1)), "_k").join(
        written.withColumn("_k", F.lit(1)), "_k"
    )
    noop = F.col("unique_ids") - F.col("written") - F.col("invalid")
    status = (
        F.when(F.lit(cap is not None) & (F.col("raw") >= F.lit(cap if cap is not None else 0)), "limit")
        .when(F.col("written") + noop + F.col("invalid") != F.col("unique_ids"), "write_mismatch")
        .when((F.col("invalid") > INVALID_MAX_ROWS) | (F.col("invalid") > F.col("unique_ids") * INVALID_MAX_SHARE), "bad_data")
        .otherwise("complete")
    )
    return j.select(
        F.col("raw").cast("bigint").alias("raw"),
        F.col("unique_ids").cast("bigint").alias("unique_ids"),
        F.col("written").cast("bigint").alias("written"),
        noop.cast("bigint").alias("noop"),
        F.col("invalid").cast("bigint").alias("invalid"),
        status.alias("status"),
    )


# --------------------------------------------------------------------------- references


def orphan_lines(manifest_lines: DataFrame) -> DataFrame:
    """Current lines naming a pickup code that no pickup has."""
    return manifest_lines.where(~F.col("pickup_known")).select(
        F.col("orphan_pick_sequence_code").alias("code"), "created_at", "sequence_code"
    )


def orphan_manifest_lines(manifest_lines: DataFrame) -> DataFrame:
    children = manifest_lines.where(
        F.coalesce(F.col("pick_sequence_code"), F.col("orphan_pick_sequence_code")).isNotNull()
    ).agg(F.count(F.lit(1)).alias("children"), F.count_if(~F.col("pickup_known")).alias("orphans"))
    sample = (
        orphan_lines(manifest_lines)
        .select("code")
        .distinct()
        .orderBy("code")
        .limit(ORPHAN_SAMPLE)
        .agg(F.array_sort(F.collect_list("code")).alias("sample"))
    )
    j = children.withColumn("_k", F.lit(1)).join(sample.withColumn("_k", F.lit(1)), "_k")
    share = F.when(F.col("children") > 0, F.col("orphans") / F.col("children")).otherwise(F.lit(0))
    return j.select(
        F.col("children").cast("bigint").alias("children"),
        F.col("orphans").cast("bigint").alias("orphans"),
        share.cast("decimal(9,4)").alias("share"),
        ((F.col("orphans") <= ORPHAN_MAX_ROWS) & (share <= ORPHAN_MAX_SHARE)).alias("tolerated"),
        F.coalesce("sample", F.array().cast("array<bigint>")).alias("sample"),
    )


def backfill_parents(manifest_lines: DataFrame) -> DataFrame:
    o = orphan_lines(manifest_lines).select(local_date("created_at").alias("d"))
    bounds = o.agg(F.min("d").alias("oldest"), F.max("d").alias("latest"), F.count(F.lit(1)).alias("orphans"))
    start = F.greatest(F.date_sub("oldest", BACKFILL_LEAD_DAYS), F.date_sub("latest", BACKFILL_MAX_DAYS))
    b = bounds.select(start.alias("reload_start"), F.col("latest").alias("reload_end"), "orphans")
    rem = o.join(F.broadcast(b), o["d"] < b["reload_start"]).agg(F.count(F.lit(1)).alias("remainder"))
    j = b.withColumn("_k", F.lit(1)).join(rem.withColumn("_k", F.lit(1)), "_k")
    return j.select(
        "reload_start", "reload_end", F.col("orphans").cast("bigint").alias("orphans"),
        F.col("remainder").cast("bigint").alias("remainder"),
    )


# --------------------------------------------------------------------------- run reconciliation


def reconcile_run_counts(run_log: DataFrame, stamps: Mapping[str, DataFrame]) -> DataFrame:
    """Latest COMPLETO run per entity against arrivals stamped in its interval.

    ``stamps`` maps entity to a frame with one ``extracted_at`` column per arrival.  The
    stamps of all entities are scanned once as one union and joined to the latest run of
    their entity (one row per entity, so that side is broadcast), filtered to the run's
    interval and counted per entity in one aggregation."""
    spark = run_log.sparkSession
    order = Window.partitionBy("entity").orderBy(F.col("started_at").desc(), F.col("execution_uuid").desc())
    latest = (
        run_log.where(F.col("status") == "COMPLETO")
        .withColumn("_rn", F.row_number().over(order))
        .where(F.col("_rn") == 1)
        .select("entity", "started_at", "finished_at", F.col("written_count").cast("bigint").alias("logged"))
    )
    all_stamps = None
    for entity, df in stamps.items():
        part = df.select(F.lit(entity).alias("entity"), "extracted_at")
        all_stamps = part if all_stamps is None else all_stamps.unionByName(part)
    in_run = F.col("extracted_at").between(F.col("started_at"), F.coalesce(F.col("finished_at"), F.col("started_at")))
    stored = (
        all_stamps.join(F.broadcast(latest.select("entity", "started_at", "finished_at")), "entity")
        .where(in_run)
        .groupBy("entity")
        .agg(F.count(F.lit(1)).alias("stored"))
    )
    entities = spark.createDataFrame([(e,) for e in stamps], "entity string")
    out = entities.join(latest.select("entity", "logged"), "entity", "left").join(stored, "entity", "left")
    out = out.withColumn("stored", F.coalesce("stored", F.lit(0)))
    diff = F.col("logged") - F.col("stored")
    verdict = (
        F.when(F.col("logged").isNull(), "no_log")
        .when(diff == 0, "equal")
        .when((diff >= 1) & (diff <= 5), "short_small")
        .when(diff > 5, "short")
        .otherwise("surplus")
    )
    stored_out = F.when(F.col("logged").isNotNull(), F.coalesce("stored", F.lit(0))).cast("bigint")
    return out.select("entity", "logged", stored_out.alias("stored"), verdict.alias("verdict"))


def quality_scorecard(keys: DataFrame, counts: DataFrame, freshness: DataFrame, orphans: DataFrame) -> DataFrame:
    k = keys.select(F.col("table_name").alias("entity"), "check", (F.col("value") == 0).alias("passed"))
    c = counts.select(
        "entity",
        F.lit("completeness").alias("check"),
        (F.col("verdict").isin("equal") | ((F.col("verdict") == "short_small") & (F.col("logged") - F.col("stored") <= 1))).alias("passed"),
    )
    f = freshness.select("entity", F.lit("freshness").alias("check"), (F.col("verdict") != "fail").alias("passed"))
    o = orphans.select(F.lit("manifests").alias("entity"), F.lit("references").alias("check"), F.col("tolerated").alias("passed"))
    checks = k.unionByName(c).unionByName(f).unionByName(o)
    overall = checks.groupBy("entity").agg(F.bool_and("passed").alias("passed")).select(
        "entity", F.lit("overall").alias("check"), "passed"
    )
    return checks.unionByName(overall)


# --------------------------------------------------------------------------- manifests


PROMOTED_FIELDS = ["km", "total_cost", "manifest_freights_total"]


def check_promoted_fields(manifest_feed: DataFrame, fields: Sequence[str] = tuple(PROMOTED_FIELDS)) -> DataFrame:
    out = None
    for f in fields:
        pv = F.get_json_object("payload", f"$.{f}").try_cast("decimal(18,2)")
        typed = F.coalesce(F.col(f), F.lit(0))
        rows = manifest_feed.where((pv != 0) & (typed == 0)).select("arrival_seq", F.lit(f).alias("field"), pv.alias("payload_value"))
        out = rows if out is None else out.unionByName(rows)
    return out


def reconcile_manifest_measures(fact: DataFrame, lines: DataFrame) -> DataFrame:
    zero = F.lit(0).cast("decimal(18,2)")
    re = lines.groupBy("sequence_code").agg(
        (
            F.coalesce(F.max("vehicle_weight_capacity"), zero)
            + F.coalesce(F.max("trailer1_weight_capacity"), zero)
            + F.coalesce(F.max("trailer2_weight_capacity"), zero)
        ).cast("decimal(18,2)").alias("_capacity"),
        local_date(F.coalesce(F.max("departed_at"), F.max("created_at"))).alias("_date"),
    )
    j = fact.join(re, "sequence_code", "left")
    return j.select(
        "sequence_code",
        F.col("capacity").eqNullSafe(F.col("_capacity")).alias("capacity_match"),
        F.col("fact_date").eqNullSafe(F.col("_date")).alias("date_match"),
    )


def fingerprint_table(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Row count and an order-independent digest: the exact sum of the first 15 hex digits
    of each row's SHA-256.  Partial sums combine on the map side; no sort is needed.

    Instants and zoneless timestamps enter the hash as epoch microseconds, so the digest
    does not depend on the session time zone."""
    types = dict(df.dtypes)

    def stable(c: str) -> Column:
        if types[c] == "timestamp":
            return micros(c)
        if types[c] == "timestamp_ntz":
            return ntz_micros(c)
        return F.col(c)

    h = sha_fields(*[stable(c) for c in [key, *columns]], empty_token=True)
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum(hex_prefix_value(h)), F.lit(0)).cast("decimal(38,0)").alias("digest"),
    )


def status_catalog_coverage(pickup_feed: DataFrame, catalog: DataFrame) -> DataFrame:
    spark = pickup_feed.sparkSession
    codes = pickup_feed.select(
        status_code("status").alias("code"),
        (F.col("status_updated_text").isNotNull() & pickup_status_at("status_updated_text").isNull()).alias("_unparsed"),
    )
    cat = catalog.select(F.col("code").alias("_c"))
    j = codes.join(F.broadcast(cat), codes["code"] == cat["_c"], "left")
    unknown = F.col("code").isNotNull() & F.col("_c").isNull()
    stats = j.agg(
        F.countDistinct(F.when(unknown, F.col("code"))).alias("unknown_codes"),
        F.count_if(unknown).alias("unknown_rows"),
        F.count_if("_unparsed").alias("unparsed_times"),
    )
    seen = codes.select("code").distinct()
    missing = cat.join(seen, cat["_c"] == seen["code"], "left_anti").agg(F.count(F.lit(1)).alias("missing_expected"))
    j2 = stats.withColumn("_k", F.lit(1)).join(missing.withColumn("_k", F.lit(1)), "_k")
    names = ["unknown_codes", "unknown_rows", "unparsed_times", "missing_expected"]
    return j2.select(
        F.inline(F.array(*[F.struct(F.lit(n).alias("measure"), F.col(n).cast("bigint").alias("value")) for n in names]))
    )


def diff_fields(manifest_feed: DataFrame, current_lines: DataFrame) -> DataFrame:
    """Field-by-field comparison of each line's latest landed payload (the source) with the
    stored current line's payload, classed per path: equal, numeric_equal, instant_equal,
    unexpected_null, truncated, zone_drift, source_only or different.  Counts per class."""
    from freightlake.operators.dedupe import latest_by
    from freightlake.plans.loads import manifest_line_key

    keyed = manifest_line_key(manifest_feed)
    source = latest_by(keyed, ["sequence_code", "line_pickup", "line_mdfe"], [F.col("arrival_seq")]).select(
        "sequence_code", "line_pickup", "line_mdfe", "payload"
    )
    ship_package(manifest_feed.sparkSession)
    keep = ["sequence_code", "line_pickup", "line_mdfe"]
    stored = current_lines.select(*keep, F.col("payload").alias("stored"))
    both = source.join(stored, keep, "left").select(leaf_list("payload").alias("source"), leaf_list("stored").alias("stored"))
    # Both payloads of a line are compared where they meet, field by field.
    j = both.select(F.explode("source").alias("leaf"), "stored").select(
        "leaf.path", F.col("leaf.value").alias("src"), F.expr("get(filter(stored, other -> other.path = leaf.path), 0).value").alias("dst")
    )
    src_txt = F.regexp_replace(F.col("src"), r'^"|"$', "")
    dst_txt = F.regexp_replace(F.col("dst"), r'^"|"$', "")
    src_num, dst_num = src_txt.try_cast("decimal(38,10)"), dst_txt.try_cast("decimal(38,10)")
    src_ts, dst_ts = F.try_to_timestamp(src_txt), F.try_to_timestamp(dst_txt)
    hours = F.timestamp_diff("SECOND", dst_ts, src_ts) / 3600
    cls = (
        F.when(F.col("dst").isNull(), "source_only")
        .when(F.col("src") == F.col("dst"), "equal")
        .when((F.col("dst") == "null") & (F.col("src") != "null"), "unexpected_null")
        .when(src_num.isNotNull() & (src_num == dst_num), "numeric_equal")
        .when(src_ts.isNotNull() & (src_ts == dst_ts), "instant_equal")
        .when((F.length(dst_txt) >= 6) & (F.length(dst_txt) < F.length(src_txt)) & src_txt.startswith(dst_txt), "truncated")
        .when(src_ts.isNotNull() & dst_ts.isNotNull() & (hours == F.floor(hours)) & (F.abs(hours) <= 5), "zone_drift")
        .otherwise("different")
    )
    return j.groupBy(generic_path("path").alias("path"), cls.alias("class")).agg(F.count(F.lit(1)).alias("fields"))


def judge_drift(snapshots: DataFrame, run_log: DataFrame, tolerances: DataFrame) -> DataFrame:
    """Differences of each complete listing from the one before it, against tolerances.

    Compared are listings of one entity whose windows have the same length: keys ``missing``
    since the earlier one, ``extra`` keys, and keys whose label or flag ``changed``. The limit,
    for keys and for changes alike, is clamp(ceil(pct x the larger count), min, max), plus
    ``per_10min`` for each ten minutes since the entity's last complete run, up to ``age_cap``;
    without such a run it is the whole ``age_cap``.
    """
    rows = snapshots.where("complete").join(F.broadcast(tolerances.select("entity")), "entity")
    lists = rows.groupBy("entity", "snapshot_id", "taken_at", F.datediff("window_end", "window_start").alias("days")).agg(
        F.countDistinct("source_key").alias("keys")
    )
    # Windows over one row per listing and per run.
    earlier = Window.partitionBy("entity", "days").orderBy("snapshot_id")
    finished = run_log.where(F.col("status").isin("COMPLETO", "RECONCILIADO") & F.col("api_complete")).select(
        "entity", F.col("finished_at").alias("at"), F.col("finished_at").alias("last_run")
    )
    pairs = (
        lists.withColumn("previous", F.lag(F.struct("snapshot_id", "keys")).over(earlier))
        .withColumn("at", F.col("taken_at"))
        .unionByName(finished, allowMissingColumns=True)
        .withColumn("last_run", F.max("last_run").over(Window.partitionBy("entity").orderBy("at")))
        .where("previous is not null")
        .select("entity", "snapshot_id", "taken_at", "last_run", F.greatest("keys", "previous.keys").alias("keys"), "previous.snapshot_id")
        .toDF("entity", "snapshot_id", "taken_at", "last_run", "keys", "prev_id")
    )

    value = F.struct(F.trim("label").alias("label"), "active")
    later = pairs.select("entity", F.col("snapshot_id").alias("of"), F.col("prev_id").alias("snapshot_id"))
    now = rows.join(F.broadcast(pairs.select("entity", "snapshot_id")), ["entity", "snapshot_id"]).select(
        "entity", F.col("snapshot_id").alias("of"), "source_key", value.alias("now")
    )
    was = rows.join(F.broadcast(later), ["entity", "snapshot_id"]).select("entity", "of", "source_key", value.alias("was"))
    by_key = now.unionByName(was, allowMissingColumns=True).groupBy("entity", "of", "source_key").agg(F.max("now").alias("now"), F.max("was").alias("was"))
    drift = by_key.groupBy("entity", F.col("of").alias("snapshot_id")).agg(
        F.count_if(F.col("now").isNull()).alias("missing"),
        F.count_if(F.col("was").isNull()).alias("extra"),
        F.count_if(F.col("now").isNotNull() & F.col("was").isNotNull() & ~F.col("now").eqNullSafe(F.col("was"))).alias("changed"),
    )
    judged = drift.join(F.broadcast(pairs), ["entity", "snapshot_id"]).join(F.broadcast(tolerances), "entity")
    by_count = F.least(F.greatest(F.ceil(F.col("pct") * F.col("keys")), F.col("min_limit")), F.col("max_limit"))
    minutes = F.timestamp_diff("MINUTE", F.col("last_run"), F.col("taken_at"))
    by_age = F.least(F.coalesce(F.floor(minutes / 10) * F.col("per_10min"), F.col("age_cap")), F.col("age_cap"))
    limit = (by_count + by_age).cast("bigint")
    within = (F.col("missing") + F.col("extra") <= limit) & (F.col("changed") <= limit)
    return judged.select(
        "entity", "snapshot_id", "prev_id", "missing", "extra", "changed", limit.alias("limit"), F.when(within, "ok").otherwise("drift").alias("verdict")
    )


# --------------------------------------------------------------------------- reference SQL
# Plain SQL (DuckDB dialect) over the landed tables stating what some jobs return.

CUSTOMER_KEYS_SQL = """
SELECT arrival_seq, CASE
    WHEN regexp_full_match(doc, '[0-9]{14}') THEN 'cnpj:' || doc
    WHEN length(trim(payer_name)) > 0 THEN 'nome:' || lower(trim(payer_name)) END AS customer_key
FROM (SELECT *, regexp_replace(payer_doc, '[./ \\t' || chr(160) || '-]', '', 'g') AS doc FROM invoice_feed)
"""

# Amount texts: drop 'R$', spaces and commas; a plain decimal with '.' as the point, else NULL.
_AMOUNT_SQL = (
    "CASE WHEN regexp_full_match(regexp_replace({c}, 'R\\$|\\s|,', '', 'g'), '-?[0-9]+(\\.[0-9]+)?') "
    "THEN CAST(regexp_replace({c}, 'R\\$|\\s|,', '', 'g') AS DECIMAL(18,{s})) END"
)

PARSE_AMOUNTS_SQL = f"""
SELECT 'tracking_feed' AS table_name, arrival_seq,
  {_AMOUNT_SQL.format(c='taxed_weight_text', s=3)} AS weight,
  {_AMOUNT_SQL.format(c='invoices_value_text', s=2)} AS amount
FROM tracking_feed
UNION ALL
SELECT 'payable_feed', arrival_seq, CAST(NULL AS DECIMAL(18,3)), {_AMOUNT_SQL.format(c='amount_due_text', s=2)}
FROM payable_feed
"""

PARSE_STATUS_TIMES_SQL = """
SELECT arrival_seq, status_at,
  CASE WHEN status_at IS NOT NULL THEN strftime(timezone('UTC', status_at) - INTERVAL 3 HOUR, '%H:%M:%S') END
    AS time_of_day
FROM (
  SELECT arrival_seq,
    CASE WHEN regexp_full_match(trim(status_updated_text), '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN CAST(try_strptime(trim(status_updated_text), '%d/%m/%Y %H:%M:%S') + INTERVAL 3 HOUR AS TIMESTAMP)
              AT TIME ZONE 'UTC'
         ELSE try_strptime(trim(status_updated_text), '%Y-%m-%dT%H:%M:%S%z') END AS status_at
  FROM pickup_feed)
"""

RUN_HEALTH_SQL = """
SELECT CAST(started_at AS DATE) AS day, entity, count(*) AS runs,
  count(*) FILTER (WHERE status IS NULL OR status NOT IN ('COMPLETO', 'RECONCILIADO', 'RUNNING')) AS failures,
  CAST(sum(written_count) AS BIGINT) AS written,
  avg(epoch(finished_at) - epoch(started_at)) FILTER (WHERE finished_at IS NOT NULL) AS mean_seconds
FROM run_log
GROUP BY 1, 2
"""

AUDIT_PAGES_SQL = """
WITH pages AS (
  SELECT batch_id, page_cursor, count(*) AS rows, min(id) AS min_id, max(id) AS max_id,
    bool_or(coalesce(has_next_page, false)) AS has_next
  FROM (SELECT DISTINCT * FROM shipment_feed)
  GROUP BY batch_id, page_cursor),
repeated AS (
  SELECT page_cursor FROM pages WHERE page_cursor IS NOT NULL
  GROUP BY page_cursor HAVING count(DISTINCT batch_id) > 1)
SELECT batch_id, page_cursor, rows, min_id, max_id, CASE
    WHEN page_cursor IS NULL AND has_next THEN 'missing_cursor'
    WHEN page_cursor IN (SELECT page_cursor FROM repeated) THEN 'repeated_cursor' END AS fault
FROM pages
"""

# Row rules: tax IDs are 14 or 11 digits after removing . - / spaces and tabs; dates lie in
# 2000-01-01..2100-12-31 (instants by their local date).
_DOC_BAD = (
    "({c} IS NOT NULL AND NOT regexp_full_match(regexp_replace({c}, '[./ \\t' || chr(160) || '-]', '', 'g'), "
    "'[0-9]{{14}}|[0-9]{{11}}'))"
)
_LOCAL = "CAST(timezone('UTC', {c}) - INTERVAL 3 HOUR AS DATE)"


def _dates_bad(instants: list[str], days: list[str]) -> str:
    parts = [_LOCAL.format(c=c) for c in instants] + [f"CAST({c} AS DATE)" for c in days]
    return "coalesce(" + " OR ".join(f"({p} NOT BETWEEN DATE '2000-01-01' AND DATE '2100-12-31')" for p in parts) + ", false)"


_AMOUNT_DUE = (
    "CASE WHEN regexp_full_match(regexp_replace(amount_due_text, 'R\\$|\\s|,', '', 'g'), '-?[0-9]+(\\.[0-9]+)?') "
    "THEN CAST(regexp_replace(amount_due_text, 'R\\$|\\s|,', '', 'g') AS DECIMAL(18,2)) END"
)

_SHIPMENT_RULES = [
    ("required_key", "id IS NULL"),
    ("positive_key", "coalesce(id <= 0, false)"),
    ("non_negative_amount", "coalesce(total_value < 0, false)"),
    ("tax_id", _DOC_BAD.format(c="payer_doc")),
    (
        "date_range",
        _dates_bad(
            ["service_at", "created_at", "finished_at", "performance_finished_at", "cte_created_at", "cte_issued_at"],
            ["promised_date", "extracted_at"],
        ),
    ),
]
_INVOICE_RULES = [
    ("required_key", "coalesce(CAST(nfse_number AS VARCHAR), cte_key, invoice_number, CAST(billing_id AS VARCHAR)) IS NULL"),
    ("positive_key", "coalesce(billing_id <= 0 OR nfse_number <= 0 OR cte_number <= 0, false)"),
    ("non_negative_amount", "coalesce(title_value < 0 OR invoice_value < 0 OR freight_value < 0, false)"),
    ("tax_id", _DOC_BAD.format(c="payer_doc")),
    ("date_range", _dates_bad(["cte_issued_at"], ["invoice_issue_date", "due_date", "settled_date", "extracted_at"])),
]
_PAYABLE_RULES = [
    ("required_key", "sequence_code IS NULL"),
    ("positive_key", "coalesce(sequence_code <= 0, false)"),
    ("non_negative_amount", f"coalesce({_AMOUNT_DUE} < 0, false)"),
    ("date_range", _dates_bad(["created_at"], ["issue_date", "settled_date", "transaction_date", "extracted_at"])),
]


def _rejects_sql(table: str, key: str, rule_list) -> str:
    return "\nUNION\n".join(
        f"SELECT '{table}' AS table_name, arrival_seq, '{name}' AS rule, {key} AS key FROM {table} WHERE {cond}"
        for name, cond in rule_list
    )


VALIDATE_ROWS_SQL = "\nUNION\n".join(
    [
        _rejects_sql("shipment_feed", "CAST(id AS VARCHAR)", _SHIPMENT_RULES),
        _rejects_sql(
            "invoice_feed",
            "coalesce(CAST(nfse_number AS VARCHAR), cte_key, invoice_number, CAST(billing_id AS VARCHAR))",
            _INVOICE_RULES,
        ),
        _rejects_sql("payable_feed", "CAST(sequence_code AS VARCHAR)", _PAYABLE_RULES),
    ]
).replace("{{", "{").replace("}}", "}")

SUMMARIZE_LOAD_SQL = (
    "WITH RECURSIVE"
    + CURRENT_SHIPMENTS_CTE
    + ", bad AS (SELECT DISTINCT key FROM ("
    + _rejects_sql("shipment_feed", "CAST(id AS VARCHAR)", _SHIPMENT_RULES).replace("{{", "{").replace("}}", "}")
    + """)),
counts AS (
  SELECT (SELECT count(*) FROM shipment_feed) AS raw, (SELECT count(DISTINCT id) FROM shipment_feed) AS unique_ids,
    (SELECT count(*) FROM bad) AS invalid,
    (SELECT count(*) FROM current_shipments WHERE CAST(id AS VARCHAR) NOT IN (SELECT key FROM bad WHERE key IS NOT NULL))
      AS written)
SELECT raw, unique_ids, written, unique_ids - written - invalid AS noop, invalid,
  CASE WHEN invalid > 500 OR invalid > unique_ids * 0.025 THEN 'bad_data' ELSE 'complete' END AS status
FROM counts
"""
)

REPAIR_AMBIGUOUS_DATES_SQL = """
SELECT arrival_seq, CASE WHEN NOT slash THEN iso WHEN use_d THEN d ELSE m END AS started_at, use_d AS day_first
FROM (
  SELECT *, coalesce(slash AND (m IS NULL OR m > finished_at) AND d IS NOT NULL AND NOT (d > finished_at), false)
    AS use_d
  FROM (
    SELECT arrival_seq, finished_at,
      regexp_full_match(trim(started_at_text), '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}') AS slash,
      CAST(try_strptime(trim(started_at_text), '%m/%d/%Y %H:%M') + INTERVAL 3 HOUR AS TIMESTAMP) AT TIME ZONE 'UTC' AS m,
      CAST(try_strptime(trim(started_at_text), '%d/%m/%Y %H:%M') + INTERVAL 3 HOUR AS TIMESTAMP) AT TIME ZONE 'UTC' AS d,
      try_strptime(regexp_replace(trim(started_at_text), 'Z$', '+00:00'), '%Y-%m-%dT%H:%M:%S%z') AS iso
    FROM scan_feed))
"""

CHECK_PROMOTED_FIELDS_SQL = "\nUNION ALL\n".join(
    f"""SELECT arrival_seq, '{f}' AS field, payload_value FROM (
  SELECT arrival_seq, {f},
    CASE WHEN json_valid(payload) THEN TRY_CAST(json_extract_string(payload, '$.{f}') AS DECIMAL(18,2)) END
      AS payload_value
  FROM manifest_feed)
WHERE payload_value <> 0 AND coalesce({f}, 0) = 0"""
    for f in PROMOTED_FIELDS
)

# Secrets masked in run errors: bearer tokens, token/password/user parameters, and tax IDs
# of 14 or 11 digits (punctuated or not) not touching other digits.
REDACT_RUN_ERRORS_SQL = r"""
SELECT execution_uuid,
  regexp_replace(
    regexp_replace(
      regexp_replace(
        regexp_replace(error_message, '(?i)(\bBearer\s+)[A-Za-z0-9\-._~+/]+=*', '\1***', 'g'),
        '(?i)(\b(?:token|password|user)\s*=\s*)[^\s&,;]+', '\1***', 'g'),
      '(^|[^0-9])[0-9]{2}\.?[0-9]{3}\.?[0-9]{3}/?[0-9]{4}-?[0-9]{2}($|[^0-9])', '\1***\2', 'g'),
    '(^|[^0-9])[0-9]{3}\.?[0-9]{3}\.?[0-9]{3}-?[0-9]{2}($|[^0-9])', '\1***\2', 'g') AS error_message
FROM run_log
"""
