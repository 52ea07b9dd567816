"""Loading jobs: landed feeds to current-state tables.

Each ``current_*`` function returns the full current table of an entity (every landed
column plus derived ones) and is what facts, serving tables and audits build on; each
``load_*`` function projects the published columns of that table.

Closed-form rules (newest wins, with a total tie-break) run as partial aggregations
(``max_by``/``min_by``).  Rules where an arrival is tested against the row stored before it
(freshness guard with carry-forward, terminal status beating a newer open one) run as a
streamed ordered fold over compact columns; the surviving arrival is then joined back to its
full row on the JVM side. Where the stored row only ever moves forward (content change,
sticky proof), running maxima over a key's arrivals take the fold's place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType
from pyspark.sql.window import Window

from freightlake.functions.amounts import parse_amount
from freightlake.functions.hashing import sha_fields
from freightlake.functions.text import digits, fold, status_code, strip_accents
from freightlake.functions.times import (
    date_local_end,
    date_local_start,
    micros,
    micros_to_ntz,
    ntz_micros,
    parse_iso_offset,
    parse_local,
)
from freightlake.operators.dedupe import latest_by
from freightlake.operators.fold import first_present, ge, join_survivors, ordered_fold, project_to
from freightlake.operators.joins import left_join_keyed

# Shipment statuses that end a shipment's life cycle.
SHIPMENT_TERMINAL = ["finished", "delivered", "cancelled", "canceled"]
# Pickup status codes that end a pickup's life cycle.
PICKUP_TERMINAL = ["finished", "done", "cancelled", "canceled"]
# Arrivals that a fold can follow and match with their full rows.
IDENTIFIED = "id IS NOT NULL AND arrival_seq IS NOT NULL"
# Manifest metrics that a zeroed copy may take from another copy of the same line.
MANIFEST_METRICS = [
    "km",
    "total_cost",
    "manifest_freights_total",
    "vehicle_weight_capacity",
    "trailer1_weight_capacity",
    "trailer2_weight_capacity",
    "total_taxed_weight",
    "items_count",
]


def _max_or_none(a, b):
    if a is None:
        return b
    if b is None:
        return a
    return max(a, b)


def _ts(c: str) -> Column:
    return F.timestamp_micros(F.col(c).cast("long"))


# --------------------------------------------------------------------------- shipments


def merge_shipment(s, a):
    """The stored row of a shipment after one more arrival; both as dicts of ``fold_columns``."""
    if s is None:
        return a
    if not s["terminal"] and a["terminal"]:
        a = dict(a)
        for k in ("f", "p", "c1", "c2"):
            if a[k] is None:
                a[k] = s[k]
    fa = first_present(a["c1"], a["c2"], a["c3"], a["c4"])
    fs = first_present(s["c1"], s["c2"], s["c3"], s["c4"])
    if fs is None or ge(fa, fs):
        return a
    s = dict(s)
    s["e"] = _max_or_none(s["e"], a["e"])
    return s


_SHIPMENT_FOLD_SCHEMA = StructType(
    [StructField(n, LongType()) for n in ("id", "arrival_seq", "_src", "f", "p", "c1", "c2", "e")]
)


def _shipment_finish(s):
    return {
        k: (None if s[k] is None else int(s[k])) for k in ("id", "arrival_seq", "_src", "f", "p", "c1", "c2", "e")
    }


CARRIED_TIMES = ["finished_at", "performance_finished_at", "cte_created_at", "cte_issued_at", "extracted_at"]


def fold_columns() -> list[Column]:
    """What the shipment merge needs of an arrival."""
    return [
        F.col("id"),
        F.col("arrival_seq"),
        F.col("terminal"),
        micros("cte_created_at").alias("c1"),
        micros("cte_issued_at").alias("c2"),
        micros("created_at").alias("c3"),
        micros("service_at").alias("c4"),
        micros("finished_at").alias("f"),
        micros("performance_finished_at").alias("p"),
        ntz_micros("extracted_at").alias("e"),
    ]


def prepare_shipments(feed: DataFrame) -> DataFrame:
    """Arrivals with the normalized status and its terminal flag (copies are dropped by
    the merge, inside the partitions it already uses)."""
    status = F.lower(F.trim("status"))
    return (
        feed.withColumn("status_raw", F.col("status"))
        .withColumn("status", status)
        .withColumn("terminal", F.coalesce(status.isin(SHIPMENT_TERMINAL), F.lit(False)))
    )


def merge_shipments(prepared: DataFrame, state: DataFrame | None = None) -> DataFrame:
    """Apply arrivals in ``arrival_seq`` order under the freshness guard with carry-forward.

    With ``state`` (rows of a previous merge, same columns as ``prepared``), each stored row
    is the starting point of its id's fold, so merging batches one after another equals
    merging their union at once.

    The full rows are shuffled once, by id.  Dropping identical copies, the fold and the
    join of each id's surviving arrival back to its full row all run inside those
    partitions; only the compact fold output moves again.  Rows without an id or arrival
    number can't be matched afterwards.  They are left out before the shuffle: a filter that
    reached only some uses of the partitions would have the full rows shuffled for each.
    """
    src = prepared.withColumn("_src", F.lit(1))
    if state is not None:
        src = state.select(*prepared.columns).withColumn("_src", F.lit(0)).unionByName(src)
    by_id = src.where(IDENTIFIED).repartition("id").dropDuplicates()
    compact = by_id.select("_src", *fold_columns())
    survivors = ordered_fold(
        compact, ["id"], ["_src", "arrival_seq"], merge_shipment, _shipment_finish, _SHIPMENT_FOLD_SCHEMA,
        single=project_to(_SHIPMENT_FOLD_SCHEMA), partitioned=True,
    ).select(
        F.col("id").alias("_sid"), F.col("arrival_seq").alias("_sseq"), F.col("_src").alias("_ssrc"),
        "f", "p", "c1", "c2", "e",
    )
    rows = by_id.drop(*CARRIED_TIMES)
    # id is the only join key; the arrival match is a residual condition, so the full rows
    # keep their id partitioning and are not shuffled again
    match = (
        (rows["id"] == survivors["_sid"])
        & ((rows["arrival_seq"] - survivors["_sseq"]) == 0)
        & ((rows["_src"] - survivors["_ssrc"]) == 0)
    )
    return with_carried_times(rows.join(survivors, match, "inner"), [c for c in rows.columns if c != "_src"])


def with_carried_times(joined: DataFrame, columns: list[str]) -> DataFrame:
    """``columns`` of surviving arrivals, with the times that the fold carried forward."""
    return joined.select(
        *columns,
        _ts("f").alias("finished_at"),
        _ts("p").alias("performance_finished_at"),
        _ts("c1").alias("cte_created_at"),
        _ts("c2").alias("cte_issued_at"),
        micros_to_ntz("e").alias("extracted_at"),
    )


def merge_into_state(prepared: DataFrame, state: DataFrame | None) -> DataFrame:
    """Next state after merging a batch of arrivals into a stored state.

    Only ids with arrivals in the batch are re-folded (each from its stored row); every
    other stored row passes through unchanged, so the fold's work follows the batch, not
    the whole state.
    """
    if state is None:
        return merge_shipments(prepared)
    ids = prepared.select("id").distinct()
    touched = state.join(ids, "id", "left_semi")
    untouched = state.join(ids, "id", "left_anti")
    return untouched.unionByName(merge_shipments(prepared, touched).select(*state.columns))


def with_shipment_columns(merged: DataFrame) -> DataFrame:
    """Derived columns of current shipments: ``payer_doc_digits`` and ``billing_at``."""
    return merged.withColumn("payer_doc_digits", digits("payer_doc")).withColumn(
        "billing_at", F.coalesce("cte_issued_at", "service_at")
    )


def current_shipments(feed: DataFrame) -> DataFrame:
    """Current shipments: one row per id, every landed column plus derived ones."""
    return with_shipment_columns(merge_shipments(prepare_shipments(feed)))


SHIPMENT_COLUMNS = [
    "id",
    "waybill",
    "status",
    "service_at",
    "finished_at",
    "cte_issued_at",
    "promised_date",
    "payer_doc_digits",
    "total_value",
    "billing_at",
    "extracted_at",
    "arrival_seq",
]


def load_shipments(feed: DataFrame) -> DataFrame:
    return current_shipments(feed).select(*SHIPMENT_COLUMNS)


# --------------------------------------------------------------------------- pickups


def pickup_status_at(text: Column | str) -> Column:
    """Pickup status time: day-first ``dd/MM/yyyy HH:mm:ss`` local, or ISO with an offset."""
    t = F.col(text) if isinstance(text, str) else text
    return F.when(
        F.trim(t).rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}$"),
        parse_local(t, "dd/MM/yyyy HH:mm:ss"),
    ).otherwise(parse_iso_offset(t))


def _pickup_step(s, a):
    if s is None:
        return a
    if s["fresh"] is None or ge(a["fresh"], s["fresh"]) or (not s["terminal"] and a["terminal"]):
        return a
    s = dict(s)
    s["e"] = _max_or_none(s["e"], a["e"])
    return s


_PICKUP_FOLD_SCHEMA = StructType(
    [StructField("id", StringType()), StructField("arrival_seq", LongType()), StructField("e", LongType())]
)


def _pickup_finish(s):
    return {"id": s["id"], "arrival_seq": int(s["arrival_seq"]), "e": None if s["e"] is None else int(s["e"])}


def current_pickups(feed: DataFrame) -> DataFrame:
    """Current pickups; a terminal arrival replaces an open stored row even when older."""
    code = status_code("status")
    # one shuffle of the full rows by id; copies are dropped and the fold runs in place
    prepared = (
        feed.where(IDENTIFIED)
        .repartition("id")
        .dropDuplicates()
        .withColumn("status_raw", F.col("status"))
        .withColumn("status", code)
        .withColumn("terminal", F.coalesce(code.isin(PICKUP_TERMINAL), F.lit(False)))
        .withColumn("status_at", pickup_status_at("status_updated_text"))
    )
    fresh = F.coalesce(
        micros("status_at"),
        micros(date_local_start("finish_date")),
        micros(date_local_start("service_date")),
        micros(date_local_start("request_date")),
    )
    compact = prepared.select("id", "arrival_seq", "terminal", fresh.alias("fresh"), ntz_micros("extracted_at").alias("e"))
    survivors = ordered_fold(
        compact, ["id"], ["arrival_seq"], _pickup_step, _pickup_finish, _PICKUP_FOLD_SCHEMA,
        single=project_to(_PICKUP_FOLD_SCHEMA), partitioned=True,
    )
    rows = prepared.drop("extracted_at")
    cancelled = F.col("status").isin("cancelled", "canceled")
    reason = F.trim("cancellation_reason")
    action = (
        F.when(F.col("status").isin("finished", "done"), F.lit("performed"))
        .when(cancelled & (F.length(reason) > 0), reason)
        .when(cancelled, F.lit("cancelled"))
        .otherwise(F.lit("pending"))
    )
    return (
        join_survivors(rows, survivors, ["id"], ["arrival_seq"])
        .withColumn("extracted_at", micros_to_ntz("e"))
        .drop("e")
        .withColumn("action", action)
        .withColumn("items", F.array_sort(F.array_distinct(F.filter("pick_item_ids", lambda x: x.isNotNull()))))
    )


def load_pickups(feed: DataFrame) -> DataFrame:
    return current_pickups(feed).select(
        "id", "sequence_code", "status", "status_at", "action", "items", "request_date", "extracted_at"
    )


# --------------------------------------------------------------------------- manifests


def manifest_line_key(df: DataFrame) -> DataFrame:
    return df.withColumn("line_pickup", F.coalesce("pick_sequence_code", "line_id", F.lit(-1).cast("long"))).withColumn(
        "line_mdfe", F.coalesce("mdfe_number", F.lit(-1))
    )


def current_manifest_lines(feed: DataFrame, pickup_feed: DataFrame) -> DataFrame:
    """Current manifest lines: best copy per line key, zeroed metrics filled from the others.

    The survivor has the latest finished_at, then latest created_at (NULL oldest), then the
    most non-zero metrics, then the earliest arrival.  Everything is one partial
    aggregation per line key: ``min_by`` over the survivor order, and per metric the
    first non-zero value in that order.
    """
    keyed = manifest_line_key(feed)
    nonzero = sum(F.when(F.coalesce(F.col(m), F.lit(0)) != 0, 1).otherwise(0) for m in MANIFEST_METRICS)
    rank = F.struct(
        F.col("finished_at").isNull().alias("fn"),
        F.coalesce(-micros("finished_at"), F.lit(0)).alias("f"),
        F.col("created_at").isNull().alias("cn"),
        F.coalesce(-micros("created_at"), F.lit(0)).alias("c"),
        (-nonzero).alias("nz"),
        F.col("arrival_seq").alias("s"),
    )
    keyed = keyed.withColumn("_rank", rank)
    aggs = [F.min_by(F.struct(*[F.col(c) for c in keyed.columns if c != "_rank"]), F.col("_rank")).alias("_r")]
    for m in MANIFEST_METRICS:
        aggs.append(F.min_by(F.col(m), F.when(F.coalesce(F.col(m), F.lit(0)) != 0, F.col("_rank"))).alias(f"_fill_{m}"))
    merged = keyed.groupBy("sequence_code", "line_pickup", "line_mdfe").agg(*aggs)
    out = merged.select("_r.*", *[f"_fill_{m}" for m in MANIFEST_METRICS])
    for m in MANIFEST_METRICS:
        out = out.withColumn(m, F.coalesce(F.col(f"_fill_{m}"), F.col(m))).drop(f"_fill_{m}")
    known_codes = pickup_feed.select(F.col("sequence_code").alias("pick_sequence_code")).distinct()
    out = left_join_keyed(
        out, known_codes.withColumn("_known", F.lit(True)), "pick_sequence_code", ["sequence_code", "line_pickup", "line_mdfe"]
    )
    pickup_known = F.col("pick_sequence_code").isNull() | F.col("_known").isNotNull()
    return (
        out.withColumn("status", F.lower(F.trim("status")))
        .withColumn("pickup_known", pickup_known)
        .withColumn("orphan_pick_sequence_code", F.when(~pickup_known, F.col("pick_sequence_code")))
        .withColumn("pick_sequence_code", F.when(pickup_known, F.col("pick_sequence_code")))
        .drop("_known")
    )


def load_manifests(feed: DataFrame, pickup_feed: DataFrame) -> DataFrame:
    return current_manifest_lines(feed, pickup_feed).select(
        "sequence_code",
        "line_pickup",
        "line_mdfe",
        "pick_sequence_code",
        "status",
        "finished_at",
        "km",
        "total_cost",
        "manifest_freights_total",
        "pickup_known",
    )


# --------------------------------------------------------------------------- tracking


def tracking_status_code(c: Column | str) -> Column:
    """Trimmed lower-case status without accents, spaces to '_', or ``sem_status``."""
    s = F.lower(F.trim(strip_accents(c)))
    code = F.regexp_replace(s, r"\s+", "_")
    return F.when(F.length(code) > 0, code).otherwise(F.lit("sem_status"))


def current_tracking(feed: DataFrame) -> DataFrame:
    """Current tracking rows: update only on a newer (or equal) service time with changed content.

    The stored service time is always the latest one so far, so an arrival is recent enough if
    none before it is later, and it changes the row if the recent one before it differs. The
    last change survives; arrivals after it only advance ``extracted_at``.
    """
    content = sha_fields(*[c for c in feed.columns if c not in ("arrival_seq", "extracted_at")], empty_token=True)
    arrivals = Window.partitionBy("sequence_number").orderBy("arrival_seq")
    earlier = arrivals.rowsBetween(Window.unboundedPreceding, -1)
    latest = F.max("service_at").over(earlier)
    recent = feed.withColumn("_recent", latest.isNull() | F.coalesce(F.col("service_at") >= latest, F.lit(False)))
    recent = recent.withColumn("_content", F.when(F.col("_recent"), content))
    stored = F.last("_content", ignorenulls=True).over(earlier)
    changed = recent.withColumn("_changed", F.col("_recent") & (stored.isNull() | (F.col("_content") != stored)))
    versions = changed.withColumn("_version", F.count_if("_changed").over(arrivals.rowsBetween(Window.unboundedPreceding, 0)))
    last = versions.groupBy("sequence_number").agg(
        F.max_by(F.struct(*[c for c in feed.columns if c != "extracted_at"]), F.when(F.col("_changed"), F.col("_version"))).alias("row"),
        F.max(F.struct("_version", "extracted_at")).alias("seen"),
    )
    return (
        last.select("row.*", "seen.extracted_at")
        .withColumn("status_code", tracking_status_code("status"))
        .withColumn("taxed_weight", parse_amount("taxed_weight_text", 3))
        .withColumn("invoices_value", parse_amount("invoices_value_text", 2))
    )


def load_tracking(feed: DataFrame) -> DataFrame:
    return current_tracking(feed).select(
        "sequence_number",
        "service_at",
        "status_code",
        "taxed_weight",
        "invoices_value",
        "destination_branch",
        "extracted_at",
    )


# --------------------------------------------------------------------------- quotes


def current_quotes(feed: DataFrame) -> DataFrame:
    fresh = F.coalesce(micros("nfse_issued_at"), micros("cte_issued_at"), micros("requested_at"))
    return latest_by(feed, ["sequence_code"], [fresh.isNotNull(), F.coalesce(fresh, F.lit(0)), F.col("arrival_seq")])


def load_quotes(feed: DataFrame) -> DataFrame:
    return current_quotes(feed).select(
        "sequence_code", "requested_at", "cte_issued_at", "nfse_issued_at", "customer_name", "total_value", "arrival_seq"
    )


# --------------------------------------------------------------------------- invoices


INVOICE_SOURCE_COLUMNS = [
    "billing_id",
    "cte_number",
    "cte_key",
    "nfse_number",
    "invoice_number",
    "status_cte",
    "status_cte_result",
    "payer_name",
    "payer_doc",
    "cte_issued_at",
    "invoice_issue_date",
    "due_date",
    "settled_date",
    "title_document",
    "title_value",
    "invoice_value",
    "freight_value",
]


def invoice_identity(feed: DataFrame) -> DataFrame:
    """Add ``identity_kind`` and ``unique_id`` (SHA-256 of kind, value and payer digits)."""
    kind = (
        F.when(F.col("nfse_number").isNotNull(), F.lit("nfse"))
        .when(F.col("cte_key").isNotNull(), F.lit("cte"))
        .when(F.col("invoice_number").isNotNull(), F.lit("invoice"))
        .when(F.col("billing_id").isNotNull(), F.lit("billing"))
        .otherwise(F.lit("fallback"))
    )
    fallback_value = F.concat_ws(
        "|",
        *[
            F.coalesce(F.when(F.col(c).cast("string") == "", F.lit("<empty>")).otherwise(F.col(c).cast("string")), F.lit("<null>"))
            for c in INVOICE_SOURCE_COLUMNS
        ],
    )
    value = (
        F.when(kind == "nfse", F.col("nfse_number").cast("string"))
        .when(kind == "cte", F.col("cte_key"))
        .when(kind == "invoice", F.col("invoice_number"))
        .when(kind == "billing", F.col("billing_id").cast("string"))
        .otherwise(fallback_value)
    )
    return feed.withColumn("identity_kind", kind).withColumn(
        "unique_id", sha_fields(kind, value, digits("payer_doc"), empty_token=True)
    )


def invoice_freshness(df: DataFrame) -> Column:
    return F.greatest(
        micros("cte_issued_at"),
        micros(date_local_end("invoice_issue_date")),
        micros(date_local_end("due_date")),
        micros(date_local_end("settled_date")),
    )


def current_invoices(feed: DataFrame) -> DataFrame:
    """Current receivable lines: freshest arrival per ``unique_id``, ties to the later one."""
    keyed = invoice_identity(feed)
    fresh = invoice_freshness(keyed)
    cur = latest_by(keyed, ["unique_id"], [fresh.isNotNull(), F.coalesce(fresh, F.lit(0)), F.col("arrival_seq")])
    has_nfse = F.col("nfse_number").isNotNull()
    for c in ("cte_number", "cte_key", "status_cte", "status_cte_result"):
        cur = cur.withColumn(c, F.when(~has_nfse, F.col(c)))
    return cur


def load_invoices(feed: DataFrame) -> DataFrame:
    return current_invoices(feed).select(
        "unique_id",
        "identity_kind",
        "cte_number",
        "nfse_number",
        "invoice_number",
        "payer_doc",
        "due_date",
        "settled_date",
        "title_value",
        "extracted_at",
    )


def invoice_aliases() -> Column:
    """Keys under which earlier releases stored an invoice line, in order of preference."""

    def named(prefix: str, column: str) -> Column:
        value = F.trim(F.col(column).cast("string"))
        return F.when(value != "", F.concat(F.lit(prefix), value))

    return F.array_compact(
        F.array(named("NFSE-", "nfse_number"), named("", "cte_key"), named("FATURA-", "invoice_number"), named("BILLING-", "billing_id"))
    )


# --------------------------------------------------------------------------- payables


def current_payables(feed: DataFrame, key: tuple[str, ...] = ("sequence_code",)) -> DataFrame:
    """Current payables: greatest of transaction, settlement and creation time wins.

    Cost-center splits share a ``sequence_code`` and collapse into one row by default;
    pass a wider ``key`` to keep them apart.
    """
    fresh = F.greatest(
        micros(date_local_end("transaction_date")), micros(date_local_end("settled_date")), micros("created_at")
    )
    cur = latest_by(feed, list(key), [fresh.isNotNull(), F.coalesce(fresh, F.lit(0)), F.col("arrival_seq")])
    return (
        cur.withColumn("amount_due", parse_amount("amount_due_text", 2))
        .withColumn("payment_status", F.when(F.col("paid"), F.lit("PAGO")).otherwise(F.lit("ABERTO")))
        .withColumn("account_leaf", F.substring_index("account_type", "::", -1))
    )


def load_payables(feed: DataFrame) -> DataFrame:
    return current_payables(feed).select(
        "sequence_code",
        "issue_date",
        "amount_due",
        "payment_status",
        "account_leaf",
        "supplier_name",
        "cost_center",
        "arrival_seq",
    )


# --------------------------------------------------------------------------- scan orders


def delivery_proof(text: Column | str) -> Column:
    """Folded text has 'comprovante', later 'entrega', later 'anexado'."""
    return F.coalesce(fold(text).rlike("comprovante.*entrega.*anexado"), F.lit(False))


def scan_started_at(text: Column | str) -> Column:
    """Scan start: month-first ``MM/dd/yyyy HH:mm`` local text, or ISO UTC."""
    t = F.col(text) if isinstance(text, str) else text
    return F.when(
        F.trim(t).rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}$"), parse_local(t, "MM/dd/yyyy HH:mm")
    ).otherwise(parse_iso_offset(t))


def scan_line_key(feed: DataFrame) -> DataFrame:
    return feed.withColumn("line_id", sha_fields("order_number", "waybill", "invoice_numbers", "started_at_text"))


def current_scan_lines(feed: DataFrame) -> DataFrame:
    """Current scan lines: the latest of the arrivals that are each newer than all before them.

    The delivery-proof flag never reverts once one of these arrivals has set it. Rows of a
    stored table, which have ``proof`` already, keep it.
    """
    proof = delivery_proof("last_occurrence")
    if "proof" in feed.columns:
        proof = proof | F.coalesce("proof", F.lit(False))
    lines = scan_line_key(feed).withColumn("started_at", scan_started_at("started_at_text")).withColumn("proof", proof)
    lines = lines.withColumn("_fresh", F.coalesce("performance_finished_at", "finished_at", "started_at"))
    earlier = Window.partitionBy("line_id").orderBy("arrival_seq").rowsBetween(Window.unboundedPreceding, -1)
    latest = F.max("_fresh").over(earlier)
    applied = lines.withColumn("_latest", latest).where(F.col("_latest").isNull() | (F.col("_fresh") > F.col("_latest")))
    columns = [c for c in lines.columns if c not in ("_fresh", "proof")]
    last = applied.groupBy("line_id").agg(F.max_by(F.struct(*columns), "arrival_seq").alias("row"), F.bool_or("proof").alias("proof"))
    return last.select("row.*", "proof")


def load_scan_orders(feed: DataFrame) -> DataFrame:
    return current_scan_lines(feed).select(
        "line_id", "order_number", "waybill", "started_at", "finished_at", "proof", "branch_nickname"
    )


# --------------------------------------------------------------------------- claims


def claim_key(feed: DataFrame) -> DataFrame:
    all_null = F.col("claim_number").isNull() & F.col("occurrence_number").isNull() & F.col("waybill").isNull()
    return feed.withColumn(
        "claim_id",
        F.when(all_null, F.sha2(F.trim("payload"), 256)).otherwise(
            sha_fields("claim_number", "occurrence_number", "waybill")
        ),
    )


def current_claims(feed: DataFrame) -> DataFrame:
    """Current claim lines: latest treatment wins, ties to the earlier arrival."""
    t = micros("treatment_at")
    return latest_by(claim_key(feed), ["claim_id"], [t.isNotNull(), F.coalesce(t, F.lit(0)), -F.col("arrival_seq")])


def load_claims(feed: DataFrame) -> DataFrame:
    return current_claims(feed).select(
        "claim_id", "claim_number", "occurrence_number", "waybill", "treatment_at", "claim_total", "arrival_seq"
    )


# --------------------------------------------------------------------------- trips

TRIP_TRUNCATION_LIMIT = 500
MAX_REPORTED_MINUTES = 43200


def _field(value: Column, name: str) -> Column:
    """The field of a JSON object under ``name`` in any casing; NULL for other values."""
    fields = F.try_variant_get(value, "$", "map<string,variant>")
    return F.get(F.map_values(F.map_filter(fields, lambda key, _: F.lower(key) == name)), F.lit(0))


def _as_trips(value: Column) -> Column:
    """The trips of one object or list: those under ``Viagens``, or else the value itself."""
    holder = F.coalesce(_field(value, "viagens"), value)
    as_list = F.try_variant_get(holder, "$", "array<variant>")
    is_object = F.try_variant_get(holder, "$", "map<string,variant>").isNotNull()
    return F.when(as_list.isNotNull(), as_list).when(is_object, F.array(holder))


def _trip_list(body: Column) -> Column:
    """The trips of an envelope as ``array<variant>``.

    Accepted shapes: ``{"result": {"Viagens": [...]}}``, ``Viagens`` at the top, ``result`` as
    a list of trips or of such objects, a single object in place of a list, a bare list, a
    bare trip. Keys count in any casing.
    """
    value = F.try_parse_json(body)
    found = _as_trips(F.coalesce(_field(value, "result"), value))
    return F.flatten(F.filter(F.transform(found, _as_trips), lambda trips: trips.isNotNull()))


def parse_trip_payloads(payloads: DataFrame) -> DataFrame:
    """One row per trip found in each envelope, with ``arrival_seq``, ``position`` and the trip."""
    with_list = payloads.select("arrival_seq", "fetched_at", _trip_list(F.col("body")).alias("trips"))
    return with_list.select("arrival_seq", "fetched_at", F.posexplode("trips").alias("position", "trip")).where(
        F.try_variant_get("trip", "$.CodSolicitacao", "bigint").isNotNull()
    )


def payload_health(payloads: DataFrame) -> DataFrame:
    """Counts of envelopes: total, unparseable and truncated (at or over the trip limit)."""
    trips = _trip_list(F.col("body"))
    return payloads.agg(
        F.count(F.lit(1)).alias("bodies"),
        F.count_if(F.try_parse_json("body").isNull()).alias("unparseable"),
        F.count_if(F.coalesce(F.size(trips), F.lit(0)) >= TRIP_TRUNCATION_LIMIT).alias("truncated"),
    )


def stop_list(stops: Column) -> Column:
    """Stops as ``array<variant>``: those of a list, or a single object."""
    is_object = F.try_variant_get(stops, "$", "map<string,variant>").isNotNull()
    return F.coalesce(F.try_variant_get(stops, "$", "array<variant>"), F.when(is_object, F.array(stops)))


def _local_text(v: Column, path: str) -> Column:
    t = F.try_variant_get(v, path, "string")
    ts = parse_local(F.regexp_replace(t, "T", " "), "yyyy-MM-dd HH:mm:ss")
    return F.when(~t.startswith("1900-01-01"), ts)


def current_trips(payloads: DataFrame) -> DataFrame:
    """Current trips: the last copy in the latest envelope wins (trips always overwrite)."""
    trips = parse_trip_payloads(payloads)
    v = F.col("trip")
    minutes = F.try_variant_get(v, "$.TempoTotalViagemMin", "int")
    typed = trips.select(
        F.try_variant_get(v, "$.CodSolicitacao", "bigint").alias("trip_id"),
        F.try_variant_get(v, "$.RotaDescricao", "string").alias("route"),
        F.try_variant_get(v, "$.PlacaVeiculo", "string").alias("plate"),
        _local_text(v, "$.DataHoraPrevIni").alias("planned_start"),
        _local_text(v, "$.DataHoraPrevFim").alias("planned_end"),
        F.when((minutes >= 0) & (minutes <= MAX_REPORTED_MINUTES), minutes).alias("reported_minutes"),
        F.coalesce(F.size(stop_list(F.try_variant_get(v, "$.Paradas", "variant"))), F.lit(0)).alias("stops"),
        F.to_json(F.try_variant_get(v, "$.Paradas", "variant")).alias("stops_json"),
        "arrival_seq",
        "position",
    )
    return latest_by(typed, ["trip_id"], [F.col("arrival_seq"), F.col("position")])


def load_trips(payloads: DataFrame) -> DataFrame:
    return current_trips(payloads).select(
        "trip_id", "route", "plate", "planned_start", "planned_end", "reported_minutes", "stops"
    )


def current_stops(trips: DataFrame) -> DataFrame:
    """Stops of current trips. A missing stop order is the 1-based position; of two stops with
    the same order the later one counts."""
    stops = trips.select("trip_id", F.posexplode(stop_list(F.try_parse_json("stops_json"))).alias("position", "stop"))
    stop = F.col("stop")
    typed = stops.select(
        "trip_id",
        F.coalesce(F.try_variant_get(stop, "$.Ordem", "int"), F.col("position") + 1).alias("stop_order"),
        F.try_variant_get(stop, "$.CodIBGECidade", "bigint").alias("city_code"),
        _local_text(stop, "$.DataHoraPrevChegada").alias("planned_arrival"),
        F.try_variant_get(stop, "$.Latitude", "decimal(18,8)").alias("latitude"),
        F.try_variant_get(stop, "$.Longitude", "decimal(18,8)").alias("longitude"),
        "position",
    )
    return latest_by(typed, ["trip_id", "stop_order"], [F.col("position")]).drop("position")


# --------------------------------------------------------------------------- reference SQL
# Plain SQL (DuckDB dialect) over the landed tables stating what some loads return; the
# tests compare the jobs with it.  Instants are compared in UTC; the business zone is UTC-3.

CURRENT_QUOTES_SQL = """
SELECT sequence_code, requested_at, cte_issued_at, nfse_issued_at, customer_name, total_value, arrival_seq
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY sequence_code
    ORDER BY coalesce(nfse_issued_at, cte_issued_at, requested_at) DESC NULLS LAST, arrival_seq DESC) AS rn
  FROM quote_feed)
WHERE rn = 1
"""

CURRENT_PAYABLES_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY sequence_code
    ORDER BY greatest(
        CAST(transaction_date AS TIMESTAMP) + INTERVAL 27 HOUR - INTERVAL 1 MILLISECOND,
        CAST(settled_date AS TIMESTAMP) + INTERVAL 27 HOUR - INTERVAL 1 MILLISECOND,
        timezone('UTC', created_at)) DESC NULLS LAST,
      arrival_seq DESC) AS rn
  FROM payable_feed),
cleaned AS (
  SELECT *, regexp_replace(amount_due_text, 'R\\$|\\s|,', '', 'g') AS amount_text FROM ranked WHERE rn = 1)
SELECT sequence_code, issue_date,
  CASE WHEN regexp_full_match(amount_text, '-?[0-9]+(\\.[0-9]+)?') THEN CAST(amount_text AS DECIMAL(18,2)) END
    AS amount_due,
  CASE WHEN paid THEN 'PAGO' ELSE 'ABERTO' END AS payment_status,
  CASE WHEN strpos(account_type, '::') > 0 THEN string_split(account_type, '::')[-1] ELSE account_type END
    AS account_leaf,
  supplier_name, cost_center, arrival_seq
FROM cleaned
"""

CURRENT_CLAIMS_SQL = """
SELECT claim_id, claim_number, occurrence_number, waybill, treatment_at, claim_total, arrival_seq
FROM (
  SELECT *, row_number() OVER (PARTITION BY claim_id ORDER BY treatment_at DESC NULLS LAST, arrival_seq) AS rn
  FROM (
    SELECT *, CASE
        WHEN claim_number IS NULL AND occurrence_number IS NULL AND waybill IS NULL THEN sha256(trim(payload))
        ELSE sha256(coalesce(CAST(claim_number AS VARCHAR), '<null>') || '|'
                    || coalesce(CAST(occurrence_number AS VARCHAR), '<null>') || '|'
                    || coalesce(CAST(waybill AS VARCHAR), '<null>'))
      END AS claim_id
    FROM claim_feed))
WHERE rn = 1
"""

CURRENT_INVOICES_CTE = """
invoice_kinds AS (
  SELECT *,
    CASE WHEN nfse_number IS NOT NULL THEN 'nfse' WHEN cte_key IS NOT NULL THEN 'cte'
         WHEN invoice_number IS NOT NULL THEN 'invoice' WHEN billing_id IS NOT NULL THEN 'billing'
         ELSE 'fallback' END AS identity_kind,
    regexp_replace(payer_doc, '[^0-9]', '', 'g') AS payer_digits
  FROM invoice_feed),
invoice_valued AS (
  SELECT *,
    CASE identity_kind
      WHEN 'nfse' THEN CAST(nfse_number AS VARCHAR) WHEN 'cte' THEN cte_key
      WHEN 'invoice' THEN invoice_number WHEN 'billing' THEN CAST(billing_id AS VARCHAR)
      ELSE concat_ws('|', {fallback}) END AS identity_value
  FROM invoice_kinds),
invoice_keyed AS (
  SELECT *, sha256(identity_kind || '|'
      || CASE WHEN identity_value IS NULL THEN '<null>' WHEN identity_value = '' THEN '<empty>' ELSE identity_value END
      || '|'
      || CASE WHEN payer_digits IS NULL THEN '<null>' WHEN payer_digits = '' THEN '<empty>' ELSE payer_digits END)
    AS unique_id
  FROM invoice_valued),
invoice_ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY unique_id
    ORDER BY greatest(timezone('UTC', cte_issued_at),
        CAST(invoice_issue_date AS TIMESTAMP) + INTERVAL 27 HOUR - INTERVAL 1 MILLISECOND,
        CAST(due_date AS TIMESTAMP) + INTERVAL 27 HOUR - INTERVAL 1 MILLISECOND,
        CAST(settled_date AS TIMESTAMP) + INTERVAL 27 HOUR - INTERVAL 1 MILLISECOND) DESC NULLS LAST,
      arrival_seq DESC) AS rn
  FROM invoice_keyed),
current_invoices AS (
  SELECT * EXCLUDE (cte_number, cte_key, status_cte, status_cte_result),
    CASE WHEN nfse_number IS NULL THEN cte_number END AS cte_number,
    CASE WHEN nfse_number IS NULL THEN cte_key END AS cte_key,
    CASE WHEN nfse_number IS NULL THEN status_cte END AS status_cte,
    CASE WHEN nfse_number IS NULL THEN status_cte_result END AS status_cte_result
  FROM invoice_ranked WHERE rn = 1)
""".replace(
    "{fallback}",
    ", ".join(
        f"CASE WHEN {c} IS NULL THEN '<null>' WHEN CAST({c} AS VARCHAR) = '' THEN '<empty>' ELSE "
        + (f"strftime(timezone('UTC', {c}), '%Y-%m-%d %H:%M:%S')" if c == "cte_issued_at" else f"CAST({c} AS VARCHAR)")
        + " END"
        for c in INVOICE_SOURCE_COLUMNS
    ),
)

CURRENT_INVOICES_SQL = (
    "WITH"
    + CURRENT_INVOICES_CTE
    + """
SELECT unique_id, identity_kind, cte_number, nfse_number, invoice_number, payer_doc, due_date, settled_date,
  title_value, extracted_at
FROM current_invoices
"""
)

# Current manifest lines: best copy per line key, zeroed metrics filled in survivor order.
CURRENT_MANIFEST_LINES_CTE = """
manifest_keyed AS (
  SELECT *,
    coalesce(pick_sequence_code, line_id, -1) AS line_pickup,
    CAST(coalesce(mdfe_number, -1) AS INTEGER) AS line_mdfe,
    (CASE WHEN coalesce(km, 0) <> 0 THEN 1 ELSE 0 END
     + CASE WHEN coalesce(total_cost, 0) <> 0 THEN 1 ELSE 0 END
     + CASE WHEN coalesce(manifest_freights_total, 0) <> 0 THEN 1 ELSE 0 END
     + CASE WHEN coalesce(vehicle_weight_capacity, 0) <> 0 THEN 1 ELSE 0 END
     + CASE WHEN coalesce(trailer1_weight_capacity, 0) <> 0 THEN 1 ELSE 0 END
     + CASE WHEN coalesce(trailer2_weight_capacity, 0) <> 0 THEN 1 ELSE 0 END
     + CASE WHEN coalesce(total_taxed_weight, 0) <> 0 THEN 1 ELSE 0 END
     + CASE WHEN coalesce(items_count, 0) <> 0 THEN 1 ELSE 0 END) AS nonzero
  FROM manifest_feed),
manifest_ordered AS (
  SELECT *, row_number() OVER (
    PARTITION BY sequence_code, line_pickup, line_mdfe
    ORDER BY finished_at DESC NULLS LAST, created_at DESC NULLS LAST, nonzero DESC, arrival_seq) AS pos
  FROM manifest_keyed),
manifest_fills AS (
  SELECT sequence_code, line_pickup, line_mdfe,
    first(km ORDER BY pos) FILTER (WHERE coalesce(km, 0) <> 0) AS km_fill,
    first(total_cost ORDER BY pos) FILTER (WHERE coalesce(total_cost, 0) <> 0) AS total_cost_fill,
    first(manifest_freights_total ORDER BY pos) FILTER (WHERE coalesce(manifest_freights_total, 0) <> 0) AS manifest_freights_total_fill,
    first(vehicle_weight_capacity ORDER BY pos) FILTER (WHERE coalesce(vehicle_weight_capacity, 0) <> 0) AS vehicle_weight_capacity_fill,
    first(trailer1_weight_capacity ORDER BY pos) FILTER (WHERE coalesce(trailer1_weight_capacity, 0) <> 0) AS trailer1_weight_capacity_fill,
    first(trailer2_weight_capacity ORDER BY pos) FILTER (WHERE coalesce(trailer2_weight_capacity, 0) <> 0) AS trailer2_weight_capacity_fill,
    first(total_taxed_weight ORDER BY pos) FILTER (WHERE coalesce(total_taxed_weight, 0) <> 0) AS total_taxed_weight_fill,
    first(items_count ORDER BY pos) FILTER (WHERE coalesce(items_count, 0) <> 0) AS items_count_fill
  FROM manifest_ordered
  GROUP BY sequence_code, line_pickup, line_mdfe),
current_manifest_lines AS (
  SELECT o.* EXCLUDE (km, total_cost, manifest_freights_total, vehicle_weight_capacity, trailer1_weight_capacity, trailer2_weight_capacity, total_taxed_weight, items_count, pick_sequence_code, status, pos, nonzero),
    coalesce(f.km_fill, o.km) AS km,
    coalesce(f.total_cost_fill, o.total_cost) AS total_cost,
    coalesce(f.manifest_freights_total_fill, o.manifest_freights_total) AS manifest_freights_total,
    coalesce(f.vehicle_weight_capacity_fill, o.vehicle_weight_capacity) AS vehicle_weight_capacity,
    coalesce(f.trailer1_weight_capacity_fill, o.trailer1_weight_capacity) AS trailer1_weight_capacity,
    coalesce(f.trailer2_weight_capacity_fill, o.trailer2_weight_capacity) AS trailer2_weight_capacity,
    coalesce(f.total_taxed_weight_fill, o.total_taxed_weight) AS total_taxed_weight,
    coalesce(f.items_count_fill, o.items_count) AS items_count,
    lower(trim(o.status)) AS status,
    CASE WHEN o.pick_sequence_code IS NULL OR o.pick_sequence_code IN (SELECT sequence_code FROM pickup_feed)
         THEN o.pick_sequence_code END AS pick_sequence_code,
    o.pick_sequence_code IS NULL OR o.pick_sequence_code IN (SELECT sequence_code FROM pickup_feed) AS pickup_known
  FROM manifest_ordered o JOIN manifest_fills f USING (sequence_code, line_pickup, line_mdfe)
  WHERE o.pos = 1)
"""

CURRENT_MANIFEST_LINES_SQL = (
    "WITH"
    + CURRENT_MANIFEST_LINES_CTE
    + """
SELECT sequence_code, line_pickup, line_mdfe, pick_sequence_code, status, finished_at, km, total_cost,
  manifest_freights_total, pickup_known
FROM current_manifest_lines
"""
)

# Current shipments as a recursive fold over each id's arrivals in arrival order.
CURRENT_SHIPMENTS_CTE = """
arrivals AS (
  SELECT *, lower(trim(status)) AS status_n,
    coalesce(lower(trim(status)) IN ('finished', 'delivered', 'cancelled', 'canceled'), false) AS terminal,
    row_number() OVER (PARTITION BY id ORDER BY arrival_seq) AS k
  FROM (SELECT DISTINCT * FROM shipment_feed)),
shipment_fold AS (
  SELECT id, k, arrival_seq, terminal, finished_at AS f, performance_finished_at AS p,
    cte_created_at AS c1, cte_issued_at AS c2, created_at AS c3, service_at AS c4, extracted_at AS e
  FROM arrivals WHERE k = 1
  UNION ALL
  SELECT id, k,
    CASE WHEN rep THEN a_seq ELSE s_seq END, CASE WHEN rep THEN a_terminal ELSE s_terminal END,
    CASE WHEN rep THEN af ELSE sf END, CASE WHEN rep THEN ap ELSE sp END,
    CASE WHEN rep THEN ac1 ELSE sc1 END, CASE WHEN rep THEN ac2 ELSE sc2 END,
    CASE WHEN rep THEN ac3 ELSE sc3 END, CASE WHEN rep THEN ac4 ELSE sc4 END,
    CASE WHEN rep THEN ae ELSE greatest(se, ae) END
  FROM (
    SELECT *, coalesce(sc1, sc2, sc3, sc4) IS NULL
              OR coalesce(coalesce(ac1, ac2, ac3, ac4) >= coalesce(sc1, sc2, sc3, sc4), false) AS rep
    FROM (
      SELECT s.id, a.k, s.arrival_seq AS s_seq, a.arrival_seq AS a_seq, s.terminal AS s_terminal,
        a.terminal AS a_terminal, s.f AS sf, s.p AS sp, s.c1 AS sc1, s.c2 AS sc2, s.c3 AS sc3, s.c4 AS sc4,
        s.e AS se, a.extracted_at AS ae, a.created_at AS ac3, a.service_at AS ac4,
        CASE WHEN NOT s.terminal AND a.terminal THEN coalesce(a.finished_at, s.f) ELSE a.finished_at END AS af,
        CASE WHEN NOT s.terminal AND a.terminal THEN coalesce(a.performance_finished_at, s.p)
             ELSE a.performance_finished_at END AS ap,
        CASE WHEN NOT s.terminal AND a.terminal THEN coalesce(a.cte_created_at, s.c1) ELSE a.cte_created_at END
          AS ac1,
        CASE WHEN NOT s.terminal AND a.terminal THEN coalesce(a.cte_issued_at, s.c2) ELSE a.cte_issued_at END
          AS ac2
      FROM shipment_fold s JOIN arrivals a ON a.id = s.id AND a.k = s.k + 1))),
current_shipments AS (
  SELECT r.* EXCLUDE (finished_at, performance_finished_at, cte_created_at, cte_issued_at, extracted_at, k),
    s.f AS finished_at, s.p AS performance_finished_at, s.c1 AS cte_created_at, s.c2 AS cte_issued_at,
    s.e AS extracted_at, regexp_replace(r.payer_doc, '[^0-9]', '', 'g') AS payer_doc_digits,
    coalesce(s.c2, r.service_at) AS billing_at
  FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY k DESC) AS last FROM shipment_fold) s
  JOIN arrivals r ON r.id = s.id AND r.arrival_seq = s.arrival_seq
  WHERE s.last = 1)
"""

CURRENT_SHIPMENTS_SQL = (
    "WITH RECURSIVE"
    + CURRENT_SHIPMENTS_CTE
    + """
SELECT id, waybill, status_n AS status, service_at, finished_at, cte_issued_at, promised_date, payer_doc_digits,
  total_value, billing_at, extracted_at, arrival_seq
FROM current_shipments
"""
)

# Current pickups as a recursive fold; freshness is compared as UTC instants.
CURRENT_PICKUPS_CTE = """
pickup_arrivals AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY arrival_seq) AS k
  FROM (
    SELECT *, coalesce(code IN ('finished', 'done', 'cancelled', 'canceled'), false) AS terminal,
      coalesce(timezone('UTC', status_at_utc), CAST(finish_date AS TIMESTAMP) + INTERVAL 3 HOUR,
               CAST(service_date AS TIMESTAMP) + INTERVAL 3 HOUR,
               CAST(request_date AS TIMESTAMP) + INTERVAL 3 HOUR) AS fresh
    FROM (
      SELECT *, nullif(replace(replace(lower(trim(status)), '-', '_'), ' ', '_'), '') AS code,
        CASE WHEN regexp_full_match(trim(status_updated_text), '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}')
             THEN CAST(try_strptime(trim(status_updated_text), '%d/%m/%Y %H:%M:%S') + INTERVAL 3 HOUR AS TIMESTAMP)
                  AT TIME ZONE 'UTC'
             ELSE try_strptime(trim(status_updated_text), '%Y-%m-%dT%H:%M:%S%z') END AS status_at_utc
      FROM (SELECT DISTINCT * FROM pickup_feed)))),
pickup_fold AS (
  SELECT id, k, arrival_seq, terminal, fresh, extracted_at AS e FROM pickup_arrivals WHERE k = 1
  UNION ALL
  SELECT id, k, CASE WHEN rep THEN a_seq ELSE s_seq END, CASE WHEN rep THEN a_terminal ELSE s_terminal END,
    CASE WHEN rep THEN a_fresh ELSE s_fresh END, CASE WHEN rep THEN ae ELSE greatest(se, ae) END
  FROM (
    SELECT s.id, a.k, s.arrival_seq AS s_seq, a.arrival_seq AS a_seq, s.terminal AS s_terminal,
      a.terminal AS a_terminal, s.fresh AS s_fresh, a.fresh AS a_fresh, s.e AS se, a.extracted_at AS ae,
      s.fresh IS NULL OR coalesce(a.fresh >= s.fresh, false) OR (NOT s.terminal AND a.terminal) AS rep
    FROM pickup_fold s JOIN pickup_arrivals a ON a.id = s.id AND a.k = s.k + 1)),
current_pickups AS (
  SELECT r.* EXCLUDE (extracted_at, k), s.e AS extracted_at,
    CASE WHEN r.code IN ('finished', 'done') THEN 'performed'
         WHEN r.code IN ('cancelled', 'canceled') AND length(trim(r.cancellation_reason)) > 0
           THEN trim(r.cancellation_reason)
         WHEN r.code IN ('cancelled', 'canceled') THEN 'cancelled'
         ELSE 'pending' END AS action,
    list_sort(list_distinct(r.pick_item_ids)) AS items
  FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY k DESC) AS last FROM pickup_fold) s
  JOIN pickup_arrivals r ON r.id = s.id AND r.arrival_seq = s.arrival_seq
  WHERE s.last = 1)
"""

CURRENT_PICKUPS_SQL = (
    "WITH RECURSIVE"
    + CURRENT_PICKUPS_CTE
    + """
SELECT id, sequence_code, code AS status, status_at_utc AS status_at, action, items, request_date, extracted_at
FROM current_pickups
"""
)

# Current tracking: update only on a newer or equal service time with changed content.
CURRENT_TRACKING_CTE = """
tracking_arrivals AS (
  SELECT *, md5(CAST(to_json(t) AS VARCHAR)) AS content,
    row_number() OVER (PARTITION BY sequence_number ORDER BY arrival_seq) AS k
  FROM (SELECT d.*, d AS t FROM (SELECT DISTINCT * FROM tracking_feed) d)),
tracking_fold AS (
  SELECT sequence_number, k, arrival_seq, service_at AS svc, content, extracted_at AS e
  FROM tracking_arrivals WHERE k = 1
  UNION ALL
  SELECT sequence_number, k, CASE WHEN rep THEN a_seq ELSE s_seq END, CASE WHEN rep THEN a_svc ELSE s_svc END,
    CASE WHEN rep THEN a_content ELSE s_content END, CASE WHEN rep THEN ae ELSE greatest(se, ae) END
  FROM (
    SELECT s.sequence_number, a.k, s.arrival_seq AS s_seq, a.arrival_seq AS a_seq, s.svc AS s_svc,
      a.service_at AS a_svc, s.content AS s_content, a.content AS a_content, s.e AS se, a.extracted_at AS ae,
      (s.svc IS NULL OR coalesce(a.service_at >= s.svc, false)) AND a.content <> s.content AS rep
    FROM tracking_fold s JOIN tracking_arrivals a ON a.sequence_number = s.sequence_number AND a.k = s.k + 1)),
current_tracking AS (
  SELECT r.* EXCLUDE (extracted_at, k, t, content), s.e AS extracted_at,
    coalesce(nullif(regexp_replace(lower(trim(strip_accents(r.status))), '\\s+', '_', 'g'), ''), 'sem_status')
      AS status_code
  FROM (SELECT *, row_number() OVER (PARTITION BY sequence_number ORDER BY k DESC) AS last FROM tracking_fold) s
  JOIN tracking_arrivals r ON r.sequence_number = s.sequence_number AND r.arrival_seq = s.arrival_seq
  WHERE s.last = 1)
"""

CURRENT_TRACKING_SQL = (
    "WITH RECURSIVE"
    + CURRENT_TRACKING_CTE
    + """
SELECT sequence_number, service_at, status_code,
  CASE WHEN regexp_full_match(regexp_replace(taxed_weight_text, 'R\\$|\\s|,', '', 'g'), '-?[0-9]+(\\.[0-9]+)?')
       THEN CAST(regexp_replace(taxed_weight_text, 'R\\$|\\s|,', '', 'g') AS DECIMAL(18,3)) END AS taxed_weight,
  CASE WHEN regexp_full_match(regexp_replace(invoices_value_text, 'R\\$|\\s|,', '', 'g'), '-?[0-9]+(\\.[0-9]+)?')
       THEN CAST(regexp_replace(invoices_value_text, 'R\\$|\\s|,', '', 'g') AS DECIMAL(18,2)) END AS invoices_value,
  destination_branch, extracted_at
FROM current_tracking
"""
)

# Current scan lines: freshest arrival wins (ties keep the earlier); proof never reverts.
CURRENT_SCAN_LINES_CTE = """
scan_arrivals AS (
  SELECT *, coalesce(performance_finished_at, finished_at, started_at) AS fresh,
    row_number() OVER (PARTITION BY line_id ORDER BY arrival_seq) AS k
  FROM (
    SELECT *,
      sha256(coalesce(CAST(order_number AS VARCHAR), '<null>') || '|' || coalesce(CAST(waybill AS VARCHAR), '<null>')
             || '|' || coalesce(invoice_numbers, '<null>') || '|' || coalesce(started_at_text, '<null>')) AS line_id,
      CASE WHEN regexp_full_match(trim(started_at_text), '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}')
           THEN CAST(try_strptime(trim(started_at_text), '%m/%d/%Y %H:%M') + INTERVAL 3 HOUR AS TIMESTAMP)
                AT TIME ZONE 'UTC'
           ELSE try_strptime(regexp_replace(trim(started_at_text), 'Z$', '+00:00'), '%Y-%m-%dT%H:%M:%S%z') END
        AS started_at,
      coalesce(regexp_matches(lower(strip_accents(last_occurrence)), 'comprovante.*entrega.*anexado'), false)
        AS arrival_proof
    FROM (SELECT DISTINCT * FROM scan_feed))),
scan_fold AS (
  SELECT line_id, k, arrival_seq, fresh, arrival_proof AS proof FROM scan_arrivals WHERE k = 1
  UNION ALL
  SELECT line_id, k, CASE WHEN rep THEN a_seq ELSE s_seq END, CASE WHEN rep THEN a_fresh ELSE s_fresh END,
    CASE WHEN rep THEN s_proof OR a_proof ELSE s_proof END
  FROM (
    SELECT s.line_id, a.k, s.arrival_seq AS s_seq, a.arrival_seq AS a_seq, s.fresh AS s_fresh, a.fresh AS a_fresh,
      s.proof AS s_proof, a.arrival_proof AS a_proof,
      s.fresh IS NULL OR coalesce(a.fresh > s.fresh, false) AS rep
    FROM scan_fold s JOIN scan_arrivals a ON a.line_id = s.line_id AND a.k = s.k + 1)),
current_scan_lines AS (
  SELECT r.* EXCLUDE (k), s.proof
  FROM (SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY k DESC) AS last FROM scan_fold) s
  JOIN scan_arrivals r ON r.line_id = s.line_id AND r.arrival_seq = s.arrival_seq
  WHERE s.last = 1)
"""

CURRENT_SCAN_LINES_SQL = (
    "WITH RECURSIVE"
    + CURRENT_SCAN_LINES_CTE
    + """
SELECT line_id, order_number, waybill, started_at, finished_at, proof, branch_nickname FROM current_scan_lines
"""
)

# Current trips from telemetry envelopes: the copy of the latest envelope wins.
CURRENT_TRIPS_CTE = """
trip_bodies AS (
  SELECT arrival_seq, CAST(body AS JSON) AS j FROM trip_payloads WHERE json_valid(body)),
trip_holders AS (
  SELECT arrival_seq,
    coalesce(coalesce(j -> 'result', j) -> 'Viagens', coalesce(j -> 'result', j) -> 'viagens',
             coalesce(j -> 'result', j) -> 'VIAGENS', coalesce(j -> 'result', j)) AS holder
  FROM trip_bodies),
trip_lists AS (
  SELECT arrival_seq,
    CASE WHEN json_type(holder) = 'ARRAY' THEN CAST(holder AS JSON[])
         WHEN json_type(holder) = 'OBJECT' THEN [holder] END AS trips
  FROM trip_holders),
trip_rows AS (
  SELECT arrival_seq, t.trip, t.pos
  FROM trip_lists, unnest(trips) WITH ORDINALITY AS t(trip, pos)),
typed_trips AS (
  SELECT arrival_seq, pos,
    TRY_CAST(json_extract(trip, '$.CodSolicitacao') AS BIGINT) AS trip_id,
    json_extract_string(trip, '$.RotaDescricao') AS route,
    json_extract_string(trip, '$.PlacaVeiculo') AS plate,
    CASE WHEN NOT starts_with(json_extract_string(trip, '$.DataHoraPrevIni'), '1900-01-01')
         THEN CAST(try_strptime(json_extract_string(trip, '$.DataHoraPrevIni'), '%Y-%m-%dT%H:%M:%S')
                   + INTERVAL 3 HOUR AS TIMESTAMP) AT TIME ZONE 'UTC' END AS planned_start,
    CASE WHEN NOT starts_with(json_extract_string(trip, '$.DataHoraPrevFim'), '1900-01-01')
         THEN CAST(try_strptime(json_extract_string(trip, '$.DataHoraPrevFim'), '%Y-%m-%dT%H:%M:%S')
                   + INTERVAL 3 HOUR AS TIMESTAMP) AT TIME ZONE 'UTC' END AS planned_end,
    TRY_CAST(json_extract(trip, '$.TempoTotalViagemMin') AS INTEGER) AS minutes,
    CASE json_type(trip -> 'Paradas') WHEN 'ARRAY' THEN CAST(trip -> 'Paradas' AS JSON[])
      WHEN 'OBJECT' THEN [trip -> 'Paradas'] ELSE [] END AS stop_list
  FROM trip_rows),
current_trips AS (
  SELECT trip_id, route, plate, planned_start, planned_end,
    CASE WHEN minutes BETWEEN 0 AND 43200 THEN minutes END AS reported_minutes, CAST(len(stop_list) AS INTEGER) AS stops,
    stop_list
  FROM (SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY arrival_seq DESC, pos DESC) AS rn
        FROM typed_trips WHERE trip_id IS NOT NULL)
  WHERE rn = 1)
"""

CURRENT_TRIPS_SQL = "WITH" + CURRENT_TRIPS_CTE + "\nSELECT * EXCLUDE (stop_list) FROM current_trips\n"

CURRENT_STOPS_SQL = (
    "WITH"
    + CURRENT_TRIPS_CTE
    + """,
stops AS (
  SELECT trip_id, t.pos, t.stop, CAST(coalesce(TRY_CAST(json_extract(t.stop, '$.Ordem') AS INTEGER), t.pos) AS INTEGER) AS stop_order,
    json_extract_string(t.stop, '$.DataHoraPrevChegada') AS arrival
  FROM current_trips, unnest(stop_list) WITH ORDINALITY AS t(stop, pos))
SELECT trip_id, stop_order, TRY_CAST(json_extract(stop, '$.CodIBGECidade') AS BIGINT) AS city_code,
  CASE WHEN NOT starts_with(arrival, '1900-01-01')
       THEN CAST(try_strptime(arrival, '%Y-%m-%dT%H:%M:%S') + INTERVAL 3 HOUR AS TIMESTAMP) AT TIME ZONE 'UTC' END AS planned_arrival,
  TRY_CAST(json_extract_string(stop, '$.Latitude') AS DECIMAL(18,8)) AS latitude,
  TRY_CAST(json_extract_string(stop, '$.Longitude') AS DECIMAL(18,8)) AS longitude
FROM stops QUALIFY row_number() OVER (PARTITION BY trip_id, stop_order ORDER BY pos DESC) = 1
"""
)
