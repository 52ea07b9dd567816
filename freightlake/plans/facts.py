"""Fact tables: delivery service, revenue, receivables, manifests and scanner use.

Facts are rebuilt as DataFrames from current tables; ``merge_by_hash`` applies a rebuilt
fact to a stored one (insert, update on a changed hash, optional tombstones), and
``write_partitioned`` persists it by month so a refresh rewrites only touched months.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightlake.functions.hashing import sha_fields
from freightlake.functions.text import blank_to_null, customer_key, fold, split_names
from freightlake.functions.times import local_date
from freightlake.operators.calendar import roll_back_to_business_day
from freightlake.operators.dedupe import latest_by
from freightlake.operators.joins import left_join_keyed
from freightlake.plans.enrich import documented, pickup_revenue, tax_document_columns
from freightlake.plans.loads import (
    CURRENT_INVOICES_CTE,
    CURRENT_MANIFEST_LINES_CTE,
    CURRENT_PICKUPS_CTE,
    CURRENT_SCAN_LINES_CTE,
    CURRENT_SHIPMENTS_CTE,
    CURRENT_TRACKING_CTE,
    invoice_freshness,
    scan_started_at,
)

CANCELLED = ["cancelled", "canceled"]


# --------------------------------------------------------------------------- generic fact refresh


def merge_by_hash(
    target: DataFrame | None,
    source: DataFrame,
    keys: Sequence[str],
    window: tuple[Column, Column] | None = None,
    date_col: str | None = None,
    mark_absent: bool = False,
) -> DataFrame:
    """Next state of a fact with an ``action`` column: insert, update, unchanged, deleted.

    Rows are compared by a SHA-256 over their non-key columns.  With ``mark_absent``, stored
    rows inside ``window`` (on ``date_col``) missing from the source are tombstoned. A source
    that marks deleted rows itself, as ``is_deleted``, has them counted as deleted when they
    become so, and as updated when they return.
    """
    value_cols = [c for c in source.columns if c not in keys]
    src = source.withColumn("row_hash", sha_fields(*value_cols, empty_token=True))
    if target is None:
        return src.withColumn("action", F.lit("insert")).withColumn("deleted", F.lit(False))
    tgt = target.select(*keys, F.lit(True).alias("_stored"), F.col("row_hash").alias("_old_hash"), F.col("deleted").alias("_old_deleted"), *[F.col(c).alias(f"_old_{c}") for c in value_cols])
    joined = src.join(tgt, list(keys), "full_outer")
    in_src = F.col("row_hash").isNotNull()
    in_window = F.lit(True)
    if window is not None and date_col is not None:
        in_window = F.col(f"_old_{date_col}").between(window[0], window[1])
    marked = F.lit(False)
    if "is_deleted" in value_cols:
        marked = F.col("is_deleted") & ~F.col("_old_is_deleted")
    action = (
        F.when(in_src & F.col("_stored").isNull(), "insert")
        .when(in_src & marked, "deleted")
        .when(in_src & ((F.col("row_hash") != F.col("_old_hash")) | F.coalesce(F.col("_old_deleted"), F.lit(False))), "update")
        .when(in_src, "unchanged")
        .when(F.lit(mark_absent) & in_window & ~F.coalesce(F.col("_old_deleted"), F.lit(False)), "deleted")
        .otherwise("unchanged")
    )
    out = joined.withColumn("action", action)
    sel = [F.col(k) for k in keys]
    for c in value_cols:
        sel.append(F.when(in_src, F.col(c)).otherwise(F.col(f"_old_{c}")).alias(c))
    sel.append(F.when(in_src, F.col("row_hash")).when(F.col("action") == "deleted", F.lit(None)).otherwise(F.col("_old_hash")).alias("row_hash"))
    sel.append(
        F.when(in_src, F.lit(False)).when(F.col("action") == "deleted", F.lit(True)).otherwise(F.col("_old_deleted")).alias("deleted")
    )
    sel.append("action")
    return out.select(*sel)


def action_counts(merged: DataFrame) -> DataFrame:
    """Inserted, updated and deleted row counts of a merge (one row)."""
    return merged.agg(
        F.count_if(F.col("action") == "insert").alias("inserted"),
        F.count_if(F.col("action") == "update").alias("updated"),
        F.count_if(F.col("action") == "deleted").alias("deleted"),
    )


def write_partitioned(df: DataFrame, path: str, date_col: str, mode: str = "overwrite") -> None:
    """Write ``df`` as Parquet partitioned by the month of ``date_col``; with dynamic
    partition overwrite only the months present in ``df`` are replaced.

    Rows are rebalanced by month: adaptive execution splits a month over as many writers as its
    size needs, and writes small months together.
    """
    month = F.date_format(F.trunc(F.col(date_col), "month"), "yyyy-MM")
    by_month = df.withColumn("month", month).hint("rebalance", "month")
    by_month.write.mode(mode).option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(path)


# --------------------------------------------------------------------------- service fact


def service_fact(
    shipments: DataFrame, tracking: DataFrame, window: tuple[dt.date, dt.date] | None = None
) -> DataFrame:
    """Two rows per waybill: PE (dated by promise) and CB (dated by local service date).

    One shipment represents each waybill: the most informative (finished, delay known,
    branch known, extracted), then the latest extracted, then the highest id. Complementary
    shipments and those without a freight type are no deliveries of their own and stay out,
    and so do rows without a date.
    """
    freight_type = F.upper(blank_to_null("freight_type"))
    base = shipments.where((freight_type != "COMPLEMENTAR") & F.col("waybill").isNotNull())
    trk = tracking.select(
        F.col("sequence_number").alias("waybill"),
        F.col("predicted_delivery_at").alias("trk_predicted_at"),
        F.col("destination_branch").alias("trk_branch"),
    )
    j = base.join(trk, "waybill", "left")
    promise = F.coalesce(F.col("promised_date"), local_date("trk_predicted_at"))
    branch = F.coalesce(blank_to_null("trk_branch"), blank_to_null("branch_name"))
    finish = local_date(F.coalesce("performance_finished_at", "finished_at"))
    j = j.withColumn("promise_date", promise).withColumn("branch", branch).withColumn("finish_date", finish)
    score = (
        F.when(F.col("finish_date").isNotNull(), 4).otherwise(0)
        + F.when(F.col("finish_date").isNotNull() & F.col("promise_date").isNotNull(), 3).otherwise(0)
        + F.when(F.col("branch").isNotNull(), 2).otherwise(0)
        + F.when(F.col("extracted_at").isNotNull(), 1).otherwise(0)
    )
    best = latest_by(
        j.select(
            "waybill", "id", "extracted_at", "finish_date", "promise_date", "branch", "service_at",
            "courtesy", "cte_key", "nfse_number", "total_value", "status",
        ),
        ["waybill"],
        [score, F.col("extracted_at").isNotNull(), F.col("extracted_at"), F.col("id")],
    )
    delay = F.datediff("finish_date", "promise_date")
    courtesy = F.coalesce(F.col("courtesy"), F.lit(False))
    value_ok = F.coalesce(F.col("total_value") > F.lit(0.01), F.lit(False))
    eligible = ~courtesy & (documented() | value_ok)
    cancelled = F.coalesce(F.col("status").isin(CANCELLED), F.lit(False))
    pe_valid = eligible & ~cancelled & F.col("branch").isNotNull()
    cb_valid = eligible & value_ok & ~cancelled
    rows = best.select(
        "waybill",
        "branch",
        "total_value",
        delay.alias("delay_days"),
        F.inline(
            F.array(
                F.struct(F.lit("PE").alias("indicator"), F.col("promise_date").alias("indicator_date"), pe_valid.alias("valid")),
                F.struct(F.lit("CB").alias("indicator"), local_date("service_at").alias("indicator_date"), cb_valid.alias("valid")),
            )
        ),
    )
    out = rows.select(
        "indicator",
        "waybill",
        "indicator_date",
        F.col("delay_days").cast("int").alias("delay_days"),
        (F.col("delay_days") <= 0).alias("on_time"),
        "valid",
        "branch",
        "total_value",
    ).where(F.col("indicator_date").isNotNull())
    if window is not None:
        out = out.where(F.col("indicator_date").between(F.lit(window[0]), F.lit(window[1])))
    return out


# --------------------------------------------------------------------------- revenue fact


def best_invoice_per_document(invoices: DataFrame) -> DataFrame:
    """One invoice line per freight document key: has a status, has a result, freshest."""
    has_status = F.length(F.trim(F.coalesce(F.col("status_cte"), F.lit("")))) > 0
    has_result = F.length(F.trim(F.coalesce(F.col("status_cte_result"), F.lit("")))) > 0
    fresh = invoice_freshness(invoices)
    return latest_by(
        invoices.where(F.col("cte_key").isNotNull()).select("cte_key", "status_cte", "status_cte_result", "arrival_seq", "cte_issued_at", "invoice_issue_date", "due_date", "settled_date"),
        ["cte_key"],
        [has_status, has_result, fresh.isNotNull(), F.coalesce(fresh, F.lit(0)), F.col("arrival_seq")],
    ).select("cte_key", F.col("status_cte").alias("inv_status"), F.col("status_cte_result").alias("inv_result"))


def is_blocked(classification: Column) -> Column:
    c = fold(classification)
    return F.coalesce(c.contains("bloqueio") & (c.contains("anulacao") | c.contains("isolamento")), F.lit(False))


def revenue_fact(
    shipments: DataFrame, invoices: DataFrame, calendar: DataFrame, payer_rules: DataFrame | None = None
) -> DataFrame:
    """Revenue per current shipment, dated on the latest business day of its billing date.

    Revenue is zero for cancelled (by invoice status, invoice result or shipment status
    with a document), courtesy and blocked shipments; the original value is kept.
    """
    best = best_invoice_per_document(invoices)
    s = left_join_keyed(shipments, best, "cte_key", ["id"])
    if payer_rules is not None:
        # of several active rules for one payer, the first branch by name counts
        rules = (
            payer_rules.where(F.coalesce(F.col("active"), F.lit(True)))
            .groupBy(F.col("payer_doc_digits").alias("_rule_doc"))
            .agg(F.min("branch").alias("_rule_branch"))
        )
        s = s.join(F.broadcast(rules), s["payer_doc_digits"] == rules["_rule_doc"], "left")
        branch = F.coalesce(F.col("_rule_branch"), blank_to_null("branch_name"))
    else:
        branch = blank_to_null("branch_name")
    by_status = F.coalesce(fold("inv_status").contains("cancel"), F.lit(False))
    by_result = F.coalesce(fold("inv_result").contains("cancel"), F.lit(False))
    has_doc = F.length(F.trim(F.coalesce(F.col("cte_key"), F.lit("")))) > 0
    by_shipment = F.coalesce(F.col("status").isin(CANCELLED), F.lit(False)) & has_doc
    evidence = (
        F.when(by_status, "invoice_status").when(by_result, "invoice_result").when(by_shipment, "shipment_status")
    )
    s = s.withColumn("day", local_date("billing_at"))
    s = roll_back_to_business_day(s, "day", calendar, "business_date")
    blocked = is_blocked(F.col("classification"))
    cancelled = by_status | by_result | by_shipment
    zero = cancelled | F.coalesce(F.col("courtesy"), F.lit(False)) | blocked
    return s.select(
        "id",
        "business_date",
        (F.col("business_date") != F.col("day")).alias("shifted"),
        branch.alias("branch"),
        cancelled.alias("cancelled"),
        evidence.alias("evidence"),
        blocked.alias("blocked"),
        "total_value",
        F.when(zero, F.lit(0).cast("decimal(18,2)")).otherwise(F.col("total_value")).cast("decimal(18,2)").alias("revenue"),
        "payer_doc_digits",
        "origin_state",
        "destination_state",
        tax_document_columns()[0].alias("document_kind"),
    )


def revenue_after_deletions(revenue: DataFrame, deletions: DataFrame) -> DataFrame:
    """The revenue fact with rows deleted at the source kept, but without revenue.

    ``deletions`` has (source_key, deleted_at, returned); see ``reconcile.deletion_times``.
    """
    marked = revenue.join(deletions, revenue["id"].cast("string") == deletions["source_key"], "left")
    is_deleted = F.col("deleted_at").isNotNull()
    return marked.select(
        "id",
        "business_date",
        is_deleted.alias("is_deleted"),
        "deleted_at",
        F.coalesce("returned", F.lit(False)).alias("returned"),
        "total_value",
        F.when(is_deleted, F.lit(0)).otherwise(F.col("revenue")).cast("decimal(18,2)").alias("revenue"),
    )


def order_to_cash(shipments: DataFrame, pickups: DataFrame, invoices: DataFrame) -> DataFrame:
    """Dates of each shipment's pickup request, delivery, invoice and payment, and the days between.

    The pickup is the earliest requested one that holds the shipment's item, the invoice line the
    earliest issued one with its freight document, or with its service invoice if it has no
    freight document. Stages without a match are NULL.
    """
    requests = pickups.select(F.explode("items").alias("pick_item_id"), "request_date")
    requests = requests.groupBy("pick_item_id").agg(F.min("request_date").alias("requested_on"))
    document = F.coalesce(
        F.concat(F.lit("cte "), F.col("cte_number").cast("string")), F.concat(F.lit("nfse "), F.col("nfse_number").cast("string"))
    )
    first_issued = F.struct(F.col("invoice_issue_date").isNull().alias("undated"), "invoice_issue_date", "unique_id")
    bills = (
        invoices.withColumn("document", document)
        .where(F.col("document").isNotNull())
        .groupBy("document")
        .agg(F.min_by(F.struct("invoice_issue_date", "settled_date"), first_issued).alias("bill"))
    )
    stages = left_join_keyed(shipments.withColumn("document", document), bills, "document", ["id"])
    stages = left_join_keyed(stages, requests, "pick_item_id", ["id"]).select(
        "id",
        "requested_on",
        local_date(F.coalesce("performance_finished_at", "finished_at")).alias("delivered_on"),
        F.col("bill.invoice_issue_date").alias("invoiced_on"),
        F.col("bill.settled_date").alias("paid_on"),
    )
    return stages.select(
        "*",
        F.datediff("delivered_on", "requested_on").alias("days_to_deliver"),
        F.datediff("invoiced_on", "delivered_on").alias("days_to_invoice"),
        F.datediff("paid_on", "invoiced_on").alias("days_to_pay"),
    )


# --------------------------------------------------------------------------- receivables fact

PLACEHOLDER_DOCUMENTS = ["", "-", "<sem titulo>"]


def receivables_fact(invoices: DataFrame, as_of: dt.date) -> DataFrame:
    """Status as of a date, amount and month for current lines that have an issue date."""
    base = invoices.where(F.col("invoice_issue_date").isNotNull())
    status = (
        F.when(F.col("invoice_number").isNull(), "no_invoice")
        .when(F.col("settled_date").isNotNull(), "settled")
        .when(F.col("due_date").isNull(), "no_due_date")
        .when(F.col("due_date") < F.lit(as_of), "overdue")
        .otherwise("not_due")
    )
    doc = F.trim("title_document")
    return base.select(
        "unique_id",
        status.alias("status"),
        F.when(~F.lower(doc).isin(PLACEHOLDER_DOCUMENTS), doc).alias("title_document"),
        F.coalesce("title_value", "invoice_value", "freight_value", F.lit(0).cast("decimal(18,2)"))
        .cast("decimal(18,2)")
        .alias("amount"),
        F.trunc("invoice_issue_date", "month").alias("month"),
        customer_key("payer_doc", "payer_name").alias("customer_key"),
        "invoice_issue_date",
        "due_date",
        "settled_date",
    )


# --------------------------------------------------------------------------- manifest fact

PLACEHOLDER_PLATE = "SEM PLACA"


def manifest_fact(lines: DataFrame, pickups: DataFrame, shipments: DataFrame) -> DataFrame:
    """One row per manifest from its current lines (column-wise MAX), skipping manifests
    with the placeholder plate.  Revenue adds each line's pickup revenue to the manifest's
    largest freight total; a pickup on two lines counts twice."""
    prev = pickup_revenue(pickups, shipments).join(
        pickups.select(F.col("id").alias("pickup_id"), F.col("sequence_code").alias("pick_sequence_code")), "pickup_id"
    ).select("pick_sequence_code", F.col("revenue").alias("pickup_revenue"))
    with_rev = left_join_keyed(lines, prev, "pick_sequence_code", ["sequence_code", "line_pickup", "line_mdfe"])
    agg = with_rev.groupBy("sequence_code").agg(
        F.max("departed_at").alias("departed_at"),
        F.max("created_at").alias("created_at"),
        F.max("closed_at").alias("closed_at"),
        F.max("finished_at").alias("finished_at"),
        F.max(F.when(F.col("status") == "closed", 3).when(F.col("status") == "in_transit", 2).otherwise(1)).alias("_st"),
        F.max("km").alias("km"),
        F.max("total_cost").alias("total_cost"),
        F.max("manifest_freights_total").alias("freights_total"),
        F.max("vehicle_weight_capacity").alias("vehicle_capacity"),
        F.max("trailer1_weight_capacity").alias("trailer1_capacity"),
        F.max("trailer2_weight_capacity").alias("trailer2_capacity"),
        F.max("total_taxed_weight").alias("taxed_weight"),
        F.max("items_count").alias("items_count"),
        F.max("branch_nickname").alias("branch"),
        F.max("vehicle_plate").alias("plate"),
        F.max("vehicle_owner").alias("vehicle_owner"),
        F.max("contract_type").alias("contract_type"),
        F.sum("pickup_revenue").alias("_pickup_rev"),
        F.array_sort(F.collect_set("pick_sequence_code")).alias("pickups"),
        F.bool_or(F.upper(F.trim("vehicle_plate")) == PLACEHOLDER_PLATE).alias("_placeholder"),
    ).where(~F.coalesce("_placeholder", F.lit(False)))
    contract = F.lower(F.trim("contract_type"))
    fleet = (
        F.when(F.coalesce(fold("vehicle_owner").contains("frota"), F.lit(False)), "own")
        .when(F.coalesce(contract.startswith("agreg") | (contract == "exclusivo"), F.lit(False)), "aggregated")
        .otherwise("third_party")
    )
    zero = F.lit(0).cast("decimal(18,2)")
    return agg.select(
        "sequence_code",
        local_date(F.coalesce("departed_at", "created_at")).alias("fact_date"),
        F.when(F.col("_st") == 3, "closed").when(F.col("_st") == 2, "in_transit").otherwise("pending").alias("status"),
        F.col("km").cast("decimal(18,2)").alias("km"),
        (F.coalesce("freights_total", zero) + F.coalesce("_pickup_rev", zero)).cast("decimal(18,2)").alias("revenue"),
        (F.coalesce("vehicle_capacity", zero) + F.coalesce("trailer1_capacity", zero) + F.coalesce("trailer2_capacity", zero))
        .cast("decimal(18,2)")
        .alias("capacity"),
        "pickups",
        fleet.alias("fleet"),
        "branch",
        "total_cost",
        "taxed_weight",
        "departed_at",
        "closed_at",
        "created_at",
        "plate",
    )


# --------------------------------------------------------------------------- scanner fact

EXCLUDED_MANIFEST_CLASSES = ["DEVOL", "AVULSO"]
SCANNED_TYPES = ["descarga", "carregamento", "conferencia", "transferencia", "entrega"]


def scanner_fact(lines: DataFrame, scan_lines: DataFrame) -> DataFrame:
    """Per local day and folded branch: manifests issued, manifests unloaded, scan orders
    scanned, and use % = 100 * scanned / (issued + unloaded) (0 on a zero denominator)."""
    cls = F.upper(F.trim(F.translate("classification", "ÇÃÁÂÉÊÍÓÔÕÚ", "CAAAEEIOOOU")))
    excluded = F.lit(False)
    for prefix in EXCLUDED_MANIFEST_CLASSES:
        excluded = excluded | F.coalesce(cls.startswith(prefix), F.lit(False))
    issued = (
        lines.where(~excluded & F.col("departed_at").isNotNull())
        .select(local_date("departed_at").alias("day"), fold("branch_nickname").alias("branch_key"), "sequence_code")
        .groupBy("day", "branch_key")
        .agg(F.countDistinct("sequence_code").alias("issued"))
    )
    per_manifest = lines.groupBy("sequence_code").agg(
        F.max("departed_at").alias("departed_at"),
        F.min(
            F.aggregate(
                F.transform(split_names("unloading_recipients"), lambda x: fold(x)),
                F.lit(None).cast("string"),
                lambda acc, x: F.when(acc.isNull() | (x < acc), x).otherwise(acc),
            )
        ).alias("branch_key"),
    )
    unloaded = (
        per_manifest.where(F.col("branch_key").isNotNull() & F.col("departed_at").isNotNull())
        .select(local_date("departed_at").alias("day"), "branch_key")
        .groupBy("day", "branch_key")
        .agg(F.count(F.lit(1)).alias("unloaded"))
    )
    started = F.coalesce(F.col("started_at"), scan_started_at("started_at_text"))
    scanned = (
        scan_lines.where(fold("type").isin(SCANNED_TYPES) & started.isNotNull())
        .select(local_date(started).alias("day"), fold("branch_nickname").alias("branch_key"), "order_number")
        .groupBy("day", "branch_key")
        .agg(F.countDistinct("order_number").alias("scanned"))
    )
    out = issued.join(unloaded, ["day", "branch_key"], "full_outer").join(scanned, ["day", "branch_key"], "full_outer")
    zero = F.lit(0).cast("bigint")
    out = out.select(
        "day",
        "branch_key",
        F.coalesce("issued", zero).alias("issued"),
        F.coalesce("unloaded", zero).alias("unloaded"),
        F.coalesce("scanned", zero).alias("scanned"),
    )
    denom = F.col("issued") + F.col("unloaded")
    pct = F.when(denom == 0, F.lit(0)).otherwise(
        F.col("scanned").cast("decimal(20,4)") * 100 / denom.cast("decimal(20,4)")
    )
    return out.withColumn("use_pct", pct.cast("decimal(9,4)"))


# --------------------------------------------------------------------------- reference SQL
# Plain SQL (DuckDB dialect) over the landed tables; ``{as_of}`` is the as-of date.

# The receivables CTE over current_invoices (defined by CURRENT_INVOICES_CTE).
RECEIVABLES_CTE = (
    """,
receivables AS (
  SELECT unique_id,
    CASE WHEN invoice_number IS NULL THEN 'no_invoice' WHEN settled_date IS NOT NULL THEN 'settled'
         WHEN due_date IS NULL THEN 'no_due_date' WHEN due_date < DATE '{as_of}' THEN 'overdue'
         ELSE 'not_due' END AS status,
    CASE WHEN lower(trim(title_document)) IN ('', '-', '<sem titulo>') THEN NULL ELSE trim(title_document) END
      AS title_document,
    CAST(coalesce(title_value, invoice_value, freight_value, 0) AS DECIMAL(18,2)) AS amount,
    CAST(date_trunc('month', invoice_issue_date) AS DATE) AS month,
    CASE WHEN regexp_full_match(doc, '[0-9]{14}') THEN 'cnpj:' || doc
         WHEN length(trim(payer_name)) > 0 THEN 'nome:' || lower(trim(payer_name)) END AS customer_key,
    invoice_issue_date, due_date, settled_date
  FROM (
    SELECT *, regexp_replace(payer_doc, '[./ \\t' || chr(160) || '-]', '', 'g') AS doc
    FROM current_invoices WHERE invoice_issue_date IS NOT NULL))
"""
)

RECEIVABLES_FACT_CTE = CURRENT_INVOICES_CTE + RECEIVABLES_CTE

RECEIVABLES_FACT_SQL = (
    "WITH"
    + RECEIVABLES_FACT_CTE
    + """
SELECT unique_id, status, title_document, amount, month, customer_key FROM receivables
"""
)

# Delivery service fact: one promise (PE) and one billing (CB) row per waybill.
SERVICE_FACT_CTE = (
    CURRENT_SHIPMENTS_CTE
    + ","
    + CURRENT_TRACKING_CTE
    + """,
service_base AS (
  SELECT s.waybill, s.id, s.extracted_at, s.service_at,
    CAST(timezone('UTC', coalesce(s.performance_finished_at, s.finished_at)) - INTERVAL 3 HOUR AS DATE) AS finish_date, s.courtesy, s.cte_key, s.nfse_number,
    s.total_value, s.status_n AS status,
    coalesce(s.promised_date, CAST(timezone('UTC', t.predicted_delivery_at) - INTERVAL 3 HOUR AS DATE)) AS promise_date,
    coalesce(nullif(trim(t.destination_branch), ''), nullif(trim(s.branch_name), '')) AS branch
  FROM current_shipments s LEFT JOIN current_tracking t ON t.sequence_number = s.waybill
  WHERE upper(trim(s.freight_type)) NOT IN ('COMPLEMENTAR', '') AND s.waybill IS NOT NULL),
service_best AS (
  SELECT *,
    NOT coalesce(courtesy, false)
      AND (length(trim(coalesce(cte_key, ''))) > 0 OR nfse_number IS NOT NULL OR coalesce(total_value > 0.01, false))
      AS eligible,
    coalesce(status IN ('cancelled', 'canceled'), false) AS cancelled,
    coalesce(total_value > 0.01, false) AS value_ok,
    CAST(finish_date - promise_date AS INTEGER) AS delay_days
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY waybill
      ORDER BY (CASE WHEN finish_date IS NOT NULL THEN 4 ELSE 0 END + CASE WHEN finish_date - promise_date IS NOT NULL THEN 3 ELSE 0 END
                + CASE WHEN branch IS NOT NULL THEN 2 ELSE 0 END + CASE WHEN extracted_at IS NOT NULL THEN 1 ELSE 0 END)
               DESC, extracted_at DESC NULLS LAST, id DESC) AS rn
    FROM service_base)
  WHERE rn = 1),
service_fact AS (
  SELECT 'PE' AS indicator, waybill, promise_date AS indicator_date, delay_days, delay_days <= 0 AS on_time,
    eligible AND NOT cancelled AND branch IS NOT NULL AS valid, branch, total_value
  FROM service_best WHERE promise_date IS NOT NULL
  UNION ALL
  SELECT 'CB', waybill, CAST(timezone('UTC', service_at) - INTERVAL 3 HOUR AS DATE), delay_days, delay_days <= 0,
    eligible AND value_ok AND NOT cancelled, branch, total_value
  FROM service_best WHERE service_at IS NOT NULL)
"""
)

SERVICE_FACT_SQL = "WITH RECURSIVE" + SERVICE_FACT_CTE + "\nSELECT * FROM service_fact\n"

# Manifest fact: column-wise MAX over a manifest's current lines plus pickup revenue.
MANIFEST_FACT_CTE = (
    CURRENT_SHIPMENTS_CTE
    + ","
    + CURRENT_PICKUPS_CTE
    + ","
    + CURRENT_MANIFEST_LINES_CTE
    + """,
pickup_rev AS (
  SELECT p.sequence_code AS psc, sum(s.total_value) AS rev
  FROM (SELECT id, sequence_code, unnest(items) AS item FROM current_pickups) p
  JOIN current_shipments s ON s.pick_item_id = p.item
  GROUP BY p.id, p.sequence_code),
manifest_kept AS (
  SELECT * FROM current_manifest_lines
  WHERE sequence_code NOT IN (
    SELECT sequence_code FROM current_manifest_lines WHERE upper(trim(vehicle_plate)) = 'SEM PLACA')),
manifest_agg AS (
  SELECT k.sequence_code, max(k.departed_at) AS departed_at, max(k.created_at) AS created_at,
    max(k.closed_at) AS closed_at,
    max(CASE WHEN k.status = 'closed' THEN 3 WHEN k.status = 'in_transit' THEN 2 ELSE 1 END) AS st,
    max(k.km) AS km, max(k.total_cost) AS total_cost, max(k.manifest_freights_total) AS freights_total,
    max(k.vehicle_weight_capacity) AS vc, max(k.trailer1_weight_capacity) AS t1,
    max(k.trailer2_weight_capacity) AS t2, max(k.total_taxed_weight) AS taxed_weight,
    max(k.branch_nickname) AS branch, max(k.vehicle_owner) AS owner, max(k.contract_type) AS contract,
    sum(r.rev) AS prev,
    coalesce(list_sort(list_distinct(list(k.pick_sequence_code) FILTER (WHERE k.pick_sequence_code IS NOT NULL))), [])
      AS pickups
  FROM manifest_kept k LEFT JOIN pickup_rev r ON r.psc = k.pick_sequence_code
  GROUP BY k.sequence_code),
manifest_fact AS (
  SELECT sequence_code,
    CAST(timezone('UTC', coalesce(departed_at, created_at)) - INTERVAL 3 HOUR AS DATE) AS fact_date,
    CASE st WHEN 3 THEN 'closed' WHEN 2 THEN 'in_transit' ELSE 'pending' END AS status,
    CAST(km AS DECIMAL(18,2)) AS km,
    CAST(coalesce(freights_total, 0) + coalesce(prev, 0) AS DECIMAL(18,2)) AS revenue,
    CAST(coalesce(vc, 0) + coalesce(t1, 0) + coalesce(t2, 0) AS DECIMAL(18,2)) AS capacity,
    pickups,
    CASE WHEN coalesce(contains(lower(trim(strip_accents(owner))), 'frota'), false) THEN 'own'
         WHEN coalesce(starts_with(lower(trim(contract)), 'agreg') OR lower(trim(contract)) = 'exclusivo', false)
           THEN 'aggregated'
         ELSE 'third_party' END AS fleet,
    branch, total_cost, taxed_weight, departed_at, closed_at
  FROM manifest_agg)
"""
)

MANIFEST_FACT_SQL = (
    "WITH RECURSIVE"
    + MANIFEST_FACT_CTE
    + "\nSELECT sequence_code, fact_date, status, km, revenue, capacity, pickups, fleet FROM manifest_fact\n"
)

# Business calendar in SQL: weekends, fixed national holidays (20 November from 2024),
# Good Friday, Carnival Monday and Tuesday and Corpus Christi are not business days.
# Easter Sundays are listed as published, so the job's computation is checked against them.
BUSINESS_CALENDAR_CTE = """
cal_days AS (
  SELECT CAST(d AS DATE) AS d, year(d) AS y
  FROM range(DATE '2019-12-01', DATE '2033-01-01', INTERVAL 1 DAY) AS t(d)),
cal_easter AS (
  SELECT year(easter) AS y, easter FROM (VALUES
    (DATE '2019-04-21'), (DATE '2020-04-12'), (DATE '2021-04-04'), (DATE '2022-04-17'), (DATE '2023-04-09'),
    (DATE '2024-03-31'), (DATE '2025-04-20'), (DATE '2026-04-05'), (DATE '2027-03-28'), (DATE '2028-04-16'),
    (DATE '2029-04-01'), (DATE '2030-04-21'), (DATE '2031-04-13'), (DATE '2032-03-28')) AS t(easter)),
business_calendar AS (
  SELECT c.d,
    NOT (dayofweek(c.d) IN (0, 6)
         OR strftime(c.d, '%m-%d') IN ('01-01', '04-21', '05-01', '09-07', '10-12', '11-02', '11-15', '12-25')
         OR (strftime(c.d, '%m-%d') = '11-20' AND c.y >= 2024)
         OR c.d IN (e.easter - 2, e.easter - 48, e.easter - 47, e.easter + 60)) AS business_day
  FROM cal_days c JOIN cal_easter e USING (y)),
rolled_calendar AS (
  SELECT d, max(CASE WHEN business_day THEN d END) OVER (ORDER BY d) AS business_date FROM business_calendar)
"""

REVENUE_FACT_CTE = (
    CURRENT_SHIPMENTS_CTE
    + ","
    + CURRENT_INVOICES_CTE
    + ","
    + BUSINESS_CALENDAR_CTE
    + """,
best_invoice AS (
  SELECT cte_key, status_cte, status_cte_result
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY cte_key
      ORDER BY length(trim(coalesce(status_cte, ''))) > 0 DESC, length(trim(coalesce(status_cte_result, ''))) > 0 DESC,
        greatest(timezone('UTC', cte_issued_at),
          CAST(invoice_issue_date AS TIMESTAMP) + INTERVAL 27 HOUR - INTERVAL 1 MILLISECOND,
          CAST(due_date AS TIMESTAMP) + INTERVAL 27 HOUR - INTERVAL 1 MILLISECOND,
          CAST(settled_date AS TIMESTAMP) + INTERVAL 27 HOUR - INTERVAL 1 MILLISECOND) DESC NULLS LAST,
        arrival_seq DESC) AS best_rank
    FROM current_invoices WHERE cte_key IS NOT NULL)
  WHERE best_rank = 1),
revenue_base AS (
  SELECT s.*, CAST(timezone('UTC', s.billing_at) - INTERVAL 3 HOUR AS DATE) AS day,
    coalesce(contains(lower(trim(strip_accents(b.status_cte))), 'cancel'), false) AS by_status,
    coalesce(contains(lower(trim(strip_accents(b.status_cte_result))), 'cancel'), false) AS by_result,
    coalesce(s.status_n IN ('cancelled', 'canceled'), false) AND length(trim(coalesce(s.cte_key, ''))) > 0
      AS by_shipment,
    coalesce(contains(lower(trim(strip_accents(s.classification))), 'bloqueio')
             AND (contains(lower(trim(strip_accents(s.classification))), 'anulacao')
                  OR contains(lower(trim(strip_accents(s.classification))), 'isolamento')), false) AS blocked
  FROM current_shipments s LEFT JOIN best_invoice b ON b.cte_key = s.cte_key),
revenue_fact AS (
  SELECT r.id, c.business_date, c.business_date <> r.day AS shifted, nullif(trim(r.branch_name), '') AS branch,
    r.by_status OR r.by_result OR r.by_shipment AS cancelled,
    CASE WHEN r.by_status THEN 'invoice_status' WHEN r.by_result THEN 'invoice_result'
         WHEN r.by_shipment THEN 'shipment_status' END AS evidence,
    r.blocked, r.total_value,
    CAST(CASE WHEN r.by_status OR r.by_result OR r.by_shipment OR coalesce(r.courtesy, false) OR r.blocked THEN 0
              ELSE r.total_value END AS DECIMAL(18,2)) AS revenue,
    r.payer_doc_digits, r.origin_state, r.destination_state, r.cte_key, r.cte_number, r.cte_issued_at, r.nfse_number
  FROM revenue_base r LEFT JOIN rolled_calendar c ON c.d = r.day)
"""
)

REVENUE_FACT_SQL = (
    "WITH RECURSIVE"
    + REVENUE_FACT_CTE
    + """
SELECT id, business_date, shifted, branch, cancelled, evidence, blocked, total_value, revenue FROM revenue_fact
"""
)

ORDER_TO_CASH_SQL = (
    "WITH RECURSIVE"
    + CURRENT_SHIPMENTS_CTE
    + ","
    + CURRENT_PICKUPS_CTE
    + ","
    + CURRENT_INVOICES_CTE
    + """,
stages AS (
  SELECT s.id,
    (SELECT min(p.request_date) FROM current_pickups p WHERE list_contains(p.pick_item_ids, s.pick_item_id)) AS requested_on,
    CAST(timezone('UTC', coalesce(s.performance_finished_at, s.finished_at)) - INTERVAL 3 HOUR AS DATE) AS delivered_on,
    i.invoice_issue_date AS invoiced_on, i.settled_date AS paid_on
  FROM current_shipments s
  LEFT JOIN current_invoices i
    ON i.cte_number = s.cte_number OR (s.cte_number IS NULL AND i.nfse_number = s.nfse_number)
  QUALIFY row_number() OVER (PARTITION BY s.id ORDER BY i.invoice_issue_date NULLS LAST, i.unique_id) = 1)
SELECT *, delivered_on - requested_on AS days_to_deliver, invoiced_on - delivered_on AS days_to_invoice,
  paid_on - invoiced_on AS days_to_pay
FROM stages
"""
)

SCANNER_FACT_SQL = (
    "WITH RECURSIVE"
    + CURRENT_MANIFEST_LINES_CTE
    + ","
    + CURRENT_SCAN_LINES_CTE
    + """,
issued AS (
  SELECT CAST(timezone('UTC', departed_at) - INTERVAL 3 HOUR AS DATE) AS day,
    lower(trim(strip_accents(branch_nickname))) AS branch_key, count(DISTINCT sequence_code) AS issued
  FROM current_manifest_lines
  WHERE departed_at IS NOT NULL
    AND NOT coalesce(starts_with(upper(strip_accents(trim(classification))), 'DEVOL')
                     OR starts_with(upper(strip_accents(trim(classification))), 'AVULSO'), false)
  GROUP BY 1, 2),
recipients AS (
  SELECT sequence_code,
    lower(trim(strip_accents(unnest(regexp_split_to_array(coalesce(unloading_recipients, ''), '[,;\\r\\n]')))))
      AS branch_key
  FROM current_manifest_lines),
per_manifest AS (
  SELECT m.sequence_code, m.departed_at, r.branch_key
  FROM (SELECT sequence_code, max(departed_at) AS departed_at FROM current_manifest_lines GROUP BY 1) m
  JOIN (SELECT sequence_code, min(branch_key) AS branch_key FROM recipients
        WHERE length(branch_key) > 0 AND branch_key <> 'null' GROUP BY 1) r USING (sequence_code)),
unloaded AS (
  SELECT CAST(timezone('UTC', departed_at) - INTERVAL 3 HOUR AS DATE) AS day, branch_key, count(*) AS unloaded
  FROM per_manifest WHERE departed_at IS NOT NULL GROUP BY 1, 2),
scanned AS (
  SELECT CAST(timezone('UTC', started_at) - INTERVAL 3 HOUR AS DATE) AS day,
    lower(trim(strip_accents(branch_nickname))) AS branch_key, count(DISTINCT order_number) AS scanned
  FROM current_scan_lines
  WHERE started_at IS NOT NULL
    AND lower(trim(strip_accents(type))) IN ('descarga', 'carregamento', 'conferencia', 'transferencia', 'entrega')
  GROUP BY 1, 2),
joined AS (
  SELECT coalesce(i.day, u.day, s.day) AS day, coalesce(i.branch_key, u.branch_key, s.branch_key) AS branch_key,
    coalesce(i.issued, 0) AS issued, coalesce(u.unloaded, 0) AS unloaded, coalesce(s.scanned, 0) AS scanned
  FROM issued i
  FULL JOIN unloaded u ON u.day = i.day AND u.branch_key = i.branch_key
  FULL JOIN scanned s ON s.day = coalesce(i.day, u.day) AND s.branch_key = coalesce(i.branch_key, u.branch_key))
SELECT day, branch_key, issued, unloaded, scanned,
  CAST(CASE WHEN issued + unloaded = 0 THEN 0 ELSE 100.0 * scanned / (issued + unloaded) END AS DECIMAL(9,4))
    AS use_pct
FROM joined
"""
)

RECONCILE_MANIFEST_MEASURES_SQL = (
    "WITH RECURSIVE"
    + MANIFEST_FACT_CTE
    + """
SELECT f.sequence_code, f.capacity IS NOT DISTINCT FROM r.capacity AS capacity_match,
  f.fact_date IS NOT DISTINCT FROM r.fact_date AS date_match
FROM manifest_fact f
LEFT JOIN (
  SELECT sequence_code,
    CAST(coalesce(max(vehicle_weight_capacity), 0) + coalesce(max(trailer1_weight_capacity), 0)
         + coalesce(max(trailer2_weight_capacity), 0) AS DECIMAL(18,2)) AS capacity,
    CAST(timezone('UTC', coalesce(max(departed_at), max(created_at))) - INTERVAL 3 HOUR AS DATE) AS fact_date
  FROM current_manifest_lines GROUP BY sequence_code) r USING (sequence_code)
"""
)

SERVE_MANIFESTS_SQL = (
    "WITH RECURSIVE"
    + MANIFEST_FACT_CTE
    + """
SELECT f.sequence_code, f.fact_date, CAST(date_trunc('month', f.fact_date) AS DATE) AS month, f.branch,
  p.plate,
  CASE f.status WHEN 'closed' THEN 'Encerrado' WHEN 'in_transit' THEN 'Em trânsito' WHEN 'pending' THEN 'Pendente'
    ELSE f.status END AS status_label,
  CASE f.fleet WHEN 'own' THEN 'Frota própria' WHEN 'aggregated' THEN 'Agregado' WHEN 'third_party' THEN 'Terceiro'
    ELSE f.fleet END AS fleet_label,
  f.km, f.revenue, f.capacity,
  CASE WHEN f.km > 0 THEN CAST(f.total_cost / f.km AS DECIMAL(18,4)) END AS cost_per_km,
  CAST(len(f.pickups) AS INTEGER) AS pickups
FROM manifest_fact f
JOIN (SELECT sequence_code, max(vehicle_plate) AS plate FROM manifest_kept GROUP BY sequence_code) p USING (sequence_code)
"""
)
