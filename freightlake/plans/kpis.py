"""KPIs over facts and current tables: pickups, fleet, revenue, receivables, payables,
quotes, tracking, claims, aging, executive summary and top payers."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from freightlake.operators.dedupe import first_by
from freightlake.plans.facts import (
    BUSINESS_CALENDAR_CTE,
    MANIFEST_FACT_CTE,
    RECEIVABLES_CTE,
    RECEIVABLES_FACT_CTE,
    REVENUE_FACT_CTE,
    SERVICE_FACT_CTE,
)
from freightlake.plans.loads import CURRENT_CLAIMS_SQL, CURRENT_PAYABLES_SQL, CURRENT_PICKUPS_CTE, CURRENT_SHIPMENTS_CTE


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def pickup_kpis(pickups: DataFrame) -> DataFrame:
    performed = F.col("action") == "performed"
    cancelled = F.col("status").isin("cancelled", "canceled")
    both = performed & F.col("finish_date").isNotNull() & F.col("service_date").isNotNull()
    g = pickups.groupBy(F.col("branch_name").alias("branch"), F.trunc("request_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(performed).alias("performed"),
        F.count_if(cancelled).alias("cancelled"),
        F.count_if(both).alias("both"),
        F.count_if(both & (F.col("finish_date") <= F.col("service_date"))).alias("on_schedule"),
        F.avg(F.when(performed & F.col("finish_date").isNotNull(), F.datediff("finish_date", "request_date"))).alias(
            "lead_days"
        ),
    )
    return g.select(
        "branch",
        "month",
        "total",
        _ratio(F.col("performed"), F.col("total")).alias("success_rate"),
        _ratio(F.col("cancelled"), F.col("total")).alias("cancel_rate"),
        _ratio(F.col("on_schedule"), F.col("both")).alias("sla_rate"),
        F.col("lead_days").cast("double").alias("lead_days"),
    )


def fleet_kpis(manifest_fact: DataFrame) -> DataFrame:
    hours = F.when(
        F.col("departed_at").isNotNull() & F.col("closed_at").isNotNull(),
        F.timestamp_diff("SECOND", F.col("departed_at"), F.col("closed_at")) / 3600.0,
    )
    g = manifest_fact.groupBy("branch", F.trunc("fact_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("manifests"),
        F.sum("total_cost").alias("cost"),
        F.sum("km").alias("km"),
        F.sum("taxed_weight").alias("weight"),
        F.sum("capacity").alias("capacity"),
        F.avg(hours).alias("cycle_hours"),
    )
    return g.select(
        "branch",
        "month",
        "manifests",
        _ratio(F.col("cost"), F.col("km")).alias("cost_per_km"),
        _ratio(F.col("weight"), F.col("capacity")).alias("occupancy"),
        F.col("cycle_hours").cast("double").alias("cycle_hours"),
    )


def revenue_kpis(revenue_fact: DataFrame) -> DataFrame:
    g = revenue_fact.groupBy(F.col("payer_doc_digits").alias("payer"), F.trunc("business_date", "month").alias("month")).agg(
        F.sum("revenue").cast("decimal(18,2)").alias("revenue"),
        F.count(F.lit(1)).alias("shipments"),
        F.count_if(F.col("revenue") > 0).alias("_paid"),
        F.count_if(F.col("document_kind") == "cte").alias("_cte"),
    )
    return g.select(
        "payer",
        "month",
        "revenue",
        "shipments",
        _ratio(F.col("revenue"), F.col("_paid")).alias("ticket"),
        _ratio(F.col("_cte"), F.col("shipments")).alias("cte_share"),
    )


def receivables_kpis(fact: DataFrame) -> DataFrame:
    settled = F.col("status") == "settled"
    g = fact.groupBy("customer_key").agg(
        F.sum("amount").alias("billed"),
        F.sum(F.when(settled, F.col("amount")).otherwise(F.lit(0))).alias("paid"),
        F.sum(F.when(F.col("status") == "overdue", F.col("amount")).otherwise(F.lit(0))).alias("overdue"),
        F.avg(F.when(settled, F.datediff("settled_date", "invoice_issue_date"))).alias("days_to_pay"),
    )
    open_ = F.col("billed") - F.col("paid")
    return g.select(
        "customer_key",
        F.col("billed").cast("decimal(18,2)").alias("billed"),
        F.col("paid").cast("decimal(18,2)").alias("paid"),
        open_.cast("decimal(18,2)").alias("open"),
        _ratio(F.col("overdue"), open_).alias("overdue_share"),
        F.col("days_to_pay").cast("double").alias("days_to_pay"),
    )


def payables_kpis(payables: DataFrame) -> DataFrame:
    paid = F.col("payment_status") == "PAGO"
    g = payables.groupBy(F.col("supplier_name").alias("supplier")).agg(
        F.sum(F.when(F.col("payment_status") == "ABERTO", F.col("amount_due"))).alias("open"),
        F.count(F.lit(1)).alias("_n"),
        F.count_if(paid).alias("_paid"),
        F.avg(F.when(paid & F.col("settled_date").isNotNull(), F.datediff("settled_date", "issue_date"))).alias("lead_days"),
        F.count_if(paid & F.coalesce(F.col("reconciled"), F.lit(False))).alias("_rec"),
    )
    return g.select(
        "supplier",
        F.coalesce(F.col("open"), F.lit(0)).cast("decimal(18,2)").alias("open"),
        _ratio(F.col("_paid"), F.col("_n")).alias("settled_rate"),
        F.col("lead_days").cast("double").alias("lead_days"),
        _ratio(F.col("_rec"), F.col("_paid")).alias("reconciled_share"),
    )


def quote_funnel(served_quotes: DataFrame) -> DataFrame:
    conv = F.col("outcome") == "converted"
    g = served_quotes.groupBy("lane").agg(
        F.count(F.lit(1)).alias("quotes"),
        F.count_if(conv).alias("_conv"),
        F.sum(F.when(conv, F.col("total_value"))).alias("_conv_value"),
        F.sum("total_value").alias("_value"),
        F.count_if(F.col("outcome") == "rejected").alias("_rej"),
        F.sum("taxed_weight").alias("_weight"),
    )
    return g.select(
        "lane",
        "quotes",
        _ratio(F.col("_conv"), F.col("quotes")).alias("conversion_count"),
        _ratio(F.coalesce(F.col("_conv_value"), F.lit(0)), F.col("_value")).alias("conversion_value"),
        _ratio(F.col("_rej"), F.col("quotes")).alias("rejection"),
        _ratio(F.col("_value"), F.col("_weight")).alias("rate_per_kg"),
    )


def tracking_kpis(tracking: DataFrame, as_of: dt.datetime) -> DataFrame:
    terminal = F.col("status_code").isin("finalizado", "cancelado")
    open_ = ~terminal
    g = tracking.groupBy(F.col("destination_branch").alias("branch")).agg(
        F.count_if(open_).alias("in_transit"),
        F.sum(F.when(open_, F.col("invoices_value"))).alias("value_in_transit"),
        F.sum(F.when(open_, F.col("taxed_weight"))).alias("weight_in_transit"),
        F.count_if(open_ & (F.col("predicted_delivery_at") < F.lit(as_of))).alias("overdue"),
        F.count(F.lit(1)).alias("_n"),
        F.count_if(F.col("status_code") == "finalizado").alias("_fin"),
    )
    return g.select(
        "branch",
        "in_transit",
        F.coalesce("value_in_transit", F.lit(0)).cast("decimal(18,2)").alias("value_in_transit"),
        F.coalesce("weight_in_transit", F.lit(0)).cast("decimal(18,3)").alias("weight_in_transit"),
        "overdue",
        _ratio(F.col("_fin"), F.col("_n")).alias("finished_share"),
    )


def claims_summary(claims: DataFrame) -> DataFrame:
    """One amount per claim (its line with the smallest claim_id), summed per month."""
    per_claim = first_by(
        claims.where(F.col("claim_number").isNotNull()).select("claim_number", "claim_id", "claim_total", "opening_date"),
        ["claim_number"],
        [F.col("claim_id")],
    )
    return per_claim.groupBy(F.trunc("opening_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("claims"),
        F.coalesce(F.sum(F.abs("claim_total")), F.lit(0)).cast("decimal(18,2)").alias("absolute"),
        F.coalesce(F.sum("claim_total"), F.lit(0)).cast("decimal(18,2)").alias("signed"),
    )


def aging_buckets(fact: DataFrame, as_of: dt.date, edges: Sequence[int] = (30, 60, 90)) -> DataFrame:
    open_lines = fact.where(~F.col("status").isin("settled", "no_invoice"))
    age = F.datediff(F.lit(as_of), F.col("due_date"))
    bucket = F.when(F.col("due_date").isNull(), F.lit("no_due"))
    prev = None
    for e in edges:
        label = f"<={e}" if prev is None else f"{prev + 1}-{e}"
        bucket = bucket.when(age <= e, F.lit(label))
        prev = e
    bucket = bucket.otherwise(F.lit(f">{edges[-1]}"))
    return open_lines.groupBy(bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("amount").cast("decimal(18,2)").alias("amount")
    )


def executive_summary(
    revenue_fact: DataFrame, receivables: DataFrame, payables: DataFrame, pickups: DataFrame
) -> DataFrame:
    """Monthly measures side by side: each is aggregated on its own, then outer-joined
    on month (each side has one row per month, so the join is small)."""
    rev = revenue_fact.groupBy(F.trunc("business_date", "month").alias("month")).agg(F.sum("revenue").alias("revenue"))
    bill = receivables.groupBy("month").agg(
        F.sum("amount").alias("billed"),
        F.sum(F.when(F.col("status") != "settled", F.col("amount"))).alias("receivable_open"),
    )
    pay = (
        payables.where(F.col("payment_status") != "PAGO")
        .groupBy(F.trunc("issue_date", "month").alias("month"))
        .agg(F.sum("amount_due").alias("payable_open"))
    )
    back = (
        pickups.where(F.col("action") == "pending")
        .groupBy(F.trunc("request_date", "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("backlog"))
    )
    out = rev.join(bill, "month", "full_outer").join(pay, "month", "full_outer").join(back, "month", "full_outer")
    z = F.lit(0).cast("decimal(18,2)")
    return out.where(F.col("month").isNotNull()).select(
        "month",
        F.coalesce(F.col("revenue").cast("decimal(18,2)"), z).alias("revenue"),
        F.coalesce(F.col("billed").cast("decimal(18,2)"), z).alias("billed"),
        F.coalesce(F.col("receivable_open").cast("decimal(18,2)"), z).alias("receivable_open"),
        F.coalesce(F.col("payable_open").cast("decimal(18,2)"), z).alias("payable_open"),
        F.coalesce(F.col("backlog"), F.lit(0).cast("bigint")).alias("backlog"),
    )


def top_payers(revenue_fact: DataFrame, k: int) -> DataFrame:
    """The k payers with the largest revenue; ties by payer ascending.

    The ranking runs on one row per payer after the aggregation, and ``orderBy().limit``
    is planned as a distributed top-k (each partition keeps k rows)."""
    per_payer = revenue_fact.groupBy(F.col("payer_doc_digits").alias("payer")).agg(
        F.sum("revenue").cast("decimal(18,2)").alias("revenue")
    )
    top = per_payer.orderBy(F.col("revenue").desc_nulls_last(), F.col("payer").asc_nulls_last()).limit(k)
    w = Window.orderBy(F.col("revenue").desc_nulls_last(), F.col("payer").asc_nulls_last())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "payer", "revenue")


def revenue_rollup(revenue_fact: DataFrame) -> DataFrame:
    """Revenue by (origin, destination), by origin, and in total, with the grouping level."""
    g = revenue_fact.rollup(F.col("origin_state").alias("origin"), F.col("destination_state").alias("destination")).agg(
        F.sum("revenue").cast("decimal(18,2)").alias("revenue"),
        F.count(F.lit(1)).alias("shipments"),
        F.grouping_id().alias("_gid"),
    )
    level = F.when(F.col("_gid") == 0, 2).when(F.col("_gid") == 1, 1).otherwise(0).cast("int")
    return g.select("origin", "destination", level.alias("level"), "revenue", "shipments")


def daily_distinct_payers_approx(shipment_feed: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct payer tax IDs (digits) per local service day.

    Uses mergeable HLL sketches (``hll_sketch_agg``): partial sketches combine on the map
    side, so only one small sketch per day and partition is shuffled.  Small counts are
    kept exactly (the sketch stores coupons until it fills), and with ``lg_config_k`` 14
    the relative standard error of large counts is under 1%.
    """
    from freightlake.functions.text import digits
    from freightlake.functions.times import local_date

    return shipment_feed.groupBy(local_date("service_at").alias("day")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(digits("payer_doc"), lg_config_k)).alias("payers")
    )


def on_time_delivery(service_fact: DataFrame) -> DataFrame:
    """Per branch and month of the promise date: valid promise (PE) rows on time, late and
    still open, and rate = on_time / (on_time + late)."""
    pe = service_fact.where((F.col("indicator") == "PE") & F.col("valid"))
    g = pe.groupBy("branch", F.trunc("indicator_date", "month").alias("month")).agg(
        F.count_if(F.col("on_time")).alias("on_time"),
        F.count_if(~F.col("on_time")).alias("late"),
        F.count_if(F.col("on_time").isNull()).alias("open"),
    )
    return g.withColumn("rate", _ratio(F.col("on_time"), F.col("on_time") + F.col("late")))


# --------------------------------------------------------------------------- reference SQL
# Plain SQL (DuckDB dialect) over the landed tables stating what some jobs return.

PAYABLES_KPIS_SQL = (
    "WITH current_payables AS ("
    + CURRENT_PAYABLES_SQL.replace(
        "supplier_name, cost_center, arrival_seq\nFROM cleaned",
        "supplier_name, cost_center, arrival_seq, settled_date, reconciled\nFROM cleaned",
    )
    + """)
SELECT supplier_name AS supplier,
  CAST(coalesce(sum(amount_due) FILTER (WHERE payment_status = 'ABERTO'), 0) AS DECIMAL(18,2)) AS open,
  count(*) FILTER (WHERE payment_status = 'PAGO') / count(*) AS settled_rate,
  avg(settled_date - issue_date) FILTER (WHERE payment_status = 'PAGO' AND settled_date IS NOT NULL) AS lead_days,
  CASE WHEN count(*) FILTER (WHERE payment_status = 'PAGO') > 0 THEN
    count(*) FILTER (WHERE payment_status = 'PAGO' AND coalesce(reconciled, false))
    / count(*) FILTER (WHERE payment_status = 'PAGO') END AS reconciled_share
FROM current_payables
GROUP BY supplier_name
"""
)

CLAIMS_SUMMARY_SQL = (
    "WITH current_claims AS ("
    + CURRENT_CLAIMS_SQL.replace(
        "SELECT claim_id, claim_number, occurrence_number, waybill, treatment_at, claim_total, arrival_seq",
        "SELECT *",
        1,
    )
    + """),
per_claim AS (
  SELECT claim_number, claim_total AS amount, opening_date
  FROM (
    SELECT *, row_number() OVER (PARTITION BY claim_number ORDER BY claim_id) AS claim_rank
    FROM current_claims WHERE claim_number IS NOT NULL)
  WHERE claim_rank = 1)
SELECT CAST(date_trunc('month', opening_date) AS DATE) AS month, count(*) AS claims,
  CAST(coalesce(sum(abs(amount)), 0) AS DECIMAL(18,2)) AS absolute,
  CAST(coalesce(sum(amount), 0) AS DECIMAL(18,2)) AS signed
FROM per_claim
GROUP BY 1
"""
)

PICKUP_KPIS_SQL = (
    "WITH RECURSIVE"
    + CURRENT_PICKUPS_CTE
    + """
SELECT branch_name AS branch, CAST(date_trunc('month', request_date) AS DATE) AS month, count(*) AS total,
  count(*) FILTER (WHERE action = 'performed') / count(*) AS success_rate,
  count(*) FILTER (WHERE code IN ('cancelled', 'canceled')) / count(*) AS cancel_rate,
  CASE WHEN count(*) FILTER (WHERE action = 'performed' AND finish_date IS NOT NULL AND service_date IS NOT NULL) > 0
    THEN count(*) FILTER (WHERE action = 'performed' AND finish_date <= service_date)
         / count(*) FILTER (WHERE action = 'performed' AND finish_date IS NOT NULL AND service_date IS NOT NULL)
  END AS sla_rate,
  avg(finish_date - request_date) FILTER (WHERE action = 'performed' AND finish_date IS NOT NULL) AS lead_days
FROM current_pickups
GROUP BY 1, 2
"""
)

# ``{as_of}`` is the as-of date; the aging edges are 30, 60 and 90 days.
AGING_BUCKETS_SQL = (
    "WITH"
    + RECEIVABLES_FACT_CTE
    + """
SELECT bucket, count(*) AS lines, CAST(sum(amount) AS DECIMAL(18,2)) AS amount
FROM (
  SELECT amount, CASE WHEN due_date IS NULL THEN 'no_due'
      WHEN DATE '{as_of}' - due_date <= 30 THEN '<=30' WHEN DATE '{as_of}' - due_date <= 60 THEN '31-60'
      WHEN DATE '{as_of}' - due_date <= 90 THEN '61-90' ELSE '>90' END AS bucket
  FROM receivables WHERE status NOT IN ('settled', 'no_invoice'))
GROUP BY bucket
"""
)

RECEIVABLES_KPIS_SQL = (
    "WITH"
    + RECEIVABLES_FACT_CTE
    + """
SELECT customer_key, CAST(billed AS DECIMAL(18,2)) AS billed, CAST(paid AS DECIMAL(18,2)) AS paid,
  CAST(billed - paid AS DECIMAL(18,2)) AS open,
  CASE WHEN billed - paid <> 0 THEN CAST(overdue AS DOUBLE) / CAST(billed - paid AS DOUBLE) END AS overdue_share,
  days_to_pay
FROM (
  SELECT customer_key, sum(amount) AS billed, coalesce(sum(amount) FILTER (WHERE status = 'settled'), 0) AS paid,
    coalesce(sum(amount) FILTER (WHERE status = 'overdue'), 0) AS overdue,
    avg(settled_date - invoice_issue_date) FILTER (WHERE status = 'settled') AS days_to_pay
  FROM receivables GROUP BY customer_key)
"""
)

ON_TIME_DELIVERY_SQL = (
    "WITH RECURSIVE"
    + SERVICE_FACT_CTE
    + """
SELECT branch, CAST(date_trunc('month', indicator_date) AS DATE) AS month,
  count(*) FILTER (WHERE on_time) AS on_time, count(*) FILTER (WHERE NOT on_time) AS late,
  count(*) FILTER (WHERE on_time IS NULL) AS open,
  CASE WHEN count(*) FILTER (WHERE on_time IS NOT NULL) > 0
       THEN count(*) FILTER (WHERE on_time) / count(*) FILTER (WHERE on_time IS NOT NULL) END AS rate
FROM service_fact WHERE indicator = 'PE' AND valid
GROUP BY 1, 2
"""
)

FLEET_KPIS_SQL = (
    "WITH RECURSIVE"
    + MANIFEST_FACT_CTE
    + """
SELECT branch, CAST(date_trunc('month', fact_date) AS DATE) AS month, count(*) AS manifests,
  CASE WHEN sum(km) <> 0 THEN CAST(sum(total_cost) AS DOUBLE) / CAST(sum(km) AS DOUBLE) END AS cost_per_km,
  CASE WHEN sum(capacity) <> 0 THEN CAST(sum(taxed_weight) AS DOUBLE) / CAST(sum(capacity) AS DOUBLE) END AS occupancy,
  avg((epoch(closed_at) - epoch(departed_at)) / 3600.0) FILTER (WHERE departed_at IS NOT NULL AND closed_at IS NOT NULL)
    AS cycle_hours
FROM manifest_fact
GROUP BY 1, 2
"""
)

ROLL_TO_BUSINESS_DAY_SQL = (
    "WITH RECURSIVE"
    + CURRENT_SHIPMENTS_CTE
    + ","
    + BUSINESS_CALENDAR_CTE
    + """
SELECT s.id, s.day, c.business_date AS business_day, c.business_date <> s.day AS shifted
FROM (SELECT id, CAST(timezone('UTC', billing_at) - INTERVAL 3 HOUR AS DATE) AS day FROM current_shipments) s
LEFT JOIN rolled_calendar c ON c.d = s.day
"""
)

REVENUE_KPIS_SQL = (
    "WITH RECURSIVE"
    + REVENUE_FACT_CTE
    + """
SELECT payer_doc_digits AS payer, CAST(date_trunc('month', business_date) AS DATE) AS month,
  CAST(sum(revenue) AS DECIMAL(18,2)) AS revenue, count(*) AS shipments,
  CASE WHEN count(*) FILTER (WHERE revenue > 0) > 0
       THEN CAST(sum(revenue) AS DOUBLE) / count(*) FILTER (WHERE revenue > 0) END AS ticket,
  count(*) FILTER (WHERE length(trim(coalesce(cte_key, ''))) > 0 OR cte_number IS NOT NULL OR cte_issued_at IS NOT NULL)
    / count(*) AS cte_share
FROM revenue_fact
GROUP BY 1, 2
"""
)

# The ten payers with the largest revenue.
TOP_PAYERS_SQL = (
    "WITH RECURSIVE"
    + REVENUE_FACT_CTE
    + """
SELECT CAST(row_number() OVER (ORDER BY revenue DESC NULLS LAST, payer) AS INTEGER) AS rank, payer, revenue
FROM (SELECT payer_doc_digits AS payer, CAST(sum(revenue) AS DECIMAL(18,2)) AS revenue
      FROM revenue_fact GROUP BY payer_doc_digits)
ORDER BY rank
LIMIT 10
"""
)

REVENUE_ROLLUP_SQL = (
    "WITH RECURSIVE"
    + REVENUE_FACT_CTE
    + """
SELECT origin_state AS origin, destination_state AS destination, 2 AS level,
  CAST(sum(revenue) AS DECIMAL(18,2)) AS revenue, count(*) AS shipments
FROM revenue_fact GROUP BY 1, 2
UNION ALL
SELECT origin_state, NULL, 1, CAST(sum(revenue) AS DECIMAL(18,2)), count(*) FROM revenue_fact GROUP BY 1
UNION ALL
SELECT NULL, NULL, 0, CAST(sum(revenue) AS DECIMAL(18,2)), count(*) FROM revenue_fact
"""
)

# ``{as_of}`` is the as-of date of the receivables.
EXECUTIVE_SUMMARY_SQL = (
    "WITH RECURSIVE"
    + REVENUE_FACT_CTE
    + RECEIVABLES_CTE
    + ","
    + CURRENT_PICKUPS_CTE
    + ", current_payables AS ("
    + CURRENT_PAYABLES_SQL
    + """),
rev AS (SELECT CAST(date_trunc('month', business_date) AS DATE) AS month, sum(revenue) AS revenue
        FROM revenue_fact GROUP BY 1),
bill AS (SELECT month, sum(amount) AS billed, sum(amount) FILTER (WHERE status <> 'settled') AS receivable_open
         FROM receivables GROUP BY 1),
pay AS (SELECT CAST(date_trunc('month', issue_date) AS DATE) AS month, sum(amount_due) AS payable_open
        FROM current_payables WHERE payment_status <> 'PAGO' GROUP BY 1),
back AS (SELECT CAST(date_trunc('month', request_date) AS DATE) AS month, count(*) AS backlog
         FROM current_pickups WHERE action = 'pending' GROUP BY 1),
months AS (SELECT month FROM rev UNION SELECT month FROM bill UNION SELECT month FROM pay UNION SELECT month FROM back)
SELECT m.month, CAST(coalesce(rev.revenue, 0) AS DECIMAL(18,2)) AS revenue,
  CAST(coalesce(bill.billed, 0) AS DECIMAL(18,2)) AS billed,
  CAST(coalesce(bill.receivable_open, 0) AS DECIMAL(18,2)) AS receivable_open,
  CAST(coalesce(pay.payable_open, 0) AS DECIMAL(18,2)) AS payable_open, coalesce(back.backlog, 0) AS backlog
FROM months m LEFT JOIN rev USING (month) LEFT JOIN bill USING (month) LEFT JOIN pay USING (month)
  LEFT JOIN back USING (month)
WHERE m.month IS NOT NULL
"""
)
