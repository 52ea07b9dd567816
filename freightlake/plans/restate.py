"""Bring a published revenue fact up to date by working on affected shipments only.

New rows reach the fact in two ways: a shipment row changes its own shipment, and an invoice
line changes every shipment with its document key. Only these are folded and judged again;
all other published rows are taken over as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightlake.plans.facts import REVENUE_FACT_CTE, revenue_fact
from freightlake.plans.loads import current_invoices, current_shipments

FACT_COLUMNS = ["id", "business_date", "shifted", "branch", "cancelled", "evidence", "blocked", "total_value", "revenue"]


def affected_shipments(shipment_feed: DataFrame, invoice_feed: DataFrame, is_new: Column) -> DataFrame:
    """(id) of the shipments that new rows of either feed can change.

    Lines with a service invoice number have no document key, so they change none.
    """
    documents = invoice_feed.where(is_new & F.col("nfse_number").isNull()).select("cte_key").where("cte_key is not null").distinct()
    billed = shipment_feed.select("id", "cte_key").join(documents, "cte_key", "left_semi").select("id")
    return shipment_feed.where(is_new).select("id").unionAll(billed).distinct()


def recompute(
    ids: DataFrame, shipment_feed: DataFrame, invoice_feed: DataFrame, calendar: DataFrame, payer_rules: DataFrame | None = None
) -> DataFrame:
    """Fact rows of the shipments in ``ids``, from all their landed rows."""
    shipments = current_shipments(shipment_feed.join(ids, "id", "left_semi"))
    # All copies of a line with a document key share the key, so no line loses its rivals here.
    documents = shipment_feed.join(ids, "id", "left_semi").select("cte_key").distinct()
    lines = invoice_feed.join(documents, "cte_key", "left_semi")
    return revenue_fact(shipments, current_invoices(lines), calendar, payer_rules).select(*FACT_COLUMNS)


def restated(published: DataFrame, fresh: DataFrame, ids: DataFrame) -> DataFrame:
    """The next version of the fact: published rows of other shipments, and the fresh ones."""
    return published.select(*FACT_COLUMNS).join(ids, "id", "left_anti").unionByName(fresh)


def changes(published: DataFrame, fresh: DataFrame) -> DataFrame:
    """(id, change, old_date, new_date, old_revenue, new_revenue) of fresh rows that are new or differ."""
    old = published.select(F.col("id"), F.struct(*FACT_COLUMNS).alias("old"))
    both = fresh.select("id", F.struct(*FACT_COLUMNS).alias("new")).join(old, "id", "left")
    return both.where(~F.col("new").eqNullSafe(F.col("old"))).select(
        "id",
        F.when(F.col("old").isNull(), "new").otherwise("changed").alias("change"),
        F.col("old.business_date").alias("old_date"),
        F.col("new.business_date").alias("new_date"),
        F.col("old.revenue").alias("old_revenue"),
        F.col("new.revenue").alias("new_revenue"),
    )


def monthly_revenue(published: DataFrame, fact: DataFrame) -> DataFrame:
    """(month, published, restated): revenue per month of two versions of the fact."""
    month, nothing = F.trunc("business_date", "month").alias("month"), F.lit(0).cast("decimal(18,2)")
    sides = published.select(month, F.col("revenue").alias("old"), nothing.alias("new")).unionAll(fact.select(month, nothing, "revenue"))
    return sides.groupBy("month").agg(F.sum("old").alias("published"), F.sum("new").alias("restated"))


def restate_revenue_sql(since: str) -> str:
    """Reference SQL: both versions of the fact in full, and their differences."""
    columns = ", ".join(FACT_COLUMNS)

    def fact(tables: str = "") -> str:
        return f"(WITH RECURSIVE {tables} {REVENUE_FACT_CTE} SELECT {columns} FROM revenue_fact)"

    earlier = ", ".join(f"{t} AS (SELECT * FROM main.{t} WHERE extracted_at < TIMESTAMP '{since}')" for t in ("shipment_feed", "invoice_feed"))
    return f"""
SELECT n.id, CASE WHEN o.id IS NULL THEN 'new' ELSE 'changed' END AS change, o.business_date AS old_date,
  n.business_date AS new_date, o.revenue AS old_revenue, n.revenue AS new_revenue
FROM {fact()} n LEFT JOIN {fact(earlier + ",")} o ON o.id = n.id
WHERE o.id IS NULL OR {" OR ".join(f"n.{c} IS DISTINCT FROM o.{c}" for c in FACT_COLUMNS)}
"""
