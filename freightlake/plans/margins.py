"""Margins per shipment: recognized revenue against its shares of the costs of manifests."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from freightlake.plans.facts import MANIFEST_FACT_CTE, REVENUE_FACT_CTE

MONEY = "decimal(18,2)"


def carried_shipments(manifest_lines: DataFrame, pickups: DataFrame, shipments: DataFrame) -> DataFrame:
    """(sequence_code, id, taxed_weight) of the shipments that each manifest carried, once each: those
    whose item belongs to a pickup that one of the manifest's lines names."""
    named = manifest_lines.select("sequence_code", "pick_sequence_code").where("pick_sequence_code is not null").distinct()
    items = pickups.select(F.col("sequence_code").alias("pick_sequence_code"), F.explode("pick_item_ids").alias("pick_item_id"))
    loaded = named.join(items, "pick_sequence_code").select("sequence_code", "pick_item_id").distinct()
    known = shipments.where("pick_item_id is not null").select("pick_item_id", "id", "taxed_weight")
    return loaded.join(known, "pick_item_id").select("sequence_code", "id", "taxed_weight")


def cost_shares(manifests: DataFrame, carried: DataFrame) -> DataFrame:
    """(sequence_code, id, cost): every manifest's cost, shared by weight, or equally without any.

    Shares are cut to whole cents. The cents left over go one each to the shares that lost most, ties
    to the lower id, so they add up to the cost exactly. Whole-number arithmetic keeps that exact.
    """
    manifest = Window.partitionBy("sequence_code")
    rows = carried.join(manifests.select("sequence_code", F.coalesce("total_cost", F.lit(0)).alias("total_cost")), "sequence_code")
    rows = rows.withColumn("cents", (F.abs("total_cost") * 100).cast("decimal(19,0)"))
    weight = F.greatest(F.coalesce("taxed_weight", F.lit(0)) * 1000, F.lit(0)).cast("decimal(18,0)")
    rows = rows.withColumn("weight", weight).withColumn("weight", F.when(F.max("weight").over(manifest) > 0, F.col("weight")).otherwise(1))
    rows = rows.withColumn("weight", F.col("weight").cast("decimal(18,0)")).withColumn("total", F.sum("weight").over(manifest))
    part = F.col("cents") * F.col("weight")
    rows = rows.withColumn("lost", part % F.col("total")).withColumn("share", F.expr("(cents * weight) div total"))
    left_over = F.col("cents") - F.sum("share").over(manifest)
    place = F.row_number().over(manifest.orderBy(F.desc("lost"), "id"))
    rows = rows.withColumn("share", F.col("share") + F.when(place <= left_over, 1).otherwise(0))
    return rows.select("sequence_code", "id", (F.signum("total_cost").cast("int") * F.col("share") / 100).cast(MONEY).alias("cost"))


def shipment_margins(revenue: DataFrame, shares: DataFrame) -> DataFrame:
    """(id, manifests, revenue, cost, margin) of every shipment in the revenue fact."""
    costs = shares.groupBy("id").agg(F.count("*").alias("manifests"), F.sum("cost").cast(MONEY).alias("cost"))
    cost = F.coalesce("cost", F.lit(0).cast(MONEY))
    return revenue.select("id", "revenue").join(costs, "id", "left").select(
        "id", F.coalesce("manifests", F.lit(0)).alias("manifests"), "revenue", cost.alias("cost"), (F.col("revenue") - cost).cast(MONEY).alias("margin")
    )


def unshared_costs(manifests: DataFrame, carried: DataFrame) -> DataFrame:
    """(sequence_code, cost) of the manifests that carried no known shipment."""
    return manifests.join(carried, "sequence_code", "left_anti").select("sequence_code", F.coalesce("total_cost", F.lit(0)).cast(MONEY).alias("cost"))


SHIPMENT_MARGINS_SQL = (
    "WITH RECURSIVE revenues AS (WITH RECURSIVE"
    + REVENUE_FACT_CTE
    + " SELECT id, revenue FROM revenue_fact),"
    + MANIFEST_FACT_CTE
    + """,
carried AS (
  SELECT DISTINCT m.sequence_code, s.id, greatest(coalesce(s.taxed_weight, 0), 0) AS weight
  FROM current_manifest_lines m
  JOIN (SELECT sequence_code, unnest(items) AS item FROM current_pickups) p ON p.sequence_code = m.pick_sequence_code
  JOIN current_shipments s ON s.pick_item_id = p.item),
weighed AS (
  SELECT c.sequence_code, c.id, CAST(coalesce(m.total_cost, 0) * 100 AS HUGEINT) AS cents,
    CAST(CASE WHEN max(weight) OVER w > 0 THEN weight * 1000 ELSE 1 END AS HUGEINT) AS weight
  FROM carried c JOIN manifest_fact m USING (sequence_code) WINDOW w AS (PARTITION BY c.sequence_code)),
cut AS (
  SELECT *, cents * weight // sum(weight) OVER w AS share, cents * weight % sum(weight) OVER w AS lost
  FROM weighed WINDOW w AS (PARTITION BY sequence_code)),
shares AS (
  SELECT sequence_code, id, share + CASE WHEN row_number() OVER (PARTITION BY sequence_code ORDER BY lost DESC, id)
    <= cents - sum(share) OVER (PARTITION BY sequence_code) THEN 1 ELSE 0 END AS share
  FROM cut),
costs AS (SELECT id, count(*) AS manifests, CAST(sum(share) AS DECIMAL(20,2)) / 100 AS cost FROM shares GROUP BY id)
SELECT r.id, coalesce(c.manifests, 0) AS manifests, r.revenue, coalesce(c.cost, 0) AS cost, r.revenue - coalesce(c.cost, 0) AS margin
FROM revenues r LEFT JOIN costs c USING (id)
"""
)
