"""KPIs from small monthly summaries that can be stored and merged.

A summary holds a sketch instead of the rows. Longer periods and questions across months are
answered from the stored summaries, without reading the feed again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freightlake.functions.text import blank_to_null, customer_key
from freightlake.functions.times import local_date

#: Size of a quantile sketch; ranks are off by about 0.8% of the group.
QUANTILE_SIZE = 350
#: Distinct sketches are exact up to 2^14 values, and off by about 1% beyond.
DISTINCT_SIZE = 14
SHARES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def monthly_delivery_times(shipments: DataFrame) -> DataFrame:
    """(month, branch, shipments, times): delivered shipments per month of delivery and branch, with
    a sketch of their hours from service to delivery."""
    end = F.coalesce("performance_finished_at", "finished_at")
    hours = (F.unix_micros(end) - F.unix_micros("service_at")) / 3_600_000_000
    done = shipments.where(end.isNotNull() & F.col("service_at").isNotNull())
    by_month = done.groupBy(F.trunc(local_date(end), "month").alias("month"), blank_to_null("branch_name").alias("branch"))
    return by_month.agg(F.count("*").alias("shipments"), F.kll_sketch_agg_double(hours, QUANTILE_SIZE).alias("times"))


def delivery_time_percentiles(monthly: DataFrame) -> DataFrame:
    """Median and tail delivery times in hours by branch, per month and quarter, from the monthly summaries."""
    quarters = monthly.groupBy(F.trunc("month", "quarter").alias("month"), "branch").agg(
        F.sum("shipments").alias("shipments"), F.kll_merge_agg_double("times").alias("times")
    )
    periods = monthly.withColumn("grain", F.lit("month")).unionByName(quarters.withColumn("grain", F.lit("quarter")))
    found = [F.kll_sketch_get_quantile_double("times", F.lit(share)).alias(name) for name, share in SHARES.items()]
    return periods.select("grain", F.col("month").alias("period"), "branch", "shipments", *found)


def monthly_payers(shipment_feed: DataFrame) -> DataFrame:
    """(month, payers): a sketch of the distinct payers of each local month of service."""
    payer = customer_key("payer_doc", "payer_name")
    rows = shipment_feed.select(F.trunc(local_date("service_at"), "month").alias("month"), payer.alias("payer"))
    return rows.where("month is not null and payer is not null").groupBy("month").agg(F.theta_sketch_agg("payer", DISTINCT_SIZE).alias("payers"))


def returning_payers(monthly: DataFrame, months: int = 3) -> DataFrame:
    """Per month the payers active in it, and those active in each of the last ``months`` months too."""
    # One row per month: a window over all of them is small.
    order = Window.orderBy("month")
    earlier = [F.lag(F.struct("month", "payers"), back).over(order).alias(f"back{back}") for back in range(1, months)]

    def unbroken(back: int) -> Column:
        return F.coalesce(F.col(f"back{back}.month") == F.add_months("month", -back), F.lit(False))

    together = reduce(F.theta_intersection, [F.col(f"back{back}.payers") for back in range(1, months)], F.col("payers"))
    every = reduce(lambda a, b: a & b, map(unbroken, range(1, months)), F.lit(True))
    returning = F.when(every, F.theta_sketch_estimate(together)).otherwise(0)
    return monthly.select("*", *earlier).select(
        "month", F.theta_sketch_estimate("payers").cast("bigint").alias("payers"), returning.cast("bigint").alias("returning")
    )
