"""Runnable jobs: each takes ``(spark, base_dir)``, reads the landed tables under
``base_dir`` and returns its result DataFrame with default parameters.

The library functions they call take DataFrames and explicit parameters; these wrappers
only bind the inputs and the defaults documented on each.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlake import rules
from freightlake.functions.times import local_date
from freightlake.operators.calendar import calendar_covering
from freightlake.plans import audits, dims, enrich, facts, incremental, kpis, loads, margins, merges, publish, quality, reconcile, restate, serving, summaries
from freightlake.session import scratch_path
from freightlake.sources import csv as csv_io
from freightlake.sources.feeds import Feeds
from freightlake.streaming import jobs as streaming
from freightlake.streaming import scans, stalled

# Default "as of" day: the last day of the landed span.
AS_OF = dt.date(2026, 6, 30)
# The end of that day in the business zone (UTC-3), as an instant.
AS_OF_END = dt.datetime(2026, 7, 1, 3, 0, tzinfo=dt.timezone.utc)
COVERAGE_WINDOW = (dt.date(2026, 1, 1), dt.date(2026, 3, 31))
REPLAY_WINDOW = (dt.date(2026, 4, 1), dt.date(2026, 6, 30))
# Rows extracted from this time on are merged into the stored tables.
NEW_SINCE = dt.datetime(2026, 6, 1)
TOP_K = 10
AGING_EDGES = (30, 60, 90)
EXPECTED_ENTITIES = (
    "shipments", "pickups", "manifests", "tracking", "quotes", "invoices", "payables", "scan_orders", "claims", "trips",
    "users",
)
REQUIRED_PAYLOAD_PATHS = {
    "manifest_feed": ["sequence_code", "status", "km", "total_cost", "manifest_freights_total"],
    "claim_feed": ["claim", "waybill", "amount"],
}
# Drift tolerances per entity: share of keys, floor, ceiling, allowance per 10 minutes of
# data age and its cap.
DRIFT_TOLERANCES = [
    ("shipments", 0.01, 5, 500, 1, 50),
    ("pickups", 0.01, 5, 500, 1, 50),
    ("users", 0.01, 5, 500, 1, 50),
]


def _f(spark: SparkSession, base_dir: str) -> Feeds:
    return Feeds(spark, base_dir)


# --------------------------------------------------------------------------- current tables


class current:
    """Current tables of one base folder, each built on first use."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.f = _f(spark, base_dir)

    @cached_property
    def shipments(self) -> DataFrame:
        return loads.current_shipments(self.f.shipment_feed)

    @cached_property
    def pickups(self) -> DataFrame:
        return loads.current_pickups(self.f.pickup_feed)

    @cached_property
    def manifest_lines(self) -> DataFrame:
        return loads.current_manifest_lines(self.f.manifest_feed, self.f.pickup_feed)

    @cached_property
    def tracking(self) -> DataFrame:
        return loads.current_tracking(self.f.tracking_feed)

    @cached_property
    def quotes(self) -> DataFrame:
        return loads.current_quotes(self.f.quote_feed)

    @cached_property
    def invoices(self) -> DataFrame:
        return loads.current_invoices(self.f.invoice_feed)

    @cached_property
    def payables(self) -> DataFrame:
        return loads.current_payables(self.f.payable_feed)

    @cached_property
    def scan_lines(self) -> DataFrame:
        return loads.current_scan_lines(self.f.scan_feed)

    @cached_property
    def claims(self) -> DataFrame:
        return loads.current_claims(self.f.claim_feed)


# --------------------------------------------------------------------------- loads


def load_shipments(spark: SparkSession, base_dir: str) -> DataFrame:
    return loads.load_shipments(_f(spark, base_dir).shipment_feed)


def load_pickups(spark: SparkSession, base_dir: str) -> DataFrame:
    return loads.load_pickups(_f(spark, base_dir).pickup_feed)


def load_manifests(spark: SparkSession, base_dir: str) -> DataFrame:
    f = _f(spark, base_dir)
    return loads.load_manifests(f.manifest_feed, f.pickup_feed)


def load_tracking(spark: SparkSession, base_dir: str) -> DataFrame:
    return loads.load_tracking(_f(spark, base_dir).tracking_feed)


def load_quotes(spark: SparkSession, base_dir: str) -> DataFrame:
    return loads.load_quotes(_f(spark, base_dir).quote_feed)


def load_invoices(spark: SparkSession, base_dir: str) -> DataFrame:
    return loads.load_invoices(_f(spark, base_dir).invoice_feed)


def load_payables(spark: SparkSession, base_dir: str) -> DataFrame:
    return loads.load_payables(_f(spark, base_dir).payable_feed)


def load_scan_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    return loads.load_scan_orders(_f(spark, base_dir).scan_feed)


def load_claims(spark: SparkSession, base_dir: str) -> DataFrame:
    return loads.load_claims(_f(spark, base_dir).claim_feed)


def load_trips(spark: SparkSession, base_dir: str) -> DataFrame:
    return loads.load_trips(_f(spark, base_dir).trip_payloads)


def load_trip_stops(spark: SparkSession, base_dir: str) -> DataFrame:
    """Planned stops of all current trips; ``write_trip_load`` stores them."""
    return loads.current_stops(loads.current_trips(_f(spark, base_dir).trip_payloads))


# --------------------------------------------------------------------------- cleaning


def validate_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    f = _f(spark, base_dir)
    parts = [
        quality.reject_rows("shipment_feed", f.shipment_feed),
        quality.reject_rows("invoice_feed", f.invoice_feed),
        quality.reject_rows("payable_feed", f.payable_feed),
    ]
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.select("table_name", "arrival_seq", "rule", "key")


def parse_status_times(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.parse_status_times(_f(spark, base_dir).pickup_feed)


def parse_amounts(spark: SparkSession, base_dir: str) -> DataFrame:
    f = _f(spark, base_dir)
    return quality.parse_amounts(f.tracking_feed, f.payable_feed)


def customer_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.customer_keys(_f(spark, base_dir).invoice_feed)


def decode_pickup_status(spark: SparkSession, base_dir: str) -> DataFrame:
    out = serving.decode_pickup_status(_f(spark, base_dir).pickup_feed, rules.pickup_status_catalog(spark))
    return out.select("code", "known", "terminal", "arrivals")


def payload_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    from freightlake.functions.jsonpaths import fingerprint

    return _f(spark, base_dir).manifest_feed.select(
        "arrival_seq", fingerprint(F.col("payload"), drop_top_level=("fetched_page",)).alias("fingerprint")
    )


def flatten_payloads(spark: SparkSession, base_dir: str) -> DataFrame:
    from freightlake.functions.jsonpaths import flatten_json

    f = _f(spark, base_dir)
    m = flatten_json(f.manifest_feed.withColumn("table_name", F.lit("manifest_feed")), "payload", ["table_name", "arrival_seq"])
    c = flatten_json(f.claim_feed.withColumn("table_name", F.lit("claim_feed")), "payload", ["table_name", "arrival_seq"])
    return m.unionByName(c)


def redact_run_errors(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.redact_run_errors(_f(spark, base_dir).run_log)


def repair_ambiguous_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    return enrich.repair_ambiguous_dates(_f(spark, base_dir).scan_feed)


# --------------------------------------------------------------------------- shipment enrichment


def shipment_eligibility(spark: SparkSession, base_dir: str) -> DataFrame:
    return enrich.shipment_eligibility(current(spark, base_dir).shipments, own_docs=())


def tax_document(spark: SparkSession, base_dir: str) -> DataFrame:
    return enrich.tax_document(current(spark, base_dir).shipments)


def delivery_delay_bands(spark: SparkSession, base_dir: str) -> DataFrame:
    return enrich.delivery_delay_bands(current(spark, base_dir).shipments)


def attach_completion(spark: SparkSession, base_dir: str) -> DataFrame:
    return enrich.attach_completion(current(spark, base_dir).shipments)


def delivery_proof(spark: SparkSession, base_dir: str) -> DataFrame:
    c = current(spark, base_dir)
    return enrich.flag_delivery_proof(c.shipments, c.scan_lines)


def billing_calendar(spark: SparkSession, base_dir: str) -> DataFrame:
    """Calendar of every date on which a landed shipment can be billed."""
    return calendar_covering(Feeds(spark, base_dir).shipment_feed, "cte_issued_at", "service_at")


def roll_to_business_day(spark: SparkSession, base_dir: str) -> DataFrame:
    return enrich.roll_to_business_day(current(spark, base_dir).shipments, billing_calendar(spark, base_dir))


def sequence_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    return enrich.sequence_gaps(_f(spark, base_dir).shipment_feed, "waybill")


def export_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    path = scratch_path(spark, "shipments-export")
    cols = ["id", "waybill", "status", "total_value"]
    csv_io.export_csv(current(spark, base_dir).shipments.select(*cols), path, ["id"], single_file=True)
    return csv_io.read_export(spark, path, "id bigint, waybill bigint, status string, total_value decimal(18,2)")


def count_csv_exports(spark: SparkSession, base_dir: str) -> DataFrame:
    f = _f(spark, base_dir)
    path = scratch_path(spark, "feed-exports")
    feeds = {
        "shipments": f.shipment_feed, "pickups": f.pickup_feed, "manifests": f.manifest_feed,
        "quotes": f.quote_feed, "payables": f.payable_feed, "claims": f.claim_feed,
        "tracking": f.tracking_feed, "invoices": f.invoice_feed, "scan_orders": f.scan_feed,
    }
    dates = {
        "shipments": local_date("service_at"), "pickups": F.col("request_date"), "manifests": local_date("created_at"),
        "quotes": local_date("requested_at"), "payables": F.col("issue_date"), "claims": F.col("opening_date"),
        "tracking": local_date("service_at"), "invoices": local_date("cte_issued_at"),
        "scan_orders": local_date(loads.scan_started_at("started_at_text")),
    }
    for entity, df in feeds.items():
        csv_io.export_windows(df, entity, dates[entity], path)
    return csv_io.count_csv_exports(spark, path)


# --------------------------------------------------------------------------- pickups and manifests


def pickup_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    c = current(spark, base_dir)
    return enrich.pickup_revenue(c.pickups, c.shipments)


def latest_manifest_per_pickup(spark: SparkSession, base_dir: str) -> DataFrame:
    c = current(spark, base_dir)
    return enrich.latest_manifest_per_pickup(c.pickups, c.manifest_lines)


def pickup_region(spark: SparkSession, base_dir: str) -> DataFrame:
    return enrich.pickup_region(current(spark, base_dir).pickups, rules.region_rules(spark))


def canonical_branches(spark: SparkSession, base_dir: str) -> DataFrame:
    f = _f(spark, base_dir)
    spellings = (
        f.shipment_feed.select(F.col("branch_name").alias("raw"))
        .unionByName(f.manifest_feed.select(F.col("branch_nickname").alias("raw")))
        .unionByName(f.tracking_feed.select(F.col("destination_branch").alias("raw")))
        .unionByName(f.scan_feed.select(F.col("branch_nickname").alias("raw")))
    )
    return enrich.canonical_branches(spellings, rules.branch_aliases(spark))


def unloading_branch(spark: SparkSession, base_dir: str) -> DataFrame:
    return enrich.unloading_branch(current(spark, base_dir).manifest_lines)


def last_scan_before_departure(spark: SparkSession, base_dir: str) -> DataFrame:
    """The last warehouse scan before each manifest's departure, and how long the load waited."""
    c = current(spark, base_dir)
    return enrich.last_scan_before_departure(c.manifest_lines, c.scan_lines)


def fleet_classification(spark: SparkSession, base_dir: str) -> DataFrame:
    return enrich.fleet_classification(
        current(spark, base_dir).manifest_lines, rules.OWN_FLEET_DOCS, rules.OWNER_DOC_PATHS
    )


def orphan_manifest_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.orphan_manifest_lines(current(spark, base_dir).manifest_lines)


def backfill_parents(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.backfill_parents(current(spark, base_dir).manifest_lines)


# --------------------------------------------------------------------------- facts


def refresh_service_fact(spark: SparkSession, base_dir: str) -> DataFrame:
    c = current(spark, base_dir)
    return facts.service_fact(c.shipments, c.tracking)


def _revenue_fact(spark: SparkSession, base_dir: str) -> DataFrame:
    c = current(spark, base_dir)
    return facts.revenue_fact(c.shipments, c.invoices, billing_calendar(spark, base_dir), rules.payer_branch_rules(spark))


def refresh_revenue_fact(spark: SparkSession, base_dir: str) -> DataFrame:
    return _revenue_fact(spark, base_dir).select(
        "id", "business_date", "shifted", "branch", "cancelled", "evidence", "blocked", "total_value", "revenue"
    )


def order_to_cash(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each shipment from pickup request to payment."""
    c = current(spark, base_dir)
    return facts.order_to_cash(c.shipments, c.pickups, c.invoices)


def _revenue_after_deletions(spark: SparkSession, base_dir: str) -> DataFrame:
    grid, blocked = _shipment_listings(spark, base_dir)
    return facts.revenue_after_deletions(_revenue_fact(spark, base_dir), reconcile.deletion_times(grid, blocked))


def revenue_after_deletions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The revenue fact in step with shipments deleted at the source."""
    return _revenue_after_deletions(spark, base_dir).drop("business_date")


def _receivables(spark: SparkSession, base_dir: str) -> DataFrame:
    return facts.receivables_fact(current(spark, base_dir).invoices, AS_OF)


def refresh_receivables_fact(spark: SparkSession, base_dir: str) -> DataFrame:
    return _receivables(spark, base_dir).select("unique_id", "status", "title_document", "amount", "month", "customer_key")


def _manifest_fact(spark: SparkSession, base_dir: str) -> DataFrame:
    c = current(spark, base_dir)
    return facts.manifest_fact(c.manifest_lines, c.pickups, c.shipments)


def refresh_manifest_fact(spark: SparkSession, base_dir: str) -> DataFrame:
    return _manifest_fact(spark, base_dir).select(
        "sequence_code", "fact_date", "status", "km", "revenue", "capacity", "pickups", "fleet"
    )


def write_shipment_margins(spark: SparkSession, base_dir: str, target: str) -> DataFrame:
    """Write each shipment's margin and the costs that no known shipment bears; returns the margins."""
    c, root = current(spark, base_dir), target.rstrip("/")
    margins.carried_shipments(c.manifest_lines, c.pickups, c.shipments).write.parquet(f"{root}/carried")
    _manifest_fact(spark, base_dir).select("sequence_code", "total_cost").write.parquet(f"{root}/manifests")
    carried, manifests = spark.read.parquet(f"{root}/carried"), spark.read.parquet(f"{root}/manifests")
    margins.unshared_costs(manifests, carried).write.parquet(f"{root}/unshared")
    margins.shipment_margins(_revenue_fact(spark, base_dir), margins.cost_shares(manifests, carried)).write.parquet(f"{root}/margins")
    return spark.read.parquet(f"{root}/margins")


def shipment_margins(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue, shared cost and margin of every shipment."""
    return write_shipment_margins(spark, base_dir, scratch_path(spark, "shipment-margins"))


def on_time_delivery(spark: SparkSession, base_dir: str) -> DataFrame:
    """On-time delivery rate per branch and month from valid promise rows of the service fact."""
    return kpis.on_time_delivery(refresh_service_fact(spark, base_dir))


def refresh_scanner_fact(spark: SparkSession, base_dir: str) -> DataFrame:
    c = current(spark, base_dir)
    return facts.scanner_fact(c.manifest_lines, c.scan_lines)


# --------------------------------------------------------------------------- dimensions


def dim_branches(spark: SparkSession, base_dir: str) -> DataFrame:
    c = current(spark, base_dir)
    return dims.dim_branches(
        (c.shipments, "branch_name"), (c.pickups, "branch_name"), (c.manifest_lines, "branch_nickname"),
        (c.tracking, "destination_branch"),
    )


def dim_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    c = current(spark, base_dir)
    return dims.dim_customers(
        (c.shipments, "payer_name"), (c.pickups, "customer_name"), (c.invoices, "payer_name"), (c.quotes, "customer_name")
    )


def unify_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payer names and tax IDs with the customer each belongs to."""
    f = _f(spark, base_dir)
    return dims.unify_customers(f.shipment_feed, f.invoice_feed)


def dim_vehicles(spark: SparkSession, base_dir: str) -> DataFrame:
    return dims.dim_vehicles(current(spark, base_dir).manifest_lines)


def dim_drivers(spark: SparkSession, base_dir: str) -> DataFrame:
    return dims.dim_drivers(current(spark, base_dir).manifest_lines)


def dim_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    return dims.dim_accounts(current(spark, base_dir).payables)


def _user_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return reconcile.apply_user_snapshots(_f(spark, base_dir).source_snapshots)


def apply_user_snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    return _user_history(spark, base_dir)


def dim_users(spark: SparkSession, base_dir: str) -> DataFrame:
    return reconcile.dim_users(_user_history(spark, base_dir), _f(spark, base_dir).source_snapshots)


def status_catalog_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.status_catalog_coverage(_f(spark, base_dir).pickup_feed, rules.pickup_status_catalog(spark))


# --------------------------------------------------------------------------- serving


def _pickup_absences(spark: SparkSession, base_dir: str) -> DataFrame:
    f = _f(spark, base_dir)
    keys = reconcile.stored_keys("pickups", pickups_feed=f.pickup_feed)
    grid = reconcile.key_listing_grid(
        keys, reconcile.listings(f.source_snapshots, "pickups"), reconcile.listed_keys(f.source_snapshots, "pickups")
    )
    return reconcile.confirm_absences(grid)


def serve_pickups(spark: SparkSession, base_dir: str) -> DataFrame:
    c = current(spark, base_dir)
    return serving.serve_pickups(
        c.pickups,
        rules.pickup_status_catalog(spark),
        enrich.latest_manifests(c.manifest_lines),
        dim_users(spark, base_dir),
        _pickup_absences(spark, base_dir),
    )


def serve_manifests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Manifest fact rows with display labels for reporting."""
    return serving.serve_manifests(_manifest_fact(spark, base_dir))


def deleted_pickups(spark: SparkSession, base_dir: str) -> DataFrame:
    return serving.deleted_pickups(current(spark, base_dir).pickups, _pickup_absences(spark, base_dir))


def serve_quotes(spark: SparkSession, base_dir: str) -> DataFrame:
    out = serving.serve_quotes(current(spark, base_dir).quotes, rules.lane_tariffs(spark))
    return out.select("sequence_code", "outcome", "lane", "floor_rate")


def serve_shipments(spark: SparkSession, base_dir: str) -> DataFrame:
    c = current(spark, base_dir)
    return serving.serve_shipments(c.shipments, c.tracking, c.scan_lines)


def serve_tracking(spark: SparkSession, base_dir: str) -> DataFrame:
    return serving.serve_tracking(current(spark, base_dir).tracking, rules.branch_regions(spark))


def serve_invoices(spark: SparkSession, base_dir: str) -> DataFrame:
    return serving.serve_invoices(current(spark, base_dir).invoices)


def serve_payables(spark: SparkSession, base_dir: str) -> DataFrame:
    return serving.serve_payables(current(spark, base_dir).payables)


def serve_scan_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    c = current(spark, base_dir)
    return serving.serve_scan_orders(c.scan_lines, c.shipments)


def serve_claims(spark: SparkSession, base_dir: str) -> DataFrame:
    return serving.serve_claims(current(spark, base_dir).claims)


def transit_times(spark: SparkSession, base_dir: str) -> DataFrame:
    return serving.transit_times(loads.current_trips(_f(spark, base_dir).trip_payloads))


def run_health(spark: SparkSession, base_dir: str) -> DataFrame:
    return serving.run_health(_f(spark, base_dir).run_log)


# --------------------------------------------------------------------------- KPIs


def pickup_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    return kpis.pickup_kpis(current(spark, base_dir).pickups)


def fleet_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    return kpis.fleet_kpis(_manifest_fact(spark, base_dir))


def revenue_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    return kpis.revenue_kpis(_revenue_fact(spark, base_dir))


def receivables_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    return kpis.receivables_kpis(_receivables(spark, base_dir))


def payables_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    return kpis.payables_kpis(current(spark, base_dir).payables)


def quote_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    return kpis.quote_funnel(serving.serve_quotes(current(spark, base_dir).quotes, rules.lane_tariffs(spark)))


def tracking_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    return kpis.tracking_kpis(current(spark, base_dir).tracking, AS_OF_END)


def claims_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return kpis.claims_summary(current(spark, base_dir).claims)


def aging_buckets(spark: SparkSession, base_dir: str) -> DataFrame:
    return kpis.aging_buckets(_receivables(spark, base_dir), AS_OF, AGING_EDGES)


def executive_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    c = current(spark, base_dir)
    return kpis.executive_summary(_revenue_fact(spark, base_dir), _receivables(spark, base_dir), c.payables, c.pickups)


def top_payers(spark: SparkSession, base_dir: str) -> DataFrame:
    return kpis.top_payers(_revenue_fact(spark, base_dir), TOP_K)


def revenue_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    return kpis.revenue_rollup(_revenue_fact(spark, base_dir))


def daily_distinct_payers_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    return kpis.daily_distinct_payers_approx(_f(spark, base_dir).shipment_feed)


def delivery_time_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Median and tail delivery times per branch, by month and, from the monthly summaries, by quarter."""
    path = scratch_path(spark, "monthly-delivery-times")
    summaries.monthly_delivery_times(current(spark, base_dir).shipments).write.parquet(path)
    return summaries.delivery_time_percentiles(spark.read.parquet(path))


def returning_payers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payers per month, and those that shipped in each of the two months before too."""
    path = scratch_path(spark, "monthly-payers")
    summaries.monthly_payers(_f(spark, base_dir).shipment_feed).write.parquet(path)
    return summaries.returning_payers(spark.read.parquet(path))


# --------------------------------------------------------------------------- audits


def check_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    c = current(spark, base_dir)
    return quality.check_keys(c.shipments, c.pickups, c.manifest_lines)


FEED_TABLES = (
    "shipment_feed", "pickup_feed", "manifest_feed", "tracking_feed", "quote_feed", "invoice_feed", "payable_feed",
    "scan_feed", "claim_feed",
)


def profile_nulls(spark: SparkSession, base_dir: str) -> DataFrame:
    f = _f(spark, base_dir)
    return quality.profile_nulls({t: getattr(f, t) for t in FEED_TABLES})


def _entity_feeds(f: Feeds) -> dict[str, DataFrame]:
    return {
        "shipments": f.shipment_feed, "pickups": f.pickup_feed, "manifests": f.manifest_feed, "tracking": f.tracking_feed,
        "quotes": f.quote_feed, "invoices": f.invoice_feed, "payables": f.payable_feed, "scan_orders": f.scan_feed,
        "claims": f.claim_feed,
    }


def date_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    dates = quality.entity_business_dates(_entity_feeds(_f(spark, base_dir)))
    keep = ("shipments", "pickups", "manifests", "quotes", "payables", "claims")
    return quality.date_coverage({e: d for e, d in dates.items() if e in keep}, *COVERAGE_WINDOW)


def check_freshness(spark: SparkSession, base_dir: str) -> DataFrame:
    run_log = _f(spark, base_dir).run_log
    as_of = run_log.agg(F.max(F.coalesce("finished_at", "started_at"))).first()[0]
    return quality.check_freshness(run_log, as_of, EXPECTED_ENTITIES)


def payload_schema_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    f = _f(spark, base_dir)
    return quality.payload_schema_drift(
        {"manifest_feed": f.manifest_feed, "claim_feed": f.claim_feed}, REQUIRED_PAYLOAD_PATHS
    )


def audit_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.audit_pages(_f(spark, base_dir).shipment_feed)


def summarize_load(spark: SparkSession, base_dir: str) -> DataFrame:
    f = _f(spark, base_dir)
    return quality.summarize_load(
        f.shipment_feed, current(spark, base_dir).shipments, quality.reject_rows("shipment_feed", f.shipment_feed)
    )


def _run_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    f = _f(spark, base_dir)
    stamps = {e: df.select("extracted_at") for e, df in _entity_feeds(f).items()}
    return quality.reconcile_run_counts(f.run_log, stamps)


def reconcile_run_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return _run_counts(spark, base_dir)


def quality_scorecard(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.quality_scorecard(
        check_keys(spark, base_dir), _run_counts(spark, base_dir), check_freshness(spark, base_dir),
        orphan_manifest_lines(spark, base_dir),
    )


def check_promoted_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.check_promoted_fields(_f(spark, base_dir).manifest_feed)


def reconcile_manifest_measures(spark: SparkSession, base_dir: str) -> DataFrame:
    """The manifest fact as it was written, against measures recomputed from current lines."""
    path = scratch_path(spark, "manifest-fact")
    _manifest_fact(spark, base_dir).write.parquet(path)
    return quality.reconcile_manifest_measures(spark.read.parquet(path), current(spark, base_dir).manifest_lines)


def fingerprint_table(spark: SparkSession, base_dir: str) -> DataFrame:
    cols = [c for c in loads.SHIPMENT_COLUMNS if c != "id"]
    return quality.fingerprint_table(current(spark, base_dir).shipments, "id", cols)


def diff_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    f = _f(spark, base_dir)
    return quality.diff_fields(f.manifest_feed, current(spark, base_dir).manifest_lines)


def changed_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records that are missing, left over or different in the store, per audit."""
    return audits.changed_records(_f(spark, base_dir).audit_records)


def trace_rows_to_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every load run against the rows it brought, and the rows that no run accounts for."""
    f = _f(spark, base_dir)
    return audits.trace_rows_to_runs(f.run_log, _entity_feeds(f))


def judge_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    tol = spark.createDataFrame(
        DRIFT_TOLERANCES, "entity string, pct double, min_limit long, max_limit long, per_10min long, age_cap long"
    )
    f = _f(spark, base_dir)
    return quality.judge_drift(f.source_snapshots, f.run_log, tol)


# --------------------------------------------------------------------------- reconciliation


def _latest_listing(snapshots: DataFrame, entity: str) -> int:
    return snapshots.where(F.col("entity") == entity).agg(F.max("snapshot_id")).first()[0]


def diff_source_keys(spark: SparkSession, base_dir: str, entity: str = "shipments") -> DataFrame:
    f = _f(spark, base_dir)
    snaps = f.source_snapshots
    keys = reconcile.stored_keys(entity, f.shipment_feed, f.pickup_feed)
    return reconcile.diff_source_keys(
        keys, reconcile.listings(snaps, entity), reconcile.listed_keys(snaps, entity), _latest_listing(snaps, entity)
    )


def _missing_keys(spark: SparkSession, base_dir: str, entity: str) -> tuple[DataFrame, str]:
    f = _f(spark, base_dir)
    snaps = f.source_snapshots
    keys = reconcile.stored_keys(entity, f.shipment_feed, f.pickup_feed)
    return reconcile.soft_delete_missing(
        entity, keys, reconcile.listings(snaps, entity), reconcile.listed_keys(snaps, entity), _latest_listing(snaps, entity)
    )


def soft_delete_missing(spark: SparkSession, base_dir: str, entity: str = "shipments") -> DataFrame:
    return _missing_keys(spark, base_dir, entity)[0]


def rekey_invoice_aliases(spark: SparkSession, base_dir: str) -> DataFrame:
    """What becomes of receivables stored under legacy keys: renamed or soft-deleted."""
    f = _f(spark, base_dir)
    lines = loads.invoice_identity(f.invoice_feed).select("unique_id", loads.invoice_aliases().alias("aliases"))
    return reconcile.rekey_aliases(f.stored_receivables, lines)


def confirm_pickup_absences(spark: SparkSession, base_dir: str) -> DataFrame:
    return _pickup_absences(spark, base_dir)


def _guard_requests(snapshots: DataFrame) -> DataFrame:
    parts = []
    for entity in ("shipments", "pickups"):
        lists = reconcile.listings(snapshots, entity).withColumn("entity", F.lit(entity))
        parts.append(reconcile.guard_requests_from_listings(lists))
    return parts[0].unionByName(parts[1])


def volume_guardrail(spark: SparkSession, base_dir: str) -> DataFrame:
    f = _f(spark, base_dir)
    req = _guard_requests(f.source_snapshots).select("entity", "current", "window_days").distinct()
    return reconcile.volume_guardrail(f.run_log, req).select("entity", "current", "baseline", "ratio", "verdict")


def _shipment_listings(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    """Stored shipments against the listings of their dates, and which listings don't count."""
    f = _f(spark, base_dir)
    snaps = f.source_snapshots
    lists = reconcile.listings(snaps, "shipments")
    req = _guard_requests(snaps).where(F.col("entity") == "shipments")
    verdicts = reconcile.volume_guardrail(f.run_log, req.select("entity", "current", "window_days").distinct())
    blocked = (
        req.join(verdicts, ["entity", "current", "window_days"], "left")
        .select("snapshot_id", (~F.col("complete") | (F.col("verdict") == "block")).alias("blocked"))
    )
    keys = reconcile.stored_keys("shipments", shipments_feed=f.shipment_feed)
    return reconcile.key_listing_grid(keys, lists, reconcile.listed_keys(snaps, "shipments")), blocked


def quarantine_shipment_absences(spark: SparkSession, base_dir: str) -> DataFrame:
    return reconcile.quarantine_absences(*_shipment_listings(spark, base_dir))


# --------------------------------------------------------------------------- incremental


def incremental_slice(spark: SparkSession, base_dir: str) -> DataFrame:
    f = _f(spark, base_dir)
    return incremental.incremental_slice(_entity_feeds(f), f.source_snapshots, AS_OF)


def advance_watermarks(spark: SparkSession, base_dir: str) -> DataFrame:
    empty = spark.createDataFrame([], "entity string, watermark timestamp_ntz")
    return incremental.advance_watermarks(_f(spark, base_dir).run_log, empty)


def replay_period(spark: SparkSession, base_dir: str) -> DataFrame:
    return incremental.replay_blocks(_f(spark, base_dir).shipment_feed, *REPLAY_WINDOW)


# --------------------------------------------------------------------------- streaming


def stream_daily_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    return streaming.stream_daily_volume(
        spark, f"{base_dir.rstrip('/')}/shipment_feed.parquet", scratch_path(spark, "stream-daily-volume")
    )


def stream_shipment_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    out = streaming.stream_shipment_merge(
        spark, f"{base_dir.rstrip('/')}/shipment_feed.parquet", scratch_path(spark, "stream-shipment-merge")
    )
    return out.select("id", "status", "service_at", "finished_at", "total_value", "extracted_at", "arrival_seq")


def stream_absence_state(spark: SparkSession, base_dir: str) -> DataFrame:
    work = scratch_path(spark, "stream-absence-state")
    obs_path = f"{work}/observations"
    obs = streaming.absence_observations(_f(spark, base_dir).source_snapshots, "pickups")
    streaming.land_observations(obs, obs_path)
    return streaming.stream_absence_state(spark, obs_path, work, max_files=None)


def scan_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Work sessions of each branch's warehouse scans, from the scan feed read as a stream."""
    path = f"{base_dir.rstrip('/')}/scan_feed.parquet"
    return scans.stream_scan_sessions(spark, path, scratch_path(spark, "stream-scan-sessions"))


def stream_stalled_shipments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Open shipments that had no news for days, from the tracking feed read as a stream."""
    return stalled.stream_stalled_shipments(
        spark, f"{base_dir.rstrip('/')}/tracking_feed.parquet", scratch_path(spark, "stream-stalled-shipments")
    )


# --------------------------------------------------------------------------- writing runs
# These run a job and write its results under an output folder the caller names (on a
# cluster, shared storage); the query functions above only return DataFrames.


def _write_load(feed: DataFrame, table: DataFrame, feed_name: str, root: str, run_id: str) -> DataFrame:
    started = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    return publish.write_current_table(feed, table, quality.reject_rows(feed_name, feed), root, run_id, started)


def write_shipment_load(spark: SparkSession, base_dir: str, out_root: str, run_id: str) -> DataFrame:
    """Write current shipments, their rejects and one run-audit row; returns the audit row."""
    feed = _f(spark, base_dir).shipment_feed
    return _write_load(feed, loads.current_shipments(feed), "shipment_feed", f"{out_root.rstrip('/')}/shipments", run_id)


def write_pickup_load(spark: SparkSession, base_dir: str, out_root: str, run_id: str) -> DataFrame:
    """Write current pickups, their rejects and one run-audit row; returns the audit row."""
    feed = _f(spark, base_dir).pickup_feed
    return _write_load(feed, loads.current_pickups(feed), "pickup_feed", f"{out_root.rstrip('/')}/pickups", run_id)


def write_manifest_load(spark: SparkSession, base_dir: str, out_root: str) -> DataFrame:
    """Write current manifest lines and, for later repair, the pickup references among them
    that no pickup has yet; returns these references."""
    root = f"{out_root.rstrip('/')}/manifests"
    current(spark, base_dir).manifest_lines.write.mode("overwrite").parquet(f"{root}/current")
    orphans = spark.read.parquet(f"{root}/current").where(~F.col("pickup_known"))
    orphans.select("sequence_code", "line_pickup", "line_mdfe", "orphan_pick_sequence_code").write.mode("overwrite").parquet(f"{root}/orphans")
    return spark.read.parquet(f"{root}/orphans")


def write_trip_load(spark: SparkSession, base_dir: str, out_root: str) -> DataFrame:
    """Write current trips and their stops; returns how many landed bodies there were, could
    not be parsed or were truncated."""
    root, payloads = f"{out_root.rstrip('/')}/trips", _f(spark, base_dir).trip_payloads
    loads.current_trips(payloads).write.mode("overwrite").parquet(f"{root}/current")
    loads.current_stops(spark.read.parquet(f"{root}/current")).write.mode("overwrite").parquet(f"{root}/stops")
    return loads.payload_health(payloads)


def write_user_load(spark: SparkSession, base_dir: str, out_root: str, after: int | None = None) -> DataFrame:
    """Write current users and append the changes of listings later than ``after``, the last
    one in the stored history; without it the history is written anew. Returns the users."""
    root, history = f"{out_root.rstrip('/')}/users", _user_history(spark, base_dir)
    new = history if after is None else history.where(F.col("snapshot_id") > after)
    new.write.mode("overwrite" if after is None else "append").parquet(f"{root}/history")
    users = reconcile.dim_users(spark.read.parquet(f"{root}/history"), _f(spark, base_dir).source_snapshots)
    users.write.mode("overwrite").parquet(f"{root}/current")
    return spark.read.parquet(f"{root}/current")


def write_replay(spark: SparkSession, base_dir: str, stored: str, target: str, start: dt.date, end: dt.date) -> DataFrame:
    """Merge the arrivals of ``start..end`` again into the shipments stored at ``stored`` and
    write the next version to ``target``; returns rows and ids per block."""
    feed = _f(spark, base_dir).shipment_feed
    state = spark.read.parquet(stored).drop("payer_doc_digits", "billing_at")
    loads.with_shipment_columns(incremental.replay_into(state, feed, start, end)).write.parquet(target)
    return incremental.replay_blocks(feed, start, end)


def write_new_arrivals(
    spark: SparkSession, base_dir: str, target: str, stored: str | None = None, since: dt.datetime = NEW_SINCE
) -> DataFrame:
    """Merge the rows extracted from ``since`` on into the stored table of every feed.

    Tables are read from ``stored``, the ``target`` of an earlier merge, or else built from the
    rows before ``since``. The next tables go to ``target``, with one audit row per entity that
    says what its merge changed; returns these rows. Arrivals that earlier merges have applied
    are skipped, so merging a batch again changes nothing. The batch, keys that arrived again, the
    stored rows they touch and merged rows are written beside the tables: the merge and its counts
    then read and move rows of the batch's size only.
    """
    f, root = _f(spark, base_dir), target.rstrip("/")

    def written(rows: DataFrame, path: str) -> DataFrame:
        rows.write.parquet(f"{root}/{path}")
        return spark.read.parquet(f"{root}/{path}")

    applied = {r["entity"]: r["last_arrival"] for r in spark.read.parquet(f"{stored}/merge_audit").collect()} if stored else {}
    for entity, table in merges.stored_tables(f.pickup_feed).items():
        feed = getattr(f, table.feed)
        start = F.lit(since).cast("timestamp_ntz")
        is_new = (F.col("extracted_at") >= start) | F.col("extracted_at").isNull()
        if stored:
            before = spark.read.parquet(f"{stored}/{entity}")
        else:
            before = written(table.current(feed.where(F.col("extracted_at") < start)), f"before/{entity}")
        last = applied.get(entity)
        batch = written(feed.where(is_new if last is None else is_new & (F.col("arrival_seq") > last)), f"batch/{entity}")
        arrived = written(merges.arrived_keys(table, before, batch), f"arrived/{entity}")
        touched, settled = merges.split_stored(table, before, arrived)
        touched = written(touched, f"touched/{entity}")
        merged = written(merges.merge_arrivals(table, touched, batch), f"merged/{entity}")
        settled.unionByName(merged).write.parquet(f"{root}/{entity}")
        counts = merges.merge_counts(table, touched, batch, merged)
        audit = counts.withColumn("last_arrival", F.coalesce("last_arrival", F.lit(last).cast("long")))
        audit.select(F.lit(entity).alias("entity"), "*").write.mode("append").parquet(f"{root}/merge_audit")
    return spark.read.parquet(f"{root}/merge_audit")


def merge_new_arrivals(spark: SparkSession, base_dir: str) -> DataFrame:
    """What merging the latest rows into the stored table of every feed changed."""
    return write_new_arrivals(spark, base_dir, scratch_path(spark, "new-arrivals")).drop("last_arrival")


def write_revenue_after_deletions(spark: SparkSession, base_dir: str, target: str, previous: str | None = None) -> DataFrame:
    """Refresh the revenue fact with its deleted rows into ``target`` from the version stored at
    ``previous``; returns inserted, updated and deleted counts."""
    prev = spark.read.parquet(previous).drop("month", "action") if previous else None
    return publish.refresh_fact_table(_revenue_after_deletions(spark, base_dir), prev, target, ["id"], "business_date")


def write_rekeyed_receivables(spark: SparkSession, base_dir: str, target: str, at: dt.datetime) -> DataFrame:
    """Write the next version of stored receivables, keyed by present identities; returns it."""
    actions = rekey_invoice_aliases(spark, base_dir)
    reconcile.apply_rekey(_f(spark, base_dir).stored_receivables, actions, at).write.parquet(target)
    return spark.read.parquet(target)


def write_soft_deletes(
    spark: SparkSession, base_dir: str, stored: str, target: str, entity: str = "shipments", dry_run: bool = False
) -> DataFrame:
    """Mark the rows at ``stored`` that the latest safe listing no longer has, as the next
    version at ``target``, unless ``dry_run``; returns (entity, verdict, missing)."""
    missing, verdict = _missing_keys(spark, base_dir, entity)
    if not dry_run:
        reconcile.apply_tombstones(spark.read.parquet(stored), "id", missing).write.parquet(target)
    return missing.agg(F.count("*").alias("missing")).select(F.lit(entity).alias("entity"), F.lit(verdict).alias("verdict"), "missing")


def write_revenue_fact(spark: SparkSession, base_dir: str, target: str, previous: str | None = None) -> DataFrame:
    """Refresh the revenue fact by change hash into ``target`` (partitioned by month) from
    the version stored at ``previous``; returns inserted, updated and deleted counts."""
    prev = spark.read.parquet(previous).drop("month", "action") if previous else None
    return publish.refresh_fact_table(refresh_revenue_fact(spark, base_dir), prev, target, ["id"], "business_date")


def publish_revenue_fact(spark: SparkSession, base_dir: str, target: str, until: dt.datetime) -> None:
    """Write the revenue fact of the rows extracted before ``until`` to ``target``, by month."""
    f = _f(spark, base_dir)
    early = F.col("extracted_at") < F.lit(until).cast("timestamp_ntz")
    shipments, invoices = loads.current_shipments(f.shipment_feed.where(early)), loads.current_invoices(f.invoice_feed.where(early))
    fact = facts.revenue_fact(shipments, invoices, billing_calendar(spark, base_dir), rules.payer_branch_rules(spark))
    facts.write_partitioned(fact.select(*restate.FACT_COLUMNS), target, "business_date")


def write_restated_revenue(
    spark: SparkSession, base_dir: str, published: str, target: str, since: dt.datetime = NEW_SINCE
) -> tuple[DataFrame, DataFrame]:
    """Bring the revenue fact at ``published`` up to date with the rows extracted from ``since`` on.

    The next version goes to ``target``/fact, by month; the rows of shipments that no new row
    affects are taken over as they are. Returns the shipments whose rows changed and the revenue
    of both versions per month, which are stored beside the fact.
    """
    f, root = _f(spark, base_dir), target.rstrip("/")
    is_new = F.col("extracted_at") >= F.lit(since).cast("timestamp_ntz")
    restate.affected_shipments(f.shipment_feed, f.invoice_feed, is_new).write.parquet(f"{root}/affected")
    ids = spark.read.parquet(f"{root}/affected")
    calendar = billing_calendar(spark, base_dir)
    restate.recompute(ids, f.shipment_feed, f.invoice_feed, calendar, rules.payer_branch_rules(spark)).write.parquet(f"{root}/fresh")
    before, fresh = spark.read.parquet(published), spark.read.parquet(f"{root}/fresh")
    facts.write_partitioned(restate.restated(before, fresh, ids), f"{root}/fact", "business_date")
    restate.changes(before, fresh).write.parquet(f"{root}/changes")
    restate.monthly_revenue(before, spark.read.parquet(f"{root}/fact")).write.parquet(f"{root}/monthly_revenue")
    return spark.read.parquet(f"{root}/changes"), spark.read.parquet(f"{root}/monthly_revenue")


def restate_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shipments whose revenue figures changed with the rows landed since the fact was published."""
    root = scratch_path(spark, "restated-revenue")
    publish_revenue_fact(spark, base_dir, f"{root}/published", NEW_SINCE)
    return write_restated_revenue(spark, base_dir, f"{root}/published", f"{root}/next")[0]


def write_service_fact(
    spark: SparkSession, base_dir: str, target: str, previous: str | None = None,
    window: tuple[dt.date, dt.date] | None = None,
) -> DataFrame:
    """Refresh the delivery service fact by change hash; rows of the previous version inside
    ``window`` that the source no longer has are tombstoned."""
    prev = spark.read.parquet(previous).drop("month", "action") if previous else None
    w = (F.lit(window[0]), F.lit(window[1])) if window else None
    return publish.refresh_fact_table(
        refresh_service_fact(spark, base_dir), prev, target, ["indicator", "waybill"], "indicator_date",
        window=w, mark_absent=window is not None,
    )


# --------------------------------------------------------------------------- reference SQL
# Reference SQL of the jobs whose defaults are bound here (the as-of day).

RECEIVABLES_FACT_AS_OF_SQL = facts.RECEIVABLES_FACT_SQL.replace("{as_of}", AS_OF.isoformat())
AGING_BUCKETS_AS_OF_SQL = kpis.AGING_BUCKETS_SQL.replace("{as_of}", AS_OF.isoformat())
RECEIVABLES_KPIS_AS_OF_SQL = kpis.RECEIVABLES_KPIS_SQL.replace("{as_of}", AS_OF.isoformat())
EXECUTIVE_SUMMARY_AS_OF_SQL = kpis.EXECUTIVE_SUMMARY_SQL.replace("{as_of}", AS_OF.isoformat())
TRACKING_KPIS_AS_OF_SQL = serving.TRACKING_KPIS_SQL.replace("{as_of}", AS_OF_END.isoformat())

EXPORT_CSV_SQL = (
    "WITH RECURSIVE"
    + loads.CURRENT_SHIPMENTS_CTE
    + "\nSELECT id, waybill, status_n AS status, total_value FROM current_shipments\n"
)

DIM_BRANCHES_SQL = (
    "WITH RECURSIVE"
    + loads.CURRENT_SHIPMENTS_CTE
    + ","
    + loads.CURRENT_PICKUPS_CTE
    + ","
    + loads.CURRENT_MANIFEST_LINES_CTE
    + ","
    + loads.CURRENT_TRACKING_CTE
    + """
SELECT DISTINCT branch FROM (
  SELECT trim(branch_name) AS branch FROM current_shipments
  UNION ALL SELECT trim(branch_name) FROM current_pickups
  UNION ALL SELECT trim(branch_nickname) FROM current_manifest_lines
  UNION ALL SELECT trim(destination_branch) FROM current_tracking)
WHERE length(branch) > 0
"""
)

CHECK_FRESHNESS_SQL = f"""
WITH expected AS (SELECT * FROM (VALUES {", ".join(f"('{e}')" for e in EXPECTED_ENTITIES)}) AS x(entity)),
as_of AS (SELECT max(coalesce(finished_at, started_at)) AS t FROM run_log),
last AS (SELECT entity, max(finished_at) AS last_run FROM run_log GROUP BY entity)
SELECT e.entity, l.last_run,
  CAST(greatest(floor((epoch(a.t) - epoch(l.last_run)) / 60), 0) AS BIGINT) AS lag_minutes,
  CASE WHEN l.last_run IS NULL OR greatest(floor((epoch(a.t) - epoch(l.last_run)) / 60), 0) > 180
       THEN 'fail' ELSE 'pass' END AS verdict
FROM expected e CROSS JOIN as_of a LEFT JOIN last l ON l.entity = e.entity
"""

# With no current watermarks: an entity advances to its latest run's window end when
# that run was complete.
ADVANCE_WATERMARKS_SQL = """
SELECT entity, CASE WHEN ok THEN window_end END AS watermark, coalesce(ok AND window_end IS NOT NULL, false) AS advanced
FROM (
  SELECT entity, window_end, coalesce(api_complete, false) AND status IN ('COMPLETO', 'RECONCILIADO') AS ok,
    row_number() OVER (PARTITION BY entity
                       ORDER BY started_at DESC NULLS LAST, finished_at DESC NULLS LAST, execution_uuid DESC) AS rn
  FROM run_log)
WHERE rn = 1
"""

STATUS_CATALOG_COVERAGE_SQL = f"""
WITH catalog AS (SELECT * FROM (VALUES {", ".join(f"('{c}')" for c, _label, _t in rules.PICKUP_STATUS_CATALOG)}) AS x(code)),
arrivals AS (
  SELECT nullif(replace(replace(lower(trim(status)), '-', '_'), ' ', '_'), '') AS code,
    status_updated_text IS NOT NULL AND (
      CASE WHEN regexp_full_match(trim(status_updated_text),
                                  '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
           THEN try_strptime(trim(status_updated_text), '%d/%m/%Y %H:%M:%S')
           ELSE timezone('UTC', try_strptime(trim(status_updated_text), '%Y-%m-%dT%H:%M:%S%z')) END) IS NULL
      AS unparsed
  FROM pickup_feed)
SELECT measure, value FROM (
  SELECT 'unknown_codes' AS measure,
    CAST(count(DISTINCT code) FILTER (WHERE code NOT IN (SELECT code FROM catalog)) AS BIGINT) AS value FROM arrivals
  UNION ALL
  SELECT 'unknown_rows', CAST(count(*) FILTER (WHERE code NOT IN (SELECT code FROM catalog)) AS BIGINT) FROM arrivals
  UNION ALL
  SELECT 'unparsed_times', CAST(count(*) FILTER (WHERE unparsed) AS BIGINT) FROM arrivals
  UNION ALL
  SELECT 'missing_expected', CAST(count(*) AS BIGINT) FROM catalog
  WHERE code NOT IN (SELECT code FROM arrivals WHERE code IS NOT NULL))
"""


def _date_sql(entity: str) -> str:
    """Business (filter) date of an entity's arrivals in the reference SQL."""
    local = "CAST(timezone('UTC', {c}) - INTERVAL 3 HOUR AS DATE)"
    scan_start = (
        "CASE WHEN regexp_full_match(trim(started_at_text), '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}') "
        "THEN CAST(try_strptime(trim(started_at_text), '%m/%d/%Y %H:%M') AS DATE) "
        "ELSE CAST(timezone('UTC', try_strptime(regexp_replace(trim(started_at_text), 'Z$', '+00:00'), "
        "'%Y-%m-%dT%H:%M:%S%z')) - INTERVAL 3 HOUR AS DATE) END"
    )
    return {
        "shipments": local.format(c="service_at"),
        "pickups": "request_date",
        "manifests": local.format(c="created_at"),
        "tracking": local.format(c="service_at"),
        "quotes": local.format(c="requested_at"),
        "invoices": local.format(c="cte_issued_at"),
        "payables": "issue_date",
        "scan_orders": scan_start,
        "claims": "opening_date",
    }[entity]


_ENTITY_TABLES = {
    "shipments": "shipment_feed", "pickups": "pickup_feed", "manifests": "manifest_feed", "tracking": "tracking_feed",
    "quotes": "quote_feed", "invoices": "invoice_feed", "payables": "payable_feed", "scan_orders": "scan_feed",
    "claims": "claim_feed",
}

TRACE_ROWS_TO_RUNS_SQL = audits.trace_rows_sql(_ENTITY_TABLES)
RESTATE_REVENUE_SQL = restate.restate_revenue_sql(str(NEW_SINCE))

DATE_COVERAGE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{e}' AS entity, count(*) FILTER (WHERE d < DATE '{COVERAGE_WINDOW[0]}') AS before,
  count(*) FILTER (WHERE d BETWEEN DATE '{COVERAGE_WINDOW[0]}' AND DATE '{COVERAGE_WINDOW[1]}') AS inside,
  count(*) FILTER (WHERE d > DATE '{COVERAGE_WINDOW[1]}') AS after, count(*) FILTER (WHERE d IS NULL) AS null_dates,
  min(d) AS min_date, max(d) AS max_date
FROM (SELECT {_date_sql(e)} AS d FROM {_ENTITY_TABLES[e]})"""
    for e in ("shipments", "pickups", "manifests", "quotes", "payables", "claims")
)

INCREMENTAL_SLICE_SQL = "\nUNION ALL\n".join(
    [
        f"""SELECT '{e}' AS entity, DATE '{AS_OF - dt.timedelta(days=7)}' AS window_start, DATE '{AS_OF}' AS window_end,
  count(*) AS rows
FROM (SELECT {_date_sql(e)} AS d FROM {t}) WHERE d BETWEEN DATE '{AS_OF - dt.timedelta(days=7)}' AND DATE '{AS_OF}'"""
        for e, t in _ENTITY_TABLES.items()
    ]
    + [
        f"""SELECT 'users', DATE '{AS_OF - dt.timedelta(days=90)}', DATE '{AS_OF}', count(*)
FROM source_snapshots
WHERE entity = 'users' AND CAST(taken_at AS DATE) BETWEEN DATE '{AS_OF - dt.timedelta(days=90)}' AND DATE '{AS_OF}'"""
    ]
)

STREAM_SHIPMENT_MERGE_SQL = (
    "WITH RECURSIVE"
    + loads.CURRENT_SHIPMENTS_CTE
    + "\nSELECT id, status_n AS status, service_at, finished_at, total_value, extracted_at, arrival_seq"
    + " FROM current_shipments\n"
)

STREAM_DAILY_VOLUME_SQL = """
SELECT CAST(timezone('UTC', service_at) - INTERVAL 3 HOUR AS DATE) AS day, count(*) AS arrivals,
  CAST(sum(total_value) AS DECIMAL(18,2)) AS value
FROM (SELECT DISTINCT * FROM shipment_feed)
GROUP BY 1
"""

RECONCILE_RUN_COUNTS_SQL = (
    "WITH stamps AS ("
    + "\n  UNION ALL ".join(f"SELECT '{e}' AS entity, extracted_at FROM {t}" for e, t in _ENTITY_TABLES.items())
    + "),\nentities AS (SELECT * FROM (VALUES "
    + ", ".join(f"('{e}')" for e in _ENTITY_TABLES)
    + """) AS x(entity)),
latest AS (
  SELECT entity, started_at, finished_at, CAST(written_count AS BIGINT) AS logged
  FROM (SELECT *, row_number() OVER (PARTITION BY entity ORDER BY started_at DESC, execution_uuid DESC) AS rn
        FROM run_log WHERE status = 'COMPLETO')
  WHERE rn = 1),
stored AS (
  SELECT s.entity, count(*) AS stored FROM stamps s JOIN latest l ON l.entity = s.entity
  WHERE s.extracted_at BETWEEN l.started_at AND coalesce(l.finished_at, l.started_at)
  GROUP BY s.entity)
SELECT e.entity, l.logged, CASE WHEN l.logged IS NOT NULL THEN CAST(coalesce(s.stored, 0) AS BIGINT) END AS stored,
  CASE WHEN l.logged IS NULL THEN 'no_log'
       WHEN l.logged - coalesce(s.stored, 0) = 0 THEN 'equal'
       WHEN l.logged - coalesce(s.stored, 0) BETWEEN 1 AND 5 THEN 'short_small'
       WHEN l.logged - coalesce(s.stored, 0) > 5 THEN 'short'
       ELSE 'surplus' END AS verdict
FROM entities e LEFT JOIN latest l ON l.entity = e.entity LEFT JOIN stored s ON s.entity = e.entity
"""
)

ORPHAN_MANIFEST_LINES_SQL = (
    "WITH"
    + loads.CURRENT_MANIFEST_LINES_CTE
    + """, counts AS (
  SELECT count(*) FILTER (WHERE pick_sequence_code IS NOT NULL OR NOT pickup_known) AS children,
    count(*) FILTER (WHERE NOT pickup_known) AS orphans
  FROM current_manifest_lines),
sample AS (
  SELECT list(code ORDER BY code) AS sample
  FROM (SELECT DISTINCT line_pickup AS code FROM current_manifest_lines WHERE NOT pickup_known ORDER BY code LIMIT 15))
SELECT children, orphans,
  CAST(CASE WHEN children > 0 THEN orphans / children ELSE 0 END AS DECIMAL(9,4)) AS share,
  orphans <= 500 AND CAST(CASE WHEN children > 0 THEN orphans / children ELSE 0 END AS DECIMAL(9,4)) <= 0.35
    AS tolerated,
  coalesce(sample, []) AS sample
FROM counts, sample
"""
)

BACKFILL_PARENTS_SQL = (
    "WITH"
    + loads.CURRENT_MANIFEST_LINES_CTE
    + """, orphan_days AS (
  SELECT CAST(timezone('UTC', created_at) - INTERVAL 3 HOUR AS DATE) AS d
  FROM current_manifest_lines WHERE NOT pickup_known),
bounds AS (
  SELECT CAST(greatest(min(d) - INTERVAL 7 DAY, max(d) - INTERVAL 30 DAY) AS DATE) AS reload_start,
    max(d) AS reload_end, count(*) AS orphans
  FROM orphan_days)
SELECT reload_start, reload_end, CAST(orphans AS BIGINT) AS orphans,
  CAST((SELECT count(*) FROM orphan_days WHERE d < reload_start) AS BIGINT) AS remainder
FROM bounds
"""
)

CHECK_KEYS_SQL = (
    "WITH RECURSIVE"
    + loads.CURRENT_SHIPMENTS_CTE
    + ","
    + loads.CURRENT_PICKUPS_CTE
    + ","
    + loads.CURRENT_MANIFEST_LINES_CTE
    + """,
ship AS (SELECT id IS NULL AS null_key, count(*) AS n FROM current_shipments GROUP BY id),
pick AS (SELECT id IS NULL AS null_key, count(*) AS n FROM current_pickups GROUP BY id),
man AS (
  SELECT sequence_code IS NULL OR line_pickup IS NULL OR line_mdfe IS NULL AS null_key, count(*) AS n
  FROM current_manifest_lines GROUP BY sequence_code, line_pickup, line_mdfe)
SELECT 'shipments' AS table_name, 'null_keys' AS "check", CAST(coalesce(sum(n) FILTER (WHERE null_key), 0) AS BIGINT)
  AS value FROM ship
UNION ALL SELECT 'shipments', 'duplicate_groups', count(*) FILTER (WHERE n > 1) FROM ship
UNION ALL SELECT 'pickups', 'null_keys', CAST(coalesce(sum(n) FILTER (WHERE null_key), 0) AS BIGINT) FROM pick
UNION ALL SELECT 'pickups', 'duplicate_groups', count(*) FILTER (WHERE n > 1) FROM pick
UNION ALL SELECT 'pickups', 'multi_identity', count(*) FROM (
  SELECT sequence_code FROM current_pickups WHERE sequence_code IS NOT NULL
  GROUP BY sequence_code HAVING count(DISTINCT id) > 1)
UNION ALL SELECT 'manifests', 'null_keys', CAST(coalesce(sum(n) FILTER (WHERE null_key), 0) AS BIGINT) FROM man
UNION ALL SELECT 'manifests', 'duplicate_groups', count(*) FILTER (WHERE n > 1) FROM man
"""
)

CANONICAL_BRANCHES_SQL = (
    "WITH aliases AS (SELECT lower(trim(strip_accents(a))) AS fa, min(b) AS branch FROM (VALUES "
    + ", ".join("('" + a.replace("'", "''") + "', '" + b.replace("'", "''") + "')" for a, b in rules.BRANCH_ALIASES)
    + """) AS x(a, b) GROUP BY 1),
spellings AS (
  SELECT branch_name AS raw FROM shipment_feed
  UNION ALL SELECT branch_nickname FROM manifest_feed
  UNION ALL SELECT destination_branch FROM tracking_feed
  UNION ALL SELECT branch_nickname FROM scan_feed),
counts AS (SELECT raw, count(*) AS rows FROM spellings GROUP BY raw)
SELECT c.raw, coalesce(a.branch, nullif(trim(c.raw), ''), 'SEM FILIAL') AS canonical, c.rows
FROM counts c LEFT JOIN aliases a ON a.fa = lower(trim(strip_accents(c.raw)))
"""
)

_PICKUP_ABSENCES_CTE = """
pickup_listings AS (
  SELECT DISTINCT snapshot_id, taken_at, window_start, window_end, complete
  FROM source_snapshots WHERE entity = 'pickups'),
pickup_keys AS (SELECT DISTINCT id AS source_key, request_date AS d FROM pickup_feed),
pickup_listed AS (SELECT DISTINCT snapshot_id, source_key FROM source_snapshots WHERE entity = 'pickups'),
pickup_grid AS (
  SELECT k.source_key, l.snapshot_id, l.taken_at, l.complete, x.source_key IS NOT NULL AS present
  FROM pickup_keys k JOIN pickup_listings l ON k.d BETWEEN l.window_start AND l.window_end
  LEFT JOIN pickup_listed x ON x.snapshot_id = l.snapshot_id AND x.source_key = k.source_key),
pickup_last_present AS (
  SELECT source_key, max(snapshot_id) FILTER (WHERE present) AS lp FROM pickup_grid GROUP BY source_key),
pickup_absences AS (
  SELECT g.source_key,
    CAST(count(*) FILTER (WHERE NOT g.present AND g.complete AND g.snapshot_id > coalesce(p.lp, -1)) AS INTEGER)
      AS absences,
    min(g.taken_at) FILTER (WHERE NOT g.present AND g.complete AND g.snapshot_id > coalesce(p.lp, -1))
      AS first_absent_at
  FROM pickup_grid g JOIN pickup_last_present p USING (source_key)
  GROUP BY g.source_key)
"""

CONFIRM_PICKUP_ABSENCES_SQL = (
    "WITH"
    + _PICKUP_ABSENCES_CTE
    + "\nSELECT source_key, absences, first_absent_at, absences >= 2 AS deleted FROM pickup_absences\n"
)

DELETED_PICKUPS_SQL = (
    "WITH RECURSIVE"
    + _PICKUP_ABSENCES_CTE
    + ","
    + loads.CURRENT_PICKUPS_CTE
    + """
SELECT a.source_key AS pickup_id, p.code AS prior_status, a.first_absent_at, a.absences
FROM pickup_absences a JOIN current_pickups p ON p.id = a.source_key
WHERE a.absences >= 2
"""
)

_SHIPMENT_LISTING_CTE = """
shipment_listing AS (
  SELECT snapshot_id, taken_at, window_start, window_end, complete, count(DISTINCT source_key) AS keys
  FROM source_snapshots
  WHERE entity = 'shipments' AND snapshot_id = (SELECT max(snapshot_id) FROM source_snapshots WHERE entity = 'shipments')
  GROUP BY ALL),
shipment_stored AS (
  SELECT DISTINCT CAST(f.id AS VARCHAR) AS source_key, l.taken_at
  FROM shipment_feed f, shipment_listing l
  WHERE CAST(timezone('UTC', f.service_at) - INTERVAL 3 HOUR AS DATE) BETWEEN l.window_start AND l.window_end),
shipment_listed AS (
  SELECT DISTINCT source_key FROM source_snapshots
  WHERE entity = 'shipments' AND snapshot_id = (SELECT snapshot_id FROM shipment_listing))
"""

SOFT_DELETE_MISSING_SQL = (
    "WITH"
    + _SHIPMENT_LISTING_CTE
    + """
SELECT 'shipments' AS entity, s.source_key, s.taken_at AS deleted_at
FROM shipment_stored s
WHERE s.source_key NOT IN (SELECT source_key FROM shipment_listed)
  AND (SELECT complete FROM shipment_listing)
  AND NOT ((SELECT keys FROM shipment_listing) = 0 AND (SELECT count(*) FROM shipment_stored) > 0)
"""
)

DIFF_SOURCE_KEYS_SQL = (
    "WITH"
    + _SHIPMENT_LISTING_CTE
    + """
SELECT source_key, 'missing' AS side FROM shipment_listed
WHERE source_key NOT IN (SELECT source_key FROM shipment_stored)
UNION ALL
SELECT DISTINCT source_key, 'extra' FROM shipment_stored
WHERE source_key NOT IN (SELECT source_key FROM shipment_listed)
"""
)

# Volume guardrail over every listing size of shipments and pickups: the upper median of
# the last seven complete runs with the same window length is the baseline.
_GUARDRAIL_CTE = """
guard_listings AS (
  SELECT entity, snapshot_id, complete, count(DISTINCT source_key) AS keys,
    date_diff('day', window_start, window_end) AS window_days
  FROM source_snapshots WHERE entity IN ('shipments', 'pickups')
  GROUP BY entity, snapshot_id, taken_at, window_start, window_end, complete),
guard_history AS (
  SELECT entity, window_days, unique_count FROM (
    SELECT entity, date_diff('day', CAST(window_start AS DATE), CAST(window_end AS DATE)) AS window_days,
      unique_count,
      row_number() OVER (PARTITION BY entity, date_diff('day', CAST(window_start AS DATE), CAST(window_end AS DATE))
                         ORDER BY started_at DESC) AS rn
    FROM run_log WHERE status IN ('COMPLETO', 'RECONCILIADO') AND api_complete)
  WHERE rn <= 7),
guard_base AS (
  SELECT entity, window_days,
    CAST(list_sort(list(unique_count))[CAST(floor(count(*) / 2) AS INTEGER) + 1] AS BIGINT) AS baseline
  FROM guard_history GROUP BY entity, window_days),
guard_verdicts AS (
  SELECT r.entity, r.current, r.window_days, b.baseline,
    CAST(CASE WHEN b.baseline > 0 THEN r.current / b.baseline END AS DECIMAL(19,4)) AS ratio,
    CASE WHEN coalesce(b.baseline >= 100 AND (r.current = 0
                       OR r.current < b.baseline * 0.30),
                       false)
         THEN 'block' ELSE 'allow' END AS verdict
  FROM (SELECT DISTINCT entity, CAST(keys AS BIGINT) AS current, window_days FROM guard_listings) r
  LEFT JOIN guard_base b ON b.entity = r.entity AND b.window_days = r.window_days)
"""

VOLUME_GUARDRAIL_SQL = (
    "WITH" + _GUARDRAIL_CTE + "\nSELECT entity, current, baseline, ratio, verdict FROM guard_verdicts\n"
)

_SHIPMENT_GRID_CTE = (
    _GUARDRAIL_CTE
    + """,
ship_listings AS (
  SELECT DISTINCT snapshot_id, window_start, window_end FROM source_snapshots WHERE entity = 'shipments'),
ship_blocked AS (
  SELECT l.snapshot_id, NOT l.complete OR coalesce(v.verdict = 'block', false) AS blocked
  FROM guard_listings l
  LEFT JOIN guard_verdicts v ON v.entity = l.entity AND v.current = l.keys AND v.window_days = l.window_days
  WHERE l.entity = 'shipments'),
ship_keys AS (
  SELECT DISTINCT CAST(id AS VARCHAR) AS source_key, CAST(timezone('UTC', service_at) - INTERVAL 3 HOUR AS DATE) AS d
  FROM shipment_feed),
ship_listed AS (SELECT DISTINCT snapshot_id, source_key FROM source_snapshots WHERE entity = 'shipments'),
ship_grid AS (
  SELECT k.source_key, l.snapshot_id, x.source_key IS NOT NULL AS present
  FROM ship_keys k JOIN ship_listings l ON k.d BETWEEN l.window_start AND l.window_end
  LEFT JOIN ship_listed x ON x.snapshot_id = l.snapshot_id AND x.source_key = k.source_key)
"""
)

QUARANTINE_SHIPMENT_ABSENCES_SQL = (
    "WITH"
    + _SHIPMENT_GRID_CTE
    + """,
per_key AS (
  SELECT source_key, max(snapshot_id) FILTER (WHERE present) AS lp, max(snapshot_id) AS last_sid,
    count(*) FILTER (WHERE NOT present) AS missing
  FROM ship_grid GROUP BY source_key),
key_hits AS (
  SELECT g.source_key,
    CAST(count(*) FILTER (WHERE NOT g.present AND NOT coalesce(b.blocked, false)
                          AND g.snapshot_id > coalesce(p.lp, -1)) AS INTEGER) AS hits
  FROM ship_grid g JOIN per_key p USING (source_key) LEFT JOIN ship_blocked b USING (snapshot_id)
  GROUP BY g.source_key)
SELECT p.source_key, CASE WHEN p.lp = p.last_sid THEN 0 ELSE h.hits END AS hits,
  CASE WHEN p.lp = p.last_sid THEN 'released' WHEN h.hits >= 2 THEN 'deleted' ELSE 'quarantined' END AS state,
  p.last_sid AS last_snapshot_id
FROM per_key p JOIN key_hits h USING (source_key)
WHERE p.missing > 0
"""
)

# Deletions replayed listing by listing: (hits since the last presence, deletion time, deleted before).
REVENUE_AFTER_DELETIONS_SQL = (
    "WITH RECURSIVE"
    + _SHIPMENT_GRID_CTE
    + ","
    + facts.REVENUE_FACT_CTE
    + """,
ship_steps AS (
  SELECT g.source_key, g.present, NOT coalesce(b.blocked, false) AS counts, t.taken_at,
    row_number() OVER (PARTITION BY g.source_key ORDER BY g.snapshot_id) AS n
  FROM (SELECT DISTINCT * FROM ship_grid) g LEFT JOIN ship_blocked b USING (snapshot_id)
  JOIN (SELECT DISTINCT snapshot_id, taken_at FROM source_snapshots) t USING (snapshot_id)),
replayed AS (
  SELECT source_key, 0 AS n, 0 AS hits, CAST(NULL AS TIMESTAMP) AS deleted_at, false AS once
  FROM (SELECT DISTINCT source_key FROM ship_steps)
  UNION ALL
  SELECT r.source_key, s.n, CASE WHEN s.present THEN 0 WHEN s.counts THEN r.hits + 1 ELSE r.hits END,
    CASE WHEN s.present THEN NULL WHEN s.counts AND r.hits = 1 THEN s.taken_at ELSE r.deleted_at END,
    r.once OR (NOT s.present AND s.counts AND r.hits = 1)
  FROM replayed r JOIN ship_steps s ON s.source_key = r.source_key AND s.n = r.n + 1),
last_state AS (SELECT * FROM replayed QUALIFY row_number() OVER (PARTITION BY source_key ORDER BY n DESC) = 1)
SELECT f.id, d.deleted_at IS NOT NULL AS is_deleted, d.deleted_at, coalesce(d.once AND d.deleted_at IS NULL, false) AS returned,
  f.total_value, CASE WHEN d.deleted_at IS NULL THEN f.revenue ELSE 0 END AS revenue
FROM revenue_fact f LEFT JOIN last_state d ON d.source_key = CAST(f.id AS VARCHAR)
"""
)

# User listings replayed in order: events per user from window functions over the user's
# listings from its first appearance on.
_USER_EVENTS_CTE = """
user_rows AS (
  SELECT snapshot_id, source_key, max(trim(label)) AS name, max(active) AS active
  FROM source_snapshots WHERE entity = 'users' GROUP BY snapshot_id, source_key),
user_lists AS (SELECT DISTINCT snapshot_id, taken_at, complete FROM source_snapshots WHERE entity = 'users'),
user_grid AS (
  SELECT f.source_key, l.snapshot_id, l.taken_at, l.complete, u.source_key IS NOT NULL AS present, u.name, u.active
  FROM (SELECT source_key, min(snapshot_id) AS first_id FROM user_rows GROUP BY source_key) f
  JOIN user_lists l ON l.snapshot_id >= f.first_id
  LEFT JOIN user_rows u ON u.source_key = f.source_key AND u.snapshot_id = l.snapshot_id),
user_seq AS (
  SELECT *,
    lag(present) OVER w AS prev_present, lag(name) OVER w AS prev_name, lag(active) OVER w AS prev_active,
    max(CASE WHEN present THEN snapshot_id END) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS lp
  FROM user_grid WINDOW w AS (PARTITION BY source_key ORDER BY snapshot_id)),
user_absent AS (
  SELECT s.*, u.name AS state_name,
    row_number() OVER (PARTITION BY s.source_key, s.lp ORDER BY s.snapshot_id) AS absent_rank
  FROM user_seq s JOIN user_rows u ON u.source_key = s.source_key AND u.snapshot_id = s.lp
  WHERE NOT s.present AND s.complete),
user_events AS (
  SELECT snapshot_id, source_key AS user_id,
    CASE WHEN prev_present IS NULL THEN 'INSERTED' WHEN NOT prev_present THEN 'REACTIVATED' ELSE 'UPDATED' END
      AS change,
    name, active, taken_at AS observed_at
  FROM user_seq
  WHERE present AND (prev_present IS NULL OR NOT prev_present
                     OR name IS DISTINCT FROM prev_name OR active IS DISTINCT FROM prev_active)
  UNION ALL
  SELECT snapshot_id, source_key, 'DEACTIVATED', state_name, false, taken_at
  FROM user_absent WHERE absent_rank = 1)
"""

APPLY_USER_SNAPSHOTS_SQL = "WITH" + _USER_EVENTS_CTE + "\nSELECT * FROM user_events\n"

DIM_USERS_SQL = (
    "WITH"
    + _USER_EVENTS_CTE
    + """
SELECT user_id, name, active,
  user_id IN (SELECT source_key FROM user_rows WHERE snapshot_id = (SELECT max(snapshot_id) FROM user_rows)) AS listed
FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY snapshot_id DESC) AS event_rank FROM user_events)
WHERE event_rank = 1
"""
)

SERVE_PICKUPS_SQL = (
    "WITH RECURSIVE"
    + _USER_EVENTS_CTE
    + ","
    + _PICKUP_ABSENCES_CTE
    + ","
    + loads.CURRENT_PICKUPS_CTE
    + ","
    + loads.CURRENT_MANIFEST_LINES_CTE
    + ", status_catalog AS (SELECT * FROM (VALUES "
    + ", ".join(f"('{c}', '{label}')" for c, label, _t in rules.PICKUP_STATUS_CATALOG)
    + """) AS x(code, label)),
user_names AS (
  SELECT user_id, name
  FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY snapshot_id DESC) AS event_rank FROM user_events)
  WHERE event_rank = 1),
top_manifest AS (
  SELECT pick_sequence_code, max(sequence_code) AS manifest
  FROM current_manifest_lines WHERE pick_sequence_code IS NOT NULL GROUP BY pick_sequence_code)
SELECT p.id AS pickup_id, p.sequence_code,
  CASE WHEN coalesce(a.absences >= 2, false) THEN 'Excluída' ELSE coalesce(c.label, p.code) END AS status_label,
  m.manifest,
  coalesce(cu.name, CAST(p.created_by_user_id AS VARCHAR)) AS created_by,
  coalesce(xu.name, CAST(p.cancellation_user_id AS VARCHAR)) AS cancelled_by
FROM current_pickups p
LEFT JOIN status_catalog c ON c.code = p.code
LEFT JOIN pickup_absences a ON a.source_key = p.id
LEFT JOIN top_manifest m ON m.pick_sequence_code = p.sequence_code
LEFT JOIN user_names cu ON cu.user_id = CAST(p.created_by_user_id AS VARCHAR)
LEFT JOIN user_names xu ON xu.user_id = CAST(p.cancellation_user_id AS VARCHAR)
"""
)

# Absence events of pickup keys over complete listings from each key's first listing on.
STREAM_ABSENCE_STATE_SQL = """
WITH listed AS (SELECT DISTINCT snapshot_id, source_key FROM source_snapshots WHERE entity = 'pickups'),
lists AS (SELECT snapshot_id, bool_and(complete) AS complete FROM source_snapshots WHERE entity = 'pickups'
          GROUP BY snapshot_id),
obs AS (
  SELECT f.source_key, l.snapshot_id, x.source_key IS NOT NULL AS present
  FROM (SELECT source_key, min(snapshot_id) AS first_id FROM listed GROUP BY source_key) f
  JOIN lists l ON l.snapshot_id >= f.first_id AND l.complete
  LEFT JOIN listed x ON x.snapshot_id = l.snapshot_id AND x.source_key = f.source_key),
seq AS (
  SELECT *, lag(present) OVER w AS prev_present,
    max(CASE WHEN present THEN snapshot_id END) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS lp
  FROM obs WINDOW w AS (PARTITION BY source_key ORDER BY snapshot_id)),
runs AS (
  SELECT *, row_number() OVER (PARTITION BY source_key, lp, present ORDER BY snapshot_id) AS n FROM seq)
SELECT source_key, snapshot_id,
  CASE WHEN present THEN 'revived' WHEN n = 1 THEN 'candidate' ELSE 'deleted' END AS event
FROM runs
WHERE (present AND prev_present = false) OR (NOT present AND n <= 2)
"""

PROFILE_NULLS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, column_name, r.rows, r.rows - filled AS nulls,
  CASE WHEN r.rows > 0 THEN (r.rows - filled) / r.rows END AS share
FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM {t}) ON COLUMNS(*) INTO NAME column_name VALUE filled),
  (SELECT count(*) AS rows FROM {t}) r"""
    for t in FEED_TABLES
)

REPLAY_PERIOD_SQL = f"""
SELECT CAST(DATE '{REPLAY_WINDOW[0]}' + INTERVAL (b * 30) DAY AS DATE) AS block_start,
  CAST(least(DATE '{REPLAY_WINDOW[0]}' + INTERVAL (b * 30 + 29) DAY, DATE '{REPLAY_WINDOW[1]}') AS DATE) AS block_end,
  count(*) AS rows, count(DISTINCT id) AS ids
FROM (
  SELECT id, CAST(floor((d - DATE '{REPLAY_WINDOW[0]}') / 30) AS INTEGER) AS b
  FROM (SELECT id, CAST(timezone('UTC', service_at) - INTERVAL 3 HOUR AS DATE) AS d FROM shipment_feed)
  WHERE d BETWEEN DATE '{REPLAY_WINDOW[0]}' AND DATE '{REPLAY_WINDOW[1]}')
GROUP BY b
"""

QUALITY_SCORECARD_SQL = f"""
WITH key_checks AS ({CHECK_KEYS_SQL}),
run_counts AS ({RECONCILE_RUN_COUNTS_SQL}),
freshness AS ({CHECK_FRESHNESS_SQL}),
orphans AS ({ORPHAN_MANIFEST_LINES_SQL}),
checks AS (
  SELECT table_name AS entity, "check", value = 0 AS passed FROM key_checks
  UNION ALL
  SELECT entity, 'completeness',
    coalesce(verdict = 'equal' OR (verdict = 'short_small' AND logged - stored <= 1), false) FROM run_counts
  UNION ALL
  SELECT entity, 'freshness', verdict <> 'fail' FROM freshness
  UNION ALL
  SELECT 'manifests', 'references', tolerated FROM orphans)
SELECT entity, "check", passed FROM checks
UNION ALL
SELECT entity, 'overall', bool_and(passed) FROM checks GROUP BY entity
"""

FLATTEN_PAYLOADS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, s.arrival_seq,
  CASE WHEN j.fullkey = '$' THEN '$' ELSE regexp_replace(j.fullkey, '^\\$\\.?', '') END AS path, j.value AS value
FROM {t} s, json_tree(s.payload) j
WHERE json_valid(s.payload) AND (j.type NOT IN ('OBJECT', 'ARRAY') OR CAST(j.value AS VARCHAR) IN ('{{}}', '[]'))
UNION ALL
SELECT '{t}', arrival_seq, '$raw', payload FROM {t} WHERE NOT coalesce(json_valid(payload), false)"""
    for t in ("manifest_feed", "claim_feed")
)

PAYLOAD_SCHEMA_DRIFT_SQL = (
    "WITH seen AS ("
    + "\nUNION ALL\n".join(
        f"""SELECT '{t}' AS table_name,
  regexp_replace(CASE WHEN j.fullkey = '$' THEN '$' ELSE regexp_replace(j.fullkey, '^\\$\\.?', '') END,
                 '\\[[0-9]+\\]', '[*]', 'g') AS path,
  count(DISTINCT s.arrival_seq) AS rows
FROM {t} s, json_tree(s.payload) j
WHERE json_valid(s.payload) AND (j.type NOT IN ('OBJECT', 'ARRAY') OR CAST(j.value AS VARCHAR) IN ('{{}}', '[]'))
GROUP BY 1, 2"""
        for t in REQUIRED_PAYLOAD_PATHS
    )
    + "),\nrequired AS (SELECT * FROM (VALUES "
    + ", ".join(f"('{t}', '{p}')" for t, paths in REQUIRED_PAYLOAD_PATHS.items() for p in paths)
    + """) AS x(table_name, path))
SELECT coalesce(s.table_name, r.table_name) AS table_name, coalesce(s.path, r.path) AS path,
  CAST(coalesce(s.rows, 0) AS BIGINT) AS rows, r.path IS NOT NULL AS required,
  CASE WHEN r.path IS NOT NULL AND s.rows IS NULL THEN 'missing' WHEN r.path IS NULL THEN 'unexpected' ELSE 'ok' END
    AS status
FROM seen s FULL JOIN required r ON r.table_name = s.table_name AND r.path = s.path
"""
)

# Tokens of the fingerprinted shipment columns: text, instants as epoch microseconds.
_FINGERPRINT_TOKENS = ", ".join(
    "CASE WHEN v IS NULL THEN '<null>' WHEN v = '' THEN '<empty>' ELSE v END".replace("v", expr)
    for expr in [
        "CAST(id AS VARCHAR)", "CAST(waybill AS VARCHAR)", "status_n", "CAST(epoch_us(service_at) AS VARCHAR)",
        "CAST(epoch_us(finished_at) AS VARCHAR)", "CAST(epoch_us(cte_issued_at) AS VARCHAR)",
        "CAST(promised_date AS VARCHAR)", "payer_doc_digits", "CAST(total_value AS VARCHAR)",
        "CAST(epoch_us(billing_at) AS VARCHAR)", "CAST(epoch_us(extracted_at) AS VARCHAR)", "CAST(arrival_seq AS VARCHAR)",
    ]
)

FINGERPRINT_TABLE_SQL = (
    "WITH RECURSIVE"
    + loads.CURRENT_SHIPMENTS_CTE
    + f"""
SELECT count(*) AS rows,
  CAST(coalesce(sum(CAST(('0x' || left(sha256(concat_ws('|', {_FINGERPRINT_TOKENS})), 15)) AS BIGINT)), 0)
       AS DECIMAL(38,0)) AS digest
FROM current_shipments
"""
)
