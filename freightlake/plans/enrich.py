"""Enrichment jobs over current tables: eligibility, tax documents, delays, joins to
scans, pickups and manifests, region and branch resolution, gaps and date repair."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from freightlake import rules
from freightlake.functions.text import blank_to_null, fold, split_names, strip_doc
from freightlake.functions.times import local_date, parse_iso_offset, parse_local
from freightlake.operators.asof import asof_join
from freightlake.operators.calendar import roll_back_to_business_day
from freightlake.operators.dedupe import first_by, latest_by
from freightlake.plans.loads import CURRENT_MANIFEST_LINES_CTE, CURRENT_PICKUPS_CTE, CURRENT_SCAN_LINES_CTE, CURRENT_SHIPMENTS_CTE

# --------------------------------------------------------------------------- shipments


def documented(df_cols=None) -> Column:
    """A shipment has a freight document key or a service invoice number."""
    return (F.length(F.trim(F.coalesce(F.col("cte_key"), F.lit("")))) > 0) | F.col("nfse_number").isNotNull()


def shipment_eligibility(shipments: DataFrame, own_docs: Sequence[str] = ()) -> DataFrame:
    """``eligible``: not courtesy, and documented unless paid by an own branch or worth
    at most 0.01; ``eligible_with_value`` also needs a value over 0.01."""
    courtesy = F.coalesce(F.col("courtesy"), F.lit(False))
    own_payer = strip_doc("payer_doc").isin(list(own_docs)) if own_docs else F.lit(False)
    value_ok = F.coalesce(F.col("total_value") > F.lit(0.01), F.lit(False))
    ineligible = courtesy | (~documented() & (own_payer | ~value_ok))
    return shipments.select("id", (~ineligible).alias("eligible"), ((~ineligible) & value_ok).alias("eligible_with_value"))


def tax_document_columns() -> tuple[Column, Column]:
    """(kind, number) of the tax document identifying a shipment row: the freight document
    when any of its fields is set, else the service invoice, else pending."""
    has_cte = (
        (F.length(F.trim(F.coalesce(F.col("cte_key"), F.lit("")))) > 0)
        | F.col("cte_number").isNotNull()
        | F.col("cte_issued_at").isNotNull()
    )
    kind = F.when(has_cte, F.lit("cte")).when(F.col("nfse_number").isNotNull(), F.lit("nfse")).otherwise(F.lit("pending"))
    number = F.when(kind == "cte", F.col("cte_number")).when(kind == "nfse", F.col("nfse_number")).cast("bigint")
    return kind, number


def tax_document(shipments: DataFrame) -> DataFrame:
    """Freight document when any of its fields is set, else service invoice, else pending."""
    kind, number = tax_document_columns()
    return shipments.select("id", kind.alias("kind"), number.alias("number"))


def delay_band(days: Column) -> Column:
    late = F.when(days == 1, "late_1").when(days == 2, "late_2").when(days == 3, "late_3").otherwise("late_over_3")
    early = F.when(days == -1, "early_1").when(days == -2, "early_2").when(days == -3, "early_3").otherwise(
        "early_over_3"
    )
    return F.when(days.isNull(), F.lit(None).cast("string")).when(days == 0, "on_time").when(days > 0, late).otherwise(early)


def delivery_delay_bands(shipments: DataFrame) -> DataFrame:
    days = F.datediff(local_date("finished_at"), F.col("promised_date"))
    return shipments.select("id", days.alias("days")).withColumn("band", delay_band(F.col("days")))


def attach_completion(shipments: DataFrame) -> DataFrame:
    """Completion times from one indicator row per waybill (most filled completion dates,
    then latest extraction, then highest id)."""
    filled = F.col("performance_finished_at").isNotNull().cast("int") + F.col("finished_at").isNotNull().cast("int")
    indicator = latest_by(
        shipments.where(F.col("waybill").isNotNull()).select(
            "waybill", "id", "extracted_at", "finished_at", "performance_finished_at"
        ),
        ["waybill"],
        [filled, F.col("extracted_at"), F.col("id")],
    ).select(
        "waybill",
        F.col("finished_at").alias("ind_finished_at"),
        F.col("performance_finished_at").alias("ind_performance_finished_at"),
    )
    joined = shipments.join(indicator, "waybill", "left")
    return joined.select(
        "id",
        F.coalesce("finished_at", "ind_finished_at").alias("finished_at"),
        F.coalesce("ind_performance_finished_at", "performance_finished_at").alias("performance_finished_at"),
    )


def proof_waybills(scan_lines: DataFrame) -> DataFrame:
    """Distinct waybills with an active scan line carrying delivery proof, flagged."""
    return (
        scan_lines.where(F.col("proof") & F.col("waybill").isNotNull())
        .select("waybill")
        .distinct()
        .withColumn("_proof", F.lit(True))
    )


def flag_delivery_proof(shipments: DataFrame, scan_lines: DataFrame) -> DataFrame:
    """``has_proof`` per shipment: any current scan line of its waybill carries proof.
    Scan lines are reduced to one row per waybill first, so shipments never fan out."""
    return shipments.join(proof_waybills(scan_lines), "waybill", "left").select(
        "id", F.coalesce(F.col("_proof"), F.lit(False)).alias("has_proof")
    )


def roll_to_business_day(shipments: DataFrame, calendar: DataFrame) -> DataFrame:
    day = shipments.select("id", local_date("billing_at").alias("day"))
    rolled = roll_back_to_business_day(day, "day", calendar)
    return rolled.select("id", "day", "business_day", (F.col("business_day") != F.col("day")).alias("shifted"))


# --------------------------------------------------------------------------- pickups


def pickup_revenue(pickups: DataFrame, shipments: DataFrame) -> DataFrame:
    """Value of current shipments reached through each pickup's distinct item ids."""
    items = pickups.select(F.col("id").alias("pickup_id"), F.explode("items").alias("item"))
    ships = shipments.where(F.col("pick_item_id").isNotNull()).select(
        F.col("pick_item_id").alias("item"), "total_value"
    )
    return (
        items.join(ships, "item", "inner")
        .groupBy("pickup_id")
        .agg(F.count(F.lit(1)).alias("shipments"), F.sum("total_value").cast("decimal(18,2)").alias("revenue"))
    )


def latest_manifests(manifest_lines: DataFrame) -> DataFrame:
    """(pick_sequence_code, manifest): the highest manifest that names each pickup."""
    return (
        manifest_lines.where(F.col("pick_sequence_code").isNotNull())
        .groupBy("pick_sequence_code")
        .agg(F.max("sequence_code").alias("manifest"))
    )


def latest_manifest_per_pickup(pickups: DataFrame, manifest_lines: DataFrame) -> DataFrame:
    """The highest manifest naming each pickup; one row per pickup, never multiplied."""
    top = latest_manifests(manifest_lines)
    return pickups.join(top, pickups["sequence_code"] == top["pick_sequence_code"], "left").select(
        F.col("id").alias("pickup_id"), "manifest"
    )


def pickup_region(pickups: DataFrame, rules: DataFrame) -> DataFrame:
    """Region from the postal range (highest start, lowest end, lowest id) for the digits of
    the postal code when they are exactly eight, else the exact city and state (lowest id),
    else ``city - state``.

    The range join runs on distinct postal codes against the broadcast rule table, so the
    theta join's work is bounded by the number of distinct codes, not of pickups.
    """
    postal = F.regexp_replace("postal_code", r"[^0-9]", "")
    p = pickups.select(
        F.col("id").alias("pickup_id"),
        F.when(postal.rlike(r"^[0-9]{8}$"), postal).alias("postal"),
        blank_to_null("city").alias("city"),
        F.upper(blank_to_null("state")).alias("state"),
    )
    range_rules = rules.where(F.col("cep_start").isNotNull() & F.col("cep_end").isNotNull())
    codes = p.where(F.col("postal").isNotNull()).select("postal").distinct()
    matched = codes.join(
        F.broadcast(range_rules),
        (codes["postal"] >= range_rules["cep_start"]) & (codes["postal"] <= range_rules["cep_end"]),
    )
    best_range = first_by(
        matched.select("postal", "cep_start", "cep_end", "id", "region"),
        ["postal"],
        [F.lit(0) - F.col("cep_start").cast("long"), F.col("cep_end"), F.col("id")],
    ).select("postal", F.col("region").alias("range_region"))
    city_rules = first_by(
        rules.where(F.col("city").isNotNull() & F.col("state").isNotNull()).select(
            fold("city").alias("fcity"), F.upper(F.trim("state")).alias("fstate"), "id", "region"
        ),
        ["fcity", "fstate"],
        [F.col("id")],
    ).select("fcity", "fstate", F.col("region").alias("city_region"))
    out = p.join(best_range, "postal", "left").join(
        F.broadcast(city_rules), (fold(p["city"]) == city_rules["fcity"]) & (p["state"] == city_rules["fstate"]), "left"
    )
    fallback = F.concat_ws(" - ", F.col("city"), F.col("state"))
    return out.select(
        "pickup_id",
        F.coalesce("range_region", "city_region", fallback).alias("region"),
        F.when(F.col("range_region").isNotNull(), "postal_range")
        .when(F.col("city_region").isNotNull(), "city_state")
        .otherwise("fallback")
        .alias("source"),
    )


# --------------------------------------------------------------------------- branches


def canonical_branches(spellings: DataFrame, aliases: DataFrame) -> DataFrame:
    """Every raw branch spelling (NULL included) with its canonical name and row count.

    ``spellings`` has one column ``raw``; counting happens before the alias lookup, so the
    lookup touches one row per distinct spelling.
    """
    counts = spellings.groupBy("raw").agg(F.count(F.lit(1)).alias("rows"))
    keyed = first_by(aliases.select(fold("alias").alias("falias"), "branch"), ["falias"], [F.col("branch")])
    joined = counts.join(F.broadcast(keyed), fold(counts["raw"]) == keyed["falias"], "left")
    canonical = F.coalesce(F.col("branch"), blank_to_null("raw"), F.lit("SEM FILIAL"))
    return joined.select("raw", canonical.alias("canonical"), "rows")


def last_scan_before_departure(manifest_lines: DataFrame, scan_lines: DataFrame) -> DataFrame:
    """For each manifest the last scan at its branch up to its departure, and the wait after it.

    Branches compare without case and accents. Of scans at one time the higher order number
    counts, then the greater line id. A manifest without a departure, a branch or a scan stays.
    """

    def branch(name: str) -> Column:
        return blank_to_null(fold(name)).alias("branch_key")

    manifests = manifest_lines.groupBy("sequence_code").agg(F.max("departed_at").alias("departed_at"), F.max("branch_nickname").alias("branch"))
    scans = scan_lines.select(branch("branch_nickname"), "started_at", F.coalesce("order_number", F.lit(-1)).alias("order_number"), "line_id")
    found = asof_join(
        manifests.select("sequence_code", "departed_at", branch("branch")),
        scans.where("branch_key is not null"),
        ["branch_key"], "departed_at", "started_at", ["order_number", "line_id"],
    )
    wait = F.floor((F.unix_micros("departed_at") - F.unix_micros("match.started_at")) / 60_000_000).alias("wait_minutes")
    return found.select("sequence_code", "departed_at", F.col("match.line_id"), F.col("match.started_at").alias("scanned_at"), wait)


def unloading_branch(manifest_lines: DataFrame) -> DataFrame:
    """One unloading branch per manifest: the alphabetically first folded recipient."""
    names = manifest_lines.select("sequence_code", F.explode(split_names("unloading_recipients")).alias("name"))
    return names.groupBy("sequence_code").agg(F.min(fold("name")).alias("branch_key"))


# --------------------------------------------------------------------------- manifests


def owner_doc(paths: Sequence[str]) -> Column:
    docs = [F.get_json_object(F.col("payload"), p) for p in paths]
    return blank_to_null(strip_doc(F.coalesce(*[blank_to_null(d) for d in docs])))


def fleet_classification(
    manifest_lines: DataFrame, own_docs: Sequence[str], owner_paths: Sequence[str], override_owners: Sequence[str] = ()
) -> DataFrame:
    """Driver type and contract class per manifest.

    driver_type: own when the owner's tax ID (first filled payload path) is an own-fleet ID
    or the owner name says own fleet ("frota"); aggregated for aggregate or exclusive
    vehicle contracts; otherwise third_party.  contract_class combines the vehicle
    contract (aggregate or driver) with the driver's contract (company, aggregate, third
    party, blank) into Frota, Frota + PX, Agregado or Terceiro; other codes give NULL.
    """
    per_manifest = manifest_lines.groupBy("sequence_code").agg(
        F.max("vehicle_owner").alias("vehicle_owner"),
        F.max("contract_type").alias("contract_type"),
        F.max("driver_contract_type").alias("driver_contract_type"),
        F.max(owner_doc(owner_paths)).alias("owner_doc"),
    )
    vehicle = fold("contract_type")
    driver = fold("driver_contract_type")
    own = F.coalesce(F.col("owner_doc").isin(list(own_docs)), F.lit(False)) | fold("vehicle_owner").contains("frota")
    aggregate_vehicle = vehicle.contains("agreg") | vehicle.contains("exclus") | vehicle.isin("aggregate", "aggregated")
    driver_type = F.when(own, "own").when(aggregate_vehicle, "aggregated").otherwise("third_party")
    vclass = F.when(aggregate_vehicle, "aggregate").when(vehicle == "driver", "driver")
    dclass = (
        F.when(driver.isin("funcionario", "company", "proprio"), "company")
        .when(driver.isin("agregado", "aggregate"), "aggregate")
        .when(driver.isin("terceiro", "third_party"), "third_party")
        .when(F.coalesce(driver, F.lit("")) == "", "blank")
    )
    override = (
        F.coalesce(fold("vehicle_owner").isin([o.lower() for o in override_owners]), F.lit(False))
        if override_owners
        else F.lit(False)
    )
    contract = (
        F.when((vclass == "aggregate") & override, "Frota + PX")
        .when(vclass.isNotNull() & (dclass == "company"), "Frota")
        .when(vclass == "driver", "Frota + PX")
        .when((vclass == "aggregate") & (dclass == "aggregate"), "Agregado")
        .when((vclass == "aggregate") & dclass.isin("blank", "third_party"), "Terceiro")
    )
    return per_manifest.select(
        "sequence_code", "owner_doc", driver_type.alias("driver_type"), contract.alias("contract_class")
    )


# --------------------------------------------------------------------------- sequences and dates


def sequence_gaps(ids: DataFrame, col: str = "waybill", bucket_bits: int = 16) -> DataFrame:
    """Gaps between consecutive distinct ids: previous id, step, kind and missing count.

    The ordered ``lag`` is computed per bucket of ids (id >> bucket_bits), in parallel;
    each bucket's first id takes its predecessor from the previous non-empty bucket's
    maximum, found in the small per-bucket summary.  No single task sees all ids.
    """
    distinct_ids = ids.where(F.col(col).isNotNull()).select(F.col(col).alias("v")).distinct()
    bucketed = distinct_ids.withColumn("b", F.shiftright("v", bucket_bits))
    w = Window.partitionBy("b").orderBy("v")
    within = bucketed.withColumn("prev", F.lag("v").over(w))
    summary = bucketed.groupBy("b").agg(F.max("v").alias("bmax"))
    summary = summary.withColumn("prev_bmax", F.lag("bmax").over(Window.orderBy("b"))).select("b", "prev_bmax")
    stitched = within.join(summary, "b", "left").withColumn("prev", F.coalesce("prev", "prev_bmax"))
    step = F.col("v") - F.col("prev")
    return stitched.where(step > 1).select(
        F.col("v").alias(col),
        F.col("prev").alias("previous"),
        step.alias("step"),
        F.when(step > 10, "large").otherwise("small").alias("kind"),
        (step - 1).alias("missing"),
    )


def repair_ambiguous_dates(scans: DataFrame) -> DataFrame:
    """Read ``NN/NN/yyyy HH:mm`` starts month-first unless that falls after the line's
    finish while the day-first reading does not; ISO texts parse as given."""
    t = F.trim("started_at_text")
    slash = t.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}$")
    m = parse_local(t, "MM/dd/yyyy HH:mm")
    d = parse_local(t, "dd/MM/yyyy HH:mm")
    use_d = slash & (m.isNull() | (m > F.col("finished_at"))) & d.isNotNull() & ~(d > F.col("finished_at"))
    use_d = F.coalesce(use_d, F.lit(False))
    started = F.when(~slash, parse_iso_offset(t)).when(use_d, d).otherwise(m)
    return scans.select("arrival_seq", started.alias("started_at"), use_d.alias("day_first"))


# --------------------------------------------------------------------------- reference SQL
# Plain SQL (DuckDB dialect) over the landed tables stating what some jobs return; the
# current-table CTEs come from the loads module.

TAX_DOCUMENT_SQL = (
    "WITH RECURSIVE"
    + CURRENT_SHIPMENTS_CTE
    + """
SELECT id, kind, CAST(CASE kind WHEN 'cte' THEN cte_number WHEN 'nfse' THEN nfse_number END AS BIGINT) AS number
FROM (
  SELECT *, CASE
      WHEN length(trim(coalesce(cte_key, ''))) > 0 OR cte_number IS NOT NULL OR cte_issued_at IS NOT NULL THEN 'cte'
      WHEN nfse_number IS NOT NULL THEN 'nfse'
      ELSE 'pending' END AS kind
  FROM current_shipments)
"""
)

DELIVERY_DELAY_BANDS_SQL = (
    "WITH RECURSIVE"
    + CURRENT_SHIPMENTS_CTE
    + """
SELECT id, days, CASE
    WHEN days IS NULL THEN NULL WHEN days = 0 THEN 'on_time'
    WHEN days BETWEEN 1 AND 3 THEN 'late_' || days WHEN days > 3 THEN 'late_over_3'
    WHEN days BETWEEN -3 AND -1 THEN 'early_' || (-days) ELSE 'early_over_3' END AS band
FROM (
  SELECT id, CAST(CAST(timezone('UTC', finished_at) - INTERVAL 3 HOUR AS DATE) - promised_date AS INTEGER) AS days
  FROM current_shipments)
"""
)

SHIPMENT_ELIGIBILITY_SQL = (
    "WITH RECURSIVE"
    + CURRENT_SHIPMENTS_CTE
    + """
SELECT id, NOT ineligible AS eligible, NOT ineligible AND coalesce(total_value > 0.01, false) AS eligible_with_value
FROM (
  SELECT id, total_value,
    coalesce(courtesy, false)
    OR (NOT (length(trim(coalesce(cte_key, ''))) > 0 OR nfse_number IS NOT NULL)
        AND NOT coalesce(total_value > 0.01, false)) AS ineligible
  FROM current_shipments)
"""
)

SEQUENCE_GAPS_SQL = """
SELECT waybill, previous, step, CASE WHEN step > 10 THEN 'large' ELSE 'small' END AS kind, step - 1 AS missing
FROM (
  SELECT waybill, lag(waybill) OVER (ORDER BY waybill) AS previous,
    waybill - lag(waybill) OVER (ORDER BY waybill) AS step
  FROM (SELECT DISTINCT waybill FROM shipment_feed WHERE waybill IS NOT NULL))
WHERE step > 1
"""

PICKUP_REVENUE_SQL = (
    "WITH RECURSIVE"
    + CURRENT_SHIPMENTS_CTE
    + ","
    + CURRENT_PICKUPS_CTE
    + """
SELECT p.id AS pickup_id, count(*) AS shipments, CAST(sum(s.total_value) AS DECIMAL(18,2)) AS revenue
FROM (SELECT id, unnest(items) AS item FROM current_pickups) p
JOIN current_shipments s ON s.pick_item_id = p.item
GROUP BY p.id
"""
)

LATEST_MANIFEST_PER_PICKUP_SQL = (
    "WITH RECURSIVE"
    + CURRENT_PICKUPS_CTE
    + ","
    + CURRENT_MANIFEST_LINES_CTE
    + """
SELECT p.id AS pickup_id, m.manifest
FROM current_pickups p
LEFT JOIN (
  SELECT pick_sequence_code, max(sequence_code) AS manifest
  FROM current_manifest_lines WHERE pick_sequence_code IS NOT NULL
  GROUP BY pick_sequence_code) m ON m.pick_sequence_code = p.sequence_code
"""
)

ATTACH_COMPLETION_SQL = (
    "WITH RECURSIVE"
    + CURRENT_SHIPMENTS_CTE
    + """,
indicator AS (
  SELECT waybill, finished_at AS ind_finished, performance_finished_at AS ind_perf
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY waybill
      ORDER BY (CASE WHEN performance_finished_at IS NOT NULL THEN 1 ELSE 0 END
                + CASE WHEN finished_at IS NOT NULL THEN 1 ELSE 0 END) DESC,
        extracted_at DESC NULLS LAST, id DESC) AS rn
    FROM current_shipments WHERE waybill IS NOT NULL)
  WHERE rn = 1)
SELECT s.id, coalesce(s.finished_at, i.ind_finished) AS finished_at,
  coalesce(i.ind_perf, s.performance_finished_at) AS performance_finished_at
FROM current_shipments s LEFT JOIN indicator i ON i.waybill = s.waybill
"""
)

UNLOADING_BRANCH_SQL = (
    "WITH"
    + CURRENT_MANIFEST_LINES_CTE
    + """
SELECT sequence_code, min(branch_key) AS branch_key
FROM (
  SELECT sequence_code,
    lower(strip_accents(trim(unnest(regexp_split_to_array(coalesce(unloading_recipients, ''), '[,;\\r\\n]')))))
      AS branch_key
  FROM current_manifest_lines)
WHERE length(branch_key) > 0 AND branch_key <> 'null'
GROUP BY sequence_code
"""
)


def _rule_values(rows) -> str:
    def lit(v):
        if v is None:
            return "NULL"
        return "'" + v.replace("'", "''") + "'" if isinstance(v, str) else repr(v)

    return ", ".join("(" + ", ".join(lit(v) for v in r) + ")" for r in rows)


PICKUP_REGION_SQL = (
    "WITH RECURSIVE"
    + CURRENT_PICKUPS_CTE
    + ", region_rules AS (SELECT * FROM (VALUES "
    + _rule_values(rules.REGION_RULES)
    + """) AS r(id, cep_start, cep_end, city, state, region)),
p AS (
  SELECT id AS pickup_id,
    CASE WHEN length(regexp_replace(postal_code, '[^0-9]', '', 'g')) = 8
         THEN regexp_replace(postal_code, '[^0-9]', '', 'g') END AS postal,
    nullif(trim(city), '') AS city, upper(nullif(trim(state), '')) AS state
  FROM current_pickups),
by_range AS (
  SELECT postal, region AS range_region FROM (
    SELECT c.postal, r.region,
      row_number() OVER (PARTITION BY c.postal ORDER BY r.cep_start DESC, r.cep_end, r.id) AS rn
    FROM (SELECT DISTINCT postal FROM p WHERE postal IS NOT NULL) c
    JOIN region_rules r ON r.cep_start IS NOT NULL AND r.cep_end IS NOT NULL
      AND c.postal BETWEEN r.cep_start AND r.cep_end)
  WHERE rn = 1),
by_city AS (
  SELECT fcity, fstate, region AS city_region FROM (
    SELECT lower(trim(strip_accents(city))) AS fcity, upper(trim(state)) AS fstate, region,
      row_number() OVER (PARTITION BY lower(trim(strip_accents(city))), upper(trim(state)) ORDER BY id) AS rn
    FROM region_rules WHERE city IS NOT NULL AND state IS NOT NULL)
  WHERE rn = 1)
SELECT p.pickup_id, coalesce(b.range_region, c.city_region, concat_ws(' - ', p.city, p.state)) AS region,
  CASE WHEN b.range_region IS NOT NULL THEN 'postal_range' WHEN c.city_region IS NOT NULL THEN 'city_state'
       ELSE 'fallback' END AS source
FROM p LEFT JOIN by_range b ON b.postal = p.postal
LEFT JOIN by_city c ON c.fcity = lower(trim(strip_accents(p.city))) AND c.fstate = p.state
"""
)

LAST_SCAN_BEFORE_DEPARTURE_SQL = (
    "WITH RECURSIVE"
    + CURRENT_MANIFEST_LINES_CTE
    + ","
    + CURRENT_SCAN_LINES_CTE
    + """,
manifests AS (
  SELECT sequence_code, max(departed_at) AS departed_at, lower(trim(strip_accents(max(branch_nickname)))) AS branch
  FROM current_manifest_lines GROUP BY sequence_code),
ranked AS (
  SELECT m.sequence_code, s.line_id, s.started_at, row_number() OVER (
    PARTITION BY m.sequence_code ORDER BY s.started_at DESC, s.order_number DESC NULLS LAST, s.line_id DESC) AS place
  FROM manifests m JOIN current_scan_lines s
  ON lower(trim(strip_accents(s.branch_nickname))) = m.branch AND m.branch <> '' AND s.started_at <= m.departed_at)
SELECT m.sequence_code, m.departed_at, r.line_id, r.started_at AS scanned_at,
  CAST(floor((epoch_us(m.departed_at) - epoch_us(r.started_at)) / 60000000) AS BIGINT) AS wait_minutes
FROM manifests m LEFT JOIN ranked r ON r.sequence_code = m.sequence_code AND r.place = 1
"""
)
