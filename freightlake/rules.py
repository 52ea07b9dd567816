"""Default rule tables: small, bounded parameter tables that jobs may broadcast.

Every job takes these as arguments; the defaults here are illustrative values for a
carrier's configuration (synthetic tax IDs, names and rates), meant to be replaced by the
user's own tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Pickup status catalog: code, display label, terminal flag.
PICKUP_STATUS_CATALOG = [
    ("pending", "Pendente", False),
    ("em_tratativa", "Em tratativa", False),
    ("aguardando_coleta", "Aguardando coleta", False),
    ("finished", "Finalizada", True),
    ("done", "Coletada", True),
    ("cancelled", "Cancelada", True),
    ("canceled", "Cancelada", True),
]

# Branch spellings (compared folded: trimmed, lower-case, accent-free) and their canonical name.
BRANCH_ALIASES = [
    ("Belo Horizonte", "Belo Horizonte"),
    ("Brasília", "Brasília"),
    ("Campinas", "Campinas"),
    ("Cuiabá", "Cuiabá"),
    ("Curitiba", "Curitiba"),
    ("Goiânia", "Goiânia"),
    ("Joinville", "Joinville"),
    ("Porto Alegre", "Porto Alegre"),
    ("Recife", "Recife"),
    ("Ribeirão Preto", "Ribeirão Preto"),
    ("Rio de Janeiro", "Rio de Janeiro"),
    ("Salvador", "Salvador"),
    ("Sorocaba", "Sorocaba"),
    ("São Paulo - Matriz", "São Paulo - Matriz"),
    ("SP Matriz", "São Paulo - Matriz"),
    ("Vitória", "Vitória"),
]

# Destination branch to region code for tracking.
BRANCH_REGIONS = [
    ("São Paulo - Matriz", "SP-CAP"),
    ("Campinas", "SP-INT"),
    ("Sorocaba", "SP-INT"),
    ("Ribeirão Preto", "SP-INT"),
    ("Rio de Janeiro", "RJ"),
    ("Belo Horizonte", "MG"),
    ("Curitiba", "PR"),
    ("Joinville", "SC"),
    ("Porto Alegre", "RS"),
    ("Salvador", "BA"),
    ("Recife", "PE"),
    ("Goiânia", "GO"),
    ("Brasília", "DF"),
    ("Cuiabá", "MT"),
    ("Vitória", "ES"),
]

# Logistics regions: id, postal range start and end (8 digits), city, state, region.
REGION_RULES = [
    (1, "01000000", "09999999", None, None, "Grande São Paulo"),
    (2, "01000000", "19999999", None, None, "São Paulo Interior"),
    (3, "13000000", "13999999", None, None, "Campinas e Região"),
    (4, "20000000", "28999999", None, None, "Rio de Janeiro"),
    (5, "30000000", "39999999", None, None, "Minas Gerais"),
    (6, "40000000", "48999999", None, None, "Bahia"),
    (7, "80000000", "87999999", None, None, "Paraná"),
    (8, "88000000", "89999999", None, None, "Santa Catarina"),
    (9, "90000000", "99999999", None, None, "Rio Grande do Sul"),
    (10, None, None, "Uberlândia", "MG", "Triângulo Mineiro"),
    (11, None, None, "Brasília", "DF", "Centro-Oeste"),
    (12, None, None, "Feira de Santana", "BA", "Recôncavo"),
]

# Floor freight rate per lane (origin state, destination state); other lanes default to 0.
LANE_TARIFFS = [
    (o, d, rate)
    for o, row in zip(
        ["SP", "RJ", "MG", "PR", "SC"],
        [
            [1.10, 1.45, 1.60, 1.55, 1.70],
            [1.45, 1.15, 1.65, 1.90, 2.05],
            [1.60, 1.65, 1.20, 1.95, 2.10],
            [1.55, 1.90, 1.95, 1.15, 1.35],
            [1.70, 2.05, 2.10, 1.35, 1.10],
        ],
    )
    for d, rate in zip(["SP", "RJ", "MG", "PR", "SC"], row)
]

# Tax IDs (digits) of the carrier's own fleet vehicle owners.
OWN_FLEET_DOCS = ["00111222000100"]

# Payload paths that may hold the vehicle owner's tax ID, in order of preference.
OWNER_DOC_PATHS = [
    "$.mft_vie_onr_document",
    "$.mft_vie_onr_cnpj",
    "$.vehicle_owner_document",
    "$.owner_document",
    "$.mft_vie_owner_document",
    "$.vehicle.owner.document",
]


def pickup_status_catalog(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(PICKUP_STATUS_CATALOG, "code string, label string, terminal boolean")


def branch_aliases(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(BRANCH_ALIASES, "alias string, branch string")


def branch_regions(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(BRANCH_REGIONS, "branch string, region string")


def region_rules(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(
        REGION_RULES, "id int, cep_start string, cep_end string, city string, state string, region string"
    )


def lane_tariffs(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(
        [(o, d, f"{r:.2f}") for o, d, r in LANE_TARIFFS], "origin_state string, destination_state string, rate string"
    ).selectExpr("origin_state", "destination_state", "cast(rate as decimal(18,2)) as rate")


def payer_branch_rules(spark: SparkSession) -> DataFrame:
    """Payer tax IDs whose revenue is credited to a fixed branch (empty by default)."""
    return spark.createDataFrame([], "payer_doc_digits string, branch string, active boolean")
