"""Flatten the portal's JSON entries into one typed row per GTFS resource, and match resources to aggregates."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitloom.functions.columns import exprs, lookup
from transitloom.functions.text import trim_space
from transitloom.model import LISTING_KEY
from transitloom.operators.status import SUCCESS

# Administrative area types, ranked from smallest to largest.
GEO_RANKS = {"commune": 0, "epci": 1, "departement": 2, "region": 3, "pays": 4}
UNKNOWN_GEO_RANK = 99

# `covered_area` and `legal_owners` are kept as JSON strings to preserve unknown fields.
# `is_available` is a variant to distinguish an explicit null from a missing field.
_ENTRY_SCHEMA = """
    id string, datagouv_id string, title string, slug string, page_url string, created_at string,
    updated string, publisher struct<name: string>, sub_types array<string>, tags array<string>,
    covered_area string, legal_owners string,
    offers array<struct<identifiant_offre: bigint, nom_commercial: string>>,
    resources array<struct<
        id: bigint, is_available: variant, datagouv_id: string, title: string, type: string, format: string,
        updated: string, url: string, original_url: string, page_url: string,
        community_resource_publisher: string, features: array<string>, modes: array<string>,
        metadata: struct<start_date: string, end_date: string, stops_count: bigint>>>"""

_RESOURCE_FIELDS = (
    "id",
    "datagouv_id",
    "title",
    "type",
    "updated",
    "url",
    "original_url",
    "page_url",
    "community_resource_publisher",
    "features",
    "modes",
)

_LISTING_COLUMNS = (
    *LISTING_KEY,
    "id",
    "datagouv_id",
    "title",
    "slug",
    "page_url",
    "publisher.name AS publisher_name",
    *(f"resource.{name} AS resources_{name}" for name in _RESOURCE_FIELDS),
    "resource.metadata.*",
    "get(from_json(covered_area, 'array<struct<type: string>>'), 0).type AS categorie_geo",
    "coalesce(covered_area, '[]') AS covered_area",
    "array_contains(sub_types, 'school') IS TRUE AS is_scolaire",
    "array_contains(sub_types, 'seasonal') IS TRUE AS is_saisonnier",
    "array_contains(tags, 'agrégat_region') IS TRUE AS is_agregat",
    "coalesce(array_compact(offers.identifiant_offre), array()) AS offer_ids",
    "coalesce(filter(offers.nom_commercial, name -> name != ''), array()) AS offer_names",
    "legal_owners",
    "created_at",
    "updated",
    "string(run_date) AS resources_extract_date",
)


def parse_listings(entries: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return one row per available GTFS resource in each entry, with the entry's `passthrough_cols` appended.

    The transformation is stateless, so it also works on streaming DataFrames. Malformed JSON entries are skipped.
    """
    # `from_json` returns partial results for truncated documents, so validate the JSON separately.
    well_formed = entries.filter("json_array_length(concat('[', doc, ']')) = 1")
    # Wrap `from_json` in a generator so it runs once, however many filters and columns use its fields.
    entry = F.inline(
        F.array(F.from_json("doc", _ENTRY_SCHEMA, {"allowSingleQuotes": "false"}))
    )
    return (
        well_formed.select("*", entry)
        .selectExpr("*", "posexplode(resources) AS (resource_pos, resource)")
        .filter(
            "resource.is_available IS NULL OR try_cast(resource.is_available AS boolean)"
        )
        .filter(trim_space("resource.format").rlike(r"(?iu)^GTFS\z"))
        .selectExpr(*_LISTING_COLUMNS, *passthrough_cols)
        .withColumn("offer_names", F.transform("offer_names", trim_space))
    )


def catalog_resources(entries: DataFrame) -> DataFrame:
    """Deduplicate catalog entries and return one row per listing of an available GTFS resource."""
    return parse_listings(
        entries.selectExpr("catalog_pos", "run_date", "doc").distinct()
    )


def duplicate_resource_ids(resources: DataFrame) -> DataFrame:
    """Return the portal ids, including null, that appear in more than one listing."""
    return (
        resources.groupBy("resources_datagouv_id")
        .agg(
            *exprs(
                "count(*) AS n_listings",
                "sort_array(collect_set(resources_id)) AS resources_ids",
            )
        )
        .filter("n_listings > 1")
    )


def match_aggregates(
    resources: DataFrame, geo_ranks: Mapping[str, int] = GEO_RANKS
) -> DataFrame:
    """Match each listing to the first aggregate feed with a shared offer and an equal or higher geographic rank.

    Aggregates are first deduplicated to one row per offer and rank, so the join cannot fan out,
    however common an offer is.
    """
    ranks = ", ".join(map(str, sorted({*geo_ranks.values(), UNKNOWN_GEO_RANK})))
    offers = resources.withColumn(
        "geo_rank",
        F.coalesce(lookup(geo_ranks, "categorie_geo", "int"), F.lit(UNKNOWN_GEO_RANK)),
    ).selectExpr(
        *LISTING_KEY,
        "resources_id",
        "is_agregat",
        "geo_rank",
        "explode_outer(offer_ids) AS offer_id",
    )
    first_aggregates = (
        offers.filter("is_agregat")
        .withColumn(
            "geo_rank",
            F.expr(f"explode(filter(array({ranks}), covered -> covered <= geo_rank))"),
        )
        .groupBy("offer_id", "geo_rank")
        .agg(F.expr("min(struct(catalog_pos, resource_pos, resources_id)) AS winner"))
    )
    return (
        offers.join(first_aggregates, ["offer_id", "geo_rank"], "left")
        .groupBy(*LISTING_KEY, "resources_id")
        .agg(
            F.expr(
                "min(IF(is_agregat, NULL, winner)).resources_id AS agregat_resources_id"
            )
        )
    )


def preferred_sources(matches: DataFrame, status: DataFrame) -> DataFrame:
    """Select a successful feed for each `match_aggregates` row: its aggregate, else its own feed, else none."""
    successful = status.filter(f"result = '{SUCCESS}'")
    return (
        matches.join(
            successful.selectExpr("dataset_id AS own"),
            F.expr("own = string(resources_id)"),
            "left",
        )
        .join(
            successful.selectExpr("dataset_id AS whole"),
            F.expr("whole = string(agregat_resources_id)"),
            "left",
        )
        .selectExpr(
            *LISTING_KEY,
            "resources_id",
            "CASE WHEN whole IS NOT NULL THEN 'aggregate' WHEN own IS NOT NULL THEN 'own' ELSE 'none' END"
            " AS choice",
            "bigint(coalesce(whole, own)) AS source_resources_id",
        )
    )
