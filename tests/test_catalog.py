"""Tests for catalog page parsing, CSV round trips and the versioned catalog history."""

import json
from datetime import timedelta
from itertools import product

import pytest

from tests.support import MONDAY
from tests.support.compare import collect_sorted_tuples
from tests.support.town import make_catalog_entry
from transitloom.operators.catalog import catalog_resources, match_aggregates
from transitloom.plans.catalog_history import CatalogHistory
from transitloom.sources.csv_files import read_csv, write_csv
from transitloom.sources.fetch import UrlOpener
from transitloom.sources.portal import open_catalog
from transitloom.sources.tables import CATALOG_ENTRIES_SCHEMA


@pytest.fixture
def catalog(spark):
    return lambda *entries: catalog_resources(
        spark.createDataFrame(entries, CATALOG_ENTRIES_SCHEMA)
    )


def test_keeps_resource_if_availability_is_missing_and_drops_it_if_null(catalog):
    resources = [
        {"id": 1},
        {"id": 2, "is_available": None},
        {"id": 3, "is_available": False},
        {"id": 4, "format": "x"},
    ]
    resources_df = catalog(
        make_catalog_entry(
            0, *resources, {"id": 5, "is_available": True, "format": " gtfs "}
        )
    )
    assert collect_sorted_tuples(resources_df, "resource_pos", "resources_id") == [
        (0, 1),
        (4, 5),
    ]


def test_aggregates_match_on_exact_offer_id_and_area_level(catalog):
    def make_entry(
        position: int, area_type: str, offers: list[int], *tags: str
    ) -> dict:
        offers = [{"identifiant_offre": offer} for offer in offers]
        return make_catalog_entry(
            position,
            {"id": position},
            covered_area=[{"type": area_type}],
            offers=offers,
            tags=tags,
        )

    resources_df = catalog(
        make_entry(1, "region", [21, 34], "agrégat_region"),
        make_entry(2, "unheard of", [34], "agrégat_region"),
        make_entry(3, "commune", [12]),
        make_entry(4, "region", [34, 34]),
        make_entry(5, "pays", [21, 34]),
        make_entry(6, "pays", [21]),
    )
    matches = collect_sorted_tuples(
        match_aggregates(resources_df), "resources_id", "agregat_resources_id"
    )
    assert matches == [(1, None), (2, None), (3, None), (4, 1), (5, 2), (6, None)]


def test_pages_are_read_in_listing_order(spark, tmp_path):
    def make_page(*ids: int) -> str:
        return json.dumps(
            [
                {"title": "é", "resources": [{"id": id_, "format": "GTFS"}]}
                for id_ in ids
            ],
            indent=1,
        )

    (tmp_path / "page 2.json").write_text(make_page(5))
    (tmp_path / "page 1.json").write_text(make_page(9, 7))
    # Simulate a truncated response.
    (tmp_path / "page 3.json").write_text(make_page(1, 2)[:-20])
    resources_df = catalog_resources(
        open_catalog(spark, str(tmp_path), MONDAY)
    ).orderBy("catalog_pos")
    assert [(row.resources_id, row.title) for row in resources_df.collect()] == [
        (9, "é"),
        (7, "é"),
        (5, "é"),
    ]

    file_url_opener = UrlOpener(schemes=("file",))
    assert (
        open_catalog(
            spark, (tmp_path / "page 1.json").as_uri(), MONDAY, file_url_opener
        ).count()
        == 2
    )
    assert (
        open_catalog(
            spark, (tmp_path / "absent.json").as_uri(), MONDAY, file_url_opener
        )
        is None
    )
    assert open_catalog(spark, str(tmp_path / "absent.json"), MONDAY) is None


def test_csv_round_trip_is_lossless(spark, tmp_path):
    tokens = ["", " ", '"', ",", "\\", "\n", "\r", "\t", "é", "#"]
    texts = [None, *sorted({"".join(parts) for parts in product(tokens, repeat=3)})]
    schema = "first string, number long, last string"
    df = spark.createDataFrame(
        [(text, len(text) if text else None, text) for text in texts], schema
    )
    write_csv(df, str(tmp_path / "rows.csv"))
    assert collect_sorted_tuples(
        read_csv(spark, str(tmp_path / "rows.csv"), schema)
    ) == collect_sorted_tuples(df)


def test_history_closes_and_reopens_versions(spark, catalog, tmp_path):
    days = [MONDAY + timedelta(weeks=week) for week in range(4)]
    snapshots = [{1: "a", 2: "x"}, {1: "a", 2: None}, {}, {1: "a"}]
    history = CatalogHistory(spark, str(tmp_path))
    for day, titles in zip(days, snapshots):
        snapshot_df = catalog(
            make_catalog_entry(
                0,
                *({"id": id_, "title": title} for id_, title in titles.items()),
                day=day
            )
        )
        history.merge(snapshot_df, day)
        history.merge(snapshot_df, day)
    assert collect_sorted_tuples(
        history.read(),
        "resources_id",
        "version",
        "valid_from",
        "valid_to",
        "resources_title",
    ) == [
        (1, 1, days[0], days[2], "a"),
        (1, 2, days[3], None, "a"),
        (2, 1, days[0], days[1], "x"),
        (2, 2, days[1], days[2], None),
    ]
    with pytest.raises(ValueError, match="older"):
        history.merge(snapshot_df, MONDAY + timedelta(days=1))
