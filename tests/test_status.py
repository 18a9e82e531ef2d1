"""Tests for each feed status rule and for the network summary of valid feeds."""

import pytest

from tests.support import MONDAY
from tests.support.compare import collect_sorted_tuples
from tests.support.tables import make_zip, zip_feed
from tests.support.town import TOWN_FEED, download, town_feed_without
from transitloom.model import Feeds
from transitloom.operators.status import feed_status
from transitloom.operators.summary import network_summary
from transitloom.sources.archives import Archives, load_feeds
from transitloom.sources.tables import FEED_ARCHIVES_SCHEMA

OFF_PEAK_CALLS = "trip_id,arrival_time,stop_id\nt1,09:00:00,Q1\nt4,07:00:00,Q1\nt1,07:00:00,nowhere\n"

FEEDS = {
    "whole": (TOWN_FEED, "success"),
    "two files absent": (town_feed_without("trips", "stops"), "missing stops,trips"),
    "unreadable file": (
        TOWN_FEED | {"routes": "route_id,Route ID\n"},
        "missing routes",
    ),
    "id column absent": (town_feed_without("stop_times.stop_id"), "invalid schema"),
    "header alone": (TOWN_FEED | {"stops": "stop_id\n"}, "no stops"),
    "null stop ids": (TOWN_FEED | {"stops": "stop_id,stop_name\n,Gare\n"}, "no stops"),
    "calendar without end": (
        town_feed_without("calendar.end_date"),
        "processing error",
    ),
    "calendar without end or weekday": (
        town_feed_without("calendar.end_date", "calendar.monday"),
        "success",
    ),
    "empty calendar without end": (
        TOWN_FEED | {"calendar": "service_id,monday\n"},
        "success",
    ),
    "exceptions without date": (
        town_feed_without("calendar_dates.date"),
        "processing error",
    ),
    "exceptions without type": (
        town_feed_without("calendar_dates.exception_type"),
        "processing error",
    ),
    "other days' exceptions without type": (
        TOWN_FEED | {"calendar_dates": "service_id,date\nWK,20261027\n"},
        "success",
    ),
    "no calendars": (town_feed_without("calendar", "calendar_dates"), "no services"),
    "no calendars or positions": (
        town_feed_without("calendar", "calendar_dates", "stops.stop_lat"),
        "no services",
    ),
    "no service link": (town_feed_without("trips.service_id"), "processing error"),
    "no route type": (town_feed_without("routes.route_type"), "processing error"),
    "one route name": (town_feed_without("routes.route_short_name"), "success"),
    "no route name": (
        town_feed_without("routes.route_short_name", "routes.route_long_name"),
        "processing error",
    ),
    "no longitude": (town_feed_without("stops.stop_lon"), "processing error"),
    "no sequence, peak events": (
        town_feed_without("stop_times.stop_sequence"),
        "processing error",
    ),
    "no sequence, no peak event": (
        TOWN_FEED | {"stop_times": OFF_PEAK_CALLS},
        "success",
    ),
    "no station served": (TOWN_FEED | {"stop_times": "trip_id,stop_id\n"}, "success"),
}
# Add synthetic broken downloads to the zipped feeds.
ARCHIVES = {
    name: (zip_feed(feed), result) for name, (feed, result) in FEEDS.items()
} | {
    "empty download": (b"", "failed extract"),
    "web page": (b"<html>Not found</html>", "failed extract"),
    "nothing wanted": (make_zip({"readme.txt": "hello"}), "failed extract"),
    "nothing readable": (
        make_zip({"stops.txt": ""}),
        "missing stops,routes,trips,stop_times",
    ),
}


@pytest.fixture(scope="module")
def results(spark):
    rows = [download(name, content) for name, (content, _) in ARCHIVES.items()]
    feeds = load_feeds(
        Archives.from_table(spark.createDataFrame(rows, FEED_ARCHIVES_SCHEMA))
    )
    return dict(collect_sorted_tuples(feed_status(feeds, MONDAY)))


@pytest.mark.parametrize("name", ARCHIVES)
def test_feed_status(results, name):
    assert results[name] == ARCHIVES[name][1]


def test_summary_distinguishes_missing_from_empty_agency_column(make_feeds):
    feeds = {
        "1": TOWN_FEED | {"agency": "agency_name\nb\nB\nb\n"},
        "2": town_feed_without("calendar", "calendar_dates")
        | {"agency": "agency_name\n"},
        "3": town_feed_without("agency.agency_name", "calendar"),
        "invalid": town_feed_without("stops"),
    }
    assert collect_sorted_tuples(network_summary(make_feeds(feeds), MONDAY)) == [
        ("1", "B, b", "20250101", "20261231", False),
        ("2", "", None, None, True),
        ("3", None, "20261026", "20261026", False),
    ]


def test_ignores_rows_from_files_not_in_manifest(make_feeds):
    feeds = make_feeds({"no exceptions": TOWN_FEED, "no calendars": TOWN_FEED})
    manifest_df = feeds["files"].filter(
        "table_name NOT LIKE IF(dataset_id = 'no calendars', 'calendar%', 'calendar_dates')"
    )
    status_df = feed_status(
        Feeds(lambda table: manifest_df if table == "files" else feeds[table]), MONDAY
    )
    assert collect_sorted_tuples(status_df) == [
        ("no calendars", "no services"),
        ("no exceptions", "success"),
    ]
