"""Generate small synthetic test tables with frequent key conflicts, nulls and malformed values."""

import json
from collections import defaultdict
from datetime import UTC, datetime, time, timedelta
from random import Random

from tests.support import MONDAY
from transitloom.model import GTFS_COLUMNS, WEEKDAYS

# Stop "2_A" in feed "1" and stop "A" in feed "1_2" have colliding global ids; "07" must not match resource 7.
_FEED_IDS = (
    "1",
    "1_2",
    "2",
    "3",
    "4",
    "5",
    "6",
    "07",
    "8",
    "9",
    "10",
    "11",
    "12",
    "é x",
)
_STOP_IDS = (
    "A",
    "2_A",
    "B",
    "C",
    "D",
    "E",
    "F",
    "G",
    "H",
    "a",
    " A",
    "",
    "zone:(1)",
    "SA:Défense",
)
_ROUTE_IDS = ("R", "2_R", "S", "T", "L:")
_SERVICE_IDS = ("WK", "SAT", "ADD", "")
_STOP_NAMES = (
    "Gare de Saint-Étienne",
    "GARE ST ETIENNE",
    "Gare St Etiene",
    "avenue du Château 2",
    " Hôtel de Ville\t",
    "Terminus A",
    "Cœur_de Ville",
    "Les Conﬁns",
    "Плёс",
    "l'église\nnord",
    "Mairie",
    "Stade",
    "Port",
    "",
    None,
)
# Typical locations, both sides of the antimeridian, the north pole, and the origin.
_COORDINATES = (
    (48.8566, 2.3522),
    (48.8566, 2.3522),
    (-16.5, 179.999),
    (-16.5, -179.999),
    (89.998, 40),
    (0, 0),
)
_EDGE_CASE_NUMBERS = (
    None,
    "",
    "  ",
    "n/a",
    "4,5",
    "NaN",
    "inf",
    "1e999",
    "200",
    "0",
    "-0.0",
)


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = Random(seed)
    tables = defaultdict(list)
    for dataset_id in _FEED_IDS:
        # Feeds with the same derived seed start from the same network, then are corrupted independently.
        for table, rows in _generate_feed(Random(f"{seed}:{rng.randrange(6)}")).items():
            _append_gtfs_rows(rng, tables, dataset_id, table, rows)
    for weeks_ago in (3, 2, 1, 0):
        _append_portal_snapshot(rng, tables, MONDAY - timedelta(weeks=weeks_ago))
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _append_gtfs_rows(
    rng: Random, tables: dict, dataset_id: str, table: str, rows: list[dict]
) -> None:
    header = [name for name in GTFS_COLUMNS[table] if rng.random() > 0.025]
    if rng.random() > 0.02:
        readable = rng.random() > 0.02
        entry = {
            "dataset_id": dataset_id,
            "table_name": table,
            "column_names": header if readable else None,
        }
        tables["feed_files"].append(entry)
    rows_with_duplicates = rows + rng.sample(rows, len(rows) // 5)
    for row_no, row in enumerate(rows_with_duplicates):
        fields = {name: row.get(name) for name in header if rng.random() > 0.02}
        tables[f"gtfs_{table}"].append(
            fields | {"dataset_id": dataset_id, "row_no": 3 * row_no}
        )


def _generate_feed(rng: Random) -> dict[str, list[dict]]:
    choice = rng.choice
    trips = [
        {
            "trip_id": f"t{rng.randrange(30)}",
            "route_id": choice((*_ROUTE_IDS, "ghost")),
            "service_id": choice(("WK", "WK", "WK", *_SERVICE_IDS)),
            "direction_id": choice(("0", "0", "1", None)),
        }
        for _ in range(30)
    ]
    return {
        "agency": [
            {
                "agency_id": choice(("A", "B", "")),
                "agency_name": choice(("Réseau", "Réseau ", "cars, locaux", None)),
                "agency_lang": choice(("fr", "fr-FR", "fr-fr,fr-FR", "", None)),
            }
            for _ in range(rng.randrange(4))
        ],
        "stops": [
            _generate_stop(rng, stop_id)
            for stop_id in (*_STOP_IDS, *rng.sample(_STOP_IDS, 2))
        ],
        "routes": [
            {
                "route_id": route_id,
                "agency_id": choice(("A", "A", "B", "", None)),
                "route_short_name": choice(("1", "1", "2", "3", "", None)),
                "route_long_name": choice(("ligne d'ÉTÉ 2e", " navette ", "", None)),
                "route_type": choice(
                    ("3", "3", " 700 ", "0", "2", "109", "401", "4", "03", None)
                ),
            }
            for route_id in (*_ROUTE_IDS, choice(_ROUTE_IDS))
        ],
        "trips": trips,
        "stop_times": [
            stop_time for trip in trips for stop_time in _generate_stop_times(rng, trip)
        ],
        "calendar": [
            {"service_id": service_id, "start_date": start, "end_date": end}
            | {weekday: choice("1110") for weekday in WEEKDAYS[1:]}
            | {"monday": "1"}
            for service_id, start, end in (
                (
                    "WK",
                    "20260901",
                    choice(("20261026", "20261030", "20991231", "20261231 ")),
                ),
                ("SAT", choice(("2026-09-01", "20260230", "20270101")), "20261219"),
                ("", "20261027", "20270105"),
            )
        ],
        "calendar_dates": [
            {
                "service_id": choice(_SERVICE_IDS[1:]),
                "date": choice(
                    (
                        "20261026",
                        "20261026",
                        "20261028",
                        "20261131",
                        " 20261029",
                        "20250101",
                    )
                ),
                "exception_type": choice("1123"),
            }
            for _ in range(rng.randrange(6))
        ],
    }


def _generate_stop(rng: Random, stop_id: str) -> dict:
    latitude, longitude = (
        (
            rng.choice(_EDGE_CASE_NUMBERS)
            if rng.random() < 0.06
            else f"{centre + rng.randint(-2, 2) * 0.00049:.5f} "
        )
        for centre in rng.choice(_COORDINATES)
    )
    return {
        "stop_id": stop_id,
        "stop_name": rng.choice(_STOP_NAMES),
        "stop_lat": latitude,
        "stop_lon": longitude,
        "location_type": rng.choice(("0", "1", "", None)),
        "parent_station": (
            rng.choice((*_STOP_IDS, "ghost"))
            if rng.random() < 0.35
            else rng.choice(("", None))
        ),
        "stop_desc": rng.choice(("note", None)),
    }


def _generate_stop_times(rng: Random, trip: dict) -> list[dict]:
    def format_noisy_time(seconds: int) -> str | None:
        if rng.random() < 0.12:
            return rng.choice(
                (None, "", "7h30", "08:75:00", "8", " 7:05:00 ", "31:00:00")
            )
        return f"{seconds // 3600:02}:{seconds // 60 % 60:02}:{seconds % 60:02}"

    stop_ids = Random(trip["route_id"]).choices((*_STOP_IDS, "ghost"), k=8)[
        : rng.choice((1, 4, 8, 8))
    ]
    arrival_s = rng.randrange(6 * 3600, 9 * 3600, 300)
    stop_times = []
    for seq, stop_id in enumerate(stop_ids):
        arrival_s += rng.choice((0, 120, 120, 300, 300, 421, -60))
        is_untimed = rng.random() < 0.1
        stop_times.append(
            {
                "trip_id": trip["trip_id"],
                "stop_id": stop_id,
                "stop_sequence": (
                    rng.choice(("", "-1", "2.0", " 05 "))
                    if rng.random() < 0.06
                    else str(5 * seq)
                ),
                "arrival_time": None if is_untimed else format_noisy_time(arrival_s),
                "departure_time": (
                    None
                    if is_untimed
                    else format_noisy_time(
                        arrival_s + rng.choice((0, 0, 0, 30, 30, -30))
                    )
                ),
                "pickup_type": rng.choice(("0", "1", "", None)),
                "drop_off_type": (
                    "2"
                    if trip["route_id"] == "T"
                    else rng.choice(("0", "1", "2", None))
                ),
            }
        )
    return stop_times


def _append_portal_snapshot(rng: Random, tables: dict, run_date) -> None:
    def generate_timestamp() -> datetime:
        return datetime.combine(run_date, time(), UTC) + timedelta(
            minutes=rng.randrange(0, 600, 30)
        )

    for _ in range(14):
        doc = json.dumps(_generate_catalog_entry(rng), ensure_ascii=rng.random() < 0.5)
        entry = {
            "catalog_pos": len(tables["catalog_entries"]),
            "run_date": run_date,
            "fetched_at": generate_timestamp(),
        }
        entry["doc"] = (
            rng.choice((doc[:-1], doc + "}", f"[{doc}]", "null"))
            if rng.random() < 0.15
            else doc
        )
        tables["catalog_entries"] += [entry] * rng.choice((1, 1, 2))
    for dataset_id in rng.sample(_FEED_IDS, 9):
        download = {
            "dataset_id": dataset_id,
            "run_date": run_date,
            "fetched_at": generate_timestamp(),
            "url": _generate_url(rng),
        }
        download["content"] = rng.choice(
            (b"", b"P", b"<html>", b"PK" + dataset_id.encode())
        )
        tables["feed_archives"] += [download] * rng.choice((1, 1, 2))


def _generate_url(rng: Random) -> str | None:
    return rng.choice((None, *(f"https://portal.example/{i}" for i in range(12))))


def _generate_catalog_entry(rng: Random) -> dict:
    choice = rng.choice

    def drop_or_null_fields(fields: dict) -> dict:
        sampled_fields = {
            name: value for name, value in fields.items() if rng.random() > 0.07
        }
        return {
            name: value if rng.random() > 0.07 else None
            for name, value in sampled_fields.items()
        }

    def generate_resource() -> dict:
        metadata = {
            "start_date": choice(("2026-09-01", "2026-02-30")),
            "end_date": "2026-12-19",
            "stops_count": 14,
        }
        return {
            "id": rng.randrange(1, 14),
            "is_available": rng.random() > 0.1,
            "format": choice(("GTFS", "GTFS", " gtfs\t", "gtfs-rt")),
            "datagouv_id": choice(("a", "A", "a ", "b")),
            "title": choice(("Horaires", "Horaires", "")),
            "url": _generate_url(rng),
            "original_url": _generate_url(rng),
            "features": choice(([], ["tarifs", None, "à, la demande"])),
            "modes": ["bus"],
            "metadata": drop_or_null_fields(metadata),
        }

    offers = [
        {
            "identifiant_offre": choice((1, 12, 21, 2**40)),
            "nom_commercial": choice((" Bus ", " ", "")),
        }
        for _ in "12"
    ]
    areas = [
        {"type": choice(("commune", "epci", "region", "pays", "Region")), "code": None}
        for _ in "12"
    ]
    return drop_or_null_fields(
        {
            "id": str(rng.random()),
            "title": choice(('Réseau "Nord", été\r\nsuite\\', " padded ", "", "#1")),
            "slug": choice(("nord", "sud")),
            "publisher": drop_or_null_fields({"name": "Communauté"}),
            "sub_types": rng.sample(["school", "seasonal", "School"], 2),
            "tags": choice((["agrégat_region"], ["agregat_region"], [])),
            "covered_area": [
                drop_or_null_fields(area) for area in areas[: rng.randrange(3)]
            ],
            "legal_owners": choice(
                ({"name": "é"}, [{"name": "x", "code": None}, {"name": "y"}], [])
            ),
            "offers": [
                drop_or_null_fields(offer) for offer in offers[: rng.randrange(3)]
            ],
            "resources": [
                drop_or_null_fields(generate_resource())
                for _ in range(rng.randrange(1, 4))
            ],
        }
    )
