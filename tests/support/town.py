"""A synthetic feed small enough to verify by hand, with helpers for building its catalog entries."""

import json
from datetime import UTC, date, datetime, time

from tests.support import MONDAY

TOWN_FEED = {
    "agency": "agency_id,agency_name,agency_lang\nA,Réseau Test ,fr-FR\n",
    "stops": """stop_id,stop_name,stop_lat,stop_lon,location_type,parent_station
SA:GARE,GARE DE SAINT-DENIS,48.9351,2.3451,1,
Q1,Quai 1,48.9352,2.3452,0,SA:GARE
Q2,Quai 2,48.9353,2.3453,0,SA:GARE
M1,avenue du parc 1,48.9401,2.3501,,
M2,Av. Parc 2,48.9403,2.3503,,""
X,Orphelin,48.9500,2.3600,0,GHOST
""",
    "routes": """route_id,agency_id,route_short_name,route_long_name,route_type
T,A,T1,tram centre,0
TB,A,T1,bus relais,3
B,A,,ligne verte,700
D,A,D,navette,3
""",
    "trips": """route_id,service_id,trip_id
T,WK,t1
T,WK,t2
T,ADD,t3
T,DEL,t4
TB,WK,tb1
B,WK,b1
B,WK,b2
B,OLD,b3
D,WK,d1
""",
    "stop_times": """trip_id,arrival_time,stop_id,stop_sequence,pickup_type,drop_off_type
t1,07:00:00,Q1,1,0,0
t1,09:00:00,M1,2,0,0
t2,8:59:59,Q1,1,,
t3,07:30:00,Q2,1,0,0
t4,07:45:00,Q1,1,0,0
tb1,07:10:00,Q1,1,0,0
b1,07:05:00,M1,1,0,0
b1,07:07:00,M2,2,0,2
b1,07:20:00,X,3,0,0
b2,08:05:00,M1,1,0,0
b3,08:10:00,M1,1,0,0
d1,07:15:00,M2,1,2,2
""",
    "calendar": """service_id,monday,tuesday,wednesday,thursday,friday,saturday,sunday,start_date,end_date
WK,1,1,1,1,1,0,0,20260101,20261026
DEL,1,1,1,1,1,0,0,20260101,20261231
OLD,1,1,1,1,1,1,1,20250101,20251231
""",
    "calendar_dates": "service_id,date,exception_type\nADD,20261026,1\nDEL,20261026,2\n",
}
N_RECORDS = sum(text.count("\n") - 1 for text in TOWN_FEED.values())


def town_feed_without(*exclusions: str) -> dict[str, str]:
    """Return a copy of the feed with the given tables ("stops") dropped and columns ("stops.stop_lat") hidden by renaming."""
    feed = dict(TOWN_FEED)
    for exclusion in exclusions:
        table, _, column = exclusion.partition(".")
        if column:
            feed[table] = feed[table].replace(column, f"former_{column}", 1)
        else:
            del feed[table]
    return feed


def utc_datetime(hour: int, minute: int = 0, day: date = MONDAY) -> datetime:
    return datetime.combine(day, time(hour, minute), UTC)


def make_catalog_entry(
    position: int, *resources: dict, day: date = MONDAY, **fields
) -> dict:
    doc = fields | {
        "resources": [{"format": "GTFS"} | resource for resource in resources]
    }
    return {
        "catalog_pos": position,
        "run_date": day,
        "fetched_at": utc_datetime(3, day=day),
        "doc": json.dumps(doc),
    }


def download(
    dataset_id: str,
    content: bytes,
    day: date = MONDAY,
    url: str | None = None,
    hour: int = 4,
) -> dict:
    return {
        "dataset_id": dataset_id,
        "run_date": day,
        "fetched_at": utc_datetime(hour, day=day),
        "url": url,
        "content": content,
    }
