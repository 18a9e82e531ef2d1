"""Transport mode labels and their order of precedence."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from transitloom.functions.columns import ColumnOrName, lookup
from transitloom.functions.text import trim_space

RAIL_MODE = "train"
OTHER_MODE = "autres"
UNKNOWN_MODE = "non renseigné"
ON_DEMAND_SUFFIX = " TAD"

# Basic and extended GTFS route type codes for each mode label.
MODE_CODES = {
    "bus": (3, 11, *range(200, 210), *range(700, 717), 800),
    "tramway": (0, 5, *range(900, 907)),
    "métro": (1, *range(400, 406)),
    RAIL_MODE: (2, *range(100, 118)),
    OTHER_MODE: (
        4,
        6,
        7,
        12,
        1000,
        1100,
        1200,
        *range(1300, 1308),
        1400,
        *range(1500, 1508),
        *range(1700, 1703),
    ),
}

# Label precedence for routes that share a public name. Lower ranks take priority.
MODE_RANKS = {"train": 1, "métro": 2, "tramway": 3, "bus": 4, "bus TAD": 4}
LAST_RANK = 999


def route_mode(
    route_type: ColumnOrName, mode_codes: Mapping[str, Iterable[int]] = MODE_CODES
) -> Column:
    """Map a route type to its mode label. Codes are compared as trimmed strings, so "03" and "3.0" are unknown."""
    label_by_code = {
        str(code): label for label, codes in mode_codes.items() for code in codes
    }
    return F.coalesce(
        lookup(label_by_code, trim_space(route_type)), F.lit(UNKNOWN_MODE)
    )


def service_label(mode: ColumnOrName, is_on_demand: Column) -> Column:
    """Return the mode label, with a suffix if the line runs entirely on demand."""
    return F.concat_ws("", mode, F.when(is_on_demand, ON_DEMAND_SUFFIX))


def mode_priority(label: ColumnOrName, ranks: Mapping[str, int] = MODE_RANKS) -> Column:
    """Return the rank of a service label. Unlisted labels, including "train TAD", rank last."""
    return F.coalesce(lookup(ranks, label, "int"), F.lit(LAST_RANK))


def published_route_type(route_type: ColumnOrName) -> Column:
    """Return the trimmed route type, or the extended code for "miscellaneous service" if it is unknown."""
    return F.when(route_mode(route_type) == UNKNOWN_MODE, "1700").otherwise(
        trim_space(route_type)
    )
