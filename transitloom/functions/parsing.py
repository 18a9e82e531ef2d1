"""Parse numbers, times and dates from raw strings. Malformed values become null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from transitloom.functions.columns import ColumnOrName
from transitloom.functions.text import trim_space

GTFS_DATE = "yyyyMMdd"
ISO_DATE = "yyyy-MM-dd"

_DECIMAL_PATTERN = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"
_TIME_PATTERN = r"^ *[0-9]{1,3}:[0-5][0-9]:[0-5][0-9] *\z"


def finite_number(name: str) -> Column:
    """Parse a finite double, allowing surrounding whitespace. A plain cast would accept "NaN", "1e999" and "4d"."""
    cast_expr = f"try_cast(regexp_substr({name}, r'{_DECIMAL_PATTERN}') AS double)"
    return F.expr(f"nullif(nullif({cast_expr}, double('inf')), double('-inf'))")


def clock_seconds(name: str) -> Column:
    """Parse "H:MM:SS" into seconds since the start of the service day. Hours exceed 23 for trips after midnight."""
    return F.expr(f"""CASE WHEN {name} RLIKE r'{_TIME_PATTERN}' THEN
              3600 * int(substring_index({name}, ':', 1))
              + 60 * int(substring(rtrim({name}), -5, 2))
              + int(substring_index({name}, ':', -1))
            END""")


def format_gtfs_time(seconds: str) -> Column:
    """Format seconds since the start of the service day as "HH:MM:SS", preserving nulls."""
    format_expr = f"format_string('%02d:%02d:%02d', {seconds} DIV 3600, {seconds} DIV 60 % 60, {seconds} % 60)"
    return F.expr(f"IF({seconds} IS NULL, NULL, {format_expr})")


def clock_hour(name: str) -> Column:
    """Parse the hour before the first colon without validating the rest. Hours above 23 are not wrapped."""
    return F.expr(f"try_cast(nullif(substring_index({name}, ':', 1), '') AS int)")


def hour_of_day(seconds: str) -> Column:
    """Convert seconds since the start of the service day to a wall-clock hour from 0 to 23."""
    return F.expr(f"int({seconds} DIV 3600 % 24)")


def real_date(text: ColumnOrName, pattern: str = GTFS_DATE) -> Column:
    """Parse a valid calendar date that, after trimming, exactly matches a numeric date pattern."""
    trimmed = trim_space(text)
    date_regex = "".join("[0-9]" if char.isalpha() else char for char in pattern)
    return F.try_to_date(
        F.when(trimmed.rlike(rf"^(?!0000){date_regex}\z"), trimmed), pattern
    )
