"""Helpers for writing Parquet test tables, and a reference GTFS parser that uses only the standard library."""

import io
import re
import unicodedata
import zipfile
import zlib
from collections import defaultdict
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from transitloom.model import GTFS_COLUMNS, WEEKDAYS

_TEXT = pa.string()
_DATE = pa.date32()
_INSTANT = pa.timestamp("us", "UTC")
SCHEMAS = {
    "catalog_entries": {
        "catalog_pos": pa.int64(),
        "run_date": _DATE,
        "fetched_at": _INSTANT,
        "doc": _TEXT,
    },
    "feed_archives": {
        "dataset_id": _TEXT,
        "run_date": _DATE,
        "fetched_at": _INSTANT,
        "url": _TEXT,
        "content": pa.binary(),
    },
    "feed_files": {
        "dataset_id": _TEXT,
        "table_name": _TEXT,
        "column_names": pa.list_(_TEXT),
    },
    **{
        f"gtfs_{table}": dict.fromkeys(("dataset_id", *columns), _TEXT)
        for table, columns in GTFS_COLUMNS.items()
    },
}
SCHEMAS["gtfs_agency"]["row_no"] = pa.int64()


def write_rows(path: Path, table: str, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, pa.schema(SCHEMAS[table])), path)


def write_tables(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    for table in SCHEMAS:
        write_rows(data_dir / f"{table}.parquet", table, tables.get(table, []))
    return str(data_dir)


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def make_zip(
    members: dict[str, str | bytes], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for path, data in members.items():
            archive.writestr(zipfile.ZipInfo(path), data, compression)
    return buffer.getvalue()


def zip_feed(feed: dict[str, str]) -> bytes:
    return make_zip({f"{table}.txt": text for table, text in feed.items()})


def unzip_members(content: bytes) -> dict[str, tuple[str, bytes]]:
    """Return the path and bytes of each GTFS file in an archive, or an empty dict if the archive is corrupt."""
    gtfs_filenames = {f"{table}.txt" for table in (*GTFS_COLUMNS, "calendars")}
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        first_by_name = {
            entry.filename.split("/")[-1]: entry
            for entry in reversed(archive.infolist())
        }
        return {
            name: (entry.filename, archive.read(entry))
            for name, entry in first_by_name.items()
            if name in gtfs_filenames
        }
    except (zipfile.BadZipFile, zlib.error):
        return {}


def unzip_feed(content: bytes) -> dict[str, str]:
    """Return the CSV text of each parseable table in an archive."""
    csv_by_table = {
        name[:-4]: data.decode("utf-8-sig", "replace")
        for name, (_, data) in unzip_members(content).items()
    }
    readable_tables = {
        table: text for table, text in csv_by_table.items() if parse_file(text)
    }
    if misnamed_calendar := readable_tables.pop("calendars", None):
        readable_tables.setdefault("calendar", misnamed_calendar)
    return readable_tables


def _split_csv_records(text: str) -> list[list[str | None]]:
    records = []
    fields = []
    field = None
    in_quotes = False
    for position, char in enumerate(text if text.endswith("\n") else text + "\n"):
        if char == '"':
            in_quotes, field = not in_quotes, field or ""
        elif in_quotes or char not in ",\n":
            if in_quotes or text[position : position + 2] != "\r\n":
                field = (field or "") + char
        else:
            fields, field = [*fields, field], None
            if char == "\n":
                records.append(fields)
                fields = []
    return [record for record in records if record != [None]]


def parse_file(text: str) -> tuple[list[str], list[list[str | None]]] | None:
    """Parse CSV text into normalized column names and records. Return None for empty input or duplicate columns."""
    records = _split_csv_records(text)
    if not records:
        return None
    ascii_header = (
        unicodedata.normalize("NFKD", field or "").encode("ascii", "ignore").decode()
        for field in records[0]
    )
    columns = [
        re.sub("[^a-z0-9]+", "_", field.lower()).strip("_") or "col"
        for field in ascii_header
    ]
    if len(set(columns)) < len(columns):
        return None
    return columns, [
        (record + [None] * len(columns))[: len(columns)] for record in records[1:]
    ]


def unpack_feeds(feeds: dict[str, dict[str, str]]) -> dict[str, list[dict]]:
    """Convert feeds given as {dataset_id: {table: CSV text}} into rows for the `feed_files` and `gtfs_*` tables."""
    tables = defaultdict(list)
    for dataset_id, files in feeds.items():
        for table, text in files.items():
            columns, records = parse_file(text) or (None, [])
            tables["feed_files"].append(
                {"dataset_id": dataset_id, "table_name": table, "column_names": columns}
            )
            for row_no, record in enumerate(records):
                tables[f"gtfs_{table}"].append(
                    dict(zip(columns, record), dataset_id=dataset_id, row_no=row_no)
                )
    return tables


def operating_dates(feed: dict[str, list[dict]]) -> dict[str, set[str]]:
    """Return operating dates by service, omitting services with none. Assumes valid `calendar` and `calendar_dates` rows."""
    dates_by_service = defaultdict(set)
    for row in feed.get("calendar", []):
        start, end = (
            date.fromisoformat(row[column]).toordinal()
            for column in ("start_date", "end_date")
        )
        days = map(date.fromordinal, range(start, end + 1))
        dates_by_service[row["service_id"]] |= {
            f"{day:%Y%m%d}" for day in days if str(row[WEEKDAYS[day.weekday()]]) == "1"
        }
    for exception_type, apply_exception in (("1", set.add), ("2", set.discard)):
        for row in feed.get("calendar_dates", []):
            if str(row["exception_type"]) == exception_type:
                apply_exception(dates_by_service[row["service_id"]], row["date"])
    return {
        service_id: dates for service_id, dates in dates_by_service.items() if dates
    }
