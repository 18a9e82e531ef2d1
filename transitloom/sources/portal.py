"""Readers for the portal's raw catalog responses: JSON arrays with one object per dataset.

Each response is streamed inside a task and parsed one element at a time, so arrays can be of any length.
"""

import io
import json
import logging
import re
from collections.abc import Iterator, Sequence
from contextlib import suppress
from datetime import date
from typing import NamedTuple, TextIO
from urllib.parse import urlsplit

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from transitloom.scratch import scratch_folder, store
from transitloom.sources import filesystem
from transitloom.sources.fetch import UrlOpener, DownloadError
from transitloom.sources.tasks import map_partition_rows

CHUNK_CHARS = 1 << 20

_WHITESPACE_PATTERN = r"[ \t\n\r]*+"
_OPENING, _COMMA, _CLOSING = (
    re.compile(_WHITESPACE_PATTERN + re.escape(token) + _WHITESPACE_PATTERN)
    for token in "[,]"
)

log = logging.getLogger(__name__)


class CatalogResponses(NamedTuple):
    """Catalog `entries` from valid responses, and the `file_name` and `error` of each `unreadable` response."""

    entries: DataFrame
    unreadable: DataFrame


def read_saved_responses(spark: SparkSession, folder: str) -> CatalogResponses:
    """Read every `<yyyy-MM-dd>.json` in a folder as that date's catalog. `catalog_pos` starts at 0 in each file."""
    uri = filesystem.arrow_uri(spark, folder)
    dated_files = []
    for file in _list_visible_files(uri):
        with suppress(ValueError):
            dated_files.append(
                (file.path, date.fromisoformat(file.base_name.removesuffix(".json")), 0)
            )
    return _read_responses(spark, uri, dated_files)


def read_catalog_pages(spark: SparkSession, path: str, run_date: date) -> DataFrame:
    """Read catalog entries from a saved response, or from a folder of pages whose names sort in listing order.

    Files that don't contain exactly one JSON array are skipped. `catalog_pos` increases in listing
    order and is the tiebreaker between aggregates and between URLs.
    """
    uri = filesystem.arrow_uri(spark, path)
    pages = [
        (file.path, run_date, page_index << 32)
        for page_index, file in enumerate(_list_visible_files(uri))
    ]
    return _read_responses(spark, uri, pages).entries


def open_catalog(
    spark: SparkSession, location: str, run_date: date, opener: UrlOpener = UrlOpener()
) -> DataFrame | None:
    """Load catalog entries from a URL or path. Returns None if unavailable, since a run can proceed without them."""
    try:
        if urlsplit(location).scheme not in opener.schemes:
            return read_catalog_pages(spark, location, run_date)
        download_path = f"{scratch_folder(spark, 'catalog')}/datasets.json"
        filesystem.write_bytes(spark, download_path, opener.download(location))
        return read_catalog_pages(spark, download_path, run_date)
    except (DownloadError, OSError) as error:
        log.error("The catalog at %s could not be opened: %s", location, error)
        return None


def iter_json_array_elements(text: TextIO) -> Iterator[str]:
    """Yield each JSON array element's raw text, then raise `ValueError` unless the input was exactly one complete array."""
    decoder = json.JSONDecoder(parse_int=str, strict=False)
    buffer, offset, delimiter = "", 0, _OPENING
    while chunk := text.read(max(CHUNK_CHARS, len(buffer) - offset)):
        buffer, offset = buffer[offset:] + chunk, 0
        while delimiter_match := delimiter.match(buffer, offset):
            try:
                _, end = decoder.raw_decode(buffer, delimiter_match.end())
            except (ValueError, RecursionError):
                break
            if not (_COMMA.match(buffer, end) or _CLOSING.match(buffer, end)):
                break
            yield buffer[delimiter_match.end() : end]
            offset, delimiter = end, _COMMA
    if delimiter is _OPENING and (opening_match := _OPENING.match(buffer)):
        offset, delimiter = opening_match.end(), _COMMA
    if delimiter is _OPENING or not _CLOSING.fullmatch(buffer, offset):
        raise ValueError("not a complete JSON array")


def _list_visible_files(uri: str) -> list[fs.FileInfo]:
    arrow_fs, path = fs.FileSystem.from_uri(uri)
    if (file_info := arrow_fs.get_file_info(path)).is_file:
        return [file_info]
    visible = (
        entry
        for entry in arrow_fs.get_file_info(fs.FileSelector(path))
        if entry.base_name[0] not in "._"
    )
    return sorted(
        (entry for entry in visible if entry.is_file), key=lambda entry: entry.base_name
    )


def _read_responses(
    spark: SparkSession, uri: str, files: Sequence[tuple[str, date, int]]
) -> CatalogResponses:
    def read_partition(responses: Iterator[dict]) -> Iterator[dict]:
        arrow_fs, _ = fs.FileSystem.from_uri(uri)
        for response in responses:
            with io.TextIOWrapper(
                arrow_fs.open_input_stream(response["path"]), "utf-8-sig", "replace", ""
            ) as stream:
                try:
                    for position, doc in enumerate(
                        iter_json_array_elements(stream), response["catalog_pos"]
                    ):
                        yield response | {"catalog_pos": position, "doc": doc}
                except ValueError as error:
                    yield response | {"error": str(error)}

    schema = "path string, run_date date, catalog_pos bigint"
    parsed = store(
        map_partition_rows(
            spark.createDataFrame(files, schema),
            read_partition,
            f"{schema}, doc string, error string",
        )
    )
    failures = store(parsed.filter("error IS NOT NULL").select("path", "error"))
    for failure in failures.toLocalIterator():
        log.warning(
            "The catalog response %s is left out: %s.", failure.path, failure.error
        )
    entries = parsed.filter("startswith(doc, '{')").join(failures, "path", "left_anti")
    return CatalogResponses(
        entries.select("catalog_pos", "run_date", "doc"),
        failures.selectExpr("substring_index(path, '/', -1) AS file_name", "error"),
    )
