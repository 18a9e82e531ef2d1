"""Zip member decompression and CSV record splitting, for which Spark has no built-in support.

This code runs inside tasks and streams its input, so memory use doesn't grow with archive size. Splitting
records into cells is left to Spark; see `transitloom.sources.archives`.
"""

import io
import lzma
import re
import zipfile
import zlib
from collections.abc import Callable, Collection, Generator, Iterator, Mapping
from contextlib import closing, contextmanager
from functools import cache, partial
from itertools import chain
from typing import BinaryIO, TextIO

from transitloom.model import normalize_header

# Matches one cell and its trailing comma. A quote is special only at the start of a cell.
CELL_PATTERN = r'((?:"(?:[^"]++|"")*+")?+[^,]*+),'

# A common misspelling, used as a fallback when the correctly named file is missing or unreadable.
FILE_ALIASES = {"calendar": ("calendars.txt",)}

BLOCK_SIZE = 1 << 20

_CLOSED_CELL = r'(?:"(?:[^"]++|"")*+"|(?!"))[^,]*+'
_CLOSED_LINE = re.compile(rf"{_CLOSED_CELL}(?:,{_CLOSED_CELL})*+")
_CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    ValueError,
    OverflowError,
    RuntimeError,
)

# Maps each file path to a function that opens the file.
Members = Mapping[str, Callable[[], BinaryIO]]


class ExtractionFailed(Exception):
    """The archive is corrupt or contains none of the requested files."""


def file_names(table: str) -> tuple[str, ...]:
    """Return the candidate file names for a table, in order of preference."""
    return (f"{table}.txt", *FILE_ALIASES.get(table, ()))


def file_name(path: str) -> str:
    """Return the base name of a slash-separated path."""
    return path.rpartition("/")[2]


class ArchiveExtractor:
    """Expose the first member with each file name in `include_names` (all names if None), at any depth.

    Members are validated as they are read, so `ExtractionFailed` can be raised on any read as well as on open.
    """

    def __init__(self, source: BinaryIO, include_names: Collection[str] | None):
        with _wrap_extraction_errors(_CORRUPT_ARCHIVE_ERRORS):
            archive = zipfile.ZipFile(source)
        entries_by_name = {}
        for entry in archive.infolist():
            if (name := file_name(entry.filename)) and (
                include_names is None or name in include_names
            ):
                entries_by_name.setdefault(name, entry)
        if not entries_by_name:
            raise ExtractionFailed("no wanted file")
        self._checked: set[str] = set()
        self.members: Members = {
            entry.filename: partial(_MemberReader, archive, entry, self._checked)
            for entry in entries_by_name.values()
        }

    def check_the_rest(self) -> None:
        """Verify the checksums of members that haven't been fully read yet by reading them to EOF."""
        for path in sorted(self.members.keys() - self._checked):
            with self.members[path]() as stream:
                while stream.read(BLOCK_SIZE):
                    pass


class _MemberReader(io.BufferedIOBase):
    """A member's byte stream. Adds its path to `verified_paths` at EOF, where the checksum is verified."""

    def __init__(
        self, archive: zipfile.ZipFile, entry: zipfile.ZipInfo, verified_paths: set[str]
    ):
        if not 0 <= entry.header_offset < archive.start_dir:
            raise ExtractionFailed(f"{entry.filename} lies outside the archive")
        # Only bzip2 raises OSError for corrupt data. Otherwise it means a storage failure, and Spark should retry the task.
        self._damage = (
            (*_CORRUPT_ARCHIVE_ERRORS, OSError)
            if entry.compress_type == zipfile.ZIP_BZIP2
            else _CORRUPT_ARCHIVE_ERRORS
        )
        self._path = entry.filename
        self._checked = verified_paths
        with _wrap_extraction_errors(self._damage):
            self._unpacked = archive.open(entry)

    def readable(self) -> bool:
        return True

    def read(self, size: int | None = -1) -> bytes:
        with _wrap_extraction_errors(self._damage):
            data = self._unpacked.read(size)
        if size and not data:
            self._checked.add(self._path)
        return data

    read1 = read


@contextmanager
def _wrap_extraction_errors(error_types: tuple[type[Exception], ...]) -> Iterator[None]:
    try:
        yield
    except error_types as error:
        raise ExtractionFailed(str(error)) from error


def record_blocks(open_text: Callable[[], TextIO]) -> Iterator[list[str]]:
    """Yield a file's records in blocks of about `BLOCK_SIZE` characters, without record terminators or blank lines.

    A quoted cell may span any number of lines. An opening quote is treated as a literal only if it is still unclosed
    at EOF. Once a cell exceeds the block size, a second pass checks for a closing quote without buffering the text.
    """

    @cache
    def find_last_closing_quote_line() -> int:
        with open_text() as scan_stream:
            return max(
                (
                    line_no
                    for line_no, line in enumerate(scan_stream)
                    if _closes_quote(line)
                ),
                default=0,
            )

    n_lines = 0

    def merge_multiline_records(
        lines: Iterator[str], remaining_lines: Iterator[str]
    ) -> Iterator[str]:
        nonlocal n_lines
        for line in lines:
            record_lines, size = [line], len(line)
            in_quotes = '"' in line and not _CLOSED_LINE.fullmatch(line)
            while in_quotes and (
                size < BLOCK_SIZE or n_lines < find_last_closing_quote_line()
            ):
                if not (next_line := next(lines, "") or next(remaining_lines, "")):
                    break
                record_lines.append(next_line)
                size, in_quotes = size + len(next_line), not _closes_quote(next_line)
            n_lines += len(record_lines)
            yield from record_lines if in_quotes else ["".join(record_lines)]

    with open_text() as stream:
        while chunk := stream.read(BLOCK_SIZE) + stream.readline():
            if '"' in chunk:
                raw_records = merge_multiline_records(io.StringIO(chunk), stream)
                records = (
                    (
                        record[:-2]
                        if record.endswith("\r\n")
                        else record.removesuffix("\n")
                    )
                    for record in raw_records
                )
            else:
                records = chunk.replace("\r\n", "\n").split("\n")
                n_lines += len(records) - 1
            if block := list(filter(None, records)):
                yield block


def _closes_quote(line: str) -> bool:
    return '"' in line and bool(_CLOSED_LINE.fullmatch('"' + line))


def read_file(
    open_file: Callable[[], BinaryIO], table: str, name: str
) -> Generator[dict, None, bool]:
    """Yield a file's record blocks with their row offsets, then its manifest entry. Returns whether it was readable."""
    metadata = {"table_name": table, "file_name": name}
    with closing(
        record_blocks(
            lambda: io.TextIOWrapper(open_file(), "utf-8-sig", "replace", newline="\n")
        )
    ) as blocks:
        header, *first_block = next(blocks, [None])
        if header is None:
            yield metadata | {"error": "no header"}
            return False
        columns = [
            normalize_header(cell) for cell in re.findall(CELL_PATTERN, header + ",")
        ]
        if len(set(columns)) < len(columns):
            yield metadata | {"error": "two columns have the same name"}
            return False
        metadata["column_names"] = columns
        n_rows = 0
        for block in filter(None, chain([first_block], blocks)):
            yield metadata | {"first_row": n_rows, "records": block}
            n_rows += len(block)
    yield metadata | {"n_rows": n_rows}
    return True


def read_table(members: Members, table: str) -> Iterator[dict]:
    """Apply `read_file` to a table's candidate files, stopping after the first readable one."""
    openers = {file_name(path): opener for path, opener in members.items()}
    for name in filter(openers.__contains__, file_names(table)):
        if (yield from read_file(openers[name], table, name)):
            return
