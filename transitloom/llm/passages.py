"""Executor-side steps of the repeated-substring search: split texts into passages and match them per partition.

A window is a substring of the minimum repeat length. Its anchor is its minimizer, the shorter substring with the
lowest hash, so identical windows have the same anchor regardless of position. A passage is a run of consecutive
windows with the same anchor. Partitioning passages by anchor therefore co-locates all identical windows.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import ArrayLike

from transitloom.llm.arrays import (
    expand,
    reduce_sliding_windows,
    iter_text_slices,
    window_hashes,
)
from transitloom.llm.suffix_array import longest_previous_factors, suffix_array
from transitloom.llm.units import ByteUnits, Units

# `periodic` flags an anchor that occurs twice within the passage. Rows with a null anchor are confirmed repeats.
PASSAGE_SCHEMA = (
    "id long, digest struct<high: long, low: int>, start long, n_bytes long, anchor long, periodic boolean, "
    "content binary"
)
_CHUNK_BYTES = 1 << 19
_POSITION_MASK = np.uint64(0xFFFFFFFF)


@dataclass(frozen=True)
class Search:
    """One search pass. `window` is the window length in units; `reach` is the number of anchor positions per window."""

    window: int
    reach: int
    keep_first: bool
    unit: type[Units] = ByteUnits

    def narrowed(self) -> "Search":
        """Return the next pass, with longer, more selective anchors. Eventually the anchor is the whole window."""
        return replace(self, reach=max(1, self.reach // 8))

    def locate(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Split full texts into passages and yield them without their content."""
        for batch in batches:
            for block in iter_text_slices(batch["content"]):
                yield from self._cut(batch[block], with_content=False)

    def match(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the repeats among passages sorted by anchor and then by corpus order.

        When an anchor is split across tasks (`divided`), a window's first local occurrence may still have a match
        elsewhere. Such windows are also yielded, as passages for the next pass.
        """
        for rows in _rechunk_batches(batches):
            is_later_copy, has_duplicate = _flag_duplicate_passages(rows["content"])
            yield _as_repeat_passages(
                rows.filter(is_later_copy if self.keep_first else has_duplicate)
            )

            rows = rows.filter(~is_later_copy)
            units = self.unit(rows["content"])
            codes = units.codes()
            row_idx, window_offsets = expand(np.diff(units.offsets) - self.window + 1)
            starts = units.offsets[row_idx] + window_offsets
            depth = self.window * codes.itemsize
            suffixes, lcp = suffix_array(
                codes.view(np.uint8), starts * codes.itemsize, depth
            )
            suffixes //= codes.itemsize
            has_earlier_match = np.zeros(len(codes), bool)
            has_any_match = np.zeros(len(codes), bool)
            has_earlier_match[suffixes] = (
                longest_previous_factors(suffixes, lcp, depth) == depth
            )
            has_any_match[suffixes] = has_earlier_match[suffixes] | (lcp[1:] == depth)
            yield _as_repeat_passages(
                self._runs(
                    rows,
                    units,
                    has_earlier_match if self.keep_first else has_any_match,
                    with_content=False,
                )
            )

            is_unresolved = np.zeros(len(codes), bool)
            is_unresolved[starts] = (
                rows["divided"].to_numpy(zero_copy_only=False)[row_idx]
                & ~has_earlier_match[starts]
            )
            yield from self.narrowed()._cut(
                self._runs(rows, units, is_unresolved, with_content=True),
                with_content=True,
            )

    def _cut(
        self, rows: pa.RecordBatch, with_content: bool
    ) -> Iterator[pa.RecordBatch]:
        rows = rows.filter(
            pc.greater_equal(pc.binary_length(rows["content"]), self.window)
        )
        if not len(rows):
            return
        units = self.unit(rows["content"])
        offsets = units.offsets
        if np.diff(offsets).max() < self.window:
            return
        hashes = window_hashes(units.hashes(), self.window - self.reach + 1)
        minimizers = reduce_sliding_windows(
            hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64),
            self.reach,
            np.minimum,
        )

        def get_anchor_positions(windows: np.ndarray) -> np.ndarray:
            return (minimizers[windows] & _POSITION_MASK).view(np.int64)

        position_changes = np.flatnonzero(minimizers[1:] != minimizers[:-1]) + 1
        hash_changes = position_changes[
            hashes[get_anchor_positions(position_changes)]
            != hashes[get_anchor_positions(position_changes - 1)]
        ]
        after_last_window = np.maximum(offsets[1:] - self.window + 1, offsets[:-1])
        bounds = np.unique(np.concatenate([hash_changes, offsets, after_last_window]))
        row_idx = np.searchsorted(offsets, bounds[:-1], side="right") - 1
        # Periodic text can keep the same anchor indefinitely, so also split runs after every `window` windows.
        run_idx, segment_idx = expand(
            np.where(
                bounds[:-1] < after_last_window[row_idx],
                -(-np.diff(bounds) // self.window),
                0,
            )
        )
        first = bounds[run_idx] + segment_idx * self.window
        last = np.minimum(first + self.window, bounds[run_idx + 1]) - 1

        segments = _extract_segments(
            rows,
            row_idx[run_idx],
            *units.extent(row_idx[run_idx], first, last - first + self.window),
            with_content
        )
        yield _as_passages(
            segments,
            hashes[get_anchor_positions(first)].view(np.int64),
            minimizers[first] != minimizers[last],
        )

    def _runs(
        self, rows: pa.RecordBatch, units: Units, mask: np.ndarray, with_content: bool
    ) -> pa.RecordBatch:
        """Merge consecutive windows selected by `mask` into segments. `mask` has one entry per unit in `rows`."""
        windows = np.flatnonzero(mask)
        row_idx = np.searchsorted(units.offsets, windows, side="right") - 1
        run_starts = np.flatnonzero(np.diff(windows + row_idx, prepend=-2) > 1)
        n_units = np.diff(run_starts, append=len(windows)) + self.window - 1
        return _extract_segments(
            rows,
            row_idx[run_starts],
            *units.extent(row_idx[run_starts], windows[run_starts], n_units),
            with_content
        )


def fill_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the passages in each row's `wanted` list, with their content extracted from the full text."""
    for rows in (
        batch[block]
        for batch in batches
        for block in iter_text_slices(batch["content"])
    ):
        requests = rows["wanted"].flatten()
        row_idx = expand(rows["wanted"].value_lengths().to_numpy())[0]
        segments = _extract_segments(
            rows,
            row_idx,
            requests.field("start").to_numpy(),
            requests.field("n_bytes").to_numpy(),
            True,
        )
        yield segments.append_column("anchor", requests.field("anchor")).append_column(
            "n_tasks", requests.field("n_tasks")
        )


def _extract_segments(
    rows: pa.RecordBatch,
    row_idx: np.ndarray,
    offsets: np.ndarray,
    n_bytes: np.ndarray,
    with_content: bool,
) -> pa.RecordBatch:
    """Extract byte ranges from the given rows' content, with `start` relative to the document."""
    content = pa.nulls(len(row_idx), pa.binary())
    if with_content and len(row_idx):
        texts = rows["content"].to_pylist()
        content = pa.array(
            [
                texts[i][pos : pos + n]
                for i, pos, n in zip(
                    row_idx.tolist(), offsets.tolist(), n_bytes.tolist()
                )
            ]
        )
    starts = rows["start"].to_numpy()[row_idx] + offsets
    doc_keys = {name: rows[name].take(row_idx) for name in ("id", "digest")}
    return pa.record_batch(
        doc_keys | {"start": starts, "n_bytes": n_bytes, "content": content}
    )


def _as_passages(
    segments: pa.RecordBatch, anchor: ArrayLike, periodic: ArrayLike
) -> pa.RecordBatch:
    location_cols = {
        name: segments[name] for name in ("id", "digest", "start", "n_bytes")
    }
    return pa.record_batch(
        location_cols
        | {"anchor": anchor, "periodic": periodic, "content": segments["content"]}
    )


def _as_repeat_passages(segments: pa.RecordBatch) -> pa.RecordBatch:
    without_content = segments.drop_columns("content").append_column(
        "content", pa.nulls(len(segments), pa.binary())
    )
    return _as_passages(
        without_content,
        pa.nulls(len(segments), pa.int64()),
        pa.nulls(len(segments), pa.bool_()),
    )


def _flag_duplicate_passages(contents: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flag passages equal to an earlier one, and those equal to any other. Only first copies need suffix sorting."""
    codes = contents.dictionary_encode().indices.to_numpy()
    _, first_idx, counts = np.unique(codes, return_index=True, return_counts=True)
    return first_idx[codes] != np.arange(len(codes)), counts[codes] > 1


def _rechunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch rows into chunks of about `_CHUNK_BYTES`, splitting only between anchors or within a `divided` one."""
    buffered = []
    for batch in batches:
        rows = pa.concat_batches([*buffered, batch])
        anchors = rows["anchor"].to_numpy()
        is_divided = rows["divided"].to_numpy(zero_copy_only=False)
        split_points = (
            np.flatnonzero((anchors[1:] != anchors[:-1]) | is_divided[1:]) + 1
        )
        n_full_chunks = (
            np.cumsum(rows["n_bytes"].to_numpy())[split_points - 1] // _CHUNK_BYTES
        )
        start = 0
        for end in split_points[np.diff(n_full_chunks, prepend=0) > 0]:
            yield rows[start:end]
            start = end
        buffered = [rows[start:]]
    yield from buffered
