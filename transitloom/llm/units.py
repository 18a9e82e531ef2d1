"""Represent texts as sequences of bytes or words, the units used to measure duplicate spans.

The units of all texts are concatenated. `offsets` holds each text's start index, followed by the final end index.
"""

import numpy as np
import pyarrow as pa
from pandas.util import hash_array

from transitloom.llm.arrays import flatten_to_bytes, counts_to_offsets


class ByteUnits:
    """A batch of texts with one unit per byte."""

    def __init__(self, texts: pa.Array):
        self._data, self.offsets = flatten_to_bytes(texts)

    def codes(self) -> np.ndarray:
        """Return an integer code for each unit, collision-free within this batch."""
        return self._data

    def hashes(self) -> np.ndarray:
        """Return a hash of each unit that is stable across tasks."""
        return self._data

    def extent(
        self, row_idx: np.ndarray, start_idx: np.ndarray, n_units: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the text-relative byte offset and byte length of each span of `n_units` units from `start_idx`."""
        return start_idx - self.offsets[row_idx], n_units


class WordUnits:
    """Like `ByteUnits`, but each unit is a word delimited by ASCII whitespace.

    Comparisons ignore whitespace. It counts toward the preceding word's extent, or the first word's if it is leading.
    """

    def __init__(self, texts: pa.Array):
        data, self._text_starts = flatten_to_bytes(texts)
        in_word = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
        is_boundary = np.concatenate([[True], in_word[1:] != in_word[:-1], [True]])
        is_boundary[self._text_starts] = True
        starts = np.flatnonzero(in_word & is_boundary[:-1])
        ends = np.flatnonzero(in_word & is_boundary[1:]) + 1
        buffers = [
            None,
            pa.py_buffer(counts_to_offsets(ends - starts)),
            pa.py_buffer(data[in_word]),
        ]
        self._words = pa.Array.from_buffers(
            pa.large_binary(), len(starts), buffers
        ).dictionary_encode()
        self._starts = np.append(starts, len(data))
        self.offsets = np.searchsorted(starts, self._text_starts)

    def codes(self) -> np.ndarray:
        return self._words.indices.to_numpy()

    def hashes(self) -> np.ndarray:
        return hash_array(
            self._words.dictionary.to_numpy(zero_copy_only=False), categorize=False
        )[self.codes()]

    def extent(
        self, row_idx: np.ndarray, start_idx: np.ndarray, n_units: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        start = np.where(
            start_idx == self.offsets[row_idx],
            self._text_starts[row_idx],
            self._starts[start_idx],
        )
        end = np.minimum(
            self._starts[start_idx + n_units], self._text_starts[row_idx + 1]
        )
        return start - self._text_starts[row_idx], end - start


Units = ByteUnits | WordUnits
