"""Convert texts to multisets of hashed word shingles."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from transitloom.llm.arrays import (
    expand,
    flatten_to_bytes,
    mix,
    counts_to_offsets,
    window_hashes,
)


def count_shingles(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, hash and count of each text's distinct shingles, ordered by text.

    Texts are lowercased and split on ASCII whitespace. A text with fewer than `shingle_words` words is padded
    to produce a single shingle.
    """
    text_idx, word_hashes = _hash_words(texts)
    n_words = np.bincount(text_idx, minlength=len(texts))
    n_padded = np.maximum(n_words, shingle_words)
    starts = counts_to_offsets(n_padded)
    padded = np.zeros(starts[-1], np.uint64)
    padded[starts[text_idx] + expand(n_words)[1]] = word_hashes

    text_idx, positions = expand(n_padded - shingle_words + 1)
    shingles = window_hashes(padded, shingle_words)[starts[text_idx] + positions]
    for start, end in pairwise(counts_to_offsets(n_padded - shingle_words + 1)):
        shingles[start:end].sort()
    run_starts = np.flatnonzero((positions == 0) | (shingles != np.roll(shingles, 1)))
    return (
        text_idx[run_starts],
        shingles[run_starts],
        np.diff(run_starts, append=len(shingles)),
    )


def shingle_occurrences(texts: pa.Array, shingle_words: int) -> pa.ListArray:
    """Return a list for each text with a distinct ID for every shingle occurrence.

    The Jaccard similarity of two such sets equals the weighted Jaccard similarity of the shingle counts.
    """
    text_idx, shingles, counts = count_shingles(texts, shingle_words)
    shingle_idx, occurrence_idx = expand(counts)
    offsets = counts_to_offsets(
        np.bincount(text_idx[shingle_idx], minlength=len(texts))
    )
    return pa.ListArray.from_arrays(
        offsets, shingles.view(np.int64)[shingle_idx] + occurrence_idx
    )


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    word_lists = pc.ascii_split_whitespace(pc.utf8_lower(texts))
    data, offsets = flatten_to_bytes(word_lists.flatten())
    lengths = np.diff(offsets)
    nonempty_idx = np.flatnonzero(lengths)
    position_tagged_bytes = (
        np.arange(len(data)) - np.repeat(offsets[:-1], lengths)
    ) << 8 | data
    hashes = np.add.reduceat(
        mix(position_tagged_bytes.view(np.uint64)), offsets[nonempty_idx]
    )
    return pc.list_parent_indices(word_lists).to_numpy()[nonempty_idx], hashes
