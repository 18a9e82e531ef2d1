"""Hashed character n-gram features for the text classifiers."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Lookup table indexed by code point; the last entry covers all non-ASCII characters.
_IS_SEPARATOR = np.array([not chr(code).isalnum() for code in range(128)] + [False])


def hash_character_ngrams(
    texts: pa.Array, ngram_sizes: range, n_bits: int, within_words: bool = False
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram size, yield the text index and feature index (below `2**n_bits`) of every n-gram.

    Texts are lowercased and padded with a space at each end. Runs of ASCII punctuation and whitespace collapse to
    one space, so a word produces the same features in any position. With `within_words`, a space can only be the
    first or last character of an n-gram.
    """
    padded = [f" {text.lower()} " for text in texts.to_pylist()]
    codes = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    text_idx = np.repeat(
        np.arange(len(padded), dtype=np.int32), [len(text) for text in padded]
    )
    is_separator = _IS_SEPARATOR.take(codes, mode="clip")
    keep_mask = np.concatenate(
        [
            [True],
            ~(is_separator[1:] & is_separator[:-1]) | (text_idx[1:] != text_idx[:-1]),
        ]
    )
    codes = np.where(is_separator, np.uint32(ord(" ")), codes)[keep_mask]
    text_idx = text_idx[keep_mask]
    word_idx = (
        np.cumsum(is_separator[keep_mask], dtype=np.int32) if within_words else None
    )
    hashes = codes * _HASH_MULTIPLIER
    for size in range(1, ngram_sizes.stop):
        if size in ngram_sizes:
            start_text_idx = text_idx[: len(hashes)]
            end_text_idx = text_idx[size - 1 :]
            valid = start_text_idx == end_text_idx
            if within_words and size > 2:
                # Integer indexing is much faster than boolean indexing for a mask this irregular.
                valid = np.flatnonzero(
                    valid & (word_idx[: len(hashes)] == word_idx[size - 2 : -1])
                )
            yield start_text_idx[valid], (hashes[valid] >> np.uint32(32 - n_bits)).view(
                np.int32
            )
        hashes = (
            (hashes[:-1] ^ (hashes[:-1] >> np.uint32(15))) + codes[size:]
        ) * _HASH_MULTIPLIER
