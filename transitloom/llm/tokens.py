"""Tokenize documents and split them into chunks that fit a training sequence."""

import zlib
from collections.abc import Iterator
from itertools import batched, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from transitloom.llm.arrays import (
    expand,
    concat_lists,
    counts_to_offsets,
    iter_text_slices,
)
from transitloom.llm.corpus import share, text_or_empty

_TOKEN_IDS_TYPE = pa.list_(pa.int32())
_MAX_CACHED_WORDS = 1_500_000
_WORDS_PER_CALL = 1000
# Each lookup rehashes the cached words, so use large batches to amortize the cost.
_LOOKUP_BYTES = 8 << 20
_PROBE_TEXT = " One,  two\nthree's\t4 5\r\n"


class CachingTokenizer:
    """A `tokenizers` wrapper that caches token ids per word, provided whitespace acts only as a token separator."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], _TOKEN_IDS_TYPE)
        self._by_word = (
            self._encode_whole(_PROBE_TEXT)
            == self._encode_words(_PROBE_TEXT.split()).values.to_pylist()
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each non-null text, without adding special tokens."""
        if not self._by_word:
            return pa.array(map(self._encode_whole, texts.to_pylist()), _TOKEN_IDS_TYPE)
        words = pc.ascii_split_whitespace(texts.cast(pa.string()))
        encoded = pa.concat_arrays([self._words, words.flatten()]).dictionary_encode()
        n_cached = len(self._words)
        ids = pa.concat_arrays(
            [self._ids, self._encode_words(encoded.dictionary[n_cached:].to_pylist())]
        )
        # Frequent words tend to appear early, so keep the earliest entries when the cache is full.
        self._words, self._ids = (
            encoded.dictionary[:_MAX_CACHED_WORDS],
            ids[:_MAX_CACHED_WORDS],
        )
        return concat_lists(ids.take(encoded.indices[n_cached:]), words.offsets)

    def _encode_whole(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _encode_words(self, words: list[str]) -> pa.ListArray:
        id_arrays = [pa.array([], _TOKEN_IDS_TYPE)]
        for batch in batched(words, _WORDS_PER_CALL):
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            offsets = np.searchsorted(encoding.word_ids, np.arange(len(batch) + 1))
            id_arrays.append(
                pa.ListArray.from_arrays(offsets, pa.array(encoding.ids, pa.int32()))
            )
        return pa.concat_arrays(id_arrays)


def tokenize_and_chunk(
    documents: DataFrame,
    tokenizer_path: str,
    max_length: int = 2048,
    eos_token_id: int = 0,
    with_ids: bool = True,
) -> DataFrame:
    """Return one row per token chunk: `doc_id`, `piece`, `start`, `length`, `ids_crc32` and optionally `ids`.

    `eos_token_id` is appended to every document, so a null or empty one yields a chunk with only that token.
    Only sequences longer than `max_length` are split. The checksum covers the ids as little-endian 32-bit integers.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    # Python workers reuse broadcast values across tasks, so the word cache is reused too.
    tokenizer = share(documents.sparkSession, CachingTokenizer(tokenizer_json))

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[block]
            for batch in batches
            for block in iter_text_slices(batch["text"], _LOOKUP_BYTES)
        ):
            tokens = tokenizer.value.encode(rows["text"])
            ids = np.insert(
                tokens.values.to_numpy(), tokens.offsets.to_numpy()[1:], eos_token_id
            ).astype("<i4", copy=False)
            n_tokens = tokens.value_lengths().to_numpy().astype(np.int64) + 1
            row_idx, chunk_idx = expand(-(-n_tokens // max_length))
            lengths = np.minimum(n_tokens[row_idx] - chunk_idx * max_length, max_length)
            offsets = counts_to_offsets(lengths)
            chunks = {
                "doc_id": rows["doc_id"].take(row_idx),
                "piece": chunk_idx.astype(np.int32),
                "start": chunk_idx * max_length,
                "length": lengths,
                "ids_crc32": [
                    zlib.crc32(ids[start:end]) for start, end in pairwise(offsets)
                ],
            }
            yield pa.record_batch(
                chunks
                | ({"ids": pa.ListArray.from_arrays(offsets, ids)} if with_ids else {})
            )

    texts = documents.select(
        documents["doc_id"].cast("bigint"), text_or_empty().alias("text")
    )
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long"
    return texts.mapInArrow(
        chunk_batches, f"{schema}, ids array<int>" if with_ids else schema
    )
