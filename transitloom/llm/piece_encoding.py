"""SentencePiece encoding and decoding of whole documents.

Texts are split into words at boundaries that no piece can span, and each distinct word is tokenized once using
`piece_lattice`. The most frequent words go into a size-limited broadcast lookup table. The remaining (rare) words
are shuffled with their occurrences, and their ids are joined back to the texts. The choice of common words only
affects performance.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitloom.llm.arrays import (
    expand,
    flatten_to_bytes,
    concat_lists,
    counts_to_offsets,
    iter_text_slices,
)
from transitloom.llm.corpus import (
    doc_id_sort_key,
    share,
    get_shuffle_partitions,
    text_or_empty,
)
from transitloom.llm.piece_lattice import segment_words
from transitloom.llm.piece_vocabulary import SPACE_MARK, Vocabulary
from transitloom.scratch import store

_MAX_COMMON_WORD_LENGTH = 64
# Each lookup rehashes the common words, so batch many texts together to amortize the cost.
_LOOKUP_BYTES = 4 << 20
# A word's occurrences are salted so that each collected list covers about this many documents.
_DOCUMENTS_PER_LIST = 1_000_000
_TEXT_KEY = ["id", "text_hash"]


@dataclass(frozen=True)
class _Lexicon:
    """Word-splitting rules and a lookup table of token ids for the common words."""

    inner_byte_pairs: np.ndarray
    words: pa.Array | None = None
    ids: pa.ListArray | None = None

    def split(self, texts: pa.Array) -> pa.ListArray:
        """Split each text into words that concatenate back to the original text."""
        data, offsets = flatten_to_bytes(texts)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self.inner_byte_pairs[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary).astype(np.int32)
        words = pa.StringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
        )
        return pa.ListArray.from_arrays(np.searchsorted(boundaries, offsets), words)

    def count_words(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for rows in _iter_lookup_blocks(batches):
            yield pa.RecordBatch.from_struct_array(
                self.split(rows["text"]).values.value_counts()
            )

    def rare_words(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each rare word occurrence with its text key and its index (`slot`) among that text's rare words."""
        for rows in _iter_lookup_blocks(batches):
            words = self.split(rows["text"])
            rare_idx = np.flatnonzero(
                ~pc.is_in(words.values, self.words).to_numpy(zero_copy_only=False)
            )
            row_idx, slot = expand(np.diff(np.searchsorted(rare_idx, words.offsets)))
            key_cols = {name: rows[name].take(row_idx) for name in _TEXT_KEY}
            yield pa.record_batch(
                key_cols | {"slot": slot, "word": words.values.take(rare_idx)}
            )

    def code(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Dictionary-encode texts as compressed `entries`: the 1-based rank of each common word, or 0 if it is rare."""
        compressor = zstandard.ZstdCompressor(level=1)
        for rows in _iter_lookup_blocks(batches):
            words = self.split(rows["text"])
            entries = pc.index_in(words.values, self.words).fill_null(-1).to_numpy() + 1
            # Most ranks are small, so their high bytes compress well when bytes are grouped by significance.
            byte_planes = entries.astype("<i4").view(np.uint8).reshape(-1, 4).T
            bounds = pairwise(words.offsets.to_pylist())
            compressed = [
                compressor.compress(byte_planes[:, start:end].tobytes())
                for start, end in bounds
            ]
            yield rows.drop_columns("text").append_column(
                "entries", pa.array(compressed)
            )

    def assemble(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Build each text's token ids from its `entries` and the ordered token ids of its rare words."""
        decompressor = zstandard.ZstdDecompressor()
        for rows in (
            batch[block]
            for batch in batches
            for block in iter_text_slices(batch["entries"], _LOOKUP_BYTES // 4)
        ):
            decompressed = map(decompressor.decompress, rows["entries"].to_pylist())
            byte_planes = [
                np.frombuffer(buffer, np.uint8).reshape(4, -1)
                for buffer in decompressed
            ]
            lookup_idx = np.frombuffer(np.hstack(byte_planes).T.tobytes(), "<i4") - 1
            rare_idx = np.flatnonzero(lookup_idx < 0)
            lookup_idx[rare_idx] = len(self.words) + np.arange(len(rare_idx))
            lookup = pa.concat_arrays(
                [self.ids, rows["rare_ids"].flatten().cast(self.ids.type)]
            )
            ids = concat_lists(
                lookup.take(lookup_idx),
                counts_to_offsets([planes.shape[1] for planes in byte_planes]),
            )
            yield rows.select(["doc_id", "text_hash"]).append_column("ids", ids)


def encode_pieces(
    documents_df: DataFrame,
    vocabulary: Vocabulary,
    n_common_words: int = 500_000,
    sample_size: int = 20_000,
) -> DataFrame:
    """Return each row's `doc_id`, SentencePiece token `ids` and `text_hash` (Spark's `hash` of the text).

    Null and empty texts have no ids. Common words are chosen from a sample of about `sample_size` documents.
    """
    normalized_text = F.concat(
        F.lit(" "), F.replace("text", F.lit(SPACE_MARK), F.lit(" "))
    )
    texts_df = documents_df.select(
        "doc_id",
        doc_id_sort_key().alias("id"),
        F.hash(text_or_empty()).alias("text_hash"),
        F.when(text_or_empty() == "", "").otherwise(normalized_text).alias("text"),
    )
    n_documents = max(documents_df.count(), 1)
    sample_df = texts_df.select("text").sample(
        min(1.0, sample_size / n_documents), seed=0
    )
    lexicon = share(
        documents_df.sparkSession, _build_lexicon(sample_df, vocabulary, n_common_words)
    )

    rare_words_df = texts_df.drop("doc_id").mapInArrow(
        lambda batches: lexicon.value.rare_words(batches),
        "id long, text_hash int, slot long, word string",
    )
    salt = F.pmod(F.xxhash64("id"), F.lit(-(-n_documents // _DOCUMENTS_PER_LIST)))
    occurrences_df = (
        _repartition_by_word_hash(rare_words_df, salt)
        .groupBy("word", "lane")
        .agg(F.collect_set(F.struct(*_TEXT_KEY, "slot")).alias("places"))
    )
    tokenized_df = segment_words(occurrences_df, vocabulary, ["lane"]).selectExpr(
        "inline(places)", "ids"
    )
    rare_ids_df = tokenized_df.groupBy(*_TEXT_KEY).agg(
        F.expr("sort_array(collect_list(struct(slot, ids))).ids AS rare_ids")
    )

    # Encoding shrinks texts to less than half their size in the shuffle for the join with the rare-word ids.
    encoded_schema = (
        texts_df.drop("text").selectExpr("*", "CAST(NULL AS BINARY) AS entries").schema
    )
    encoded_df = texts_df.mapInArrow(
        lambda batches: lexicon.value.code(batches), encoded_schema
    )
    schema = texts_df.selectExpr(
        "doc_id", "text_hash", "CAST(NULL AS ARRAY<INT>) AS ids"
    ).schema
    return encoded_df.join(rare_ids_df, _TEXT_KEY, "left").mapInArrow(
        lambda batches: lexicon.value.assemble(batches), schema
    )


def decode_pieces(ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode an array of token ids to text. The round trip is exact, except that U+2581 decodes to a space.

    Control, null and out-of-vocabulary ids are skipped. Invalid UTF-8 bytes become U+FFFD.
    """
    hex_pieces = F.split(
        F.lit(",".join(piece_bytes.hex() for piece_bytes in vocabulary.spellings)), ","
    )
    decoded = F.unhex(
        F.array_join(F.transform(ids, lambda token_id: F.get(hex_pieces, token_id)), "")
    ).cast("string")
    return F.regexp_replace(F.make_valid_utf8(decoded), r"\A ", "")


def _build_lexicon(
    sample_df: DataFrame, vocabulary: Vocabulary, max_words: int
) -> _Lexicon:
    splitter = _Lexicon(vocabulary.inner_byte_pairs())
    counts_df = sample_df.mapInArrow(
        splitter.count_words, "values string, counts long"
    ).toDF("word", "n")
    counts_df = (
        counts_df.filter(F.octet_length("word") <= _MAX_COMMON_WORD_LENGTH)
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
    )
    top_words_df = _repartition_by_word_hash(
        counts_df.orderBy(F.desc("n"), "word").limit(max_words)
    )
    table = (
        store(segment_words(top_words_df, vocabulary, ["lane"]).drop("lane"))
        .toArrow()
        .sort_by([("n", "descending")])
    )
    ids = table["ids"].cast(pa.list_(pa.int32()))
    return _Lexicon(
        splitter.inner_byte_pairs, table["word"].combine_chunks(), ids.combine_chunks()
    )


def _repartition_by_word_hash(words_df: DataFrame, *salt: Column) -> DataFrame:
    """Repartition by the word's hash bucket (`lane`), which is cheaper than the word to carry on each lattice edge."""
    n_partitions = get_shuffle_partitions(words_df)
    bucket = F.pmod(F.xxhash64("word", *salt), F.lit(64 * n_partitions))
    return words_df.withColumn("lane", bucket).repartition(n_partitions, "lane")


def _iter_lookup_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch[block]
        for batch in batches
        for block in iter_text_slices(batch["text"], _LOOKUP_BYTES)
    )
