"""Predefined corpus queries over a directory containing `documents.parquet` and `labels.parquet`.

Each query applies one operator to all documents and returns the results in a format that is easy to audit.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from transitloom.llm.language import identify_language, train_language_model
from transitloom.llm.near_duplicates import find_near_duplicate_classes
from transitloom.llm.packing import pack_documents
from transitloom.llm.personal_data import find_personal_data
from transitloom.llm.piece_encoding import decode_pieces, encode_pieces
from transitloom.llm.piece_vocabulary import Vocabulary
from transitloom.llm.quality import assess_quality
from transitloom.llm.repeats import find_repeats
from transitloom.llm.sharding import assign_shards
from transitloom.llm.toxicity import score_toxicity, train_toxicity

TOXICITY_THRESHOLD = 0.7
N_SHARDS = 16
LONG_PASSAGE_WORDS = 51
BASE_KINDS = ("email", "ip", "card", "phone")
PACKING_TOKENIZER = "word_bpe_49k.json"
SENTENCEPIECE_MODEL = "piece_bpe_32k.model"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus, with columns `doc_id`, `text`, `lang`, `source` and `n_chars`."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file. The directory defaults to the `TOKENIZER_DIR` environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def _in_fold(fold: int, n_folds: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using a model trained with one third of the labels held out."""
    documents = read_documents(spark, data_dir)
    is_held_out = _in_fold(1, 3)
    model = train_toxicity(
        documents, spark.read.parquet(f"{data_dir}/labels.parquet").filter(~is_held_out)
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return score_toxicity(documents, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a slot in one of 16 shards.

    Shards are balanced by byte size, so the layout is not intended for adding a shard incrementally.
    """
    shards = assign_shards(read_documents(spark, data_dir), n_shards=N_SHARDS)
    return shards.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "CAST(NULL AS INT) AS grown_shard",
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document statistics for removing repeated substrings of at least 400 bytes.

    All occurrences are removed, including the first. `n_passage_bytes` counts the bytes in repeated passages of
    more than 50 words, including passages too short to remove.
    """
    return find_repeats(
        read_documents(spark, data_dir), keep_first=False, min_words=LONG_PASSAGE_WORDS
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "aggregate(spans, 0L, (total, span) -> total + span.end - span.start) AS n_removed",
        "CAST(size(spans) AS BIGINT) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
        "aggregate(word_spans, 0L, (total, span) -> total + span.end - span.start) AS n_passage_bytes",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using a model trained with one fifth of the documents held out."""
    documents = read_documents(spark, data_dir)
    is_held_out = _in_fold(0, 5)
    predictions = identify_language(
        documents, train_language_model(documents.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "family"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic text statistics and whether it passes the quality rules."""
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return assess_quality(read_documents(spark, data_dir)).select(
        "doc_id", *count_cols, "base_failed", "kept", "distance"
    )


def piece_encodings(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece IDs, a digest of the decoded text and a round-trip check."""
    vocabulary = Vocabulary.load(
        resolve_tokenizer_path(SENTENCEPIECE_MODEL, tokenizer_dir)
    )
    encoded = encode_pieces(read_documents(spark, data_dir), vocabulary)
    return encoded.withColumn(
        "decoded", decode_pieces(F.col("ids"), vocabulary)
    ).selectExpr(
        "doc_id",
        "CAST(size(ids) AS BIGINT) AS n_pieces",
        "ids",
        "sha2(decoded, 256) AS decoded_sha256",
        "hash(decoded) = text_hash AS round_trip",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate class and whether it is the representative to keep."""
    return find_near_duplicate_classes(read_documents(spark, data_dir)).selectExpr(
        "*", "doc_id <=> class_id AS kept"
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into sequences of at most 2,048 tokens and return the position of each document chunk."""
    tokenizer_path = resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    return pack_documents(
        read_documents(spark, data_dir), tokenizer_path, with_ids=False
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest for the four most common kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.concat_ws(
            ",",
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
        )

    return find_personal_data(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        F.sha2(format_spans(filter_spans(*BASE_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )
