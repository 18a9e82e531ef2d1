"""Helpers for building small synthetic text corpora."""

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
# Names that collide with the operators' intermediate and output columns, plus one that needs quoting.
CLASHING_NAMES = (
    "id",
    "digest",
    "document",
    "size",
    "node",
    "rank",
    "point",
    "counts",
    "kept",
    "spans",
    "score",
    "shard",
    "ids",
    "new_text",
    "label",
    "start",
    "length",
    "whole",
    "word",
    "a.b",
)


def generate_text(
    seed: object, n_words: int = 120, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> str:
    """Generate multiline text from sentences of random words."""
    rng = random.Random(str(seed))
    words = [
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(n_words)
    ]
    sentences = [
        " ".join(words[start : start + 10]).capitalize() + "."
        for start in range(0, n_words, 10)
    ]
    return "\n".join(
        " ".join(sentences[start : start + 3]) for start in range(0, len(sentences), 3)
    )


def table(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a documents DataFrame from (doc_id, text[, lang, source]) rows, adding the `CLASHING_NAMES` columns."""
    records = [dict(zip(_SCHEMA.names, (*row, "en", "web"))) for row in rows]
    documents = spark.createDataFrame(
        pa.Table.from_pylist(records, _SCHEMA)
    ).repartition(3)
    extra_columns = (F.lit("extra").alias(name) for name in CLASHING_NAMES)
    return documents.select(
        "*", F.length("text").cast("bigint").alias("n_chars"), *extra_columns
    )


def create_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return table(spark, enumerate(texts))


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in every column, empty/blank/very long text, a duplicate row and an ID collision."""
    return [
        (1, None, "en", "web"),
        (2, "", None, "web"),
        (3, " \n\t ", "en", None),
        (None, generate_text("no id"), "en", "web"),
        (None, None, None, None),
        (4, generate_text("twice"), "fr", "web"),
        (4, generate_text("twice"), "fr", "web"),
        (5, generate_text("one"), "en", "web"),
        (5, generate_text("another"), "en", "web"),
        (-6, "Ünï 中文 🙂\x00 İß", "de", "web"),
        (2**62, generate_text("long", 60_000), "en", "books"),
    ]


def get_sorted_ids(rows: Iterable[Sequence]) -> list:
    """Return the IDs in the first column, including duplicates, sorted by string value."""
    return sorted((row[0] for row in rows), key=str)
