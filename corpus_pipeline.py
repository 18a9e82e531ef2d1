"""Pipeline that transforms a raw corpus into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the input table directory. Its output is
written to shared storage and read back, so executor loss requires recomputing at most part of one stage.
"""

from pyspark.sql import DataFrame, SparkSession

from transitloom.llm.near_duplicates import drop_near_duplicates
from transitloom.llm.packing import pack_documents
from transitloom.llm.personal_data import mask_personal_data
from transitloom.llm.quality import drop_low_quality
from transitloom.llm.queries import (
    PACKING_TOKENIZER,
    read_documents,
    resolve_tokenizer_path,
)
from transitloom.llm.repeats import remove_repeats
from transitloom.scratch import store

# A 50-word passage exceeds this threshold even if its words are short.
REPEATED_PASSAGE_BYTES = 200


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that fail the quality rules."""
    return drop_low_quality(docs)


def keep_one_of_each_copy(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the first in each near-duplicate class."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate long passages, keeping only the first occurrence of each."""
    return remove_repeats(docs, REPEATED_PASSAGE_BYTES)


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII and credentials with placeholder labels."""
    return mask_personal_data(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk to an offset in a 2,048-token sequence."""
    return pack_documents(
        docs, resolve_tokenizer_path(PACKING_TOKENIZER), with_ids=False
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_duplicates", keep_one_of_each_copy),
    ("repeated_passages", cut_repeated_passages),
    ("personal_data", hide_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table in `sf_dir`."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs
