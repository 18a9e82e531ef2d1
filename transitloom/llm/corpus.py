"""Column expressions and DataFrame helpers shared by the corpus operators."""

import pickle
from collections.abc import Callable

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_MAX_DOC_ID = 2**63 - 1


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def doc_id_sort_key() -> Column:
    """Return `doc_id` as a sort and join key, mapping null to the maximum ID so that it sorts last."""
    return F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_MAX_DOC_ID))


def text_digest() -> Column:
    """Compute a 96-bit hash of `text` so that duplicates can be grouped without shuffling the full text."""
    # Match the type read back from Parquet. Otherwise a join would cast its key and trigger another shuffle.
    return F.struct(F.xxhash64(text_or_empty()), F.hash(text_or_empty())).cast(
        "struct<high: bigint, low: int>"
    )


def document_struct() -> Column:
    """Pack all columns into a `document` struct to avoid name collisions with intermediate columns."""
    return F.struct("*").alias("document")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`. A column captured by a lambda may be recomputed per element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def replace_text(df: DataFrame, new_text: Column) -> DataFrame:
    """Unpack `document`, updating `text` and `n_chars` (if present) wherever `new_text` is not null."""
    schema = df.schema["document"].dataType
    document = F.col("document").withField(
        "text", F.coalesce("new_text", "document.text")
    )
    if "n_chars" in schema.names:
        n_chars = F.length("new_text").cast(schema["n_chars"].dataType)
        document = document.withField(
            "n_chars", F.coalesce(n_chars, "document.n_chars")
        )
    updated_df = df.select("document", new_text.alias("new_text")).select(
        document.alias("document")
    )
    return updated_df.select("document.*")


class _CloudpickleWrapper:
    def __init__(self, value: object):
        self._value = value

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self._value),)


def share[T](spark: SparkSession, value: T) -> Broadcast[T]:
    """Broadcast an object with its class definition so that executors don't need the library installed."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(value))


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the shuffle partition count. Passing it explicitly stops AQE coalescing small but expensive partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
