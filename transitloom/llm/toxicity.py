"""A toxicity classifier: logistic regression on character n-grams scaled by naive Bayes log-count ratios.

Each feature is a binary n-gram indicator multiplied by the log ratio of its document frequency in toxic and
clean texts (Wang and Manning, 2012). With L2 regularization, the model relies on naive Bayes where labels are
sparse and corrects it where they are plentiful. Only statistically significant n-grams are selected, so that
accumulated noise can't determine a long text's score. N-grams stay within word boundaries and are long enough
to cover a stem: cross-word n-grams are far more numerous, and their correlations are mostly spurious.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from transitloom.llm.arrays import map_texts, counts_to_offsets, iter_text_slices
from transitloom.llm.corpus import text_digest, text_or_empty
from transitloom.llm.ngrams import hash_character_ngrams
from transitloom.scratch import store

_NGRAM_SIZES = range(3, 9)
_HASH_BITS = 22
# Minimum G-test statistic for selecting a feature (p = 0.001).
_MIN_EVIDENCE = 10.8
_UNUSED_FEATURE_INDEX = -1


@dataclass(frozen=True)
class ToxicityModel:
    """The selected n-gram hashes, with their log-count ratios and learned coefficients."""

    features: np.ndarray
    ratios: np.ndarray
    coefficients: np.ndarray
    intercept: float


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 200_000,
    max_features: int = 20_000,
    l2_penalty: float = 5.0,
) -> ToxicityModel:
    """Train a classifier on the documents labeled 0 or 1 in `labels` (`doc_id`, `toxic`).

    At most `max_examples` labels are sampled by hash. Null ids and other label values are ignored, and examples
    are deduplicated by text and label. Class weights are balanced. If no feature separates the classes, the
    model scores every text with the smoothed fraction of toxic examples, or 0.5 if there are no examples.
    """
    valid = labels.selectExpr("doc_id", "CAST(toxic AS INT) AS label").where(
        "doc_id IS NOT NULL AND label IN (0, 1)"
    )
    sampled = (
        valid.distinct()
        .orderBy(F.xxhash64("doc_id"), "doc_id", "label")
        .limit(max_examples)
    )
    texts = documents.select("doc_id", text_or_empty().alias("text")).join(
        F.broadcast(sampled), "doc_id"
    )
    examples = store(
        texts.select("label", "text", text_digest().alias("digest")).dropDuplicates(
            ["digest", "label"]
        )
    )
    n_clean, n_toxic = examples.selectExpr(
        "count_if(label = 0)", "count_if(label = 1)"
    ).first()

    features, ratios = _log_count_ratios(examples, n_clean, n_toxic, max_features)
    if not len(features):
        return ToxicityModel(
            features, ratios, np.zeros(0), math.log((n_toxic + 1) / (n_clean + 1))
        )
    weight = F.when(F.col("label") == 1, n_clean / n_toxic).otherwise(1.0)
    estimator = LogisticRegression(
        weightCol="weight",
        regParam=l2_penalty / (2 * n_clean),
        standardization=False,
        maxIter=50,
        tol=1e-4,
    )
    model = estimator.fit(
        store(_build_scaled_vectors(examples, features, ratios)).withColumn(
            "weight", weight
        )
    )
    return ToxicityModel(
        features, ratios, model.coefficients.toArray(), model.intercept
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id` and a `score` from 0 to 1 for each row. Null and empty texts use only the intercept."""
    feature_index = documents.sparkSession.sparkContext.broadcast(
        _build_feature_index(model.features)
    )
    weights = model.ratios * model.coefficients

    def score_batch(texts: pa.Array) -> pa.Array:
        text_idx, feature_idx = _extract_features(texts, feature_index.value)
        logits = (
            np.bincount(text_idx, weights[feature_idx], len(texts)) + model.intercept
        )
        return pa.array(np.exp(-np.logaddexp(0, -logits)))

    return documents.select(
        "doc_id", map_texts(text_or_empty(), score_batch, "double").alias("score")
    )


def _build_feature_index(features: np.ndarray) -> np.ndarray:
    feature_index = np.full(1 << _HASH_BITS, _UNUSED_FEATURE_INDEX, np.int32)
    feature_index[features] = np.arange(len(features))
    return feature_index


def _extract_features(
    texts: pa.Array, feature_index: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted, distinct (text index, feature) pairs, filtered and remapped by `feature_index` if given."""
    keys = []
    for text_idx, features in hash_character_ngrams(
        texts, _NGRAM_SIZES, _HASH_BITS, within_words=True
    ):
        if feature_index is not None:
            features = feature_index.take(features)
            selected = np.flatnonzero(features != _UNUSED_FEATURE_INDEX)
            text_idx = text_idx[selected]
            features = features[selected]
        keys.append(text_idx.astype(np.int64) << _HASH_BITS | features)
    keys = np.sort(np.concatenate(keys))
    keys = keys[np.diff(keys, prepend=-1) != 0]
    return keys >> _HASH_BITS, keys & ((1 << _HASH_BITS) - 1)


def _count_texts_by_feature(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(2 << _HASH_BITS, np.int32)
    for batch in batches:
        for block in iter_text_slices(batch["text"]):
            text_idx, features = _extract_features(batch["text"][block])
            np.add.at(
                counts,
                2 * features + batch["label"][block].to_numpy()[text_idx],
                np.int32(1),
            )
    clean, toxic = counts[::2], counts[1::2]
    nonzero_idx = np.flatnonzero(clean | toxic)
    yield pa.record_batch(
        {
            "feature": nonzero_idx,
            "clean": clean[nonzero_idx],
            "toxic": toxic[nonzero_idx],
        }
    )


def _log_count_ratios(
    examples: DataFrame, n_clean: int, n_toxic: int, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top features by G-test statistic and their log-count ratios."""
    if not n_clean or not n_toxic:
        return np.zeros(0, np.int64), np.zeros(0)
    partial = examples.select("label", "text").mapInArrow(
        _count_texts_by_feature, "feature long, clean int, toxic int"
    )
    counts = partial.groupBy("feature").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")
    )

    clean = F.col("clean")
    toxic = F.col("toxic")
    n = n_clean + n_toxic
    pooled_rate = (clean + toxic) / n
    observed_and_expected = [
        (clean, n_clean * pooled_rate),
        (n_clean - clean, n_clean * (1 - pooled_rate)),
        (toxic, n_toxic * pooled_rate),
        (n_toxic - toxic, n_toxic * (1 - pooled_rate)),
    ]
    g_statistic = 2 * sum(
        F.when(obs > 0, obs * F.log(obs / exp)).otherwise(0)
        for obs, exp in observed_and_expected
    )
    # Smooth both rates by the same amount to avoid a bias toward the minority class.
    ratio = F.log((toxic / n_toxic + 2 / n) / (clean / n_clean + 2 / n))
    scored = counts.select(
        "feature", ratio.alias("ratio"), g_statistic.alias("evidence")
    )
    top = (
        scored.where(F.col("evidence") >= _MIN_EVIDENCE)
        .orderBy(F.desc("evidence"), "feature")
        .limit(limit)
        .toArrow()
    )
    return top["feature"].to_numpy(), top["ratio"].to_numpy()


def _build_scaled_vectors(
    examples: DataFrame, features: np.ndarray, ratios: np.ndarray
) -> DataFrame:
    vector_type = to_arrow_type(VectorUDT.sqlType())

    def vectorize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        feature_index = _build_feature_index(features)
        for rows in (
            batch[block]
            for batch in batches
            for block in iter_text_slices(batch["text"])
        ):
            text_idx, feature_idx = _extract_features(rows["text"], feature_index)
            offsets = counts_to_offsets(np.bincount(text_idx, minlength=len(rows)))
            sparse_vector = [
                np.zeros(len(rows), np.int8),
                np.full(len(rows), len(features), np.int32),
                pa.ListArray.from_arrays(offsets, feature_idx.astype(np.int32)),
                pa.ListArray.from_arrays(offsets, ratios[feature_idx]),
            ]
            vectors = pa.StructArray.from_arrays(sparse_vector, vector_type.names).cast(
                vector_type
            )
            yield pa.record_batch({"label": rows["label"], "features": vectors})

    schema = StructType().add("label", "integer").add("features", VectorUDT())
    return examples.select("label", "text").mapInArrow(vectorize, schema)
