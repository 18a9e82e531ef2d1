"""Hierarchical language identification: predict the family, then the language within it.

Each stage is a one-vs-one classifier with a linear support vector machine (SVM) for each pair of classes.
An SVM for two similar languages is trained on only those two, so it learns the features that distinguish them.
Features are hashed character n-grams of the full text. The SVMs are trained in parallel, one per task.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transitloom.llm.arrays import map_texts, iter_text_slices
from transitloom.llm.corpus import share, get_shuffle_partitions, text_or_empty
from transitloom.llm.ngrams import hash_character_ngrams
from transitloom.scratch import store

UNDETERMINED = "und"
# ISO 639-1 codes of easily confused languages. An unlisted language is treated as its own family.
FAMILIES = {
    "Baltic": ("lt", "lv"),
    "Celtic": ("br", "cy", "ga", "gd"),
    "Finnic": ("et", "fi"),
    "Germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "Indo-Aryan": ("bn", "hi", "mr", "ne", "pa", "ur"),
    "Malayic": ("id", "ms"),
    "Romance": ("ca", "es", "fr", "gl", "it", "oc", "pt", "ro"),
    "Slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "Turkic": ("az", "kk", "tr", "uz"),
}

_NGRAM_SIZES = range(1, 5)
_HASH_BITS = 14
# Memory cost of one feature vector, expressed as the bytes of text that take the same memory to process.
_ROW_OVERHEAD_BYTES = 2048
_SAMPLING_BUCKETS = 50
_MAX_BROADCAST_SAMPLES = 1_000_000
_EXCERPT_CHARS = 24
_EPOCHS = 12
_SLACK_PENALTY = 10.0
_FAMILY_CLASSIFIER_KEY = ""


@dataclass(frozen=True)
class OneVsOneClassifier:
    """Linear classifier with a `weights` row per pair of sorted `classes`. A positive margin favours the first."""

    classes: Sequence[str]
    weights: np.ndarray

    def decide(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the class with the most votes for each vector, and a confidence based on its minimum margin."""
        votes = np.zeros((len(vectors), len(self.classes)))
        min_margins = np.full(votes.shape, np.inf)
        for pair, margins in zip(
            combinations(range(len(self.classes)), 2), self.weights @ vectors.T
        ):
            for class_idx, class_margins in zip(pair, (margins, -margins)):
                votes[:, class_idx] += class_margins > 0
                min_margins[:, class_idx] = np.minimum(
                    min_margins[:, class_idx], class_margins
                )
        confidence = (1 + np.tanh(2 * min_margins)) / 2
        best_idx = (votes + confidence / 2).argmax(axis=1)
        return (
            np.array(self.classes, object)[best_idx],
            confidence[np.arange(len(vectors)), best_idx],
        )


@dataclass(frozen=True)
class LanguageModel:
    """Hierarchical model with a family classifier and one language classifier per family."""

    between_families: OneVsOneClassifier
    within_family: Mapping[str, OneVsOneClassifier]

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return `family`, `lang_pred` and `score` for each text."""
        families = np.full(len(texts), None, object)
        languages = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        valid_idx = np.flatnonzero(
            [any(map(str.isalpha, text)) for text in texts.to_pylist()]
        )
        if self.within_family and len(valid_idx):
            vectors = _vectorize_texts(texts.take(valid_idx))
            families[valid_idx], scores[valid_idx] = self.between_families.decide(
                vectors
            )
            for family, classifier in self.within_family.items():
                family_mask = families[valid_idx] == family
                languages[valid_idx[family_mask]], confidence = classifier.decide(
                    vectors[family_mask]
                )
                scores[valid_idx[family_mask]] *= confidence
        fields = [
            pa.array(families, pa.string()),
            pa.array(languages, pa.string()),
            pa.array(scores),
        ]
        return pa.StructArray.from_arrays(fields, ["family", "lang_pred", "score"])


def train_language_model(
    documents: DataFrame,
    examples_per_class: int = 1000,
    families: Mapping[str, Sequence[str]] = FAMILIES,
) -> LanguageModel:
    """Train a model on `text` and `lang`, ignoring rows with a null language or no letters.

    Each language and each family is represented by at most `examples_per_class` distinct texts, sampled by hash.
    """
    examples_df = _sample_examples(documents, examples_per_class)
    family_by_language = {
        language: family
        for family, languages in families.items()
        for language in languages
    }
    languages_by_family: dict[str, list[str]] = {}
    for language in sorted(
        row.lang for row in examples_df.select("lang").distinct().collect()
    ):
        languages_by_family.setdefault(
            family_by_language.get(language, f"({language})"), []
        ).append(language)

    classifier_specs = {
        _FAMILY_CLASSIFIER_KEY: dict(sorted(languages_by_family.items()))
    }
    classifier_specs |= {
        family: {language: [language] for language in languages}
        for family, languages in languages_by_family.items()
    }
    svm_specs = [
        (name, pair)
        for name, classes in classifier_specs.items()
        for pair in combinations(classes, 2)
    ]
    assignments = [
        (
            svm_id,
            language,
            sign,
            -(-examples_per_class // len(classifier_specs[name][class_name])),
        )
        for svm_id, (name, pair) in enumerate(svm_specs)
        for class_name, sign in zip(pair, (1, -1))
        for language in classifier_specs[name][class_name]
    ]
    weights = _train_svms(examples_df, assignments)
    classifiers = {
        name: OneVsOneClassifier(
            list(classes),
            weights[
                [svm_id for svm_id, (key, _) in enumerate(svm_specs) if key == name]
            ],
        )
        for name, classes in classifier_specs.items()
    }
    return LanguageModel(classifiers.pop(_FAMILY_CLASSIFIER_KEY), classifiers)


def identify_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `family`, `lang_pred` and `score` (0 to 1) for each row, predicted from its text alone.

    The prediction is `und` with score 0 if the text is null or has no letters, or if the model was trained on
    no languages. Ties are broken by class name in ascending order.
    """
    broadcast_model = share(documents.sparkSession, model)
    result_type = "struct<family: string, lang_pred: string, score: double>"
    prediction = map_texts(
        text_or_empty(),
        lambda texts: broadcast_model.value.predict(texts),
        result_type,
        _ROW_OVERHEAD_BYTES,
    )
    return documents.select("doc_id", prediction.alias("prediction")).select(
        "doc_id", "prediction.*"
    )


def _vectorize_texts(texts: pa.Array) -> np.ndarray:
    """Return a unit-length feature vector for each text: the square roots of its relative n-gram frequencies."""
    flat_indices = [
        text_idx << _HASH_BITS | feature_idx
        for text_idx, feature_idx in hash_character_ngrams(
            texts, _NGRAM_SIZES, _HASH_BITS
        )
    ]
    counts = np.bincount(
        np.concatenate(flat_indices), minlength=len(texts) << _HASH_BITS
    )
    counts = counts.astype(np.float32).reshape(len(texts), -1)
    return np.sqrt(counts / counts.sum(axis=1, keepdims=True))


def _sample_examples(documents: DataFrame, max_per_language: int) -> DataFrame:
    """Sample texts per `lang`, with their rank in `place`. Ranking only hashes avoids shuffling unsampled texts."""
    labelled_df = documents.select(
        F.col("lang").cast("string"), "text", F.xxhash64("text").alias("draw")
    )
    labelled_df = labelled_df.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    # One language may dominate the corpus, so sample within hash buckets first to avoid partition skew.
    bucket_rank = F.row_number().over(
        Window.partitionBy("lang", F.pmod("draw", F.lit(_SAMPLING_BUCKETS))).orderBy(
            "draw"
        )
    )
    hashes_df = (
        labelled_df.select("lang", "draw").distinct().withColumn("place", bucket_rank)
    )
    sampled_df = hashes_df.filter(
        F.col("place") <= -(-max_per_language // _SAMPLING_BUCKETS)
    )
    sampled_df = sampled_df.withColumn(
        "place", F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    )
    sampled_df = store(sampled_df.filter(F.col("place") <= max_per_language))
    if sampled_df.count() <= _MAX_BROADCAST_SAMPLES:
        sampled_df = F.broadcast(sampled_df)
    return store(
        labelled_df.join(sampled_df, ["lang", "draw"]).dropDuplicates(["lang", "draw"])
    )


def _train_svms(
    examples_df: DataFrame, assignments: Sequence[tuple[int, str, int, int]]
) -> np.ndarray:
    """Train SVMs from (SVM ID, language, label sign, example quota) assignments. Return one weight row per SVM."""
    if not assignments:
        return np.zeros((0, 1 << _HASH_BITS), np.float32)
    assignments_df = examples_df.sparkSession.createDataFrame(
        pa.table(list(zip(*assignments)), ["machine", "lang", "sign", "quota"])
    )
    train_df = (
        examples_df.join(assignments_df, "lang")
        .filter("place <= quota")
        .select("machine", "sign", "draw", "text")
    )
    svm_groups = train_df.repartition(
        get_shuffle_partitions(train_df), "machine"
    ).groupBy("machine")
    trained = (
        svm_groups.applyInArrow(_train_svm, "machine long, weights array<float>")
        .toArrow()
        .sort_by("machine")
    )
    return np.stack(trained["weights"].to_numpy())


def _train_svm(examples: pa.Table) -> pa.Table:
    """Train a linear SVM with squared hinge loss using dual coordinate descent (Hsieh et al., 2008)."""
    examples = examples.sort_by([("draw", "ascending"), ("sign", "ascending")])
    full_texts = examples["text"].to_pylist()
    # Augment the data with an excerpt of each text so the SVM also sees short inputs, which are harder to classify.
    texts = pa.array(
        full_texts + [text[len(text) // 2 :][:_EXCERPT_CHARS] for text in full_texts]
    )
    signs = examples["sign"].to_pylist() * 2
    vectors = (
        vector
        for block in iter_text_slices(texts, row_cost=_ROW_OVERHEAD_BYTES)
        for vector in _vectorize_texts(texts[block])
    )
    sparse_rows = [
        (np.flatnonzero(vector), sign * vector[vector != 0])
        for vector, sign in zip(vectors, signs)
    ]

    weights = np.zeros(1 << _HASH_BITS)
    duals = np.zeros(len(sparse_rows))
    diagonal_term = 1 / (2 * _SLACK_PENALTY)
    rng = np.random.default_rng(0)
    for _ in range(_EPOCHS):
        for i in rng.permutation(len(sparse_rows)):
            indices, values = sparse_rows[i]
            gradient = weights[indices] @ values - 1 + diagonal_term * duals[i]
            if step := max(-duals[i], -gradient / (1 + diagonal_term)):
                duals[i] += step
                weights[indices] += step * values
    return pa.table(
        {"machine": examples["machine"][:1], "weights": [weights.astype(np.float32)]}
    )
