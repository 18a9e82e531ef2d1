"""Quality filtering with two base rules and robust multivariate outlier detection per language and source.

A document fails the base rules if it has fewer than 50 words or if more than half of its words are in repeated
trigrams, so null and empty texts fail. Each remaining document is mapped to a feature vector of transformed
statistics and rejected if its Mahalanobis distance exceeds a threshold. Distances use the minimum covariance
determinant (MCD) estimate of the document's peer group.

The peer group consists of documents with the same language and source that pass the base rules, with null treated
as a regular value. Small groups fall back to the whole language, then to the whole corpus. If the corpus is also
too small, only the base rules apply. Rows are not deduplicated. Texts are read once and never shuffled, and
no Python runs on the executors.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitloom.llm.corpus import document_struct, text_or_empty
from transitloom.llm.robust_covariance import (
    chi_square_quantile,
    estimate_robust_covariance,
    squared_mahalanobis_distance,
)
from transitloom.llm.text_statistics import text_statistics
from transitloom.scratch import materialize, store

# Maps each variance-stabilized feature expression to its minimum standard deviation.
# Without this floor, a single symbol would put a document infinitely far from a peer group that has none.
FEATURES = {
    "ln(word_chars / n_words)": 0.03,
    "asin(sqrt(n_symbols / word_chars))": 0.03,
    "asin(sqrt(n_capitals / word_chars))": 0.03,
    "asin(sqrt(n_punctuation / word_chars))": 0.03,
    "asin(sqrt(n_repeat_words / n_words))": 0.15,
    "asin(sqrt(n_dup_lines / n_lines))": 0.15,
}


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for quality filtering.

    Attributes:
        support: Fraction of each peer group assumed to be inliers.
        false_alarm_rate: Expected false positive rate for normally distributed inliers.
    """

    min_words: int = 50
    max_repeated_percent: int = 50
    support: float = 0.75
    false_alarm_rate: float = 1e-6
    min_peers: int = 50


def assess_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Evaluate the quality rules for each row.

    Returns `doc_id`, the `text_statistics` fields, `base_failed`, `distance` (null if not computed) and `kept`.
    """
    assessed = _apply_quality_rules(documents, F.col("doc_id"), rules)
    return assessed.select("doc_id", "counts.*", "base_failed", "distance", "kept")


def drop_low_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass the quality rules, unchanged."""
    return (
        _apply_quality_rules(documents, document_struct(), rules)
        .filter("kept")
        .select("document.*")
    )


def _apply_quality_rules(
    documents: DataFrame, passthrough_col: Column, rules: QualityRules
) -> DataFrame:
    peer_key = F.array(F.col("lang").cast("string"), F.col("source").cast("string"))
    counts = text_statistics(text_or_empty())
    doc_stats = materialize(
        documents.select(
            passthrough_col, peer_key.alias("peers"), counts.alias("counts")
        )
    )
    too_short = f"n_words < {max(rules.min_words, 1)}"
    too_repetitive = f"100 * n_repeat_words > {rules.max_repeated_percent} * n_words"
    df = (
        doc_stats.select("*", "counts.*")
        .withColumn("base_failed", F.expr(f"{too_short} OR {too_repetitive}"))
        .withColumn(
            "point", F.expr(f"IF(base_failed, NULL, array({', '.join(FEATURES)}))")
        )
    )

    strata = {
        f"estimate_{depth}": F.to_json(F.slice("peers", 1, depth))
        for depth in (2, 1, 0)
    }
    points = store(df.filter("NOT base_failed").select("point", "peers"))
    points = points.select(
        "point", F.explode(F.array(*strata.values())).alias("stratum")
    )
    estimates = estimate_robust_covariance(
        points, list(FEATURES.values()), rules.support, rules.min_peers
    )
    for name, stratum in strata.items():
        df = df.withColumn("stratum", stratum).join(
            estimates.toDF("stratum", name), "stratum", "left"
        )

    max_distance = chi_square_quantile(1 - rules.false_alarm_rate, len(FEATURES)) ** 0.5
    return (
        df.withColumn("estimate", F.when(~F.col("base_failed"), F.coalesce(*strata)))
        .withColumn("distance", F.sqrt(squared_mahalanobis_distance(len(FEATURES))))
        .withColumn(
            "kept",
            F.expr(f"NOT base_failed AND coalesce(distance <= {max_distance}D, true)"),
        )
    )
