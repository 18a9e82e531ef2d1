import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpora import (
    make_edge_case_rows,
    get_sorted_ids,
    create_documents_df,
    generate_text,
    table,
)
from tests.support.compare import collect_sorted_tuples
from transitloom.llm.quality import assess_quality, drop_low_quality
from transitloom.llm.queries import quality_verdicts
from transitloom.llm.robust_covariance import (
    chi_square_quantile,
    estimate_robust_covariance,
)


def reference_quality_counts(text):
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    return (
        len(words),
        len("".join(words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_python_reference(spark):
    rng = random.Random(1)
    fragments = [
        "a ",
        "b ",
        "a",
        "🙂",
        "#",
        "\n",
        "\r",
        "\t",
        "\x0b",
        "\xa0",
        "\x1c",
        " ",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(400)
    ] + ["a a a a", "a b c"]
    result = assess_quality(create_documents_df(spark, texts))
    columns = (
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    assert sorted(collect_sorted_tuples(result, *columns)) == [
        (doc_id, *reference_quality_counts(text)) for doc_id, text in enumerate(texts)
    ]


def test_covariance_estimate_is_robust_to_20_percent_outliers(spark):
    rng = np.random.default_rng(0)
    covariance = np.array([[1.0, 0.8], [0.8, 1.0]])
    points = np.vstack(
        [
            rng.multivariate_normal([3, -1], covariance, 1600),
            rng.normal([7, -5], 0.3, (400, 2)),
        ]
    )
    rows = [("large", point.tolist()) for point in points] + [("small", [0.0, 0.0])]
    [result] = estimate_robust_covariance(
        spark.createDataFrame(rows, "stratum string, point array<double>"), [0.01, 0.01]
    ).collect()
    scatter = np.linalg.inv(np.reshape(result.estimate.precision, (2, 2)))
    assert result.stratum == "large"
    assert result.estimate.center == pytest.approx([3, -1], abs=0.1)
    assert scatter / scatter[0, 0] == pytest.approx(covariance, abs=0.1)
    assert result.estimate.log_determinant == pytest.approx(
        np.log(np.linalg.det(scatter))
    )
    assert chi_square_quantile(0.975, 6) == pytest.approx(14.45, rel=0.01)


def test_detects_outliers_per_source(spark):
    def generate_uppercase_text(seed):
        return generate_text(seed).upper()

    rows = [(doc_id, generate_text(doc_id), "en", "essays") for doc_id in range(200)]
    rows += [
        (doc_id, generate_uppercase_text(doc_id), "en", None)
        for doc_id in range(200, 260)
    ]
    outliers = [
        (300, generate_uppercase_text(300), "en", "essays"),
        (301, generate_text(301), "en", None),
        (302, generate_uppercase_text(302), "xx", "tiny"),
    ]
    documents = table(
        spark, [*rows, *outliers, (303, generate_text(303), "en", "tiny")]
    )
    filtered_df = drop_low_quality(documents)
    assert filtered_df.dtypes == documents.dtypes
    assert collect_sorted_tuples(filtered_df) == collect_sorted_tuples(
        documents.filter("doc_id NOT IN (300, 301, 302)")
    )


def test_quality_predictions_match_labels(spark, sample_dir, sample_labels):
    predictions = {
        row.doc_id: row for row in quality_verdicts(spark, sample_dir).collect()
    }
    labeled_predictions = [
        (label["quality"], predictions[label["doc_id"]]) for label in sample_labels
    ]
    assert (
        np.mean(
            [
                row.kept
                for quality, row in labeled_predictions
                if quality and not row.base_failed
            ]
        )
        > 0.98
    )
    assert (
        np.mean([row.kept for quality, row in labeled_predictions if not quality])
        < 0.05
    )
    assert not any(row.kept and row.base_failed for row in predictions.values())


def test_handles_edge_cases_and_empty_input(spark):
    result = assess_quality(table(spark, make_edge_case_rows())).collect()
    assert get_sorted_ids(result) == get_sorted_ids(make_edge_case_rows())
    assert get_sorted_ids(row for row in result if row.kept) == [
        4,
        4,
        2**62,
        5,
        5,
        None,
    ]
    assert all(row.distance is None and row.kept != row.base_failed for row in result)
    assert (
        assess_quality(table(spark, [])).collect()
        == drop_low_quality(table(spark, [])).collect()
        == []
    )
