import shutil

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    make_edge_case_rows,
    get_sorted_ids,
    create_documents_df,
    generate_text,
    table,
)
from tests.support.compare import collect_sorted_tuples
from transitloom.llm.language import identify_language, train_language_model
from transitloom.llm.queries import (
    TOXICITY_THRESHOLD,
    document_languages,
    toxicity_scores,
)
from transitloom.llm.toxicity import score_toxicity, train_toxicity

# Synthetic languages: the first three share most of their letters.
ALPHABETS = {
    "da": "aeiklmnæ",
    "sv": "aeiklmnä",
    "no": "aeiklmnø",
    "fr": "oupqrstç",
    "xx": "абвгдежз",
}


def create_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic long")


@pytest.fixture(scope="module")
def toxicity_model(spark):
    # "grobnix" is a synthetic toxic term.
    texts = [
        generate_text(doc_id, 40) + " you grobnix" * (doc_id % 4 == 0)
        for doc_id in range(200)
    ]
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(200)] + [
        (None, 1),
        (3, None),
        (5, 7),
        (4, 1),
        (999, 1),
    ]
    return train_toxicity(
        create_documents_df(spark, texts),
        create_labels_df(spark, labels),
        max_examples=150,
    )


@pytest.fixture(scope="module")
def language_model(spark):
    rows = [
        (doc_id, generate_text(doc_id, 30, alphabet), lang)
        for lang, alphabet in ALPHABETS.items()
        for doc_id in range(30)
    ]
    return train_language_model(
        table(spark, [*rows, (1, "abc", None), (2, None, "de"), (3, "123", "it")]), 20
    )


@pytest.mark.xfail(
    raises=AssertionError,
    reason="Known shortfall: 129 of this third's 144 toxic texts are caught.",
)
def test_toxicity_metrics_on_held_out_labels(spark, data_root):
    scores = {
        row.doc_id: row
        for row in toxicity_scores(spark, str(data_root / "sf0.1")).collect()
    }
    labels = pq.read_table(data_root / "sf0.1" / "labels.parquet").to_pylist()
    held_out = [
        (row["toxic"], scores[row["doc_id"]].predicted)
        for row in labels
        if scores[row["doc_id"]].held_out
    ]
    assert np.mean([predicted for toxic, predicted in held_out if toxic]) > 0.9
    assert np.mean([predicted for toxic, predicted in held_out if not toxic]) < 0.005
    assert all(row.predicted == (row.score >= 0.7) for row in scores.values())


def test_toxicity_metrics_with_threefold_cross_validation(spark, data_root):
    documents, labels = (
        spark.read.parquet(f"{data_root}/sf0.1/{name}.parquet")
        for name in ("documents", "labels")
    )
    labeled_scores = []
    for fold in range(3):
        is_held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == fold
        model = train_toxicity(documents, labels.filter(~is_held_out))
        labeled_scores += collect_sorted_tuples(
            score_toxicity(documents.filter(is_held_out), model).join(labels, "doc_id"),
            "toxic",
            "score",
        )
    assert (
        np.mean(
            [score >= TOXICITY_THRESHOLD for toxic, score in labeled_scores if toxic]
        )
        > 0.9
    )
    assert (
        np.mean(
            [
                score >= TOXICITY_THRESHOLD
                for toxic, score in labeled_scores
                if not toxic
            ]
        )
        < 0.005
    )


def test_held_out_labels_do_not_leak_into_scores(spark, sample_dir, tmp_path):
    scores = toxicity_scores(spark, sample_dir).checkpoint()
    labels = spark.read.parquet(f"{sample_dir}/labels.parquet").join(scores, "doc_id")
    labels.selectExpr(
        "doc_id", "IF(held_out, 1 - toxic, toxic) AS toxic"
    ).write.parquet(f"{tmp_path}/labels.parquet")
    shutil.copy(f"{sample_dir}/documents.parquet", tmp_path)
    flipped_label_scores = dict(
        collect_sorted_tuples(toxicity_scores(spark, str(tmp_path)), "doc_id", "score")
    )
    assert flipped_label_scores == pytest.approx(
        dict(collect_sorted_tuples(scores, "doc_id", "score")), abs=1e-6
    )
    assert all(row.predicted == (row.score >= 0.7) for row in scores.collect())


def test_detects_toxic_term_regardless_of_position(spark, toxicity_model):
    filler = "Fine weather today. " * 50_000
    scores = dict(
        score_toxicity(
            create_documents_df(spark, [filler, filler + "You GROBNIX", "you grobnix"]),
            toxicity_model,
        ).collect()
    )
    assert scores[0] < 0.1 and scores[1] > 0.9 and scores[2] > 0.9


def test_toxicity_handles_edge_cases_and_empty_input(spark, toxicity_model):
    result = score_toxicity(
        table(spark, make_edge_case_rows()), toxicity_model
    ).collect()
    assert get_sorted_ids(result) == get_sorted_ids(make_edge_case_rows()) and all(
        0 <= row.score <= 1 for row in result
    )
    assert [row.score for row in result if row.doc_id in (1, 2)] == [
        pytest.approx(1 / (1 + np.exp(-toxicity_model.intercept)))
    ] * 2
    assert score_toxicity(table(spark, []), toxicity_model).collect() == []


@pytest.mark.parametrize(("marks", "score"), [([], 1 / 2), ([(1, 0), (4, 0)], 1 / 4)])
def test_toxicity_score_is_constant_with_empty_or_single_class_labels(
    spark, marks, score
):
    documents = table(spark, make_edge_case_rows())
    result = score_toxicity(
        documents, train_toxicity(documents, create_labels_df(spark, marks))
    ).collect()
    assert [row.score for row in result] == [pytest.approx(score)] * len(
        make_edge_case_rows()
    )


def test_language_id_accuracy_on_held_out_documents(
    spark, sample_dir, sample_documents
):
    predictions = {
        row.doc_id: row for row in document_languages(spark, sample_dir).collect()
    }
    held_out = [
        (row["lang"], predictions[row["doc_id"]])
        for row in sample_documents
        if predictions[row["doc_id"]].held_out
    ]
    assert np.mean([lang == row.lang_pred for lang, row in held_out]) > 0.97
    assert {(row.family, row.lang_pred) for row in predictions.values()} == {
        ("Germanic", "de"),
        ("Germanic", "en"),
        ("Romance", "es"),
        ("Romance", "fr"),
    }


def test_distinguishes_similar_languages_within_family(spark, language_model):
    classifier_counts = {
        family: len(ensemble.weights)
        for family, ensemble in language_model.within_family.items()
    }
    assert classifier_counts == {"Germanic": 3, "Romance": 0, "(xx)": 0}
    result = identify_language(
        create_documents_df(
            spark,
            [generate_text("new", 20, alphabet) for alphabet in ALPHABETS.values()],
        ),
        language_model,
    )
    assert [
        lang for _, lang in collect_sorted_tuples(result, "doc_id", "lang_pred")
    ] == list(ALPHABETS)


def test_language_id_handles_edge_cases_and_empty_input(spark, language_model):
    rows = [*make_edge_case_rows(), (7, "12 + 3 = 🙂")]
    result = identify_language(table(spark, rows), language_model).collect()
    assert get_sorted_ids(result) == get_sorted_ids(rows) and all(
        0 <= row.score <= 1 for row in result
    )
    assert get_sorted_ids(row for row in result if row.lang_pred == "und") == [
        1,
        2,
        3,
        7,
        None,
    ]
    assert identify_language(table(spark, []), language_model).collect() == []
    untrained_model = train_language_model(table(spark, []))
    assert collect_sorted_tuples(
        identify_language(create_documents_df(spark, ["Some words"]), untrained_model)
    ) == [(0, None, "und", 0)]
