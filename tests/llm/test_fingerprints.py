import random

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import make_edge_case_rows, get_sorted_ids, table
from transitloom.llm.fingerprints import (
    SKETCH_WIDTH,
    compare_fingerprints,
    compare_sketches,
    fingerprint,
    fingerprint_documents,
    build_sketch,
)


def make_paragraphs(numbers):
    return "\n".join(f"Paragraph {number}." for number in numbers)


def compare_text_pairs(spark, pairs):
    texts = spark.createDataFrame(list(pairs), "old string, new string")
    sketches = texts.select(
        build_sketch(F.col("old")).alias("old"), build_sketch(F.col("new")).alias("new")
    )
    old, new = F.col("old"), F.col("new")
    return sketches.select(
        compare_sketches(old, new).alias("change"),
        compare_fingerprints(fingerprint(old), fingerprint(new)).alias("from_stored"),
        old["digests"].alias("old"),
        new["digests"].alias("new"),
    ).collect()


def test_sketch_decoding_recovers_exact_paragraph_diff(spark):
    rng = random.Random(3)
    version_pairs = [
        [set(rng.sample(range(150), rng.randrange(1, 150))) for _ in "ab"]
        for _ in range(150)
    ]
    rows = compare_text_pairs(
        spark,
        ([make_paragraphs(version) for version in pair] for pair in version_pairs),
    )
    for (old, new), row in zip(version_pairs, rows):
        assert sorted(row.change.removed) == sorted(set(row.old) - set(row.new))
        assert sorted(row.change.added) == sorted(set(row.new) - set(row.old))
        assert row.change.likeness == pytest.approx(len(old & new) / len(old | new))
        assert row.from_stored == (
            row.change if row.change.width == SKETCH_WIDTH else None
        )
    assert {row.change.width for row in rows} >= {SKETCH_WIDTH, 4 * SKETCH_WIDTH}


def test_sketch_width_depends_on_diff_size_not_document_length(spark):
    long_text = make_paragraphs(range(20_000))
    edited, rewritten = compare_text_pairs(
        spark,
        [
            (long_text, make_paragraphs(range(2, 20_003))),
            (long_text, "Something else."),
        ],
    )
    assert (len(edited.from_stored.removed), len(edited.from_stored.added)) == (2, 3)
    assert rewritten.from_stored is None
    assert (len(rewritten.change.removed), rewritten.change.likeness) == (20_000, 0)


def test_ignores_paragraph_order_duplicates_and_blank_lines(spark):
    rows = compare_text_pairs(
        spark, [("a\nb", "b\n\n \na\na"), (None, ""), (" \n", None), (None, "a")]
    )
    assert (
        [row.change.likeness for row in rows]
        == [row.from_stored.likeness for row in rows]
        == [1, 1, 1, 0]
    )


def test_handles_edge_cases_and_empty_input(spark):
    result = fingerprint_documents(table(spark, make_edge_case_rows())).collect()
    assert get_sorted_ids(result) == get_sorted_ids(make_edge_case_rows())
    assert len({row.fingerprint for row in result if row.doc_id in (1, 2, 3)}) == 1
    assert len({row.fingerprint for row in result}) == 7
    assert max(len(row.fingerprint) for row in result) < 5000
    assert fingerprint_documents(table(spark, [])).collect() == []
