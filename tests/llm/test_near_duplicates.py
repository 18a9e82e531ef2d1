import random
from collections import Counter, defaultdict
from itertools import combinations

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
from transitloom.llm.darts import compute_dart_signatures
from transitloom.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_classes,
)
from transitloom.llm.queries import near_duplicates
from transitloom.llm.rare_shingles import find_cross_class_candidates


def brute_force_class_ids(texts):
    """Map each document to the lowest ID in its near-duplicate class by comparing all pairs that share a shingle."""
    shingle_counts = {}
    inverted_index = defaultdict(list)
    for doc_id, text in texts.items():
        words = text.lower().split()
        shingle_counts[doc_id] = Counter(
            tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))
        )
        for shingle in shingle_counts[doc_id]:
            inverted_index[shingle].append(doc_id)
    class_ids = {doc_id: doc_id for doc_id in texts}
    for a, b in {
        pair
        for doc_ids in set(map(tuple, inverted_index.values()))
        for pair in combinations(doc_ids, 2)
    }:
        overlap = sum(
            min(shingle_counts[a][shingle], shingle_counts[b][shingle])
            for shingle in shingle_counts[a].keys() & shingle_counts[b].keys()
        )
        if class_ids[a] != class_ids[b] and 9 * overlap >= 4 * (
            shingle_counts[a].total() + shingle_counts[b].total()
        ):
            min_id, max_id = sorted((class_ids[a], class_ids[b]))
            class_ids = {
                doc_id: min_id if class_id == max_id else class_id
                for doc_id, class_id in class_ids.items()
            }
    return class_ids


@pytest.mark.parametrize(
    ("first", "second"),
    [
        ([1, 1, 1, 1], [1, 1, 1, 0]),
        ([5, 1, 0], [2, 3, 9]),
        ([0.25, 300], [0.75, 100]),
        ([1] * 9000, [1, 1, 0] * 3000),
    ],
)
def test_signature_match_rate_approximates_weighted_jaccard(first, second):
    weights = np.array([first, second], float)
    set_ids, element_ids = np.nonzero(weights)
    first_signature, second_signature = compute_dart_signatures(
        set_ids, element_ids.astype(np.uint64), weights[set_ids, element_ids], 4000
    )
    assert np.mean(first_signature == second_signature) == pytest.approx(
        weights.min(axis=0).sum() / weights.max(axis=0).sum(), abs=0.03
    )


def test_sample_matches_brute_force(spark, sample_dir, sample_texts):
    result = near_duplicates(spark, sample_dir).collect()
    expected = brute_force_class_ids(sample_texts)
    assert {row.doc_id: row.class_id for row in result} == expected
    assert {row.doc_id: row.class_size for row in result if row.kept} == Counter(
        expected.values()
    )


def test_transitive_near_duplicates_match_brute_force(spark):
    rng = random.Random(2)
    versions = [generate_text("root", 100).split()]
    for i in range(300):
        words = list(rng.choice(versions))
        for _ in range(rng.randint(1, 4)):
            words[rng.randrange(len(words))] = f"edit{i}"
        versions.append(words)
    texts = dict(enumerate(map(" ".join, versions)))
    expected = brute_force_class_ids(texts)
    assert 20 < len(set(expected.values())) < 200
    assert (
        dict(
            collect_sorted_tuples(
                find_near_duplicate_classes(table(spark, texts.items())),
                "doc_id",
                "class_id",
            )
        )
        == expected
    )


def test_threshold_is_inclusive_and_shingles_are_weighted_by_count(spark):
    words = generate_text("edge", 104).split()
    other_words = generate_text("other", 104).split()
    word_lists = [
        words,
        words[:84],
        other_words,
        other_words[:83],
        ["la"] * 50,
        ["la"] * 100,
        ["LA"] * 45,
    ]
    result = find_near_duplicate_classes(
        create_documents_df(spark, map(" ".join, word_lists))
    )
    assert [
        class_id for _, class_id in collect_sorted_tuples(result, "doc_id", "class_id")
    ] == [0, 0, 2, 3, 4, 5, 4]


def test_common_shingles_do_not_generate_candidate_pairs(spark):
    shingles_by_node = {
        node: [*range(70), *range(1000 * node, 1000 * node + 15)]
        for node in range(1, 200)
    }
    shingles_by_node[200] = shingles_by_node[1][:-1]
    rows = [
        (node, node, len(shingles), shingle)
        for node, shingles in shingles_by_node.items()
        for shingle in shingles
    ]
    shingles_df = spark.createDataFrame(
        rows, "node long, component long, size long, element long"
    )
    assert collect_sorted_tuples(find_cross_class_candidates(shingles_df, 0.8)) == [
        (1, 200)
    ]


def test_handles_edge_cases_and_empty_input(spark):
    documents = table(spark, make_edge_case_rows())
    result = find_near_duplicate_classes(documents).collect()
    assert get_sorted_ids(result) == get_sorted_ids(make_edge_case_rows())
    assert get_sorted_ids(row for row in result if row.class_id == 1) == [1, 2, 3, None]
    deduplicated_df = drop_near_duplicates(documents)
    assert get_sorted_ids(deduplicated_df.collect()) == [-6, 1, 4, 2**62, 5, 5, None]
    assert set(collect_sorted_tuples(deduplicated_df)) <= set(
        collect_sorted_tuples(documents)
    )
    assert drop_near_duplicates(table(spark, [])).collect() == []
