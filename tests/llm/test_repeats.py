import hashlib
import os
import random
import re
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    make_edge_case_rows,
    get_sorted_ids,
    create_documents_df,
    generate_text,
    table,
)
from tests.support.compare import collect_sorted_tuples
from transitloom.llm.queries import repeated_substrings
from transitloom.llm.repeats import find_repeats, remove_repeats
from transitloom.llm.suffix_array import longest_previous_factors, suffix_array


def brute_force_by_bytes(texts, window_size, keep_first):
    """Yield the number of removed spans and the remaining bytes for each text."""
    encoded_texts = [text.encode() for text in texts]
    hashes_by_text = [
        [
            hash(content[i : i + window_size])
            for i in range(len(content) - window_size + 1)
        ]
        for content in encoded_texts
    ]
    hash_counts = Counter(
        window_hash for hashes in hashes_by_text for window_hash in hashes
    )
    seen = set()
    for content, hashes in zip(encoded_texts, hashes_by_text):
        removal_mask = np.zeros(len(content), bool)
        for i, window_hash in enumerate(hashes):
            if window_hash in seen if keep_first else hash_counts[window_hash] > 1:
                removal_mask[i : i + window_size] = True
            seen.add(window_hash)
        yield sum(
            is_removed for is_removed, _ in groupby(removal_mask.tolist())
        ), np.frombuffer(content, np.uint8)[~removal_mask].tobytes()


def brute_force_by_words(texts, window_size, keep_first):
    """Yield the byte spans covered by repeated word n-grams for each text."""
    encoded_texts = [text.encode() for text in texts]
    words_by_text = [content.split() for content in encoded_texts]
    hashes_by_text = [
        [
            hash(tuple(words[i : i + window_size]))
            for i in range(len(words) - window_size + 1)
        ]
        for words in words_by_text
    ]
    hash_counts = Counter(
        window_hash for hashes in hashes_by_text for window_hash in hashes
    )
    seen = set()
    for content, hashes in zip(encoded_texts, hashes_by_text):
        word_offsets = [0, *(match.end() for match in re.finditer(rb"\S+\s*", content))]
        spans = []
        for i, window_hash in enumerate(hashes):
            if window_hash in seen if keep_first else hash_counts[window_hash] > 1:
                start = (
                    spans.pop()[0]
                    if spans and spans[-1][1] >= word_offsets[i]
                    else word_offsets[i]
                )
                spans.append((start, word_offsets[i + window_size]))
            seen.add(window_hash)
        yield spans


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.sampled_from([b"\0", b"a", b"\xff", b"abababab"]), max_size=30).map(
        b"".join
    ),
    st.integers(1, 20),
)
def test_suffix_array_and_longest_previous_factors_match_brute_force(content, depth):
    starts = np.arange(max(0, len(content) - depth + 1))
    suffixes, lcp = suffix_array(np.frombuffer(content, np.uint8), starts, depth)

    def common_prefix_length(a, b):
        return len(
            os.path.commonprefix([content[a : a + depth], content[b : b + depth]])
        )

    assert suffixes.tolist() == sorted(
        starts, key=lambda start: content[start : start + depth]
    )
    assert lcp[1:-1].tolist() == [
        common_prefix_length(a, b) for a, b in zip(suffixes, suffixes[1:])
    ]
    expected = [
        max(
            (common_prefix_length(prev_start, start) for prev_start in range(start)),
            default=0,
        )
        for start in suffixes
    ]
    assert longest_previous_factors(suffixes, lcp).tolist() == expected


@pytest.mark.parametrize(
    ("keep_first", "passages_per_task"),
    [(True, 4000), (False, 4000), (True, 12), (False, 12)],
)
def test_matches_brute_force_with_and_without_anchor_splitting(
    spark, keep_first, passages_per_task
):
    rng = random.Random(5)
    passages = [
        generate_text("common", 12),
        generate_text("rare", 8),
        "é" * 30,
        "ab" * 13,
        "x" * 25,
        "y" * 24,
    ]

    def generate_snippet():
        text = rng.choice([*passages, passages[0], generate_text(rng.random(), 4)])
        return text[rng.randrange(8) : len(text) - rng.randrange(8)]

    texts = [
        "".join(generate_snippet() for _ in range(rng.randrange(5))) for _ in range(200)
    ]
    texts += [*texts[:20], "z" * 25, "q" * 24, "qr" * 200]
    result = (
        find_repeats(
            create_documents_df(spark, texts), 24, keep_first, passages_per_task
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [(len(row.spans), row.kept) for row in result] == list(
        brute_force_by_bytes(texts, 24, keep_first)
    )


def test_sample_matches_brute_force(spark, sample_dir, sample_texts):
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(remaining_bytes),
            n_spans,
            hashlib.sha256(remaining_bytes).hexdigest(),
        )
        for (doc_id, text), (n_spans, remaining_bytes) in zip(
            sample_texts.items(),
            brute_force_by_bytes(sample_texts.values(), 400, False),
        )
    ]
    word_spans = brute_force_by_words(sample_texts.values(), 51, False)
    expected = [
        (*row, sum(end - start for start, end in spans))
        for row, spans in zip(expected, word_spans)
    ]
    assert sorted(
        collect_sorted_tuples(repeated_substrings(spark, sample_dir))
    ) == sorted(expected)


def test_keeps_first_occurrence_and_respects_utf8_boundaries(spark):
    # In UTF-8, "é" and "ĩ" share their last byte, and "è" and "ê" share their first.
    rows = [
        (7, "é a shared passage è"),
        (None, "é a shared passage è"),
        (8, "ĩ a shared passage ê"),
        (9, "a shared"),
    ]
    result = remove_repeats(table(spark, rows), min_bytes=12)
    assert collect_sorted_tuples(result, "doc_id", "text", "n_chars") == [
        (7, "é a shared passage è", 20),
        (8, "ĩê", 2),
        (9, "a shared", 8),
    ]


def test_handles_edge_cases_and_empty_input(spark):
    documents = table(spark, make_edge_case_rows())
    result = find_repeats(documents, keep_first=False).collect()
    assert get_sorted_ids(result) == get_sorted_ids(make_edge_case_rows())
    assert all(row.spans == [] and len(row.kept) == row.n_bytes for row in result)
    assert collect_sorted_tuples(remove_repeats(documents)) == collect_sorted_tuples(
        documents
    )
    assert remove_repeats(table(spark, [])).collect() == []


def test_collapses_long_single_character_run(spark):
    assert collect_sorted_tuples(
        remove_repeats(create_documents_df(spark, ["a" * 2_000_000 + "b"])), "text"
    ) == [("ab",)]


def test_removal_threshold_uses_byte_length_not_word_count(spark):
    short_passage, long_passage = (
        " ".join(f"{prefix}{i:05d}" for i in range(57)) + "." for prefix in "sl"
    )
    texts = [
        f"<{short_passage}>",
        f"({short_passage})",
        f"<{long_passage}.>",
        f"({long_passage}.)",
        generate_text("alone", 200),
    ]
    result = (
        find_repeats(create_documents_df(spark, texts), keep_first=False)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.n_bytes for row in result] == [401, 401, 402, 402, len(texts[4])]
    assert [row.n_bytes - len(row.kept) for row in result] == [0, 0, 400, 400, 0]


def test_reports_repeats_over_fifty_words_even_below_removal_threshold(spark, tmp_path):
    fifty_words, fifty_one_words = (
        " ".join(f"{prefix}{i:02d}" for i in range(n_words))
        for prefix, n_words in [("f", 50), ("l", 51)]
    )
    texts = [
        f"a {fifty_words} b",
        f"c {fifty_words} d",
        f"e {fifty_one_words} f",
        f"g {fifty_one_words} h".replace(" ", "\n"),
        generate_text("alone", 200),
    ]
    create_documents_df(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    result = repeated_substrings(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [row.n_removed for row in result] == [0, 0, 0, 0, 0]
    assert [row.n_passage_bytes for row in result] == [0, 0, 204, 204, 0]


@pytest.mark.parametrize(
    ("keep_first", "passages_per_task"), [(True, 4000), (False, 12)]
)
def test_word_spans_match_brute_force_with_and_without_anchor_splitting(
    spark, keep_first, passages_per_task
):
    rng = random.Random(6)
    passages = [
        generate_text("common", 14).split(),
        generate_text("rare", 10).split(),
        ["é"] * 11,
        ["a", "b\u00a0c"] * 5,
    ]

    def generate_snippet():
        words = rng.choice(
            [*passages, passages[0], generate_text(rng.random(), 4).split()]
        )[rng.randrange(4) :]
        return "".join(rng.choice([" ", " ", "\r\n", "\t "]) + word for word in words)

    texts = [
        "".join(generate_snippet() for _ in range(rng.randrange(5)))[rng.randrange(3) :]
        for _ in range(150)
    ]
    texts += [
        *texts[:20],
        " " * 500,
        "x" * 500,
        "x" * 500,
        "z " * 9,
        "q " * 8,
        "q r " * 200,
    ]
    result = find_repeats(
        create_documents_df(spark, [*texts, None]),
        400,
        keep_first,
        passages_per_task,
        min_words=8,
    )
    spans = [
        list(map(tuple, row.word_spans)) for row in result.orderBy("doc_id").collect()
    ]
    assert spans == [*brute_force_by_words(texts, 8, keep_first), []]
