import zlib
from collections import defaultdict

import pytest

from tests.llm.corpora import make_edge_case_rows, get_sorted_ids, generate_text, table
from tests.support.compare import collect_sorted_tuples
from transitloom.llm.queries import document_shards
from transitloom.llm.sharding import assign_shards, write_shards


def group_by_shard(rows):
    shards = defaultdict(list)
    for row in rows:
        shards[row.shard].append(row)
    return shards


def assert_balanced(rows, n_shards):
    shards = group_by_shard(rows)
    target_bytes = sum(row.size for row in rows) / n_shards
    assert sorted(shards) == list(range(n_shards))
    for shard_rows in shards.values():
        assert sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
        assert abs(sum(row.size for row in shard_rows) - target_bytes) <= max(
            0.04 * target_bytes, *(row.size for row in rows)
        )


def test_sample_shards_are_balanced(spark, sample_dir, sample_texts):
    rows = document_shards(spark, sample_dir).collect()
    assert_balanced(rows, 16)
    expected = [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()))
        for doc_id, text in sample_texts.items()
    ]
    assert sorted((row.doc_id, row.size, row.text_crc32) for row in rows) == sorted(
        expected
    )


def test_partitions_grid_into_quadrants(spark):
    documents = table(spark, [(cell, f"{cell:03}") for cell in range(400)])
    rows = assign_shards(
        documents, ["doc_id DIV 20", "doc_id % 20"], target_bytes=400
    ).collect()
    assert all(
        row.shard == 2 * (row.doc_id >= 200) + (row.doc_id % 20 >= 10) for row in rows
    )


def test_medians_are_weighted_by_bytes(spark):
    documents = table(
        spark, [(0, "a" * 299), (1, "b" * 99), (2, "c" * 99), (3, "d" * 99)]
    )
    assert collect_sorted_tuples(
        assign_shards(documents, ["doc_id"], n_shards=2), "doc_id", "shard"
    ) == [(0, 0), (1, 1), (2, 1), (3, 1)]


def test_splits_skewed_group_and_keeps_small_groups_colocated(spark):
    rows = [(doc_id, generate_text("hot", 10), "en", "web") for doc_id in range(1000)]
    rows += [
        (doc_id, generate_text(doc_id // 2, 10), "en", f"site {doc_id % 7}")
        for doc_id in range(1000, 3000)
    ]
    result = assign_shards(table(spark, rows), n_shards=5).collect()
    assert_balanced(result, 5)
    shard_by_doc_id = {row.doc_id: row.shard for row in result}
    assert all(
        shard_by_doc_id[doc_id] == shard_by_doc_id[doc_id + 1]
        for doc_id in range(1000, 3000, 2)
    )


def test_writes_all_edge_case_rows(spark, tmp_path):
    documents = table(spark, make_edge_case_rows())
    assignments = assign_shards(
        documents, ["lang", "n_chars", "double('nan')"], n_shards=3
    )
    assert get_sorted_ids(assignments.collect()) == get_sorted_ids(
        make_edge_case_rows()
    )
    assert collect_sorted_tuples(
        assignments.filter("doc_id IN (1, 2)"), "size", "text_crc32"
    ) == [(1, 0), (1, 0)]
    write_shards(documents, assignments, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert collect_sorted_tuples(
        written_df.select("document.*")
    ) == collect_sorted_tuples(documents)
    assert collect_sorted_tuples(
        written_df, "document.doc_id", "shard", "slot"
    ) == collect_sorted_tuples(assignments, "doc_id", "shard", "slot")


def test_handles_empty_input_and_rejects_zero_shards(spark):
    assert assign_shards(table(spark, []), n_shards=2).collect() == []
    with pytest.raises(ValueError, match="shards"):
        assign_shards(table(spark, []), n_shards=0)
