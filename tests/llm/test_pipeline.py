import corpus_pipeline
from tests.llm.corpora import make_edge_case_rows, get_sorted_ids, generate_text, table
from transitloom.scratch import store


def test_each_stage_processes_previous_stage_output(spark):
    passage = generate_text("passage", 60)
    rows = [(doc_id, generate_text(doc_id)) for doc_id in range(100, 180)] + [
        (200, generate_text(200).replace(" ", " ### ")),
        (201, generate_text(100) + " Indeed."),
        (202, f"{generate_text(202)}\n{passage}"),
        (203, f"{passage}\n{generate_text(203)}"),
        # The email address is synthetic test data.
        (204, f"{generate_text(204)} Ask kim@mail.example today."),
    ]
    input_df = stage_df = table(spark, rows + make_edge_case_rows())
    outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        stage_df = store(stage(spark, stage_df, ""))
        outputs[name] = stage_df.collect()
        assert name == "packing" or stage_df.dtypes == input_df.dtypes

    expected_ids = [*range(100, 180), 202, 203, 204, 4, 5, 5, 2**62, None]
    assert get_sorted_ids(outputs["quality_rules"]) == sorted(
        [*expected_ids, 201, 4], key=str
    )
    assert get_sorted_ids(outputs["near_duplicates"]) == sorted(expected_ids, key=str)
    texts = {row.doc_id: row.text for row in outputs["personal_data"]}
    assert all(texts[doc_id] == generate_text(doc_id) for doc_id in range(100, 180))
    assert texts[202].endswith(passage) and texts[203] == f"\n{generate_text(203)}"
    assert texts[204].endswith("Ask [EMAIL] today.")
    assert all(row.n_chars == len(row.text) for row in outputs["personal_data"])
    assert get_sorted_ids(
        row for row in outputs["packing"] if row.piece == 0
    ) == sorted(expected_ids, key=str)


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    table(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
