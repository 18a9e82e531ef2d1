import duckdb
import pytest

from tests.support.compare import collect_sorted_tuples
from transitloom.llm import definitions, queries


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.quality_verdicts, definitions.BASE_QUALITY_COUNTS),
        (queries.personal_data_spans, definitions.BASE_PERSONAL_DATA),
    ],
    ids=["quality", "personal data"],
)
def test_query_matches_reference_sql(spark, sample_dir, query, statement):
    with duckdb.connect() as conn:
        conn.execute(f"CREATE VIEW documents AS FROM '{sample_dir}/documents.parquet'")
        expected = conn.sql(statement)
        assert collect_sorted_tuples(
            query(spark, sample_dir), *expected.columns
        ) == sorted(expected.fetchall(), key=str)
