"""Test corpus jobs that have a SQL specification against its results in DuckDB."""

import duckdb
import pytest

from pisolake.llm import jobs
from pisolake.llm.specs import load_corpus_sql
from tests.comparison import assert_same_rows, collect_rows


@pytest.mark.parametrize("job", [jobs.similar_documents, jobs.top_collocations])
def test_job_matches_reference_sql(spark, sample_lake, job):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_lake}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(load_corpus_sql(job.__name__)).to_arrow_table()
    actual = job(spark, sample_lake).toArrow()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(collect_rows(actual), collect_rows(expected))
