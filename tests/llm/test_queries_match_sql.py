"""Test the corpus queries that can be expressed in SQL against their SQL equivalents."""

import pytest

from scanprep.llm import queries, queries_sql
from tests.llm.corpus import sample_folder
from tests.support.checks import assert_matches_sql

CORPUS_TABLES = ("documents", "embeddings", "benchmark", "pages")
SQL_BY_QUERY = {
    queries.url_verdicts: queries_sql.URL_VERDICTS,
    queries.benchmark_leaks: queries_sql.BENCHMARK_LEAKS,
    queries.duplicate_embeddings: queries_sql.DUPLICATE_EMBEDDINGS,
    queries.duplicate_documents: queries_sql.DUPLICATE_DOCUMENTS,
    queries.source_divergence: queries_sql.SOURCE_DIVERGENCE,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_sql(spark, query):
    assert_matches_sql(
        query(spark, sample_folder()),
        SQL_BY_QUERY[query],
        sample_folder(),
        CORPUS_TABLES,
    )
