import pytest

from tests.support import assert_matches_sql, sample_data_dir
from tripmart.llm import duckdb_sql, queries

SQL_BY_QUERY = {
    queries.filter_order_counts: duckdb_sql.FILTER_ORDER_COUNTS,
    queries.benchmark_overlaps: duckdb_sql.BENCHMARK_OVERLAPS,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_corpus_query_matches_reference_sql(spark, query):
    data_dir = sample_data_dir("sf0.01")
    assert_matches_sql(query(spark, data_dir), SQL_BY_QUERY[query], data_dir)
