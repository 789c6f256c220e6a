"""Compare each built-in query with its brute-force reference and, if available, its DuckDB SQL."""

import duckdb
import pytest

from needlemill.queries import duckdb_sql
from needlemill.queries.catalog import QUERIES
from needlemill.sources.tables import SCHEMAS
from tests.support import assert_matches_brute_force, assert_rows_equal, running


@pytest.fixture(scope="module")
def sample_results(request, spark, sample):
    with running(request, QUERIES, spark, sample) as results:
        yield results


@pytest.fixture(scope="module")
def odd_results(request, cramped, odd):
    with running(request, QUERIES, cramped, odd) as results:
        yield results


def assert_matches_reference(rows, query_name, dataset):
    assert rows
    assert_matches_brute_force(rows, query_name, dataset)
    if sql := getattr(duckdb_sql, query_name.upper(), None):
        with duckdb.connect() as conn:
            for table in SCHEMAS:
                conn.read_parquet(f"{dataset.data_dir}/{table}.parquet").create_view(
                    table
                )
            assert_rows_equal(rows, conn.execute(sql).fetchall())


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_on_sample_tables(name, sample_results, sample):
    assert_matches_reference(sample_results[name].result(), name, sample)


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_on_edge_cases_with_small_limits(
    name, odd_results, odd
):
    assert_matches_reference(odd_results[name].result(), name, odd)
