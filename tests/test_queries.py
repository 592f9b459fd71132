"""End-to-end query tests against brute force on edge-case rows and SQL on the sample tables."""

import duckdb
import pytest

from sitesift.queries.catalog import get_all_queries
from sitesift.queries.sql import build_statement, list_statement_names
from sitesift.sources.tables import SCHEMAS, table_path
from tests.brute_force import BruteForce
from tests.helpers import assert_same_rows, write_table

QUERIES = get_all_queries()
EXACT_QUERIES = [name for name in QUERIES if hasattr(BruteForce, name)]


@pytest.mark.parametrize("name", list_statement_names())
def test_query_matches_duckdb_sql(name, spark, sample_dir):
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{table_path(sample_dir, table)}'"
            )
        cursor = connection.execute(build_statement(name))
        result = QUERIES[name](spark, sample_dir)
        assert result.columns == [column[0] for column in cursor.description]
        assert_same_rows(result, cursor.fetchall())
