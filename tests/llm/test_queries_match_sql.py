"""Tests that corpus jobs expressible in SQL match their DuckDB reference queries."""

import duckdb
import pytest

from tests.support import assert_same_table
from tillwatch.llm import queries, queries_sql

REFERENCE_SQL = {
    queries.nearest_neighbours: queries_sql.NEAREST_NEIGHBOURS,
    queries.license_findings: queries_sql.LICENSE_FINDINGS,
    queries.embedding_groups: queries_sql.EMBEDDING_GROUPS,
    queries.document_groups: queries_sql.DOCUMENT_GROUPS,
}


@pytest.mark.parametrize("job", REFERENCE_SQL)
def test_job_matches_reference_sql(spark, usual_data, job):
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{usual_data}/{table}.parquet'"
            )
        assert_same_table(
            job(spark, usual_data), connection.sql(REFERENCE_SQL[job]).to_arrow_table()
        )
