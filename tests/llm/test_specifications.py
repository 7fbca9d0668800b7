"""Compare queries that have exact results against their brute-force reference SQL."""

import duckdb
import pytest

from headroom.llm import queries
from tests.support import assert_same_rows, collect_rows


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.boilerplate_free_texts, queries.BOILERPLATE_FREE_TEXTS_SQL),
        (queries.exact_copies, queries.EXACT_COPIES_SQL),
        (queries.url_verdicts, queries.URL_VERDICTS_SQL),
    ],
    ids=["lines", "copies", "urls"],
)
def test_query_matches_reference_sql(spark, sample_dir, query, statement):
    connection = duckdb.connect()
    for table in ("documents", "pages"):
        connection.read_parquet(str(sample_dir / f"{table}.parquet")).create_view(table)
    expected = connection.sql(statement)
    result_df = query(spark, str(sample_dir))
    assert result_df.columns == expected.columns
    assert_same_rows(collect_rows(result_df), expected.fetchall())
