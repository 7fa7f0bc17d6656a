import duckdb
import pytest

from tabwright.llm import queries, queries_sql


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.near_duplicate_groups, queries_sql.NEAR_DUPLICATE_GROUPS_SQL),
        (queries.benchmark_contamination, queries_sql.BENCHMARK_CONTAMINATION_SQL),
    ],
    ids=["near_duplicate_groups", "benchmark_contamination"],
)
def test_query_matches_equivalent_sql(spark, data_root, query, statement):
    data_dir = data_root / "sf0.01"
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.read_parquet(str(data_dir / f"{table}.parquet")).create_view(
                table
            )
        expected = connection.sql(statement)
        actual_df = query(spark, str(data_dir))
        assert actual_df.columns == expected.columns
        assert sorted(map(tuple, actual_df.collect())) == sorted(expected.fetchall())
