"""Tests that each query with a reference SQL statement returns the same columns and rows as that statement."""

import inspect

import pytest

from tests.helpers import CLUSTER_LIKE_CONF, assert_same_rows, run_sql, session_settings
from threadtone.queries.catalog import QUERIES

STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (statement := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
}


def assert_matches_sql(spark, query_name, data_dir):
    expected_columns, expected_rows = run_sql(data_dir, STATEMENTS[query_name])
    result_df = QUERIES[query_name](spark, data_dir)
    assert result_df.columns == expected_columns
    assert expected_rows, "an empty result would prove nothing"
    assert_same_rows(result_df.collect(), expected_rows)


@pytest.mark.parametrize("name", STATEMENTS)
def test_matches_sql_on_sample_data(spark, sample_dir, name):
    assert_matches_sql(spark, name, sample_dir)


@pytest.mark.parametrize("name", STATEMENTS)
def test_matches_sql_on_edge_cases_with_cluster_conf_and_non_utc_time_zone(
    spark, awkward_dir, name
):
    with session_settings(
        spark, {**CLUSTER_LIKE_CONF, "spark.sql.session.timeZone": "Pacific/Auckland"}
    ):
        assert_matches_sql(spark, name, awkward_dir)
