"""Test that every query with reference SQL returns the same rows as DuckDB."""

import re
from importlib import resources

import pytest

from hearthlake.catalogue import PACKAGES, get_package_queries
from hearthlake.duckdb_sql import duckdb_sql
from hearthlake.plans.queries import rebuild_market_history
from tests.builders import physical_plan
from tests.comparing import assert_matches_sql

QUERIES_WITH_SQL = [
    (package, name)
    for package in PACKAGES
    for name in get_package_queries(package)
    if resources.files(f"hearthlake.{package}").joinpath("sql", f"{name}.sql").is_file()
]


@pytest.mark.parametrize(("package", "name"), QUERIES_WITH_SQL)
def test_query_matches_sql_on_edge_cases(spark, odd_dir, package, name):
    result = get_package_queries(package)[name](spark, odd_dir)
    assert_matches_sql(result, duckdb_sql(package, name), odd_dir)
    assert not re.search("Cartesian|NestedLoop|BatchEvalPython", physical_plan(result))


def test_rebuilt_market_history_matches_sql_on_sample_data(spark, sample_dir):
    result = rebuild_market_history(spark, sample_dir)
    assert_matches_sql(result, duckdb_sql("operators", "market_metrics"), sample_dir)
