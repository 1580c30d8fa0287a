"""Test that each query with a reference SQL statement matches its result in DuckDB."""

import inspect

import pytest

from grantloom.cli import commands
from grantloom.session import run_concurrently
from tests.support import assert_matches_sql

COMMANDS = commands()
SQL_STATEMENTS = {
    name: statement
    for name, function in COMMANDS.items()
    if (statement := getattr(inspect.getmodule(function), f"{name.upper()}_SQL", None))
}


@pytest.fixture(scope="module")
def sessions(spark, generated, awkward, empty):
    """Create one SparkSession per dataset location so all three can be checked concurrently."""
    return {location: spark.newSession() for location in (generated, awkward, empty)}


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_reference_sql(spark, sessions, name):
    def check_dataset(location):
        assert_matches_sql(
            COMMANDS[name](sessions[location], location), location, SQL_STATEMENTS[name]
        )

    run_concurrently(spark, check_dataset, sessions)


def test_every_sql_constant_has_matching_query():
    modules = {inspect.getmodule(function) for function in COMMANDS.values()}
    sql_constants = {
        name for module in modules for name in vars(module) if name.endswith("_SQL")
    }
    assert sql_constants == {f"{name.upper()}_SQL" for name in SQL_STATEMENTS}
