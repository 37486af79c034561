"""Test that deterministic registered queries match their DuckDB reference SQL and all queries handle empty input."""

import importlib
import importlib.util
import re

import pytest

from tapewick.plans.registry import named_queries
from tests.comparing import assert_matches_sql, get_physical_plan

QUERIES = named_queries()


def get_reference_sql(query_name: str) -> str | None:
    module_name = QUERIES[query_name].__module__ + "_sql"
    return (
        getattr(importlib.import_module(module_name), query_name.upper(), None)
        if importlib.util.find_spec(module_name)
        else None
    )


QUERIES_WITH_SQL = [name for name in QUERIES if get_reference_sql(name)]


@pytest.mark.parametrize("data", ["sf0.01", "awkward"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, data_folder, duck, name, data):
    result_df = QUERIES[name](spark, data_folder(data))
    assert_matches_sql(result_df, duck(data), get_reference_sql(name))
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|EvalPython",
        get_physical_plan(result_df),
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_reference_sql_returns_rows_for_edge_case_data(duck, name):
    assert duck("awkward").sql(
        f"SELECT count(*) FROM ({get_reference_sql(name)})"
    ).fetchall() != [(0,)]


@pytest.mark.parametrize("name", QUERIES)
def test_query_runs_on_empty_tables(spark, data_folder, duck, name):
    result_df = QUERIES[name](spark, data_folder("empty"))
    if name in QUERIES_WITH_SQL:
        assert_matches_sql(result_df, duck("empty"), get_reference_sql(name))
    else:
        assert result_df.toArrow().column_names == result_df.columns
