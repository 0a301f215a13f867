"""Check that every query with a deterministic result matches its reference SQL statement."""

import importlib
import importlib.util

import pytest

from fitmill.plans.catalog import find_queries
from tests.comparison import assert_matches_sql


def find_queries_with_sql():
    for name, query in find_queries().items():
        module = f"{query.__module__}_sql"
        if importlib.util.find_spec(module) and (
            sql := getattr(importlib.import_module(module), name.upper(), None)
        ):
            yield pytest.param(query, sql, id=name)


@pytest.mark.parametrize("folder", ["data_dir", "awkward_dir"])
@pytest.mark.parametrize(("query", "sql"), list(find_queries_with_sql()))
def test_query_matches_reference_sql(spark, request, folder, query, sql):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(query(spark, data_dir), sql, data_dir)
