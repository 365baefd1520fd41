"""Compare each query's output with its reference SQL, where one exists."""

from __future__ import annotations

import inspect
from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from tests.support import (
    LARGE_TABLE_CONF,
    assert_same_rows,
    configured,
    run_sql,
    tuples,
)

QUERY_GROUPS = ("files", "features", "datasets", "cards", "scores", "alerts", "streams")

# Spark configuration overrides for each dataset fixture.
CONF_BY_DATASET = {"small_data": {}, "odd_data": LARGE_TABLE_CONF, "empty_data": {}}


def _queries_with_sql():
    for group in QUERY_GROUPS:
        query_module = import_module(f"riskloom.queries.{group}")
        sql_module = import_module(f"riskloom.queries.{group}_sql")
        for name, query in inspect.getmembers(query_module, inspect.isfunction):
            if query.__module__ == query_module.__name__ and not name.startswith("_"):
                if sql := getattr(sql_module, name.upper(), None):
                    yield pytest.param(query, sql, id=name)


@pytest.fixture(scope="module")
def results(request, spark):
    """Yield futures for the selected queries, run concurrently as each leaves most cores idle."""

    def run_query(query, data_dir, conf):
        session = spark.newSession()
        with configured(session, conf):
            df = query(session, data_dir)
            return df.columns, tuples(df)

    module_tests = [
        item for item in request.session.items if item.parent is request.node
    ]
    selected_cases = [item.callspec.params for item in module_tests]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (case["query"], case["data"]): pool.submit(
            run_query,
            case["query"],
            request.getfixturevalue(case["data"]),
            CONF_BY_DATASET[case["data"]],
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", CONF_BY_DATASET)
@pytest.mark.parametrize(("query", "sql"), list(_queries_with_sql()))
def test_query_matches_reference_sql(request, results, query, sql, data):
    columns, rows = results[query, data].result()
    expected_columns, expected_rows = run_sql(sql, request.getfixturevalue(data))
    assert columns == expected_columns
    assert_same_rows(rows, expected_rows)
