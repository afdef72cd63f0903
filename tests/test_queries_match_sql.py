"""Check that each query with a DuckDB reference statement returns the same columns, types and rows."""

from __future__ import annotations

import importlib.util

import pytest

from floorglow.plans import (
    Query,
    discover_queries,
    audience,
    cleaning,
    extracts,
    statistics,
)
from tests.support.compare import assert_same_rows
from tests.support.dataset import Dataset


def get_reference_sql(query: Query) -> str | None:
    sql_module = f"{query.__module__}_sql"
    return importlib.util.find_spec(sql_module) and getattr(
        importlib.import_module(sql_module), query.__name__.upper(), None
    )


SQL_BY_QUERY = {
    query: statement
    for query in discover_queries().values()
    if (statement := get_reference_sql(query))
}


@pytest.fixture(scope="module", autouse=True)
def started(dataset, request):
    selected_queries = [
        item.callspec.params["query"]
        for item in request.session.items
        if item.originalname == "test_rows"
    ]
    dataset.start(*selected_queries)


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_rows(dataset, query):
    actual = dataset.arrow(query)
    expected = dataset.sql_arrow(SQL_BY_QUERY[query])
    assert expected.num_rows > 0
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_same_rows(actual, expected)


def test_rows_match_with_broadcast_disabled(dataset, no_broadcast):
    queries = [
        extracts.visit_extract,
        statistics.legacy_sensor_stats,
        cleaning.vendor_blacklist_filter,
        cleaning.rssi_iqr_trim,
        audience.area_dwell,
        audience.device_positions,
    ]
    with Dataset(no_broadcast, dataset.folder) as no_broadcast_dataset:
        no_broadcast_dataset.start(*queries)
        for query in queries:
            assert_same_rows(
                no_broadcast_dataset.arrow(query),
                dataset.sql_arrow(SQL_BY_QUERY[query]),
            )
