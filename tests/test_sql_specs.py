"""Tests that every query with a SQL spec returns exactly the same result as that spec."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from giftloom.catalog import discover_queries
from giftloom.sql_specs import has_spec
from tests.conftest import DATA_KINDS
from tests.helpers import assert_same_rows, run_spec

QUERIES = {name: query for name, query in discover_queries().items() if has_spec(name)}

# Individual steps run only on the "odd" dataset; the jobs built from them cover the other datasets.
CASES = [
    (name, kind)
    for name, query in QUERIES.items()
    for kind in (["odd"] if ".steps." in query.__module__ else DATA_KINDS)
]

# File path columns are not compared because a SQL spec cannot derive them from the tables.
LOCATION_COLUMNS = {
    "input_manifest": ["path"],
    "file_manifest": ["path"],
    "curated_layer": ["path"],
    "analysis_layer": ["path"],
    "file_ingest": ["source", "target"],
}


@pytest.fixture(scope="module")
def runs(request, open_tables):
    """Run the selected cases concurrently, since a single case leaves most cores idle."""

    def run_case(name, kind):
        tables = open_tables(kind)
        result = QUERIES[name](*tables).drop(*LOCATION_COLUMNS.get(name, ()))
        return result.toArrow(), run_spec(name, tables.folder)

    selected = [item for item in request.session.items if item.module is request.module]
    cases = [
        (item.callspec.params["name"], item.callspec.params["kind"])
        for item in selected
    ]
    pool = ThreadPoolExecutor(os.cpu_count())
    yield {case: pool.submit(run_case, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "kind"), CASES)
def test_query_matches_sql_spec(name, kind, runs):
    result, expected = runs.pop((name, kind)).result()
    assert result.column_names == expected.column_names
    assert_same_rows(result, expected)
