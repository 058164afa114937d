"""Check each query that has reference SQL against it on sample, edge-case and empty tables."""

from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest

from loadline.plans.catalog import has_sql, discover_queries, load_sql
from loadline.session import SLICE_ROWS
from tests.support import assert_same_rows, run_sql, settings

QUERIES = {name: query for name, query in discover_queries().items() if has_sql(name)}

# Lower the hot key threshold to ten rows on the edge-case tables to exercise all skew splitting.
SETTINGS = {"sample_dir": {}, "odd_dir": {SLICE_ROWS: 10}, "empty_dir": {}}


@pytest.fixture(scope="module", params=SETTINGS)
def results(request, spark) -> tuple[Path, dict[str, Future]]:
    """Run all queries on one dataset. They are tiny, so running them concurrently saves minutes."""
    data_dir = request.getfixturevalue(request.param)

    def run_query(name: str):
        return QUERIES[name](spark, str(data_dir)).toArrow()

    with settings(spark, SETTINGS[request.param]), ThreadPoolExecutor(6) as pool:
        futures = {name: pool.submit(run_query, name) for name in QUERIES}
    return data_dir, futures


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(name, results):
    data_dir, futures = results
    assert_same_rows(futures[name].result(), run_sql(load_sql(name), data_dir))
