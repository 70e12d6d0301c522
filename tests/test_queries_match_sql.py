"""Check that each query with a reference SQL implementation returns the same rows as that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from stocktake.queries.plain_sql import has_sql
from stocktake.queries.registry import QUERIES
from tests.support import assert_same_rows, run_reference_query


@pytest.fixture(scope="module")
def runs(spark, request, sample_folder, odd_folder):
    """Yield a future per selected case. Cases run concurrently because small queries leave cores idle."""
    folders = {"sample": sample_folder, "odd": odd_folder}

    def run_case(name, tables):
        return QUERIES[name](spark, folders[tables]).toArrow(), run_reference_query(
            name, folders[tables]
        )

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tables"]): pool.submit(run_case, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "odd"])
@pytest.mark.parametrize("name", [name for name in QUERIES if has_sql(name)])
def test_query_matches_reference_sql(runs, name, tables):
    actual, expected = runs[name, tables].result()
    assert expected.num_rows > 0
    assert_same_rows(actual, expected)
