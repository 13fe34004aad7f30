"""Compare each registered query with its reference SQL on sample, edge-case and empty data."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from assayer.queries.registry import all_queries, get_reference_sql
from tests.comparing import assert_matches_sql

QUERIES = all_queries()


def check(spark, name: str, folder: str) -> None:
    query = QUERIES[name]
    result_df = query(spark, folder)
    reference_sql = get_reference_sql(query)
    if reference_sql:
        assert_matches_sql(result_df, reference_sql, folder)
    else:
        # Approximate queries and models are tested separately, so only check that they run.
        result_df.toArrow()


@pytest.fixture(scope="module")
def outcomes(request, spark):
    """Run the selected cases concurrently, since Spark overhead dominates on tiny tables."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.parent is request.node
    ]
    pool = ThreadPoolExecutor(5)
    yield {
        (case["name"], case["snapshot"]): pool.submit(
            check,
            spark,
            case["name"],
            request.getfixturevalue(f"{case['snapshot']}_dir"),
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("snapshot", ["small", "awkward", "empty"])
@pytest.mark.parametrize("name", QUERIES)
def test_query(outcomes, name, snapshot):
    outcomes[name, snapshot].result()
