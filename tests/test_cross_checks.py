"""Cross-check every query with an exact result against an independent SQL implementation."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from subtally.operators import skew
from subtally.plans.catalog import QUERIES
from subtally.plans.cross_checks import cross_check_sql, has_cross_check
from tests.support import FEW_ROWS, assert_same_rows, collect_dicts, run_sql

EXACT_QUERIES = [name for name in QUERIES if has_cross_check(name)]


def selected_queries(request):
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    return [case["name"] for case in cases if case["outcomes"] == request.param]


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir", "empty_dir"])
def outcomes(request, spark):
    """Map each query name to a future of its (actual, expected) rows.

    Small queries spend most of their time waiting, so they run concurrently.
    """
    data_dir = request.getfixturevalue(request.param)

    def run_query_and_reference(name):
        expected = run_sql(data_dir, cross_check_sql(name))
        assert expected or request.param == "empty_dir"
        return collect_dicts(QUERIES[name](spark.newSession(), data_dir)), expected

    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(5) as pool:
        if request.param == "awkward_dir":
            patch.setattr(skew, "HOT_KEY_ROWS", FEW_ROWS)
        yield {
            name: pool.submit(run_query_and_reference, name)
            for name in selected_queries(request)
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_query_matches_reference_sql(outcomes, name):
    assert_same_rows(*outcomes[name].result())
