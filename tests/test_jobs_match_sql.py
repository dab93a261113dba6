"""Test that every job with a reference SQL query matches it on realistic, edge-case and empty tables."""

import re
from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext
from threading import Lock

import pytest

from postlytics.jobs.catalog import all_jobs, sql_of
from postlytics.plans.scratch import scratch_scope
from tests.comparing import assert_matches_sql, get_query_plan

JOBS = {name: job for name, job in all_jobs().items() if sql_of(job)}

# These jobs overwrite tables in the same database, so a shared lock serializes them.
SHARED_DATABASE_LOCKS = dict.fromkeys(
    ["build_word_table", "load_lexicon", "publish_views"], Lock()
)


def compare(spark, name, data_dir):
    with SHARED_DATABASE_LOCKS.get(name, nullcontext()), scratch_scope():
        result_df = JOBS[name](spark, data_dir)
        assert not re.search(
            "CartesianProduct|NestedLoopJoin|EvalPython|InPandas",
            get_query_plan(result_df),
        )
        assert_matches_sql(result_df, sql_of(JOBS[name]), data_dir)


@pytest.fixture(scope="class", params=["sample_dir", "awkward_dir", "empty_dir"])
def comparisons(request, spark):
    """Yield futures for the selected comparisons on one dataset, run concurrently because small jobs mostly wait."""
    data_dir = request.getfixturevalue(request.param)
    selected_jobs = dict.fromkeys(
        item.callspec.params["name"]
        for item in request.session.items
        if item.cls is request.cls
    )
    pool = ThreadPoolExecutor(6)
    yield {name: pool.submit(compare, spark, name, data_dir) for name in selected_jobs}
    pool.shutdown(cancel_futures=True)


class TestEveryJob:
    @pytest.mark.parametrize("name", JOBS)
    def test_matches_its_sql(self, comparisons, name):
        comparisons[name].result()
