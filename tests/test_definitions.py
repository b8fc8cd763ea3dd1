"""Every job that has a SQL definition returns exactly the same result as that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from studyclock.cli import JOBS
from studyclock.definitions import list_definition_names, load_definition
from studyclock.operators import keyset, skew, timeline
from tests.compare import Result, assert_matches_sql

DEFINED_JOB_NAMES = [name for name in JOBS if name in list_definition_names()]


@pytest.fixture(scope="module", params=["messy", "sample", "empty"])
def folder(request):
    """Yield a source directory. The messy dataset exercises the large-table and skew code paths."""
    with pytest.MonkeyPatch.context() as patch:
        if request.param == "messy":
            patch.setattr(keyset, "MAX_BROADCAST_KEYS", 10)
            patch.setattr(keyset, "MIN_GAP", 100)
            patch.setattr(skew, "CROWDED_ROWS", 20)
            patch.setattr(timeline, "SLICE_ROWS", 40)
        yield request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(request, spark, folder):
    """Yield a future per selected job. Jobs run concurrently, as a single job leaves cores idle."""
    tests = [test for test in request.session.items if test.module is request.module]
    selected = {test.callspec.params["name"] for test in tests}

    def run_job(name: str) -> Result:
        return Result.of(JOBS[name](spark, folder))

    pool = ThreadPoolExecutor(5)
    yield {
        name: pool.submit(run_job, name)
        for name in DEFINED_JOB_NAMES
        if name in selected
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", DEFINED_JOB_NAMES)
def test_job_matches_sql_definition(name, folder, results):
    assert_matches_sql(results[name].result(), load_definition(name), folder)
