"""Compare each job that has a reference SQL query with that query, and check its plan for Cartesian products."""

import importlib
import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from matinee.jobs import JOBS
from matinee.sources.scratch import temporary_scratch
from tests.comparing import assert_same_rows, run_sql

STATEMENTS = {
    name: statement
    for name, job in JOBS.items()
    if (
        statement := getattr(
            importlib.import_module(f"{job.__module__}_sql"), name.upper(), None
        )
    )
}
MODEL_MODULES = (
    "item_neighbourhood",
    "user_neighbourhood",
    "evaluation",
    "serving",
    "sessions",
    "refresh",
)
CASES = [
    *(
        (name, "spark", tables_fixture)
        for tables_fixture in ("odd_dir", "small_dir", "unrated_dir")
        for name in STATEMENTS
    ),
    *(
        (name, "cramped_spark", "odd_dir")
        for name in STATEMENTS
        if JOBS[name].__module__.endswith(MODEL_MODULES)
    ),
]


@pytest.fixture(scope="module")
def outcomes(request):
    """Map each selected case to a future of its result rows and executed plan.

    Jobs on small tables spend most of their time waiting on Spark, so they run concurrently.
    """

    def run_job(name, spark, tables_dir):
        with temporary_scratch(spark):
            result = JOBS[name](spark, tables_dir)
            return (
                result.toArrow(),
                result._jdf.queryExecution().executedPlan().toString(),
            )

    selected_cases = [
        item.callspec.params["case"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        case: pool.submit(run_job, case[0], *map(request.getfixturevalue, case[1:]))
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_job_matches_reference_sql(case, outcomes, request):
    name, _, tables_fixture = case
    rows, plan = outcomes[case].result()
    assert_same_rows(
        rows, run_sql(request.getfixturevalue(tables_fixture), STATEMENTS[name])
    )
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
    )
