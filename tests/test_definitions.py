"""Tests that every job with a SQL definition returns exactly the same result as that SQL."""

import inspect
import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from marginkit import Store
from marginkit.cli import JOBS
from marginkit.definitions import list_definitions, load_definition
from tests.compare import assert_matches_sql, get_physical_plan

EXPORTS = ("realistic", "awkward", "empty")
DEFINED_JOBS = [name for name in list_definitions() if name in JOBS]


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Run the selected comparisons concurrently, since each one leaves most cores idle."""
    export_dirs = {tables: request.getfixturevalue(tables) for tables in EXPORTS}

    def compare(tables, name):
        session, job = spark.newSession(), JOBS[name]
        if tables == "awkward":
            # Disable auto-broadcast so hot keys use salted joins, as they would on large tables.
            session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        accepts_target = "target" in inspect.signature(job).parameters
        job_kwargs = {"target": Store(session).root} if accepts_target else {}
        result = job(session, export_dirs[tables], **job_kwargs)
        assert not re.search(
            "CartesianProduct|NestedLoopJoin|EvalPython", get_physical_plan(result)
        )
        assert_matches_sql(result, load_definition(name), export_dirs[tables])

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        (case["tables"], case["name"]): pool.submit(compare, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", DEFINED_JOBS)
@pytest.mark.parametrize("tables", EXPORTS)
def test_job_matches_sql_definition_without_cross_join_or_python_udf(
    comparisons, tables, name
):
    comparisons[tables, name].result()
