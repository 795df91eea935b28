"""Test that each job matches its reference SQL, where one exists, and that all jobs handle empty tables."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec
from inspect import signature

import pytest

from postlake.catalog import discover_jobs
from tests.helpers import assert_matches_sql, sql_settings
from tests.tangled_tables import write_tables

# Disable broadcast joins and shuffle partition coalescing so queries are planned as if every table were large.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "5",
}


def get_reference_sql(job):
    module_name = job.__module__.replace(".jobs", ".sql")
    return find_spec(module_name) and getattr(
        import_module(module_name), job.__name__.upper(), None
    )


JOBS = discover_jobs()
REFERENCE_SQL = {
    name: statement
    for name, job in JOBS.items()
    if (statement := get_reference_sql(job))
}


def run_jobs_concurrently(request, run_job):
    """Run the jobs for the selected tests that use the requesting fixture and return futures by job name.

    Jobs run concurrently because a single job leaves most cores idle on small tables.
    """
    job_names = {
        item.callspec.params["name"]
        for item in request.session.items
        if request.fixturename in item.fixturenames
    }
    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(run_job, name) for name in sorted(job_names)}


@pytest.fixture(scope="module")
def comparisons(request, spark, any_data_dir):
    def compare(name):
        assert_matches_sql(
            JOBS[name](spark, any_data_dir), any_data_dir, REFERENCE_SQL[name]
        )

    with sql_settings(spark, LARGE_DATA_CONF if "tangled" in any_data_dir else {}):
        return run_jobs_concurrently(request, compare)


@pytest.fixture(scope="module")
def rows_from_empty_tables(request, spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    write_tables(folder, {})

    def collect_job_output(name):
        parameters = signature(JOBS[name]).parameters
        options = {"output": f"{folder}/{name}"} if "output" in parameters else {}
        for path_param in ("lake", "captures"):
            if path_param in parameters and parameters[path_param].default is not None:
                options[path_param] = f"{folder}/{name}-{path_param}"
        return JOBS[name](spark, str(folder), **options).collect()

    return run_jobs_concurrently(request, collect_job_output)


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_job_matches_reference_sql(comparisons, name):
    comparisons[name].result()


@pytest.mark.parametrize("name", JOBS)
def test_job_returns_no_rows_for_empty_tables(rows_from_empty_tables, name):
    assert rows_from_empty_tables[name].result() == []
