"""Check that every job with a reference SQL query returns the same rows as DuckDB."""

import importlib
import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from billfold.plans import analytics, audits, identity, incremental, intake, reports
from tests.support.frames import assert_matches_sql
from tests.support.messy import make_messy_folder
from tests.support.plans import recorded_plans


def _build_statements() -> dict:
    statements = {}
    for package in (reports, intake, audits, analytics, incremental, identity):
        sql = importlib.import_module(f"{package.__name__}.sql")
        jobs_with_sql = [name for name in package.__all__ if hasattr(sql, name.upper())]
        statements |= {
            getattr(package, name): getattr(sql, name.upper()) for name in jobs_with_sql
        }
    return statements


STATEMENTS = _build_statements()


def parametrize_jobs(jobs):
    return pytest.mark.parametrize("job", jobs, ids=lambda job: job.__name__)


@pytest.fixture(scope="module")
def messy(tmp_path_factory):
    return make_messy_folder(tmp_path_factory.mktemp("messy"))


@parametrize_jobs(STATEMENTS)
def test_job_matches_sql_on_sample_and_messy_data(spark, sample_dir, messy, job):
    def check_job(input_dir) -> int:
        return assert_matches_sql(job(spark, input_dir), input_dir, STATEMENTS[job])

    with recorded_plans() as plans, ThreadPoolExecutor() as pool:
        sample_row_count, _ = pool.map(check_job, [sample_dir, messy])
    assert sample_row_count > 0
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", "".join(plans))
