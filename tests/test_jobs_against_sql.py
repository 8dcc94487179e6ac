"""Check that every job with a reference SQL query matches that query's result in DuckDB."""

import importlib
import importlib.util

import pytest

from kerbside.cli import get_all_jobs
from tests.support import assert_same_rows, run_duckdb_query


def _get_reference_sql(job) -> str | None:
    module_name = f"{job.__module__}_sql"
    return importlib.util.find_spec(module_name) and getattr(
        importlib.import_module(module_name), job.__name__.upper(), None
    )


@pytest.mark.parametrize(
    "job",
    [job for job in get_all_jobs().values() if _get_reference_sql(job)],
    ids=lambda job: job.__name__,
)
def test_job_matches_reference_sql(spark, data_dir, job):
    expected = run_duckdb_query(data_dir, _get_reference_sql(job))
    assert expected.num_rows
    assert_same_rows(job(spark, data_dir), expected)
