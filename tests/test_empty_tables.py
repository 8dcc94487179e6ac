"""Check that every job runs on empty input tables."""

import shutil

import pytest

from kerbside.cli import get_all_jobs
from tests.support import table_names, write_tables

# These jobs report on the model lists or compute a global aggregate, so they return rows even for empty input.
ALWAYS_NON_EMPTY_JOBS = {
    "adhoc_top_results",
    "class_tree_load",
    "pair_preference_accuracy",
}


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory, sample_dir) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    shutil.copyfile(
        f"{sample_dir}/model_lists.parquet", data_dir / "model_lists.parquet"
    )
    return write_tables(
        data_dir, **{name: [] for name in table_names() if name != "model_lists"}
    )


@pytest.mark.parametrize("name", get_all_jobs())
def test_job_runs_on_empty_tables(spark, empty_dir, name):
    assert bool(get_all_jobs()[name](spark, empty_dir).collect()) == (
        name in ALWAYS_NON_EMPTY_JOBS
    )
