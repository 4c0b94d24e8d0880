"""Verify that each job with a reference SQL query matches it on three different datasets."""

import importlib
import pkgutil
from concurrent.futures import ThreadPoolExecutor

import pytest

from inclina import plans
from tests.support import CLUSTER_LIKE_CONF, assert_same_table, run_sql


def find_jobs_with_sql():
    """Yield each job with the SQL constant of the same name in its sibling ``_sql`` module."""
    for module in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        if module.name.endswith("_sql") and not module.name.endswith("datasets_sql"):
            job_module = importlib.import_module(module.name.removesuffix("_sql"))
            for name, sql in vars(importlib.import_module(module.name)).items():
                job = getattr(job_module, name.lower(), None)
                if (
                    name[0].isupper()
                    and getattr(job, "__module__", None) == job_module.__name__
                ):
                    yield pytest.param(job, sql, id=job.__name__)


JOBS = list(find_jobs_with_sql())

# These jobs describe columns or tables, so they return rows even when there are no users.
EMPTY_INPUT_ROW_COUNTS = {
    "input_audit": 5,
    "categorical_columns": 67,
    "baseline_correlation_matrix": 33 * 33,
    "baseline_label_correlation": 32,
    "feature_correlation_matrix": 65 * 65,
    "bucketed_feature_correlation": 17 * 17,
    "train_test_drift": 64,
    "cross_pruning": 1305,
    "product_screening": 471,
    "weak_feature_removal": 64,
}


@pytest.fixture(scope="module")
def folders(medium_dir, awkward_dir, empty_dir):
    return {"generated": medium_dir, "awkward": awkward_dir, "empty": empty_dir}


@pytest.fixture(scope="module")
def results(spark, folders, request):
    """Yield a future per selected test. Small jobs mostly wait on Spark, so run concurrently."""
    sessions = {"generated": spark, "awkward": spark.newSession(), "empty": spark}
    for key, value in CLUSTER_LIKE_CONF.items():
        sessions["awkward"].conf.set(key, value)

    def run_job(job, inputs):
        return job(sessions[inputs], folders[inputs]).toArrow()

    test_params = [
        i.callspec.params for i in request.session.items if "results" in i.fixturenames
    ]
    cases = [(params["job"], params["inputs"]) for params in test_params]
    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(run_job, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


def test_discovers_jobs_with_sql():
    assert len(JOBS) >= 50


@pytest.mark.parametrize("inputs", ["generated", "awkward"])
@pytest.mark.parametrize(("job", "sql"), JOBS)
def test_result_matches_reference_sql(results, folders, inputs, job, sql):
    assert_same_table(results[job, inputs].result(), run_sql(sql, folders[inputs]))


@pytest.mark.parametrize("inputs", ["empty"])
@pytest.mark.parametrize(("job", "sql"), JOBS)
def test_empty_input_returns_expected_columns_and_row_count(
    results, folders, inputs, job, sql
):
    result = results[job, inputs].result()
    assert result.column_names == run_sql(sql, folders[inputs]).column_names
    assert result.num_rows == EMPTY_INPUT_ROW_COUNTS.get(job.__name__, 0)
