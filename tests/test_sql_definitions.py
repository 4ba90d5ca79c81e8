"""Tests that every job with a reference SQL query returns exactly the same results as that query."""

import inspect
from importlib import resources

import pytest

from formleaf import queries
from formleaf.queries import cases, loading, render_reference_sql, quality, views
from formleaf.workspace import run_concurrently
from tests.support.compare import to_multiset, run_sql

JOBS = [
    job
    for module in (views, loading, quality, cases)
    for name, job in inspect.getmembers(module, inspect.isfunction)
    if resources.files(queries).joinpath("sql", f"{name}.sql").is_file()
]


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, given_dir, messy_dir, empty_dir, job):
    folders = [given_dir, messy_dir, empty_dir]
    results = run_concurrently(
        spark, lambda folder: job(spark, folder).toArrow(), folders
    )
    assert any(result.num_rows for result in results)
    for folder, result in zip(folders, results):
        expected = run_sql(render_reference_sql(job.__name__), folder)
        columns = expected.column_names
        assert result.column_names == columns
        assert to_multiset(result.to_pylist(), columns) == to_multiset(
            expected.to_pylist(), columns
        ), folder
