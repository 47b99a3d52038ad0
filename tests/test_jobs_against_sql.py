"""Compare each job that has a SQL equivalent against that query on typical, edge-case and empty tables."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from minutebook.plans.catalog import discover_jobs
from minutebook.plans.sql import render_sql, list_sql_jobs
from tests.comparison import assert_matches_sql

MAX_CONCURRENT_JOBS = 6


@pytest.fixture(scope="module")
def comparisons(
    request, spark, data_root, awkward_dir, empty_dir
) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected comparisons concurrently, since jobs on tables this small spend most of their time waiting."""
    data_dirs = {
        "usual": str(data_root / "sf0.001"),
        "awkward": awkward_dir,
        "empty": empty_dir,
    }
    jobs = discover_jobs()

    def compare(job: str, tables: str) -> None:
        assert_matches_sql(
            jobs[job](spark, data_dirs[tables]), data_dirs[tables], render_sql(job)
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.function is test_job_matches_its_sql
    ]
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        yield {
            (case["job"], case["tables"]): pool.submit(compare, **case)
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["usual", "awkward", "empty"])
@pytest.mark.parametrize("job", list_sql_jobs())
def test_job_matches_its_sql(comparisons, job, tables):
    comparisons[job, tables].result()
