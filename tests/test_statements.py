"""Test that every job with a reference SQL query returns the same rows as that query."""

import os
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

import pytest

from newsloom.jobs import get_all_jobs
from newsloom.session import temporary_settings
from newsloom.statements import STATEMENT_FILES
from tests.tables import HOT_KEY_SETTINGS, assert_same_rows, run_reference_query

JOBS_WITH_REFERENCE_SQL = {
    name: job for name, job in get_all_jobs().items() if name in STATEMENT_FILES
}

JOBS_THAT_SPLIT_HOT_KEYS = (
    "assemble_sessions",
    "batch_load",
    "crawl_link_depth",
    "extract_cache_reuse",
    "extract_with_limit",
    "fill_unknown_authors",
    "flow_run_metrics",
    "front_page_stays",
    "session_churn",
    "story_headline_history",
    "story_identity_groups",
    "stream_link_page_match",
    "warehouse_load_incremental",
)
JOBS_THAT_REJECT_EMPTY_INPUT = ("posts_load",)


class JobCase(NamedTuple):
    job: str
    tables: str
    hot_keys: bool = False

    def __str__(self) -> str:
        return f"{self.job}-{self.tables}" + ("-hot" if self.hot_keys else "")


CASES = [
    *(JobCase(job, "awkward", hot_keys=True) for job in JOBS_THAT_SPLIT_HOT_KEYS),
    *(
        JobCase(job, dataset)
        for dataset in ("sample", "awkward", "barren")
        for job in JOBS_WITH_REFERENCE_SQL
    ),
    *(
        JobCase(job, "empty")
        for job in JOBS_WITH_REFERENCE_SQL
        if job not in JOBS_THAT_REJECT_EMPTY_INPUT
    ),
]


@pytest.fixture(scope="module")
def comparisons(request, spark, sample_dir, awkward_dir, barren_dir, empty_dir):
    """Run all selected cases concurrently, since a single job on such small tables barely uses one core."""
    data_dirs = {
        "sample": sample_dir,
        "awkward": awkward_dir,
        "barren": barren_dir,
        "empty": empty_dir,
    }

    def assert_matches_reference(case):
        session = spark.newSession()
        data_dir = data_dirs[case.tables]
        expected = run_reference_query(data_dir, case.job)
        assert expected.num_rows > 0 or case.tables in ("barren", "empty")
        with temporary_settings(session, HOT_KEY_SETTINGS if case.hot_keys else {}):
            assert_same_rows(
                JOBS_WITH_REFERENCE_SQL[case.job](session, data_dir).drop(
                    "processed_at"
                ),
                expected,
            )

    selected_cases = [
        item.callspec.params["case"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(min(6, os.cpu_count()))
    yield {case: pool.submit(assert_matches_reference, case) for case in selected_cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES, ids=str)
def test_job_matches_reference_query(comparisons, case):
    comparisons[case].result()
