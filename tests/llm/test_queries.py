"""End-to-end tests for the corpus jobs, including comparisons with their reference SQL."""

import runpy
import sys

import pytest

from newsloom.jobs import get_module_jobs
from newsloom.llm import queries
from newsloom.statements import STATEMENT_FILES
from tests.llm.corpora import as_multiset, documents
from tests.tables import assert_same_rows, run_reference_query

SQL_JOBS = {
    name: job
    for name, job in get_module_jobs(queries).items()
    if name in STATEMENT_FILES
}


@pytest.mark.parametrize("name", SQL_JOBS)
def test_job_matches_reference_query(spark, sample_dir, name):
    assert_same_rows(
        SQL_JOBS[name](spark, sample_dir), run_reference_query(sample_dir, name)
    )


@pytest.mark.parametrize(
    "job", [queries.language_id, queries.secret_spans, queries.sequence_packing]
)
def test_job_tolerates_invalid_utf8(spark, tmp_path, job):
    # The text is intentionally invalid UTF-8.
    docs = spark.sql(
        "SELECT 1L AS doc_id, CAST(X'6162FF2063C3' AS string) AS text, 'en' AS lang"
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert [row.doc_id for row in job(spark, str(tmp_path)).collect()] == [1]


def test_job_runs_from_cli(spark, tmp_path, output_dir, monkeypatch):
    documents(spark, [(1, "too short")]).write.parquet(f"{tmp_path}/documents.parquet")
    monkeypatch.setattr(
        sys,
        "argv",
        ["newsloom.llm", "quality_rules", str(tmp_path), "--save", output_dir],
    )
    runpy.run_module("newsloom.llm")
    assert as_multiset(
        spark.read.parquet(output_dir).select("doc_id", "n_words", "kept")
    ) == as_multiset([(1, 2, False)])
