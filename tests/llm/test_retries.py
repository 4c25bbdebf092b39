"""Tests that jobs return the same result when tasks fail and are retried."""

import pytest
from pyspark import TaskContext

import corpus_pipeline
from lumenfold.llm import batches, queries
from lumenfold.llm.workers import as_task
from tests.helpers import assert_same_rows


@pytest.mark.parametrize(
    "job",
    [
        corpus_pipeline.run,
        queries.archived_pages,
        queries.embedding_duplicates,
        queries.embedding_codes,
    ],
)
def test_python_task_retries_do_not_change_results(
    spark, odd_corpus, tmp_path, monkeypatch, job
):
    expected = job(spark, odd_corpus).toArrow()
    failure_marker = tmp_path / "a task was lost"

    def fail_first_attempt(results):
        for result in as_task(results):
            yield result
            if TaskContext.get().attemptNumber() == 0:
                failure_marker.touch()
                raise RuntimeError("This failure is made up for the test.")

    monkeypatch.setattr(batches, "as_task", fail_first_attempt)
    assert_same_rows(job(spark, odd_corpus), expected)
    assert failure_marker.exists()
