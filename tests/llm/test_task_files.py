"""Tests for URI schemes that differ between Spark and PyArrow, or that only Spark supports."""

import pytest

from lumenfold.llm import task_files
from lumenfold.llm.repeats import find_repeats
from tests.llm.samples import create_documents_df


def test_hadoop_schemes_are_translated():
    # These URIs are placeholders.
    assert (
        task_files.to_arrow_uri("s3a://some-bucket/s3a://x")
        == "s3://some-bucket/s3a://x"
    )
    for uri in ("hdfs://node/x", "file:/x", "/x"):
        assert task_files.to_arrow_uri(uri) == uri


def test_unsupported_filesystem_fails_before_any_job_starts(spark, monkeypatch):
    monkeypatch.setattr(
        "lumenfold.sources.storage.qualified", lambda _, path: f"other://{path}"
    )
    docs = create_documents_df(spark, [(1, "text")])
    scheduler = spark.sparkContext._jsc.sc().dagScheduler()
    n_jobs = scheduler.numTotalJobs()
    with pytest.raises(ValueError, match="Tasks have to open other://"):
        find_repeats(docs)
    assert scheduler.numTotalJobs() == n_jobs
