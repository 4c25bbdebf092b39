"""Tests that the session configuration is restored after using scratch tables."""

import pytest

from lumenfold.llm import scratch


@pytest.mark.parametrize("before", [None, "false", "true"])
def test_overlapping_jobs_restore_shuffle_cleanup_config(spark, before):
    session = spark.newSession()
    if before:
        session.conf.set(scratch.SHUFFLE_CLEANUP_KEY, before)
    first_context = scratch._shuffle_cleanup_enabled(session)
    first_context.__enter__()
    with scratch._shuffle_cleanup_enabled(session):
        first_context.__exit__(None, None, None)
        assert session.conf.get(scratch.SHUFFLE_CLEANUP_KEY) == "true"
    assert session.conf.get(scratch.SHUFFLE_CLEANUP_KEY, None) == before
