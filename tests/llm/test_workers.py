"""Test object caching across tasks in a Python worker."""

from lumenfold.llm.workers import as_task, get_or_build_cached


def test_cached_object_is_evicted_after_task_that_does_not_use_it():
    def run_task():
        (cached,) = as_task(get_or_build_cached(list, name) for name in ["definition"])
        return cached

    first = run_task()
    assert run_task() is first
    assert list(as_task(["unrelated"])) == ["unrelated"]
    assert run_task() is not first
