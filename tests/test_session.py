"""Test result ordering, dependency handling and error propagation for concurrent actions."""

import time

import pytest

from marginkit.session import run_concurrently


def test_waits_for_dependencies_and_preserves_result_order(spark):
    finished = []

    def action(item):
        time.sleep(0.2 if item == "parent" else 0)
        finished.append(item)
        return item.upper()

    items = ["parent", "child", "other"]
    results = run_concurrently(
        spark, action, items, waits_for=lambda item, _: item == "child"
    )
    assert results == ["PARENT", "CHILD", "OTHER"]
    assert finished.index("parent") < finished.index("child")


def test_propagates_failure_and_skips_dependents(spark):
    started = []

    def action(item):
        started.append(item)
        raise LookupError(item)

    with pytest.raises(LookupError, match="first"):
        run_concurrently(spark, action, ["first", "second"], waits_for=lambda *_: True)
    assert started == ["first"]
