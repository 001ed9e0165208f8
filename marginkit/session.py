"""Helpers for creating a Spark session and running independent jobs on it concurrently."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# These settings do not affect results; jobs can also run in a caller-provided session.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Recording the Python call site of every column expression slows down building wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The quality report alone exceeds the default codegen cache size of 100 classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings; `master` defaults to spark-submit's."""
    builder = SparkSession.builder.appName("marginkit")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def run_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    waits_for: Callable[[Item, Item], bool] = lambda item, earlier: False,
) -> list[Result]:
    """Run one Spark action per item concurrently, so small jobs do not leave executors idle.

    `waits_for(item, earlier)` declares a dependency on an earlier item; an item starts only after
    its dependencies succeed. Returns the results in input order. If an action fails, its exception
    is raised after all actions have finished.
    """

    def run_action(item: Item, dependencies: list[Future]) -> Result:
        for dependency in dependencies:
            dependency.result()
        return action(item)

    submitted: list[tuple[Item, Future]] = []
    with ThreadPoolExecutor() as pool:
        for item in items:
            dependencies = [
                future for earlier, future in submitted if waits_for(item, earlier)
            ]
            task = inheritable_thread_target(spark)(run_action)
            submitted.append((item, pool.submit(task, item, dependencies)))
    return [future.result() for _, future in submitted]
