"""Helpers for comparing Spark results with each other and with DuckDB query results."""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from types import SimpleNamespace

import duckdb
from pyspark.sql import DataFrame, SparkSession

_SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def sorted_rows(rows) -> list[tuple]:
    """Return rows as tuples in a deterministic order, using floats only as tie-breakers."""
    if isinstance(rows, DataFrame):
        rows = rows.collect()

    def sort_key(row):
        values = sorted(row, key=lambda value: isinstance(value, float))
        return [(value is None, value) for value in values]

    return sorted(map(tuple, rows), key=sort_key)


def assert_same_rows(actual, expected) -> None:
    """Assert that rows match in any order, including duplicates, with a tolerance for floats."""

    def values_match(a, b) -> bool:
        if isinstance(a, float) and isinstance(b, float):
            return math.isclose(a, b, rel_tol=1e-10, abs_tol=1e-12)
        return a == b

    actual = sorted_rows(actual)
    expected = sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def connect_duckdb(export_dir) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with each exported table registered as a view."""
    connection = duckdb.connect()
    for path in Path(export_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
    return connection


def assert_matches_sql(actual_df: DataFrame, sql: str, export_dir) -> None:
    """Assert that the DataFrame's schema and rows match the result of `sql` on an export."""
    with connect_duckdb(export_dir) as connection:
        expected = connection.sql(sql)
        types = [str(dtype).lower() for dtype in expected.types]
        assert actual_df.dtypes == list(
            zip(expected.columns, map(_SPARK_TYPES.get, types, types))
        )
        assert_same_rows(actual_df, expected.fetchall())


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def measured(spark: SparkSession) -> Iterator[SimpleNamespace]:
    """Capture input and shuffle row counts for the block's stages, available after it exits."""
    context = spark.sparkContext._jsc.sc()
    metrics = SimpleNamespace()
    first_stage_id = context.dagScheduler().nextStageId()
    yield metrics
    context.listenerBus().waitUntilEmpty()
    # Spark quickly evicts skipped stages from its status store.
    get_stage_info = spark.sparkContext.statusTracker().getStageInfo
    stage_ids = filter(
        get_stage_info, range(first_stage_id, context.dagScheduler().nextStageId())
    )
    stages = list(map(context.statusStore().lastStageAttempt, stage_ids))
    metrics.stages = stages
    metrics.rows_read = sum(stage.inputRecords() for stage in stages)
    metrics.rows_shuffled = sum(stage.shuffleWriteRecords() for stage in stages)
