"""Intermediate tables written to shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from marginkit.sources.files import TemporaryFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scratch_scope: ContextVar[ExitStack | None] = ContextVar("owner", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="marginkit-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a folder in shared storage that is deleted when its scope or the application ends."""
    folder = TemporaryFolder(spark, get_shared_folder(spark))
    if owner := _scratch_scope.get():
        owner.callback(folder.remove)
    return folder.name


@contextmanager
def owned_by(owner: ExitStack) -> Iterator[None]:
    """Register scratch folders this thread creates in the block for cleanup when `owner` closes."""
    token = _scratch_scope.set(owner)
    try:
        yield
    finally:
        _scratch_scope.reset(token)


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to a scratch table and read it back, so it is computed only once.

    This truncates the lineage, lets `count()` read only the Parquet footers, and gives the planner
    accurate size statistics for choosing a join strategy.
    """
    return _write_and_read(rows, create_scratch_folder(rows.sparkSession))


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Like `materialize`, but delete the table on exit, so actions must run inside the block."""
    folder = TemporaryFolder(rows.sparkSession, get_shared_folder(rows.sparkSession))
    try:
        yield _write_and_read(rows, folder.name)
    finally:
        folder.remove()


def _write_and_read(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(f"{folder}/rows")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/rows")
