"""Shared helpers for corpus operators: inputs, document keys, sampling and intermediate tables."""

import os
from collections.abc import Callable
from contextlib import ExitStack
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marginkit.llm.sieve import hint_shuffle_hash, split_by_bloom_filter
from marginkit.operators.combine import union_all
from marginkit.sources.scratch import owned_by, materialize

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_RANDOM_RESOLUTION = 1 << 52
DOCUMENT_KEY_TYPE = "struct<id: bigint, variant: int>"
NUM_FOLDS = 4
HELD_OUT_FOLD = 2


def read_table(spark: SparkSession, directory: str, name: str) -> DataFrame:
    """Read `<name>.parquet` from `directory`.

    Spark's default Arrow batches are sized for narrow rows, so this also sets a batch byte limit
    suitable for whole documents if the session has none configured.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, "8m")
    return spark.read.parquet(f"{directory.rstrip('/')}/{name}.parquet")


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in `directory`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def materialize_and_release_shuffles(df: DataFrame) -> DataFrame:
    """Write `df` to the shared scratch directory and let Spark delete its upstream shuffle files.

    Otherwise every shuffled copy of the corpus would stay on disk until the next full garbage
    collection.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_SETTING)
    conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        return materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def tidy(step: Callable) -> Callable:
    """Decorate a step to delete its intermediate tables after materializing its result."""

    @wraps(step)
    def wrapper(*args, **kwargs):
        with ExitStack() as cleanup_stack:
            with owned_by(cleanup_stack):
                result = step(*args, **kwargs)
            return (
                materialize_and_release_shuffles(result)
                if isinstance(result, DataFrame)
                else result
            )

    return wrapper


def document_key() -> Column:
    """Build the `doc` key, which sorts by id and adds a text hash to disambiguate duplicate ids."""
    doc_id = F.col("doc_id").cast("bigint").alias("id")
    return F.struct(doc_id, F.hash("text").alias("variant")).alias("doc")


def keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the `doc` key and `text` of rows with a non-null id and text."""
    return docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select(
        document_key(), "text"
    )


def with_texts(selected_docs: DataFrame, texts: DataFrame) -> DataFrame:
    """Join `text` onto each selected `doc`, using a Bloom filter to limit the shuffle."""
    return (
        split_by_bloom_filter(texts, selected_docs, "doc.id")[0]
        .join(hint_shuffle_hash(selected_docs), "doc")
        .dropDuplicates(["doc"])
    )


def join_edits(docs: DataFrame, edits: DataFrame) -> DataFrame:
    """Wrap each document in a `row` struct and left join `edits` on the `doc` key."""
    wrapped_df = docs.select(document_key(), F.struct("*").alias("row"))
    candidates_df, unmatched_df = split_by_bloom_filter(wrapped_df, edits, "doc.id")
    return union_all(
        [candidates_df.join(hint_shuffle_hash(edits), "doc", "left"), unmatched_df]
    )


def unwrap_rows(wrapped_df: DataFrame, **updates: Column) -> DataFrame:
    """Flatten the `row` struct into columns, adding or replacing those given in `updates`."""
    row = F.col("row")
    for name, value in updates.items():
        row = row.withField(name, value)
    return wrapped_df.select(row.alias("row")).select("row.*")


def is_held_out() -> Column:
    """Return whether a document is in the 25% held out from training. False for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % NUM_FOLDS).eqNullSafe(
        HELD_OUT_FOLD
    )


def deterministic_uniform(salt: str) -> Column:
    """Return a uniform value in [0, 1) that depends only on `salt` and `doc_id`."""
    return (
        F.pmod(F.xxhash64(F.lit(salt), "doc_id"), F.lit(_RANDOM_RESOLUTION))
        / _RANDOM_RESOLUTION
    )


def sample_labels(labels: DataFrame, label_col: str, limit: int) -> DataFrame:
    """Sample `doc_id` and `label` for at most `limit` documents whose `label_col` is 0 or 1.

    Other values are ignored, and a document with both labels gets 1. The limit keeps the result
    small enough to broadcast.
    """
    valid_df = labels.where(F.col("doc_id").isNotNull() & F.col(label_col).isin(0, 1))
    sample_fraction = 2 * limit / max(valid_df.count(), 1)
    return (
        valid_df.where(deterministic_uniform("sample") < sample_fraction)
        .groupBy("doc_id")
        .agg(F.max(label_col).cast("int").alias("label"))
        .orderBy(deterministic_uniform("sample"), "doc_id")
        .limit(limit)
    )
