"""Global ordering operations that avoid sorting the whole table in a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marginkit.operators.sliced_window import RowNumber, RunningTotal, SlicedWindow
from marginkit.sources.scratch import materialize

_DIGEST_DIGITS = 32


def assign_ids(df: DataFrame, id_column: str, order_by: Sequence[str]) -> DataFrame:
    """Fill null ids with consecutive numbers, preserving existing ids.

    New ids follow `order_by`, which must have no ties, and start after the maximum existing id, or
    at 1. The added `is_new` column flags rows with a generated id.
    """
    df = materialize(df.withColumn("is_new", F.col(id_column).isNull()))
    max_id = F.coalesce(df.agg(F.max(id_column)).scalar(), F.lit(0))
    new_df = df.where("is_new")
    numbered_df = SlicedWindow(new_df, [], order_by).scan(new_df, _number=RowNumber())
    assigned_df = numbered_df.withColumn(id_column, max_id + F.col("_number")).drop(
        "_number"
    )
    return df.where("NOT is_new").unionByName(assigned_df)


def exact_percentiles(df: DataFrame, column: str, percents: Sequence[int]) -> list:
    """Return the smallest value whose cumulative share of rows reaches each percentage.

    Spark's exact percentiles collect all distinct values in one task, so this uses a cumulative
    histogram instead. `df` is read several times. If it is empty, every result is None.
    """
    counts_df = df.groupBy(column).count()
    totals_df = SlicedWindow(df, [], [column]).scan(
        counts_df, rows_so_far=RunningTotal("count")
    )
    row_count = df.count()
    conditions = [
        F.col("rows_so_far") * 100 >= percent * row_count for percent in percents
    ]
    return list(
        totals_df.agg(*[F.min(F.when(c, F.col(column))) for c in conditions]).first()
    )


def hash_sample(
    df: DataFrame, id_column: str, salt: str, sample_size: int
) -> DataFrame:
    """Return the `sample_size` distinct rows with the lowest MD5 of `salt` followed by their id.

    Adds a `sample_rank` column. Digests are uniformly distributed, so a digest threshold filters
    out nearly all rows before any shuffle. The threshold is raised until enough rows pass, which
    keeps the sample exact.
    """
    digest = F.md5(F.concat(F.lit(salt), F.col(id_column).cast("string")))
    hashed_df = df.withColumn("_digest", digest)
    fraction = 2 * sample_size / max(df.count(), 1)
    while fraction < 1:
        threshold = f"{int(fraction * 16**_DIGEST_DIGITS):0{_DIGEST_DIGITS}x}"
        candidates_df = materialize(
            hashed_df.where(F.col("_digest") < threshold).distinct()
        )
        if candidates_df.count() >= sample_size:
            break
        fraction *= 8
    else:
        candidates_df = hashed_df.distinct()
    sample_df = candidates_df.orderBy("_digest", id_column).limit(sample_size)
    rank = F.row_number().over(Window.orderBy("_digest", id_column))
    return sample_df.select(rank.alias("sample_rank"), *df.columns)
