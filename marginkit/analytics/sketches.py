"""Approximate analytics using fixed-size sketches: a single scan and a bounded shuffle size."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginkit.functions.dates import month_of
from marginkit.operators.combine import union_all
from marginkit.sources.schema import AD_IMPRESSION, AI_REQUEST, USER
from marginkit.sources.store import Store
from marginkit.sources.tables import Source, Tables, open_tables

SKETCH_TABLE = "active_user_sketch"

_ACTIVITIES = {"ai": AI_REQUEST, "ads": AD_IMPRESSION}
# 2**14 HyperLogLog registers have a standard error of 0.8%.
_REGISTER_BITS = 14
_PERCENTILES = (50, 85, 95, 99)
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000
# Tracking this many users keeps the count error below 0.1% of the total rows.
_MAX_TRACKED_USERS = 3000


def monthly_user_sketches(tables: Tables) -> DataFrame:
    """Build a HyperLogLog `sketch` of user IDs per activity and month."""
    sketch = F.hll_sketch_agg(USER, _REGISTER_BITS).alias("sketch")
    return _user_events(tables).groupBy("activity", "month_ref").agg(sketch)


def estimate_active_users(sketches: DataFrame) -> DataFrame:
    """Merge sketches into monthly, quarterly and all-time estimates, per activity and overall."""
    period_labels = F.array(
        F.date_format("month_ref", "yyyy-MM"),
        F.date_format("month_ref", "yyyy-'Q'Q"),
        F.lit("all"),
    )
    return (
        sketches.withColumn("activity", F.explode(F.array("activity", F.lit("any"))))
        .withColumn("period_label", F.explode(period_labels))
        .groupBy("activity", "period_label")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("estimated_users"))
    )


def approx_active_users(
    spark: SparkSession, source: Source, *, target: str | None = None
) -> DataFrame:
    """Estimate monthly, quarterly and all-time distinct AI and ad users.

    The monthly sketches are persisted to the store at `target`, so any other range of months can
    be queried later without rescanning the events.
    """
    store = Store(spark, target)
    with store.transaction() as transaction:
        transaction.replace(
            SKETCH_TABLE, monthly_user_sketches(open_tables(spark, source))
        )
    return estimate_active_users(store.read(SKETCH_TABLE))


def approx_context_length_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate median and tail context lengths of raw AI requests per month and request type."""
    probabilities = [percentile / 100 for percentile in _PERCENTILES]
    quantiles = F.percentile_approx("context_length", probabilities, _QUANTILE_ACCURACY)
    return (
        open_tables(spark, source)
        .raw("ai_request")
        .groupBy(month_of("request_time").alias("month_ref"), "request_type")
        .agg(
            F.count("*").alias("request_rows"),
            *[
                quantiles[i].alias(f"p{percentile}")
                for i, percentile in enumerate(_PERCENTILES)
            ],
        )
    )


def approx_heavy_users(
    spark: SparkSession, source: Source, *, share: float = 0.01
) -> DataFrame:
    """Find heavy hitters: users with at least `share` of an activity's raw events in a month.

    Useful for detecting bots and shared logins. The frequent-items sketch returns every such user
    and none with less than half that share.
    """
    share_threshold = share * 0.75
    max_candidates = int(1 / share_threshold) + 1
    max_tracked = max(_MAX_TRACKED_USERS, 20 * max_candidates)
    return (
        _user_events(open_tables(spark, source))
        .groupBy("activity", "month_ref")
        .agg(
            F.expr(f"approx_top_k({USER}, {2 * max_candidates}, {max_tracked})").alias(
                "busiest"
            ),
            F.count("*").alias("total_rows"),
        )
        .select(
            "activity",
            "month_ref",
            F.inline("busiest").alias(USER, "estimated_rows"),
            "total_rows",
        )
        .where(F.col("estimated_rows") >= F.col("total_rows") * share_threshold)
    )


def _user_events(tables: Tables) -> DataFrame:
    """Return the activity, month and user of each raw event with a non-null user ID."""
    return union_all(
        tables.raw(spec.name).select(
            F.lit(activity).alias("activity"),
            month_of(spec.event_time).alias("month_ref"),
            USER,
        )
        for activity, spec in _ACTIVITIES.items()
    ).where(F.col(USER).isNotNull())
