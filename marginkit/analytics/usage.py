"""Product usage analytics: account totals, segments, active users and latest events."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marginkit.assumptions import (
    DEFAULT_COSTS,
    SEGMENT_PERCENTILES,
    SEGMENTS,
    CostModel,
)
from marginkit.functions.columns import power_of_two_bucket, first_match
from marginkit.functions.dates import day_of
from marginkit.functions.money import EXACT_COST_TYPE, safe_divide, total
from marginkit.operators.calendar import (
    fill_idle_periods,
    share_of_total,
    trim_to_active,
)
from marginkit.operators.combine import union_all
from marginkit.operators.grouping import deal, reduce_by
from marginkit.operators.ranking import exact_percentiles
from marginkit.operators.skew import estimate_tasks_for_input
from marginkit.sources.schema import (
    AD_IMPRESSION,
    AI_REQUEST,
    PAYMENT,
    SPECS,
    USER,
    TableSpec,
)
from marginkit.sources.scratch import materialize
from marginkit.sources.tables import Source, Tables, open_tables

# Activity table -> (row count alias, total size alias, source size column).
_USAGE_COLUMNS = {
    "document_metadata": ("documents", "total_words", "word_count"),
    "ai_request": ("requests", "total_context_length", "context_length"),
}
USAGE_TOTALS = [name for names in _USAGE_COLUMNS.values() for name in names[:2]]

# Trailing window length in days for each active user metric, including the reported day.
_ACTIVE_WINDOW_DAYS = {"daily_users": 1, "weekly_users": 7, "monthly_users": 30}


def account_usage(
    tables: Tables, activities: Collection[str] = tuple(_USAGE_COLUMNS)
) -> DataFrame:
    """Compute each account's lifetime totals for documents, AI requests or both.

    The tables are combined in a single aggregation instead of being joined, so high-volume
    accounts are partially aggregated before the shuffle.
    """
    dfs = [tables.rows("user_account").selectExpr(USER, "1 AS accounts")]
    for table in activities:
        count_col, total_size_col, size_col = _USAGE_COLUMNS[table]
        spec = SPECS[table]
        df = tables.dealt_once(
            table, tables.raw(table).select(*spec.key, USER, size_col)
        )
        if tables.has_repeats and not spec.event_time:
            df = deal(df, estimate_tasks_for_input(df), F.xxhash64(*spec.key))
        measures = {count_col: F.lit(1), total_size_col: F.col(size_col)}
        dfs.append(df.withColumns(measures).drop(*spec.key, size_col))
    return reduce_by(dfs, [USER], total).where("accounts > 0").drop("accounts")


def usage_segments(spark: SparkSession, source: Source) -> DataFrame:
    """Classify each account as light, moderate or heavy by its usage score.

    The score is document words plus AI context characters. Words are included because most accounts
    never use the assistant. Cutoffs are exact percentiles of the score, and ties share a segment.
    """
    usage_scores = materialize(
        account_usage(open_tables(spark, source))
        .select(USER, "total_words", "total_context_length")
        .withColumn("usage_score", F.col("total_words") + F.col("total_context_length"))
    )
    cutoffs = exact_percentiles(usage_scores, "usage_score", SEGMENT_PERCENTILES)
    segment_conditions = [F.col("usage_score") <= F.lit(cutoff) for cutoff in cutoffs]
    return usage_scores.withColumn(
        "usage_segment", first_match(segment_conditions, SEGMENTS)
    )


def usage_distribution(
    spark: SparkSession, source: Source, *, costs: CostModel = DEFAULT_COSTS
) -> DataFrame:
    """Aggregate accounts, requests and AI cost by request count bucket (0, 1, 2-3, 4-7, ...)."""
    return (
        account_usage(open_tables(spark, source), ["ai_request"])
        .groupBy(power_of_two_bucket("requests").alias("bucket_min"))
        .agg(
            F.count("*").alias("users"),
            F.sum("requests").alias("requests"),
            F.sum("total_context_length").alias("characters"),
        )
        .select(
            "bucket_min",
            F.greatest(F.col("bucket_min") * 2 - 1, F.lit(0)).alias("bucket_max"),
            "users",
            "requests",
            costs.ai_cost("requests", "characters")
            .cast(EXACT_COST_TYPE)
            .alias("ai_cost"),
            share_of_total("users").alias("user_share"),
        )
    )


def rolling_active_users(spark: SparkSession, source: Source) -> DataFrame:
    """Compute exact daily, 7-day and 30-day active users and new users for each day.

    A user is counted once per window, on their first active day in it. The gap since the previous
    active day determines the windows in which a day is the first. This allows user-days to be
    pre-aggregated by day and gap before the 30x explode.
    """
    tables = open_tables(spark, source)
    ts_cols = {
        "document_metadata": "created_date",
        "ai_request": "request_time",
        "ad_impression": "impression_date",
    }
    max_days = max(_ACTIVE_WINDOW_DAYS.values())
    gap = F.datediff("day", F.lag("day").over(Window.partitionBy(USER).orderBy("day")))
    gap_counts = (
        union_all(
            tables.raw(t).select(USER, day_of(c).alias("day"))
            for t, c in ts_cols.items()
        )
        .where(F.col(USER).isNotNull())
        .distinct()
        .select(
            "day",
            gap.isNull().alias("is_new"),
            F.least(gap, F.lit(max_days)).alias("gap"),
        )
        .groupBy("day", "is_new", "gap")
        .agg(F.count("*").alias("users"))
    )

    def sum_users_if(condition: str) -> Column:
        return total(F.when(F.expr(condition), F.col("users")))

    return (
        gap_counts.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(max_days - 1)))
        )
        .groupBy(F.date_add("day", "age").alias("activity_date"))
        .agg(
            *[
                sum_users_if(f"age < {days} AND age + gap >= {days}").alias(name)
                for name, days in _ACTIVE_WINDOW_DAYS.items()
            ],
            sum_users_if("age = 0 AND is_new").alias("new_users"),
        )
        .transform(trim_to_active, "activity_date", F.col("daily_users") > 0)
        .transform(fill_idle_periods, "activity_date", "day")
        .withColumn("stickiness", safe_divide("daily_users", "monthly_users"))
    )


def latest_event_per_key(spark: SparkSession, source: Source) -> DataFrame:
    """Return the latest payment per subscription, AI request per user and ad event per user/type.

    Ties are broken by the highest ID. The `max` aggregate is unaffected by duplicates and is
    partially computed before the shuffle.
    """
    tables = open_tables(spark, source)

    def get_latest_events(
        spec: TableSpec, kind_col: str, group_by_kind: bool = False
    ) -> DataFrame:
        (id_col,) = spec.key
        return (
            tables.raw(spec.name)
            .where(F.col(spec.owner).isNotNull())
            .groupBy(spec.owner, *([kind_col] if group_by_kind else []))
            .agg(F.max(F.struct(spec.event_time, id_col, kind_col)).alias("event"))
            .select(
                F.lit(spec.name).alias("table_name"),
                F.col(spec.owner).alias("owner_id"),
                F.col("event")[kind_col].alias("event_kind"),
                F.col("event")[id_col].alias("event_id"),
                F.col("event")[spec.event_time].alias("event_time"),
            )
        )

    return union_all(
        [
            get_latest_events(PAYMENT, "payment_status"),
            get_latest_events(AI_REQUEST, "request_type"),
            get_latest_events(AD_IMPRESSION, "event_type", group_by_kind=True),
        ]
    )
