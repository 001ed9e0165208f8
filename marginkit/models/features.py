"""Point-in-time user features at each cutoff, which is the first day of a month.

All features are built here, using only rows whose start, creation or event time precedes the
cutoff. Mutable columns, such as subscription status or last login, are never read because they
would cause target leakage.
"""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginkit.functions.dates import (
    month_of,
    calendar_months_between,
    plus_months,
    whole_days_between,
)
from marginkit.functions.money import total
from marginkit.operators.calendar import for_each_month
from marginkit.sources.schema import USER
from marginkit.sources.tables import Tables
from marginkit.views.monthly import USER_MONTH, sum_by_user_month
from marginkit.views.subscriptions import (
    END,
    START,
    annual_price,
    is_free_plan,
    of_known_users,
    plan_subscriptions,
    with_subscription,
)

CUTOFF = "cutoff"
USER_CUTOFF = [USER, CUTOFF]

# Lookback windows for summing activity, in months before the cutoff.
_LOOKBACK_MONTHS = (1, 3, 12)

Measures = Callable[[Tables], DataFrame]


def log_scale(value: Column) -> Column:
    """Apply log1p, treating null and negative values as 0."""
    return F.log1p(F.greatest(value, F.lit(0)))


def is_active_at(timestamp: Column) -> Column:
    """Return whether a subscription starts before `timestamp` and ends at or after it."""
    return (F.col(START) < timestamp) & (F.col(END) >= timestamp)


def explode_cutoffs(
    df: DataFrame, scoring_date: date, start: Column, end: Column | None = None
) -> DataFrame:
    """Repeat each row per cutoff from `start` through the earlier of `end` and `scoring_date`."""
    if scoring_date.day != 1:
        raise ValueError(f"a cut-off must be the first of a month, not {scoring_date}")
    exploded = for_each_month(
        df, start, F.least(F.lit(end), F.lit(scoring_date)), CUTOFF
    )
    return exploded.withColumn(CUTOFF, F.col(CUTOFF).cast("timestamp_ntz"))


def document_measures(tables: Tables) -> DataFrame:
    """Return one row per document, for counting by user and creation month."""
    return tables.rows("document_metadata").select(
        USER, month_of("created_date").alias("month_ref"), F.lit(1).alias("documents")
    )


def charge_measures(tables: Tables) -> DataFrame:
    """Return charges with a failure flag, dated by the later of payment and subscription start."""
    return (
        tables.rows("payment", "subscription_id", "payment_date", "payment_status")
        .transform(
            with_subscription, tables.rows("user_subscription", USER, START), tables
        )
        .select(
            USER,
            month_of(F.greatest("payment_date", START)).alias("month_ref"),
            F.lit(1).alias("charges"),
            (F.col("payment_status") == "failed").cast("int").alias("failed_charges"),
        )
    )


def user_features(
    tables: Tables,
    scoring_date: date,
    population_filter: str,
    measure_fns: Sequence[Measures],
) -> DataFrame:
    """Build numeric features per user and cutoff, for accounts matching the filter at that cutoff.

    Covers every cutoff from a user's first subscription through `scoring_date`.
    `population_filter` is a SQL predicate on `is_paying` and `is_on_free_plan`.
    """
    subscribers = _subscription_history(tables, scoring_date).where(population_filter)
    return (
        of_known_users(subscribers.drop("is_paying", "is_on_free_plan"), tables)
        .join(_activity_history(tables, scoring_date, measure_fns), USER_CUTOFF, "left")
        .fillna(0.0)
    )


def _subscription_history(tables: Tables, scoring_date: date) -> DataFrame:
    cutoff, is_paid = F.col(CUTOFF), ~is_free_plan()

    def when_paid(value: Column) -> Column:
        return F.when(is_paid, value)

    paid_until = F.max(when_paid(F.col(END)))
    features = {
        "days_subscribed": log_scale(whole_days_between(F.min(START), cutoff)),
        "days_since_first_paid": log_scale(
            whole_days_between(F.min(when_paid(F.col(START))), cutoff)
        ),
        "days_paid_ahead": log_scale(whole_days_between(cutoff, paid_until)),
        "paid_one_month_ahead": (paid_until >= plus_months(cutoff, F.lit(1))).cast(
            "double"
        ),
        "paid_two_months_ahead": (paid_until >= plus_months(cutoff, F.lit(2))).cast(
            "double"
        ),
        "paid_periods": log_scale(F.count_if(is_paid)),
        "free_periods": log_scale(F.count_if(~is_paid)),
        "price": log_scale(F.max(F.when(is_active_at(cutoff), annual_price()))),
    }
    return (
        explode_cutoffs(
            plan_subscriptions(tables), scoring_date, F.add_months(month_of(START), 1)
        )
        .groupBy(*USER_CUTOFF)
        .agg(
            F.bool_or(is_paid & is_active_at(cutoff)).alias("is_paying"),
            F.bool_or(~is_paid & is_active_at(cutoff)).alias("is_on_free_plan"),
            *[feature.alias(name) for name, feature in features.items()],
        )
    )


def _activity_history(
    tables: Tables, scoring_date: date, measure_fns: Sequence[Measures]
) -> DataFrame:
    """Sum activity per lookback window, pre-aggregating so only monthly totals are exploded."""
    monthly_totals = sum_by_user_month(
        *[measure_fn(tables) for measure_fn in measure_fns]
    )
    agg_exprs = [
        log_scale(total(F.when(F.col("age") <= months, F.col(name)))).alias(
            f"{name}_{months}m"
        )
        for name in monthly_totals.columns
        if name not in USER_MONTH
        for months in _LOOKBACK_MONTHS
    ]
    first_cutoff, last_cutoff = (
        F.add_months("month_ref", age) for age in (1, max(_LOOKBACK_MONTHS))
    )
    return (
        explode_cutoffs(monthly_totals, scoring_date, first_cutoff, last_cutoff)
        .withColumn("age", calendar_months_between("month_ref", CUTOFF))
        .groupBy(*USER_CUTOFF)
        .agg(*agg_exprs)
    )
