"""Per-user churn, upgrade and AI cost prediction.

Each job trains on all earlier cutoffs whose outcomes were known by the scoring cutoff, then scores
the users at that cutoff. The actual outcome is returned with the prediction for model evaluation;
it is only meaningful once the tables cover the prediction horizon.
"""

from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marginkit.assumptions import DEFAULT_AS_OF, DEFAULT_COSTS, CostModel
from marginkit.functions.dates import (
    first_of_month,
    timestamp_literal,
    month_of,
    plus_months,
)
from marginkit.functions.money import EXACT_COST_TYPE
from marginkit.models.features import (
    CUTOFF,
    USER_CUTOFF,
    explode_cutoffs,
    charge_measures,
    is_active_at,
    document_measures,
    log_scale,
    user_features,
)
from marginkit.sources.schema import USER
from marginkit.sources.scratch import materialize
from marginkit.sources.tables import Source, Tables, open_tables
from marginkit.views.monthly import ad_measures, request_measures, sum_by_user_month
from marginkit.views.subscriptions import END, START, is_free_plan, plan_subscriptions

HORIZON_MONTHS = 2

# Keeps coefficients finite under perfect separation, e.g. when a prepaid year rules out churn.
_RIDGE_PENALTY = 1e-3


def churn_prediction(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = DEFAULT_AS_OF,
    cutoff: date | None = None,
) -> DataFrame:
    """Predict the probability that each user paying at the cutoff is not paying two months later.

    The cutoff defaults to the latest one whose outcome is known at `as_of`.
    """
    tables = open_tables(spark, source)
    cutoff = cutoff or first_of_month(as_of, -HORIZON_MONTHS)
    activity_measures = [document_measures, request_measures, charge_measures]
    examples = (
        user_features(tables, cutoff, "is_paying", activity_measures)
        .transform(_with_paid_outcome, tables, cutoff, is_active_at(_horizon_end()))
        .withColumn("outcome", ~F.col("outcome"))
    )
    scored_df = _fit_and_score(
        examples, cutoff, HORIZON_MONTHS, F.col("outcome"), "binomial"
    )
    return scored_df.toDF(USER, "churned", "churn_probability")


def upgrade_propensity(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = DEFAULT_AS_OF,
    cutoff: date | None = None,
) -> DataFrame:
    """Predict the probability that each free-only user at the cutoff upgrades within two months.

    The cutoff defaults to the latest one whose outcome is known at `as_of`.
    """
    tables = open_tables(spark, source)
    cutoff = cutoff or first_of_month(as_of, -HORIZON_MONTHS)
    activity_measures = [document_measures, request_measures, ad_measures]
    starts_within_horizon = (F.col(START) >= F.col(CUTOFF)) & (
        F.col(START) < _horizon_end()
    )
    free_users_df = user_features(
        tables, cutoff, "is_on_free_plan AND NOT is_paying", activity_measures
    )
    examples = _with_paid_outcome(free_users_df, tables, cutoff, starts_within_horizon)
    scored_df = _fit_and_score(
        examples, cutoff, HORIZON_MONTHS, F.col("outcome"), "binomial"
    )
    return scored_df.toDF(USER, "upgraded", "upgrade_probability")


def ai_cost_forecast(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = DEFAULT_AS_OF,
    cutoff: date | None = None,
    costs: CostModel = DEFAULT_COSTS,
) -> DataFrame:
    """Forecast the AI cost of each user paying at the cutoff, for the month starting at it.

    Costs are heavily skewed, so the model is fitted on a log scale and predicts a typical cost
    rather than the mean. The cutoff defaults to the start of the last complete month at `as_of`.
    """
    tables = open_tables(spark, source)
    cutoff = cutoff or first_of_month(as_of, -1)
    actual_costs_df = sum_by_user_month(request_measures(tables)).select(
        USER,
        F.col("month_ref").cast("timestamp_ntz").alias(CUTOFF),
        costs.ai_cost("requests", "characters").alias("outcome"),
    )
    examples = (
        user_features(
            tables, cutoff, "is_paying", [document_measures, request_measures]
        )
        .join(actual_costs_df, USER_CUTOFF, "left")
        .withColumn("outcome", F.greatest("outcome", F.lit(0)).cast(EXACT_COST_TYPE))
    )
    return _fit_and_score(
        examples, cutoff, 1, log_scale(F.col("outcome")), "gaussian"
    ).select(
        USER,
        F.col("outcome").alias("actual_cost"),
        F.greatest(F.expm1("prediction"), F.lit(0.0)).alias("predicted_cost"),
    )


def _horizon_end() -> Column:
    return plus_months(CUTOFF, F.lit(HORIZON_MONTHS))


def _with_paid_outcome(
    examples: DataFrame, tables: Tables, scored: date, condition: Column
) -> DataFrame:
    """Add an `outcome` flag for whether the user has a paid subscription matching `condition`."""
    first_month = F.add_months(month_of(START), -HORIZON_MONTHS)
    last_month = month_of(F.greatest(START, END))
    matches_df = (
        explode_cutoffs(
            plan_subscriptions(tables).where(~is_free_plan()),
            scored,
            first_month,
            last_month,
        )
        .where(condition)
        .select(*USER_CUTOFF, F.lit(True).alias("outcome"))
        .distinct()
    )
    return examples.join(matches_df, USER_CUTOFF, "left").fillna({"outcome": False})


def _fit_and_score(
    examples: DataFrame, cutoff: date, horizon_months: int, label: Column, family: str
) -> DataFrame:
    """Train on labels known by the cutoff and return each user's `outcome` and `prediction` at it.

    Iteratively reweighted least squares needs only a few passes, each reduced to one small matrix.
    With fewer than two distinct training labels, predict the only label, or 0 if there is none.
    """
    feature_cols = [
        name for name in examples.columns if name not in (*USER_CUTOFF, "outcome")
    ]
    examples = materialize(examples.withColumn("label", label.cast("double")))
    assembled_df = VectorAssembler(
        inputCols=feature_cols, outputCol="features"
    ).transform(examples)
    training_df = assembled_df.where(
        F.col(CUTOFF) <= timestamp_literal(first_of_month(cutoff, -horizon_months))
    )
    scoring_df = assembled_df.where(F.col(CUTOFF) == timestamp_literal(cutoff))
    min_label, max_label = training_df.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        scored_df = scoring_df.withColumn("prediction", F.lit(min_label or 0.0))
    else:
        regression = GeneralizedLinearRegression(
            family=family, regParam=_RIDGE_PENALTY, tol=1e-3
        )
        scored_df = regression.fit(training_df).transform(scoring_df)
    return scored_df.select(USER, "outcome", "prediction")
