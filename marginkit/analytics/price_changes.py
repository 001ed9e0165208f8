"""Impact of historical list price changes on renewals."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marginkit.assumptions import DEFAULT_AS_OF
from marginkit.functions.dates import timestamp_literal
from marginkit.functions.money import safe_divide, total
from marginkit.operators.combine import broadcast_if_small
from marginkit.operators.sliced_window import RunningTotal, SlicedWindow
from marginkit.sources.schema import USER
from marginkit.sources.tables import Source, Tables, open_tables
from marginkit.views.subscriptions import END, START, plan_subscriptions, with_account

_PRODUCT_KEYS = ["plan_id", "billing_interval"]


def price_change_impact(
    spark: SparkSession, source: Source, *, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compare renewal rates under the old and new price for each list price change.

    A period that ended before `as_of` counts as renewed if the user stayed on the same plan.
    `price_sensitivity` is the price elasticity of the churn hazard, in the form expected by
    `models.recommendation.Priorities`. It is null unless both prices are positive and both rates
    are strictly between 0 and 1. It does not control for other changes made at the same time.
    """
    tables = open_tables(spark, source)
    changes = _list_price_changes(tables)
    is_after = F.col("moment") >= F.col("effective_date")
    renewed = F.col("renewed")
    conditions = {
        "due_before": ~is_after,
        "renewed_before": ~is_after & renewed,
        "due_after": is_after,
        "renewed_after": is_after & renewed,
    }
    counts = (
        _renewal_decisions(tables, as_of)
        .join(broadcast_if_small(changes), _PRODUCT_KEYS)
        .where("moment >= old_since AND coalesce(moment < new_until, true)")
        .groupBy("plan_price_id")
        .agg(
            *[
                F.count_if(condition).alias(name)
                for name, condition in conditions.items()
            ]
        )
    )
    is_defined = F.expr(
        """old_price > 0 AND new_price > 0
           AND rate_before > 0 AND rate_before < 1 AND rate_after > 0 AND rate_after < 1"""
    )
    hazard_ratio = F.log("rate_after") / F.log("rate_before")
    sensitivity = F.log(hazard_ratio) / F.log(safe_divide("new_price", "old_price"))
    return (
        changes.drop("old_since", "new_until")
        .join(counts, "plan_price_id", "left")
        .fillna(0, list(conditions))
        .withColumn("rate_before", safe_divide("renewed_before", "due_before"))
        .withColumn("rate_after", safe_divide("renewed_after", "due_after"))
        .withColumn("price_sensitivity", F.when(is_defined, sensitivity))
    )


def _list_price_changes(tables: Tables) -> DataFrame:
    """Return prices that differ from the previous one, breaking same-date ties by highest id."""
    price_window = Window.partitionBy(*_PRODUCT_KEYS).orderBy("effective_date")
    return (
        tables.rows("plan_price")
        .where("plan_id IS NOT NULL")
        .groupBy(*_PRODUCT_KEYS, "effective_date")
        .agg(F.max(F.struct("plan_price_id", "price")).alias("listed"))
        .select(
            "listed.plan_price_id",
            *_PRODUCT_KEYS,
            "effective_date",
            F.lag("listed.price").over(price_window).alias("old_price"),
            F.col("listed.price").alias("new_price"),
            F.lag("effective_date").over(price_window).alias("old_since"),
            F.lead("effective_date").over(price_window).alias("new_until"),
        )
        .where("old_price != new_price")
    )


def _renewal_decisions(tables: Tables, as_of: date) -> DataFrame:
    """Return each period end time (`moment`) per user, plan and interval, with a `renewed` flag.

    Uses a running count of the user's open periods on the plan to avoid a self-join.
    """
    periods = plan_subscriptions(tables).where(F.col(START) < F.col(END))
    boundary_expr = f"stack(2, {START}, 1, NULL, {END}, -1, billing_interval) AS (moment, step, ended)"
    boundary_events = (
        with_account(periods, tables)
        .selectExpr(USER, "plan_id", boundary_expr)
        .groupBy(USER, "plan_id", "moment")
        .agg(total("step").alias("step"), F.collect_set("ended").alias("ended"))
    )
    event_window = SlicedWindow(
        periods.selectExpr("*", boundary_expr), [USER, "plan_id"], ["moment"]
    )
    return (
        event_window.scan(boundary_events, still_open=RunningTotal("step"))
        .where(F.col("moment") < timestamp_literal(as_of))
        .withColumn("billing_interval", F.explode("ended"))
        .select(*_PRODUCT_KEYS, "moment", (F.col("still_open") > 0).alias("renewed"))
    )
