"""Forecast the plan mix with a Markov chain."""

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marginkit.assumptions import DEFAULT_AS_OF
from marginkit.functions.dates import first_of_month, ceil_to_month
from marginkit.functions.money import safe_divide
from marginkit.operators.calendar import for_each_month
from marginkit.sources.literals import create_literal_df
from marginkit.sources.schema import USER
from marginkit.sources.tables import Source, Tables, open_tables
from marginkit.views.subscriptions import subscriptions_at_month_starts

NO_PLAN = "(none)"


def monthly_transitions(tables: Tables, as_of: date) -> DataFrame:
    """Count `accounts` transitioning from `state` to `next_state` between consecutive month starts.

    For `as_of`'s month, `next_state` is null. There is at most one row per pair of plans.
    """
    plan_history = (
        subscriptions_at_month_starts(tables, as_of, "plan_name")
        .groupBy(USER)
        .agg(
            F.map_from_entries(
                F.collect_list(F.struct("snapshot_date", "plan_name"))
            ).alias("on")
        )
    )
    last_snapshot = F.lit(first_of_month(as_of))
    snapshot = F.col("snapshot")

    def get_state_at(snapshot_date: Column) -> Column:
        return F.coalesce(F.try_element_at("on", snapshot_date), F.lit(NO_PLAN))

    return (
        tables.rows("user_account", "created_date")
        .join(plan_history, USER, "left")
        .transform(
            for_each_month, ceil_to_month("created_date"), last_snapshot, "snapshot"
        )
        .groupBy(
            get_state_at(snapshot).alias("state"),
            F.when(
                snapshot < last_snapshot, get_state_at(F.add_months(snapshot, 1))
            ).alias("next_state"),
        )
        .agg(F.count("*").alias("accounts"))
    )


def plan_migration_matrix(
    spark: SparkSession, source: Source, *, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return monthly transition probabilities between plans, including the no-plan state."""
    transitions = monthly_transitions(open_tables(spark, source), as_of).where(
        "next_state IS NOT NULL"
    )
    state_total = F.sum("accounts").over(Window.partitionBy("state"))
    return transitions.withColumn("share", safe_divide("accounts", state_total))


def plan_mix_forecast(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = DEFAULT_AS_OF,
    months: int = 24
) -> DataFrame:
    """Forecast the expected users per plan and month from historical transition rates.

    Assumes no new signups, so the total is constant. A plan with no observed transitions is treated
    as an absorbing state. Transitions are counted in Spark; only the plan-by-plan matrix is
    collected to the driver.
    """
    transitions = monthly_transitions(open_tables(spark, source), as_of).collect()
    states = sorted({row.state for row in transitions})
    users, counts = np.zeros(len(states)), np.zeros((len(states), len(states)))
    for state, next_state, accounts in transitions:
        if next_state is None:
            users[states.index(state)] = accounts
        else:
            counts[states.index(state), states.index(next_state)] = accounts
    counts += np.diag(counts.sum(axis=1) == 0)
    transition_matrix = counts / counts.sum(axis=1, keepdims=True)

    forecast = []
    for months_ahead in range(months + 1):
        forecast += [(months_ahead, state, float(n)) for state, n in zip(states, users)]
        users = users @ transition_matrix
    schema = "months_ahead int, plan_state string, expected_users double"
    return create_literal_df(spark, forecast, schema)
