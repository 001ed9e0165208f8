"""What-if analysis of alternative AI pricing models, holding observed usage constant."""

from collections.abc import Sequence
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marginkit.assumptions import DEFAULT_COSTS, CostModel
from marginkit.functions.columns import literal_structs
from marginkit.functions.dates import month_of, calendar_months_between
from marginkit.functions.money import ESTIMATE_TYPE, EXACT_COST_TYPE, safe_divide, total
from marginkit.operators.sliced_window import RowNumber, SlicedWindow
from marginkit.sources.schema import USER
from marginkit.sources.tables import Source, open_tables
from marginkit.views.monthly import (
    request_measures,
    sum_by_user_month,
    user_month_totals,
    with_profit,
)
from marginkit.views.subscriptions import is_free_plan, with_attributed_plan


class Tariff(NamedTuple):
    """A monthly fee, its included requests (None for unlimited) and a per-request overage price."""

    scenario: str
    fee: Decimal
    included_requests: int | None
    overage_price: Decimal


TARIFF_SCHEMA = "scenario string, fee decimal(10,2), included_requests int, overage_price decimal(10,4)"

SCENARIOS = (
    Tariff("flat", Decimal("13.99"), None, Decimal("0")),
    Tariff("large_bundle", Decimal("11.99"), 50, Decimal("0.10")),
    Tariff("small_bundle", Decimal("8.99"), 10, Decimal("0.15")),
    Tariff("metered", Decimal("5.99"), 0, Decimal("0.20")),
)

ALLOWANCES = (0, 5, 10, 25, 50, 100, 250, 1000)


def pricing_scenarios(
    spark: SparkSession,
    source: Source,
    *,
    scenarios: Sequence[Tariff] = SCENARIOS,
    costs: CostModel = DEFAULT_COSTS,
) -> DataFrame:
    """Compute revenue, cost and profit for paid users' active months under each tariff."""
    tables = open_tables(spark, source)
    user_months = with_attributed_plan(user_month_totals(tables), tables).where(
        ~is_free_plan()
    )
    overage = F.greatest(F.col("requests") - F.col("included_requests"), F.lit(0))
    return (
        with_profit(user_months, costs)
        .select("*", F.inline(literal_structs(scenarios, TARIFF_SCHEMA)))
        .withColumn(
            "bill",
            (F.col("fee") + overage * F.col("overage_price")).cast(ESTIMATE_TYPE),
        )
        .groupBy("scenario", "month_ref")
        .agg(
            F.count("*").alias("user_months"),
            F.sum(overage).alias("overage_requests"),
            F.sum("bill").cast(ESTIMATE_TYPE).alias("revenue"),
            F.sum("total_cost").cast(ESTIMATE_TYPE).alias("cost"),
            (F.sum("bill") - F.sum("total_cost")).cast(ESTIMATE_TYPE).alias("profit"),
            F.count_if(F.col("bill") < F.col("total_cost")).alias("loss_making_users"),
        )
    )


def allowance_break_even(
    spark: SparkSession,
    source: Source,
    *,
    allowances: Sequence[int] = ALLOWANCES,
    costs: CostModel = DEFAULT_COSTS,
) -> DataFrame:
    """Compute the break-even fee and overage price for each monthly allowance.

    The allowance covers a user's first requests of the month. Requests are pre-aggregated by their
    row number within the user-month, so evaluating more allowances adds negligible work.
    """
    tables = open_tables(spark, source)

    def prepare_requests(requests: DataFrame) -> DataFrame:
        user_requests = requests.where(F.col(USER).isNotNull())
        return user_requests.withColumn("month_ref", month_of("request_time"))

    request_window = SlicedWindow(
        prepare_requests(tables.raw("ai_request")),
        [USER, "month_ref"],
        ["request_time", "ai_request_id"],
    )
    requests = prepare_requests(
        tables.rows("ai_request", USER, "context_length", "request_time")
    )

    def sum_if(condition: str, col_name: str) -> Column:
        return total(F.when(F.expr(condition), F.col(col_name)))

    baseline_cost = float(costs.baseline_cost_per_month)
    return (
        request_window.scan(requests, place=RowNumber())
        # Row numbers above the largest allowance + 1 are equivalent, so group them together.
        .groupBy(F.least("place", F.lit(max(allowances) + 2)).alias("place"))
        .agg(
            F.count("*").alias("requests"), F.sum("context_length").alias("characters")
        )
        .withColumn(
            "cost", costs.ai_cost("requests", "characters").cast(EXACT_COST_TYPE)
        )
        .withColumn("allowance", F.explode(F.lit(sorted(set(allowances)))))
        .groupBy("allowance")
        .agg(
            sum_if("place = 1", "requests").alias("user_months"),
            sum_if("place = allowance + 1", "requests").alias("user_months_over"),
            sum_if("place <= allowance", "cost")
            .cast(EXACT_COST_TYPE)
            .alias("included_cost"),
            sum_if("place > allowance", "requests").alias("overage_requests"),
            sum_if("place > allowance", "cost")
            .cast(EXACT_COST_TYPE)
            .alias("overage_cost"),
        )
        .withColumns(
            {
                "break_even_fee": safe_divide("included_cost", "user_months")
                + baseline_cost,
                "break_even_overage_price": safe_divide(
                    "overage_cost", "overage_requests"
                ),
            }
        )
    )


def credit_rollover_balances(
    spark: SparkSession, source: Source, *, monthly_credits: int = 20, cap: int = 60
) -> DataFrame:
    """Simulate each user's monthly credit balance, with credits rolling over up to `cap`.

    Covers every month from the user's first request to their last. Each request uses one credit,
    and overage is never carried forward as debt. Each balance depends on the previous one, so the
    user's request counts, one entry per active month, are folded in chronological order.
    """

    def accrue_credits(balance: Column, months: Column) -> Column:
        return F.least(balance + months * monthly_credits, F.lit(cap))

    def append_month(acc: Column, month: Column) -> Column:
        """Append an active month with its carried balance and months elapsed since the last one."""
        prev = F.try_element_at(acc, F.lit(-1))
        carryover = F.greatest(
            accrue_credits(prev["carried"], prev["step"]) - prev["requests"], F.lit(0)
        )
        elapsed_months = F.coalesce(
            calendar_months_between(prev["month_ref"], month["month_ref"]), F.lit(1)
        )
        return F.array_append(
            acc, month.withField("carried", carryover).withField("step", elapsed_months)
        )

    empty_history = F.array().cast(
        "array<struct<month_ref date, requests bigint, carried bigint, step int>>"
    )
    history = F.sort_array(F.collect_list(F.struct("month_ref", "requests")))
    carried_credits = F.col("carried")
    month_offset = F.col("nth")
    uncapped_credits = (
        accrue_credits(carried_credits, month_offset - 1) + monthly_credits
    )
    return (
        sum_by_user_month(request_measures(open_tables(spark, source)))
        .where(F.col(USER).isNotNull())
        .groupBy(USER)
        .agg(F.aggregate(history, empty_history, append_month).alias("months"))
        .select(USER, F.inline("months"))
        # Fill gaps by generating rows for the inactive months before each active month.
        .withColumn("nth", F.explode(F.sequence(F.lit(1), "step")))
        .select(
            USER,
            F.add_months("month_ref", month_offset - F.col("step")).alias("month_ref"),
            F.when(month_offset == F.col("step"), F.col("requests"))
            .otherwise(0)
            .alias("requests"),
            accrue_credits(carried_credits, month_offset).alias("opening_credits"),
            uncapped_credits.alias("offered"),
        )
        .selectExpr(
            "* EXCEPT (offered)",
            "greatest(requests - opening_credits, 0) AS overage_requests",
            "greatest(opening_credits - requests, 0) AS closing_credits",
            "offered - opening_credits AS expired_credits",
        )
    )
