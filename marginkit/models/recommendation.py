"""Recommend a subscription model that covers AI costs while limiting churn.

Not every user wants the assistant, so each paid plan is offered as two tiers: `standard`, with a
small request allowance, and `ai`, with a large allowance for a surcharge. Overage is metered.
A pricing menu defines these terms and an adjustment to the plan's fee; a flat menu has a single
unlimited tier. Candidate menus are simulated on the histogram of the plan's historical user-months
and compared with the current fee and the entitlements the plan actually grants. Assumptions:

* Each paying user picks the tier that is cheaper for their usual request volume and is billed on
  that tier in every month, regardless of actual usage.
* A user's monthly churn probability is the rate observed for similarly active users on their plan,
  multiplied by (new bill / current fee) ** `price_sensitivity`. The exponent is an assumption;
  see `analytics.price_change_impact` for evidence from past price changes. Users who currently
  pay nothing are assumed to be insensitive to price.
* A churned user becomes an average free user. Usage is independent of price.
"""

import math
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marginkit.analytics.entitlements import AI_FEATURE_PREFIX
from marginkit.assumptions import DEFAULT_AS_OF, DEFAULT_COSTS, CostModel
from marginkit.functions.money import CASH_TYPE, safe_divide
from marginkit.models.market import Market, build_market
from marginkit.operators.combine import broadcast_if_small, union_all
from marginkit.sources.scratch import materialize
from marginkit.sources.tables import Source, Tables, open_tables

# Grid search values. Allowances are percentiles of request counts in paid months with at least one
# request; the standard tier also tries zero. Markups are multiples of the cost per request. The
# surcharge markup can be below 1 because few users exhaust their allowance.
FEE_FACTORS = (0.8, 0.9, 0.95, 1.0, 1.1)
STANDARD_PERCENTILES = (25, 50, 75)
AI_PERCENTILES = (85, 95, 99)
SURCHARGE_MARKUPS = (0.4, 0.7, 1.0)
OVERAGE_MARKUPS = (1.25, 2.0, 3.0)

_MENU_COLUMNS = [
    "fee_factor",
    "standard_requests",
    "ai_requests",
    "ai_surcharge",
    "overage_price",
]


@dataclass(frozen=True)
class Priorities:
    """Settings for scoring a menu as a weighted sum of relative changes from the current terms.

    Attributes:
        profit_weight: Weight of the profit from current paying users over the horizon.
        access_weight: Weight of the share of their requests included in the fee. Uses the absolute
            change, because the current share may be 0.
        retention_weight: Weight of the share of those users still paying at the end of the horizon.
        max_retention_loss: Maximum relative drop in retention. Menus that exceed it rank below all
            menus that do not, regardless of profit.
        observed_months: Number of most recent months of history to use. Defaults to all.
    """

    profit_weight: float = 0.6
    access_weight: float = 0.15
    retention_weight: float = 0.25
    max_retention_loss: float = 0.05
    price_sensitivity: float = 1.5
    observed_months: int | None = None
    horizon_months: int = 12


DEFAULT_PRIORITIES = Priorities()


def subscription_model_candidates(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = DEFAULT_AS_OF,
    priorities: Priorities = DEFAULT_PRIORITIES,
    costs: CostModel = DEFAULT_COSTS,
) -> DataFrame:
    """Rank all candidate menus for each paid plan on sale, with profit, access and retention.

    For a flat menu, all terms except `fee_factor` are null. The current terms would score 0.
    """
    market = build_market(
        open_tables(spark, source), as_of, priorities.observed_months, costs
    )
    return _rank_menus(market, priorities)


def recommend_subscription_model(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = DEFAULT_AS_OF,
    priorities: Priorities = DEFAULT_PRIORITIES,
    costs: CostModel = DEFAULT_COSTS,
) -> DataFrame:
    """Return the tiers of each plan's best menu, with a current-price baseline for the same users.

    `monthly_fee` is based on the plan's monthly list price; yearly and legacy prices are scaled by
    the same `fee_factor`. A null allowance means unlimited. A free plan includes as many requests
    as its ad revenue covers. `added_features` lists the tier's `features` that the plan currently
    lacks. Retired plans and tiers that no user would choose are excluded. Profit and retention are
    projected over the horizon.
    """
    tables = open_tables(spark, source)
    market = build_market(tables, as_of, priorities.observed_months, costs)
    best_menus_df = materialize(
        _rank_menus(market, priorities)
        .where("menu_rank = 1")
        .select("plan_id", *_MENU_COLUMNS)
    )
    paid_df = _project_paid_cells(
        market.cells.where("is_paid").join(best_menus_df, "plan_id"), market, priorities
    )
    list_price = F.coalesce("list_price", "average_bill_today")
    has_ai = F.expr("tier != 'free' OR included_requests > 0")
    features = F.when(has_ai, F.col("with_ai")).otherwise(F.col("without_ai"))
    added_features = F.array_except(features, "granted")
    price_cols = ("monthly_fee", "overage_price", "average_bill", "average_bill_today")
    metrics = {
        "users": F.sum("users"),
        "average_bill": _average_per_user_month("bill"),
        "average_bill_today": _average_per_user_month("fee_today"),
        **_objective_aggregates(),
    }
    return (
        union_all([paid_df, _project_free_tier(market, priorities)])
        .groupBy(
            "plan_id",
            "tier",
            "fee_factor",
            "surcharge",
            "included_requests",
            "overage_price",
        )
        .agg(*[metric.alias(name) for name, metric in metrics.items()])
        .join(broadcast_if_small(_build_plan_offers(tables)), "plan_id")
        .select(
            "plan_id",
            "plan_name",
            "tier",
            (list_price * F.col("fee_factor") + F.col("surcharge")).alias(
                "monthly_fee"
            ),
            "fee_factor",
            "included_requests",
            "overage_price",
            F.array_join(F.sort_array(features), ", ").alias("features"),
            F.array_join(F.sort_array(added_features), ", ").alias("added_features"),
            *metrics,
        )
        .withColumns({name: F.col(name).cast("decimal(10,2)") for name in price_cols})
        .orderBy("plan_id", "monthly_fee")
    )


def _with_candidate_menus(cells: DataFrame, market: Market) -> DataFrame:
    """Explode each cell by candidate menu, rounding up to multiples of 5 requests and whole cents."""

    def get_allowances(percentiles: tuple[int, ...]) -> list[int]:
        return sorted(
            {5 * math.ceil(market.request_percentiles[p] / 5) for p in percentiles}
        )

    def get_prices(requests: Column, markups: tuple[float, ...]) -> Column:
        cost = requests * market.request_cost
        cents = [F.ceil(F.round(cost * markup * 100, 6)) for markup in markups]
        return F.array_distinct(
            F.array(*[F.greatest(c, F.lit(1)) / 100 for c in cents])
        )

    options = {
        "fee_factor": F.lit(list(FEE_FACTORS)),
        "standard_requests": F.lit([0, *get_allowances(STANDARD_PERCENTILES), None]),
    }
    # If no AI allowance exceeds the standard allowance, the menu has only the standard tier.
    ai_allowance = F.col("ai_requests")
    standard_allowance = F.col("standard_requests")
    metered_options = {
        "ai_requests": F.filter(
            F.lit(get_allowances(AI_PERCENTILES)), lambda x: x > standard_allowance
        ),
        "ai_surcharge": F.when(
            ai_allowance.isNotNull(), get_prices(ai_allowance, SURCHARGE_MARKUPS)
        ),
        "overage_price": get_prices(F.lit(1), OVERAGE_MARKUPS),
    }
    for name, values in options.items():
        cells = cells.withColumn(name, F.explode(values))
    is_metered = F.col("standard_requests").isNotNull()
    for name, values in metered_options.items():
        cells = cells.withColumn(name, F.explode_outer(F.when(is_metered, values)))
    return cells


def _project_paid_cells(
    cells: DataFrame, market: Market, priorities: Priorities
) -> DataFrame:
    """Assign each paid cell the cheaper tier of its menu and project bill, retention and profit."""
    chosen_tier = F.expr(
        """if(ai_surcharge + overage_price * greatest(usual_requests - ai_requests, 0)
                  < overage_price * greatest(usual_requests - standard_requests, 0),
              struct('ai' AS tier, ai_surcharge AS surcharge, ai_requests AS included_requests),
              struct('standard' AS tier, 0D AS surcharge, standard_requests AS included_requests)
           )"""
    )
    overage_sql = (
        "coalesce(overage_price * greatest(requests - included_requests, 0), 0)"
    )
    baseline = _forecast_retention_and_profit(F.col("fee_today"), market, priorities)
    return (
        cells.withColumn("offer", chosen_tier)
        .select(*cells.columns, "offer.*")
        .withColumn(
            "bill", F.expr(f"fee_today * fee_factor + surcharge + {overage_sql}")
        )
        .withColumns(_forecast_retention_and_profit(F.col("bill"), market, priorities))
        .withColumns({f"{name}_today": value for name, value in baseline.items()})
    )


def _forecast_retention_and_profit(
    bill: Column, market: Market, priorities: Priorities
) -> dict[str, Column]:
    """Return a paid cell's `retention` and `profit` over the horizon, given its monthly bill."""
    horizon = priorities.horizon_months
    price_ratio = F.when(F.col("fee_today") > 0, bill / F.col("fee_today")).otherwise(1)
    churn_rate = F.least(
        F.col("lapse_rate") * price_ratio**priorities.price_sensitivity, F.lit(1)
    )
    retention = (1 - churn_rate) ** horizon
    paid_months = F.coalesce(safe_divide(1 - retention, churn_rate), F.lit(horizon))
    paid_month_margin = bill * market.collected_share - F.col("ai_cost") / F.col(
        "user_months"
    )
    profit_per_user = (
        paid_months * paid_month_margin
        + (horizon - paid_months) * market.ad_revenue
        - horizon * market.baseline_cost
    )
    return {"retention": retention, "profit": profit_per_user * F.col("users")}


def _project_free_tier(market: Market, priorities: Priorities) -> DataFrame:
    """Project profit for free-plan cells, assuming requests over the allowance are rejected."""
    ai_budget = market.ad_revenue - market.baseline_cost
    request_cost = market.request_cost
    allowance = F.lit(
        max(math.floor(ai_budget / request_cost), 0) if request_cost > 0 else 0
    )
    served_share = F.least(safe_divide(allowance, "requests"), F.lit(1))
    profit_before_ai = F.col("ad_revenue") - F.col("user_months") * market.baseline_cost
    scale = priorities.horizon_months * F.col("users") / F.col("user_months")
    return market.cells.where("NOT is_paid").withColumns(
        {
            **dict.fromkeys(("fee_factor", "surcharge", "bill"), F.lit(0.0)),
            "tier": F.lit("free"),
            "included_requests": allowance,
            "profit": (profit_before_ai - F.col("ai_cost") * served_share) * scale,
            "profit_today": (profit_before_ai - F.col("ai_cost")) * scale,
        }
    )


def _rank_menus(market: Market, priorities: Priorities) -> DataFrame:
    """Return one ranked row per paid plan and menu, bounded by the catalog and search grid sizes."""

    def relative_change(objective: str) -> Column:
        baseline = F.col(f"{objective}_today")
        return F.coalesce(
            safe_divide(F.col(objective) - baseline, F.abs(baseline)), F.lit(0)
        )

    access_change = F.expr(
        "coalesce(included_request_share - included_request_share_today, 0)"
    )
    score = (
        priorities.profit_weight * relative_change("profit")
        + priorities.access_weight * access_change
        + priorities.retention_weight * relative_change("retention")
    )
    meets_retention_target = (
        relative_change("retention") >= -priorities.max_retention_loss
    )
    sort_cols = [F.desc("keeps_users"), F.desc("score"), *_MENU_COLUMNS]
    objectives = _objective_aggregates()
    return (
        market.cells.where("is_paid")
        .repartition("plan_id", "requests")
        .transform(_with_candidate_menus, market)
        .transform(_project_paid_cells, market, priorities)
        .groupBy("plan_id", *_MENU_COLUMNS)
        .agg(*[objective.alias(name) for name, objective in objectives.items()])
        .withColumns({"keeps_users": meets_retention_target, "score": score})
        .withColumn(
            "menu_rank",
            F.row_number().over(Window.partitionBy("plan_id").orderBy(*sort_cols)),
        )
        .select(
            "plan_id", "menu_rank", *_MENU_COLUMNS, *objectives, "keeps_users", "score"
        )
    )


def _objective_aggregates() -> dict[str, Column]:
    """Return aggregates over cells, rounded so floating-point summation order cannot break ties."""
    included_requests = F.least("requests", "included_requests") * F.col("user_months")
    total_requests = F.sum(F.col("requests") * F.col("user_months"))
    return {
        "included_request_share": F.round(
            safe_divide(F.sum(included_requests), total_requests), 6
        ),
        "included_request_share_today": F.round(
            safe_divide(F.sum("entitled"), total_requests), 6
        ),
        **{
            name: F.round(_average_per_user_month(name), 6)
            for name in ("retention", "retention_today")
        },
        **{name: F.sum(name).cast(CASH_TYPE) for name in ("profit", "profit_today")},
    }


def _average_per_user_month(value_col: str) -> Column:
    return safe_divide(
        F.sum(F.col(value_col) * F.col("user_months")), F.sum("user_months")
    )


def _build_plan_offers(tables: Tables) -> DataFrame:
    """Return each plan's name, monthly `list_price` and features (`granted`, `with_ai`, `without_ai`)."""
    features_df = tables.rows("feature", "feature_name")
    is_ai = F.col("feature_name").startswith(AI_FEATURE_PREFIX)
    granted_df = (
        tables.rows("plan_feature")
        .where("is_enabled")
        .join(features_df, "feature_id")
        .groupBy("plan_id")
        .agg(F.collect_set("feature_name").alias("granted"))
    )
    list_prices_df = (
        tables.rows("plan_price")
        .where("is_enabled AND billing_interval = 'monthly'")
        .groupBy("plan_id")
        .agg(
            F.max_by("price", F.struct("effective_date", "plan_price_id")).alias(
                "list_price"
            )
        )
    )
    ai_features = features_df.where(is_ai).agg(F.collect_set("feature_name")).scalar()
    return (
        tables.rows("service_plan", "plan_name")
        .join(list_prices_df, "plan_id", "left")
        .join(granted_df, "plan_id", "left")
        .withColumn("granted", F.coalesce("granted", F.array()))
        .withColumn("without_ai", F.array_except("granted", ai_features))
        .withColumn("with_ai", F.array_union("granted", ai_features))
    )
