"""Reports on AI assistant cost drivers. Costs in this module are exact and never rounded."""

from collections.abc import Sequence
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marginkit.assumptions import DEFAULT_COSTS, DEFAULT_SEED, CostModel
from marginkit.functions.columns import first_match
from marginkit.functions.dates import month_of
from marginkit.functions.money import EXACT_COST_TYPE, safe_divide
from marginkit.operators.combine import broadcast_if_small, lookup
from marginkit.operators.ranking import hash_sample
from marginkit.operators.sliced_window import RowNumber, RunningTotal, SlicedWindow
from marginkit.sources.schema import USER
from marginkit.sources.scratch import materialize
from marginkit.sources.tables import Source, open_tables


class SizeTier(NamedTuple):
    """A flat cost for requests up to `max_characters` long; the last tier has no limit."""

    name: str
    max_characters: int | None
    cost: Decimal


SIZE_TIERS = (
    SizeTier("small", 1_000, Decimal("0.01")),
    SizeTier("medium", 10_000, Decimal("0.03")),
    SizeTier("large", None, Decimal("0.08")),
)


def ai_usage_by_type(
    spark: SparkSession, source: Source, *, costs: CostModel = DEFAULT_COSTS
) -> DataFrame:
    """Aggregate requests, users, context length and cost by month and request type."""
    return (
        open_tables(spark, source)
        .rows("ai_request", USER, "request_type", "context_length", "request_time")
        .groupBy(month_of("request_time").alias("month_ref"), "request_type")
        .agg(
            F.count("*").alias("requests"),
            F.count_distinct(USER).alias("users"),
            F.sum("context_length").alias("total_context_length"),
            _aggregate_ai_cost(costs).alias("ai_cost"),
        )
        .withColumn(
            "request_share",
            safe_divide(
                "requests", F.sum("requests").over(Window.partitionBy("month_ref"))
            ),
        )
    )


def tiered_ai_cost(
    spark: SparkSession,
    source: Source,
    *,
    tiers: Sequence[SizeTier] = SIZE_TIERS,
    costs: CostModel = DEFAULT_COSTS,
) -> DataFrame:
    """Compare flat per-tier cost with length-based cost, by month and size tier."""
    tier_conditions = [
        F.col("context_length") <= tier.max_characters for tier in tiers[:-1]
    ]
    flat_cost = first_match(tier_conditions, [tier.cost for tier in tiers])
    return (
        open_tables(spark, source)
        .rows("ai_request", "context_length", "request_time")
        .groupBy(
            month_of("request_time").alias("month_ref"),
            first_match(tier_conditions, [tier.name for tier in tiers]).alias(
                "size_tier"
            ),
        )
        .agg(
            F.count("*").alias("requests"),
            F.sum(flat_cost.cast(EXACT_COST_TYPE))
            .cast(EXACT_COST_TYPE)
            .alias("tiered_cost"),
            _aggregate_ai_cost(costs).alias("linear_cost"),
        )
        .withColumn(
            "cost_difference", F.expr("tiered_cost - linear_cost").cast(EXACT_COST_TYPE)
        )
    )


def ai_cost_by_document_setting(
    spark: SparkSession, source: Source, *, costs: CostModel = DEFAULT_COSTS
) -> DataFrame:
    """Aggregate AI usage and cost by document type and tone, with subtotals and a grand total.

    Requests with a missing document or setting are grouped as `unknown`. Each document has one type
    and tone, so document counts are additive and only users need a distinct count in the cube.
    """
    tables = open_tables(spark, source)
    document_key = "document_metadata_id"
    setting_cols = ["document_type", "tone"]
    documents = tables.rows("document_metadata", "document_setting_id")
    usage = (
        tables.rows("ai_request", USER, document_key, "context_length")
        .groupBy(USER, document_key)
        .agg(
            F.count("*").alias("requests"), F.sum("context_length").alias("characters")
        )
        .transform(
            lookup, documents, document_key, "left", like=tables.sample("ai_request")
        )
        .join(
            broadcast_if_small(tables.rows("document_setting")),
            "document_setting_id",
            "left",
        )
        .fillna("unknown", setting_cols)
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("requests", "characters")]
    is_user_row = F.grouping(USER) == 0
    per_user = (
        usage.groupingSets(
            [[*setting_cols, USER], [*setting_cols, document_key]],
            *setting_cols,
            USER,
            document_key,
        )
        .agg(
            *[
                F.when(is_user_row, F.sum(n)).alias(n)
                for n in ("requests", "characters")
            ]
        )
        .groupBy(*setting_cols, USER)
        .agg(*sum_exprs, F.count(document_key).alias("documents"))
    )
    grains = F.lit(["type_tone", "type", "tone", "all"])
    return (
        per_user.cube(*setting_cols)
        .agg(
            grains[F.grouping_id().cast("int")].alias("grain"),
            F.count_distinct(USER).alias("users"),
            F.sum("documents").alias("documents"),
            *sum_exprs,
        )
        .withColumn(
            "ai_cost", costs.ai_cost("requests", "characters").cast(EXACT_COST_TYPE)
        )
        .select("grain", *setting_cols, "requests", "users", "documents", "ai_cost")
    )


def ai_cost_concentration(
    spark: SparkSession, source: Source, *, costs: CostModel = DEFAULT_COSTS
) -> DataFrame:
    """Rank AI users by descending cost, with cumulative cost and user shares (Pareto analysis)."""
    users = materialize(
        open_tables(spark, source)
        .rows("ai_request", USER, "context_length")
        .where(F.col(USER).isNotNull())
        .groupBy(USER)
        .agg(_aggregate_ai_cost(costs).alias("ai_cost"))
    ).withColumn("costliest_first", -F.col("ai_cost"))
    ranked = SlicedWindow(users, [], ["costliest_first", USER]).scan(
        users, cost_rank=RowNumber(), cumulative_cost=RunningTotal("ai_cost")
    )
    total_cost = users.agg(F.sum("ai_cost")).scalar()
    total_users = users.groupBy().count().scalar()
    return ranked.select(
        USER,
        "ai_cost",
        "cost_rank",
        F.col("cumulative_cost").cast(EXACT_COST_TYPE),
        safe_divide("cumulative_cost", total_cost).alias("cumulative_cost_share"),
        safe_divide("cost_rank", total_users).alias("cumulative_user_share"),
    )


def top_k_random_requests(
    spark: SparkSession, source: Source, *, k: int = 500, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return a deterministic uniform sample of `k` AI requests for auditing.

    Selects the requests with the smallest MD5 digest of `<seed>:audit:<id>`, so the sample is
    reproducible on any system, and a smaller `k` returns a prefix of it.
    """
    requests = open_tables(spark, source).raw("ai_request")
    return hash_sample(requests, "ai_request_id", f"{seed}:audit:", k)


def _aggregate_ai_cost(costs: CostModel) -> Column:
    return costs.ai_cost(F.count("*"), F.sum("context_length")).cast(EXACT_COST_TYPE)
