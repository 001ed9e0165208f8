"""The business assumptions that every job takes as parameters."""

from dataclasses import dataclass
from datetime import date
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from marginkit.functions.columns import ColumnLike, to_column

# Default reporting date, used when the caller does not provide one. Jobs never read the system
# clock, so reruns are deterministic.
DEFAULT_AS_OF = date(2025, 6, 20)

DEFAULT_SEED = 4242

# Usage segments and plan tiers, with the upper account percentile of all but the last.
SEGMENTS = ("light", "moderate", "heavy")
SEGMENT_PERCENTILES = (50, 85)
TIERS = ("free", "pro_monthly", "pro_yearly")
TIER_PERCENTILES = (80, 95)


@dataclass(frozen=True)
class CostModel:
    """Cost and ad revenue assumptions, expressed as exact decimals."""

    cost_per_request: Decimal = Decimal("0.01")
    cost_per_character: Decimal = Decimal("0.00001")
    baseline_cost_per_month: Decimal = Decimal("0.10")
    fixed_cost_per_month: Decimal = Decimal("25000")
    revenue_per_thousand_impressions: Decimal = Decimal("4.00")
    impressions_per_month: int = 50
    ad_blocker_share: Decimal = Decimal("0.35")

    def ai_cost(self, requests: ColumnLike, characters: ColumnLike) -> Column:
        """Return the unrounded AI cost for the given request count and total character count.

        The cost is linear, so jobs sum the integer counts and apply prices once, after aggregation.
        """
        per_request = F.lit(self.cost_per_request)
        per_character = F.lit(self.cost_per_character)
        return to_column(requests) * per_request + to_column(characters) * per_character

    def ad_revenue(self, impressions: ColumnLike) -> Column:
        """Return the unrounded ad revenue for the given impression count."""
        return to_column(impressions) * F.lit(
            self.revenue_per_thousand_impressions / 1000
        )

    def assumed_ad_revenue(self, free_users: ColumnLike) -> Column:
        """Return expected monthly ad revenue for a free user count, adjusted for ad blockers."""
        impressions_per_user = self.impressions_per_month * (1 - self.ad_blocker_share)
        return self.ad_revenue(to_column(free_users) * F.lit(impressions_per_user))


DEFAULT_COSTS = CostModel()
