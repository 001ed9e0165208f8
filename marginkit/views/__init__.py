"""Core business views used by SQL queries and all reports."""

from marginkit.views.monthly import (
    monthly_ad_revenue_by_user,
    monthly_ai_cost_by_user,
    monthly_revenue_by_plan,
    monthly_subscription_revenue_by_user,
    monthly_user_profitability,
)
from marginkit.views.publish import sql_views_reconciliation
from marginkit.views.subscriptions import subscription_enriched

__all__ = [
    "monthly_ad_revenue_by_user",
    "monthly_ai_cost_by_user",
    "monthly_revenue_by_plan",
    "monthly_subscription_revenue_by_user",
    "monthly_user_profitability",
    "sql_views_reconciliation",
    "subscription_enriched",
]
