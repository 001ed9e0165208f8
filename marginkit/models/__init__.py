"""Models for usage segmentation, churn, upgrade propensity, and cost and plan mix forecasting."""

from marginkit.models.clusters import usage_clusters
from marginkit.models.plan_mix import plan_migration_matrix, plan_mix_forecast
from marginkit.models.predictions import (
    ai_cost_forecast,
    churn_prediction,
    upgrade_propensity,
)
from marginkit.models.recommendation import (
    recommend_subscription_model,
    subscription_model_candidates,
)

__all__ = [
    "ai_cost_forecast",
    "churn_prediction",
    "plan_migration_matrix",
    "plan_mix_forecast",
    "recommend_subscription_model",
    "subscription_model_candidates",
    "upgrade_propensity",
    "usage_clusters",
]
