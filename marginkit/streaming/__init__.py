"""Structured Streaming jobs that incrementally update tables as event files arrive."""

from marginkit.streaming.ads import stream_click_attribution, stream_ingest_ad_events
from marginkit.streaming.ai_requests import (
    stream_ai_budget_alerts,
    stream_ai_sessions,
    stream_monthly_ai_cost,
)
from marginkit.streaming.payments import stream_daily_revenue_by_plan

__all__ = [
    "stream_ai_budget_alerts",
    "stream_ai_sessions",
    "stream_click_attribution",
    "stream_daily_revenue_by_plan",
    "stream_ingest_ad_events",
    "stream_monthly_ai_cost",
]
