"""Pipelines that run several jobs in sequence."""

from marginkit.plans.runs import run_end_to_end, validate_and_report

__all__ = ["run_end_to_end", "validate_and_report"]
