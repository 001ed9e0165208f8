"""Decimal types and ratios. A cast to a decimal type rounds half away from zero."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from marginkit.functions.columns import ColumnLike, to_column

# Sums of payments and prices.
CASH_TYPE = "decimal(20,2)"
# Sums that include ad revenue or monthly AI cost.
ESTIMATE_TYPE = "decimal(20,4)"
# AI cost before any rounding.
EXACT_COST_TYPE = "decimal(20,5)"
# Published column types for per-user monthly metrics.
USER_MONTH_AMOUNT_TYPE = "decimal(12,4)"
USER_MONTH_RATE_TYPE = "decimal(18,4)"


def total(value: ColumnLike) -> Column:
    """Sum `value`, returning 0 instead of null for empty or all-null input."""
    return F.coalesce(F.sum(value), F.lit(0))


def safe_divide(numerator: ColumnLike, denominator: ColumnLike) -> Column:
    """Divide as doubles, returning null where `denominator` is 0."""
    return F.try_divide(
        to_column(numerator).cast("double"), to_column(denominator).cast("double")
    )


def margin_pct(profit: ColumnLike, revenue: ColumnLike) -> Column:
    """Return profit as a percentage of revenue to 2 decimal places, or null where revenue is 0.

    Decimal division rounds, which would cause double rounding. Integer division truncates the
    quotient to three decimal places, which keeps the final rounding exact.
    """
    divisor = F.nullifzero(to_column(revenue).cast(ESTIMATE_TYPE))
    thousandths = F.call_function(
        "div", to_column(profit).cast(ESTIMATE_TYPE) * 100_000, divisor
    )
    return (thousandths * F.lit(Decimal("0.001"))).cast("decimal(18,2)")
