"""Exact monetary arithmetic. Summing doubles would make totals depend on row order."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import when

from cartwright.functions.columns import ColumnOrName, as_column, sum_or_zero

MONEY_TYPE = "decimal(38,2)"


def money_sum(amount: ColumnOrName) -> Column:
    """Sum decimal amounts, treating nulls as zero."""
    return sum_or_zero(amount).cast(MONEY_TYPE)


def to_cents(price: ColumnOrName) -> Column:
    """Convert a float price to cents, rounding half away from zero; null for NaN and infinities.

    Twice the fractional part truncates to 1 or -1 exactly when its magnitude is at least 0.5.
    ``F.round`` gives the same result but allocates a BigDecimal for every row.
    """
    cents = as_column(price) * 100
    truncated = cents.cast("long")
    return when(
        F.abs(cents) < float("inf"), truncated + ((cents - truncated) * 2).cast("long")
    )
