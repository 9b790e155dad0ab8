"""Select rows and values by their rank within a group."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, max_by, min_by, row_number, struct, when

from cartwright.functions.columns import ColumnOrName
from cartwright.operators.joins import lookup
from cartwright.operators.ordered import OrderedGroups
from cartwright.sources.scratch import materialize

Position = Callable[[Column], Column]


def latest_per_key(df: DataFrame, keys: list[str], order_by: list[str]) -> DataFrame:
    """Return the last row of each group, sorted by ``order_by`` with nulls first.

    Partial aggregation reduces each input partition first, so a hot key shuffles one row per task.
    """
    return _pick_row(df, keys, order_by, max_by)


def earliest_per_key(df: DataFrame, keys: list[str], order_by: list[str]) -> DataFrame:
    """Return the first row of each group, sorted by ``order_by``; see ``latest_per_key``."""
    return _pick_row(df, keys, order_by, min_by)


def _pick_row(
    df: DataFrame, keys: list[str], order_by: list[str], agg_func: Callable
) -> DataFrame:
    value_cols = [column for column in df.columns if column not in keys]
    row = agg_func(struct(*value_cols), struct(*order_by)).alias("_row")
    return df.groupBy(*keys).agg(row).select(*keys, "_row.*").select(*df.columns)


def top_k(
    df: DataFrame, keys: list[str], order_by: list[ColumnOrName], k: int, rank_col: str
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1 in ``rank_col``.

    For ``k`` below 1000 Spark keeps only ``k`` rows per group and task before the shuffle.
    End ``order_by`` with a unique tiebreaker column to make the result deterministic.
    """
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn(rank_col, row_number().over(window)).filter(col(rank_col) <= k)


def quantile_position(numerator: int, denominator: int) -> Position:
    """Return a function mapping a count ``n`` to position ``ceil(n * numerator / denominator)``."""
    return lambda n: ceil(n * numerator / denominator)


def exact_quantiles(
    df: DataFrame, keys: list[str], value_col: str, **positions: Position
) -> DataFrame:
    """Compute exact quantiles per group: ``n_values`` and the value at each named position.

    A position maps the group's count to a 1-based index into its non-null values in ascending
    order. Keys must not be null. Spark's exact ``percentile`` holds all distinct values of a
    group in one task's memory; this uses a range-partitioned running sum of value counts instead.
    """
    counts = materialize(
        df.filter(col(value_col).isNotNull()).groupBy(*keys, value_col).count()
    )
    group_sizes = counts.groupBy(*keys).agg(F.sum("count").alias("n_values"))
    cumulative_counts = OrderedGroups(keys, [value_col], sized_by=counts).running_sum(
        counts, reached="count"
    )
    quantiles = [
        F.min(when(col("reached") >= position(col("n_values")), col(value_col))).alias(
            name
        )
        for name, position in positions.items()
    ]
    return (
        lookup(cumulative_counts, group_sizes, keys, "inner")
        .groupBy(*keys, "n_values")
        .agg(*quantiles)
    )
