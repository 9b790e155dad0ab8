"""Distinct counts, subtotals, period-over-period comparisons, and cohort tables."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_union,
    bit_count,
    col,
    collect_set,
    count,
    explode,
    expr,
    grouping_id,
    lit,
    sequence,
    shiftright,
    struct,
    transform,
    when,
)

from cartwright.sources.scratch import materialize


def count_distinct_ids(df: DataFrame, id_col: str, output_col: str) -> DataFrame:
    """The exact number of distinct integer ids per combination of the other columns.

    Each run of 64 ids is one word of bits. Where ids are handed out in sequence and groups are
    few, far fewer rows are shuffled than for ``count_distinct``, and never more.
    """
    keys = df.drop(id_col).columns
    bitmaps = df.groupBy(*keys, shiftright(id_col, 6)).agg(
        expr(f"bit_or(shiftleft(1L, int({id_col} & 63)))").alias("_bits")
    )
    return bitmaps.groupBy(*keys).agg(F.sum(bit_count("_bits")).alias(output_col))


def subtotals(df: DataFrame, dimensions: list[str], **measures: Column) -> DataFrame:
    """Roll up additive ``measures`` to every level of a dimension hierarchy.

    ``total_level`` counts the rolled-up dimensions, distinguishing a subtotal from a null key.
    Higher levels are computed from the finest grain, so each input row is aggregated only once.
    """
    base_totals = df.groupBy(*dimensions).agg(
        *(value.alias(name) for name, value in measures.items())
    )
    level = bit_count(grouping_id()).alias("total_level")
    totals = base_totals.rollup(*dimensions).agg(
        level, *(F.sum(name).alias(name) for name in measures)
    )
    return totals.select("total_level", *dimensions, *measures)


def period_movements(activity: DataFrame, key: str, period_col: str) -> DataFrame:
    """Classify each key as ``kept``, ``lost`` or ``gained`` relative to the previous period.

    Periods are consecutive integers. The output covers the second period through the last. Each
    key's rows are aggregated into a set of periods, whose size is bounded by the time range.
    """
    period = col(period_col)
    is_active = array_contains("_active", period)
    was_active = array_contains("_active", period - 1)
    movement = (
        when(is_active & was_active, "kept").when(is_active, "gained").otherwise("lost")
    )
    periods_to_compare = array_union("_active", transform("_active", lambda p: p + 1))
    bounds = activity.agg(
        struct(F.min(period).alias("first"), F.max(period).alias("last"))
    ).scalar()
    return (
        activity.groupBy(key)
        .agg(collect_set(period_col).alias("_active"))
        .withColumn(period_col, explode(periods_to_compare))
        .filter((period > bounds["first"]) & (period <= bounds["last"]))
        .select(period_col, key, movement.alias("movement"))
    )


def cohort_table(
    activity: DataFrame,
    member_col: str,
    period_col: str,
    dimensions: list[str],
    **measures: Column,
) -> DataFrame:
    """Group members into cohorts by first active period, and track activity in each later period.

    ``activity`` has one row per member and integer period; ``dimensions`` must be non-null and
    constant per member. The result has one row per ``cohort`` (first period), ``dimensions`` and
    ``age`` up to the last period, with ``cohort_size``, ``n_active`` and ``measures``. Periods
    with no activity are zero-filled.
    """
    cohort_metrics = materialize(
        activity.withColumn(
            "cohort", F.min(period_col).over(Window.partitionBy(member_col))
        )
        .groupBy("cohort", *dimensions, (col(period_col) - col("cohort")).alias("age"))
        .agg(
            count("*").alias("n_active"),
            *(total.alias(name) for name, total in measures.items()),
        )
    )
    last_period = cohort_metrics.agg(F.max(col("cohort") + col("age"))).scalar()
    ages = explode(sequence(lit(0), last_period - col("cohort")))
    spine = cohort_metrics.filter(col("age") == 0).select(
        "cohort", *dimensions, ages.alias("age"), col("n_active").alias("cohort_size")
    )
    return spine.join(cohort_metrics, ["cohort", *dimensions, "age"], "left").fillna(
        0, ["n_active", *measures]
    )
