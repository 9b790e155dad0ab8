"""Experiment subject eligibility and post-exposure outcomes."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, lit, when

from cartwright.functions.columns import sum_or_zero
from cartwright.functions.times import is_within_period
from cartwright.operators.joins import salted_lookup
from cartwright.plans.shop import sold_orders
from cartwright.sources.scratch import materialize

CONTROL = "control"
OBSERVATION_PERIOD = timedelta(days=14)
MIN_P_VALUE = 1e-9


def clamp_p_value(p_value: Column) -> Column:
    """Clamp a p-value between ``MIN_P_VALUE`` and 1, preserving nulls."""
    clamped = least(greatest(p_value, lit(MIN_P_VALUE)), lit(1.0))
    return when(p_value.isNotNull(), clamped)


def eligible_subjects(exposures: DataFrame) -> DataFrame:
    """Return users exposed to exactly one arm of an experiment, with their first exposure time."""
    return (
        exposures.filter(col("user_id").isNotNull())
        .groupBy("experiment", "user_id")
        .agg(
            F.min("arm").alias("arm"),
            F.max("arm").alias("last_arm"),
            F.min("exposed_ts").alias("exposed_ts"),
        )
        .filter(col("arm") == col("last_arm"))
        .drop("last_arm")
    )


def outcome_counts(
    exposures: DataFrame, events: DataFrame, sized_by: DataFrame | None = None
) -> DataFrame:
    """Count subjects (``n_subjects``) per experiment, arm and ``outcome``.

    A subject's outcome is the sum of ``amount`` over their ``events`` with ``ts`` in the
    observation period, or 0 if there are none. The tests need only these counts, so the many
    inactive subjects collapse into one row per arm. If ``events`` is the result of a shuffle,
    pass its source as ``sized_by``.
    """
    subjects = materialize(eligible_subjects(exposures))
    observed = salted_lookup(events, subjects, "user_id", "inner", sized_by).filter(
        is_within_period("ts", "exposed_ts", OBSERVATION_PERIOD)
    )
    return (
        observed.unionByName(subjects, allowMissingColumns=True)
        .groupBy("experiment", "arm", "user_id")
        .agg(sum_or_zero("amount").alias("outcome"))
        .groupBy("experiment", "arm", "outcome")
        .agg(count("*").alias("n_subjects"))
    )


def revenue_counts(exposures: DataFrame, order_feed: DataFrame) -> DataFrame:
    """Compute ``outcome_counts`` with each subject's revenue from sold orders as the outcome."""
    sales = sold_orders(order_feed).select("order_id", "user_id", "ordered_ts", "total")
    return outcome_counts(
        exposures, sales.toDF("order_id", "user_id", "ts", "amount"), order_feed
    )
