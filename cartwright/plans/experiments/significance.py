"""Significance tests comparing each treatment arm with its experiment's control."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, sqrt, try_divide, when

from cartwright.functions.columns import sum_or_zero
from cartwright.functions.distributions import normal_two_sided_p_value
from cartwright.operators.joins import lookup
from cartwright.operators.ordered import OrderedGroups
from cartwright.plans.experiments.subjects import (
    CONTROL,
    outcome_counts,
    clamp_p_value,
    revenue_counts,
)
from cartwright.plans.shop import is_event
from cartwright.sources.scratch import materialize
from cartwright.sources.tables import read_tables


def experiment_conversion_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each arm's 14-day purchase conversion rate against control.

    Uses a pooled two-proportion z-test, with a Bonferroni correction across treatment arms.
    """
    exposures, app_log = read_tables(spark, data_dir, "exposures", "app_log")
    purchases = app_log.filter(is_event("purchase")).select(
        "user_id", col("event_ts").alias("ts"), lit(1).alias("amount")
    )
    n = col("n_subjects")
    converted = col("n_converted")
    arms = (
        outcome_counts(exposures, purchases)
        .groupBy("experiment", "arm")
        .agg(
            F.sum(n).alias("n_subjects"),
            sum_or_zero(when(col("outcome") > 0, n)).alias("n_converted"),
        )
    )

    by_experiment = Window.partitionBy("experiment")
    is_control = col("arm") == CONTROL
    control_n = F.max(when(is_control, n)).over(by_experiment)
    control_converted = F.max(when(is_control, converted)).over(by_experiment)
    pooled_rate = (converted + control_converted) / (n + control_n)
    standard_error = sqrt(pooled_rate * (1 - pooled_rate) * (1 / n + 1 / control_n))
    z_score = try_divide(converted / n - control_converted / control_n, standard_error)
    n_tests = count_if(~is_control).over(by_experiment)
    return (
        arms.withColumn("conversion_rate", converted / n)
        .withColumn("z_score", when(~is_control, z_score))
        .withColumn("p_value", normal_two_sided_p_value("z_score") * n_tests)
        .withColumn("p_value", clamp_p_value(col("p_value")))
    )


def experiment_revenue_rank_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an outlier-robust Mann-Whitney U test on each arm's revenue per subject.

    To avoid pairwise comparisons, subjects with equal revenue are aggregated into tie groups. A
    cumulative count of control subjects gives the number that each group outranks.
    """
    counts = materialize(
        revenue_counts(*read_tables(spark, data_dir, "exposures", "order_feed"))
    )
    counts_with_control = _join_control_counts(counts)
    tie_groups = counts_with_control.groupBy("experiment", "arm", "outcome").agg(
        sum_or_zero("n_subjects").alias("n_subjects"),
        sum_or_zero("n_control").alias("n_control"),
    )
    by_revenue = OrderedGroups(
        ["experiment", "arm"], ["outcome"], sized_by=counts_with_control
    )
    n_arm = col("n_subjects")
    n_control = col("n_control")
    n_combined = (n_arm + n_control).cast("decimal(12,0)")
    arms = (
        by_revenue.running_sum(tie_groups, control_so_far="n_control")
        .groupBy("experiment", "arm")
        .agg(
            F.sum(n_arm).alias("n_subjects"),
            F.sum(n_control).alias("n_control"),
            F.sum(n_arm * (col("control_so_far") - n_control / 2)).alias("u_statistic"),
            F.sum(n_combined * n_combined * n_combined).alias("tie_cubes"),
        )
        .filter(n_control > 0)
    )

    pairs = n_arm.cast("double") * n_control
    n = n_combined
    variance = pairs / 12 * (n * n * n - col("tie_cubes")) / (n * (n - 1))
    return (
        arms.withColumn(
            "z_score", try_divide(col("u_statistic") - pairs / 2, sqrt(variance))
        )
        .withColumn("p_value", normal_two_sided_p_value("z_score"))
        .withColumn("p_value", clamp_p_value(col("p_value")))
        .drop("tie_cubes")
    )


def _join_control_counts(counts: DataFrame) -> DataFrame:
    """Union the treatment counts with the control counts, replicated per arm as ``n_control``."""
    treated = counts.filter(col("arm") != CONTROL)
    control = counts.filter(col("arm") == CONTROL).select(
        "experiment", "outcome", col("n_subjects").alias("n_control")
    )
    per_arm = lookup(
        control, treated.select("experiment", "arm").distinct(), "experiment", "inner"
    )
    return treated.unionByName(per_arm, allowMissingColumns=True)
