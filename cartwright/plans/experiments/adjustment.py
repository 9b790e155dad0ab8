"""CUPED revenue test, which reduces variance by using pre-experiment revenue as a covariate.

See Deng, Xu, Kohavi and Walker, "Improving the sensitivity of online controlled experiments by
utilizing pre-experiment data", 2013.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    covar_samp,
    greatest,
    lit,
    sqrt,
    try_divide,
    var_samp,
    when,
)

from cartwright.functions.columns import sum_or_zero
from cartwright.functions.distributions import normal_two_sided_p_value
from cartwright.functions.times import is_within_period
from cartwright.operators.joins import salted_lookup
from cartwright.plans.experiments.subjects import (
    CONTROL,
    OBSERVATION_PERIOD,
    clamp_p_value,
    eligible_subjects,
)
from cartwright.plans.shop import sold_orders
from cartwright.sources.scratch import materialize
from cartwright.sources.tables import read_tables

PRIOR_PERIOD = timedelta(days=56)


def experiment_revenue_adjusted_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each arm's lift in mean revenue over control, adjusted for pre-exposure revenue.

    An arm that is assigned higher spenders by chance shows an inflated lift. Regressing out revenue
    from the eight weeks before exposure corrects this imbalance and lowers the variance by the
    fraction ``variance_reduction``. Arms with fewer than two subjects are excluded.
    """
    arms = _arm_moments(*read_tables(spark, data_dir, "exposures", "order_feed"))
    by_experiment = Window.partitionBy("experiment")
    is_control = col("arm") == CONTROL
    n = col("n")
    covariance = col("covariance")
    prior_variance = col("prior_variance")

    def pooled_sum(moment: Column) -> Column:
        return F.sum((n - 1) * moment).over(by_experiment)

    def control_value(value: Column) -> Column:
        return F.max(when(is_control, value)).over(by_experiment)

    slope = col("slope")
    adjusted_mean = col("mean") - slope * col("prior_mean")
    raw_variance = col("variance") / n
    variance = (
        raw_variance + (slope * slope * prior_variance - 2 * slope * covariance) / n
    )
    theta = coalesce(
        try_divide(pooled_sum(covariance), pooled_sum(prior_variance)), lit(0.0)
    )
    lifts = arms.withColumn("slope", theta).select(
        "experiment",
        "arm",
        (adjusted_mean - control_value(adjusted_mean)).alias("adjusted_gain"),
        sqrt(greatest(variance + control_value(variance), lit(0.0))).alias(
            "standard_error"
        ),
        (raw_variance + control_value(raw_variance)).alias("raw_variance"),
    )
    standard_error = col("standard_error")
    return (
        lifts.filter(~is_control & col("adjusted_gain").isNotNull())
        .withColumn(
            "variance_reduction", 1 - try_divide(standard_error**2, "raw_variance")
        )
        .withColumn("z_score", try_divide("adjusted_gain", standard_error))
        .withColumn("p_value", normal_two_sided_p_value("z_score"))
        .withColumn("p_value", clamp_p_value(col("p_value")))
        .drop("raw_variance")
    )


def _arm_moments(exposures: DataFrame, order_feed: DataFrame) -> DataFrame:
    """Compute the means, variances and covariance of pre- and post-exposure revenue per arm."""
    subjects = materialize(eligible_subjects(exposures))
    sales = salted_lookup(
        sold_orders(order_feed), subjects, "user_id", "inner", order_feed
    )

    def sum_revenue(start: Column, duration: timedelta) -> Column:
        in_period = is_within_period("ordered_ts", start, duration)
        return sum_or_zero(when(in_period, col("total"))).cast("double")

    exposed_ts = col("exposed_ts")
    return (
        sales.unionByName(subjects, allowMissingColumns=True)
        .groupBy("experiment", "arm", "user_id")
        .agg(
            sum_revenue(exposed_ts, OBSERVATION_PERIOD).alias("revenue"),
            sum_revenue(exposed_ts - lit(PRIOR_PERIOD), PRIOR_PERIOD).alias("prior"),
        )
        .groupBy("experiment", "arm")
        .agg(
            count("*").alias("n"),
            avg("revenue").alias("mean"),
            avg("prior").alias("prior_mean"),
            var_samp("revenue").alias("variance"),
            var_samp("prior").alias("prior_variance"),
            covar_samp("revenue", "prior").alias("covariance"),
        )
        .filter(col("n") > 1)
    )
