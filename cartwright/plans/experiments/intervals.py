"""Bootstrap confidence intervals for revenue lift."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, percentile, when

from cartwright.operators.bootstrap import bootstrap_means
from cartwright.plans.experiments.subjects import CONTROL, revenue_counts
from cartwright.sources.scratch import materialize
from cartwright.sources.tables import read_tables

# An outlier buyer makes the bootstrap distribution multimodal, with a mode for each number of times
# that buyer is drawn. With fewer resamples, a bound falls in the wrong mode noticeably often.
N_RESAMPLES = 5000


def experiment_revenue_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each arm's lift in mean revenue per subject, with a 95% bootstrap interval.

    Lift is measured against control. Revenue is too skewed for an interval that assumes
    normality. The bounds are deterministic for a given input.
    """
    counts = materialize(
        revenue_counts(*read_tables(spark, data_dir, "exposures", "order_feed"))
    )
    arm_keys = ["experiment", "arm"]
    revenue = F.sum(col("outcome") * col("n_subjects")).cast("double")
    observed = counts.groupBy(*arm_keys).agg(
        (revenue / F.sum("n_subjects")).alias("mean")
    )
    resampled = bootstrap_means(counts, arm_keys, "outcome", "n_subjects", N_RESAMPLES)
    intervals = (
        _lift_over_control(resampled, "experiment", "resample")
        .groupBy(*arm_keys)
        .agg(
            percentile("mean_gain", 0.025).alias("ci_low"),
            percentile("mean_gain", 0.975).alias("ci_high"),
        )
    )
    return _lift_over_control(observed, "experiment").join(intervals, arm_keys)


def _lift_over_control(means: DataFrame, *keys: str) -> DataFrame:
    """Subtract the control mean from each treatment mean, dropping groups without a control."""
    is_control = col("arm") == CONTROL
    control_mean = F.max(when(is_control, col("mean"))).over(Window.partitionBy(*keys))
    lifts = means.select(*keys, "arm", (col("mean") - control_mean).alias("mean_gain"))
    return lifts.filter(~is_control & col("mean_gain").isNotNull())
