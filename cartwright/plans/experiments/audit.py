"""Audit experiment assignment for sample ratio mismatch and cross-exposure."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, try_divide, when

from cartwright.functions.distributions import chi_square_tail
from cartwright.plans.experiments.subjects import clamp_p_value
from cartwright.sources.tables import read_table


def experiment_split_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each arm's subjects, users in multiple arms, and subjects in other experiments.

    Pearson's chi-square test checks for sample ratio mismatch against an equal split. A small
    p-value means that the assignment is broken and the results are unreliable.
    """
    assignments = (
        read_table(spark, data_dir, "exposures")
        .filter(col("user_id").isNotNull())
        .select("user_id", "experiment", "arm")
        .distinct()
        .withColumn("n_anywhere", count("*").over(Window.partitionBy("user_id")))
        .withColumn(
            "n_here", count("*").over(Window.partitionBy("user_id", "experiment"))
        )
    )
    is_subject = col("n_here") == 1
    arms = assignments.groupBy("experiment", "arm").agg(
        count_if(is_subject).alias("n_subjects"),
        count_if(~is_subject).alias("n_mixed"),
        count_if(is_subject & (col("n_anywhere") > 1)).alias("n_shared"),
    )

    by_experiment = Window.partitionBy("experiment")
    expected = col("expected")
    dof = col("degrees")
    chi_square_term = try_divide((col("n_subjects") - expected) ** 2, expected)
    return (
        arms.withColumn("expected", avg("n_subjects").over(by_experiment))
        .withColumn("degrees", count("*").over(by_experiment) - 1)
        .withColumn(
            "chi_square", when(dof > 0, F.sum(chi_square_term).over(by_experiment))
        )
        .withColumn("p_value", chi_square_tail("chi_square", dof))
        .withColumn("p_value", clamp_p_value(col("p_value")))
        .drop("expected", "degrees")
    )
