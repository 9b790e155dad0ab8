"""Predict churn for recently active users."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    lit,
    log,
    log1p,
    to_date,
    when,
)

from cartwright.functions.columns import sum_or_zero
from cartwright.plans.models.training import (
    DEFAULT_CUTOFF,
    HORIZON,
    SCORE_DECIMALS,
    fit_linear_model,
    save_and_reload,
    with_feature_vector,
)
from cartwright.plans.shop import deduplicate_events, is_event
from cartwright.sources.folders import job_folder
from cartwright.sources.scratch import materialize
from cartwright.sources.tables import read_tables

PAID_TIERS = ("plus", "premium")


def predict_churn(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Predict the churn probability of users active in the 28 days before ``cutoff``.

    A user churns if they have no events in the 28 days from the cutoff. A logistic regression is
    trained on examples from 28 days earlier, whose labels are known at the cutoff, and saved as
    ``churn_model``. ``churned`` is the observed outcome.
    """
    output_dir = job_folder(spark, "predict_churn", output_dir)
    app_log, shoppers = read_tables(spark, data_dir, "app_log", "shoppers")
    daily_activity = materialize(_daily_user_activity(app_log))
    training = _build_user_examples(daily_activity, shoppers, cutoff - HORIZON)
    features = training.drop("user_id", "label").columns
    model = save_and_reload(
        fit_linear_model(training, features, "binomial"), f"{output_dir}/churn_model"
    )

    users = with_feature_vector(
        _build_user_examples(daily_activity, shoppers, cutoff), features
    )
    return model.transform(users).select(
        "user_id",
        (col("label") == 1).alias("churned"),
        F.round("prediction", SCORE_DECIMALS).alias("churn_score"),
    )


def _daily_user_activity(app_log: DataFrame) -> DataFrame:
    events = app_log.dropna(subset=["user_id", "event_ts"])
    return (
        deduplicate_events(
            events, "user_id", "event_name", to_date("event_ts").alias("day")
        )
        .groupBy("user_id", "day")
        .agg(
            count("*").alias("n_events"),
            count_if(is_event("purchase")).alias("n_purchases"),
        )
    )


def _build_user_examples(
    daily_activity: DataFrame, shoppers: DataFrame, cutoff: date
) -> DataFrame:
    """Build pre-cutoff features and a post-cutoff ``label`` for each recently active user."""
    age_days = datediff(lit(cutoff), "day")
    is_pre_cutoff = age_days > 0

    def log1p_sum(value: Column, lookback_days: int | None = None) -> Column:
        in_window = (
            is_pre_cutoff
            if lookback_days is None
            else age_days.between(1, lookback_days)
        )
        return log1p(sum_or_zero(when(in_window, value)))

    activity = daily_activity.groupBy("user_id").agg(
        (count_if(~is_pre_cutoff & (age_days > -HORIZON.days)) == 0)
        .cast("double")
        .alias("label"),
        F.min(when(is_pre_cutoff, age_days)).alias("days_away"),
        log(F.max(when(is_pre_cutoff, age_days))).alias("days_known"),
        log1p_sum(lit(1), 7).alias("days_last_week"),
        log1p_sum(lit(1), HORIZON.days).alias("days_last_period"),
        log1p_sum(lit(1), 2 * HORIZON.days).alias("days_two_periods"),
        log1p_sum(lit(1)).alias("days_ever"),
        log1p_sum(col("n_events"), HORIZON.days).alias("events_last_period"),
        log1p_sum(col("n_purchases"), 2 * HORIZON.days).alias("purchases_two_periods"),
    )
    return (
        activity.filter(col("days_away") <= HORIZON.days)
        .join(shoppers.select("user_id", "tier"), "user_id", "left")
        .withColumns(
            {tier: col("tier").eqNullSafe(tier).cast("int") for tier in PAID_TIERS}
        )
        .drop("tier")
    )
