"""Predict future spend per account."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, greatest, lit, to_date, when

from cartwright.functions.money import money_sum
from cartwright.functions.times import instant, is_within_period
from cartwright.plans.models.training import (
    DEFAULT_CUTOFF,
    HORIZON,
    SCORE_DECIMALS,
    fit_linear_model,
    save_and_reload,
    with_feature_vector,
)
from cartwright.plans.shop import deduplicate_events, is_event, sold_orders
from cartwright.sources.folders import job_folder
from cartwright.sources.tables import read_tables


def predict_spend(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Predict each account's spend in the 28 days from ``cutoff``.

    A linear model of recent visits, cart events and spend is trained on the preceding 28 days,
    using only rows received before the cutoff, and saved as ``spend_model``. ``actual_spend`` is
    the observed spend.
    """
    output_dir = job_folder(spark, "predict_spend", output_dir)
    shoppers, order_feed, app_log = read_tables(
        spark, data_dir, "shoppers", "order_feed", "app_log"
    )

    training_features = _build_account_features(
        shoppers, order_feed, app_log, cutoff - HORIZON
    )
    features = training_features.drop("user_id").columns
    training = _with_spend(
        training_features, _received_before(order_feed, cutoff), cutoff - HORIZON
    )
    labelled = training.withColumn("label", col("actual_spend").cast("double"))
    # Spend variance scales with activity. Without weights, the most active account would dominate.
    fitted = fit_linear_model(
        labelled, features, "gaussian", 1 / (1 + col("recent_visits"))
    )
    model = save_and_reload(fitted, f"{output_dir}/spend_model")

    accounts = with_feature_vector(
        _build_account_features(shoppers, order_feed, app_log, cutoff), features
    )
    predicted_spend = greatest(F.round("prediction", SCORE_DECIMALS), lit(0.0))
    return model.transform(_with_spend(accounts, order_feed, cutoff)).select(
        "user_id", "actual_spend", predicted_spend.alias("predicted_spend")
    )


def _received_before(feed: DataFrame, cutoff: date) -> DataFrame:
    return feed.filter(col("received_ts") < instant(cutoff))


def _with_spend(accounts: DataFrame, order_feed: DataFrame, start: date) -> DataFrame:
    spend = (
        sold_orders(order_feed)
        .filter(is_within_period("ordered_ts", instant(start), HORIZON))
        .groupBy("user_id")
        .agg(money_sum("total").alias("actual_spend"))
    )
    return accounts.join(spend, "user_id", "left").fillna(0, "actual_spend")


def _build_account_features(
    shoppers: DataFrame, order_feed: DataFrame, app_log: DataFrame, cutoff: date
) -> DataFrame:
    """Build point-in-time features for the accounts that exist at ``cutoff``."""

    def time_decay(ts_col: str, half_life_days: int) -> Column:
        age_days = greatest(datediff(lit(cutoff), to_date(ts_col)), lit(0))
        return F.pow(0.5, age_days / half_life_days)

    order_features = (
        sold_orders(_received_before(order_feed, cutoff))
        .groupBy("user_id")
        .agg(F.sum(col("total") * time_decay("ordered_ts", 28)).alias("recent_spend"))
    )
    events = _received_before(app_log, cutoff).filter(is_event("open", "cart"))
    event_features = (
        deduplicate_events(events, "user_id", "event_name", "received_ts")
        .groupBy("user_id")
        .agg(
            F.sum(when(is_event("open"), time_decay("received_ts", 14))).alias(
                "recent_visits"
            ),
            F.sum(when(is_event("cart"), time_decay("received_ts", 14))).alias(
                "recent_carts"
            ),
        )
    )
    return (
        shoppers.filter(col("signed_up_ts") < instant(cutoff))
        .select("user_id", time_decay("signed_up_ts", 14).alias("newness"))
        .join(order_features, "user_id", "left")
        .join(event_features, "user_id", "left")
        .fillna(0)
    )
