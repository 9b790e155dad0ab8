"""Advertising ROI by acquisition channel."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, try_divide

from cartwright.functions.columns import coalesce_unknown
from cartwright.functions.money import money_sum
from cartwright.functions.times import is_within_period, month_start
from cartwright.operators.joins import salted_lookup
from cartwright.operators.ranking import latest_per_key
from cartwright.plans.shop import sold_orders
from cartwright.sources.tables import read_tables

PAYBACK_PERIOD = timedelta(days=30)


def channel_payback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each channel's monthly spend with its sign-ups and their first 30 days of revenue.

    A campaign's daily figures are sometimes restated; only the latest report is used.
    """
    ad_spend, shoppers, order_feed = read_tables(
        spark, data_dir, "ad_spend", "shoppers", "order_feed"
    )
    channel = coalesce_unknown("channel").alias("channel")
    signup_month = month_start("signed_up_ts").alias("month_start")

    latest_spend = latest_per_key(
        ad_spend.drop("impressions"), ["campaign_id", "spend_date"], ["reported_ts"]
    )
    sales = salted_lookup(
        sold_orders(order_feed), shoppers, "user_id", "inner", order_feed
    )
    payback_sales = sales.filter(
        is_within_period("ordered_ts", "signed_up_ts", PAYBACK_PERIOD)
    )
    channel_activity = (
        latest_spend.select(
            channel, month_start("spend_date").alias("month_start"), "spend"
        )
        .unionByName(
            shoppers.select(channel, signup_month, "user_id"), allowMissingColumns=True
        )
        .unionByName(
            payback_sales.select(channel, signup_month, "total"),
            allowMissingColumns=True,
        )
    )
    monthly_totals = channel_activity.groupBy("channel", "month_start").agg(
        money_sum("spend").alias("spend"),
        count("user_id").alias("n_signups"),
        money_sum("total").alias("revenue"),
    )
    spend = col("spend").cast("double")
    net_gain = (col("revenue") - col("spend")).cast("double")
    return monthly_totals.withColumns(
        {
            "cost_per_signup": try_divide(spend, "n_signups"),
            "roi": try_divide(net_gain, spend),
        }
    )
