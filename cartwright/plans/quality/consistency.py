"""Timeliness and cross-feed consistency checks for the shop's feeds."""

from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, to_date, when

from cartwright.functions.money import MONEY_TYPE, money_sum
from cartwright.functions.times import week_start
from cartwright.operators.summaries import count_distinct_ids
from cartwright.plans.loads.payments import parse_messages
from cartwright.plans.shop import current_orders, is_event, line_value
from cartwright.sources.tables import read_table, read_tables

# Event-time expression and record key columns for each feed. A new order uses the time it was
# placed as its event time, consistent with the payment-matching stream.
FEED_TIME_AND_KEY_COLUMNS = {
    "app_log": ("event_ts", ["event_id"]),
    "order_feed": (
        "if(revision = 1, ordered_ts, updated_ts)",
        ["order_id", "revision"],
    ),
    "payment_inbox": ("paid_ts", ["message_id"]),
    "shopper_feed": ("changed_ts", ["change_id"]),
}
DELAY_BUCKETS = {
    "within_minute": timedelta(minutes=1),
    "within_hour": timedelta(hours=1),
    "within_day": timedelta(days=1),
    "within_week": timedelta(weeks=1),
}


def feed_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each feed's records by arrival week and ingestion delay bucket.

    The streaming jobs accept data up to one day late. This shows the share of records they drop,
    and the effect of a shorter or longer lateness threshold.
    """

    def count_by_delay_bucket(feed: str) -> DataFrame:
        event_time_expr, key_cols = FEED_TIME_AND_KEY_COLUMNS[feed]
        delay = col("received_ts") - expr(event_time_expr)
        bucket = when(delay.isNull(), "no_time").when(
            delay < lit(timedelta(0)), "from_future"
        )
        for name, max_delay in DELAY_BUCKETS.items():
            bucket = bucket.when(delay <= lit(max_delay), name)
        feed_df = read_table(spark, data_dir, feed)
        records = (
            parse_messages(feed_df) if feed == "payment_inbox" else feed_df
        ).select(
            *key_cols,
            week_start("received_ts").alias("week_start"),
            bucket.otherwise("later").alias("band"),
        )
        counts = count_distinct_ids(records, key_cols[0], "n_records")
        return counts.select(lit(feed).alias("feed"), "week_start", "band", "n_records")

    week_total = F.sum("n_records").over(Window.partitionBy("feed", "week_start"))
    return (
        reduce(
            DataFrame.unionByName, map(count_by_delay_bucket, FEED_TIME_AND_KEY_COLUMNS)
        )
        .groupBy("feed", "week_start", "band")
        .agg(F.sum("n_records").alias("n_records"))
        .withColumn("share", col("n_records") / week_total)
    )


def purchase_tracking_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders with no purchase event or with multiple purchase events, per order date.

    Funnels, attribution and conversion tests depend on these events and inherit these errors.
    """
    order_feed, app_log = read_tables(spark, data_dir, "order_feed", "app_log")
    tracked_orders = (
        app_log.filter(is_event("purchase"))
        .groupBy("order_id")
        .agg((F.min("event_id") != F.max("event_id")).alias("is_repeated"))
    )
    is_untracked = col("is_repeated").isNull()
    return (
        current_orders(order_feed)
        .join(tracked_orders, "order_id", "left")
        .groupBy(to_date("ordered_ts").alias("order_date"))
        .agg(
            count("*").alias("n_orders"),
            count_if(is_untracked).alias("n_untracked"),
            count_if("is_repeated").alias("n_repeated"),
            money_sum(when(is_untracked, col("total"))).alias("untracked_value"),
        )
    )


def order_total_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose current total does not reconcile with their lines, with the reason.

    Revenue reports use totals and product reports use lines; these orders explain the discrepancy.
    """
    order_feed, order_lines = read_tables(spark, data_dir, "order_feed", "order_lines")
    line_summary = order_lines.groupBy("order_id").agg(
        money_sum(line_value()).alias("lines_total"),
        count_if(line_value().isNull()).alias("n_unpriced"),
    )
    total = col("total")
    lines_total = col("lines_total")
    reason = (
        when(total.isNull(), "no_total")
        .when(lines_total.isNull(), "no_lines")
        .when(col("n_unpriced") > 0, "unpriced_lines")
        .when(total > lines_total, "total_higher")
        .when(total < lines_total, "total_lower")
    )
    return (
        current_orders(order_feed)
        .join(line_summary, "order_id", "left")
        .withColumns(
            {"difference": (total - lines_total).cast(MONEY_TYPE), "finding": reason}
        )
        .filter(col("finding").isNotNull())
        .select("order_id", "total", "lines_total", "difference", "finding")
    )
