"""Build monthly point-in-time snapshots of account metrics for model training and audits."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_set,
    count,
    min_by,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from cartwright.functions.money import MONEY_TYPE, money_sum
from cartwright.functions.times import month_start
from cartwright.operators.months import explode_months, effective_changes_by_month
from cartwright.plans.shop import deduplicate_events, is_sold
from cartwright.sources.folders import job_folder
from cartwright.sources.tables import read_tables
from cartwright.sources.versioned import VersionedTable

SNAPSHOTS_SCHEMA = """
    snapshot_month DATE, user_id BIGINT, n_sold BIGINT, revenue DECIMAL(38,2),
    last_order_ts TIMESTAMP_NTZ, n_events BIGINT, main_platform STRING, n_reviews BIGINT,
    mean_stars DOUBLE"""
MONTH = "snapshot_month"
KEY = [MONTH, "user_id"]
MONTHS_PER_COMMIT = 12


def build_shopper_snapshots(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    backfill: list[date] | None = None,
) -> DataFrame:
    """Update ``snapshots`` with each account's order, activity and review metrics at month end.

    A snapshot uses only rows received by month end, so a month is closed once data arrives in a
    later month. Each run builds the months that are missing or were still open. If ``backfill``
    is given, only the months starting on those dates are rebuilt. Returns the full table.
    """
    output_dir = job_folder(spark, "build_shopper_snapshots", output_dir)
    table = VersionedTable(
        spark, f"{output_dir}/snapshots", SNAPSHOTS_SCHEMA, col(MONTH)
    )
    shoppers, order_feed, app_log, reviews = read_tables(
        spark, data_dir, "shoppers", "order_feed", "app_log", "reviews"
    )
    received_times = order_feed.select("received_ts").union(
        app_log.select("received_ts")
    )
    (months,) = received_times.agg(
        sort_array(collect_set(month_start("received_ts")))
    ).first()
    closed = set(map(date.fromisoformat, table.progress or []))
    pending = sorted(
        set(months) - closed if backfill is None else set(months) & set(backfill)
    )

    for offset in range(0, len(pending), MONTHS_PER_COMMIT):
        batch = pending[offset : offset + MONTHS_PER_COMMIT]
        snapshots = (
            shoppers.select(
                "user_id",
                explode_months(batch, month_start("signed_up_ts")).alias(MONTH),
            )
            .join(_sales_metrics(order_feed, batch), KEY, "left")
            .join(_activity_metrics(app_log, batch), KEY, "left")
            .join(_review_metrics(reviews, batch), KEY, "left")
            .fillna(0, ["n_sold", "n_events", "n_reviews"])
            .withColumn("revenue", zeroifnull("revenue").cast(MONEY_TYPE))
        )
        closed |= set(batch) - {months[-1]}
        table.commit(snapshots, map(str, batch), sorted(map(str, closed)))
    return table.read()


def _sales_metrics(order_feed: DataFrame, months: list[date]) -> DataFrame:
    """Aggregate cumulative sales per user from each order's highest revision as of month end."""
    revisions = order_feed.withColumn("month", month_start("received_ts"))
    return (
        effective_changes_by_month(
            revisions.drop("updated_ts", "received_ts"), "order_id", "revision"
        )
        .filter(is_sold())
        .select("*", explode_months(months, col("month"), col("until")).alias(MONTH))
        .groupBy(*KEY)
        .agg(
            count("*").alias("n_sold"),
            money_sum("total").alias("revenue"),
            F.max("ordered_ts").alias("last_order_ts"),
        )
    )


def _activity_metrics(app_log: DataFrame, months: list[date]) -> DataFrame:
    month = month_start("event_ts")
    platform = col("platform")
    on_time_events = app_log.filter(
        month.isin(months) & (month_start("received_ts") <= month)
    )
    platform_sort_key = when(platform.isNotNull(), struct(-col("count"), platform))
    return (
        deduplicate_events(
            on_time_events, month.alias(MONTH), "user_id", "context.platform"
        )
        .groupBy(*KEY, platform)
        .count()
        .groupBy(*KEY)
        .agg(
            F.sum("count").alias("n_events"),
            min_by(platform, platform_sort_key).alias("main_platform"),
        )
    )


def _review_metrics(reviews: DataFrame, months: list[date]) -> DataFrame:
    valid_stars = when(col("stars").between(1, 5), col("stars"))
    snapshot_month = explode_months(months, month_start("written_ts"))
    return (
        reviews.select("user_id", "stars", snapshot_month.alias(MONTH))
        .groupBy(*KEY)
        .agg(count("*").alias("n_reviews"), avg(valid_stars).alias("mean_stars"))
    )
