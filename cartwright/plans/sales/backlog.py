"""Daily history of the open order backlog."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    date_sub,
    datediff,
    desc,
    explode,
    lead,
    sequence,
    to_date,
)

from cartwright.functions.money import money_sum
from cartwright.operators.ranking import latest_per_key
from cartwright.sources.tables import read_table

OPEN_STATUSES = ("created", "paid", "shipped")


def order_revision_intervals(order_feed: DataFrame) -> DataFrame:
    """Return each order's highest end-of-day revisions, valid from ``from_day`` to ``to_day``.

    Revisions are first deduplicated to one per order and day, so the size of each window
    partition is bounded by the number of days.
    """
    from_day = to_date("updated_ts").alias("from_day")
    revisions = order_feed.select(
        "order_id", from_day, "revision", "status", "total", "ordered_ts"
    )
    last_day = revisions.agg(F.max("from_day")).scalar()
    window = Window.partitionBy("order_id").orderBy("from_day")
    return (
        latest_per_key(revisions, ["order_id", "from_day"], ["revision"])
        .withColumn("highest", F.max("revision").over(window))
        .filter(col("revision") == col("highest"))
        .withColumn(
            "to_day", coalesce(date_sub(lead("from_day").over(window), 1), last_day)
        )
    )


def order_backlog_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily count, value and max age of orders awaiting payment, shipping or delivery.

    To avoid exploding each order into one row per open day, intervals are first aggregated by
    start and end date. Cumulative aggregates over intervals with the same start date then give
    the orders still open on each day.
    """
    intervals = (
        order_revision_intervals(read_table(spark, data_dir, "order_feed"))
        .filter(col("status").isin(*OPEN_STATUSES))
        .groupBy("status", "from_day", "to_day")
        .agg(
            count("*").alias("n_orders"),
            F.sum("total").alias("total"),
            F.min("ordered_ts").alias("ordered_ts"),
        )
    )
    window = Window.partitionBy("status", "from_day").orderBy(desc("to_day"))
    segment_start = date_add(lead("to_day").over(window), 1)
    backlog_segments = intervals.select(
        "status",
        sequence(coalesce(segment_start, "from_day"), "to_day").alias("days"),
        F.sum("n_orders").over(window).alias("n_orders"),
        F.sum("total").over(window).alias("total"),
        F.min("ordered_ts").over(window).alias("ordered_ts"),
    )
    return (
        backlog_segments.withColumn("backlog_date", explode("days"))
        .groupBy("backlog_date", "status")
        .agg(
            F.sum("n_orders").alias("n_orders"),
            money_sum("total").alias("open_value"),
            datediff("backlog_date", to_date(F.min("ordered_ts"))).alias("oldest_days"),
        )
    )
