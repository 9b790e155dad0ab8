"""Order lead times and time to repeat purchase."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count,
    datediff,
    desc,
    explode,
    lead,
    lit,
    nullifzero,
    product,
    rank,
    to_date,
)

from cartwright.functions.columns import coalesce_unknown
from cartwright.functions.times import seconds_between, week_start
from cartwright.operators.ranking import quantile_position, exact_quantiles
from cartwright.plans.shop import SOLD_STATUSES, current_orders, sold_orders
from cartwright.sources.scratch import materialize
from cartwright.sources.tables import read_table, read_tables


def order_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the median and p90 hours from order placement to payment, shipping and delivery.

    An order reaches a ``milestone`` at its earliest revision with that status, and is assigned to
    the week it was placed. Percentiles cover the ``n_orders`` that reached the milestone, using
    the lower median for even counts. ``n_pending`` orders are still at an earlier stage, so weeks
    with many pending orders are biased towards shorter lead times.
    """
    order_feed = read_table(spark, data_dir, "order_feed")
    revisions = order_feed.withColumnRenamed("status", "milestone")
    lead_times = (
        revisions.filter(col("milestone").isin(*SOLD_STATUSES))
        .groupBy("order_id", "milestone")
        .agg(
            week_start(F.min("ordered_ts")).alias("order_week"),
            seconds_between(F.min("ordered_ts"), F.min("updated_ts")).alias("seconds"),
        )
    )
    stages = lit(["created", *SOLD_STATUSES])
    stage_position = nullifzero(array_position(stages, col("status")))
    next_stages = F.slice(stages, stage_position + 1, len(SOLD_STATUSES))
    pending_counts = (
        current_orders(order_feed)
        .select(
            week_start("ordered_ts").alias("order_week"),
            explode(next_stages).alias("milestone"),
        )
        .groupBy("order_week", "milestone")
        .agg(count("*").alias("n_pending"))
    )
    quantiles = {
        "median_hours": quantile_position(1, 2),
        "p90_hours": quantile_position(9, 10),
    }
    return (
        exact_quantiles(lead_times, ["order_week", "milestone"], "seconds", **quantiles)
        .withColumns({name: col(name).cast("double") / 3600 for name in quantiles})
        .withColumnRenamed("n_values", "n_orders")
        .join(pending_counts, ["order_week", "milestone"], "full")
        .fillna(0, ["n_orders", "n_pending"])
    )


def repeat_purchase_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each channel's repeat purchase rate by ``days`` since the first purchase date.

    Recent buyers have had little time to buy again, so a simple ratio would underestimate the
    rate. The Kaplan-Meier estimator corrects for this right-censoring by counting each buyer only
    while observed. There is one row for each ``days`` value with at least one repeat purchase.
    """
    order_feed, shoppers = read_tables(spark, data_dir, "order_feed", "shoppers")
    purchase_dates = materialize(
        sold_orders(order_feed)
        .select("user_id", to_date("ordered_ts").alias("day"))
        .distinct()
    )
    user_window = Window.partitionBy("user_id").orderBy("day")
    observation_end = coalesce("next_day", purchase_dates.agg(F.max("day")).scalar())
    buyers = (
        purchase_dates.filter(col("user_id").isNotNull())
        .withColumns(
            {
                "day_no": rank().over(user_window),
                "next_day": lead("day").over(user_window),
            }
        )
        .filter(col("day_no") == 1)
        .withColumn("days", datediff(observation_end, "day"))
        .join(shoppers, "user_id", "left")
    )
    duration_counts = buyers.groupBy(
        coalesce_unknown("channel").alias("channel"), "days"
    ).agg(count("*").alias("n_ended"), count("next_day").alias("n_returned"))

    channel_window = Window.partitionBy("channel")
    survival_factor = 1 - col("n_returned") / col("n_waiting")
    return (
        duration_counts.withColumn(
            "n_waiting", F.sum("n_ended").over(channel_window.orderBy(desc("days")))
        )
        .withColumn(
            "repeat_share",
            1 - product(survival_factor).over(channel_window.orderBy("days")),
        )
        .filter(col("n_returned") > 0)
        .select("channel", "days", "n_waiting", "n_returned", "repeat_share")
    )
