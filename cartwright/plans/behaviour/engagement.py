"""Active users, retention, and attribution of signed-out events."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    datediff,
    explode,
    floor,
    lag,
    lead,
    least,
    lit,
    sequence,
    to_date,
    try_divide,
    when,
)

from cartwright.functions.columns import coalesce_unknown, sum_or_zero
from cartwright.operators.joins import asof_join
from cartwright.operators.skew import thin_floods
from cartwright.operators.summaries import cohort_table
from cartwright.plans.shop import deduplicate_events
from cartwright.sources.scratch import materialize
from cartwright.sources.tables import read_table, read_tables

WEEK_DAYS = 7
MONTH_DAYS = 30

_REFERENCE_MONDAY = date(2001, 1, 1)


def active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact DAU, WAU, MAU, new users and stickiness for every day.

    Each active day starts an interval that lasts until the user's next active day, capped at 30
    days. Each user is then counted once per day, which avoids a rolling distinct count.
    """
    app_log = read_table(spark, data_dir, "app_log").dropna(
        subset=["user_id", "event_ts"]
    )
    user_window = Window.partitionBy("user_id").orderBy("day")
    days_covered = least(
        datediff(lead("day").over(user_window), "day"), lit(MONTH_DAYS)
    )
    intervals = materialize(
        app_log.select("user_id", to_date("event_ts").alias("day"))
        .distinct()
        .withColumns(
            {"n_days": days_covered, "is_first": lag("day").over(user_window).isNull()}
        )
        .groupBy("day", "n_days", "is_first")
        .count()
    )
    interval_days = intervals.withColumn(
        "age", explode(sequence(lit(0), col("n_days") - 1))
    )
    date_spine = intervals.agg(
        sequence(F.min("day"), F.max("day")).alias("days")
    ).select(explode("days").alias("activity_date"))
    age, n_users = col("age"), col("count")
    return (
        interval_days.withColumn("activity_date", date_add("day", age))
        .filter(col("activity_date") <= intervals.agg(F.max("day")).scalar())
        .unionByName(date_spine, allowMissingColumns=True)
        .groupBy("activity_date")
        .agg(
            sum_or_zero(when(age == 0, n_users)).alias("dau"),
            sum_or_zero(when(age < WEEK_DAYS, n_users)).alias("wau"),
            sum_or_zero(n_users).alias("mau"),
            sum_or_zero(when((age == 0) & col("is_first"), n_users)).alias("new_users"),
        )
        .withColumn("stickiness", try_divide("dau", "mau"))
    )


def weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each week's new users who are active in each later week, by channel."""
    app_log, shoppers = read_tables(spark, data_dir, "app_log", "shoppers")
    week_no = floor(
        datediff(to_date("event_ts"), lit(_REFERENCE_MONDAY)) / WEEK_DAYS
    ).cast("int")
    user_weeks = (
        app_log.dropna(subset=["user_id", "event_ts"])
        .select("user_id", week_no.alias("week_no"))
        .distinct()
        .join(shoppers, "user_id", "left")
        .withColumn("channel", coalesce_unknown("channel"))
    )
    return cohort_table(user_weeks, "user_id", "week_no", ["channel"]).select(
        date_add(lit(_REFERENCE_MONDAY), col("cohort") * WEEK_DAYS).alias(
            "cohort_week"
        ),
        "channel",
        col("age").alias("age_weeks"),
        "cohort_size",
        "n_active",
        (col("n_active") / col("cohort_size")).alias("retention"),
    )


def attribute_signed_out_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each signed-out event to the user last seen on its device as of the event time.

    Per-user reports exclude these events. ``seen_ts`` shows how recent the match is. Events
    without a device, a timestamp or a prior sign-in are kept, with null attribution.
    """
    app_log = read_table(spark, data_dir, "app_log")
    is_signed_in = col("user_id").isNotNull()
    signed_out = deduplicate_events(
        app_log.filter(~is_signed_in), "device_id", "event_ts"
    )
    signed_in = app_log.filter(is_signed_in).select(
        "device_id",
        col("user_id").alias("likely_user_id"),
        col("event_ts").alias("seen_ts"),
        col("event_id").alias("seen_id"),
    )
    signed_in = thin_floods(signed_in, ["seen_id"])
    joined = asof_join(
        signed_out, signed_in, "device_id", "event_ts", "seen_ts", "seen_id"
    )
    return joined.drop("seen_id")
