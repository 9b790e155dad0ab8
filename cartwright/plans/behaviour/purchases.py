"""Purchase value trends, conversion funnels, and campaign attribution."""

from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    get,
    lit,
    lower,
    posexplode,
    to_date,
    try_divide,
    unix_date,
)

from cartwright.functions.columns import sum_or_zero
from cartwright.functions.strict_json import json_integer, with_json_object
from cartwright.functions.text import extract_url_parameter
from cartwright.operators.joins import asof_join, lookup, salted_lookup
from cartwright.plans.shop import deduplicate_events, is_event
from cartwright.sources.scratch import materialize
from cartwright.sources.tables import read_table

TRAILING_DAYS = 7
FUNNEL_STEPS = ("view", "cart", "checkout", "purchase")
FUNNEL_SPAN = timedelta(days=7)


def daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily, running and trailing seven-day purchase value from the events' JSON.

    A purchase with malformed JSON or no integer ``value_cents`` is counted with a value of 0.
    """
    purchases = read_table(spark, data_dir, "app_log").filter(
        is_event("purchase") & col("event_ts").isNotNull()
    )
    purchase_values = deduplicate_events(
        with_json_object(purchases, "props", "fields", "value_cents"),
        to_date("event_ts").alias("event_date"),
        json_integer(col("fields.value_cents")).alias("cents"),
    )
    daily_totals = purchase_values.groupBy("event_date").agg(
        count("*").alias("n_purchases"), sum_or_zero("cents").alias("value_cents")
    )
    # Only one row per day remains, so an unpartitioned window is safe.
    date_window = Window.orderBy(unix_date("event_date"))
    return daily_totals.withColumns(
        {
            "running_cents": F.sum("value_cents").over(date_window),
            "trailing_cents": F.sum("value_cents").over(
                date_window.rangeBetween(1 - TRAILING_DAYS, 0)
            ),
        }
    )


def compute_funnel(
    app_log: DataFrame, steps: tuple[str, ...], span: timedelta
) -> DataFrame:
    """Count users reaching each step in strict time order, within ``span`` of first funnel entry.

    Each step is a join and a min aggregate, so a user's events are never sorted or collected.
    """
    events = app_log.dropna(subset=["user_id", "event_ts"])
    ts = col("event_ts")
    is_later = ts > col("reached_ts")
    funnel_entries = materialize(
        events.filter(is_event(steps[0]))
        .groupBy("user_id")
        .agg(F.min(ts).alias("reached_ts"))
    )
    eligible_events = materialize(
        salted_lookup(
            events.filter(is_event(*steps[1:])), funnel_entries, "user_id", "inner"
        )
        .filter(is_later & (ts <= col("reached_ts") + lit(span)))
        .select("user_id", "event_name", "event_ts")
        .distinct()
    )
    users_by_step = [funnel_entries]
    for step in steps[1:]:
        step_events = lookup(
            eligible_events.filter(is_event(step)),
            users_by_step[-1],
            "user_id",
            "inner",
        )
        users_by_step.append(
            step_events.filter(is_later)
            .groupBy("user_id")
            .agg(F.min(ts).alias("reached_ts"))
        )

    index = col("index")
    user_counts = col("users")
    indexed_steps = (
        step.select(lit(n).alias("index")) for n, step in enumerate(users_by_step)
    )
    counts = reduce(DataFrame.union, indexed_steps).agg(
        array(*(count_if(index == n) for n in range(len(steps)))).alias("users")
    )
    return counts.select(
        "users", posexplode(user_counts).alias("index", "n_users")
    ).select(
        (index + 1).alias("step_no"),
        lit(list(steps))[index].alias("step_name"),
        "n_users",
        try_divide("n_users", user_counts[0]).alias("share_of_first"),
        try_divide("n_users", get(user_counts, index - 1)).alias("share_of_previous"),
    )


def purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users who view, add to cart, check out and buy within a week of their first view."""
    return compute_funnel(
        read_table(spark, data_dir, "app_log"), FUNNEL_STEPS, FUNNEL_SPAN
    )


def last_touch_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each purchase to the buyer's latest ``utm_source`` event, with no lookback limit.

    Purchases without a matching touch are kept, with null attribution.
    """
    app_log = read_table(spark, data_dir, "app_log")
    purchases = deduplicate_events(
        app_log.filter(is_event("purchase")), "user_id", "event_ts"
    )
    touches = (
        app_log.filter(col("url").contains("utm_source="))
        .select(
            "user_id",
            col("event_id").alias("touch_event_id"),
            col("event_ts").alias("touch_ts"),
            lower(extract_url_parameter("url", "utm_source")).alias("touch_source"),
        )
        .filter(col("touch_source") != "")
    )
    return asof_join(
        purchases, touches, "user_id", "event_ts", "touch_ts", "touch_event_id"
    )
