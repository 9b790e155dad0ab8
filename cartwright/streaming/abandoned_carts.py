"""Abandoned cart reminders.

A user's cart and purchase events are grouped into sessions, which end after more than 24 hours of
inactivity. A cart is abandoned if and only if it is the last event of a session. Open sessions are
stored in a table and updated with aggregations, because per-key streaming state would send all
events for a hot key through one task. Each row is in one of three stages:

- ``waiting``: an event that later arrivals may still precede or follow in event time.
- ``due``: a reminder that a delayed purchase can still retract, for up to another 24 hours.
- ``final``: a reminder that can no longer change. The stream never reads or rewrites it.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when
from pyspark.sql.streaming import DataStreamWriter

from cartwright.functions.times import instant
from cartwright.operators.joins import lookup
from cartwright.operators.sessions import sessionize_buckets, with_time_bucket
from cartwright.plans.shop import is_event
from cartwright.sources.folders import job_folder
from cartwright.sources.versioned import VersionedTable
from cartwright.streaming.feeds import (
    DEFAULT_BATCH_BYTES,
    EVENT_COLUMNS,
    MAX_DELAY,
    arrived_on_time,
    read_feed,
)
from cartwright.streaming.replay import MIN_DELIVERIES, replay
from cartwright.streaming.sinks import write_foreach_batch

ABANDONMENT_TIMEOUT = timedelta(hours=24)

FEEDS = {"app_log": [*EVENT_COLUMNS, "user_id", "product_id"]}

# `n_carts` is 0 for a purchase. Otherwise it counts the cart events merged into the row, of which
# the row's own event is the latest.
CARTS_SCHEMA = """
    user_id BIGINT, event_ts TIMESTAMP_NTZ, event_id BIGINT, product_id BIGINT, n_carts BIGINT,
    stage STRING"""
OPEN_STAGES = ["waiting", "due"]
REMINDER_STAGES = ["due", "final"]


def read_reminders(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the stored reminders, each with its cart count and ``stage``."""
    due_ts = (col("event_ts") + lit(ABANDONMENT_TIMEOUT)).alias("due_ts")
    reminders = _carts_table(spark, output_dir).read(REMINDER_STAGES)
    return reminders.select(
        "event_id", "user_id", "product_id", due_ts, "n_carts", "stage"
    )


def abandoned_cart_writers(
    spark: SparkSession, feed_dir: str, output_dir: str
) -> list[DataStreamWriter]:
    """Build the writers that maintain the ``carts`` table.

    Any event advances the stream clock (the latest ``received_ts``), so inactive users also get
    reminders.
    """

    def process_batch(app_log: DataFrame, batch_id: int) -> None:
        carts = _carts_table(spark, output_dir)
        (as_of,) = app_log.agg(F.max("received_ts")).first()
        if as_of is None or (carts.exists and carts.progress["batch_id"] == batch_id):
            return
        if carts.exists:
            previous_as_of = datetime.fromisoformat(carts.progress["clock"])
            as_of = max(as_of, previous_as_of)
            # Events before the previous watermark are late or duplicates of already merged events.
            app_log = app_log.filter(
                col("event_ts") >= instant(previous_as_of - MAX_DELAY)
            )
        events = (
            carts.read(OPEN_STAGES).drop("stage").unionByName(_cart_events(app_log))
        )
        progress = {"batch_id": batch_id, "clock": as_of.isoformat()}
        carts.commit(update_cart_state(events, as_of), OPEN_STAGES, progress)

    app_log = read_feed(spark, feed_dir, "app_log").select(*FEEDS["app_log"])
    return [write_foreach_batch(app_log, output_dir, "carts", process_batch)]


def stream_abandoned_carts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    deliveries: int = MIN_DELIVERIES,
    max_batch_bytes: int = DEFAULT_BATCH_BYTES,
) -> DataFrame:
    """Emit a reminder for each cart not followed by a purchase or another cart within 24 hours."""
    output_dir = job_folder(spark, "stream_abandoned_carts", output_dir)
    replay(
        spark,
        abandoned_cart_writers,
        FEEDS,
        data_dir,
        output_dir,
        deliveries,
        max_batch_bytes,
    )
    return read_reminders(spark, output_dir).drop("stage")


def update_cart_state(events: DataFrame, as_of: datetime) -> DataFrame:
    """Deduplicate and compact cart and purchase rows, and assign their stages at ``as_of``.

    Events before a session's last purchase are dropped. The remaining carts that are older than
    the watermark are merged into the latest of them, since no delayed event can fall between them.
    """
    watermark = as_of - MAX_DELAY
    ts = col("event_ts")
    sort_key = struct("event_ts", "event_id", "product_id")
    is_cart = col("n_carts") > 0

    by_session = Window.partitionBy("slot.user_id", "session_no")
    buckets = sessionize_buckets(
        events,
        "user_id",
        "event_ts",
        ABANDONMENT_TIMEOUT,
        F.max(ts).alias("streak_end"),
        F.max(when(~is_cart, sort_key)).alias("last_purchase"),
    ).withColumns(
        {name: F.max(name).over(by_session) for name in ("streak_end", "last_purchase")}
    )

    unmerged_event_id = when(~is_cart | (ts >= instant(watermark)), col("event_id"))
    compacted_df = (
        lookup(
            with_time_bucket(
                events.distinct(), "user_id", "event_ts", ABANDONMENT_TIMEOUT
            ),
            buckets,
            "slot",
        )
        .filter(col("last_purchase").isNull() | (sort_key >= col("last_purchase")))
        .groupBy("user_id", "streak_end", unmerged_event_id.alias("kept_apart"))
        .agg(F.max(sort_key).alias("latest"), F.sum("n_carts").alias("n_carts"))
        .select("user_id", "streak_end", "latest.*", "n_carts")
    )
    due_ts = col("streak_end") + lit(ABANDONMENT_TIMEOUT)
    is_final = due_ts < instant(watermark)
    stage = when(is_final, "final").when(is_cart & (due_ts < instant(as_of)), "due")
    return (
        compacted_df.filter(is_cart | ~is_final)
        .withColumn("stage", stage.otherwise("waiting"))
        .drop("streak_end")
    )


def _carts_table(spark: SparkSession, output_dir: str) -> VersionedTable:
    return VersionedTable(spark, f"{output_dir}/carts", CARTS_SCHEMA, col("stage"))


def _cart_events(app_log: DataFrame) -> DataFrame:
    eligible_events = app_log.filter(
        is_event("cart", "purchase")
        & col("user_id").isNotNull()
        & arrived_on_time("event_ts")
    )
    n_carts = is_event("cart").cast("long").alias("n_carts")
    return eligible_events.select(
        "user_id", "event_ts", "event_id", "product_id", n_carts
    )
