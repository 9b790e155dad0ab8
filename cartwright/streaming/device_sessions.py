"""Sessionize the live event stream by device."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, session_window
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from cartwright.plans.shop import SESSION_GAP, is_event
from cartwright.sources.folders import job_folder, read_folder, replace_folder
from cartwright.sources.tables import read_table
from cartwright.streaming.feeds import (
    DEFAULT_BATCH_BYTES,
    EVENT_COLUMNS,
    deduplicate_on_time_events,
    read_feed,
)
from cartwright.streaming.replay import MIN_DELIVERIES, replay
from cartwright.streaming.sinks import append_to_parquet, read_state

FEEDS = {"app_log": [*EVENT_COLUMNS, "device_id", "user_id"]}


def _session_aggregates() -> list[Column]:
    """Return the session aggregates, which determine both the output and state store schemas."""
    return [
        F.min("event_ts").alias("start_ts"),
        F.max("event_ts").alias("end_ts"),
        count("*").alias("n_events"),
        count_if(is_event("purchase")).alias("n_purchases"),
        F.max(col("user_id").isNotNull()).alias("signed_in"),
    ]


def device_session_writers(
    spark: SparkSession, feed_dir: str, output_dir: str
) -> list[DataStreamWriter]:
    """Build the writers that append closed sessions to ``sessions``.

    A session is emitted and evicted from state once no delayed event can change it.
    """
    app_log = read_feed(spark, feed_dir, "app_log").filter(col("device_id").isNotNull())
    sessions = (
        deduplicate_on_time_events(app_log, "device_id", "event_name", "user_id")
        .groupBy(
            session_window("event_time", f"{SESSION_GAP.seconds} seconds"), "device_id"
        )
        .agg(*_session_aggregates())
        .drop("session_window")
    )
    return [append_to_parquet(sessions, output_dir, "sessions")]


def stream_device_sessions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    deliveries: int = MIN_DELIVERIES,
    max_batch_bytes: int = DEFAULT_BATCH_BYTES,
) -> DataFrame:
    """Build device sessions from the stream, merging sessions that a delayed event bridges.

    Returns the union of the closed ``sessions`` and the ``open_sessions``. Open sessions are read
    from the state store without flushing it, so the stream can be resumed afterwards.
    """
    output_dir = job_folder(spark, "stream_device_sessions", output_dir)
    replay(
        spark,
        device_session_writers,
        FEEDS,
        data_dir,
        output_dir,
        deliveries,
        max_batch_bytes,
    )

    schema = (
        read_table(spark, data_dir, "app_log")
        .groupBy("device_id")
        .agg(*_session_aggregates())
        .schema
    )
    closed_sessions = read_folder(spark, f"{output_dir}/sessions", schema)
    state = read_state(spark, output_dir, "sessions")
    if state is None:
        return closed_sessions
    # The state value holds the window, the device ID and then one field per aggregate, in order.
    state_schema = StructType([state.schema["value"].dataType[0], *schema]).toNullable()
    flat_df = state.select(col("value").cast(state_schema).alias("session")).select(
        "session.*"
    )
    open_sessions = replace_folder(
        flat_df.select(*schema.names), f"{output_dir}/open_sessions"
    )
    return closed_sessions.union(open_sessions)
