"""Sessionize each key's events by inactivity gap."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lit, struct, when

from cartwright.functions.times import time_bucket
from cartwright.operators.joins import lookup
from cartwright.operators.skew import hot_keys
from cartwright.sources.scratch import materialize


def with_time_bucket(
    events: DataFrame, key: str, ts_col: str, gap: timedelta
) -> DataFrame:
    """Add a ``slot`` struct holding each event's key and its time bucket of width ``gap``."""
    return events.withColumn(
        "slot", struct(key, time_bucket(ts_col, gap).alias("slot_no"))
    )


def sessionize_buckets(
    events: DataFrame, key: str, ts_col: str, gap: timedelta, *aggregates: Column
) -> DataFrame:
    """Return one row per non-empty bucket (``slot``), with its ``session_no`` and ``aggregates``.

    Events in a bucket are at most ``gap`` apart, so each bucket belongs to one session. Events are
    aggregated into buckets before sorting, so the row count of even a hot key is bounded by the
    time range.
    """
    buckets = events.groupBy(key, time_bucket(ts_col, gap).alias("slot_no")).agg(
        F.min(ts_col).alias("_first"), F.max(ts_col).alias("_last"), *aggregates
    )
    sessionized = _with_session_number(
        buckets, Window.partitionBy(key).orderBy("slot_no"), "_first", "_last", gap
    )
    return with_time_bucket(sessionized, key, "_first", gap).drop(
        key, "slot_no", "_first", "_last"
    )


def aggregate_sessions(
    events: DataFrame,
    key: str,
    ts_col: str,
    id_col: str,
    gap: timedelta,
    *aggregates: Column
) -> DataFrame:
    """Compute ``aggregates`` per key and ``session_no``, numbered from 1 in time order.

    Inactivity strictly longer than ``gap`` starts a new session. Rows with the same ``id_col``
    must be identical, and are deduplicated.

    Regular keys are deduplicated, sessionized and aggregated after a single shuffle. Hot keys are
    sessionized by time bucket, so their events are never collected in one task.
    ``events`` is scanned twice: to detect hot keys, and to split their rows from the rest.
    """

    def aggregate_per_session(sessionized: DataFrame) -> DataFrame:
        return sessionized.groupBy(key, "session_no").agg(*aggregates)

    def aggregate_regular_keys(df: DataFrame) -> DataFrame:
        window = Window.partitionBy(key).orderBy(ts_col, id_col)
        return aggregate_per_session(
            _with_session_number(df, window, ts_col, ts_col, gap)
            .withColumn("_previous_id", lag(id_col).over(window))
            .filter(~col(id_col).eqNullSafe(col("_previous_id")))
        )

    def aggregate_hot_keys(df: DataFrame) -> DataFrame:
        bucketed = with_time_bucket(df.distinct(), key, ts_col, gap)
        return aggregate_per_session(
            lookup(bucketed, sessionize_buckets(df, key, ts_col, gap), "slot")
        )

    is_hot = hot_keys(events, [key])
    if is_hot is None:
        return aggregate_regular_keys(events)
    partitioned = materialize(
        events.withColumn("_busy", is_hot.cast("int")), partition_by="_busy"
    )
    return aggregate_regular_keys(partitioned.filter("_busy = 0")).union(
        aggregate_hot_keys(partitioned.filter("_busy = 1"))
    )


def _with_session_number(
    df: DataFrame,
    window: WindowSpec,
    first_ts_col: str,
    last_ts_col: str,
    gap: timedelta,
) -> DataFrame:
    idle_time = col(first_ts_col) - lag(last_ts_col).over(window)
    return (
        df.withColumn("_opens", when(idle_time <= lit(gap), 0).otherwise(1))
        .withColumn("session_no", F.sum("_opens").over(window))
        .drop("_opens")
    )
