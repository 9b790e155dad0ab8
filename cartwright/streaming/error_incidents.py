"""Detect high error rate incidents per platform in the live event stream.

The stream counts events per platform and hour. The ``incidents`` table has rows in three stages:

- ``hour``: an hour that breaches the error thresholds and belongs to an open incident.
- ``open``: an incident that delayed events may still extend, merge, split or cancel.
- ``final``: an incident that can no longer change. The stream never reads or rewrites it.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lag, lit, when, window
from pyspark.sql.streaming import DataStreamWriter

from cartwright.functions.columns import coalesce_unknown
from cartwright.functions.times import instant
from cartwright.plans.shop import is_event
from cartwright.sources.folders import job_folder
from cartwright.sources.versioned import VersionedTable
from cartwright.streaming.feeds import (
    DEFAULT_BATCH_BYTES,
    EVENT_COLUMNS,
    MAX_DELAY,
    deduplicate_on_time_events,
    from_stream_time,
    read_feed,
)
from cartwright.streaming.replay import MIN_DELIVERIES, replay
from cartwright.streaming.sinks import write_foreach_batch

MIN_ERRORS = 2
MIN_ERROR_PERCENT = 10

FEEDS = {"app_log": [*EVENT_COLUMNS, "context"]}
INCIDENTS_SCHEMA = """
    platform STRING, start_ts TIMESTAMP_NTZ, end_ts TIMESTAMP_NTZ, n_events BIGINT, n_errors BIGINT,
    peak_rate DOUBLE, stage STRING"""


def incidents_table(spark: SparkSession, output_dir: str) -> VersionedTable:
    """Return the incidents table, partitioned by ``stage``."""
    return VersionedTable(
        spark, f"{output_dir}/incidents", INCIDENTS_SCHEMA, col("stage")
    )


def error_incident_writers(
    spark: SparkSession, feed_dir: str, output_dir: str
) -> list[DataStreamWriter]:
    """Build the writers that maintain the ``incidents`` table."""
    hourly_counts = (
        deduplicate_on_time_events(
            read_feed(spark, feed_dir, "app_log"), "event_name", "context.platform"
        )
        .groupBy(
            window("event_time", "1 hour"),
            coalesce_unknown("platform").alias("platform"),
        )
        .agg(
            count("*").alias("n_events"), count_if(is_event("error")).alias("n_errors")
        )
        .withColumn("start_ts", from_stream_time("window.start"))
        .withColumn("end_ts", from_stream_time("window.end"))
        .withColumn("peak_rate", col("n_errors") / col("n_events"))
        .drop("window")
    )

    def process_batch(updates: DataFrame, batch_id: int) -> None:
        table = incidents_table(spark, output_dir)
        (as_of,) = updates.agg(F.max("start_ts")).first()
        if as_of is None or (table.exists and table.progress["batch_id"] == batch_id):
            return
        if table.exists:
            previous_as_of = datetime.fromisoformat(table.progress["clock"])
            as_of = max(as_of, previous_as_of)
            # Drop updates to finalized hours, which can only come from an out-of-order file.
            updates = updates.filter(
                col("start_ts") + lit(MAX_DELAY) >= instant(previous_as_of)
            )
        unchanged = table.read(["hour"]).join(
            updates, ["platform", "start_ts"], "left_anti"
        )
        rows = _build_incident_state(
            unchanged.drop("stage").unionByName(updates), as_of
        )
        table.commit(
            rows, ["hour", "open"], {"batch_id": batch_id, "clock": as_of.isoformat()}
        )

    return [
        write_foreach_batch(
            hourly_counts, output_dir, "incidents", process_batch, "update"
        )
    ]


def stream_error_incidents(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    deliveries: int = MIN_DELIVERIES,
    max_batch_bytes: int = DEFAULT_BATCH_BYTES,
) -> DataFrame:
    """Return each platform's open and final error incidents.

    An incident is a run of consecutive hours that each have at least two errors and an error rate
    of at least 10%.
    """
    output_dir = job_folder(spark, "stream_error_incidents", output_dir)
    replay(
        spark,
        error_incident_writers,
        FEEDS,
        data_dir,
        output_dir,
        deliveries,
        max_batch_bytes,
    )
    return incidents_table(spark, output_dir).read(["open", "final"]).drop("stage")


def _build_incident_state(hourly_counts: DataFrame, as_of: datetime) -> DataFrame:
    """Return the incidents in ``hourly_counts``, plus the hourly rows of open incidents.

    ``as_of`` is the start of the latest hour seen, so hours more than a day before it are final.
    """
    n_events = col("n_events")
    n_errors = col("n_errors")
    platform_window = Window.partitionBy("platform").orderBy("start_ts")
    incident_end = F.max("end_ts").over(Window.partitionBy("platform", "run"))
    breaching_hours = (
        hourly_counts.filter(
            (n_errors >= MIN_ERRORS) & (n_errors * 100 >= n_events * MIN_ERROR_PERCENT)
        )
        .withColumn("after_gap", col("start_ts") > lag("end_ts").over(platform_window))
        .withColumn("run", count_if("after_gap").over(platform_window))
        .withColumn("is_final", incident_end + lit(MAX_DELAY) < instant(as_of))
    )
    incidents = breaching_hours.groupBy("platform", "run", "is_final").agg(
        F.min("start_ts").alias("start_ts"),
        F.max("end_ts").alias("end_ts"),
        F.sum(n_events).alias("n_events"),
        F.sum(n_errors).alias("n_errors"),
        F.max("peak_rate").alias("peak_rate"),
    )
    stage = when(col("is_final"), "final").otherwise("open")
    return incidents.select(*hourly_counts.columns, stage.alias("stage")).union(
        breaching_hours.filter(~col("is_final")).select(
            *hourly_counts.columns, lit("hour")
        )
    )
