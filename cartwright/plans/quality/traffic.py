"""Daily volume anomaly detection and crawler detection for the event log."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    min_by,
    posexplode,
    sequence,
    sqrt,
    struct,
    to_date,
    try_divide,
)

from cartwright.functions.times import time_bucket
from cartwright.operators.joins import salted_lookup
from cartwright.operators.rolling import trailing_sum
from cartwright.operators.summaries import count_distinct_ids
from cartwright.sources.scratch import materialize
from cartwright.sources.tables import read_table

BASELINE_DAYS = 28
ANOMALY_DEVIATIONS = 3

BURST_SPAN = timedelta(seconds=60)
BURST_EVENTS = 30


def event_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each event's daily count with the previous 28 days, filling missing days with 0.

    A day is an anomaly if it is more than three standard deviations from the baseline mean. The
    check uses integer arithmetic, so floating-point error never flags a day exactly at the
    threshold.
    """
    app_log = read_table(spark, data_dir, "app_log").dropna(
        subset=["event_name", "event_ts"]
    )
    events = app_log.select(
        "event_id", "event_name", to_date("event_ts").alias("event_date")
    )
    counts = materialize(count_distinct_ids(events, "event_id", "n_events"))
    date_spine = counts.agg(sequence(F.min("event_date"), F.max("event_date"))).scalar()
    filled_counts = (
        counts.select("event_name")
        .distinct()
        .select("event_name", posexplode(date_spine).alias("days_before", "event_date"))
        .join(counts, ["event_name", "event_date"], "left")
        .fillna(0, "n_events")
    )

    n = BASELINE_DAYS
    count = col("n_events").cast("decimal(15,0)")
    baseline_window = (
        Window.partitionBy("event_name").orderBy("event_date").rowsBetween(-n, -1)
    )
    total = F.sum(count).over(baseline_window)
    daily_stats = filled_counts.withColumns(
        {
            "total": total,
            "excess": n * count - total,
            "scatter": n * F.sum(count * count).over(baseline_window) - total * total,
        }
    )
    scaled_diff = col("excess")
    scaled_variance = col("scatter")
    stddev = sqrt(scaled_variance.cast("double") / (n * (n - 1)))
    return daily_stats.filter(col("days_before") >= n).select(
        "event_name",
        "event_date",
        "n_events",
        (col("total").cast("double") / n).alias("baseline_mean"),
        stddev.alias("baseline_sd"),
        try_divide(scaled_diff.cast("double") / n, stddev).alias("z_score"),
        (
            (n - 1) * scaled_diff * scaled_diff
            > ANOMALY_DEVIATIONS**2 * n * scaled_variance
        ).alias("is_anomaly"),
    )


def burst_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely crawlers (devices with 30+ events in any 60 seconds) and their earliest peak.

    At least half of a burst's events fall in a single clock minute, so a cheap per-minute count
    filters out most devices before any events are sorted.
    """
    app_log = read_table(spark, data_dir, "app_log").dropna(
        subset=["device_id", "event_ts"]
    )
    candidates = (
        app_log.groupBy("device_id", time_bucket("event_ts", BURST_SPAN))
        .count()
        .filter(col("count") * 2 >= BURST_EVENTS)
        .select("device_id")
        .distinct()
    )
    candidate_events = salted_lookup(
        app_log, materialize(candidates), "device_id", "left_semi"
    )
    counts_by_ts = count_distinct_ids(
        candidate_events.select("device_id", "event_ts", "event_id"),
        "event_id",
        "n_events",
    )
    return (
        trailing_sum(
            counts_by_ts, "device_id", "event_ts", "n_events", BURST_SPAN, "burst"
        )
        .groupBy("device_id")
        .agg(
            F.max("burst").alias("peak_events"),
            min_by("event_ts", struct(-col("burst"), "event_ts")).alias("peak_ts"),
            F.sum("n_events").alias("n_events"),
        )
        .filter(col("peak_events") >= BURST_EVENTS)
    )
