"""User sessions and event transitions within visits."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    floor,
    lit,
    max_by,
    stack,
    struct,
    when,
)

from cartwright.functions.times import seconds_between
from cartwright.operators.ranking import quantile_position, exact_quantiles
from cartwright.operators.sessions import aggregate_sessions
from cartwright.plans.shop import SESSION_GAP, is_event, with_previous_in_visit
from cartwright.sources.tables import read_table

START, EXIT = "(start)", "(exit)"


def sessionize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each user's events into sessions at inactivity gaps longer than 30 minutes.

    Neither midnight nor a change of device ends a session.
    """
    app_log = read_table(spark, data_dir, "app_log").dropna(
        subset=["user_id", "event_ts"]
    )
    return aggregate_sessions(
        app_log.select("event_id", "user_id", "event_ts", "event_name", "product_id"),
        "user_id",
        "event_ts",
        "event_id",
        SESSION_GAP,
        F.min("event_ts").alias("start_ts"),
        F.max("event_ts").alias("end_ts"),
        count("*").alias("n_events"),
        count_distinct("product_id").alias("n_products"),
        max_by("event_name", struct("event_ts", "event_id")).alias("last_event"),
        (count_if(is_event("purchase")) > 0).alias("purchased"),
    )


def event_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency and exact median duration of transitions between event types.

    Each visit also transitions from ``(start)`` to its first event and from its last to ``(exit)``.
    """
    app_log = read_table(spark, data_dir, "app_log").filter(
        col("event_name").isNotNull()
    )
    transitions = with_previous_in_visit(app_log, "event_name").select(
        col("before").isNull().alias("is_start"),
        coalesce("before.event_name", lit(START)).alias("from_event"),
        col("event_name").alias("to_event"),
        seconds_between(coalesce("before.event_ts", "event_ts"), "event_ts").alias(
            "seconds"
        ),
    )
    transition_stats = exact_quantiles(
        transitions,
        ["is_start", "from_event", "to_event"],
        "seconds",
        lower=quantile_position(1, 2),
        upper=lambda n: floor(n / 2) + 1,
    )
    total_outgoing = F.sum("n_moves").over(Window.partitionBy("from_event"))
    return _with_exits(transition_stats).select(
        "from_event",
        "to_event",
        "n_moves",
        (col("n_moves") / total_outgoing).alias("move_share"),
        "median_seconds",
    )


def _with_exits(transition_stats: DataFrame) -> DataFrame:
    """Add each event type's exits, computed as incoming minus outgoing transitions."""
    source = col("from_event")
    target = col("to_event")
    n_transitions = col("n_values")
    has_previous = ~col("is_start")
    median = when(has_previous, (col("lower") + col("upper")).cast("double") / 2)
    stacked = stack(
        lit(3),
        *(source, target, n_transitions, median),
        *(target, lit(EXIT), n_transitions, lit(None)),
        *(source, lit(EXIT), when(has_previous, -n_transitions), lit(None)),
    )
    return (
        transition_stats.select(
            stacked.alias("from_event", "to_event", "n_moves", "median_seconds")
        )
        .groupBy("from_event", "to_event")
        .agg(
            F.sum("n_moves").alias("n_moves"),
            F.max("median_seconds").alias("median_seconds"),
        )
        .filter(col("n_moves") > 0)
    )
