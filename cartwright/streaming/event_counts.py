"""Streaming event counts over event-time windows."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    explode,
    lit,
    pmod,
    struct,
    when,
    window,
)
from pyspark.sql.streaming import DataStreamWriter

from cartwright.functions.columns import coalesce_unknown
from cartwright.functions.times import month_start
from cartwright.plans.shop import is_event
from cartwright.sources.folders import job_folder
from cartwright.sources.tables import read_table
from cartwright.sources.versioned import VersionedTable
from cartwright.streaming.feeds import (
    DEFAULT_BATCH_BYTES,
    EVENT_COLUMNS,
    arrived_on_time,
    deduplicate_on_time_events,
    from_stream_time,
    read_feed,
    deduplicate_stream,
)
from cartwright.streaming.replay import MIN_DELIVERIES, replay
from cartwright.streaming.sinks import (
    append_to_parquet,
    write_foreach_batch,
    upsert_by_key,
)

WINDOW_COUNTS_SCHEMA = """
    window_start TIMESTAMP_NTZ, window_end TIMESTAMP_NTZ, event_name STRING, n_events BIGINT,
    n_signed_in BIGINT"""
CATEGORY_VIEWS_SCHEMA = """
    window_start TIMESTAMP_NTZ, category_id BIGINT, n_views BIGINT, n_carts BIGINT"""

# Largest catalogue to broadcast: two numeric columns per product, about 200 MB in total.
MAX_BROADCAST_PRODUCTS = 5_000_000
CATALOGUE_SALTS = 16


def window_counts_table(spark: SparkSession, output_dir: str) -> VersionedTable:
    """Return the versioned table of hourly event counts."""
    path = f"{output_dir}/window_counts"
    return VersionedTable(
        spark, path, WINDOW_COUNTS_SCHEMA, month_start("window_start")
    )


def window_count_writers(
    spark: SparkSession, feed_dir: str, output_dir: str
) -> list[DataStreamWriter]:
    """Build writers that upsert ``window_counts`` and append rejected events to ``set_aside``.

    Rejected events keep all their columns.
    """
    app_log = read_feed(spark, feed_dir, "app_log")
    counts = (
        deduplicate_on_time_events(app_log, "event_name", "user_id")
        .groupBy(
            window("event_time", "1 hour"),
            coalesce_unknown("event_name").alias("event_name"),
        )
        .agg(count("*").alias("n_events"), count("user_id").alias("n_signed_in"))
        .withColumn("window_start", from_stream_time("window.start"))
        .withColumn("window_end", from_stream_time("window.end"))
        .drop("window")
    )

    def upsert_batch(updates: DataFrame, _: int) -> None:
        key = struct("window_start", "event_name")
        upsert_by_key(window_counts_table(spark, output_dir), updates, key)

    reason = (
        when(col("event_ts").isNull(), "no_time")
        .when(col("event_ts") > col("received_ts"), "from_future")
        .otherwise("too_late")
    )
    rejected = app_log.filter(~arrived_on_time("event_ts")).withColumn("reason", reason)
    unique_rejected = deduplicate_stream(rejected, "event_id", "received_ts").drop(
        "event_time"
    )
    return [
        write_foreach_batch(
            counts, output_dir, "window_counts", upsert_batch, "update"
        ),
        append_to_parquet(unique_rejected, output_dir, "set_aside"),
    ]


def stream_window_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    deliveries: int = MIN_DELIVERIES,
    max_batch_bytes: int = DEFAULT_BATCH_BYTES,
) -> DataFrame:
    """Count deduplicated events by name in hourly tumbling windows.

    Events are counted if they arrive within 24 hours. A window's state is evicted once it can no
    longer receive on-time events.
    """
    output_dir = job_folder(spark, "stream_window_counts", output_dir)
    feeds = {"app_log": ["*"]}
    replay(
        spark,
        window_count_writers,
        feeds,
        data_dir,
        output_dir,
        deliveries,
        max_batch_bytes,
    )
    return window_counts_table(spark, output_dir).read()


def with_category(events: DataFrame, products: DataFrame) -> DataFrame:
    """Add ``category_id`` to an event stream; null for unknown or uncategorised products.

    Stateful streams get no adaptive skew handling, so a catalogue too large to broadcast uses a
    salted join, which spreads the events of a hot product across several tasks.
    """
    catalogue = products.select("product_id", "category_id")
    if catalogue.count() <= MAX_BROADCAST_PRODUCTS:
        return events.join(broadcast(catalogue), "product_id", "left")
    salted_catalogue = catalogue.withColumn(
        "salt", explode(lit(list(range(CATALOGUE_SALTS))))
    )
    salted_events = events.withColumn(
        "salt", pmod(F.hash("event_id"), lit(CATALOGUE_SALTS))
    )
    return salted_events.join(salted_catalogue, ["product_id", "salt"], "left").drop(
        "salt"
    )


def category_views_table(spark: SparkSession, output_dir: str) -> VersionedTable:
    """Return the versioned table of sliding-window counts per category."""
    path = f"{output_dir}/category_views"
    return VersionedTable(
        spark, path, CATEGORY_VIEWS_SCHEMA, month_start("window_start")
    )


def category_view_writers(
    spark: SparkSession, feed_dir: str, output_dir: str, catalogue_dir: str
) -> list[DataStreamWriter]:
    """Build the writer that upserts ``category_views``, using ``products`` in ``catalogue_dir``."""
    app_log = read_feed(spark, feed_dir, "app_log").filter(is_event("view", "cart"))
    events = deduplicate_on_time_events(app_log, "event_name", "product_id")
    counts = (
        with_category(events, read_table(spark, catalogue_dir, "products"))
        .groupBy(window("event_time", "24 hours", "6 hours"), "category_id")
        .agg(
            count_if(is_event("view")).alias("n_views"),
            count_if(is_event("cart")).alias("n_carts"),
        )
        .withColumn("window_start", from_stream_time("window.start"))
        .drop("window")
    )

    def upsert_batch(updates: DataFrame, _: int) -> None:
        key = struct("window_start", "category_id")
        upsert_by_key(category_views_table(spark, output_dir), updates, key)

    return [
        write_foreach_batch(
            counts, output_dir, "category_views", upsert_batch, "update"
        )
    ]


def stream_category_views(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    deliveries: int = MIN_DELIVERIES,
    max_batch_bytes: int = DEFAULT_BATCH_BYTES,
) -> DataFrame:
    """Count views and cart additions per category in 24-hour windows that slide every 6 hours."""
    output_dir = job_folder(spark, "stream_category_views", output_dir)
    job = partial(category_view_writers, catalogue_dir=data_dir)
    feeds = {"app_log": [*EVENT_COLUMNS, "product_id"]}
    replay(spark, job, feeds, data_dir, output_dir, deliveries, max_batch_bytes)
    return category_views_table(spark, output_dir).read()
