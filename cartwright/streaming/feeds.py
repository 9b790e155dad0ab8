"""Streaming readers for landing folders, with late-data handling and deduplication."""

from collections.abc import Iterable, Iterator
from datetime import timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from cartwright.session import child_session
from cartwright.sources.tables import SCHEMAS, table_path

# Maximum bytes read from a feed per micro-batch, unless a single file is larger. Append a dot and
# a table name to the key to override the limit for that feed.
BATCH_BYTES_SETTING = "cartwright.streaming.maxBatchBytes"
DEFAULT_BATCH_BYTES = 64 * 2**30

MAX_DELAY = timedelta(hours=24)

# Columns required by every job on the event stream.
EVENT_COLUMNS = ["event_id", "event_name", "event_ts", "received_ts"]

# Spark drops rows exactly at the watermark, so the watermark delay slightly exceeds MAX_DELAY.
# The watermark then only evicts state: whether a row counts never depends on batch boundaries.
WATERMARK_SLACK = "1 second"
WATERMARK_DELAY = f"{MAX_DELAY // timedelta(hours=1)} hours {WATERMARK_SLACK}"

# Watermarks start at the Unix epoch and drop earlier rows. Stream time is shifted forward by a
# whole number of days, which puts even year 1 after the epoch and preserves window boundaries.
_STREAM_TIME_OFFSET = timedelta(days=720_000)

STREAM_SETTINGS = {
    # Watermarks need zoned timestamps, and only in UTC do the stored times convert one to one.
    "spark.sql.session.timeZone": "UTC",
    # Keep state off-heap and on disk, and upload only the changelog for each batch.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # The state row count is only a metric, and tracking it costs a lookup before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Merge sessions locally before the shuffle sends all of a busy device's events to one task.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}


def streaming_session(
    spark: SparkSession,
    state_partitions: int,
    max_batch_bytes: int = DEFAULT_BATCH_BYTES,
) -> SparkSession:
    """Create a streaming session. Existing checkpoints keep their original ``state_partitions``."""
    sizes = {
        "spark.sql.shuffle.partitions": state_partitions,
        BATCH_BYTES_SETTING: max_batch_bytes,
    }
    return child_session(
        spark, STREAM_SETTINGS | {key: str(size) for key, size in sizes.items()}
    )


def read_feed(spark: SparkSession, feed_dir: str, table_name: str) -> DataFrame:
    """Stream the files under ``<table_name>.parquet`` using the table's declared schema.

    A backlog is processed in size-limited batches, oldest files first.
    """
    default_limit = spark.conf.get(BATCH_BYTES_SETTING, str(DEFAULT_BATCH_BYTES))
    limit = spark.conf.get(f"{BATCH_BYTES_SETTING}.{table_name}", default_limit)
    reader = spark.readStream.options(
        recursiveFileLookup=True, maxBytesPerTrigger=limit
    )
    return reader.schema(SCHEMAS[table_name]).parquet(table_path(feed_dir, table_name))


def to_stream_time(ts: str) -> Column:
    """Convert a stored timestamp to the shifted, zoned time used by watermarks and windows."""
    return col(ts).cast("timestamp") + lit(_STREAM_TIME_OFFSET)


def from_stream_time(ts: str) -> Column:
    """Convert stream time back to a stored timestamp; the inverse of ``to_stream_time``."""
    return (col(ts) - lit(_STREAM_TIME_OFFSET)).cast("timestamp_ntz")


def arrived_on_time(ts: str) -> Column:
    """Return whether a row was received 0 to 24 hours after ``ts``; false if ``ts`` is null."""
    on_time = col("received_ts").between(col(ts), col(ts) + lit(MAX_DELAY))
    return coalesce(on_time, lit(False))


def deduplicate_stream(
    stream: DataFrame, key: str, ts: str, watermark_col: str = "event_time"
) -> DataFrame:
    """Deduplicate on ``key`` and ``ts``, adding ``ts`` in stream time as ``watermark_col``.

    A key stays in state until the watermark passes it; later duplicates are dropped as late data.
    Spark shuffles a stream before deduplicating it, so a heavily duplicated row would overload one
    task. To limit this skew, each input task first deduplicates its Arrow batches locally.
    """

    def deduplicate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(batch[key], return_index=True)
            yield batch.take(first_indices)

    timestamped = stream.mapInArrow(deduplicate_batches, stream.schema).withColumn(
        watermark_col, to_stream_time(ts)
    )
    return timestamped.withWatermark(watermark_col, WATERMARK_DELAY).dropDuplicates(
        [key, watermark_col]
    )


def deduplicate_on_time_events(app_log: DataFrame, *columns: str) -> DataFrame:
    """Return the deduplicated on-time events, with a watermarked ``event_time`` column."""
    on_time = app_log.filter(arrived_on_time("event_ts")).select(
        "event_id", "event_ts", *columns
    )
    return deduplicate_stream(on_time, "event_id", "event_ts")
