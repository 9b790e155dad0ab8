"""Stream-stream join of new orders and payment messages.

All messages for an order are shuffled to the same join task, so a retry storm would skew the join.
When an input task sees a *burst* of messages for one order within one clock hour, it emits only
the first and last, along with the burst's row range in the source file. The payment window is also
one hour long, so if it contains any message of the burst, it contains one of these two endpoints.
Once an endpoint matches, the burst is re-read from the file with the same parallelism as the
original read. Landed files must therefore be retained as long as a message can wait for its order.
"""

from collections.abc import Iterable, Iterator
from datetime import timedelta
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, floor, isnotnull, lit, struct, when
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from cartwright.functions.times import seconds_between, time_bucket
from cartwright.operators.joins import lookup
from cartwright.sources.folders import job_folder, read_folder, replace_folder
from cartwright.sources.tables import SCHEMAS
from cartwright.streaming.feeds import (
    DEFAULT_BATCH_BYTES,
    WATERMARK_DELAY,
    arrived_on_time,
    read_feed,
    to_stream_time,
    deduplicate_stream,
)
from cartwright.streaming.replay import MIN_DELIVERIES, replay
from cartwright.streaming.sinks import write_foreach_batch, read_state

FEEDS = {
    "order_feed": ["order_id", "revision", "ordered_ts", "received_ts"],
    "payment_inbox": ["message_id", "order_id", "received_ts"],
}
MATCHES_SCHEMA = (
    "order_id BIGINT, message_id BIGINT, ordered_ts TIMESTAMP_NTZ, wait_seconds DOUBLE"
)

PAYMENT_WINDOW = timedelta(hours=1)

# Minimum number of messages within one block of a file's rows that counts as a burst.
MIN_BURST_MESSAGES = 8
ROWS_PER_BLOCK = 10_000

_BURST_KEYS = ["file", "block", "order_id", "hour"]


def payment_match_writers(
    spark: SparkSession, feed_dir: str, output_dir: str
) -> list[DataStreamWriter]:
    """Build the writer that appends join results to ``matches``.

    Matches are emitted immediately; unmatched orders once no matching message can still arrive.
    """
    new_orders = read_feed(spark, feed_dir, "order_feed").where(
        (col("revision") == 1) & arrived_on_time("ordered_ts")
    )
    orders = deduplicate_stream(
        new_orders.select("order_id", "ordered_ts"),
        "order_id",
        "ordered_ts",
        "ordered_at",
    )
    messages = (
        _collapse_bursts(
            _with_file_position(read_feed(spark, feed_dir, "payment_inbox"))
        )
        .select(
            "message_id",
            "received_ts",
            col("order_id").alias("paid_order_id"),
            when(isnotnull("rows"), struct("file", "block", "hour", "rows")).alias(
                "burst"
            ),
            to_stream_time("received_ts").alias("received_at"),
        )
        .withWatermark("received_at", WATERMARK_DELAY)
    )
    is_in_window = _in_payment_window("ordered_at", "received_at")
    join_condition = (col("order_id") == col("paid_order_id")) & is_in_window

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        wait_seconds = seconds_between("ordered_ts", "received_ts").cast("double")
        rows = (
            _expand_bursts(batch)
            .withColumn("wait_seconds", wait_seconds)
            .drop("received_ts")
        )
        replace_folder(rows, f"{output_dir}/matches/batch_id={batch_id}")

    return [
        write_foreach_batch(
            orders.join(messages, join_condition, "left"),
            output_dir,
            "matches",
            write_batch,
        )
    ]


def stream_order_payment_match(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    deliveries: int = MIN_DELIVERIES,
    max_batch_bytes: int = DEFAULT_BATCH_BYTES,
) -> DataFrame:
    """Join each new order to the payment messages received within an hour of it.

    Either side may arrive first. An unmatched order yields one row with null payment columns.
    Unmatched orders still held in the join state are copied to ``waiting_orders``.
    """
    output_dir = job_folder(spark, "stream_order_payment_match", output_dir)
    replay(
        spark,
        payment_match_writers,
        FEEDS,
        data_dir,
        output_dir,
        deliveries,
        max_batch_bytes,
    )

    emitted = read_folder(
        spark, f"{output_dir}/matches", StructType.fromDDL(MATCHES_SCHEMA)
    )
    state = read_state(spark, output_dir, "matches", joinSide="left")
    if state is None:
        return emitted
    buffered_orders = state.select("value.order_id", "value.ordered_ts")
    pending = buffered_orders.join(
        emitted.select("order_id").distinct(), "order_id", "left_anti"
    )
    stored_pending = replace_folder(pending, f"{output_dir}/waiting_orders")
    return emitted.unionByName(stored_pending, allowMissingColumns=True)


def _in_payment_window(ordered_col: str, received_col: str) -> Column:
    return col(received_col).between(
        col(ordered_col), col(ordered_col) + lit(PAYMENT_WINDOW)
    )


def _with_file_position(payment_inbox: DataFrame) -> DataFrame:
    """Add file position and hour columns, dropping messages without an order id or arrival time."""
    return payment_inbox.select(
        *FEEDS["payment_inbox"],
        col("_metadata.file_path").alias("file"),
        col("_metadata.row_index").alias("row"),
        floor(col("_metadata.row_index") / ROWS_PER_BLOCK).alias("block"),
        time_bucket("received_ts", PAYMENT_WINDOW).alias("hour"),
    ).dropna(subset=["order_id", "received_ts"])


def _collapse_bursts(messages: DataFrame) -> DataFrame:
    """Reduce each burst to its two endpoints, recording its row range in the file as ``rows``."""

    def collapse_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.sort_by("received_ts")
            grouped_rows = (
                batch.select([*_BURST_KEYS, "row"])
                .to_pandas()
                .groupby(_BURST_KEYS, sort=False)["row"]
            )
            position = grouped_rows.cumcount()
            group_size = grouped_rows.transform("size")
            bounds = [pa.array(grouped_rows.transform(agg)) for agg in ("min", "max")]
            is_non_burst = pa.array(group_size < MIN_BURST_MESSAGES)
            row_ranges = pa.StructArray.from_arrays(
                bounds, ["first", "last"], mask=is_non_burst
            )
            is_endpoint = pa.array((position == 0) | (position == group_size - 1))
            yield batch.append_column("rows", row_ranges).filter(
                pc.or_(is_non_burst, is_endpoint)
            )

    row_range_schema = StructType.fromDDL("rows STRUCT<first: BIGINT, last: BIGINT>")
    return messages.mapInArrow(
        collapse_batches, StructType([*messages.schema, *row_range_schema])
    )


def _expand_bursts(matches: DataFrame) -> DataFrame:
    """Replace matched burst endpoints with all of the burst's messages in the payment window."""
    columns = ["order_id", "message_id", "ordered_ts", "received_ts"]
    non_burst_rows = matches.where("burst IS NULL").select(columns)
    endpoints = matches.where("burst IS NOT NULL")
    bursts = endpoints.select("order_id", "ordered_ts", "burst.*").distinct()
    files = [unquote(file) for (file,) in bursts.select("file").distinct().collect()]
    if not files:
        return non_burst_rows
    messages = _with_file_position(
        matches.sparkSession.read.schema(SCHEMAS["payment_inbox"]).parquet(*files)
    )
    return non_burst_rows.union(
        lookup(messages, bursts, _BURST_KEYS, "inner")
        .where(col("row").between(col("rows.first"), col("rows.last")))
        .where(_in_payment_window("ordered_ts", "received_ts"))
        .select(columns)
    )
