"""Backfilling a streaming job from stored tables."""

import math
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id
from pyspark.sql.streaming import DataStreamWriter

from cartwright.functions.times import instant
from cartwright.sources import files
from cartwright.sources.tables import read_table, table_bytes, table_path
from cartwright.streaming.feeds import (
    BATCH_BYTES_SETTING,
    DEFAULT_BATCH_BYTES,
    streaming_session,
)

StreamJob = Callable[[SparkSession, str, str], list[DataStreamWriter]]

MIN_DELIVERIES = 2
BYTES_PER_STATE_PARTITION = 128 * 2**20


def run_available_now(writers: list[DataStreamWriter]) -> None:
    """Resume streaming queries from their checkpoints, process all available data, then stop."""
    queries = []
    try:
        for writer in writers:
            queries.append(writer.trigger(availableNow=True).start())
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def replay(
    spark: SparkSession,
    job: StreamJob,
    feeds: dict[str, list[str]],
    data_dir: str,
    output_dir: str,
    deliveries: int = MIN_DELIVERIES,
    max_batch_bytes: int = DEFAULT_BATCH_BYTES,
) -> None:
    """Replay unprocessed rows of stored tables through a streaming job in ``received_ts`` order.

    ``feeds`` maps table names to the columns the job needs. A stored table's files are unordered,
    and a watermark would drop out-of-order rows, so new rows are first written to ``inbox`` as
    evenly sized files in arrival order. The job is started once and processes them as a normal
    backlog, in about ``deliveries`` batches, or more if ``max_batch_bytes`` requires it.
    """
    total_bytes = sum(table_bytes(spark, data_dir, name) for name in feeds)
    deliveries = max(deliveries, math.ceil(total_bytes / max_batch_bytes))
    partitions = math.ceil(total_bytes / deliveries / BYTES_PER_STATE_PARTITION)
    partitions = max(partitions, spark.sparkContext.defaultParallelism)
    session = streaming_session(spark, partitions, max_batch_bytes)

    inbox = f"{output_dir}/inbox"
    for name, columns in feeds.items():
        table = read_table(spark, data_dir, name).select(*columns)
        if sizes := _land_new_rows(
            table, table_path(inbox, name), deliveries * partitions
        ):
            # Set a limit per feed so that feeds of different sizes advance at the same pace.
            files_per_batch = math.ceil(len(sizes) / deliveries)
            largest_batch_bytes = max(
                sum(sizes[i : i + files_per_batch])
                for i in range(0, len(sizes), files_per_batch)
            )
            session.conf.set(
                f"{BATCH_BYTES_SETTING}.{name}",
                min(largest_batch_bytes, max_batch_bytes),
            )
    run_available_now(job(session, inbox, output_dir))


def _land_new_rows(table: DataFrame, landing_folder: str, n_files: int) -> list[int]:
    """Atomically add new rows to a landing folder and return the file sizes in arrival order.

    The new subfolder is named after its latest ``received_ts``, which serves as the high-water
    mark for the next call.
    """
    spark = table.sparkSession
    received_ts = col("received_ts")
    files.make_folder(spark, landing_folder)
    if landed_folders := files.list_names(spark, landing_folder):
        table = table.filter(
            received_ts > instant(landed_folders[-1].replace("_", ":"))
        )
    (latest_ts,) = table.agg(F.max(received_ts)).first()
    if latest_ts is None:
        return []

    # Use position as a tiebreaker so that even a heavily duplicated row is partitioned evenly.
    numbered = table.withColumn("position", monotonically_increasing_id())
    staging_dir = f"{landing_folder}-staged-{uuid.uuid4().hex}"
    range_partitioned = numbered.repartitionByRange(n_files, received_ts, "position")
    range_partitioned.drop("position").write.parquet(staging_dir)
    sizes = files.set_mtimes_in_part_order(spark, staging_dir)
    files.move(
        spark,
        staging_dir,
        f"{landing_folder}/{latest_ts.isoformat().replace(':', '_')}",
    )
    return sizes
