"""Streaming sinks with exactly-once semantics, including across restarts."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from cartwright.sources import files
from cartwright.sources.versioned import VersionedTable


def checkpoint_path(output_dir: str, name: str) -> str:
    """Return the checkpoint location of the query that writes the output ``name``."""
    return f"{output_dir}/checkpoints/{name}"


def append_to_parquet(
    stream: DataFrame, output_dir: str, name: str
) -> DataStreamWriter:
    """Append final rows to a Parquet file sink, whose metadata log hides uncommitted batches."""
    return stream.writeStream.format("parquet").options(
        path=f"{output_dir}/{name}",
        checkpointLocation=checkpoint_path(output_dir, name),
    )


def write_foreach_batch(
    stream: DataFrame,
    output_dir: str,
    name: str,
    commit: Callable[[DataFrame, int], None],
    output_mode: str = "append",
) -> DataStreamWriter:
    """Build a writer that calls ``commit`` with each micro-batch and its id.

    ``commit`` must be idempotent, as the last batch may be retried. The batch is cached because
    reading it twice would run the stream's stateful operators twice.
    """

    def commit_cached(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            # Spark requires every batch to be fully consumed, even if it was already committed.
            batch.count()
            commit(batch, batch_id)
        finally:
            batch.unpersist()

    writer = stream.writeStream.outputMode(output_mode).foreachBatch(commit_cached)
    return writer.option("checkpointLocation", checkpoint_path(output_dir, name))


def upsert_by_key(table: VersionedTable, updates: DataFrame, key: Column) -> None:
    """Upsert ``updates`` into ``table``, matching on ``key``, a struct whose fields may be null."""
    affected_partitions = table.parts_of(updates)
    new_keys = updates.select(key.alias("new_key"))
    unchanged = table.read(affected_partitions).join(
        new_keys, key == col("new_key"), "left_anti"
    )
    table.commit(unchanged.unionByName(updates), affected_partitions)


def read_state(
    spark: SparkSession, output_dir: str, name: str, **options
) -> DataFrame | None:
    """Read the ``value`` column from the state store of a query's last stateful operator.

    Return None if no batch has been committed yet.
    """
    checkpoint = checkpoint_path(output_dir, name)
    if not files.list_names(spark, f"{checkpoint}/commits"):
        return None
    return spark.read.load(checkpoint, "statestore", **options).select("value")
