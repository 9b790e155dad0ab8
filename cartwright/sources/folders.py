"""Plain partitioned Parquet directories that any Spark job can read without this library."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from cartwright.session import temporary_setting
from cartwright.sources import files
from cartwright.sources.scratch import scratch_folder

_MIN_TASK_SIZE_SETTING = "spark.sql.adaptive.coalescePartitions.minPartitionSize"


def job_folder(spark: SparkSession, job_name: str, output_dir: str | None) -> str:
    """Return a job's output directory: ``output_dir``, or a new path in shared scratch space.

    A job may only overwrite its own output. An empty directory is claimed with a marker file,
    and a non-empty directory without that marker is rejected.
    """
    if output_dir is None:
        return scratch_folder(spark, job_name)
    marker_path = f"{output_dir}/_output_of_{job_name}"
    if not files.exists(spark, marker_path):
        if files.list_names(spark, output_dir):
            raise FileExistsError(
                f"{output_dir} is neither empty nor the output of {job_name}"
            )
        files.publish_text(spark, marker_path, "")
    return output_dir


def read_folder(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet directory with ``schema``, returning an empty DataFrame if it is missing."""
    paths = [path] if files.exists(spark, path) else []
    return spark.read.schema(schema).parquet(*paths).select(*schema.names)


def write_partitioned(df: DataFrame, path: str, *partition_by: str, **options) -> None:
    """Rebalance and write ``df``: small partitions get one file, large ones are split across tasks.

    ``options`` are passed to ``DataFrameWriter.save``. The format defaults to Parquet.
    """
    writer = (
        df.hint("rebalance", *partition_by)
        .write.format("parquet")
        .partitionBy(*partition_by)
    )
    # File creation has a fixed overhead, so even tiny writes benefit from running in parallel.
    with temporary_setting(df.sparkSession, _MIN_TASK_SIZE_SETTING, "1k"):
        writer.save(path, **options)


def replace_folder(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Overwrite a job's entire output directory with ``df`` and return the stored rows."""
    if partition_by:
        options = {"mode": "overwrite", "partitionOverwriteMode": "static"}
        write_partitioned(df, path, *partition_by, **options)
    else:
        df.write.parquet(path, mode="overwrite")
    return read_folder(df.sparkSession, path, df.schema)


def replace_partitions(df: DataFrame, path: str, *partition_by: str) -> None:
    """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
    write_partitioned(
        df, path, *partition_by, mode="overwrite", partitionOverwriteMode="dynamic"
    )


def append_new(
    df: DataFrame, path: str, key_columns: list[str], partition_by: str
) -> DataFrame:
    """Append the rows whose key is not already stored, and return all stored rows.

    Keys must be unique in ``df``. The write is idempotent: retrying a completed or interrupted
    call creates no duplicates. If the partition column is part of the key, the scan for existing
    keys is pruned to the partition range of ``df``.

    Each call writes its own ``load_id`` sub-partition. A plain append would share its staging
    directory with earlier calls, and could commit files left behind by a killed write.
    """
    spark, schema = df.sparkSession, df.schema
    if files.list_names(spark, path):
        existing_df = read_folder(spark, path, schema)
        if partition_by in key_columns:
            lower_bound, upper_bound = df.agg(
                F.min(partition_by), F.max(partition_by)
            ).first()
            existing_df = existing_df.filter(
                col(partition_by).between(lower_bound, upper_bound)
            )
        df = df.join(existing_df.select(*key_columns), key_columns, "left_anti")
    load_df = df.withColumn("load_id", lit(f"load-{uuid.uuid4().hex}"))
    replace_partitions(load_df, path, partition_by, "load_id")
    return read_folder(spark, path, schema)
