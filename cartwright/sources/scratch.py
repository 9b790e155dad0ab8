"""Working folders in the shared storage that the cluster names in ``spark.checkpoint.dir``.

A cluster must have that setting. In local mode the folder named by the environment variable
``CARTWRIGHT_SCRATCH_DIR`` stands in for it, or else the session's warehouse.
"""

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from cartwright.session import is_local_mode, temporary_setting
from cartwright.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SCRATCH_DIR_ENV_VAR = "CARTWRIGHT_SCRATCH_DIR"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# The paths that `materialize` has written in this process, and the DataFrames it returned for them.
_materialized_paths: set[str] = set()
_path_by_dataframe: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_current_job_paths: ContextVar[list[str]] = ContextVar("intermediates")


def _shared_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root.rstrip("/")
    if not is_local_mode(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    return os.environ.get(SCRATCH_DIR_ENV_VAR) or spark.conf.get(
        "spark.sql.warehouse.dir"
    )


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path. An application's paths share a parent so they can expire together."""
    app_id = spark.sparkContext.applicationId
    return f"{_shared_root(spark)}/cartwright-{app_id}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` to shared storage and return a DataFrame that reads it back.

    This truncates the lineage and survives executor loss, so upstream shuffle files are freed
    immediately. Parquet also allows column pruning downstream and gives the planner an accurate
    size for choosing join strategies.
    """
    spark = df.sparkSession
    path = scratch_folder(spark, "step")
    _current_job_paths.get([]).append(path)
    with temporary_setting(spark, SHUFFLE_CLEANUP_SETTING, "true"):
        df.write.parquet(path, mode="errorifexists", partitionBy=partition_by)
    materialized_df = spark.read.schema(df.schema).parquet(path)
    _materialized_paths.add(path)
    _path_by_dataframe[materialized_df] = path
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete the files backing ``materialize`` results, which must not be read again."""
    for df in dfs:
        _remove(df.sparkSession, _path_by_dataframe.pop(df))


@contextmanager
def own_intermediates(spark: SparkSession) -> Iterator[None]:
    """Delete the data materialized within the block on exit, even if the block raises.

    Jobs in other threads are unaffected. Write or collect any results before leaving the block.
    """
    paths: list[str] = []
    token = _current_job_paths.set(paths)
    try:
        yield
    finally:
        _current_job_paths.reset(token)
        for path in paths:
            _remove(spark, path)


def discard_materialized(spark: SparkSession) -> None:
    """Delete all data materialized in this process. Call only when no result depends on it."""
    for path in list(_materialized_paths):
        _remove(spark, path)


def _remove(spark: SparkSession, path: str) -> None:
    files.remove(spark, path)
    _materialized_paths.discard(path)
