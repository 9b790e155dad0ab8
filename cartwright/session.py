"""Spark session configuration and helpers for the jobs."""

import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Recording the Python call site of every column expression slows down plan building.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the default settings, overridden by ``settings``.

    Master, memory and shuffle partition count come from ``settings`` or spark-submit.
    """
    options = {**DEFAULT_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=options).getOrCreate()


def child_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Create a session with the SQL config of ``spark`` plus overrides; ``spark`` is unchanged."""
    child = spark.newSession()
    defaults = child.conf.getAll
    inherited = {
        key: value
        for key, value in spark.conf.getAll.items()
        if defaults.get(key) != value and child.conf.isModifiable(key)
    }
    for key, value in {**inherited, **settings}.items():
        child.conf.set(key, value)
    return child


@contextmanager
def temporary_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Apply a SQL setting within a block, unless it is already set on the session.

    The change is visible to other threads, so use this only for settings that cannot affect
    query results.
    """
    if spark.conf.get(key, None) is not None:
        yield
        return
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.unset(key)


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session is in local mode."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(spark: SparkSession, steps: Iterable[Callable]) -> list:
    """Run independent steps concurrently so that straggler tasks don't leave the cluster idle."""
    targets = [inheritable_thread_target(spark)(step) for step in steps]
    with ThreadPoolExecutor() as pool:
        futures = [pool.submit(copy_context().run, target) for target in targets]
        return [future.result() for future in futures]
