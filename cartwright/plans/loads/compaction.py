"""Weekly compaction of an event table that daily deliveries fragment into small files.

The table's progress metadata stores file statistics: ``delivered`` has the row and file counts per
week and arrival date, and ``compacted`` has each week's statistics after compaction. If the source
is an unversioned Parquet folder, ``adopted`` has a checksum of each week's source files.
"""

import math
from collections import Counter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    bool_and,
    coalesce,
    col,
    concat_ws,
    count,
    lit,
    map_from_arrays,
    octet_length,
    pmod,
    struct,
    to_date,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from cartwright.functions.times import week_start
from cartwright.operators.checks import DataQualityError
from cartwright.operators.skew import thin_floods
from cartwright.session import child_session
from cartwright.sources.files import exists
from cartwright.sources.folders import job_folder, write_partitioned
from cartwright.sources.tables import SCHEMAS, read_table
from cartwright.sources.versioned import VersionedTable

# A week has one file, plus at most one more per this many bytes. No file exceeds 8 times this size.
MIN_FILE_BYTES = 64 * 2**20
WEEKS_PER_COMMIT = 52

# Subfolder for an unversioned folder's compacted table. Readers of the parent folder ignore it.
COMPACTED_FOLDER = "_compacted"

REPORT_SCHEMA = """
    event_week STRING, n_deliveries BIGINT, rows_before BIGINT, rows_after BIGINT,
    text_bytes BIGINT, files_before BIGINT, files_after BIGINT, bytes_after BIGINT"""

# DuckDB query for the report columns that do not depend on the file layout.
WEEKLY_EVENTS_SQL = """
SELECT date_trunc('week', event_ts)::DATE AS event_week,
       count(DISTINCT received_ts::DATE) AS n_deliveries,
       sum(n_rows)::BIGINT AS rows_before, count(*) AS rows_after,
       sum(coalesce(strlen(url), 0) + coalesce(strlen(props), 0))::BIGINT AS text_bytes
FROM (SELECT *, count(*) AS n_rows FROM app_log GROUP BY ALL)
GROUP BY ALL
"""

_AIMED_MULTIPLE, _LARGEST_MULTIPLE = 3, 8

# Only Spark's DataSource V2 Parquet reader can compute counts from file footers.
_AGGREGATE_PUSHDOWN_SETTINGS = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
}


class _UnversionedFiles(NamedTuple):
    """The events in an unversioned folder, with each week's size in bytes and file checksum."""

    events: DataFrame
    n_bytes: dict[str, float]
    checksums: dict[str, int]


def compact_event_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the log into ``events`` as delivered, compact it, and return a per-week report.

    Events without a timestamp are reported under a null week. A rerun loads only the deliveries
    that are new or have grown, and rewrites only the affected weeks.
    """
    table = event_table(
        spark, f"{job_folder(spark, 'compact_event_table', output_dir)}/events"
    )
    store_deliveries(table, read_table(spark, data_dir, "app_log"))
    _compact(table, MIN_FILE_BYTES)

    def build_report_row(week: str, stats: dict[str, int]) -> tuple:
        deliveries = _get_progress(table)["delivered"][week].values()
        n_rows, n_files = map(sum, zip(*deliveries))
        sizes = stats["text_bytes"], n_files, stats["n_files"], stats["n_bytes"]
        return week, len(deliveries), n_rows, stats["n_rows"], *sizes

    report_rows = [
        build_report_row(*item) for item in _get_progress(table)["compacted"].items()
    ]
    report = spark.createDataFrame(report_rows, REPORT_SCHEMA)
    return report.withColumn("event_week", col("event_week").try_cast("date"))


def event_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the table of full event records at ``path``, partitioned by week."""
    return VersionedTable(spark, path, SCHEMAS["app_log"], _week_partition())


def store_deliveries(table: VersionedTable, app_log: DataFrame) -> None:
    """Append the log's rows, including duplicates, partitioned by week and arrival date.

    ``app_log`` must contain complete days. A day that has grown is appended again, and compaction
    removes the resulting duplicates.
    """
    progress = _get_progress(table)
    delivered = {week: dict(days) for week, days in progress["delivered"].items()}
    partition_cols = {
        "part": _week_partition(),
        "day": to_date("received_ts").cast("string"),
    }
    incoming = app_log.withColumns(partition_cols)
    is_new = col("day").isNotNull()
    # Every delivery is new when the table is empty, so skip counting the log in that case.
    if delivered:
        changed_keys = [
            f"{week} {day}"
            for week, day, n_rows in incoming.groupBy(*partition_cols).count().collect()
            if day not in delivered.get(week, {}) or delivered[week][day][0] != n_rows
        ]
        if not changed_keys:
            return
        is_new = concat_ws(" ", *partition_cols).isin(changed_keys)
    draft = table.new_draft()
    write_partitioned(incoming.filter(is_new), draft, *partition_cols)
    if delivery_stats := _collect_delivery_stats(app_log.sparkSession, draft):
        for week, day, *counts in delivery_stats:
            delivered.setdefault(week, {})[day] = counts
        table.publish(draft, progress=progress | {"delivered": delivered})


def compact_events(
    spark: SparkSession, path: str, min_file_bytes: int = MIN_FILE_BYTES
) -> list[str]:
    """Compact the weeks at ``path`` that have new files, and return those weeks.

    ``path`` is an ``event_table`` or a folder of Parquet files with the log's schema, in any
    layout. For such a folder, the output is the table in its ``COMPACTED_FOLDER``, and more files
    may arrive between runs. Raises an error if ``path`` is neither.

    Events are deduplicated but otherwise unchanged. The new files are read back and atomically
    replace the old ones only if they contain the same events, so an interruption never loses data.
    A run deletes only superseded files that it wrote itself; ``superseded_folders`` and
    ``list_compacted_source_files`` list the others.
    """
    table = event_table(spark, path)
    if table.exists:
        return _compact(table, min_file_bytes)
    events = _read_unversioned(spark, path)
    week_stats = (
        _file_week_stats(events)
        .groupBy("part")
        .agg(F.sum("n_bytes"), bit_xor("stamp"))
        .collect()
    )
    source = _UnversionedFiles(
        events, *({row[0]: row[i] for row in week_stats} for i in (1, 2))
    )
    return _compact(
        event_table(spark, f"{path}/{COMPACTED_FOLDER}"), min_file_bytes, source
    )


def list_compacted_source_files(spark: SparkSession, path: str) -> DataFrame:
    """Return the ``file_path`` of each unversioned file that is compacted and safe to delete."""
    saved_checksums = _get_progress(event_table(spark, f"{path}/{COMPACTED_FOLDER}"))[
        "adopted"
    ]
    file_stats = _file_week_stats(_read_unversioned(spark, path))
    checksums = file_stats.groupBy("part").agg(bit_xor("stamp")).collect()
    is_compacted = col("part").isin(
        [week for week, checksum in checksums if saved_checksums.get(week) == checksum]
    )
    files = file_stats.groupBy("file_path").agg(bool_and(is_compacted).alias("is_done"))
    return files.filter("is_done").select("file_path")


def _read_unversioned(spark: SparkSession, path: str) -> DataFrame:
    schema = StructType.fromDDL(SCHEMAS["app_log"])
    folders = [path] if exists(spark, path) else []
    if (
        not spark.read.schema(schema)
        .parquet(*folders, recursiveFileLookup=True)
        .inputFiles()
    ):
        raise FileNotFoundError(f"there are no events to compact at {path}")
    events = spark.read.parquet(path, recursiveFileLookup=True, mergeSchema=True)
    if dict(events.dtypes) != {
        field.name: field.dataType.simpleString() for field in schema
    }:
        raise DataQualityError(
            f"the files at {path} have other columns: {events.dtypes}"
        )
    return events


def _file_week_stats(events: DataFrame) -> DataFrame:
    """Return the prorated bytes per file and week, with a file version hash in ``stamp``."""
    metadata_cols = ["file_path", "file_size", "file_modification_time"]
    row_fraction = col("count") / F.sum("count").over(Window.partitionBy("file_path"))
    return (
        events.groupBy(
            _week_partition(), *(f"_metadata.{name}" for name in metadata_cols)
        )
        .count()
        .withColumns(
            {
                "n_bytes": row_fraction * col("file_size"),
                "stamp": xxhash64(*metadata_cols),
            }
        )
    )


def _compact(
    table: VersionedTable, min_file_bytes: int, source: _UnversionedFiles | None = None
) -> list[str]:
    def is_within_file_limits(week: str) -> bool:
        stats = _get_progress(table)["compacted"][week]
        is_file_count_ok = stats["n_files"] <= 1 + stats["n_bytes"] // min_file_bytes
        return (
            is_file_count_ok and stats["largest"] <= _LARGEST_MULTIPLE * min_file_bytes
        )

    compacted = _get_progress(table)["compacted"]
    saved_checksums = _get_progress(table)["adopted"]
    if source:
        pending = sorted(
            week
            for week, checksum in source.checksums.items()
            if saved_checksums.get(week) != checksum
        )
    else:
        pending = sorted(
            week
            for week, folders in table.parts.items()
            if week not in compacted or folders[1:]
        )
    for offset in range(0, len(pending), WEEKS_PER_COMMIT):
        weeks = pending[offset : offset + WEEKS_PER_COMMIT]
        _rewrite_weeks(table, weeks, _AIMED_MULTIPLE * min_file_bytes, source)
        # Small files can give a poor estimate of the compacted size, so retry with the actual size.
        if weeks_to_resize := [
            week for week in weeks if not is_within_file_limits(week)
        ]:
            _rewrite_weeks(table, weeks_to_resize, _AIMED_MULTIPLE * min_file_bytes)
    return pending


def _rewrite_weeks(
    table: VersionedTable,
    weeks: list[str],
    target_file_bytes: int,
    source: _UnversionedFiles | None = None,
) -> None:
    """Shard each week's events into files by id, deduplicating them in the same shuffle."""
    existing = table.read(weeks)
    progress = _get_progress(table)
    n_bytes = {week: table.size_in_bytes(week) for week in weeks if week in table.parts}
    if source:
        existing = existing.unionByName(
            source.events.filter(_week_partition().isin(weeks))
        )
        n_bytes = {week: n_bytes.get(week, 0) + source.n_bytes[week] for week in weeks}
        progress["adopted"] = progress["adopted"] | {
            week: source.checksums[week] for week in weeks
        }
    n_files = {week: math.ceil(n_bytes[week] / target_file_bytes) for week in weeks}
    shards_by_week = map_from_arrays(lit(list(n_files)), lit(list(n_files.values())))
    partition_cols = {
        "part": _week_partition(),
        "shard": pmod(xxhash64("event_id"), shards_by_week[_week_partition()]),
    }
    events = (
        thin_floods(existing, ["event_id"])
        .withColumns(partition_cols)
        .repartition(*partition_cols)
    )
    draft = table.new_draft()
    events.dropDuplicates([*partition_cols, "event_id"]).write.parquet(
        draft, partitionBy=list(partition_cols)
    )

    written_stats = _collect_week_stats(table.read_draft(draft))
    distinct = existing.select(
        _week_partition(), "event_id", _row_hash(existing).alias("hash")
    ).distinct()
    expected = distinct.groupBy("part").agg(count("*"), bit_xor("hash")).collect()
    actual = {
        (week, stats["n_rows"], stats["checksum"])
        for week, stats in written_stats.items()
    }
    if mismatched := sorted({week for week, *_ in actual ^ set(map(tuple, expected))}):
        raise DataQualityError(
            f"the compacted files hold other events in the weeks {mismatched}"
        )

    table.publish(
        draft, weeks, progress | {"compacted": progress["compacted"] | written_stats}
    )
    table.discard_superseded()


def _collect_delivery_stats(
    spark: SparkSession, draft: str
) -> list[tuple[str, str, int, int]]:
    """Return a draft's row and file counts per week and arrival date, reading only metadata."""
    reader = child_session(spark, _AGGREGATE_PUSHDOWN_SETTINGS).read
    stored = reader.schema(f"{SCHEMAS['app_log']}, part STRING, day STRING").parquet(
        draft
    )
    n_files = Counter(tuple(file.split("/")[-3:-1]) for file in stored.inputFiles())
    return [
        (week, day, n_rows, n_files[f"part={week}", f"day={day}"])
        for week, day, n_rows in stored.groupBy("part", "day").count().collect()
    ]


def _collect_week_stats(events: DataFrame) -> dict[str, dict[str, int]]:
    """Return each week's input file count, file sizes and row control totals."""
    text_bytes = sum(
        zeroifnull(octet_length(name)).cast("long") for name in ("url", "props")
    )
    per_file = events.groupBy(
        _week_partition(), "_metadata.file_path", "_metadata.file_size"
    ).agg(
        count("*").alias("n_rows"),
        bit_xor(_row_hash(events)).alias("checksum"),
        F.sum(text_bytes).alias("text_bytes"),
    )
    stats = struct(
        count("*").alias("n_files"),
        F.sum("file_size").alias("n_bytes"),
        F.max("file_size").alias("largest"),
        F.sum("n_rows").alias("n_rows"),
        bit_xor("checksum").alias("checksum"),
        F.sum("text_bytes").alias("text_bytes"),
    )
    return {
        week: row.asDict()
        for week, row in per_file.groupBy("part").agg(stats).collect()
    }


def _week_partition() -> Column:
    return coalesce(week_start("event_ts").cast("string"), lit("undated")).alias("part")


def _row_hash(events: DataFrame) -> Column:
    return xxhash64(*events.columns)


def _get_progress(table: VersionedTable) -> dict[str, dict]:
    return {"delivered": {}, "compacted": {}, "adopted": {}} | (table.progress or {})
