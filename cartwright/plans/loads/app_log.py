"""Load the raw event log into a clean events table and a quarantine table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    min_by,
    struct,
    to_date,
    when,
    year,
)

from cartwright.operators.ranking import latest_per_key, top_k
from cartwright.operators.skew import thin_floods
from cartwright.plans.shop import EVENT_NAMES, is_event
from cartwright.session import shuffle_partitions, run_concurrently, temporary_setting
from cartwright.sources.folders import append_new, job_folder
from cartwright.sources.scratch import materialize, release
from cartwright.sources.tables import read_table, table_bytes
from cartwright.sources.versioned import VersionedTable

REPORT_KEY = ["received_date", "outcome"]

# The first event id distinguishes a file that was appended to from a new file with the same name.
LEDGER_KEY = [*REPORT_KEY, "file_name", "first_event_id"]

# Input bytes sorted per task. Rows take about ten times their on-disk size in memory.
LOG_BYTES_PER_TASK = 8 * 2**20

# A task writing to fewer output partitions than this streams its rows; otherwise it sorts first.
MAX_OPEN_FILES = 16
_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"


def event_outcome() -> Column:
    """Return the first matching quarantine reason, or ``loaded`` if the event is valid."""
    return (
        when(col("event_ts").isNull(), "no_time")
        .when(col("event_name").isNull() | ~is_event(*EVENT_NAMES), "bad_name")
        .when(col("user_id").isNull() & col("device_id").isNull(), "no_actor")
        .when(col("event_ts") > col("received_ts"), "from_future")
        .otherwise("loaded")
    )


def load_app_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate the log and append to ``events``, partitioned by event date, or ``quarantine``.

    The input may be the full log or an incremental batch. Events that are already stored are
    skipped, and late-arriving events are appended to their date partition. Returns counts of
    stored, duplicate and late events per received date and outcome. The duplicate count is the
    ``ledger`` row count minus the stored event count, so it stays correct across runs.
    """
    output_dir = job_folder(spark, "load_app_log", output_dir)
    app_log = read_table(spark, data_dir, "app_log")
    destination = when(col("outcome") == "loaded", "events").otherwise("quarantine")

    def append_events(folder: str, partition_by: str) -> DataFrame:
        df = events.filter(col("folder") == folder).drop("folder")
        return append_new(
            df, f"{output_dir}/{folder}", ["event_id", partition_by], partition_by
        )

    with temporary_setting(spark, _OPEN_FILES_SETTING, str(MAX_OPEN_FILES)):
        events = materialize(
            _deduplicate_log(app_log, table_bytes(spark, data_dir, "app_log"))
            .withColumns(
                {"outcome": event_outcome(), "event_date": to_date("event_ts")}
            )
            .withColumn("folder", destination),
            partition_by="folder",
        )
        valid, rejected, file_counts = run_concurrently(
            spark,
            [
                lambda: append_events("events", "event_date"),
                lambda: append_events("quarantine", "outcome"),
                lambda: materialize(_count_rows_per_file(app_log)),
            ],
        )
    stored = valid.unionByName(rejected).withColumn(
        "received_date", to_date("received_ts")
    )
    ledger = VersionedTable(
        spark, f"{output_dir}/ledger", file_counts.schema, year("received_date")
    )
    # An input that contains every stored event is a full load, even if its files were rewritten.
    entries = file_counts
    if ledger.exists and events.count() < stored.count():
        entries = latest_per_key(
            file_counts.union(ledger.read()), LEDGER_KEY, ["n_rows"]
        )
    if not ledger.exists or not entries.exceptAll(ledger.read()).isEmpty():
        ledger.replace(entries)
    release(events, file_counts)

    is_late = col("event_date") < col("received_date")
    n_duplicates = (col("n_rows") - col("n_events")).alias("n_copies")
    return (
        stored.groupBy(*REPORT_KEY)
        .agg(count("*").alias("n_events"), count_if(is_late).alias("n_late"))
        .join(
            ledger.read().groupBy(*REPORT_KEY).agg(F.sum("n_rows").alias("n_rows")),
            REPORT_KEY,
        )
        .select(*REPORT_KEY, "n_events", n_duplicates, "n_late")
    )


def _deduplicate_log(app_log: DataFrame, n_bytes: int) -> DataFrame:
    """Deduplicate by event id, scaling the partition count with ``n_bytes`` to bound task size.

    Spark deduplicates these rows by sorting. Without the explicit repartition, it would also sort
    each full input split before the shuffle, which only pays off for heavily duplicated events.
    """
    n_tasks = max(
        shuffle_partitions(app_log.sparkSession), n_bytes // LOG_BYTES_PER_TASK + 1
    )
    partitioned = thin_floods(app_log, ["event_id"]).repartition(n_tasks, "event_id")
    # Unlike dropDuplicates, top_k keeps each row intact instead of rebuilding it column by column.
    return top_k(partitioned, ["event_id"], ["event_id"], 1, "copy").drop("copy")


def _count_rows_per_file(app_log: DataFrame) -> DataFrame:
    """Count raw rows per file for the ledger, using a scan that prunes the wide columns."""
    path_counts = app_log.groupBy(
        to_date("received_ts").alias("received_date"),
        event_outcome().alias("outcome"),
        "_metadata.file_name",
        "_metadata.file_path",
    ).agg(
        F.min("_metadata.row_index").alias("row_index"),
        min_by("event_id", "_metadata.row_index").alias("event_id"),
        count("*").alias("n_rows"),
    )
    # Ordering by a struct forces a sort, so merge files with the same name only after counting.
    return path_counts.groupBy(*REPORT_KEY, "file_name").agg(
        min_by("event_id", struct("row_index", "event_id")).alias("first_event_id"),
        F.sum("n_rows").alias("n_rows"),
    )
