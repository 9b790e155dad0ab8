"""Data drift monitoring for the event log, using its first weeks as the baseline."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    count,
    explode,
    lit,
    ln,
    sort_array,
    when,
)

from cartwright.functions.columns import sum_or_zero
from cartwright.functions.times import instant, week_start
from cartwright.operators.ranking import quantile_position, exact_quantiles
from cartwright.plans.shop import deduplicate_events
from cartwright.sources.folders import job_folder, read_folder, replace_partitions
from cartwright.sources.scratch import materialize, own_intermediates
from cartwright.sources.tables import read_table
from cartwright.sources.versioned import VersionedTable

BASELINE_LENGTH = timedelta(weeks=4)
FIELDS = ("event_name", "platform", "app_version", "load_ms")

# Additive smoothing for current and baseline bin counts, to avoid log(0) on empty bins.
SMOOTHING = 0.5

BASELINE_SCHEMA = "field_name STRING, bin STRING, n_baseline BIGINT"


def monitor_field_drift(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    baseline_dir: str | None = None,
) -> DataFrame:
    """Report each field's weekly distribution drift against a stored baseline.

    ``psi`` is the population stability index, and ``n_unseen`` counts events in bins missing from
    the baseline. Each distinct value is a bin, including null, except that load times are binned
    by the baseline's deciles. Events are deduplicated and assigned to their arrival week.

    The first run stores the log's first four weeks as the baseline, in ``baseline_dir`` or by
    default in the output directory. Later runs only need complete data for the weeks being
    reported. Those weeks' partitions are overwritten in ``drift``, and the full table is returned.
    """
    output_dir = job_folder(spark, "monitor_field_drift", output_dir)
    baseline_dir = job_folder(
        spark, "drift_baseline", baseline_dir or f"{output_dir}/baseline"
    )
    baseline = VersionedTable(spark, baseline_dir, BASELINE_SCHEMA, col("field_name"))
    app_log = read_table(spark, data_dir, "app_log")
    (weeks,) = app_log.agg(sort_array(collect_set(week_start("received_ts")))).first()

    with own_intermediates(spark):
        if weeks and _baseline_needs_refresh(baseline, weeks[0]):
            _store_baseline(baseline, app_log, weeks)
        metadata = baseline.progress or {"end": str(date.max), "deciles": []}
        counts = _value_counts(
            app_log.filter(col("received_ts") >= instant(metadata["end"]))
        )
        report_weeks = [
            week for week in weeks if week >= date.fromisoformat(metadata["end"])
        ]
        report = _compare_to_baseline(
            _bin_load_times(counts, metadata["deciles"]), baseline.read(), report_weeks
        )
        replace_partitions(report, f"{output_dir}/drift", "week_start")
    return read_folder(spark, f"{output_dir}/drift", report.schema)


def _baseline_needs_refresh(baseline: VersionedTable, first_week: date) -> bool:
    """Return whether the baseline is missing, or is incomplete with its weeks still in the log."""
    if not baseline.exists:
        return True
    metadata = baseline.progress
    return not metadata["is_complete"] and metadata["end"] == str(
        first_week + BASELINE_LENGTH
    )


def _store_baseline(
    baseline: VersionedTable, app_log: DataFrame, weeks: list[date]
) -> None:
    end_date = weeks[0] + BASELINE_LENGTH
    baseline_log = app_log.filter(col("received_ts") < instant(end_date))
    load_times = deduplicate_events(baseline_log, "load_ms").withColumn(
        "field_name", lit("load_ms")
    )
    positions = {f"decile_{k}": quantile_position(k, 10) for k in range(1, 10)}
    decile_row = (
        exact_quantiles(load_times, ["field_name"], "load_ms", **positions)
        .select(*positions)
        .first()
    )
    deciles = list(decile_row or [])

    bins = _bin_load_times(_value_counts(baseline_log), deciles).groupBy(
        "field_name", "bin"
    )
    metadata = {
        "end": str(end_date),
        "is_complete": weeks[-1] >= end_date,
        "deciles": deciles,
    }
    baseline.replace(bins.agg(F.sum("n").alias("n_baseline")), metadata)


def _value_counts(app_log: DataFrame) -> DataFrame:
    week = week_start("received_ts").alias("week_start")
    events = deduplicate_events(app_log, week, "event_name", "context.*", "load_ms")
    return (
        events.withColumn("load_ms", col("load_ms").cast("string"))
        .unpivot("week_start", FIELDS, "field_name", "bin")
        .groupBy("week_start", "field_name", "bin")
        .agg(count("*").alias("n"))
    )


def _bin_load_times(counts: DataFrame, deciles: list[int]) -> DataFrame:
    """Replace each load time with its bin index: the number of decile boundaries below it."""
    value = col("bin")
    bin_index = sum(
        ((value.try_cast("int") > decile).cast("int") for decile in deciles), lit(0)
    )
    is_load_time = (col("field_name") == "load_ms") & value.isNotNull()
    return counts.withColumn(
        "bin", when(is_load_time, bin_index.cast("string")).otherwise(value)
    )


def _compare_to_baseline(
    counts: DataFrame, baseline: DataFrame, weeks: list[date]
) -> DataFrame:
    group_cols = ["week_start", "field_name"]
    expected = baseline.withColumn(
        "week_start", explode(lit(weeks).cast("array<date>"))
    )
    bins = materialize(
        counts.unionByName(expected, allowMissingColumns=True)
        .groupBy(*group_cols, "bin")
        .agg(*(sum_or_zero(name).alias(name) for name in ("n", "n_baseline")))
    )
    totals = bins.groupBy(*group_cols).agg(
        *(
            F.sum(col(name) + SMOOTHING).alias(f"all_{name}")
            for name in ("n", "n_baseline")
        )
    )

    def smoothed_share(count_col: str) -> Column:
        return (col(count_col) + SMOOTHING) / col(f"all_{count_col}")

    actual_share = smoothed_share("n")
    expected_share = smoothed_share("n_baseline")
    # Broadcast the totals, which have only four rows per week.
    return (
        bins.join(broadcast(totals), group_cols)
        .groupBy(*group_cols)
        .agg(
            F.sum("n").alias("n_events"),
            sum_or_zero(when(col("n_baseline") == 0, col("n"))).alias("n_unseen"),
            F.sum(
                (actual_share - expected_share) * ln(actual_share / expected_share)
            ).alias("psi"),
        )
    )
