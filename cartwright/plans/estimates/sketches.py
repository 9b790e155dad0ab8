"""Approximate reach, load times and hot products using fixed-size, mergeable sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    create_map,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    to_date,
    year,
)

from cartwright.functions.columns import coalesce_unknown
from cartwright.functions.times import month_start, week_start
from cartwright.plans.shop import deduplicate_events
from cartwright.sources.folders import job_folder
from cartwright.sources.tables import read_table
from cartwright.sources.versioned import VersionedTable

ALL_PLATFORMS = "(all)"

# 2**15 HyperLogLog registers: at most 32 kB per sketch, for a standard error of 0.6%.
REACH_PRECISION = 15

# The relative rank error of each percentile is at most 1 / LOAD_TIME_ACCURACY.
LOAD_TIME_ACCURACY = 5000
LOAD_TIME_QUANTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}

# This many counters keeps the error in a product's count below 0.04% of the total row count.
HOT_PRODUCT_SKETCH_SIZE = 10_000
HOT_PRODUCT_SHARE = 0.0015
N_MERGE_TASKS = 256


def daily_device_sketches(app_log: DataFrame) -> DataFrame:
    """Build one HyperLogLog ``sketch`` of device ids per ``event_date`` and ``platform``."""
    return (
        app_log.dropna(subset=["device_id", "event_ts"])
        .groupBy(
            to_date("event_ts").alias("event_date"),
            coalesce_unknown("context.platform").alias("platform"),
        )
        .agg(hll_sketch_agg("device_id", REACH_PRECISION).alias("sketch"))
    )


def reach_from_sketches(sketches: DataFrame) -> DataFrame:
    """Estimate distinct devices per day, week and month, by platform and overall."""
    day = col("event_date")
    periods = create_map(
        lit("day"), day, lit("week"), week_start(day), lit("month"), month_start(day)
    )
    return (
        sketches.select(
            explode(periods).alias("grain", "period_start"), "platform", "sketch"
        )
        .withColumn("platform", explode(array("platform", lit(ALL_PLATFORMS))))
        .groupBy("grain", "period_start", "platform")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_devices"))
    )


def approx_device_reach(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the log's daily sketches into ``device_sketches`` and estimate reach from that table.

    Sketch merges are idempotent, so the input may be the full log or an incremental batch,
    including late-arriving events. Historical logs never need to be reprocessed.
    """
    output_dir = job_folder(spark, "approx_device_reach", output_dir)
    sketches = daily_device_sketches(read_table(spark, data_dir, "app_log"))
    path = f"{output_dir}/device_sketches"
    table = VersionedTable(spark, path, sketches.schema, year("event_date"))
    merged_sketch = hll_union_agg("sketch").alias("sketch")
    table.upsert(
        sketches, lambda df: df.groupBy("event_date", "platform").agg(merged_sketch)
    )
    return reach_from_sketches(table.read())


def approx_load_time_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail load times per platform and app version to detect slow releases."""
    load_times = deduplicate_events(
        read_table(spark, data_dir, "app_log").filter(col("load_ms") >= 0),
        coalesce_unknown("context.platform").alias("platform"),
        coalesce_unknown("context.app_version").alias("app_version"),
        "load_ms",
    )
    quantiles = list(LOAD_TIME_QUANTILES.values())
    estimates = percentile_approx("load_ms", quantiles, LOAD_TIME_ACCURACY)
    return load_times.groupBy("platform", "app_version").agg(
        count("*").alias("n_events"),
        *(
            estimates[index].alias(name)
            for index, name in enumerate(LOAD_TIME_QUANTILES)
        ),
        F.max("load_ms").alias("max_ms"),
    )


def approx_hot_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter products: all with at least 0.2% of raw log rows, and none below 0.1%.

    Each task aggregates its rows into one frequent-items sketch. The sketches are merged in two
    stages, so that no single task receives a sketch from every input file.
    """
    max_items = int(1 / HOT_PRODUCT_SHARE) * 2
    sketch_size = lit(HOT_PRODUCT_SKETCH_SIZE)
    sketches = (
        read_table(spark, data_dir, "app_log")
        .filter(col("product_id").isNotNull())
        .groupBy((spark_partition_id() % N_MERGE_TASKS).alias("merging_task"))
        .agg(
            call_function("approx_top_k_accumulate", "product_id", sketch_size).alias(
                "sketch"
            ),
            count("*").alias("n_rows"),
        )
    )
    # Group by a constant so empty partitions skip the merge: Spark fails to combine zero sketches.
    merged = sketches.groupBy(lit(True)).agg(
        call_function("approx_top_k_combine", "sketch", sketch_size).alias("sketch"),
        F.sum("n_rows").alias("total_rows"),
    )
    top_items = call_function("approx_top_k_estimate", "sketch", lit(max_items))
    products = merged.select(
        inline(top_items).alias("product_id", "approx_rows"), "total_rows"
    )
    return products.filter(col("approx_rows") >= col("total_rows") * HOT_PRODUCT_SHARE)
