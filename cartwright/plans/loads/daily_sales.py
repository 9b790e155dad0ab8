"""A daily sales table that is updated in place for late-arriving revisions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    to_date,
    when,
)

from cartwright.functions.money import money_sum
from cartwright.plans.shop import highest_revisions, is_sold
from cartwright.sources.arrivals import DEFAULT_BATCHES, ArrivalPeriods
from cartwright.sources.folders import job_folder, read_folder, replace_partitions
from cartwright.sources.tables import read_table
from cartwright.sources.versioned import VersionedTable, id_block

ORDERS_SCHEMA = """
    order_id BIGINT, revision INT, order_date DATE, user_id BIGINT, status STRING,
    total DECIMAL(12,2)"""


def sales_by_day(orders: DataFrame) -> DataFrame:
    """Aggregate sales by ``order_date``. A date-only row adds its day but affects no metric."""
    return orders.groupBy("order_date").agg(
        count("order_id").alias("n_orders"),
        count_if(is_sold()).alias("n_sold"),
        count_if(col("status") == "cancelled").alias("n_cancelled"),
        count_if(col("status") == "returned").alias("n_returned"),
        money_sum(when(is_sold(), col("total"))).alias("revenue"),
        count_distinct(when(is_sold(), col("user_id"))).alias("n_buyers"),
    )


def refresh_daily_sales(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Overwrite the ``daily_sales`` partitions affected by new revisions, and return all days.

    Days are recomputed from the stored current ``orders``, never adjusted by deltas. Each orders
    commit records the days it makes stale, so a restart can finish refreshing them. It also records
    each partition's date range, so only partitions that overlap a stale day are read.
    """
    output_dir = job_folder(spark, "refresh_daily_sales", output_dir)
    daily_path = f"{output_dir}/daily_sales"
    order_feed = read_table(spark, data_dir, "order_feed")
    orders = VersionedTable(
        spark, f"{output_dir}/orders", ORDERS_SCHEMA, id_block("order_id")
    )
    progress = orders.progress or {
        "loaded_to": None,
        "day_ranges": {},
        "stale_days": [],
    }
    _rewrite_stale_days(orders, progress, daily_path)

    order_date = to_date("ordered_ts").alias("order_date")
    for batch, watermark in ArrivalPeriods(
        order_feed, batches, after=progress["loaded_to"]
    ).batches():
        revisions = batch.select(
            "order_id", "revision", order_date, "user_id", "status", "total"
        )
        partitions = orders.parts_of(revisions)
        affected_days = _find_affected_days(orders.read(partitions), revisions)
        ranges = progress["day_ranges"]
        days_by_partition = {
            partition: [*days, *ranges.get(partition, [])]
            for partition, days in affected_days.items()
        }
        progress = {
            "loaded_to": watermark,
            "day_ranges": ranges
            | {
                partition: [min(days), max(days)]
                for partition, days in days_by_partition.items()
            },
            "stale_days": sorted(set().union(*affected_days.values())),
        }
        orders.commit(
            highest_revisions(orders.read(partitions).unionByName(revisions)),
            partitions,
            progress,
        )
        _rewrite_stale_days(orders, progress, daily_path)
    if progress["stale_days"]:
        orders.record(progress | {"stale_days": []})

    daily_sales = read_folder(spark, daily_path, sales_by_day(orders.read([])).schema)
    return daily_sales.filter(col("n_orders") > 0)


def _find_affected_days(
    orders: DataFrame, revisions: DataFrame
) -> dict[str, list[str]]:
    """Return the new and previous order dates of the revised orders, per partition."""
    previous = orders.join(
        revisions.select("order_id").distinct(), "order_id", "left_semi"
    )
    by_partition = revisions.unionByName(previous).groupBy(
        id_block("order_id").cast("string")
    )
    return dict(
        by_partition.agg(collect_set("order_date").cast("array<string>")).collect()
    )


def _rewrite_stale_days(
    orders: VersionedTable, progress: dict, daily_path: str
) -> None:
    """Overwrite the metrics of the stale days, writing zeros for days with no orders left."""
    if not (days := progress["stale_days"]):
        return
    candidate_orders = orders.read(
        partition
        for partition, (min_day, max_day) in progress["day_ranges"].items()
        if any(min_day <= day <= max_day for day in days)
    )
    date_literals = ", ".join(f"DATE '{day}'" for day in days)
    date_spine = candidate_orders.sparkSession.sql(
        f"SELECT explode(array({date_literals})) AS order_date"
    )
    affected_orders = candidate_orders.filter(f"order_date IN ({date_literals})")
    metrics = sales_by_day(
        affected_orders.unionByName(date_spine, allowMissingColumns=True)
    )
    replace_partitions(metrics, daily_path, "order_date")
