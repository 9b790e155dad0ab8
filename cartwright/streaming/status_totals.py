"""Order totals per status, maintained incrementally from a stream of order revisions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, year
from pyspark.sql.streaming import DataStreamWriter

from cartwright.functions.money import money_sum
from cartwright.functions.times import week_start
from cartwright.plans.shop import highest_revisions
from cartwright.sources.folders import job_folder
from cartwright.sources.versioned import VersionedTable, id_block
from cartwright.streaming.feeds import DEFAULT_BATCH_BYTES, read_feed
from cartwright.streaming.replay import MIN_DELIVERIES, replay
from cartwright.streaming.sinks import write_foreach_batch

FEEDS = {
    "order_feed": [
        "order_id",
        "revision",
        "status",
        "total",
        "ordered_ts",
        "received_ts",
    ]
}

ORDERS_SCHEMA = (
    "order_id BIGINT, revision INT, order_week DATE, status STRING, total DECIMAL(12,2)"
)
TOTALS_SCHEMA = (
    "order_week DATE, status STRING, n_orders BIGINT, order_value DECIMAL(38,2)"
)


def status_totals_table(spark: SparkSession, output_dir: str) -> VersionedTable:
    """Return the versioned table of order totals per week and status."""
    return VersionedTable(
        spark, f"{output_dir}/status_totals", TOTALS_SCHEMA, year("order_week")
    )


def status_total_writers(
    spark: SparkSession, feed_dir: str, output_dir: str
) -> list[DataStreamWriter]:
    """Build the writer that applies each batch of order revisions to the totals.

    Revisions can arrive arbitrarily late, so orders never expire and are kept in a table instead of
    the state store. A batch reads only the affected partitions and appends only its own orders.
    """

    def apply_revisions(revisions: DataFrame, batch_id: int) -> None:
        orders = VersionedTable(
            spark, f"{output_dir}/orders", ORDERS_SCHEMA, id_block("order_id")
        )
        totals = status_totals_table(spark, output_dir)
        # Update the totals first, as they need the orders from before this batch. A retry skips
        # totals that are already committed, and appending the same revisions twice is harmless.
        if totals.progress != batch_id:
            stored = orders.read(orders.parts_of(revisions))
            ids = revisions.select("order_id")
            before = highest_revisions(
                stored.join(ids.distinct(), "order_id", "left_semi")
            )
            after = highest_revisions(before.unionByName(revisions))
            totals.replace(_apply_order_deltas(totals.read(), before, after), batch_id)
        orders.append(revisions, highest_revisions)

    revisions = read_feed(spark, feed_dir, "order_feed").select(
        "order_id",
        "revision",
        week_start("ordered_ts").alias("order_week"),
        "status",
        "total",
    )
    return [
        write_foreach_batch(revisions, output_dir, "status_totals", apply_revisions)
    ]


def stream_order_status_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    deliveries: int = MIN_DELIVERIES,
    max_batch_bytes: int = DEFAULT_BATCH_BYTES,
) -> DataFrame:
    """Maintain the count and value of orders per order week and current status."""
    output_dir = job_folder(spark, "stream_order_status_totals", output_dir)
    replay(
        spark,
        status_total_writers,
        FEEDS,
        data_dir,
        output_dir,
        deliveries,
        max_batch_bytes,
    )
    return status_totals_table(spark, output_dir).read()


def _apply_order_deltas(
    totals: DataFrame, before: DataFrame, after: DataFrame
) -> DataFrame:
    """Subtract the ``before`` orders from the totals and add the ``after`` orders."""

    def to_deltas(orders: DataFrame, sign: int) -> DataFrame:
        return orders.select("order_week", "status", lit(sign), col("total") * sign)

    return (
        totals.union(to_deltas(before, -1))
        .union(to_deltas(after, 1))
        .groupBy("order_week", "status")
        .agg(
            F.sum("n_orders").alias("n_orders"),
            money_sum("order_value").alias("order_value"),
        )
        .filter(col("n_orders") > 0)
    )
