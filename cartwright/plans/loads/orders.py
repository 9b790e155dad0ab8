"""Incrementally upsert revisions to maintain one current row per order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct, when

from cartwright.sources.arrivals import DEFAULT_BATCHES, ArrivalPeriods
from cartwright.sources.folders import job_folder
from cartwright.sources.tables import read_table
from cartwright.sources.versioned import VersionedTable, id_block

CURRENT_COLUMNS = ("revision", "user_id", "status", "total", "ordered_ts")
MILESTONES = {"paid_ts": "paid", "shipped_ts": "shipped", "delivered_ts": "delivered"}


def load_orders_incrementally(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Upsert the revisions received since the last run into ``orders``, and return the table.

    Each row holds an order's highest revision and when it was first paid, shipped and delivered.
    Each batch is committed atomically with the feed's watermark, so a restart neither skips nor
    reprocesses a revision.
    """
    output_dir = job_folder(spark, "load_orders_incrementally", output_dir)
    order_feed = read_table(spark, data_dir, "order_feed")
    schema = _as_order_rows(order_feed).schema
    orders = VersionedTable(spark, f"{output_dir}/orders", schema, id_block("order_id"))
    for revisions, watermark in ArrivalPeriods(
        order_feed, batches, after=orders.progress
    ).batches():
        orders.upsert(_as_order_rows(revisions), _merge_order_rows, watermark)
    return orders.read()


def _as_order_rows(revisions: DataFrame) -> DataFrame:
    """Convert each distinct revision to a single-revision order row.

    Duplicates share a ``received_ts`` and therefore a batch, so counts are additive across batches.
    """
    milestone_cols = [
        when(col("status") == status, col("updated_ts")).alias(milestone)
        for milestone, status in MILESTONES.items()
    ]
    rows = revisions.select("order_id", *CURRENT_COLUMNS, *milestone_cols).distinct()
    return rows.withColumn("n_revisions", lit(1).cast("long"))


def _merge_order_rows(rows: DataFrame) -> DataFrame:
    merged = rows.groupBy("order_id").agg(
        max_by(struct(*CURRENT_COLUMNS), "revision").alias("current"),
        *(F.min(milestone).alias(milestone) for milestone in MILESTONES),
        F.sum("n_revisions").alias("n_revisions"),
    )
    return merged.select("order_id", "current.*", *MILESTONES, "n_revisions")
