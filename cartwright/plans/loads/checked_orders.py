"""Publish orders only for dates that pass the data quality checks."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    broadcast,
    col,
    collect_list,
    concat,
    count,
    count_if,
    every,
    expr,
    lit,
    max_by,
    size,
    sort_array,
    struct,
    to_date,
    when,
)

from cartwright.functions.times import month_start
from cartwright.operators.joins import lookup, salted_lookup
from cartwright.session import run_concurrently
from cartwright.sources.folders import job_folder
from cartwright.sources.scratch import materialize, release
from cartwright.sources.tables import read_tables
from cartwright.sources.versioned import VersionedTable

MAX_FAILED_PERCENT = 5

# Maps each rule name to a SQL predicate that is true when an order violates the rule.
VALIDATION_RULES = {
    "bad_total": "total IS NULL OR total < 0",
    "unknown_user": "user_id IS NOT NULL AND has_account IS NULL",
    "no_lines": "n_unknown_products IS NULL",
    "unknown_product": "n_unknown_products > 0",
    "lost_revision": "n_revisions < revision",
}


def publish_checked_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate each day's orders, publish or quarantine them, and return a data quality report.

    A day passes if no rule is violated by more than 5% of its orders. Its valid orders then go to
    ``published``. All other orders go to ``quarantine``, with the rules that they or their day
    failed. The ``report`` has one row per day and rule. Each table is overwritten atomically, so
    a rerun on corrected input publishes a quarantined day without creating duplicates.
    """
    output_dir = job_folder(spark, "publish_checked_orders", output_dir)
    inputs = read_tables(
        spark, data_dir, "order_feed", "order_lines", "shoppers", "products"
    )
    orders = materialize(validate_orders(*inputs))

    def write_table(name: str, df: DataFrame) -> DataFrame:
        month_partition = month_start("order_date")
        table = VersionedTable(
            spark, f"{output_dir}/{name}", df.schema, month_partition
        )
        table.replace(df)
        return table.read()

    report = write_table("report", _daily_report(orders))
    failed_rules = sort_array(collect_list(when(~col("passed"), col("rule_name"))))
    daily_failures = report.groupBy("order_date").agg(failed_rules.alias("day_failed"))
    # Small enough to broadcast: one row per calendar day.
    checked = orders.join(broadcast(daily_failures), "order_date")
    is_valid = size(concat("failed", "day_failed")) == 0
    run_concurrently(
        spark,
        [
            lambda: write_table(
                "published", checked.filter(is_valid).drop("failed", "day_failed")
            ),
            lambda: write_table("quarantine", checked.filter(~is_valid)),
        ],
    )
    release(orders)
    return report


def validate_orders(
    order_feed: DataFrame,
    order_lines: DataFrame,
    shoppers: DataFrame,
    products: DataFrame,
) -> DataFrame:
    """Return the latest revision of each order, with the rules it violates in ``failed``."""
    columns = ["revision", "user_id", "status", "total", "ordered_ts"]
    orders = (
        order_feed.select("order_id", *columns)
        .distinct()
        .groupBy("order_id")
        .agg(
            max_by(struct(*columns), "revision").alias("current"),
            count_if(col("revision") >= 1).alias("n_revisions"),
        )
        .select("order_id", "current.*", "n_revisions")
    )
    catalogue = products.select("product_id", lit(True).alias("is_listed"))
    line_stats = (
        salted_lookup(order_lines, catalogue, "product_id")
        .groupBy("order_id")
        .agg(count_if(col("is_listed").isNull()).alias("n_unknown_products"))
    )
    accounts = shoppers.select("user_id", lit(True).alias("has_account"))
    failed = array_compact(
        array(*(when(expr(rule), name) for name, rule in VALIDATION_RULES.items()))
    )
    return lookup(
        orders.join(line_stats, "order_id", "left"), accounts, "user_id"
    ).select(
        to_date("ordered_ts").alias("order_date"),
        "order_id",
        *columns,
        failed.alias("failed"),
    )


def _daily_report(orders: DataFrame) -> DataFrame:
    counts = orders.groupBy("order_date").agg(
        count("*").alias("n_orders"),
        count_if(size("failed") == 0).alias("n_faultless"),
        *(
            count_if(array_contains("failed", name)).alias(name)
            for name in VALIDATION_RULES
        ),
    )
    return (
        counts.unpivot(
            counts.drop(*VALIDATION_RULES).columns,
            list(VALIDATION_RULES),
            "rule_name",
            "n_failed",
        )
        .withColumn(
            "passed", col("n_failed") * 100 <= col("n_orders") * MAX_FAILED_PERCENT
        )
        .withColumn("published", every("passed").over(Window.partitionBy("order_date")))
        .select(
            *("order_date", "rule_name", "n_orders", "n_failed", "passed", "published"),
            when(col("published"), col("n_faultless"))
            .otherwise(0)
            .alias("n_published"),
        )
    )
