"""Build the sales fact table: sold order lines with category and buyer tier at order time."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, to_date, when

from cartwright.functions.money import MONEY_TYPE
from cartwright.functions.times import instant, month_start
from cartwright.operators.checks import require_unique
from cartwright.operators.joins import asof_join, lookup, salted_lookup
from cartwright.plans.shop import current_orders, is_sold, line_value
from cartwright.session import run_concurrently
from cartwright.sources.folders import job_folder, replace_folder
from cartwright.sources.scratch import materialize
from cartwright.sources.tables import read_table, read_tables


def with_tier_at_order_time(
    orders: DataFrame, shoppers: DataFrame, shopper_feed: DataFrame
) -> DataFrame:
    """Add the buyer's ``tier`` as of ``ordered_ts``, using the sign-up tier before any change."""
    initial_tiers = shoppers.select(
        "user_id", "tier", instant(datetime.min).alias("changed_ts")
    )
    new_tier = when(col("op") != "D", col("tier")).alias("tier")
    tier_changes = shopper_feed.select("user_id", new_tier, "changed_ts", "change_id")
    tiers = tier_changes.unionByName(initial_tiers, allowMissingColumns=True)
    joined = asof_join(
        orders, tiers, "user_id", "ordered_ts", "changed_ts", tiebreak="change_id"
    )
    return joined.drop("changed_ts", "change_id")


def build_sales_fact(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild ``sales_fact``, partitioned by order month, and return it.

    Lines with no matching order or an invalid quantity or price go to ``quarantine``. Lines with
    a missing product or account are kept with null attributes. If the facts contain a duplicate
    ``line_id``, the job fails before publishing anything.
    """
    output_dir = job_folder(spark, "build_sales_fact", output_dir)
    order_lines, products, categories = read_tables(
        spark, data_dir, "order_lines", "products", "categories"
    )
    orders = with_tier_at_order_time(
        current_orders(read_table(spark, data_dir, "order_feed")).drop(
            "revision", "total"
        ),
        *read_tables(spark, data_dir, "shoppers", "shopper_feed"),
    )
    catalogue = lookup(products, categories, "category_id").select(
        "product_id", "category_name"
    )
    reason = (
        when(col("status").isNull(), "no_order")
        .when(col("quantity").isNull() | (col("quantity") <= 0), "bad_quantity")
        .when(col("unit_price").isNull() | (col("unit_price") < 0), "bad_price")
    )
    lines = salted_lookup(order_lines, orders, "order_id")
    lines = salted_lookup(lines, catalogue, "product_id", sized_by=order_lines)
    lines = materialize(lines.withColumn("reason", reason))

    rejected = lines.filter(col("reason").isNotNull()).select(
        *order_lines.columns, "reason"
    )
    facts = lines.filter(col("reason").isNull() & is_sold()).select(
        "line_id",
        "order_id",
        to_date("ordered_ts").alias("order_date"),
        "user_id",
        "product_id",
        "category_name",
        "tier",
        line_value().cast(MONEY_TYPE).alias("revenue"),
        month_start("ordered_ts").alias("order_month"),
    )
    require_unique(facts, "line_id")
    published, _ = run_concurrently(
        spark,
        [
            lambda: replace_folder(facts, f"{output_dir}/sales_fact", "order_month"),
            lambda: replace_folder(rejected, f"{output_dir}/quarantine", "reason"),
        ],
    )
    return published.drop("order_month")
