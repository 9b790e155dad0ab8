"""Market basket analysis of products that are ordered together."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, count_distinct, size

from cartwright.operators.itemsets import frequent_pairs, frequent_itemsets
from cartwright.operators.joins import lookup
from cartwright.sources.scratch import materialize
from cartwright.sources.tables import read_table

MIN_BASKETS_PER_PAIR = 3
MIN_BASKETS_PER_BUNDLE = 5


def basket_contents(order_lines: DataFrame) -> DataFrame:
    """Return the distinct products in each order, regardless of quantity, price or status."""
    lines = order_lines.filter(col("product_id").isNotNull())
    return lines.select("order_id", "product_id").toDF("basket", "item").distinct()


def basket_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs in at least three orders, with lift and confidence in each direction."""
    basket_items = materialize(
        basket_contents(read_table(spark, data_dir, "order_lines"))
    )
    pairs = frequent_pairs(basket_items, MIN_BASKETS_PER_PAIR)
    supports = basket_items.groupBy("item").count()
    for side in ("a", "b"):
        pairs = lookup(
            pairs, supports.toDF(f"item_{side}", f"support_{side}"), f"item_{side}"
        )

    total_baskets = basket_items.agg(count_distinct("basket")).scalar()
    pair_support = col("n_baskets").cast("double")
    support_a = col("support_a").cast("double")
    support_b = col("support_b")
    return pairs.select(
        col("item_a").alias("product_a"),
        col("item_b").alias("product_b"),
        "n_baskets",
        (pair_support / support_a).alias("confidence_a"),
        (pair_support / support_b).alias("confidence_b"),
        (pair_support * total_baskets / (support_a * support_b)).alias("lift"),
    )


def frequent_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bundle candidates: frequent itemsets of any size that occur in at least five orders."""
    basket_items = materialize(
        basket_contents(read_table(spark, data_dir, "order_lines"))
    )
    return frequent_itemsets(basket_items, MIN_BASKETS_PER_BUNDLE).select(
        array_join(col("items").cast("array<string>"), ",").alias("product_ids"),
        size("items").alias("set_size"),
        "n_baskets",
        "is_maximal",
    )
