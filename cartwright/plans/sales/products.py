"""Product performance: ABC revenue classification, ratings and return rates."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, try_divide, when

from cartwright.functions.money import money_sum
from cartwright.operators.joins import lookup, salted_lookup
from cartwright.operators.ordered import OrderedGroups
from cartwright.plans.shop import charged_lines, current_orders, line_value, sold_orders
from cartwright.sources.scratch import materialize
from cartwright.sources.tables import read_tables

CLASS_A_PERCENT = 80
CLASS_B_PERCENT = 95

TYPICAL_CASES = 10


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all sold products by revenue and assign ABC classes.

    A product is in class A if the cumulative revenue share of higher-ranked products is below 80%,
    in class B if it is below 95%, and in class C otherwise.
    """
    order_lines, order_feed = read_tables(spark, data_dir, "order_lines", "order_feed")
    sales = sold_orders(order_feed)
    sold_lines = salted_lookup(
        charged_lines(order_lines), sales, "order_id", "left_semi"
    )
    products = materialize(
        sold_lines.groupBy("product_id").agg(money_sum(line_value()).alias("revenue"))
    ).withColumn("minus_revenue", -col("revenue"))

    by_revenue_desc = OrderedGroups(
        [], ["minus_revenue", "product_id"], sized_by=products
    )
    ranked = by_revenue_desc.running_sum(
        products, revenue_rank=lit(1), running="revenue"
    )
    total_revenue = col("total")
    preceding_revenue = col("running") - col("revenue")
    abc_class = (
        when(preceding_revenue * 100 < total_revenue * CLASS_A_PERCENT, "A")
        .when(preceding_revenue * 100 < total_revenue * CLASS_B_PERCENT, "B")
        .otherwise("C")
    )
    return ranked.withColumn("total", products.agg(F.sum("revenue")).scalar()).select(
        "product_id",
        "revenue",
        "revenue_rank",
        (col("running").cast("double") / total_revenue.cast("double")).alias(
            "running_share"
        ),
        abc_class.alias("abc_class"),
    )


def product_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a smoothed rating and return rate for each product in the catalogue.

    With simple averages, a product with a single bad review or return would rank as the worst.
    Both metrics are therefore Bayesian averages, with the shop-wide mean as a prior weighted as
    ten observations. Delivered and returned orders count once for each product they contain.
    """
    products, reviews, order_lines, order_feed = read_tables(
        spark, data_dir, "products", "reviews", "order_lines", "order_feed"
    )
    ratings = (
        reviews.filter(col("stars").between(1, 5))
        .groupBy("product_id")
        .agg(count("*").alias("n_ratings"), F.sum("stars").alias("stars"))
    )
    fulfilled = current_orders(order_feed).filter(
        col("status").isin("delivered", "returned")
    )
    order_products = order_lines.select("order_id", "product_id").distinct()
    returns = (
        lookup(order_products, fulfilled, "order_id", "inner")
        .groupBy("product_id")
        .agg(
            count("*").alias("n_arrived"),
            count_if(col("status") == "returned").alias("n_returned"),
        )
    )
    product_stats = materialize(
        products.select("product_id")
        .join(ratings, "product_id", "left")
        .join(returns, "product_id", "left")
        .fillna(0)
    )

    def bayesian_average(sum_col: str, count_col: str) -> Column:
        prior_mean = product_stats.agg(
            try_divide(F.sum(sum_col), F.sum(count_col))
        ).scalar()
        return (col(sum_col) + TYPICAL_CASES * prior_mean) / (
            col(count_col) + TYPICAL_CASES
        )

    return product_stats.select(
        "product_id",
        "n_ratings",
        bayesian_average("stars", "n_ratings").alias("rating"),
        "n_arrived",
        "n_returned",
        bayesian_average("n_returned", "n_arrived").alias("return_rate"),
    )
