"""Days of stock cover per product."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, to_date, try_divide

from cartwright.functions.text import ascii_upper
from cartwright.operators.joins import lookup, salted_lookup
from cartwright.operators.ranking import latest_per_key
from cartwright.plans.loads.price_lists import LINE_ORDER, validate_price_lines
from cartwright.plans.shop import sold_orders
from cartwright.sources.scratch import materialize
from cartwright.sources.tables import read_tables

RECENT_DAYS = 28


def stock_cover_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each product's days of stock cover at its recent sales rate.

    The stock level comes from the product's latest valid price list line. The sales rate covers
    the four weeks ending on the shop's latest sale date. ``cover_days`` is null if the product has
    no stock record or no recent sales.
    """
    products, price_uploads, order_lines, order_feed = read_tables(
        spark, data_dir, "products", "price_uploads", "order_lines", "order_feed"
    )
    valid_lines = validate_price_lines(price_uploads, products).filter(
        col("reason").isNull()
    )
    latest_stock = latest_per_key(
        valid_lines.select("sku", "stock", *LINE_ORDER), ["sku"], LINE_ORDER
    )

    order_date = to_date("ordered_ts").alias("day")
    sales = materialize(sold_orders(order_feed).select("order_id", order_date))
    recent_sales = sales.filter(
        datediff(sales.agg(F.max("day")).scalar(), "day") < RECENT_DAYS
    )
    units_sold = (
        salted_lookup(
            order_lines.filter(col("quantity") > 0),
            recent_sales,
            "order_id",
            "left_semi",
        )
        .groupBy("product_id")
        .agg(F.sum("quantity").alias("units_sold"))
    )
    cover_days = try_divide(col("stock").cast("double") * RECENT_DAYS, "units_sold")
    return (
        lookup(products.withColumn("sku", ascii_upper("sku")), latest_stock, "sku")
        .join(units_sold, "product_id", "left")
        .fillna(0, "units_sold")
        .select(
            "product_id",
            "stock",
            "uploaded_ts",
            "units_sold",
            cover_days.alias("cover_days"),
        )
    )
