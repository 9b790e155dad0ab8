"""Price outlier detection to find likely data entry errors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from cartwright.operators.joins import salted_lookup
from cartwright.operators.ranking import quantile_position, exact_quantiles
from cartwright.sources.tables import read_table

MIN_LINES = 10
IQR_MULTIPLIER = 3


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order lines priced more than three IQRs below their product's Q1 or above its Q3.

    The quartiles are exact. Products with fewer than ten priced lines are skipped.
    """
    lines = read_table(spark, data_dir, "order_lines").dropna(
        subset=["product_id", "unit_price"]
    )
    quartiles = exact_quantiles(
        lines,
        ["product_id"],
        "unit_price",
        q1=quantile_position(1, 4),
        q3=quantile_position(3, 4),
    ).filter(col("n_values") >= MIN_LINES)

    price = col("unit_price")
    q1 = col("q1")
    q3 = col("q3")
    tolerance = (q3 - q1) * IQR_MULTIPLIER
    outlier_side = when(price < q1 - tolerance, "low").when(
        price > q3 + tolerance, "high"
    )
    return (
        salted_lookup(lines, quartiles, "product_id", "inner")
        .select(
            "line_id",
            "product_id",
            "unit_price",
            "q1",
            "q3",
            outlier_side.alias("side"),
        )
        .filter(col("side").isNotNull())
    )
