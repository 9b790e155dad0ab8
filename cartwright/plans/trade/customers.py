"""Year-over-year retention, churn and acquisition of wholesale customers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import year

from cartwright.operators.summaries import period_movements
from cartwright.sources.tables import read_table


def customers_kept_lost_gained(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report retained, churned and acquired customers per year, relative to the previous year.

    A customer who reactivates after a year without orders counts as acquired.
    """
    orders = read_table(spark, data_dir, "orders").dropna(
        subset=["o_custkey", "o_orderdate"]
    )
    activity = orders.select("o_custkey", year("o_orderdate").alias("order_year"))
    return period_movements(activity, "o_custkey", "order_year")
