"""Basic data quality checks for the wholesale tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from cartwright.operators.checks import (
    profile,
    find_duplicate_keys,
    find_unmatched_keys,
)
from cartwright.sources.tables import read_table, read_tables


def profile_columns(
    spark: SparkSession, data_dir: str, table: str = "part"
) -> DataFrame:
    """Return the null count, exact distinct count, minimum and maximum of each table column."""
    return profile(read_table(spark, data_dir, table))


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate line item keys, orphaned line items, and orders without line items."""
    lineitem, orders = read_tables(spark, data_dir, "lineitem", "orders")
    lines = lineitem.select("l_orderkey", "l_linenumber").toDF(
        "order_key", "line_number"
    )
    order_keys = orders.select(col("o_orderkey").alias("order_key"))

    duplicates = find_duplicate_keys(lines, lines.columns).withColumn(
        "violation", lit("repeated_key")
    )
    unmatched = find_unmatched_keys(lines, order_keys, "order_key").withColumn(
        "violation", when(col("n_rows") == 0, "no_lines").otherwise("no_order")
    )
    return duplicates.unionByName(unmatched, allowMissingColumns=True).select(
        "violation", "order_key", "line_number", "n_rows"
    )
