"""Wholesale revenue by region, by part and by supplier."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, year

from cartwright.functions.columns import sum_or_zero
from cartwright.functions.money import to_cents
from cartwright.operators.ranking import top_k
from cartwright.operators.summaries import subtotals
from cartwright.sources.tables import read_tables

SUPPLIERS_PER_NATION = 3


def revenue_by_region_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order count, distinct customer count and revenue in cents per region and year.

    Orders are pre-aggregated to one row per customer and year. This removes customer key skew
    before the join and replaces the distinct count with a plain count.
    """
    orders, customer, nation, region = read_tables(
        spark, data_dir, "orders", "customer", "nation", "region"
    )
    customer_years = orders.groupBy(
        "o_custkey", year("o_orderdate").alias("order_year")
    ).agg(
        count("*").alias("n_orders"),
        F.sum(to_cents("o_totalprice")).alias("revenue_cents"),
    )
    nation_regions = nation.join(region, col("n_regionkey") == col("r_regionkey"))
    return (
        customer_years.join(customer, col("o_custkey") == col("c_custkey"))
        .join(nation_regions, col("c_nationkey") == col("n_nationkey"))
        .groupBy(col("r_name").alias("region"), "order_year")
        .agg(
            F.sum("n_orders").alias("n_orders"),
            count("*").alias("n_customers"),
            F.sum("revenue_cents").alias("revenue_cents"),
        )
    )


def revenue_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up gross revenue by part type and brand (level 0), type (1) and grand total (2).

    Line items with no matching part are grouped under a null type and brand.
    """
    lineitem, part = read_tables(spark, data_dir, "lineitem", "part")
    part_revenue = _gross_revenue_by(lineitem, "l_partkey").join(
        part, col("l_partkey") == col("p_partkey"), "left"
    )
    return subtotals(
        part_revenue,
        ["p_type", "p_brand"],
        n_lines=F.sum("n_lines"),
        gross_cents=F.sum("gross_cents"),
    )


def top_suppliers_per_nation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each nation's top three suppliers by gross revenue, breaking ties by lowest key."""
    supplier, nation, lineitem = read_tables(
        spark, data_dir, "supplier", "nation", "lineitem"
    )
    supplier_revenue = supplier.join(
        _gross_revenue_by(lineitem, "l_suppkey"),
        col("s_suppkey") == col("l_suppkey"),
        "left",
    ).fillna(0, "gross_cents")
    order_by = [desc("gross_cents"), "s_suppkey"]
    return (
        top_k(
            supplier_revenue,
            ["s_nationkey"],
            order_by,
            SUPPLIERS_PER_NATION,
            "supplier_rank",
        )
        .join(nation, col("s_nationkey") == col("n_nationkey"))
        .select("n_name", "supplier_rank", "s_suppkey", "s_name", "gross_cents")
    )


def _gross_revenue_by(lineitem: DataFrame, key_col: str) -> DataFrame:
    gross_cents = sum_or_zero(to_cents("l_extendedprice")).alias("gross_cents")
    return lineitem.groupBy(key_col).agg(count("*").alias("n_lines"), gross_cents)
