"""Product graphs built from the category tree and consecutive product views."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    count,
    count_if,
    explode,
    reverse,
    size,
)

from cartwright.functions.columns import sum_or_zero
from cartwright.functions.money import money_sum
from cartwright.operators.communities import detect_communities
from cartwright.operators.joins import lookup
from cartwright.operators.pagerank import pagerank
from cartwright.operators.trees import lineages
from cartwright.plans.shop import (
    charged_lines,
    is_event,
    line_value,
    with_previous_in_visit,
)
from cartwright.sources.scratch import materialize
from cartwright.sources.tables import read_table, read_tables


def category_tree_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's depth and path, with its subtree's product count and ordered value.

    Totals are pre-aggregated to one row per category before being rolled up to its ancestors.
    """
    categories, products, order_lines = read_tables(
        spark, data_dir, "categories", "products", "order_lines"
    )
    tree = lineages(categories.toDF("node", "parent", "name"), label="name")
    lines = charged_lines(order_lines)
    product_totals = lines.groupBy("product_id").agg(F.sum(line_value()).alias("value"))
    category_totals = (
        products.join(product_totals, "product_id", "left")
        .groupBy(col("category_id").alias("node"))
        .agg(count("*").alias("n_products"), F.sum("value").alias("value"))
    )
    subtree_totals = (
        tree.join(category_totals, "node", "left")
        .withColumn("node", explode("lineage"))
        .groupBy("node")
        .agg(
            sum_or_zero("n_products").alias("n_products"),
            money_sum("value").alias("ordered_value"),
        )
    )
    return tree.join(subtree_totals, "node").select(
        col("node").alias("category_id"),
        (size("lineage") - 1).alias("depth"),
        array_join(reverse("labels"), " > ").alias("category_path"),
        "n_products",
        "ordered_value",
    )


def browsing_links(app_log: DataFrame) -> DataFrame:
    """Build edges weighted by how often a device viewed ``target`` directly after ``source``.

    A view that does not follow a different product produces a self-loop with weight 0.
    """
    views = app_log.filter(is_event("view") & col("product_id").isNotNull())
    source = coalesce("before.product_id", "product_id")
    target = col("product_id")
    return (
        with_previous_in_visit(views, "product_id")
        .groupBy(source.alias("source"), target.alias("target"))
        .agg(count_if(source != target).alias("weight"))
    )


def product_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the PageRank of every viewed product in the browsing graph."""
    edges = materialize(browsing_links(read_table(spark, data_dir, "app_log")))
    incoming = edges.groupBy(col("target").alias("node")).agg(
        F.sum("weight").alias("in_weight")
    )
    return incoming.join(pagerank(edges), "node").withColumnRenamed(
        "node", "product_id"
    )


def product_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every viewed product to a community of co-viewed products.

    An edge's weight is the number of times a device viewed the two products consecutively within
    30 minutes. Each community is a connected subgraph identified by its lowest product id, and an
    isolated product forms a singleton. The result is deterministic for a given log.
    """
    edges = browsing_links(read_table(spark, data_dir, "app_log")).toDF(
        "a", "b", "weight"
    )
    members = detect_communities(materialize(edges))
    return (
        lookup(members, members.groupBy("community").count(), "community", "inner")
        .select("node", "strength", "community", "count")
        .toDF("product_id", "link_weight", "community_id", "community_size")
    )
