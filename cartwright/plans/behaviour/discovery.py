"""Search and product view analytics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    isnull,
    lit,
    lower,
    transform,
    trim,
    try_divide,
    when,
)

from cartwright.functions.columns import sum_or_zero
from cartwright.functions.strict_json import json_number, json_string, with_json_object
from cartwright.functions.text import normalize_text
from cartwright.functions.times import week_start
from cartwright.operators.ranking import top_k
from cartwright.plans.shop import deduplicate_events, is_event
from cartwright.sources.tables import read_table, read_tables

TERMS_PER_WEEK = 20
MAIN_PLATFORMS = ("android", "ios", "web")


def top_search_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each week's 20 most frequent search terms, normalized for case and whitespace.

    ``n_no_hits`` counts zero-result searches, which indicate gaps in the catalogue.
    """
    app_log = read_table(spark, data_dir, "app_log").filter(
        is_event("search") & col("event_ts").isNotNull()
    )
    searches = deduplicate_events(
        with_json_object(app_log, "props", "fields", "q", "hits"),
        "device_id",
        week_start("event_ts").alias("week_start"),
        normalize_text(json_string(col("fields.q")), spaces=r"\s").alias("term"),
        (json_number(col("fields.hits")) == 0).alias("no_hits"),
    )
    term_counts = searches.groupBy("week_start", "term").agg(
        count("*").alias("n_searches"),
        count_distinct("device_id").alias("n_devices"),
        count_if("no_hits").alias("n_no_hits"),
    )
    # Sort null terms last and drop them after ranking; an earlier filter would normalize twice.
    order_by = [isnull("term"), desc("n_searches"), "term"]
    return (
        top_k(term_counts, ["week_start"], order_by, TERMS_PER_WEEK, "term_rank")
        .filter(col("term").isNotNull())
        .select(
            "week_start", "term_rank", "term", "n_searches", "n_devices", "n_no_hits"
        )
    )


def tag_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count views by platform and add-to-cart events for every tag in the catalogue.

    Events are pre-aggregated by product, so exploding the tags fans out only product rows.
    """
    products, app_log = read_tables(spark, data_dir, "products", "app_log")
    platform = col("context.platform")
    view_cols = [f"views_{name}" for name in (*MAIN_PLATFORMS, "other")]
    counter_cols = [*view_cols, "n_carts"]
    counter_name = (
        when(is_event("cart"), "n_carts")
        .when(platform.isin(*MAIN_PLATFORMS), concat(lit("views_"), platform))
        .otherwise("views_other")
    )
    product_counts = (
        deduplicate_events(
            app_log.filter(is_event("view", "cart")),
            "product_id",
            counter_name.alias("counter"),
        )
        .groupBy("product_id")
        .agg(*(count_if(col("counter") == name).alias(name) for name in counter_cols))
    )
    tags = array_distinct(transform("tags", lambda tag: trim(lower(tag))))
    return (
        products.join(product_counts, "product_id", "left")
        .withColumn("tag", explode(tags))
        .filter(col("tag") != "")
        .groupBy("tag")
        .agg(
            count("*").alias("n_products"),
            *(sum_or_zero(name).alias(name) for name in counter_cols),
        )
        .withColumn("cart_rate", try_divide("n_carts", sum(map(col, view_cols))))
    )
