"""Detect likely duplicate products in the catalogue."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, stack, struct, when, zeroifnull

from cartwright.functions.text import normalize_text
from cartwright.operators.edit_join import find_similar_pairs
from cartwright.operators.joins import lookup, salted_lookup
from cartwright.operators.ranking import top_k
from cartwright.sources.scratch import materialize
from cartwright.sources.tables import read_table

CHARS_PER_EDIT = 5


def match_product_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match product titles by edit distance to find merge candidates.

    Case and whitespace are normalized. A match allows at most two edits, and at most one per five
    characters of the longer title. Returns each matched product's match count and closest match,
    breaking ties by lowest id. Products with identical titles are counted without generating pairs.
    """
    products = read_table(spark, data_dir, "products")
    product_titles = products.select(
        "product_id", normalize_text("title").alias("text")
    ).dropna()
    second_ids = top_k(product_titles, ["text"], ["product_id"], 2, "rank").filter(
        "rank = 2"
    )
    distinct_titles = materialize(
        product_titles.groupBy("text")
        .agg(F.min("product_id").alias("id"), count("*").alias("n_equal"))
        .join(
            second_ids.select("text", col("product_id").alias("second_id")),
            "text",
            "left",
        )
    )

    pairs = find_similar_pairs(distinct_titles, CHARS_PER_EDIT)
    symmetric_pairs = stack(lit(2), "a", "b", "b", "a").alias("own_id", "id")
    fuzzy_matches = (
        lookup(pairs.select("distance", symmetric_pairs), distinct_titles, "id")
        .groupBy("own_id")
        .agg(F.sum("n_equal"), F.min(struct("distance", "id")))
        .toDF("id", "n_close", "closest")
    )

    has_exact_match = col("n_equal") > 1
    exact_match_id = when(col("product_id") == col("id"), col("second_id")).otherwise(
        col("id")
    )
    matched_titles = distinct_titles.join(fuzzy_matches, "id", "left").filter(
        has_exact_match | col("n_close").isNotNull()
    )
    return salted_lookup(product_titles, matched_titles, "text", "inner").select(
        "product_id",
        (col("n_equal") - 1 + zeroifnull("n_close")).alias("n_matches"),
        when(has_exact_match, exact_match_id)
        .otherwise(col("closest.id"))
        .alias("match_id"),
        when(has_exact_match, 0).otherwise(col("closest.distance")).alias("distance"),
    )
