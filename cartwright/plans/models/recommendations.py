"""Recommend unseen products to each user from item-to-item browsing transitions.

The model is a set of scored candidate lists, keyed by ``shelf``. Each product has a list of those
browsed immediately before or after it, and one global list scores all products by popularity.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    desc,
    explode,
    least,
    lit,
    max_by,
    sequence,
    stack,
    struct,
)

from cartwright.functions.times import instant
from cartwright.operators.joins import lookup, salted_lookup
from cartwright.operators.ordered import OrderedGroups
from cartwright.operators.ranking import top_k
from cartwright.plans.models.training import DEFAULT_CUTOFF
from cartwright.plans.shop import is_event, with_previous_event
from cartwright.sources.folders import job_folder, replace_folder
from cartwright.sources.scratch import materialize
from cartwright.sources.tables import read_tables

N_RECOMMENDATIONS = 10

# Added to a product's distinct user count to shrink similarity scores based on few users.
SHRINKAGE = 10
# Score of the most popular product, on the similarity scale (share of users making a transition).
POPULARITY_WEIGHT = 0.2

_RANKS_PER_ROW = 1000


def recommend_products(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Write and return each user's top ten products not viewed or carted before ``cutoff``.

    A product's score is the greater of its weighted popularity and its similarity to the product
    the user interacted with most.
    """
    output_dir = job_folder(spark, "recommend_products", output_dir)
    app_log, products = read_tables(spark, data_dir, "app_log", "products")
    events = app_log.filter(
        is_event("view", "cart") & (col("event_ts") < instant(cutoff))
    )
    valid_events = salted_lookup(
        events, products.select("product_id"), "product_id", "left_semi"
    )
    interactions = materialize(
        valid_events.select("event_id", "user_id", "event_ts", "product_id")
    )
    transitions = materialize(
        with_previous_event(interactions, "user_id", "product_id")
        .groupBy("user_id", "product_id", col("before.product_id").alias("previous_id"))
        .count()
    )
    recommendations = recommend_unseen_products(
        transitions, materialize(build_candidate_lists(transitions))
    )
    return replace_folder(recommendations, f"{output_dir}/recommendations")


def build_candidate_lists(transitions: DataFrame) -> DataFrame:
    """Build candidate lists (``shelf``, ``product_id``, ``score``) from product transitions."""
    user_counts = materialize(
        transitions.groupBy("product_id").agg(
            count_distinct("user_id").alias("audience")
        )
    )
    current = col("product_id")
    previous = col("previous_id")
    pairs = stack(lit(2), current, previous, previous, current).alias(
        "product_id", "other_id"
    )
    pair_counts = (
        transitions.filter(current != previous)
        .select("user_id", pairs)
        .groupBy("product_id", "other_id")
        .agg(count_distinct("user_id").alias("n_users"))
    )
    similarity = col("n_users") / (col("audience") + SHRINKAGE)
    popularity = col("audience") / user_counts.agg(F.max("audience")).scalar()
    return (
        lookup(pair_counts, user_counts, "product_id")
        .select(_candidate_list_key(current), "other_id", similarity)
        .union(
            user_counts.select(
                _popular_list_key(), "product_id", POPULARITY_WEIGHT * popularity
            )
        )
        .toDF("shelf", "product_id", "score")
    )


def recommend_unseen_products(
    transitions: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Return each user's exact top ten unseen products.

    Candidates come from the list for the user's most browsed product and the popularity list. For
    a user who has seen n products, only the first n + 10 entries of each list are needed, so the
    cost scales with the number of interactions rather than with users times products.
    """
    seen = transitions.groupBy("user_id", "product_id").agg(
        F.sum("count").alias("interest")
    )
    users = seen.groupBy("user_id").agg(
        max_by("product_id", struct("interest", "product_id")).alias("favourite"),
        (count("*") + N_RECOMMENDATIONS).alias("depth"),
    )
    list_keys = array(_candidate_list_key(col("favourite")), _popular_list_key())
    user_ranks = _explode_ranks(users.withColumn("shelf", explode(list_keys)))

    candidates = candidates.withColumn("minus_score", -col("score"))
    ordered_lists = OrderedGroups(
        ["shelf"], ["minus_score", "product_id"], sized_by=candidates
    )
    ranked_candidates = ordered_lists.running_sum(candidates, rank=lit(1))
    unseen = (
        lookup(user_ranks, ranked_candidates, ["shelf", "rank"], "inner")
        .groupBy("user_id", "product_id")
        .agg(F.max("score").alias("score"))
        .join(seen, ["user_id", "product_id"], "left_anti")
    )
    sort_order = [desc("score"), "product_id"]
    ranked = top_k(unseen, ["user_id"], sort_order, N_RECOMMENDATIONS, "rec_rank")
    return ranked.select("user_id", "rec_rank", "product_id", "score")


def _explode_ranks(df: DataFrame) -> DataFrame:
    """Explode to one row per ``rank`` from 1 to ``depth``, in two steps to limit array size."""
    chunk_start = col("first_rank")
    depth = col("depth")
    chunk_starts = sequence(lit(1), depth, lit(_RANKS_PER_ROW))
    ranks = sequence(chunk_start, least(chunk_start + _RANKS_PER_ROW - 1, depth))
    return df.withColumn("first_rank", explode(chunk_starts)).withColumn(
        "rank", explode(ranks)
    )


def _candidate_list_key(product_id: Column) -> Column:
    return struct(product_id.alias("product_id"))


def _popular_list_key() -> Column:
    """Return the popularity list's key: a null product ID, in a struct so joins are null-safe."""
    return _candidate_list_key(lit(None).cast("long"))
