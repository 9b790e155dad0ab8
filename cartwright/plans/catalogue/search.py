"""Full-text search over product titles, ranked by BM25."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    explode,
    lit,
    log1p,
    lower,
    regexp_extract_all,
    size,
    sort_array,
    split,
    when,
)

from cartwright.functions.columns import ColumnOrName
from cartwright.functions.strict_json import json_string, with_json_object
from cartwright.operators.joins import lookup, salted_lookup
from cartwright.operators.ranking import top_k
from cartwright.plans.shop import is_event
from cartwright.sources.folders import job_folder, replace_folder
from cartwright.sources.scratch import materialize, release
from cartwright.sources.tables import read_tables

RESULTS_PER_SEARCH = 10

# Standard BM25 parameters: term frequency saturation (k1) and document length normalization (b).
BM25_K1 = 1.2
BM25_B = 0.75

# Scores are rounded to this many decimals for ranking. Ties go to the lower product id.
RANKING_DECIMALS = 6


def search_catalogue(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build ``title_index`` and return the top ten products for each logged search query.

    Queries are normalized to sets of terms, ignoring case and order.
    """
    output_dir = job_folder(spark, "search_catalogue", output_dir)
    products, app_log = read_tables(spark, data_dir, "products", "app_log")
    index = store_title_index(products, f"{output_dir}/title_index")
    search_events = with_json_object(
        app_log.filter(is_event("search")), "props", "fields", "q"
    )
    queries = search_events.select(
        json_string(col("fields.q")).alias("text")
    ).distinct()
    return best_matches(queries, index)


def store_title_index(products: DataFrame, path: str) -> DataFrame:
    """Write and return an inverted index with a BM25 ``score`` per ``word`` and ``product_id``."""
    term_counts = materialize(
        products.select("product_id", _tokenize("title").alias("words"))
        .select(
            "product_id", size("words").alias("length"), explode("words").alias("word")
        )
        .groupBy("product_id", "length", "word")
        .agg(count("*").alias("n_uses"))
    )
    n_titles, n_tokens = term_counts.agg(
        count_distinct("product_id"), F.sum("n_uses")
    ).first()
    doc_freq = col("count")
    term_freq = col("n_uses")
    idf = log1p((n_titles - doc_freq + 0.5) / (doc_freq + 0.5))
    relative_length = col("length") * (n_titles / (n_tokens or 1))
    length_norm = BM25_K1 * (1 - BM25_B + BM25_B * relative_length)
    score = idf * (BM25_K1 + 1) * term_freq / (term_freq + length_norm)
    postings = salted_lookup(term_counts, term_counts.groupBy("word").count(), "word")
    index = replace_folder(
        postings.select("word", "product_id", score.alias("score")), path
    )
    release(term_counts)
    return index


def best_matches(
    queries: DataFrame, index: DataFrame, k: int = RESULTS_PER_SEARCH
) -> DataFrame:
    """Return the exact top ``k`` products for each query ``text``, without scoring every match.

    A product that matches a single query term can qualify only if it is in that term's top ``k``.
    A product that matches several has a term other than the most frequent one, and is retrieved
    through its rarest term. It is pruned if even the maximum scores of the more frequent terms
    could not bring it up to the highest k-th score of any query term.
    """
    rank_order = [F.round("score", RANKING_DECIMALS).desc(), "product_id"]
    top_hits = materialize(top_k(index, ["word"], rank_order, k, "rank"))
    score_bounds = top_hits.groupBy("word").agg(
        F.max("score").alias("best"),
        F.max(when(col("rank") == k, col("score"))).alias("kth"),
    )
    term_stats = index.groupBy("word").count().join(score_bounds, "word")

    normalized = queries.select(
        sort_array(array_distinct(_tokenize("text"))).alias("words")
    )
    tokens = normalized.distinct().select(
        array_join("words", " ").alias("search_words"), explode("words").alias("word")
    )
    by_query = Window.partitionBy("search_words")
    tolerance = 10.0**-RANKING_DECIMALS
    preceding = by_query.orderBy(desc("count"), "word").rowsBetween(
        Window.unboundedPreceding, -1
    )
    threshold = coalesce(F.max("kth").over(by_query), lit(0.0)) - tolerance
    min_score = threshold - F.sum(col("best") + tolerance).over(preceding)
    terms = materialize(
        lookup(tokens, term_stats, "word", "inner").withColumn("needed", min_score)
    )

    keys = ["search_words", "product_id"]
    hits = lookup(index, terms, "word", "inner").filter(col("score") >= col("needed"))
    candidates = (
        lookup(terms, top_hits, "word", "inner").select(*keys).union(hits.select(*keys))
    )
    probes = candidates.distinct().withColumn(
        "word", explode(split("search_words", " "))
    )
    scored = (
        lookup(probes, index, ["word", "product_id"], "inner")
        .groupBy(*keys)
        .agg(F.sum("score").alias("score"))
    )
    return top_k(scored, ["search_words"], rank_order, k, "result_rank").select(
        "search_words", "result_rank", "product_id", "score"
    )


def _tokenize(text: ColumnOrName) -> Column:
    return regexp_extract_all(lower(text), lit(r"[\p{L}\p{Nd}]+"), 0)
