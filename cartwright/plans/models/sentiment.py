"""Detect negative sentiment in review text."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_append, col, count_if, exp, explode, ln, when

from cartwright.functions.columns import sum_or_zero
from cartwright.functions.text import tokenize_words
from cartwright.functions.times import instant
from cartwright.operators.joins import salted_lookup
from cartwright.plans.models.training import DEFAULT_CUTOFF
from cartwright.sources.folders import job_folder, replace_folder
from cartwright.sources.scratch import materialize, release
from cartwright.sources.tables import read_table

MAX_NEGATIVE_STARS = 3

# Additive smoothing: neutral occurrences added to each word, so that rare words have little effect.
SMOOTHING_PSEUDOCOUNT = 20

# Sentinel token appended once to every review. Its log-odds represent the class prior.
PRIOR_WORD = ""


def predict_review_sentiment(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Score negative sentiment for reviews that are unrated or written on or after ``cutoff``.

    A naive Bayes model is trained on all words in rated reviews before the cutoff and saved as
    ``sentiment_model``, a table of log-odds per word. Scoring joins to this table, so vocabulary
    size is unlimited. ``unhappy`` is the label derived from the star rating, if there is one.
    """
    output_dir = job_folder(spark, "predict_review_sentiment", output_dir)
    stars = col("stars")
    is_unhappy = when(stars.between(1, 5), stars <= MAX_NEGATIVE_STARS)
    tokens = read_table(spark, data_dir, "reviews").withColumns(
        {
            "unhappy": is_unhappy,
            "word": explode(array_append(tokenize_words("body"), PRIOR_WORD)),
        }
    )
    is_training = is_unhappy.isNotNull() & (col("written_ts") < instant(cutoff))
    word_counts = materialize(
        tokens.filter(is_training)
        .groupBy("word")
        .agg(
            count_if("unhappy").alias("n_unhappy"),
            count_if(~is_unhappy).alias("n_happy"),
        )
    )
    model = replace_folder(_log_odds(word_counts), f"{output_dir}/sentiment_model")
    release(word_counts)

    to_score = tokens.filter(~is_training).select("review_id", "unhappy", "word")
    return (
        salted_lookup(to_score, model, "word")
        .groupBy("review_id", "unhappy")
        .agg((1 / (1 + exp(-sum_or_zero("log_odds")))).alias("unhappy_score"))
    )


def _log_odds(word_counts: DataFrame) -> DataFrame:
    """Return per-word log-odds of a negative review, as decimals so sums are order-independent."""
    n_unhappy = col("n_unhappy")
    n_happy = col("n_happy")
    is_prior = col("word") == PRIOR_WORD
    unhappy_share = (sum_or_zero(n_unhappy) + 1) / (
        sum_or_zero(n_unhappy + n_happy) + 2
    )
    (share,) = word_counts.filter(~is_prior).agg(unhappy_share).first()
    odds = when(is_prior, (n_unhappy + 1) / (n_happy + 1)).otherwise(
        (n_unhappy / share + SMOOTHING_PSEUDOCOUNT)
        / (n_happy / (1 - share) + SMOOTHING_PSEUDOCOUNT)
    )
    return word_counts.select("word", ln(odds).cast("decimal(12,9)").alias("log_odds"))
