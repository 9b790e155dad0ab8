"""A word unigram model with add-one smoothing, used as a baseline for language models."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, log10

from cartwright.llm.gram_tables import count_keys, sum_weights, word_keys
from cartwright.sources.scratch import materialize


def compute_unigram_scores(docs: DataFrame, train_docs: DataFrame) -> DataFrame:
    """Return ``n_tokens``, ``n_known``, ``train_tokens`` and ``log10_probability`` per ``doc_id``.

    Tokens are a text's words plus an end-of-text marker, identified by a 64-bit hash. With N
    training tokens and vocabulary size V, a token seen c times has probability
    (c + 1) / (N + V + 1), and counts as known if c > 0. Rows that share an id are aggregated.
    """
    counts = materialize(count_keys(train_docs, word_keys))
    n_train_tokens, vocab_size = counts.agg(
        coalesce(F.sum("n"), lit(0)), count("*")
    ).first()
    weights = counts.withColumns(
        {"known": lit(1.0), "log10_count": log10(col("n") + 1)}
    )
    log10_total = math.log10(n_train_tokens + vocab_size + 1)
    return sum_weights(docs, word_keys, weights).select(
        "doc_id",
        col("n_keys").alias("n_tokens"),
        col("known").cast("long").alias("n_known"),
        lit(n_train_tokens).cast("long").alias("train_tokens"),
        (col("log10_count") - col("n_keys") * log10_total).alias("log10_probability"),
    )
