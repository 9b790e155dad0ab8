"""A word n-gram model with interpolated modified Kneser-Ney smoothing, stored as a sharded table.

See Chen and Goodman, "An empirical study of smoothing techniques for language modeling", 1998.

The table holds one weight per n-gram: the gain in the last word's log probability relative to
backing off, plus the n-gram's back-off weight as the next word's context. A text's log
probability is then a constant per token plus the weights of all its n-grams, so scoring needs one
join and no regrouping by position.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, element_at, expr, least, lit, log10

from cartwright.llm.corpus import select_text_bytes
from cartwright.llm.gram_tables import MAX_HOT_KEYS, sum_weights, word_keys
from cartwright.sources.scratch import materialize, release

# Number of words, including unseen ones, over which the discounted unigram mass is distributed.
VOCABULARY_SIZE = 10**7

_EMPTY_NGRAM_KEY = 0
_HASH_MULTIPLIER = 0x2545F4914F6CDD1D
_TEXTS_PER_BATCH = 256


@dataclass(frozen=True)
class KneserNeyModel:
    """A trained model. ``grams`` has each n-gram's ``key``, count ``n`` and log10 ``weight``."""

    order: int
    grams: DataFrame
    log10_unknown_word: float


def hash_tokens(text: bytes) -> np.ndarray:
    """Return a text's word hashes, with the same boundary token at both ends.

    Consecutive repeats of a word are offset by their position in the run. Otherwise an n-gram
    model would give a very low perplexity to one common word repeated many times.
    """
    word_hashes = word_keys(text)
    positions = np.arange(len(word_hashes))
    run_starts = np.maximum.accumulate(
        np.where(word_hashes != np.roll(word_hashes, 1), positions, 0)
    )
    return np.concatenate([word_hashes[-1:], word_hashes + (positions - run_starts)])


def train_kneser_ney(docs: DataFrame, order: int = 3) -> KneserNeyModel:
    """Train a model on every row of ``docs``. Empty input gives a uniform distribution."""
    ngram_counts = materialize(_count_ngrams(docs, order))
    # Lower orders use continuation counts, except for n-grams that start a text.
    continuation_counts = ngram_counts.groupBy(col("suffix").alias("key")).agg(
        F.count("*").alias("n_before")
    )
    adjusted_counts = materialize(
        _join_lower_order_ngrams(order, ngram_counts, continuation_counts).select(
            *ngram_counts.columns, coalesce("n_before", "n").alias("mass")
        )
    )
    release(ngram_counts)

    discount = _discount(adjusted_counts, order)
    contexts = materialize(
        adjusted_counts.groupBy("prefix").agg(
            F.sum("mass").alias("total"),
            (F.sum(discount) / F.sum("mass")).alias("backoff"),
        )
    )
    empty_context = contexts.filter(col("prefix") == _EMPTY_NGRAM_KEY).first()
    discounted_probs = materialize(
        adjusted_counts.join(contexts, "prefix")
        .withColumn("own", (col("mass") - discount) / col("total"))
        .select("order", "key", "suffix", "n", "own", "backoff")
    )
    release(adjusted_counts)

    log_backoffs = contexts.select(
        col("prefix").alias("key"), log10("backoff").alias("toll")
    )
    weight = (col("gain") + coalesce("toll", lit(0.0))).alias("weight")
    gains = _join_lower_order_ngrams(
        order, _compute_interpolation_gains(discounted_probs, order), log_backoffs
    )
    ngrams = materialize(gains.select("key", "n", weight))
    release(discounted_probs, contexts)
    unknown_word_prob = (
        empty_context.backoff if empty_context else 1.0
    ) / VOCABULARY_SIZE
    return KneserNeyModel(order, ngrams, math.log10(unknown_word_prob))


def compute_perplexities(
    docs: DataFrame, model: KneserNeyModel, max_hot_keys: int = MAX_HOT_KEYS
) -> DataFrame:
    """Compute ``n_tokens``, ``log10_probability`` and ``perplexity`` for each ``doc_id``.

    End-of-text counts as a token, so an empty text has one. Rows that share an id are aggregated.
    """
    order = model.order

    def extract_keys(text: bytes) -> np.ndarray:
        return _extract_ngram_keys(text, order)[1:, 1:].ravel()

    n_tokens = expr(f"n_keys div {order}")
    log10_probability = col("weight") + n_tokens * model.log10_unknown_word
    return sum_weights(docs, extract_keys, model.grams, max_hot_keys).select(
        "doc_id",
        n_tokens.alias("n_tokens"),
        log10_probability.alias("log10_probability"),
        F.pow(10.0, -log10_probability / n_tokens).alias("perplexity"),
    )


def estimate_discounts(counts_of_counts: list[int]) -> list[float]:
    """Estimate the discounts for counts of 1, 2 and 3+, given how many n-grams have counts 1 to 4.

    Falls back to 0.5, 1.0 and 1.5 when there is too little data for a usable estimate.
    """
    if all(counts_of_counts):
        n = [0, *counts_of_counts]
        y = n[1] / (n[1] + 2 * n[2])
        estimates = [
            count - (count + 1) * y * n[count + 1] / n[count] for count in (1, 2, 3)
        ]
        if min(estimates) > 0:
            return estimates
    return [0.5, 1.0, 1.5]


def _extract_ngram_keys(text: bytes, order: int) -> np.ndarray:
    """Return keys where [n, i] is the n-gram ending at token i, or the empty key if none fits."""
    tokens = hash_tokens(text)
    keys = np.full((order + 1, len(tokens)), _EMPTY_NGRAM_KEY, np.int64)
    for n in range(1, order + 1):
        hashes = (np.roll(keys[n - 1], 1) + tokens)[n - 1 :] * _HASH_MULTIPLIER
        keys[n, n - 1 :] = hashes ^ ((hashes >> 32) & 0xFFFFFFFF)
    return keys


def _count_ngrams(docs: DataFrame, order: int) -> DataFrame:
    """Count each n-gram, keeping the keys of its prefix and suffix (n-1)-grams."""
    columns = ["order", "key", "prefix", "suffix"]

    def extract_ngrams(text: bytes) -> np.ndarray:
        keys = _extract_ngram_keys(text, order)
        n, i = np.nonzero(keys[:, 1:] != _EMPTY_NGRAM_KEY)
        return np.stack([n, keys[n, i + 1], keys[n - 1, i], keys[n - 1, i + 1]])

    def iter_ngram_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, len(batch), _TEXTS_PER_BATCH):
                texts = batch["text"].slice(offset, _TEXTS_PER_BATCH).to_pylist()
                yield pa.record_batch(
                    list(np.hstack([extract_ngrams(text) for text in texts])), columns
                )

    ngrams = select_text_bytes(docs).mapInArrow(
        iter_ngram_batches, ", ".join(f"{name} long" for name in columns)
    )
    return ngrams.groupBy(*columns).agg(F.count("*").alias("n"))


def _join_lower_order_ngrams(
    order: int, ngrams: DataFrame, lookup_table: DataFrame
) -> DataFrame:
    """Left-join lower-order n-grams on ``key``; top-order rows skip the shuffle and get nulls."""
    joined = ngrams.filter(col("order") < order).join(lookup_table, "key", "left")
    return joined.unionByName(
        ngrams.filter(col("order") == order), allowMissingColumns=True
    )


def _discount(adjusted_counts: DataFrame, order: int) -> Column:
    rows = (
        adjusted_counts.filter("mass <= 4").groupBy("order", "mass").count().collect()
    )
    counts_of_counts = {(n, mass): count for n, mass, count in rows}
    discounts = [
        discount
        for n in range(1, order + 1)
        for discount in estimate_discounts(
            [counts_of_counts.get((n, mass), 0) for mass in (1, 2, 3, 4)]
        )
    ]
    discount_index = 3 * (col("order") - 1) + least("mass", lit(3))
    return element_at(lit(discounts), discount_index.cast("int"))


def _compute_interpolation_gains(discounted_probs: DataFrame, order: int) -> DataFrame:
    """Interpolate order by order and compute ``gain`` as log10(probability / back-off term)."""
    backoff_prob = col("backoff") * col("lower")
    levels = [
        discounted_probs.filter("order = 1").withColumn(
            "lower", lit(1 / VOCABULARY_SIZE)
        )
    ]
    for n in range(2, order + 1):
        lower_probs = (
            levels[-1].select("key", col("own") + backoff_prob).toDF("suffix", "lower")
        )
        levels.append(
            discounted_probs.filter(col("order") == n).join(lower_probs, "suffix")
        )
    gain = log10(1 + col("own") / backoff_prob)
    return reduce(DataFrame.unionByName, levels).select(
        "order", "key", "n", gain.alias("gain")
    )
