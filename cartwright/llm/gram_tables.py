"""Count the n-grams in a corpus, and sum a lookup table's weights over each document's n-grams.

N-grams are represented as 64-bit keys. A ``KeyExtractor`` returns the keys of one text.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, coalesce, col, count, expr, floor, lit, log2
from xxhash import xxh3_64_intdigest

from cartwright.llm.corpus import select_text_bytes
from cartwright.llm.word_arrays import count_distinct_pairs

KeyExtractor = Callable[[bytes], np.ndarray]

MAX_HOT_KEYS = 2**20
KEYS_PER_COUNT = 2**21
KEYS_PER_LOOKUP = 2**19

# Fixed-size Bloom filter: a key's low bits select a word, and three higher fields select its bits.
_BLOOM_FILTER_WORDS = 2**20
_BLOOM_FILTER_SHIFTS = (20, 26, 32)


def word_keys(text: bytes) -> np.ndarray:
    """Lowercase ASCII letters, split on ASCII whitespace, and hash each word plus an end marker."""
    words = [*text.lower().split(), b""]
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words)).view(
        np.int64
    )


def count_keys(docs: DataFrame, extract_keys: KeyExtractor) -> DataFrame:
    """Return each distinct ``key`` in the documents with its occurrence count ``n``."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, keys in _iter_key_batches(batches, extract_keys, KEYS_PER_COUNT):
            yield pa.record_batch(
                list(np.unique(keys, return_counts=True)), ["key", "n"]
            )

    partial_counts = select_text_bytes(docs).mapInArrow(
        count_partition, "key long, n long"
    )
    return partial_counts.groupBy("key").agg(F.sum("n").alias("n"))


def sum_weights(
    docs: DataFrame,
    extract_keys: KeyExtractor,
    table: DataFrame,
    max_hot_keys: int = MAX_HOT_KEYS,
) -> DataFrame:
    """Return ``n_rows``, ``n_keys`` and the sum of each weight over the keys of each ``doc_id``.

    ``table`` must be materialized, with a unique ``key``, its frequency ``n``, and weights of type
    double in all other columns. Keys missing from it have zero weight.

    The most frequent keys, up to ``max_hot_keys``, would skew the join, so they are broadcast and
    looked up map-side. All other keys are deduplicated per document and joined to the sharded
    table. An 8 MiB Bloom filter drops most missing keys before the join.
    """
    weight_cols = [column for column in table.columns if column not in ("key", "n")]
    is_hot = build_hot_key_predicate(table, max_hot_keys)
    hot_table = table.where(is_hot).toArrow()
    broadcast_lookup = docs.sparkSession.sparkContext.broadcast(
        (
            hot_table["key"].to_numpy(),
            [np.append(hot_table[weight].to_numpy(), 0.0) for weight in weight_cols],
            _build_bloom_filter(table.where(~is_hot)),
        )
    )
    names = ["doc_id", "key", "n_keys", *(f"hot_{weight}" for weight in weight_cols)]
    types = ["long"] * 3 + ["double"] * len(weight_cols)

    def look_up_hot_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield a row of hot-key sums per document, and a row with null sums per remaining key.

        In both cases, ``n_keys`` is the number of the document's keys that the row accounts for.
        """
        hot_keys, hot_weights, bloom_filter = broadcast_lookup.value
        hot_index = pd.Index(hot_keys)
        for doc_ids, sizes, keys in _iter_key_batches(
            batches, extract_keys, KEYS_PER_LOOKUP
        ):
            doc_indices = np.repeat(np.arange(len(doc_ids)), sizes)
            hot_positions = hot_index.get_indexer(keys)
            sums = [
                np.bincount(doc_indices, values[hot_positions], len(doc_ids))
                for values in hot_weights
            ]
            unresolved = np.flatnonzero(hot_positions < 0)
            unresolved = unresolved[_may_contain(bloom_filter, keys[unresolved])]
            n_resolved = sizes - np.bincount(
                doc_indices[unresolved], minlength=len(doc_ids)
            )
            # Use the document id as a placeholder join key to spread these rows evenly.
            yield pa.record_batch([doc_ids, doc_ids, n_resolved, *sums], names)

            codes, cold_keys = pd.factorize(keys[unresolved])
            cold_doc_indices, codes, counts = count_distinct_pairs(
                doc_indices[unresolved], codes
            )
            null_sums = [pa.nulls(len(codes), pa.float64())] * len(weight_cols)
            yield pa.record_batch(
                [doc_ids[cold_doc_indices], cold_keys[codes], counts, *null_sums], names
            )

    def aggregate_weight(weight: str) -> Column:
        row_weight = coalesce(f"hot_{weight}", col("n_keys") * col(weight), lit(0.0))
        return F.sum(row_weight).alias(weight)

    rows = select_text_bytes(docs).mapInArrow(
        look_up_hot_keys, ", ".join(map(" ".join, zip(names, types)))
    )
    return (
        rows.join(table.where(~is_hot).drop("n"), "key", "left")
        .groupBy("doc_id")
        .agg(
            count(f"hot_{weight_cols[0]}").alias("n_rows"),
            F.sum("n_keys").alias("n_keys"),
            *map(aggregate_weight, weight_cols),
        )
    )


def _iter_key_batches(
    batches: Iterable[pa.RecordBatch], extract_keys: KeyExtractor, target_size: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield document ids, per-document key counts and keys in batches of about ``target_size`` keys."""
    for batch in batches:
        doc_ids = batch["doc_id"].to_numpy()
        buffer, n_buffered = [], 0
        for row, text in enumerate(batch["text"], start=1):
            buffer.append(extract_keys(text.as_py()))
            n_buffered += len(buffer[-1])
            if n_buffered >= target_size or row == len(doc_ids):
                sizes = np.array([len(doc_keys) for doc_keys in buffer])
                keys = np.concatenate(buffer)
                buffer, n_buffered = [], 0
                yield doc_ids[row - len(sizes) : row], sizes, keys


def build_hot_key_predicate(table: DataFrame, limit: int) -> Column:
    """Build a predicate matching at most ``limit`` of the most frequent keys, excluding singletons."""
    bucket = floor(4 * log2("n"))
    histogram = (
        table.where("n > 1").groupBy(bucket).agg(F.min("n"), count("*")).collect()
    )
    predicate, cumulative_keys = lit(False), 0
    for _, min_count, n_keys in sorted(histogram, reverse=True):
        cumulative_keys += n_keys
        if cumulative_keys <= limit:
            predicate = col("n") >= min_count
    return predicate


def _build_bloom_filter(table: DataFrame) -> np.ndarray:
    bitmask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(key, {shift}) & 63))"
        for shift in _BLOOM_FILTER_SHIFTS
    )
    word_index = col("key").bitwiseAND(_BLOOM_FILTER_WORDS - 1).alias("word")
    nonzero_words = (
        table.groupBy(word_index).agg(bit_or(expr(bitmask_sql)).alias("bits")).toArrow()
    )
    words = np.zeros(_BLOOM_FILTER_WORDS, np.int64)
    words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return words


def _may_contain(bloom_filter: np.ndarray, keys: np.ndarray) -> np.ndarray:
    words = bloom_filter[keys & (_BLOOM_FILTER_WORDS - 1)]
    return np.all(
        [(words >> ((keys >> shift) & 63)) & 1 for shift in _BLOOM_FILTER_SHIFTS],
        axis=0,
    )
