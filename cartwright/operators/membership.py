"""Filter wide rows by a list of ids, using a Bloom filter to avoid shuffling non-matching rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    expr,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

# The Bloom filter is broadcast as one row per 64-bit word.
MAX_FILTER_WORDS = 2**21
IDS_PER_WORD = 4


def split_by_bloom_filter(
    df: DataFrame, ids: DataFrame, on: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose integer column ``on`` may be in ``ids``, and all other rows.

    ``ids`` is a materialized table with the same column. Each result is a scan of ``df`` that keeps
    its columns, whatever their names. The Bloom filter's false positive rate is about 1%. It rises
    if the ids exceed the filter's capacity, but there are never false negatives.
    """
    n_words = min(ids.count() // IDS_PER_WORD + 1, MAX_FILTER_WORDS)

    def get_word_and_mask(table: DataFrame) -> tuple[Column, Column]:
        hashed = xxhash64(table[on].cast("long"))
        first, second, third = (
            call_function(
                "shiftleft", expr("1L"), shiftright(hashed, shift).cast("int")
            )
            for shift in (46, 52, 58)
        )
        return pmod(hashed, lit(n_words)), first.bitwiseOR(second).bitwiseOR(third)

    word_index, mask = get_word_and_mask(ids)
    bloom_filter = broadcast(
        ids.groupBy(word_index.alias("word")).agg(bit_or(mask).alias("bits"))
    )
    word_index, mask = get_word_and_mask(df)
    might_contain = (bloom_filter["word"] == word_index) & (
        bloom_filter["bits"].bitwiseAND(mask) == mask
    )
    return df.join(bloom_filter, might_contain, "semi"), df.join(
        bloom_filter, might_contain, "anti"
    )


def without_ids(df: DataFrame, ids: DataFrame, on: str) -> DataFrame:
    """Return the rows whose ``on`` is null or not in the materialized ``ids``.

    Only rows that pass the Bloom filter are shuffled.
    """
    candidates, unmatched = split_by_bloom_filter(df, ids, on)
    excluded_ids = ids.select(col(on).alias("listed"))
    return unmatched.union(
        candidates.join(excluded_ids, candidates[on] == excluded_ids["listed"], "anti")
    )
