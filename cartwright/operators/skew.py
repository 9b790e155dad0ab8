"""Detect hot keys, which have too many rows for one task.

Detection uses a sample. False negatives and positives affect load balancing, never results.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, xxhash64

from cartwright.session import shuffle_partitions

SAMPLE_FRACTION = 0.02
MIN_SAMPLED_ROWS = 4
MAX_HOT_KEYS = 1000


def hot_keys(df: DataFrame, keys: list[str]) -> Column | None:
    """Return a predicate for keys filling at least half a shuffle partition, or None if none do.

    Scans the key columns once. If there are more than ``MAX_HOT_KEYS``, the most frequent are
    selected, and each of the rest holds less than 0.1% of the rows.
    """
    key_hash = xxhash64(*(col(key).cast(df.schema[key].dataType) for key in keys))
    sample = df.select(key_hash.alias("key_hash")).sample(SAMPLE_FRACTION, seed=0)
    counts = dict(
        sample.rollup("key_hash").count().orderBy(desc("count")).take(MAX_HOT_KEYS + 1)
    )
    rows_per_partition = counts.pop(None, 0) / shuffle_partitions(df.sparkSession)
    hot_hashes = [
        key
        for key, count in counts.items()
        if count >= max(rows_per_partition / 2, MIN_SAMPLED_ROWS)
    ]
    return key_hash.isin(hot_hashes) if hot_hashes else None


def thin_floods(df: DataFrame, keys: list[str]) -> DataFrame:
    """Drop exact duplicates among rows whose ``keys`` are hot, leaving other rows unchanged.

    No partition key can separate identical rows, so a heavily duplicated row would skew one task.
    The remaining duplicates can be dropped downstream once co-located, with no extra shuffle.
    """
    is_hot = hot_keys(df, keys)
    if is_hot is None:
        return df
    return df.filter(~is_hot).union(df.filter(is_hot).distinct())
