"""Skew-resistant joins that stay parallel when one key holds a large share of the rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from cartwright.operators.ordered import OrderedGroups
from cartwright.operators.skew import hot_keys
from cartwright.session import shuffle_partitions
from cartwright.sources.scratch import materialize

MAX_SALTS = 1024


def lookup(
    df: DataFrame, lookup_df: DataFrame, on: str | list[str], how: str = "left"
) -> DataFrame:
    """Join ``df``, which may have hot keys, to a ``lookup_df`` with few rows per key.

    Spark broadcasts the lookup table if it is small enough. Otherwise adaptive query execution
    (AQE) splits the skewed partitions of ``df``, but only if no other operator shares the join's
    shuffles. It cannot if either side was just grouped by the key, or the result is about to be.
    Also joining on a hash of the key keeps those shuffles separate, so the split is always possible.
    """
    keys = [on] if isinstance(on, str) else on
    key_hash = F.hash(*(col(key).cast(df.schema[key].dataType) for key in keys))
    left, right = (side.withColumn("_key_hash", key_hash) for side in (df, lookup_df))
    return left.join(right, [*keys, "_key_hash"], how).drop("_key_hash")


def salted_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | list[str],
    how: str = "left",
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Join like ``lookup``, salting the hot keys of ``df``.

    AQE sees only compressed sizes, and misses hot keys whose rows compress well. Here those rows
    are salted by position, and only the lookup rows for their keys are replicated. A retried task
    reads its files in the same order, so it assigns the same salts.

    Shuffle output has no deterministic order and is expensive to sample. For such input, pass a
    materialized table with the same hot keys as ``sized_by``; rows are then salted by content.
    """
    keys = [on] if isinstance(on, str) else on
    is_hot = hot_keys(df if sized_by is None else sized_by, keys)
    if is_hot is None:
        return lookup(df, lookup_df, on, how)
    n_salts = when(
        is_hot, min(4 * shuffle_partitions(df.sparkSession), MAX_SALTS)
    ).otherwise(1)
    salt_columns = [monotonically_increasing_id()] if sized_by is None else df.columns
    salted = df.withColumn("_salt", pmod(F.hash(*salt_columns), n_salts))
    replicated = lookup_df.withColumn("_salt", explode(sequence(lit(0), n_salts - 1)))
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def asof_join(
    left: DataFrame,
    right: DataFrame,
    by: str,
    left_ts: str,
    right_ts: str,
    tiebreak: str,
) -> DataFrame:
    """Join each left row to the latest right row with the same key at or before its timestamp.

    Timestamp ties are resolved by the highest numeric ``tiebreak``. Left rows without a key, a
    timestamp or a match are kept, with nulls. Both sides are unioned into one timeline and right
    rows are forward-filled along it, so no row pairs are ever generated.
    """
    right_columns = [column for column in right.columns if column != by]
    probes = left.select(
        by,
        col(left_ts).alias("ts"),
        lit(True).alias("is_left"),
        xxhash64(*left.columns).alias("tiebreak"),
        struct(*left.columns).alias("left"),
    )
    versions = right.dropna(subset=[by, right_ts]).select(
        by,
        col(right_ts).alias("ts"),
        lit(False).alias("is_left"),
        col(tiebreak).alias("tiebreak"),
        struct(*right_columns).alias("right"),
    )
    timeline = materialize(probes.unionByName(versions, allowMissingColumns=True))
    ordered_groups = OrderedGroups(
        [by], ["ts", "is_left", "tiebreak"], sized_by=timeline
    )
    matched = ordered_groups.last_known(timeline, match="right")
    return matched.filter("is_left").select("left.*", "match.*")
