"""Distributed bootstrap resampling of means."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    getbit,
    greatest,
    lit,
    log2,
    pmod,
    posexplode,
    sequence,
    shiftrightunsigned,
    sort_array,
    struct,
    xxhash64,
)

from cartwright.operators.joins import lookup
from cartwright.sources.scratch import materialize

# Bounds task memory: a shard needs one count per value per resample.
VALUES_PER_SHARD = 1024


def bootstrap_means(
    counts: DataFrame,
    keys: list[str],
    value_col: str,
    weight_col: str,
    n_resamples: int,
    values_per_shard: int = VALUES_PER_SHARD,
) -> DataFrame:
    """Return the ``mean`` of a full-size sample with replacement, per group and ``resample``.

    ``counts`` must be materialized, with one row per group and value and its frequency in
    ``weight_col``. A group's values are hashed into shards, which form the leaves of a binary tree.
    Each node splits its draws between its children with a binomial sample. A shard replays the
    splits on its path from the root and then samples its own draws, so its work grows only with
    the tree's height. Seeds depend only on the group and the node, so the means are deterministic
    across reruns and task retries.
    """
    groups = counts.groupBy(*keys).agg(
        ceil(count("*") / values_per_shard).alias("n_shards")
    )
    shards = materialize(
        lookup(counts, groups, keys)
        .groupBy(
            *keys, "n_shards", pmod(xxhash64(value_col), "n_shards").alias("shard")
        )
        .agg(
            sort_array(collect_list(struct(value_col, weight_col))).alias("rows"),
            F.sum(weight_col).alias("size"),
        )
    )
    contributions = _make_resampler(n_resamples)(
        shiftrightunsigned(xxhash64(*keys), 1),
        "shard",
        "path",
        col("rows")[value_col].cast("array<double>"),
        col("rows")[weight_col],
    )
    # Sum as decimals so that the mean does not depend on summation order.
    mean = F.sum(col("part").cast("decimal(30,12)")).cast("double")
    return (
        shards.join(_build_ancestor_paths(shards, keys), [*keys, "shard"])
        # Shards are small but slow to resample, so they must not be coalesced by size.
        .repartition(counts.sparkSession.sparkContext.defaultParallelism)
        .select(*keys, posexplode(contributions).alias("resample", "part"))
        .groupBy(*keys, "resample")
        .agg(mean.alias("mean"))
    )


def _build_ancestor_paths(shards: DataFrame, keys: list[str]) -> DataFrame:
    """Return each shard's ancestors, root first, as (height, total size, left subtree size)."""
    root_height = greatest(ceil(log2("n_shards")), lit(1)).cast("int")
    ancestors = (
        shards.drop("rows")
        .withColumn("height", explode(sequence(lit(1), root_height)))
        .withColumn("node", expr("shiftright(shard, height)"))
    )
    left_size = col("size") * (1 - getbit("shard", col("height") - 1))
    node_keys = [*keys, "height", "node"]
    nodes = ancestors.groupBy(*node_keys).agg(
        F.sum("size").alias("total"), F.sum(left_size).alias("left")
    )
    path = sort_array(collect_list(array("height", "total", "left")), asc=False)
    return (
        lookup(ancestors, nodes, node_keys)
        .groupBy(*keys, "shard")
        .agg(path.alias("path"))
    )


def _make_resampler(n_resamples: int):
    """Build a UDF that computes a shard's contribution to each resample's mean.

    It is a closure so that it is pickled by value: executors need numpy, but not this package.
    """

    def resample(seed, shard, path, values, weights):
        _, group_size, _ = path[0]
        n_draws = np.full(n_resamples, group_size)
        for height, total_size, left_size in path:
            node_rng = np.random.default_rng([seed, height, shard >> height])
            left_draws = node_rng.binomial(n_draws, left_size / total_size)
            n_draws = n_draws - left_draws if shard >> (height - 1) & 1 else left_draws
        shard_rng = np.random.default_rng([seed, 0, shard])
        draws = shard_rng.multinomial(n_draws, np.divide(weights, sum(weights)))
        return (draws * values).sum(axis=1) / group_size

    def resample_shards(*columns: pa.Array) -> pa.Array:
        shards = zip(*(column.to_pylist() for column in columns))
        return pa.array([resample(*shard) for shard in shards], pa.list_(pa.float64()))

    return arrow_udf(resample_shards, "array<double>")
