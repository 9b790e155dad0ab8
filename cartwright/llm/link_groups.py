"""Find connected components of linked documents by contracting edges in batches of bounded size.

See Lattanzi, Moseley, Suri and Vassilvitskii, "Filtering: a method for solving graph problems in
MapReduce", SPAA 2011.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    xxhash64,
)

from cartwright.operators.joins import lookup
from cartwright.sources.scratch import materialize, release

EDGES_PER_BATCH = 500_000


def find_connected_components(
    links: DataFrame, links_per_batch: int = EDGES_PER_BATCH
) -> DataFrame:
    """Label each ``id`` in the (``a``, ``b``) edges with the ``smallest`` id in its component.

    Each iteration hash-partitions the edges into batches, so high-degree nodes cause no skew. Each
    batch proposes the lowest-ranked node of each local component as its root, using a new
    pseudo-random ranking per iteration, and every node merges into its lowest-ranked candidate.
    This is at least as effective as merging into the lowest-ranked neighbor, so the number of
    iterations is logarithmic in the number of batches.
    """
    merges = []
    links = materialize(_normalize_edges(links))
    while (n_links := links.count()) or not merges:
        seed = lit(len(merges))
        batch_id = pmod(
            xxhash64("a", "b"), max(1, math.ceil(n_links / links_per_batch))
        )
        candidate_roots = (
            links.withColumns(
                {f"{endpoint}_turn": xxhash64(seed, endpoint) for endpoint in "ab"}
            )
            .groupBy(batch_id.alias("batch"))
            .applyInArrow(_union_find_batch, "id long, offer long")
        )
        merge_target = min_by("offer", xxhash64(seed, "offer")).alias("into")
        merges.append(materialize(candidate_roots.groupBy("id").agg(merge_target)))
        contracted = links
        for endpoint in "ab":
            merged = lookup(
                contracted, merges[-1].toDF(endpoint, "into"), endpoint, "inner"
            )
            contracted = merged.drop(endpoint).withColumnRenamed("into", endpoint)
        previous_links = links
        links = materialize(_normalize_edges(contracted))
        release(previous_links)

    labels = merges.pop()
    for merge in reversed(merges):
        joined = lookup(merge, labels.toDF("into", "onward"), "into")
        labels = joined.select("id", coalesce("onward", "into").alias("into"))
    min_ids = labels.groupBy("into").agg(F.min("id").alias("smallest"))
    return lookup(labels, min_ids, "into").select("id", "smallest")


def _normalize_edges(links: DataFrame) -> DataFrame:
    endpoints = least("a", "b").alias("a"), greatest("a", "b").alias("b")
    return links.filter(col("a") != col("b")).select(*endpoints).distinct()


def _union_find_batch(links: pa.Table) -> pa.Table:
    """Run union-find on one batch, indexing nodes by their pseudo-random rank."""
    ids, ranks = (
        np.concatenate([links[f"{endpoint}{suffix}"] for endpoint in "ab"])
        for suffix in ("", "_turn")
    )
    _, first_indices, endpoints = np.unique(
        ranks, return_index=True, return_inverse=True
    )
    parents = list(range(len(first_indices)))

    def find_root(node: int) -> int:
        while parents[node] != node:
            parents[node] = parents[parents[node]]
            node = parents[node]
        return node

    for a, b in zip(*endpoints.reshape(2, -1).tolist()):
        low_root, high_root = sorted((find_root(a), find_root(b)))
        parents[high_root] = low_root
    ids = ids[first_indices]
    return pa.table(
        {"id": ids, "offer": ids[[find_root(node) for node in range(len(ids))]]}
    )
