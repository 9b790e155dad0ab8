"""Score texts with byte-level context-tree weighting (CTW).

See Willems, Shtarkov and Tjalkens, "The context-tree weighting method: basic properties", 1995.

Each byte is encoded as eight binary decisions. Each decision, conditioned on the earlier bits, has
a context tree over the preceding bytes, whose nodes mix their own Krichevsky-Trofimov (KT) estimate
with that of their children. Counts are frozen after training, so each distinct (context, byte) pair
is scored only once. ASCII letters are lowercased.

The *subtrees* rooted at each three-byte context are independent, hold at most 65,536 counts each,
and are weighted in shards. Subtrees with the same two-byte context have up to 255 *shared nodes* (a
``limb``), which are replicated to every shard that holds one of those subtrees. The top two levels
of the tree (the ``trunk``) have a fixed size.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    ceil,
    col,
    count,
    explode,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    transform,
    xxhash64,
)

from cartwright.llm.gram_tables import MAX_HOT_KEYS, count_keys, sum_weights
from cartwright.session import shuffle_partitions
from cartwright.sources.scratch import materialize, release

# This byte never occurs in UTF-8. It pads the context before a text and marks the end of the text.
BOUNDARY_BYTE = b"\xff"
SHARED_NODE_DEPTH = 2
SUBTREE_ROOT_DEPTH = 3
MAX_DEPTH = 4
KEYS_PER_SHARD = 2**17

# Hash partitioning only balances shards and tasks if each receives several groups.
_SHARDS_PER_PARTITION = 4

_NODE_COLUMNS = ["id", "zeros", "ones", "log_weighted"]
_NODE_SCHEMA = "id long, zeros double, ones double, log_weighted double"


class _Nodes(NamedTuple):
    """Tree nodes at one depth. An id packs the context bytes, a 1 bit and the bits seen so far.

    ``log_weighted`` is the log of the weighted probability of a node's observations. ``trust`` is
    the mixing weight: the fraction of that probability that comes from the node's own estimate.
    """

    ids: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    log_weighted: np.ndarray | None = None
    trust: np.ndarray | None = None


@dataclass(frozen=True)
class ContextTreeModel:
    """A trained model: the count ``n`` of each ``key`` (``depth`` context bytes plus the next byte).

    ``limbs`` holds the sums over the children of each observed depth-2 node. ``trunk`` holds every
    possible node at depths 1 and 0, in dense arrays indexed by node id.
    """

    depth: int
    counts: DataFrame
    limbs: DataFrame
    trunk: tuple[_Nodes, _Nodes]


def train_context_tree(docs: DataFrame, depth: int = 4) -> ContextTreeModel:
    """Train a model by counting every byte in its context. Empty input gives eight bits per byte."""
    if not SHARED_NODE_DEPTH <= depth <= MAX_DEPTH:
        raise ValueError(f"depth must be from {SHARED_NODE_DEPTH} to {MAX_DEPTH}")
    counts = materialize(count_keys(docs, partial(_extract_byte_keys, depth=depth)))

    def compute_subtree_roots(shard: pa.Table) -> pa.Table:
        keys = shard["key"].to_numpy()
        n = shard["n"].to_numpy()
        roots = [_weight_subtrees(keys, n, bit, depth)[0][:4] for bit in range(8)]
        return pa.table(
            [np.concatenate(column) for column in zip(*roots)], _NODE_COLUMNS
        )

    def compute_shared_nodes(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, _ = _build_parent_nodes(
                _Nodes(*map(np.asarray, batch.columns)), SHARED_NODE_DEPTH
            )
            yield pa.record_batch(list(nodes[:4]), _NODE_COLUMNS)

    n_shards = _choose_shard_count(docs.sparkSession, counts.count())
    shards = counts.groupBy(
        pmod(xxhash64(_extract_context("key", SUBTREE_ROOT_DEPTH)), lit(n_shards))
    )
    shared_sums = materialize(
        _aggregate_by_parent(
            shards.applyInArrow(compute_subtree_roots, _NODE_SCHEMA), SUBTREE_ROOT_DEPTH
        )
    )
    sums = _aggregate_by_parent(
        shared_sums.mapInArrow(compute_shared_nodes, _NODE_SCHEMA), SHARED_NODE_DEPTH
    ).toArrow()
    ids, *values = (column.to_numpy() for column in sums.columns)
    dense = np.zeros((len(values), 256**SHARED_NODE_DEPTH))
    dense[:, ids] = values
    depth1_nodes, _ = _build_parent_nodes(
        _Nodes(np.arange(256**SHARED_NODE_DEPTH), *dense), depth=1
    )
    return ContextTreeModel(
        depth,
        counts,
        shared_sums,
        (depth1_nodes, _build_parent_nodes(depth1_nodes, depth=0)[0]),
    )


def compute_code_lengths(
    docs: DataFrame,
    model: ContextTreeModel,
    is_unseen: Column | bool = True,
    max_hot_keys: int = MAX_HOT_KEYS,
) -> DataFrame:
    """Return ``n_bytes``, the code length in ``bits``, and ``bits_per_byte`` for each ``doc_id``.

    The end-of-text marker is encoded as an extra byte and counts towards ``bits_per_byte``, so an
    empty text also has a finite rate. Rows with the same id are aggregated. ``is_unseen`` may be
    false for rows the model was trained on, which avoids counting their contexts again.
    """
    depth, top_levels = model.depth, model.trunk
    extract_keys = partial(_extract_byte_keys, depth=depth)

    def score_shard(shard: pa.Table, shared_sums: pa.Table) -> pa.Table:
        keys, key_indices = np.unique(shard["key"].to_numpy(), return_inverse=True)
        n, n_trained = (
            np.bincount(key_indices, shard[name].to_numpy())
            for name in ("n", "n_trained")
        )
        # No real node has id 0, so use it as a zero-count sentinel for all unseen nodes.
        sums = _Nodes(
            *(np.append(0, shared_sums[name].to_numpy()) for name in _NODE_COLUMNS)
        )
        shared_nodes, _ = _build_parent_nodes(sums, SHARED_NODE_DEPTH)
        shared_index = pd.Index(shared_nodes.ids)
        bits = np.zeros(len(keys))
        for bit in range(8):
            _, probs = _weight_subtrees(keys, n_trained, bit, depth)
            ids, is_one = _get_leaf_ids_and_bits(keys, bit)
            node_indices = shared_index.get_indexer(
                ids & _low_bytes_mask(SHARED_NODE_DEPTH + 1)
            ).clip(0)
            probs = _mix_kt_probabilities(shared_nodes, node_indices, is_one, probs)
            for nodes in top_levels:
                probs = _mix_kt_probabilities(
                    nodes, ids % len(nodes.ids), is_one, probs
                )
            bits -= np.log2(probs)
        return pa.table({"key": keys, "n": n.astype(np.int64), "bits": bits})

    unseen_counts = materialize(count_keys(docs.where(lit(is_unseen)), extract_keys))
    trained_counts = model.counts.withColumn("n_trained", col("n"))
    sharded_dfs = _assign_shards(
        trained_counts.union(unseen_counts.withColumn("n_trained", lit(0))), model.limbs
    )
    ngram_groups, node_groups = (df.groupBy("shard") for df in sharded_dfs)
    code_lengths = materialize(
        ngram_groups.cogroup(node_groups).applyInArrow(
            score_shard, "key long, n long, bits double"
        )
    )
    release(unseen_counts)
    return sum_weights(docs, extract_keys, code_lengths, max_hot_keys).select(
        "doc_id",
        (col("n_keys") - col("n_rows")).alias("n_bytes"),
        "bits",
        (col("bits") / col("n_keys")).alias("bits_per_byte"),
    )


def _low_bytes_mask(n_bytes: int) -> int:
    return (1 << 8 * n_bytes) - 1


def _extract_byte_keys(text: bytes, depth: int) -> np.ndarray:
    """Pack each byte, including the end marker, with its context into a big-endian integer."""
    padded = BOUNDARY_BYTE * 7 + text.lower() + BOUNDARY_BYTE
    return np.ndarray(len(text) + 1, ">i8", padded, strides=1) & _low_bytes_mask(
        depth + 1
    )


def _extract_context(column: str, n_bytes: int) -> Column:
    """Extract the last ``n_bytes`` of context from a key or node id."""
    return shiftright(column, 8).bitwiseAND(_low_bytes_mask(n_bytes))


def _choose_shard_count(spark: SparkSession, n_keys: int) -> int:
    return max(
        _SHARDS_PER_PARTITION * shuffle_partitions(spark),
        math.ceil(n_keys / KEYS_PER_SHARD),
    )


def _aggregate_by_parent(nodes: DataFrame, depth: int) -> DataFrame:
    """Sum the statistics of the nodes at ``depth`` by parent id."""
    parent_id = col("id").bitwiseAND(_low_bytes_mask(depth))
    return nodes.groupBy(parent_id).sum(*_NODE_COLUMNS[1:]).toDF(*_NODE_COLUMNS)


def _assign_shards(
    ngrams: DataFrame, shared_sums: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Add ``shard`` to both materialized tables, co-locating each subtree with its shared nodes.

    Skewed two-byte contexts are salted to spread their subtrees over several shards. A subtree is
    never split, and only the shared nodes are replicated.
    """
    n_keys = ngrams.count()
    n_shards = _choose_shard_count(ngrams.sparkSession, n_keys)
    ngrams = ngrams.withColumn("limb", _extract_context("key", SHARED_NODE_DEPTH))
    n_salts = least(
        ceil(count("*") * _SHARDS_PER_PARTITION * n_shards / max(n_keys, 1)), lit(256)
    )
    # Small enough to broadcast: at most one row per two-byte context.
    salt_counts = broadcast(
        materialize(ngrams.groupBy("limb").agg(n_salts.alias("n_lanes")))
    )

    def get_shard(salt: Column) -> Column:
        return pmod(xxhash64("limb", salt), lit(n_shards))

    subtree_shard = get_shard(
        pmod(xxhash64(_extract_context("key", SUBTREE_ROOT_DEPTH)), "n_lanes")
    )
    replica_shards = array_distinct(
        transform(sequence(lit(0), col("n_lanes") - 1), get_shard)
    )
    shared_sums = shared_sums.withColumn(
        "limb", _extract_context("id", SHARED_NODE_DEPTH)
    ).join(salt_counts, "limb")
    return (
        ngrams.join(salt_counts, "limb").select(
            "key", "n", "n_trained", subtree_shard.alias("shard")
        ),
        shared_sums.select(*_NODE_COLUMNS, explode(replica_shards).alias("shard")),
    )


def _get_leaf_ids_and_bits(keys: np.ndarray, bit: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the id of the leaf that predicts ``bit`` of each key's byte, and that bit's value."""
    return (keys & ~255) | (256 | keys & 255) >> (bit + 1), keys >> bit & 1


def _weight_subtrees(
    keys: np.ndarray, counts: np.ndarray, bit: int, depth: int
) -> tuple[_Nodes, np.ndarray]:
    """Weight subtrees bottom-up and return their roots and the probability of each key's bit.

    Keys unseen in training have a count of zero and do not affect any node. If the tree ends at
    the shared nodes, each is given a single child, which leaves the probabilities unchanged.
    """
    ids, is_one = _get_leaf_ids_and_bits(keys, bit)
    nodes = _Nodes(ids, counts * (1 - is_one), counts * is_one)
    node_indices = np.arange(len(keys))
    probs = 0.0
    for level in range(max(depth, SUBTREE_ROOT_DEPTH), SHARED_NODE_DEPTH, -1):
        nodes, parent_indices = _build_parent_nodes(nodes, level)
        node_indices = parent_indices[node_indices]
        probs = _mix_kt_probabilities(nodes, node_indices, is_one, probs)
    return nodes, probs


def _build_parent_nodes(children: _Nodes, depth: int) -> tuple[_Nodes, np.ndarray]:
    """Return the nodes at ``depth`` and each child's parent index. Raw counts produce leaves."""
    ids, parent_indices = np.unique(
        children.ids & _low_bytes_mask(depth + 1), return_inverse=True
    )
    zeros = np.bincount(parent_indices, children.zeros)
    ones = np.bincount(parent_indices, children.ones)
    lgamma_zeros, lgamma_ones, lgamma_total = _log_gamma(
        np.stack([zeros + 0.5, ones + 0.5, zeros + ones + 1])
    )
    log_kt = lgamma_zeros + lgamma_ones - lgamma_total - math.log(math.pi)
    if children.log_weighted is None:
        return _Nodes(ids, zeros, ones, log_kt, np.ones_like(log_kt)), parent_indices
    log_sum = np.logaddexp(log_kt, np.bincount(parent_indices, children.log_weighted))
    return (
        _Nodes(ids, zeros, ones, log_sum - math.log(2), np.exp(log_kt - log_sum)),
        parent_indices,
    )


def _mix_kt_probabilities(
    nodes: _Nodes, node_indices: np.ndarray, is_one: np.ndarray, child_probs
) -> np.ndarray:
    """Mix the KT probability of each bit at its node with the probability from the child node."""
    zeros = nodes.zeros[node_indices]
    ones = nodes.ones[node_indices]
    kt_weight = nodes.trust[node_indices]
    return (
        kt_weight * (np.where(is_one, ones, zeros) + 0.5) / (zeros + ones + 1)
        + (1 - kt_weight) * child_probs
    )


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Compute log-gamma by Stirling's series at x + 6 (accurate to ten decimals), shifted back to x."""
    z = x + 6
    z_squared = z * z
    series = (
        1 / 12 - (1 / 360 - (1 / 1260 - 1 / 1680 / z_squared) / z_squared) / z_squared
    ) / z
    rising_factorial = math.prod((x + step for step in range(1, 6)), start=x)
    return (
        (z - 0.5) * np.log(z)
        - z
        + math.log(2 * math.pi) / 2
        + series
        - np.log(rising_factorial)
    )
