"""Modularity-based community detection using the Louvain method with synchronous updates.

See Blondel, Guillaume, Lambiotte and Lefebvre, "Fast unfolding of communities in large networks",
2008, and Traag, Waltman and van Eck, "From Louvain to Leiden", 2019, for why disconnected
communities must be split.

In each sweep, every node finds the neighbouring community with the highest modularity gain.
Applying all moves at once would only make neighbours swap communities, so moves to a larger
community are applied immediately and the rest are randomly sampled. Sampling is hash-based and
weights are integers, so the result does not depend on partitioning.
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    lit,
    max_by,
    pmod,
    stack,
    struct,
    when,
    xxhash64,
)

from cartwright.functions.columns import sum_or_zero
from cartwright.operators.components import connected_components
from cartwright.operators.joins import lookup
from cartwright.sources.scratch import materialize, release

# A level ends after this many sweeps, or once the nodes with an improving move hold at most this
# fraction of the total weight.
SWEEPS_PER_LEVEL = 8
WEIGHT_CONVERGENCE_THRESHOLD = 0.02

# Maximum fraction of nodes that may still have an improving move at convergence.
NODE_CONVERGENCE_THRESHOLD = 0.01


def detect_communities(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``strength`` (weighted degree) and ``community``.

    ``edges`` is a materialized table of undirected edges ``a``, ``b`` with an integer ``weight``.
    Duplicate edges are summed. Zero-weight edges and self-loops only add their endpoints as nodes.

    Each community is internally connected and labelled with its lowest node id. The fraction of
    non-isolated nodes that could increase modularity by moving to a neighbouring community is at
    most ``NODE_CONVERGENCE_THRESHOLD``.
    """
    weight = when(col("a") != col("b"), col("weight")).otherwise(0).alias("weight")
    both_directions = stack(lit(2), "a", "b", "b", "a").alias("node", "other")
    directed_edges = edges.select(both_directions, weight)
    nodes = materialize(
        directed_edges.groupBy("node").agg(F.sum("weight").alias("strength"))
    )
    arcs = materialize(_sum_edge_weights(directed_edges.filter("weight > 0")))
    (total_strength,) = nodes.agg(sum_or_zero("strength")).first()

    members = _coarsen(nodes.filter("strength > 0"), arcs, total_strength)
    members = _refine(members, arcs, total_strength)
    isolated_nodes = nodes.filter("strength = 0").withColumn("community", col("node"))
    return members.unionByName(isolated_nodes)


def _coarsen(nodes: DataFrame, arcs: DataFrame, total_strength: int) -> DataFrame:
    """Group nodes by local moves, then recurse on the graph with one node per community."""
    members = nodes.withColumn("community", col("node"))
    for sweep in range(SWEEPS_PER_LEVEL):
        moves = _find_best_communities(members, arcs, total_strength)
        (unconverged_strength,) = (
            moves.filter("best != community").agg(sum_or_zero("strength")).first()
        )
        if unconverged_strength <= WEIGHT_CONVERGENCE_THRESHOLD * total_strength:
            break
        members = _apply_moves(
            moves, col("is_larger") | _is_node_sampled(sweep, 0.5 if sweep else 0)
        )
    if sweep == 0:
        return members

    coarse_nodes = (
        members.groupBy("community").agg(F.sum("strength")).toDF("node", "strength")
    )
    coarse_arcs = _with_communities(arcs, members).filter("of_node != of_other")
    coarse_arcs = coarse_arcs.select("of_node", "of_other", "weight").toDF(
        *arcs.columns
    )
    coarse_arcs = materialize(_sum_edge_weights(coarse_arcs))
    coarse_members = _coarsen(
        materialize(coarse_nodes), coarse_arcs, total_strength
    ).select("node", "community")
    merged = lookup(members, coarse_members.toDF("community", "merged"), "community")
    release(coarse_arcs)
    return materialize(
        merged.select("node", "strength", col("merged").alias("community"))
    )


def _refine(members: DataFrame, arcs: DataFrame, total_strength: int) -> DataFrame:
    """Move individual nodes with decaying probability until converging on connected communities."""
    members = _split_disconnected_communities(members, arcs)
    is_connected = True
    for sweep in count():
        moves = _find_best_communities(members, arcs, total_strength)
        (unconverged_fraction,) = moves.agg(
            avg((col("best") != col("community")).cast("int"))
        ).first()
        if unconverged_fraction and unconverged_fraction > NODE_CONVERGENCE_THRESHOLD:
            members = _apply_moves(moves, _is_node_sampled(sweep, 8 / (12 + sweep)))
            is_connected = False
        elif is_connected:
            return members
        else:
            members = _split_disconnected_communities(members, arcs)
            is_connected = True


def _find_best_communities(
    members: DataFrame, arcs: DataFrame, total_strength: int
) -> DataFrame:
    """Materialize each node's ``best`` community and whether it ``is_larger`` than its own."""
    volumes = members.groupBy("community").agg(F.sum("strength").alias("volume"))
    neighbour_communities = members.select(col("node").alias("other"), "community")
    current_communities = members.select("node", "community", lit(0).alias("weight"))
    community_weights = (
        lookup(arcs, neighbour_communities, "other", "inner")
        .select(current_communities.columns)
        .union(current_communities)
        .groupBy("node", "community")
        .agg(F.sum("weight").alias("weight"))
    )
    candidates = lookup(community_weights, volumes, "community", "inner")
    candidates = lookup(
        candidates, members.withColumnRenamed("community", "home"), "node", "inner"
    )

    is_current = col("community") == col("home")
    strength = col("strength").cast("double")
    volume_without_node = col("volume") - when(is_current, strength).otherwise(0)
    gain = col("weight") * float(total_strength) - strength * volume_without_node
    size_key = struct("volume", "community")
    return materialize(
        candidates.groupBy("node", "strength", "home")
        .agg(
            max_by(size_key, struct(gain, is_current, size_key)).alias("wanted"),
            F.max(when(is_current, size_key)).alias("own"),
        )
        .selectExpr(
            "node",
            "strength",
            "home AS community",
            "wanted.community AS best",
            "wanted > own AS is_larger",
        )
    )


def _is_node_sampled(sweep: int, probability: float) -> Column:
    return pmod(xxhash64(lit(sweep), "node"), lit(2**32)) < probability * 2**32


def _apply_moves(moves: DataFrame, should_move: Column) -> DataFrame:
    community = when(should_move, col("best")).otherwise(col("community"))
    return moves.select("node", "strength", community.alias("community"))


def _split_disconnected_communities(members: DataFrame, arcs: DataFrame) -> DataFrame:
    """Split each community into its connected components, which cannot lower modularity."""
    internal_edges = _with_communities(arcs.filter("node < other"), members).filter(
        "of_node = of_other"
    )
    components = connected_components(
        internal_edges.select("node", "other").toDF("a", "b")
    )
    component_id = coalesce("component", "node").alias("part")
    node_components = materialize(
        members.join(components, "node", "left").select(
            "node", "strength", component_id
        )
    )
    labels = node_components.groupBy("part").agg(F.min("node").alias("community"))
    return materialize(lookup(node_components, labels, "part", "inner").drop("part"))


def _with_communities(arcs: DataFrame, members: DataFrame) -> DataFrame:
    for endpoint in ("node", "other"):
        endpoint_communities = members.select("node", "community").toDF(
            endpoint, f"of_{endpoint}"
        )
        arcs = lookup(arcs, endpoint_communities, endpoint, "inner")
    return arcs


def _sum_edge_weights(arcs: DataFrame) -> DataFrame:
    return arcs.groupBy("node", "other").agg(F.sum("weight").alias("weight"))
