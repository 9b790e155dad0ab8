"""Connected components by randomised contraction.

See Bögeholz, Brand and Todor, "In-database connected component analysis", ICDE 2020.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from cartwright.operators.joins import lookup
from cartwright.sources.scratch import materialize, release


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node of an undirected graph, given as edges ``a``, ``b``, with its component.

    Returns ``node`` and ``component``, the id of an arbitrary node in the component. Nodes that
    only have self-loops are omitted.

    Each iteration ranks the nodes in a new pseudo-random order. Every node points to the
    lowest-ranked among itself and its neighbours, and merges into the node two hops along those
    pointers. This shrinks any graph by a constant factor, so even chains need only O(log n)
    iterations, each cheaper than the last.
    """
    edges = materialize(_normalize_edges(edges))
    merges = []
    while not merges or not edges.isEmpty():
        merges.append(materialize(_choose_merges(edges, seed=len(merges))))
        previous_edges = edges
        edges = materialize(_contract_edges(edges, merges[-1]))
        release(previous_edges)

    labels = merges.pop()
    for merge in reversed(merges):
        parent_labels = labels.toDF("component", "merged_into")
        labels = lookup(merge, parent_labels, "component").select(
            "node", coalesce("merged_into", "component").alias("component")
        )
    return labels


def _normalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = least("a", "b").alias("a"), greatest("a", "b").alias("b")
    return edges.filter(col("a") != col("b")).select(*endpoints).distinct()


def _choose_merges(edges: DataFrame, seed: int) -> DataFrame:
    def hash_node(node_col: str) -> Column:
        return xxhash64(lit(seed), node_col)

    min_endpoint = when(hash_node("a") < hash_node("b"), col("a")).otherwise(col("b"))
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), min_endpoint.alias("offer")
    )
    pointers = candidates.groupBy("node").agg(
        min_by("offer", hash_node("offer")).alias("next")
    )
    return lookup(pointers, pointers.toDF("next", "component"), "next").select(
        "node", "component"
    )


def _contract_edges(edges: DataFrame, merges: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        merged = lookup(edges, merges.toDF(endpoint, "component"), endpoint, "inner")
        edges = merged.drop(endpoint).withColumnRenamed("component", endpoint)
    return _normalize_edges(edges)
