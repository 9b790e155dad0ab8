"""Traverse hierarchies of any depth, including cycles, by pointer jumping (path doubling).

Both functions take one row per ``node`` with its ``parent``. A node whose parent is null or not
among the nodes is a root.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_union,
    coalesce,
    col,
    concat,
    lit,
    nullif,
    size,
    struct,
    when,
)

from cartwright.operators.joins import lookup
from cartwright.sources.scratch import materialize


def trace_to_roots(nodes: DataFrame) -> DataFrame:
    """Return each node's ``root``, ``depth`` and ``n_descendants``; all null if ``circular``.

    A node is circular if it is on a cycle or leads into one. Ancestor lists are never built, so
    each iteration processes one row per node, regardless of tree depth or width.
    """
    # For the current jump distance r, `ahead` is the ancestor exactly r levels up, if any.
    # `root` and `depth` describe the farthest ancestor within r - 1 levels, and `size` counts the
    # nodes up to r - 1 levels below, including the node itself.
    state = materialize(
        _nullify_unknown_parents(nodes).select(
            "node",
            col("parent").alias("ahead"),
            col("node").alias("root"),
            lit(0).alias("depth"),
            lit(1).cast("long").alias("size"),
        )
    )
    is_unresolved = col("ahead").isNotNull()
    # Tree depths are contiguous, so if an iteration resolves no nodes, only circular ones remain.
    previous_count = None
    while (unresolved_count := state.filter(is_unresolved).count()) not in (
        0,
        previous_count,
    ):
        state = materialize(_pointer_jump(state))
        previous_count = unresolved_count

    return state.select(
        "node",
        when(~is_unresolved, col("root")).alias("root"),
        when(~is_unresolved, col("depth")).alias("depth"),
        when(~is_unresolved, col("size") - 1).alias("n_descendants"),
        is_unresolved.alias("circular"),
    )


def lineages(nodes: DataFrame, label: str) -> DataFrame:
    """Return each node's ``lineage`` (itself, then ancestors nearest first) and their ``labels``.

    Traversal stops at a root or before revisiting a node. Row size grows with depth, so prefer
    ``trace_to_roots`` unless the full paths are needed.
    """
    state = materialize(
        nodes.select(
            "node",
            nullif("parent", "node").alias("ahead"),
            array("node").alias("lineage"),
            array(label).alias("labels"),
        )
    )
    while not state.filter(col("ahead").isNotNull()).isEmpty():
        ancestors = state.select(col("node").alias("ahead"), struct("*").alias("above"))
        lineage = array_union("lineage", coalesce("above.lineage", array()))
        labels = concat("labels", coalesce("above.labels", array()))
        is_unvisited = ~array_contains(lineage, col("above.ahead"))
        state = materialize(
            lookup(state, ancestors, "ahead").select(
                "node",
                when(is_unvisited, col("above.ahead")).alias("ahead"),
                lineage.alias("lineage"),
                F.slice(labels, 1, size(lineage)).alias("labels"),
            )
        )
    return state.drop("ahead")


def _nullify_unknown_parents(nodes: DataFrame) -> DataFrame:
    known_parents = nodes.select(
        col("node").alias("parent"), col("node").alias("known_parent")
    )
    return lookup(nodes, known_parents, "parent").select(
        "node", col("known_parent").alias("parent")
    )


def _pointer_jump(state: DataFrame) -> DataFrame:
    """Extend each unresolved path by its ``ahead`` ancestor's, and add its size to that node."""
    unresolved = state.filter(col("ahead").isNotNull())
    ancestors = state.select(col("node").alias("ahead"), struct("*").alias("above"))
    extended = lookup(unresolved, ancestors, "ahead", "inner").select(
        "node",
        "above.ahead",
        "above.root",
        col("depth") + 1 + col("above.depth"),
        "size",
    )
    size_increments = unresolved.groupBy(col("ahead").alias("node")).agg(
        F.sum("size").alias("added")
    )
    return (
        state.filter(col("ahead").isNull())
        .union(extended)
        .join(size_increments, "node", "left")
        .withColumn("size", col("size") + coalesce("added", lit(0)))
        .drop("added")
    )
