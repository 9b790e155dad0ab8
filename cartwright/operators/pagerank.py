"""Weighted PageRank, iterated to convergence.

Teleportation and the score of dangling nodes are both distributed uniformly, so the ranks are
proportional to the solution of ``x = 1 + damping * (incoming contributions of x)``. Iterating
that equation needs no global sum between steps, and several steps run as one Spark query.

Nodes are hashed into logical partitions (the ``lane`` column), and each link is stored in its
target's partition. In each step, partitions exchange messages: arrays of the ranks that the
receiver's links need. The mapping of ranks to array slots is computed once, so a step shuffles no
node ids, and at most one value per link.
"""

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    dense_rank,
    expr,
    first,
    flatten,
    greatest,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    try_divide,
    xxhash64,
)

from cartwright.operators.joins import lookup
from cartwright.session import shuffle_partitions
from cartwright.sources.scratch import materialize, release

STEPS_PER_PASS = 8

# Maximum node count for the one-off broadcast join that computes each link's share and slot.
MAX_BROADCAST_NODES = 200_000

# Approximate maximum number of links per partition. Contributions to a node with a higher
# in-degree are pre-aggregated in the source partitions to avoid a skewed task.
LINKS_PER_LANE = 100_000


def pagerank(
    links: DataFrame, damping: float = 0.85, tolerance: float = 1e-8
) -> DataFrame:
    """Compute the PageRank ``score`` of every ``node`` in ``links``, normalized to sum to 1.

    ``links`` has ``source``, ``target`` and ``weight``. A link of weight 0 only declares its
    nodes. Iteration stops when the largest relative change in a step is at most ``tolerance``.
    """
    n_partitions = max(
        shuffle_partitions(links.sparkSession), links.count() // LINKS_PER_LANE
    )
    nodes = materialize(_partition_nodes(links, n_partitions))
    transitions = materialize(_transition_weights(links, nodes, n_partitions, damping))
    # Partition and sort the links once. If an executor is lost, its cached partitions are reread.
    in_links = _incoming_links(transitions, nodes).persist()
    routes = _build_routing_table(transitions).persist()
    try:
        in_links.count()
        routes.count()
        initial_ranks = nodes.select("lane", "node", lit(1.0).alias("rank"))
        ranks = _iterate_until_converged(
            in_links, routes, initial_ranks, damping, tolerance
        )
    finally:
        in_links.unpersist()
        routes.unpersist()
    release(nodes, transitions)
    total = ranks.agg(F.sum("rank")).scalar()
    return ranks.select("node", (col("rank") / total).alias("score"))


def _iterate_until_converged(
    links: DataFrame,
    routes: DataFrame,
    ranks: DataFrame,
    damping: float,
    tolerance: float,
) -> DataFrame:
    to_release = []
    change_bound = float("inf")
    extrapolate = True
    while True:
        iterates = materialize(_iterate(links, routes, ranks))
        release(*to_release)
        to_release = [iterates]
        change, relative_change, products = _convergence_metrics(iterates)
        # Plain iteration always shrinks the change by the damping factor. Disable extrapolation
        # if it ever does worse than that bound, to guarantee convergence.
        extrapolate = extrapolate and 0 < change <= change_bound
        change_bound = change * damping**STEPS_PER_PASS

        rank = col(iterates.columns[-1])
        if extrapolate:
            column_weights = zip(
                iterates.columns[-STEPS_PER_PASS:], _extrapolation_weights(products)
            )
            rank = greatest(
                sum(col(name) * weight for name, weight in column_weights), lit(1.0)
            )
        ranks = iterates.select("lane", "node", rank.alias("rank"))
        if relative_change <= tolerance:
            return ranks


def _partition_id(node: str, n_partitions: int) -> Column:
    return pmod(xxhash64(node), n_partitions).cast("int")


def _repartition_by(rows: DataFrame, partition_col: str = "lane") -> DataFrame:
    return rows.repartition(shuffle_partitions(rows.sparkSession), partition_col)


def _partition_nodes(links: DataFrame, n_partitions: int) -> DataFrame:
    """Return each ``node`` with its partition, ``position`` in it, out-weight and in-degree."""
    endpoints = links.selectExpr(
        "stack(2, source, weight, 0, target, NULL, 1) AS (node, weight, n_in)"
    )
    return (
        endpoints.groupBy("node")
        .agg(F.sum("weight").alias("out_weight"), F.sum("n_in").alias("n_in"))
        .withColumn("lane", _partition_id("node", n_partitions))
        .withColumn(
            "position",
            row_number().over(Window.partitionBy("lane").orderBy("node")) - 1,
        )
    )


def _transition_weights(
    links: DataFrame, nodes: DataFrame, n_partitions: int, damping: float
) -> DataFrame:
    """Compute each link's damped transition weight (``share``), partition and message ``slot``.

    Slots within a partition are ordered by source partition. Links from the same source use the
    same slot. Links into a hot target (``is_summed``) use one slot per source partition.
    """
    sources = nodes.selectExpr(
        "node AS source", "lane AS source_lane", "position", "out_weight"
    )
    if nodes.count() <= MAX_BROADCAST_NODES:
        sources = sources.hint("broadcast")
    hot_targets = nodes.filter(col("n_in") > LINKS_PER_LANE).selectExpr(
        "node AS target", "n_in"
    )
    slot_window = Window.partitionBy("lane").orderBy(
        "source_lane", "is_summed", expr("if(is_summed, target, source)")
    )
    weighted_links = lookup(
        links.filter(col("weight") != 0), sources, "source", "inner"
    )
    return (
        lookup(weighted_links, hot_targets.hint("broadcast"), "target")
        .select(
            "source",
            "source_lane",
            "position",
            "target",
            _partition_id("target", n_partitions).alias("lane"),
            (damping * try_divide("weight", "out_weight")).alias("share"),
            col("n_in").isNotNull().alias("is_summed"),
        )
        .withColumn("slot", dense_rank().over(slot_window) - 1)
    )


def _incoming_links(transitions: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return each target's ``share`` of each ``slot``, plus a row holding its ``position``."""
    direct_links = transitions.filter("NOT is_summed").select(
        "lane", "source", "target", "slot", "share"
    )
    summed_links = transitions.filter("is_summed").selectExpr(
        "lane", "target", "slot", "1D AS share"
    )
    node_positions = nodes.selectExpr("lane", "node AS target", "position")
    links = direct_links.unionByName(summed_links.distinct(), allowMissingColumns=True)
    return _repartition_by(
        links.unionByName(node_positions, allowMissingColumns=True)
    ).sortWithinPartitions("lane")


def _build_routing_table(transitions: DataFrame) -> DataFrame:
    """Build each source partition's message layouts: the rank positions and weights per slot."""
    return (
        _repartition_by(
            transitions.withColumn("share", expr("if(is_summed, share, NULL)")),
            "source_lane",
        )
        .groupBy("source_lane", "lane", "slot", "position")
        .agg(coalesce(F.sum("share"), lit(1.0)).alias("share"))
        .groupBy("source_lane", "lane", "slot")
        .agg(collect_list(struct("position", "share")).alias("terms"))
        .groupBy("source_lane", "lane")
        .agg(sort_array(collect_list(struct("slot", "terms")))["terms"].alias("slots"))
        .groupBy("source_lane")
        .agg(collect_list(struct("lane", "slots")).alias("parcels"))
        .sortWithinPartitions("source_lane")
    )


def _iterate(links: DataFrame, routes: DataFrame, ranks: DataFrame) -> DataFrame:
    """Run one pass and return each node's initial rank and its rank after every step.

    Only the latest ranks are sent to other partitions. Each partition also sends itself its rank
    ``history``, so each step reads the previous one once, and the links are never reshuffled.
    """
    iterates = _repartition_by(ranks.withColumnRenamed("rank", "rank_0"))
    for step in range(1, STEPS_PER_PASS + 1):
        previous_ranks = (
            expr(f"max(history[{n}][position]) AS rank_{n}") for n in range(step)
        )
        iterates = (
            links.join(_exchange_messages(iterates, routes).hint("merge"), "lane")
            .groupBy("lane", col("target").alias("node"))
            .agg(
                *previous_ranks,
                expr(f"1 + zeroifnull(sum(share * inbox[slot])) AS rank_{step}"),
            )
        )
    return iterates


def _exchange_messages(iterates: DataFrame, routes: DataFrame) -> DataFrame:
    """Return each partition's rank ``history`` and incoming messages, concatenated as ``inbox``."""
    rank_cols = iterates.drop("lane", "node").columns
    outgoing_expr = f"""transform(parcels, parcel -> struct(
        parcel.lane AS lane,
        transform(parcel.slots, terms -> aggregate(
            terms, 0D, (total, term) -> total + term.share * {rank_cols[-1]}[term.position]
        )) AS sent,
        NULL AS history
    ))"""
    history_expr = f"struct(source_lane AS lane, array() AS sent, array({', '.join(rank_cols)}) AS history)"
    partition_ranks = (
        iterates.groupBy(col("lane").alias("source_lane"))
        .agg(sort_array(collect_list(struct("node", *rank_cols))).alias("nodes"))
        .select("source_lane", *(f"nodes.{rank}" for rank in rank_cols))
    )
    messages = routes.join(
        partition_ranks.hint("merge"), "source_lane", "right"
    ).selectExpr(
        "source_lane",
        f"inline(concat(array({history_expr}), coalesce({outgoing_expr}, array())))",
    )
    sorted_messages = sort_array(collect_list(struct("source_lane", "sent")))
    return (
        _repartition_by(messages)
        .groupBy("lane")
        .agg(
            flatten(sorted_messages["sent"]).alias("inbox"),
            first("history", ignorenulls=True).alias("history"),
        )
    )


def _convergence_metrics(iterates: DataFrame) -> tuple[float, float, np.ndarray]:
    """Return the last step's L1 and max relative change, and all deltas' weighted inner products."""
    deltas = [f"(rank_{step + 1} - rank_{step})" for step in range(STEPS_PER_PASS)]
    rank = iterates.columns[-1]
    pairs = list(combinations_with_replacement(range(STEPS_PER_PASS), 2))
    change, relative_change, *sums = iterates.selectExpr(
        f"sum(abs({deltas[-1]}))",
        f"max(abs({deltas[-1]}) / {rank})",
        *(f"sum({deltas[i]} * {deltas[j]} / {rank})" for i, j in pairs),
    ).first()
    products = np.zeros((STEPS_PER_PASS, STEPS_PER_PASS))
    for (i, j), total in zip(pairs, sums):
        products[i, j] = products[j, i] = total or 0.0
    return change or 0.0, relative_change or 0.0, products


def _extrapolation_weights(products: np.ndarray) -> list[float]:
    """Solve for the weights, summing to 1, that minimize the norm of a pass's combined deltas.

    This is reduced rank extrapolation, which roughly halves the steps needed. See Sidi, "Vector
    extrapolation methods with applications to solution of large systems of equations and to
    PageRank computations", 2008.
    """
    scale = np.sqrt(np.diag(products))
    normalized = products / np.outer(scale, scale) + 1e-13 * np.eye(len(scale))
    weights = np.linalg.solve(normalized, 1 / scale) / scale
    return (weights / weights.sum()).tolist()
