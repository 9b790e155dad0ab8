"""Check components, trees, PageRank and frequent itemsets against brute force on edge cases."""

import random
from collections import Counter
from itertools import combinations, pairwise
from unittest.mock import Mock

import numpy as np
import pytest

from cartwright.operators import itemsets
from cartwright.operators import pagerank as pagerank_module
from cartwright.operators.components import connected_components
from cartwright.operators.itemsets import frequent_pairs, frequent_itemsets
from cartwright.operators.pagerank import pagerank
from cartwright.operators.trees import lineages, trace_to_roots
from cartwright.plans.graphs.catalogue import product_pagerank
from cartwright.sources.scratch import materialize
from tests.comparing import assert_same_rows, rows_of, sql_rows


def solve_pagerank(edges) -> dict[int, float]:
    nodes = sorted({node for edge in edges for node in edge[:2]})
    weights = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        weights[nodes.index(source), nodes.index(target)] += weight
    weights[weights.sum(axis=1) == 0] = 1
    transitions = weights / weights.sum(axis=1, keepdims=True)
    teleport = np.full(len(nodes), 0.15 / len(nodes))
    return dict(
        zip(nodes, np.linalg.solve(np.eye(len(nodes)) - 0.85 * transitions.T, teleport))
    )


def test_connected_components_of_long_chain_star_and_cycle(spark):
    chain = range(400)
    star = range(1_000, 1_300)
    cycle = [-1, -2, -3]
    edges = [*pairwise(chain), *((1_000, leaf) for leaf in star), *pairwise(cycle * 2)]
    edges.append((5_000, 5_000))
    node_labels = rows_of(
        connected_components(spark.createDataFrame(edges, "a LONG, b LONG"))
    )

    nodes_by_component = {}
    for node, component in node_labels:
        nodes_by_component.setdefault(component, []).append(node)
    assert sorted(nodes_by_component.values()) == [
        sorted(cycle),
        list(chain),
        list(star),
    ]


def test_trace_to_roots_handles_deep_chains_and_cycles(spark):
    chain = [(node, node - 1) for node in range(1, 130)]
    star = [(200, None), *((leaf, 200) for leaf in range(201, 260))]
    cyclic = [(300, 300), (301, 302), (302, 303), (303, 301), (304, 301), (305, 304)]
    nodes_df = spark.createDataFrame(chain + star + cyclic, "node LONG, parent LONG")
    assert rows_of(trace_to_roots(nodes_df)) == [
        *((node, 1, node - 1, 129 - node, False) for node, _ in chain),
        (200, 200, 0, 59, False),
        *((leaf, 200, 1, 0, False) for leaf, _ in star[1:]),
        *((node, None, None, None, True) for node, _ in cyclic),
    ]


def test_lineages_stop_before_revisiting_a_node(spark):
    parents = {1: None, 2: 1, 3: 99, 4: 4, 5: 6, 6: 7, 7: 5, 8: 5, 9: 8, 10: 4}
    rows = [(node, parent, f"n{node}") for node, parent in parents.items()]
    lineages_df = lineages(
        spark.createDataFrame(rows, "node LONG, parent LONG, name STRING"), "name"
    )

    def walk(node, seen=()):
        return (
            walk(parents[node], (*seen, node))
            if node in parents and node not in seen
            else seen
        )

    assert rows_of(lineages_df) == [
        (node, list(walk(node)), [f"n{ancestor}" for ancestor in walk(node)])
        for node in parents
    ]


@pytest.mark.parametrize("broadcast_limit", [0, 1_000])
def test_pagerank_converges_on_cycles_sinks_and_isolated_nodes(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(pagerank_module, "MAX_BROADCAST_NODES", broadcast_limit)
    edges = [
        (1, 2, 1),
        (2, 1, 5),
        (3, 1, 2),
        (3, 4, 1),
        (5, 5, 0),
        (6, 6, 3),
        (6, 3, 1),
    ]
    edges += [(leaf, 3, 1) for leaf in range(10, 40)]
    scores_df = pagerank(
        spark.createDataFrame(edges, "source LONG, target LONG, weight LONG")
    )
    assert dict(rows_of(scores_df)) == pytest.approx(solve_pagerank(edges), rel=1e-7)


def test_pagerank_without_broadcast_splits_hub_and_avoids_edge_shuffle(
    spark, monkeypatch, capsys
):
    monkeypatch.setattr(pagerank_module, "MAX_BROADCAST_NODES", 0)
    monkeypatch.setattr(pagerank_module, "LINKS_PER_LANE", 10)
    iterate = pagerank_module._iterate

    def iterate_with_checks(edges_df, *args):
        hub_partitions_df = edges_df.filter("source = 0 AND target > 0").selectExpr(
            "spark_partition_id()"
        )
        assert hub_partitions_df.distinct().count() > 4
        iterate(edges_df, *args).explain()
        plan = [line.strip(" :+-") for line in capsys.readouterr().out.splitlines()]
        scan_indices = [
            n for n, line in enumerate(plan) if line.startswith("InMemoryTableScan")
        ]
        assert scan_indices and not any(
            "Exchange" in line for n in scan_indices for line in plan[n - 3 : n]
        )
        return iterate(edges_df, *args)

    monkeypatch.setattr(pagerank_module, "_iterate", iterate_with_checks)
    edges = [(0, leaf, leaf) for leaf in range(1, 200)]
    scores_df = pagerank(
        spark.createDataFrame(edges, "source LONG, target LONG, weight LONG")
    )
    assert dict(rows_of(scores_df)) == pytest.approx(solve_pagerank(edges), rel=1e-7)


def shuffled_bytes(plan) -> int:
    """Return the shuffle bytes written by a completed query, excluding cache population."""
    name = plan.nodeName()
    if name == "AdaptiveSparkPlan":
        return shuffled_bytes(plan.executedPlan())
    if name.endswith("QueryStage"):
        return shuffled_bytes(plan.plan())
    node_bytes = (
        plan.metrics().apply("shuffleBytesWritten").value() if name == "Exchange" else 0
    )
    children = plan.children()
    return node_bytes + sum(
        shuffled_bytes(children.apply(n)) for n in range(children.size())
    )


def test_pagerank_step_shuffles_about_one_value_per_edge(spark, monkeypatch):
    monkeypatch.setattr(pagerank_module, "MAX_BROADCAST_NODES", 0)
    iterate = pagerank_module._iterate
    pass_bytes = []

    def iterate_with_metrics(*args):
        result_df = iterate(*args)
        if not pass_bytes:
            result_df.collect()
            pass_bytes.append(
                shuffled_bytes(result_df._jdf.queryExecution().executedPlan())
            )
        return result_df

    monkeypatch.setattr(pagerank_module, "_iterate", iterate_with_metrics)
    rng = random.Random(6)
    nodes = [rng.getrandbits(60) for _ in range(1_500)]
    edges = [(*rng.choices(nodes, k=2), rng.randint(1, 9)) for _ in range(15_000)]
    scores_df = pagerank(
        spark.createDataFrame(edges, "source LONG, target LONG, weight LONG")
    )
    assert dict(rows_of(scores_df)) == pytest.approx(solve_pagerank(edges), rel=1e-7)
    assert 0 < pass_bytes[0] / pagerank_module.STEPS_PER_PASS < 12 * len(edges)


def test_pagerank_aggregates_inbound_hub_edges_before_shuffle(spark, monkeypatch):
    monkeypatch.setattr(pagerank_module, "LINKS_PER_LANE", 50)
    iterate = pagerank_module._iterate

    def iterate_with_checks(edges_df, *args):
        assert edges_df.filter("target = 0").count() <= 50
        return iterate(edges_df, *args)

    monkeypatch.setattr(pagerank_module, "_iterate", iterate_with_checks)
    edges = [(leaf, hub, leaf % 4) for leaf in range(300) for hub in (0, 1)]
    edges += [(0, 1, 2), (0, 7, 1), (0, 7, 1), (5, 0, 1), (5, 6, 2)]
    scores_df = pagerank(
        spark.createDataFrame(edges, "source LONG, target LONG, weight LONG")
    )
    assert dict(rows_of(scores_df)) == pytest.approx(solve_pagerank(edges), rel=1e-7)


@pytest.mark.parametrize("data", ["small_shop", "messy_shop"])
def test_product_pagerank_matches_exact_solution_of_browsing_graph(
    spark, request, data
):
    data_dir = request.getfixturevalue(data)
    edges_sql = """
        WITH views AS (
            SELECT DISTINCT event_id, device_id, product_id, event_ts FROM app_log
            WHERE event_name = 'view'
              AND device_id IS NOT NULL AND product_id IS NOT NULL AND event_ts IS NOT NULL
        )
        SELECT coalesce(lag(product_id) OVER in_order, product_id) AS source, product_id,
               (source <> product_id
                   AND event_ts <= lag(event_ts) OVER in_order + INTERVAL 30 MINUTE)::INTEGER
        FROM views WINDOW in_order AS (PARTITION BY device_id ORDER BY event_ts, event_id)"""
    edges = sql_rows(edges_sql, data_dir)
    in_weights = Counter()
    for _, target, weight in edges:
        in_weights[target] += weight

    rank_rows = rows_of(product_pagerank(spark, data_dir))
    assert {node: weight for node, weight, _ in rank_rows} == dict(in_weights)
    assert {node: score for node, _, score in rank_rows} == pytest.approx(
        solve_pagerank(edges), 1e-7
    )


def make_basket_items(spark, baskets):
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    return materialize(spark.createDataFrame(rows, "basket LONG, item LONG"))


@pytest.fixture(scope="module")
def baskets():
    rng = random.Random(5)
    random_baskets = [{0, *rng.sample(range(25), rng.randrange(7))} for _ in range(90)]
    return (
        random_baskets
        + [{3, 20, 30, 31, 32, 40 + n % 2} for n in range(7)]
        + [set(range(5, 17))]
    )


@pytest.mark.parametrize("min_baskets", [1, 3])
def test_frequent_pairs_are_exact(spark, baskets, min_baskets):
    baskets = [*baskets, set(range(300)), set(range(100, 400)), set(range(290, 560))]
    counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    assert_same_rows(
        frequent_pairs(make_basket_items(spark, baskets), min_baskets).collect(),
        [(*pair, count) for pair, count in counts.items() if count >= min_baskets],
    )


def test_huge_baskets_count_toward_support_without_enumerating_pairs(spark):
    huge_baskets = [range(60_000), range(60_001)]
    small_baskets = [(item, item + 1) for item in range(0, 60_000, 2)]
    pairs_df = frequent_pairs(make_basket_items(spark, huge_baskets + small_baskets), 3)
    assert rows_of(pairs_df) == [(*pair, 3) for pair in small_baskets]


def test_many_bulk_baskets_generate_no_infrequent_candidate_pairs(spark, monkeypatch):
    # Each item is in three baskets, one per base-24 digit, so no two items share all three.
    items = range(24**3)
    bulk_baskets = [
        [n for n in items if n // 24**p % 24 == d] for p in range(3) for d in range(24)
    ]
    baskets_with_pair = [
        [*basket, -1] if 0 in basket else basket for basket in bulk_baskets
    ]
    count_cooccurrences = itemsets._count_meetings
    spy = Mock(wraps=count_cooccurrences)
    monkeypatch.setattr(itemsets, "_count_meetings", spy)

    assert rows_of(frequent_pairs(make_basket_items(spark, baskets_with_pair), 3)) == [
        (-1, 0, 3)
    ]
    assert (
        sum(count_cooccurrences(*call.args).count() for call in spy.call_args_list) == 1
    )


def test_candidate_pairs_stay_bounded_with_nine_bulk_baskets_per_item(
    spark, monkeypatch
):
    # Each item encodes a polynomial of degree <= 2 modulo 13, and basket (x, y) holds the items
    # that evaluate to y at x. Two items therefore share at most two baskets.
    items = range(13**3)
    bulk_baskets = [
        [n for n in items if (n // 169 * x * x + n // 13 * x + n) % 13 == y]
        for x in range(9)
        for y in range(13)
    ]
    baskets_with_pair = [
        [*basket, -1] if 0 in basket else basket for basket in bulk_baskets
    ]
    count_cooccurrences = itemsets._count_meetings
    spy = Mock(wraps=count_cooccurrences)
    monkeypatch.setattr(itemsets, "_count_meetings", spy)

    assert rows_of(frequent_pairs(make_basket_items(spark, baskets_with_pair), 3)) == [
        (-1, 0, 9)
    ]
    assert sum(
        count_cooccurrences(*call.args).count() for call in spy.call_args_list
    ) < 9 * len(items)


def test_frequent_pairs_are_exact_for_near_duplicate_bulk_baskets(spark):
    rng = random.Random(1)
    baskets = [rng.sample(range(90), 80) for _ in range(9)]
    baskets += [rng.sample(range(60, 500), rng.choice([3, 150])) for _ in range(40)]
    counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    assert_same_rows(
        frequent_pairs(make_basket_items(spark, baskets), 5).collect(),
        [(*pair, count) for pair, count in counts.items() if count >= 5],
    )


def test_frequent_itemsets_of_any_size_are_exact(spark, baskets):
    counts = Counter(
        itemset
        for basket in baskets
        for size in range(2, len(basket) + 1)
        for itemset in combinations(sorted(basket), size)
    )
    frequent = {itemset: count for itemset, count in counts.items() if count >= 4}
    expected = [
        (list(itemset), count, not any(set(itemset) < set(other) for other in frequent))
        for itemset, count in frequent.items()
    ]
    assert max(map(len, frequent)) == 6
    assert_same_rows(
        frequent_itemsets(make_basket_items(spark, baskets), 4).collect(), expected
    )
