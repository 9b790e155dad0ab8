"""Check drift, conversion drivers and product communities against references and invariants."""

import math
import random
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from cartwright.operators.communities import detect_communities
from cartwright.plans.graphs.catalogue import product_communities
from cartwright.plans.models.conversion import conversion_drivers
from cartwright.plans.quality.drift import monitor_field_drift
from cartwright.plans.shop import SESSION_GAP
from cartwright.session import child_session
from tests.comparing import assert_matches_sql, rows_of, sql_rows
from tests.tables import ts_at, event


def test_drift_compares_later_weeks_only_with_stored_baseline(
    spark, shop, output_dir, tmp_path
):
    def make_week_events(week: int, **columns) -> list[dict]:
        load_times = [None, -1, *range(0, 300 + 40 * week, 20)]
        ts = ts_at(weeks=week)
        return [
            event(100 * week + n, ts=ts, load_ms=ms, **columns)
            for n, ms in enumerate(load_times)
        ]

    def run_monitor(*events: dict):
        data_dir = shop(app_log=list(events))
        return monitor_field_drift(spark, data_dir, output_dir, f"{tmp_path}/baseline")

    baseline_events = [*make_week_events(0), *make_week_events(0), *make_week_events(3)]
    later_events = [
        *make_week_events(4),
        *make_week_events(6, context={"platform": "web", "app_version": None}),
    ]
    assert run_monitor(*make_week_events(0)).collect() == []
    run_monitor(*baseline_events, later_events[0])
    report = run_monitor(*later_events)
    assert_matches_sql(
        report, "monitor_field_drift", shop(app_log=baseline_events + later_events)
    )
    assert rows_of(report.filter("n_unseen > 0"), "field_name", "n_unseen") == [
        ("platform", 29)
    ]


@pytest.mark.parametrize("data", ["small_shop", "messy_shop"])
def test_conversion_drivers_maximize_penalized_likelihood(spark, request, data):
    data_dir = request.getfixturevalue(data)
    events_sql = """
        SELECT DISTINCT device_id, event_ts, event_id, event_name, user_id, context.platform,
                        load_ms
        FROM app_log WHERE device_id IS NOT NULL AND event_ts IS NOT NULL ORDER BY ALL"""
    features = []
    labels = []
    session_counts = Counter()
    last_seen = {}
    for device_id, ts, _, event_name, user_id, platform, load_ms in sql_rows(
        events_sql, data_dir
    ):
        if device_id not in last_seen or ts - last_seen[device_id] > SESSION_GAP:
            session_counts[device_id] += 1
            no_load = load_ms is None or load_ms < 0
            indicators = [
                user_id is not None,
                *(platform == name for name in ("ios", "web", "terminal")),
            ]
            log_features = [
                0 if no_load else math.log1p(load_ms),
                math.log(session_counts[device_id]),
            ]
            features.append([1, *indicators, no_load, *log_features])
            labels.append(False)
        labels[-1] |= event_name == "purchase"
        last_seen[device_id] = ts

    terms, odds_ratios, std_errors = zip(*conversion_drivers(spark, data_dir).collect())
    assert (
        " ".join(terms)
        == "intercept signed_in ios web terminal no_load log_load log_visit"
    )
    x = np.array(features, float)
    coefficients = np.log(odds_ratios)
    probabilities = 1 / (1 + np.exp(-x @ coefficients))
    assert x.T @ (np.array(labels) - probabilities) == pytest.approx(
        coefficients, abs=1e-7
    )
    hessian = x.T * (probabilities * (1 - probabilities)) @ x + np.eye(8)
    assert std_errors == pytest.approx(
        np.sqrt(np.linalg.inv(hessian).diagonal()), rel=1e-8
    )


def validate_and_compute_modularity(
    edges: list[tuple[int, int]], members: list[tuple]
) -> float:
    """Assert communities are connected, labelled by minimum node and converged; return modularity."""
    neighbours = defaultdict(Counter)
    for a, b in edges:
        neighbours[a][b] += 1
        neighbours[b][a] += 1
    labels = {node: label for node, _, label in members}
    volumes = Counter()
    total_volume = 2 * len(edges)
    for node, strength, label in members:
        assert strength == neighbours[node].total()
        volumes[label] += strength

    visited, stack = set(), list(volumes)
    while stack:
        if (node := stack.pop()) not in visited:
            visited.add(node)
            stack += [
                neighbour
                for neighbour in neighbours[node]
                if labels[neighbour] == labels[node]
            ]
    assert visited == set(labels) and all(
        labels[label] == label <= node for node, label in labels.items()
    )

    internal_weight, has_better_move = 0, []
    for node, strength, label in (member for member in members if member[1]):
        weights = Counter(
            labels[neighbour] for neighbour in neighbours[node].elements()
        )
        current_score = weights[label] * total_volume - strength * (
            volumes[label] - strength
        )
        has_better_move.append(
            any(
                weights[target] * total_volume - strength * volumes[target]
                > current_score
                for target in weights
            )
        )
        internal_weight += weights[label]
    assert np.mean(has_better_move) <= 0.01
    return internal_weight / total_volume - sum(
        (volume / total_volume) ** 2 for volume in volumes.values()
    )


def test_product_communities_have_high_modularity(spark, small_shop):
    views = sql_rows(
        """
        SELECT DISTINCT device_id, event_ts, event_id, product_id FROM app_log
        WHERE event_name = 'view' AND device_id + product_id IS NOT NULL AND event_ts IS NOT NULL
        ORDER BY ALL""",
        small_shop,
    )
    edges = [
        (a[3], b[3])
        for a, b in pairwise(views)
        if a[0] == b[0] and a[3] != b[3] and b[1] - a[1] <= SESSION_GAP
    ]
    rows = rows_of(product_communities(spark, small_shop))
    assert [row[0] for row in rows] == sorted({view[3] for view in views})
    assert {row[2:] for row in rows} == set(Counter(row[2] for row in rows).items())
    assert validate_and_compute_modularity(edges, [row[:3] for row in rows]) >= 0.7


def test_community_detection_is_deterministic_on_random_graph_with_hub(spark):
    rng = random.Random(1)
    edges = [tuple(rng.sample(range(60), 2)) for _ in range(120)]
    edges += [(-1, node) for node in range(0, 60, 2)] + [(100, 101)]
    rows = [{"a": a, "b": b, "weight": 1} for a, b in [*edges, (200, 200)]]
    first, second = (
        rows_of(
            detect_communities(
                session.createDataFrame(pa.Table.from_pylist(input_rows)).coalesce(n)
            )
        )
        for n, input_rows in ((1, rows), (3, rows[::-1]))
        for session in [child_session(spark, {"spark.sql.shuffle.partitions": str(n)})]
    )
    assert first == second and first[-3:] == [
        (100, 1, 100),
        (101, 1, 100),
        (200, 0, 200),
    ]
    assert validate_and_compute_modularity(edges, first) > 0.35
