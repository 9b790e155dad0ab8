"""Test that sketch, sampling and bootstrap estimates stay within their stated error bounds."""

import math
from collections import defaultdict

import numpy as np
import pytest

from cartwright.operators.bootstrap import bootstrap_means
from cartwright.plans.estimates.panel import sample_shopper_panel
from cartwright.plans.estimates.sketches import (
    approx_device_reach,
    approx_hot_products,
    approx_load_time_percentiles,
    reach_from_sketches,
)
from cartwright.plans.experiments.intervals import experiment_revenue_bootstrap
from cartwright.sources.versioned import read_versioned
from tests.comparing import rows_of, sql_rows
from tests.tables import event, make_exposure, revision, make_shopper


@pytest.fixture(params=["large_shop", "messy_shop"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_reach_is_close_to_exact_distinct_count(spark, data_dir):
    query = """
        WITH periods AS (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM app_log),
        platforms AS (
            SELECT *, unnest([coalesce(context.platform, 'unknown'), '(all)']) AS platform
            FROM periods WHERE device_id IS NOT NULL AND event_ts IS NOT NULL
        )
        SELECT grain, date_trunc(grain, event_ts)::DATE, platform, count(DISTINCT device_id)
        FROM platforms GROUP BY ALL"""
    exact = {row[:3]: row[3] for row in sql_rows(query, data_dir)}
    estimates = {
        row[:3]: row[3] for row in rows_of(approx_device_reach(spark, data_dir))
    }
    assert estimates == pytest.approx(exact, rel=0.03, abs=2)


def test_high_cardinality_reach_uses_compact_persisted_sketches(
    spark, shop, output_dir
):
    events = [event(n, device_id=n * 7919) for n in range(200_000)]
    approx_device_reach(spark, shop(app_log=events[:150_000]), output_dir)
    reach = rows_of(
        approx_device_reach(spark, shop(app_log=events[50_000:]), output_dir)
    )

    sketches = read_versioned(spark, f"{output_dir}/device_sketches")
    assert [row[3] for row in reach] == pytest.approx([200_000] * 6, rel=0.03)
    assert [len(row.sketch) < 40_000 for row in sketches.collect()] == [True]
    assert rows_of(reach_from_sketches(sketches)) == reach


def test_load_time_percentiles_are_within_rank_error(spark, data_dir):
    query = """
        SELECT coalesce(context.platform, 'unknown'), coalesce(context.app_version, 'unknown'),
               list(load_ms ORDER BY load_ms)
        FROM (SELECT DISTINCT * FROM app_log) WHERE load_ms >= 0 GROUP BY ALL"""
    groups = {row[:2]: row[2] for row in sql_rows(query, data_dir)}
    for row in approx_load_time_percentiles(spark, data_dir).collect():
        values = groups.pop(row[:2])
        n = len(values)
        assert (row.n_events, row.max_ms) == (n, values[-1])
        for quantile, estimate in {
            0.5: row.p50_ms,
            0.95: row.p95_ms,
            0.99: row.p99_ms,
        }.items():
            min_rank, max_rank = (
                quantile * n + sign * (0.001 * n + 1) for sign in (-1, 1)
            )
            assert (
                estimate
                in values[max(math.ceil(min_rank) - 1, 0) : math.floor(max_rank)]
            )
    assert not groups


def assert_finds_hot_products(spark, data_dir):
    query = "SELECT product_id, count(*) FROM app_log WHERE product_id IS NOT NULL GROUP BY 1"
    exact = dict(sql_rows(query, data_dir))
    total = sum(exact.values())
    estimates = approx_hot_products(spark, data_dir).collect()
    heavy_hitters = {
        product_id for product_id, n_rows in exact.items() if n_rows >= 0.002 * total
    }
    assert heavy_hitters and heavy_hitters <= {row.product_id for row in estimates}
    for product_id, estimate, total_rows in estimates:
        assert total_rows == total and exact[product_id] >= 0.001 * total
        assert abs(estimate - exact[product_id]) <= 0.001 * total


def test_finds_hot_products_within_error_bounds(spark, data_dir):
    assert_finds_hot_products(spark, data_dir)


def test_finds_hot_products_when_cardinality_exceeds_sketch_capacity(spark, shop):
    ids = [n % 1_000 if n % 10 == 0 else 1_000 + n for n in range(150_000)]
    events = [
        event(0, product_id=product_id) for product_id in ids + [10, 20, 30] * 160
    ]
    assert_finds_hot_products(spark, shop(app_log=events))


def test_panel_is_unbiased_ten_percent_sample_of_each_stratum(spark, data_dir):
    query = "SELECT channel, tier, list(user_id ORDER BY user_id) FROM shoppers GROUP BY ALL"
    samples_by_stratum = defaultdict(list)
    for row in sample_shopper_panel(spark, data_dir).collect():
        samples_by_stratum[row.channel, row.tier].append(row)

    for channel, tier, user_ids in sql_rows(query, data_dir):
        rows, n = samples_by_stratum.pop((channel, tier)), len(user_ids)
        k = math.ceil(n / 10)
        assert len(rows) == len({row.user_id for row in rows} & set(user_ids)) == k
        assert {(row.stratum_size, row.sample_weight) for row in rows} == {(n, n / k)}
        n_below_median = sum(row.user_id < user_ids[n // 2] for row in rows)
        assert abs(n_below_median / k - 0.5) <= 2.5 / math.sqrt(k)
    assert not samples_by_stratum


def test_panel_depends_on_seed_but_not_row_order(spark, shop):
    accounts = [make_shopper(user_id) for user_id in range(500)]
    panel = rows_of(sample_shopper_panel(spark, shop(shoppers=accounts)))
    assert rows_of(sample_shopper_panel(spark, shop(shoppers=accounts[::-1]))) == panel
    assert (
        rows_of(sample_shopper_panel(spark, shop(shoppers=accounts), seed="other"))
        != panel
    )


def test_bootstrap_interval_matches_numpy_and_is_deterministic(spark, shop):
    rng = np.random.default_rng(7)
    revenue = (rng.lognormal(3, 1, 600) * (rng.random(600) < 0.4)).round(2)
    control, variant = revenue[:350], revenue[350:]
    exposures = [
        make_exposure(n, "control" if n < 350 else "variant_a") for n in range(600)
    ]
    exposures += [
        make_exposure(700, "variant_a", "no_control"),
        make_exposure(701, "control", "no_variant"),
    ]
    orders = [
        revision(n, user_id=n, total=total) for n, total in enumerate(revenue) if total
    ]

    data_dir = shop(exposures=exposures, order_feed=orders)
    (row,) = experiment_revenue_bootstrap(spark, data_dir).collect()

    def resample_means(values):
        return rng.choice(values, (20_000, len(values))).mean(axis=1)

    low, high = np.percentile(
        resample_means(variant) - resample_means(control), [2.5, 97.5]
    )
    assert row.mean_gain == pytest.approx(variant.mean() - control.mean())
    assert (row.ci_low, row.ci_high) == pytest.approx(
        (low, high), abs=0.07 * (high - low)
    )
    duplicated_data_dir = shop(
        exposures=exposures[::-1] * 2, order_feed=orders[::-1] * 2
    )
    assert experiment_revenue_bootstrap(spark, duplicated_data_dir).collect() == [row]


@pytest.mark.parametrize("data", ["small_shop", "large_shop"])
def test_bootstrap_interval_matches_numpy_when_one_buyer_dominates_an_arm(
    spark, request, data
):
    data_dir = request.getfixturevalue(data)
    query = """
        WITH subjects AS (
            SELECT experiment, user_id, min(arm) AS arm, min(exposed_ts) AS start
            FROM exposures WHERE user_id IS NOT NULL GROUP BY ALL HAVING count(DISTINCT arm) = 1
        ),
        orders AS (
            FROM order_feed
            QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY revision DESC) = 1
        )
        SELECT experiment, arm, coalesce(sum(total) FILTER (
            status IN ('paid', 'shipped', 'delivered')
            AND ordered_ts >= start AND ordered_ts < start + INTERVAL 14 DAY), 0)::DOUBLE
        FROM subjects LEFT JOIN orders USING (user_id) GROUP BY experiment, arm, user_id"""
    revenues = defaultdict(list)
    for experiment, arm, revenue in sorted(sql_rows(query, data_dir)):
        revenues[experiment, arm].append(revenue)
    rng = np.random.default_rng(1)
    means = {
        key: np.hstack(
            [rng.choice(values, (1_000, len(values))).mean(1) for _ in range(40)]
        )
        for key, values in revenues.items()
    }

    intervals = rows_of(experiment_revenue_bootstrap(spark, data_dir))
    assert [row[:2] for row in intervals] == [
        key for key in revenues if key[1] != "control"
    ]
    for experiment, arm, mean_gain, *bounds in intervals:
        variant = (experiment, arm)
        control = (experiment, "control")
        low, high = np.percentile(means[variant] - means[control], [2.5, 97.5])
        assert mean_gain == pytest.approx(
            np.mean(revenues[variant]) - np.mean(revenues[control])
        )
        assert bounds == pytest.approx([low, high], abs=0.1 * (high - low))


def test_sharded_bootstrap_preserves_sample_size(spark):
    rows = [("wide", 1e6 + n, 1 + n % 3) for n in range(300)] + [("single", 4.0, 1)]
    counts = spark.createDataFrame(rows, "name STRING, value DOUBLE, weight BIGINT")
    means = bootstrap_means(
        counts, ["name"], "value", "weight", 2_000, values_per_shard=16
    )

    by_group = dict(list(means.toPandas().groupby("name")["mean"]))
    sample = np.repeat([row[1] for row in rows[:-1]], [row[2] for row in rows[:-1]])
    assert list(by_group["single"]) == [4.0] * 2_000
    # An off-by-one error in the resample size would shift a mean by more than 1,000.
    assert by_group["wide"].mean() == pytest.approx(sample.mean(), abs=0.5)
    assert by_group["wide"].std() == pytest.approx(
        sample.std() / len(sample) ** 0.5, rel=0.1
    )
