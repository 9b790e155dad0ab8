"""Edge case tests for the reports, using inputs small enough to verify by hand."""

import math
from datetime import date, datetime

import pytest

from cartwright.jobs import JOBS
from tests.comparing import assert_same_rows, rows_of
from tests.tables import (
    ts_at,
    event,
    make_exposure,
    make_order_line,
    money,
    make_product,
    revision,
    make_shopper,
)


@pytest.fixture
def report(spark, shop):
    """Return a function that runs a job on the given tables and returns its sorted rows."""
    return lambda job_name, **tables: rows_of(JOBS[job_name](spark, shop(**tables)))


def make_order(order_id, user_id, total=10, **offset):
    return revision(order_id, total=total, user_id=user_id, ordered_ts=ts_at(**offset))


def test_subtotals_are_distinguishable_from_null_keys(report):
    lines = [
        {"l_orderkey": 1, "l_partkey": key, "l_extendedprice": 0.125}
        for key in (1, 1, 9)
    ]
    assert report(
        "revenue_subtotals", lineitem=lines, part=[{"p_partkey": 1, "p_type": "x"}]
    ) == [
        (0, None, None, 1, 13),
        (0, "x", None, 2, 26),
        (1, None, None, 1, 13),
        (1, "x", None, 2, 26),
        (2, None, None, 3, 39),
    ]


def test_customer_is_lost_in_inactive_year_and_gained_on_reactivation(report):
    orders = [
        {"o_orderkey": year, "o_custkey": 7, "o_orderdate": datetime(year, 1, 1)}
        for year in (1995, 1996, 1999)
    ]
    statuses = report("customers_kept_lost_gained", orders=orders)
    assert statuses == [(1996, 7, "kept"), (1997, 7, "lost"), (1999, 7, "gained")]


def test_next_abc_class_starts_at_exactly_80_and_95_percent(report):
    lines = [
        make_order_line(n, 1, n, 1, price) for n, price in enumerate([40, 40, 15, 5])
    ]
    assert report(
        "product_abc_classes", order_lines=lines, order_feed=[revision(1)]
    ) == [
        (0, money(40), 1, 0.4, "A"),
        (1, money(40), 2, 0.8, "A"),
        (2, money(15), 3, 0.95, "B"),
        (3, money(5), 4, 1.0, "C"),
    ]


def test_rfm_ties_score_equally_and_reference_date_includes_guest_orders(report):
    sales = [
        make_order(n, n, total, days=n) for n, total in enumerate([None, 5, 5, 5, 9])
    ]
    assert report("rfm_scores", order_feed=[*sales, make_order(9, None, days=10)]) == [
        (0, 10, 1, money(0), 1, 1, 1),
        (1, 9, 1, money(5), 2, 1, 2),
        (2, 8, 1, money(5), 3, 1, 2),
        (3, 7, 1, money(5), 4, 1, 2),
        (4, 6, 1, money(9), 5, 1, 5),
    ]


def test_lifetime_value_carries_forward_through_month_without_sales(report):
    march = date(2024, 3, 1)
    sales = [make_order(1, 1, 10), make_order(2, 2, 20), make_order(3, 1, 6, days=60)]
    assert report("cohort_lifetime_value", order_feed=sales) == [
        (march, 0, 2, 2, money(30), 15.0),
        (march, 1, 2, 0, money(0), 15.0),
        (march, 2, 2, 1, money(6), 18.0),
    ]


def test_payback_uses_latest_spend_report_and_half_open_30_day_window(report):
    campaign = {"campaign_id": 1, "spend_date": ts_at().date()}
    spend_reports = [
        campaign | {"reported_ts": ts_at(days=n), "spend": money(9 - n)}
        for n in (0, 1, 1)
    ]
    sales = [
        make_order(1, 1, 10),
        make_order(2, 1, 99, days=30),
        make_order(3, 1, 99, microseconds=-1),
    ]
    assert report(
        "channel_payback",
        ad_spend=spend_reports,
        shoppers=[make_shopper(1)],
        order_feed=sales,
    ) == [("unknown", date(2024, 3, 1), money(8), 1, money(10), 8.0, 0.25)]


def test_backlog_ignores_lower_revision_with_later_timestamp(report):
    feed = [
        revision(1, 1, "created"),
        revision(1, 3, "shipped", 7, ts_at(days=1)),
        revision(1, 2, "paid", ts=ts_at(days=2)),
    ]
    assert report("order_backlog_by_day", order_feed=feed) == [
        (ts_at().date(), "created", 1, money(10), 0),
        (ts_at(days=1).date(), "shipped", 1, money(7), 1),
        (ts_at(days=2).date(), "shipped", 1, money(7), 2),
    ]


def test_repeat_purchase_curve_right_censors_recent_buyers(report):
    order_days = {1: [0, 2], 2: [0, 0, 10], 3: [0], 4: [7]}
    sales = [
        make_order(user * 10 + n, user, days=day)
        for user in order_days
        for n, day in enumerate(order_days[user])
    ]
    assert report("repeat_purchase_curve", order_feed=sales) == [
        ("unknown", 2, 4, 1, 1 - 3 / 4),
        ("unknown", 10, 2, 1, 1 - 3 / 4 * 1 / 2),
    ]


def test_price_equal_to_iqr_fence_is_not_an_outlier(report):
    prices = [6.99, 7, 10, 10, 10, 11, 11, 11, 14, 14.01]
    lines = [make_order_line(n, 1, 1, 1, price) for n, price in enumerate(prices)]
    assert [
        (row[0], row[-1]) for row in report("price_outliers", order_lines=lines)
    ] == [
        (0, "low"),
        (9, "high"),
    ]
    assert report("price_outliers", order_lines=lines[1:]) == []


def test_birth_year_is_imputed_from_city_or_global_lower_median(report):
    city_years = [
        ("A", 1980),
        (" a", 1990),
        ("a ", 71),
        ("B", 2000),
        (None, 2011),
        ("C", None),
    ]
    accounts = [
        make_shopper(n, city=city, birth_year=year)
        for n, (city, year) in enumerate(city_years)
    ]
    cleaned = report("clean_shoppers", shoppers=accounts)
    assert [row[4] for row in cleaned] == [1980, 1990, 1980, 2000, 1990, 1990]


def test_any_deviation_from_zero_variance_baseline_is_an_anomaly(report):
    events = [event(day, ts=ts_at(days=min(day, 29))) for day in range(31)]
    assert report("event_volume_anomalies", app_log=events) == [
        ("view", ts_at(days=28).date(), 1, 1.0, 0.0, None, False),
        ("view", ts_at(days=29).date(), 2, 1.0, 0.0, None, True),
    ]


def test_burst_window_spans_midnight_and_excludes_events_one_minute_apart(report):
    def make_device_events(device_id, last_ts):
        timestamps = [ts_at(seconds=-30)] * 15 + [last_ts] * 15
        return [
            event(device_id * 30 + n, ts=ts, device_id=device_id)
            for n, ts in enumerate(timestamps)
        ]

    last_ts_in_window = ts_at(seconds=30, microseconds=-1)
    events = (
        make_device_events(1, last_ts_in_window)
        + make_device_events(2, ts_at(seconds=30)) * 2
    )
    assert report("burst_devices", app_log=events) == [(1, 30, last_ts_in_window, 30)]


def test_gap_of_exactly_30_minutes_does_not_split_session(report):
    events = [
        event(3, "purchase", product_id=5),
        event(1, ts=ts_at(minutes=30), product_id=5),
        event(2, None, ts_at(minutes=30)),
        event(4, ts=ts_at(minutes=60, microseconds=1)),
    ]
    assert report("sessionize", app_log=events * 2) == [
        (1, 1, ts_at(), ts_at(minutes=30), 3, 1, None, True),
        (1, 2, events[3]["event_ts"], events[3]["event_ts"], 1, 0, "view", False),
    ]


def test_median_of_two_transition_times_is_their_mean(report):
    events = [
        event(n, ts=ts_at(seconds=seconds))
        for n, seconds in enumerate([0, 1, 3.5, 9_000])
    ]
    assert report("event_transitions", app_log=events) == [
        ("(start)", "view", 2, 1.0, None),
        ("view", "(exit)", 2, 0.5, None),
        ("view", "view", 2, 0.5, 1.75),
    ]


def test_funnel_steps_must_be_strictly_ordered_and_within_one_week(report):
    steps = {
        1: [("view", 0), ("cart", 1), ("checkout", 7), ("purchase", 8)],
        2: [("view", 0), ("cart", 0), ("view", 9), ("cart", 10)],
    }
    events = [
        event(0, name, ts_at(days=day), user_id=n)
        for n in steps
        for name, day in steps[n]
    ]
    events_with_ids = [
        row | {"event_id": event_id} for event_id, row in enumerate(events)
    ]
    assert report("purchase_funnel", app_log=events_with_ids) == [
        (1, "view", 2, 1.0, None),
        (2, "cart", 1, 0.5, 0.5),
        (3, "checkout", 1, 0.5, 1.0),
        (4, "purchase", 0, 0.0, 0.0),
    ]


def test_attribution_includes_touch_at_purchase_timestamp(report):
    touches = [event(n, "open", url=f"/?utm_source=Ad{n}") for n in (1, 3)]
    purchases = [event(2, "purchase"), event(4, "purchase", None)]
    assert report("last_touch_attribution", app_log=touches + purchases) == [
        (2, 1, ts_at(), 3, ts_at(), "ad3"),
        (4, 1, None, None, None, None),
    ]


def test_user_counts_toward_wau_for_7_days_and_mau_for_30(report):
    daily_rows = report("active_users", app_log=[event(1), event(2, ts=ts_at(days=31))])
    assert [row[1:4] for row in daily_rows] == (
        [(1, 1, 1)] + [(0, 1, 1)] * 6 + [(0, 0, 1)] * 23 + [(0, 0, 0), (1, 1, 1)]
    )
    assert [daily_rows[n][4:] for n in (0, 30, 31)] == [(1, 1.0), (0, None), (0, 1.0)]


def test_tags_are_deduplicated_ignoring_case_and_whitespace(report):
    products = [
        make_product(1, tags=["Été", " été ", None, ""]),
        make_product(2, tags=["idle"]),
    ]
    events = [event(1, product_id=1), event(2, "cart", product_id=1)]
    assert report("tag_activity", products=products, app_log=events * 2) == [
        ("idle", 1, 0, 0, 0, 0, 0, None),
        ("été", 1, 0, 0, 0, 1, 1, 1.0),
    ]


def test_sample_ratio_mismatch_check_excludes_users_in_multiple_arms(report):
    exposures = [
        make_exposure(n, "control" if n < 30 else "variant_a") for n in range(40)
    ]
    exposures += [
        make_exposure(99, "control"),
        make_exposure(99, "variant_a") | {"exposure_id": 100},
    ]
    chi2_result = (10.0, math.erfc(math.sqrt(5)))
    assert_same_rows(
        report("experiment_split_audit", exposures=exposures),
        [
            ("banner", "control", 30, 1, 0, *chi2_result),
            ("banner", "variant_a", 10, 1, 0, *chi2_result),
        ],
    )


def test_conversion_p_values_are_bonferroni_corrected(report):
    exposures = [
        make_exposure(n, ["control", "variant_a", "variant_b"][n // 4])
        for n in range(12)
    ]
    purchases = [
        event(n, "purchase", ts_at(days=0 if n < 8 else 14), user_id=n)
        for n in range(4, 12)
    ]
    assert_same_rows(
        report("experiment_conversion_test", exposures=exposures, app_log=purchases),
        [
            ("banner", "control", 4, 0, 0.0, None, None),
            ("banner", "variant_a", 4, 4, 1.0, math.sqrt(8), 2 * math.erfc(2)),
            ("banner", "variant_b", 4, 0, 0.0, None, None),
        ],
    )


def test_mann_whitney_u_counts_ties_as_half(report):
    exposures = [
        make_exposure(n, "control" if n < 2 else "variant_a") for n in range(5)
    ]
    sales = [make_order(1, 1, 5), make_order(3, 3, 5), make_order(4, 4, 5_000)]
    z_score = (4 - 3) / math.sqrt(6 / 12 * (6 - 12 / 20))
    assert_same_rows(
        report("experiment_revenue_rank_test", exposures=exposures, order_feed=sales),
        [
            (
                "banner",
                "variant_a",
                3,
                2,
                4.0,
                z_score,
                math.erfc(z_score / math.sqrt(2)),
            )
        ],
    )


def test_users_and_devices_with_equal_ids_are_not_linked(report):
    edges = [(1, 3), (2, 3), (2, 4), (3, 1), (4, None), (None, 9)]
    events = [
        event(n, user_id=user, device_id=device)
        for n, (user, device) in enumerate(edges)
    ]
    clusters = report("identity_clusters", app_log=events)
    assert clusters == [(1, 1, 2, 2), (2, 1, 2, 2), (3, 3, 1, 1), (4, 4, 1, 0)]


def test_product_is_counted_once_in_category_cycle(report):
    tables = {
        "categories": [
            {"category_id": category_id, "parent_id": parent_id, "category_name": name}
            for category_id, parent_id, name in [(1, 2, "A"), (2, 1, "B"), (3, 2, "C")]
        ],
        "products": [make_product(1, category_id=1), make_product(3, category_id=3)],
        "order_lines": [
            make_order_line(1, 1, 3, 2, 4),
            make_order_line(2, 1, 3, -1, 4),
        ],
    }
    assert report("category_tree_totals", **tables) == [
        (1, 1, "B > A", 2, money(8)),
        (2, 1, "A > B", 2, money(8)),
        (3, 2, "A > B > C", 1, money(8)),
    ]
