"""Small test cases with hand-calculated expected results. The JSON payloads are synthetic."""

import math
from datetime import date, datetime

import pytest

from cartwright.jobs import JOBS
from tests.comparing import assert_same_rows
from tests.tables import (
    ts_at,
    make_shopper_change,
    event,
    make_exposure,
    make_order_line,
    message,
    money,
    make_product,
    revision,
    make_shopper,
)

MONDAY = ts_at().date()

# Each suffix turns a valid JSON object into malformed JSON that a lenient parser would accept.
MALFORMED_JSON_SUFFIXES = ['],"x":[', '],"_closed":true} junk', "} junk", ',"x":1']


@pytest.fixture
def check(spark, shop):
    def assert_job_output(name: str, expected: list[tuple], **tables) -> None:
        assert_same_rows(JOBS[name](spark, shop(**tables)).collect(), expected)

    return assert_job_output


def rows(columns: str, *values: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in values]


def test_adjusted_revenue_controls_for_pre_experiment_spending(check):
    # Prior spending is 0, 10, 20 in control and 10 more in the variant. Both covariances are 100,
    # as is the variance of prior spending, so the slope is 1. Residuals are 1, -2, 1 in control and
    # 6, 3, 6 in the variant: a lift of 5, and a variance of 3 in each arm instead of 103.
    spending = [(0, 1), (10, 8), (20, 21), (10, 16), (20, 23), (30, 36)]
    exposures = [
        make_exposure(user_id, "control" if user_id < 3 else "variant_a")
        for user_id in range(6)
    ]
    orders = [
        revision(
            2 * user_id + period,
            user_id=user_id,
            total=total,
            ordered_ts=ts_at(days=period - 1),
        )
        for user_id, totals in enumerate(spending)
        for period, total in enumerate(totals)
    ]
    expected = (
        "banner",
        "variant_a",
        5.0,
        2**0.5,
        100 / 103,
        5 / 2**0.5,
        math.erfc(2.5),
    )
    check(
        "experiment_revenue_adjusted_test",
        [expected],
        exposures=exposures,
        order_feed=orders,
    )


def test_scorecards_shrink_toward_global_mean_with_prior_weight_of_ten(check):
    # Across all products, the mean rating is 3 stars and the return rate is 1/3.
    reviews = rows(
        "review_id product_id stars", (1, 1, 1), (2, 2, 4), (3, 2, 4), (4, 2, None)
    )
    check(
        "product_scorecard",
        [
            (1, 1, 31 / 11, 2, 1, 13 / 36),
            (2, 2, 38 / 12, 1, 0, 10 / 33),
            (3, 0, 3.0, 0, 0, 1 / 3),
        ],
        products=[make_product(1), make_product(2), make_product(3)],
        reviews=reviews,
        order_feed=[
            revision(1, 2, "returned"),
            revision(2, 1, "delivered"),
            revision(3),
        ],
        order_lines=[
            make_order_line(1, 1, 1),
            make_order_line(2, 1, 1),
            make_order_line(3, 2, 1),
            make_order_line(4, 2, 2),
            make_order_line(5, 3, 3),
        ],
    )


def test_lead_times_report_pending_orders(check):
    paid_revisions = [
        revision(order_id, 2, ts=ts_at(hours=hours))
        for order_id, hours in enumerate([1, 2, 4, 8])
    ]
    later_revisions = [
        revision(0, 3, "shipped", ts=ts_at(hours=30)),
        revision(1, 3, "cancelled"),
    ]
    check(
        "order_lead_times",
        [
            (MONDAY, "paid", 4, 2.0, 8.0, 1),
            (MONDAY, "shipped", 1, 30.0, 30.0, 3),
            (MONDAY, "delivered", 0, None, None, 4),
        ],
        order_feed=[
            *paid_revisions,
            *later_revisions,
            revision(3, 3, ts=ts_at(hours=9)),
            revision(9, 1, "created"),
        ],
    )


def test_delays_are_measured_from_event_time_of_each_feed(check):
    late_event = event(2, received_ts=ts_at(minutes=1, microseconds=1))
    check(
        "feed_delays",
        [
            ("app_log", MONDAY, "within_minute", 1, 0.5),
            ("app_log", MONDAY, "within_hour", 1, 0.5),
            ("order_feed", MONDAY, "within_week", 1, 0.5),
            ("order_feed", MONDAY, "within_minute", 1, 0.5),
            ("payment_inbox", MONDAY, "within_day", 1, 0.5),
            ("payment_inbox", MONDAY, "no_time", 1, 0.5),
            ("shopper_feed", MONDAY, "from_future", 1, 1.0),
        ],
        app_log=[event(1, received_ts=ts_at(minutes=1)), late_event, late_event],
        order_feed=[revision(1, 1, ts=ts_at(days=2)), revision(1, 2, ts=ts_at(days=2))],
        payment_inbox=[
            message(1, '{"paid_at": "2024-03-03T00:00:00Z"}'),
            message(2, "{"),
        ],
        shopper_feed=[
            make_shopper_change(1, 1, ts=ts_at(hours=1), received_ts=ts_at())
        ],
    )


def test_duplicate_purchase_event_is_not_counted_as_repeat(check):
    purchases = [
        event(n, "purchase", order_id=order_id)
        for n, order_id in [(1, 1), (1, 1), (2, 2), (3, 2)]
    ]
    check(
        "purchase_tracking_gaps",
        [(MONDAY, 3, 1, 1, money(7))],
        app_log=[*purchases, event(4, "checkout", order_id=3)],
        order_feed=[revision(1), revision(2), revision(3), revision(3, 2, total=7)],
    )


def test_classifies_mismatches_between_order_total_and_lines(check):
    check(
        "order_total_mismatches",
        [
            (2, money(10), money(6), money(4), "total_higher"),
            (3, money(10), money(12), money(-2), "total_lower"),
            (4, money(10), money(0), money(10), "unpriced_lines"),
            (5, money(10), None, None, "no_lines"),
            (6, None, None, None, "no_total"),
        ],
        order_feed=[*map(revision, range(1, 6)), revision(6, total=None)],
        order_lines=[
            make_order_line(n, n, 1, 2, price)
            for n, price in enumerate([5, 3, 6, None], start=1)
        ],
    )


def test_signed_out_events_are_attributed_to_last_user_on_device(check):
    signed_in = [
        event(1, ts=ts_at(hours=1), user_id=7),
        event(2, ts=ts_at(hours=3), user_id=8),
    ]
    signed_out = [
        event(10 + hour, ts=ts_at(hours=hour), user_id=None) for hour in (0, 2, 3)
    ]
    check(
        "attribute_signed_out_events",
        [
            (10, 1, ts_at(), None, None),
            (12, 1, ts_at(hours=2), 7, ts_at(hours=1)),
            (13, 1, ts_at(hours=3), 8, ts_at(hours=3)),
            (20, 2, ts_at(hours=5), None, None),
        ],
        app_log=[
            *signed_in,
            *signed_out * 2,
            event(20, ts=ts_at(hours=5), user_id=None, device_id=2),
        ],
    )


def test_retention_includes_weeks_with_no_active_users(check):
    visits = [(1, 0), (2, 6), (1, 14), (3, 20)]
    check(
        "weekly_retention",
        [
            (MONDAY, "social", 0, 2, 2, 1.0),
            (MONDAY, "social", 1, 2, 0, 0.0),
            (MONDAY, "social", 2, 2, 1, 0.5),
            (ts_at(weeks=2).date(), "unknown", 0, 1, 1, 1.0),
        ],
        shoppers=[make_shopper(1, channel="social"), make_shopper(2, channel="social")],
        app_log=[
            event(day, ts=ts_at(days=day), user_id=user_id) for user_id, day in visits
        ],
    )


def test_search_terms_ignore_case_whitespace_and_malformed_json(check):
    props = [
        '{"q": " Red\\tMUG", "hits": 0}',
        '{"q": "red mug", "hits": "0"}',
        '{"q": "é"}',
    ]
    props += [
        '{"q": "z"}',
        '{"q": " "}',
        *(f'{{"q": "broken"}}{suffix}' for suffix in MALFORMED_JSON_SUFFIXES),
    ]
    check(
        "top_search_terms",
        [
            (MONDAY, 1, "red mug", 2, 1, 1),
            (MONDAY, 2, "z", 1, 1, 0),
            (MONDAY, 3, "é", 1, 1, 0),
        ],
        app_log=[event(n, "search", props=payload) for n, payload in enumerate(props)]
        * 2,
    )


def test_trailing_week_uses_calendar_days_and_ignores_malformed_json(check):
    props_by_day = [
        (day, f'{{"value_cents": {cents}}}')
        for day, cents in [(0, 1), (6, 10), (7, 100)]
    ]
    props_by_day += [
        (7, f'{{"value_cents": 7}}{suffix}') for suffix in MALFORMED_JSON_SUFFIXES
    ]
    purchases = [
        event(n, "purchase", ts_at(days=day), props=payload)
        for n, (day, payload) in enumerate(props_by_day)
    ]
    expected_later_days = [
        (date(2024, 3, 10), 1, 10, 11, 11),
        (date(2024, 3, 11), 5, 100, 111, 110),
    ]
    check(
        "daily_trend", [(MONDAY, 1, 1, 1, 1), *expected_later_days], app_log=purchases
    )


def test_payments_exclude_malformed_json_and_ignore_unknown_fields(check):
    template = """{"payment_id": "p%d", "kind": "charge", "amount_cents": 250,
        "method": %s, "paid_at": "2024-03-04T00:00:00Z"}"""
    methods = [
        '{"x": 1, "x": 2, "type": "card"}',
        '"card"',
        '[{"type": "card"}]',
        '{"type": 1}',
    ]
    payloads = [template % indexed_method for indexed_method in enumerate(methods)]
    payloads += [
        template % (n, "null") + suffix
        for n, suffix in enumerate(MALFORMED_JSON_SUFFIXES, start=4)
    ]
    payments = [message(n, payload) for n, payload in enumerate(payloads)]

    method_types = ["card", None, None, None]
    loaded = [
        (n, "loaded", 1, f"p{n}", "charge", 250, ts_at(), method_types[n])
        for n in range(4)
    ]
    malformed = [(n, "malformed", 1, *[None] * 5) for n in range(4, 8)]
    check("load_payment_messages", loaded + malformed, payment_inbox=payments)
    balance = (1, 1_000, 1_000, 4, "settled")
    check(
        "reconcile_payments",
        [balance],
        payment_inbox=payments,
        order_feed=[revision(1)],
    )


def test_wholesale_reports(check):
    year_end_ts = datetime(1995, 12, 31, 23)
    tables = {
        "region": rows("r_regionkey r_name", (1, "ASIA")),
        "nation": rows("n_nationkey n_name n_regionkey", (5, "JAPAN", 1)),
        "customer": rows("c_custkey c_nationkey", (1, 5), (2, 5), (3, 9)),
        "supplier": rows(
            "s_suppkey s_name s_nationkey", *((n, f"S{n}", 5) for n in range(1, 5))
        ),
        "orders": rows(
            "o_orderkey o_custkey o_totalprice o_orderdate",
            *[
                (1, 1, 0.125, year_end_ts),
                (2, 1, 0.125, year_end_ts),
                (3, 2, math.nan, year_end_ts),
            ],
            *[(4, 2, None, None), (5, 3, 9.0, year_end_ts)],
        ),
        "lineitem": rows(
            "l_orderkey l_linenumber l_suppkey l_extendedprice",
            *[(1, None, 4, 1.0), (1, None, 4, 1.0), (2, 1, 3, 2.0)],
            *[(3, 1, 2, math.inf), (4, 1, 9, 5.0), (8, 1, 2, None)],
        ),
    }
    expected_revenue = [("ASIA", 1995, 3, 2, 26), ("ASIA", None, 1, 1, None)]
    check("revenue_by_region_year", expected_revenue, **tables)
    expected_ranking = [
        ("JAPAN", 1, 3, "S3", 200),
        ("JAPAN", 2, 4, "S4", 200),
        ("JAPAN", 3, 1, "S1", 0),
    ]
    check("top_suppliers_per_nation", expected_ranking, **tables)
    expected_violations = [
        ("repeated_key", 1, None, 2),
        ("no_order", 8, None, 1),
        ("no_lines", 5, None, 0),
    ]
    check("key_violations", expected_violations, **tables)


def test_stock_cover_uses_last_four_weeks_of_sales(check):
    uploads = [
        (1, ts_at(), "sk-1,1,5,"),
        (2, ts_at(), "SK-1,1,999999999,"),
        (3, ts_at(days=1), "SK-1,0,7,"),
    ]
    day_by_order_id = {1: 0, 2: 1, 3: 28, 4: 40}
    orders = [
        revision(n, ordered_ts=ts_at(days=day)) for n, day in day_by_order_id.items()
    ]
    check(
        "stock_cover_days",
        [(1, 999_999_999, ts_at(), 7, 3_999_999_996.0), (2, None, None, 0, None)],
        products=[make_product(1), make_product(2)],
        price_uploads=rows("upload_line_id uploaded_ts raw_line", *uploads),
        order_feed=[*orders, revision(4, 2, "cancelled")],
        order_lines=[
            *(make_order_line(n, n, 1, n + 1) for n in day_by_order_id),
            make_order_line(9, 3, 2, -1),
        ],
    )


def test_discovers_nested_json_fields_using_last_value_of_duplicate_keys(check):
    payloads = [
        ' {"a": [1, 2.5, {"\\u0062": null}], "c": 1, "c": [true]} ',
        '{"a": ""}',
    ]
    payloads += ["[]", '{"a": NaN}', "", None]
    nested_fields = [
        ("$.a", "array"),
        ("$.a[]", "number"),
        ("$.a[]", "object"),
        ("$.a[].b", "null"),
    ]
    nested_fields += [("$.c", "array"), ("$.c[]", "boolean")]
    check(
        "discover_json_fields",
        [
            ("app_log", "$", "object", 1, 1.0, ts_at(), ts_at()),
            ("payment_inbox", "$", "object", 2, 0.4, ts_at(), ts_at(days=1)),
            ("payment_inbox", "$", "malformed", 3, 0.6, ts_at(days=2), ts_at(days=4)),
            ("payment_inbox", "$.a", "string", 1, 0.2, ts_at(days=1), ts_at(days=1)),
            *(
                ("payment_inbox", *field, 1, 0.2, ts_at(), ts_at())
                for field in nested_fields
            ),
        ],
        payment_inbox=[
            message(n, payload, ts=ts_at(days=n)) for n, payload in enumerate(payloads)
        ],
        app_log=[event(1, props="{}"), event(1, props="{}"), event(2)],
    )
