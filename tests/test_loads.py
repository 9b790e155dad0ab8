"""Tests for load job outputs, idempotent reruns and recovery after a restart."""

import csv
import json
import random
import re
import shutil
from datetime import date, datetime
from pathlib import Path
from unittest.mock import Mock

import pyarrow.compute as pc
import pytest

from cartwright.jobs import JOBS
from cartwright.operators.checks import DataQualityError
from cartwright.plans.loads import app_log, daily_sales, erasure
from cartwright.plans.loads.accounts import build_shopper_history, merge_shopper_changes
from cartwright.plans.loads.app_log import load_app_log
from cartwright.plans.loads.checked_orders import publish_checked_orders
from cartwright.plans.loads.daily_sales import refresh_daily_sales
from cartwright.plans.loads.erasure import erase_deleted_shoppers
from cartwright.plans.loads.orders import load_orders_incrementally
from cartwright.plans.loads.payments import load_payment_messages, reconcile_payments
from cartwright.plans.loads.price_lists import import_price_lists
from cartwright.plans.loads.review_export import export_reviews
from cartwright.plans.loads.sales_fact import build_sales_fact
from cartwright.plans.loads.snapshots import build_shopper_snapshots
from cartwright.sources.formats import FILE_FORMATS, read_export, write_export
from cartwright.sources.versioned import IDS_PER_BLOCK, read_versioned
from tests.comparing import assert_matches_sql, rows_of
from tests.failures import stopped_before_publishing
from tests.tables import (
    ts_at,
    make_shopper_change,
    copy_tables,
    data_files,
    event,
    make_order_line,
    message,
    money,
    make_product,
    revision,
    make_shopper,
)

# Input filters for each job's initial load. Jobs that must be order-independent get later rows first.
INITIAL_LOAD_FILTERS = {
    "load_app_log": {"app_log": pc.field("event_id") > 5_000},
    "load_payment_messages": {"payment_inbox": pc.field("message_id") < 250},
    "import_price_lists": {"price_uploads": pc.field("uploaded_ts") > ts_at(days=1)},
    "merge_shopper_changes": {"shopper_feed": pc.field("received_ts") > ts_at(days=20)},
    "load_orders_incrementally": {
        "order_feed": pc.field("received_ts") < ts_at(days=20)
    },
    "refresh_daily_sales": {"order_feed": pc.field("received_ts") < ts_at(days=20)},
}


def list_subfolders(path: str) -> list[str]:
    return sorted(entry.name for entry in Path(path).iterdir() if entry.is_dir())


def make_charge_payload(payment_id: str, amount_cents: int, **overrides) -> str:
    """Build a JSON payload for a charge message from the payment provider."""
    defaults = {"kind": "charge", "paid_at": "2024-03-04T09:30:00Z"}
    return json.dumps(
        {"payment_id": payment_id, "amount_cents": amount_cents} | defaults | overrides
    )


@pytest.mark.parametrize("name", INITIAL_LOAD_FILTERS)
def test_incremental_load_is_correct_and_idempotent(
    spark, messy_shop, tmp_path, output_dir, name
):
    JOBS[name](
        spark,
        copy_tables(messy_shop, tmp_path / "some", **INITIAL_LOAD_FILTERS[name]),
        output_dir,
    )
    JOBS[name](spark, messy_shop, output_dir)
    files_before = data_files(output_dir)

    assert_matches_sql(JOBS[name](spark, messy_shop, output_dir), name, messy_shop)
    assert data_files(output_dir) == files_before


@pytest.mark.parametrize(
    "name",
    ["merge_shopper_changes", "load_orders_incrementally", "refresh_daily_sales"],
)
def test_interrupted_merge_resumes_with_new_batch_boundaries(
    spark, messy_shop, output_dir, name
):
    with stopped_before_publishing("versions/0000000003"):
        JOBS[name](spark, messy_shop, output_dir, batches=4)
    assert_matches_sql(
        JOBS[name](spark, messy_shop, output_dir, batches=1), name, messy_shop
    )


def test_partitions_late_events_by_event_date_and_quarantines_invalid(
    spark, shop, output_dir
):
    load_app_log(
        spark, shop(app_log=[event(1), event(1), event(2, "View")]), output_dir
    )
    second_batch = [
        event(3, received_ts=ts_at(days=2)),
        event(4, ts=ts_at(days=3), received_ts=ts_at(days=2)),
    ]
    report = load_app_log(spark, shop(app_log=second_batch), output_dir)

    assert rows_of(report) == [
        (ts_at().date(), "bad_name", 1, 0, 0),
        (ts_at().date(), "loaded", 1, 1, 0),
        (ts_at(days=2).date(), "from_future", 1, 0, 0),
        (ts_at(days=2).date(), "loaded", 1, 0, 1),
    ]
    assert list_subfolders(f"{output_dir}/events") == ["event_date=2024-03-04"]
    assert rows_of(spark.read.parquet(f"{output_dir}/events"), "event_id") == [
        (1,),
        (3,),
    ]
    assert list_subfolders(f"{output_dir}/quarantine") == [
        "outcome=bad_name",
        "outcome=from_future",
    ]


def test_duplicates_are_counted_within_and_across_runs(spark, shop, output_dir):
    def load_events(*event_ids):
        report = load_app_log(
            spark, shop(app_log=list(map(event, event_ids))), output_dir
        )
        return rows_of(report, "n_events", "n_copies")

    assert load_events(1) == [(1, 0)]
    assert load_events(1, 2, 1, 1) == [(2, 2)]
    assert load_events(3, 2) == load_events(3, 2) == [(3, 3)]


def test_app_log_is_sorted_only_in_size_bounded_partitions(
    spark, shop, monkeypatch, capsys
):
    monkeypatch.setattr(
        app_log, "materialize", materialize_spy := Mock(wraps=app_log.materialize)
    )
    monkeypatch.setattr(app_log, "LOG_BYTES_PER_TASK", 200, raising=False)
    data_dir = shop(app_log=list(map(event, range(50))))
    load_app_log(spark, data_dir)

    def get_plan(call) -> str:
        call.args[0].explain()
        return capsys.readouterr().out

    events_plan, counts_plan = map(get_plan, materialize_spy.call_args_list)
    for plan in (events_plan, counts_plan):
        assert "Sort" not in plan.rpartition("Exchange")[2]
    n_partitions = int(
        re.search(r"hashpartitioning\(event_id#\w+, (\d+)\)", events_plan)[1]
    )
    assert 200 * n_partitions >= Path(data_dir, "app_log.parquet").stat().st_size


def test_deduplicates_hot_null_and_reused_event_ids(spark, shop, output_dir):
    assert load_app_log(spark, shop(), output_dir).isEmpty()
    reused_id_events = [event(2, url="/a"), event(2, url="/b"), event(2, "View")]
    events = [
        *[event(1)] * 3000,
        *[event(None)] * 2,
        *reused_id_events,
        *[event(3, ts=None)] * 2,
    ]
    report = load_app_log(spark, shop(app_log=events), output_dir)
    assert rows_of(report, "outcome", "n_events", "n_copies") == [
        ("loaded", 3, 3001),
        ("no_time", 1, 1),
    ]


def test_files_with_same_name_share_one_ledger_entry(spark, shop, tmp_path, output_dir):
    for source, event_ids in {"web": [7, 1], "app": [5, 2, 7]}.items():
        partition_dir = tmp_path / "app_log.parquet" / f"source={source}"
        partition_dir.mkdir(parents=True)
        shutil.copy(
            f"{shop(app_log=list(map(event, event_ids)))}/app_log.parquet",
            partition_dir,
        )
    load_app_log(spark, str(tmp_path), output_dir)
    ledger = read_versioned(spark, f"{output_dir}/ledger")
    assert rows_of(ledger, "first_event_id", "n_rows") == [(5, 5)]


def test_deduplicates_payments_and_quarantines_invalid_payloads(
    spark, shop, output_dir
):
    payloads = [
        make_charge_payload("a", 5, paid_at="2024-02-30T00:00:00Z"),
        make_charge_payload("a", 7),
        make_charge_payload("a", 9),
        "{",
    ]
    inbox = [
        message(message_id, payload) for message_id, payload in enumerate(payloads)
    ]
    outcomes = load_payment_messages(spark, shop(payment_inbox=inbox), output_dir)

    assert rows_of(outcomes, "message_id", "outcome", "amount_cents") == [
        (0, "invalid", None),
        (1, "loaded", 7),
        (2, "repeat", 9),
        (3, "malformed", None),
    ]
    assert list_subfolders(f"{output_dir}/payments") == ["paid_date=2024-03-04"]
    quarantine = spark.read.parquet(f"{output_dir}/quarantine")
    assert rows_of(quarantine, "fault", "payload") == [
        ("invalid", payloads[0]),
        ("malformed", "{"),
    ]


def test_reconciliation_clears_exceptions_for_settled_orders(spark, shop, output_dir):
    orders = [revision(1, total=10), revision(2, total=5)]
    reconcile_payments(spark, shop(order_feed=orders), output_dir)
    assert list_subfolders(f"{output_dir}/exceptions") == ["verdict=unpaid"]

    inbox = [
        message(1, make_charge_payload("a", 1_000)),
        message(2, make_charge_payload("b", 501), order_id=2),
    ]
    balances = reconcile_payments(
        spark, shop(order_feed=orders, payment_inbox=inbox), output_dir
    )
    assert rows_of(balances) == [
        (1, 1_000, 1_000, 1, "settled"),
        (2, 500, 501, 1, "overpaid"),
    ]
    assert list_subfolders(f"{output_dir}/exceptions") == ["verdict=overpaid"]


def test_rejected_price_lines_are_quarantined_with_reason(spark, shop, output_dir):
    expected_reasons = {
        'SK-1,2,3,"open': "malformed",
        "SK-1,2,50,3,": "wrong_field_count",
        "ſK-1,2,3,": "unknown_sku",
        "SK-1,0.0,3,": "bad_price",
        "SK-1,2,-3,": "bad_stock",
    }
    uploads = [
        {
            "upload_line_id": line_id,
            "file_name": "a.csv",
            "uploaded_ts": ts_at(),
            "raw_line": raw_line,
        }
        for line_id, raw_line in enumerate([' sk-1 ,"2.5",007,', *expected_reasons])
    ]
    data_dir = shop(price_uploads=uploads, products=[make_product(1)])

    assert rows_of(import_price_lists(spark, data_dir, output_dir)) == [
        (1, money(2.5), 7, 0, 1)
    ]
    quarantine = read_versioned(spark, f"{output_dir}/quarantine").filter(
        "file_name = 'a.csv'"
    )
    assert dict(rows_of(quarantine, "raw_line", "reason")) == expected_reasons

    updated_dir = shop(
        price_uploads=uploads, products=[make_product(1), make_product(2, sku="ſK-1")]
    )
    import_price_lists(spark, updated_dir, output_dir)
    del expected_reasons["ſK-1,2,3,"]
    quarantine = read_versioned(spark, f"{output_dir}/quarantine")
    assert rows_of(quarantine, "raw_line", "reason") == sorted(expected_reasons.items())


def test_stale_change_does_not_restore_deleted_account(spark, shop, output_dir):
    deletion = make_shopper_change(9, 1, "D")
    merge_shopper_changes(
        spark, shop(shoppers=[make_shopper(1)], shopper_feed=[deletion]), output_dir
    )

    feed = [
        deletion,
        make_shopper_change(5, 1, ts=ts_at(days=1), city="Late"),
        make_shopper_change(6, 3, ts=ts_at(days=1)),
    ]
    updated_dir = shop(
        shoppers=[make_shopper(1), make_shopper(2, city="New")], shopper_feed=feed
    )
    accounts = merge_shopper_changes(spark, updated_dir, output_dir)
    assert rows_of(accounts) == [(2, None, "New", None, None), (3, None, None, None, 6)]


def test_account_merge_is_order_independent_and_idempotent(
    spark, messy_shop, tmp_path, output_dir
):
    is_early = pc.field("received_ts") < ts_at(days=20)
    early_dir = copy_tables(messy_shop, tmp_path / "early", shopper_feed=is_early)
    late_dir = copy_tables(messy_shop, tmp_path / "late", shopper_feed=~is_early)
    for data_dir in (late_dir, early_dir, early_dir):
        accounts = merge_shopper_changes(spark, data_dir, output_dir, batches=1)
    assert_matches_sql(accounts, "merge_shopper_changes", messy_shop)


def test_history_has_gap_while_account_is_deleted(spark, shop, output_dir):
    feed = [
        make_shopper_change(
            1, 1, ts=ts_at(days=1), tier="basic", email="new@shop.example"
        ),
        make_shopper_change(3, 1, "D", ts=ts_at(days=2)),
        make_shopper_change(2, 1, ts=ts_at(days=2), tier="plus"),
        make_shopper_change(4, 1, "I", ts=ts_at(days=3), tier="basic"),
    ]
    data_dir = shop(shoppers=[make_shopper(1, tier="basic")], shopper_feed=feed)
    for _ in range(2):
        assert rows_of(build_shopper_history(spark, data_dir, output_dir)) == [
            (1, ts_at(), ts_at(days=2), None, "basic", False),
            (1, ts_at(days=3), None, None, "basic", True),
        ]


def test_late_lower_revision_adds_milestone_without_changing_order_state(spark, shop):
    late_revision = revision(
        1, 2, "paid", 99, ts=ts_at(hours=1), received_ts=ts_at(days=9)
    )
    feed = [
        revision(1, 4, "shipped", None, ts=ts_at(days=1), user_id=None),
        late_revision,
        late_revision,
    ]
    assert rows_of(load_orders_incrementally(spark, shop(order_feed=feed))) == [
        (1, 4, None, "shipped", None, ts_at(), ts_at(hours=1), ts_at(days=1), None, 2)
    ]


def test_refresh_rewrites_only_affected_partitions_and_drops_empty_ones(
    spark, shop, output_dir
):
    feed = [revision(day, ordered_ts=ts_at(days=day)) for day in range(3)]
    refresh_daily_sales(spark, shop(order_feed=feed), output_dir)
    unaffected_partition = f"{output_dir}/daily_sales/order_date={ts_at(days=1).date()}"
    files_before = data_files(unaffected_partition)

    feed += [
        revision(0, 2, "returned", ts=ts_at(days=9)),
        revision(2, 2, total=7, ts=ts_at(days=9)),
    ]
    assert rows_of(refresh_daily_sales(spark, shop(order_feed=feed), output_dir)) == [
        (ts_at().date(), 2, 1, 0, 1, money(7), 1),
        (ts_at(days=1).date(), 1, 1, 0, 0, money(10), 1),
    ]
    assert files_before and data_files(unaffected_partition) == files_before


def test_late_revision_reads_only_partitions_with_its_date(
    spark, shop, output_dir, monkeypatch
):
    days = [0, 5, 5, 9]
    feed = [
        revision(n * IDS_PER_BLOCK, ordered_ts=ts_at(days=day))
        for n, day in enumerate(days)
    ]
    refresh_daily_sales(spark, shop(order_feed=feed), output_dir)
    spy = Mock(wraps=daily_sales.replace_partitions)
    monkeypatch.setattr(daily_sales, "replace_partitions", spy)

    late_revision = revision(
        IDS_PER_BLOCK, 2, "returned", ts=ts_at(days=30), ordered_ts=ts_at(days=5)
    )
    daily_df = refresh_daily_sales(spark, shop(order_feed=[late_revision]), output_dir)
    assert rows_of(daily_df.filter("n_returned = 1")) == [
        (ts_at(days=5).date(), 2, 1, 0, 1, money(10), 1)
    ]
    scanned_partitions = {
        Path(path).parent.name for path in spy.call_args.args[0].inputFiles()
    }
    assert scanned_partitions == {"part=1", "part=2"}


def test_quarantined_day_is_published_after_input_is_fixed(spark, shop, output_dir):
    def publish(n_with_lines: int):
        lines = [
            make_order_line(order_id, order_id, 1) for order_id in range(n_with_lines)
        ]
        tables = {"order_feed": list(map(revision, range(20))), "order_lines": lines}
        data_dir = shop(
            shoppers=[make_shopper(1)], products=[make_product(1)], **tables
        )
        report = publish_checked_orders(spark, data_dir, output_dir).filter(
            "rule_name = 'no_lines'"
        )
        paths = f"{output_dir}/published", f"{output_dir}/quarantine"
        outputs = [read_versioned(spark, path) for path in paths]
        return rows_of(report.drop("order_date", "rule_name")), *outputs

    report, published, quarantine = publish(18)
    assert report == [(20, 2, False, False, 0)] and published.isEmpty()
    assert rows_of(quarantine, "day_failed") == [(["no_lines"],)] * 20

    report, published, quarantine = publish(19)
    assert report == [(20, 1, True, True, 19)]
    assert rows_of(published, "order_id") == [(order_id,) for order_id in range(19)]
    assert rows_of(quarantine, "order_id", "failed", "day_failed") == [
        (19, ["no_lines"], [])
    ]


def test_closed_snapshot_changes_only_when_its_month_is_backfilled(
    spark, shop, output_dir
):
    march, april = date(2024, 3, 1), date(2024, 4, 1)

    def build(feed, **options):
        data_dir = shop(shoppers=[make_shopper(1)], order_feed=feed)
        snapshots = build_shopper_snapshots(spark, data_dir, output_dir, **options)
        return dict(rows_of(snapshots, "snapshot_month", "revenue"))

    feed = [revision(1), revision(1, 2, "returned", ts=ts_at(days=30))]
    assert build(feed) == {march: 10, april: 0}
    assert build([*feed, revision(2, total=5)]) == {march: 10, april: 5}
    assert build([*feed, revision(2, total=7)], backfill=[march]) == {
        march: 17,
        april: 5,
    }


def test_sales_fact_is_overwritten_and_duplicate_lines_block_publishing(
    spark, shop, output_dir
):
    lines = [
        make_order_line(1, 1, 5, 2, 1.5),
        make_order_line(2, 9, 5),
        make_order_line(3, 1, 5, 0),
        make_order_line(4, 1, 5, 1, None),
    ]
    tables = {
        "order_feed": [revision(1)],
        "shoppers": [make_shopper(1, tier="basic")],
        "shopper_feed": [
            make_shopper_change(1, 1, tier="plus"),
            make_shopper_change(2, 1, "D", ts=ts_at(microseconds=1)),
        ],
    }
    for _ in range(2):
        facts = build_sales_fact(spark, shop(order_lines=lines, **tables), output_dir)
        assert rows_of(facts) == [(1, 1, ts_at().date(), 1, 5, None, "plus", money(3))]
    assert list_subfolders(f"{output_dir}/sales_fact") == ["order_month=2024-03-01"]
    assert rows_of(
        spark.read.parquet(f"{output_dir}/quarantine"), "line_id", "reason"
    ) == [
        (2, "no_order"),
        (3, "bad_quantity"),
        (4, "bad_price"),
    ]

    files_before = data_files(output_dir)
    with pytest.raises(DataQualityError, match="line_id 1 occurs 2 times"):
        build_sales_fact(spark, shop(order_lines=lines * 2, **tables), output_dir)
    assert data_files(output_dir) == files_before


def test_restarted_erasure_rewrites_only_unfinished_tables(
    spark, messy_shop, output_dir
):
    with stopped_before_publishing("reviews.parquet"):
        erase_deleted_shoppers(spark, messy_shop, output_dir)
    files_before = data_files(output_dir)

    report = erase_deleted_shoppers(spark, messy_shop, output_dir)
    assert_matches_sql(report, "erase_deleted_shoppers", messy_shop)
    assert {path.parent.name for path in data_files(output_dir) - files_before} == {
        "reviews.parquet"
    }


def test_erasure_applies_new_deletions_and_keeps_anonymized_orders(
    spark, shop, output_dir
):
    tables = {
        "order_feed": [revision(1), revision(2, user_id=2)],
        "app_log": [event(1)],
    }
    for feed in ([], [make_shopper_change(1, 1, "D")]):
        erase_deleted_shoppers(spark, shop(shopper_feed=feed, **tables), output_dir)

    orders = spark.read.parquet(f"{output_dir}/erased/order_feed.parquet").sort(
        "order_id"
    )
    assert [row.asDict() for row in orders.collect()] == [
        revision(1, user_id=None),
        revision(2, user_id=2),
    ]
    assert spark.read.parquet(f"{output_dir}/erased/app_log.parquet").isEmpty()


def test_erasure_raises_if_deleted_account_remains(spark, shop, monkeypatch):
    monkeypatch.setitem(
        erasure.ERASURE_STRATEGIES, "app_log", lambda table, deleted: table
    )
    with pytest.raises(DataQualityError, match="remain in app_log"):
        erase_deleted_shoppers(
            spark,
            shop(app_log=[event(1)], shopper_feed=[make_shopper_change(1, 1, "D")]),
        )


@pytest.mark.parametrize("file_format", FILE_FORMATS)
def test_export_round_trips_arbitrary_text(spark, output_dir, file_format):
    rng = random.Random(11)
    tokens = [*"\n\r\t\0 ,\"'\\#;é😀\ufeff\u2028", "\r\n", '""', "\\N", "null", "text"]
    texts = ["".join(rng.choices(tokens, k=rng.randrange(6))) for _ in range(2_000)]
    texts = rng.sample(texts + [None] * 200 + ['"x\r\n' * 300_000], 2_201)
    rows = [
        (
            n,
            first,
            ts_at(days=6, hours=2, microseconds=n),
            last,
            ts_at(days=n % 2).date(),
        )
        for n, (first, last) in enumerate(zip(texts, reversed(texts)))
    ]
    schema = "id LONG, first STRING, ts TIMESTAMP_NTZ, last STRING, day DATE"
    df = spark.createDataFrame(rows, schema)

    write_export(df, output_dir, file_format, "day")
    assert rows_of(read_export(spark, output_dir, file_format, df.schema)) == rows


def test_export_overwrites_previous_output_and_writes_standard_csv(
    spark, shop, output_dir
):
    review = {"review_id": 1, "product_id": 2, "body": ' "a",\r\nb\\ '}
    for month in (1, 2):
        reviews = [review | {"written_ts": datetime(2024, month, 9)}]
        export_reviews(spark, shop(reviews=reviews), output_dir)

    for file_format in FILE_FORMATS:
        assert list_subfolders(f"{output_dir}/reviews_{file_format}") == [
            "review_month=2024-02-01"
        ]
    (csv_path,) = Path(output_dir).rglob("*.csv")
    with csv_path.open(newline="") as csv_file:
        assert [record["body"] for record in csv.DictReader(csv_file)] == [
            review["body"]
        ]
