"""Test that streaming results are independent of batching and restarts, and state is evicted."""

from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.compute as pc
import pytest

from cartwright.jobs import JOBS
from cartwright.streaming import event_counts
from cartwright.streaming.abandoned_carts import (
    abandoned_cart_writers,
    read_reminders,
    stream_abandoned_carts,
)
from cartwright.streaming.device_sessions import stream_device_sessions
from cartwright.streaming.error_incidents import error_incident_writers, incidents_table
from cartwright.streaming.event_counts import (
    stream_category_views,
    window_count_writers,
    window_counts_table,
)
from cartwright.streaming.feeds import (
    deduplicate_on_time_events,
    read_feed,
    streaming_session,
)
from cartwright.streaming.payment_match import stream_order_payment_match
from cartwright.streaming.replay import run_available_now, replay
from cartwright.streaming.sinks import write_foreach_batch, read_state
from tests.comparing import assert_matches_sql, rows_of
from tests.failures import stopped_before_publishing
from tests.tables import ts_at, copy_tables, event, message, revision

STREAMING_JOBS = [name for name in JOBS if name.startswith("stream_")]


@pytest.fixture
def land(spark, shop, tmp_path, output_dir):
    """Return a helper that writes events to a landing directory and runs a job to process them."""
    session = streaming_session(spark, state_partitions=2)
    landing_dir = tmp_path / "feed" / "app_log.parquet"
    landing_dir.mkdir(parents=True)

    def ingest_events(job, *events):
        source_dir = Path(shop(app_log=list(events)))
        (landing_dir / f"{source_dir.name}.parquet").write_bytes(
            (source_dir / "app_log.parquet").read_bytes()
        )
        run_available_now(job(session, str(landing_dir.parent), output_dir))

    return ingest_events


def delete_last_checkpoint_commit(output_dir: str) -> None:
    """Delete each stream's last commit to simulate a crash between batch write and commit."""
    for commits_dir in Path(output_dir).glob("checkpoints/*/commits"):
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
            (commits_dir / name).unlink()


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_stream_resumes_and_reprocesses_batch_idempotently(
    as_on_a_cluster, messy_shop, tmp_path, output_dir, name
):
    spark = as_on_a_cluster
    cutoff_filter = pc.field("received_ts") <= ts_at(days=9)
    initial_dir = copy_tables(
        messy_shop,
        tmp_path / "early",
        app_log=cutoff_filter,
        order_feed=cutoff_filter,
        payment_inbox=cutoff_filter,
    )
    assert_matches_sql(
        JOBS[name](spark, initial_dir, output_dir, deliveries=1), name, initial_dir
    )
    delete_last_checkpoint_commit(output_dir)
    assert_matches_sql(
        JOBS[name](spark, messy_shop, output_dir, deliveries=3), name, messy_shop
    )


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("stream_order_status_totals", "status_totals"),
        ("stream_order_status_totals", "orders"),
        ("stream_window_counts", "window_counts"),
        ("stream_abandoned_carts", "carts"),
    ],
)
def test_mid_batch_failure_causes_no_data_loss(
    spark, messy_shop, output_dir, name, table
):
    with stopped_before_publishing(f"/{table}/versions/0000000002"):
        JOBS[name](spark, messy_shop, output_dir, deliveries=3)
    assert_matches_sql(
        JOBS[name](spark, messy_shop, output_dir, deliveries=1), name, messy_shop
    )


def test_deduplicates_across_batches_and_evicts_expired_windows(
    spark, land, output_dir
):
    at_lateness_limit = event(3, None, received_ts=ts_at(hours=24), user_id=None)
    too_late = event(4, received_ts=ts_at(hours=24, microseconds=1))
    land(window_count_writers, event(1), event(2, ts=ts_at(hours=24)))
    land(window_count_writers, event(1), at_lateness_limit, too_late)
    land(window_count_writers, too_late, event(5, ts=ts_at(days=9)))

    assert rows_of(window_counts_table(spark, output_dir).read()) == [
        (ts_at(), ts_at(hours=1), "unknown", 1, 0),
        (ts_at(), ts_at(hours=1), "view", 1, 1),
        (ts_at(hours=24), ts_at(hours=25), "view", 1, 1),
        (ts_at(days=9), ts_at(days=9, hours=1), "view", 1, 1),
    ]
    quarantined_df = spark.read.parquet(f"{output_dir}/set_aside")
    assert rows_of(quarantined_df, "event_id", "reason") == [(4, "too_late")]
    assert read_state(spark, output_dir, "window_counts").count() == 1


def test_catalogue_too_large_to_broadcast_gives_same_counts(
    spark, messy_shop, monkeypatch
):
    monkeypatch.setattr(event_counts, "MAX_BROADCAST_PRODUCTS", 0)
    counts_df = stream_category_views(spark, messy_shop)
    assert_matches_sql(counts_df, "stream_category_views", messy_shop)


def test_late_event_merges_two_sessions(spark, shop, output_dir):
    events = [event(1, user_id=None), event(2, "purchase", ts_at(hours=1))]
    assert (
        stream_device_sessions(spark, shop(app_log=events), output_dir, 1).count() == 2
    )

    events += [
        event(3, ts=ts_at(minutes=30), received_ts=ts_at(hours=20)),
        event(4, ts=ts_at(days=5)),
    ]
    assert rows_of(
        stream_device_sessions(spark, shop(app_log=events), output_dir, 1)
    ) == [
        (1, ts_at(), ts_at(hours=1), 3, 1, True),
        (1, ts_at(days=5), ts_at(days=5), 1, 0, True),
    ]
    assert read_state(spark, output_dir, "sessions").count() == 1


def test_matches_payment_arriving_a_day_before_its_order(spark, shop, output_dir):
    hour = timedelta(hours=1)
    microsecond = timedelta(microseconds=1)
    timestamps = [
        ts_at() - microsecond,
        ts_at(),
        ts_at() + hour,
        ts_at() + hour + microsecond,
        ts_at(hours=23),
        ts_at(days=4),
    ]
    payments = [message(n, ts=ts) for n, ts in enumerate(timestamps)]
    orders = [
        revision(1, ts=ts_at(hours=24)),
        revision(2, ts=ts_at(hours=23), ordered_ts=ts_at(hours=23)),
        revision(3, ts=ts_at(days=5), ordered_ts=ts_at(days=5)),
    ]
    data_dir = shop(order_feed=orders * 2, payment_inbox=payments)

    assert rows_of(
        stream_order_payment_match(spark, data_dir, output_dir, deliveries=100)
    ) == [
        (1, 1, ts_at(), 0.0),
        (1, 2, ts_at(), 3600.0),
        (2, None, ts_at(hours=23), None),
        (3, None, ts_at(days=5), None),
    ]
    assert rows_of(spark.read.parquet(f"{output_dir}/waiting_orders"), "order_id") == [
        (3,)
    ]


def test_retry_storm_is_fully_matched_with_bounded_state(spark, shop, output_dir):
    retries = [message(n, ts=ts_at(seconds=n / 4)) for n in range(40_000)]
    other_payments = [
        message(-n, order_id=[2, None][n % 2], ts=ts_at(seconds=n))
        for n in range(1, 100)
    ]
    orders = [
        revision(n, ts=ts_at(hours=2), ordered_ts=ts_at(minutes=50)) for n in (1, 2)
    ]
    data_dir = shop(order_feed=orders, payment_inbox=[*retries, *other_payments])

    matches_df = stream_order_payment_match(spark, data_dir, output_dir)
    assert_matches_sql(matches_df, "stream_order_payment_match", data_dir)
    assert read_state(spark, output_dir, "matches", joinSide="left").count() == 2
    assert read_state(spark, output_dir, "matches", joinSide="right").count() < 400


def test_reminder_is_finalized_unless_retracted_by_late_purchase(
    spark, land, output_dir
):
    def collect_reminders():
        return rows_of(
            read_reminders(spark, output_dir), "event_id", "n_carts", "stage"
        )

    carts = [
        event(1, "cart"),
        event(2, "cart", ts_at(hours=1)),
        event(3, "cart", user_id=2),
    ]
    land(abandoned_cart_writers, *carts, event(4, ts=ts_at(hours=30), user_id=None))
    assert collect_reminders() == [(2, 2, "due"), (3, 1, "due")]

    purchase = event(
        5, "purchase", ts_at(hours=24), received_ts=ts_at(hours=48), user_id=2
    )
    land(
        abandoned_cart_writers,
        carts[0],
        purchase,
        event(6, ts=ts_at(hours=50), user_id=None),
    )
    assert collect_reminders() == [(2, 2, "final")]


def test_consecutive_cart_events_are_counted_across_batches(spark, shop):
    carts = [event(n, "cart", ts_at(hours=12 * n)) for n in range(20)]
    data_dir = shop(app_log=[*carts, event(99, ts=ts_at(days=11))])
    assert rows_of(stream_abandoned_carts(spark, data_dir, deliveries=4)) == [
        (19, 1, None, ts_at(hours=12 * 19 + 24), 20)
    ]


def test_late_events_merge_and_split_incidents_until_finalized(spark, land, output_dir):
    def make_errors(hour: int, **columns):
        return [
            event(10 * hour + n, "error", ts_at(hours=hour), **columns)
            for n in range(2)
        ]

    def collect_incidents():
        rows = rows_of(
            incidents_table(spark, output_dir).read(), "stage", "start_ts", "end_ts"
        )
        return [(stage, start.hour, end.hour) for stage, start, end in rows]

    land(error_incident_writers, *make_errors(0), *make_errors(2))
    land(error_incident_writers, *make_errors(1, received_ts=ts_at(hours=9)))
    assert collect_incidents() == [
        ("hour", 0, 1),
        ("hour", 1, 2),
        ("hour", 2, 3),
        ("open", 0, 3),
    ]

    views = [
        event(100 + n, ts=ts_at(hours=1), received_ts=ts_at(hours=25))
        for n in range(19)
    ]
    land(error_incident_writers, *views, event(999, ts=ts_at(hours=27)))
    assert collect_incidents() == [("final", 0, 1), ("hour", 2, 3), ("open", 2, 3)]


@pytest.mark.parametrize(
    "name",
    [
        "stream_window_counts",
        "stream_category_views",
        "stream_device_sessions",
        "stream_order_payment_match",
    ],
)
def test_rows_before_unix_epoch_are_included(spark, shop, name):
    ts = datetime(1969, 7, 20, 20, 17)
    data_dir = shop(
        app_log=[event(1, ts=ts), event(2)],
        order_feed=[revision(1, ts=ts, ordered_ts=ts), revision(2)],
        payment_inbox=[message(1, ts=ts)],
    )
    assert_matches_sql(JOBS[name](spark, data_dir, deliveries=1), name, data_dir)


def test_quarantined_event_retains_all_columns(spark, shop, output_dir):
    context = {"platform": "web", "app_version": None}
    details = {"product_id": 2, "order_id": 3, "url": "/", "load_ms": 4, "props": "{}"}
    late_event = event(1, received_ts=ts_at(days=2), context=context, **details)
    JOBS["stream_window_counts"](spark, shop(app_log=[late_event]), output_dir)
    (quarantined_row,) = spark.read.parquet(f"{output_dir}/set_aside").collect()
    assert quarantined_row.asDict(recursive=True) == late_event | {"reason": "too_late"}


@pytest.mark.parametrize("limit", [{"deliveries": 4}, {"max_batch_bytes": 30_000}])
def test_batches_stay_balanced_and_in_arrival_order_with_outlier_timestamp(
    spark, shop, output_dir, limit
):
    timestamps = [
        datetime(2000, 1, 1),
        *(ts_at(seconds=second) for second in range(4_000)),
    ]
    data_dir = shop(
        app_log=[event(n, ts=ts) for n, ts in enumerate(reversed(timestamps))]
    )
    batches = []

    def capture_batches(session, feed_dir, job_dir):
        feed_df = read_feed(session, feed_dir, "app_log").select("received_ts")
        return [
            write_foreach_batch(
                feed_df, job_dir, "noted", lambda df, _: batches.append(rows_of(df))
            )
        ]

    replay(spark, capture_batches, {"app_log": ["*"]}, data_dir, output_dir, **limit)
    assert [ts for batch in batches for (ts,) in batch] == timestamps
    assert max(map(len, batches)) < len(timestamps) / 3


def test_landing_dir_events_are_deduplicated_before_shuffle(land):
    dedup_metrics = []

    def collect_dedup_metrics(session, feed_dir, job_dir):
        events_df = deduplicate_on_time_events(read_feed(session, feed_dir, "app_log"))
        writer = write_foreach_batch(events_df, job_dir, "events", lambda *_: None)
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        (state_operator,) = query.recentProgress[0].stateOperators
        dedup_metrics.append(
            (
                state_operator.numRowsUpdated,
                state_operator.customMetrics["numDroppedDuplicateRows"],
            )
        )
        return []

    land(collect_dedup_metrics, *[event(1)] * 50_000, event(2))
    ((n_unique, n_shuffled_duplicates),) = dedup_metrics
    assert n_unique == 2 and n_shuffled_duplicates < 10
