"""Tests for table retention and compaction, including which files they may delete."""

import random
import shutil
from collections import Counter
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from cartwright.operators.checks import DataQualityError
from cartwright.plans.loads import compaction
from cartwright.plans.loads.compaction import (
    COMPACTED_FOLDER,
    list_compacted_source_files,
    compact_event_table,
    compact_events,
    event_table,
    store_deliveries,
)
from cartwright.plans.loads.retention import expire_account_versions
from cartwright.session import child_session, run_concurrently
from cartwright.sources.scratch import materialize, own_intermediates
from cartwright.sources.tables import read_table
from cartwright.sources.versioned import read_versioned, superseded_folders
from tests.comparing import assert_same_rows, rows_of, sql_rows
from tests.failures import stopped_before_publishing
from tests.tables import ts_at, make_shopper_change, data_files, event, make_shopper

MARCH, APRIL, MAY, JUNE = (date(2024, month, 1) for month in (3, 4, 5, 6))
EXPIRY_REPORT = [
    (MARCH, 4, True, 0, 3),
    (APRIL, 3, True, 0, 1),
    (MAY, 3, False, 3, 0),
    (JUNE, 4, False, 4, 0),
]
EXACT_METRIC_COLUMNS = [
    "event_week",
    "n_deliveries",
    "rows_before",
    "rows_after",
    "text_bytes",
]


@pytest.fixture
def changing_accounts(shop):
    # The emails are synthetic test values.
    return shop(
        shoppers=[
            make_shopper(1, email="old"),
            make_shopper(2, email="gone"),
            make_shopper(3, email="handed on"),
        ],
        shopper_feed=[
            make_shopper_change(1, 4, "I", email=""),
            make_shopper_change(5, 1, ts=ts_at(days=30), email="new"),
            *[make_shopper_change(6, 2, "D", ts=ts_at(days=30))] * 2,
            make_shopper_change(7, 3, ts=ts_at(days=30)),
            make_shopper_change(2, 1, ts=ts_at(days=60), email="overtaken"),
            make_shopper_change(8, 4, ts=ts_at(days=60), email="OLD"),
            make_shopper_change(9, 5, ts=ts_at(days=90), email="handed on"),
        ],
    )


def read_emails(folder: str) -> set[str | None]:
    return {
        email.as_py()
        for file in data_files(folder)
        for email in pq.read_table(file)["email"]
    }


def test_expired_emails_are_deleted_from_disk(spark, changing_accounts, output_dir):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    checkpoint_files = data_files(checkpoint_dir)
    input_files = data_files(changing_accounts)

    assert (
        rows_of(expire_account_versions(spark, changing_accounts, output_dir))
        == EXPIRY_REPORT
    )
    assert read_emails(output_dir) == {"new", "OLD", "handed on", None}
    assert (data_files(checkpoint_dir), data_files(changing_accounts)) == (
        checkpoint_files,
        input_files,
    )

    files_before = data_files(output_dir)
    assert (
        rows_of(expire_account_versions(spark, changing_accounts, output_dir))
        == EXPIRY_REPORT
    )
    assert data_files(output_dir) == files_before


def test_expired_files_from_previous_run_are_reported(
    spark, changing_accounts, output_dir
):
    table_path = f"{output_dir}/account_versions"
    with stopped_before_publishing("0000000002.json"):
        expire_account_versions(spark, changing_accounts, output_dir)
    files_before = data_files(output_dir)
    published_rows = rows_of(read_versioned(spark, table_path))
    assert len(published_rows) == 14

    with pytest.raises(DataQualityError, match="part=2024-03-01.*part=2024-04-01$"):
        expire_account_versions(spark, changing_accounts, output_dir)
    assert data_files(output_dir) == files_before
    assert rows_of(read_versioned(spark, table_path)) == [
        row for row in published_rows if row[0] >= MAY
    ]

    for folder in superseded_folders(spark, table_path):
        shutil.rmtree(folder)
    assert (
        rows_of(expire_account_versions(spark, changing_accounts, output_dir))
        == EXPIRY_REPORT
    )


def test_expiry_handles_version_with_no_accounts(spark, shop):
    data_dir = shop(
        shoppers=[make_shopper(1)], shopper_feed=[make_shopper_change(1, 1, "D")]
    )
    assert rows_of(expire_account_versions(spark, data_dir)) == [
        (MARCH, 0, False, 0, 0)
    ]


def test_compaction_keeps_each_event_exactly_once(spark, messy_shop, output_dir):
    report_df = compact_event_table(spark, messy_shop, output_dir)
    assert_same_rows(
        rows_of(report_df, *EXACT_METRIC_COLUMNS),
        sql_rows(compaction.WEEKLY_EVENTS_SQL, messy_shop),
    )
    weeks = report_df.collect()
    files = data_files(output_dir)
    assert all(
        week.files_before >= week.n_deliveries and week.files_after == 1
        for week in weeks
    )
    assert sum(week.bytes_after for week in weeks) == sum(
        file.stat().st_size for file in files
    )

    stored_rows = read_versioned(spark, f"{output_dir}/events").collect()
    assert Counter(stored_rows) == Counter(
        set(read_table(spark, messy_shop, "app_log").collect())
    )


def test_only_weeks_with_new_files_are_rewritten(spark, shop, output_dir):
    events = [
        event(1, url="é"),
        event(2, ts=ts_at(days=7), props="{}"),
        event(3, ts=None),
    ]
    compact_event_table(spark, shop(app_log=events), output_dir)
    files_before = data_files(output_dir)

    updated_dir = shop(
        app_log=[*events, events[0], event(4, received_ts=ts_at(days=9))]
    )
    assert rows_of(
        compact_event_table(spark, updated_dir, output_dir), *EXACT_METRIC_COLUMNS
    ) == [
        (None, 1, 1, 1, 0),
        (date(2024, 3, 4), 2, 3, 2, 2),
        (date(2024, 3, 11), 1, 1, 1, 2),
    ]
    (new_file,) = data_files(output_dir) - files_before
    assert "part=2024-03-04" in new_file.parts
    assert compact_events(spark, f"{output_dir}/events") == []


def test_initial_load_reads_input_once_and_counts_rows_from_parquet_footers(
    spark, shop, output_dir, monkeypatch, capsys
):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    events_df = read_table(spark, shop(app_log=list(map(event, range(20)))), "app_log")
    original_collect = type(events_df).collect
    monkeypatch.setattr(
        type(events_df), "collect", lambda df: df.explain() or original_collect(df)
    )
    store_deliveries(
        event_table(spark, output_dir),
        events_df.mapInArrow(count_rows, events_df.schema),
    )
    assert rows_read.value == 20
    (scan,) = (
        line for line in capsys.readouterr().out.splitlines() if "Scan parquet" in line
    )
    assert "PushedAggregation: [COUNT(*)]" in scan


def test_report_counts_all_rows_of_multi_file_delivery(spark, shop):
    session = child_session(spark, {"spark.sql.files.maxRecordsPerFile": "2"})
    events = [
        *map(event, [1, 1, 2, 3, 4]),
        event(5, received_ts=ts_at(days=1)),
        event(6, ts=None),
    ]
    report_df = compact_event_table(session, shop(app_log=events))
    assert rows_of(report_df, *EXACT_METRIC_COLUMNS, "files_before") == [
        (None, 1, 1, 1, 0, 1),
        (date(2024, 3, 4), 2, 6, 5, 0, 4),
    ]


def test_compaction_handles_empty_log_and_null_event_id_or_received_ts(
    spark, shop, output_dir
):
    assert compact_event_table(spark, shop(), output_dir).isEmpty()
    assert not event_table(spark, f"{output_dir}/events").exists

    data_dir = shop(
        app_log=[event(None), event(None), event(1), event(2, received_ts=None)]
    )
    for _ in range(2):
        report_df = compact_event_table(spark, data_dir, output_dir)
        assert rows_of(report_df, *EXACT_METRIC_COLUMNS) == [
            (date(2024, 3, 4), 1, 3, 2, 0)
        ]


@pytest.mark.parametrize("listing", ["0000000001.json", "0000000002.json"])
def test_interrupted_compaction_completes_on_restart(spark, shop, output_dir, listing):
    data_dir = shop(app_log=[event(1), event(1), event(2, received_ts=ts_at(days=1))])
    with stopped_before_publishing(listing):
        compact_event_table(spark, data_dir, output_dir)
    interrupted_run_files = data_files(output_dir)

    report_df = compact_event_table(spark, data_dir, output_dir)
    assert rows_of(report_df, *EXACT_METRIC_COLUMNS) == [(date(2024, 3, 4), 2, 3, 2, 0)]
    assert rows_of(read_versioned(spark, f"{output_dir}/events"), "event_id") == [
        (1,),
        (2,),
    ]
    assert interrupted_run_files < data_files(output_dir)


def test_compaction_that_loses_events_is_not_committed(
    spark, shop, output_dir, monkeypatch
):
    monkeypatch.setattr(
        compaction, "thin_floods", lambda df, _: df.filter("event_id = 1")
    )
    with pytest.raises(DataQualityError, match="2024-03-04"):
        compact_event_table(spark, shop(app_log=[event(1), event(2)]), output_dir)
    assert rows_of(read_versioned(spark, f"{output_dir}/events"), "event_id") == [
        (1,),
        (2,),
    ]


def test_compaction_meets_file_size_bounds_despite_small_file_overhead(
    spark, shop, output_dir
):
    rng, min_bytes = random.Random(0), 20_000
    events = [
        event(
            event_id,
            url=rng.randbytes(60).hex(),
            received_ts=ts_at(days=event_id % 150),
        )
        for event_id in range(900)
    ]
    events_df = read_table(spark, shop(app_log=events), "app_log")
    store_deliveries(event_table(spark, output_dir), events_df)
    small_files = data_files(output_dir)
    assert len(small_files) == 150

    assert compact_events(spark, output_dir, min_bytes) == ["2024-03-04"]
    sizes = [file.stat().st_size for file in data_files(output_dir) - small_files]
    assert 1 < len(sizes) <= 1 + sum(sizes) // min_bytes and max(sizes) <= 8 * min_bytes
    assert read_versioned(spark, output_dir).count() == len(events)


def test_compacting_unversioned_folder_by_path_preserves_source_files(
    spark, shop, output_dir
):
    def write_source_file(name: str, *events: dict) -> None:
        Path(output_dir, name).parent.mkdir(parents=True, exist_ok=True)
        shutil.copy(
            f"{shop(app_log=list(events))}/app_log.parquet",
            f"{output_dir}/{name}.parquet",
        )

    def get_compacted_source_names() -> list[str]:
        return sorted(
            Path(file).stem
            for (file,) in list_compacted_source_files(spark, output_dir).collect()
        )

    write_source_file("a", event(1), event(2, ts=ts_at(days=7)), event(3, ts=None))
    write_source_file("day=2/b", event(1), event(4, url="é"))
    assert compact_events(spark, output_dir) == ["2024-03-04", "2024-03-11", "undated"]
    assert compact_events(spark, output_dir) == []

    write_source_file("c", event(5, ts=ts_at(days=8)))
    assert get_compacted_source_names() == ["b"]
    assert compact_events(spark, output_dir) == ["2024-03-11"]
    assert get_compacted_source_names() == ["a", "b", "c"]
    source_rows = spark.read.parquet(output_dir, recursiveFileLookup=True).collect()
    compacted_df = read_versioned(spark, f"{output_dir}/{COMPACTED_FOLDER}")
    assert len(source_rows) == 6 and Counter(compacted_df.collect()) == Counter(
        set(source_rows)
    )
    assert len(compacted_df.inputFiles()) == 3


def test_compacting_path_without_events_raises(spark, shop, tmp_path):
    for invalid_path in (tmp_path, tmp_path / "missing"):
        with pytest.raises(FileNotFoundError):
            compact_events(spark, str(invalid_path))
    with pytest.raises(DataQualityError, match="other columns"):
        compact_events(spark, shop())


def test_superseded_folders_include_aborted_writes(
    spark, changing_accounts, output_dir
):
    expire_account_versions(spark, changing_accounts, output_dir)
    orphan_dir = Path(output_dir, "account_versions/data/0000000001-killed/_temporary")
    orphan_dir.mkdir(parents=True)
    assert superseded_folders(spark, f"{output_dir}/account_versions") == [
        str(orphan_dir)
    ]


def test_job_cleans_up_only_its_own_intermediate_files(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    other_job_df = materialize(spark.range(3))
    files_before = data_files(checkpoint_dir)
    with pytest.raises(ZeroDivisionError), own_intermediates(spark):
        materialize(spark.range(3))
        run_concurrently(spark, [lambda: materialize(spark.range(3))])
        assert data_files(checkpoint_dir) > files_before
        raise ZeroDivisionError
    assert data_files(checkpoint_dir) == files_before
    assert other_job_df.count() == 3
