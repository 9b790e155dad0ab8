from bisect import bisect_left
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from cartwright.operators.ranking import latest_per_key
from cartwright.session import child_session
from cartwright.sources import versioned
from cartwright.sources.arrivals import ArrivalPeriods
from cartwright.sources.folders import append_new, job_folder
from cartwright.sources.scratch import (
    CHECKPOINT_SETTING,
    discard_materialized,
    materialize,
    release,
    scratch_folder,
)
from cartwright.sources.versioned import (
    IDS_PER_BLOCK,
    VersionedTable,
    id_block,
    read_versioned,
    superseded_folders,
)
from tests.comparing import rows_of
from tests.failures import stopped_before_publishing
from tests.tables import ts_at, data_files

SCHEMA = "id BIGINT, version INT"


def newest(rows):
    return latest_per_key(rows, ["id"], ["version"])


@pytest.fixture
def open_table(spark, output_dir):
    return lambda: VersionedTable(spark, output_dir, SCHEMA, id_block("id"))


def test_upsert_rewrites_only_affected_partitions(spark, open_table, output_dir):
    open_table().commit(spark.createDataFrame([(1, 1), (IDS_PER_BLOCK, 1)], SCHEMA))
    files_before = set(read_versioned(spark, output_dir).inputFiles())
    open_table().upsert(
        spark.createDataFrame([(1, 2), (2, 1)], SCHEMA), newest, "second"
    )

    current_df = read_versioned(spark, output_dir)
    assert rows_of(current_df) == [(1, 2), (2, 1), (IDS_PER_BLOCK, 1)]
    assert [
        Path(path).parent.name for path in files_before & set(current_df.inputFiles())
    ] == ["part=1"]
    assert open_table().progress == "second"
    (superseded,) = superseded_folders(spark, output_dir)
    assert Path(superseded).match("0000000001-*/part=0")


def test_appends_accumulate_until_partition_is_compacted(
    spark, open_table, monkeypatch
):
    monkeypatch.setattr(versioned, "MAX_FOLDERS_PER_PART", 2)
    snapshots = []
    for version in (1, 2, 3):
        open_table().append(spark.createDataFrame([(1, version)], SCHEMA), newest)
        snapshots.append(rows_of(open_table().read()))
    assert snapshots == [[(1, 1)], [(1, 1), (1, 2)], [(1, 3)]]


def test_interrupted_upsert_preserves_last_version_and_progress(spark, open_table):
    open_table().commit(spark.createDataFrame([(1, 1)], SCHEMA), progress="first")
    with stopped_before_publishing("versions"):
        open_table().upsert(spark.createDataFrame([(1, 2)], SCHEMA), newest, "second")
    assert (rows_of(open_table().read()), open_table().progress) == ([(1, 1)], "first")


def test_stale_writer_cannot_commit(spark, open_table):
    first_writer = open_table()
    stale_writer = open_table()
    first_writer.commit(spark.createDataFrame([(1, 1)], SCHEMA))
    with pytest.raises(FileExistsError):
        stale_writer.commit(spark.createDataFrame([(2, 1)], SCHEMA))
    assert rows_of(open_table().read()) == [(1, 1)]


def test_retry_completes_partial_append(spark, output_dir):
    df = spark.range(6).selectExpr("id", "id % 3 AS part")
    append_new(df, output_dir, ["id", "part"], "part")
    min(data_files(output_dir)).unlink()
    assert rows_of(append_new(df, output_dir, ["id", "part"], "part")) == rows_of(df)


def test_job_folder_rejects_output_from_another_job(spark, output_dir):
    Path(job_folder(spark, "first_job", output_dir), "table").mkdir()
    assert job_folder(spark, "first_job", output_dir) == output_dir
    with pytest.raises(FileExistsError, match="second_job"):
        job_folder(spark, "second_job", output_dir)


def test_arrival_periods_include_each_new_row_exactly_once(spark):
    timestamps = [
        ts_at(seconds=second, microseconds=offset)
        for second in range(9)
        for offset in (-1, 0, 1)
    ]
    feed_df = spark.createDataFrame(
        [(ts,) for ts in timestamps], "received_ts TIMESTAMP_NTZ"
    )
    periods = ArrivalPeriods(feed_df, 3, after=timestamps[0].isoformat())

    batch_assignments = [
        (ts, n)
        for n, (batch_df, _) in enumerate(periods.batches())
        for (ts,) in rows_of(batch_df)
    ]
    assert [ts for ts, _ in batch_assignments] == timestamps[1:] and len(
        periods.ends
    ) == 3
    period_ends = [datetime.fromisoformat(end) for end in periods.ends]
    assert batch_assignments == [
        (ts, bisect_left(period_ends, ts)) for ts in timestamps[1:]
    ]
    assert ArrivalPeriods(feed_df, 3, after=periods.ends[-1]).ends == []


def test_outlier_timestamp_does_not_skew_arrival_periods(spark):
    timestamps = [
        datetime(2000, 1, 1),
        *(ts_at(seconds=second) for second in range(299)),
    ]
    feed_df = spark.createDataFrame(
        [(ts,) for ts in timestamps], "received_ts TIMESTAMP_NTZ"
    )
    assert [
        batch_df.count() for batch_df, _ in ArrivalPeriods(feed_df, 3).batches()
    ] == [100] * 3


def test_release_deletes_only_the_given_intermediate_result(spark):
    released_df = materialize(spark.range(3))
    retained_df = materialize(spark.range(4))
    released_path = Path(urlparse(released_df.inputFiles()[0]).path)
    release(released_df)
    assert retained_df.count() == 4 and not released_path.exists()
    with pytest.raises(KeyError):
        release(spark.read.parquet(*retained_df.inputFiles()))


def test_intermediate_results_remain_in_checkpoint_dir_until_discarded(spark):
    materialized_path = Path(urlparse(materialize(spark.range(3)).inputFiles()[0]).path)
    job_output = Path(scratch_folder(spark, "job"))
    job_output.mkdir()
    assert (
        materialized_path.is_relative_to(spark.conf.get(CHECKPOINT_SETTING))
        and materialized_path.exists()
    )

    discard_materialized(spark)
    assert job_output.exists() and not materialized_path.exists()


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(
        master="yarn", applicationId="1", getCheckpointDir=lambda: None
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        scratch_folder(SimpleNamespace(conf={}, sparkContext=spark_context), "step")


def test_child_session_inherits_config_without_modifying_parent(spark):
    timezone_key = "spark.sql.session.timeZone"
    partitions_key = "spark.sql.shuffle.partitions"
    parent = child_session(spark, {partitions_key: "3"})
    child = child_session(parent, {timezone_key: "UTC"})
    assert (child.conf.get(partitions_key), child.conf.get(timezone_key)) == (
        "3",
        "UTC",
    )
    assert parent.conf.get(timezone_key) == spark.conf.get(timezone_key) != "UTC"
