"""Check order-dependent operators against brute force, with a third of the rows on one hot key."""

import math
import random
from collections import Counter
from datetime import timedelta
from itertools import accumulate, groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from cartwright.operators.joins import asof_join
from cartwright.operators.ordered import OrderedGroups
from cartwright.operators.ranking import (
    earliest_per_key,
    latest_per_key,
    quantile_position,
    top_k,
    exact_quantiles,
)
from cartwright.operators.rolling import trailing_sum
from cartwright.operators.sessions import aggregate_sessions
from cartwright.operators.summaries import count_distinct_ids
from tests.comparing import assert_same_rows, sort_rows, rows_of
from tests.tables import ts_at

SCHEMA = "key STRING, ts TIMESTAMP_NTZ, id BIGINT, value BIGINT"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    return [
        (
            rng.choice(["hot", None, f"cold {rng.randrange(50)}"]),
            ts_at(
                days=6, seconds=20 * rng.randrange(800), microseconds=rng.randrange(2)
            ),
            row_id,
            rng.randrange(-5, 400),
        )
        for row_id in range(-1_000, 2_000)
    ]


def sorted_groups(rows):
    return [
        list(group) for _, group in groupby(sort_rows(rows), key=lambda row: row[0])
    ]


def test_window_functions_are_correct_across_slice_boundaries(spark, rows, capsys):
    df = spark.createDataFrame(rows, SCHEMA)
    ordered = OrderedGroups(["key"], ["ts", "id"], sized_by=df)
    sparse_id = when(col("value") < 0, col("id"))
    results = {
        "sum": ordered.running_sum(df, result="value"),
        "previous": ordered.previous(df, result="id"),
        "following": ordered.following(df, result="id"),
        "known": ordered.last_known(df, result=sparse_id),
    }

    expected = {name: {} for name in results}
    for group in sorted_groups(rows):
        _, _, ids, values = zip(*group)
        sparse_ids = [
            row_id if value < 0 else None for row_id, value in zip(ids, values)
        ]
        expected["sum"] |= zip(ids, accumulate(values))
        expected["previous"] |= zip(ids, [None, *ids])
        expected["following"] |= zip(ids, [*ids[1:], None])
        expected["known"] |= zip(
            ids, accumulate(sparse_ids, lambda acc, x: acc if x is None else x)
        )
    results["sum"].explain()
    assert "_slice" in capsys.readouterr().out
    assert {
        name: dict(rows_of(df, "id", "result")) for name, df in results.items()
    } == expected


def test_asof_join_matches_latest_row_at_or_before_timestamp(spark, rows):
    left = [*rows[:600], *rows[:5], ("hot", None, 0, 0)]
    right = [*rows[600:], ("hot", None, 1, 1)]
    joined = asof_join(
        spark.createDataFrame(left, SCHEMA),
        spark.createDataFrame(right, SCHEMA).toDF("key", "since", "version", "setting"),
        *("key", "ts", "since", "version"),
    )

    def find_match(key, ts, *_):
        candidates = [
            row[1:]
            for row in right[:-1]
            if key and ts and row[0] == key and row[1] <= ts
        ]
        return max(candidates, default=(None, None, None))

    assert_same_rows(joined.collect(), [row + find_match(*row) for row in left])


def test_exact_quantiles_match_brute_force(spark, rows):
    keyed_rows = [row for row in rows if row[0]]
    df = spark.createDataFrame([*keyed_rows, ("hot", None, 0, None)], SCHEMA)
    actual = exact_quantiles(
        df, ["key"], "value", low=quantile_position(1, 4), top=quantile_position(1, 1)
    )

    expected = []
    for group in sorted_groups(keyed_rows):
        values = sorted(row[3] for row in group)
        lower_quartile = values[math.ceil(len(values) / 4) - 1]
        expected.append((group[0][0], len(values), lower_quartile, values[-1]))
    assert_same_rows(actual.collect(), expected)


def test_earliest_latest_and_top_k_rows_per_key(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    groups = sorted_groups(rows)
    assert rows_of(earliest_per_key(df, ["key"], ["ts", "id"])) == [
        group[0] for group in groups
    ]
    assert rows_of(latest_per_key(df, ["key"], ["ts", "id"])) == [
        group[-1] for group in groups
    ]
    assert rows_of(top_k(df, ["key"], ["ts", "id"], 2, "rank")) == [
        (*row, rank) for group in groups for rank, row in enumerate(group[:2], 1)
    ]


def test_trailing_sum_excludes_window_lower_bound(spark, rows):
    minute = timedelta(minutes=1)
    actual = trailing_sum(
        spark.createDataFrame(rows, SCHEMA), "key", "ts", "value", minute, "sum"
    )
    expected = [
        (
            *row,
            sum(value for _, ts, _, value in group if row[1] - minute < ts <= row[1]),
        )
        for group in sorted_groups(rows)
        for row in group
    ]
    assert_same_rows(actual.collect(), expected)


def test_sessionization_is_consistent_for_hot_and_cold_keys(spark, rows):
    gap = timedelta(seconds=40)
    events = spark.createDataFrame(rows + rows[::3], SCHEMA)
    sessions = aggregate_sessions(events, "key", "ts", "id", gap, F.sum("value"))

    expected = Counter()
    for group in sorted_groups(rows):
        session_number, last_ts = 0, None
        for key, ts, _, value in group:
            session_number += last_ts is None or ts - last_ts > gap
            expected[key, session_number] += value
            last_ts = ts
    assert_same_rows(
        sessions.collect(), [(*session, total) for session, total in expected.items()]
    )


def test_count_distinct_ids_is_exact_across_int64_range(spark):
    ids = [-(2**63), -65, -64, -1, 0, 1, 63, 64, 2**32, 2**63 - 1, *range(100, 300)]
    duplicated_rows = [(key, row_id) for key in ("a", None) for row_id in ids * 2]
    df = spark.createDataFrame(duplicated_rows, "key STRING, id LONG")
    assert rows_of(count_distinct_ids(df, "id", "n")) == [
        (None, len(ids)),
        ("a", len(ids)),
    ]
