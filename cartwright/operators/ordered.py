"""Window functions over groups that may be too large for one task.

A Spark window sends a whole group to one task. Here skewed groups are range-partitioned into
consecutive slices at sampled split points. The window runs on each slice, and one summary row per
slice carries the result across slice boundaries. Other groups are not split.
Sampling affects only how work is distributed; it never changes a result.
"""

from collections.abc import Callable
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    from_json,
    isnotnull,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from cartwright.functions.arrays import count_below
from cartwright.functions.columns import ColumnOrName
from cartwright.session import shuffle_partitions

WindowFunction = Callable[[ColumnOrName, WindowSpec], Column]

# Slices are hash-partitioned, so they must be small enough for several to share a partition.
SLICES_PER_PARTITION = 8
SAMPLE_ROWS_PER_SLICE = 16
MAX_SPLIT_POINTS = 16_384

_TIMESTAMP_FORMAT_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


class OrderedGroups:
    """Rows grouped by ``keys`` and sorted by ``order``, ascending with nulls first.

    ``sized_by`` is counted and sampled to choose the split points. It needs the key and order
    columns, distributed roughly as in the rows processed later, and should be cheap to scan. With
    no keys, all rows form one group.
    """

    def __init__(self, keys: list[str], order: list[str], sized_by: DataFrame):
        self._keys = keys
        self._order = order
        sort_keys_df = sized_by.select(*keys, *order)
        sort_key = struct(*keys, *order)
        group_hash = xxhash64(lit(0), *keys)
        split_columns = (
            to_json(sort_key, _TIMESTAMP_FORMAT_OPTIONS),
            group_hash,
            xxhash64(*keys, *order),
        )
        split_points = self._draw_cuts(sort_keys_df).select(*split_columns).collect()

        self._floods = sorted(
            {
                point[2]
                for point, next_point in pairwise(split_points)
                if point == next_point
            }
        )
        self._slice = None
        if split_points:
            # Spark constant-folds this into one literal array of at most MAX_SPLIT_POINTS entries.
            points_json = lit(
                "[" + ",".join(point for point, _, _ in split_points) + "]"
            )
            sorted_points = from_json(
                points_json, ArrayType(sort_keys_df.schema), _TIMESTAMP_FORMAT_OPTIONS
            )
            self._is_cut = group_hash.isin(
                sorted({split_group for _, split_group, _ in split_points})
            )
            self._slice = when(self._is_cut, count_below(sorted_points, sort_key))

    def thin_floods(self, df: DataFrame) -> DataFrame:
        """Drop exact duplicates among rows whose sort key is frequent enough to fill a slice.

        Such rows cannot be split. They appear as repeated split points, so no extra sample is needed.
        """
        if not self._floods:
            return df
        is_hot = xxhash64(*self._keys, *self._order).isin(self._floods)
        return df.filter(~is_hot).union(df.filter(is_hot).distinct())

    def running_sum(self, df: DataFrame, **values: ColumnOrName) -> DataFrame:
        """Add each value's running sum, including the current row. Values must not be null."""
        return self._scan(
            df,
            values,
            within=lambda value, window: F.sum(value).over(
                _cumulative_window(window, 0)
            ),
            summarize=F.sum,
            across=lambda total, window: F.sum(total).over(
                _cumulative_window(window, -1)
            ),
            combine=lambda local_sum, carry: local_sum + coalesce(carry, lit(0)),
        )

    def previous(self, df: DataFrame, **values: ColumnOrName) -> DataFrame:
        """Add the previous row's values, or null for a group's first row. Values must not be null."""
        return self._scan(
            df,
            values,
            within=lambda value, window: lag(value).over(window),
            summarize=lambda value: max_by(value, struct(*self._order)),
            across=lambda last, window: lag(last).over(window),
        )

    def following(self, df: DataFrame, **values: ColumnOrName) -> DataFrame:
        """Add the next row's values, or null for a group's last row. Values must not be null."""
        return self._scan(
            df,
            values,
            within=lambda value, window: lead(value).over(window),
            summarize=lambda value: min_by(value, struct(*self._order)),
            across=lambda first, window: lead(first).over(window),
        )

    def last_known(self, df: DataFrame, **values: ColumnOrName) -> DataFrame:
        """Add each value forward-filled: its last non-null occurrence at or before the row."""
        sort_key = struct(*self._order)
        return self._scan(
            df,
            values,
            within=lambda value, window: F.last(value, ignorenulls=True).over(
                _cumulative_window(window, 0)
            ),
            summarize=lambda value: max_by(value, when(isnotnull(value), sort_key)),
            across=lambda last, window: F.last(last, ignorenulls=True).over(
                _cumulative_window(window, -1)
            ),
        )

    def _draw_cuts(self, sort_keys_df: DataFrame) -> DataFrame:
        """Sample sorted, evenly spaced split points for groups of at least half a shuffle partition."""
        n_partitions = shuffle_partitions(sort_keys_df.sparkSession)
        sample_size = (
            min(n_partitions * SLICES_PER_PARTITION, MAX_SPLIT_POINTS // 2)
            * SAMPLE_ROWS_PER_SLICE
        )
        group_window = Window.partitionBy(*self._keys)
        return (
            sort_keys_df.sample(
                min(1.0, sample_size / max(sort_keys_df.count(), 1)), seed=0
            )
            .withColumn(
                "_number", row_number().over(group_window.orderBy(*self._order))
            )
            .withColumn(
                "_n_slices", count("*").over(group_window) / SAMPLE_ROWS_PER_SLICE
            )
            .filter(col("_n_slices") >= SLICES_PER_PARTITION / 2)
            .filter(col("_number") % SAMPLE_ROWS_PER_SLICE == 0)
            .orderBy(*self._keys, *self._order)
            .limit(MAX_SPLIT_POINTS)
        )

    def _scan(
        self,
        df: DataFrame,
        values: dict[str, ColumnOrName],
        within: WindowFunction,
        summarize: Callable[[ColumnOrName], Column],
        across: WindowFunction,
        combine: Callable[[Column, Column], Column] = coalesce,
    ) -> DataFrame:
        """Combine a window result ``within`` each slice with one ``across`` the slice summaries."""
        if self._slice is None:
            row_window = Window.partitionBy(*self._keys).orderBy(*self._order)
            return df.withColumns(
                {name: within(value, row_window) for name, value in values.items()}
            )

        sliced = df.withColumn("_slice", self._slice)
        slice_id = struct(*self._keys, "_slice")
        summary_window = Window.partitionBy(*self._keys).orderBy("_slice")
        carry_values = struct(
            *(across(name, summary_window).alias(name) for name in values)
        )
        carry_df = (
            sliced.filter(self._is_cut)
            .groupBy(*self._keys, "_slice")
            .agg(*(summarize(value).alias(name) for name, value in values.items()))
            .select(slice_id.alias("_id"), carry_values.alias("_carried"))
        )
        row_window = Window.partitionBy(*self._keys, "_slice").orderBy(*self._order)
        # A split point borders two slices, so at most 2 * MAX_SPLIT_POINTS rows are broadcast.
        return (
            sliced.withColumns(
                {name: within(value, row_window) for name, value in values.items()}
            )
            .join(broadcast(carry_df), slice_id == col("_id"), "left")
            .withColumns(
                {name: combine(col(name), col("_carried")[name]) for name in values}
            )
            .drop("_slice", "_id", "_carried")
        )


def _cumulative_window(window: WindowSpec, offset: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, offset)
