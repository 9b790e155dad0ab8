"""Utilities for spans: half-open position intervals within documents."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count_if,
    lit,
    sort_array,
    struct,
)

from cartwright.functions.columns import ColumnOrName


def merge_spans(spans_df: DataFrame, keys: list[str]) -> DataFrame:
    """Merge each document's ``start``/``end`` intervals into a sorted ``spans`` array.

    Overlapping and adjacent intervals are merged, so array size is bounded by document length.
    """
    window = Window.partitionBy(*keys).orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        spans_df.select(
            *keys, "start", "end", (col("start") > prev_max_end).alias("opens_run")
        )
        .withColumn("run", count_if("opens_run").over(window))
        .groupBy(*keys, "run")
        .agg(
            struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "span"
            )
        )
        .groupBy(*keys)
        .agg(sort_array(collect_list("span")).alias("spans"))
    )


def total_span_length(spans: ColumnOrName) -> Column:
    """Return the total length of the spans, which must not overlap."""
    return aggregate(
        spans, lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
