"""Rolling sums over a sliding time window."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, floor, lit, sequence

from cartwright.functions.times import instant, seconds_between

SPANS_PER_BUCKET = 5


def trailing_sum(
    df: DataFrame,
    key: str,
    ts_col: str,
    value_col: str,
    span: timedelta,
    output_col: str,
) -> DataFrame:
    """Add the per-key sum of ``value_col`` over ``(t - span, t]``, where ``t`` is the row's time.

    Partitioning by short time buckets spreads a hot key over many tasks. Rows near the end of a
    bucket are replicated into the next. The result is the difference of two running sums, because
    Spark recomputes a sliding window frame for every row.
    """
    span_seconds = int(span.total_seconds())
    seconds = col("_seconds").cast("long")
    row_bucket, last_bucket = (
        floor((seconds + offset) / (span_seconds * SPANS_PER_BUCKET))
        for offset in (0, span_seconds)
    )
    window = Window.partitionBy(key, "_frame").orderBy("_seconds")
    running_sum = F.sum(value_col).over(
        window.rangeBetween(Window.unboundedPreceding, 0)
    )
    expired_sum = F.sum(value_col).over(
        window.rangeBetween(Window.unboundedPreceding, -span_seconds)
    )
    return (
        df.withColumn("_seconds", seconds_between(instant(datetime.min), ts_col))
        .withColumn("_frame", explode(sequence(row_bucket, last_bucket)))
        .withColumn(output_col, running_sum - coalesce(expired_sum, lit(0)))
        .filter(col("_frame") == row_bucket)
        .drop("_seconds", "_frame")
    )
