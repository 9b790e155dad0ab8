"""Point-in-time snapshots of tables as of each month end."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lead, lit

from cartwright.operators.ranking import latest_per_key


def explode_months(
    months: list[date], start: Column, end: Column | None = None
) -> Column:
    """Generate one row per month in [``start``, ``end``). A missing or null ``end`` is unbounded."""
    end = coalesce(lit(None) if end is None else end, lit(date.max))
    return explode(
        F.filter(lit(months), lambda month: (month >= start) & (month < end))
    )


def effective_changes_by_month(changes: DataFrame, key: str, order: str) -> DataFrame:
    """Return the changes that were their key's latest by ``order`` when their ``month`` ended.

    ``month`` is the arrival month, and ``until`` is the month the change was superseded, or null. A
    null ``order`` sorts lowest. Changes are deduplicated to one row per key and month before the
    window sort, however often a key changes.
    """
    history_window = Window.partitionBy(key).orderBy("month")
    return (
        latest_per_key(changes, [key, "month"], [order])
        .withColumn("_highest", F.max(order).over(history_window))
        .filter(col(order).eqNullSafe(col("_highest")))
        .withColumn("until", lead("month").over(history_window))
        .drop("_highest")
    )
