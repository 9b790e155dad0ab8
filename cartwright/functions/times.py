"""Arithmetic on timezone-naive timestamps. Results are independent of the session time zone."""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import floor, lit, to_date, trunc

from cartwright.functions.columns import ColumnOrName, as_column


def instant(moment: date | str) -> Column:
    """Build a ``timestamp_ntz`` literal. ``F.lit`` would read a datetime in the local time zone."""
    return lit(str(moment)).cast("timestamp_ntz")


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the seconds from ``start`` to ``end`` as a decimal, exact to the microsecond."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)")


def time_bucket(
    ts: ColumnOrName, width: timedelta, origin: datetime = datetime.min
) -> Column:
    """Return a timestamp's bucket index from ``origin``, truncating ``width`` to whole seconds."""
    elapsed_seconds = (as_column(ts) - instant(origin)).cast("long")
    return floor(elapsed_seconds / int(width.total_seconds()))


def week_start(ts: ColumnOrName) -> Column:
    """Truncate a timestamp to the Monday of its week."""
    return trunc(to_date(ts), "week")


def month_start(ts: ColumnOrName) -> Column:
    """Truncate a timestamp to the first day of its month."""
    return trunc(to_date(ts), "month")


def is_within_period(
    ts: ColumnOrName, start: ColumnOrName, duration: timedelta
) -> Column:
    """Check whether a timestamp is in the half-open interval ``[start, start + duration)``."""
    ts, start = as_column(ts), as_column(start)
    return (ts >= start) & (ts < start + lit(duration))
