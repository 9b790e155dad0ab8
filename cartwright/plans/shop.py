"""Shared business definitions that keep order and event logic consistent across jobs."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct, when

from cartwright.operators.ordered import OrderedGroups
from cartwright.operators.ranking import latest_per_key
from cartwright.sources.scratch import materialize

SOLD_STATUSES = ("paid", "shipped", "delivered")
EVENT_NAMES = ("open", "search", "view", "cart", "checkout", "purchase", "error")

# Inactivity timeout: a longer gap between events ends a session or a visit.
SESSION_GAP = timedelta(minutes=30)


def is_sold() -> Column:
    """Return whether an order's status counts as a sale."""
    return col("status").isin(*SOLD_STATUSES)


def highest_revisions(revisions: DataFrame) -> DataFrame:
    """Return the highest revision of each order, regardless of arrival time."""
    return latest_per_key(revisions, ["order_id"], ["revision"])


def current_orders(order_feed: DataFrame) -> DataFrame:
    """Return each order's buyer, status, total and order timestamp from its highest revision."""
    return highest_revisions(order_feed.drop("updated_ts", "received_ts"))


def sold_orders(order_feed: DataFrame) -> DataFrame:
    """Return the orders whose highest revision counts as a sale."""
    return current_orders(order_feed).filter(is_sold())


def line_value() -> Column:
    """Return the order line total: quantity times unit price."""
    return col("quantity") * col("unit_price")


def charged_lines(order_lines: DataFrame) -> DataFrame:
    """Return order lines with a non-null product ID and a positive quantity and price."""
    return order_lines.filter(
        col("product_id").isNotNull() & (col("quantity") > 0) & (col("unit_price") > 0)
    )


def is_event(*names: str) -> Column:
    """Return whether the event name is one of ``names``."""
    return col("event_name").isin(*names)


def deduplicate_events(app_log: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per event, with ``event_id`` and the given columns.

    The log contains exact duplicates of some events. Selecting columns first keeps wide columns
    out of the deduplication shuffle.
    """
    return app_log.select("event_id", *columns).distinct()


def with_previous_event(app_log: DataFrame, key_col: str, value_col: str) -> DataFrame:
    """Deduplicate events and add the previous event for the same key as a ``before`` struct.

    The struct holds that event's ID, timestamp and ``value_col``. Events are ordered by timestamp
    and then by ID; those with a null key or timestamp are dropped. Duplicates are adjacent after
    sorting, so removing them needs no extra shuffle. The log is scanned once into a materialized
    projection, which is sampled to detect both hot keys and heavily duplicated events.
    """
    projected = app_log.select(key_col, "event_ts", "event_id", value_col)
    events = materialize(projected.dropna(subset=[key_col, "event_ts"]))
    by_event_time = OrderedGroups([key_col], ["event_ts", "event_id"], sized_by=events)
    with_previous = by_event_time.previous(
        by_event_time.thin_floods(events),
        before=struct("event_id", "event_ts", value_col),
    )
    return with_previous.filter(~col("event_id").eqNullSafe(col("before.event_id")))


def with_previous_in_visit(app_log: DataFrame, value_col: str) -> DataFrame:
    """Apply ``with_previous_event`` per device, with ``before`` null at the start of each visit."""
    is_same_visit = col("event_ts") - col("before.event_ts") <= lit(SESSION_GAP)
    with_previous = with_previous_event(app_log, "device_id", value_col)
    return with_previous.withColumn("before", when(is_same_visit, col("before")))
