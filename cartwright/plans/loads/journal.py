"""The revenue journal: postings per order line at each month-end close."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, stack, when

from cartwright.functions.columns import sum_or_zero
from cartwright.functions.times import month_start
from cartwright.operators.apportion import apportion
from cartwright.operators.checks import DataQualityError
from cartwright.operators.joins import salted_lookup
from cartwright.operators.months import effective_changes_by_month
from cartwright.plans.shop import is_sold, line_value
from cartwright.sources.folders import job_folder, write_partitioned
from cartwright.sources.scratch import materialize, own_intermediates
from cartwright.sources.tables import read_tables
from cartwright.sources.versioned import VersionedTable

JOURNAL_SCHEMA = """
    close_month DATE, order_id BIGINT, line_id BIGINT, posted_cents BIGINT, balance_cents BIGINT"""


def post_revenue_journal(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    last_month: date = date.max,
) -> DataFrame:
    """Close the books for each month up to ``last_month``, and return the stored ``journal``.

    Each close uses an order's highest revision received by then, and recognizes its total if it is
    a sale. The cents are allocated to its charged lines in proportion to their value, or to a null
    line if it has none. A line gets a posting whenever its allocation, ``balance_cents``, changes.

    Closed months are immutable. Postings start from the stored balances, so a revision or line
    that arrives after its month was closed is corrected in the next close. New months are
    published atomically, and only after every order's postings have been reconciled.
    """
    path = f"{job_folder(spark, 'post_revenue_journal', output_dir)}/journal"
    journal = VersionedTable(spark, path, JOURNAL_SCHEMA, col("close_month"))
    order_feed, order_lines = read_tables(spark, data_dir, "order_feed", "order_lines")
    revisions = order_feed.withColumn("month", month_start("received_ts"))
    revisions = revisions.filter(col("month") <= last_month)
    is_open = col("month") > lit(journal.progress) if journal.exists else lit(True)
    first_open, last_open = (
        revisions.filter(is_open).agg(F.min("month"), F.max("month")).first()
    )
    if first_open is None:
        return journal.read()

    with own_intermediates(spark):
        order_values = materialize(_order_values(revisions, first_open))
        opening_reversals = journal.read().select(
            lit(first_open).alias("close_month"),
            "order_id",
            "line_id",
            _negated("posted_cents"),
        )
        postings = (
            _build_journal_entries(
                _allocate_to_lines(order_values, order_lines), "share", "line_id"
            )
            .unionByName(opening_reversals, allowMissingColumns=True)
            .groupBy("close_month", "order_id", "line_id")
            .agg(
                *(
                    sum_or_zero(name).alias(name)
                    for name in ("posted_cents", "balance_cents")
                )
            )
            .filter("posted_cents != 0")
        )
        draft = journal.new_draft()
        write_partitioned(
            postings.withColumn("part", col("close_month")), draft, "part"
        )
        expected = _build_journal_entries(order_values, "amount").unionByName(
            opening_reversals, allowMissingColumns=True
        )
        _require_balanced(journal.read_draft(draft), expected)
        journal.publish(draft, progress=str(last_open))
    return journal.read()


def _order_values(revisions: DataFrame, first_open: date) -> DataFrame:
    """Return each sale's ``amount``, effective from the close of ``month`` to that of ``until``."""
    changes = revisions.select(
        "order_id",
        "revision",
        greatest("month", lit(first_open)).alias("month"),
        when(is_sold(), col("total") * 100).cast("long").alias("amount"),
    )
    return (
        effective_changes_by_month(changes, "order_id", "revision")
        .filter("amount != 0")
        .drop("revision")
    )


def _allocate_to_lines(order_values: DataFrame, order_lines: DataFrame) -> DataFrame:
    lines = order_lines.filter("quantity > 0 AND unit_price > 0").select(
        "order_id", "line_id", (line_value() * 100).alias("weight")
    )
    matched_lines = materialize(salted_lookup(lines, order_values, "order_id", "inner"))
    without_lines = order_values.join(
        lines.select("order_id").distinct(), "order_id", "anti"
    )
    return apportion(matched_lines, ["order_id", "month"], "line_id").unionByName(
        without_lines.withColumn("share", col("amount")), allowMissingColumns=True
    )


def _build_journal_entries(periods: DataFrame, cents_col: str, *keys: str) -> DataFrame:
    """Post each amount in its ``month``, and reverse it in its ``until`` month."""
    amount = col(cents_col)
    stacked = stack(
        lit(2), "month", amount, amount, "until", -amount, lit(0).cast("long")
    )
    entries = stacked.alias("close_month", "posted_cents", "balance_cents")
    return periods.select("order_id", *keys, entries).filter(
        col("close_month").isNotNull()
    )


def _require_balanced(actual: DataFrame, expected: DataFrame) -> None:
    keys = ["close_month", "order_id"]
    combined = expected.select(*keys, "posted_cents").union(
        actual.select(*keys, _negated("posted_cents"))
    )
    mismatches = (
        combined.groupBy(*keys)
        .agg(F.sum("posted_cents").alias("cents"))
        .filter("cents != 0")
    )
    if mismatch := mismatches.first():
        month, order_id, cents = mismatch
        raise DataQualityError(f"order {order_id} is {cents} cents off in {month}")


def _negated(name: str) -> Column:
    return (-col(name)).alias(name)
