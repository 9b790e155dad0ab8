"""Parse the payment provider's messages into payments, and reconcile them against orders."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, lit, to_date, when

from cartwright.functions.strict_json import (
    json_integer,
    json_string,
    json_utc_time,
    with_json_object,
)
from cartwright.operators.ranking import earliest_per_key
from cartwright.plans.shop import current_orders, is_sold
from cartwright.sources.folders import append_new, job_folder, replace_folder
from cartwright.sources.scratch import materialize
from cartwright.sources.tables import read_table, read_tables

# Maps each payment column to its payload field and the parser that enforces the field's type.
PAYLOAD_SCHEMA = {
    "payment_id": ("payment_id", json_string),
    "kind": ("kind", json_string),
    "amount_cents": ("amount_cents", json_integer),
    "paid_ts": ("paid_at", json_utc_time),
    "pay_method": ("method.type", json_string),
}
PAYMENT_COLUMNS = list(PAYLOAD_SCHEMA)


def parse_messages(payment_inbox: DataFrame) -> DataFrame:
    """Add ``is_malformed`` and the payment columns, with null for fields that fail the schema."""
    fields = [field for field, _ in PAYLOAD_SCHEMA.values()]
    typed_cols = {
        name: parse(col(f"body.{field}"))
        for name, (field, parse) in PAYLOAD_SCHEMA.items()
    }
    parsed = with_json_object(payment_inbox, "payload", "body", *fields)
    return parsed.withColumns({"is_malformed": isnull("body"), **typed_cols}).drop(
        "body"
    )


def is_charge_or_refund() -> Column:
    """Whether a parsed message is a positive charge or refund with an order id and payment id."""
    return (
        col("order_id").isNotNull()
        & (col("payment_id") != "")
        & col("kind").isin("charge", "refund")
        & (col("amount_cents") > 0)
    )


def load_payment_messages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load ``payments``, partitioned by payment date, and write bad messages to ``quarantine``.

    The provider retries with new message ids, so each payment is deduplicated to its first valid
    message. Returns every message with its outcome: ``malformed``, ``invalid``, ``repeat`` or
    ``loaded``.
    """
    output_dir = job_folder(spark, "load_payment_messages", output_dir)
    rejection_reason = (
        when(col("is_malformed"), "malformed")
        .when(is_charge_or_refund() & col("paid_ts").isNotNull(), None)
        .otherwise("invalid")
    )
    is_valid = col("fault").isNull()
    messages = materialize(
        parse_messages(read_table(spark, data_dir, "payment_inbox"))
        .withColumn("fault", rejection_reason)
        .withColumn("payload", when(~is_valid, col("payload")))
        .withColumns({name: when(is_valid, col(name)) for name in PAYMENT_COLUMNS})
    )

    rejected = messages.filter(~is_valid).drop("is_malformed", *PAYMENT_COLUMNS)
    append_new(rejected, f"{output_dir}/quarantine", ["message_id"], "fault")

    valid = messages.filter(is_valid).select("message_id", "order_id", *PAYMENT_COLUMNS)
    payments = earliest_per_key(valid, ["payment_id"], ["message_id"])
    with_paid_date = payments.withColumn("paid_date", to_date("paid_ts"))
    stored = append_new(
        with_paid_date, f"{output_dir}/payments", ["payment_id"], "paid_date"
    )

    loaded = stored.select("message_id", lit("loaded").alias("stored_as"))
    outcome = coalesce("fault", "stored_as", lit("repeat"))
    return messages.join(loaded, "message_id", "left").select(
        "message_id", outcome.alias("outcome"), "order_id", *PAYMENT_COLUMNS
    )


def order_balances(order_feed: DataFrame, payment_inbox: DataFrame) -> DataFrame:
    """Return each order's cents due, charges net of refunds, and reconciliation status."""
    is_charge = col("kind") == "charge"
    # Sum as decimals so that extreme amounts get a status instead of failing the job on overflow.
    cents = col("amount_cents").cast("decimal(20,0)")
    signed_cents = when(is_charge, cents).otherwise(-cents)
    messages = (
        parse_messages(payment_inbox)
        .filter(is_charge_or_refund())
        .select("payment_id", "message_id", "order_id", signed_cents.alias("cents"))
    )
    payment_totals = (
        earliest_per_key(messages, ["payment_id"], ["message_id"])
        .groupBy("order_id")
        .agg(F.sum("cents").alias("net_cents"), count("*").alias("n_payments"))
    )
    due_cents = when(is_sold(), (col("total") * 100).cast("long")).otherwise(0)
    orders = current_orders(order_feed).select(
        "order_id", "status", due_cents.alias("due_cents")
    )

    due, net = col("due_cents"), col("net_cents")
    reconciliation_status = (
        when(col("status").isNull(), "no_order")
        .when(due.isNull(), "no_total")
        .when(net == due, "settled")
        .when(col("n_payments") == 0, "unpaid")
        .when(net < due, "underpaid")
        .otherwise("overpaid")
    )
    return (
        orders.join(payment_totals, "order_id", "full")
        .fillna(0, ["net_cents", "n_payments"])
        .select(
            "order_id",
            "due_cents",
            "net_cents",
            "n_payments",
            reconciliation_status.alias("verdict"),
        )
        .withColumn("net_cents", net.try_cast("long"))
    )


def reconcile_payments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reconcile each order's amount due against the payments reported by the provider.

    Returns all orders. Overwrites ``exceptions`` with unsettled orders, partitioned by ``verdict``.
    """
    output_dir = job_folder(spark, "reconcile_payments", output_dir)
    inputs = read_tables(spark, data_dir, "order_feed", "payment_inbox")
    balances = materialize(order_balances(*inputs))
    unsettled = balances.filter(col("verdict") != "settled")
    replace_folder(unsettled, f"{output_dir}/exceptions", "verdict")
    return balances
