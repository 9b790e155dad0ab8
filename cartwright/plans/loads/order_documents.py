"""Export orders as nested JSON documents for a document store."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    collect_set,
    explode,
    expr,
    lit,
    max_by,
    sort_array,
    struct,
)

from cartwright.functions.times import month_start
from cartwright.operators.checks import DataQualityError
from cartwright.operators.joins import lookup, salted_lookup
from cartwright.operators.membership import split_by_bloom_filter, without_ids
from cartwright.session import run_concurrently
from cartwright.sources.folders import job_folder, replace_folder
from cartwright.sources.formats import read_export, write_export
from cartwright.sources.scratch import materialize, own_intermediates
from cartwright.sources.tables import read_tables


def build_order_documents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each order as one line of JSON, with its lines, status history and payment messages.

    Top-level fields come from the order's highest revision. The three arrays are complete and
    sorted, and may be empty but never null. Lines and messages with no matching order go to
    ``unclaimed_lines`` and ``unclaimed_messages``. Each run overwrites ``documents``, reads them
    back, and returns them after verifying that every line and message was written exactly once.
    """
    output_dir = job_folder(spark, "build_order_documents", output_dir)
    order_feed, order_lines, products, payment_inbox = read_tables(
        spark, data_dir, "order_feed", "order_lines", "products", "payment_inbox"
    )
    with own_intermediates(spark):
        referenced_ids = (
            order_lines.select("order_id")
            .union(payment_inbox.select("order_id"))
            .distinct()
        )
        known_ids = order_feed.select("order_id").distinct()
        unknown_ids = materialize(referenced_ids.join(known_ids, "order_id", "anti"))
        lines, messages = (
            without_ids(df.dropna(subset="order_id"), unknown_ids, "order_id")
            for df in (order_lines, payment_inbox)
        )
        catalogue = products.select("product_id", "title", "tags")
        lines = salted_lookup(lines, catalogue, "product_id", sized_by=order_lines)
        documents = _assemble_documents(order_feed, lines, messages)

        def write_orphans(df: DataFrame, name: str) -> DataFrame:
            candidates, _ = split_by_bloom_filter(df, unknown_ids, "order_id")
            unmatched = lookup(candidates, unknown_ids, "order_id", "semi")
            orphans = df.filter("order_id IS NULL").unionByName(unmatched)
            return replace_folder(orphans, f"{output_dir}/unclaimed_{name}")

        by_month = documents.withColumn("order_month", month_start("ordered_ts"))
        write_tasks = [
            partial(write_orphans, order_lines, "lines"),
            partial(write_orphans, payment_inbox, "messages"),
            partial(
                write_export, by_month, f"{output_dir}/documents", "json", "order_month"
            ),
        ]
        *orphans, _ = run_concurrently(spark, write_tasks)

    stored = read_export(spark, f"{output_dir}/documents", "json", documents.schema)
    _require_ids_exactly_once(stored, orphans, [order_lines, payment_inbox])
    return stored


def _assemble_documents(
    order_feed: DataFrame, lines: DataFrame, messages: DataFrame
) -> DataFrame:
    """Combine revisions, lines and messages into one row per order with a single shuffle."""

    def to_struct(name: str, *columns: str) -> Column:
        return struct(*columns).alias(name)

    line = to_struct(
        "line", "line_id", "product_id", "quantity", "unit_price", "title", "tags"
    )
    message = to_struct("message", "message_id", "received_ts", "payload")
    history_entry = to_struct("step", "revision", "status", "updated_ts")
    header = to_struct("head", "user_id", "status", "total", "ordered_ts")
    return (
        order_feed.select("order_id", header, history_entry)
        .unionByName(lines.select("order_id", line), allowMissingColumns=True)
        .unionByName(messages.select("order_id", message), allowMissingColumns=True)
        .groupBy("order_id")
        .agg(
            max_by("head", "step.revision").alias("head"),
            sort_array(collect_list("line")).alias("lines"),
            sort_array(collect_set("step")).alias("history"),
            sort_array(collect_list("message")).alias("messages"),
        )
        .select("order_id", "head.*", "lines", "history", "messages")
    )


def _require_ids_exactly_once(
    documents: DataFrame, orphans: list[DataFrame], inputs: list[DataFrame]
) -> None:
    """Check that each id nets to zero, counting +1 in the outputs and -1 in the inputs."""

    def weight_ids(lines: DataFrame, messages: DataFrame, weight: int) -> DataFrame:
        line_ids = lines.select(lit("line"), "line_id", lit(weight))
        return line_ids.union(
            messages.select(lit("message"), "message_id", lit(weight))
        )

    id_arrays = expr("stack(2, 'line', lines.line_id, 'message', messages.message_id)")
    mismatch = (
        documents.select(id_arrays.alias("kind", "ids"))
        .select("kind", explode("ids").alias("id"), lit(1).alias("n"))
        .union(weight_ids(*orphans, 1))
        .union(weight_ids(*inputs, -1))
        .groupBy("kind", "id")
        .agg(F.sum("n").alias("surplus"))
        .filter("surplus != 0")
        .first()
    )
    if mismatch:
        kind, row_id, count_diff = mismatch
        raise DataQualityError(f"{kind} {row_id} was written {1 + count_diff} times")
