"""Erase deleted accounts from stored copies of the tables that reference them."""

import json
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    count,
    count_if,
    from_json,
    lit,
    max_by,
    when,
    xxhash64,
)

from cartwright.functions.columns import sum_or_zero
from cartwright.operators.checks import DataQualityError
from cartwright.operators.joins import lookup, salted_lookup
from cartwright.session import run_concurrently
from cartwright.sources import files
from cartwright.sources.folders import job_folder, replace_folder
from cartwright.sources.scratch import materialize
from cartwright.sources.tables import read_table, table_bytes, table_path

RECEIPT_SCHEMA = """
    table_name STRING, rows_before BIGINT, rows_erased BIGINT, rows_after BIGINT,
    users_after BIGINT"""


def deleted_accounts(shopper_feed: DataFrame) -> DataFrame:
    """Return the accounts whose latest change is a deletion, with ``is_deleted`` set."""
    is_deleted = max_by(col("op") == "D", "change_id").alias("is_deleted")
    return shopper_feed.groupBy("user_id").agg(is_deleted).filter("is_deleted")


def remove_rows(table: DataFrame, deleted: DataFrame) -> DataFrame:
    """Drop the rows that belong to deleted accounts."""
    return salted_lookup(table, deleted, "user_id", "left_anti").select(*table.columns)


def anonymize_rows(table: DataFrame, deleted: DataFrame) -> DataFrame:
    """Set ``user_id`` to null in the rows that belong to deleted accounts."""
    masked_id = when(col("is_deleted").isNull(), col("user_id"))
    flagged = salted_lookup(table, deleted, "user_id")
    return flagged.withColumn("user_id", masked_id).select(*table.columns)


# Orders are business records and must be retained.
ERASURE_STRATEGIES = {
    "shoppers": remove_rows,
    "app_log": remove_rows,
    "reviews": remove_rows,
    "order_feed": anonymize_rows,
}


def erase_deleted_shoppers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write copies of four tables without deleted accounts to ``erased``, and return receipts.

    A receipt is written once the copy has been read back and verified to have no deleted accounts.
    A restart skips copies that have a receipt for the same input and the same deleted accounts.
    """
    output_dir = job_folder(spark, "erase_deleted_shoppers", output_dir)
    deleted = materialize(deleted_accounts(read_table(spark, data_dir, "shopper_feed")))
    (accounts_digest,) = deleted.agg(F.hex(bit_xor(xxhash64("user_id")))).first()

    def erase_from_table(table_name: str) -> str:
        output_path = table_path(f"{output_dir}/erased", table_name)
        input_size = table_bytes(spark, data_dir, table_name)
        input_mtime = files.modified_at(spark, table_path(data_dir, table_name))
        receipt_path = (
            f"{output_path}/_receipt-{accounts_digest}-{input_size}-{input_mtime}.json"
        )
        if not files.exists(spark, receipt_path):
            table = read_table(spark, data_dir, table_name)
            sanitized = replace_folder(
                ERASURE_STRATEGIES[table_name](table, deleted), output_path
            )
            files.publish_text(
                spark,
                receipt_path,
                _verify_and_build_receipt(table_name, table, sanitized, deleted),
            )
        return files.read_text(spark, receipt_path)

    receipts = run_concurrently(
        spark, (partial(erase_from_table, name) for name in ERASURE_STRATEGIES)
    )
    parsed = [from_json(lit(receipt), RECEIPT_SCHEMA) for receipt in receipts]
    return spark.tvf.inline(array(*parsed))


def _verify_and_build_receipt(
    table_name: str, table: DataFrame, sanitized: DataFrame, deleted: DataFrame
) -> str:
    in_copy = col("in_copy")
    is_deleted = col("is_deleted")
    n_rows = col("count")
    combined = table.select("user_id", lit(False).alias("in_copy")).unionByName(
        sanitized.select("user_id", lit(True).alias("in_copy"))
    )
    per_user = lookup(
        combined.groupBy("user_id", "in_copy").count(), deleted, "user_id"
    )
    counts = per_user.agg(
        sum_or_zero(when(~in_copy, n_rows)).alias("rows_before"),
        sum_or_zero(when(~in_copy & is_deleted, n_rows)).alias("rows_erased"),
        sum_or_zero(when(in_copy, n_rows)).alias("rows_after"),
        count(when(in_copy, col("user_id"))).alias("users_after"),
        count_if(in_copy & is_deleted).alias("users_missed"),
    ).first()
    if counts.users_missed:
        raise DataQualityError(
            f"{counts.users_missed} deleted accounts remain in {table_name}"
        )
    return json.dumps({"table_name": table_name, **counts.asDict()})
