"""Build the current and historical account tables from the change data capture (CDC) feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, when

from cartwright.operators.joins import salted_lookup
from cartwright.operators.ordered import OrderedGroups
from cartwright.operators.ranking import latest_per_key
from cartwright.sources.arrivals import DEFAULT_BATCHES, ArrivalPeriods
from cartwright.sources.folders import job_folder, replace_folder
from cartwright.sources.scratch import materialize
from cartwright.sources.tables import read_tables
from cartwright.sources.versioned import VersionedTable, id_block

ACCOUNT_FIELDS = ("email", "city", "tier")


def merge_shopper_changes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Upsert the CDC feed into ``accounts`` in batches and return the non-deleted accounts.

    The highest change id takes precedence, so batches may be replayed or merged out of order. A
    deleted account is kept as a tombstone without personal data, so that an older, late-arriving
    change cannot restore it. Changes that are already applied or superseded are filtered out
    first, so only partitions with new changes are rewritten.
    """
    output_dir = job_folder(spark, "merge_shopper_changes", output_dir)
    shoppers, shopper_feed = read_tables(spark, data_dir, "shoppers", "shopper_feed")
    registrations = shoppers.select("user_id", *ACCOUNT_FIELDS).withColumns(
        {"last_change_id": lit(None).cast("long"), "is_deleted": lit(False)}
    )
    accounts = VersionedTable(
        spark, f"{output_dir}/accounts", registrations.schema, id_block("user_id")
    )
    if accounts.exists:
        new_accounts = registrations.join(accounts.read(), "user_id", "left_anti")
        if not new_accounts.isEmpty():
            accounts.commit(new_accounts)
        applied = accounts.read().select("user_id", "last_change_id")
        is_newer = col("last_change_id").isNull() | (
            col("change_id") > col("last_change_id")
        )
        shopper_feed = materialize(
            salted_lookup(shopper_feed, applied, "user_id").filter(is_newer)
        )
    else:
        accounts.commit(registrations)

    is_deleted = col("op") == "D"
    for batch, _ in ArrivalPeriods(shopper_feed, batches).batches():
        changes = batch.select(
            "user_id",
            *(when(~is_deleted, col(field)).alias(field) for field in ACCOUNT_FIELDS),
            col("change_id").alias("last_change_id"),
            is_deleted.alias("is_deleted"),
        )
        accounts.upsert(
            changes, lambda df: latest_per_key(df, ["user_id"], ["last_change_id"])
        )
    return accounts.read().filter(~col("is_deleted")).drop("is_deleted")


def validity_periods(shoppers: DataFrame, shopper_feed: DataFrame) -> DataFrame:
    """Return one row per account and contiguous period with the same city and tier."""
    attributes = struct("city", "tier")
    registrations = shoppers.select(
        "user_id", col("signed_up_ts").alias("valid_from"), attributes.alias("pair")
    )
    changes = shopper_feed.select(
        "user_id",
        col("changed_ts").alias("valid_from"),
        when(col("op") != "D", attributes).alias("pair"),
        "change_id",
    )
    events = registrations.unionByName(changes, allowMissingColumns=True)
    timeline = OrderedGroups(["user_id"], ["valid_from"], sized_by=events)

    states = latest_per_key(events, ["user_id", "valid_from"], ["change_id"])
    transitions = timeline.previous(states, before=struct("pair")).filter(
        ~col("pair").eqNullSafe(col("before.pair"))
    )
    transitions = materialize(transitions.select("user_id", "valid_from", "pair"))
    return (
        timeline.following(transitions, valid_to="valid_from")
        .filter(col("pair").isNotNull())
        .select("user_id", "valid_from", "valid_to", "pair.*")
        .withColumn("is_current", col("valid_to").isNull())
    )


def build_shopper_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild ``shopper_history``, an SCD Type 2 table of each account's city and tier.

    ``valid_from`` is inclusive and ``valid_to`` is exclusive. A deletion closes a period without
    opening a new one. When changes share a timestamp, only the highest change id applies.
    """
    output_dir = job_folder(spark, "build_shopper_history", output_dir)
    periods = validity_periods(
        *read_tables(spark, data_dir, "shoppers", "shopper_feed")
    )
    return replace_folder(periods, f"{output_dir}/shopper_history")
