"""Publish monthly versions of the account table and retain only the most recent."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_max,
    bit_xor,
    col,
    collect_set,
    count,
    explode,
    lit,
    sort_array,
    struct,
    to_json,
    xxhash64,
)

from cartwright.functions.times import month_start
from cartwright.operators.checks import DataQualityError
from cartwright.operators.months import explode_months, effective_changes_by_month
from cartwright.plans.loads.accounts import ACCOUNT_FIELDS
from cartwright.sources.folders import job_folder
from cartwright.sources.scratch import materialize, own_intermediates
from cartwright.sources.tables import read_tables
from cartwright.sources.versioned import VersionedTable, superseded_folders

VERSIONS_SCHEMA = (
    "version_month DATE, user_id BIGINT, email STRING, city STRING, tier STRING"
)
REPORT_SCHEMA = """
    version_month DATE, n_accounts BIGINT, expired BOOLEAN, n_readable BIGINT,
    n_emails_purged BIGINT"""


def expire_account_versions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    kept_versions: int = 2,
) -> DataFrame:
    """Publish ``account_versions`` for each month with changes and expire the older versions.

    An email is purged if it appears only in expired versions. The job succeeds only if none of its
    files still contains a purged email, and returns a report on all versions, including expired
    ones. A version is rewritten only if its accounts have changed.

    Expired versions become unreadable immediately, but a run deletes only the files it wrote.
    If files from an earlier run have expired, the job fails and lists their folders. Ask the
    storage owner to delete them, then rerun the job.
    """
    if kept_versions < 1:
        raise ValueError("kept_versions must be at least 1")
    path = (
        f"{job_folder(spark, 'expire_account_versions', output_dir)}/account_versions"
    )
    table = VersionedTable(spark, path, VERSIONS_SCHEMA, col("version_month"))
    shoppers, shopper_feed = read_tables(spark, data_dir, "shoppers", "shopper_feed")
    (months,) = shopper_feed.agg(
        sort_array(collect_set(month_start("received_ts")))
    ).first()
    if not months:
        return spark.createDataFrame([], REPORT_SCHEMA)
    retention_cutoff = months[-kept_versions:][0]

    with own_intermediates(spark):
        versions = _build_monthly_versions(shoppers, shopper_feed, months)
        _publish_changed(table, versions, months)
        purged = materialize(
            versions.filter("email IS NOT NULL")
            .groupBy("email")
            .agg(collect_set("version_month").alias("held_in"))
            .filter(array_max("held_in") < retention_cutoff)
        )
        table.drop(
            [
                part
                for part in table.parts
                if date.fromisoformat(part) < retention_cutoff
            ]
        )
        table.discard_superseded()
        _require_purged(purged, path)
        n_purged = _count_rows_per_month(
            purged.select(explode("held_in").alias("version_month"))
        )

    n_readable = _count_rows_per_month(table.read())
    report = [
        (
            month,
            table.progress[str(month)]["n_accounts"],
            month < retention_cutoff,
            n_readable.get(month, 0),
            n_purged.get(month, 0),
        )
        for month in months
    ]
    return spark.createDataFrame(report, REPORT_SCHEMA)


def _build_monthly_versions(
    shoppers: DataFrame, shopper_feed: DataFrame, months: list[date]
) -> DataFrame:
    """Return each account's month-end state, using the highest ``change_id`` received by then."""
    columns = ["user_id", *ACCOUNT_FIELDS]
    initial_rows = shoppers.select(
        *columns, lit("I").alias("op"), lit(months[0]).alias("month")
    )
    received_month = month_start("received_ts").alias("month")
    changes = shopper_feed.select(*columns, "op", "change_id", received_month)
    changelog = changes.unionByName(initial_rows, allowMissingColumns=True)
    states = materialize(
        effective_changes_by_month(changelog, "user_id", "change_id").filter(
            "op != 'D'"
        )
    )
    effective_month = explode_months(months, col("month"), col("until"))
    return states.select(effective_month.alias("version_month"), *columns)


def _publish_changed(
    table: VersionedTable, versions: DataFrame, months: list[date]
) -> None:
    """Commit the versions whose row count or checksum has changed, and record the new totals."""
    totals = {str(month): {"n_accounts": 0, "checksum": 0} for month in months}
    agg_exprs = count("*"), bit_xor(xxhash64(to_json(struct(*versions.columns))))
    for month, n_accounts, checksum in (
        versions.groupBy("version_month").agg(*agg_exprs).collect()
    ):
        totals[str(month)] = {"n_accounts": n_accounts, "checksum": checksum}
    prev_totals = table.progress or {}
    if changed := [
        month for month in months if prev_totals.get(str(month)) != totals[str(month)]
    ]:
        changed_versions = versions.filter(col("version_month").isin(changed))
        table.commit(changed_versions, map(str, changed), totals)


def _require_purged(purged: DataFrame, path: str) -> None:
    """Raise if expired folders or purged emails remain, including in unreferenced data files."""
    spark = purged.sparkSession
    if stale_dirs := superseded_folders(spark, path):
        raise DataQualityError(
            f"expired folders of earlier runs remain: {', '.join(stale_dirs)}"
        )
    stored = spark.read.schema("email STRING").parquet(
        f"{path}/data", recursiveFileLookup=True
    )
    if n_found := stored.distinct().join(purged, "email", "semi").count():
        raise DataQualityError(f"{n_found} purged emails are still stored under {path}")


def _count_rows_per_month(df: DataFrame) -> dict[date, int]:
    return dict(df.groupBy("version_month").count().collect())
