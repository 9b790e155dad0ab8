"""Publish a k-anonymous release of accounts for external analysts."""

import os
import secrets
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    pmod,
    sha2,
    struct,
    trunc,
    try_subtract,
    unhex,
    when,
    zeroifnull,
)

from cartwright.functions.text import normalize_text
from cartwright.functions.times import month_start
from cartwright.operators.checks import DataQualityError
from cartwright.operators.joins import lookup, salted_lookup
from cartwright.plans.shop import highest_revisions
from cartwright.sources.folders import job_folder, replace_folder
from cartwright.sources.scratch import materialize, own_intermediates
from cartwright.sources.tables import read_tables
from cartwright.sources.versioned import VersionedTable

SECRET_ENV_VAR = "CARTWRIGHT_RELEASE_SECRET"
MIN_ANONYMITY_GROUP_SIZE = 10
QUASI_IDENTIFIERS = ["city", "birth_from", "signup_from"]
RELEASE_COLUMNS = ["pseudonym", "release_level", *QUASI_IDENTIFIERS, "n_orders"]

# DuckDB query for the register, excluding pseudonyms.
MASKED_REGISTER_SQL = """
WITH traits AS (
    SELECT user_id, nullif(trim(regexp_replace(lower(city), ' +', ' ', 'g'), ' '), '') AS town,
           birth_year, (floor(birth_year / 10) * 10)::INT AS decade,
           date_trunc('month', signed_up_ts)::DATE AS month,
           date_trunc('year', signed_up_ts)::DATE AS year
    FROM shoppers
), level_0 AS (
    SELECT *, count(*) OVER (PARTITION BY town, birth_year, month) AS n FROM traits
), level_1 AS (
    SELECT * REPLACE (count(*) OVER (PARTITION BY town, decade, month) AS n)
    FROM level_0 WHERE n < 10
), level_2 AS (
    SELECT * REPLACE (count(*) OVER (PARTITION BY town, decade, year) AS n)
    FROM level_1 WHERE n < 10
), level_3 AS (
    SELECT * REPLACE (count(*) OVER (PARTITION BY decade, year) AS n) FROM level_2 WHERE n < 10
), released (user_id, release_level, city, birth_from, signup_from, group_size) AS (
    SELECT user_id, 0, town, birth_year, month, n FROM level_0 WHERE n >= 10
    UNION ALL SELECT user_id, 1, town, decade, month, n FROM level_1 WHERE n >= 10
    UNION ALL SELECT user_id, 2, town, decade, year, n FROM level_2 WHERE n >= 10
    UNION ALL SELECT user_id, 3, NULL, decade, year, n FROM level_3 WHERE n >= 10
), buyers AS (
    SELECT user_id, count(*) AS n_orders
    FROM (SELECT DISTINCT ON (order_id) user_id FROM order_feed ORDER BY order_id, revision DESC)
    GROUP BY user_id
)
SELECT user_id, release_level, city, birth_from, signup_from, group_size,
       CASE WHEN release_level IS NOT NULL THEN coalesce(n_orders, 0) END AS n_orders
FROM traits LEFT JOIN released USING (user_id) LEFT JOIN buyers USING (user_id)
"""


def release_masked_accounts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    secret: str | None = None,
) -> DataFrame:
    """Publish pseudonymized accounts and their order counts, in groups of at least ten.

    The quasi-identifiers are city, birth year and signup month. While fewer than ten unreleased
    accounts share them, they are generalized: to birth decade, then to signup year, then by
    removing the city. Accounts whose group is still too small are suppressed.

    ``release`` is for the analysts, and is validated before it is published. The private
    ``register``, which is returned, maps it back to the accounts. A pseudonym is the HMAC-SHA256 of
    the account id keyed with ``secret``, which defaults to ``CARTWRIGHT_RELEASE_SECRET`` and is
    never stored. If neither is set, a random secret is generated, so this release cannot be linked
    to any other.
    """
    output_dir = job_folder(spark, "release_masked_accounts", output_dir)
    secret = secret or os.environ.get(SECRET_ENV_VAR) or secrets.token_hex()
    shoppers, order_feed = read_tables(spark, data_dir, "shoppers", "order_feed")
    exact_values = (
        normalize_text("city"),
        col("birth_year"),
        month_start("signed_up_ts"),
    )
    quasi_ids = struct(
        *(value.alias(name) for name, value in zip(QUASI_IDENTIFIERS, exact_values))
    )
    accounts = shoppers.select("user_id", quasi_ids.alias("traits"))
    orders = highest_revisions(order_feed.select("order_id", "revision", "user_id"))

    is_released = col("released").isNotNull()
    with own_intermediates(spark):
        register = replace_folder(
            salted_lookup(accounts, _released_groups(accounts), "traits")
            .join(orders.groupBy("user_id").count(), "user_id", "left")
            .select(
                "user_id",
                when(is_released, _pseudonym(spark, secret)).alias("pseudonym"),
                "released.*",
                when(is_released, zeroifnull("count")).alias("n_orders"),
            ),
            f"{output_dir}/register",
        )
    released = register.filter("pseudonym IS NOT NULL")
    _publish(released.select(RELEASE_COLUMNS), f"{output_dir}/release")
    return register


def _generalize_quasi_identifiers(level: int) -> Column:
    """Generalize ``traits`` to ``level``, from the same or any finer level."""
    city, birth, signup = (col("traits")[name] for name in QUASI_IDENTIFIERS)
    return struct(
        when(lit(level < 3), city).alias("city"),
        (birth if level < 1 else try_subtract(birth, pmod(birth, 10))).alias(
            "birth_from"
        ),
        (signup if level < 2 else trunc(signup, "year")).alias("signup_from"),
    )


def _released_groups(accounts: DataFrame) -> DataFrame:
    """Map each combination of exact ``traits`` to its ``released`` group, if any.

    Only counts are rolled up: each level sums the groups that were too small at the previous one.
    """
    pending = combinations = materialize(accounts.groupBy("traits").count())
    combinations = combinations.select("traits", lit(None).alias("released"))
    for level in range(4):
        groups = (
            pending.groupBy(_generalize_quasi_identifiers(level))
            .sum("count")
            .toDF("traits", "count")
        )
        meets_min_size = col("count") >= MIN_ANONYMITY_GROUP_SIZE
        group = struct(
            lit(level).alias("release_level"),
            "traits.*",
            col("count").alias("group_size"),
        )
        releasable = groups.filter(meets_min_size).select(
            col("traits").alias("coarse"), group.alias("group")
        )
        combinations = lookup(
            combinations.withColumn("coarse", _generalize_quasi_identifiers(level)),
            releasable,
            "coarse",
        )
        finest_group = coalesce("released", "group").alias("released")
        combinations = combinations.select("traits", finest_group)
        pending = groups.filter(~meets_min_size)
    return combinations


def _pseudonym(spark: SparkSession, secret: str) -> Column:
    """Compute the HMAC-SHA256 (RFC 2104) of ``user_id``.

    The key is passed as a DataFrame row because a literal would appear in logged query plans.
    """
    key, block_size = secret.encode(), sha256().block_size
    key = (sha256(key).digest() if len(key) > block_size else key).ljust(
        block_size, b"\0"
    )

    def hash_with_key(pad: int, message: Column) -> Column:
        padded_key = spark.createDataFrame(
            pa.table({"key": [bytes(byte ^ pad for byte in key)]})
        )
        return sha2(concat(padded_key.scalar(), message), 256)

    return hash_with_key(
        0x5C, unhex(hash_with_key(0x36, col("user_id").cast("string").cast("binary")))
    )


def _publish(rows: DataFrame, path: str) -> None:
    release = VersionedTable(rows.sparkSession, path, rows.schema, col("release_level"))
    draft = release.new_draft()
    # Repartition and sort by pseudonym so that file placement and row order cannot leak account ids.
    shuffled = rows.withColumn("part", col("release_level")).repartition("pseudonym")
    shuffled.sortWithinPartitions("part", "pseudonym").write.parquet(
        draft, partitionBy="part"
    )

    groups = (
        release.read_draft(draft).groupBy("release_level", *QUASI_IDENTIFIERS).count()
    )
    if n_undersized := groups.filter(col("count") < MIN_ANONYMITY_GROUP_SIZE).count():
        raise DataQualityError(
            f"{n_undersized} groups have fewer than {MIN_ANONYMITY_GROUP_SIZE} accounts"
        )
    release.publish(draft, replacing=release.parts)
