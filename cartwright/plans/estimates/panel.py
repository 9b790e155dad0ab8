"""Stratified sampling of accounts for a holdout panel."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import ceil, col, count, lit, struct, xxhash64

from cartwright.operators.joins import lookup
from cartwright.operators.ordered import OrderedGroups
from cartwright.sources.tables import read_table

SAMPLING_MODULUS = 10


def sample_shopper_panel(
    spark: SparkSession, data_dir: str, seed: str = "holdout"
) -> DataFrame:
    """Sample exactly 10% of the accounts, rounded up, from each (channel, tier) stratum.

    Accounts are ordered by a hash of their id and ``seed``, so the sample is deterministic across
    clusters. ``sample_weight`` scales the sample up to the full population.
    """
    accounts = read_table(spark, data_dir, "shoppers").select(
        "user_id",
        struct("channel", "tier").alias("stratum"),
        xxhash64(lit(seed), "user_id").alias("lot"),
    )
    stratum_sizes = accounts.groupBy("stratum").agg(count("*").alias("stratum_size"))
    ordered_strata = OrderedGroups(["stratum"], ["lot", "user_id"], sized_by=accounts)
    ranked = ordered_strata.running_sum(accounts, draw_no=lit(1))
    sample_size = ceil(col("stratum_size") / SAMPLING_MODULUS)
    return (
        lookup(ranked, stratum_sizes, "stratum", "inner")
        .filter(col("draw_no") <= sample_size)
        .withColumn("sample_weight", col("stratum_size") / sample_size)
        .select("user_id", "stratum.*", "stratum_size", "sample_weight")
    )
