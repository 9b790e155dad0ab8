"""Data cleaning for shopper accounts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, when, year

from cartwright.functions.text import normalize_text
from cartwright.operators.joins import salted_lookup
from cartwright.operators.ranking import earliest_per_key
from cartwright.sources.tables import read_table

PLAUSIBLE_AGE_RANGE = (14, 100)


def clean_shoppers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize emails and cities, link accounts that share an email, and impute birth years.

    ``main_user_id`` is the oldest account with the same email. A birth year that is missing or
    gives an implausible age at sign-up is imputed with the city median, falling back to the
    overall median.
    """
    age = year("signed_up_ts") - col("birth_year").cast("long")
    accounts = read_table(spark, data_dir, "shoppers").select(
        "user_id",
        "signed_up_ts",
        normalize_text("email").alias("email"),
        normalize_text("city").alias("city"),
        when(age.between(*PLAUSIBLE_AGE_RANGE), col("birth_year")).alias("own_year"),
    )
    signups = accounts.select(
        "email", "signed_up_ts", col("user_id").alias("oldest_id")
    )
    oldest_accounts = earliest_per_key(
        signups, ["email"], ["signed_up_ts", "oldest_id"]
    ).drop("signed_up_ts")
    city_medians = accounts.groupBy("city").agg(
        _lower_median("own_year").alias("median_year")
    )
    overall_median = accounts.agg(_lower_median("own_year")).scalar()

    linked_accounts = salted_lookup(accounts, oldest_accounts, "email")
    return salted_lookup(
        linked_accounts, city_medians, "city", sized_by=accounts
    ).select(
        "user_id",
        "email",
        "city",
        coalesce("oldest_id", "user_id").alias("main_user_id"),
        coalesce("own_year", "median_year", overall_median).alias("birth_year"),
        col("own_year").isNull().alias("year_imputed"),
    )


def _lower_median(year_col: str) -> Column:
    """Return the exact lower median of a year column.

    An exact percentile keeps a counter per distinct value, which is cheap here because plausible
    years have low cardinality.
    """
    return expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY {year_col})").cast("int")
