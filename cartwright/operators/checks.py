"""Column profiling and key integrity checks."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, lit, nanvl, when
from pyspark.sql.types import NumericType, StringType, StructField

from cartwright.functions.columns import sum_or_zero


class DataQualityError(Exception):
    """Raised when data fails a quality check required for publishing."""


def require_unique(df: DataFrame, key: str) -> None:
    """Raise if a value of ``key`` occurs more than once."""
    duplicate = df.groupBy(key).count().filter(col("count") > 1).first()
    if duplicate:
        raise DataQualityError(
            f"{key} {duplicate[key]} occurs {duplicate['count']} times"
        )


def profile(df: DataFrame) -> DataFrame:
    """Return one row per column: null count, exact distinct count, and numeric or string range.

    Each column is scanned and aggregated separately, which preserves its type and costs no extra
    I/O on columnar files. NaN counts as a value but is excluded from the range.
    """
    return reduce(
        DataFrame.unionByName, (_profile_column(df, field) for field in df.schema)
    )


def _profile_column(df: DataFrame, field: StructField) -> DataFrame:
    value, null = col("value"), lit(None)
    number = (value if isinstance(field.dataType, NumericType) else null).cast("double")
    text = (value if isinstance(field.dataType, StringType) else null).cast("string")
    counts = df.groupBy(col(f"`{field.name}`").alias("value")).count()
    return counts.agg(
        lit(field.name).alias("column_name"),
        sum_or_zero("count").alias("n_rows"),
        sum_or_zero(when(value.isNull(), col("count"))).alias("n_null"),
        count(value).alias("n_distinct"),
        F.min(nanvl(number, null)).alias("min_number"),
        F.max(nanvl(number, null)).alias("max_number"),
        F.min(text).alias("min_text"),
        F.max(text).alias("max_text"),
    )


def find_duplicate_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Return duplicate keys with their row count, ``n_rows``. Nulls compare as equal."""
    return df.groupBy(*keys).agg(count("*").alias("n_rows")).filter(col("n_rows") > 1)


def find_unmatched_keys(
    children: DataFrame, parents: DataFrame, join_key: str
) -> DataFrame:
    """Return keys found on one side only. ``n_rows`` counts children: 0 for a childless parent."""
    tagged_keys = children.select(join_key, lit(False).alias("is_parent")).unionByName(
        parents.select(join_key, lit(True).alias("is_parent"))
    )
    counts = tagged_keys.groupBy(join_key).agg(
        count_if(~col("is_parent")).alias("n_rows"),
        bool_or("is_parent").alias("has_parent"),
    )
    return counts.filter((col("n_rows") == 0) | ~col("has_parent")).drop("has_parent")
