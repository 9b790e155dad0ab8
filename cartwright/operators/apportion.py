"""Allocate integer amounts proportionally, so that the shares sum exactly to the total."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, lit, pmod

from cartwright.operators.joins import salted_lookup
from cartwright.operators.ordered import OrderedGroups
from cartwright.sources.scratch import materialize


def apportion(df: DataFrame, keys: list[str], tiebreak: str) -> DataFrame:
    """Add each row's ``share`` of its group's ``amount``, using the largest remainder method.

    ``df`` must be materialized. Each row holds its group's signed amount (up to 12 digits) and a
    positive integer ``weight`` (up to 24 digits). Each row gets the floor of its exact share. The
    remaining units go to the largest remainders, one each, with ties broken by the lower
    ``tiebreak``. Keys must not be null, and groups can be of any size.
    """
    weight = col("weight").cast("decimal(24,0)")
    totals = df.groupBy(*keys).agg(F.sum(weight).alias("total"))
    numerator = col("amount").cast("decimal(12,0)") * weight
    remainder = pmod(numerator, "total")
    base_shares = materialize(
        salted_lookup(df, totals, keys, "inner").select(
            *df.columns,
            call_function("div", numerator - remainder, col("total")).alias("floor"),
            (col("total") - remainder).alias("shortfall"),
        )
    )

    unallocated = base_shares.groupBy(*keys).agg(
        (F.max("amount") - F.sum("floor")).alias("n_left")
    )
    by_largest_remainder = OrderedGroups(
        keys, ["shortfall", tiebreak], sized_by=base_shares
    )
    candidates = salted_lookup(base_shares, unallocated, keys, "inner")
    ranked = by_largest_remainder.running_sum(candidates, rank=lit(1))
    share = col("floor") + (col("rank") <= col("n_left")).cast("long")
    return ranked.select(*df.columns, share.alias("share"))
