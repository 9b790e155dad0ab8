"""Buyer RFM scores and cohort lifetime value."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    lit,
    make_date,
    month,
    to_date,
    unix_date,
    year,
)

from cartwright.functions.money import money_sum
from cartwright.operators.ranking import quantile_position, exact_quantiles
from cartwright.operators.summaries import cohort_table
from cartwright.plans.shop import sold_orders
from cartwright.sources.scratch import materialize
from cartwright.sources.tables import read_table

TOP_SCORE = 5


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value (RFM).

    A buyer gains a point for every full 20% of buyers with a strictly worse value, so ties get the
    same score. This needs only the four quintile cutoffs, not a rank per buyer. Recency is
    measured from the latest sale, including guest orders.
    """
    user_metrics = materialize(
        sold_orders(read_table(spark, data_dir, "order_feed"))
        .groupBy("user_id")
        .agg(
            unix_date(to_date(F.max("ordered_ts"))).alias("last_day"),
            count("*").alias("frequency"),
            money_sum("total").alias("monetary"),
        )
    )
    buyers = user_metrics.filter(col("user_id").isNotNull())
    measures = buyers.unpivot(
        [], ["last_day", "frequency", "monetary"], "measure", "value"
    )
    quintiles = {
        f"bar_{n}": quantile_position(n, TOP_SCORE) for n in range(1, TOP_SCORE)
    }
    cutoffs = {
        row.measure: [row[name] for name in quintiles]
        for row in exact_quantiles(
            measures, ["measure"], "value", **quintiles
        ).collect()
    }

    def score(measure: str) -> Column:
        return sum(
            (
                (col(measure) > cutoff).cast("int")
                for cutoff in cutoffs.get(measure, [])
            ),
            lit(1),
        )

    latest_day = user_metrics.agg(F.max("last_day")).scalar()
    return buyers.select(
        "user_id",
        (latest_day - col("last_day")).alias("recency_days"),
        "frequency",
        "monetary",
        score("last_day").alias("r_score"),
        score("frequency").alias("f_score"),
        score("monetary").alias("m_score"),
    )


def cohort_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cumulative revenue per buyer by month, for cohorts based on first purchase month."""
    month_index = year("ordered_ts") * 12 + month("ordered_ts") - 1
    buyer_months = (
        sold_orders(read_table(spark, data_dir, "order_feed"))
        .filter(col("user_id").isNotNull())
        .groupBy("user_id", month_index.alias("month_no"))
        .agg(F.sum("total").alias("spent"))
    )
    cohorts = cohort_table(
        buyer_months, "user_id", "month_no", [], revenue=money_sum("spent")
    )
    cohort = col("cohort")
    cumulative_revenue = F.sum("revenue").over(
        Window.partitionBy(cohort).orderBy("age")
    )
    return cohorts.select(
        make_date(floor(cohort / 12), cohort % 12 + 1, lit(1)).alias("cohort_month"),
        col("age").alias("age_months"),
        "cohort_size",
        col("n_active").alias("n_buyers"),
        "revenue",
        (cumulative_revenue.cast("double") / col("cohort_size")).alias(
            "lifetime_value"
        ),
    )
