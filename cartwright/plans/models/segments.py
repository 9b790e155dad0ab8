"""Segment users by behaviour."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_distinct,
    count_if,
    lit,
    log1p,
    stddev_pop,
    to_date,
)

from cartwright.plans.models.training import with_feature_vector
from cartwright.plans.shop import deduplicate_events, is_event
from cartwright.sources.scratch import materialize
from cartwright.sources.tables import read_table

N_SEGMENTS = 5
COUNTED_EVENTS = {
    "n_searches": "search",
    "n_views": "view",
    "n_carts": "cart",
    "n_purchases": "purchase",
}
MEASURES = [*COUNTED_EVENTS, "active_days"]


def user_activity(app_log: DataFrame) -> DataFrame:
    """Count each user's searches, views, cart events, purchases and active days."""
    signed_in = app_log.filter(col("user_id").isNotNull())
    return (
        deduplicate_events(
            signed_in, "user_id", "event_name", to_date("event_ts").alias("day")
        )
        .groupBy("user_id")
        .agg(
            *(
                count_if(is_event(event)).alias(name)
                for name, event in COUNTED_EVENTS.items()
            ),
            count_distinct("day").alias("active_days"),
        )
    )


def segment_shoppers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into five segments using k-means on standardised log activity counts.

    Many users have identical counts, so the model is fitted on distinct feature vectors weighted
    by frequency.
    """
    users = materialize(user_activity(read_table(spark, data_dir, "app_log")))
    feature_stats = users.agg(
        *(array(avg(log1p(name)), stddev_pop(log1p(name))) for name in MEASURES)
    ).first()
    if feature_stats[0][0] is None:
        return users.withColumn("segment", lit(0))
    scaled_features = {
        f"scaled_{name}": (log1p(name) - mean) / (stddev or 1.0)
        for name, (mean, stddev) in zip(MEASURES, feature_stats)
    }

    def assemble_features(df: DataFrame) -> DataFrame:
        return with_feature_vector(
            df.withColumns(scaled_features), list(scaled_features)
        )

    # Only the row solver handles having fewer distinct points than clusters.
    kmeans = KMeans(k=N_SEGMENTS, maxIter=100, tol=0.01, seed=0, solver="row")
    kmeans.setParams(weightCol="count", predictionCol="segment")
    model = kmeans.fit(assemble_features(materialize(users.groupBy(*MEASURES).count())))
    return model.transform(assemble_features(users)).select(*users.columns, "segment")
