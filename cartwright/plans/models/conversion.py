"""Estimate which session features are associated with conversion."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    ln,
    log1p,
    min_by,
    struct,
    when,
    zeroifnull,
)

from cartwright.operators.logistic import fit_logistic
from cartwright.operators.sessions import aggregate_sessions
from cartwright.plans.shop import SESSION_GAP, is_event
from cartwright.sources.scratch import materialize, own_intermediates
from cartwright.sources.tables import read_table

# Dummy-encoded platforms. Android and unknown platforms together form the reference category.
PLATFORMS = ("ios", "web", "terminal")


def conversion_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how sign-in, platform, load time and prior sessions relate to purchase odds.

    Events are sessionized per device on gaps of over 30 minutes, and features come from each
    session's first event. Returns each ``term`` with its ``odds_ratio``, controlling for the other
    terms, and the ``std_error`` of the log odds ratio. The model is a logistic regression over all
    sessions with a standard normal prior on every coefficient, so both values are 1 for a term
    with no data.
    """
    terms = {
        "intercept": lit(1),
        "signed_in": col("signed_in"),
        **{platform: col("platform").eqNullSafe(platform) for platform in PLATFORMS},
        "no_load": isnull("load_ms"),
        "log_load": log1p(zeroifnull("load_ms")),
        "log_visit": ln("session_no"),
    }
    with own_intermediates(spark):
        grouped_counts = materialize(
            _visits(read_table(spark, data_dir, "app_log"))
            .groupBy(
                *(value.cast("double").alias(term) for term, value in terms.items())
            )
            .agg(count("*").alias("n"), count_if("converts").alias("n_true"))
        )
        fit = fit_logistic(grouped_counts, list(terms))
    columns = [
        list(terms),
        np.exp(fit.coefficients),
        np.sqrt(fit.covariance.diagonal()),
    ]
    return spark.createDataFrame(pa.table(columns, ["term", "odds_ratio", "std_error"]))


def _visits(app_log: DataFrame) -> DataFrame:
    features = struct(
        isnotnull("user_id").alias("signed_in"),
        "context.platform",
        when(col("load_ms") >= 0, col("load_ms")).alias("load_ms"),
    )
    key_columns = ["device_id", "event_ts", "event_id"]
    events = app_log.dropna(subset=key_columns).select(
        *key_columns,
        features.alias("traits"),
        is_event("purchase").alias("is_purchase")
    )
    first_features = min_by("traits", struct("event_ts", "event_id")).alias("first")
    has_purchase = bool_or("is_purchase").alias("converts")
    sessions = aggregate_sessions(
        events, *key_columns, SESSION_GAP, first_features, has_purchase
    )
    return sessions.select("session_no", "first.*", "converts")
