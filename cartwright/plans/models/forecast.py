"""Forecast hourly traffic for capacity planning."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, floor, lit, pmod, sequence, try_divide

from cartwright.functions.times import instant, time_bucket
from cartwright.operators.summaries import count_distinct_ids
from cartwright.plans.models.training import SCORE_DECIMALS
from cartwright.sources.scratch import materialize
from cartwright.sources.tables import read_table

FORECAST_CUTOFF = date(2024, 6, 17)
FORECAST_HOURS = 14 * 24

# The level tracks recent weeks, while daily and weekly seasonality use a longer history.
LEVEL_HALF_LIFE_WEEKS = 2
SEASONALITY_HALF_LIFE_WEEKS = 12

_HOUR = timedelta(hours=1)
_HOURS_PER_WEEK = 7 * 24


def forecast_hourly_traffic(
    spark: SparkSession, data_dir: str, cutoff: date = FORECAST_CUTOFF
) -> DataFrame:
    """Forecast hourly event counts per platform for the two weeks from ``cutoff``.

    The forecast is the product of weekly volume, day-of-week share and hour-of-day share, each
    exponentially smoothed over the preceding weeks. ``actual_events`` is the observed count.
    """
    app_log = read_table(spark, data_dir, "app_log").filter(col("event_ts").isNotNull())
    events = app_log.filter(col("context.platform").isNotNull()).select(
        "event_id",
        "context.platform",
        (time_bucket("event_ts", _HOUR) - time_bucket(instant(cutoff), _HOUR)).alias(
            "hour_no"
        ),
    )
    hourly_counts = materialize(count_distinct_ids(events, "event_id", "actual_events"))

    hour_no = col("hour_no")
    forecast = col("weekly_events") * col("day_share") * col("hour_share")
    history = _with_calendar_features(hourly_counts.filter(hour_no < 0))
    future = _weekly_volumes(history).withColumn(
        "hour_no", explode(sequence(lit(0), lit(FORECAST_HOURS - 1)))
    )
    return (
        _with_calendar_features(future)
        .join(
            _seasonal_shares(history, "day", "day_share"), ["platform", "day"], "left"
        )
        .join(
            _seasonal_shares(history, "hour", "hour_share"),
            ["platform", "hour"],
            "left",
        )
        .join(hourly_counts, ["platform", "hour_no"], "left")
        .fillna(0)
        .select(
            "platform",
            (instant(cutoff) + hour_no * lit(_HOUR)).alias("hour_start"),
            "actual_events",
            F.round(forecast, SCORE_DECIMALS).alias("forecast_events"),
        )
    )


def _with_calendar_features(df: DataFrame) -> DataFrame:
    """Add zero-based hour-of-day, day-of-week and weeks-back columns, relative to the cutoff."""
    hour_no = col("hour_no")
    return df.withColumns(
        {
            "hour": pmod(hour_no, lit(24)),
            "day": pmod(floor(hour_no / 24), lit(7)),
            "weeks_back": floor((-1 - hour_no) / _HOURS_PER_WEEK),
        }
    )


def _weekly_volumes(history: DataFrame) -> DataFrame:
    """Return each platform's smoothed weekly volume since its first event; empty weeks count as 0."""
    decay = 0.5 ** (1 / LEVEL_HALF_LIFE_WEEKS)
    total_weight = (1 - F.pow(decay, F.max("weeks_back") + 1)) / (1 - decay)
    weighted_sum = F.sum(col("actual_events") * F.pow(decay, "weeks_back"))
    return history.groupBy("platform").agg(
        (weighted_sum / total_weight).alias("weekly_events")
    )


def _seasonal_shares(history: DataFrame, season_col: str, output_col: str) -> DataFrame:
    """Return the smoothed share of each platform's events for each value of ``season_col``."""
    weight = F.pow(0.5, col("weeks_back") / SEASONALITY_HALF_LIFE_WEEKS)
    totals = history.groupBy("platform", season_col).agg(
        F.sum(col("actual_events") * weight).alias(output_col)
    )
    platform_total = F.sum(output_col).over(Window.partitionBy("platform"))
    return totals.withColumn(output_col, try_divide(output_col, platform_total))
