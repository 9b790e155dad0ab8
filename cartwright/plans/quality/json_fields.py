"""Schema discovery for the feeds' raw JSON."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, lit

from cartwright.operators.json_shapes import infer_json_shapes
from cartwright.sources.scratch import materialize
from cartwright.sources.tables import read_table

# Record ID column and JSON column for each feed.
JSON_COLUMNS = {
    "payment_inbox": ("message_id", "payload"),
    "app_log": ("event_id", "props"),
}


def discover_json_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every field and type in the feeds' raw JSON, with first-seen and last-seen timestamps.

    A field that appears, disappears or changes type indicates schema drift. The path ``$`` is the
    record root, whose type is ``malformed`` unless the record is a single complete JSON object.
    """

    def read_json_records(feed: str) -> DataFrame:
        records = read_table(spark, data_dir, feed).select(
            "received_ts", *JSON_COLUMNS[feed]
        )
        return (
            records.dropna()
            .toDF("ts", "record_id", "text")
            .withColumn("feed", lit(feed))
        )

    records, fields = infer_json_shapes(
        reduce(DataFrame.union, map(read_json_records, JSON_COLUMNS)), "text"
    )
    shape_stats = materialize(
        records.distinct()
        .groupBy("feed", "shape")
        .agg(
            count("*").alias("n"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )
    feed_totals = broadcast(shape_stats.groupBy("feed").agg(F.sum("n").alias("n_all")))
    return (
        # Force a sort-merge join: long paths compress so well that their on-disk size could
        # trigger an oversized broadcast.
        fields.join(shape_stats.hint("merge"), "shape")
        .join(feed_totals, "feed")
        .groupBy("feed", "field_path", "json_type")
        .agg(
            F.sum("n").alias("n_records"),
            (F.sum("n") / F.max("n_all")).alias("record_share"),
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
        )
    )
