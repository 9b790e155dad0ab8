"""Export reviews for partners in three file formats."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit, octet_length

from cartwright.functions.columns import sum_or_zero
from cartwright.functions.times import month_start
from cartwright.operators.joins import salted_lookup
from cartwright.session import run_concurrently
from cartwright.sources.folders import job_folder
from cartwright.sources.formats import FILE_FORMATS, read_export, write_export
from cartwright.sources.scratch import materialize
from cartwright.sources.tables import read_tables


def export_reviews(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export all reviews with product titles as CSV, JSON Lines and ORC, partitioned by month.

    Returns a manifest of control totals per format and month. The totals are computed by reading
    the exported files back, so recipients can reconcile a delivery against them.
    """
    output_dir = job_folder(spark, "export_reviews", output_dir)
    reviews, products = read_tables(spark, data_dir, "reviews", "products")
    enriched = salted_lookup(
        reviews, products.select("product_id", "title"), "product_id"
    ).select(*reviews.columns, "title", month_start("written_ts").alias("review_month"))
    # Materialize so that the join and the rebalance by month run only once for all formats.
    to_export = materialize(enriched.hint("rebalance", "review_month"))

    def export_and_reload(file_format: str) -> DataFrame:
        path = f"{output_dir}/reviews_{file_format}"
        write_export(to_export, path, file_format, "review_month")
        exported = read_export(spark, path, file_format, to_export.schema)
        return exported.withColumn("file_format", lit(file_format))

    exports = run_concurrently(
        spark, (partial(export_and_reload, fmt) for fmt in FILE_FORMATS)
    )
    return (
        reduce(DataFrame.unionByName, exports)
        .groupBy("file_format", "review_month")
        .agg(
            count("*").alias("n_reviews"),
            count_if(col("body").isNull()).alias("n_null_bodies"),
            count_if(col("body") == "").alias("n_empty_bodies"),
            sum_or_zero(octet_length("body")).alias("body_bytes"),
            sum_or_zero(octet_length("title")).alias("title_bytes"),
            sum_or_zero("stars").alias("star_sum"),
        )
    )
