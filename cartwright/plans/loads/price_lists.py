"""Import uploaded CSV price lists."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit, regexp_substr, when, year

from cartwright.functions.text import ascii_upper, extract_csv_field, is_csv_record
from cartwright.operators.joins import lookup, salted_lookup
from cartwright.operators.ranking import latest_per_key
from cartwright.session import run_concurrently
from cartwright.sources.folders import append_new, job_folder
from cartwright.sources.scratch import materialize
from cartwright.sources.tables import read_tables
from cartwright.sources.versioned import VersionedTable, id_block

# CSV fields in positional order, each mapped to its data type and optional validation regex.
LINE_SCHEMA = {
    "sku": ("STRING", None),
    "price": ("DECIMAL(12,2)", r"^\d{1,10}(\.\d{1,2})?\z"),
    "stock": ("INT", r"^\d{1,9}\z"),
    "note": ("STRING", None),
}

# Ordering columns for deduplication: the latest line per product is kept.
LINE_ORDER = ["uploaded_ts", "upload_line_id"]


def validate_price_lines(price_uploads: DataFrame, products: DataFrame) -> DataFrame:
    """Parse each line into typed columns (null if invalid) and add any rejection ``reason``."""
    fields = {}
    for position, (name, (data_type, pattern)) in enumerate(LINE_SCHEMA.items()):
        text = extract_csv_field("raw_line", position)
        fields[name] = (regexp_substr(text, lit(pattern)) if pattern else text).cast(
            data_type
        )
    lines = price_uploads.withColumns(fields).withColumn("sku", ascii_upper("sku"))
    known_skus = products.select(
        ascii_upper("sku").alias("sku"), lit(True).alias("is_known")
    )

    reason = (
        when(~is_csv_record("raw_line"), "malformed")
        .when(~is_csv_record("raw_line", len(LINE_SCHEMA)), "wrong_field_count")
        .when(col("is_known").isNull(), "unknown_sku")
        .when(col("price").isNull() | (col("price") == 0), "bad_price")
        .when(col("stock").isNull(), "bad_stock")
    )
    validated = salted_lookup(lines, known_skus.distinct(), "sku").withColumn(
        "reason", reason
    )
    return validated.drop("is_known")


def import_price_lists(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert uploaded price lists into ``prices`` and return every product's price and stock.

    The latest upload takes precedence regardless of import order, so it is safe to import old or
    duplicate files. Valid lines are stored in ``accepted``. Rejected lines go to ``quarantine``
    with their file name and reason; a line with an unknown SKU is removed from there if it is
    reimported once the product exists. Products with no accepted line use their list price.
    """
    output_dir = job_folder(spark, "import_price_lists", output_dir)
    price_uploads, products = read_tables(spark, data_dir, "price_uploads", "products")
    lines = materialize(validate_price_lines(price_uploads, products))
    catalogue = products.select(
        "product_id", ascii_upper("sku").alias("sku"), "list_price"
    )

    validated = lines.select(*price_uploads.columns, "reason")
    valid = lines.filter(col("reason").isNull()).select(
        "sku", "price", "stock", *LINE_ORDER
    )
    with_year = valid.withColumn("upload_year", year("uploaded_ts"))
    updates = lookup(
        catalogue.drop("list_price"),
        latest_per_key(valid, ["sku"], LINE_ORDER),
        "sku",
        "inner",
    ).drop("sku")
    prices = VersionedTable(
        spark, f"{output_dir}/prices", updates.schema, id_block("product_id")
    )
    if prices.exists:
        updates = updates.join(
            prices.read(), ["product_id", "upload_line_id"], "left_anti"
        )
    accepted, *_ = run_concurrently(
        spark,
        [
            lambda: append_new(
                with_year, f"{output_dir}/accepted", ["upload_line_id"], "upload_year"
            ),
            lambda: _update_quarantine(validated, f"{output_dir}/quarantine"),
            lambda: prices.upsert(
                updates, lambda df: latest_per_key(df, ["product_id"], LINE_ORDER)
            ),
        ],
    )

    line_counts = accepted.groupBy("sku").agg(count("*").alias("n_lines"))
    return (
        lookup(catalogue, line_counts, "sku")
        .join(prices.read(), "product_id", "left")
        .withColumn("price", coalesce("price", "list_price"))
        .fillna(0, "n_lines")
        .select("product_id", "price", "stock", "upload_line_id", "n_lines")
    )


def _update_quarantine(validated: DataFrame, path: str) -> None:
    """Quarantine newly rejected lines and remove entries whose ``reason`` no longer applies."""
    quarantine = VersionedTable(
        validated.sparkSession, path, validated.schema, col("reason")
    )
    keys = ["upload_line_id", "reason"]
    existing = quarantine.read()
    to_write = validated.filter(col("reason").isNotNull()).join(
        existing, keys, "left_anti"
    )
    stale = existing.join(validated, "upload_line_id", "left_semi").join(
        validated, keys, "left_anti"
    )
    partitions = quarantine.parts_of(stale)
    if partitions:
        to_write = to_write.unionByName(
            quarantine.read(partitions).join(stale, keys, "left_anti")
        )
    if partitions or not quarantine.exists or not to_write.isEmpty():
        quarantine.commit(to_write, partitions)
