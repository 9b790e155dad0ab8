"""The input tables and their declared schemas.

A data directory stores each table as ``<name>.parquet``, either a single file or a directory.
All timestamps are UTC and stored as ``TIMESTAMP_NTZ``.
"""

from pyspark.sql import DataFrame, SparkSession

from cartwright.sources import files

SCHEMAS = {
    "app_log": """
        event_id BIGINT, user_id BIGINT, device_id BIGINT, event_name STRING,
        event_ts TIMESTAMP_NTZ, received_ts TIMESTAMP_NTZ, product_id BIGINT, order_id BIGINT,
        url STRING, context STRUCT<platform: STRING, app_version: STRING>, load_ms INT,
        props STRING""",
    "shoppers": """
        user_id BIGINT, signed_up_ts TIMESTAMP_NTZ, email STRING, city STRING, tier STRING,
        birth_year INT, channel STRING, referrer_id BIGINT""",
    "shopper_feed": """
        change_id BIGINT, user_id BIGINT, op STRING, changed_ts TIMESTAMP_NTZ,
        received_ts TIMESTAMP_NTZ, email STRING, city STRING, tier STRING""",
    "order_feed": """
        order_id BIGINT, revision INT, user_id BIGINT, status STRING, total DECIMAL(12,2),
        ordered_ts TIMESTAMP_NTZ, updated_ts TIMESTAMP_NTZ, received_ts TIMESTAMP_NTZ""",
    "order_lines": """
        line_id BIGINT, order_id BIGINT, product_id BIGINT, quantity INT,
        unit_price DECIMAL(12,2)""",
    "payment_inbox": """
        message_id BIGINT, order_id BIGINT, received_ts TIMESTAMP_NTZ, payload STRING""",
    "products": """
        product_id BIGINT, sku STRING, title STRING, category_id BIGINT,
        list_price DECIMAL(12,2), tags ARRAY<STRING>""",
    "categories": "category_id BIGINT, parent_id BIGINT, category_name STRING",
    "price_uploads": """
        upload_line_id BIGINT, file_name STRING, uploaded_ts TIMESTAMP_NTZ, raw_line STRING""",
    "ad_spend": """
        campaign_id BIGINT, spend_date DATE, reported_ts TIMESTAMP_NTZ, channel STRING,
        spend DECIMAL(12,2), impressions BIGINT""",
    "exposures": """
        exposure_id BIGINT, experiment STRING, arm STRING, user_id BIGINT,
        exposed_ts TIMESTAMP_NTZ""",
    "reviews": """
        review_id BIGINT, product_id BIGINT, user_id BIGINT, written_ts TIMESTAMP_NTZ, stars INT,
        body STRING""",
    "region": "r_regionkey INT, r_name STRING",
    "nation": "n_nationkey INT, n_name STRING, n_regionkey INT",
    "customer": """
        c_custkey BIGINT, c_name STRING, c_nationkey INT, c_acctbal DOUBLE, c_mktsegment STRING""",
    "supplier": "s_suppkey BIGINT, s_name STRING, s_nationkey INT, s_acctbal DOUBLE",
    "part": """
        p_partkey BIGINT, p_name STRING, p_brand STRING, p_type STRING, p_size INT,
        p_retailprice DOUBLE""",
    "orders": """
        o_orderkey BIGINT, o_custkey BIGINT, o_orderstatus STRING, o_totalprice DOUBLE,
        o_orderdate TIMESTAMP_NTZ, o_orderpriority STRING""",
    "lineitem": """
        l_orderkey BIGINT, l_partkey BIGINT, l_suppkey BIGINT, l_linenumber INT,
        l_quantity DOUBLE, l_extendedprice DOUBLE, l_discount DOUBLE, l_tax DOUBLE,
        l_returnflag STRING, l_linestatus STRING, l_shipdate TIMESTAMP_NTZ""",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{data_dir}/{name}.parquet"


def table_bytes(spark: SparkSession, data_dir: str, name: str) -> int:
    """Return the total size of a table's files in bytes."""
    return files.size_in_bytes(spark, table_path(data_dir, name))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema; a type mismatch fails the read."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several input tables in the given order."""
    return [read_table(spark, data_dir, name) for name in names]
