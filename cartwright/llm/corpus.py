"""Corpus table readers and the document projection shared by all operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8

from cartwright.functions.columns import ColumnOrName
from cartwright.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "labels": "doc_id BIGINT, quality INT, toxic INT",
    "benchmark": "item_id BIGINT, text STRING",
    "conversations": "conv_id BIGINT, turn BIGINT, role STRING, text STRING",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the corpus tables with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all documents, repartitioning if there are too few input files to keep the cores busy."""
    docs = read_corpus_table(spark, data_dir, "documents")
    parallelism = spark.sparkContext.defaultParallelism
    return (
        docs
        if 2 * len(docs.inputFiles()) > parallelism
        else docs.repartition(parallelism, "doc_id")
    )


def read_trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``doc_id`` of every document labelled as good quality."""
    return (
        read_corpus_table(spark, data_dir, "labels")
        .filter("quality = 1")
        .select("doc_id")
    )


def text_or_empty(text: ColumnOrName = "text") -> Column:
    """Replace invalid UTF-8 bytes with replacement characters, and null with an empty string."""
    return coalesce(make_valid_utf8(text), lit(""))


def select_texts(docs: DataFrame, *extra_cols: ColumnOrName) -> DataFrame:
    """``doc_id`` and ``text``, neither of them null, and any other columns asked for."""
    return docs.filter(col("doc_id").isNotNull()).select(
        col("doc_id").cast("long").alias("doc_id"),
        text_or_empty().alias("text"),
        *extra_cols
    )


def select_text_bytes(docs: DataFrame) -> DataFrame:
    """Apply ``select_texts`` and cast ``text`` to UTF-8 bytes."""
    return select_texts(docs).withColumn("text", col("text").cast("binary"))
