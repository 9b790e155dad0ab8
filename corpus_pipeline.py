"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output, and the data folder. All but the last
return rows of their input with the same schema, regardless of how any extra columns are named.
Null text is treated as an empty string, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, octet_length, size, struct

from cartwright.functions.columns import sum_or_zero
from cartwright.llm.corpus import read_corpus_table, read_documents, read_trusted_ids
from cartwright.llm.decontamination import find_benchmark_overlap
from cartwright.llm.packing import assemble_sequences, pack_pieces
from cartwright.llm.quality import classify_quality
from cartwright.llm.secret_scan import redact_secrets
from cartwright.llm.simhash import find_near_duplicate_groups
from cartwright.llm.tokens import ID_TYPE, tokenize_into_pieces
from cartwright.operators.checks import DataQualityError
from cartwright.operators.membership import split_by_bloom_filter, without_ids
from cartwright.operators.ranking import top_k
from cartwright.session import build_session
from cartwright.sources.files import list_names
from cartwright.sources.scratch import materialize, own_intermediates, release


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents classified as similar to the trusted set. Rows with a null id are dropped."""
    predictions = classify_quality(docs, read_trusted_ids(spark, sf_dir))
    return _drop_rejected(docs, predictions.filter("NOT keep"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate group: the one with the lowest id.

    Ties on id are broken by text in ascending order. Rows with a null id are dropped.
    """
    duplicate_ids = materialize(
        find_near_duplicate_groups(docs, shingle_words=3, max_distance=2)
        .groupBy("doc_id")
        .agg(
            expr("bool_or(doc_id = component_id) AS stays"), count("*").alias("n_rows")
        )
        .filter("NOT stays OR n_rows > 1")
    )
    candidates, unaffected = split_by_bloom_filter(
        _drop_null_ids(docs), duplicate_ids, "doc_id"
    )
    rows = candidates.select("doc_id", struct("*").alias("row"))
    retained = rows.join(duplicate_ids.filter("NOT stays"), "doc_id", "anti")
    return unaffected.union(
        top_k(retained, ["doc_id"], ["row.text"], 1, "rank").select("row.*")
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a 10-word window with a benchmark item or have a null id."""
    items = read_corpus_table(spark, sf_dir, "benchmark")
    overlap = find_benchmark_overlap(docs, items, window_words=10)
    return _drop_rejected(docs, overlap.filter(size("spans") > 0))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder and update ``n_chars``. No rows are dropped."""
    return redact_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document piece to a 2048-token sequence. Duplicate rows are packed once."""
    return pack_pieces(tokenize_into_pieces(docs))


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("secret_scan", mask_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the stages on ``documents``, each reading the previous stage's Parquet output.

    Return the placement of each piece. To also write the training data, pass a new or empty
    ``output_dir``. It receives the cleaned ``documents``, the ``placements``, and the
    ``sequences`` of token ids that ``assemble_sequences`` builds from them.
    """
    if output_dir and list_names(spark, output_dir):
        raise FileExistsError(f"{output_dir} is not empty")
    *cleaning_stages, (_, pack) = STAGES
    docs = read_documents(spark, sf_dir)
    for stage_index, (_, stage) in enumerate(cleaning_stages):
        previous = docs
        docs = materialize(stage(spark, docs, sf_dir))
        if stage_index:
            release(previous)
    placements = materialize(pack(spark, docs, sf_dir))
    if output_dir:
        _write_outputs(docs, placements, output_dir)
    release(docs)
    return placements


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training sequences."
    )
    parser.add_argument(
        "--input", required=True, help="folder that holds the corpus tables"
    )
    parser.add_argument(
        "--output", required=True, help="new or empty folder for the results"
    )
    args = parser.parse_args()
    with build_session("cartwright corpus pipeline") as spark, own_intermediates(spark):
        run(spark, args.input, args.output)


def _drop_null_ids(docs: DataFrame) -> DataFrame:
    return docs.filter(col("doc_id").isNotNull())


def _drop_rejected(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Drop documents with a rejected or null id.

    Most documents are retained, so only candidates for rejection are shuffled.
    """
    return without_ids(
        _drop_null_ids(docs), materialize(rejected.select("doc_id")), "doc_id"
    )


def _write_outputs(docs: DataFrame, placements: DataFrame, output_dir: str) -> None:
    """Write the three output tables, and fail if the stored and placed token counts differ."""
    docs.write.parquet(f"{output_dir}/documents")
    placements.write.parquet(f"{output_dir}/placements")
    assemble_sequences(tokenize_into_pieces(docs), placements).write.parquet(
        f"{output_dir}/sequences"
    )

    sequences = docs.sparkSession.read.parquet(f"{output_dir}/sequences")
    n_stored = (
        sequences.agg(sum_or_zero(octet_length("ids"))).first()[0] // ID_TYPE.itemsize
    )
    n_placed = placements.agg(sum_or_zero("length")).first()[0]
    if n_stored != n_placed:
        raise DataQualityError(
            f"{n_placed} tokens were placed, but {n_stored} are stored"
        )


if __name__ == "__main__":
    main()
