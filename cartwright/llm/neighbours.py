"""Compare each document with the next one to calibrate fingerprint similarity on a corpus."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    crc32,
    from_json,
    get,
    lead,
    lit,
    percentile_approx,
    pmod,
    posexplode,
    when,
)

from cartwright.functions.arrays import count_below
from cartwright.llm.corpus import select_texts
from cartwright.llm.order_minhash import signature_similarity, order_minhash
from cartwright.session import shuffle_partitions

BLOCKS_PER_PARTITION = 8
MAX_BLOCKS = 32_768


def compare_fingerprints(
    docs: DataFrame, edit_fn: Callable[[Column, Column], Column]
) -> DataFrame:
    """Compare each text's Order MinHash with that of an edited version and of the next document.

    A near-duplicate threshold should fall between the two similarities, ``near_edited`` and
    ``near_next``. ``edit_fn`` builds ``edited_text`` from the current and next text. Each row also
    includes ``doc_id``, ``text``, ``signature`` and ``edited_signature``.

    Documents are ordered by id and the last wraps around to the first, so a single document is
    compared with itself. Rows with the same id are ordered by text checksum.
    """
    block_window = Window.partitionBy("block").orderBy("is_guest", "doc_id", "checksum")
    lead_columns = {
        f"next_{name}": lead(name).over(block_window) for name in ("text", "signature")
    }
    return (
        _assign_overlapping_blocks(select_texts(docs))
        .withColumns({"signature": order_minhash("text"), "checksum": crc32("text")})
        .withColumns(lead_columns)
        .filter("NOT is_guest")
        .withColumn("edited_text", edit_fn(col("text"), col("next_text")))
        .withColumn("edited_signature", order_minhash("edited_text"))
        .select(
            *("doc_id", "text", "edited_text", "signature", "edited_signature"),
            signature_similarity("signature", "edited_signature").alias("near_edited"),
            signature_similarity("signature", "next_signature").alias("near_next"),
        )
    )


def _assign_overlapping_blocks(texts: DataFrame) -> DataFrame:
    """Partition documents into overlapping blocks by id range.

    Each block also gets a copy of the next block's first document, flagged with ``is_guest``.
    """
    n_partitions = shuffle_partitions(texts.sparkSession)
    n_blocks = min(BLOCKS_PER_PARTITION * n_partitions, MAX_BLOCKS)
    percentiles = [block / n_blocks for block in range(n_blocks)]
    # Approximate percentiles are always existing ids. They only affect how work is distributed.
    min_id, boundaries = texts.agg(
        F.min("doc_id"), percentile_approx("doc_id", percentiles)
    ).first()
    start_ids = sorted({min_id, *boundaries}) if boundaries else [0]
    start_ids_col = from_json(lit(str(start_ids)), "array<long>")

    n_below = count_below(start_ids_col, col("doc_id"))
    is_block_start = get(start_ids_col, n_below).eqNullSafe(col("doc_id"))
    previous_block = pmod(n_below - 1, lit(len(start_ids)))
    blocks = when(is_block_start, array(n_below, previous_block)).otherwise(
        array(n_below - 1)
    )
    return (
        texts.select("*", posexplode(blocks).alias("is_guest", "block"))
        .withColumn("is_guest", col("is_guest").cast("boolean"))
        .repartition(n_partitions, "block")
    )
