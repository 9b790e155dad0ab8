"""Best-fit packing of documents into training sequences, with per-partition optimality bounds.

See Ding et al., "Fewer truncations improve language modeling", ICML 2024.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    col,
    collect_list,
    concat,
    count,
    count_if,
    crc32,
    floor,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from cartwright.llm.bin_packing import (
    best_fit_decreasing,
    bin_count_lower_bound,
    compute_bin_offsets,
    repack_underfilled_bins,
)
from cartwright.sources.scratch import materialize, release

PIECE_COLUMNS = ["doc_id", "piece", "start", "length", "ids_crc32"]

_PLACEMENT_SCHEMA = """
    doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long,
    partition long, partition_sequences long, partition_bound long"""

# Partitions are paired within groups of this size to avoid a global sort.
_PAIRING_GROUP_SIZE = 1024


def pack_pieces(
    pieces: DataFrame,
    capacity: int = 2048,
    partition_pieces: int = 20_000,
    max_repack_rounds: int = 3,
) -> DataFrame:
    """Assign each piece from ``tokenize_into_pieces`` a ``sequence_id`` and an ``offset`` in it.

    Pieces are hash-partitioned into groups of about ``partition_pieces``, regardless of source or
    document, and each group is packed with best-fit decreasing. A ``partition`` is optimal if
    ``partition_sequences`` equals ``partition_bound``. Partitions with an optimality gap are
    paired, and each pair's underfilled sequences are repacked together and redistributed. This
    repeats with new pairs while the sequence count drops, up to ``max_repack_rounds`` times.

    Only lengths and checksums (``ids_crc32``) are shuffled. Duplicate rows are packed once, and
    length ties are broken by id, so the result does not depend on input order or partitioning.
    """
    piece_metadata = materialize(
        pieces.withColumn("ids_crc32", crc32("ids")).select(*PIECE_COLUMNS).distinct()
    )
    n_pieces, max_length = piece_metadata.agg(count("*"), F.max("length")).first()
    if n_pieces and max_length > capacity:
        raise ValueError(
            f"a piece of {max_length} tokens does not fit a sequence of {capacity}"
        )
    n_partitions = max(1, math.ceil(n_pieces / partition_pieces))

    def pack_partition(table: pa.Table) -> pa.Table:
        table = _sort_pieces(table)
        bins = best_fit_decreasing(table["length"].to_numpy(), capacity)
        return _build_placement_table(
            table, bins, table["partition"][0].as_py(), capacity
        )

    placements = materialize(
        piece_metadata.withColumn(
            "partition", pmod(xxhash64(*PIECE_COLUMNS), n_partitions)
        )
        .groupBy("partition")
        .applyInArrow(pack_partition, _PLACEMENT_SCHEMA)
    )
    release(piece_metadata)

    prev_n_sequences = math.inf
    for seed in range(max_repack_rounds):
        partition_stats = placements.groupBy("partition").agg(
            F.max("partition_sequences").alias("n_sequences"),
            F.max(col("partition_sequences") > col("partition_bound")).alias("has_gap"),
        )
        n_with_gap, n_sequences = partition_stats.agg(
            count_if("has_gap"), F.sum("n_sequences")
        ).first()
        if n_with_gap < 2 or n_sequences == prev_n_sequences:
            break
        prev_placements = placements
        prev_n_sequences = n_sequences
        placements = materialize(
            _repack_partition_pairs(
                prev_placements, partition_stats.filter("has_gap"), capacity, seed
            )
        )
        release(prev_placements)
    return placements


def assemble_sequences(pieces: DataFrame, placements: DataFrame) -> DataFrame:
    """Return packed ``ids`` per ``sequence_id``, with its pieces' ``doc_ids`` and ``offsets``."""
    with_checksum = pieces.withColumn("ids_crc32", crc32("ids")).select(
        *PIECE_COLUMNS, "ids"
    )
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return (
        with_checksum.dropDuplicates(PIECE_COLUMNS)
        .join(placements, PIECE_COLUMNS)
        .groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )


def _repack_partition_pairs(
    placements: DataFrame, gap_partitions: DataFrame, capacity: int, seed: int
) -> DataFrame:
    """Pair the partitions that have an optimality gap and repack each pair."""
    pairing_group = floor(col("partition") / _PAIRING_GROUP_SIZE)
    pairing_window = Window.partitionBy(pairing_group).orderBy(
        xxhash64(lit(seed), "partition")
    )
    pair_id = pairing_group * _PAIRING_GROUP_SIZE + ceil(
        row_number().over(pairing_window) / 2
    )
    paired = placements.join(
        gap_partitions.select("partition", pair_id.alias("pair")), "partition", "left"
    )

    def repack_pair(table: pa.Table) -> pa.Table:
        table = _sort_pieces(table)
        partition_ids = np.unique(table["partition"].to_numpy()).tolist()
        lengths = table["length"].to_numpy()
        sequence_ids = table["sequence_id"].to_numpy()
        bins, targets = np.divmod(
            repack_underfilled_bins(lengths, sequence_ids, capacity), len(partition_ids)
        )
        return pa.concat_tables(
            _build_placement_table(
                table.filter(targets == i), bins[targets == i], partition_id, capacity
            )
            for i, partition_id in enumerate(partition_ids)
        )

    pairs = paired.filter("pair IS NOT NULL").groupBy("pair")
    unchanged = paired.filter("pair IS NULL").drop("pair")
    return pairs.applyInArrow(repack_pair, _PLACEMENT_SCHEMA).unionByName(unchanged)


def _sort_pieces(table: pa.Table) -> pa.Table:
    return table.sort_by([(column, "ascending") for column in PIECE_COLUMNS])


def _build_placement_table(
    table: pa.Table, bins: np.ndarray, partition_id: int, capacity: int
) -> pa.Table:
    """Build one partition's piece placements, with its sequence count and lower bound."""
    lengths = table["length"].to_numpy()
    return pa.table(
        {
            **{column: table[column] for column in PIECE_COLUMNS},
            "sequence_id": (partition_id << 32) + bins,
            "offset": compute_bin_offsets(lengths, bins),
            "partition": np.full_like(bins, partition_id),
            "partition_sequences": np.full_like(bins, len(np.unique(bins))),
            "partition_bound": np.full_like(
                bins, bin_count_lower_bound(lengths, capacity)
            ),
        }
    )
