"""Near-duplicate detection using SimHash fingerprints and pigeonhole blocking.

See Manku, Jain and Das Sarma, "Detecting near-duplicates for web crawling", WWW 2007.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, coalesce, col, explode, lit
from xxhash import xxh64_intdigest

from cartwright.llm.corpus import select_text_bytes
from cartwright.llm.link_groups import find_connected_components
from cartwright.operators.joins import lookup, salted_lookup
from cartwright.sources.scratch import materialize

HASH_SEED = 42
MAX_BUCKET_SIZE = 32

_ALL_BITS = -1
_HASHES_PER_STEP = 2**16
_PAIRS_PER_BATCH = 2**16
_BUCKET_KEYS = ["free", "fixed"]


def simhash(text: bytes, shingle_words: int = 3) -> int:
    """Compute a signed 64-bit fingerprint by bitwise majority vote over the shingle hashes.

    Words are split on ASCII whitespace and ASCII-lowercased. Text shorter than a shingle counts as
    one shingle, text without words has fingerprint zero, and tied bits are left unset.
    """
    words = text.lower().split()
    shifted_words = [
        islice(words, shift, None) for shift in range(min(shingle_words, len(words)))
    ]
    hashes = map(
        xxh64_intdigest, map(b" ".join, zip(*shifted_words)), repeat(HASH_SEED)
    )
    hash_bytes = np.fromiter(hashes, np.uint64).view(np.uint8).reshape(-1, 8)
    votes = np.zeros(64, np.int64)
    for offset in range(0, len(hash_bytes), _HASHES_PER_STEP):
        bits = np.unpackbits(hash_bytes[offset : offset + _HASHES_PER_STEP])
        votes += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * votes > len(hash_bytes)).view(np.int64)[0])


def fingerprint_documents(docs_df: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return ``doc_id`` and the SimHash ``fingerprint`` for each row."""

    def fingerprint_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fingerprints = [
                simhash(text.as_py(), shingle_words) for text in batch["text"]
            ]
            yield batch.set_column(1, "fingerprint", pa.array(fingerprints, pa.int64()))

    return select_text_bytes(docs_df).mapInArrow(
        fingerprint_batches, "doc_id long, fingerprint long"
    )


def find_near_duplicate_pairs(
    fingerprints_df: DataFrame, max_distance: int = 2, n_blocks: int = 6
) -> DataFrame:
    """Return all id pairs ``a`` < ``b`` with fingerprints within Hamming distance ``max_distance``.

    ``fingerprints_df`` must contain distinct ``fingerprint`` values, each with an ``id``. A
    matching pair differs in at most ``max_distance`` of the ``n_blocks`` blocks. For each
    combination of that many free blocks, fingerprints are self-joined on the remaining blocks and
    filtered by distance. A pair may be returned more than once.

    Buckets larger than ``MAX_BUCKET_SIZE`` bypass the join: their free bits are recursively split
    into blocks until the buckets are small, without losing any pairs. Bucket size is bounded by
    the number of values the free bits can take, about four million by default.
    """
    if not 0 <= max_distance < n_blocks:
        raise ValueError("max_distance must be at least 0 and less than n_blocks")
    masks = lit(_build_block_masks(_ALL_BITS, n_blocks, max_distance)).cast(
        "array<long>"
    )
    bucketed_df = fingerprints_df.withColumn("free", explode(masks)).withColumn(
        "fixed", col("fingerprint").bitwiseAND(bitwise_not("free"))
    )
    candidate_buckets_df = (
        bucketed_df.groupBy(*_BUCKET_KEYS).count().filter("count > 1")
    )
    members_df = materialize(
        lookup(bucketed_df, candidate_buckets_df, _BUCKET_KEYS, "inner")
    )

    def search_oversized_bucket(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        bucket = pa.Table.from_batches(batches).sort_by("id")
        members = list(zip(bucket["id"].to_pylist(), bucket["fingerprint"].to_pylist()))
        pairs = _iter_bucket_pairs(
            members, bucket["free"][0].as_py(), [], n_blocks, max_distance
        )
        while chunk := list(islice(pairs, _PAIRS_PER_BATCH)):
            yield pa.record_batch(list(np.array(chunk).T), ["a", "b"])

    is_oversized = col("count") > MAX_BUCKET_SIZE
    oversized_buckets = members_df.filter(is_oversized).groupBy(*_BUCKET_KEYS)
    small_buckets_df = members_df.filter(~is_oversized).select(
        *_BUCKET_KEYS, "id", "fingerprint"
    )
    left_df, right_df = (
        small_buckets_df.toDF(*_BUCKET_KEYS, side, f"{side}_bits") for side in "ab"
    )
    return (
        left_df.join(right_df, _BUCKET_KEYS)
        .filter(f"a < b AND bit_count(a_bits ^ b_bits) <= {max_distance}")
        .select("a", "b")
        .union(
            oversized_buckets.applyInArrow(search_oversized_bucket, "a long, b long")
        )
    )


def find_near_duplicate_groups(
    docs_df: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and the near-duplicate ``component_id`` for each row.

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits, and
    ``component_id`` is the smallest id in the connected component. Texts without words all have
    fingerprint zero, so they share a component. Duplicate rows are preserved. Fingerprints are
    deduplicated before the pair search.
    """
    fingerprints_df = materialize(fingerprint_documents(docs_df, shingle_words))
    distinct_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(F.min("doc_id").alias("id"))
    )
    components_df = find_connected_components(
        find_near_duplicate_pairs(distinct_df, max_distance, max_distance + 4)
    )
    groups_df = distinct_df.join(components_df, "id", "left").select(
        "fingerprint", coalesce("smallest", "id").alias("component_id")
    )
    return salted_lookup(fingerprints_df, groups_df, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def _build_block_masks(mask: int, n_blocks: int, n_free: int) -> list[int]:
    """Split a mask into blocks and return a signed mask per combination of ``n_free`` blocks."""
    bits = [
        bit for bit in [*(1 << shift for shift in range(63)), -(1 << 63)] if mask & bit
    ]
    blocks = [sum(bits[offset::n_blocks]) for offset in range(min(n_blocks, len(bits)))]
    return [
        sum(free_blocks)
        for free_blocks in combinations(blocks, min(n_free, len(blocks)))
    ]


def _iter_bucket_pairs(
    members: list[tuple[int, int]],
    free_mask: int,
    searched_masks: list[int],
    n_blocks: int,
    max_distance: int,
) -> Iterator[tuple[int, int]]:
    """Yield a bucket's near-duplicate pairs, except those differing only within a searched mask."""
    if (
        len(members) <= MAX_BUCKET_SIZE
        or (free_mask % 2**64).bit_count() <= max_distance
    ):
        for (a, a_bits), (b, b_bits) in combinations(members, 2):
            diff_bits = (a_bits ^ b_bits) % 2**64
            if diff_bits.bit_count() <= max_distance and all(
                diff_bits & ~m for m in searched_masks
            ):
                yield a, b
        return
    masks = _build_block_masks(free_mask, n_blocks, max_distance)
    for i, mask in enumerate(masks):
        buckets = defaultdict(list)
        previous_masks = searched_masks + masks[:i]
        for member in members:
            buckets[member[1] & ~mask].append(member)
        for bucket in buckets.values():
            yield from _iter_bucket_pairs(
                bucket, mask, previous_masks, n_blocks, max_distance
            )
