"""Exact substring deduplication across a corpus, using sharded suffix arrays.

A window of ``min_bytes`` is a duplicate if its suffix shares a prefix of that length with an
adjacent suffix array entry. A single array over the whole corpus would run as one task and need
one pass per byte of the longest text. Instead, texts are split into short, overlapping segments
whose windows all have the same anchor (minimizer): the minimum hash of their substrings of a
fixed, shorter length. Identical windows have identical anchors, so they end up in the same
shard's suffix array regardless of their origin.

Segments are pruned first, without losing matches. Those with a unique anchor cannot match and are
dropped. Identical segments, detected by a 128-bit digest, are marked as duplicates in full and
indexed once. If an anchor still has too many segments, they are split again using longer
substrings. Within a shard, anchors are dictionary-encoded as short ids, which avoids most passes.

Word-level duplicates are found the same way, after encoding each word as a fixed-length code.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    ceil,
    coalesce,
    col,
    count,
    crc32,
    floor,
    inline,
    lit,
    octet_length,
    struct,
    substring,
    zip_with,
)

from cartwright.llm.anchors import SEGMENT_SCHEMA, AnchorExtractor
from cartwright.llm.collection_bwt import build_suffix_index
from cartwright.llm.corpus import select_text_bytes
from cartwright.llm.gram_tables import word_keys
from cartwright.llm.spans import merge_spans
from cartwright.operators.joins import salted_lookup
from cartwright.session import shuffle_partitions
from cartwright.sources.files import as_uri
from cartwright.sources.scratch import materialize, release, scratch_folder

SEGMENTS_PER_SHARD = 8000
MAX_ANCHOR_SEGMENTS = 5000

_MAX_SLACK = 100

# Word codes are two bytes. Each stays below the values unused by UTF-8, which the index reserves.
_CODE_BYTES = 2
_CODE_VALUES = 0xF5

# The checksum distinguishes different texts that have the same id.
_TEXT_KEYS = ["doc_id", "checksum"]
_RANGE_COLUMNS = [*_TEXT_KEYS, "start", "end"]
_VARIANT_KEYS = ["anchor", "digest_high", "digest_low"]


def deduplicate_substrings(
    docs: DataFrame,
    min_bytes: int = 400,
    max_anchor_segments: int = MAX_ANCHOR_SEGMENTS,
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` that occurs more than once in the corpus.

    Returns ``doc_id``, ``n_bytes``, the removed byte ``spans`` and the ``kept`` bytes for each row.

    A byte is removed if it is in a window of ``min_bytes`` that also occurs at another position,
    in any document including its own, overlapping or not. All occurrences are removed, so no
    tie-breaking is needed, and duplicate rows count as duplicates too. Shorter texts are left
    unchanged. ``kept`` is binary because a span may end inside a multi-byte character.

    Each suffix array holds fewer than ``SEGMENTS_PER_SHARD + max_anchor_segments`` segments. Its
    files are written to the shared scratch folder, which PyArrow must be able to open on the
    executors.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be at least 1")
    texts = select_text_bytes(docs).withColumn("checksum", crc32("text"))
    anchors = AnchorExtractor(min_bytes, min(min_bytes // 4, _MAX_SLACK))
    return (
        texts.join(
            _find_duplicate_spans(texts, anchors, max_anchor_segments),
            _TEXT_KEYS,
            "left",
        )
        .withColumn("spans", coalesce("spans", array()))
        .select(
            "doc_id",
            octet_length("text").cast("long").alias("n_bytes"),
            "spans",
            _remove_spans(col("text"), col("spans")).alias("kept"),
        )
    )


def find_duplicate_word_spans(
    docs: DataFrame, min_words: int = 51, max_anchor_segments: int = MAX_ANCHOR_SEGMENTS
) -> DataFrame:
    """Return duplicate passages as zero-based word ``spans`` for each ``doc_id`` that has any.

    A word is included if it is in a window of ``min_words`` that also occurs at another position.
    Words are split on ASCII whitespace, and spacing and ASCII case are ignored, so this also finds
    passages that were rewrapped or whose words are too short to fill a byte window. Duplicate rows
    count as duplicates, and spans from different texts with the same id are merged.

    There are no false negatives, but word codes collide with a probability of about 1 in 60,000,
    which may extend a passage by a word.
    """
    if min_words < 10:
        raise ValueError(
            "min_words must be at least 10, or codes would repeat by chance"
        )
    encoded_texts = materialize(
        select_text_bytes(docs)
        .mapInArrow(_encode_words, "doc_id long, text binary")
        .withColumn("checksum", crc32("text"))
    )
    window_bytes = _CODE_BYTES * min_words
    anchors = AnchorExtractor(window_bytes, min(window_bytes // 2, _MAX_SLACK))
    byte_spans = _find_duplicate_spans(encoded_texts, anchors, max_anchor_segments)
    release(encoded_texts)
    word_spans = byte_spans.select("doc_id", inline("spans")).withColumns(
        {
            "start": ceil(col("start") / _CODE_BYTES),
            "end": floor(col("end") / _CODE_BYTES),
        }
    )
    return merge_spans(
        word_spans.filter(col("end") - col("start") >= min_words), ["doc_id"]
    )


def _encode_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        key_halves = (
            word_keys(text.as_py())[:-1].view(np.uint32) for text in batch["text"]
        )
        codes = [
            (halves % _CODE_VALUES).astype(np.uint8).tobytes() for halves in key_halves
        ]
        yield batch.set_column(1, "text", pa.array(codes, pa.binary()))


def _find_duplicate_spans(
    texts: DataFrame, anchors: AnchorExtractor, max_anchor_segments: int
) -> DataFrame:
    """Return the materialized ``spans`` covered by duplicate windows for each text that has any."""
    passages = texts.withColumn("base", lit(0).cast("long"))
    range_dfs = []
    segment_dfs = []
    while not range_dfs or not passages.isEmpty():
        ranges, segment_texts = _search_passages(passages, anchors, max_anchor_segments)
        range_dfs.append(ranges)
        segment_dfs.append(segment_texts)
        passages = segment_texts.filter("crowded").drop("anchor", "crowded")
        anchors = AnchorExtractor(anchors.window, anchors.slack // 10)
    spans = materialize(merge_spans(reduce(DataFrame.union, range_dfs), _TEXT_KEYS))
    release(*range_dfs, *segment_dfs)
    return spans


def _search_passages(
    passages: DataFrame, anchors: AnchorExtractor, max_anchor_segments: int
) -> tuple[DataFrame, DataFrame]:
    """Return the duplicate ranges found with these anchors, and the segments that share an anchor.

    A passage is a substring starting at byte offset ``base``, so segments are also passages.
    Segments of a skewed anchor, which has too many for one shard, are flagged as ``crowded`` and
    deferred to the next round. None are flagged when slack is zero. Both results are materialized.
    """
    spark = passages.sparkSession
    segments = materialize(passages.mapInArrow(anchors.cut, SEGMENT_SCHEMA))
    shared_anchors = segments.groupBy("anchor").count().filter("count > 1")
    candidates = materialize(salted_lookup(segments, shared_anchors, "anchor", "semi"))
    release(segments)

    variants = materialize(
        candidates.groupBy(*_VARIANT_KEYS).agg(
            (count("*") > 1).alias("has_copies"),
            F.min(struct(*_RANGE_COLUMNS, "base")).alias("first"),
        )
    )
    multi_variant_anchors = variants.groupBy("anchor").count().filter("count > 1")
    is_skewed = (col("count") > max_anchor_segments) & lit(anchors.slack > 0)
    representatives = salted_lookup(
        variants, multi_variant_anchors, "anchor", "inner"
    ).select("first.*", "anchor", is_skewed.alias("crowded"))
    content = _slice_bytes(
        col("text"), col("start") - col("base"), col("end") - col("base")
    )
    segment_texts = materialize(
        representatives.join(passages, [*_TEXT_KEYS, "base"])
        .select(
            *_TEXT_KEYS,
            col("start").alias("base"),
            content.alias("text"),
            "anchor",
            "crowded",
        )
        .distinct()
    )

    folder = as_uri(spark, scratch_folder(spark, "suffixes"))
    index_partition = partial(_index_shards, anchors=anchors, folder=folder)
    matched_ranges = (
        segment_texts.filter("NOT crowded")
        .repartition(shuffle_partitions(spark), "anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(
            index_partition, ", ".join(f"{column} long" for column in _RANGE_COLUMNS)
        )
    )
    duplicate_segments = salted_lookup(
        candidates, variants.filter("has_copies"), _VARIANT_KEYS, "semi"
    )
    ranges = materialize(
        matched_ranges.union(duplicate_segments.select(*_RANGE_COLUMNS))
    )
    release(candidates, variants)
    return ranges, segment_texts


def _index_shards(
    batches: Iterable[pa.RecordBatch], anchors: AnchorExtractor, folder: str
) -> Iterator[pa.RecordBatch]:
    """Group segments into shards and yield each shard's duplicate ranges.

    The input must be sorted by anchor. An anchor's segments are never split across shards.
    """
    segments = (segment for batch in batches for segment in batch.to_pylist())
    shard = []
    for _, anchor_segments in groupby(segments, itemgetter("anchor")):
        shard.extend(anchor_segments)
        if len(shard) >= SEGMENTS_PER_SHARD:
            yield _find_duplicate_ranges(shard, anchors, folder)
            shard = []
    if shard:
        yield _find_duplicate_ranges(shard, anchors, folder)


def _find_duplicate_ranges(
    shard: list[dict], anchors: AnchorExtractor, folder: str
) -> pa.RecordBatch:
    """Find suffixes that share a full window with an adjacent suffix array entry.

    Consecutive matching positions are merged and returned as byte ranges of the source texts.
    """
    strings, window_bytes = anchors.abridge([segment["text"] for segment in shard])
    index = build_suffix_index(strings, folder)
    matches_previous = index.common_prefixes >= window_bytes
    matched_rows = np.flatnonzero(matches_previous | np.roll(matches_previous, -1))
    positions = np.sort(
        (index.strings[matched_rows] << 32) + index.offsets[matched_rows]
    )
    run_starts = positions[~np.isin(positions - 1, positions)]
    run_ends = positions[~np.isin(positions + 1, positions)]
    segment_ids, offsets = np.divmod(run_starts, 2**32)
    doc_ids, checksums, bases = np.array(
        [itemgetter(*_TEXT_KEYS, "base")(row) for row in shard]
    ).T
    starts = bases[segment_ids] + offsets
    ends = starts + (run_ends - run_starts) + anchors.window
    return pa.record_batch(
        [doc_ids[segment_ids], checksums[segment_ids], starts, ends], _RANGE_COLUMNS
    )


def _slice_bytes(text: Column, start: Column, end: Column) -> Column:
    return substring(text, (start + 1).cast("int"), (end - start).cast("int"))


def _remove_spans(text: Column, spans: Column) -> Column:
    """Remove the byte ``spans`` from ``text``. The spans must be sorted."""
    starts = array_prepend(spans["end"], lit(0).cast("long"))
    ends = array_append(spans["start"], octet_length(text).cast("long"))
    parts = zip_with(
        starts, ends, lambda start, end: _slice_bytes(text, start, end).cast("string")
    )
    return array_join(parts, "").cast("binary")
