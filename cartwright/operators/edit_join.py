"""An exact similarity self-join of texts within an edit distance of two.

Each text is split into even chunks, and an edit can affect only one of them. An edit pattern masks
the chunks that may be edited. For each pattern, the rest of the shorter text forms a blocking key,
which is matched against the longer text at every offset the edits allow. Texts become candidates
only if three quarters of their content matches, and the number of keys per text is independent of
its length. See Li, Deng, Wang and Feng, "Pass-Join: a partition-based method for similarity joins",
2011.

A text's keys are much larger than the text, and most are unique to it. Each key covers one whole
segment (about a third of the text), so texts are first partitioned by segment. Equal keys are then
generated in the same task, which drops the unshared ones before any key is shuffled.

Texts that share a hot key are not paired directly. They differ only in their masked chunks, so
those are joined recursively, as texts of a quarter of the length.
"""

import json
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    col,
    concat,
    count,
    explode,
    floor,
    from_json,
    get,
    greatest,
    least,
    levenshtein,
    lit,
    posexplode,
    substring,
    when,
    xxhash64,
)

from cartwright.operators.joins import lookup
from cartwright.operators.skew import hot_keys
from cartwright.session import shuffle_partitions
from cartwright.sources.scratch import materialize

MAX_EDITS = 2
N_CHUNKS = 8
MAX_TEXTS_PER_KEY = 16

# Adjacent masked chunks act as one, which also covers two edits in the same chunk. Non-adjacent
# chunks have one edit each; (-1, 1) is omitted because it is (1, -1) with the texts swapped.
_ADJACENT_LENGTH_DELTAS = [(0, 0), (0, 1), (0, 2)]
_NON_ADJACENT_LENGTH_DELTAS = [(0, 0), (0, 1), (1, 0), (1, 1), (1, -1)]

# Indexed by number of edits: the two masked chunks, and each one's length delta in the longer text.
# A single edit uses the empty chunk past the end as its second chunk.
_EDIT_PATTERNS = [
    [],
    [[chunk, N_CHUNKS, delta, 0] for chunk in range(N_CHUNKS) for delta in (0, 1)],
    [
        [first, second, *deltas]
        for first, second in combinations(range(N_CHUNKS), 2)
        for deltas in (
            _ADJACENT_LENGTH_DELTAS
            if second == first + 1
            else _NON_ADJACENT_LENGTH_DELTAS
        )
    ],
]

# Any two masked chunks leave one of these segments intact. Only the middle one has several offsets.
_OUTER_SEGMENT_CHUNKS = round(N_CHUNKS / 3)
_SEGMENTS = [
    range(_OUTER_SEGMENT_CHUNKS),
    range(N_CHUNKS - _OUTER_SEGMENT_CHUNKS, N_CHUNKS),
    range(_OUTER_SEGMENT_CHUNKS, N_CHUNKS - _OUTER_SEGMENT_CHUNKS),
]


def find_similar_pairs(texts: DataFrame, chars_per_edit: int = 1) -> DataFrame:
    """Return each pair of ids ``a`` < ``b`` with similar texts, and their edit ``distance``.

    ``texts`` is a materialized table of distinct ``text`` values, each with a unique ``id``.
    Similar means at most two edits, and at most one per ``chars_per_edit`` of the longer text, all
    measured in code points.
    """
    pairs = candidate_pairs(texts, chars_per_edit).distinct()
    for side in ("a", "b"):
        pairs = lookup(
            pairs, texts.select("id", "text").toDF(side, f"text_{side}"), side
        )
    max_distance = _allowed_edits(
        greatest(F.length("text_a"), F.length("text_b")), chars_per_edit
    )
    return (
        pairs.withColumn("distance", levenshtein("text_a", "text_b", MAX_EDITS))
        .filter(col("distance").between(0, max_distance))
        .select("a", "b", "distance")
    )


def candidate_pairs(texts: DataFrame, chars_per_edit: int) -> DataFrame:
    """Return all similar pairs and some false positives, once per matching blocking key."""
    own_edits, *longer_edits = (
        _allowed_edits(F.length("text") + delta, chars_per_edit)
        for delta in range(MAX_EDITS + 1)
    )
    # With more edits than its own length allows, a text can only be the shorter of a pair.
    pending = (
        texts.select("id", "text", lit(0).alias("key"), lit(True).alias("is_entry"))
        .withColumn("edits", explode(array_distinct(array(own_edits, *longer_edits))))
        .withColumn("is_probe", col("edits") == own_edits)
        .withColumn("growth", when(~col("is_probe"), 0))
    )

    candidate_dfs = []
    while True:
        keyed = _shared_blocking_keys(pending)
        probes = keyed.filter("is_probe")
        entries = keyed.filter("is_entry")
        splittable_counts = (
            entries.filter(F.length("text") > col("edits")).groupBy("key").count()
        )
        oversized_keys = materialize(
            splittable_counts.filter(col("count") > MAX_TEXTS_PER_KEY).select("key")
        )
        if oversized_keys.isEmpty():
            return reduce(DataFrame.union, candidate_dfs, _meetings(probes, entries))
        candidate_dfs.append(
            _meetings(probes, lookup(entries, oversized_keys, "key", "anti"))
        )
        # Empty chunks yield the same row at several offsets; deduplicate so they do not multiply.
        pending = materialize(lookup(keyed, oversized_keys, "key", "semi").distinct())


def _allowed_edits(length: Column, chars_per_edit: int) -> Column:
    return least(floor(length / chars_per_edit).cast("int"), lit(MAX_EDITS))


def _meetings(probes: DataFrame, entries: DataFrame) -> DataFrame:
    # Spark estimates both sides' sizes from the materialized texts, though each text has dozens of
    # keys. Without the hint it would collect all those keys on the driver to broadcast them.
    entry_keys = entries.select("key", col("id").alias("other")).hint("merge")
    return (
        probes.select("key", "id")
        .join(entry_keys, "key")
        .filter(col("id") != col("other"))
        .select(least("id", "other").alias("a"), greatest("id", "other").alias("b"))
    )


def _shared_blocking_keys(texts: DataFrame) -> DataFrame:
    """Apply ``_with_blocking_keys`` and drop the keys that occur only once or have no entry row.

    Texts with a segment too common for one task are not partitioned by it, and keep all its keys.
    """
    routed = _with_routing_keys(texts)
    is_hot = hot_keys(routed, ["route"])
    non_skewed = routed if is_hot is None else routed.filter(~is_hot)
    # Without an explicit count, Spark would coalesce partitions by their size before key expansion.
    keyed = _with_blocking_keys(
        non_skewed.repartition(2 * shuffle_partitions(texts.sparkSession), "route")
    )
    key_window = Window.partitionBy("key", "route")
    is_shared = (count("*").over(key_window) > 1) & bool_or("is_entry").over(key_window)
    shared = keyed.withColumn("is_shared", is_shared).filter("is_shared")
    materialized = materialize(shared.drop("route", "is_shared"))
    return (
        materialized
        if is_hot is None
        else materialized.union(
            _with_blocking_keys(routed.filter(is_hot)).drop("route")
        )
    )


def _edit_patterns_by_segment() -> dict[tuple[int, ...], list[list[int]]]:
    """Group edit patterns by edit count, length delta, and an intact segment's bounds and offset."""
    grouped = {}
    for edits, patterns in enumerate(_EDIT_PATTERNS):
        for pattern in patterns:
            first, second, first_delta, second_delta = pattern
            segment = next(
                chunks for chunks in _SEGMENTS if not {first, second} & set(chunks)
            )
            offset = first_delta * (first < segment.start) + second_delta * (
                second < segment.start
            )
            segment_spec = (
                edits,
                first_delta + second_delta,
                segment.start,
                segment.stop,
                offset,
            )
            grouped.setdefault(segment_spec, []).append(pattern)
    return grouped


def _with_routing_keys(texts: DataFrame) -> DataFrame:
    """Explode each text by segment, adding its index as ``third`` and its hash as ``route``.

    ``growth`` is how much longer a text is than its matches, or null if not yet determined.
    """
    segment_specs = from_json(
        lit(json.dumps(list(_edit_patterns_by_segment()))), "array<array<int>>"
    )
    edits, delta, start, end, offset = (col("cut")[n] for n in range(5))
    shorter_length = F.length("text") - delta
    segment_text = _text_slice(
        _chunk_boundary(shorter_length, start) + offset,
        _chunk_boundary(shorter_length, end) + offset,
    )
    return (
        texts.select("*", posexplode(segment_specs).alias("third", "cut"))
        .filter(col("edits") == edits)
        .filter(col("growth").isNull() | (col("growth") == delta))
        .withColumns(
            {
                "growth": delta,
                "route": F.hash("key", shorter_length, start, segment_text),
            }
        )
        .drop("cut")
    )


def _with_blocking_keys(routed: DataFrame) -> DataFrame:
    """Explode by edit pattern, with the masked chunks as ``text`` and the rest hashed into ``key``.

    The shorter text of a pair is always split at its own chunk boundaries; ``is_entry`` marks such
    rows.
    """
    patterns_json = json.dumps(list(_edit_patterns_by_segment().values()))
    patterns = from_json(lit(patterns_json), "array<array<array<int>>>")
    first, second, first_delta, second_delta = (col("choice")[n] for n in range(4))
    delta = col("growth")
    shorter_length = col("length") - delta
    start_1 = _chunk_boundary(shorter_length, first)
    end_1 = _chunk_boundary(shorter_length, first + 1) + first_delta
    start_2 = _chunk_boundary(shorter_length, second) + first_delta
    end_2 = _chunk_boundary(shorter_length, second + 1) + delta
    unmasked_parts = (
        _text_slice(0, start_1),
        _text_slice(end_1, start_2),
        _text_slice(end_2, col("length")),
    )
    return (
        routed.withColumn("length", F.length("text"))
        .withColumn("choice", explode(get(patterns, "third")))
        .filter((shorter_length >= 0) & (start_2 <= end_2))
        .select(
            "id",
            "edits",
            "growth",
            "route",
            "is_probe",
            (col("is_entry") & (first_delta == 0) & (second_delta == 0)).alias(
                "is_entry"
            ),
            concat(_text_slice(start_1, end_1), _text_slice(start_2, end_2)).alias(
                "text"
            ),
            xxhash64("key", shorter_length, first, second, *unmasked_parts).alias(
                "key"
            ),
        )
    )


def _chunk_boundary(length: Column, chunk: Column) -> Column:
    return least(floor(length / N_CHUNKS * chunk).cast("int"), length)


def _text_slice(start: Column | int, end: Column) -> Column:
    return substring("text", start + 1, end - start)
