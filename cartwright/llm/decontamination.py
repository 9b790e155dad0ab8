"""Detect benchmark text in documents with a prefix-filtered set similarity join in pure Spark SQL.

See Xiao, Wang, Lin and Yu, "Efficient similarity joins for near duplicate detection", WWW 2008.

Each window of a benchmark item is a set of word shingles with their offsets. A document span that
contains ``needed`` of a window's ``n`` shingles must contain at least one of any ``n - needed + 1``
of them. Only that prefix is joined, and it consists of the shingles that are rarest in the corpus.

The corpus is tokenized once, to count those shingles and record which documents contain them.
Only documents that contain a prefix shingle are read a second time, to verify their matches.
"""

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    asc_nulls_first,
    bit_or,
    bool_or,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    posexplode_outer,
    row_number,
    sequence,
    sort_array,
    split,
    translate,
    when,
    xxhash64,
)

from cartwright.llm.corpus import text_or_empty, select_texts
from cartwright.llm.spans import merge_spans
from cartwright.operators.joins import lookup, salted_lookup
from cartwright.operators.membership import split_by_bloom_filter
from cartwright.sources.scratch import materialize, release

# Word separators: all non-alphanumeric ASCII characters.
_SEPARATORS = "".join(char for char in map(chr, range(128)) if not char.isalnum())

# Shingles are prefiltered by a Bloom filter of at most this many rows before the shuffle.
_BLOOM_FILTER_ROWS = 2**20


def find_benchmark_overlap(
    docs: DataFrame,
    items: DataFrame,
    window_words: int = 10,
    shingle_words: int = 3,
    min_containment: float = 1.0,
) -> DataFrame:
    """Return ``n_words``, the matched word ``spans`` and the matched ``item_ids`` per ``doc_id``.

    ``items`` has ``item_id`` and ``text``. A window is ``window_words`` consecutive words of an
    item, or the whole item if it is shorter. It matches any document span of the same length with
    at least ``min_containment`` of its shingles at the same offsets; 1 requires an exact match.
    ASCII case, punctuation and whitespace are ignored.

    Texts without words match nothing. An item with a null id produces spans but is not listed.
    Duplicate rows in either table count once, and matches for different texts with the same id are
    merged. Ties in shingle frequency are broken by offset, which does not affect the result.
    """
    if not 0 < min_containment <= 1:
        raise ValueError("min_containment must be above 0 and at most 1")
    windows = materialize(_build_benchmark_windows(items, window_words))
    shingles = materialize(
        _build_window_shingles(windows, shingle_words, min_containment)
    )
    sizes = sorted(size for (size,) in shingles.select("size").distinct().collect())
    sizes = sizes or [shingle_words]

    # Also keep each document's first position, so that its word count is preserved.
    occurrences = materialize(
        _flag_candidate_shingles(
            _build_document_shingles(select_texts(docs), sizes), shingles
        )
        .filter("passes OR coalesce(position, 0) = 0")
        .select("doc_id", "n_words", "key", "passes")
    )
    prefixes = materialize(
        _select_prefix_shingles(
            shingles, occurrences.filter("passes").groupBy("key").count()
        )
    )
    doc_summary = materialize(
        _flag_candidate_shingles(occurrences, prefixes)
        .groupBy("doc_id")
        .agg(
            F.max("n_words").cast("long").alias("n_words"),
            bool_or("passes").alias("suspect"),
        )
    )
    release(shingles, occurrences)

    candidate_docs, _ = split_by_bloom_filter(
        select_texts(docs), doc_summary.filter("suspect"), "doc_id"
    )
    probes = materialize(
        _build_probe_shingles(
            _build_document_shingles(candidate_docs, sizes), prefixes, window_words
        )
    )
    matches = materialize(_verify_candidates(probes, prefixes))
    release(prefixes, probes)

    matched_items = (
        lookup(
            matches.select("doc_id", "window").distinct(), windows, "window", "inner"
        )
        .groupBy("doc_id")
        .agg(sort_array(collect_set("item_id")).alias("item_ids"))
    )
    return (
        doc_summary.drop("suspect")
        .join(merge_spans(matches, ["doc_id"]), "doc_id", "left")
        .join(matched_items, "doc_id", "left")
        .withColumns({name: coalesce(name, array()) for name in ("spans", "item_ids")})
    )


def _tokenize_words(text: Column) -> Column:
    """Split into words. One ``translate`` lowercases ASCII and blanks separators, avoiding a regex."""
    spaces = " " * len(_SEPARATORS)
    normalized = translate(
        text, string.ascii_uppercase + _SEPARATORS, string.ascii_lowercase + spaces
    )
    return array_remove(split(normalized, " "), "")


def _shingle_key(words_col: str, position_col: str, size: int) -> Column:
    """Hash the ``size`` words starting at a position, or the remaining words if there are fewer."""
    return xxhash64(
        *(get(words_col, col(position_col) + offset) for offset in range(size))
    )


def _build_benchmark_windows(items: DataFrame, window_words: int) -> DataFrame:
    """Return the distinct pairs of ``item_id`` and ``window`` (an array of words)."""
    last_start = greatest(F.size("words") - window_words + 1, lit(1))
    return (
        items.select("item_id", _tokenize_words(text_or_empty()).alias("words"))
        .withColumn("start", explode(sequence(lit(1), last_start)))
        .select("item_id", F.slice("words", "start", window_words).alias("window"))
        .filter(F.size("window") > 0)
        .distinct()
    )


def _build_window_shingles(
    windows: DataFrame, shingle_words: int, min_containment: float
) -> DataFrame:
    return (
        windows.select("window")
        .distinct()
        .withColumn("size", least(F.size("window"), lit(shingle_words)))
        .withColumn("n", F.size("window") - col("size") + 1)
        .withColumn("needed", ceil(F.round(col("n") * min_containment, 9)))
        .withColumn("offset", explode(sequence(lit(0), col("n") - 1)))
        .withColumn("key", _shingle_key("window", "offset", shingle_words))
    )


def _build_document_shingles(texts: DataFrame, sizes: list[int]) -> DataFrame:
    """Return one row per word and shingle size. Documents without words get a null position."""
    keys = [_shingle_key("words", "position", size) for size in sizes]
    return (
        texts.select("doc_id", _tokenize_words(col("text")).alias("words"))
        .select("*", posexplode_outer("words").alias("position", "word"))
        .withColumn("n_words", F.size("words"))
        .withColumn("key", explode(array(*keys)) if len(keys) > 1 else keys[0])
    )


def _flag_candidate_shingles(shingles: DataFrame, targets: DataFrame) -> DataFrame:
    """Add the Bloom filter flag ``passes``: true for all keys in ``targets`` and few false positives."""
    slot = col("key").bitwiseAND(_BLOOM_FILTER_ROWS - 1).alias("slot")
    bitmask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(key, {shift}) & 63))" for shift in (32, 40)
        )
    )
    bloom_filter = targets.groupBy(slot).agg(bit_or(bitmask).alias("filled"))
    return (
        shingles.select("*", slot)
        .join(broadcast(bloom_filter), "slot", "left")
        .withColumn("passes", col("filled").bitwiseAND(bitmask).eqNullSafe(bitmask))
    )


def _select_prefix_shingles(shingles: DataFrame, frequencies: DataFrame) -> DataFrame:
    """Select each window's rarest shingles, then drop those that occur in no document."""
    rarest_first = Window.partitionBy("window").orderBy(
        asc_nulls_first("count"), "offset"
    )
    return (
        lookup(shingles, frequencies, "key")
        .withColumn("rank", row_number().over(rarest_first))
        .filter("rank <= n - needed + 1 AND count IS NOT NULL")
        .drop("rank", "count")
    )


def _build_probe_shingles(
    shingles: DataFrame, prefixes: DataFrame, window_words: int
) -> DataFrame:
    """Return candidate prefix shingles with their context (``near``), to avoid joining the text."""
    return (
        _flag_candidate_shingles(shingles, prefixes)
        .filter("passes")
        .withColumn("first", greatest(col("position") - (window_words - 1), lit(0)))
        .withColumn("near", F.slice("words", col("first") + 1, 2 * window_words - 1))
        .select("doc_id", "n_words", "position", "key", "first", "near")
    )


def _verify_candidates(probes: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Align each window with its prefix shingle's occurrences and keep the in-bounds matches."""
    length = F.size("window")
    start = col("position") - col("offset")

    def shingle_matches(offset: Column) -> Column:
        doc_shingle = F.slice("near", start - col("first") + offset + 1, "size")
        return doc_shingle == F.slice("window", offset + 1, "size")

    overlap = F.size(F.filter(sequence(lit(0), col("n") - 1), shingle_matches))
    in_bounds = (length <= col("n_words")) & start.between(0, col("n_words") - length)
    return (
        salted_lookup(probes, prefixes, "key", "inner")
        .filter(when(in_bounds, overlap >= col("needed")))
        .select("doc_id", "window", start.alias("start"), (start + length).alias("end"))
    )
