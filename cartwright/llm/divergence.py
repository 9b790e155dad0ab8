"""Measure the L1 distance between the term distributions of sources in the same language.

See Gustavson, "Two fast algorithms for sparse matrices: multiplication and permuted
transposition", 1978.

Each source has a smoothed relative frequency (share) for every term in its language. Terms absent
from a source all have the same baseline share, so only the others are stored, as postings. The
distance between two sources is first computed as if they had no terms in common, then corrected for
the terms they both use. To do so, each source's postings are looked up in an inverted index and
scatter-added into an accumulator with one slot per peer. Terms are sharded by hash, so no task
holds a whole source, and pairs of postings are never materialized as rows.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    ceil,
    col,
    count,
    count_distinct,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    stack,
    xxhash64,
    zeroifnull,
)

from cartwright.llm.corpus import text_or_empty
from cartwright.llm.word_arrays import (
    split_words,
    count_distinct_pairs,
    concat_text_bytes,
    split_text_batches,
)
from cartwright.operators.joins import lookup, salted_lookup
from cartwright.operators.ranking import top_k
from cartwright.session import shuffle_partitions
from cartwright.sources.scratch import materialize, release

# Shares are fixed-point integers with this scale factor, so that every sum is exact.
SHARE_SCALE = 10**9
MAX_SHARD_POSTINGS = 2**20

_GROUP_KEYS = ["lang", "source"]


@dataclass(frozen=True)
class SourceProfiles:
    """The term shares of all sources, as two materialized tables.

    ``groups`` has each ``lang`` and ``source`` with its ``baseline``. ``postings`` has each
    vocabulary ``term`` a group uses, with its count ``n``, its ``share`` in the group and its
    ``lang_share``. Both have ``n_shards``, the number of shards the language's terms are split into.
    """

    groups: DataFrame
    postings: DataFrame


def profile_sources(
    docs: DataFrame, min_documents: int = 30, smoothing: int = 5
) -> SourceProfiles:
    """Compute term shares per source. ``docs`` needs ``text``, ``lang`` and ``source``, but no id.

    A term is a run of lowercased ASCII letters and non-ASCII characters. A language's vocabulary is
    the V terms that appear in at least ``min_documents`` of its rows. Given N occurrences of
    vocabulary terms in total, a term that occurs n times has the share
    1 + floor(``SHARE_SCALE`` * (n + ``smoothing``) / (N + ``smoothing`` * V)).

    Nulls in the three columns are treated as empty strings, and duplicate rows count each time.
    A source with no vocabulary terms still forms a group.
    """
    if smoothing < 1:
        raise ValueError("smoothing must be at least 1")

    def compute_share(n: Column, total_col: str) -> Column:
        numerator = (n + smoothing).cast("decimal(20,0)") * SHARE_SCALE
        denominator = greatest(col(total_col) + smoothing * col("n_terms"), lit(1))
        return 1 + call_function("div", numerator, denominator)

    texts = docs.select(
        *(
            text_or_empty(col(name).cast("string")).alias(name)
            for name in (*_GROUP_KEYS, "text")
        )
    )
    term_window = Window.partitionBy("lang", "term")
    counts = materialize(
        texts.mapInArrow(
            _count_terms, "lang string, source string, term string, n long, rows long"
        )
        .groupBy(*_GROUP_KEYS, "term")
        .agg(F.sum("n").alias("n"), F.sum("rows").alias("rows"))
        .withColumns(
            {
                "lang_n": F.sum("n").over(term_window),
                "rows": F.sum("rows").over(term_window),
            }
        )
        .filter(col("rows") >= min_documents)
        .drop("rows")
    )

    totals = materialize(
        texts.select(*_GROUP_KEYS)
        .unionByName(counts.select(*_GROUP_KEYS, "n"), allowMissingColumns=True)
        .groupBy(*_GROUP_KEYS)
        .agg(zeroifnull(F.sum("n")).alias("total"), count("n").alias("n_postings"))
    )
    vocab_sizes = counts.groupBy("lang").agg(count_distinct("term").alias("n_terms"))
    n_shards = _choose_shard_count(
        F.sum("n_postings"), count("*"), shuffle_partitions(docs.sparkSession)
    )
    lang_stats = (
        totals.groupBy("lang")
        .agg(F.sum("total").alias("lang_total"), n_shards.alias("n_shards"))
        .join(vocab_sizes, "lang", "left")
        .fillna(0, "n_terms")
    )
    groups = materialize(lookup(totals, lang_stats, "lang"))
    postings = materialize(
        salted_lookup(counts, groups, _GROUP_KEYS, "inner").select(
            *_GROUP_KEYS,
            "term",
            "n",
            compute_share(col("n"), "total").alias("share"),
            compute_share(col("lang_n"), "lang_total").alias("lang_share"),
            "n_shards",
        )
    )
    release(counts)
    baseline = compute_share(lit(0), "total").alias("baseline")
    return SourceProfiles(groups.select(*_GROUP_KEYS, baseline, "n_shards"), postings)


def compute_source_distances(profiles: SourceProfiles) -> DataFrame:
    """Return the ``distance`` from each ``source`` to every other source (``peer``) in its ``lang``.

    This is the L1 distance between their shares over the vocabulary: 0 for identical distributions
    or an empty vocabulary, and close to twice ``SHARE_SCALE`` with no terms in common. ``rank``
    orders a source's peers by descending distance, with ties broken by name.
    """
    baseline_rows = profiles.groups.select(
        *_GROUP_KEYS,
        col("baseline").alias("share"),
        explode(sequence(lit(0), col("n_shards") - 1)).alias("shard"),
    )
    shard = pmod(xxhash64("term"), "n_shards").alias("shard")
    symmetric_pairs = stack(lit(2), "a", "b", "b", "a").alias("source", "peer")
    farthest_first = Window.partitionBy(*_GROUP_KEYS).orderBy(desc("distance"), "peer")
    return (
        profiles.postings.select(*_GROUP_KEYS, "term", "share", shard)
        .unionByName(baseline_rows, allowMissingColumns=True)
        .groupBy("lang", "shard")
        .applyInArrow(
            _compute_partial_distances,
            "lang string, source string, peer string, part long",
        )
        .groupBy("lang", least("source", "peer").alias("a"), greatest("source", "peer"))
        .agg(F.sum("part"))
        .toDF("lang", "a", "b", "distance")
        .select("lang", symmetric_pairs, "distance")
        .withColumn("rank", row_number().over(farthest_first))
    )


def rank_distinctive_terms(profiles: SourceProfiles, n_terms: int = 50) -> DataFrame:
    """Return the most overrepresented terms per ``lang`` and ``source``, with a 1-based ``rank``.

    The ``excess`` of a ``term`` is its share in the source minus its share in the language. Only
    terms that occur in the source and have a positive excess are returned, with ties broken by byte
    order.
    """
    excess = (col("share") - col("lang_share")).alias("excess")
    overrepresented = profiles.postings.select(*_GROUP_KEYS, "term", excess).filter(
        "excess > 0"
    )
    return top_k(
        overrepresented, _GROUP_KEYS, [desc("excess"), "term"], n_terms, "rank"
    )


def _choose_shard_count(
    n_postings: Column, n_sources: Column, n_partitions: int
) -> Column:
    """Use enough shards for each to fit in a task, and more while each emits fewer rows than it reads."""
    useful_parallelism = least(ceil(n_postings / n_sources**2), lit(n_partitions))
    return greatest(ceil(n_postings / MAX_SHARD_POSTINGS), useful_parallelism, lit(1))


def _count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the term frequency and document frequency per chunk, group and term."""
    for chunk in split_text_batches(batches):
        data, offsets = concat_text_bytes(pc.ascii_lower(chunk["text"]))
        words = split_words(data, offsets, (data - ord("a") < 26) | (data >= 0x80))
        rows, terms, counts = count_distinct_pairs(words.owners, words.codes)

        # Identify each group by the index of its first row.
        group_codes = np.stack(
            [chunk[name].dictionary_encode().indices for name in _GROUP_KEYS]
        )
        _, first_rows, groups = np.unique(
            group_codes, axis=1, return_index=True, return_inverse=True
        )
        sums = (
            pa.table({"key": first_rows[groups][rows] << 32 | terms, "n": counts})
            .group_by("key", use_threads=False)
            .aggregate([("n", "sum"), ("n", "count")])
        )
        sums = sums.take(sums["key"].to_numpy().argsort())
        rows, terms = np.divmod(sums["key"].to_numpy(), 2**32)
        group_cols = {name: chunk[name].take(rows) for name in _GROUP_KEYS}
        term_cols = {
            "term": words.spellings.take(terms),
            "n": sums["n_sum"],
            "rows": sums["n_count"],
        }
        yield from pa.table(group_cols | term_cols).to_batches(2**16)


def _compute_partial_distances(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield a ``part`` per source and peer. A pair's two parts sum to its distance in this shard.

    A shard holds the postings for a subset of terms, plus a null-term baseline row per source.
    """
    shard = pa.Table.from_batches(list(batches))
    baseline_rows = shard.filter(shard["term"].is_null())
    postings = shard.drop_null()
    sources = baseline_rows["source"].combine_chunks()
    baselines = baseline_rows["share"].to_numpy()
    source_indices = pc.index_in(postings["source"], sources).to_numpy()
    terms = postings["term"].combine_chunks().dictionary_encode()

    # Build the inverted index. Within a term, a source's posting precedes those of its later peers.
    term_order = np.lexsort((source_indices, terms.indices))
    source_indices = source_indices[term_order]
    shares = postings["share"].to_numpy()[term_order]
    term_indices = terms.indices.to_numpy()[term_order]
    n_following = term_indices.searchsorted(term_indices, "right") - np.arange(
        1, len(term_indices) + 1
    )

    row_ends = np.bincount(source_indices, minlength=len(sources)).cumsum()
    for source, row in enumerate(
        np.split(np.lexsort((shares, source_indices)), row_ends[:-1])
    ):
        source_baseline = baselines[source]
        baseline_diffs = np.abs(baselines - baselines[source])
        accumulator = (
            _sum_absolute_differences(shares[row], baselines)
            - len(row) * baseline_diffs
        )
        accumulator[source:] += len(terms.dictionary) * baseline_diffs[source:]

        lengths = n_following[row]
        peer_postings = np.repeat(
            row + 1 - (lengths.cumsum() - lengths), lengths
        ) + np.arange(lengths.sum())
        source_shares = np.repeat(shares[row], lengths)
        peer_shares = shares[peer_postings]
        peers = source_indices[peer_postings]
        disjoint_estimate = (
            np.abs(source_shares - baselines[peers])
            + np.abs(source_baseline - peer_shares)
            - baseline_diffs[peers]
        )
        np.add.at(
            accumulator, peers, np.abs(source_shares - peer_shares) - disjoint_estimate
        )

        other_sources = np.delete(np.arange(len(sources)), source)
        pairs = baseline_rows.select(_GROUP_KEYS).take(
            np.full_like(other_sources, source)
        )
        pairs = pairs.append_column("peer", sources.take(other_sources))
        yield from pairs.append_column(
            "part", pa.array(accumulator[other_sources])
        ).to_batches()


def _sum_absolute_differences(
    sorted_values: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Sum each target's absolute differences from ``sorted_values``, which must be ascending."""
    prefix_sums = np.append(0, sorted_values.cumsum())
    n_below = sorted_values.searchsorted(targets)
    return (
        prefix_sums[-1]
        - 2 * prefix_sums[n_below]
        + targets * (2 * n_below - len(sorted_values))
    )
