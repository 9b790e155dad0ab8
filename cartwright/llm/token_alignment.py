"""Align the tokens that two tokenizers, A and B, produce for the same texts.

Alignment allows per-token scores to be transferred between models and shows which vocabulary
entries correspond. Token boundaries shared by both tokenizers split a text into *groups*. Two
tokens are *linked* if their byte ranges overlap. A *pair* packs an A id and a B id in one integer.

Tasks are vectorized over Arrow columns. Token lists are flattened alongside their parent indices,
a per-document cumulative sum gives each token's end offset, and a hash join on document and end
offset finds the shared boundaries.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    broadcast,
    col,
    inline,
    monotonically_increasing_id,
    shiftright,
    split,
    struct,
    substring_index,
    transform,
    zeroifnull,
)
from pyspark.sql.types import StructType

from cartwright.functions.columns import ColumnOrName
from cartwright.llm.corpus import select_texts
from cartwright.llm.gram_tables import MAX_HOT_KEYS, build_hot_key_predicate
from cartwright.llm.vocabularies import Vocabulary, split_space_prefixed_words
from cartwright.llm.word_arrays import (
    count_distinct_pairs,
    chunk_by_size,
    split_text_batches,
)
from cartwright.sources.scratch import materialize

ID_BITS = 20

_ALIGNED_SCHEMA = """
    doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string,
    pairs array<long>, pair_links array<int>"""
_SUPPORT_SCHEMA = (
    "n_best long, count_sum long, rare array<struct<pair: long, links: int>>"
)

# Small enough for the columns and the join's hash table to fit in the CPU cache.
_WORDS_PER_JOIN = 2**15

# Delimiters after a serialized id: same side continues, B side starts, next group, end of text.
_SEPARATORS = (",", "|", ";", "")


class _TokenBatch(NamedTuple):
    """One tokenizer's tokens for consecutive texts. Each key packs a text index and end offset."""

    ids: np.ndarray
    keys: np.ndarray
    firsts: np.ndarray


def align_tokens(
    docs_df: DataFrame, a_vocab: Vocabulary, b_vocab: Vocabulary
) -> DataFrame:
    """Return ``doc_id``, ``n_a``, ``n_b``, ``n_groups``, ``n_links`` and the alignment per row.

    ``groups`` serializes the ids in order, e.g. ``a1,a2|b1;a3|b2,b3``; see ``parse_groups``.
    ``pairs`` holds the distinct linked pairs, and ``pair_links`` the link count for each.

    Both tokenizers receive the text with a leading space. A text that is null, empty or does not
    round-trip byte for byte through both tokenizers yields zero counts and empty lists. Duplicate
    rows are preserved. No shuffle is required.
    """
    if max(len(a_vocab.token_bytes), len(b_vocab.token_bytes)) > 2**ID_BITS:
        raise ValueError(f"a vocabulary may have {2**ID_BITS} ids at most")
    return select_texts(docs_df).mapInArrow(
        partial(_align_batches, vocabularies=(a_vocab, b_vocab)), _ALIGNED_SCHEMA
    )


def parse_groups(groups: ColumnOrName = "groups") -> Column:
    """Parse serialized groups into an array of structs with ``a_ids`` and ``b_ids`` arrays."""

    def parse_group(group: Column) -> Column:
        a_ids, b_ids = (
            split(substring_index(group, "|", side), ",") for side in (1, -1)
        )
        return struct(a_ids, b_ids).cast("struct<a_ids: array<int>, b_ids: array<int>>")

    return transform(array_remove(split(groups, ";"), ""), parse_group)


def count_pairs(aligned_df: DataFrame) -> DataFrame:
    """Return ``a_id``, ``b_id``, the row count ``n`` and ``is_best`` for each linked ``pair``.

    ``is_best`` marks the most frequent pairs per A id, including ties. The counts are materialized.
    """

    def count_batch_pairs(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = pa.table({"pair": pc.list_flatten(batch["pairs"])})
            counts = pairs.group_by("pair", use_threads=False).aggregate(
                [([], "count_all")]
            )
            yield from counts.select(["pair", "count_all"]).to_batches()

    counts_df = materialize(
        aligned_df.select("pairs")
        .mapInArrow(count_batch_pairs, "pair long, count_all long")
        .groupBy("pair")
        .agg(F.sum("count_all").alias("n"))
        .withColumn("a_id", shiftright("pair", ID_BITS).cast("int"))
        .withColumn("b_id", (col("pair") % 2**ID_BITS).cast("int"))
    )
    # Safe to broadcast: at most one row per vocabulary id.
    max_counts_df = broadcast(
        counts_df.groupBy("a_id").agg(F.max("n").alias("highest"))
    )
    is_best = (col("n") == col("highest")).alias("is_best")
    return counts_df.join(max_counts_df, "a_id").select(
        "pair", "a_id", "b_id", "n", is_best
    )


def compute_link_support(
    aligned_df: DataFrame, counts_df: DataFrame, max_hot_pairs: int = MAX_HOT_KEYS
) -> DataFrame:
    """Return ``aligned_df`` with its pair columns replaced by ``n_best`` and ``count_sum``.

    ``n_best`` is the number of links whose pair is marked best in ``counts_df``, and ``count_sum``
    sums the pair counts over all links. Both are low for text with an unusual tokenization. Pairs
    missing from ``counts_df`` contribute zero.

    To avoid skew, up to ``max_hot_pairs`` of the most frequent pairs are broadcast and looked up
    map-side. Only the remaining pairs, which are too rare to overload a task, are joined.
    """
    is_hot = build_hot_key_predicate(counts_df, max_hot_pairs)
    hot_table = (
        counts_df.filter(is_hot)
        .select("pair", col("is_best").cast("long"), "n")
        .toArrow()
    )
    hot_broadcast = aligned_df.sparkSession.sparkContext.broadcast(
        hot_table.combine_chunks()
    )
    passthrough_schema = aligned_df.drop("pairs", "pair_links").schema
    schema = StructType([*passthrough_schema, *StructType.fromDDL(_SUPPORT_SCHEMA)])
    passthrough_cols = passthrough_schema.names
    output_cols = schema.names

    def look_up_hot_pairs(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        hot_pairs, *weights = hot_broadcast.value.columns
        weights = [np.append(column.to_numpy(), 0) for column in weights]
        for batch in batches:
            pairs, links = (
                pc.list_flatten(batch[name]) for name in ("pairs", "pair_links")
            )
            offsets = np.append(
                0, pc.list_value_length(batch["pairs"]).to_numpy().cumsum()
            )
            hot_idx = pc.index_in(pairs, hot_pairs).fill_null(-1).to_numpy()
            sums = [
                _segmented_sum(values[hot_idx] * links.to_numpy(), offsets)
                for values in weights
            ]
            rare_idx = np.flatnonzero(hot_idx < 0)
            rare_pairs = pa.StructArray.from_arrays(
                [pairs, links], ["pair", "links"]
            ).take(rare_idx)
            support_arrays = [
                *sums,
                _to_list_array(rare_pairs, rare_idx.searchsorted(offsets)),
            ]
            yield pa.record_batch(
                [*batch.select(passthrough_cols).columns, *support_arrays], output_cols
            )

    hot_support_df = materialize(
        aligned_df.mapInArrow(look_up_hot_pairs, schema).select(
            struct("*").alias("row"), monotonically_increasing_id().alias("number")
        )
    )
    rare_support_df = (
        hot_support_df.select("number", inline("row.rare"))
        .join(counts_df.filter(~is_hot), "pair")
        .groupBy("number")
        .agg(
            F.sum(col("links") * col("is_best").cast("long")).alias("n_best"),
            F.sum(col("links") * col("n")).alias("count_sum"),
        )
    )
    return hot_support_df.join(rare_support_df, "number", "left").select(
        *(col("row")[name].alias(name) for name in passthrough_cols),
        *(
            (col("row")[name] + zeroifnull(name)).alias(name)
            for name in rare_support_df.columns[1:]
        ),
    )


def _align_batches(
    batches: Iterable[pa.RecordBatch], vocabularies: tuple[Vocabulary, Vocabulary]
) -> Iterator[pa.RecordBatch]:
    token_lengths = [
        pc.binary_length(vocab.token_bytes).cast(pa.int64()) for vocab in vocabularies
    ]
    n_ids = max(map(len, token_lengths))
    ids, separator_idx = np.divmod(
        np.arange(n_ids * len(_SEPARATORS)), len(_SEPARATORS)
    )
    id_strings = pc.binary_join_element_wise(
        pa.array(ids).cast(pa.string()), pa.array(_SEPARATORS).take(separator_idx), ""
    )
    for chunk in split_text_batches(batches):
        words, encoded = _encode_words(chunk["text"], vocabularies)
        for start, end in chunk_by_size(
            pc.list_value_length(words).to_numpy(), _WORDS_PER_JOIN
        ):
            a, b = (
                _build_token_batch(words[start:end], *side)
                for side in zip(encoded, token_lengths)
            )
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"][start:end],
                    **_build_alignment_columns(a, b, id_strings),
                }
            )


def _encode_words(
    texts: pa.Array, vocabularies: Iterable[Vocabulary]
) -> tuple[pa.ListArray, list[pa.ListArray]]:
    """Return each text's dictionary-encoded words and each tokenizer's ids per distinct word.

    A text gets an empty word list if any of its words fails to round-trip through a tokenizer.
    """
    words = split_space_prefixed_words(texts)
    encoded = [vocab.encode(words.spellings) for vocab in vocabularies]
    is_lossy = np.zeros(len(words.spellings), bool)
    for vocab, ids in zip(vocabularies, encoded):
        tokens = _to_list_array(
            vocab.token_bytes.take(ids.values), ids.offsets.to_numpy()
        )
        decoded = pc.binary_join(tokens, pa.scalar(b""))
        is_lossy |= np.asarray(pc.not_equal(decoded, words.spellings.cast(pa.binary())))

    is_valid = _segmented_sum(is_lossy[words.codes], words.firsts) == 0
    is_valid &= pc.binary_length(texts).to_numpy() > 0
    n_words = np.diff(words.firsts)
    offsets = np.append(0, (n_words * is_valid).cumsum())
    return _to_list_array(words.codes[np.repeat(is_valid, n_words)], offsets), encoded


def _build_token_batch(
    words: pa.ListArray, encoded: pa.ListArray, token_lengths: pa.Array
) -> _TokenBatch:
    ids_per_word = encoded.take(pc.list_flatten(words))
    word_offsets = words.offsets.to_numpy()
    token_offsets = ids_per_word.offsets.to_numpy()[
        word_offsets - word_offsets[0]
    ].astype(np.int64)
    ids = pc.list_flatten(ids_per_word)
    text_idx = pc.list_parent_indices(_to_list_array(ids, token_offsets)).to_numpy()

    byte_offsets = np.append(0, pc.cumulative_sum(token_lengths.take(ids)))
    end_offsets = byte_offsets[1:] - byte_offsets[token_offsets][text_idx]
    return _TokenBatch(ids.to_numpy(), text_idx << 32 | end_offsets, token_offsets)


def _build_alignment_columns(
    a: _TokenBatch, b: _TokenBatch, id_strings: pa.Array
) -> dict[str, pa.Array | np.ndarray]:
    a_ends = pa.table({"key": a.keys, "a": np.arange(len(a.ids), dtype=np.int32)})
    b_ends = pa.table({"key": b.keys, "b": np.arange(len(b.ids), dtype=np.int32)})
    shared_ends = a_ends.join(b_ends, "key", join_type="inner", use_threads=False)
    a_last_idx = np.sort(shared_ends["a"].to_numpy())
    b_last_idx = np.sort(shared_ends["b"].to_numpy())

    # Each token end offset, shared or not, ends exactly one link.
    b_only_idx = np.delete(np.arange(len(b.ids)), b_last_idx)
    a_ids = np.concatenate(
        [a.ids, a.ids[a.keys.searchsorted(b.keys[b_only_idx])]], dtype=np.int64
    )
    b_ids = np.concatenate([b.ids[b.keys.searchsorted(a.keys)], b.ids[b_only_idx]])
    text_idx = np.concatenate([a.keys, b.keys[b_only_idx]]) >> 32
    text_idx, pairs, pair_links = count_distinct_pairs(
        text_idx, a_ids << ID_BITS | b_ids, 2 * ID_BITS
    )
    pair_offsets = text_idx.searchsorted(np.arange(len(a.firsts)))

    n_a, n_b, n_groups = map(
        np.diff, (a.firsts, b.firsts, a_last_idx.searchsorted(a.firsts))
    )
    return {
        "n_a": n_a,
        "n_b": n_b,
        "n_groups": n_groups,
        "n_links": n_a + n_b - n_groups,
        "groups": _format_groups(a, b, a_last_idx, b_last_idx, id_strings),
        "pairs": _to_list_array(pairs, pair_offsets),
        "pair_links": _to_list_array(pair_links.astype(np.int32), pair_offsets),
    }


def _format_groups(
    a: _TokenBatch,
    b: _TokenBatch,
    a_last_idx: np.ndarray,
    b_last_idx: np.ndarray,
    id_strings: pa.Array,
) -> pa.Array:
    """Serialize each text's groups, given the index of each group's last token on both sides.

    ``id_strings`` is a lookup table of every id formatted with each separator.
    """
    a_codes = a.ids * len(_SEPARATORS)
    b_codes = b.ids * len(_SEPARATORS)
    a_codes[a_last_idx] += _SEPARATORS.index("|")
    b_codes[b_last_idx] += _SEPARATORS.index(";")
    b_codes[np.unique(b.firsts)[1:] - 1] += _SEPARATORS.index("") - _SEPARATORS.index(
        ";"
    )

    a_sizes = np.diff(a_last_idx, prepend=-1)
    b_sizes = np.diff(b_last_idx, prepend=-1)
    codes = np.empty(len(a_codes) + len(b_codes), np.int32)
    codes[np.arange(len(a_codes)) + np.repeat(b_last_idx + 1 - b_sizes, a_sizes)] = (
        a_codes
    )
    codes[np.arange(len(b_codes)) + np.repeat(a_last_idx + 1, b_sizes)] = b_codes
    return pc.binary_join(
        _to_list_array(id_strings.take(codes), a.firsts + b.firsts), ""
    )


def _to_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def _segmented_sum(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.append(0, values.cumsum())[offsets])
