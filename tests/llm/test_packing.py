"""Tests for tokenizer parity, bin-packing bounds and sequence-packing round trips."""

import json
import random
from functools import cache
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from cartwright.llm.bin_packing import best_fit_decreasing, bin_count_lower_bound
from cartwright.llm.packing import assemble_sequences, pack_pieces
from cartwright.llm.tokens import (
    ID_TYPE,
    TokenEncoder,
    default_tokenizer_path,
    tokenize_into_pieces,
)
from cartwright.sources.scratch import materialize
from tests.llm.corpora import make_documents, prose


@pytest.fixture(scope="module")
def definition():
    return Path(default_tokenizer_path()).read_text(encoding="utf-8")


@cache
def fewest_bins(lengths: tuple, capacity: int, room: int = 0) -> int:
    def count_bins_starting_with(i: int) -> int:
        remaining = lengths[:i] + lengths[i + 1 :]
        needs_new_bin = lengths[i] > room
        return needs_new_bin + fewest_bins(
            remaining, capacity, (capacity if needs_new_bin else room) - lengths[i]
        )

    return min(map(count_bins_starting_with, range(len(lengths))), default=0)


def assert_contiguous(placements, capacity: int) -> None:
    for _, group in placements.sort_values("offset").groupby("sequence_id"):
        assert list(group.offset) == list(group.length.cumsum() - group.length)
        assert group.length.sum() <= capacity


@pytest.mark.parametrize("normalizer", [None, {"type": "Lowercase"}])
def test_encoder_ids_match_tokenizer(definition, normalizer):
    definition = json.dumps(json.loads(definition) | {"normalizer": normalizer})
    whitespace = [chr(code) for code in range(0x3001) if chr(code).isspace()]
    fragments = [
        *whitespace,
        *"    \n\n\0.!'7é😀中",
        chr(0x180E),
        "'s",
        "'ll",
        "The",
        "<|endoftext|>",
    ]
    rng = random.Random(1)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(5000)]
    texts += [
        prose(1, 2000),
        "a" * 50_000,
        " " * 50_000 + "x",
        "".join(map(chr, range(0xD800))),
    ]

    encoded = map(TokenEncoder(definition).encode, texts)
    expected = Tokenizer.from_str(definition).encode_batch(
        texts, add_special_tokens=False
    )
    assert [ids.tolist() for ids in encoded] == [encoding.ids for encoding in expected]


def test_optimal_bin_count_is_between_lower_bound_and_best_fit():
    rng = random.Random(2)
    for _ in range(300):
        capacity = rng.randint(1, 30)
        lengths = np.array(
            [rng.randint(1, capacity) for _ in range(rng.randrange(9))], int
        )
        loads = np.bincount(best_fit_decreasing(lengths, capacity), lengths)
        optimum = fewest_bins(tuple(sorted(lengths.tolist())), capacity)
        assert (
            lengths.sum() / capacity
            <= bin_count_lower_bound(lengths, capacity)
            <= optimum
            <= len(loads)
        )
        assert loads.max(initial=0) <= capacity


@pytest.mark.parametrize(
    ("lengths", "bound"), [([51] * 10, 10), ([34] * 10, 5), ([70] * 4 + [35] * 4, 6)]
)
def test_dual_feasible_functions_tighten_volume_bound(lengths, bound):
    assert bin_count_lower_bound(np.array(lengths), 100) == bound


def test_best_fit_picks_tightest_bin_rather_than_first():
    assert best_fit_decreasing(np.array([1, 4, 5, 7]), 10).tolist() == [1, 1, 1, 0]


def test_documents_round_trip_through_packed_sequences(spark, definition):
    texts = [prose(n, n) for n in range(40)] + [
        prose(1, 20_000),
        " a" * 63,
        " a" * 127,
        "",
        None,
    ]
    docs = make_documents(spark, [*enumerate(texts), (3, texts[3]), (None, "x")])
    pieces = materialize(tokenize_into_pieces(docs, capacity=64))
    placements = pack_pieces(pieces, capacity=64, partition_pieces=400)
    sequences = {
        row[0]: row[1] for row in assemble_sequences(pieces, placements).collect()
    }

    placements = placements.toPandas().sort_values("piece")
    assert_contiguous(placements, 64)
    expected = Tokenizer.from_str(definition).encode_batch(
        [text or "" for text in texts]
    )
    for (_, group), encoding in zip(
        placements.groupby("doc_id"), expected, strict=True
    ):
        ids = [
            np.frombuffer(sequences[piece.sequence_id], ID_TYPE)[piece.offset :][
                : piece.length
            ]
            for piece in group.itertuples()
        ]
        assert np.concatenate(ids).tolist() == [*encoding.ids, 0]
        assert list(group.start) == list(group.length.cumsum() - group.length)
        assert (group.length.iloc[1:] == 64).all()


def test_exchanging_pieces_between_partitions_reduces_sequence_count(spark):
    piece_exprs = [
        "id AS doc_id",
        "0 AS piece",
        "0L AS start",
        "20L + pmod(hash(id), 45) AS length",
    ]
    pieces = spark.range(1500).selectExpr(*piece_exprs, "X'' AS ids")
    baseline, exchanged = (
        pack_pieces(pieces, 100, 60, rounds).toPandas() for rounds in (0, 2)
    )

    assert_contiguous(exchanged, 100)
    assert sorted(exchanged.doc_id) == list(range(1500))
    assert exchanged.sequence_id.nunique() < baseline.sequence_id.nunique()
    for _, group in exchanged.groupby("partition"):
        assert set(group.partition_sequences) == {group.sequence_id.nunique()}
        assert set(group.partition_bound) == {
            bin_count_lower_bound(group.length.to_numpy(), 100)
        }


def test_empty_input_returns_no_pieces(spark):
    assert pack_pieces(tokenize_into_pieces(make_documents(spark, []))).collect() == []
