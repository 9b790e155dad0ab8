"""Tests for Order MinHash: agreement with its definition and sensitivity to k-mer order and count."""

import random
import re
import struct
import zlib
from bisect import bisect_left
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql.functions import col, concat
from xxhash import xxh64_intdigest

from cartwright.llm.neighbours import compare_fingerprints
from cartwright.llm.order_minhash import (
    CHARACTER_TOKEN_PATTERN,
    signature_to_hex,
    signature_similarity,
    order_minhash,
    compute_signatures,
)
from tests.comparing import rows_of
from tests.llm.corpora import make_documents, prose


def compute_similarities(spark, pairs: list[tuple], **minhash_kwargs) -> list[float]:
    texts = spark.createDataFrame(pairs, "a string, b string").coalesce(1)
    signatures = texts.select(
        *(order_minhash(column, **minhash_kwargs).alias(column) for column in "ab")
    )
    return [
        value
        for (value,) in signatures.select(signature_similarity("a", "b")).collect()
    ]


def collision_probability(a: str, b: str, k: int) -> float:
    """Return the fraction of all occurrence-indexed k-mer pairs that both texts have in the same order."""

    def index_kmers(text: str) -> dict:
        occurrences, positions = Counter(), {}
        for i in range(len(text) - k + 1):
            occurrences[text[i : i + k]] += 1
            positions[text[i : i + k], occurrences[text[i : i + k]]] = i
        return positions

    a, b = index_kmers(a), index_kmers(b)
    n_concordant = sum(
        (a[x] < a[y]) == (b[x] < b[y]) for x, y in combinations(a.keys() & b.keys(), 2)
    )
    return n_concordant / len(list(combinations(a | b, 2)))


def murmur3(data: bytes, seed: int) -> int:
    """Return the 32-bit MurmurHash3 of 4-byte words, which Spark's ``hash`` chains over its arguments."""

    def rotate_left(value: int, n_bits: int) -> int:
        return (value << n_bits | value % 2**32 >> 32 - n_bits) % 2**32

    for (word,) in struct.iter_unpack("<I", data):
        seed = (
            rotate_left(seed ^ rotate_left(word * 0xCC9E2D51, 15) * 0x1B873593, 13) * 5
            + 0xE6546B64
        )
    state = (seed ^ len(data)) % 2**32
    for shift, factor in ((16, 0x85EBCA6B), (13, 0xC2B2AE35), (16, 1)):
        state = (state ^ state >> shift) * factor % 2**32
    return state


def plain_signature(text: str) -> list[int]:
    """Compute a reference signature of 64 slots, each hashing two occurrence-indexed word bigrams."""
    tokens = re.findall(r"\S{1,12}\s*|\s+", text, re.ASCII)
    kmers, ring, occurrences = [], [], Counter()
    for position in range(max(len(tokens) - 1, 1)):
        kmer = 42
        for token in tokens[position : position + 2]:
            kmer = xxh64_intdigest(token.encode(), kmer)
        seed = xxh64_intdigest(struct.pack("<Q", kmer >> 32 << 32), 42)
        ring.append(
            (
                xxh64_intdigest(struct.pack("<i", occurrences[kmer]), seed) >> 32
                ^ 2**31,
                position,
            )
        )
        kmers.append(kmer)
        occurrences[kmer] += 1
    ring.sort()

    signature = []
    for slot in range(64):
        start = bisect_left(ring, (slot * 2**26, 0))
        slot_hash = murmur3(struct.pack("<i", slot), 42)
        for position in sorted(
            position for _, position in (ring[start:] + ring[:start])[:2]
        ):
            slot_hash = murmur3(struct.pack("<Q", kmers[position]), slot_hash)
        signature.append(slot_hash - 2**32 * (slot_hash >= 2**31))
    return signature


@pytest.mark.parametrize("n_rows", [0, 1, 90])
def test_signatures_and_similarities_match_reference(spark, n_rows):
    texts = [prose(1, 3000), None, "", " a", "中😀" * 40, "ha " * 500]
    texts += map(prose, range(80), range(80))
    rows = [
        *enumerate(texts),
        (0, texts[0]),
        (0, "same id"),
        (85, "last id"),
        (None, "x"),
    ][:n_rows]
    docs = make_documents(spark, rows)
    comparisons = compare_fingerprints(
        docs, lambda text_col, next_col: concat(text_col, next_col.substr(1, 9))
    )

    rows = [(doc_id, text or "") for doc_id, text in rows if doc_id is not None]
    rows.sort(key=lambda row: (row[0], zlib.crc32(row[1].encode())))
    expected = []
    for (doc_id, text), (_, next_text) in zip(rows, rows[1:] + rows[:1]):
        signature, *other_signatures = map(
            plain_signature, (text, text + next_text[:9], next_text)
        )
        similarities = [
            sum(a == b for a, b in zip(signature, other)) / 64
            for other in other_signatures
        ]
        expected.append(
            (
                doc_id,
                text,
                text + next_text[:9],
                signature,
                other_signatures[0],
                *similarities,
            )
        )
    assert rows_of(comparisons) == sorted(expected)


def test_similarity_approximates_collision_probability(spark):
    text = "".join(random.Random(1).choices("abcdefgh", k=900))
    variants = [
        text,
        text[450:] + text[:450],
        text[:700] + "z" * 200,
        text + text,
        text[::-1],
    ]
    pairs = [(text, variant) for variant in variants]
    scores = compute_similarities(
        spark, pairs, k=5, n_slots=1024, token=CHARACTER_TOKEN_PATTERN
    )
    assert scores == pytest.approx(
        [collision_probability(*pair, 5) for pair in pairs], abs=0.07
    )


def test_similarity_decreases_as_more_words_are_edited(spark):
    words = prose(1, 2000).split()
    edited = [
        " ".join(
            "new" if n % step == 0 else word for n, word in enumerate(words, start=1)
        )
        for step in (9999, 50, 10, 4, 1)
    ]
    scores = compute_similarities(
        spark, [(edited[0], text) for text in edited], n_slots=256
    )
    assert scores == sorted(set(scores), reverse=True) and (scores[0], scores[-1]) == (
        1,
        0,
    )


def test_edge_cases_get_full_signatures_without_python_udfs_or_shuffles(spark, capsys):
    texts = [None, "", " ", "a", "a b", "b a", "中" * 100_000, "ha " * 100_000]
    signatures = compute_signatures(
        make_documents(spark, [*enumerate(texts), (3, "a"), (None, "x")])
    )
    hex_values = [
        text
        for _, text in rows_of(
            signatures.select("doc_id", signature_to_hex(col("signature")))
        )
    ]

    assert len(hex_values) == 9 and all(
        re.fullmatch("[0-9a-f]{512}", text) for text in hex_values
    )
    assert (
        hex_values[0] == hex_values[1]
        and hex_values[3] == hex_values[4]
        and len(set(hex_values)) == 7
    )
    signatures.explain()
    assert not re.search("Python|Exchange", capsys.readouterr().out)
    assert compute_signatures(make_documents(spark, [])).collect() == []
