"""Test SimHash fingerprints, block joins and connected components against brute force."""

import random
import re
from itertools import combinations, pairwise

import pytest
from xxhash import xxh64_intdigest

from cartwright.llm.link_groups import find_connected_components
from cartwright.llm.simhash import find_near_duplicate_pairs, find_near_duplicate_groups
from tests.comparing import rows_of
from tests.llm.corpora import make_documents, prose


def to_signed_int64(bits: int) -> int:
    return (bits + 2**63) % 2**64 - 2**63


def hamming_distance(a: int, b: int) -> int:
    return ((a ^ b) % 2**64).bit_count()


def reference_simhash(text: str | None) -> int:
    words = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    votes = [sum(value >> bit & 1 for value in hashes) for bit in range(64)]
    return to_signed_int64(
        sum(1 << bit for bit in range(64) if 2 * votes[bit] > len(hashes))
    )


@pytest.mark.parametrize("max_distance", [0, 2])
def test_block_joins_find_all_near_duplicate_pairs_with_skewed_buckets(
    spark, max_distance
):
    rng = random.Random(4)

    def flip_bits(centre: int, bits: range, n_flips: int) -> int:
        return to_signed_int64(
            centre ^ sum(1 << bit for bit in rng.sample(bits, n_flips))
        )

    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(30))]
    values = {
        flip_bits(centre, range(64), n % 4) for centre in centres for n in range(12)
    }
    values |= {
        flip_bits(centres[2], range(3, 64, 6), rng.randrange(7)) for _ in range(250)
    }
    fingerprints = spark.createDataFrame(
        list(zip(values, values)), "id long, fingerprint long"
    )
    expected = [
        pair
        for pair in combinations(sorted(values), 2)
        if hamming_distance(*pair) <= max_distance
    ]
    assert (
        rows_of(find_near_duplicate_pairs(fingerprints, max_distance).distinct())
        == expected
    )


def test_connected_components_merge_across_batches(spark):
    chain = range(300)
    star = range(1_000, 1_200)
    ring = [-3, -2, -1]
    edges = [*pairwise(chain), *((1_100, leaf) for leaf in star), *pairwise(ring * 2)]
    components = find_connected_components(
        spark.createDataFrame(edges, "a long, b long"), links_per_batch=120
    )
    assert rows_of(components) == [
        (n, nodes[0]) for nodes in (ring, chain, star) for n in nodes
    ]


def test_groups_near_duplicates_transitively_and_handles_edge_cases(spark):
    words = prose(1, 400).split()
    texts = [" ".join(words[offset:]) for offset in range(40)] + [prose(2, 50)] * 200
    texts += [
        prose(3, 70_000),
        "A\tb",
        "a  B",
        "É",
        "é",
        "a b c d",
        "a\xa0b",
        " \n",
        "",
        None,
    ]
    fingerprints = [reference_simhash(text) for text in texts]
    groups = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if (
            groups[a] != groups[b]
            and hamming_distance(fingerprints[a], fingerprints[b]) <= 2
        ):
            low, high = sorted([groups[a], groups[b]])
            groups = [low if group == high else group for group in groups]
    assert any(
        hamming_distance(fingerprints[n], fingerprints[root]) > 2
        for n, root in enumerate(groups)
    )

    docs = make_documents(spark, [(0, texts[0]), *enumerate(texts), (None, "")])
    expected = list(zip(range(len(texts)), fingerprints, groups))
    assert rows_of(find_near_duplicate_groups(docs)) == [expected[0], *expected]


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(make_documents(spark, [])).collect() == []
