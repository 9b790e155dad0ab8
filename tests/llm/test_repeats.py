"""Test the suffix index and substring deduplication against brute-force references."""

import os
import random
from collections import Counter, defaultdict

import pytest

from cartwright.llm.collection_bwt import to_arrow_uri, build_suffix_index
from cartwright.llm.repeats import find_duplicate_word_spans, deduplicate_substrings
from tests.comparing import rows_of
from tests.llm.corpora import make_documents, prose, positions_to_ranges


def brute_force_repeats(rows: list[tuple], window: int) -> list[tuple]:
    texts = [
        (doc_id, (text or "").encode()) for doc_id, text in rows if doc_id is not None
    ]
    counts = Counter(
        text[i : i + window] for _, text in texts for i in range(len(text))
    )
    results = []
    for doc_id, text in texts:
        starts = [
            i for i in range(len(text) - window + 1) if counts[text[i : i + window]] > 1
        ]
        removed = {
            i
            for start, end in positions_to_ranges(starts)
            for i in range(start, end + window - 1)
        }
        deduped = bytes(byte for i, byte in enumerate(text) if i not in removed)
        results.append((doc_id, len(text), positions_to_ranges(removed), deduped))
    return sorted(results)


def brute_force_word_repeats(rows: list[tuple], window: int) -> list[tuple]:
    texts = [
        (n, tuple((text or "").encode().lower().split()))
        for n, text in rows
        if n is not None
    ]
    counts = Counter(
        words[i : i + window] for _, words in texts for i in range(len(words))
    )
    duplicates = defaultdict(set)
    for doc_id, words in texts:
        for i in range(len(words) - window + 1):
            if counts[words[i : i + window]] > 1:
                duplicates[doc_id].update(range(i, i + window))
    return sorted(
        (doc_id, positions_to_ranges(positions))
        for doc_id, positions in duplicates.items()
    )


@pytest.mark.parametrize("block_rows", [1, 5, 1000])
def test_suffix_index_has_sorted_suffixes_and_lcp_lengths(tmp_path, block_rows):
    rng = random.Random(block_rows)
    for n_strings in [*range(7)] * 4:
        alphabet = b"ab\0\xc3"[: rng.randint(1, 4)]
        strings = [
            bytes(rng.choices(alphabet, k=rng.randrange(14))) for _ in range(n_strings)
        ]
        index = build_suffix_index(strings, str(tmp_path), block_rows)

        suffixes = sorted(
            (string[offset:], string_id, offset)
            for string_id, string in enumerate(strings)
            for offset in range(len(string) + 1)
        )
        assert list(zip(index.strings, index.offsets)) == [
            suffix[1:] for suffix in suffixes
        ]
        adjacent = zip(
            [b"", *(text for text, *_ in suffixes)], (text for text, *_ in suffixes)
        )
        assert list(index.common_prefixes) == [
            len(os.path.commonprefix(pair)) for pair in adjacent
        ]
    assert not any(tmp_path.iterdir())


def test_removes_400_byte_duplicates_and_handles_edge_cases(spark):
    passage = prose(1, 200).replace("é", "e").replace("ü", "u")
    long_text = prose(2, 40_000)
    texts = [
        *(f"{marker}{passage[:400]}{marker}" for marker in "<>"),
        *(f"{marker}{passage[500:899]}{marker}" for marker in "[]"),
        f"{prose(3, 100)}+{prose(4, 30)}-{prose(3, 100)}",
        *(f"{letter}{prose(5, 100)}{letter}" for letter in "éè"),
        *["a" * 400, "b" * 401, "xyz" * 1000, long_text, long_text[55_000:70_000]],
        *["", None, "short", "short"],
    ]
    duplicate_row = (50, prose(6, 100))
    rows = [
        *enumerate(texts),
        duplicate_row,
        duplicate_row,
        (50, prose(7, 100)),
        (None, "a" * 400),
    ]
    assert rows_of(
        deduplicate_substrings(make_documents(spark, rows))
    ) == brute_force_repeats(rows, 400)


@pytest.mark.parametrize(("window", "max_anchor_segments"), [(14, 5000), (40, 3)])
def test_finds_all_matches_with_dense_duplicates_and_skewed_anchors(
    spark, window, max_anchor_segments
):
    rng = random.Random(window)

    def make_noise() -> str:
        return "".join(rng.choices("ab", k=rng.randrange(60)))

    rows = [
        (n, f"{make_noise()}a passage that all of them share.{make_noise()}")
        for n in range(150)
    ]
    result = deduplicate_substrings(
        make_documents(spark, rows), window, max_anchor_segments
    )
    assert rows_of(result) == brute_force_repeats(rows, window)


def test_finds_duplicate_spans_over_fifty_words_regardless_of_byte_length(spark):
    fifty_one_words = prose(1, 51)
    fifty_words = prose(2, 50)
    long_text = prose(3, 40_000)
    assert len(fifty_one_words.encode()) < 400
    texts = [
        f"first {fifty_one_words} last",
        f"in other words {fifty_one_words}".replace(" ", " \n").replace("k", "K"),
        *(f"{marker} {fifty_words} {marker}" for marker in "<>"),
        *(
            f"{prose(10 + n, 30)} [{n}] {prose(4, 60)} [{n}] {prose(20 + n, 30)}"
            for n in range(8)
        ),
        *["a " * 51, "b " * 52, long_text, long_text[55_000:70_000], "", None],
    ]
    duplicate_row = (50, prose(6, 100))
    rows = [
        *enumerate(texts),
        duplicate_row,
        duplicate_row,
        (50, prose(7, 100)),
        (None, "a " * 51),
    ]
    actual = rows_of(
        find_duplicate_word_spans(make_documents(spark, rows), max_anchor_segments=4)
    )
    assert actual == brute_force_word_repeats(rows, 51)
    assert actual[:3] == [(0, [(1, 52)]), (1, [(3, 54)]), (4, [(31, 91)])]


def test_empty_input_returns_no_rows(spark):
    assert deduplicate_substrings(make_documents(spark, [])).collect() == []
    assert find_duplicate_word_spans(make_documents(spark, [])).collect() == []


def test_to_arrow_uri_translates_hadoop_s3_schemes():
    assert (
        to_arrow_uri("s3a://bucket/a:b")
        == to_arrow_uri("s3n://bucket/a:b")
        == "s3://bucket/a:b"
    )
    for location in (
        "hdfs://host:8020/scratch",
        "file:/scratch",
        "/scratch/s3a:b",
        "s3a",
    ):
        assert to_arrow_uri(location) == location
