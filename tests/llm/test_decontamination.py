"""Tests of the prefix-filtered join against a brute-force scan of every document window."""

import random
import re

import pytest

from cartwright.llm.decontamination import find_benchmark_overlap
from cartwright.llm.queries import BENCHMARK_OVERLAP_SQL, benchmark_decontamination
from tests.comparing import assert_same_rows, rows_of, run_sql
from tests.llm.corpora import make_documents, prose, positions_to_ranges

# Matches digits, lowercase ASCII letters, and all non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: str | None) -> list[str]:
    return re.findall(WORD_PATTERN, (text or "").encode().lower().decode())


def brute_force_overlap(
    texts: list, items: list[tuple], min_containment: float
) -> list[tuple]:
    def containment(item_window: list[str], doc_window: list[str]) -> float:
        offsets = range(max(1, len(item_window) - 2))
        return sum(
            item_window[i : i + 3] == doc_window[i : i + 3] for i in offsets
        ) / len(offsets)

    windows = [
        (item_id, words[start : start + 10])
        for item_id, text in items
        if (words := words_of(text))
        for start in range(max(1, len(words) - 9))
    ]
    results = []
    for doc_id, words in enumerate(map(words_of, texts)):
        hits = [
            (item_id, position)
            for item_id, window in windows
            for start in range(len(words) - len(window) + 1)
            if containment(window, words[start : start + len(window)])
            >= min_containment
            for position in range(start, start + len(window))
        ]
        item_ids = sorted({item_id for item_id, _ in hits} - {None})
        results.append(
            (
                doc_id,
                len(words),
                positions_to_ranges(position for _, position in hits),
                item_ids,
            )
        )
    return results


def collect_overlap(spark, rows: list, items: list[tuple], **options) -> list[tuple]:
    benchmark = make_documents(spark, items).withColumnRenamed("doc_id", "item_id")
    return rows_of(
        find_benchmark_overlap(make_documents(spark, rows), benchmark, **options)
    )


def test_finds_items_of_any_length_in_edge_case_rows(spark):
    item = [f"w{n}" for n in range(14)]
    items = [
        (1, " ".join(item)),
        (2, " ".join(item[2:12])),
        (3, "Éclair"),
        (4, "two words"),
    ]
    items += [items[0], (5, "?!"), (6, None), (None, "has no id at all")]
    texts = [
        ", ".join(item).upper(),
        " ".join(item[:9]),
        " ".join(["x", *item[4:], "y", *item[:10]]),
        f"{prose(1, 5000)} {' '.join(item[1:11])}",
        *[
            "éclair",
            "ÉCLAIR!",
            "two",
            "one_two\nwords",
            "It has no id at all.",
            "...",
            "",
            None,
        ],
    ]
    rows = [*enumerate(texts), (0, texts[0]), (None, texts[0])]
    assert collect_overlap(spark, rows, items) == brute_force_overlap(texts, items, 1.0)


@pytest.mark.parametrize("min_containment", [1.0, 0.7])
def test_prefix_filter_has_no_false_negatives_when_all_shingles_are_common(
    spark, min_containment
):
    rng = random.Random(3)
    texts = [" ".join(rng.choices("ab", k=rng.randrange(90))) for _ in range(40)]
    items = [(n, " ".join(rng.choices("ab", k=rng.randint(7, 13)))) for n in range(8)]
    actual = collect_overlap(
        spark, list(enumerate(texts)), items, min_containment=min_containment
    )
    assert actual == brute_force_overlap(texts, items, min_containment)


def test_word_splitting_and_lowercasing_are_ascii_only(spark):
    characters = [*map(chr, range(256)), "\u2003", "\u212a", "\U0001f600"]
    texts = [f"{character}Left{character}right{character}" for character in characters]
    items = [(1, "left right"), (2, "kleftkrightk"), (3, "éleftérighté")]
    assert collect_overlap(spark, list(enumerate(texts)), items) == brute_force_overlap(
        texts, items, 1.0
    )


def test_texts_sharing_an_id_are_aggregated_but_not_concatenated(spark):
    item = [f"w{n}" for n in range(10)]
    halves = [" ".join(item[:7] + ["x"] * 3), " ".join(["x"] * 3 + item[3:])]
    rows = [*((1, half) for half in halves), (2, " ".join(item)), (2, "clean " * 30)]
    assert collect_overlap(spark, rows, [(7, " ".join(item))]) == [
        (1, 10, [], []),
        (2, 30, [(0, 10)], [7]),
    ]


def test_empty_tables_produce_no_matches(spark):
    assert collect_overlap(spark, [(1, "word " * 200_000)], []) == [
        (1, 200_000, [], [])
    ]
    assert collect_overlap(spark, [], [(1, "word")]) == []


def test_report_matches_reference_sql(spark, small_shop):
    columns, expected = run_sql(BENCHMARK_OVERLAP_SQL, small_shop)
    report = benchmark_decontamination(spark, small_shop)
    assert report.columns == columns and any(row[-1] for row in expected)
    assert_same_rows(report.collect(), expected)
