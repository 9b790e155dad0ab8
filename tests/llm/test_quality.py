"""Tests for Kneser-Ney perplexity against a reference model, and the classifier on held-out text."""

import math
import random
from collections import Counter, defaultdict

import pytest
from xxhash import xxh64_intdigest

from cartwright.llm.corpus import read_corpus_table, read_documents
from cartwright.llm.kneser_ney import (
    VOCABULARY_SIZE,
    estimate_discounts,
    compute_perplexities,
    hash_tokens,
    train_kneser_ney,
)
from cartwright.llm.quality import (
    MIN_HELD_OUT_TEXTS,
    apply_thresholds,
    classify_quality,
)
from cartwright.llm.queries import quality_classifier
from tests.llm.corpora import collect_by_id, make_documents, prose, write_corpus


class ReferenceNgramModel:
    def __init__(self, texts: list[str], order: int):
        self.order = order
        raw_counts = Counter(gram for text in texts for gram in self.grams(text))
        grams = {gram[start:] for gram in raw_counts for start in range(len(gram))}
        counts = raw_counts + Counter(gram[1:] for gram in grams if len(gram) > 1)
        self.followers = defaultdict(Counter)
        for gram, count in counts.items():
            self.followers[gram[:-1]][gram[-1]] = count
        counts_of_counts = Counter((len(gram), count) for gram, count in counts.items())
        self.discounts = [
            [
                0,
                *estimate_discounts(
                    [counts_of_counts[n, count] for count in (1, 2, 3, 4)]
                ),
            ]
            for n in range(1, order + 1)
        ]

    def grams(self, text: str | None) -> list[tuple]:
        tokens = tuple(hash_tokens((text or "").encode()).tolist())
        return [
            tokens[max(0, end - self.order) : end] for end in range(2, len(tokens) + 1)
        ]

    def probability(self, gram: tuple) -> float:
        if not gram:
            return 1 / VOCABULARY_SIZE
        counts = self.followers[gram[:-1]]
        lower_order_prob = self.probability(gram[1:])
        if not counts:
            return lower_order_prob
        discounts = {
            word: self.discounts[len(gram) - 1][min(n, 3)] for word, n in counts.items()
        }
        discounted_count = counts[gram[-1]] - discounts.get(gram[-1], 0)
        return (
            discounted_count + sum(discounts.values()) * lower_order_prob
        ) / counts.total()


def reference_thresholds(rows: list[tuple], tolerance: float = 3.0) -> list[float]:
    """Return the threshold for each (doc_id, lang, n_tokens, perplexity, text_hash, held_out) row."""

    def compute_p95(values: dict[int, float]) -> float:
        value = sorted(values.values())[math.ceil(0.95 * len(values)) - 1]
        return 10 ** (math.ceil(1000 * math.log10(value)) / 1000)

    by_language = defaultdict(dict)
    by_band = defaultdict(dict)
    pooled = {}
    held_out = [row[1:5] for row in rows if row[5]]
    for lang, _, perplexity, text_hash in held_out:
        by_language[lang][text_hash] = pooled[text_hash] = perplexity

    def get_baseline(lang: str | None) -> float:
        return compute_p95(
            by_language[lang]
            if len(by_language[lang]) >= MIN_HELD_OUT_TEXTS
            else pooled
        )

    for lang, n_tokens, perplexity, text_hash in held_out:
        by_band[n_tokens.bit_length()][text_hash] = perplexity / get_baseline(lang)
    length_factors = {
        band: compute_p95(ratios)
        for band, ratios in by_band.items()
        if len(ratios) >= MIN_HELD_OUT_TEXTS
    }
    return [
        tolerance
        * get_baseline(lang)
        * max(length_factors.get(n_tokens.bit_length(), 1), 1)
        for _, lang, n_tokens, *_ in rows
    ]


def test_estimates_discounts_from_counts_of_counts():
    assert estimate_discounts([100, 50, 20, 10]) == pytest.approx([0.5, 1.4, 2.0])
    assert (
        estimate_discounts([3, 1, 0, 0])
        == estimate_discounts([1, 1, 50, 1])
        == [0.5, 1.0, 1.5]
    )


def test_token_hashes_ignore_ascii_case_and_whitespace_but_distinguish_adjacent_repeats():
    start, first, adjacent_repeat, other, later_repeat, end = hash_tokens(
        b" No\tno \n yes NO"
    )
    assert (
        start == end
        and first == later_repeat
        and len({start, first, adjacent_repeat, other}) == 4
    )


def test_perplexities_match_reference_for_broadcast_and_joined_ngrams(spark):
    training_texts = [prose(seed, 150) for seed in range(20)] + ["", "kaka", "kaka"]
    texts = [training_texts[0], prose(99, 200), "kaka", "never seen before", "", None]
    reference = ReferenceNgramModel(training_texts, 3)
    expected = [
        sum(math.log10(reference.probability(g)) for g in reference.grams(t))
        for t in texts
    ]

    model = train_kneser_ney(make_documents(spark, enumerate(training_texts)), 3)
    for max_hot_keys in (0, 300):
        scores = collect_by_id(
            compute_perplexities(
                make_documents(spark, enumerate(texts)), model, max_hot_keys
            )
        )
        assert [scores[n].log10_probability for n in range(6)] == pytest.approx(
            expected
        )
        assert [scores[n].n_tokens for n in range(6)] == [151, 201, 2, 4, 1, 1]


def test_rejects_low_quality_text_and_handles_edge_cases(spark):
    clean = [(n, prose(n, 100), None if n % 2 else "en") for n in range(80)]
    # Deliberately corrupted text.
    corrupted = prose(100, 100).replace(" ", "### ")
    rejected = [
        (100, corrupted, "en"),
        (101, corrupted, None),
        (102, "kaka " * 100, "en"),
        (103, corrupted, "xx"),
    ]
    accepted = [(104, prose(104, 100_000), "en"), (105, "", "en"), (106, None, "en")]
    accepted.append((107, prose(107, 100), "xx"))
    docs = make_documents(
        spark, [*clean, clean[0], *rejected, *accepted, (None, corrupted, "en")], "lang"
    )
    trusted = spark.createDataFrame(
        [(n,) for n in [*range(60), 1, None, 999]], "doc_id long"
    )

    results = collect_by_id(classify_quality(docs, trusted, max_training_docs=20))
    assert set(results) == {*range(80), *range(100, 108)}
    assert {doc_id for doc_id, row in results.items() if not row.keep} == {
        100,
        101,
        102,
        103,
    }
    assert results[100].threshold != results[101].threshold


def test_thresholds_match_reference_quantiles_and_are_inclusive(spark):
    rng = random.Random(1)
    langs = [*["en"] * 200, *["de"] * 50, "pt", "pt", None]
    rows = [
        (
            n,
            lang,
            2 ** rng.randrange(9),
            rng.lognormvariate(6 + (lang == "de"), 1),
            n,
            n % 3 > 0,
        )
        for n, lang in enumerate(langs)
    ]
    duplicates = [(n, "en", 8, 1e6, -1, True) for n in range(300, 400)]
    at_threshold = [(n, "fr", 5000, 100.0, n, True) for n in range(400, 403)]
    rows += [*duplicates, *at_threshold, (403, "fr", 5000, 100.001, 403, None)]
    schema = (
        "doc_id long, lang string, n_tokens long, perplexity double, text_hash long"
    )
    scored = spark.createDataFrame(rows, f"{schema}, held_out boolean").coalesce(1)

    results = collect_by_id(apply_thresholds(scored, quantile=0.95, tolerance=1.0))
    thresholds = reference_thresholds(rows, tolerance=1.0)
    assert [results[row[0]].threshold for row in rows] == pytest.approx(thresholds)
    assert all(
        results[row[0]].keep == (row[3] <= threshold)
        for row, threshold in zip(rows, thresholds)
    )
    assert (results[400].threshold, results[400].keep, results[403].keep) == (
        100,
        True,
        False,
    )


def test_report_matches_reference_model_and_thresholds(spark, tmp_path):
    texts = [prose(n, 5 + n) for n in range(120)]
    # Deliberately corrupted synthetic text.
    texts += [prose(n, 50).replace(" ", "### ") for n in range(3)]
    langs = [*["en", "de"] * 60, "en", "pt", None]
    hashes = [xxh64_intdigest(text.encode(), 42) for text in texts]
    reference = ReferenceNgramModel(
        [text for text, n in zip(texts[:100], hashes) if n >= 2**63], 3
    )
    rows = []
    for n, grams in enumerate(map(reference.grams, texts)):
        perplexity = math.prod(
            reference.probability(gram) ** (-1 / len(grams)) for gram in grams
        )
        rows.append(
            (
                n,
                langs[n],
                len(grams),
                perplexity,
                hashes[n],
                n < 100 and hashes[n] < 2**63,
            )
        )

    labels = [(n, 1) for n in range(100)]
    data_dir = write_corpus(
        tmp_path, documents=zip(range(123), texts, langs), labels=labels
    )
    results = collect_by_id(quality_classifier(spark, data_dir))
    for row, threshold in zip(rows, reference_thresholds(rows)):
        assert tuple(results[row[0]]) == pytest.approx(
            (*row[:4], threshold, row[0] < 120)
        )


def test_short_text_thresholds_are_calibrated_on_trusted_texts_of_similar_length(spark):
    clean = [(n, prose(n, 100 if n < 300 else 4), "en") for n in range(420)]
    # Deliberately corrupted synthetic text.
    corrupted = [(n, f"{prose(n, 2)} x### y$$$", "en") for n in range(500, 510)]
    trusted = spark.range(400).toDF("doc_id")
    results = collect_by_id(
        classify_quality(make_documents(spark, [*clean, *corrupted], "lang"), trusted)
    )
    assert not any(results[n].keep for n in range(500, 510))
    assert all(results[n].keep for n in range(400, 420))
    assert results[400].threshold > results[0].threshold


def test_predicts_held_out_labels(spark, small_shop):
    labels = read_corpus_table(spark, small_shop, "labels")
    trusted = labels.where("quality = 1 AND doc_id % 2 = 0")
    results = classify_quality(read_documents(spark, small_shop), trusted)
    held_out = results.join(labels.where("doc_id % 2 = 1"), "doc_id").toPandas()
    keep_rate = held_out.groupby("quality").keep.mean()
    assert keep_rate[1] >= 0.99 and keep_rate[0] <= 0.1


def test_empty_input_returns_no_rows(spark):
    assert (
        classify_quality(
            make_documents(spark, [], "lang"), make_documents(spark, [])
        ).collect()
        == []
    )
