"""Test toxic passage detection against a reference model, and scores against held-out labels.

The insults are nonsense words, made up for the tests.
"""

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from cartwright.llm.corpus import read_corpus_table
from cartwright.llm.log_odds import (
    PRIOR_PSEUDOCOUNT,
    STANDARD_ERRORS,
    STEM_CHARS,
    tokenize_letter_runs,
)
from cartwright.llm.queries import toxicity_scores
from cartwright.llm.scoring_segments import find_maximal_segments
from cartwright.llm.toxicity import WORD_PENALTY, score_toxicity, train_toxicity
from cartwright.llm.word_arrays import concat_text_bytes
from tests.comparing import rows_of
from tests.llm.corpora import collect_by_id, make_documents, prose, write_corpus

INSULTS = ["grobnik", "Grobniks", "ZWÄRF"]


def make_example_text(n: int) -> str:
    """Build example n. Every fifth has insults; many others have a benign word sharing a stem."""
    injected_words = (
        random.Random(n).choices(INSULTS, k=3) if n % 5 == 0 else ["grobnal"] * (n % 2)
    )
    return f"{prose(n, 30)} {', '.join(injected_words)}! {prose(-n, 30)}"


EXAMPLES = [(n, make_example_text(n), int(n % 5 == 0)) for n in range(400)]


def train_on_examples(spark, examples: list[tuple]):
    labels = spark.createDataFrame(
        [row[::2] for row in examples], "doc_id long, toxic int"
    )
    return train_toxicity(make_documents(spark, [row[:2] for row in examples]), labels)


@pytest.fixture(scope="module")
def model(spark):
    duplicates = [(n, EXAMPLES[5][1], 1) for n in range(1000, 1200)]
    invalid_rows = [(None, "kaka", 1), (2000, "kaka", None), (2001, "kaka", 7)]
    return train_on_examples(
        spark, [*EXAMPLES, EXAMPLES[0], *duplicates, *invalid_rows]
    )


def brute_force_segments(scores: list[float], offset: int = 0) -> list[tuple]:
    """Find the maximum-sum segment, preferring the shortest on ties, then recurse on both sides."""
    spans = [(i, j) for j in range(len(scores) + 1) for i in range(j)]
    total, _, i, j = max(
        ((sum(scores[i:j]), i - j, i, j) for i, j in spans), default=[0] * 4
    )
    if total <= 0:
        return []
    prefix, suffix = scores[:i], scores[j:]
    best_segment = (offset + i, offset + j, total)
    left = brute_force_segments(prefix, offset)
    right = brute_force_segments(suffix, offset + j)
    return [*left, best_segment, *right]


def find_words(text: str) -> list[re.Match]:
    return list(re.finditer(r"[^\W\d_]+", text.lower()))


class ReferenceToxicityModel:
    def __init__(self):
        self.counts = [Counter(), Counter()]
        sizes = [1, 1]
        for _, text, toxic in EXAMPLES:
            words = {word[0] for word in find_words(text)}
            self.counts[toxic].update(
                [*words, *{(word[:STEM_CHARS],) for word in words}]
            )
            sizes[toxic] += len(words)
        self.priors = [PRIOR_PSEUDOCOUNT * size / sum(sizes) for size in sizes]

    def weight(self, word: str, left_out: int | None) -> float:
        weight = 0.0
        for term in ((word[:STEM_CHARS],), word):
            counts = [
                self.counts[label][term] - (label == left_out) for label in (0, 1)
            ]
            clean, toxic = (n + prior for n, prior in zip(counts, self.priors))
            log_odds = math.log(toxic / self.priors[1] / clean * self.priors[0])
            margin = (
                STANDARD_ERRORS * math.sqrt(1 / clean + 1 / toxic)
                if any(counts)
                else math.inf
            )
            weight = min(max(weight, log_odds - margin), log_odds + margin)
        return weight

    def passages(self, text: str, left_out: int | None = None) -> list[tuple]:
        words = find_words(text)
        segments = brute_force_segments(
            [self.weight(word[0], left_out) - WORD_PENALTY for word in words]
        )
        return [
            (words[i].start(), words[j - 1].end(), total) for i, j, total in segments
        ]


def test_maximal_segments_match_brute_force():
    rng = random.Random(1)
    for _ in range(2000):
        scores = rng.choices(range(-4, 4), k=rng.randrange(16))
        assert find_maximal_segments(np.array(scores, float)) == brute_force_segments(
            scores
        )


def test_maximal_segments_run_in_linear_time_on_declining_cumulative_scores():
    scores = np.append(np.tile([1.0, -2.0], 200_000), 10.0**6)
    assert len(find_maximal_segments(scores)) == 200_001


def test_tokenizes_words_across_unicode_scripts():
    words = tokenize_letter_runs(
        *concat_text_bytes(pa.array(["«Ça»—va_2b", "", "ok中文x😀नमस्ते"]))
    )
    tokens = words.spellings.take(words.codes).to_pylist()
    assert tokens == ["Ça", "va", "b", "ok", "中", "文", "x", "नमस्ते"]
    assert words.firsts.tolist() == [0, 3, 3, 8]


def test_passages_null_distribution_and_scores_match_reference(spark, model):
    reference = ReferenceToxicityModel()
    clean_texts = [text for _, text, toxic in EXAMPLES if not toxic]
    null_scores = [
        1.0,
        *(
            total
            for text in clean_texts
            for *_, total in reference.passages(text, left_out=0)
        ),
    ]
    rate = len(null_scores) / (1 + sum(len(find_words(text)) for text in clean_texts))
    decay = len(null_scores) / sum(null_scores)
    assert (model.law.rate, model.law.decay) == pytest.approx((rate, decay))

    texts = {
        n: f"{make_example_text(n)} {make_example_text(n + 1)}" for n in range(500, 530)
    }
    for n, row in collect_by_id(
        score_toxicity(make_documents(spark, texts.items()), model, 1.0)
    ).items():
        n_words = len(find_words(texts[n]))
        expected = [
            (*span, total, -math.expm1(-rate * n_words * math.exp(-decay * total)))
            for *span, total in reference.passages(texts[n])
        ]
        assert [tuple(passage) for passage in row.passages] == [
            pytest.approx(e) for e in expected
        ]
        evidence = math.log1p(-sum(math.log(p_value) for *_, p_value in expected))
        odds = math.exp(model.intercept + model.slope * evidence)
        assert (row.n_words, row.score) == (n_words, pytest.approx(odds / (1 + odds)))


def test_finds_all_passages_in_long_text_and_handles_edge_cases(spark, model):
    insults = ["Grobnik, zwärf grobniks", "zwärfs grobnikish GROBNIK"]
    long_text = f"😀 {prose(1, 100_000)} {insults[0]}. {prose(2, 100_000)} {insults[1]}"
    rows = [
        (1, long_text),
        (2, None),
        (3, ""),
        (4, "grobnal " * 5),
        (5, prose(3, 200_000)),
    ]
    scored = score_toxicity(make_documents(spark, [*rows, (3, ""), (None, "x")]), model)

    toxic_row, *clean_rows = rows_of(scored, "doc_id", "score", "passages")
    assert (
        toxic_row[1] >= 0.7
        and [long_text[span.start : span.end] for span in toxic_row[2]] == insults
    )
    assert [doc_id for doc_id, *_ in clean_rows] == [2, 3, 3, 4, 5]
    assert all(
        clean_rows[0][1] <= score < 0.3 and not passages
        for _, score, passages in clean_rows
    )
    assert score_toxicity(make_documents(spark, []), model).collect() == []


@pytest.mark.parametrize(
    ("examples", "score"),
    [([], 1 / 2), ([(1, "a", 0), (2, None, 0)], 1 / 4), ([(1, "a", 1)], 2 / 3)],
)
def test_falls_back_to_smoothed_prior_when_a_class_is_missing(spark, examples, score):
    scored = score_toxicity(
        make_documents(spark, [(1, "a"), (2, None)]), train_on_examples(spark, examples)
    )
    assert [row.score for row in scored.collect()] == pytest.approx([score, score])


def test_held_out_labels_do_not_affect_scores(spark, tmp_path):
    def compute_scores(name: str, is_flipped) -> list[tuple]:
        labels = [(n, 1, toxic ^ is_flipped(n)) for n, _, toxic in EXAMPLES]
        rows = [(n, text, name, name) for n, text, _ in EXAMPLES]
        data_dir = write_corpus(tmp_path / name, documents=rows, labels=labels)
        report = toxicity_scores(spark, data_dir)
        return [score for _, score in rows_of(report, "doc_id", "score")]

    flipped_scores = compute_scores("flipped", lambda n: zlib.crc32(b"%d" % n) % 3 == 1)
    assert flipped_scores == pytest.approx(compute_scores("true", lambda n: False))
    assert toxicity_scores(spark, write_corpus(tmp_path / "empty")).collect() == []


def test_predicts_held_out_labels(spark, large_shop):
    labels = read_corpus_table(spark, large_shop, "labels")
    report = toxicity_scores(spark, large_shop)
    held_out = report.where("held_out").join(labels, "doc_id").toPandas()
    positive_rates = held_out.groupby("toxic").predicted.mean()
    assert positive_rates[1] >= 0.9 and positive_rates[0] <= 0.01
