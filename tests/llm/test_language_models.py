"""Tests for context-tree weighting and the unigram baseline against reference implementations."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from cartwright.llm.context_tree import compute_code_lengths, train_context_tree
from cartwright.llm.word_baseline import compute_unigram_scores
from tests.comparing import assert_same_rows, rows_of
from tests.llm.corpora import collect_by_id, make_documents, prose


def bits_with_context(text: str | None, depth: int):
    """Yield (bit prefix within the byte, preceding bytes in reverse order, bit) for each bit."""
    padded = b"\xff" * depth + (text or "").encode().lower() + b"\xff"
    for i in range(depth, len(padded)):
        bits = f"{padded[i]:08b}"
        yield from ((bits[:n], padded[i - depth : i][::-1], bits[n]) for n in range(8))


def log_weighted(seen: list[tuple[bytes, str]]) -> float:
    """Return the weighted log probability a context tree assigns to the observed bits."""
    zeros, ones = (sum(bit == value for _, bit in seen) for value in "01")
    log_kt_estimate = (
        math.lgamma(zeros + 0.5)
        + math.lgamma(ones + 0.5)
        - math.lgamma(zeros + ones + 1)
    )
    log_kt_estimate -= math.log(math.pi)
    children = defaultdict(list)
    for context, bit in seen:
        if context:
            children[context[0]].append((context[1:], bit))
    if not children:
        return log_kt_estimate
    return np.logaddexp(
        log_kt_estimate, sum(map(log_weighted, children.values()))
    ) - math.log(2)


@pytest.mark.parametrize("depth", [2, 3, 4])
def test_code_lengths_match_reference_context_tree_weighting(spark, depth):
    training_texts = [prose(1, 40), prose(2, 40), "", "KAKA kaka"]
    texts = [training_texts[0], prose(3, 12), "Kaka", "\0😀 unseen", "", None]
    trees = defaultdict(list)
    for prefix, context, bit in (
        step for text in training_texts for step in bits_with_context(text, depth)
    ):
        trees[prefix].append((context, bit))

    def expected_bits(text: str | None) -> float:
        return sum(
            log_weighted(trees[prefix]) - log_weighted([*trees[prefix], (context, bit)])
            for prefix, context, bit in bits_with_context(text, depth)
        ) / math.log(2)

    model = train_context_tree(make_documents(spark, enumerate(training_texts)), depth)
    docs = make_documents(spark, enumerate(texts))
    scores = collect_by_id(
        compute_code_lengths(docs, model, is_unseen=docs.doc_id > 0, max_hot_keys=10)
    )
    assert [scores[n].bits for n in range(6)] == pytest.approx(
        [expected_bits(text) for text in texts]
    )
    assert scores[1].bits_per_byte < 4 < scores[3].bits_per_byte


def test_untrained_model_uses_eight_bits_per_byte_on_edge_cases(spark):
    model = train_context_tree(make_documents(spark, []))
    docs = make_documents(
        spark, [(1, "é" * 400_000), (2, "ab"), (2, "ab"), (3, None), (None, "x")]
    )
    expected = [(1, 800_000, 6_400_008.0, 8.0), (2, 4, 48.0, 8.0), (3, 0, 8.0, 8.0)]
    assert_same_rows(compute_code_lengths(docs, model).collect(), expected)
    assert compute_code_lengths(make_documents(spark, []), model).collect() == []


def test_unigram_scores_match_reference(spark):
    def tokenize(text: str | None) -> list:
        return [*(text or "").encode().lower().split(), None]

    training_texts = [prose(1, 500), "Éa\x0béa\xa0b A", None]
    texts = [prose(2, 600_000), "ÉA a\r\nnew", "", None]
    counts = Counter(token for text in training_texts for token in tokenize(text))
    total = counts.total() + len(counts) + 1
    expected = [
        (
            doc_id,
            len(tokenize(text)),
            sum(token in counts for token in tokenize(text)),
            counts.total(),
            pytest.approx(
                sum(math.log10((counts[token] + 1) / total) for token in tokenize(text))
            ),
        )
        for doc_id, text in enumerate(texts)
    ]
    docs, training_docs = (
        make_documents(spark, enumerate(rows)) for rows in (texts, training_texts)
    )
    assert rows_of(compute_unigram_scores(docs, training_docs)) == expected
