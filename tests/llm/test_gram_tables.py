"""Tests for per-document sums of key weights against a pure-Python reference."""

import pytest

from cartwright.llm.gram_tables import count_keys, sum_weights, word_keys
from cartwright.sources.scratch import materialize
from tests.comparing import rows_of
from tests.llm.corpora import make_documents, prose

TRAINING_TEXT = f"{prose(1, 400)} rarity"


@pytest.fixture(scope="module")
def table(spark):
    counts = count_keys(make_documents(spark, [(1, TRAINING_TEXT)]), word_keys)
    return materialize(counts.selectExpr("*", "n / 4 AS quarter", "1D AS known"))


@pytest.mark.parametrize("max_hot_keys", [0, 10, 1000])
def test_sums_every_key_occurrence_regardless_of_hot_key_limit(
    spark, table, max_hot_keys
):
    texts = {
        1: [TRAINING_TEXT],
        2: ["rarity " * 50_000],
        3: [prose(2, 900)] * 2,
        4: ["new"],
        5: [None],
    }
    counts = {row.key: row.n for row in table.collect()}
    expected = []
    for doc_id, doc_texts in texts.items():
        key_counts = [
            counts.get(key, 0)
            for text in doc_texts
            for key in word_keys((text or "").encode())
        ]
        expected.append(
            (
                doc_id,
                len(doc_texts),
                len(key_counts),
                sum(key_counts) / 4,
                sum(map(bool, key_counts)),
            )
        )

    docs = make_documents(
        spark, [(doc_id, text) for doc_id in texts for text in texts[doc_id]]
    )
    assert rows_of(sum_weights(docs, word_keys, table, max_hot_keys)) == expected
