"""Test corpus reports against pure-Python references on sample documents and edge cases."""

import math
import os
import re
import zlib
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from tokenizers import Tokenizer

from cartwright.llm import queries
from cartwright.llm.tokens import default_tokenizer_path
from tests.llm.corpora import read_texts, write_corpus
from tests.llm.test_repeats import brute_force_repeats, brute_force_word_repeats
from tests.llm.test_simhash import reference_simhash


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    samples = list(read_texts(f"{os.environ['TEST_DATA_DIR']}/sf0.001").values())
    rows = enumerate([*samples, samples[0], None, "", " \t\n", "😀" * 200])
    return write_corpus(tmp_path_factory.mktemp("corpus"), documents=rows)


@pytest.fixture
def texts(data_dir):
    return read_texts(data_dir)


@pytest.fixture
def run(spark, data_dir):
    """Provide a query runner that checks the leading columns' schema and returns sorted rows."""

    def run_query(query, expected_schema: str) -> list:
        result = query(spark, data_dir)
        assert ", ".join(map(" ".join, result.dtypes)).startswith(
            " ".join(expected_schema.split())
        )
        return sorted(result.collect(), key=lambda row: row[:2])

    return run_query


def test_suffix_array_dedup_matches_reference(run, texts):
    expected_schema = """doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string,
        n_repeated_words bigint"""
    rows = run(queries.suffix_array_dedup, expected_schema)
    assert [row[:5] for row in rows] == [
        (
            doc_id,
            n_bytes,
            n_bytes - len(deduped),
            len(spans),
            sha256(deduped).hexdigest(),
        )
        for doc_id, n_bytes, spans, deduped in brute_force_repeats(texts.items(), 400)
    ]
    assert [
        (row.doc_id, row.n_repeated_words) for row in rows if row.n_repeated_words != 0
    ] == [
        (doc_id, sum(end - start for start, end in spans))
        for doc_id, spans in brute_force_word_repeats(texts.items(), 51)
    ]


def test_secret_scan_matches_reference(run, texts):
    value_pattern = r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        (
            "assign",
            rf"(?ai)(password|passwd|secret|token|api_?key){value_pattern}",
            2,
            6,
        ),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    expected_schema = """doc_id bigint, n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string,
        spans string"""
    for row, text in zip(
        run(queries.secret_scan, expected_schema), texts.values(), strict=True
    ):
        matches = sorted(
            (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
            for rule_index, (kind, pattern, group, min_length) in enumerate(rules)
            for match in re.finditer(pattern, text)
            if len(match[group]) >= min_length
        )
        base_spans = [span for *_, span in matches]
        assert list(row[1:4]) == [
            sum(kind == n for _, kind, _ in matches) for n in range(3)
        ]
        assert row.base_sha256 == sha256(",".join(base_spans).encode()).hexdigest()
        assert set(base_spans) <= set(row.spans.split(","))
        assert ("novel" in row.spans) == ("token" in text.lower())


def test_language_model_scores_match_reference(run, texts):
    tokens = {
        doc_id: [*text.encode().lower().split(), None] for doc_id, text in texts.items()
    }
    held_out = {doc_id: zlib.crc32(b"%d" % doc_id) % 7 == 2 for doc_id in texts}
    counts = Counter(
        token for doc_id in texts if not held_out[doc_id] for token in tokens[doc_id]
    )
    n_train_tokens = counts.total()
    expected_schema = """doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint,
        train_tokens bigint, base_score double, score double"""
    for row, doc_id in zip(
        run(queries.language_model_scores, expected_schema), texts, strict=True
    ):
        freqs = [counts[token] for token in tokens[doc_id]]
        base_score = sum(
            math.log10((c + 1) / (n_train_tokens + len(counts) + 1)) for c in freqs
        )
        stats = len(freqs), sum(map(bool, freqs)), n_train_tokens
        assert row[:6] == (
            doc_id,
            held_out[doc_id],
            *stats,
            pytest.approx(base_score, rel=1e-9),
        )
        assert -math.inf < row.score < 0


def test_best_fit_packing_matches_reference(run, texts):
    tokenizer = Tokenizer.from_file(default_tokenizer_path())
    expected = []
    for doc_id, text in texts.items():
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4"
        )
        starts = [0, *range(len(ids) % 2048 or 2048, len(ids), 2048)]
        for piece, (start, chunk) in enumerate(zip(starts, np.split(ids, starts[1:]))):
            expected.append((doc_id, piece, start, len(chunk), zlib.crc32(chunk)))
    expected_schema = """doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint,
        sequence_id bigint, offset bigint"""
    pieces = run(queries.best_fit_packing, expected_schema)
    assert [piece[:5] for piece in pieces] == expected
    min_sequences = sum(piece.length for piece in pieces) / 2048
    assert (
        min_sequences
        <= len({piece.sequence_id for piece in pieces})
        < 1.01 * min_sequences
    )


def test_simhash_near_dedup_matches_reference(run, texts):
    hashes = {doc_id: reference_simhash(text) % 2**64 for doc_id, text in texts.items()}
    components = {}
    for root in texts:
        stack = [root]
        while stack:
            if (node := stack.pop()) not in components:
                components[node] = root
                stack += [
                    n for n in texts if (hashes[n] ^ hashes[node]).bit_count() <= 2
                ]
    expected_schema = "doc_id bigint, fingerprint string, component_id bigint"
    rows = run(queries.simhash_near_dedup, expected_schema)
    assert rows == [
        (doc_id, f"{hashes[doc_id]:016x}", components[doc_id]) for doc_id in texts
    ]
