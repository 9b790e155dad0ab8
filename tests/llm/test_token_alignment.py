"""Test token alignment against a reference that encodes full texts and aligns byte by byte."""

import os
import random
from collections import Counter, defaultdict
from functools import cache
from hashlib import sha256
from itertools import accumulate, count, pairwise

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from cartwright.llm import word_arrays
from cartwright.llm.queries import cross_tokenizer_alignment
from cartwright.llm.token_alignment import (
    align_tokens,
    count_pairs,
    compute_link_support,
    parse_groups,
)
from cartwright.llm.tokens import default_tokenizer_path
from cartwright.llm.vocabularies import ByteLevelVocabulary, SentencePieceVocabulary
from cartwright.sources.scratch import materialize
from tests.comparing import rows_of
from tests.llm.corpora import make_documents, prose, read_texts, write_corpus


@cache
def libraries() -> tuple[Tokenizer, dict[str, int], SentencePieceProcessor]:
    byte_level = Tokenizer.from_file(default_tokenizer_path())
    byte_level.encode_special_tokens = True
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    placeholders = count(256)
    char_to_byte = {
        chr(byte if byte in printable else next(placeholders)): byte
        for byte in range(256)
    }
    model_file = f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
    return byte_level, char_to_byte, SentencePieceProcessor(model_file=model_file)


def tokenize_with_bytes(text: str | None) -> tuple[list, list]:
    """Return (token ID, bytes) pairs for each tokenizer, or empty lists if either is lossy."""
    byte_level, char_to_byte, sp_model = libraries()
    prefixed_text = f" {text or ''}"
    encoding = byte_level.encode(prefixed_text, add_special_tokens=False)
    a = [
        (n, bytes(map(char_to_byte.get, token)))
        for n, token in zip(encoding.ids, encoding.tokens)
    ]
    b = [
        (
            n,
            (
                bytes([int(piece[3:5], 16)])
                if sp_model.is_byte(n)
                else piece.replace("▁", " ").encode()
            ),
        )
        for n in sp_model.encode(text or "")
        for piece in [sp_model.id_to_piece(n)]
    ]
    is_lossless = all(
        b"".join(part for _, part in side) == prefixed_text.encode() for side in (a, b)
    )
    return (a, b) if is_lossless else ([], [])


def brute_force_alignment(rows) -> tuple[list[tuple], list[tuple]]:
    """Return the expected per-document alignment metrics and token pair counts."""
    results = []
    for doc_id, text in (row for row in rows if row[0] is not None):
        sides = a, b = tokenize_with_bytes(text)
        ends = [
            dict(zip(accumulate(len(part) for _, part in side), count(1)))
            for side in sides
        ]
        boundaries = [
            (0, 0),
            *((n, ends[1][end]) for end, n in ends[0].items() if end in ends[1]),
        ]
        groups = [
            "|".join(
                ",".join(str(n) for n, _ in side[i:j])
                for side, i, j in zip(sides, *span)
            )
            for span in pairwise(boundaries)
        ]
        byte_to_token = (
            [n for n, (_, part) in enumerate(side) for _ in part] for side in sides
        )
        links = [(a[i][0], b[j][0]) for i, j in set(zip(*byte_to_token))]
        results.append(
            ((doc_id, len(a), len(b), len(groups), len(links), ";".join(groups)), links)
        )

    counts = Counter(pair for _, links in results for pair in set(links))
    max_counts = defaultdict(int)
    for (a_id, _), n in counts.items():
        max_counts[a_id] = max(max_counts[a_id], n)
    is_best = {pair: n == max_counts[pair[0]] for pair, n in counts.items()}
    metrics = [
        (*row, sum(map(is_best.get, links)), sum(map(counts.get, links)))
        for row, links in results
    ]
    return sorted(metrics), sorted(
        (*pair, n, is_best[pair]) for pair, n in counts.items()
    )


@pytest.fixture(scope="module")
def vocabularies():
    return ByteLevelVocabulary(), SentencePieceVocabulary()


def test_edge_case_alignment_matches_brute_force_for_any_hot_pair_limit(
    spark, vocabularies, monkeypatch
):
    monkeypatch.setattr(word_arrays, "STEP_BYTES", 20_000)
    parts = [*" " * 8, *"\n\t\r\0\x1f\x85\xa0\u2003\u2028\u3000.'5é中😀\ufffd\u0301ß"]
    parts += [
        "the",
        "'s",
        "'ll",
        "ing",
        "The",
        "<|endoftext|>",
        "<s>",
        "</s>",
        "<unk>",
        "<0x41>",
    ]
    rng = random.Random(1)
    texts = ["".join(rng.choices(parts, k=rng.randrange(1, 25))) for _ in range(3000)]
    texts += [
        None,
        "",
        " ",
        "a ",
        "lossy ▁ mark",
        prose(1, 50_000),
        " " * 5000 + "x" * 5000,
    ]
    rows = [*enumerate(texts), (0, texts[0]), (0, "same id"), (None, "no id")]
    metrics, pairs = brute_force_alignment(rows)

    aligned = materialize(align_tokens(make_documents(spark, rows), *vocabularies))
    counts = count_pairs(aligned)
    assert rows_of(counts, "a_id", "b_id", "n", "is_best") == pairs
    for max_hot_pairs in (0, 50, 10**6):
        assert rows_of(compute_link_support(aligned, counts, max_hot_pairs)) == metrics
    assert [row[0] for row in metrics if row[1:] == (0, 0, 0, 0, "", 0, 0)] == [
        3000,
        3001,
        3004,
    ]


def test_both_sides_of_each_group_decode_to_same_bytes(spark, vocabularies):
    texts = ["Unbelievably, 12345 naïve 😀s.", None]
    aligned = align_tokens(make_documents(spark, enumerate(texts)), *vocabularies)
    (_, groups), (_, null_text_groups) = rows_of(
        aligned.select("doc_id", parse_groups())
    )
    a, b = (
        [
            b"".join(vocabulary.token_bytes.take(group[side]).to_pylist())
            for group in groups
        ]
        for side, vocabulary in enumerate(vocabularies)
    )
    assert a == b and b"".join(a).decode() == f" {texts[0]}" and null_text_groups == []


def test_report_matches_brute_force_on_sample_corpus(spark, small_shop):
    metrics, _ = brute_force_alignment(read_texts(small_shop).items())
    assert rows_of(cross_tokenizer_alignment(spark, small_shop)) == [
        (*sizes, n_best, count_sum, groups and sha256(groups.encode()).hexdigest())
        for *sizes, groups, n_best, count_sum in metrics
    ]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_report_handles_corpus_without_tokens(spark, tmp_path, rows):
    report = cross_tokenizer_alignment(spark, write_corpus(tmp_path, documents=rows))
    assert rows_of(report) == [(doc_id, 0, 0, 0, 0, 0, 0, "") for doc_id, _ in rows]
