"""Tests for the source divergence audit against brute-force Python and SQL references."""

import re
from collections import Counter, defaultdict

from cartwright.llm import divergence
from cartwright.llm.divergence import (
    SHARE_SCALE,
    rank_distinctive_terms,
    profile_sources,
    compute_source_distances,
)
from cartwright.llm.queries import SOURCE_DIVERGENCE_SQL, source_divergence_audit
from tests.comparing import assert_same_rows, rows_of, run_sql, sql_rows
from tests.llm.corpora import make_documents, prose, write_corpus


def brute_force_divergence(
    rows: list[tuple], min_documents: int, n_terms: int
) -> tuple[list, list]:
    term_counts = defaultdict(Counter)
    doc_freqs = defaultdict(Counter)
    for _, text, lang, source in rows:
        terms = re.findall(rb"[a-z\x80-\xff]+", (text or "").encode().lower())
        term_counts[lang or "", source or ""].update(terms)
        doc_freqs[lang or ""].update(set(terms))

    def compute_shares(lang: str, counts: Counter) -> dict[bytes, int]:
        vocabulary = [term for term, n in doc_freqs[lang].items() if n >= min_documents]
        total = sum(counts[term] + 5 for term in vocabulary)
        return {
            term: 1 + SHARE_SCALE * (counts[term] + 5) // total for term in vocabulary
        }

    def rank_items(group: tuple, values: dict[bytes, int]) -> list[tuple]:
        items = sorted(values, key=lambda item: (-values[item], item))
        return [
            (*group, item.decode(), values[item], n)
            for n, item in enumerate(items, start=1)
        ]

    pairs, terms = [], []
    for (lang, source), counts in term_counts.items():
        peers = {
            peer: peer_counts
            for (peer_lang, peer), peer_counts in term_counts.items()
            if peer_lang == lang
        }
        shares, baseline = compute_shares(lang, counts), compute_shares(
            lang, sum(peers.values(), Counter())
        )
        distances = {
            peer.encode(): sum(
                abs(shares[term] - n)
                for term, n in compute_shares(lang, peer_counts).items()
            )
            for peer, peer_counts in peers.items()
            if peer != source
        }
        pairs += rank_items((lang, source), distances)
        excess = {
            term: shares[term] - baseline[term] for term in shares if counts[term]
        }
        terms += rank_items(
            (lang, source), {term: n for term, n in excess.items() if n > 0}
        )[:n_terms]
    return sorted(pairs), sorted(terms)


def make_edge_case_rows() -> list[tuple]:
    sources = ["hot", "hot", "hot", "é", "Z", "😀", "￮", None, ""]
    rows = [(n, prose(n, 3 + n % 40), "en", sources[n % 9]) for n in range(300)]
    rows += [(n, prose(n, 9).upper(), None, f"s{n % 30}") for n in range(300, 400)]
    return [
        *rows,
        *[rows[0]] * 40,
        (None, "KAKA_kaka9kaka[Loka]`zz{ 中文 x", "en", "no id"),
        (400, prose(400, 200_000), "en", "long"),
        *(
            (401, text, "en", f"blank {n}")
            for n, text in enumerate([None, "", "12 !?"])
        ),
        *((402, f"rare{source}", "tiny", source) for source in "ab"),
        (403, "alone alone", "single", "only"),
    ]


def test_distances_and_terms_match_brute_force_on_edge_cases(spark, monkeypatch):
    monkeypatch.setattr(divergence, "MAX_SHARD_POSTINGS", 50)
    profiles = profile_sources(
        make_documents(spark, make_edge_case_rows(), "lang", "source"), min_documents=2
    )
    pairs, terms = brute_force_divergence(
        make_edge_case_rows(), min_documents=2, n_terms=7
    )
    assert rows_of(compute_source_distances(profiles)) == pairs
    assert rows_of(rank_distinctive_terms(profiles, 7)) == terms
    assert ("tiny", "a", "b", 0, 1) in pairs and profiles.groups.filter(
        "n_shards > 8"
    ).count()


def test_report_matches_reference_sql(spark, small_shop, tmp_path):
    columns, expected = run_sql(SOURCE_DIVERGENCE_SQL, small_shop)
    report = source_divergence_audit(spark, small_shop)
    assert report.columns == columns
    assert_same_rows(report.collect(), expected)

    edge_case_dir = write_corpus(tmp_path, documents=make_edge_case_rows())
    expected = sql_rows(SOURCE_DIVERGENCE_SQL, edge_case_dir)
    assert_same_rows(source_divergence_audit(spark, edge_case_dir).collect(), expected)


def test_empty_corpus_returns_no_rows_and_blank_texts_have_zero_distance(
    spark, tmp_path
):
    assert (
        source_divergence_audit(spark, write_corpus(tmp_path / "empty")).collect() == []
    )
    blank_dir = write_corpus(
        tmp_path / "blank", documents=[(1, None, "en", "a"), (2, "", "en", "b")]
    )
    assert rows_of(
        source_divergence_audit(spark, blank_dir), "source", "item", "value"
    ) == [
        ("a", "b", 0),
        ("b", "a", 0),
    ]
