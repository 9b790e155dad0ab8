"""Queries that run the corpus operators on a data directory's tables and return compact reports."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    transform,
    when,
)

from cartwright.llm.context_tree import compute_code_lengths, train_context_tree
from cartwright.llm.corpus import read_corpus_table, read_documents, read_trusted_ids
from cartwright.llm.decontamination import find_benchmark_overlap
from cartwright.llm.divergence import (
    rank_distinctive_terms,
    profile_sources,
    compute_source_distances,
)
from cartwright.llm.packing import pack_pieces
from cartwright.llm.quality import classify_quality
from cartwright.llm.repeats import find_duplicate_word_spans, deduplicate_substrings
from cartwright.llm.secret_scan import scan_secrets
from cartwright.llm.simhash import find_near_duplicate_groups
from cartwright.llm.spans import total_span_length
from cartwright.llm.token_alignment import (
    align_tokens,
    count_pairs,
    compute_link_support,
)
from cartwright.llm.tokens import tokenize_into_pieces
from cartwright.llm.toxicity import score_toxicity, train_toxicity
from cartwright.llm.vocabularies import ByteLevelVocabulary, SentencePieceVocabulary
from cartwright.llm.word_baseline import compute_unigram_scores
from cartwright.sources.scratch import materialize, release

# DuckDB reference query for `benchmark_decontamination`, comparing every n-gram of every text.
BENCHMARK_OVERLAP_SQL = r"""
WITH worded AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
), sizes AS (
    SELECT DISTINCT least(len(words), 10) AS size FROM worded WHERE is_item AND len(words) > 0
), stretches AS (
    SELECT is_item, id, size, unnest(range(1, len(words) - size + 2)) AS start,
           unnest([array_to_string(words[i:i + size - 1], ' ')
                   FOR i IN range(1, len(words) - size + 2)]) AS stretch
    FROM worded JOIN sizes ON NOT is_item OR size = least(len(words), 10)
), hit_words AS (
    SELECT doc.id, item.id AS item_id, unnest(range(doc.start, doc.start + doc.size)) AS word
    FROM stretches doc JOIN stretches item USING (stretch)
    WHERE item.is_item AND NOT doc.is_item
), hits AS (
    SELECT id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item_id::VARCHAR)) AS items
    FROM hit_words GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       n_hit IS NOT NULL AS contaminated
FROM worded LEFT JOIN hits USING (id)
WHERE NOT is_item
"""

# DuckDB reference query for `source_divergence_audit`, using a dense table of groups and terms.
SOURCE_DIVERGENCE_SQL = r"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
               AS text
    FROM documents
), uses AS MATERIALIZED (
    SELECT doc, lang, source,
           unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM docs
), kept AS (
    SELECT lang, term,
           1 + 1000000000 * (count(*) + 5)::HUGEINT // sum(count(*) + 5) OVER (PARTITION BY lang) AS q
    FROM uses GROUP BY lang, term HAVING count(DISTINCT doc) >= 30
), sources AS (
    SELECT DISTINCT lang, source FROM docs
), shares AS (
    SELECT lang, source, term, q, count(doc) AS n,
           1 + 1000000000 * (count(doc) + 5)::HUGEINT
               // sum(count(doc) + 5) OVER (PARTITION BY lang, source) AS p
    FROM sources LEFT JOIN kept USING (lang) LEFT JOIN uses USING (lang, source, term)
    GROUP BY lang, source, term, q
), items AS (
    SELECT own.lang, own.source, 'pair' AS part, peer.source AS item, sum(abs(own.p - peer.p)) AS gap
    FROM shares own JOIN shares peer
      ON own.lang = peer.lang AND own.term IS NOT DISTINCT FROM peer.term
    WHERE own.source != peer.source
    GROUP BY ALL
    UNION ALL
    SELECT lang, source, 'term', term, p - q FROM shares WHERE n > 0 AND p > q
)
SELECT lang, source, part, item, gap::BIGINT AS value,
       row_number() OVER (PARTITION BY lang, source, part ORDER BY gap DESC, item)::INT AS rank
FROM items
QUALIFY part = 'pair' OR rank <= 50
"""


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document statistics for removing duplicate substrings of at least 400 bytes.

    Duplicate passages of more than 50 words are often under that limit and are not removed.
    ``n_repeated_words`` counts the words in all such passages, removed or not.
    """
    docs = read_documents(spark, data_dir)
    word_stats = find_duplicate_word_spans(docs, min_words=51).select(
        "doc_id", total_span_length("spans").alias("n_repeated_words")
    )
    byte_stats = deduplicate_substrings(docs, min_bytes=400).select(
        "doc_id",
        "n_bytes",
        total_span_length("spans").alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )
    return byte_stats.join(word_stats, "doc_id", "left").fillna(0, "n_repeated_words")


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the locations of credentials in each document without exposing their values.

    ``spans`` lists all findings as ``kind:start:end``. The counts and ``base_sha256`` cover only
    fixed-pattern findings, which do not depend on the compressor version.
    """

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(parts, ",")

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    fixed_pattern_kinds = ("assign", "access", "hex")
    return scan_secrets(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in fixed_pattern_kinds
        ),
        sha2(format_spans(filter_spans(*fixed_pattern_kinds)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("spans")).alias("spans"),
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every document by its perplexity under a model trained on trusted documents."""
    return classify_quality(
        read_documents(spark, data_dir), read_trusted_ids(spark, data_dir)
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a context-tree model and a word unigram baseline.

    Both are trained on about 6/7 of the documents; the rest are ``held_out``. ``score`` and
    ``base_score`` are their log10 probabilities of the text after ASCII lowercasing.
    """
    docs = read_documents(spark, data_dir)
    is_held_out = crc32(col("doc_id").cast("string")) % 7 == 2
    training_docs = docs.filter(~is_held_out)
    code_lengths = compute_code_lengths(
        docs, train_context_tree(training_docs), is_unseen=is_held_out
    )
    return (
        compute_unigram_scores(docs, training_docs)
        .join(code_lengths, "doc_id")
        .select(
            "doc_id",
            is_held_out.alias("held_out"),
            "n_tokens",
            "n_known",
            "train_tokens",
            col("log10_probability").alias("base_score"),
            (-math.log10(2) * col("bits")).alias("score"),
            "bits_per_byte",
        )
    )


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2048-token sequences, heuristically minimizing the sequence count."""
    return pack_pieces(tokenize_into_pieces(read_documents(spark, data_dir)))


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words in each document covered by a 10-gram shared with a benchmark item."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return find_benchmark_overlap(
        read_documents(spark, data_dir), benchmark, window_words=10
    ).select(
        "doc_id",
        "n_words",
        total_span_length("spans").alias("n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        (size("spans") > 0).alias("contaminated"),
    )


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose SimHashes of three-word shingles are within Hamming distance 2."""
    groups = find_near_duplicate_groups(
        read_documents(spark, data_dir), shingle_words=3, max_distance=2
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def source_divergence_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each source's peers by term-distribution distance, and its top 50 overrepresented terms.

    ``part`` indicates whether ``item`` is another source (``pair``) or a ``term``. ``value`` is a
    difference in relative frequency, in parts per billion, computed over the terms that appear in
    at least 30 of a language's documents.
    """
    profiles = profile_sources(
        read_documents(spark, data_dir), min_documents=30, smoothing=5
    )
    pairs = compute_source_distances(profiles).select(
        "lang", "source", lit("pair"), "peer", "distance", "rank"
    )
    terms = rank_distinctive_terms(profiles, 50).select(
        "lang", "source", lit("term"), "term", "excess", "rank"
    )
    return pairs.union(terms).toDF("lang", "source", "part", "item", "value", "rank")


def cross_tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's byte-level to SentencePiece token alignment and its corpus support."""
    docs = read_documents(spark, data_dir)
    aligned = align_tokens(docs, ByteLevelVocabulary(), SentencePieceVocabulary())
    digest = when(col("n_groups") > 0, sha2("groups", 256)).otherwise("")
    materialized = materialize(
        aligned.withColumn("groups_sha256", digest).drop("groups")
    )
    with_support = compute_link_support(materialized, count_pairs(materialized))
    release(materialized)
    return with_support.select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, and list its toxic passages as ``start:end``.

    Labels for about a third of the documents are ``held_out`` from training. A document is
    ``predicted`` to be toxic if its score is at least 0.7.
    """
    docs = read_documents(spark, data_dir)
    is_held_out = crc32(col("doc_id").cast("string")) % 3 == 1
    model = train_toxicity(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    spans = transform(
        "passages", lambda passage: concat_ws(":", passage.start, passage.end)
    )
    return score_toxicity(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (col("score") >= 0.7).cast("int").alias("predicted"),
        array_join(spans, ",").alias("passages"),
    )
