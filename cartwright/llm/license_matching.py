"""Match texts to license templates by cosine similarity of sparse TF-IDF vectors in pure Spark SQL.

See Bayardo, Ma and Srikant, "Scaling up all pairs similarity search", WWW 2007.

Most texts are not similar to any template. Two upper bounds prune them without computing a cosine.
Both are derived from the templates and the threshold, so neither causes false negatives.
"""

import json
import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    contains,
    count,
    explode,
    expr,
    from_json,
    inline,
    lit,
    ln,
    lower,
    min_by,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    sqrt,
    startswith,
    struct,
)

from cartwright.session import shuffle_partitions

MAX_TEMPLATE_CHARS = 2**24

# A single shared term, such as a university's name, is not enough to identify a license.
MIN_SHARED_TERMS = 2

# Longer templates are treated as full license texts rather than headers or notices.
MAX_HEADER_CHARS = 4000

# Longer templates are not short notices, and a project name may replace their first two terms.
MAX_NOTICE_TERMS = 20

TERM_PATTERN = r"\p{L}+|\d+(?:\.\d+)?"

# Stripped before tokenizing: copyright holders, and the "v" and ".0" of version numbers.
NOISE_PATTERN = (
    r"copyright\W{0,3}(?:\(c\)|©|\d{4})[^\n]*?(?=all rights|licen|\b\w++ under\b|\n|\z)"
    r"|v(?=\d)|\.0(?<=\d\.0)\b"
)

# Paragraph, sentence and line delimiters.
SPLIT_PATTERNS = (r"\n\s*\n", r"(?<=[.!?])(?<!\bv\.)\s++|\n\s*\n", r"\n")

# Comments and docstrings.
COMMENT_BLOCK_PATTERNS = (
    r"(?ms)(?:^[ \t]*+(?:#|//|--|;|%)[^\n]*+\n?)++|/\*.*?(?:\*/|\z)|<!--.*?(?:-->|\z)",
    r"""(?s)("{3}|'{3}).*?(?:\1|\z)""",
)

# Cosines are rounded, so the pruning bounds allow this tolerance below the threshold.
_EPSILON = 1e-6


class TemplateIndex:
    """A TF-IDF index of ``templates``, given as (identifier, text) pairs, with a match threshold.

    A term's weight is (1 + ln tf) * ln((licenses + 1) / licenses containing it). Full texts cite
    one another, which would make notices less distinctive, so they affect IDF only for terms absent
    from all headers. Out-of-vocabulary terms get the maximum IDF, lowering every template's score.
    """

    def __init__(
        self,
        spark: SparkSession,
        templates: Sequence[tuple[str, str]],
        min_cosine: float,
    ):
        if (
            not templates
            or sum(len(text) for _, text in templates) > MAX_TEMPLATE_CHARS
        ):
            raise ValueError(
                f"there must be templates, of {MAX_TEMPLATE_CHARS} characters at most"
            )
        self._min_cosine = min_cosine
        self._min_square = min_cosine**2 - _EPSILON
        texts = spark.createDataFrame(
            pa.table({"text": [text for _, text in templates]})
        )
        template_terms = [
            terms for (terms,) in texts.select(extract_terms(col("text"))).collect()
        ]

        header_licenses_by_term = defaultdict(set)
        licenses_by_term = defaultdict(set)
        for (identifier, text), terms in zip(templates, template_terms):
            for term in set(terms):
                licenses_by_term[term].add(identifier)
                if len(text) <= MAX_HEADER_CHARS:
                    header_licenses_by_term[term].add(identifier)
        self._top_idf = math.log(len({identifier for identifier, _ in templates}) + 1)
        doc_freqs = {
            term: len(header_licenses_by_term[term] or licenses_by_term[term])
            for term in licenses_by_term
        }
        idf = {term: self._top_idf - math.log(n) for term, n in doc_freqs.items()}

        vectors = [_compute_tfidf_vector(terms, idf) for terms in template_terms]
        postings = [
            {
                "term": term,
                "template": template_id,
                "license": identifier,
                "unit": weight,
            }
            for template_id, (identifier, _) in enumerate(templates)
            for term, weight in vectors[template_id].items()
        ]
        self._postings = spark.createDataFrame(pa.Table.from_pylist(postings))
        self._idf = spark.createDataFrame(
            pa.table({"term": list(idf), "idf": list(idf.values())})
        )
        self._vocabulary = _to_sql_list(idf)
        self._signs = _to_sql_list(
            {term for vector in vectors for term in self._signs_of(vector)}
        )
        self._openings = _openings(template_terms)

    def has_sign(self, terms_col: str) -> Column:
        """Check for any template's signature term, without which no passage of a text can match."""
        return expr(f"exists({terms_col}, term -> term IN ({self._signs}))")

    def passages(self, texts: DataFrame) -> DataFrame:
        """Split (``digest``, ``text``) rows into candidate passages as (``digest``, ``terms``).

        Passages are paragraphs, sentences, lines, comments and docstrings. License text may have no
        end delimiter, so each template prefix also starts a window of that template's length in
        terms, truncated if the same prefix recurs. Passages of one kind never overlap, so the cost
        is linear in the text length. Passages that cannot match are pruned.
        """
        normalized = texts.select(
            "digest", _evaluate_once(_normalize_text(col("text"))).alias("text")
        )
        parts = concat(
            *(split("text", pattern) for pattern in SPLIT_PATTERNS),
            *(
                regexp_extract_all("text", lit(pattern), 0)
                for pattern in COMMENT_BLOCK_PATTERNS
            ),
        )
        delimited_passages = normalized.select(
            "digest", explode(array_distinct(parts)).alias("part")
        )

        # Surround each term with single spaces to match the format of the template prefixes.
        padded_text = concat_ws(" ", lit(""), _split_terms(col("text")), lit(""))
        prefixes = from_json(
            lit(json.dumps(self._openings)),
            "array<struct<opening: string, lengths: array<int>>>",
        )
        segments = split("spaced", concat(lit(r"(?=\Q"), "opening", lit(r"\E)")))
        window_passages = (
            normalized.select("digest", _evaluate_once(padded_text).alias("spaced"))
            .select(
                "*", inline(F.filter(prefixes, lambda x: contains("spaced", x.opening)))
            )
            .select("digest", "opening", "lengths", explode(segments).alias("rest"))
            .filter(startswith(concat("rest", lit(" ")), "opening"))
            .withColumn("length", explode("lengths"))
            .select("digest", expr("substring_index(rest, ' ', length + 1)"))
        )
        passages = delimited_passages.union(window_passages)
        terms = _evaluate_once(_split_terms(col("part"))).alias("terms")
        return self._in_reach(passages.select("digest", terms))

    def best_matches(self, passages: DataFrame) -> DataFrame:
        """Return the best template per matching key, given distinct (``key``, ``terms``) rows.

        Each match has a ``license``, a ``cosine`` and the number of shared terms, ``n_shared``.
        Ties go to the identifier that sorts first.
        """
        weight = (1 + ln("count")) * coalesce("idf", lit(self._top_idf))
        norm = sqrt(F.sum(weight**2).over(Window.partitionBy("key")))
        match = struct("license", "cosine", "n_shared")
        return (
            passages.repartition(shuffle_partitions(passages.sparkSession), "key")
            .select("key", explode("terms").alias("term"))
            .groupBy("key", "term")
            .count()
            .join(broadcast(self._idf), "term", "left")
            .withColumn("own_unit", weight / norm)
            .join(broadcast(self._postings), "term")
            .groupBy("key", "template", "license")
            .agg(
                F.round(F.sum(col("own_unit") * col("unit")), 9).alias("cosine"),
                count("*").alias("n_shared"),
            )
            .filter(
                (col("cosine") >= self._min_cosine)
                & (col("n_shared") >= MIN_SHARED_TERMS)
            )
            .groupBy("key")
            .agg(
                min_by(match, struct(-col("cosine"), "license", "template")).alias(
                    "match"
                )
            )
            .select("key", "match.*")
        )

    def _signs_of(self, vector: dict[str, float]) -> Iterable[str]:
        """Yield signature terms until the template's remaining norm falls below the threshold.

        Any such set works. Long, high-weight terms are preferred as they rarely occur by chance.
        """
        remaining_squared_norm = 1.0
        for term in sorted(vector, key=lambda term: -vector[term] * len(term)):
            if remaining_squared_norm >= self._min_square:
                remaining_squared_norm -= vector[term] ** 2
                yield term

    def _in_reach(self, passages: DataFrame) -> DataFrame:
        """Keep passages with a signature term and few enough out-of-vocabulary terms to match.

        Out-of-vocabulary terms have the maximum IDF, and n occurrences of a known term add at most
        4n/e times that IDF squared to the squared norm. The squared cosine cannot exceed the known
        terms' share of the squared norm.
        """
        unknown_terms = expr(f"filter(terms, term -> term NOT IN ({self._vocabulary}))")
        max_known_mass = 4 / math.e * (size("terms") - size("unknown"))
        total_mass = max_known_mass + size(array_distinct("unknown"))
        return (
            passages.filter(self.has_sign("terms"))
            .withColumn("unknown", _evaluate_once(unknown_terms))
            .filter(max_known_mass >= self._min_square * total_mass)
            .drop("unknown")
        )


def extract_terms(text: Column) -> Column:
    """Extract lowercase words and numbers, normalizing spelling and stripping ``NOISE_PATTERN``."""
    return _split_terms(_normalize_text(text))


def _normalize_text(text: Column) -> Column:
    return regexp_replace(
        replace(lower(text), lit("licenc"), lit("licens")), NOISE_PATTERN, " "
    )


def _split_terms(normalized: Column) -> Column:
    return regexp_extract_all(normalized, lit(TERM_PATTERN), 0)


def _evaluate_once(value: Column) -> Column:
    """Explode a one-element array so the optimizer does not re-evaluate ``value`` at each use."""
    return explode(array(value))


def _to_sql_list(terms: Iterable[str]) -> str:
    return ", ".join(f"'{term}'" for term in ["", *sorted(terms)])


def _compute_tfidf_vector(terms: list[str], idf: dict[str, float]) -> dict[str, float]:
    weights = {
        term: (1 + math.log(n)) * idf[term] for term, n in Counter(terms).items()
    }
    norm = math.hypot(*weights.values())
    return {term: weight / norm for term, weight in weights.items()}


def _openings(template_terms: list[list[str]]) -> list[dict]:
    """Group template lengths by each template's shortest non-recurring prefix of 2+ terms."""
    lengths_by_prefix = defaultdict(set)
    without_subjects = [
        terms[2:] for terms in template_terms if len(terms) > MAX_NOTICE_TERMS
    ]
    for terms in filter(None, [*template_terms, *without_subjects]):
        n_terms, tail = 2, f" {' '.join(terms[1:])} "
        while (prefix := f" {' '.join(terms[:n_terms])} ") in tail:
            n_terms += 1
        lengths_by_prefix[prefix].add(len(terms))
    return [
        {"opening": prefix, "lengths": sorted(lengths)}
        for prefix, lengths in lengths_by_prefix.items()
    ]
