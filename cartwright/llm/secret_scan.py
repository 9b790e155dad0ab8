"""Detect credentials in text using regex patterns and compression-based novelty scoring.

A random key cannot be compressed below its entropy, regardless of the dictionary. Identifiers,
placeholders and words compress well once zstandard is primed with common identifiers and the
surrounding text. A string is therefore reported if it appears in a sensitive context and adds
about as many compressed bytes as a random string from the same alphabet. Rare names compress as
poorly as keys, so word-like strings are not scored.
"""

import random
import re
import string
from collections.abc import Iterable, Iterator, Sequence
from itertools import zip_longest
from statistics import fmean
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, length
from zstandard import DICT_TYPE_RAWCONTENT, ZstdCompressionDict, ZstdCompressor

from cartwright.llm.corpus import text_or_empty, select_texts

SECRET_KINDS = ("assign", "access", "hex", "novel")
REDACTION_PLACEHOLDER = "[REDACTED]"

# Identifiers made of known words score up to about 0.5; random keys score about 0.8 or higher.
MIN_NOVELTY = 0.7

# Minimum marginal compressed size for a secret's value, and for a string only near a keyword.
MIN_VALUE_BYTES = 6
MIN_NEARBY_BYTES = 12

# Words commonly used in identifiers and placeholder values in code and configuration.
IDENTIFIER_WORDS = """
    access account address admin algorithm api application authentication authorization base
    bearer buffer builder cache callback certificate change client config configuration connection
    content context controller create credentials current database default delete development
    digest dummy enabled encoded encryption endpoint environment error example exception
    expiration factory field file format generate get handler header here identifier index insert
    instance internal invalid key length local location login manager message method missing name
    number object options parameter password path placeholder private process production
    properties provider public random refresh replace request required resource response sample
    secret security server service session settings signature signing storage store string test
    timeout token type undefined update user validate value variable version your
""".split()

Span = tuple[str, int, int]

_MIN_ASSIGNED_CHARS = 6
_ASSIGNMENT_PATTERN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    re.ASCII | re.IGNORECASE,
)
_ACCESS_KEY_PATTERN = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX_STRING_PATTERN = re.compile(r"[0-9a-f]{24,}")

_SENSITIVE_WORDS = (
    "auth",
    "bearer",
    "credential",
    "key",
    "pass",
    "pwd",
    "secret",
    "token",
)

# Match a sensitive keyword alone or as part of an identifier, but not in "author" or "monkey".
_SENSITIVE_WORD_PATTERN = re.compile(
    r"(?:(?i:bearer|credential|pass(?:word|wd|phrase|code)|pwd|secret|token)"
    r"|(?:(?<![^\W\d_])|(?<=[a-z])(?=[A-Z])|(?=[A-Z][a-z]))"
    r"(?i:o?auth(?:[nz]|enticat(?:e|ion)|ori[sz](?:e|ation))?|(?:admin|db|root|user)?pass"
    r"|(?:access|api|app|auth|master|pass|private|secret|session|signing|ssh)?key))"
    r"[sS]?(?:(?![^\W\d_])|(?<=[a-z])(?=[A-Z])|(?=[A-Z][a-z]))"
)

# Word-like strings: a short number, an acronym, or a few syllables in camel case.
_ALPHANUMERIC_PATTERN = re.compile(r"[^\W_]+")
_WORD_PATTERN = re.compile(
    r"\d{1,8}|[A-Z]{1,15}|[a-z]{1,15}|[A-Z][a-z]{1,14}"
    r"|(?:[A-Z]{2,5}|[A-Za-z][a-z]{1,14})?(?:[A-Z][a-z]{2,14})++"
)

# Candidates for scoring. An assigned value may contain spaces if quoted; calls are excluded.
_BASE64_RUN_PATTERN = re.compile(r"([A-Za-z0-9+/_-]{16,}={0,2})")
_DOTTED_TOKEN_PATTERN = re.compile(
    r"(?a)(?<![\w+/-])(?=[\w+/=.-]{16})([\w+/-]++(?:={0,2}\.[\w+/-]++)+={0,2})"
)
_QUOTED_VALUE_PATTERNS = [
    re.compile(rf"(?<!\\){quote}((?:\\\S|[^\s\\{quote}]){{8,}}+)(?={quote}(?!\w))")
    for quote in "\"'`"
]
_ASSIGNED_VALUE_PATTERN = re.compile(
    r""""((?:\\.|[^\\"\n]){8,}+)"|'((?:\\.|[^\\'\n]){8,}+)'"""
    r"""|(?![a-z_.]*[\[({])([^\s"'`,;]{7,}[^\s"'`,;.:!?)\]}])"""
)
_URL_PASSWORD_PATTERN = re.compile(
    rf"://[^\s/:]*+:([^\s/]{{6,}}(?=@)|(?:(?!://)[^\s@]){{6,}}+(?=@)|{_BASE64_RUN_PATTERN.pattern})"
)

_LINE_AND_NEXT_WORD_PATTERN = re.compile(r"([^\n]*)\s*\S*")
_NAMED_VALUE_PATTERN = re.compile(r"""(?<![\w-])([\w-]++)["']?\]?[ \t]*[:=][ \t]*""")
_STRING_LITERAL_PATTERN = re.compile(
    r""""(?:\\.|[^\\"\n])*+"|'(?:\\.|[^\\'\n])*+'|`[^`]*+`"""
)
_MULTILINE_STRING_PATTERN = re.compile(
    r"""(?s)\w?("{3}|'{3}).*?(?:\1|\Z)|\\\r?\n(?:\\\r?\n|[^\n])*+"""
)
_BRACKET_OPENING_PATTERN = re.compile(r"[\w.]*+\s*+[\[({]")
# Consume escapes so that each escaped quote does not trigger a scan to the end of its line.
_BRACKET_OR_STRING_PATTERN = re.compile(
    rf"([\[({{])|([\])}}])|\\.|{_STRING_LITERAL_PATTERN.pattern}"
)
_BLOCK_OPENING_PATTERN = re.compile(r"(?:[|>][+-]?)?[ \t\r]*(?=\n)")
_INDENT_PATTERN = re.compile(r"[ \t]*")
_PRIVATE_KEY_BLOCK_PATTERN = re.compile(r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[^-]*")
_SEPARATORS_TO_SPACES = bytes.maketrans(b"_-.", b"   ")
_CONTEXT_CHARS = 512
_COMPRESSION_LEVEL = 19
_N_CONTROLS = 3

# Key formats and their alphabets, most specific first.
_ALPHABETS = (
    (re.compile(r"[0-9a-f-]+"), string.digits + "abcdef"),
    (re.compile(r"(?=\D*\d)[0-9a-z]+"), string.digits + string.ascii_lowercase),
    (re.compile(r".+"), string.digits + string.ascii_letters),
)


class NoveltyScore(NamedTuple):
    """A string's marginal compressed size, in bytes and relative to a random string's."""

    n_bytes: int
    share: float


class NoveltyScorer:
    """Score a string by the compressed bytes it adds to a list of identifiers.

    The surrounding text is the compression dictionary, so substrings can match either source. The
    identifier list covers snake and camel case and also primes the compressor with typical letter
    frequencies, even when there is little context.
    """

    def __init__(self, identifiers: Iterable[str] = IDENTIFIER_WORDS):
        self._primer = " ".join(f"{word.title()} {word}" for word in identifiers)

    def novelty(self, text: str, start: int, end: int) -> NoveltyScore:
        """Score a span against random control strings in the same context.

        Copies of the span are removed from the context so that a repeated key is still detected.
        """
        candidate = text[start:end]
        window = text[max(0, start - _CONTEXT_CHARS) : end + _CONTEXT_CHARS]
        # The window may start or end with a truncated copy of the candidate.
        context = window.replace(candidate, "").strip(candidate)
        if candidate.isupper():
            # All caps adds no information, but would compress poorly against lowercase text.
            candidate, context = candidate.lower(), context.lower()
        alphabet = next(
            chars for pattern, chars in _ALPHABETS if pattern.fullmatch(candidate)
        )
        rng = random.Random(0)
        controls = [
            "".join(rng.choices(alphabet, k=len(candidate))) for _ in range(_N_CONTROLS)
        ]

        dictionary = ZstdCompressionDict(
            _normalize_separators(context), DICT_TYPE_RAWCONTENT
        )
        compress = ZstdCompressor(_COMPRESSION_LEVEL, dictionary).compress
        frames = (
            _normalize_separators(f"{self._primer} {suffix} ")
            for suffix in ["", candidate, *controls]
        )
        baseline, size, *control_sizes = (len(compress(frame)) for frame in frames)
        return NoveltyScore(
            size - baseline, (size - baseline) / max(fmean(control_sizes) - baseline, 1)
        )


def find_secrets(
    text: str, scorer: NoveltyScorer, min_novelty: float = MIN_NOVELTY
) -> list[Span]:
    """Return each finding's kind, start and end, sorted by start, then ``SECRET_KINDS`` order."""
    spans = [("access", *match.span()) for match in _ACCESS_KEY_PATTERN.finditer(text)]
    spans += [("hex", *match.span()) for match in _HEX_STRING_PATTERN.finditer(text)]
    lowered = text.lower()
    if "://" in text or any(word in lowered for word in _SENSITIVE_WORDS):
        spans += [
            ("assign", *match.span())
            for match in _ASSIGNMENT_PATTERN.finditer(text)
            if len(match[2]) >= _MIN_ASSIGNED_CHARS
        ]
        spans += [
            ("novel", *span) for span in _find_novel_spans(text, scorer, min_novelty)
        ]
    return sorted(spans, key=lambda span: (span[1], SECRET_KINDS.index(span[0])))


def scan_secrets(
    docs_df: DataFrame,
    identifiers: Sequence[str] = IDENTIFIER_WORDS,
    min_novelty: float = MIN_NOVELTY,
) -> DataFrame:
    """Return ``doc_id`` and the ``spans`` of detected secrets for each row.

    Each span has ``start`` and ``end`` offsets in code points, and a ``kind``:

    - ``assign``: a password, secret, token or API key assigned a value of six or more characters.
    - ``access``: a cloud access key id.
    - ``hex``: 24 or more lowercase hex digits.
    - ``novel``: an incompressible string on a line with a sensitive keyword or at the start of the
      next, in a possibly multiline value with a sensitive name, in a URL password, or in a
      private key block.

    Dotted, quoted and assigned values are scored whole, then in parts; those made of words and
    short numbers are skipped. Spans of different kinds may overlap. Empty text has no spans, and
    duplicate rows are preserved. Runs in time linear in the text length, without a shuffle.
    """
    findings = _scan_text_column(col("text"), identifiers, min_novelty)
    return select_texts(docs_df).select("doc_id", findings["spans"].alias("spans"))


def redact_secrets(
    docs_df: DataFrame,
    identifiers: Sequence[str] = IDENTIFIER_WORDS,
    min_novelty: float = MIN_NOVELTY,
) -> DataFrame:
    """Replace each contiguous run of ``scan_secrets`` findings with ``REDACTION_PLACEHOLDER``.

    All rows and columns are preserved. Texts without findings, including nulls, are unchanged. If
    an ``n_chars`` column exists, it is recomputed for redacted rows.
    """
    redacted = _scan_text_column(text_or_empty(), identifiers, min_novelty)["redacted"]
    updates = {"text": redacted, "n_chars": length(redacted)}
    return docs_df.withColumns(
        {
            name: coalesce(value, name)
            for name, value in updates.items()
            if name in docs_df.columns
        }
    )


def _normalize_separators(text: str) -> bytes:
    return text.encode().translate(_SEPARATORS_TO_SPACES)


def _find_novel_spans(
    text: str, scorer: NoveltyScorer, min_novelty: float
) -> list[tuple[int, int]]:
    """Return merged spans of novel candidates, scoring a value's parts only if it is not novel."""
    spans, covered_end = [], 0
    candidates = sorted(
        set(_iter_sensitive_candidates(text)), key=lambda c: (c[0], -c[1], c[2])
    )
    for start, end, min_bytes in candidates:
        if end <= covered_end or _is_word_like(text[start:end]):
            continue
        score = scorer.novelty(text, start, end)
        if score.share >= min_novelty and score.n_bytes >= min_bytes:
            spans.append((spans.pop()[0] if start < covered_end else start, end))
            covered_end = end
    return spans


def _is_word_like(candidate: str) -> bool:
    runs = _ALPHANUMERIC_PATTERN.findall(candidate)
    return all(not run.isascii() or _WORD_PATTERN.fullmatch(run) for run in runs)


def _iter_sensitive_candidates(text: str) -> Iterator[tuple[int, int, int]]:
    """Yield the start, end and compressed-size threshold of each string in a sensitive context."""
    yield from (
        (*match.span(1), MIN_VALUE_BYTES)
        for match in _URL_PASSWORD_PATTERN.finditer(text)
    )
    for block in _PRIVATE_KEY_BLOCK_PATTERN.finditer(text):
        yield from (
            (*run.span(), MIN_VALUE_BYTES)
            for run in _BASE64_RUN_PATTERN.finditer(text, *block.span())
        )

    line_end = value_end = assigned_end = 0
    while first_keyword := _SENSITIVE_WORD_PATTERN.search(text, line_end):
        line = _LINE_AND_NEXT_WORD_PATTERN.match(
            text, text.rfind("\n", 0, first_keyword.start()) + 1
        )
        line_start, line_end = line.span(1)
        *_, last_keyword = _SENSITIVE_WORD_PATTERN.finditer(
            text, first_keyword.start(), line_end
        )
        # A keyword inside the candidate itself does not count as sensitive context.
        for start, end in _iter_candidates(text, *line.span()):
            if first_keyword.end() <= start or end <= last_keyword.start():
                yield start, end, MIN_NEARBY_BYTES

        indent = len(_INDENT_PATTERN.match(text, line_start)[0])
        names = _NAMED_VALUE_PATTERN.finditer(text, line_start, line_end)
        names = [name for name in names if _SENSITIVE_WORD_PATTERN.search(name[1])]
        for name, next_name in zip_longest(names, names[1:]):
            if name.end() >= value_end:
                value_end = _find_value_end(text, name.end(), indent)
                for start, end in _iter_candidates(text, name.end(), value_end):
                    yield start, end, MIN_VALUE_BYTES
            # A nested value, such as a query string parameter, ends before the next name.
            limit = (
                next_name.start() - 1
                if next_name and name.end() < assigned_end
                else line_end
            )
            if value := _ASSIGNED_VALUE_PATTERN.match(text, name.end(), limit):
                assigned_end = max(assigned_end, value.end())
                yield *value.span(value.lastindex), MIN_VALUE_BYTES


def _iter_candidates(text: str, start: int, end: int) -> Iterator[tuple[int, int]]:
    for pattern in (
        _BASE64_RUN_PATTERN,
        _DOTTED_TOKEN_PATTERN,
        *_QUOTED_VALUE_PATTERNS,
    ):
        yield from (match.span(1) for match in pattern.finditer(text, start, end))


def _find_value_end(text: str, start: int, indent: int) -> int:
    """Return the end offset of a multiline string, bracketed expression or indented block."""
    if multiline_string := _MULTILINE_STRING_PATTERN.match(text, start):
        return multiline_string.end()
    if _BRACKET_OPENING_PATTERN.match(text, start):
        depth = 0
        for token in _BRACKET_OR_STRING_PATTERN.finditer(text, start):
            depth += bool(token[1]) - bool(token[2])
            if not depth:
                return token.end()
        return len(text)
    if opening := _BLOCK_OPENING_PATTERN.match(text, start):
        block_pattern = re.compile(rf"(?:\s*\n[ \t]{{{indent}}}(?:[ \t]|- )[^\n]*)*+")
        return block_pattern.match(text, opening.end()).end()
    return start


def _redact_spans(text: str, spans: list[Span]) -> str | None:
    segments, position = [], 0
    for _, start, end in spans:
        if start > position or not segments:
            segments.append(text[position:start])
        position = max(position, end)
    return REDACTION_PLACEHOLDER.join([*segments, text[position:]]) if spans else None


def _scan_text_column(
    text: Column, identifiers: Sequence[str], min_novelty: float
) -> Column:
    span_type = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
    result_type = pa.struct({"spans": pa.list_(span_type), "redacted": pa.string()})

    @arrow_udf(
        "spans array<struct<kind: string, start: long, end: long>>, redacted string"
    )
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = NoveltyScorer(identifiers)

        def scan_and_redact(value: str) -> tuple[list[Span], str | None]:
            spans = find_secrets(value, scorer, min_novelty)
            return spans, _redact_spans(value, spans)

        for texts in batches:
            yield pa.array(
                [scan_and_redact(value.as_py()) for value in texts], result_type
            )

    return scan(text)
