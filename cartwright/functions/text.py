"""Text normalisation, tokenisation, and parsing of URLs and CSV records."""

import re
import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    translate,
    trim,
)

from cartwright.functions.columns import ColumnOrName, as_column

# One CSV field: either quoted with embedded quotes doubled, or containing no commas or quotes.
# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_CSV_FIELD_PATTERN = r'(?: *+"(?:[^"]++|"")*+" *+|[^,"]*+)'


def normalize_text(text: ColumnOrName, spaces: str = " ") -> Column:
    """Lowercase, collapse runs of the ``spaces`` pattern to one space, and trim; null if empty."""
    return nullif(trim(regexp_replace(lower(text), f"{spaces}+", " ")), lit(""))


def ascii_upper(text: ColumnOrName) -> Column:
    """Uppercase ASCII letters only, so codes that differ in non-ASCII letters stay distinct."""
    return translate(text, string.ascii_lowercase, string.ascii_uppercase)


def tokenize_words(text: ColumnOrName) -> Column:
    """Split text in any script into lowercase word tokens, treating each emoji as a token."""
    lowercased = lower(coalesce(text, lit("")))
    return regexp_extract_all(lowercased, lit(r"[\p{L}\p{M}\p{N}]+|\p{So}"), 0)


def extract_url_parameter(url: ColumnOrName, name: str) -> Column:
    """Extract the undecoded value of the first query parameter called ``name``; empty if absent.

    Unlike ``parse_url``, this also accepts malformed URLs.
    """
    query = regexp_extract(url, r"^[^?#]*+\?([^#]*+)", 1)
    return regexp_extract(query, rf"(?:^|&){re.escape(name)}(?:=([^&]*+)|&|\z)", 1)


def is_csv_record(line: ColumnOrName, n_fields: int | None = None) -> Column:
    """Check whether a line is one well-formed CSV record, with ``n_fields`` fields if specified.

    ``from_csv`` silently repairs stray and unclosed quotes, so it cannot be used to reject them.
    """
    quantifier = "*+" if n_fields is None else f"{{{n_fields - 1}}}"
    return as_column(line).rlike(
        rf"^{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN}){quantifier}\z"
    )


def extract_csv_field(line: ColumnOrName, position: int) -> Column:
    """Extract the unquoted, trimmed field at a zero-based position in a well-formed CSV record."""
    field = trim(
        regexp_extract(
            line, rf"^(?:{_CSV_FIELD_PATTERN},){{{position}}}({_CSV_FIELD_PATTERN})", 1
        )
    )
    return trim(replace(regexp_replace(field, r'^"|"\z', ""), lit('""'), lit('"')))
