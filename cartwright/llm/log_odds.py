"""Find words that distinguish two classes of texts, using log-odds ratios with a Dirichlet prior.

See Monroe, Colaresi and Quinn, "Fightin' words: lexical feature selection and evaluation for
identifying the content of political conflict", 2008.

The prior splits each term's pseudocounts between the classes in proportion to their sizes, so a
term starts out neutral. A stem's weight is zero clamped to the credible interval of its log-odds,
and a word's weight is its stem's weight clamped to the word's own interval. As a result,
insignificant differences get no weight, unseen inflections fall back to their stem, and frequent
words are weighted by their own counts.
"""

import unicodedata
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    desc,
    greatest,
    least,
    left,
    lit,
    ln,
    sqrt,
    struct,
    when,
    zeroifnull,
)

from cartwright.functions.columns import sum_or_zero
from cartwright.llm.word_arrays import (
    WordBatch,
    split_words,
    count_distinct_pairs,
    concat_text_bytes,
    split_text_batches,
)
from cartwright.operators.joins import salted_lookup
from cartwright.sources.scratch import materialize, release

STEM_CHARS = 5
PRIOR_PSEUDOCOUNT = 8.0
STANDARD_ERRORS = 3.0

# Suffix that distinguishes stems from words, which never contain it.
_STEM_MARKER = "-"
_SEPARATOR, _LETTER, _IDEOGRAPH = range(3)

# Per-class counts to hold out when scoring a class 0 training text, a class 1 one, or unseen text.
_LEAVE_ONE_OUT_COUNTS = {"without_0": (1, 0), "without_1": (0, 1), "weight": (0, 0)}
UNSEEN_WEIGHT_INDEX = 2


class Lexicon(NamedTuple):
    """Words and stems with one row of ``weights`` each, plus a final zero row for unknown terms.

    Column ``UNSEEN_WEIGHT_INDEX`` holds the weights from the full training set. Columns 0 and 1
    exclude one text of that class, for leave-one-out scoring of training texts.
    """

    terms: pa.Array
    weights: np.ndarray

    def rows_of(self, tokens: pa.Array) -> np.ndarray:
        """Return each word's row index, falling back to its stem's row and then the zero row."""
        words, stems = _extract_words_and_stems(tokens)
        row_indices = pc.coalesce(
            pc.index_in(words, self.terms), pc.index_in(stems, self.terms)
        )
        return row_indices.fill_null(len(self.terms)).to_numpy()


def tokenize_letter_runs(data: np.ndarray, offsets: np.ndarray) -> WordBatch:
    """Tokenize runs of letters and accents in any script. Each wide (CJK) character is one word."""
    char_classes = ((data | 0x20) - ord("a") < 26).astype(np.uint8)
    non_ascii_indices = np.flatnonzero(data >= 0x80)
    non_ascii_bytes = data[non_ascii_indices]
    code_points = pa.array(
        np.frombuffer(non_ascii_bytes.tobytes().decode().encode("utf-32-le"), "<u4")
    )
    code_points = code_points.dictionary_encode()
    class_lookup = np.array(
        [_classify_character(chr(code)) for code in code_points.dictionary.to_pylist()],
        np.uint8,
    )
    char_classes[non_ascii_indices] = class_lookup[code_points.indices.to_numpy()][
        np.cumsum(non_ascii_bytes >= 0xC0) - 1
    ]

    is_word_start = (char_classes != np.roll(char_classes, 1)) | (
        (char_classes == _IDEOGRAPH) & (data >= 0xC0)
    )
    return split_words(data, offsets, char_classes != _SEPARATOR, is_word_start)


def learn_lexicon(examples: DataFrame, max_terms: int) -> Lexicon:
    """Learn term weights from all (``text``, ``label``) rows; positive weights indicate label 1.

    Terms are lowercased and counted once per text. The lexicon keeps stems with a nonzero weight
    and words whose weight differs from their stem's, up to the ``max_terms`` that deviate most.
    """
    counts = materialize(
        examples.mapInArrow(_count_terms, "term string, n_0 long, n_1 long")
        .groupBy("term")
        .agg(F.sum("n_0").alias("n_0"), F.sum("n_1").alias("n_1"))
    )
    is_stem = col("term").endswith(_STEM_MARKER)
    class_sizes = (
        counts.filter(~is_stem)
        .agg(sum_or_zero("n_0") + 1, sum_or_zero("n_1") + 1)
        .first()
    )
    priors = [PRIOR_PSEUDOCOUNT * size / sum(class_sizes) for size in class_sizes]

    def compute_weights(terms: DataFrame, defaults: dict[str, Column]) -> DataFrame:
        weights = {
            name: _clamp_to_credible_interval(defaults[name], held_out, priors)
            for name, held_out in _LEAVE_ONE_OUT_COUNTS.items()
        }
        deviation = greatest(
            *(F.abs(col(name) - defaults[name]) for name in _LEAVE_ONE_OUT_COUNTS)
        )
        weighted_terms = terms.withColumns(weights).withColumn("departure", deviation)
        return weighted_terms.filter("departure > 0").select(
            "term", "departure", *_LEAVE_ONE_OUT_COUNTS
        )

    stem_weights = compute_weights(
        counts.filter(is_stem), dict.fromkeys(_LEAVE_ONE_OUT_COUNTS, lit(0.0))
    )
    stem = concat(left("term", lit(STEM_CHARS)), lit(_STEM_MARKER))
    words_with_stems = salted_lookup(
        counts.filter(~is_stem).withColumn("stem", stem),
        stem_weights.select(
            col("term").alias("stem"), struct(*_LEAVE_ONE_OUT_COUNTS).alias("of_stem")
        ),
        "stem",
    )
    word_weights = compute_weights(
        words_with_stems,
        {name: zeroifnull(f"of_stem.{name}") for name in _LEAVE_ONE_OUT_COUNTS},
    )
    top_terms = (
        stem_weights.union(word_weights)
        .orderBy(desc("departure"), "term")
        .limit(max_terms)
        .toArrow()
    )
    release(counts)
    weights = np.stack(
        [np.append(top_terms[name].to_numpy(), 0.0) for name in _LEAVE_ONE_OUT_COUNTS],
        axis=1,
    )
    return Lexicon(top_terms["term"].combine_chunks(), weights)


def _clamp_to_credible_interval(
    default: Column, held_out: tuple[int, int], priors: list[float]
) -> Column:
    """Clamp ``default`` to the term's credible interval, leaving it unchanged for unseen terms."""
    counts = [
        greatest(col(f"n_{label}") - n, lit(0)) for label, n in enumerate(held_out)
    ]
    smoothed_0, smoothed_1 = (n + prior for n, prior in zip(counts, priors))
    log_odds = ln(smoothed_1 / priors[1]) - ln(smoothed_0 / priors[0])
    margin = STANDARD_ERRORS * sqrt(1 / smoothed_0 + 1 / smoothed_1)
    clamped = least(greatest(default, log_odds - margin), log_odds + margin)
    return when(counts[0] + counts[1] > 0, clamped).otherwise(default)


def _classify_character(character: str) -> int:
    if unicodedata.category(character)[0] not in "LM":
        return _SEPARATOR
    return _IDEOGRAPH if unicodedata.east_asian_width(character) == "W" else _LETTER


def _extract_words_and_stems(tokens: pa.Array) -> tuple[pa.Array, pa.Array]:
    words = pc.utf8_lower(tokens)
    stems = pc.utf8_slice_codeunits(words, 0, STEM_CHARS)
    return words, pc.binary_join_element_wise(stems, _STEM_MARKER, "")


def _count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each term's document frequency per class, batch by batch."""
    for batch in split_text_batches(batches):
        words = tokenize_letter_runs(*concat_text_bytes(batch["text"]))
        labels = batch["label"].to_numpy()
        for terms in map(
            pc.dictionary_encode, _extract_words_and_stems(words.spellings)
        ):
            row_indices, term_ids, _ = count_distinct_pairs(
                words.owners, terms.indices.to_numpy()[words.codes]
            )
            counts = np.bincount(
                2 * term_ids + labels[row_indices], minlength=2 * len(terms.dictionary)
            )
            columns = [terms.dictionary, counts[::2], counts[1::2]]
            yield pa.record_batch(columns, ["term", "n_0", "n_1"])
