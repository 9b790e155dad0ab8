"""Detect toxic passages and score documents by how unlikely those passages are in clean text.

See Karlin and Altschul, "Applications and statistics for multiple high-scoring segments in
molecular sequences", 1993.

A word's score is its toxic-to-clean log-odds minus a small penalty, and passages are the maximal
scoring segments. Unlike a mean, this does not dilute a short insult in a long text. A clean text
of n words is expected to have rate * n * exp(-decay * s) passages that score at least s. Fitting
this extreme-value distribution on clean texts makes passages comparable across text lengths.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_set,
    exp,
    explode,
    expm1,
    lit,
    ln,
    log1p,
    sha2,
    size,
    transform,
    unhex,
    when,
)

from cartwright.functions.columns import sum_or_zero
from cartwright.llm.corpus import select_texts
from cartwright.llm.log_odds import (
    UNSEEN_WEIGHT_INDEX,
    Lexicon,
    learn_lexicon,
    tokenize_letter_runs,
)
from cartwright.llm.scoring_segments import find_maximal_segments
from cartwright.llm.word_arrays import concat_text_bytes, split_text_batches
from cartwright.operators.membership import split_by_bloom_filter
from cartwright.sources.scratch import materialize, release

WORD_PENALTY = 0.3

# The logistic curve is fitted on a histogram of evidence, with this many bins per unit.
_BINS_PER_UNIT = 100
_NEWTON_STEPS = 50

_PASSAGES_SCHEMA = """
    doc_id long, label int, n_words long,
    passages array<struct<start: long, end: long, score: double>>"""


@dataclass(frozen=True)
class NullDistribution:
    """Passage scores in clean text: passages per word and their exponential decay with score."""

    rate: float
    decay: float

    def log_chance(self, score: Column, n_words: Column) -> Column:
        """Return the log p-value of a passage score in a clean text of ``n_words`` words."""
        log_expected = ln(self.rate * n_words) - self.decay * score
        # In the far tail the p-value equals the expected count, and exp() would underflow.
        return when(log_expected < -30, log_expected).otherwise(
            ln(-expm1(-exp(log_expected)))
        )

    def evidence(self, passages: Column, n_words: Column) -> Column:
        """Return ``log1p`` of the total surprisal of all passages."""
        surprisal = aggregate(
            passages,
            lit(0.0),
            lambda acc, passage: acc - self.log_chance(passage.score, n_words),
        )
        return log1p(surprisal)


@dataclass(frozen=True)
class ToxicityModel:
    """Word weights, the null distribution, and a linear map from evidence to toxicity log-odds."""

    lexicon: Lexicon
    law: NullDistribution
    intercept: float
    slope: float


def train_toxicity(
    docs: DataFrame, labels: DataFrame, max_terms: int = 2**19
) -> ToxicityModel:
    """Train on the documents whose ``doc_id`` has a ``toxic`` value of 0 or 1 in ``labels``.

    Texts are deduplicated per label, so a text with both labels counts for both. Rows with any
    other label are ignored. ``max_terms`` bounds the size of the model, which is sent to every
    task. The null distribution and calibration are fitted on the same texts, using leave-one-out
    scores. With no labelled texts, the model scores every text 0.5.
    """
    valid_labels = materialize(
        labels.filter(col("toxic").isin(0, 1))
        .select("doc_id", col("toxic").cast("int").alias("label"))
        .distinct()
    )
    examples = materialize(_join_labels(docs, valid_labels))
    lexicon = learn_lexicon(examples, max_terms)
    doc_passages = materialize(_find_passages(examples, lexicon))
    null_distribution = _fit_null_distribution(doc_passages.filter("label = 0"))

    evidence = null_distribution.evidence(col("passages"), col("n_words"))
    bins = doc_passages.groupBy(
        F.round(_BINS_PER_UNIT * evidence) / _BINS_PER_UNIT, "label"
    ).count()
    coefficients = _fit_platt_scaling(
        *np.array(sorted(bins.collect()), float).reshape(-1, 3).T
    )
    release(valid_labels, examples, doc_passages)
    return ToxicityModel(lexicon, null_distribution, *coefficients)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, max_p_value: float = 0.01
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``score`` (toxicity probability) and ``passages`` per row.

    Each passage has ``start`` and ``end`` offsets in code points, a ``score``, and a p-value,
    ``chance``: the probability that a clean text of this length has a passage scoring as high.
    Passages with a p-value up to ``max_p_value`` are listed. Weaker ones also add to the document's
    score and may be jointly significant, so they are listed too when that score exceeds 0.5.

    Scores depend only on the text, so identical texts tie and duplicate rows are preserved. A text
    without words has no passages and gets the model's minimum score. Requires no shuffle.
    """
    n_words = col("n_words")

    def with_p_value(passage: Column) -> Column:
        return passage.withField(
            "chance", exp(model.law.log_chance(passage.score, n_words))
        )

    def is_significant(passage: Column) -> Column:
        return (passage.chance <= max_p_value) | (col("score") > 0.5)

    log_odds = model.intercept + model.slope * model.law.evidence(
        col("passages"), n_words
    )
    significant = F.filter(transform("passages", with_p_value), is_significant)
    return (
        _find_passages(
            select_texts(docs, lit(UNSEEN_WEIGHT_INDEX).alias("label")), model.lexicon
        )
        # Exploding a one-element array stops the optimizer from recomputing the score per passage.
        .withColumn("score", explode(array(1 / (1 + exp(-log_odds))))).select(
            "doc_id", "n_words", "score", significant.alias("passages")
        )
    )


def _join_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return one row per distinct text and label. Labels join to digests, so texts shuffle once."""
    candidates, _ = split_by_bloom_filter(select_texts(docs), labels, "doc_id")
    texts = candidates.withColumn("digest", unhex(sha2("text", 256)))
    return (
        texts.unionByName(
            texts.drop("text").join(labels, "doc_id"), allowMissingColumns=True
        )
        .groupBy("digest")
        .agg(F.min("doc_id"), F.max("text"), collect_set("label"))
        .toDF("digest", "doc_id", "text", "labels")
        .select("doc_id", "text", explode("labels").alias("label"))
    )


def _find_passages(texts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Find all maximal segments of each text, using the weights selected by its ``label``."""
    return texts.mapInArrow(partial(_scan, lexicon=lexicon), _PASSAGES_SCHEMA)


def _scan(
    batches: Iterable[pa.RecordBatch], lexicon: Lexicon
) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches):
        data, offsets = concat_text_bytes(batch["text"])
        words = tokenize_letter_runs(data, offsets)
        n_words = np.diff(words.firsts)
        rows = lexicon.rows_of(words.spellings)[words.codes]
        scores = (
            lexicon.weights[rows, np.repeat(batch["label"].to_numpy(), n_words)]
            - WORD_PENALTY
        )

        segments_by_text = [
            find_maximal_segments(text_scores)
            for text_scores in np.split(scores, words.firsts[1:-1])
        ]
        n_segments = [len(segments) for segments in segments_by_text]
        segments = np.array(
            [segment for text_segments in segments_by_text for segment in text_segments]
        ).reshape(-1, 3)
        text_indices = np.repeat(np.arange(len(batch)), n_segments)
        first_words, ends = (
            segments[:, :2].astype(np.int64).T + words.firsts[text_indices]
        )

        last_word_lengths = pc.binary_length(words.spellings).to_numpy()[
            words.codes[ends - 1]
        ]
        byte_offsets = [
            offsets[text_indices],
            words.starts[first_words],
            words.starts[ends - 1] + last_word_lengths,
        ]
        continuation_offsets = np.flatnonzero(data & 0xC0 == 0x80)
        text_starts, starts, ends = (
            pos - continuation_offsets.searchsorted(pos) for pos in byte_offsets
        )
        passages = pa.StructArray.from_arrays(
            [starts - text_starts, ends - text_starts, segments[:, 2]],
            ["start", "end", "score"],
        )
        passage_lists = pa.ListArray.from_arrays(
            np.cumsum([0, *n_segments], dtype=np.int32), passages
        )
        columns = [batch["doc_id"], batch["label"], n_words, passage_lists]
        yield pa.record_batch(columns, ["doc_id", "label", "n_words", "passages"])


def _fit_null_distribution(clean_docs: DataFrame) -> NullDistribution:
    """Fit by maximum likelihood, smoothed with a pseudo-count of one word, a passage of score 1."""
    score_sum = aggregate("passages.score", lit(0.0), lambda acc, score: acc + score)
    metrics = ("n_words", size("passages"), score_sum)
    n_words, n_passages, total_score = clean_docs.agg(
        *(sum_or_zero(metric) + 1 for metric in metrics)
    ).first()
    return NullDistribution(rate=n_passages / n_words, decay=n_passages / total_score)


def _fit_platt_scaling(
    evidence: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> tuple[float, float]:
    """Fit a logistic regression and return its intercept and non-negative slope.

    Platt's label smoothing keeps the coefficients finite.
    """
    n_toxic = counts @ labels
    n_clean = counts @ (1 - labels)
    intercept_only = np.array([np.log((n_toxic + 1) / (n_clean + 1)), 0.0])
    targets = np.where(labels == 1, (n_toxic + 1) / (n_toxic + 2), 1 / (n_clean + 2))
    features = np.stack([np.ones_like(evidence), evidence], axis=1)

    def log_loss(coefficients: np.ndarray) -> float:
        return counts @ (
            np.logaddexp(0, features @ coefficients)
            - targets * (features @ coefficients)
        )

    coefficients = intercept_only
    for _ in range(_NEWTON_STEPS):
        probs = np.exp(-np.logaddexp(0, -features @ coefficients))
        hessian = features.T * (counts * probs * (1 - probs)) @ features
        step = np.linalg.pinv(hessian) @ (features.T @ (counts * (targets - probs)))
        coefficients = min(
            (coefficients + step / 2**halvings for halvings in range(20)), key=log_loss
        )
    return tuple((coefficients if coefficients[1] > 0 else intercept_only).tolist())
