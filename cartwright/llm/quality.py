"""Quality classifier that rejects documents with high perplexity under a model of trusted text."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    expr,
    floor,
    greatest,
    lit,
    log10,
    log2,
    struct,
    xxhash64,
)

from cartwright.llm.corpus import select_texts
from cartwright.llm.kneser_ney import compute_perplexities, train_kneser_ney
from cartwright.operators.joins import lookup
from cartwright.sources.scratch import materialize, release

MIN_HELD_OUT_TEXTS = 3

# Quantiles are computed from a histogram of log10 perplexity with this many bins per unit.
_BINS_PER_DECADE = 1000


def classify_quality(
    docs: DataFrame,
    trusted_ids: DataFrame,
    order: int = 3,
    max_training_docs: int = 4000,
    quantile: float = 0.95,
    tolerance: float = 3.0,
) -> DataFrame:
    """Classify documents by their perplexity under a model trained on trusted text.

    Returns ``doc_id``, ``lang``, ``n_tokens``, ``perplexity``, ``threshold`` and ``keep`` for each
    document. ``docs`` must also have a ``lang`` column, and ``trusted_ids`` holds the ``doc_id``
    of known-good documents.

    A Kneser-Ney model is trained on half of the distinct trusted texts, sampled by hash and capped
    at ``max_training_docs``, and then scores every document. A language's threshold is
    ``tolerance`` times the perplexity ``quantile`` of its held-out trusted texts, so it is not
    affected by duplicates or by the fraction of low-quality text in the corpus. The threshold is
    raised for lengths at which held-out texts have higher perplexity, as short ones do. The
    multiplier is the same quantile of their perplexity relative to their language's, computed in
    power-of-two length bands across all languages. Bands with fewer than ``MIN_HELD_OUT_TEXTS``
    held-out texts are not adjusted.

    A document is kept if its perplexity is at or below its threshold. A null language is treated
    as a separate language. A language with fewer than ``MIN_HELD_OUT_TEXTS`` held-out texts falls
    back to the global quantile, so even good text is rejected if nothing similar is trusted. If
    there are no held-out texts at all, every document is kept. An empty text is scored by the
    probability that a trusted text ends immediately. Rows with the same id are scored together
    and produce one output row.
    """
    doc_metadata = materialize(
        select_texts(docs, col("lang").cast("string"))
        .groupBy("doc_id")
        .agg(F.min("lang").alias("lang"), F.min(xxhash64("text")).alias("text_hash"))
        .join(
            trusted_ids.select("doc_id", lit(True).alias("trusted")).distinct(),
            "doc_id",
            "left",
        )
    )
    training_sample = materialize(
        doc_metadata.filter("trusted AND text_hash < 0")
        .groupBy("text_hash")
        .agg(F.min("doc_id").alias("doc_id"))
        .orderBy("text_hash")
        .limit(max_training_docs)
    )
    model = train_kneser_ney(
        select_texts(docs).join(broadcast(training_sample), "doc_id", "semi"), order
    )
    scores = materialize(compute_perplexities(docs, model).join(doc_metadata, "doc_id"))
    release(doc_metadata, model.grams)

    training_hashes = broadcast(
        training_sample.select("text_hash", lit(True).alias("trained_on"))
    )
    is_held_out = col("trusted") & col("trained_on").isNull()
    flagged_scores = scores.join(training_hashes, "text_hash", "left").withColumn(
        "held_out", is_held_out
    )
    return apply_thresholds(flagged_scores, quantile, tolerance)


def apply_thresholds(scores: DataFrame, quantile: float, tolerance: float) -> DataFrame:
    """Apply the thresholding step of ``classify_quality`` to precomputed scores.

    ``scores`` must have ``doc_id``, ``lang``, ``n_tokens``, ``perplexity``, ``text_hash`` and a
    ``held_out`` flag marking the trusted texts excluded from training.
    """
    scores = scores.withColumns(
        {"language": struct("lang"), "band": floor(log2("n_tokens"))}
    )
    held_out = scores.filter("held_out")
    has_enough_texts = col("n_texts") >= MIN_HELD_OUT_TEXTS
    language_quantiles = materialize(
        _compute_perplexity_quantiles(held_out, quantile, "language").filter(
            has_enough_texts
        )
    )
    global_quantile = _compute_perplexity_quantiles(held_out, quantile).first()[
        "quantile"
    ]
    baseline = coalesce("quantile", lit(global_quantile))

    relative_scores = lookup(held_out, language_quantiles, "language").withColumn(
        "perplexity", col("perplexity") / baseline
    )
    band_quantiles = _compute_perplexity_quantiles(
        relative_scores, quantile, "band"
    ).filter(has_enough_texts)
    band_quantiles = materialize(
        band_quantiles.select("band", col("quantile").alias("allowance"))
    )
    threshold = tolerance * baseline * greatest("allowance", lit(1.0))
    return (
        lookup(lookup(scores, language_quantiles, "language"), band_quantiles, "band")
        .select(
            "doc_id", "lang", "n_tokens", "perplexity", threshold.alias("threshold")
        )
        .withColumn("keep", coalesce(col("perplexity") <= col("threshold"), lit(True)))
    )


def _compute_perplexity_quantiles(
    scores: DataFrame, quantile: float, *group_cols: str
) -> DataFrame:
    """Compute each group's perplexity quantile over distinct texts, rounded up to a bin edge."""
    # The aggregation buffer holds one count per distinct bin, regardless of the number of texts.
    quantile_bin = expr(f"percentile_disc({quantile}) WITHIN GROUP (ORDER BY bin)")
    return (
        scores.groupBy(*group_cols, "text_hash")
        .agg(ceil(_BINS_PER_DECADE * log10(F.min("perplexity"))).alias("bin"))
        .groupBy(*group_cols)
        .agg(
            F.pow(10.0, quantile_bin / _BINS_PER_DECADE).alias("quantile"),
            count("*").alias("n_texts"),
        )
    )
