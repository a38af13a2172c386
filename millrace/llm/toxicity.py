"""Detect toxic passages as maximal scoring segments of word log-odds, assessed with extreme-value statistics.

In clean text of n words, the expected number of segments scoring at least S is about
``K * n * exp(-decay * S)`` (Karlin and Altschul, 1990). This is a passage's E-value, so longer documents
need higher scores to be significant. A document's evidence is the sum of ``-ln E`` over its passages.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    bool_or,
    broadcast,
    col,
    count,
    count_if,
    exp,
    explode,
    get,
    greatest,
    least,
    lit,
    ln,
    log1p,
    pmod,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
)

from millrace.functions.jsons import eval_once
from millrace.llm.batches import map_texts, split_words
from millrace.llm.columns import text_or_empty
from millrace.llm.lexicon import FOLDS, MIN_SCORE, Lexicon, fit_lexicon
from millrace.llm.segments import find_maximal_segments
from millrace.session import materialize

# Excesses are right-censored at this value, so that toxic text mislabelled as clean can't flatten the fitted tail.
_CENSORED_EXCESS = 10.0
# Pseudo-count of clean segments that shrinks the fit towards a decay of 1, the value for exact log-odds.
_PRIOR_SEGMENTS = 5
_RIDGE_PENALTY = 0.01


@dataclass(frozen=True)
class TailModel:
    """Exponential tail of segment scores in clean text, with a per-word segment ``rate`` and a score ``decay``."""

    rate: float
    decay: float

    def surprise(self, segment: Column) -> Column:
        """Return ``-ln E`` for a segment in a text of ``n_words`` words."""
        return self.decay * (segment["score"] - MIN_SCORE) - ln(
            self.rate * col("n_words")
        )

    def evidence(self) -> Column:
        """Sum ``-ln E`` over the ``segments`` with an E-value below 1."""
        zero = lit(0.0)
        return aggregate(
            "segments",
            zero,
            lambda acc, segment: acc + greatest(self.surprise(segment), zero),
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Model fitted by :func:`fit_toxicity`. A document's log-odds are linear in ``ln(1 + evidence)``."""

    lexicon: Lexicon
    tail: TailModel
    intercept: float
    slope: float


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 100_000,
    max_terms: int = 25_000,
) -> ToxicityModel:
    """Fit a toxicity model on the documents that have a ``toxic`` value of 1 or 0 in ``labels``.

    Exact duplicates and most near-duplicates count as one example. The tail model and the probability
    calibration are fitted on out-of-fold scores, so no example is scored by a lexicon trained on it.

    Null labels and ids are skipped, and an id with conflicting labels is treated as toxic. If there
    are no toxic examples, every text scores 0.5 or less.

    Args:
        max_examples: Maximum number of labelled ids to use, which bounds the broadcast size. Above
            this limit, ids are sampled by hash.
        max_terms: Maximum number of words, and of stems, in the lexicon.
    """
    sampled_labels = (
        labels.where(col("toxic").isNotNull())
        .groupBy("doc_id")
        .agg(bool_or(col("toxic").cast("int") == 1).alias("marked"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    examples = materialize(
        docs.select("doc_id", text_or_empty().alias("text"))
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy(_minhash_key(col("text")).alias("family"), "marked")
        .agg(F.min("text").alias("text"))
        .select("marked", pmod("family", lit(FOLDS)).alias("fold"), "text")
    )
    lexicon = fit_lexicon(examples, max_terms)
    out_of_fold = materialize(_extract_segments(examples, "marked", lexicon))
    tail = _fit_tail(out_of_fold.where(~col("marked")))
    evidence_bins = out_of_fold.groupBy(F.round(log1p(tail.evidence()), 2)).agg(
        count_if("marked"), count("*")
    )
    return ToxicityModel(
        lexicon,
        tail,
        *_fit_logistic(np.array(sorted(evidence_bins.collect()), float).reshape(-1, 3)),
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, max_evalue: float = 0.05
) -> DataFrame:
    """Score the full text of each document in one pass, without a shuffle. Scores depend only on the text.

    Null and empty texts have no passages and get the zero-evidence score. Consecutive repeats of a
    word count once. Duplicate rows are scored individually, null ids are passed through, other
    columns are ignored, and empty input returns no rows.

    Returns:
        ``doc_id``, ``score`` (the probability of being toxic), ``evidence`` and ``passages``: segments
        with an E-value up to ``max_evalue``, with ``start`` and exclusive ``end`` offsets in code points.
    """

    def with_evalue(segment: Column) -> Column:
        return segment.withField("evalue", exp(-model.tail.surprise(segment)))

    passages = F.filter(
        transform("segments", with_evalue),
        lambda passage: passage["evalue"] <= max_evalue,
    )
    return _extract_segments(
        docs.select("doc_id", lit(FOLDS).alias("fold"), "text"), "doc_id", model.lexicon
    ).select(
        "doc_id",
        _probability(model).alias("score"),
        model.tail.evidence().alias("evidence"),
        passages.alias("passages"),
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.7
) -> DataFrame:
    """Return the documents that :func:`score_toxicity` scores below ``threshold``, preserving all columns."""
    packed = docs.select(struct("*").alias("row"), lit(FOLDS).alias("fold"), "text")
    return (
        _extract_segments(packed, "row", model.lexicon)
        .where(_probability(model) < threshold)
        .select("row.*")
    )


def _probability(model: ToxicityModel) -> Column:
    return 1 / (1 + exp(-model.intercept - model.slope * log1p(model.tail.evidence())))


def _minhash_key(text: Column) -> Column:
    """Hash the two smallest five-word shingle hashes into a key that near-duplicates are likely to share."""

    def hash_shingles(words: Column) -> Column:
        return transform(
            words,
            lambda word, i: xxhash64(
                word, *(get(words, i + offset) for offset in range(1, 5))
            ),
        )

    return xxhash64(
        F.slice(
            sort_array(array_distinct(eval_once(split(text, " "), hash_shingles))), 1, 2
        )
    )


def _extract_segments(
    df: DataFrame, passthrough_column: str, lexicon: Lexicon
) -> DataFrame:
    """Compute each text's ``n_words`` and maximal ``segments``, using lexicon scores with the row's ``fold`` held out."""

    def segment_batch(texts: pa.Array, folds: pa.Array) -> tuple:
        words = split_words(texts)
        scores = lexicon.score(words, folds.to_numpy())
        text_indices = words.text_of_each()
        scores[1:][
            (words.codes[1:] == words.codes[:-1])
            & (text_indices[1:] == text_indices[:-1])
        ] = 0
        hits = np.flatnonzero(scores)
        starts = words.starts[hits]
        ends = starts + pc.utf8_length(words.vocabulary).to_numpy()[words.codes[hits]]
        # Words between two hits all have the background score, so collapse each gap into a single run.
        gaps = np.diff(hits, append=len(scores)) - 1
        run_scores = (
            np.column_stack((scores[hits], gaps * lexicon.background)).ravel().tolist()
        )
        hit_offsets = np.searchsorted(hits, words.offsets).tolist()
        segments = [
            [
                (starts[hit_start + start // 2], ends[hit_start + end // 2], score)
                for start, end, score in find_maximal_segments(
                    run_scores[2 * hit_start : 2 * hit_end]
                )
            ]
            for hit_start, hit_end in zip(hit_offsets, hit_offsets[1:], strict=False)
        ]
        return np.diff(words.offsets), segments

    output_schema = "n_words bigint, segments array<struct<start: bigint, end: bigint, score: double>>"
    return map_texts(
        df, [passthrough_column], segment_batch, output_schema, arguments=["fold"]
    )


def _fit_tail(clean_examples: DataFrame) -> TailModel:
    """Fit a peaks-over-threshold model to clean text, assuming a constant segment rate and exponential excesses."""
    excess = col("segment.score") - MIN_SCORE
    n_words = clean_examples.agg(F.sum("n_words")).first()[0] or 0
    n_segments, n_uncensored, exposure = (
        clean_examples.select(explode("segments").alias("segment"))
        .agg(
            count("*"),
            count_if(excess < _CENSORED_EXCESS),
            F.sum(least(excess, lit(_CENSORED_EXCESS)).cast("decimal(12, 6)")),
        )
        .first()
    )
    return TailModel(
        (n_segments + 1) / (n_words + 1),
        (n_uncensored + _PRIOR_SEGMENTS) / (float(exposure or 0) + _PRIOR_SEGMENTS),
    )


def _fit_logistic(bins: np.ndarray) -> tuple[float, float]:
    """Fit a logistic intercept and slope to (log evidence, toxic count, total count) rows with damped Newton steps."""
    log_evidence, n_toxic, n_total = bins.T
    design_matrix = np.column_stack((np.ones(len(bins)), log_evidence))
    weights = np.zeros(2)
    for _ in range(200):
        probs = (1 + np.tanh(design_matrix @ weights / 2)) / 2
        gradient = (
            design_matrix.T @ (n_toxic - n_total * probs) - _RIDGE_PENALTY * weights
        )
        hessian = design_matrix.T * (
            n_total * probs * (1 - probs)
        ) @ design_matrix + _RIDGE_PENALTY * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        weights += step / max(math.hypot(*step), 1)
    return tuple(weights.tolist())
