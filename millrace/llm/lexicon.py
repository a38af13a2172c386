"""Words and stems that indicate a document class, scored by log-odds with a Dirichlet prior.

The estimate and its variance follow Monroe, Colaresi and Quinn, "Fightin' Words" (2008).
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    count_if,
    explode,
    ln,
    sqrt,
    when,
    zip_with,
)

from millrace.llm.batches import TokenizedTexts, map_texts, split_words
from millrace.session import materialize

FOLDS = 5
# A term is included if the lower bound of its log-odds ratio (estimate minus two standard errors) reaches this.
MIN_SCORE = 1.0
_STANDARD_ERRORS = 2
# Document pseudo-count added to each term, split between the classes in proportion to their total term counts.
_PRIOR_DOCUMENTS = 2
_STEM_LENGTHS = (4, 5, 6, 7)
_MIN_PENALTY = 0.01


@dataclass(frozen=True)
class Lexicon:
    """Terms with positive scores, plus a single negative background score for all other words.

    Stems are terms ending in ``*``. Row f of ``scores`` is fitted with fold f held out, and the last
    row is fitted on all folds. The last column is all zeros and is used for out-of-vocabulary terms.
    """

    terms: pa.Array
    scores: np.ndarray
    background: float

    def score(self, words: TokenizedTexts, folds: np.ndarray) -> np.ndarray:
        """Return each word's best whole-word or stem score for its text's fold, or 0 if it is out of vocabulary."""
        indices_by_form = (
            pc.index_in(form, self.terms).fill_null(len(self.terms)).to_numpy()
            for form in (words.vocabulary, *_extract_stems(words.vocabulary))
        )
        best_scores = np.maximum.reduce(
            [self.scores[:, indices] for indices in indices_by_form]
        )
        return best_scores[folds[words.text_of_each()], words.codes]


def fit_lexicon(examples: DataFrame, max_terms: int) -> Lexicon:
    """Fit a lexicon on materialized ``text``, ``marked`` and ``fold`` rows, counting each term once per text.

    Stems are learned from words too rare to be included on their own. They generalise across
    suffixes when there are few examples, and are superseded by whole words when there are many.

    Args:
        max_terms: Maximum number of words and, separately, of stems. The highest-scoring are kept.
    """
    word_counts = materialize(_count_terms(examples, lambda vocabulary: [vocabulary]))
    positive_total, negative_total = (
        1 + (total or 0)
        for total in word_counts.agg(
            *map(_sum_of_all_folds, ("marked", "other"))
        ).first()
    )
    positive_rate = positive_total / (positive_total + negative_total)
    top_terms = _select_top_terms(word_counts, positive_rate, max_terms)
    known_words = pa.array([row.term for row in top_terms], pa.string())
    positive_oov_rate = 1 - sum(row.marked[-1] for row in top_terms) / positive_total
    negative_oov_rate = 1 - sum(row.other[-1] for row in top_terms) / negative_total

    def extract_oov_stems(vocabulary: pa.Array) -> list[pa.Array]:
        return _extract_stems(
            pc.if_else(pc.is_in(vocabulary, known_words), None, vocabulary)
        )

    top_terms += _select_top_terms(
        _count_terms(examples, extract_oov_stems), positive_rate, max_terms
    )
    return Lexicon(
        pa.array([row.term for row in top_terms], pa.string()),
        np.array([*(row.scores for row in top_terms), [0] * (FOLDS + 1)], np.float32).T,
        min(math.log(positive_oov_rate / negative_oov_rate), -_MIN_PENALTY),
    )


def _extract_stems(vocabulary: pa.Array) -> list[pa.Array]:
    lengths = pc.utf8_length(vocabulary)
    return [
        pc.if_else(
            pc.greater(lengths, stem_length),
            pc.utf8_replace_slice(vocabulary, stem_length, 2**31 - 1, "*"),
            None,
        )
        for stem_length in _STEM_LENGTHS
    ]


def _count_terms(
    examples: DataFrame, extract_forms: Callable[[pa.Array], list[pa.Array]]
) -> DataFrame:
    """Count ``marked`` and ``other`` document frequencies per ``term``: with each fold held out, then over all folds."""

    def extract_distinct_terms(texts: pa.Array) -> list[pa.Array]:
        words = split_words(texts)
        forms = extract_forms(words.vocabulary)
        terms = pa.concat_arrays(forms).dictionary_encode()
        codes = (
            terms.indices.fill_null(-1)
            .to_numpy()
            .reshape(len(forms), -1)[:, words.codes]
        )
        pairs = np.sort((words.text_of_each() << 32 | codes)[codes >= 0])
        pairs = pairs[np.diff(pairs, prepend=-1) > 0]
        offsets = pa.array(
            np.searchsorted(pairs >> 32, np.arange(len(texts) + 1)), pa.int32()
        )
        return [
            pa.ListArray.from_arrays(offsets, terms.dictionary.take(pairs & 0xFFFFFFFF))
        ]

    def count_out_of_fold(in_class: Column) -> Column:
        return array(
            *(count_if(in_class & (col("fold") != fold)) for fold in range(FOLDS + 1))
        )

    return (
        map_texts(
            examples, ["marked", "fold"], extract_distinct_terms, "terms array<string>"
        )
        .select("marked", "fold", explode("terms").alias("term"))
        .groupBy("term")
        .agg(
            count_out_of_fold(col("marked")).alias("marked"),
            count_out_of_fold(~col("marked")).alias("other"),
        )
    )


def _sum_of_all_folds(counts: str) -> Column:
    return F.sum(col(counts)[FOLDS])


def _select_top_terms(counts: DataFrame, positive_rate: float, limit: int) -> list[Row]:
    def score_term(positives: Column, negatives: Column) -> Column:
        positives = positives + _PRIOR_DOCUMENTS * positive_rate
        negatives = negatives + _PRIOR_DOCUMENTS * (1 - positive_rate)
        estimate = ln(positives / negatives) - math.log(
            positive_rate / (1 - positive_rate)
        )
        lower_bound = estimate - _STANDARD_ERRORS * sqrt(1 / positives + 1 / negatives)
        return when(lower_bound >= MIN_SCORE, lower_bound).otherwise(0.0)

    candidates = counts.where(col("marked")[FOLDS] > 0)
    scored = candidates.withColumn("scores", zip_with("marked", "other", score_term))
    best_score = array_max("scores")
    return (
        scored.where(best_score > 0)
        .orderBy(best_score.desc(), "term")
        .limit(limit)
        .collect()
    )
