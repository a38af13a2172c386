"""Selection of documents that resemble a target corpus, by importance resampling (Xie et al., 2023).

The target and raw corpora are each modelled as a bag of hashed unigrams and bigrams. A document's
weight is its target-to-raw likelihood ratio. Adding Gumbel noise to the log-weights and taking the
top k is equivalent to weighted sampling without replacement.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc, col, desc, lit, ln, shiftrightunsigned, xxhash64

from millrace.llm.batches import iter_chunks, map_texts, split_words
from millrace.llm.columns import row_key, text_or_empty
from millrace.llm.frames import with_rank

BUCKETS = 10_000
# An odd constant with well-mixed bits: 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def resample(
    docs: DataFrame,
    target: DataFrame,
    fraction: float,
    num_buckets: int = BUCKETS,
    seed: int = 0,
) -> DataFrame:
    """Weight documents against the target's ``text`` and select a fraction of them, rounded to whole rows.

    Both models are fitted on all rows without truncation. The noise is derived from a hash of the
    seed, id and text, so the sample is deterministic across reruns and task retries.

    Null and empty texts have a log-weight of 0. If the target has no words, all log-weights are 0
    and the sample is uniform. Ties on the sampling key go to the lower id. Duplicate rows get the
    same noise and adjacent ranks. Null ids are preserved, other columns are ignored, and empty
    input returns no rows.

    Returns:
        ``doc_id``, ``log_weight``, ``sampling_key`` (log-weight plus noise), ``rank`` (zero-based) and ``selected``.
    """
    if not 0 <= fraction <= 1:
        raise ValueError("the share must be from 0 to 1")
    log_ratios = _log_ratios(
        count_ngrams(target, num_buckets), count_ngrams(docs, num_buckets)
    )

    def compute_log_weights(texts: pa.Array) -> list[np.ndarray]:
        text_indices, bucket_indices = hash_ngrams(texts, num_buckets)
        return [
            np.bincount(text_indices, log_ratios[bucket_indices], len(texts)).astype(
                float
            )
        ]

    weighted = map_texts(
        docs.select(row_key().alias("key"), "text"),
        ["key"],
        compute_log_weights,
        "log_weight double",
    )
    perturbed = weighted.withColumn(
        "sampling_key", col("log_weight") + gumbel_noise(xxhash64(lit(seed), "key"))
    )
    ranked = with_rank(perturbed, desc("sampling_key"), asc("key"))
    is_selected = col("rank") < round(fraction * ranked.count())
    return ranked.select(
        "key.doc_id",
        "log_weight",
        "sampling_key",
        "rank",
        is_selected.alias("selected"),
    )


def count_ngrams(df: DataFrame, num_buckets: int) -> np.ndarray:
    """Count unigrams and bigrams per hash bucket across all texts. Each task emits at most one count per bucket."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(num_buckets, np.int64)
        for chunk in iter_chunks(batches):
            counts += np.bincount(
                hash_ngrams(chunk["text"], num_buckets)[1], minlength=num_buckets
            )
        yield pa.record_batch(
            {"bucket": np.flatnonzero(counts), "ngrams": counts[counts > 0]}
        )

    partial_counts = df.select(text_or_empty().alias("text")).mapInArrow(
        count_partition, "bucket bigint, ngrams bigint"
    )
    bucket_counts = dict(partial_counts.groupBy("bucket").sum("ngrams").collect())
    return np.array([bucket_counts.get(bucket, 0) for bucket in range(num_buckets)])


def hash_ngrams(texts: pa.Array, num_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash bucket of every unigram and bigram. A run of punctuation counts as a word."""
    words = split_words(texts, symbols=True)
    vocabulary = words.vocabulary.cast(pa.binary()).to_pylist()
    unigram_hashes = np.fromiter(map(xxhash.xxh64_intdigest, vocabulary), np.uint64)[
        words.codes
    ]
    text_indices = words.text_of_each()
    same_text = text_indices[1:] == text_indices[:-1]
    bigram_hashes = (unigram_hashes[:-1] * _HASH_MULTIPLIER + unigram_hashes[1:])[
        same_text
    ]
    hashes = np.concatenate((unigram_hashes, bigram_hashes))
    return np.concatenate((text_indices, text_indices[1:][same_text])), (
        (hashes >> 32) * num_buckets >> 32
    ).astype(np.int64)


def gumbel_noise(random_bits: Column) -> Column:
    """Convert 64 random bits to a standard Gumbel variate."""
    return -ln(-ln((shiftrightunsigned(random_bits, 12) + 0.5) / 2**52))


def _log_ratios(target_counts: np.ndarray, raw_counts: np.ndarray) -> np.ndarray:
    """Return per-bucket log ratios, smoothing the target model towards the raw one with a weight of one n-gram per bucket."""
    raw_probs = (raw_counts + 1) / (raw_counts.sum() + len(raw_counts))
    return np.log(
        (target_counts / raw_probs + len(raw_counts))
        / (target_counts.sum() + len(raw_counts))
    )
