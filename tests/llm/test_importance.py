import math
import re
from collections import Counter

import pytest
import xxhash

from millrace.llm import plans
from millrace.llm.importance import resample
from tests.compare import assert_rows_equal, read_table_rows
from tests.llm.corpus import (
    make_documents_df,
    make_document_rows,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

NUM_BUCKETS = 101


def reference_buckets(text):
    unigram_hashes = [
        xxhash.xxh64_intdigest(word.encode())
        for word in re.findall(r"[a-z0-9]+|[^a-z0-9\s]+", text.lower())
    ]
    bigram_hashes = [
        (left * 0x9E3779B97F4A7C15 + right) % 2**64
        for left, right in zip(unigram_hashes, unigram_hashes[1:])
    ]
    return [
        (value >> 32) * NUM_BUCKETS >> 32 for value in unigram_hashes + bigram_hashes
    ]


def test_weights_equal_target_to_raw_likelihood_ratio(spark):
    texts = [*map(generate_text, range(20)), "buy now!!! buy now!!! $$$", "", "alone"]
    raw_counts, target_counts = (
        Counter(bucket for text in corpus for bucket in reference_buckets(text))
        for corpus in (texts, texts[:5])
    )

    def log_ratio(bucket):
        raw_prob = (raw_counts[bucket] + 1) / (raw_counts.total() + NUM_BUCKETS)
        return math.log(
            (target_counts[bucket] + NUM_BUCKETS * raw_prob)
            / (target_counts.total() + NUM_BUCKETS)
            / raw_prob
        )

    docs_df = make_documents_df(spark, make_document_rows(texts))
    weights_df = resample(
        docs_df, docs_df.where("doc_id < 5"), 0.5, NUM_BUCKETS
    ).select("doc_id", "log_weight")
    assert_rows_equal(
        weights_df,
        [
            (n, math.fsum(map(log_ratio, reference_buckets(text))))
            for n, text in enumerate(texts)
        ],
    )


def test_sampling_is_proportional_to_weight_and_independent_of_partitioning(spark):
    docs_df = make_documents_df(spark, make_document_rows(["good", "poor"] * 10_000))
    target_df = make_documents_df(
        spark, make_document_rows(["good", "good", "good", "poor"] * 5_000)
    )
    samples = (
        resample(df, target_df, 0.05, NUM_BUCKETS)
        for df in (docs_df, docs_df.repartition(7))
    )
    selected_rows, repartitioned_rows = (
        sample_df.where("selected").collect() for sample_df in samples
    )
    assert len(selected_rows) == 1000 and sorted(selected_rows) == sorted(
        repartitioned_rows
    )
    assert sum(row.doc_id % 2 == 0 for row in selected_rows) == pytest.approx(
        750, abs=50
    )


def test_edge_case_rows_get_contiguous_ranks_and_empty_target_gives_uniform_weights(
    spark,
):
    rows = make_edge_case_rows()
    empty_df = make_documents_df(spark, [])
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        ranked_rows = (
            resample(
                with_conflicting_columns(make_documents_df(spark, rows)),
                empty_df,
                1 / 3,
            )
            .orderBy("rank")
            .collect()
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert_rows_equal(
        [(row.doc_id, row.log_weight) for row in ranked_rows],
        [(row.get("doc_id"), 0.0) for row in rows],
    )
    assert [(row.rank, row.selected) for row in ranked_rows] == [
        (rank, rank < 3) for rank in range(9)
    ]
    assert [row.sampling_key for row in ranked_rows] == sorted(
        (row.sampling_key for row in ranked_rows), reverse=True
    )
    assert resample(empty_df, empty_df, 0.5).isEmpty()


def test_plan_excludes_most_low_quality_documents(spark, data_dir):
    selected_by_id = {
        row.doc_id: row.selected
        for row in plans.importance_sample(spark, data_dir).collect()
    }
    low_quality_selected = [
        selected_by_id[row["doc_id"]]
        for row in read_table_rows(data_dir, "labels")
        if row["quality"] == 0
    ]
    assert sum(selected_by_id.values()) == round(0.8 * len(selected_by_id))
    assert sum(low_quality_selected) <= 0.1 * len(low_quality_selected)
