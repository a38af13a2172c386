import random
import zlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from millrace.llm import plans
from millrace.llm.segments import find_maximal_segments
from millrace.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from tests.builders import make_df
from tests.compare import assert_rows_equal, read_table_rows
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    make_documents_df,
    make_document_rows,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id bigint, toxic int"


def generate_toxic_text(seed):
    """Generate text with three synthetic insults: two fixed and one with a seed-specific suffix."""
    words = generate_text(seed).split(" ")
    for insult in ("zorg", "quax", f"wretch{seed}"):
        words.insert(random.Random(f"{seed}{insult}").randrange(len(words)), insult)
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        generate_toxic_text(seed) if seed % 5 == 0 else generate_text(seed)
        for seed in range(300)
    ]
    labels = [
        *((seed, int(seed % 5 == 0)) for seed in range(300)),
        (None, 1),
        (1, None),
        (0, 0),
        (9001, 0),
        (9005, 0),
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(
            spark, [*make_document_rows(texts), *make_edge_case_rows(100)]
        )
    )
    return fit_toxicity(docs_df, make_df(spark, LABELS_SCHEMA, labels))


def reference_segments(scores, start, end):
    candidates = [
        (i, j, sum(scores[i:j]))
        for i in range(start, end)
        for j in range(i + 1, end + 1)
    ]
    best = max(
        candidates,
        key=lambda segment: (segment[2], segment[0] - segment[1]),
        default=(0, 0, 0),
    )
    if best[2] <= 0:
        return []
    return [
        *reference_segments(scores, start, best[0]),
        best,
        *reference_segments(scores, best[1], end),
    ]


@settings(max_examples=400)
@given(st.lists(st.integers(-4, 4), max_size=16))
def test_finds_all_maximal_segments(scores):
    assert find_maximal_segments(scores) == reference_segments(scores, 0, len(scores))


def test_segment_scan_runs_in_linear_time_when_no_segments_merge():
    assert len(find_maximal_segments([1, -2] * 200_000)) == 200_000


def test_locates_toxic_passages_at_both_ends_of_long_text(spark, model):
    first_passage = "Zorg, quax zorg, ba QUAX"
    last_passage = "quax de wretchful zorg quax"
    text = f"😀 é “{first_passage}” {generate_text('long', 150_000)} {last_passage}!"
    scored_row = score_toxicity(
        make_documents_df(spark, make_document_rows([text])), model
    ).first()
    assert scored_row.score > 0.99
    assert [text[passage.start : passage.end] for passage in scored_row.passages] == [
        first_passage,
        last_passage,
    ]


def test_evidence_is_length_adjusted_and_ignores_consecutive_repeats(spark, model):
    texts = [
        f"zorg {generate_text(1, 20)}",
        f"zorg {generate_text(1, 20_000)}",
        f"zorg zorg zorg {generate_text(1, 18)}",
        "wretchling",
    ]
    scored_df = score_toxicity(
        make_documents_df(spark, make_document_rows(texts)), model
    ).orderBy("doc_id")
    short_evidence, long_evidence, repeated_evidence, stem_evidence = (
        row.evidence for row in scored_df.collect()
    )
    assert long_evidence < short_evidence == pytest.approx(repeated_evidence)
    assert stem_evidence > 0


def test_edge_case_rows_score_as_non_toxic_and_are_preserved(spark, model):
    rows = make_edge_case_rows()
    docs_df = with_conflicting_columns(
        make_documents_df(
            spark, [*rows, *make_document_rows([generate_toxic_text("new")])]
        )
    )
    scored_df = score_toxicity(docs_df, model).selectExpr(
        "doc_id", "score < 0.1", "size(passages)"
    )
    assert_rows_equal(
        scored_df, [*((row.get("doc_id"), True, 0) for row in rows), (0, False, 1)]
    )
    non_toxic_df = drop_toxic(docs_df, model)
    assert_rows_equal(
        non_toxic_df.select("doc_id", "text"),
        [(row.get("doc_id"), row.get("text")) for row in rows],
    )
    assert_conflicting_columns_preserved(non_toxic_df)


def test_empty_training_set_yields_neutral_scores(spark):
    empty_df = make_documents_df(spark, [])
    empty_model = fit_toxicity(empty_df, make_df(spark, LABELS_SCHEMA, []))
    assert_rows_equal(
        score_toxicity(
            make_documents_df(spark, make_document_rows(["zorg", None])), empty_model
        ).select("score"),
        [(0.5,)] * 2,
    )
    assert score_toxicity(empty_df, empty_model).isEmpty()


def test_plan_meets_recall_and_precision_thresholds_on_held_out_labels(
    spark, large_data_dir
):
    labels = {
        row["doc_id"]: row["toxic"] for row in read_table_rows(large_data_dir, "labels")
    }
    scored_rows = plans.toxicity_scores(spark, large_data_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        for row in scored_rows
    )
    outcomes = [
        (labels[row.doc_id], row.predicted)
        for row in scored_rows
        if row.held_out and row.doc_id in labels
    ]
    true_positives = outcomes.count((1, 1))
    assert true_positives / (true_positives + outcomes.count((1, 0))) >= 0.9
    assert true_positives / (true_positives + outcomes.count((0, 1))) >= 0.97
