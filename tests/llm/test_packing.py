import random
import struct
import zlib
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from millrace.llm import packing, plans
from millrace.llm.bin_completion import (
    best_fit_decreasing,
    complete_bins,
    bin_count_lower_bound,
)
from millrace.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from tests.builders import make_df
from tests.compare import assert_rows_equal, read_table_rows
from tests.llm.corpus import (
    make_documents_df,
    make_document_rows,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def brute_force_min_bins(lengths, capacity, loads=()):
    if not lengths:
        return len(loads)
    first, *rest = lengths
    feasible_bins = (i for i, load in enumerate(loads) if load + first <= capacity)
    candidates = {
        (*loads[:i], loads[i] + first, *loads[i + 1 :]) for i in feasible_bins
    }
    return min(
        brute_force_min_bins(rest, capacity, candidate)
        for candidate in {*candidates, (*loads, first)}
    )


def pack_token_ids(token_ids):
    return struct.pack(f"<{len(token_ids)}I", *token_ids)


def expected_pieces(doc_id, token_ids, capacity):
    token_ids = [*token_ids, 0]
    boundaries = sorted({0, *range(len(token_ids), 0, -capacity)})
    return [
        (doc_id, piece, start, end - start, pack_token_ids(token_ids[start:end]))
        for piece, (start, end) in enumerate(zip(boundaries, boundaries[1:]))
    ]


def sequence_lengths(packed_rows):
    """Return the length of each sequence, asserting that its pieces are contiguous from offset 0."""
    length_by_sequence = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == length_by_sequence[row.sequence_id]
        length_by_sequence[row.sequence_id] += row.length
    return [*length_by_sequence.values()]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(1, 30) | st.integers(6, 14), max_size=9))
def test_bin_completion_finds_minimum_bin_count(lengths):
    bins = complete_bins(lengths, 30, 1_000_000)
    assert sorted(length for bin_items in bins for length in bin_items) == sorted(
        lengths
    )
    assert all(sum(bin_items) <= 30 for bin_items in bins)
    assert (
        bin_count_lower_bound(Counter(lengths), 30)
        <= len(bins)
        == brute_force_min_bins(lengths, 30)
    )


def test_bin_completion_beats_best_fit_and_falls_back_with_zero_step_budget():
    lengths = [51] * 60 + [27] * 60 + [26] * 60 + [23] * 120
    assert (
        len(best_fit_decreasing(lengths, 100))
        == len(complete_bins(lengths, 100, 0))
        == 110
    )
    assert len(complete_bins(lengths, 100, 100_000)) == 90


def test_bin_completion_packs_all_items_when_step_budget_is_exhausted():
    lengths = random.Random(1).choices(range(250, 502, 2), k=300)
    bins = complete_bins(lengths, 1001, 5_000)
    assert sorted(length for bin_items in bins for length in bin_items) == sorted(
        lengths
    )
    assert len(bins) <= len(best_fit_decreasing(lengths, 1001))


def test_packing_round_trips_tokens_including_edge_case_rows(spark, library_ids):
    rows = [
        *make_edge_case_rows(),
        *make_document_rows(
            [
                " a" * 63,
                " a" * 64,
                " a" * 127,
                *(generate_text(n, n) for n in range(40)),
            ]
        ),
    ]
    pieces_df = split_into_pieces(
        with_conflicting_columns(make_documents_df(spark, rows)), capacity=64
    )
    packed_df = pack_pieces(
        pieces_df.selectExpr("*", "'own' AS serial", "-1 AS offset"),
        64,
        shard_pieces=2000,
    ).cache()
    expected = [
        piece
        for row in rows
        for piece in expected_pieces(
            row.get("doc_id"), library_ids(row.get("text")), 64
        )
    ]
    assert_rows_equal(
        packed_df.where("serial = 'own'").select(
            "doc_id", "piece", "start", "length", "ids"
        ),
        expected,
    )
    assert max(sequence_lengths(packed_df.collect())) == 64

    unpacked = []
    for sequence in assemble_sequences(packed_df).collect():
        token_bytes = bytes(sequence.ids)
        for doc_id, length in zip(sequence.doc_ids, sequence.lengths, strict=True):
            unpacked.append((doc_id, token_bytes[: 4 * length]))
            token_bytes = token_bytes[4 * length :]
    assert_rows_equal(unpacked, [(piece[0], piece[-1]) for piece in expected])
    packed_df.unpersist()


def test_packing_is_unchanged_when_shards_share_a_task(spark, monkeypatch):
    pieces_df = make_df(
        spark,
        "id int, length bigint",
        enumerate(random.Random(2).choices(range(1, 65), k=300)),
    )
    expected = pack_pieces(pieces_df, 64, shard_pieces=50).collect()
    monkeypatch.setattr(packing, "MOST_TASKS", 1)
    assert sorted(pack_pieces(pieces_df, 64, shard_pieces=50).collect()) == sorted(
        expected
    )


def test_handles_empty_input_and_rejects_oversized_piece(spark):
    assert pack_pieces(split_into_pieces(make_documents_df(spark, []))).isEmpty()
    with pytest.raises(PythonException, match="length from 1 to 8"):
        pack_pieces(make_df(spark, "length bigint", [(9,)]), 8).collect()


def test_plan_packs_all_tokens_into_minimum_number_of_sequences(
    spark, small_data_dir, library_ids
):
    rows = read_table_rows(small_data_dir, "documents")
    packed_rows = plans.packed_sequences(spark, small_data_dir).collect()
    expected = [
        piece
        for row in rows
        for piece in expected_pieces(row["doc_id"], library_ids(row["text"]), 2048)
    ]
    assert_rows_equal(
        [row[:5] for row in packed_rows],
        [(*piece[:4], zlib.crc32(piece[4])) for piece in expected],
    )
    lengths = sequence_lengths(packed_rows)
    assert max(lengths) <= 2048 and len(lengths) == bin_count_lower_bound(
        Counter(row.length for row in packed_rows), 2048
    )
