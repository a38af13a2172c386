import sys

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, explode, lit

from millrace.llm import plans
from millrace.llm.byte_pairs import BytePairEncoder, tokenizer_path
from millrace.llm.token_counts import (
    max_prefix_length,
    count_prefix_tokens,
    tokens_in_prefix,
)
from tests.compare import assert_rows_equal, read_table_rows
from tests.llm.corpus import (
    make_documents_df,
    make_document_rows,
    make_edge_case_rows,
    with_conflicting_columns,
)

_FRAGMENTS = [
    "'",
    "s",
    "re",
    "ll",
    "r",
    " ",
    "  ",
    "\n",
    "\t",
    "a",
    "aaaa",
    "the",
    "é",
    "1",
    "23",
    "!",
]
_FRAGMENTS += [
    "====",
    "😀",
    "日本",
    "<|endoftext|>",
    "<|",
    "\xa0",
    "\x1c",
    "\x85",
    " information",
]
TEXTS = st.lists(st.sampled_from(_FRAGMENTS) | st.text(max_size=3), max_size=10).map(
    "".join
)


@pytest.fixture(scope="module")
def pairs():
    return BytePairEncoder.load(tokenizer_path())


@settings(max_examples=60, deadline=None)
@given(st.lists(TEXTS, min_size=1, max_size=40))
def test_prefix_counts_match_encoding_each_prefix_separately(pairs, library_ids, texts):
    for text, token_ids, counts in zip(
        texts, pairs.encode(texts), pairs.prefix_counts(texts), strict=True
    ):
        assert token_ids.tolist() == library_ids(text)
        assert counts.tolist() == [
            len(library_ids(text[:end])) for end in range(len(text) + 1)
        ]


def test_encoding_matches_reference_tokenizer_for_all_unicode_planes_and_long_words(
    pairs, library_ids
):
    code_points = [
        code_point
        for code_point in range(0, sys.maxunicode, 97)
        if not 0xD800 <= code_point <= 0xDFFF
    ]
    texts = [
        "".join(f"a{chr(code_point)}1{chr(code_point)} " for code_point in code_points),
        "ab" * 3000,
        " " * 5000 + "x",
        "=" * 999,
    ]
    assert [token_ids.tolist() for token_ids in pairs.encode(texts)] == [
        *map(library_ids, texts)
    ]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        BytePairEncoder.load(tokenizer_path("word_bpe_49k.json"))


def test_finds_longest_prefix_within_budget_when_token_counts_are_non_monotonic(
    spark, library_ids
):
    text = "The information isn't  here."
    counts = [len(library_ids(text[:end])) for end in range(len(text) + 1)]
    assert counts != sorted(counts)
    cases_df = count_prefix_tokens(
        make_documents_df(spark, make_document_rows([text]))
    ).withColumn("n", explode(lit([*range(-1, 40)])))

    def make_expected_row(n):
        lengths_within_budget = [end for end, count in enumerate(counts) if count <= n]
        return (
            n,
            counts[min(max(n, 0), len(text))],
            max(lengths_within_budget, default=0),
        )

    actual_df = cases_df.select(
        "n", tokens_in_prefix(col("n")), max_prefix_length(col("n"))
    )
    assert_rows_equal(actual_df, map(make_expected_row, range(-1, 40)))


def test_counts_all_bytes_and_tokens_in_edge_case_rows(spark, library_ids):
    rows = make_edge_case_rows()
    counts_df = count_prefix_tokens(
        with_conflicting_columns(make_documents_df(spark, rows))
    )
    texts = [(row.get("doc_id"), row.get("text", "")) for row in rows]
    expected = [
        (doc_id, len(text.encode()), len(library_ids(text))) for doc_id, text in texts
    ]
    assert_rows_equal(counts_df.select("doc_id", "n_bytes", "n_tokens"), expected)
    assert count_prefix_tokens(make_documents_df(spark, [])).isEmpty()


def test_plan_matches_reference_tokenizer(spark, small_data_dir, library_ids):
    text_by_id = {
        row["doc_id"]: row["text"]
        for row in read_table_rows(small_data_dir, "documents")
    }
    actual_rows = plans.token_counts(spark, small_data_dir).collect()
    assert len(actual_rows) == len(text_by_id)
    for row in actual_rows:
        text = text_by_id[row.doc_id]
        assert (row.n_tokens, row.over_limit) == (
            len(library_ids(text)),
            row.chars_within_limit < len(text),
        )
        assert len(library_ids(text[: row.chars_within_limit])) <= 1024
