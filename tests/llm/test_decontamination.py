import re

import pytest

from millrace.llm import decontamination, plans
from millrace.llm.decontamination import drop_contaminated, flag_contaminated
from tests.builders import make_df
from tests.compare import assert_rows_equal, read_table_rows
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    assert_no_python_udfs,
    make_documents_df,
    make_document_rows,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

BENCHMARK_SCHEMA = "item_id bigint, text string"
# The questions are synthetic test data.
QUESTION_TEMPLATE = "{0} walks {1} {2} to school and {3} walks {4} {5}. How many more {6} does {7} walk than {8}?"
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    "Ann", 12, "miles", "Bob", 1, "mile", "miles", "Ann", "Bob"
)
SHORT_QUESTION = "What is the capital of Freedonia?"
NUMERIC_QUESTION = "Sort 3 1 4 15 9 2 6 5 35 8 97 93 23 84"
BENCHMARK_ITEMS = [
    (1, ORIGINAL_QUESTION),
    (1, ORIGINAL_QUESTION),
    (2, SHORT_QUESTION),
    (None, NUMERIC_QUESTION),
    (4, "yes"),
    (5, None),
    (6, ""),
]
CASES = {
    ORIGINAL_QUESTION: (1, False),
    ORIGINAL_QUESTION.upper().replace(" ", " ,\n"): (1, False),
    ORIGINAL_QUESTION.lower(): (1, False),
    ORIGINAL_QUESTION.replace("How", "well, let us see now: How"): (1, False),
    QUESTION_TEMPLATE.format(
        "Émile", "3,000.5", "meters", "Zoe", "seven", "meters", "meters", "Émile", "Zoe"
    ): (1, True),
    QUESTION_TEMPLATE.format(
        "Bob", 12, "miles", "Ann", 1, "mile", "miles", "Bob", "Ann"
    ): (1, True),
    QUESTION_TEMPLATE.format(
        "Cy", 5, "meters", "Di", 6, "grams", "hours", "Ed", "Flo"
    ): None,
    QUESTION_TEMPLATE.format(
        "Cy", 5, "meters", "Cy", 5, "meters", "meters", "Cy", "Cy"
    ): None,
    ORIGINAL_QUESTION[:45]: None,
    SHORT_QUESTION: (2, False),
    NUMERIC_QUESTION: (None, False),
    "Sort 1 2 3 4 5 6 7 8 9 10 11 12 13 14": None,
    "yes": None,
}


@pytest.mark.parametrize("sieve_blocks", [1, decontamination.SIEVE_BLOCKS])
def test_flags_only_copies_and_consistent_substitutions(
    spark, as_if_large, monkeypatch, sieve_blocks
):
    monkeypatch.setattr(decontamination, "SIEVE_BLOCKS", sieve_blocks)
    docs_df = make_documents_df(
        spark,
        make_document_rows(
            f"{generate_text(n, 30)} {case} {generate_text(-n, 30)}"
            for n, case in enumerate(CASES)
        ),
    )
    flagged_df = flag_contaminated(
        docs_df, make_df(spark, BENCHMARK_SCHEMA, BENCHMARK_ITEMS)
    )
    expected = [
        (n, int(bool(match)), *(match or (None, None)))
        for n, match in enumerate(CASES.values())
    ]
    assert_rows_equal(
        flagged_df.select("doc_id", "n_items", "item_id", "reparameterised"), expected
    )


def numbers(start, count=14):
    return ", ".join(map(str, range(start, start + count)))


def test_flags_parameter_heavy_questions_with_substituted_values(spark, as_if_large):
    # The questions are synthetic test data.
    format_drive = "{0} drives {1} miles in {2} hours. How many miles does {0} drive in {3} hours?".format
    format_median = "Find the median of {}.".format
    format_sparse = "{} minus {} times {}".format
    items = [
        format_drive("Tom", 60, 2, 5),
        format_median(numbers(1)),
        format_sparse(*(numbers(n, 8) for n in (20, 30, 40))),
    ]
    item_id_by_text = {
        format_drive("Tom", 60, 2, 7): 0,
        format_drive("Ann", 80, 4, 7): 0,
        format_median(numbers(100)): 1,
        format_sparse(*(numbers(n, 8) for n in (50, 60, 70))): 2,
    }
    docs_df = make_documents_df(
        spark,
        make_document_rows(
            [*item_id_by_text, numbers(200, 40), f"a list of {numbers(300)}"]
        ),
    )
    flagged_df = flag_contaminated(
        docs_df, make_df(spark, BENCHMARK_SCHEMA, list(enumerate(items)))
    )
    expected = [
        *((item_id, 1.0, True) for item_id in item_id_by_text.values()),
        *[(None, None, None)] * 2,
    ]
    actual_df = flagged_df.select("doc_id", "item_id", "coverage", "reparameterised")
    assert_rows_equal(actual_df, [(n, *row) for n, row in enumerate(expected)])


def test_common_phrase_with_substituted_numbers_matches_all_items(spark):
    benchmark_df = make_df(
        spark,
        BENCHMARK_SCHEMA,
        [(n, f"Find the median of {numbers(20 * n)}") for n in range(40)],
    )
    docs_df = make_documents_df(
        spark, make_document_rows([f"Find the median of {numbers(5000)}"])
    )
    assert_rows_equal(
        flag_contaminated(docs_df, benchmark_df).select("n_items", "coverage"),
        [(40, 1.0)],
    )


def test_flags_copy_adjacent_to_unrelated_numbers(spark):
    format_question = "the scores that {0} wrote down are all wrong so help {0} to sort them {1}".format
    benchmark_df = make_df(
        spark,
        BENCHMARK_SCHEMA,
        [(0, numbers(1, 20)), (1, format_question("Ann", numbers(100, 25)))],
    )
    texts = [
        f"{numbers(1)} {numbers(500, 6)}",
        format_question("Bob", f"{numbers(600, 6)} {'0 ' * 19}"),
    ]
    flagged_df = flag_contaminated(
        make_documents_df(spark, make_document_rows(texts)), benchmark_df
    )
    assert_rows_equal(
        flagged_df.select("item_id", "coverage", "reparameterised"),
        [(0, 14 / 20, False), (1, 21 / 40, True)],
    )


def test_preserves_clean_edge_case_rows_and_detects_contamination_at_end_of_long_text(
    spark,
):
    clean_rows = make_edge_case_rows(100)
    contaminated_rows = [
        {"text": ORIGINAL_QUESTION},
        *[{"doc_id": 9005, "text": SHORT_QUESTION}] * 2,
        {"text": f"{generate_text(1, 150_000)} {ORIGINAL_QUESTION}"},
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [*clean_rows, *contaminated_rows])
    )
    benchmark_df = with_conflicting_columns(
        make_df(spark, BENCHMARK_SCHEMA, BENCHMARK_ITEMS)
    )
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert_rows_equal(
        clean_df.select("doc_id", "text"),
        [(row.get("doc_id"), row.get("text")) for row in clean_rows],
    )
    assert_conflicting_columns_preserved(clean_df)
    flagged_df = flag_contaminated(docs_df, benchmark_df).select("doc_id", "coverage")
    assert_rows_equal(
        flagged_df,
        [
            (row.get("doc_id"), None if row in clean_rows else 1.0)
            for row in [*clean_rows, *contaminated_rows]
        ],
    )


def test_common_phrase_counts_towards_coverage_without_join_fanout(spark, monkeypatch):
    prefix = "which of the following is not known to be"
    suffixes = [generate_text(f"item {n}", 7).lower().split() for n in range(40)]
    benchmark_df = make_df(
        spark,
        BENCHMARK_SCHEMA,
        [(n, " ".join([prefix, *words])) for n, words in enumerate(suffixes)],
    )
    texts = [
        prefix,
        *(" ".join([prefix, *suffixes[7][:n_words]]) for n_words in (3, 4, 7)),
    ]
    join_counts = []
    original_alignments = decontamination._alignments
    monkeypatch.setattr(
        decontamination,
        "_alignments",
        lambda df: join_counts.append(df.count()) or original_alignments(df),
    )
    for threshold in (decontamination.STOCK_PHRASE_USES, len(suffixes)):
        monkeypatch.setattr(decontamination, "STOCK_PHRASE_USES", threshold)
        flagged_df = flag_contaminated(
            make_documents_df(spark, make_document_rows(texts)), benchmark_df
        ).select("item_id", "coverage")
        assert_rows_equal(
            flagged_df, [(None, None), (None, None), (7, 13 / 16), (7, 1.0)]
        )
    assert join_counts[0] < join_counts[1] / 5


def test_shared_passage_matches_all_items_containing_it(spark):
    passage = generate_text("shared", 13).lower()
    benchmark_df = make_df(
        spark,
        BENCHMARK_SCHEMA,
        [(n, f"{passage} {generate_text(n, 5).lower()}") for n in range(40)],
    )
    assert (
        flag_contaminated(
            make_documents_df(spark, make_document_rows([passage])), benchmark_df
        )
        .first()
        .n_items
        == 40
    )


def test_handles_empty_inputs_and_breaks_ties_by_lowest_item_id(spark):
    docs_df = make_documents_df(spark, make_document_rows([ORIGINAL_QUESTION]))
    duplicate_items_df = make_df(
        spark, BENCHMARK_SCHEMA, [(8, ORIGINAL_QUESTION), (7, ORIGINAL_QUESTION)]
    )
    assert_rows_equal(
        flag_contaminated(docs_df, make_df(spark, BENCHMARK_SCHEMA, [])),
        [(0, False, 0, None, None, None)],
    )
    assert_rows_equal(
        flag_contaminated(docs_df, duplicate_items_df), [(0, True, 2, 7, 1.0, False)]
    )
    assert flag_contaminated(make_documents_df(spark, []), duplicate_items_df).isEmpty()


def test_plan_flags_documents_with_13_gram_overlap(spark, data_dir):
    def extract_ngrams(row):
        words = re.findall(r"\w+", row["text"].lower())
        return {tuple(words[start : start + 13]) for start in range(len(words) - 12)}

    benchmark_ngrams = set().union(
        *map(extract_ngrams, read_table_rows(data_dir, "benchmark"))
    )
    flagged_df = plans.benchmark_leaks(spark, data_dir)
    assert_no_python_udfs(flagged_df)
    expected = [
        (row["doc_id"], bool(extract_ngrams(row) & benchmark_ngrams))
        for row in read_table_rows(data_dir, "documents")
    ]
    assert_rows_equal(flagged_df.select("doc_id", "contaminated"), expected)
