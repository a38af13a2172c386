import random
import re
from fractions import Fraction

import pytest

from millrace.llm import plans
from millrace.llm.containment import containment_join
from millrace.llm.licenses import PHRASES, TEMPLATES, scan_licenses
from tests.builders import make_df
from tests.compare import assert_rows_equal, read_table_rows
from tests.llm.corpus import (
    assert_no_python_udfs,
    make_documents_df,
    make_document_rows,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

BASE_COLUMNS = ("doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels")


def reference_phrase_stats(row):
    lowercase_text = re.sub(
        "[A-Z]", lambda match: match[0].lower(), row.get("text") or ""
    )
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_text)
    phrases = [(phrase.split(), label) for phrase, label in PHRASES.items()]
    matches = [
        (start, label)
        for start in range(len(words))
        for tokens, label in phrases
        if words[start : start + len(tokens)] == tokens
    ]
    positions = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        row.get("doc_id"),
        len(words),
        len(matches),
        min(positions, default=None),
        max(positions, default=None),
        labels,
    )


@pytest.mark.parametrize("threshold", ["0.3", "0.7", "1"])
def test_containment_join_returns_each_matching_pair_once(spark, threshold):
    rng = random.Random(threshold)
    tokens = [*"abcdefghijklmnop"]
    token_sets = [rng.sample(tokens, rng.randint(0, 14)) for _ in range(300)]
    patterns = [rng.sample(tokens[:14], rng.randint(1, 10)) for _ in range(30)]
    joined_df = containment_join(
        make_df(spark, "id int, tokens array<string>", enumerate(token_sets)),
        patterns,
        float(threshold),
    )
    containment_by_pair = {
        (row_id, pattern_id): Fraction(len({*pattern} & {*token_set}), len(pattern))
        for row_id, token_set in enumerate(token_sets)
        for pattern_id, pattern in enumerate(patterns)
    }
    expected = [
        (*pair, float(score))
        for pair, score in containment_by_pair.items()
        if score >= Fraction(threshold)
    ]
    assert_rows_equal(joined_df.select("id", "pattern", "containment"), expected)


def test_each_template_yields_only_its_label_regardless_of_position_and_wrapping(spark):
    cases = [
        (notice, label, offset)
        for notice, label in TEMPLATES.items()
        for offset in range(0, 45, 2)
    ]
    texts = [
        f"{generate_text(1, n)} {notice.upper().replace(' ', '\n * ')} {generate_text(2, n)}"
        for notice, _, n in cases
    ]
    scanned_df = scan_licenses(
        make_documents_df(spark, make_document_rows(texts)), phrases={}
    )
    assert_rows_equal(
        scanned_df.select("doc_id", "labels", "score"),
        [(n, case[1], 1.0) for n, case in enumerate(cases)],
    )


def test_scores_reworded_notice_by_containment_and_ignores_scattered_words(spark):
    reworded = "This is free and unencumbered code released into the public domain"
    dual_licensed = f"under the GNU Lesser General Public License {generate_text(1)} under the GNU General Public License"
    texts = [
        reworded,
        "The license to park under MIT buildings",
        dual_licensed,
        "Apache License 2.0 or under the MIT license",
    ]
    scanned_df = scan_licenses(
        make_documents_df(spark, make_document_rows(texts))
    ).select("labels", "score")
    assert_rows_equal(
        scanned_df,
        [("unlicense", 0.8), ("", 0.0), ("gpl,lgpl", 1.0), ("apache-2.0,mit", 1.0)],
    )


def test_counts_phrases_in_edge_case_rows_and_at_text_boundaries(spark):
    texts = ["cc", "CC-BY", "cc cc by_cc by", "écc by", "All rights\nreserved"]
    texts.append(f"{generate_text(1, 150_000)} general public license")
    rows = [
        *make_edge_case_rows(100),
        *make_document_rows(texts),
        *[{"text": "under CC BY-SA; all rights reserved"}] * 2,
    ]
    scanned_df = scan_licenses(with_conflicting_columns(make_documents_df(spark, rows)))
    assert_rows_equal(
        scanned_df.select(*BASE_COLUMNS), map(reference_phrase_stats, rows)
    )
    assert_rows_equal(
        scanned_df.where("labels != base_labels").select("labels"),
        [("cc-by,cc-by-sa,reserved",)] * 2,
    )
    assert scan_licenses(make_documents_df(spark, [])).isEmpty()


def test_plan_detects_phrases_and_template_only_notices(spark, data_dir):
    rows = read_table_rows(data_dir, "documents")
    scanned_df = plans.license_labels(spark, data_dir)
    assert_no_python_udfs(scanned_df)
    expected = [
        (*reference_phrase_stats(row), "under the MIT License" in row["text"])
        for row in rows
    ]
    assert_rows_equal(
        scanned_df.selectExpr(*BASE_COLUMNS, "contains(labels, 'mit')"), expected
    )
