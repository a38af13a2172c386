import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from millrace.llm import plans
from millrace.llm.quality import assess_quality
from millrace.llm.robust_covariance import (
    chi_square_quantile,
    chi_square_cdf,
    fit_robust,
)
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

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_counts(row):
    text = row.get("text") or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\r\v\f")]
    trigrams = [*zip(words, words[1:], words[2:])]
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    counts = (
        len(words),
        len("".join(words)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        n_repeat_words,
    )
    return (
        row.get("doc_id"),
        *counts,
        len(words) < 50 or 2 * n_repeat_words > len(words),
    )


def reference_gaussian_fit(points, support_fraction):
    consistency_factor = support_fraction / chi_square_cdf(
        chi_square_quantile(support_fraction, 2), 4
    )
    return (
        points.mean(axis=0),
        consistency_factor * np.cov(points.T, bias=True) + np.eye(2) * 0.01**2,
    )


def test_chi_square_quantiles_match_published_values():
    assert [
        round(chi_square_quantile(*args), 3) for args in ((0.975, 6), (0.95, 1))
    ] == [14.449, 3.841]


def test_robust_fit_matches_brute_force_minimum_covariance_determinant(spark):
    rng = np.random.default_rng(3)
    clean_points = rng.multivariate_normal([1, 2], [[1, 0.9], [0.9, 1]], 12)
    cohorts = {
        "askew": [*clean_points, *rng.normal([4, -1], 0.1, (4, 2))],
        "far": [*-clean_points, *rng.normal(50, 9, (4, 2))],
    }
    rows = [
        (name, point.tolist()) for name, points in cohorts.items() for point in points
    ]
    fits = dict(
        fit_robust(
            make_df(spark, "cohort string, x array<double>", rows), [0.01, 0.01], 0.75
        ).collect()
    )
    for name, points in cohorts.items():
        subset_fits = (
            reference_gaussian_fit(np.array(subset), 0.75)
            for subset in combinations(points, 12)
        )
        center, covariance = min(subset_fits, key=lambda fit: np.linalg.det(fit[1]))
        threshold = chi_square_quantile(0.975, 2)
        inliers = [
            x
            for x in points
            if (x - center) @ np.linalg.solve(covariance, x - center) <= threshold
        ]
        center, covariance = reference_gaussian_fit(np.array(inliers), 0.975)
        assert fits[name].center == pytest.approx(center)
        assert fits[name].precision == pytest.approx(np.linalg.inv(covariance).ravel())


def test_outlier_detection_is_per_cohort_and_robust_to_duplicates(spark, as_if_large):
    def make_plain_text(seed):
        return generate_text(seed, 100 + seed)

    def make_tabular_text(seed):
        return make_plain_text(seed).replace(" ", "|| ")

    cohorts = {
        ("en", "web"): [
            *map(make_plain_text, range(70)),
            *[make_tabular_text(99)] * 200,
            *(make_plain_text(n).upper() for n in range(15)),
        ],
        ("en", None): [
            *map(make_tabular_text, range(70)),
            generate_text("out of place"),
        ],
        (None, "tiny"): [
            generate_text("tiny"),
            "#" * 40 + generate_text("tiny").replace(" ", "#" * 40 + " "),
        ],
    }
    rows = [
        (text, *cohort, len(text))
        for cohort, texts in cohorts.items()
        for text in texts
    ]
    quality_df = assess_quality(
        make_documents_df(spark, [(n, *row) for n, row in enumerate(rows)])
    ).orderBy("doc_id")
    assert [(row.cohort, row.kept) for row in quality_df.collect()] == [
        *[('["en","web"]', True)] * 70,
        *[('["en","web"]', False)] * 215,
        *[('["en",null]', True)] * 70,
        ('["en",null]', False),
        ("[]", True),
        ("[]", False),
    ]


def test_counts_edge_case_rows_and_applies_only_base_rules_when_too_few_to_fit(spark):
    half_repeated = " ".join([*map(str, range(50)), *"abcde" * 10])
    texts = [
        "a b c a b c",
        "a a a a",
        "x\n \nx\n \nx \r\n",
        half_repeated,
        f"{half_repeated} a",
    ]
    rows = [
        *make_edge_case_rows(),
        *make_document_rows([*texts, generate_text(1, 49), generate_text(1, 50)]),
    ]
    quality_df = assess_quality(
        with_conflicting_columns(make_documents_df(spark, rows))
    )
    expected = [
        (*counts, not counts[-1], None) for counts in map(reference_counts, rows)
    ]
    assert_rows_equal(quality_df.select(*BASE_COLUMNS, "kept", "distance"), expected)
    assert assess_quality(make_documents_df(spark, [])).isEmpty()


def test_plan_matches_reference_counts_and_quality_labels(spark, data_dir):
    quality_df = plans.quality_outliers(spark, data_dir)
    assert_no_python_udfs(quality_df)
    assert_rows_equal(
        quality_df.select(*BASE_COLUMNS),
        map(reference_counts, read_table_rows(data_dir, "documents")),
    )
    predictions = dict(
        quality_df.where("NOT base_failed").select("doc_id", "kept").collect()
    )
    label_matches = [
        predictions[row["doc_id"]] == row["quality"]
        for row in read_table_rows(data_dir, "labels")
        if row["doc_id"] in predictions
    ]
    assert sum(label_matches) >= 0.99 * len(label_matches)
