"""Test corpus builders. All texts, names, addresses and numbers built by the tests are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.builders import make_df, get_physical_plan

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = """
    key row words lines tokens template hash at mentions spans risky fold marked score segments n_words x cohorts fit
    kept fingerprint component_id copies serial length piece offset rank block places labels n_tokens a.b
""".split()
_SYLLABLES = "ba de fi go hu ja ke li mo nu pa re si to vu".split()


def generate_text(seed: object, words: int = 100) -> str:
    """Generate deterministic sentences of synthetic words with a skewed frequency distribution."""
    rng = random.Random(str(seed))
    tokens = [
        "".join(rng.choices(_SYLLABLES, k=rng.choice((1, 1, 2, 2, 3))))
        for _ in range(words)
    ]
    sentences = (
        " ".join(tokens[start : start + 10]).capitalize()
        for start in range(0, words, 10)
    )
    return "".join(f"{sentence}.{rng.choice('  \n')}" for sentence in sentences).strip()


def make_document_rows(texts: Iterable[str | None]) -> list[dict]:
    return [
        {
            "doc_id": doc_id,
            "text": text,
            "lang": "en",
            "source": "web",
            "n_chars": len(text or ""),
        }
        for doc_id, text in enumerate(texts)
    ]


def make_documents_df(spark: SparkSession, rows: Iterable[dict | tuple]) -> DataFrame:
    return make_df(spark, DOCUMENTS_SCHEMA, rows)


def make_edge_case_rows(long_text_words: int = 150_000) -> list[dict]:
    """Return rows covering nulls in every column, empty, blank and very long texts, and duplicate rows and IDs."""
    return [
        {},
        {"text": generate_text("no id")},
        {"doc_id": 9001},
        {"doc_id": 9002, "text": ""},
        {"doc_id": 9003, "text": " \n\t "},
        {"doc_id": 9004, "text": generate_text("long", long_text_words), "lang": "en"},
        *[{"doc_id": 9005, "text": generate_text("repeated"), "source": "web"}] * 2,
        {"doc_id": 9005, "text": "Ünïcödé 😀 İ \u212a \ufeff\x00 \xa0 <|endoftext|>"},
    ]


def with_conflicting_columns(docs_df: DataFrame) -> DataFrame:
    return docs_df.withColumns({name: lit("own") for name in CONFLICTING_COLUMNS})


def assert_conflicting_columns_preserved(result_df: DataFrame) -> None:
    distinct_rows = (
        result_df.select(*(f"`{name}`" for name in CONFLICTING_COLUMNS))
        .distinct()
        .collect()
    )
    assert [set(row) for row in distinct_rows] == [{"own"}]


def assert_no_python_udfs(result_df: DataFrame) -> None:
    plan = get_physical_plan(result_df)
    assert not any(
        node in plan
        for node in ("EvalPython", "InArrow", "InPandas", "Cartesian", "NestedLoop")
    )
