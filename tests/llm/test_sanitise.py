import hashlib
import random
import re

from pyspark.sql.functions import col

from millrace.llm import plans
from millrace.llm.personal_data import PII_ENTITY_TYPES, EntityType, find_mentions
from millrace.llm.sanitise import SanitiseSettings, sanitise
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

# Synthetic PII; the card number is a well-known test number.
EMAIL = "ann@clinic.example"
CARD = "4111 1111 1111 1111"
PHONE = "+1 (202) 555-0147"


def extract_digits(match):
    return [int(digit) for digit in re.findall("[0-9]", match)]


def is_valid_card_number(match):
    digits = extract_digits(match)[::-1]
    return (
        12 <= len(digits) <= 19
        and (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10
        == 0
    )


REFERENCE_PII_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_valid_card_number),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
}


def reference_mentions(text):
    mentions = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PII_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(mentions, key=lambda mention: mention[1])


def test_mentions_equal_leftmost_valid_matches_of_reference_patterns(spark):
    fragments = [
        EMAIL,
        CARD,
        PHONE,
        "10.0.0.1",
        "1.2.3.256",
        "0000000000001.",
        "99999999999",
        *"@.+- _a01😀é\n",
    ]
    rng = random.Random(5)
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 9))) for _ in range(3000)]
    actual_rows = (
        make_documents_df(spark, make_document_rows(texts))
        .select("text", find_mentions(col("text")).alias("found"))
        .collect()
    )
    for row in actual_rows:
        assert [
            (mention.kind, mention.start, mention.end) for mention in row.found
        ] == reference_mentions(row.text), row.text


def test_long_runs_and_many_mentions_avoid_stack_overflow_and_quadratic_time(spark):
    long_runs = f"{'a' * 300_000} {'7' * 300_000} x {'1-' * 100_000} "
    emails_text = " é ".join(f"user{number}@mail.example" for number in range(5000))
    sanitised_df = sanitise(
        make_documents_df(
            spark, make_document_rows([f"{long_runs}x@{'b.' * 50_000}c", emails_text])
        )
    )
    assert_rows_equal(
        sanitised_df.select("text"),
        [(f"{long_runs}[EMAIL]",), (" é ".join(["[EMAIL]"] * 5000),)],
    )


def test_generalises_or_removes_quasi_identifiers(spark, as_if_large):
    def make_contact_text(seed, contact):
        return f"{generate_text(seed)} Write to the {contact} today. {generate_text(-seed, 20)}"

    texts = [
        *(make_contact_text(seed, f"Oncologist Zwyx at {EMAIL}") for seed in (1, 2, 3)),
        f"{EMAIL.upper()} {generate_text(4)} zwyx",
        *[make_contact_text(5, f"Locksmith at {PHONE}")] * 4,
        *(make_contact_text(seed, "once and oncoming at") for seed in range(6, 60)),
        "Zwyx alone.",
    ]
    sanitised_rows = (
        sanitise(
            make_documents_df(spark, make_document_rows(texts)),
            SanitiseSettings(strictness=1.5),
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in sanitised_rows] == [
        *(make_contact_text(seed, "Onc* [REMOVED] at [EMAIL]") for seed in (1, 2, 3)),
        f"[EMAIL] {generate_text(4)} [REMOVED]",
        *[make_contact_text(5, "Locksmith at [PHONE]")] * 4,
        *texts[8:],
    ]
    redactions = [
        (span.kind, texts[0][span.start : span.end]) for span in sanitised_rows[0].spans
    ]
    assert redactions == [("term", "Oncologist"), ("term", "Zwyx"), ("email", EMAIL)]


def test_removes_quasi_identifier_regardless_of_distance_from_entity(spark):
    def make_letter(number, surname, address):
        return f"From {surname}. {generate_text(0)} Letter {number}, {address}"

    clean_texts = [make_letter(number, "us", "unsigned") for number in range(30)]
    texts = [*(make_letter(number, "Zwyx", EMAIL) for number in range(3)), *clean_texts]
    sanitised_df = sanitise(make_documents_df(spark, make_document_rows(texts))).select(
        "text"
    )
    assert_rows_equal(
        sanitised_df,
        zip(
            [
                *(make_letter(number, "[REMOVED]", "[EMAIL]") for number in range(3)),
                *clean_texts,
            ]
        ),
    )


def test_minimum_strictness_removes_term_that_fully_discloses_custom_entity(spark):
    texts = ["zwyx Ann Lee qoph", "zwyx, Ann Lee qoph", "qoph", generate_text(1)]
    settings = SanitiseSettings(
        (*PII_ENTITY_TYPES, EntityType("patient", "Ann Lee")), strictness=1, min_texts=2
    )
    sanitised_df = sanitise(
        make_documents_df(spark, make_document_rows(texts)), settings
    ).select("text")
    assert_rows_equal(
        sanitised_df,
        zip(["[REMOVED] [PATIENT] qoph", "[REMOVED], [PATIENT] qoph", *texts[2:]]),
    )


def test_preserves_edge_case_rows_and_fully_masks_overlapping_mentions(spark):
    pii_rows = [
        {"text": f"{EMAIL}\ufeff😀 +4222222222222; 1.2.3.{CARD[:1]} {CARD[1:]}"}
    ] * 2
    rows = make_edge_case_rows()
    sanitised_df = sanitise(
        with_conflicting_columns(make_documents_df(spark, [*rows, *pii_rows])),
        spans_column="changes",
    )
    masked_rows = [(None, "[EMAIL]\ufeff😀 [PHONE]; [IP][CARD]", 5)] * 2
    unchanged_rows = [(row.get("doc_id"), row.get("text"), 0) for row in rows]
    assert_rows_equal(
        sanitised_df.selectExpr("doc_id", "text", "size(changes)"),
        [*unchanged_rows, *masked_rows],
    )
    assert_conflicting_columns_preserved(sanitised_df)
    assert sanitise(make_documents_df(spark, [])).isEmpty()


def test_plan_reports_all_mentions(spark, data_dir):
    def make_expected_row(row):
        mentions = reference_mentions(row["text"])
        digest = hashlib.sha256(
            ",".join(f"{kind}:{start}:{end}" for kind, start, end in mentions).encode()
        ).hexdigest()
        return (
            row["doc_id"],
            *(
                sum(mention[0] == kind for mention in mentions)
                for kind in REFERENCE_PII_PATTERNS
            ),
            digest,
            bool(mentions),
        )

    spans_df = plans.sanitised_spans(spark, data_dir)
    assert_no_python_udfs(spans_df)
    assert_rows_equal(
        spans_df.selectExpr(*spans_df.columns[:6], "spans != ''"),
        map(make_expected_row, read_table_rows(data_dir, "documents")),
    )
