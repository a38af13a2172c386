"""Redact PII along with the terms that could be used to re-identify it.

This follows Sánchez and Batet, "C-sanitized: a privacy model for document redaction and
sanitization" (2016). An entity c has an information content of ``IC(c) = -log2 p(c)`` bits, of which a
term t discloses ``PMI(c; t) = log2(p(c | t) / p(c))``. Probabilities are relative frequencies over the
corpus's (document, term) pairs. A pair co-occurs with c if the document mentions c at any distance from the term.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_distinct,
    element_at,
    explode,
    expr,
    format_string,
    greatest,
    isnull,
    left,
    length,
    lit,
    log2,
    lower,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from millrace.functions.jsons import eval_once
from millrace.functions.quoting import quote_identifier
from millrace.llm.columns import (
    slice_fixed_width,
    encode_fixed_width,
    find_match_spans,
    find_matches,
    row_key,
    prefix_scan,
    text_or_empty,
)
from millrace.llm.personal_data import PII_ENTITY_TYPES, EntityType, find_mentions
from millrace.operators.joins import salted_join
from millrace.session import materialize

TERM_ENTITY_TYPE = "term"
REMOVED = "[REMOVED]"
_TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"
_STEM_LENGTH = 3


@dataclass(frozen=True)
class SanitiseSettings:
    """Entity types and disclosure thresholds for :func:`sanitise`.

    Attributes:
        kinds: The entity types to protect.
        strictness: A term is risky if it discloses at least ``1 / strictness`` of an entity's information
            content. At 1, only terms that occur exclusively with the entity are risky.
        min_texts: The minimum number of distinct texts in which a term and an entity must co-occur. With
            only one or two, any rare word would appear risky by chance.
    """

    kinds: tuple[EntityType, ...] = PII_ENTITY_TYPES
    strictness: float = 1.1
    min_texts: int = 3


def sanitise(
    docs: DataFrame,
    settings: SanitiseSettings = SanitiseSettings(),
    spans_column: str = "spans",
) -> DataFrame:
    """Redact each ``text`` and add a column of the redacted spans, using only built-in functions.

    Each mention is replaced with its entity type, such as ``[EMAIL]``. In a document that mentions an
    entity, every term that is risky for it is generalised to its first three letters plus ``*``, or removed
    if that stem is also risky. Documents without mentions are unchanged and are never shuffled.

    A span has ``kind``, ``start``, exclusive ``end`` (code point offsets in the original) and ``replacement``.
    Spans are sorted by start and then type. Mentions may overlap; a term inside a mention gets no span.

    Null texts stay null and, like empty texts, have no spans. Texts are never truncated. Duplicate rows
    are each counted and returned, but count as one text towards ``min_texts``. Null ids and other columns
    are preserved, except that an existing ``spans_column`` is overwritten. Empty input returns no rows.
    """
    annotated = docs.select(
        struct("*").alias("row"), row_key().alias("key"), text_or_empty().alias("text")
    )
    annotated = annotated.withColumn(
        "mentions",
        eval_once(col("text"), lambda text: find_mentions(text, settings.kinds)),
    )
    pii_docs = annotated.where(size("mentions") > 0)
    entities = array_distinct("mentions.entity")
    terms = array_distinct(_extract_terms(col("text")))
    doc_contents = materialize(
        pii_docs.select("key", entities.alias("entities"), terms.alias("terms"))
    )
    risky_terms = _find_risky_terms(docs, doc_contents, settings)

    doc_entities = doc_contents.select("key", explode("entities").alias("entity"))
    terms_to_redact = (
        salted_join(
            doc_entities,
            materialize(risky_terms),
            ["entity"],
            "inner",
            spread_by=["key"],
        )
        .groupBy("key")
        .agg(
            collect_set("term").alias("risky"),
            collect_set(expr("if(removed, term, null)")).alias("removed"),
        )
    )
    redacted_docs = (
        pii_docs.join(materialize(terms_to_redact), "key", "left")
        .withColumn("spans", _find_redaction_spans(col("text"), len(settings.kinds)))
        .select(
            col("row")
            .withField("text", _replace_spans(col("text"), col("spans")))
            .alias("row"),
            "spans",
        )
    )
    unchanged_docs = annotated.where(size("mentions") == 0).select(
        "row", array().alias("spans")
    )
    row_with_spans = col("row").withField(quote_identifier(spans_column), col("spans"))
    return (
        redacted_docs.union(unchanged_docs)
        .select(row_with_spans.alias("row"))
        .select("row.*")
    )


def _extract_terms(text: Column) -> Column:
    return find_matches(lower(text), _TERM_PATTERN)


def _stem(term: Column) -> Column:
    return when(
        length(term) > _STEM_LENGTH, concat(left(term, lit(_STEM_LENGTH)), lit("*"))
    )


def _term_forms(term: Column) -> Column:
    return array_compact(array(term, _stem(term)))


def _count_cooccurrences(doc_contents: DataFrame, min_texts: int) -> DataFrame:
    """Count the documents (``together``) and distinct ``texts`` in which each ``entity`` and ``term`` co-occur.

    Entities in fewer than ``min_texts`` texts cannot have risky terms, so they are pruned before generating pairs.
    """
    text_entities = doc_contents.select(
        "key.text_hash", explode("entities").alias("entity")
    ).distinct()
    frequent_entities = materialize(
        text_entities.groupBy("entity")
        .count()
        .where(col("count") >= min_texts)
        .drop("count")
    )
    entities_by_text = materialize(
        salted_join(
            text_entities,
            frequent_entities,
            ["entity"],
            "left_semi",
            spread_by=["text_hash"],
        )
        .groupBy("text_hash")
        .agg(collect_list("entity").alias("entities"))
    )
    return (
        salted_join(
            doc_contents.select("key.*", "terms"),
            entities_by_text,
            ["text_hash"],
            "inner",
            spread_by=["doc_id"],
        )
        .select("text_hash", "terms", explode("entities").alias("entity"))
        .select("text_hash", "entity", explode("terms").alias("term"))
        .groupBy("entity", "term")
        .agg(count("*").alias("together"), count_distinct("text_hash").alias("texts"))
    )


def _find_risky_terms(
    docs: DataFrame, doc_contents: DataFrame, settings: SanitiseSettings
) -> DataFrame:
    """Return each ``entity`` and ``term`` that reach the disclosure threshold, and whether the term must be ``removed``."""
    cooccurrences = materialize(_count_cooccurrences(doc_contents, settings.min_texts))
    vocabulary = materialize(
        docs.select(
            explode(array_distinct(_extract_terms(text_or_empty()))).alias("term")
        )
        .groupBy("term")
        .count()
    )
    total_count = float(vocabulary.agg(F.sum("count")).first()[0] or 1)

    form = explode(_term_forms(col("term"))).alias("form")
    has_min_support = col("texts") >= settings.min_texts
    form_counts = (
        vocabulary.select(form, "count")
        .groupBy("form")
        .agg(F.sum("count").alias("anywhere"))
    )
    entity_counts = cooccurrences.groupBy("entity").agg(
        F.sum("together").alias("with_entity")
    )
    joint_counts = materialize(
        cooccurrences.select("*", form)
        .groupBy("entity", "form")
        .agg(F.sum("together").alias("together"), F.max("texts").alias("texts"))
        .where(has_min_support)
    )
    pair_stats = salted_join(
        joint_counts, entity_counts, ["entity"], "inner", spread_by=["form"]
    )
    pair_stats = salted_join(
        materialize(pair_stats), form_counts, ["form"], "inner", spread_by=["entity"]
    )
    information_content = log2(total_count / col("with_entity"))
    pmi = information_content + log2(col("together") / col("anywhere"))
    risky_forms = materialize(
        pair_stats.where(pmi >= information_content / settings.strictness).select(
            "entity", "form"
        )
    )

    risky_terms = risky_forms.where(~col("form").endswith("*")).select(
        "entity", col("form").alias("term")
    )
    risky_stems = risky_forms.select(
        "entity", col("form").alias("stem"), lit(True).alias("telling")
    )
    return (
        risky_terms.withColumn("stem", _stem(col("term")))
        .join(risky_stems, ["entity", "stem"], "left")
        .select("entity", "term", coalesce("telling", isnull("stem")).alias("removed"))
    )


def _find_redaction_spans(text: Column, term_precedence: int) -> Column:
    """Return spans for the ``mentions`` and for the ``risky`` terms that no mention covers."""

    def build_span(
        match: Column, precedence: Column, kind: Column, replacement: Column
    ) -> Column:
        fields = {
            "start": match["start"],
            "precedence": precedence,
            "end": match["end"],
            "kind": kind,
        }
        return struct(
            *(value.alias(name) for name, value in fields.items()),
            replacement.alias("replacement"),
        )

    def mention_to_span(mention: Column) -> Column:
        return build_span(
            mention,
            mention["precedence"],
            mention["kind"],
            format_string("[%S]", mention["kind"]),
        )

    def term_to_span(word: Column) -> Column:
        replacement = when(
            array_contains("removed", lower(word["value"])), REMOVED
        ).otherwise(_stem(word["value"]))
        return build_span(
            word,
            lit(term_precedence),
            lit(TERM_ENTITY_TYPE),
            coalesce(replacement, lit(REMOVED)),
        )

    def drop_covered_terms(spans: Column) -> Column:
        return eval_once(
            _running_max_end(spans),
            lambda max_ends: F.filter(
                spans,
                lambda span, i: (span["kind"] != TERM_ENTITY_TYPE)
                | (span["end"] > max_ends[i]),
            ),
        )

    words = find_match_spans(
        when(col("risky").isNotNull(), text).otherwise(""), _TERM_PATTERN
    )
    risky_words = F.filter(
        words, lambda word: array_contains("risky", lower(word["value"]))
    )
    sorted_spans = sort_array(
        concat(
            transform("mentions", mention_to_span), transform(risky_words, term_to_span)
        )
    )
    return transform(
        eval_once(sorted_spans, drop_covered_terms),
        lambda span: span.dropFields("precedence"),
    )


def _running_max_end(spans: Column) -> Column:
    """Return the maximum end offset of the spans preceding each span, followed by the overall maximum."""
    return prefix_scan(array_prepend(spans["end"], 0), greatest)


def _replace_spans(text: Column, spans: Column) -> Column:
    def apply_replacements(precomputed: Column) -> Column:
        encoded = precomputed["encoded"]
        max_ends = precomputed["reached"]

        def build_segment(span: Column, i: Column) -> Column:
            segment = concat(
                slice_fixed_width(encoded, max_ends[i], span["start"]),
                span["replacement"],
            )
            return when(span["end"] > max_ends[i], segment)

        suffix = slice_fixed_width(encoded, element_at(max_ends, -1), length(text))
        return concat(array_join(transform(spans, build_segment), ""), suffix)

    return eval_once(
        struct(
            encode_fixed_width(text).alias("encoded"),
            _running_max_end(spans).alias("reached"),
        ),
        apply_replacements,
    )
