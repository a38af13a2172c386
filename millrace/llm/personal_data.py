"""Detect email addresses, IP addresses, card numbers and phone numbers with a single column expression."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    concat,
    forall,
    length,
    lit,
    lower,
    regexp_replace,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from millrace.functions.jsons import eval_once
from millrace.llm.columns import index_range, find_match_spans


class EntityType(NamedTuple):
    """Detection rules for one type of protected entity."""

    name: str
    pattern: str
    # Normalises a match to the entity's canonical form, or to null if the match is invalid.
    identity: Callable[[Column], Column] = lower
    # Substring present in every match. Texts without it skip the regex search.
    hint: str = ""


def _normalise_digits(value: Column, min_digits: int, max_digits: int) -> Column:
    return eval_once(
        regexp_replace(value, "[^0-9]", ""),
        lambda digits: when(length(digits).between(min_digits, max_digits), digits),
    )


def _validate_ip_address(value: Column) -> Column:
    return when(
        forall(split(value, r"\."), lambda octet: octet.try_cast("int") <= 255), value
    )


def _validate_card_number(value: Column) -> Column:
    def validate_luhn(digits: Column) -> Column:
        def add_digit(acc: Column, index_from_right: Column) -> Column:
            weighted = substring(digits, -1 - index_from_right, 1).cast("int") * (
                1 + index_from_right % 2
            )
            return acc + when(weighted > 9, weighted - 9).otherwise(weighted)

        return when(
            aggregate(index_range(length(digits)), lit(0), add_digit) % 10 == 0, digits
        )

    return eval_once(_normalise_digits(value, 12, 19), validate_luhn)


# The lookbehinds and possessive quantifiers do not affect the matches. They prevent quadratic
# backtracking and stack overflows on long runs of letters or digits.
PII_ENTITY_TYPES = (
    EntityType(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        hint="@",
    ),
    EntityType(
        "ip", r"[0-9](?<![0-9][0-9])[0-9]*+(?:\.[0-9]++){3}", _validate_ip_address
    ),
    EntityType("card", r"[0-9](?:[\x20-]?[0-9])++", _validate_card_number),
    EntityType(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: _normalise_digits(value, 9, 15),
        hint="+",
    ),
)


def find_mentions(
    text: Column, entity_types: tuple[EntityType, ...] = PII_ENTITY_TYPES
) -> Column:
    """Return the valid, leftmost non-overlapping matches of each entity type, sorted by start and then type.

    A match that fails validation is dropped without retrying a shorter one. Matches of different types
    can overlap. Each mention has ``start``, exclusive ``end``, ``kind`` and ``entity``, a hash of its
    type and canonical value.
    """

    def find_mentions_of_type(precedence: int, entity_type: EntityType) -> Column:
        def build_mention(match: Column) -> Column:
            entity_hash = eval_once(
                entity_type.identity(match["value"]),
                lambda value: when(
                    value.isNotNull(), xxhash64(lit(entity_type.name), value)
                ),
            )
            return struct(
                match["start"].alias("start"),
                lit(precedence).alias("precedence"),
                match["end"].alias("end"),
                lit(entity_type.name).alias("kind"),
                entity_hash.alias("entity"),
            )

        search_text = when(text.contains(entity_type.hint), text).otherwise("")
        return F.filter(
            transform(
                find_match_spans(search_text, entity_type.pattern), build_mention
            ),
            lambda x: x["entity"].isNotNull(),
        )

    return sort_array(
        concat(
            *(
                find_mentions_of_type(*indexed_type)
                for indexed_type in enumerate(entity_types)
            )
        )
    )
