"""Unicode-aware conversion of names between camel case and snake case."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    initcap,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    transform,
    when,
)

_UPPER = r"\p{IsUppercase}"
_CASED = r"\p{IsUppercase}\p{IsLowercase}\p{IsTitlecase}"


def camel_to_snake(name: Column) -> Column:
    """Convert ``PaymentSource`` to ``payment_source``. Each uppercase letter starts a new word."""
    tokens = regexp_extract_all(name, lit(f"{_UPPER}|[^{_UPPER}]+"), 0)
    lowercased = transform(
        tokens,
        lambda token: when(
            token.rlike(_UPPER), concat(lit("_"), lower(token))
        ).otherwise(token),
    )
    return regexp_replace(array_join(lowercased, ""), "^_+", "")


def snake_to_camel(name: Column) -> Column:
    """Convert ``payment_source`` to ``PaymentSource``. Each run of cased letters is a word."""
    tokens = regexp_extract_all(name, lit(f"[{_CASED}]+|[^{_CASED}_]+"), 0)
    return array_join(transform(tokens, lambda token: initcap(token)), "")


def table_name_for(topic: str) -> str:
    """Convert a topic name to snake case, replacing dots and dashes because catalogs reject them."""
    return re.sub(r"[.-]|(?=[A-Z])", "_", topic).lower().lstrip("_")
