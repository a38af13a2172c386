"""Quoting for data-derived identifiers and literals that are interpolated into SQL."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import col


def quote_identifier(name: str) -> str:
    """Quote a name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def quoted_col(name: str) -> Column:
    """Reference a column by its exact name, even if the name contains dots."""
    return col(quote_identifier(name))


def quote_literal(text: str | None) -> str:
    """Quote a string as a SQL literal. Dollar signs are also escaped so Spark does not expand ``${...}``."""
    if text is None:
        return "NULL"
    return "'" + re.sub(r"[\\'$]", lambda match: f"\\u{ord(match[0]):04x}", text) + "'"
