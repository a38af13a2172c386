"""Tokenize text and normalise it to a template with typed placeholders for numbers, names and units."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lower, transform, when, zip_with

from millrace.llm.columns import find_matches

NUMBER = "<number>"
NAME = "<name>"
UNIT = "<unit>"
PRONOUN = "<pronoun>"
# Matches words, numbers with their separators, and currency, percent or degree symbols adjacent to a number.
_TOKEN_PATTERN = (
    r"[\p{L}\p{M}]++|[0-9]++(?:[.,][0-9]++)*+|[%°\p{Sc}](?:(?=[0-9])|(?<=[0-9].))"
)

# English number words.
_NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen
    seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million
    billion dozen
""".split()
# Units of currency, length, weight, volume, time and ratio. Their plurals with "s" also match.
_UNIT_NAMES = """
    dollar cent euro pound rupee peso millimeter centimeter meter kilometer millimetre centimetre metre kilometre
    yard mile milligram gram kilogram ounce ton tonne milliliter liter millilitre litre cup pint quart gallon
    second minute hour day week month year degree
""".split()
# Unit symbols, abbreviations and irregular forms.
_OTHER_UNITS = "$ € £ ¥ ₹ % ° yen mm cm km inch inches foot feet ft mg kg lb lbs oz ml mph kph percent".split()
# Pronouns are normalised because changing a name can change them too.
_PRONOUNS = (
    "he she they him her them his hers their theirs himself herself themselves".split()
)
# Common English sentence starters, whose capitalisation does not indicate a name.
_SENTENCE_STARTERS = """
    a after all an and are as at before but by calculate can did do does each every find for from give how i if in
    is it of on so suppose that the then there these this to was we were what when where which while who why with you
""".split()


def extract_tokens(text: Column) -> Column:
    """Extract tokens in their original case, discarding punctuation and whitespace."""
    return find_matches(text, _TOKEN_PATTERN)


def to_template(tokens: Column) -> Column:
    """Map each token to its placeholder or lowercase form. Unlisted title-case words are treated as names."""
    units = [*_UNIT_NAMES, *(f"{name}s" for name in _UNIT_NAMES), *_OTHER_UNITS]

    def normalise_token(token: Column, lowercased: Column) -> Column:
        placeholder = (
            when(lowercased.isin(units), UNIT)
            .when(lowercased.isin(_PRONOUNS), PRONOUN)
            .otherwise(NUMBER)
        )
        is_name = (
            (token != lowercased)
            & token.rlike(r"^\p{Lu}\p{Ll}")
            & ~lowercased.isin(_SENTENCE_STARTERS)
        )
        return (
            when(lowercased.isin(*units, *_PRONOUNS, *_NUMBER_WORDS), placeholder)
            .when(is_name, NAME)
            .when((lowercased < ":") & (lowercased >= "0"), NUMBER)
            .otherwise(lowercased)
        )

    return zip_with(
        tokens, transform(tokens, lambda token: lower(token)), normalise_token
    )
