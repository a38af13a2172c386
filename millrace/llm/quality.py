"""Quality filtering for documents whose text statistics are outliers for their language and source."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    asin,
    coalesce,
    col,
    concat_ws,
    explode,
    flatten,
    get,
    length,
    lit,
    ln,
    min_by,
    posexplode,
    regexp_count,
    sequence,
    shiftright,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    to_json,
    transform,
    when,
)

from millrace.functions.jsons import eval_once
from millrace.llm.columns import index_range, find_matches, text_or_empty
from millrace.llm.robust_covariance import (
    chi_square_quantile,
    fit_robust,
    squared_mahalanobis,
)
from millrace.operators.joins import salted_join
from millrace.session import materialize

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
_WORD_CHAR_PATTERN = r"[^\x20\x09-\x0D]"
_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
# Maps each (numerator, denominator) ratio to its standard deviation in ordinary prose after the arcsine transform.
_RATIO_FLOORS = {
    ("n_symbols", "word_chars"): 0.04,
    ("n_capitals", "word_chars"): 0.05,
    ("n_non_letters", "word_chars"): 0.05,
    ("n_dup_lines", "n_lines"): 0.15,
    ("n_repeat_words", "n_words"): 0.15,
}
_WORD_LENGTH_FLOOR = 0.08


def assess_quality(
    docs: DataFrame,
    support_fraction: float = 0.6,
    false_positive_rate: float = 1e-4,
    min_cohort_size: int = 60,
) -> DataFrame:
    """Flag which documents to keep, using only built-in functions and a single pass over the texts.

    A document fails the base rules if it has fewer than 50 words or more than half of them are in
    repeated trigrams. Every other document gets a feature vector: the log of its mean word length, and
    the arcsine square roots of its ratios of symbols, capitals, non-letters, duplicate lines and repeated
    words. It is rejected if that vector is too far from its cohort's minimum covariance determinant fit.

    The cohort is the document's ``lang`` and ``source``. A cohort that is too small falls back to the
    language, and then to the whole corpus. If that is also too small, only the base rules apply and the
    distance is null. A null language or source is treated as an ordinary value. Duplicate texts and rows
    count once in a fit, so they cannot dominate it, but each gets an output row. Null and empty texts have
    no words and fail. Null ids are preserved, other columns are ignored, and empty input returns no rows.

    Args:
        support_fraction: The fraction of each cohort assumed to be inliers.
        false_positive_rate: The fraction of normally distributed vectors that would be rejected.
        min_cohort_size: The minimum number of distinct vectors required to fit a cohort.

    Returns:
        ``doc_id``, the counts from :func:`compute_text_statistics` that the base rules and reports need,
        ``base_failed``, ``kept``, the Mahalanobis ``distance``, and the ``cohort`` as a JSON array.
    """
    std_floors = [_WORD_LENGTH_FLOOR, *_RATIO_FLOORS.values()]
    base_failed = (col("n_words") < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * col("n_words")
    )
    features = array(
        ln(col("word_chars") / col("n_words")),
        *(
            asin(sqrt(col(numerator) / col(denominator)))
            for numerator, denominator in _RATIO_FLOORS
        ),
    )
    cohort_keys = [col(name).cast("string") for name in ("lang", "source")]
    cohort_hierarchy = array(
        to_json(array(*cohort_keys)), to_json(array(cohort_keys[0])), lit("[]")
    )
    stats = materialize(
        compute_text_statistics(docs.select("doc_id", "lang", "source", "text"))
    )
    doc_features = stats.withColumns(
        {
            "base_failed": base_failed,
            "x": when(~base_failed, features),
            "cohorts": cohort_hierarchy,
        }
    )

    points = materialize(
        doc_features.where(~col("base_failed")).select("cohorts", "x").distinct()
    )
    selected_cohorts = materialize(_select_narrowest_cohorts(points, min_cohort_size))
    cohort_points = salted_join(
        points.select(explode("cohorts").alias("cohort"), "x"),
        selected_cohorts.select("cohort").distinct(),
        ["cohort"],
        "left_semi",
        spread_by=["x"],
    )
    fits = salted_join(
        selected_cohorts,
        fit_robust(materialize(cohort_points), std_floors, support_fraction),
        ["cohort"],
        "inner",
        ["cohorts"],
    )
    docs_with_fits = salted_join(
        doc_features,
        materialize(fits),
        ["cohorts"],
        "left",
        spread_by=["doc_id", "word_chars"],
    )
    max_distance = chi_square_quantile(1 - false_positive_rate, len(std_floors)) ** 0.5
    should_keep = ~col("base_failed") & coalesce(
        col("distance") <= max_distance, lit(True)
    )
    return docs_with_fits.withColumn(
        "distance", sqrt(squared_mahalanobis(len(std_floors)))
    ).select(
        "doc_id",
        *_COUNT_COLUMNS,
        "base_failed",
        should_keep.alias("kept"),
        "distance",
        "cohort",
    )


def compute_text_statistics(docs: DataFrame) -> DataFrame:
    """Replace ``text`` with count columns. Words are split on ASCII whitespace, and blank lines are ignored.

    ``n_dup_lines`` counts lines that duplicate an earlier line. ``n_repeat_words`` counts words that
    belong to a trigram occurring more than once in the text.
    """
    text = col("text")
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(_WORD_CHAR_PATTERN))
    counts = {
        "n_words": size("words"),
        "word_chars": length(array_join("words", "")),
        "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
        "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
        "n_non_letters": regexp_count(text, lit(r"[^\x20\x09-\x0D\p{L}\p{M}]")),
        "n_lines": size("lines"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(col("words")),
    }
    return (
        docs.withColumn("text", text_or_empty())
        .withColumns(
            {"words": find_matches(text, f"{_WORD_CHAR_PATTERN}+"), "lines": lines}
        )
        .withColumns({name: count.cast("bigint") for name, count in counts.items()})
        .drop("text", "words", "lines")
    )


def _count_repeated_words(words: Column) -> Column:
    """Count words in repeated trigrams. Sorting by hash limits string comparison to the few that share a hash."""

    def get_trigram(i: Column) -> list[Column]:
        return [words[i], words[i + 1], words[i + 2]]

    def unpack_trigram(packed: Column) -> Column:
        i = packed.bitwiseAND(2**32 - 1).cast("int")
        return struct(concat_ws(" ", *get_trigram(i)).alias("text"), i.alias("at"))

    packed_hashes = transform(
        index_range(size(words) - 2),
        lambda i: F.hash(*get_trigram(i)).cast("bigint") * 2**32 + i,
    )
    candidates = _filter_duplicates_by_key(
        packed_hashes, lambda packed: shiftright(packed, 32)
    )
    repeated = _filter_duplicates_by_key(
        transform(candidates, unpack_trigram), lambda x: x["text"]
    )
    return size(
        array_distinct(
            flatten(transform(repeated, lambda x: sequence(x["at"], x["at"] + 2)))
        )
    )


def _filter_duplicates_by_key(
    values: Column, key_fn: Callable[[Column], Column]
) -> Column:
    """Return the elements whose key occurs more than once. The key must be a prefix of the element's sort key."""

    def keep_duplicates(sorted_values: Column) -> Column:
        def has_same_key(value: Column, neighbour_index: Column) -> Column:
            return key_fn(value) == key_fn(get(sorted_values, neighbour_index))

        return F.filter(
            sorted_values,
            lambda value, i: has_same_key(value, i - 1) | has_same_key(value, i + 1),
        )

    return eval_once(sort_array(values), keep_duplicates)


def _select_narrowest_cohorts(points: DataFrame, min_cohort_size: int) -> DataFrame:
    """Select the most specific ``cohort`` with enough points from each ``cohorts`` hierarchy."""
    levels = (
        points.groupBy("cohorts")
        .count()
        .select("*", posexplode("cohorts").alias("width", "cohort"))
    )
    levels = materialize(levels)
    eligible_cohorts = (
        levels.groupBy("cohort")
        .agg(F.sum("count").alias("points"))
        .where(col("points") >= min_cohort_size)
    )
    candidates = salted_join(
        levels, eligible_cohorts, ["cohort"], "left_semi", spread_by=["cohorts"]
    )
    return candidates.groupBy("cohorts").agg(min_by("cohort", "width").alias("cohort"))
