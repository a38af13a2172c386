"""Benchmark contamination detection, including items whose numbers, names or units were changed."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_or,
    broadcast,
    col,
    collect_set,
    count,
    desc,
    explode,
    expr,
    forall,
    get,
    least,
    lit,
    lower,
    posexplode,
    rtrim,
    sequence,
    shiftrightunsigned,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from millrace.llm.columns import index_range, row_key, text_or_empty
from millrace.llm.frames import unique_column_name, broadcast_if_small
from millrace.llm.templates import NAME, NUMBER, UNIT, to_template, extract_tokens
from millrace.operators.joins import salted_join
from millrace.session import materialize

# Maximum number of Bloom filter blocks (rows of two numbers), regardless of benchmark size. With ten
# million windows indexed, about 1% of unrelated windows reach the exact join as false positives.
SIEVE_BLOCKS = 1 << 21
# Windows that occur more often than this in the benchmark are common-phrase candidates. Does not affect results.
STOCK_PHRASE_USES = 16
_PLACEHOLDERS = (NUMBER, NAME, UNIT)


@dataclass(frozen=True)
class MatchSettings:
    """Thresholds for treating a benchmark item as leaked.

    Attributes:
        window: Number of consecutive tokens that must match. A shorter item forms a single window.
        min_tokens: Minimum number of item tokens covered by matched windows. Shorter items must match in full.
        min_item_tokens: Minimum item length. Shorter items, such as "yes", occur in any corpus and are skipped.
        min_consistency: How close to one-to-one the mapping of placeholder values must be, measured as
            the smaller side's distinct value count divided by the number of distinct value pairs.
        min_plain_words: Minimum number of non-placeholder words in a match with changed values.
            Without any, every table of numbers would match every other.
    """

    window: int = 8
    min_tokens: int = 13
    min_item_tokens: int = 5
    min_consistency: float = 0.8
    min_plain_words: int = 2

    def enough(self) -> Column:
        """Return the number of matched tokens required for an item of ``item_length`` tokens."""
        return least(lit(self.min_tokens), "item_length")


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Return one row per document and leaked benchmark item (``item_id``, ``text``).

    Document and item template windows are joined on their hash. Matches with the same shift form an
    alignment, which is valid if it substitutes values consistently: if the item mentions Ann twice,
    the document must use the same name twice. An alignment with changed values also needs
    ``min_plain_words``, regardless of its placeholder count. Unchanged windows always count. Case
    and punctuation are ignored.

    Uses only built-in functions. Texts are read once, and a size-bounded Bloom filter drops nearly
    all their windows before the shuffle. A phrase common to many items, such as "which of the
    following is not one of", does not fan a document out to all of them.

    Returns:
        The document's ``key``, ``item_id``, ``coverage`` (the fraction of item tokens matched) and
        ``reparameterised`` (whether the leak depends on alignments with changed values).
    """
    index = materialize(_build_item_windows(benchmark, settings))
    widths = sorted(row.width for row in index.select("width").distinct().collect())
    bloom_filter = index.groupBy(_bloom_block().alias("block")).agg(
        bit_or(_bloom_bits()).alias("bits")
    )
    windows = _explode_windows(
        _with_template(docs.select(row_key().alias("key"), "text")),
        lit(widths).cast("array<int>"),
    )
    may_match = (_bloom_block() == col("block")) & (
        col("bits").bitwiseAND(_bloom_bits()) == _bloom_bits()
    )
    candidates = materialize(
        _rehash_placeholder_windows(
            windows.join(broadcast(bloom_filter), may_match, "left_semi")
        )
    )

    items = _rehash_placeholder_windows(index).withColumnsRenamed(
        {name: f"item_{name}" for name in ("at", "tokens", "template")}
    )
    alignments = _alignments(
        _add_placeholder_matches(
            _join_windows(candidates, items, settings), candidates, items
        )
    )
    widest_match = get(
        F.filter("readings", lambda match: _is_valid_match(match, settings)), 0
    )
    required_tokens = settings.enough()
    return (
        alignments.withColumn("reading", widest_match)
        .withColumn("verbatim", _is_verbatim(col("reading")))
        .select(
            "key",
            "item",
            "item_length",
            "verbatim",
            explode("reading.places").alias("place"),
        )
        .groupBy("key", "item", "item_length")
        .agg(
            size(collect_set("place")).alias("found"),
            size(collect_set(when(col("verbatim"), col("place")))).alias(
                "found_verbatim"
            ),
        )
        .where(col("found") >= required_tokens)
        .select(
            "key",
            "item.item_id",
            (col("found") / col("item_length")).alias("coverage"),
            (col("found_verbatim") < required_tokens).alias("reparameterised"),
        )
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Summarise the :func:`find_leaks` results for every document.

    Null or empty document and item texts never match, nor does an empty benchmark. Texts are never
    truncated. Duplicate documents each get a row, while duplicate items count once. Null ids are
    preserved, other columns are ignored, and empty input returns no rows.

    Returns:
        ``doc_id``, ``contaminated``, ``n_items``, and the highest-coverage item's ``item_id``, ``coverage``
        and ``reparameterised``, which are null for a clean document. Ties go to the lowest item id.
    """
    best_match = F.min(
        struct(
            (-col("coverage")).alias("order"), "item_id", "coverage", "reparameterised"
        )
    )
    leaks = (
        find_leaks(docs, benchmark, settings)
        .groupBy("key")
        .agg(count("*").alias("items"), best_match.alias("best"))
    )
    return (
        docs.select(row_key().alias("key"))
        .join(broadcast_if_small(leaks), "key", "left")
        .select(
            "key.doc_id",
            col("items").isNotNull().alias("contaminated"),
            zeroifnull("items").alias("n_items"),
            "best.item_id",
            "best.coverage",
            "best.reparameterised",
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Drop the documents that :func:`flag_contaminated` would flag, preserving all columns."""
    key_col = unique_column_name(docs, "key")
    contaminated_keys = (
        find_leaks(docs, benchmark, settings)
        .select(col("key").alias(key_col))
        .distinct()
    )
    return docs.join(
        broadcast_if_small(contaminated_keys), row_key() == col(key_col), "left_anti"
    )


def _with_template(df: DataFrame) -> DataFrame:
    tokenised = df.withColumn("tokens", extract_tokens(text_or_empty())).drop("text")
    return tokenised.withColumn("template", to_template(col("tokens")))


def _explode_windows(templated: DataFrame, widths: Column) -> DataFrame:
    """Return one row per sliding window, with its ``width``, start (``at``), ``tokens``, ``template`` and ``hash``."""
    return (
        templated.withColumn("width", explode(widths))
        .withColumn("at", explode(index_range(size("template") - col("width") + 1)))
        .withColumns(
            {
                name: F.slice(name, col("at") + 1, "width")
                for name in ("tokens", "template")
            }
        )
        .withColumn("hash", xxhash64("template"))
    )


def _build_item_windows(benchmark: DataFrame, settings: MatchSettings) -> DataFrame:
    """Index items both as written and lowercased, since names cannot be detected in a single-case copy."""
    item = struct("item_id", xxhash64("text").alias("text_hash"))
    case_variants = posexplode(array_distinct(array("text", lower("text")))).alias(
        "spelling", "text"
    )
    items = _with_template(
        benchmark.select(item.alias("item"), case_variants).distinct()
    )
    items = items.withColumn("item_length", size("tokens")).where(
        col("item_length") >= settings.min_item_tokens
    )
    return _explode_windows(items, array(least("item_length", lit(settings.window))))


def _count_plain_words(template_col: str) -> Column:
    return size(F.filter(template_col, lambda token: ~token.isin(*_PLACEHOLDERS)))


def _normalise_tokens(tokens_col: str) -> Column:
    """Fill the placeholders in a window's ``template`` with lowercased values, stripping the plural s from units."""

    def normalise_token(token: Column, raw_token: Column) -> Column:
        word = lower(raw_token)
        return (
            when(token == UNIT, rtrim(word, lit("s")))
            .when(token.isin(*_PLACEHOLDERS), word)
            .otherwise(token)
        )

    return zip_with("template", tokens_col, normalise_token)


def _rehash_placeholder_windows(windows: DataFrame) -> DataFrame:
    """Hash placeholder-only windows by value, so that every run of numbers does not join every other."""
    join_hash = when(
        _count_plain_words("template") == 0,
        xxhash64("hash", _normalise_tokens("tokens")),
    ).otherwise(col("hash"))
    return windows.withColumn("hash", join_hash).drop("width")


def _join_windows(
    candidates: DataFrame, items: DataFrame, settings: MatchSettings
) -> DataFrame:
    """Join windows on their hash for every document-item pair that could be a leak.

    An item's common phrases cover too few tokens for a leak, so one of its other windows must also
    match. Those windows select the candidate pairs, and common phrases are joined only within them.
    """
    same_template = col("template") == col("item_template")

    def join_candidates(windows: DataFrame) -> DataFrame:
        return salted_join(
            candidates, windows, ["hash"], "inner", ["key", "at"], same_template
        )

    common_phrases = materialize(_find_common_phrases(items, settings))
    if common_phrases.isEmpty():
        return join_candidates(items)
    selective_matches = materialize(
        join_candidates(
            items.join(common_phrases, ["item", "item_length", "hash"], "left_anti")
        )
    )
    lookups = salted_join(
        selective_matches.select("key", "item").distinct(),
        common_phrases,
        ["item"],
        "inner",
        spread_by=["key"],
    )
    return selective_matches.unionByName(
        candidates.join(lookups, ["key", "hash"]).where(same_template)
    )


def _add_placeholder_matches(
    joined: DataFrame, candidates: DataFrame, items: DataFrame
) -> DataFrame:
    """Add placeholder-only windows whose templates match, regardless of their values.

    Windows with changed values count only in an alignment that has plain words, so they are looked
    up at the positions those alignments imply.
    """
    placeholder_windows = items.where(_count_plain_words("item_template") == 0).drop(
        "hash"
    )
    if placeholder_windows.isEmpty():
        return joined
    joined = materialize(joined)
    word_alignments = (
        joined.where(_count_plain_words("template") > 0)
        .select("key", "item", "spelling", _alignment_shift())
        .distinct()
    )
    lookups = salted_join(
        word_alignments,
        placeholder_windows,
        ["item", "spelling"],
        "inner",
        spread_by=["key", "shift"],
    )
    lookups = lookups.withColumn("at", col("item_at") + col("shift")).drop("shift")
    return joined.unionByName(
        candidates.join(lookups, ["key", "at"]).where(
            col("template") == col("item_template")
        )
    )


def _find_common_phrases(items: DataFrame, settings: MatchSettings) -> DataFrame:
    """Select each item's frequent windows, most frequent first, while their coverage stays below the leak threshold.

    Placeholder-only windows can match without producing a candidate pair, so their positions are counted first.
    """
    item_cols = ["item", "item_length"]
    frequent_hashes = (
        items.groupBy("hash")
        .agg(count("*").alias("uses"))
        .where(col("uses") > STOCK_PHRASE_USES)
    )
    is_placeholder_only = _count_plain_words("item_template") == 0
    infinity = lit(float("inf"))
    frequent_windows = salted_join(
        items, frequent_hashes, ["hash"], "inner", spread_by=["item", "item_at"]
    )
    frequent_windows = frequent_windows.withColumn(
        "uses", when(is_placeholder_only, infinity).otherwise(col("uses"))
    )
    positions = sequence("item_at", col("item_at") + size("item_template") - 1)
    # The window frame includes ties, so equally frequent phrases are kept or dropped together.
    cumulative_coverage = count("*").over(
        Window.partitionBy(*item_cols).orderBy(desc("uses"))
    )
    cutoffs = (
        frequent_windows.unionByName(
            items.where(is_placeholder_only).withColumn("uses", infinity)
        )
        .select(*item_cols, "uses", explode(positions).alias("place"))
        .groupBy(*item_cols, "place")
        .agg(F.max("uses").alias("uses"))
        .withColumn("covered", cumulative_coverage)
        .where(col("covered") < settings.enough())
        .groupBy(*item_cols)
        .agg(F.min("uses").alias("least_uses"))
    )
    return (
        frequent_windows.join(cutoffs, item_cols)
        .where(col("uses") >= col("least_uses"))
        .select(*items.columns)
    )


def _bloom_block() -> Column:
    return shiftrightunsigned("hash", 18) % SIEVE_BLOCKS


def _bloom_bits() -> Column:
    return expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(hash, {shift}) & 63))"
            for shift in (0, 6, 12)
        )
    )


def _alignment_shift() -> Column:
    return (col("at") - col("item_at")).alias("shift")


def _alignments(joined: DataFrame) -> DataFrame:
    """Aggregate windows into candidate matches (``readings``) per document, item and shift.

    Each match holds its positions (``places``), ``plain_words`` count and placeholder values (``slots``).
    The first uses all windows, the second excludes changed windows with at most one plain word, and the
    third excludes all changed windows. This keeps unrelated neighbouring values from masking a copy.
    """
    offset = col("step")
    position = col("item_at") + offset
    is_placeholder = col("token").isin(*_PLACEHOLDERS)
    value_pair = struct(
        col("was")[offset].alias("was"), col("now")[offset].alias("now")
    )

    def aggregate_match(is_included: Column) -> Column:
        return struct(
            collect_set(when(is_included, position)).alias("places"),
            size(collect_set(when(is_included & ~is_placeholder, position))).alias(
                "plain_words"
            ),
            collect_set(when(is_included & is_placeholder, value_pair)).alias("slots"),
        )

    is_unchanged = col("unchanged")
    return (
        joined.withColumns(
            {
                "was": _normalise_tokens("item_tokens"),
                "now": _normalise_tokens("tokens"),
            }
        )
        .withColumns(
            {
                "unchanged": col("was") == col("now"),
                "prose": _count_plain_words("template") > 1,
            }
        )
        .select("*", posexplode("template").alias("step", "token"))
        .groupBy("key", "item", "item_length", "spelling", _alignment_shift())
        .agg(
            array(
                *map(
                    aggregate_match,
                    (lit(True), col("prose") | is_unchanged, is_unchanged),
                )
            ).alias("readings")
        )
    )


def _is_verbatim(match: Column) -> Column:
    return forall(match["slots"], lambda pair: pair["was"] == pair["now"])


def _is_valid_match(match: Column, settings: MatchSettings) -> Column:
    value_pairs = match["slots"]
    distinct_values = least(
        size(array_distinct(value_pairs["was"])),
        size(array_distinct(value_pairs["now"])),
    )
    is_consistent = distinct_values >= settings.min_consistency * size(value_pairs)
    return _is_verbatim(match) | (
        is_consistent & (match["plain_words"] >= settings.min_plain_words)
    )
