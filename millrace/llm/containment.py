"""An exact set-containment join with prefix, length and positional filters (Xiao et al., 2008)."""

from __future__ import annotations

import json
import math
from collections.abc import Collection, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_intersect,
    array_min,
    broadcast,
    col,
    exists,
    explode,
    from_json,
    inline,
    lit,
    posexplode_outer,
    size,
    sort_array,
    transform,
)


def containment_join(
    sets_df: DataFrame, patterns: Sequence[Collection[str]], threshold: float
) -> DataFrame:
    """Join each row to every pattern whose containment in the row's ``tokens`` is at least ``threshold``.

    ``sets_df`` should be materialized, and each row's ``tokens`` must be distinct.

    Tokens are ranked by document frequency, rarest first. A row missing at most k of a pattern's
    tokens must contain one of the first k + 1, so only that prefix is indexed, and rows with no
    indexed token are filtered out before the join. Each candidate pair is verified once, at its
    first shared token, and only if enough tokens remain after it on both sides. The index is only
    as large as the patterns, so it is broadcast.

    Returns:
        The input columns except ``tokens``, plus the ``pattern`` index, the ``containment`` score,
        and the ranks of the ``shared`` tokens.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    vocabulary = sorted({token for pattern in patterns for token in pattern})
    tokens_df = sets_df.select(explode("tokens").alias("token")).where(
        col("token").isin(vocabulary)
    )
    doc_freq = dict(tokens_df.groupBy("token").count().collect())
    rank_by_token = {
        token: i
        for i, token in enumerate(
            sorted(vocabulary, key=lambda token: doc_freq.get(token, 0))
        )
    }

    index_entries = []
    for pattern_id, pattern in enumerate(patterns):
        ranks = sorted({rank_by_token[token] for token in pattern})
        min_overlap = math.ceil(Fraction(str(threshold)) * len(ranks))
        prefix = ranks[: len(ranks) - min_overlap + 1]
        index_entries += [
            {
                "rank": rank,
                "pattern": pattern_id,
                "needed": min_overlap,
                "wanted": ranks,
            }
            for rank in prefix
        ]
    index_literal = _typed_literal(
        index_entries,
        "array<struct<rank: int, pattern: int, needed: int, wanted: array<int>>>",
    )
    index_df = sets_df.sparkSession.range(0, 1, 1, 1).select(inline(index_literal))

    prefix_ranks = {entry["rank"] for entry in index_entries}
    indexed_tokens = [
        token for token in vocabulary if rank_by_token[token] in prefix_ranks
    ]
    rank_map = _typed_literal(rank_by_token, "map<string, int>")
    probe_df = (
        sets_df.where(exists("tokens", lambda token: token.isin(indexed_tokens)))
        .withColumn(
            "ranks",
            sort_array(
                array_compact(transform("tokens", lambda token: rank_map[token]))
            ),
        )
        .select("*", posexplode_outer("ranks").alias("position", "rank"))
    )
    length_filter = size("ranks") >= col("needed")
    positional_filter = size("ranks") - col("position") >= col("needed")
    return (
        probe_df.join(broadcast(index_df), "rank")
        .where(length_filter & positional_filter)
        .withColumn("shared", array_intersect("wanted", "ranks"))
        .where((size("shared") >= col("needed")) & (array_min("shared") == col("rank")))
        .withColumn("containment", size("shared") / size("wanted"))
        .select(*sets_df.drop("tokens").columns, "pattern", "containment", "shared")
    )


def _typed_literal(value: object, ddl_type: str) -> Column:
    return from_json(lit(json.dumps(value)), ddl_type)
