"""Licence notice detection by exact phrase matching and template containment."""

from __future__ import annotations

import re
from collections.abc import Mapping
from functools import reduce
from itertools import pairwise
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_except,
    array_join,
    array_max,
    array_min,
    array_union,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    exists,
    get,
    greatest,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from millrace.functions.jsons import eval_once
from millrace.llm.columns import (
    ascii_lower,
    index_range,
    find_matches,
    row_key,
    text_or_empty,
)
from millrace.llm.containment import containment_join
from millrace.session import materialize

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Phrases mapped to labels. A phrase matches wherever its words appear consecutively.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}
# Standard notice wordings and distinctive sentences from the licence texts, mapped to labels.
TEMPLATES = {
    "under the GNU Affero General Public License": "agpl",
    "Licensed under the Apache License, Version 2.0": "apache-2.0",
    "Apache License 2.0": "apache-2.0",
    "SPDX-License-Identifier: Apache-2.0": "apache-2.0",
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided"
    " that the following conditions are met": "bsd",
    "under the BSD License": "bsd",
    "Creative Commons Attribution": "cc-by",
    "Creative Commons Attribution-NonCommercial": "cc-by-nc",
    "under CC BY-NC": "cc-by-nc",
    "Creative Commons Attribution-NonCommercial-NoDerivatives": "cc-by-nc-nd",
    "under CC BY-NC-ND": "cc-by-nc-nd",
    "Creative Commons Attribution-NonCommercial-ShareAlike": "cc-by-nc-sa",
    "under CC BY-NC-SA": "cc-by-nc-sa",
    "Creative Commons Attribution-NoDerivatives": "cc-by-nd",
    "under CC BY-ND": "cc-by-nd",
    "Creative Commons Attribution-ShareAlike": "cc-by-sa",
    "under CC BY-SA": "cc-by-sa",
    "CC0 1.0 Universal": "cc0",
    "under the GNU Free Documentation License": "gfdl",
    "under the GNU General Public License": "gpl",
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is"
    " hereby granted": "isc",
    "under the GNU Lesser General Public License": "lgpl",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and"
    " associated documentation files": "mit",
    "SPDX-License-Identifier: MIT": "mit",
    "under the MIT License": "mit",
    "subject to the terms of the Mozilla Public License, v. 2.0": "mpl-2.0",
    "This is free and unencumbered software released into the public domain": "unlicense",
}


def scan_licenses(
    docs: DataFrame,
    templates: Mapping[str, str] = TEMPLATES,
    threshold: float = 0.8,
    phrases: Mapping[str, str] = PHRASES,
) -> DataFrame:
    """Label each document with its licences in a single pass over the texts, using only built-in functions.

    Words are split on ASCII punctuation, space and control characters, and A to Z are lowercased.
    Blocks are twice as long as the longest template and overlap by half, so a notice always fits
    within one block regardless of its position or line wrapping. A block matches a template if the
    fraction of the template's tokens it contains is at least ``threshold``. Tokens are word bigrams,
    since the individual words of a short notice can co-occur by chance.

    A match is suppressed if its tokens are a strict subset of another match's in the same or an adjacent
    block, as with a GPL match inside an LGPL notice. Matches with identical tokens are both kept.

    Null and empty texts have no words, no labels and a score of 0. Texts are never truncated.
    Duplicate rows each get a row, null ids are preserved, other columns are ignored, and empty
    input returns no rows.

    Returns:
        ``doc_id`` and ``n_words``; for phrase matches, their count ``n_base``, first and last start
        positions ``first_word`` and ``last_word``, and ``base_labels``; ``labels`` from both phrases and
        templates, sorted and comma-separated; ``score``, the highest containment, which is 1 for a
        phrase match; and ``notices``, the template matches with the word offset of their block.
    """
    patterns = [
        [*map(" ".join, pairwise(_tokenize(template)))] for template in templates
    ]
    if not all(patterns):
        raise ValueError("a template needs two words or more")
    stride = max([1, *map(len, patterns)])
    words = col("words")
    scanned = materialize(
        docs.select(
            row_key().alias("key"),
            find_matches(ascii_lower(text_or_empty()), _WORD_PATTERN).alias("words"),
        ).select(
            "key",
            size(words).cast("bigint").alias("n_words"),
            _find_phrase_positions(words, phrases).alias("places"),
            _tokens_by_half_block(
                words,
                sorted({token for pattern in patterns for token in pattern}),
                stride,
            ).alias("stretches"),
        )
    )
    half_blocks = scanned.select(
        "key", "stretches", posexplode("stretches").alias("block", "first_half")
    )
    second_half = coalesce(get("stretches", col("block") + 1), array())
    blocks = half_blocks.where(size("first_half") + size(second_half) > 0).select(
        "key", "block", array_union("first_half", second_half).alias("tokens")
    )
    label = lit([*templates.values()]).cast("array<string>")[col("pattern")]
    notice = struct(
        (col("block") * stride).alias("first_word"),
        label.alias("label"),
        "containment",
        "shared",
    )
    matches = (
        containment_join(blocks, patterns, threshold)
        .groupBy("key")
        .agg(collect_set(notice).alias("matched"))
    )
    notices = matches.select(
        "key",
        _select_most_specific(col("matched"), stride, len(patterns)).alias("notices"),
    )

    def format_labels(labels: Column) -> Column:
        return array_join(sort_array(array_distinct(labels)), ",")

    return (
        scanned.join(notices, "key", "left")
        .withColumn("notices", coalesce("notices", array()))
        .select(
            "key.doc_id",
            "n_words",
            size("places").cast("bigint").alias("n_base"),
            array_min("places.at").alias("first_word"),
            array_max("places.at").alias("last_word"),
            format_labels(col("places.label")).alias("base_labels"),
            format_labels(concat("places.label", "notices.label")).alias("labels"),
            greatest(
                (size("places") > 0).cast("double"), array_max("notices.containment")
            ).alias("score"),
            "notices",
        )
    )


def _tokenize(text: str) -> list[str]:
    return re.findall(_WORD_PATTERN, text.encode().lower().decode())


def _find_phrase_positions(words: Column, phrases: Mapping[str, str]) -> Column:
    def find_phrase(phrase_words: list[str], label: str) -> Column:
        def matches_at(position: Column) -> Column:
            return reduce(
                and_,
                (
                    words[position + offset] == word
                    for offset, word in enumerate(phrase_words)
                ),
            )

        num_starts = when(
            array_contains(words, phrase_words[0]), size(words) - len(phrase_words) + 1
        )
        return transform(
            F.filter(index_range(num_starts), matches_at),
            lambda position: struct(position, lit(label)),
        )

    result_type = "array<struct<at: bigint, label: string>>"
    matches = (
        find_phrase(_tokenize(phrase), label).cast(result_type)
        for phrase, label in phrases.items()
    )
    return concat(array().cast(result_type), *matches)


def _tokens_by_half_block(words: Column, vocabulary: list[str], stride: int) -> Column:
    """Return the template tokens that start in each half block. Other tokens cannot affect containment."""
    first_words = sorted({token.partition(" ")[0] for token in vocabulary})

    def extract_bigrams(index: Column) -> Column:
        positions = sequence(index * stride, index * stride + stride - 1)
        candidate_positions = F.filter(
            positions, lambda position: get(words, position).isin(first_words)
        )
        tokens = transform(
            candidate_positions,
            lambda position: concat_ws(" ", words[position], get(words, position + 1)),
        )
        return F.filter(tokens, lambda token: token.isin(vocabulary))

    return transform(index_range(ceil(size(words) / stride)), extract_bigrams)


def _select_most_specific(matches: Column, stride: int, num_templates: int) -> Column:
    def drop_subsumed(sorted_matches: Column) -> Column:
        def is_maximal(match: Column, index: Column) -> Column:
            def is_subsumed_at(offset: Column) -> Column:
                other = get(sorted_matches, index + offset)
                is_nearby = F.abs(other["first_word"] - match["first_word"]) <= stride
                is_larger = size(other["shared"]) > size(match["shared"])
                is_superset = size(array_except(match["shared"], other["shared"])) == 0
                return other.isNotNull() & is_nearby & is_larger & is_superset

            # A block has at most one match per template, so matches from adjacent blocks sort within this range.
            return ~exists(
                sequence(lit(-2 * num_templates), lit(2 * num_templates)),
                is_subsumed_at,
            )

        return transform(
            F.filter(sorted_matches, is_maximal),
            lambda match: match.dropFields("shared"),
        )

    return eval_once(sort_array(matches), drop_subsumed)
