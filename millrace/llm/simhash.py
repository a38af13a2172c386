"""SimHash near-duplicate detection: link fingerprints within a Hamming radius and take connected components."""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    posexplode,
    struct,
    transform,
    when,
    xxhash64,
)

from millrace.llm.batches import map_texts
from millrace.llm.bit_slices import find_component_roots
from millrace.llm.columns import index_range, row_key
from millrace.llm.frames import unique_column_name, broadcast_if_small
from millrace.operators.graphs import find_connected_components
from millrace.operators.joins import salted_join
from millrace.session import materialize

# Buckets with more fingerprints than this are split into tiles, which tasks compare pairwise.
TILE_SIZE = 16_384
# Target number of unrelated fingerprints per bucket, which determines how selective the masks must be.
MEAN_BUCKET_SIZE = 1_024
_ROWS_PER_COMPARISON = 1 << 16
_SHINGLES_PER_VOTE = (1 << 16) - 1


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """Return each document's 64-bit ``fingerprint`` and ``component_id``, the smallest id in its group.

    Words are split on ASCII whitespace, and A to Z are lowercased. Every shingle, including repeats,
    contributes its XXH64 hash (seed 42). A text shorter than a shingle is treated as a single shingle,
    and tied bits resolve to 0. Null and empty texts have fingerprint 0, so they are grouped together.
    Texts are never truncated.

    The search is exact. Fingerprints are deduplicated first, and candidate pairs are never shuffled.

    Duplicate rows each get an output row. Null ids are preserved, and ``component_id`` is null only if
    the group has no other id. Other columns are ignored, and empty input returns no rows.
    """
    grouped = _assign_groups(docs, shingle_words, radius)
    return grouped.select(
        "key.doc_id", "fingerprint", col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """Deduplicate to one document per :func:`group_near_duplicates` group, preserving all columns.

    The document with the smallest id is kept, with ties broken by text hash. Among rows with the same
    id and text, an arbitrary one is kept.
    """
    key_col = unique_column_name(docs, "key")
    keep_col = unique_column_name(docs, "stays")
    # Most documents have a unique key and represent their group, so the lookup only needs the remaining keys.
    duplicate_keys = broadcast_if_small(
        _assign_groups(docs, shingle_words, radius)
        .groupBy(
            col("key").alias(key_col), (col("key") == col("first")).alias(keep_col)
        )
        .count()
        .where(~col(keep_col) | (col("count") > 1))
        .drop("count")
    )
    flagged = docs.withColumn(key_col, row_key()).join(duplicate_keys, key_col, "left")
    deduplicated = flagged.where(isnull(keep_col))
    if not duplicate_keys.where(keep_col).isEmpty():
        deduplicated = deduplicated.union(
            flagged.where(keep_col).dropDuplicates([key_col])
        )
    return deduplicated.drop(key_col, keep_col)


def compute_simhash(text: bytes, shingle_words: int) -> int:
    """Return the SimHash of UTF-8 text as a signed 64-bit integer."""
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(
        b" ".join,
        zip(
            *(islice(words, offset, None) for offset in range(shingle_size)),
            strict=False,
        ),
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_VOTE):
        bits = np.unpackbits(
            hashes[start : start + _SHINGLES_PER_VOTE].view(np.uint8), bitorder="little"
        )
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return (
        np.packbits(2 * bit_counts > len(hashes), bitorder="little").view("<i8").item()
    )


def link_fingerprints(distinct_fingerprints: DataFrame, radius: int) -> DataFrame:
    """Return edges ``a``-``b`` that give the same connected components as all pairs within ``radius``.

    The input fingerprints must be distinct and materialized.
    """
    if not 0 <= radius < 32:
        raise ValueError("the radius must be from 0 to 31 bits")
    masks = array(
        *(
            lit(mask).cast("bigint")
            for mask in _bucket_masks(distinct_fingerprints.count(), radius)
        )
    )
    bucketed = distinct_fingerprints.select(
        "fingerprint", posexplode(masks).alias("table", "mask")
    ).select(
        xxhash64("table", col("fingerprint").bitwiseAND(col("mask"))).alias("bucket"),
        "fingerprint",
    )

    def link_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for units, fingerprints in _rebatch_by_unit(batches):
            roots = fingerprints[
                find_component_roots(
                    fingerprints, np.searchsorted(units, units, "right"), radius
                )
            ]
            is_non_root = roots != fingerprints
            yield pa.record_batch(
                {"a": fingerprints[is_non_root], "b": roots[is_non_root]}
            )

    sorted_units = (
        _assign_work_units(bucketed)
        .repartition("unit")
        .sortWithinPartitions("unit", "fingerprint")
    )
    return sorted_units.mapInArrow(link_partition, "a bigint, b bigint")


def _assign_groups(docs: DataFrame, shingle_words: int, radius: int) -> DataFrame:
    """Return each row's ``key`` and ``fingerprint``, and the key of its group's representative as ``first``."""

    def compute_fingerprints(texts: pa.Array) -> list:
        return [
            [
                compute_simhash(text, shingle_words)
                for text in texts.cast(pa.large_binary()).to_pylist()
            ]
        ]

    keyed_docs = docs.select(row_key().alias("key"), "text")
    doc_fingerprints = materialize(
        map_texts(keyed_docs, ["key"], compute_fingerprints, "fingerprint bigint")
    )
    sort_key = struct(col("key.doc_id").isNull().alias("unnamed"), "key")
    distinct_fingerprints = materialize(
        doc_fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("best"))
    )
    components = find_connected_components(
        link_fingerprints(distinct_fingerprints, radius)
    ).withColumnRenamed("node", "fingerprint")
    labelled = distinct_fingerprints.join(components, "fingerprint", "left")
    labelled = materialize(
        labelled.withColumn("leader", coalesce("leader", "fingerprint"))
    )
    representatives = labelled.groupBy("leader").agg(
        F.min("best")["key"].alias("first")
    )
    groups = salted_join(
        labelled, representatives, ["leader"], "inner", spread_by=["fingerprint"]
    ).select("fingerprint", "first")
    return salted_join(
        doc_fingerprints, groups, ["fingerprint"], "inner", spread_by=["key"]
    )


def _bucket_masks(count: int, radius: int) -> list[int]:
    """Return bit masks such that any two fingerprints within ``radius`` match under at least one mask.

    The bits are split into blocks, and each mask excludes ``radius`` blocks (Manku et al.,
    "Detecting Near-Duplicates for Web Crawling", 2007). More blocks give more masks but smaller buckets.
    """
    target_bits = min(math.log2(max(count / MEAN_BUCKET_SIZE, 1)), 32)
    n_blocks = max(radius + 1, math.ceil(64 * radius / (64 - target_bits)))
    masks = (
        sum(1 << bit for bit in range(64) if bit % n_blocks not in excluded_blocks)
        for excluded_blocks in combinations(range(n_blocks), radius)
    )
    return [mask - (mask >> 63 << 64) for mask in masks]


def _assign_work_units(bucketed: DataFrame) -> DataFrame:
    """Assign fingerprints to work units of bounded size, so that every pair in a bucket shares a unit."""
    skewed_buckets = (
        bucketed.groupBy("bucket")
        .agg(ceil(F.count("*") / TILE_SIZE).alias("tiles"))
        .where("tiles > 2")
    )
    tile = pmod(xxhash64("fingerprint"), "tiles")
    other_tiles = F.filter(index_range(col("tiles")), lambda other: other != tile)
    tile_pairs = transform(
        other_tiles,
        lambda other: xxhash64("bucket", least(tile, other), greatest(tile, other)),
    )
    units = when(col("tiles").isNull(), array("bucket")).otherwise(tile_pairs)
    return bucketed.join(broadcast_if_small(skewed_buckets), "bucket", "left").select(
        explode(units).alias("unit"), "fingerprint"
    )


def _rebatch_by_unit(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rebatch input sorted by work unit so that no unit is split across batches."""
    buffer = np.empty((2, 0), np.int64)
    for batch in batches:
        buffer = np.concatenate(
            (buffer, [column.to_numpy() for column in batch.columns]), axis=1
        )
        if buffer.shape[1] >= _ROWS_PER_COMPARISON:
            complete_units, buffer = np.split(
                buffer, [np.searchsorted(buffer[0], buffer[0, -1])], axis=1
            )
            yield complete_units
    yield buffer
