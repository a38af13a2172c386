import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from millrace.llm import plans, simhash
from millrace.llm.bit_slices import find_close_pairs
from millrace.llm.simhash import (
    drop_near_duplicates,
    group_near_duplicates,
    link_fingerprints,
)
from tests.builders import make_df
from tests.compare import assert_rows_equal, read_table_rows
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    make_documents_df,
    make_document_rows,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes >> bit & 1) > len(hashes)
    )


def distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def reference_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components |= dict.fromkeys(merged, merged)
    return components


def reference_groups(rows):
    doc_fingerprints = [
        (row.get("doc_id"), reference_fingerprint(row.get("text"))) for row in rows
    ]
    distinct_fingerprints = {fingerprint for _, fingerprint in doc_fingerprints}
    components = reference_connected_components(
        distinct_fingerprints,
        (
            pair
            for pair in combinations(distinct_fingerprints, 2)
            if distance(*pair) <= 4
        ),
    )
    docs_with_id = [
        (doc_id, fingerprint)
        for doc_id, fingerprint in doc_fingerprints
        if doc_id is not None
    ]
    return [
        (
            doc_id,
            fingerprint,
            min(
                (
                    other_id
                    for other_id, other_fingerprint in docs_with_id
                    if other_fingerprint in components[fingerprint]
                ),
                default=None,
            ),
        )
        for doc_id, fingerprint in doc_fingerprints
    ]


def make_clustered_fingerprints(count, seed):
    """Generate distinct signed fingerprints, each either random or a small Hamming distance from an earlier one."""
    rng, fingerprints = random.Random(seed), [0]
    while len(fingerprints) < count:
        mutated = rng.choice(fingerprints) ^ sum(
            1 << bit for bit in rng.sample(range(64), rng.randint(1, 6))
        )
        fingerprints = [
            *dict.fromkeys(
                [*fingerprints, mutated if rng.random() < 0.9 else rng.getrandbits(64)]
            )
        ]
    return np.array(fingerprints, np.uint64).view(np.int64)


@pytest.mark.parametrize("radius", [0, 1, 3, 4, 7, 8])
def test_find_close_pairs_matches_brute_force_within_each_range(radius):
    fingerprints = np.append(make_clustered_fingerprints(298, radius), [-1, -1])
    range_ends = np.repeat([1, 70, 128, 300], [1, 69, 58, 172])
    actual_pairs = [
        pair
        for batch in find_close_pairs(fingerprints, range_ends, radius)
        for pair in zip(*batch, strict=True)
    ]
    candidate_pairs = ((i, j) for i in range(300) for j in range(i + 1, range_ends[i]))
    assert sorted(actual_pairs) == [
        (i, j)
        for i, j in candidate_pairs
        if distance(int(fingerprints[i]), int(fingerprints[j])) <= radius
    ]


@pytest.mark.parametrize(
    ("tile_size", "mean_bucket_size"), [(16, 1024), (16_384, 1e-4)]
)
def test_tiling_and_finer_buckets_preserve_connected_components(
    spark, monkeypatch, tile_size, mean_bucket_size
):
    monkeypatch.setattr(simhash, "TILE_SIZE", tile_size)
    monkeypatch.setattr(simhash, "MEAN_BUCKET_SIZE", mean_bucket_size)
    monkeypatch.setattr(simhash, "_ROWS_PER_COMPARISON", 100)
    fingerprints = make_clustered_fingerprints(600, "tiles").tolist()
    edges = link_fingerprints(
        make_df(spark, "fingerprint bigint", zip(fingerprints)), 4
    ).collect()
    all_edges = (pair for pair in combinations(fingerprints, 2) if distance(*pair) <= 4)
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(fingerprints, all_edges)


def test_grouping_matches_reference_for_edge_case_rows(spark, as_if_large):
    texts = [
        generate_text(1, 2000),
        generate_text(1, 2000).upper() + " more",
        "one two",
        "One\ttwo",
        "É",
        "é",
    ]
    rows = [*make_edge_case_rows(), *make_document_rows(texts)]
    actual_rows = group_near_duplicates(
        with_conflicting_columns(make_documents_df(spark, rows))
    ).collect()
    assert_rows_equal(
        [
            (row.doc_id, row.fingerprint % 2**64, row.component_id)
            for row in actual_rows
        ],
        reference_groups(rows),
    )
    assert group_near_duplicates(make_documents_df(spark, [])).isEmpty()


def test_deduplication_keeps_one_document_per_group_and_preserves_columns(spark):
    rows = [
        *make_edge_case_rows(100),
        *make_document_rows(
            [
                generate_text(1, 2000),
                generate_text(2),
                *[generate_text(1, 2000) + " more"] * 3,
            ]
        ),
    ]
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(make_documents_df(spark, rows))
    )
    assert_rows_equal(
        deduplicated_df.select("doc_id"), zip([None, 9001, 9004, 9005, 9005, 0, 1])
    )
    assert_conflicting_columns_preserved(deduplicated_df)


def test_plan_matches_all_pairs_comparison(spark, data_dir):
    groups = reference_groups(read_table_rows(data_dir, "documents"))
    expected = [
        (doc_id, f"{fingerprint:016x}", component_id)
        for doc_id, fingerprint, component_id in groups
    ]
    assert_rows_equal(plans.near_duplicate_groups(spark, data_dir), expected)
