"""Test the generic operators against plain Python reference implementations on skewed inputs."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, format_string, spark_partition_id
from pyspark.sql.types import StructType

from millrace.operators import joins
from millrace.operators.flatten import conform_to_schema, flatten_schema, flatten_json
from millrace.operators.graphs import find_roots, find_connected_components
from millrace.operators.joins import salted_join
from millrace.operators.ordered import (
    RunningAggregate,
    Sequencing,
    compute_exact_percentiles,
    number_block,
    with_running_aggregates,
)
from tests.builders import make_df, get_physical_plan
from tests.compare import assert_rows_equal


@pytest.fixture
def keyed_numbers():
    rng = random.Random(2)
    keys = ["hot"] * 4 + ["warm", "", None]
    return [
        (rng.choice(keys), n, rng.choice([None, *range(-9, 9)]))
        for n in rng.sample(range(-90, 90), 120)
    ]


def test_running_aggregates_carry_across_blocks(spark, as_if_large, keyed_numbers):
    result_df = with_running_aggregates(
        make_df(spark, "key string, n bigint, value int", keyed_numbers),
        Sequencing(["key"], ["n"], number_block("n")),
        total=RunningAggregate(F.sum, col("value")),
        highest_before=RunningAggregate(F.max, col("value"), with_this_row=False),
    )

    def get_values_up_to(key, max_n):
        return [
            v for k, n, v in keyed_numbers if k == key and n <= max_n and v is not None
        ]

    assert_rows_equal(
        result_df,
        [
            (
                key,
                n,
                value,
                sum(get_values_up_to(key, n)) if get_values_up_to(key, n) else None,
                max(get_values_up_to(key, n - 1), default=None),
            )
            for key, n, value in keyed_numbers
        ],
    )


def test_exact_percentiles(spark, as_if_large, keyed_numbers):
    rows = [(key, n // 3) for key, n, _ in keyed_numbers] + [("single", 7)]
    percentiles = (1, 50, 99, 100)
    groups = {
        key: sorted(value for row_key, value in rows if row_key == key)
        for key, _ in rows
    }
    assert_rows_equal(
        compute_exact_percentiles(
            make_df(spark, "key string, value bigint", rows),
            ["key"],
            "value",
            percentiles,
        ),
        [
            (key, len(v), *(v[math.ceil(p * len(v) / 100) - 1] for p in percentiles))
            for key, v in groups.items()
        ],
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join_when_hot_keys_exceed_limit(
    spark, as_if_large, monkeypatch, keyed_numbers, how
):
    monkeypatch.setattr(joins, "BUSIEST_KEYS", 2)
    fact_df = make_df(spark, "key string, n bigint, value int", keyed_numbers)
    dimension_df = make_df(
        spark,
        "key string, label int",
        [("hot", 1), ("hot", 2), ("", 3), (None, 4), ("unused", 5)],
    )
    salted_df = salted_join(fact_df, dimension_df, ["key"], how, ["n"])
    assert "_salt" in get_physical_plan(salted_df)
    assert_rows_equal(salted_df, fact_df.join(dimension_df, "key", how).collect())


def test_salted_join_distributes_hot_key_and_skips_salting_for_small_dimension(
    spark, request
):
    fact_df = spark.range(600).select("id", expr("if(id < 0, id, 1)").alias("key"))
    dimension_df = spark.range(3).toDF("key")
    assert "_salt" not in get_physical_plan(
        salted_join(fact_df, dimension_df, ["key"], "inner", ["id"])
    )
    request.getfixturevalue("as_if_large")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        partition_ids = (
            salted_join(fact_df, dimension_df, ["key"], "inner", ["id"])
            .select(spark_partition_id())
            .collect()
        )
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert max(Counter(partition_ids).values()) < 400


@pytest.mark.parametrize("longest", [1, 37])
def test_find_roots_returns_roots_depths_and_subtree_sums(spark, longest):
    rng = random.Random(3)
    parents = {f"chain{n}": f"chain{n - 1}" for n in range(longest)}
    parents |= {
        "root": None,
        "self": "self",
        "ring1": "ring2",
        "ring2": "ring3",
        "ring3": "ring1",
        "below": "ring1",
    }
    for i in range(longest):
        parents[f"twig{i}"] = rng.choice(list(parents))

    def get_path_to_root(node):
        path = [node]
        while parents[path[-1]] in parents:
            if parents[path[-1]] in path:
                return []
            path.append(parents[path[-1]])
        return path

    subtree_sums = Counter(
        ancestor for node in parents for ancestor in get_path_to_root(node) * len(node)
    )
    nodes_df = make_df(
        spark,
        "node string, parent string, weight bigint",
        [(n, p, len(n)) for n, p in parents.items()],
    )
    assert_rows_equal(
        find_roots(nodes_df, ["weight"])
        .where("own_weight = length(node)")
        .drop("own_weight"),
        [
            (
                (
                    n,
                    get_path_to_root(n)[-1],
                    len(get_path_to_root(n)) - 1,
                    subtree_sums[n],
                )
                if get_path_to_root(n)
                else (n, None, None, None)
            )
            for n in parents
        ],
    )


def reference_component_ids(edges):
    components = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def test_connected_components_with_shuffled_chain_star_and_self_loop(spark):
    rng = random.Random(4)
    chain = rng.sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((199, leaf) for leaf in range(100, 140)),
        (500, 500),
    ]
    edges += [(rng.randrange(200, 260), rng.randrange(200, 260)) for _ in range(40)]
    expected = [
        (node, component_id)
        for node, component_id in reference_component_ids(edges).items()
        if node != component_id
    ]
    assert_rows_equal(
        find_connected_components(make_df(spark, "a int, b int", edges)), expected
    )
    assert_rows_equal(find_connected_components(make_df(spark, "a int, b int", [])), [])


def test_flatten_parses_json_once_and_rejects_name_collisions(spark):
    nested_schema = StructType.fromDDL("a struct<b: double, c: struct<d: boolean>>")
    df = spark.range(1).select(
        format_string('{"a":{"b":"%s.5","c":{"d":"perhaps"}}}', "id").alias("data")
    )
    typed_df = conform_to_schema(
        flatten_json(df, "data", nested_schema),
        flatten_schema(nested_schema).add("absent", "date"),
    )
    assert_rows_equal(typed_df, [(0.5, None, None)])
    assert get_physical_plan(typed_df).count("from_json") == 1
    with pytest.raises(ValueError, match="a_b_c"):
        flatten_schema(StructType.fromDDL("a_b struct<c: int>, a struct<B_c: int>"))
