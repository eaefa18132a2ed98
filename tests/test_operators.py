"""Tests comparing the distributed operators with brute-force results on heavily skewed inputs."""

from collections import Counter
from itertools import accumulate, product
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from rollbook.operators.graphs import (
    find_ancestors,
    find_terminal_nodes,
    group_connected_members,
)
from rollbook.operators.joins import lookup_join
from rollbook.operators.ordering import (
    top_per_group,
    with_lag,
    with_exclusive_prefix_sum,
)
from rollbook.operators.quantiles import histogram, with_quantiles
from rollbook.operators.spelling import with_most_common_variant
from tests.compare import assert_rows_equal
from tests.samples import create_df
from tests.sessions import create_cluster_like_session

GROUPS = {"hot": range(0, 900, 3), "few": range(5), "one": [7]}


@pytest.fixture
def grouped(cluster):
    rows = [(group, value) for group, values in GROUPS.items() for value in values]
    return create_df(
        cluster, "group string, value int", Random(1).sample(rows, len(rows))
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_lookup_join_matches_plain_join(cluster, how):
    df = create_df(
        cluster, "key int, n int", zip([0, 0, None, 1, 0, 2, 3, None] * 40, range(320))
    )
    lookup_df = create_df(
        cluster, "key bigint, label string", [(0, "a"), (0, "b"), (2, "c"), (None, "d")]
    )
    expected = df.join(lookup_df, "key", how).collect()
    assert_rows_equal(lookup_join(df, lookup_df, ["key"], how), expected)


@pytest.mark.parametrize("arrival", ["identical rows", "in one partition"])
def test_lookup_join_distributes_skewed_key_across_tasks(cluster, arrival):
    skewed_key = F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id")).alias("id")
    df = cluster.range(0, 8000, 1, 8).select(skewed_key, F.col("id").alias("number"))
    df = df.drop("number") if arrival == "identical rows" else df.repartition("id")
    joined_df = lookup_join(df, cluster.range(8000), ["id"])
    rows_per_task = Counter(joined_df.select(F.spark_partition_id()).collect())
    assert rows_per_task.total() == 8000
    assert max(rows_per_task.values()) < 3000


@pytest.mark.parametrize("pushed_up_to", ["1000", "2"])
def test_top_rows_per_group(spark, grouped, pushed_up_to):
    session = create_cluster_like_session(spark)
    session.conf.set("spark.sql.optimizer.windowGroupLimitThreshold", pushed_up_to)
    df = session.createDataFrame(grouped.toArrow())
    assert_rows_equal(
        top_per_group(df, ["group"], [F.desc("value")], 60),
        [
            (group, value, position)
            for group, values in GROUPS.items()
            for position, value in enumerate(values[::-1][:60], start=1)
        ],
    )


def test_exclusive_prefix_sum_spans_blocks_of_large_group(grouped):
    assert_rows_equal(
        with_exclusive_prefix_sum(
            grouped, ["group"], ["value"], F.col("value"), "before"
        ),
        [
            (group, value, prefix_sum)
            for group, values in GROUPS.items()
            for value, prefix_sum in zip(values, accumulate(values, initial=0))
        ],
    )


def test_lag_spans_blocks_of_large_group(grouped):
    assert_rows_equal(
        with_lag(grouped, ["group"], ["value"], "value", "previous"),
        [
            (group, value, previous)
            for group, values in GROUPS.items()
            for value, previous in zip(values, [None, *values])
        ],
    )


@pytest.mark.parametrize("max_window_rows", [1000, 10])
def test_quantiles_from_histograms_are_exact(cluster, max_window_rows):
    samples = {
        "hot": Random(2).choices(range(-5, 40), k=500),
        "far": [-(2**31), 2**31 - 1],
        "one": [3],
    }
    probabilities = {"least": 0.0, "median": 0.5, "p90": 0.9, "most": 1.0}
    rows = [(group, value) for group, values in samples.items() for value in values]
    histogram_df = histogram(
        create_df(cluster, "group string, value int", rows), ["group"], "value"
    )
    quantiles_df = with_quantiles(
        histogram_df, ["group"], "value", probabilities, max_window_rows
    )
    assert_rows_equal(
        quantiles_df.select("group", *probabilities).distinct(),
        [
            (group, *np.quantile(values, list(probabilities.values())).tolist())
            for group, values in samples.items()
        ],
    )


@pytest.mark.parametrize("max_window_rows", [1000, 10])
def test_histogram_supports_quantiles_of_derived_column_with_ties(
    cluster, max_window_rows
):
    values = Random(5).choices(range(41), k=200)
    df = create_df(cluster, "group int, value int", [(0, value) for value in values])
    histogram_df = histogram(df, ["group"], "value")
    median_df = with_quantiles(
        histogram_df, ["group"], "value", {"median": 0.5}, max_window_rows
    )
    deviations_df = median_df.withColumn(
        "distance", F.abs(F.col("value") - F.col("median"))
    )
    mad_df = with_quantiles(
        deviations_df, ["group"], "distance", {"deviation": 0.5}, max_window_rows
    )
    assert mad_df.first().deviation == np.median(np.abs(values - np.median(values)))


def test_connected_components_handle_long_chains_and_skewed_key(cluster):
    rng = Random(3)
    chain = rng.sample(range(40), 40)
    members_by_name = [*zip(chain, chain[1:]), range(100, 300), (299, 500), (600,)]
    members_by_name += [rng.sample(range(700, 760), 2) for _ in range(30)]
    groups = []
    for members in map(set, members_by_name):
        overlapping = [group for group in groups if group & members]
        groups = [
            *(group for group in groups if not group & members),
            members.union(*overlapping),
        ]

    rows = [
        (member, name)
        for name, members in enumerate(members_by_name)
        for member in members
    ]
    assert_rows_equal(
        group_connected_members(
            create_df(cluster, "member int, name int", rows * 2), "member", ["name"]
        ),
        [(member, min(group)) for group in groups for member in group - {min(group)}],
    )


@pytest.fixture
def links():
    """A graph with a long chain, high fan-in, cycles of length 1, 2 and 5, and a path into a cycle."""
    cycles = {
        200: 200,
        210: 211,
        211: 210,
        **{220 + n: 220 + (n + 1) % 5 for n in range(5)},
    }
    chain = {node: node + 1 for node in range(37)}
    return chain | dict.fromkeys(range(100, 160), 20) | cycles | {230: 231, 231: 222}


def traverse_links(links, node):
    visited = []
    while node in links and node not in visited:
        visited.append(node)
        node = links[node]
    return visited, node


def test_find_terminal_nodes_resolves_chains_and_returns_null_for_cycles(
    cluster, links
):
    traversals = {node: traverse_links(links, node) for node in links}
    assert_rows_equal(
        find_terminal_nodes(create_df(cluster, "node int, next int", links.items())),
        [
            (node, None, None) if end in links else (node, end, len(visited))
            for node, (visited, end) in traversals.items()
        ],
    )


def test_ancestors_of_any_depth_are_listed_once(cluster, links):
    assert_rows_equal(
        find_ancestors(create_df(cluster, "node int, parent int", links.items())),
        [
            (node, ancestor)
            for node in links
            for ancestor in traverse_links(links, node)[0]
        ],
    )


def test_most_common_variant_matches_pairwise_comparison(cluster):
    def is_within_one_edit(first, second):
        shorter, longer = sorted((first, second), key=len)
        if len(shorter) == len(longer):
            return sum(left != right for left, right in zip(shorter, longer)) <= 1
        return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))

    rng = Random(4)
    words = [
        "".join(letters)
        for size in range(6)
        for letters in product("1:😀", repeat=size)
    ]
    names = [
        (scope, name, rng.randrange(6))
        for scope in "ab"
        for name in rng.sample(words, 70)
    ]
    names += [("c", "", 1), ("c", "1", 2)]

    def find_most_common_variant(scope, name):
        candidates = [
            (-uses, variant)
            for variant_scope, variant, uses in names
            if variant_scope == scope
        ]
        negated_uses, best = min(
            candidate
            for candidate in candidates
            if is_within_one_edit(name, candidate[1])
        )
        return best, -negated_uses

    names_df = create_df(cluster, "scope string, name string, uses bigint", names)
    assert_rows_equal(
        with_most_common_variant(
            names_df.withColumn("form", F.col("name")), ["scope"]
        ).drop("form"),
        [
            (scope, name, uses, *find_most_common_variant(scope, name))
            for scope, name, uses in names
        ],
    )


def test_very_long_names_one_edit_apart_are_matched(spark):
    """A quadratic-time algorithm would take many minutes on names of this length."""
    long_name = "".join(Random(6).choices("abcé", k=128_000))
    names_df = create_df(
        spark,
        "name string, uses long",
        [(long_name, 5), (long_name[:99_999] + long_name[100_000:], 1)],
    )
    variants_df = with_most_common_variant(
        names_df.withColumn("form", F.col("name")), []
    )
    assert_rows_equal(variants_df.select("uses", "nearby_uses"), [(5, 5), (1, 5)])
