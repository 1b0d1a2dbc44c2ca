"""Tests for the generic operators against brute force, using random input with a hot key."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql.functions import desc

from cellarbook.operators import graphs, ordered
from tests.support import assert_same_rows, make_df, settings, to_tuples


@pytest.fixture(params=[7, ordered.DEFAULT_SLICE_ROWS], ids=["sliced", "whole"])
def any_slicing(spark, request):
    with settings(spark, {ordered.SLICE_ROWS_SETTING: request.param}):
        yield


def make_skewed_rows(count=120):
    rng = random.Random(count)
    group_keys = [0] * 8 + [None] * 4 + list(range(1, 9))
    return [
        (rng.choice(group_keys), rng.choice([0, 0, rng.randint(-9, 9)]), n)
        for n in range(count)
    ]


def test_row_numbers_match_brute_force(spark, any_slicing):
    rows = make_skewed_rows()
    numbered_df = ordered.with_row_number(
        make_df(spark, "part int, value int, id int", rows),
        ["part"],
        [desc("value"), "id"],
        "n",
    )
    expected = [
        (
            part,
            value,
            key,
            sum(p == part and (-v, k) <= (-value, key) for p, v, k in rows),
        )
        for part, value, key in rows
    ]
    assert_same_rows(numbered_df, expected)


def test_ranks_with_ties_that_span_slices(spark, any_slicing):
    rows = [row[1:] for row in make_skewed_rows()]
    ranked_df = ordered.with_descending_rank(
        make_df(spark, "value int, id int", rows), "value", "id"
    )
    expected = [
        (
            key,
            1 + sum(v > value for v, _ in rows),
            sum(v for v, _ in rows if v >= value),
        )
        for value, key in rows
    ]
    assert_same_rows(ranked_df.select("id", "rank", "cumulative"), expected)


def test_window_partitions_do_not_exceed_slice_size(spark):
    with settings(spark, {ordered.SLICE_ROWS_SETTING: 5}):
        df = make_df(spark, "part int, value int, id int", make_skewed_rows(300))
        sliced_df = ordered.slice_large_groups(df, ["part"], ["value", "id"])
    sizes = Counter(to_tuples(sliced_df.select("part", ordered.SLICE_COLUMN)))
    assert sizes.total() == 300 and max(sizes.values()) <= 5


def test_large_groups_are_isolated_without_shuffle(spark):
    broadcast_threshold_key = "spark.sql.autoBroadcastJoinThreshold"
    with settings(spark, {ordered.SLICE_ROWS_SETTING: 5, broadcast_threshold_key: -1}):
        df = make_df(spark, "part int, value int, id int", make_skewed_rows())
        sliced_df = ordered.slice_large_groups(df, ["part"], ["value", "id"])
        assert (
            "hashpartitioning"
            not in sliced_df._jdf.queryExecution().executedPlan().toString()
        )


def test_follows_long_and_merging_chains(spark):
    rng = random.Random(0)
    successors = {n: n + 1 for n in range(70)} | {70: None, 71: None}
    successors |= {n: rng.randrange(n) for n in range(72, 120)}

    def traverse_chain(node):
        path = [node]
        while successors[path[-1]] is not None:
            path.append(successors[path[-1]])
        return node, path[-1], len(path)

    edges_df = make_df(spark, "node bigint, next bigint", list(successors.items()))
    assert_same_rows(graphs.follow_chains(edges_df), map(traverse_chain, successors))


def test_connected_components_of_path_star_and_random_graphs(spark):
    rng = random.Random(0)
    path = rng.sample(range(60), 60)
    edges = [
        *zip(path, path[1:]),
        *[(150, n) for n in range(100, 130)],
        (-1, -2),
        (-2, -1),
    ]
    edges += [tuple(rng.sample(range(200, 280), 2)) for _ in range(50)]
    component_by_node = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b]
        component_by_node.update(dict.fromkeys(merged, merged))
    components_df = graphs.connected_components(
        make_df(spark, "a bigint, b bigint", edges)
    )
    assert_same_rows(
        components_df,
        [(node, min(members)) for node, members in component_by_node.items()],
    )
