"""Tests for generic relational operations on skewed inputs where one key spans several tasks."""

import math
from datetime import timedelta
from fractions import Fraction
from itertools import pairwise
from random import Random
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, spark_partition_id

from ledgermart.constants import DEFAULT_AS_OF
from ledgermart.relational import graphs, joins, keys, running
from tests import brute_force
from tests.support import make_df, to_records, to_sorted_tuples


@pytest.fixture(scope="module")
def lopsided() -> list[tuple]:
    """Return (key, position, value) rows skewed towards one hot key."""
    rng = Random(5)
    row_keys = rng.choices(["hot", "a", "z", None], weights=[8, 1, 1, 1], k=300)
    return [
        (key, pos, rng.choice([None, *range(-5, 20)]))
        for pos, key in enumerate(row_keys)
    ]


def test_running_aggregates_accumulate_across_hot_key_blocks(spread_out, lopsided):
    df = make_df(spread_out, "key string, at bigint, value bigint", lopsided)
    blocks = running.assign_range_blocks(df, ["key"], [desc("at")])
    assert (
        blocks.filter("key = 'hot'").select(running.BLOCK_COLUMN).distinct().count() > 2
    )

    actual = running.with_preceding_aggregates(
        blocks, ["key"], [desc("at")], added=(F.sum, "value"), least=(F.min, "value")
    )
    expected = []
    for key, pos, _ in lopsided:
        preceding = [
            v
            for k, other_pos, v in lopsided
            if k == key and other_pos > pos and v is not None
        ]
        expected.append(
            (pos, sum(preceding) if preceding else None, min(preceding, default=None))
        )
    assert to_sorted_tuples(actual, "at", "added", "least") == expected


def test_ties_share_a_rank_and_leave_gaps(spread_out, lopsided):
    df = make_df(spread_out, "key string, at bigint, value bigint", lopsided)
    non_null = {pos: value for _, pos, value in lopsided if value is not None}
    expected = [
        (pos, 1 + sum(v > value for v in non_null.values()))
        for pos, value in non_null.items()
    ]
    assert (
        to_sorted_tuples(
            running.with_descending_rank(df, "value", "rank"), "at", "rank"
        )
        == expected
    )


def test_exact_quantiles(spread_out, lopsided):
    df = make_df(spread_out, "key string, at bigint, value bigint", lopsided).dropna()
    probabilities = {"middle": Fraction(1, 2), "high": Fraction(9, 10)}
    expected = []
    for (key,), group in sorted(brute_force.group_rows(to_records(df), "key").items()):
        sorted_values = sorted(row["value"] for row in group)
        quantiles = (
            sorted_values[math.ceil(p * len(group)) - 1] for p in probabilities.values()
        )
        expected.append((key, len(group), *quantiles))
    assert (
        to_sorted_tuples(running.exact_quantiles(df, ["key"], "value", probabilities))
        == expected
    )


def test_as_of_join_includes_exact_matches_and_has_unbounded_lookback(spread_out):
    def timestamp_at_hour(offset_hours: float):
        return DEFAULT_AS_OF + timedelta(hours=offset_hours)

    changes = [
        ("a", timestamp_at_hour(0), 1, "old"),
        ("a", timestamp_at_hour(0), 2, "tie"),
        ("a", timestamp_at_hour(50), 0, None),
    ]
    history = make_df(
        spread_out, "key string, since timestamp, id int, note string", changes
    )
    lookups = [
        ("a", -1),
        ("a", 0),
        ("a", 0),
        ("a", 49.9),
        ("a", 51),
        ("b", 51),
        (None, 51),
    ]
    rows = [
        (index, key, timestamp_at_hour(offset))
        for index, (key, offset) in enumerate(lookups)
    ]
    df = make_df(spread_out, "number int, key string, at timestamp", rows)
    joined_df = running.as_of_join(
        df, history, ["key"], at="at", since="since", tiebreak="id"
    )
    actual = [
        (matched_id, note)
        for _, matched_id, note in to_sorted_tuples(joined_df, "number", "id", "note")
    ]
    assert actual == [
        (None, None),
        *[(2, "tie")] * 3,
        (0, None),
        (None, None),
        (None, None),
    ]


def test_unique_key_check_treats_null_as_a_value(spark):
    rows = [
        (1, None),
        (1, None),
        (2, None),
        (2, "x"),
        (3, "x"),
        (3, "x"),
        (3, "y"),
        (4, "x"),
    ]
    result = keys.check_unique_key(make_df(spark, "id int, note string", rows), "id")
    assert to_sorted_tuples(result.rows) == [(1, None), (4, "x")]
    assert to_sorted_tuples(result.conflicts) == [
        ("2", "{}", '{"note":"x"}'),
        ("3", '{"note":"x"}', '{"note":"y"}'),
    ]


def test_skew_join_splits_skewed_partition_unlike_plain_join(spread_out):
    session = spread_out.newSession()
    for name, value in {
        "autoBroadcastJoinThreshold": "-1",
        "adaptive.forceOptimizeSkewedJoin": "false",
        "adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "adaptive.advisoryPartitionSizeInBytes": "1k",
    }.items():
        session.conf.set(f"spark.sql.{name}", value)
    df = session.range(0, 20_000, 1, 8).withColumn(
        "key", expr("if(id % 20 = 0, id, -1)")
    )
    key_counts = df.groupBy("key").count()

    def uses_skew_optimization(joined_df) -> bool:
        totals = joined_df.groupBy("key").agg(F.sum(col("id") * col("count")))
        assert len(totals.collect()) == 1001
        return "skew=true" in totals._jdf.queryExecution().executedPlan().toString()

    assert uses_skew_optimization(joins.skew_join(df, key_counts, ["key"]))
    assert not uses_skew_optimization(df.join(key_counts, "key"))


def test_tiled_join_matches_plain_join_and_spreads_hot_key_across_partitions(
    spread_out, lopsided
):
    left_df = make_df(spread_out, "key string, at bigint, value bigint", lopsided).drop(
        "value"
    )
    right_df = left_df.toDF("key", "other_at")
    joined_df = joins.tiled_join(left_df, right_df, ["key"], rows_per_tile=10)
    assert to_sorted_tuples(joined_df) == to_sorted_tuples(
        left_df.join(right_df, "key")
    )
    assert (
        joined_df.filter("key = 'hot'").select(spark_partition_id()).distinct().count()
        > 2
    )


def get_component_node_sets(components) -> set[frozenset]:
    groups = brute_force.group_rows(to_records(components), "component").values()
    return {frozenset(row["node"] for row in group) for group in groups}


def test_forest_roots_of_deep_wide_and_cyclic_graphs(spark):
    chain = [(0, None), *((node, node - 1) for node in range(1, 130))]
    fan_out = [(node, 64) for node in range(200, 260)]
    cycles = [(300, 301), (301, 302), (302, 300), (303, 302), (400, 400)]
    roots = graphs.find_forest_roots(
        make_df(spark, "node bigint, parent bigint", chain + fan_out + cycles)
    )
    assert to_sorted_tuples(roots) == [
        *((node, 0, node) for node, _ in chain),
        *((node, 0, 65) for node, _ in fan_out),
        *((node, None, None) for node, _ in cycles),
    ]


def test_connected_components_of_long_path_star_and_pairs(spark):
    edges = [
        *pairwise(range(300)),
        *((500, leaf) for leaf in range(501, 600)),
        (7, 6),
        (700, 701),
    ]
    components = graphs.connected_components(make_df(spark, "src int, dst int", edges))
    assert get_component_node_sets(components) == set(
        map(frozenset, [range(300), range(500, 600), (700, 701)])
    )


def test_strongly_connected_components_of_rings_and_paths_converge_in_under_60_passes(
    spark, monkeypatch
):
    materialize_spy = Mock(wraps=graphs.materialize_measuring)
    monkeypatch.setattr(graphs, "materialize_measuring", materialize_spy)
    ring = [*pairwise(range(60)), (59, 0)]
    two_way_edges = [*pairwise(range(1000, 1400)), *pairwise(range(1399, 999, -1))]
    one_way_edges = [(59, 200), *pairwise(range(200, 215)), (214, 1000), (300, 300)]
    back_edges = [(node + 1, node) for node in range(200, 214, 3)]
    edges = ring + two_way_edges + one_way_edges + back_edges
    path = [*pairwise(range(10_000, 20_000)), (19_999, 0)]
    components = graphs.strongly_connected_components(
        make_df(spark, "src int, dst int", edges + path)
    )
    assert get_component_node_sets(components) == brute_force.mutually_reachable(edges)
    assert materialize_spy.call_count < 60


def test_page_rank_is_unchanged_by_hub_sharding(spread_out, monkeypatch):
    monkeypatch.setattr(graphs, "EDGES_PER_SHARD", 7)
    edges = [*((0, leaf) for leaf in range(1, 60)), (0, 1), (1, 0), (2, 3), (70, 0)]
    weighted_edges = (
        make_df(spread_out, "src int, dst int", edges).groupBy("src", "dst").count()
    )
    scores = graphs.page_rank(
        weighted_edges.toDF("src", "dst", "weight"), passes=3, damping=0.85
    )
    assert dict(to_sorted_tuples(scores)) == pytest.approx(
        brute_force.page_rank(edges, passes=3)
    )
