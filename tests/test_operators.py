"""Test generic operators against plain Python or Spark equivalents, with thresholds lowered to cover every branch."""

from collections import Counter, defaultdict
from itertools import combinations, permutations
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    lead,
    lit,
    nullifzero,
    spark_partition_id,
    when,
)

from tallyhouse.operators import graph, ordered, overlap, skew
from tallyhouse.operators.versions import (
    latest_version,
    latest_version_excluding_column,
)
from tallyhouse.session import session_settings
from tests.builders import make_dataframe
from tests.comparison import collect_sorted


@pytest.fixture
def shuffled(spark):
    """Disable automatic broadcast joins and partition coalescing to mimic query plans on a large cluster."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame in which most rows have key 1."""
    rng = Random(1)
    rows = [
        (rng.choice([1] * 12 + [0, 2, 3, 4]), position, rng.randrange(-5, 9))
        for position in range(600)
    ]
    return make_dataframe(spark, "key int, position int, value bigint", rows)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_regular_join(spark, shuffled, lopsided, monkeypatch, how):
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 20)
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", 2)
    skewed_df = lopsided.withColumn("key", nullifzero("key"))
    lookup_df = make_dataframe(
        spark,
        "key int, name string",
        [(1, "a"), (1, "b"), (2, "c"), (3, "d"), (9, "e"), (None, "f")],
    )
    assert collect_sorted(
        skew.salted_join(skewed_df, lookup_df, "key", how)
    ) == collect_sorted(skewed_df.join(lookup_df, "key", how))


@pytest.mark.parametrize("hot_key", [1, None])
def test_salted_join_distributes_hot_key_across_partitions(
    spark, shuffled, monkeypatch, hot_key
):
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 50)
    skewed_df = spark.range(8_000).withColumn(
        "key", when(col("id") % 8 > 0, lit(hot_key)).otherwise(col("id"))
    )
    joined_df = skew.salted_join(
        skewed_df, spark.range(8_000).toDF("key"), "key", "left"
    )
    partition_sizes = Counter(
        row[0] for row in joined_df.select(spark_partition_id()).collect()
    )
    assert max(partition_sizes.values()) < 2_000


def test_salted_join_distributes_duplicate_rows_across_partitions(
    spark, shuffled, monkeypatch
):
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 50)
    duplicates_df = spark.range(8_000, numPartitions=16).select(
        (col("id") % 1).alias("key")
    )
    joined_df = skew.salted_join(duplicates_df, spark.range(5).toDF("key"), "key")
    assert (
        max(Counter(collect_sorted(joined_df.select(spark_partition_id()))).values())
        < 4_000
    )


def test_salted_join_rejects_full_outer_join(lopsided):
    with pytest.raises(ValueError):
        skew.salted_join(lopsided, lopsided, "key", "full")


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_totals_match_window_sums(shuffled, lopsided, keys):
    window = Window.partitionBy(*keys)
    expected_df = lopsided.select(
        "*",
        F.sum("value").over(window.orderBy(desc("position"))),
        F.sum("value").over(window),
    )
    assert collect_sorted(
        ordered.running_totals(lopsided, keys, [desc("position")], ["value"])
    ) == collect_sorted(expected_df)


def test_with_next_row_matches_lead_across_chunks(shuffled, lopsided):
    expected_df = lopsided.select(
        "position", lead("position").over(Window.partitionBy("key").orderBy("position"))
    )
    actual_df = ordered.with_next_row(lopsided, ["key"], ["position"])
    assert collect_sorted(actual_df, "position", "next.position") == collect_sorted(
        expected_df
    )


def test_latest_version_uses_large_column_only_as_tiebreaker(spark):
    df = make_dataframe(
        spark,
        "id int, time int, bulk string, tail string",
        [
            *((1, 1, "z", "old"), (1, 2, "a", "new")),
            *((2, 1, "a", "z"), (2, 1, "b", "a")),
            *((3, 1, "b", None), (3, 1, "a", "x")),
            *((4, None, None, "same"), (4, None, "q", "same")),
        ],
    )
    expected = [(1, "new"), (2, "a"), (3, None), (4, "same")]
    assert collect_sorted(latest_version(df, "id", col("time"), ["tail"])) == expected
    assert (
        collect_sorted(
            latest_version_excluding_column(
                df, "id", col("time"), ["tail"], bulky="bulk"
            )
        )
        == expected
    )


def expected_top_overlaps(members_by_item, top_n):
    expected = []
    for item in members_by_item:
        overlaps = sorted(
            (-len(members_by_item[item] & members_by_item[other]), other)
            for other in members_by_item
            if other != item
        )
        expected += [
            (item, rank, other, -negated_count)
            for rank, (negated_count, other) in enumerate(overlaps[:top_n], 1)
            if negated_count
        ]
    return expected


@pytest.mark.parametrize(("seed", "busy"), [(1, 1), (2, 4), (3, 16)])
def test_top_overlaps_match_brute_force(spark, monkeypatch, seed, busy):
    monkeypatch.setattr(overlap, "BUSY_MEMBER_ITEMS", busy)
    rng = Random(seed)
    members_by_item = {
        item: {member for member in range(60) if rng.random() < 0.9 / (member + 1)}
        for item in range(150)
    }
    members_by_item[77] = set(range(60))
    rows = [
        (item, member) for item in members_by_item for member in members_by_item[item]
    ]

    actual_df = overlap.top_overlaps(
        make_dataframe(spark, "item bigint, member bigint", rows + rows[:20]), 3
    )
    assert collect_sorted(
        actual_df, "item", "place", "other", "shared"
    ) == expected_top_overlaps(members_by_item, 3)


def test_top_overlaps_avoid_pair_explosion_on_hot_keys(spark):
    # Three members with the same 30,000 items would produce 2.7 billion pairs in a self-join.
    memberships_df = spark.range(90_000).select(
        expr("id div 3").alias("item"), (col("id") % 3).alias("member")
    )
    actual_df = overlap.top_overlaps(memberships_df, 2)
    assert collect_sorted(actual_df.groupBy("other", "shared").count()) == [
        (0, 3, 29_999),
        (1, 3, 29_999),
        (2, 3, 2),
    ]


def test_top_overlaps_compare_fewer_pairs_than_self_join_on_partially_overlapping_hot_keys(
    spark, monkeypatch
):
    rng = Random(8)
    members_by_item = {
        item: {member for member in range(30) if rng.random() < 0.5}
        for item in range(500)
    }
    rows = [
        (item, member) for item in members_by_item for member in members_by_item[item]
    ]
    captured_dfs = []

    def spy_on(func):
        return lambda *args: captured_dfs.append(func(*args)) or captured_dfs[-1]

    for name in ("_sampled_pairs", "_candidates"):
        monkeypatch.setattr(overlap, name, spy_on(getattr(overlap, name)))

    actual_df = overlap.top_overlaps(
        make_dataframe(spark, "item bigint, member bigint", rows), 5
    )
    assert collect_sorted(
        actual_df, "item", "place", "other", "shared"
    ) == expected_top_overlaps(members_by_item, 5)
    self_join_size = sum(
        item_count * (item_count - 1)
        for item_count in Counter(member for _, member in rows).values()
    )
    assert sum(pairs_df.count() for pairs_df in captured_dfs) < self_join_size / 3


def make_edges_df(spark, edges):
    return make_dataframe(
        spark,
        "src bigint, dst bigint, weight bigint",
        [(*edge, 1)[:3] for edge in edges],
    )


def test_page_rank_matches_power_iteration(spark, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 3)
    edges = [
        *((0, node, node) for node in range(1, 12)),
        (1, 2, 5),
        (2, 1, 1),
        (2, 0, 1),
        (20, 21, 1),
    ]
    out_weights = defaultdict(int)
    for src, _, weight in edges:
        out_weights[src] += weight
    ranks = dict.fromkeys({node for edge in edges for node in edge[:2]}, 1 / 14)
    for _ in range(3):
        next_ranks = dict.fromkeys(
            ranks,
            (0.15 + 0.85 * sum(ranks[node] for node in ranks if not out_weights[node]))
            / 14,
        )
        for src, dst, weight in edges:
            next_ranks[dst] += 0.85 * ranks[src] * weight / out_weights[src]
        ranks = next_ranks
    assert dict(
        collect_sorted(graph.page_rank(make_edges_df(spark, edges), 3))
    ) == pytest.approx(ranks)


def test_connected_components_on_long_chain_star_and_pair(spark):
    chain = [(node, node + 1) for node in range(-5, 300)]
    star = [(1_050, node) for node in range(1_000, 1_040)]
    actual_df = graph.connected_components(
        make_edges_df(spark, [*chain, *star, (2_001, 2_000), (2_000, 2_001)])
    )
    assert collect_sorted(actual_df.groupBy("group", "group_size").count()) == [
        (-5, 306, 306),
        (1_000, 41, 41),
        (2_000, 2, 2),
    ]


def test_communities_separate_cliques_connected_by_single_edge(spark):
    edges = [
        *combinations(range(6), 2),
        *permutations(range(10, 16), 2),
        (5, 10),
        (30, 31),
    ]
    community_by_node = dict(
        collect_sorted(graph.communities(make_edges_df(spark, edges)), "node", "group")
    )
    assert community_by_node == dict.fromkeys(range(6), 0) | dict.fromkeys(
        range(10, 16), 10
    ) | {30: 30, 31: 30}


def test_page_rank_does_not_broadcast_ranks(spark, monkeypatch, capsys):
    original_materialize_with = graph.materialize_with

    def explain_and_materialize(df, *args):
        df.explain()
        return original_materialize_with(df, *args)

    monkeypatch.setattr(graph, "materialize_with", explain_and_materialize)
    cycle_df = make_dataframe(
        spark,
        "src bigint, dst bigint, weight bigint",
        [(node, (node + 1) % 4, 1) for node in range(4)],
    )
    assert dict(collect_sorted(graph.page_rank(cycle_df, 2))) == pytest.approx(
        dict.fromkeys(range(4), 0.25)
    )
    salted_joins = [
        line
        for line in capsys.readouterr().out.splitlines()
        if "Join" in line and " salt#" in line
    ]
    assert len(salted_joins) >= 2 and not any(
        "Broadcast" in join for join in salted_joins
    )
