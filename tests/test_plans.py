"""Test the physical plan properties that determine job performance at scale."""

import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from tallyhouse.operators import skew
from tallyhouse.operators.ranking import top_per_group
from tallyhouse.plans import gold, queries, silver
from tallyhouse.session import session_settings
from tallyhouse.sources.deliveries import read_posts
from tallyhouse.storage.layout import Layout
from tallyhouse.storage.table import Table
from tests.builders import load, post, vote


@pytest.fixture
def plan_of(spark, capsys):
    """Yield a function that returns a DataFrame's physical plan with automatic broadcast joins disabled."""

    def explain(df) -> str:
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "10000",
    }
    with session_settings(spark, settings):
        yield explain


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"\bExchange ", plan))


def test_deduplication_uses_single_shuffle_with_partial_aggregation(
    spark, sample_dir, plan_of
):
    plan = plan_of(silver.clean_posts(read_posts(spark, sample_dir)))
    assert count_shuffles(plan) == 1 and "partial_max" in plan.split("Exchange ")[1]
    assert re.search(r"PushedFilters: .*In\(source_year, \[2022,2023]\)", plan)


def test_unmaterialized_vote_stats_prune_post_text_columns(spark, sample_dir, plan_of):
    schemas = " ".join(
        re.findall(
            r"ReadSchema: (.*)",
            plan_of(queries.gold_vote_stats_all_years(spark, sample_dir)),
        )
    )
    assert "view_count" in schemas and not re.search(
        "body|title|tags|bounty_amount", schemas
    )


def test_gold_prunes_vote_partitions_and_aggregates_before_join(spark, lake, plan_of):
    silver.merge_load(
        lake, load(spark, None, [post(1)], [vote(1), vote(2, time="2022-02-01")])
    )
    stats_df = gold.build_vote_stats(lake)
    assert re.findall(r"part_year=(\d+)", " ".join(stats_df.inputFiles())) == ["2023"]
    above_join, below_join = plan_of(stats_df).split("SortMergeJoin")
    assert "HashAggregate" in below_join and "HashAggregate" not in above_join


def test_top_per_group_applies_group_limit_before_shuffle(spark, plan_of):
    df = spark.range(100).withColumn("group", col("id") % 3)
    assert (
        "WindowGroupLimit"
        in plan_of(top_per_group(df, ["group"], ["id"], 5)).split("Exchange ")[1]
    )


@pytest.mark.parametrize(
    ("count", "is_shuffled"), [(skew.MAX_BROADCAST_KEYS, False), (10**9, True)]
)
def test_lookup_join_broadcasts_only_up_to_threshold(
    spark, plan_of, count, is_shuffled
):
    plan = plan_of(skew.lookup_join(spark.range(100), spark.range(count), count, "id"))
    assert ("SortMergeJoin" in plan) == is_shuffled


def test_hot_key_is_written_by_multiple_tasks(spark, lake):
    table = lake.table("gold", "busy", lake.by_post("post_id", "id"))
    with session_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k"}
    ):
        table.replace(
            spark.range(80_000, numPartitions=8).withColumn("post_id", col("id") % 1)
        )
    assert len(table.read().inputFiles()) >= 4


@pytest.mark.parametrize(
    "layout", [Layout(("post_id", "id"), 1_000, salted=True), Layout(("post_id", "id"))]
)
def test_rebalance_distributes_hot_key_from_single_input_partition(spark, layout):
    skewed_df = spark.range(8_000, numPartitions=1).withColumn("post_id", lit(7))
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        partition_sizes = Counter(
            row[0]
            for row in layout.rebalanced(skewed_df)
            .select(spark_partition_id())
            .collect()
        )
    assert max(partition_sizes.values()) < 3_000


@pytest.mark.parametrize(
    ("broadcast_bound", "stored_rows_are_shuffled"), [(10, False), (1, True)]
)
def test_merge_uses_single_shuffle(
    spark, lake, plan_of, monkeypatch, broadcast_bound, stored_rows_are_shuffled
):
    table = lake.table("silver", "numbers", Layout(("id",), ids_per_block=10))
    plans = []
    table.merge(spark.range(30))
    monkeypatch.setattr(skew, "MAX_BROADCAST_KEYS", broadcast_bound)
    monkeypatch.setattr(
        Table, "write_folders", lambda self, df: plans.append(plan_of(df)) or []
    )
    table.draft_merge(spark.range(5))

    (plan,) = plans
    assert count_shuffles(plan) == 1
    assert (
        "silver/numbers" in re.split(r"\bExchange ", plan)[1]
    ) == stored_rows_are_shuffled
