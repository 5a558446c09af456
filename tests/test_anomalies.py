"""Tests for the partitioning of the daily vote aggregation per post."""

from pyspark.sql.functions import spark_partition_id

from tallyhouse.models.anomalies import post_days
from tallyhouse.operators import sizing
from tests.builders import post, posts, vote, votes
from tests.comparison import collect_sorted


def test_daily_vote_aggregation_bounds_partition_size(spark, monkeypatch):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 100)
    vote_rows = [
        vote(vote_id, post_id=vote_id // 3, time=f"2023-01-1{vote_id % 3}")
        for vote_id in range(3_000)
    ]
    daily_votes_df = post_days(
        posts(spark, *map(post, range(1_000))), votes(spark, *vote_rows)
    )
    rows = collect_sorted(
        daily_votes_df,
        "post_id",
        "age_days",
        "total_votes",
        "post_votes",
        spark_partition_id(),
    )
    partition_ids = [row[-1] for row in rows]
    assert [row[:-1] for row in rows] == [
        (vote_id // 3, vote_id % 3, 1, 3) for vote_id in range(3_000)
    ]
    assert max(map(partition_ids.count, set(partition_ids))) <= 200
