"""Tests for partition sizing in the trending posts job."""

from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from tallyhouse.operators import sizing
from tallyhouse.streaming import activity, queries
from tests.builders import vote, write_deliveries
from tests.comparison import assert_matches_reference


def test_window_count_rows_per_ranking_task_are_bounded(spark, tmp_path, monkeypatch):
    original_raised_windows = activity._raised_windows
    max_partition_sizes = []

    def record_max_partition_size(*args):
        windows_df = original_raised_windows(*args)
        max_partition_sizes.append(
            windows_df.groupBy(spark_partition_id())
            .count()
            .agg(F.max("count"))
            .first()[0]
        )
        return windows_df

    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 200)
    monkeypatch.setattr(activity, "_raised_windows", record_max_partition_size)
    rows = [
        vote(vote_id, post_id=vote_id % 400, time=f"2023-02-{vote_id % 9 + 1:02}")
        for vote_id in range(600)
    ]
    data_dir = write_deliveries(tmp_path, raw_votes=rows)
    assert_matches_reference(
        queries.stream_trending_posts(spark, data_dir),
        "stream_trending_posts",
        data_dir,
    )
    assert max(max_partition_sizes) <= 400
