"""Ready-to-run streaming jobs. Each takes a session and an input directory, and returns the job's final table.

The stored deliveries are replayed into a temporary lakehouse in several parts. Between parts, the job is stopped and
restarted from its checkpoint.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.plans import silver
from tallyhouse.plans.gold import LINEAGE_COLUMNS
from tallyhouse.sources.datasets import ARRIVED_AT, FEED, POSTS, SOURCE_YEAR, VOTES
from tallyhouse.sources.deliveries import first_load, table_path
from tallyhouse.storage.lakehouse import Lakehouse
from tallyhouse.storage.outputs import read_output
from tallyhouse.streaming import activity, closing, first_day, layers
from tallyhouse.streaming.replay import Replay

VoteJob = Callable[[Lakehouse, DataFrame], DataStreamWriter]


def _replay_votes(
    lake: Lakehouse, data_dir: str, job: VoteJob, part_col: Column | None = None
) -> None:
    replay = Replay(lake)
    replay.run(
        job(lake, replay.stream(table_path(data_dir, VOTES.first_load_table), VOTES)),
        part_col,
    )


def stream_bronze_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest vote files into Bronze as they land, exactly once across restarts."""
    lake = Lakehouse.scratch(spark)
    _replay_votes(
        lake, data_dir, lambda target, votes: layers.ingest_bronze(target, votes, VOTES)
    )
    return read_output(lake.bronze / VOTES.name, VOTES.schema)


def stream_silver_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain Silver votes from a stream with duplicates, corrections and late rows."""
    lake = Lakehouse.scratch(spark)
    _replay_votes(lake, data_dir, layers.maintain_silver_votes)
    return lake.silver_votes.read().drop(*LINEAGE_COLUMNS)


def stream_gold_vote_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain Gold from a stream of raw votes, retracting counts when a vote is corrected."""
    lake = Lakehouse.scratch(spark)
    silver.merge_load(lake, first_load(spark, data_dir, [POSTS]))
    _replay_votes(lake, data_dir, layers.maintain_gold)
    return lake.vote_stats.read().drop(*LINEAGE_COLUMNS)


def stream_current_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each post's latest version from the initial and incremental load streams."""
    lake = Lakehouse.scratch(spark)
    replay = Replay(lake)
    initial_df = replay.stream(table_path(data_dir, POSTS.first_load_table), POSTS)
    incremental_df = replay.stream(table_path(data_dir, POSTS.later_loads_table), POSTS)
    replay.run(
        layers.maintain_current_posts(lake, initial_df.unionByName(incremental_df))
    )
    return (
        layers.current_posts_table(lake)
        .read()
        .drop(layers.DELIVERED_TYPE, *LINEAGE_COLUMNS)
    )


def stream_hourly_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count vote events per hour of event time."""
    lake = Lakehouse.scratch(spark)
    _replay_votes(lake, data_dir, activity.count_hourly_votes)
    return activity.hourly_table(lake).read()


def stream_trending_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top five posts by upvotes in each seven-day sliding window."""
    lake = Lakehouse.scratch(spark)
    _replay_votes(lake, data_dir, activity.list_trending_posts)
    return activity.trending_table(lake).read()


def stream_first_day_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the post and vote streams to find the votes that each post receives in its first 24 hours."""
    lake = Lakehouse.scratch(spark)
    replay = Replay(lake)
    posts = replay.stream(table_path(data_dir, POSTS.first_load_table), POSTS)
    votes = replay.stream(table_path(data_dir, VOTES.first_load_table), VOTES)
    replay.run(first_day.match_first_day_votes(lake, posts, votes))
    return first_day.matches_table(lake).read()


def stream_post_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track when each post received its 10th, 25th and 100th upvote."""
    lake = Lakehouse.scratch(spark)
    _replay_votes(lake, data_dir, activity.track_milestones)
    return activity.read_milestones(lake)


def stream_close_vote_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finalize daily vote counts with one week of allowed lateness, and report the number of late votes.

    The result depends on arrival order, so the yearly files are replayed in delivery order.
    """
    lake = Lakehouse.scratch(spark)
    _replay_votes(lake, data_dir, closing.close_vote_days, col(SOURCE_YEAR))
    return closing.daily_vote_report(lake)


def stream_close_feed_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finalize daily vote counts for the live feed. A vote is late if it arrives more than a week after its day."""
    lake = Lakehouse.scratch(spark)
    replay = Replay(lake)
    feed = replay.stream(
        table_path(data_dir, FEED.first_load_table), FEED, whole_parts=True
    )
    half_year = expr(f"year({ARRIVED_AT}) * 2 + int(month({ARRIVED_AT}) > 6)")
    replay.run(closing.close_vote_days(lake, feed, delivered_at=ARRIVED_AT), half_year)
    return closing.daily_vote_report(lake)
