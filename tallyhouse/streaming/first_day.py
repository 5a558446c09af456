"""Join the post and vote streams to find the votes that each post receives in its first 24 hours.

Either side may arrive arbitrarily late, so state can never be evicted. A stream-stream join would keep every
vote in its state store indefinitely. Instead, both sides are stored in a Parquet table laid out by day, and each
batch reads only the days that it contains.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, isnotnull, lit
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.functions.times import days, seconds_between
from tallyhouse.functions.votes import coalesce_to_unknown
from tallyhouse.operators.sets import union_all
from tallyhouse.operators.skew import fits_broadcast, bloom_filter_by_keys, lookup_join
from tallyhouse.session import run_concurrently
from tallyhouse.sources.datasets import POSTS, VOTES
from tallyhouse.storage.lakehouse import Lakehouse
from tallyhouse.storage.table import Table
from tallyhouse.streaming.events import day_layout, day_number, prefilter_seen_events
from tallyhouse.streaming.runner import foreach_batch_writer

VOTE_COLUMNS = ("vote_id", "vote_type_id", "voted_at")


def matches_table(lake: Lakehouse) -> Table:
    return lake.table(
        "gold",
        "first_day_votes",
        lake.by_post("post_id", "posted_at", *VOTE_COLUMNS, salted=True),
    )


def first_day_pairs(events: DataFrame, batch_no: int) -> DataFrame:
    """Return votes cast within 24 hours after ``posted_at``, with their ``delay_seconds``, where the post or the
    vote arrived in ``batch_no``.

    The join key includes the day to limit fan-out when a post has many versions with different creation dates.
    """
    posted_at = col("posted_at")
    voted_at = col("voted_at")
    join_keys = ["day_no", "post_id"]
    is_new = col("batch_no") == batch_no
    posts = events.filter(posted_at.isNotNull()).select(
        *join_keys, posted_at, is_new.alias("new_post")
    )
    votes = events.filter(voted_at.isNotNull()).select(
        *join_keys, *VOTE_COLUMNS, is_new.alias("new_vote")
    )
    post_count = posts.count()
    if not fits_broadcast(post_count):
        votes = bloom_filter_by_keys(votes, posts.select(join_keys))
    return (
        lookup_join(votes, posts, post_count, join_keys)
        .filter(col("new_post") | col("new_vote"))
        .filter((voted_at >= posted_at) & (voted_at - posted_at < days(1)))
        .select(
            "post_id",
            "posted_at",
            *VOTE_COLUMNS,
            seconds_between(posted_at, voted_at).alias("delay_seconds")
        )
    )


def match_first_day_votes(
    lake: Lakehouse, raw_posts: DataFrame, raw_votes: DataFrame
) -> DataStreamWriter:
    """Append each vote cast within 24 hours of its post's creation exactly once, regardless of arrival order.

    A match is new if and only if its post or vote is new, so existing matches are never read.
    """
    matches = matches_table(lake)
    seen = lake.table(
        "silver", "first_day_events", day_layout("posted_at", *VOTE_COLUMNS)
    )

    def process_batch(batch_df: DataFrame, batch_no: int) -> None:
        batch_df = batch_df.withColumn("batch_no", lit(batch_no))
        seen_df = prefilter_seen_events(seen, batch_df, batch_no)
        # A single shuffle on the table key deduplicates both within the batch and against earlier batches.
        deduped_df = (
            seen_df.unionByName(batch_df)
            .groupBy(*seen.layout.keys)
            .agg(F.min("batch_no").alias("batch_no"))
        )
        with seen.staged(deduped_df.filter(col("batch_no") == batch_no)) as new_events:
            pairs_df = first_day_pairs(new_events.rows.unionByName(seen_df), batch_no)
            jobs = [
                partial(matches.append, pairs_df, batch_no),
                partial(seen.append, new_events.rows, batch_no),
            ]
            run_concurrently(lake.spark, jobs)

    day_no = day_number(col("creation_date"))
    post_events = raw_posts.filter(
        POSTS.is_usable() & isnotnull("creation_date")
    ).select(
        explode(array(day_no, day_no + 1)).alias("day_no"),
        col("id").alias("post_id"),
        col("creation_date").alias("posted_at"),
    )
    vote_events = raw_votes.filter(VOTES.is_usable() & isnotnull("post_id")).select(
        day_no.alias("day_no"),
        "post_id",
        col("id").alias("vote_id"),
        coalesce_to_unknown("vote_type_id").alias("vote_type_id"),
        col("creation_date").alias("voted_at"),
    )
    return foreach_batch_writer(
        union_all([post_events, vote_events]),
        lake,
        "first_day_votes",
        [matches, seen],
        process_batch,
    )
