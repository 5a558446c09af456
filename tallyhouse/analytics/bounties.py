"""Bounty lifecycles and the effect of bounties on upvotes and answers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc_nulls_last,
    explode,
    isnotnull,
    lit,
    when,
)

from tallyhouse.codes import BOUNTY_CLOSE, BOUNTY_START, TYPES_WITH_BOUNTY
from tallyhouse.functions.posts import is_answer
from tallyhouse.functions.times import (
    SECONDS_PER_DAY,
    days,
    seconds_between,
    time_bucket,
)
from tallyhouse.functions.votes import is_known_id, is_upvote
from tallyhouse.operators.ordered import running_totals, with_next_row
from tallyhouse.operators.sets import union_all
from tallyhouse.operators.skew import filter_by_keys
from tallyhouse.storage.scratch import materialize_with


def get_bounty_lifecycles(votes: DataFrame) -> DataFrame:
    """Pair each bounty start with the post's next bounty vote if that vote is a close; otherwise the bounty is open."""
    bounty_votes = votes.filter(
        is_known_id("post_id") & col("vote_type_id").isin(*TYPES_WITH_BOUNTY)
    )
    close_vote = when(col("next.vote_type_id") == BOUNTY_CLOSE, col("next"))
    return (
        with_next_row(bounty_votes, ["post_id"], ["creation_date", "id"])
        .filter(col("vote_type_id") == BOUNTY_START)
        .select(
            col("id").alias("start_id"),
            "post_id",
            col("user_id").alias("sponsor_id"),
            col("creation_date").alias("started_at"),
            col("bounty_amount").alias("offered"),
            close_vote["id"].alias("close_id"),
            close_vote["creation_date"].alias("closed_at"),
            close_vote["bounty_amount"].alias("awarded"),
            seconds_between(col("creation_date"), close_vote["creation_date"]).alias(
                "open_seconds"
            ),
        )
    )


def compute_bounty_effects(
    posts: DataFrame, votes: DataFrame, window_days: int = 7
) -> DataFrame:
    """Count a post's upvotes and answers in the ``window_days`` before each bounty start and from the start onward.

    Joining bounties to events would be quadratic for a post with many of both. Instead, sample the post's
    cumulative event counts at each bounty's three window boundaries and take the differences.
    """
    is_start = col("vote_type_id") == BOUNTY_START
    steps = [-1, 0, 1]
    relevant_votes = votes.filter(is_known_id("post_id") & (is_start | is_upvote()))
    votes, start_count = materialize_with(relevant_votes, "votes", count_if(is_start))
    boundaries = (
        votes.filter(is_start)
        .select(
            "post_id",
            "id",
            col("creation_date").alias("started_at"),
            explode(lit(steps)).alias("step"),
        )
        .withColumn("time", col("started_at") + days(window_days) * col("step"))
    )

    # Prefilter events: only those in the window-sized time buckets spanned by a bounty's boundaries affect its counts.
    bucket = time_bucket(col("time"), window_days * SECONDS_PER_DAY).alias("slot")
    bucket_keys = boundaries.select("post_id", bucket).distinct()
    events = filter_by_keys(
        _get_upvote_and_answer_events(posts, votes).select("*", bucket),
        bucket_keys,
        start_count * len(steps),
    ).drop("slot")
    timeline = union_all([events, boundaries]).fillna(0, ["upvotes", "answers"])
    # Boundary rows sort before events with the same timestamp, so they count only strictly earlier events.
    order_by = ["time", desc_nulls_last("step"), "id"]
    cumulative_counts = running_totals(
        timeline, ["post_id"], order_by, ["upvotes", "answers"]
    )

    def count_at_boundary(metric: str, step: int) -> Column:
        return F.max(when(col("step") == step, col(f"running_{metric}")))

    return (
        cumulative_counts.filter(isnotnull("step"))
        .groupBy(col("id").alias("start_id"), "post_id", "started_at")
        .agg(
            (count_at_boundary("upvotes", 0) - count_at_boundary("upvotes", -1)).alias(
                "upvotes_before"
            ),
            (count_at_boundary("upvotes", 1) - count_at_boundary("upvotes", 0)).alias(
                "upvotes_after"
            ),
            (count_at_boundary("answers", 0) - count_at_boundary("answers", -1)).alias(
                "answers_before"
            ),
            (count_at_boundary("answers", 1) - count_at_boundary("answers", 0)).alias(
                "answers_after"
            ),
        )
    )


def _get_upvote_and_answer_events(posts: DataFrame, votes: DataFrame) -> DataFrame:
    """Return one row per upvote or answer, keyed by the post that received it."""
    event_time = col("creation_date").alias("time")
    upvotes = votes.filter(is_upvote()).select(
        "post_id", "id", event_time, lit(1).alias("upvotes")
    )
    parent_post_id = col("parent_id").alias("post_id")
    answers = posts.filter(is_answer()).select(
        parent_post_id, "id", event_time, lit(1).alias("answers")
    )
    return union_all([upvotes, answers])
