"""Vote distributions across posts and over time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    date_add,
    datediff,
    desc,
    explode,
    greatest,
    isnotnull,
    lag,
    least,
    lit,
    make_dt_interval,
    sequence,
    when,
)

from tallyhouse.functions.numbers import wilson_lower_bound
from tallyhouse.functions.posts import is_answer, is_question
from tallyhouse.functions.times import time_bucket
from tallyhouse.functions.votes import (
    VOTE_COUNTS,
    count_votes,
    is_downvote,
    is_known_id,
    is_upvote,
    sum_vote_counts,
)
from tallyhouse.operators.ordered import running_totals
from tallyhouse.operators.skew import lookup_join
from tallyhouse.storage.scratch import materialize, materialize_counted

DAYS_PER_WEEK = 7


def rank_posts_by_approval(posts: DataFrame, votes: DataFrame) -> DataFrame:
    """Rank posts with upvotes or downvotes by the Wilson lower bound of their upvote ratio. Ties share a rank."""
    scored_posts, post_count = materialize_counted(
        votes.filter(is_upvote() | is_downvote())
        .groupBy("post_id")
        .agg(*count_votes())
        .join(posts.select(col("id").alias("post_id")), "post_id", "left_semi")
        .select("post_id", "upvotes", "downvotes")
        .withColumn("approval", wilson_lower_bound(col("upvotes"), col("downvotes"))),
        "approvals",
    )
    # Rank the distinct approval scores to avoid a global sort of all posts.
    cumulative_counts = running_totals(
        scored_posts.groupBy("approval").count(), [], [desc("approval")], ["count"]
    )
    ranks = cumulative_counts.select(
        "approval", (col("running_count") - col("count") + 1).alias("place")
    )
    return lookup_join(scored_posts, ranks, post_count, "approval").select(
        *scored_posts.columns, "place"
    )


def compute_daily_trend(votes: DataFrame) -> DataFrame:
    """Compute daily vote counts, a seven-day moving average and week-over-week change, zero-filling missing dates."""
    daily_counts = materialize(
        votes.groupBy(col("creation_date").cast("date").alias("day")).agg(
            *count_votes()
        ),
        "days",
    )
    date_spine = (
        daily_counts.agg(
            F.min("day").alias("first_day"),
            datediff(F.max("day"), F.min("day")).alias("span"),
        )
        .select("first_day", explode(sequence(lit(0), "span")).alias("elapsed"))
        .select(date_add("first_day", "elapsed").alias("vote_day"), "elapsed")
    )

    # Explode each day's counts across the following week to avoid an unpartitioned window over all dates.
    lag_days = col("lag")
    total_votes = col("total_votes")
    trailing_counts = (
        daily_counts.withColumn("lag", explode(sequence(lit(0), lit(DAYS_PER_WEEK))))
        .groupBy(date_add("day", lag_days).alias("vote_day"))
        .agg(
            *(
                F.sum(when(lag_days == 0, col(name))).alias(name)
                for name in VOTE_COUNTS
            ),
            F.sum(when(lag_days < DAYS_PER_WEEK, total_votes)).alias("last_week"),
            F.sum(when(lag_days == DAYS_PER_WEEK, total_votes)).alias("week_ago"),
        )
    )
    return (
        date_spine.join(trailing_counts, "vote_day", "left")
        .fillna(0)
        .select(
            "vote_day",
            *VOTE_COUNTS,
            (col("last_week") / least(col("elapsed") + 1, lit(DAYS_PER_WEEK))).alias(
                "avg_7_days"
            ),
            when(col("elapsed") >= DAYS_PER_WEEK, total_votes - col("week_ago")).alias(
                "week_change"
            ),
        )
    )


def count_votes_by_post_age(posts: DataFrame, votes: DataFrame) -> DataFrame:
    """Count votes on questions and answers by post age in days. Votes dated before their post get an age of -1."""
    dated_posts = posts.filter(
        (is_question() | is_answer()) & isnotnull("creation_date")
    ).withColumnRenamed("id", "post_id")
    age_days = greatest(
        datediff("vote_day", col("creation_date").cast("date")), lit(-1)
    )
    post_type_window = Window.partitionBy("post_type_id")
    cumulative_share = F.sum("total_votes").over(
        post_type_window.orderBy("age_days")
    ) / F.sum("total_votes").over(post_type_window)
    # Aggregating by day bounds both the join rows per post and the window partition size, regardless of vote volume.
    return (
        votes.groupBy("post_id", col("creation_date").cast("date").alias("vote_day"))
        .agg(*count_votes())
        .join(dated_posts, "post_id")
        .groupBy("post_type_id", age_days.alias("age_days"))
        .agg(*sum_vote_counts())
        .withColumn("cumulative_share", cumulative_share)
    )


def detect_vote_bursts(
    votes: DataFrame, max_gap_minutes: int = 30, min_votes: int = 5
) -> DataFrame:
    """Sessionize each post's votes on gaps over ``max_gap_minutes`` and return sessions with at least ``min_votes``.

    Votes in the same ``max_gap_minutes`` time bucket always belong to one session. They are pre-aggregated, so the
    window processes at most one row per post and bucket.
    """
    bucket_counts = (
        votes.filter(is_known_id("post_id"))
        .groupBy(
            "post_id",
            time_bucket(col("creation_date"), max_gap_minutes * 60).alias("slot"),
        )
        .agg(
            F.min("creation_date").alias("started_at"),
            F.max("creation_date").alias("ended_at"),
            *count_votes(),
        )
    )
    post_window = Window.partitionBy("post_id").orderBy("slot")
    gap = col("started_at") - lag("ended_at").over(post_window)
    return (
        bucket_counts.withColumn(
            "after_pause", gap > make_dt_interval(mins=lit(max_gap_minutes))
        )
        .withColumn("run", count_if("after_pause").over(post_window))
        .groupBy("post_id", "run")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            *sum_vote_counts(),
        )
        .filter(col("total_votes") >= min_votes)
        .drop("run")
    )
