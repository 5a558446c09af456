"""User reputation from votes, accepted answers and bounties."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, least, lit, when, zeroifnull

from tallyhouse.codes import BOUNTY_CLOSE, BOUNTY_START
from tallyhouse.functions.posts import is_answer, is_question
from tallyhouse.functions.votes import count_votes, is_known_id
from tallyhouse.operators.sets import union_all


@dataclass(frozen=True)
class ReputationPoints:
    """Point values per event type. ``daily_cap`` limits a user's upvote points per calendar day."""

    upvote: int = 10
    downvote: int = -2
    accepted_answer: int = 15
    daily_cap: int = 200


def reputation(
    posts: DataFrame, votes: DataFrame, points: ReputationPoints = ReputationPoints()
) -> DataFrame:
    """Compute points by source, total reputation and ``lost_to_cap`` for each known author or bounty sponsor."""
    point_changes = union_all(
        [
            _compute_vote_points(posts, votes, points),
            _compute_acceptance_points(posts, points),
            _compute_bounty_deductions(votes),
        ]
    )
    point_cols = ("vote_points", "lost_to_cap", "acceptance_points", "bounty_points")
    return (
        point_changes.filter(is_known_id("user_id"))
        .groupBy("user_id")
        .agg(*(zeroifnull(F.sum(name)).alias(name) for name in point_cols))
        .withColumn(
            "reputation", expr("vote_points + acceptance_points + bounty_points")
        )
    )


def _compute_vote_points(
    posts: DataFrame, votes: DataFrame, points: ReputationPoints
) -> DataFrame:
    """Compute daily points per author. Votes are pre-aggregated by post and day to limit join skew from viral posts."""
    bounty_awarded = F.sum(
        when(col("vote_type_id") == BOUNTY_CLOSE, col("bounty_amount"))
    ).alias("awarded")
    daily_post_votes = votes.groupBy(
        "post_id", col("creation_date").cast("date").alias("day")
    ).agg(*count_votes(), bounty_awarded)
    capped_points = least("earned", lit(points.daily_cap))
    return (
        posts.select(col("id").alias("post_id"), col("owner_user_id").alias("user_id"))
        .join(daily_post_votes, "post_id", "left")
        .groupBy("user_id", "day")
        .agg(
            (zeroifnull(F.sum("upvotes")) * points.upvote).alias("earned"),
            (zeroifnull(F.sum("downvotes")) * points.downvote).alias("forfeited"),
            F.sum("awarded").alias("bounty_points"),
        )
        .withColumns(
            {
                "vote_points": capped_points + col("forfeited"),
                "lost_to_cap": col("earned") - capped_points,
            }
        )
    )


def _compute_acceptance_points(posts: DataFrame, points: ReputationPoints) -> DataFrame:
    """Return the points for each accepted answer, excluding self-accepted answers."""
    questions = posts.filter(is_question()).select(
        "accepted_answer_id", "id", "owner_user_id"
    )
    return (
        posts.filter(is_answer())
        .join(questions.toDF("id", "parent_id", "asker_id"), ["id", "parent_id"])
        .filter(~col("owner_user_id").eqNullSafe(col("asker_id")))
        .select(
            col("owner_user_id").alias("user_id"),
            lit(points.accepted_answer).alias("acceptance_points"),
        )
    )


def _compute_bounty_deductions(votes: DataFrame) -> DataFrame:
    bounty_starts = votes.filter(col("vote_type_id") == BOUNTY_START)
    return bounty_starts.select(
        "user_id", (-col("bounty_amount").cast("bigint")).alias("bounty_points")
    )
