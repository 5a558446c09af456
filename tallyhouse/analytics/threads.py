"""Thread-level analytics for questions and their answers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    expr,
    greatest,
    inline,
    least,
    lit,
    max_by,
    struct,
    when,
)

from tallyhouse.functions.posts import is_answer, is_question
from tallyhouse.functions.times import seconds_between
from tallyhouse.operators.ordered import running_totals
from tallyhouse.plans.current import with_vote_totals
from tallyhouse.storage.scratch import materialize


def accepted_answers(posts: DataFrame) -> DataFrame:
    """Return answers marked as accepted on their parent question. The composite join key avoids skew on long threads."""
    accepted_keys = posts.filter(is_question()).select(
        col("accepted_answer_id").alias("id"), col("id").alias("parent_id")
    )
    return posts.filter(is_answer()).join(
        accepted_keys, ["id", "parent_id"], "left_semi"
    )


def summarize_threads(posts: DataFrame, votes: DataFrame) -> DataFrame:
    """Return each thread's answer count, seconds to first and accepted answer, and question and answer net votes."""
    question_id = when(is_question(), col("id")).when(is_answer(), col("parent_id"))
    thread_stats = (
        with_vote_totals(posts, votes)
        .groupBy(question_id.alias("question_id"))
        .agg(
            bool_or(is_question()).alias("has_question"),
            count_if(is_answer()).alias("answers"),
            F.min(when(is_question(), col("creation_date"))).alias("asked_at"),
            F.min(when(is_answer(), col("creation_date"))).alias("answered_at"),
            F.sum(when(is_question(), col("net")).otherwise(0)).alias("question_net"),
            F.sum(when(is_answer(), col("net")).otherwise(0)).alias("answers_net"),
        )
        .filter("has_question")
    )
    accepted_answer_dates = accepted_answers(posts).select(
        col("parent_id").alias("question_id"), "creation_date"
    )
    return thread_stats.join(accepted_answer_dates, "question_id", "left").select(
        "question_id",
        "answers",
        seconds_between(col("asked_at"), col("answered_at")).alias(
            "first_answer_seconds"
        ),
        seconds_between(col("asked_at"), col("creation_date")).alias(
            "accepted_seconds"
        ),
        "question_net",
        "answers_net",
    )


def compute_daily_backlog(posts: DataFrame) -> DataFrame:
    """Count questions ``asked``, first ``answered`` and ``closed`` unanswered per day, and ``waiting`` at end of day.

    A question stays in the backlog until it is first answered or closed, whichever comes first; ties count as
    answered. Its exit time is clamped so it never precedes its creation time. Posts without a creation date are
    ignored, and days with no events are omitted.
    """
    first_answers = (
        posts.filter(is_answer())
        .groupBy("parent_id")
        .agg(F.min("creation_date"))
        .toDF("id", "answered_at")
    )
    asked_at = col("creation_date")
    exited_at = least("answered_at", "closed_date")
    exit_reason = when(col("answered_at") == exited_at, "answered").otherwise("closed")
    entry_event = struct(asked_at.alias("time"), lit("asked").alias("move"))
    exit_event = struct(
        greatest(asked_at, exited_at).alias("time"), exit_reason.alias("move")
    )

    event_types = ("asked", "answered", "closed")
    daily_counts = (
        posts.filter(is_question() & asked_at.isNotNull())
        .join(first_answers, "id", "left")
        .select(
            inline(
                when(exited_at.isNull(), array(entry_event)).otherwise(
                    array(entry_event, exit_event)
                )
            )
        )
        .groupBy(col("time").cast("date").alias("day"))
        .agg(
            *(
                count_if(col("move") == event_type).alias(event_type)
                for event_type in event_types
            )
        )
        .withColumn("growth", expr("asked - answered - closed"))
    )
    return running_totals(daily_counts, [], ["day"], ["growth"]).select(
        "day", *event_types, col("running_growth").alias("waiting")
    )


def find_outvoted_accepted_answers(posts: DataFrame, votes: DataFrame) -> DataFrame:
    """Find questions where another answer has more net votes than the accepted answer."""
    scored_posts = materialize(
        with_vote_totals(posts, votes).select(*posts.columns, "net"), "scored-posts"
    )
    question_id = col("parent_id").alias("question_id")
    accepted_scores = accepted_answers(scored_posts).select(
        question_id, col("id").alias("accepted_id"), col("net").alias("accepted_net")
    )
    # Pre-aggregate by net score to limit join skew: even very long threads have few distinct scores.
    answers = scored_posts.filter(is_answer())
    score_counts = answers.groupBy(question_id, "net").agg(
        count("*").alias("n"), F.min("id").alias("id")
    )
    return (
        score_counts.join(accepted_scores, "question_id")
        .filter(col("net") > col("accepted_net"))
        .groupBy("question_id", "accepted_id", "accepted_net")
        .agg(
            max_by("id", "net").alias("top_id"),
            F.max("net").alias("top_net"),
            F.sum("n").alias("better_answers"),
        )
    )
