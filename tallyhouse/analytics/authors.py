"""Author activity, scorecards and cohort retention."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    month,
    trunc,
    year,
    zeroifnull,
)

from tallyhouse.analytics.threads import accepted_answers
from tallyhouse.functions.posts import is_answer, is_question
from tallyhouse.functions.votes import is_known_id
from tallyhouse.plans.current import with_vote_totals


def get_author_activity(posts: DataFrame, votes: DataFrame) -> DataFrame:
    """Return question and answer counts, votes across all posts, and first and last post times per known author."""
    return (
        with_vote_totals(posts.filter(is_known_id("owner_user_id")), votes)
        .groupBy(col("owner_user_id").alias("user_id"))
        .agg(
            count_if(is_question()).alias("questions"),
            count_if(is_answer()).alias("answers"),
            F.sum("upvotes").alias("upvotes"),
            F.sum("downvotes").alias("downvotes"),
            F.min("creation_date").alias("first_post_at"),
            F.max("creation_date").alias("last_post_at"),
        )
    )


def build_author_scorecards(posts: DataFrame, votes: DataFrame) -> DataFrame:
    """Join ``get_author_activity`` with each author's accepted answer count."""
    accepted_counts = (
        accepted_answers(posts).groupBy(col("owner_user_id").alias("user_id")).count()
    )
    return (
        get_author_activity(posts, votes)
        .join(accepted_counts, "user_id", "left")
        .select(
            "user_id",
            "questions",
            "answers",
            zeroifnull("count").alias("accepted_answers"),
            "upvotes",
            "downvotes",
            "first_post_at",
            "last_post_at",
        )
    )


def compute_cohort_retention(posts: DataFrame) -> DataFrame:
    """Compute monthly active authors and retention, with cohorts defined by the month of an author's first post."""
    active_months = (
        posts.filter(is_known_id("owner_user_id") & isnotnull("creation_date"))
        .select(
            "owner_user_id",
            trunc(col("creation_date").cast("date"), "month").alias("month"),
        )
        .distinct()
    )
    # Window partitions hold at most one row per month. All members are active in month 0, so max is the cohort size.
    cohort_month = F.min("month").over(Window.partitionBy("owner_user_id"))
    cohort_size = F.max("active_authors").over(Window.partitionBy("cohort_month"))
    months_since = (
        (year("month") - year("cohort_month")) * 12
        + month("month")
        - month("cohort_month")
    )
    return (
        active_months.withColumn("cohort_month", cohort_month)
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(count("*").alias("active_authors"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", col("active_authors") / col("cohort_size"))
    )
