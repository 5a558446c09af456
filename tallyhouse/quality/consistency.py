"""Referential integrity and counter reconciliation checks for the current posts and votes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    isnull,
    struct,
    when,
    zeroifnull,
)

from tallyhouse.codes import ANSWER, QUESTION
from tallyhouse.functions.posts import is_answer, is_question
from tallyhouse.operators.skew import salted_join
from tallyhouse.plans.current import with_vote_totals


def find_broken_links(posts_df: DataFrame) -> DataFrame:
    """Find posts with an invalid parent or accepted answer reference, reporting the first failed check for each."""
    links_df = posts_df.filter(
        is_answer() | (is_question() & isnotnull("accepted_answer_id"))
    ).select(
        col("id").alias("post_id"),
        "post_type_id",
        "creation_date",
        when(is_answer(), col("parent_id"))
        .otherwise(col("accepted_answer_id"))
        .alias("target_id"),
    )
    targets_df = posts_df.select(
        col("id").alias("target_id"),
        struct("post_type_id", "creation_date", "parent_id").alias("target"),
    )

    target = col("target")
    parent_problem = (
        when(isnull("target_id"), "parent_null")
        .when(target.isNull(), "parent_missing")
        .when(~target["post_type_id"].eqNullSafe(QUESTION), "parent_not_question")
        .when(col("creation_date") < target["creation_date"], "before_parent")
    )
    accepted_problem = (
        when(target.isNull(), "accepted_missing")
        .when(~target["post_type_id"].eqNullSafe(ANSWER), "accepted_not_answer")
        .when(~target["parent_id"].eqNullSafe(col("post_id")), "accepted_elsewhere")
    )
    problem = when(is_answer(), parent_problem).otherwise(accepted_problem)
    return (
        salted_join(links_df, targets_df, "target_id", "left")
        .select("post_id", problem.alias("problem"), "target_id")
        .filter(isnotnull("problem"))
    )


def find_counter_mismatches(posts_df: DataFrame, votes_df: DataFrame) -> DataFrame:
    """Find posts whose stored score or answer count differs from the totals of the delivered votes and answers."""
    answer_counts = (
        posts_df.filter(is_answer())
        .groupBy(col("parent_id").alias("id"))
        .agg(count("*").alias("answers"))
    )
    return (
        with_vote_totals(posts_df, votes_df)
        .join(answer_counts, "id", "left")
        .select(
            col("id").alias("post_id"),
            col("score").alias("stored_score"),
            col("net").alias("counted_score"),
            col("answer_count").alias("stored_answers"),
            zeroifnull("answers").alias("counted_answers"),
        )
        .filter("stored_score != counted_score OR stored_answers != counted_answers")
    )
