"""Predict the probability that each answer to a new question is accepted."""

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    isnotnull,
    lit,
    log,
    log1p,
    octet_length,
    year,
    zeroifnull,
)

from tallyhouse.functions.posts import has_code, is_answer, is_question
from tallyhouse.functions.times import seconds_between
from tallyhouse.functions.votes import is_known_id
from tallyhouse.models.classifier import train_and_score
from tallyhouse.operators.skew import salted_join
from tallyhouse.storage.lakehouse import Lakehouse


def build_body_features() -> dict[str, Column]:
    """Return the feature columns that ``predict_acceptance`` requires instead of the raw post body."""
    return {
        "body_size": log1p(zeroifnull(octet_length("body"))),
        "has_code": has_code(col("body")),
    }


def predict_acceptance(
    lake: Lakehouse, posts: DataFrame, first_scored_year: int
) -> DataFrame:
    """Predict ``accept_chance`` for each answer to a question asked in or after ``first_scored_year``.

    Features cover the answer's text and timing, both on their own and relative to the question's other answers.
    Scores and votes are excluded to avoid target leakage: they result from acceptance as much as they predict it.
    """
    dated_posts = posts.filter(isnotnull("creation_date"))
    answers = dated_posts.filter(is_answer()).select(
        "id", "parent_id", "creation_date", "owner_user_id", *build_body_features()
    )
    answer_stats = answers.groupBy("parent_id").agg(
        count("*").alias("answers"),
        F.min("creation_date").alias("first_answered_at"),
        F.max("body_size").alias("greatest_size"),
    )
    questions = dated_posts.filter(is_question()).select(
        col("id").alias("parent_id"),
        "accepted_answer_id",
        col("creation_date").alias("asked_at"),
        col("owner_user_id").alias("asker_id"),
    )

    delay_seconds = greatest(
        seconds_between(col("asked_at"), col("creation_date")), lit(0)
    )
    is_self_answer = is_known_id("asker_id") & (col("owner_user_id") == col("asker_id"))
    features = {
        "competition": log("answers"),
        "is_first": col("creation_date") == col("first_answered_at"),
        "delay": log1p(delay_seconds),
        "size_behind_longest": col("greatest_size") - col("body_size"),
        "is_self_answer": coalesce(is_self_answer, lit(False)),
    }
    examples = salted_join(
        answers, questions.join(answer_stats, "parent_id"), "parent_id"
    ).withColumns(
        {
            "is_training": year("asked_at") < first_scored_year,
            "label": col("id").eqNullSafe(col("accepted_answer_id")),
            **features,
        }
    )
    assembler = VectorAssembler(
        inputCols=[*features, *build_body_features()], outputCol="features"
    )
    scores = train_and_score(
        assembler.transform(examples),
        lake.models / "answer_acceptance",
        ["id", "parent_id"],
    )
    return scores.toDF("answer_id", "question_id", "accepted", "accept_chance")
