"""Forecast how many more votes a post will receive, based on its first week."""

import math
from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    expm1,
    greatest,
    isnotnull,
    least,
    lit,
    log1p,
    sqrt,
    stddev_pop,
)

from tallyhouse.codes import ANSWER, QUESTION
from tallyhouse.functions.times import days
from tallyhouse.models.evaluation import write_metrics
from tallyhouse.operators.skew import lookup_join
from tallyhouse.storage.lakehouse import Lakehouse
from tallyhouse.storage.outputs import write_output
from tallyhouse.storage.scratch import materialize, materialize_counted

EARLY_DAYS = 7
HORIZON_DAYS = 60

# Vote counts cannot exceed the 64-bit ID space. This cap keeps the forecast finite even with a tiny training set.
MAX_LOG_VOTES = math.log(2**64)


def vote_phases(posts: DataFrame, votes: DataFrame) -> DataFrame:
    """Count each dated post's votes in its first day, in its first week, and from then until the forecast horizon."""
    dated_posts = posts.filter(isnotnull("creation_date")).select(
        col("id").alias("post_id"),
        "post_type_id",
        col("creation_date").alias("posted_at"),
    )
    dated_posts, post_count = materialize_counted(dated_posts, "dated-posts")
    post_age = col("creation_date") - col("posted_at")
    phase_conditions = {
        "first_day_votes": post_age < days(1),
        "early_votes": post_age < days(EARLY_DAYS),
        "later_votes": (post_age >= days(EARLY_DAYS)) & (post_age < days(HORIZON_DAYS)),
    }
    vote_counts = (
        lookup_join(
            votes.select("id", "post_id", "creation_date"),
            dated_posts.drop("post_type_id"),
            post_count,
            "post_id",
        )
        .groupBy("post_id")
        .agg(
            *(
                count_if(condition).alias(name)
                for name, condition in phase_conditions.items()
            )
        )
    )
    return dated_posts.join(vote_counts, "post_id", "left").fillna(
        0, list(phase_conditions)
    )


def forecast_votes(
    lake: Lakehouse,
    posts: DataFrame,
    votes: DataFrame,
    train_before: date,
    score_from: date,
    score_before: date,
) -> DataFrame:
    """Return a ``forecast`` of ``later_votes`` for each post in the scoring period, or 0 if the training set is empty.

    The model is a piecewise linear regression of ln(1 + later votes) on ln(1 + early votes), first-day votes and
    post type. Choose ``train_before`` so that every training post reaches its full horizon before scoring starts.
    """
    log_early_votes = log1p("early_votes")
    features = {
        **{
            f"early_above_{knot}": greatest(log_early_votes - knot, lit(0.0))
            for knot in range(4)
        },
        "first_day": log1p("first_day_votes"),
        "is_question": col("post_type_id").eqNullSafe(QUESTION),
        "is_answer": col("post_type_id").eqNullSafe(ANSWER),
    }
    vote_counts = materialize(vote_phases(posts, votes), "vote-phases")
    examples = VectorAssembler(
        inputCols=list(features), outputCol="features"
    ).transform(vote_counts.withColumns(features))
    post_date = col("posted_at").cast("date")
    train_df = examples.filter(post_date < train_before).withColumn(
        "label", log1p("later_votes")
    )
    test_df = examples.filter((post_date >= score_from) & (post_date < score_before))

    model_dir = lake.models / "post_votes"
    if train_df.isEmpty():
        predictions = test_df.withColumn("prediction", lit(0.0))
    else:
        LinearRegression(solver="normal", regParam=1e-4).fit(
            train_df
        ).write().overwrite().save((model_dir / "model").path)
        predictions = LinearRegressionModel.load((model_dir / "model").path).transform(
            test_df
        )
    forecast = expm1(least(greatest("prediction", lit(0.0)), lit(MAX_LOG_VOTES))).alias(
        "forecast"
    )
    scores = write_output(
        predictions.select("post_id", "early_votes", "later_votes", forecast),
        model_dir / "scores",
    )

    log_error = log1p("forecast") - log1p("later_votes")
    metrics = [
        count("*").alias("scored"),
        sqrt(avg(log_error * log_error)).alias("log_rmse"),
        stddev_pop(log1p("later_votes")).alias("log_rmse_of_best_constant"),
    ]
    write_metrics(model_dir, scores.agg(*metrics))
    return scores
