"""Model entry points. Each takes a Spark session and an input directory, trains on 2022 and scores later data."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.analytics import authors
from tallyhouse.models import (
    acceptance,
    anomalies,
    closing,
    forecast,
    routing,
    segments,
    tagging,
)
from tallyhouse.plans.current import (
    current_votes,
    read_current_posts,
    read_current_votes,
)
from tallyhouse.sources.datasets import FEED
from tallyhouse.sources.deliveries import read_first_load, read_reversals
from tallyhouse.storage.lakehouse import Lakehouse
from tallyhouse.storage.scratch import materialize

FIRST_SCORED_YEAR = 2023
TEXT_COLUMNS = ("body", "title", "tags")


def predict_question_closing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each new question will be closed, to prioritize a moderation queue."""
    posts = read_current_posts(
        spark, data_dir, "post_type_id", "creation_date", "closed_date", *TEXT_COLUMNS
    )
    return closing.predict_close_risk(
        Lakehouse.scratch(spark), posts, FIRST_SCORED_YEAR
    )


def suggest_question_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest three tags for each new question based on its title and body."""
    posts = read_current_posts(
        spark, data_dir, "post_type_id", "creation_date", *TEXT_COLUMNS
    )
    return tagging.suggest_tags(Lakehouse.scratch(spark), posts, FIRST_SCORED_YEAR)


def predict_answer_acceptance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each answer to a new question will be accepted."""
    columns = (
        "post_type_id",
        "accepted_answer_id",
        "creation_date",
        "owner_user_id",
        "parent_id",
    )
    posts = read_current_posts(
        spark, data_dir, *columns, **acceptance.build_body_features()
    )
    return acceptance.predict_acceptance(
        Lakehouse.scratch(spark), posts, FIRST_SCORED_YEAR
    )


def forecast_post_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast how many more votes each new post will receive by its 60th day, based on its first week."""
    return forecast.forecast_votes(
        Lakehouse.scratch(spark),
        read_current_posts(spark, data_dir, "post_type_id", "creation_date"),
        read_current_votes(spark, data_dir),
        train_before=date(FIRST_SCORED_YEAR - 1, 11, 1),
        score_from=date(FIRST_SCORED_YEAR, 1, 1),
        score_before=date(FIRST_SCORED_YEAR, 11, 1),
    )


def segment_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group authors into five segments by question and answer volume and by how their posts are received."""
    posts = read_current_posts(
        spark, data_dir, "post_type_id", "creation_date", "owner_user_id"
    )
    return segments.segment(
        Lakehouse.scratch(spark),
        authors.get_author_activity(posts, read_current_votes(spark, data_dir)),
    )


def recommend_answerer_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five new tags to each answerer, for question routing."""
    posts = read_current_posts(
        spark,
        data_dir,
        "post_type_id",
        "creation_date",
        "owner_user_id",
        "tags",
        "parent_id",
    )
    return routing.recommend_tags(Lakehouse.scratch(spark), posts, FIRST_SCORED_YEAR)


def detect_vote_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect days on which a post's votes suggest manipulation, given its type, age and popularity."""
    posts = read_current_posts(spark, data_dir, "post_type_id", "creation_date")
    return anomalies.detect_anomalies(
        Lakehouse.scratch(spark), posts, read_current_votes(spark, data_dir)
    )


def detect_feed_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect anomalous days in the live feed and count each day's votes that were later reversed."""
    posts = materialize(
        read_current_posts(spark, data_dir, "post_type_id", "creation_date"), "posts"
    )
    votes = materialize(
        current_votes(read_first_load(spark, data_dir, FEED)), "feed-votes"
    )
    flagged_days = anomalies.detect_anomalies(Lakehouse.scratch(spark), posts, votes)
    return anomalies.with_reversal_counts(
        flagged_days, posts, votes, read_reversals(spark, data_dir)
    )
