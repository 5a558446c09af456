"""Posts and votes deduplicated to their latest version across all files and months, for analyses and models."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.functions.votes import VOTE_COUNTS, count_votes, net_votes
from tallyhouse.operators.skew import prefilter
from tallyhouse.operators.versions import (
    latest_version,
    latest_version_excluding_column,
)
from tallyhouse.sources.datasets import POSTS, VOTES
from tallyhouse.sources.deliveries import read_posts, read_votes

_COLUMNS_BEFORE_BODY = POSTS.columns[: POSTS.columns.index("body")]


def current_posts(raw_posts: DataFrame, *columns: str, **derived: Column) -> DataFrame:
    """Return ``id``, the raw ``columns`` and any ``derived`` columns for the latest version of each valid post.

    The body accounts for most of a post's size and is shuffled only when requested. Jobs that just need a metric
    computed from the body should pass it as a derived column.
    """
    versions = (
        raw_posts.filter(POSTS.is_usable()).select(POSTS.columns).withColumns(derived)
    )
    output_columns = [*columns, *derived]
    if "body" not in output_columns and any(
        name not in _COLUMNS_BEFORE_BODY for name in output_columns
    ):
        return latest_version_excluding_column(
            versions, "id", POSTS.version_time(), output_columns, bulky="body"
        )
    return latest_version(versions, "id", POSTS.version_time(), output_columns)


def current_votes(raw_votes: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the latest version of each vote that has a creation date.

    The result contains ``id``, ``post_id``, ``vote_type_id``, ``creation_date`` and any raw ``extra_columns``.
    """
    versions = raw_votes.filter(VOTES.is_usable()).select(VOTES.columns)
    columns = ("post_id", "vote_type_id", "creation_date", *extra_columns)
    return latest_version(versions, "id", VOTES.version_time(), columns)


def current_votes_of_types(
    raw_votes: DataFrame, vote_types: Sequence[int], *extra_columns: str
) -> DataFrame:
    """Return ``current_votes`` for rare ``vote_types``, prefiltering to ids that have such a type in any version."""
    matches_type = col("vote_type_id").isin(*vote_types)
    candidate_ids = raw_votes.filter(matches_type).select("id")
    return current_votes(
        prefilter(raw_votes, candidate_ids, candidate_ids.count()), *extra_columns
    ).filter(matches_type)


def with_vote_totals(posts: DataFrame, votes: DataFrame) -> DataFrame:
    """Add ``upvotes``, ``downvotes``, ``total_votes`` and ``net`` (up minus down) to each post, defaulting to 0."""
    totals = (
        votes.groupBy("post_id").agg(*count_votes()).withColumnRenamed("post_id", "id")
    )
    return (
        posts.join(totals, "id", "left")
        .fillna(0, VOTE_COUNTS)
        .withColumn("net", net_votes())
    )


def read_current_posts(
    spark: SparkSession, data_dir: str, *columns: str, **derived: Column
) -> DataFrame:
    return current_posts(read_posts(spark, data_dir), *columns, **derived)


def read_current_votes(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    return current_votes(read_votes(spark, data_dir), *extra_columns)
