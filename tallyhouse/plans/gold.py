"""Gold layer: vote statistics per post and month."""

import logging
from collections.abc import Collection
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, try_add

from tallyhouse.functions.numbers import share_in_thousandths
from tallyhouse.functions.posts import post_type_name
from tallyhouse.functions.times import year_and_month
from tallyhouse.functions.votes import (
    VOTE_COUNTS,
    count_votes,
    is_known_id,
    net_votes,
    sum_vote_counts,
)
from tallyhouse.operators.upsert import without_deleted
from tallyhouse.plans.silver import LOAD_DATE, with_load_date
from tallyhouse.scope import DEFAULT_SCOPE, Scope
from tallyhouse.sources.datasets import LOAD_NO
from tallyhouse.storage.changes import Changes
from tallyhouse.storage.lakehouse import Lakehouse
from tallyhouse.storage.table import Table

log = logging.getLogger(__name__)

KEYS = ["post_id", "year", "month"]
POST_COUNTERS = ("ViewCount", "AnswerCount", "CommentCount", "FavoriteCount")
LINEAGE_COLUMNS = (LOAD_DATE, LOAD_NO)


def filter_countable_votes(
    silver_votes: DataFrame, years: Collection[int] | None = None
) -> DataFrame:
    """Filter Silver votes to those with a known post id and vote type, optionally restricted to ``years``."""
    valid_votes = silver_votes.filter(
        is_known_id("post_id_clean") & is_known_id("vote_type_id_clean")
    )
    return (
        valid_votes
        if years is None
        else valid_votes.filter(col("creation_year").isin(*years))
    )


def monthly_votes(
    silver_votes: DataFrame, years: Collection[int] | None = None
) -> DataFrame:
    """Count up, down and total votes per post and month. Pre-aggregating avoids join skew from viral posts."""
    return (
        filter_countable_votes(silver_votes, years)
        .groupBy(
            col("post_id_clean").alias("post_id"), *year_and_month(col("creation_ts"))
        )
        .agg(*count_votes("vote_type_id_clean"))
    )


def compute_count_deltas(
    changes: Changes, votes: Table, years: Collection[int] | None = None
) -> DataFrame:
    """Compute the deltas to ``monthly_votes`` that result from merging ``changes`` into the Silver ``votes`` table."""
    new_counts = monthly_votes(without_deleted(changes.rows), years)
    if not votes.exists():
        return new_counts
    old_counts = monthly_votes(votes.lookup(changes), years)
    return _sum_counts(
        new_counts, old_counts.withColumns({name: -col(name) for name in VOTE_COUNTS})
    )


def apply_count_deltas(deltas: Changes, counts: Table) -> DataFrame:
    """Add ``deltas`` to the existing ``counts`` and return the affected rows that still have votes."""
    updated_counts = (
        _sum_counts(deltas.rows, counts.lookup(deltas))
        if counts.exists()
        else deltas.rows
    )
    return updated_counts.filter(col("total_votes") > 0)


def _sum_counts(left: DataFrame, right: DataFrame) -> DataFrame:
    return (
        left.unionByName(right.select(left.columns))
        .groupBy(KEYS)
        .agg(*sum_vote_counts())
    )


def _select_post_attributes(silver_posts: DataFrame) -> DataFrame:
    return silver_posts.select(
        col("Id").alias("post_id"),
        post_type_name("PostTypeId").alias("post_type"),
        col("Score").alias("stored_score"),
        *POST_COUNTERS,
    )


def _score() -> Column:
    """Return the post's stored score plus the month's net votes. The score is not cumulative across months."""
    return try_add("stored_score", net_votes()).alias("score")


def enrich_monthly_votes(
    silver_posts: DataFrame, monthly_counts: DataFrame
) -> DataFrame:
    """Build Gold rows by joining ``monthly_votes`` output to post attributes. Posts missing from Silver are dropped."""
    return monthly_counts.join(_select_post_attributes(silver_posts), "post_id").select(
        "post_id",
        "post_type",
        "year",
        "month",
        *POST_COUNTERS,
        *VOTE_COUNTS,
        _score(),
        share_in_thousandths("upvotes", "total_votes").alias("upvote_pct"),
        share_in_thousandths("downvotes", "total_votes").alias("downvote_pct"),
    )


def vote_stats(
    silver_posts: DataFrame,
    silver_votes: DataFrame,
    years: Collection[int] | None = None,
) -> DataFrame:
    """Compute Gold vote statistics, with one row per Silver post and month in which it received votes."""
    return enrich_monthly_votes(silver_posts, monthly_votes(silver_votes, years))


def posts_with_votes(silver_posts: DataFrame, silver_votes: DataFrame) -> DataFrame:
    """Return monthly vote counts for every Silver post. Posts without votes get one row with null year and month."""
    return (
        _select_post_attributes(silver_posts)
        .join(monthly_votes(silver_votes), "post_id", "left")
        .fillna(0, VOTE_COUNTS)
        .select("post_id", "post_type", "year", "month", *VOTE_COUNTS, _score())
    )


def build_vote_stats(lake: Lakehouse, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Compute Gold vote statistics from the current Silver tables."""
    return vote_stats(
        lake.silver_posts.read(), lake.silver_votes.read(scope.gold_years)
    )


def with_lineage(
    rows: DataFrame, load_no: int | None, run_time: datetime | None = None
) -> DataFrame:
    """Add the load date and load number lineage columns. The initial load is numbered 0."""
    return with_load_date(rows, run_time).withColumn(LOAD_NO, lit(load_no or 0))


def refresh(
    lake: Lakehouse,
    scope: Scope = DEFAULT_SCOPE,
    load_no: int | None = None,
    run_time: datetime | None = None,
) -> int:
    """Recompute Gold from all of Silver, upsert the result, and return the number of rows processed.

    No rows are deleted, so a month whose votes have all been reassigned keeps a stale row. See ``find_stale_rows``.
    """
    row_count = lake.vote_stats.merge(
        with_lineage(build_vote_stats(lake, scope), load_no, run_time), load_no
    )
    log.info("gold: %d rows processed", row_count)
    return row_count


def find_stale_rows(lake: Lakehouse, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Return Gold rows that can no longer be derived from Silver, with the ``last_load`` that produced them."""
    return (
        lake.vote_stats.read()
        .join(build_vote_stats(lake, scope), KEYS, "left_anti")
        .select(*KEYS, *VOTE_COUNTS, col(LOAD_NO).alias("last_load"))
    )
