"""Dashboard reports built from Gold vote statistics and Silver votes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    desc,
    lag,
    month,
    try_divide,
)

from tallyhouse.functions.votes import net_votes, sum_vote_counts
from tallyhouse.operators.ranking import top_per_group


def get_top_posts(vote_stats: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` posts by net votes for each month and post type."""
    group_cols = ["year", "month", "post_type"]
    order_by = [desc("net_votes"), desc("total_votes"), "post_id"]
    top_posts = top_per_group(
        vote_stats.withColumn("net_votes", net_votes()), group_cols, order_by, top_n
    )
    return top_posts.select(
        *group_cols, "place", "post_id", "net_votes", "total_votes", "ViewCount"
    )


def compute_running_votes(vote_stats: DataFrame) -> DataFrame:
    """Compute each post's cumulative net votes, change from its previous month with votes, and monthly vote share."""
    # Each post has one row per month, so window partitions stay small regardless of vote volume.
    post_window = Window.partitionBy("post_id")
    ordered_window = post_window.orderBy("year", "month")
    return vote_stats.select(
        "post_id",
        "year",
        "month",
        net_votes().alias("net_votes"),
        F.sum(net_votes()).over(ordered_window).alias("running_net"),
        (net_votes() - lag(net_votes()).over(ordered_window)).alias("net_change"),
        (col("total_votes") / F.sum("total_votes").over(post_window)).alias(
            "vote_share"
        ),
    )


def rollup_vote_stats(vote_stats: DataFrame) -> DataFrame:
    """Compute monthly, yearly and all-time totals, per post type and overall. Rolled-up dimensions are "All" or 0."""
    period_groupings = (["year", "month"], ["year"], [])
    grouping_sets = [
        [*type_cols, *period_cols]
        for type_cols in (["post_type"], [])
        for period_cols in period_groupings
    ]
    return (
        vote_stats.groupingSets(grouping_sets, "post_type", "year", "month")
        .agg(count_distinct("post_id").alias("posts"), *sum_vote_counts())
        .fillna({"post_type": "All", "year": 0, "month": 0})
        .withColumn("upvote_share", col("upvotes") / col("total_votes"))
    )


def compare_year_over_year(
    silver_votes: DataFrame, base_year: int, target_year: int
) -> DataFrame:
    """Compare two years' vote counts by month and vote type. ``growth`` is null when the base count is zero."""
    base_count = col(f"votes_{base_year}")
    target_count = col(f"votes_{target_year}")
    return (
        silver_votes.filter(col("creation_year").isin(base_year, target_year))
        .groupBy(
            month("creation_ts").alias("month"),
            col("vote_type_id_clean").alias("vote_type_id"),
        )
        .agg(
            *(
                count_if(col("creation_year") == year).alias(f"votes_{year}")
                for year in (base_year, target_year)
            )
        )
        .withColumn("growth", try_divide(target_count - base_count, base_count))
    )
