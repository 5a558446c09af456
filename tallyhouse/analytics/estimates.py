"""Approximate aggregations that use bounded-size sketches to avoid full-table shuffles."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_list,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    map_from_arrays,
    percentile_approx,
    struct,
    substring,
    year,
)

from tallyhouse.functions.posts import is_answer, is_question
from tallyhouse.functions.votes import is_known_id

# 2^14 registers: at most 8 kB per sketch, for a standard error below 1%.
SKETCH_LOG_SIZE = 14

# The relative rank error of an approximate percentile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000

# Cap the number of frequent-item summaries because a single task merges them.
MAX_FREQUENCY_SUMMARIES = 4_096


def daily_post_sketches(raw_votes: DataFrame) -> DataFrame:
    """Return the vote row count and a HyperLogLog sketch of post ids for each ``vote_day``."""
    return (
        raw_votes.filter(is_known_id("post_id") & isnotnull("creation_date"))
        .groupBy(col("creation_date").cast("date").alias("vote_day"))
        .agg(
            count("*").alias("row_count"),
            hll_sketch_agg("post_id", SKETCH_LOG_SIZE).alias("post_sketch"),
        )
    )


def estimate_voted_posts_by_period(daily_sketches: DataFrame) -> DataFrame:
    """Roll up ``daily_post_sketches`` into row counts and estimated distinct posts per day, month, year and overall."""
    day = col("vote_day").cast("string")
    labels = {
        "day": day,
        "month": substring(day, 1, 7),
        "year": substring(day, 1, 4),
        "all": lit("all"),
    }
    periods = [
        struct(lit(grain).alias("grain"), label.alias("period_label"))
        for grain, label in labels.items()
    ]
    estimate = hll_sketch_estimate(hll_union_agg("post_sketch"))
    return (
        daily_sketches.select(inline(array(*periods)), "row_count", "post_sketch")
        .groupBy("grain", "period_label")
        .agg(F.sum("row_count").alias("row_count"), estimate.alias("distinct_posts"))
    )


def estimate_post_quantiles(
    posts: DataFrame, measures: Sequence[str], percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate yearly percentiles of the ``measures`` columns for questions and answers with a creation date."""
    estimates = percentile_approx(
        "value", [percent / 100 for percent in percentiles], QUANTILE_ACCURACY
    )
    group_cols = ["post_type_id", "year", "measure"]
    return (
        posts.filter((is_question() | is_answer()) & isnotnull("creation_date"))
        .withColumn("year", year("creation_date"))
        .unpivot(["post_type_id", "year"], list(measures), "measure", "value")
        .filter(isnotnull("value"))
        .groupBy(*group_cols)
        .agg(
            count("*").alias("value_count"),
            map_from_arrays(lit(list(percentiles)), estimates).alias("found"),
        )
        .select(
            *group_cols, explode("found").alias("percentile", "estimate"), "value_count"
        )
        .select(*group_cols, "percentile", "value_count", "estimate")
    )


def find_hot_posts(raw_votes: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find heavy hitters: posts that account for at least ``min_share`` of the vote rows with a known post id.

    A Misra-Gries pass yields at most ``2 / min_share`` candidates with no false negatives. A second pass counts
    only those candidates, which avoids shuffling a row for every post.
    """
    post_ids = raw_votes.filter(is_known_id("post_id")).select("post_id")
    frequent_items = post_ids.coalesce(MAX_FREQUENCY_SUMMARIES).freqItems(
        ["post_id"], min_share / 2
    )
    candidates = frequent_items.select(
        explode(frequent_items.columns[0]).alias("candidate")
    )
    counts = (
        post_ids.join(broadcast(candidates), expr("post_id = candidate"), "left")
        .groupBy("candidate")
        .count()
    )
    count_struct = struct(
        col("candidate").alias("post_id"), col("count").alias("estimated_rows")
    )
    return (
        counts.agg(
            collect_list(count_struct).alias("tallies"),
            F.sum("count").alias("total_rows"),
        )
        .select(inline("tallies"), "total_rows")
        .filter(
            isnotnull("post_id")
            & (col("estimated_rows") / col("total_rows") >= min_share)
        )
    )
