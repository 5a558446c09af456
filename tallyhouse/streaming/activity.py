"""Streaming vote aggregates. Duplicate deliveries are counted once, and late votes are never dropped."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    date_sub,
    desc,
    explode,
    get,
    inline,
    lit,
    sort_array,
    struct,
    window,
)
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.functions.votes import (
    VOTE_COUNTS,
    count_votes,
    is_known_id,
    is_upvote,
    sum_vote_counts,
)
from tallyhouse.operators.ranking import top_per_group
from tallyhouse.operators.sizing import repartition_by_row_count
from tallyhouse.sources.datasets import VOTES
from tallyhouse.storage.lakehouse import Lakehouse
from tallyhouse.storage.layout import Layout
from tallyhouse.storage.table import Table
from tallyhouse.streaming.events import vote_events
from tallyhouse.streaming.runner import foreach_batch_writer


def hourly_table(lake: Lakehouse) -> Table:
    return lake.table("gold", "hourly_votes", Layout(("hour_start",)))


def count_hourly_votes(lake: Lakehouse, raw_votes: DataFrame) -> DataStreamWriter:
    """Maintain vote event counts in one-hour tumbling windows by event time."""
    table = hourly_table(lake)

    def process_batch(batch_df: DataFrame, batch_no: int) -> None:
        counts_df = batch_df.groupBy(window("creation_date", "1 hour")).agg(
            *count_votes()
        )
        with table.staged(
            counts_df.select(col("window.start").alias("hour_start"), *VOTE_COUNTS)
        ) as deltas:
            combined_df = (
                deltas.rows.unionByName(table.lookup(deltas))
                if table.exists()
                else deltas.rows
            )
            table.replace_matches(
                deltas,
                combined_df.groupBy("hour_start").agg(*sum_vote_counts()),
                batch_no,
            )

    return foreach_batch_writer(
        vote_events(raw_votes), lake, "hourly_votes", [table], process_batch
    )


def trending_table(lake: Lakehouse) -> Table:
    return lake.table("gold", "trending_posts", Layout(("window_start", "place")))


def list_trending_posts(
    lake: Lakehouse, raw_votes: DataFrame, count: int = 5, window_days: int = 7
) -> DataStreamWriter:
    """Maintain the top ``count`` posts by upvotes in sliding windows of ``window_days`` that start each midnight.

    Sliding windows in the state store would hold every count ``window_days`` times. Instead, each batch appends its
    counts per post and day to a table and aggregates windows for its own posts only. Counts never decrease, so a
    window's new ranking can be derived from its previous ranking and the posts updated by the batch.
    """
    table = trending_table(lake)
    daily = lake.table(
        "silver", "daily_upvotes", lake.by_post("post_id", "day", "batch_no")
    )

    def rank_top_posts(df: DataFrame) -> DataFrame:
        top_df = top_per_group(
            df, ["window_start"], [desc("upvotes"), "post_id"], count
        )
        return top_df.select("window_start", "place", "post_id", "upvotes")

    def process_batch(batch_df: DataFrame, batch_no: int) -> None:
        day = col("creation_date").cast("date").alias("day")
        batch_col = lit(batch_no).alias("batch_no")
        with daily.staged(
            batch_df.groupBy("post_id", day).agg(
                batch_col, F.count("*").alias("upvotes")
            )
        ) as deltas:
            daily.append(deltas.rows, batch_no)
            history = daily.lookup(deltas.narrowed_to(deltas.rows.select("post_id")))
            # Partition by post so that its windows are aggregated and ranked in one task, without another shuffle.
            history = repartition_by_row_count(
                history,
                daily.read_blocks(deltas.blocks).count() * window_days,
                "post_id",
            )
            with table.staged(
                rank_top_posts(_raised_windows(history, batch_no, window_days))
            ) as updates:
                windows = updates.narrowed_to(updates.rows.select("window_start"))
                candidates_df = (
                    updates.rows.unionByName(table.lookup(windows))
                    if table.exists()
                    else updates.rows
                )
                latest_df = candidates_df.groupBy("window_start", "post_id").agg(
                    F.max("upvotes").alias("upvotes")
                )
                table.replace_matches(windows, rank_top_posts(latest_df), batch_no)

    upvotes = vote_events(raw_votes.filter(is_upvote() & is_known_id("post_id")))
    return foreach_batch_writer(
        upvotes, lake, "trending_posts", [table, daily], process_batch
    )


def _raised_windows(
    daily_upvotes: DataFrame, batch_no: int, window_days: int
) -> DataFrame:
    """Return each post's total ``upvotes`` for the windows in which this batch increased them."""
    return (
        daily_upvotes.withColumn("lag", explode(lit(list(range(window_days)))))
        .groupBy(date_sub("day", "lag").alias("first_day"), "post_id")
        .agg(F.sum("upvotes").alias("upvotes"), F.max("batch_no").alias("batch_no"))
        .filter(col("batch_no") == batch_no)
        .select(
            col("first_day").cast("timestamp_ntz").alias("window_start"),
            "post_id",
            "upvotes",
        )
    )


def milestone_table(lake: Lakehouse) -> Table:
    return lake.table("gold", "post_milestones", lake.by_post("post_id"))


def track_milestones(
    lake: Lakehouse, raw_votes: DataFrame, milestones: Sequence[int] = (10, 25, 100)
) -> DataStreamWriter:
    """Track when each post reached each upvote count in ``milestones``. A late vote can move these times earlier.

    Each vote uses the earliest timestamp among its versions, so one that drops out of a post's earliest votes can only
    return through a new, earlier row. The table therefore stores at most ``max(milestones)`` votes per post.
    """
    table = milestone_table(lake)
    earliest_votes = sort_array(collect_list(struct("creation_date", "id")))
    times = col("earliest_votes.creation_date")
    entries = [
        struct(lit(n).alias("milestone"), get(times, n - 1).alias("reached_at"))
        for n in milestones
    ]
    reached = F.filter(array(*entries), lambda entry: entry["reached_at"].isNotNull())

    def process_batch(batch_df: DataFrame, batch_no: int) -> None:
        with table.staged(batch_df.select("post_id").distinct()) as post_ids:
            if table.exists():
                batch_df = batch_df.unionByName(
                    table.lookup(post_ids).select("post_id", inline("earliest_votes"))
                )
            votes = batch_df.groupBy("post_id", "id").agg(
                F.min("creation_date").alias("creation_date")
            )
            earliest_df = top_per_group(
                votes, ["post_id"], ["creation_date", "id"], max(milestones)
            )
            posts = earliest_df.groupBy("post_id").agg(
                earliest_votes.alias("earliest_votes")
            )
            table.replace_matches(
                post_ids, posts.withColumn("milestones", reached), batch_no
            )

    upvotes = raw_votes.filter(VOTES.is_usable() & is_upvote() & is_known_id("post_id"))
    return foreach_batch_writer(
        upvotes.select("post_id", "id", "creation_date"),
        lake,
        "post_milestones",
        [table],
        process_batch,
    )


def read_milestones(lake: Lakehouse) -> DataFrame:
    """Return one row per post and milestone reached."""
    return milestone_table(lake).read().select("post_id", inline("milestones"))
