"""Deduplicate input streams into distinct events."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, unix_date

from tallyhouse.sources.datasets import VOTES
from tallyhouse.storage.changes import measure
from tallyhouse.storage.layout import Layout
from tallyhouse.storage.outputs import empty_dataframe
from tallyhouse.storage.table import Table

EVENT_COLUMNS = ["id", "post_id", "vote_type_id", "creation_date"]
DAYS_PER_BLOCK = 32


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the batch in which it first arrives. Requires update output mode.

    On a stream, ``dropDuplicates`` shuffles every duplicate of a row to the same task. An aggregation combines them
    map-side instead. A row is new if it has been seen at only one batch timestamp.
    """
    timestamped_df = stream_df.withColumn("_batch_time", current_timestamp())
    is_new = F.min("_batch_time") == F.max("_batch_time")
    return (
        timestamped_df.groupBy(*stream_df.columns)
        .agg(is_new.alias("_new"))
        .filter("_new")
        .drop("_new")
    )


def vote_events(raw_votes: DataFrame) -> DataFrame:
    """Return the distinct vote events of a stream. Different versions of the same id are separate events."""
    return deduplicate_stream(raw_votes.filter(VOTES.is_usable()).select(EVENT_COLUMNS))


def day_number(timestamp: Column) -> Column:
    return unix_date(timestamp.cast("date"))


def day_layout(*extra_keys: str) -> Layout:
    """Return the layout for a table of seen events, each with its ``day_no`` and the ``batch_no`` it arrived in."""
    return Layout(("day_no", "post_id", *extra_keys), DAYS_PER_BLOCK, salted=True)


def read_seen_events(
    seen: Table, batch_df: DataFrame, batch_no: int, by: str
) -> DataFrame:
    """Return events from earlier batches that match ``batch_df`` on day and the ``by`` key, with the batch's columns.

    Only the blocks for those days are read, which avoids scanning the stream's full history.
    """
    if not seen.exists():
        return empty_dataframe(batch_df.sparkSession, batch_df.schema)
    keys_df = batch_df.select("day_no", by)
    seen_df = seen.lookup(measure(keys_df, seen.layout).narrowed_to(keys_df.distinct()))
    return seen_df.filter(col("batch_no") < batch_no).select(batch_df.columns)


def prefilter_seen_events(seen: Table, batch_df: DataFrame, batch_no: int) -> DataFrame:
    """Return a superset of the earlier batches' events matching ``batch_df`` on day and post, with the batch's columns.

    Stored rows are never shuffled: if the batch is too large to broadcast, all events in its days' blocks are returned.
    """
    if not seen.exists():
        return empty_dataframe(seen.location.spark, batch_df.schema)
    keys = measure(batch_df.select("day_no", "post_id"), seen.layout)
    seen_df = (
        seen.lookup(keys.narrowed_to(keys.rows.distinct()))
        if keys.are_few
        else seen.read_blocks(keys.blocks)
    )
    return seen_df.filter(col("batch_no") < batch_no).select(batch_df.columns)
