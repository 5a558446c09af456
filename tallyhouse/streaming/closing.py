"""Finalize daily vote counts: each day's counts are published once and never updated.

Spark's watermark could finalize days, but it silently drops late rows, and one bad timestamp can advance it. Here
the watermark follows the delivery date rather than event time, and late votes are quarantined. A vote is late if
its own delivery date exceeds the allowed lateness, or if an earlier batch has finalized its day. Unless files land in
delivery order, the stream must therefore read all available files in one batch, with no batch size limit.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    greatest,
    lit,
    make_date,
    unix_date,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.functions.votes import count_votes, sum_vote_counts
from tallyhouse.operators.sets import union_all
from tallyhouse.sources.datasets import SOURCE_YEAR, VOTES
from tallyhouse.storage.changes import measure
from tallyhouse.storage.lakehouse import Lakehouse
from tallyhouse.storage.layout import Layout
from tallyhouse.storage.outputs import read_output, write_partitions
from tallyhouse.storage.table import Table
from tallyhouse.streaming.events import (
    EVENT_COLUMNS,
    day_layout,
    day_number,
    read_seen_events,
)
from tallyhouse.streaming.runner import foreach_batch_writer

FINAL_DAYS = "final_vote_days"
LATE_VOTES = "late_votes"

_NO_DAY_CLOSED = -(2**31)


def start_of_file_year() -> Column:
    """Return January 1 of the source year as the delivery date, so days stay open until a later year's file arrives."""
    return make_date(SOURCE_YEAR, lit(1), lit(1))


def _seen_votes_table(lake: Lakehouse) -> Table:
    return lake.table(
        "silver", "day_votes", day_layout("id", "vote_type_id", "creation_date")
    )


def _watermark_table(lake: Lakehouse) -> Table:
    return lake.table("silver", "first_open_day", Layout(("day_no",)))


def _read_first_open_day(lake: Lakehouse) -> int:
    return (
        _watermark_table(lake).read().first().day_no
        if _watermark_table(lake).exists()
        else _NO_DAY_CLOSED
    )


def _count_daily_votes(votes: DataFrame) -> DataFrame:
    return (
        votes.filter("NOT is_late")
        .groupBy(date_from_unix_date("day_no").alias("vote_day"))
        .agg(*count_votes())
    )


def _find_new_votes(
    batch_df: DataFrame, batch_no: int, seen: Table, first_open_day: int
) -> DataFrame:
    """Return the distinct events not seen in earlier batches, with ``is_late`` based on their earliest delivery."""
    is_late = col("day_no") < greatest(F.min("first_open_day"), lit(first_open_day))
    events = batch_df.groupBy("day_no", *EVENT_COLUMNS).agg(
        is_late.alias("is_late"), lit(batch_no).alias("batch_no")
    )
    seen_df = read_seen_events(
        seen, batch_df.select("day_no", *EVENT_COLUMNS), batch_no, by="id"
    )
    return events.join(
        seen_df,
        [events[name].eqNullSafe(seen_df[name]) for name in EVENT_COLUMNS],
        "left_anti",
    )


def close_vote_days(
    lake: Lakehouse,
    raw_votes: DataFrame,
    allowance_days: int = 7,
    delivered_at: str | None = None,
) -> DataStreamWriter:
    """Finalize a day's counts once a delivery arrives more than ``allowance_days`` later, and quarantine late votes.

    ``delivered_at`` names the delivery timestamp column; if omitted, ``start_of_file_year`` is used. Duplicates
    of votes that were already counted or quarantined are ignored.
    """
    seen = _seen_votes_table(lake)
    watermark_table = _watermark_table(lake)

    def process_batch(batch_df: DataFrame, batch_no: int) -> None:
        if watermark_table.has_load(batch_no):
            return
        old_watermark = _read_first_open_day(lake)
        with seen.staged(
            _find_new_votes(batch_df, batch_no, seen, old_watermark)
        ) as new_votes:
            late_df = new_votes.rows.filter("is_late").select(
                *EVENT_COLUMNS, "batch_no"
            )
            write_partitions(late_df, lake.quarantine / LATE_VOTES, "batch_no")
            seen.append(new_votes.rows, batch_no)

        new_watermark = batch_df.agg(
            greatest(F.max("first_open_day"), lit(old_watermark))
        ).first()[0]
        if new_watermark > old_watermark:
            days_to_close = lake.spark.range(old_watermark, new_watermark).toDF(
                "day_no"
            )
            votes = (
                seen.read()
                if old_watermark == _NO_DAY_CLOSED
                else seen.lookup(measure(days_to_close, seen.layout))
            )
            final_df = _count_daily_votes(votes.filter(col("day_no") < new_watermark))
            write_partitions(
                final_df.withColumn("batch_no", lit(batch_no)),
                lake.gold / FINAL_DAYS,
                "batch_no",
            )
        watermark_table.replace(
            lake.spark.range(1).select(lit(new_watermark).alias("day_no")), batch_no
        )

    delivery_day = day_number(
        start_of_file_year() if delivered_at is None else col(delivered_at)
    )
    votes = raw_votes.filter(VOTES.is_usable()).select(
        day_number(col("creation_date")).alias("day_no"),
        *EVENT_COLUMNS,
        (delivery_day - allowance_days).alias("first_open_day"),
    )
    return foreach_batch_writer(
        votes, lake, "close_vote_days", [seen, watermark_table], process_batch
    )


def daily_vote_report(lake: Lakehouse) -> DataFrame:
    """Return the ``status`` (final or open), vote counts and number of ``late_votes`` for each day with votes."""
    is_open = unix_date("vote_day") >= _read_first_open_day(lake)
    final_df = read_output(
        lake.gold / FINAL_DAYS,
        "vote_day date, upvotes bigint, downvotes bigint, total_votes bigint",
    )
    late_df = read_output(lake.quarantine / LATE_VOTES, "creation_date timestamp_ntz")
    late_counts_df = late_df.select(
        col("creation_date").cast("date").alias("vote_day"), lit(1).alias(LATE_VOTES)
    )
    status = when(is_open, "open").otherwise("final")
    return (
        union_all(
            [
                final_df,
                _count_daily_votes(_seen_votes_table(lake).read()).filter(is_open),
                late_counts_df,
            ]
        )
        .groupBy("vote_day")
        .agg(
            status.alias("status"),
            *sum_vote_counts(),
            F.sum(LATE_VOTES).alias(LATE_VOTES),
        )
        .fillna(0)
    )
