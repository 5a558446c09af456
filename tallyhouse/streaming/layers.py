"""Incrementally update the Bronze, Silver and Gold layers from streams. Results are independent of arrival order."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.operators.upsert import DELETED
from tallyhouse.operators.versions import latest_version
from tallyhouse.plans import gold, silver
from tallyhouse.scope import DEFAULT_SCOPE, Scope
from tallyhouse.session import run_concurrently
from tallyhouse.sources.datasets import POSTS, SOURCE_YEAR, VOTES, Dataset
from tallyhouse.storage.changes import Changes, measure
from tallyhouse.storage.lakehouse import Lakehouse
from tallyhouse.storage.table import Table
from tallyhouse.streaming.runner import (
    job_writer,
    checkpoint_mismatch_message,
    foreach_batch_writer,
    aggregate_update_writer,
)

SILVER_STREAM_JOB = "silver_votes_stream"
GOLD_STREAM_JOB = "gold_stream"

# PostTypeId cannot hold codes beyond 32 bits, so the raw code is also stored for use as a tiebreaker.
DELIVERED_TYPE = "delivered_post_type_id"


def ingest_bronze(
    lake: Lakehouse, raw_df: DataFrame, dataset: Dataset
) -> DataStreamWriter:
    """Append each raw row to Bronze exactly once, partitioned by source year."""
    job_name = f"bronze_{dataset.name}"
    folder = lake.bronze / dataset.name
    if (folder / "_spark_metadata").exists() and not (
        lake.stream_progress / job_name
    ).exists():
        raise RuntimeError(checkpoint_mismatch_message(lake, job_name, folder.path))
    return (
        job_writer(raw_df, lake, job_name)
        .format("parquet")
        .partitionBy(SOURCE_YEAR)
        .option("path", folder.path)
    )


def _silver_changes(raw_votes: DataFrame, scope: Scope) -> DataFrame:
    """Return a Silver row or tombstone for each updated id. Bounties are not imputed, as no median is known yet."""
    versions = silver.latest_per_file(
        silver.nullify_outside_months(raw_votes, VOTES, scope), VOTES, scope
    )
    resolved_df = silver.unpack_version(
        versions, silver.surviving_version(VOTES, scope)
    )
    return silver.with_load_date(
        resolved_df.select(*silver.vote_columns(), isnull(SOURCE_YEAR).alias(DELETED))
    )


def maintain_silver_votes(
    lake: Lakehouse, raw_votes: DataFrame, scope: Scope = DEFAULT_SCOPE
) -> DataStreamWriter:
    """Keep Silver votes consistent with the batch job's output for all rows so far, except for bounty imputation.

    The state holds each id's latest version per yearly file, including those that Silver filters out. A correction can
    therefore delete a row or restore another year's version, and a late-arriving older version has no effect.
    """
    table = lake.silver_votes.fed_by(SILVER_STREAM_JOB)
    return aggregate_update_writer(
        _silver_changes(raw_votes, scope), lake, table.feed, table, table.merge
    )


def maintain_gold(
    lake: Lakehouse, raw_votes: DataFrame, scope: Scope = DEFAULT_SCOPE
) -> DataStreamWriter:
    """Update Silver votes as ``maintain_silver_votes`` does, and keep Gold in sync for the stored Silver posts.

    Each batch adds its votes to the stored counts and retracts the Silver rows they replace. Gold is committed
    first, while those rows are still readable; if the batch is retried, Gold skips it based on its batch number.
    """
    votes = lake.silver_votes.fed_by(GOLD_STREAM_JOB)
    stats = lake.vote_stats.fed_by(GOLD_STREAM_JOB)

    def update_gold(changes: Changes, batch_no: int) -> None:
        if not stats.has_load(batch_no):
            with stats.staged(
                gold.compute_count_deltas(changes, votes, scope.gold_years)
            ) as deltas:
                posts = lake.silver_posts.lookup(
                    deltas.narrowed_to(deltas.rows.selectExpr("post_id AS Id"))
                )
                updated_df = gold.enrich_monthly_votes(
                    posts, gold.apply_count_deltas(deltas, stats)
                )
                stats.replace_matches(
                    deltas, gold.with_lineage(updated_df, batch_no), batch_no
                )

    def process_batch(changes: Changes, batch_no: int) -> None:
        if votes.fed_by(SILVER_STREAM_JOB).has_load(0):
            raise RuntimeError(
                f"{votes.name} is kept by another stream, so the votes to take back are unknown"
            )
        jobs = [
            partial(job, changes, batch_no) for job in (votes.draft_merge, update_gold)
        ]
        pending_commit, _ = run_concurrently(lake.spark, jobs)
        pending_commit.publish()

    return aggregate_update_writer(
        _silver_changes(raw_votes, scope), lake, stats.feed, votes, process_batch, stats
    )


def current_posts_table(lake: Lakehouse) -> Table:
    return lake.table("silver", "current_posts", lake.by_post("Id"))


def maintain_current_posts(lake: Lakehouse, raw_posts: DataFrame) -> DataStreamWriter:
    """Maintain a table of each post's latest version across all files and months, with the Silver columns.

    Posts are too large to duplicate in the state store, so each batch is compared with the stored rows instead.
    """
    table = current_posts_table(lake)

    def process_batch(batch_df: DataFrame, batch_no: int) -> None:
        post_ids = measure(
            batch_df.select(col("id").alias("Id")).distinct(), table.layout
        )
        versions = (
            batch_df.unionByName(_to_raw_schema(table.lookup(post_ids)))
            if table.exists()
            else batch_df
        )
        latest_df = latest_version(
            versions, "id", POSTS.version_time(), POSTS.columns[1:]
        )
        typed_df = latest_df.select(
            *silver.post_columns(POSTS.columns),
            col("post_type_id").alias(DELIVERED_TYPE),
        )
        table.replace_matches(post_ids, silver.with_load_date(typed_df), batch_no)

    valid_df = raw_posts.filter(POSTS.is_usable()).select(POSTS.columns)
    return foreach_batch_writer(valid_df, lake, "current_posts", [table], process_batch)


def _to_raw_schema(silver_df: DataFrame) -> DataFrame:
    raw_to_silver = {raw: name for raw, (name, _) in silver.POST_COLUMNS.items()} | {
        "post_type_id": DELIVERED_TYPE
    }
    return silver_df.select(
        *(col(raw_to_silver[raw]).cast(dtype).alias(raw) for raw, dtype in POSTS.fields)
    )
