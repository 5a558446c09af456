"""Incremental refresh that keeps Gold consistent with Silver by recomputing only the posts affected by a load.

Silver votes are clustered by vote id, so looking up a post's votes would require a full scan. Monthly counts are
therefore materialized by post, including for posts that have not arrived yet. Each load adds its votes to the counts
and subtracts the votes it replaces. No other votes are recounted, regardless of the size of the load.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyhouse.plans import gold, silver
from tallyhouse.scope import DEFAULT_SCOPE, Scope
from tallyhouse.session import run_concurrently
from tallyhouse.sources.datasets import LOAD_NO
from tallyhouse.sources.deliveries import Load
from tallyhouse.storage.changes import measure
from tallyhouse.storage.files import Location
from tallyhouse.storage.lakehouse import Lakehouse
from tallyhouse.storage.outputs import read_output, write_output
from tallyhouse.storage.table import Table

COUNTS_SCHEMA = "post_id bigint, year int, month int, upvotes bigint, downvotes bigint, total_votes bigint"


def counts_table(lake: Lakehouse) -> Table:
    """Return the table that materializes ``gold.monthly_votes``. Its load numbers are Silver votes table versions."""
    table = lake.table("gold", "monthly_vote_counts", lake.vote_stats.layout)
    return table.fed_by("silver_votes_version")


def start(lake: Lakehouse, first_load: Load, scope: Scope = DEFAULT_SCOPE) -> None:
    """Create Silver, the counts table and Gold from the initial load."""
    silver.merge_load(lake, first_load, scope)
    _rebuild_counts_if_stale(lake)
    _refresh_all_posts(lake, scope, first_load.number)


def apply_pending_loads(
    lake: Lakehouse, loads: Iterable[Load], scope: Scope = DEFAULT_SCOPE
) -> None:
    """Apply the numbered ``loads`` that have not been committed to Gold yet."""
    pending = (load for load in loads if not lake.vote_stats.has_load(load.number))
    with silver.staged_loads(lake, pending, scope) as staged:
        for load in staged:
            apply_load(lake, load, scope)


def apply_load(
    lake: Lakehouse, load: silver.StagedLoad, scope: Scope = DEFAULT_SCOPE
) -> None:
    """Merge a numbered load into the existing Silver tables, then update, insert and delete the affected Gold rows.

    Count deltas are persisted before the Silver commit, because the merge overwrites the previous post ids of
    reassigned votes. This makes it safe to retry a run interrupted at any point. A one-time full recount is needed
    only if another job has written to Silver votes in the meantime.
    """
    if load.number is None:
        raise ValueError("an incremental refresh needs a numbered load")
    if lake.vote_stats.has_load(load.number):
        return
    votes = lake.silver_votes
    counts = counts_table(lake)

    def get_deltas_path(version: int) -> Location:
        return (
            lake.gold
            / "vote_count_differences"
            / f"{LOAD_NO}={load.number}"
            / f"version={version}"
        )

    def write_deltas() -> None:
        if not votes.has_load(load.number):
            write_output(
                gold.compute_count_deltas(load.votes, votes),
                get_deltas_path(_rebuild_counts_if_stale(lake) + 1),
            )

    drafts, _ = run_concurrently(
        lake.spark, [lambda: silver.stage_merges(lake, load), write_deltas]
    )
    for draft in drafts.values():
        draft.publish()

    version = votes.require_snapshot().version
    if not get_deltas_path(version).exists():
        # An interrupted full run already merged this load into Silver, so any post may be affected.
        _rebuild_counts_if_stale(lake)
        _refresh_all_posts(lake, scope, load.number)
        return
    deltas = measure(
        read_output(get_deltas_path(version), COUNTS_SCHEMA), counts.layout
    )
    counts.replace_matches(deltas, gold.apply_count_deltas(deltas, counts), version)
    refresh_posts(
        lake,
        deltas.rows.select("post_id").union(load.posts.rows.select("Id")),
        scope,
        load.number,
    )


def refresh_posts(
    lake: Lakehouse, post_ids: DataFrame, scope: Scope, load_no: int | None = None
) -> None:
    """Rebuild all Gold rows for ``post_ids`` from the counts table. Posts without counts are removed from Gold."""
    affected_keys = measure(post_ids, lake.vote_stats.layout)
    posts = lake.silver_posts.lookup(affected_keys.narrowed_to(post_ids.toDF("Id")))
    counts = counts_table(lake).lookup(affected_keys)
    in_scope = (
        counts
        if scope.gold_years is None
        else counts.filter(col("year").isin(*scope.gold_years))
    )
    lake.vote_stats.replace_matches(
        affected_keys,
        gold.with_lineage(gold.enrich_monthly_votes(posts, in_scope), load_no),
        load_no,
    )


def _refresh_all_posts(lake: Lakehouse, scope: Scope, load_no: int | None) -> None:
    refresh_posts(
        lake,
        lake.silver_posts.read().select(col("Id").alias("post_id")),
        scope,
        load_no,
    )


def _rebuild_counts_if_stale(lake: Lakehouse) -> int:
    """Rebuild the counts table if it is behind the current Silver votes version, and return that version."""
    counts = counts_table(lake)
    version = lake.silver_votes.require_snapshot().version
    if not counts.has_load(version):
        counts.replace(gold.monthly_votes(lake.silver_votes.read()), version)
    return version
