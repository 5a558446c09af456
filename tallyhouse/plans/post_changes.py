"""Change-tracking jobs for Silver posts: a stale-update guard, a change feed and an SCD Type 2 history.

Each job takes one load from ``silver.staged_loads``. Outputs that depend on the existing table state are written
before that state changes, so an interrupted job is safe to retry.
"""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat_ws,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from tallyhouse.plans.silver import LOAD_DATE, StagedLoad, clean_posts
from tallyhouse.scope import DEFAULT_SCOPE, Scope
from tallyhouse.session import run_concurrently
from tallyhouse.sources.datasets import LOAD_NO
from tallyhouse.sources.deliveries import Load
from tallyhouse.storage.changes import Changes
from tallyhouse.storage.files import Location
from tallyhouse.storage.lakehouse import Lakehouse
from tallyhouse.storage.outputs import read_output, write_partitions
from tallyhouse.storage.table import Table

TRACKED_COLUMNS = ("Title", "Tags", "AcceptedAnswerId_clean", "ClosedDate")

CHANGE_SUMMARY_SCHEMA = (
    "load_no int, post_id bigint, change_type string, changed_columns string, "
    "old_score bigint, new_score bigint, went_back boolean"
)


def merge_if_newer(lake: Lakehouse, load: StagedLoad) -> None:
    """Upsert posts whose ``LastActivityDate`` is at least as recent as the existing row's, and quarantine the rest."""
    existing = lake.silver_posts.lookup(load.posts).select(
        "Id", col("LastActivityDate").alias("stored_activity")
    )
    joined = load.posts.rows.join(existing, "Id", "left")
    is_stale = coalesce(
        col("LastActivityDate") < col("stored_activity"), isnotnull("stored_activity")
    )
    accepted = load.posts.narrowed_to(joined.filter(~is_stale).drop("stored_activity"))
    _merge_and_record(
        lake,
        accepted,
        load.number,
        joined.filter(is_stale),
        lake.quarantine / "stale_posts",
    )


def detect_changes(posts: DataFrame, existing: DataFrame) -> DataFrame:
    """Return a change record, with the full ``new_row``, for each post that is new or differs from ``existing``."""
    new, old = col("new_row"), col("old_row")
    joined = posts.select("Id", struct(*posts.columns).alias("new_row")).join(
        existing.select("Id", struct(*posts.columns).alias("old_row")), "Id", "left"
    )
    changed_columns = concat_ws(
        ",", *(when(~new[name].eqNullSafe(old[name]), name) for name in posts.columns)
    )
    return joined.filter(~new.eqNullSafe(old)).select(
        col("Id").alias("post_id"),
        when(old.isNull(), "insert").otherwise("update").alias("change_type"),
        when(old.isNotNull(), changed_columns).alias("changed_columns"),
        old["Score"].alias("old_score"),
        new["Score"].alias("new_score"),
        coalesce(new["LastActivityDate"] < old["LastActivityDate"], lit(False)).alias(
            "went_back"
        ),
        new,
    )


def merge_with_change_feed(lake: Lakehouse, load: StagedLoad) -> None:
    """Append the load's inserts and updates to the change feed, and merge the load into Silver posts."""
    changes = detect_changes(
        load.posts.rows.drop(LOAD_DATE), lake.silver_posts.lookup(load.posts)
    )
    _merge_and_record(
        lake, load.posts, load.number, changes, lake.silver / "post_changes"
    )


def _merge_and_record(
    lake: Lakehouse, posts: Changes, load_no: int, audit_df: DataFrame, output: Location
) -> None:
    """Merge ``posts``, committing only after ``audit_df`` is written to the load's partition of ``output``."""
    if lake.silver_posts.has_load(load_no):
        return
    jobs = [
        lambda: lake.silver_posts.draft_merge(posts, load_no),
        lambda: write_partitions(
            audit_df.withColumn(LOAD_NO, lit(load_no)), output, LOAD_NO
        ),
    ]
    draft, _ = run_concurrently(lake.spark, jobs)
    draft.publish()


def read_change_feed(lake: Lakehouse) -> DataFrame:
    """Read the change feed without the ``new_row`` column. It is empty until the first incremental load."""
    return read_output(lake.silver / "post_changes", CHANGE_SUMMARY_SCHEMA)


def history_table(lake: Lakehouse) -> Table:
    return lake.table("silver", "post_history", lake.by_post("post_id", "version_no"))


def _build_initial_versions(posts: DataFrame, load_no: int) -> DataFrame:
    return posts.select(
        col("Id").alias("post_id"),
        lit(1).alias("version_no"),
        *TRACKED_COLUMNS,
        lit(load_no).alias("from_load"),
        lit(None).cast("int").alias("to_load"),
    )


def start_history(
    lake: Lakehouse, first_load: Load, scope: Scope = DEFAULT_SCOPE
) -> None:
    """Clean the posts in the raw ``first_load`` (load 0) and initialize the history with their first versions."""
    history_table(lake).replace(
        _build_initial_versions(clean_posts(first_load.posts, scope), 0)
    )


def record_versions(lake: Lakehouse, load: StagedLoad) -> None:
    """Insert a version for each post that is new or whose tracked columns changed, and close its previous version.

    A version is valid from ``from_load`` until ``to_load``, which is null for the current version.
    """
    history = history_table(lake)
    incoming = _build_initial_versions(load.posts.rows, load.number)
    current = history.lookup(load.posts.narrowed_to(incoming.select("post_id"))).filter(
        isnull("to_load")
    )

    new, old = col("new"), col("old")
    is_changed = reduce(
        or_,
        (~new[name].eqNullSafe(old[name]) for name in TRACKED_COLUMNS),
        old.isNull(),
    )
    new_version = new.withField("version_no", zeroifnull(old["version_no"]) + 1)
    closed_version = old.withField("to_load", lit(load.number))
    changes = (
        incoming.select("post_id", struct("*").alias("new"))
        .join(current.select("post_id", struct("*").alias("old")), "post_id", "left")
        .filter(is_changed)
        .select(inline(array_compact(array(new_version, closed_version))))
    )
    history.merge(changes, load.number)
