"""Silver layer: one cleaned, typed row per post and per vote.

Rows are deduplicated by id in three steps, and the order matters:

1. Keep the latest version of the id within each yearly file.
2. Drop versions created outside the months in scope.
3. Keep the latest remaining version, breaking ties in favor of the later file.

If an id's latest 2023 version fails the month filter, it falls back to its 2022 version, never to an older 2023 one.
"""

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    current_timestamp,
    explode,
    expr,
    isnotnull,
    lit,
    percentile_approx,
    zeroifnull,
)

from tallyhouse.codes import TYPES_WITH_BOUNTY, TYPES_WITH_USER, UNKNOWN
from tallyhouse.functions.sql_text import sql_in
from tallyhouse.functions.times import format_date
from tallyhouse.functions.votes import coalesce_to_unknown
from tallyhouse.operators.sets import union_all
from tallyhouse.scope import DEFAULT_SCOPE, Scope
from tallyhouse.session import one_ahead, run_concurrently
from tallyhouse.sources.datasets import POSTS, SOURCE_YEAR, VOTES, Dataset
from tallyhouse.sources.deliveries import Load
from tallyhouse.storage.changes import Changes, stage
from tallyhouse.storage.lakehouse import Lakehouse
from tallyhouse.storage.scratch import temporary_folder
from tallyhouse.storage.table import PendingCommit

# A load whose Silver rows have been materialized to scratch files, ready to merge.
StagedLoad = Load[Changes]

LOAD_DATE = "load_date"

# Accuracy for percentile_approx: the median bounty's relative rank error is at most 1 / MEDIAN_ACCURACY.
MEDIAN_ACCURACY = 10_000

# Maps each raw post column to its Silver name and data type.
POST_COLUMNS = {
    "id": ("Id", "bigint"),
    "post_type_id": ("PostTypeId", "int"),
    "accepted_answer_id": ("AcceptedAnswerId_clean", "string"),
    "creation_date": ("CreationDate", "timestamp_ntz"),
    "last_edit_date": ("LastEditDate", "timestamp_ntz"),
    "last_activity_date": ("LastActivityDate", "timestamp_ntz"),
    "closed_date": ("ClosedDate", "timestamp_ntz"),
    "community_owned_date": ("CommunityOwnedDate", "timestamp_ntz"),
    "owner_user_id": ("OwnerUserId_clean", "string"),
    "owner_display_name": ("OwnerDisplayName", "string"),
    "last_editor_user_id": ("LastEditorUserId", "string"),
    "last_editor_display_name": ("LastEditorDisplayName", "string"),
    "score": ("Score", "bigint"),
    "view_count": ("ViewCount", "bigint"),
    "answer_count": ("AnswerCount", "bigint"),
    "comment_count": ("CommentCount", "bigint"),
    "favorite_count": ("FavoriteCount", "bigint"),
    "body": ("Body", "string"),
    "title": ("Title", "string"),
    "tags": ("Tags", "string"),
    "content_license": ("ContentLicense", "string"),
    "parent_id": ("ParentId_clean", "string"),
}


def drop_columns_after(raw: DataFrame, last_column: str) -> DataFrame:
    """Prune the raw columns after ``last_column``, except ``source_year``, for jobs that do not need them.

    Deduplication breaks ties from left to right, so pruning does not change the values of the remaining columns.
    """
    return raw.select(*raw.columns[: raw.columns.index(last_column) + 1], SOURCE_YEAR)


def month_filter_sql(date_column: str, scope: Scope) -> str:
    """Build the SQL predicate for the month filter (step 2) on ``date_column``."""
    return sql_in(f"month({date_column})", scope.months)


def latest_per_file(
    raw: DataFrame, dataset: Dataset, scope: Scope, *extra_aggs: Column
) -> DataFrame:
    """Return one row per ``id``, with each file's latest version pivoted into ``file_version_columns`` (step 1).

    Pivoting by year lets all three steps share a single shuffle. Also supports streaming DataFrames.
    """
    fields_sql = ", ".join(name for name in raw.columns if name != "id")
    version_sql = (
        f"struct(coalesce({', '.join(dataset.time_columns)}) AS _time, {fields_sql})"
    )
    latest_aggs = [
        expr(f"max(if({SOURCE_YEAR} = {year}, {version_sql}, NULL)) AS {name}")
        for year, name in zip(scope.source_years, file_version_columns(scope))
    ]
    valid_df = raw.filter(dataset.is_usable()).filter(
        sql_in(SOURCE_YEAR, scope.source_years)
    )
    return valid_df.groupBy("id").agg(*latest_aggs, *extra_aggs)


def file_version_columns(scope: Scope) -> list[str]:
    """Return the names of the version structs from ``latest_per_file``. A struct is null if its file lacks the id."""
    return [f"_in_{year}" for year in scope.source_years]


def surviving_version(dataset: Dataset, scope: Scope) -> Column:
    """Select the latest in-scope version from a ``latest_per_file`` row (steps 2 and 3), or null if there is none.

    Across files only the first time column is compared, so a post with a null activity date ranks last.
    """

    def build_candidate_sql(version_col: str) -> str:
        sort_key = f"struct({version_col}.{dataset.time_columns[0]}, {version_col}.{SOURCE_YEAR}, {version_col} AS version)"
        return f"if({month_filter_sql(f'{version_col}.creation_date', scope)}, {sort_key}, NULL)"

    return expr(
        f"greatest({', '.join(map(build_candidate_sql, file_version_columns(scope)))}, NULL).version"
    )


def unpack_version(versions_df: DataFrame, version: Column) -> DataFrame:
    """Flatten ``id`` and a version struct back into a raw row. A missing version has a null ``source_year``."""
    return (
        versions_df.select("id", version.alias("version"))
        .select("id", "version.*")
        .drop("_time")
    )


def deduplicate_files(
    raw: DataFrame, dataset: Dataset, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Deduplicate within each yearly file (step 1), returning one raw row per id and source year."""
    versions_df = unpack_version(
        latest_per_file(raw, dataset, scope),
        explode(array(*file_version_columns(scope))),
    )
    return versions_df.filter(isnotnull(SOURCE_YEAR))


def nullify_outside_months(raw: DataFrame, dataset: Dataset, scope: Scope) -> DataFrame:
    """Null out the payload of versions that fail the month filter (step 2) to reduce shuffle size.

    These versions still supersede older ones, but their creation date alone distinguishes them from retained versions.
    """
    payload = [name for name in dataset.payload if name in raw.columns]
    return raw.withColumns(
        {
            name: expr(f"if({month_filter_sql('creation_date', scope)}, {name}, NULL)")
            for name in payload
        }
    )


def deduplicate(
    raw: DataFrame, dataset: Dataset, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Apply all three deduplication steps, returning at most one raw row per id."""
    versions_df = latest_per_file(
        nullify_outside_months(raw, dataset, scope), dataset, scope
    )
    return unpack_version(versions_df, surviving_version(dataset, scope)).filter(
        isnotnull(SOURCE_YEAR)
    )


def bounty_medians(raw_votes: DataFrame, years: Sequence[int]) -> DataFrame:
    """Compute the count of raw bounty ``amounts`` and their approximate median (0 if none) per source year."""
    bounties_df = raw_votes.filter(sql_in(SOURCE_YEAR, years)).filter(
        sql_in("vote_type_id", TYPES_WITH_BOUNTY)
    )
    years_df = raw_votes.sparkSession.tvf.explode(lit(list(years))).toDF(SOURCE_YEAR)
    median = zeroifnull(percentile_approx("bounty_amount", 0.5, MEDIAN_ACCURACY)).cast(
        "double"
    )
    return (
        union_all([bounties_df.select(SOURCE_YEAR, "bounty_amount"), years_df])
        .groupBy(SOURCE_YEAR)
        .agg(count("bounty_amount").alias("amounts"), median.alias("median_bounty"))
    )


def vote_fact_columns() -> list[Column]:
    """Return the Silver column expressions common to all vote types."""
    return [
        col("id"),
        coalesce_to_unknown("post_id").alias("post_id_clean"),
        coalesce_to_unknown("vote_type_id").alias("vote_type_id_clean"),
        col("creation_date").alias("creation_ts"),
        format_date(col("creation_date")).alias("creation_date_str"),
        F.year("creation_date").alias("creation_year"),
    ]


def vote_columns(bounty_sql: str = "bounty_amount") -> list[Column]:
    """Return all Silver vote column expressions. User and bounty are kept only for the vote types they apply to."""
    has_user = sql_in("vote_type_id", TYPES_WITH_USER)
    has_bounty = sql_in("vote_type_id", TYPES_WITH_BOUNTY)
    return [
        *vote_fact_columns(),
        expr(
            f"if({has_user} AND user_id IS NOT NULL, user_id, {UNKNOWN}) AS user_id_clean"
        ),
        expr(f"if({has_bounty}, double({bounty_sql}), NULL) AS bounty_amount_clean"),
    ]


def post_columns(raw_columns: Sequence[str]) -> list[Column]:
    """Return the Silver post column expressions for ``raw_columns``. Values that overflow their type become null."""
    casts = [
        f"try_cast({raw} AS {dtype}) AS {name}"
        for raw, (name, dtype) in POST_COLUMNS.items()
        if raw in raw_columns
    ]
    return [
        *map(expr, casts),
        format_date(col("creation_date")).alias("creation_date_str"),
        F.year("creation_date").alias("year"),
    ]


def cast_votes(votes_df: DataFrame, medians_df: DataFrame) -> DataFrame:
    """Cast raw votes to the Silver schema, imputing missing bounties from the output of ``bounty_medians``."""
    joined_df = votes_df.join(broadcast(medians_df), SOURCE_YEAR, "left")
    return joined_df.select(
        *vote_columns("coalesce(bounty_amount, median_bounty)"), SOURCE_YEAR
    )


def clean_files(
    raw: DataFrame, dataset: Dataset, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Deduplicate within each yearly file (step 1) and return the Silver columns plus ``source_year``."""
    deduped_df = deduplicate_files(raw, dataset, scope)
    if dataset == VOTES:
        return cast_votes(deduped_df, bounty_medians(raw, scope.source_years))
    return deduped_df.select(*post_columns(raw.columns), SOURCE_YEAR)


def clean_votes(raw_votes: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Deduplicate a load of raw votes and cast it to the Silver schema."""
    medians_df = bounty_medians(raw_votes, scope.source_years)
    return cast_votes(deduplicate(raw_votes, VOTES, scope), medians_df).drop(
        SOURCE_YEAR
    )


def clean_vote_facts(raw_votes: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Clean votes like ``clean_votes``, omitting the user and bounty columns, which vote counts do not need."""
    return deduplicate(
        drop_columns_after(raw_votes, "creation_date"), VOTES, scope
    ).select(vote_fact_columns())


def clean_posts(raw_posts: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Deduplicate a load of raw posts and cast it to the Silver schema."""
    return deduplicate(raw_posts, POSTS, scope).select(post_columns(raw_posts.columns))


def clean_post_counters(
    raw_posts: DataFrame, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Run ``clean_posts`` on the columns through the counters, which is all Gold needs. The post text is not read."""
    return clean_posts(drop_columns_after(raw_posts, "favorite_count"), scope)


def with_load_date(df: DataFrame, run_time: datetime | None = None) -> DataFrame:
    """Add a ``load_date`` column set to ``run_time``, defaulting to the current timestamp."""
    return df.withColumn(
        LOAD_DATE, current_timestamp() if run_time is None else lit(run_time)
    )


def clean_load(
    load: Load, scope: Scope = DEFAULT_SCOPE, run_time: datetime | None = None
) -> Load[DataFrame]:
    """Transform each dataset in ``load`` into Silver rows and add ``load_date``."""
    cleaners = {POSTS.name: clean_posts, VOTES.name: clean_votes}
    return Load(
        load.number,
        {
            name: with_load_date(cleaners[name](raw, scope), run_time)
            for name, raw in load.rows.items()
        },
    )


@contextmanager
def staged_loads(
    lake: Lakehouse, loads: Iterable[Load], scope: Scope = DEFAULT_SCOPE
) -> Iterator[Iterator[StagedLoad]]:
    """Clean and stage ``loads``. Cleaning reads no tables, so it overlaps with the merge of the previous load."""

    def stage_load(load: Load) -> StagedLoad:
        jobs = {
            name: partial(
                stage,
                df,
                lake.silver_table(name).layout,
                staging_dir / f"{name}-{load.number}",
            )
            for name, df in clean_load(load, scope).rows.items()
        }
        return Load(
            load.number, dict(zip(jobs, run_concurrently(lake.spark, jobs.values())))
        )

    with temporary_folder(lake.spark) as staging_dir, one_ahead(
        lake.spark, map(stage_load, loads)
    ) as staged:
        yield staged


def stage_merges(
    lake: Lakehouse, cleaned: Load[DataFrame] | StagedLoad
) -> dict[str, PendingCommit]:
    """Stage a merge into each dataset's Silver table concurrently and return the unpublished commits."""
    jobs = [
        partial(lake.silver_table(name).draft_merge, changes, cleaned.number)
        for name, changes in cleaned.rows.items()
    ]
    return dict(zip(cleaned.rows, run_concurrently(lake.spark, jobs)))


def merge_cleaned(lake: Lakehouse, cleaned: Load[DataFrame] | StagedLoad) -> None:
    """Upsert each dataset into its Silver table, creating the table if needed. If a write fails, no table changes.

    An incoming row overwrites the stored row even if it is older. Rows dropped during cleaning never cause deletes.
    """
    for pending_commit in stage_merges(lake, cleaned).values():
        pending_commit.publish()


def merge_load(
    lake: Lakehouse,
    load: Load,
    scope: Scope = DEFAULT_SCOPE,
    run_time: datetime | None = None,
) -> None:
    """Clean ``load`` independently of other loads and merge it into Silver."""
    merge_cleaned(lake, clean_load(load, scope, run_time))
