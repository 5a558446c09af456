"""Reconciliation audits that account for every row from Bronze to Silver and every vote from Silver to Gold."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    bool_or,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    month,
    shiftright,
    when,
    xxhash64,
)

from tallyhouse.codes import UNKNOWN
from tallyhouse.functions.hashing import fingerprint
from tallyhouse.functions.times import year_and_month
from tallyhouse.operators.sets import union_all
from tallyhouse.operators.skew import filter_by_keys, lookup_join
from tallyhouse.plans import silver
from tallyhouse.scope import DEFAULT_SCOPE, Scope
from tallyhouse.sources.datasets import LOAD_NO, SOURCE_YEAR, Dataset
from tallyhouse.sources.deliveries import Load
from tallyhouse.storage.lakehouse import Lakehouse
from tallyhouse.storage.outputs import write_output
from tallyhouse.storage.scratch import materialize, materialize_counted

KEPT = "kept"


def _initial_rejection_reason(dataset: Dataset, scope: Scope) -> Column:
    """Return the reason a row is rejected before deduplication, or null if it is valid."""
    reason = when(~col(SOURCE_YEAR).isin(*scope.source_years), "other_year").when(
        isnull("id"), "null_id"
    )
    if dataset.excluded_ids:
        reason = reason.when(col("id").isin(*dataset.excluded_ids), "artificial")
    if "creation_date" in dataset.required:
        reason = reason.when(isnull("creation_date"), "null_date")
    return reason


def _resolve_duplicates(df: DataFrame, dataset: Dataset, scope: Scope) -> DataFrame:
    """For each duplicated id, return the ``_place`` of its latest row per file and the retained row's source year."""
    latest_row_ids = array_compact(
        array(*(f"{version}._place" for version in silver.file_version_columns(scope)))
    )
    surviving_year = silver.surviving_version(dataset, scope)[SOURCE_YEAR]
    return (
        silver.latest_per_file(df, dataset, scope, count("*").alias("row_count"))
        .filter(col("row_count") > 1)
        .select(
            "id",
            latest_row_ids.alias("_winners"),
            surviving_year.alias("_surviving_year"),
        )
    )


def _resolve_duplicates_deferring_body(
    df: DataFrame, dataset: Dataset, scope: Scope
) -> DataFrame:
    """Run ``_resolve_duplicates``, comparing ``body`` and later columns only for ids that need them to break a tie."""
    if "body" not in dataset.columns:
        return _resolve_duplicates(df, dataset, scope)
    body_index = dataset.columns.index("body")
    leading_cols = dataset.columns[:body_index]
    text_cols = dataset.columns[body_index:]
    hashed_df = materialize(
        df.select(
            *leading_cols,
            fingerprint(*text_cols).alias("_texts"),
            SOURCE_YEAR,
            "_place",
        ),
        "short-rows",
    )
    grouped = hashed_df.groupBy(
        "id", fingerprint(*leading_cols, SOURCE_YEAR).alias("_leading")
    )
    tied_ids = (
        grouped.agg((F.min("_texts") != F.max("_texts")).alias("_differ"))
        .filter("_differ")
        .select("id")
        .distinct()
    )
    tied_ids, tied_count = materialize_counted(tied_ids, "ties")
    resolved_df = lookup_join(
        _resolve_duplicates(hashed_df, dataset, scope),
        tied_ids,
        tied_count,
        "id",
        "left_anti",
    )
    return (
        resolved_df.union(
            _resolve_duplicates(
                filter_by_keys(df, tied_ids, tied_count), dataset, scope
            )
        )
        if tied_count
        else resolved_df
    )


def with_row_outcomes(
    raw: DataFrame, dataset: Dataset, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Label each row of ``raw`` with its Silver cleaning outcome (``fate``), ``source_file`` and ``source_row``.

    ``raw`` must be read directly from Parquet, because file path and row index distinguish exact duplicates.
    Most ids have a single row, whose outcome depends on that row alone.
    """
    file_path = col("_metadata.file_path")
    row_index = col("_metadata.row_index")
    row_id = shiftright(xxhash64(file_path), 1) + row_index
    columns = dataset.schema.names
    df = raw.select(
        *columns,
        row_id.alias("_place"),
        file_path.alias("source_file"),
        row_index.alias("source_row"),
    )
    duplicates_df = _resolve_duplicates_deferring_body(
        df.select(*columns, "_place"), dataset, scope
    )
    duplicates_df, duplicate_count = materialize_counted(duplicates_df, "contests")

    outcome = (
        _initial_rejection_reason(dataset, scope)
        .when(~array_contains("_winners", col("_place")), "superseded_in_year")
        .when(isnull("creation_date"), "null_date")
        .when(~expr(silver.month_filter_sql("creation_date", scope)), "outside_months")
        .when(col(SOURCE_YEAR) != col("_surviving_year"), "superseded_across_years")
        .otherwise(KEPT)
    )
    joined_df = lookup_join(df, duplicates_df, duplicate_count, "id", "left")
    return joined_df.select(
        *columns, outcome.alias("fate"), "source_file", "source_row"
    )


def audit_rows(
    lake: Lakehouse, raw: DataFrame, dataset: Dataset, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Quarantine the rows that Silver rejects, and count all rows by source year and outcome."""
    rejected_df = with_row_outcomes(raw, dataset, scope).filter(col("fate") != KEPT)
    rejected_counts = (
        write_output(rejected_df, lake.quarantine / dataset.name)
        .groupBy(SOURCE_YEAR, "fate")
        .count()
    )
    # Derive the kept counts as total minus rejected to avoid deduplicating a second time.
    total_counts = raw.groupBy(SOURCE_YEAR).count()
    kept_counts = union_all(
        [total_counts, rejected_counts.withColumn("count", -col("count"))]
    ).withColumn("fate", lit(KEPT))
    return (
        union_all([rejected_counts, kept_counts])
        .groupBy(SOURCE_YEAR, "fate")
        .agg(F.sum("count").alias("row_count"))
        .filter(col("row_count") > 0)
    )


def month_distribution(
    raw: DataFrame, dataset: Dataset, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Count rows that pass the month filter by source year and creation month, before cross-year deduplication."""
    return (
        silver.deduplicate_files(
            silver.drop_columns_after(raw, dataset.time_columns[0]), dataset, scope
        )
        .filter(silver.month_filter_sql("creation_date", scope))
        .groupBy(SOURCE_YEAR, month("creation_date").alias("month"))
        .agg(count("*").alias("row_count"))
    )


def merge_preview(
    loads: Iterable[Load], dataset: Dataset, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Count each load's ``delivered_rows`` for ``dataset`` and the Silver rows its merge would insert and update.

    The initial load is numbered 0. Nothing is written, and only the columns up to the version timestamp are read.
    """
    delivered_dfs, deduped_dfs = [], []
    for load in loads:
        raw = load.rows[dataset.name]
        load_no = lit(load.number or 0).alias(LOAD_NO)
        deduped_df = silver.deduplicate(
            silver.drop_columns_after(raw, dataset.time_columns[0]), dataset, scope
        )
        delivered_dfs.append(raw.select(load_no, lit(1).alias("delivered_rows")))
        deduped_dfs.append(deduped_df.select("id", load_no))

    # After deduplication an id appears at most once per load, so the window partitions are small.
    is_new = col(LOAD_NO) == F.min(LOAD_NO).over(Window.partitionBy("id"))
    return (
        union_all(
            [
                *delivered_dfs,
                union_all(deduped_dfs).select(LOAD_NO, is_new.alias("is_new")),
            ]
        )
        .groupBy(LOAD_NO)
        .agg(
            count("delivered_rows").alias("delivered_rows"),
            count_if("is_new").alias("inserted_rows"),
            count_if(~col("is_new")).alias("replaced_rows"),
        )
    )


def vote_coverage(
    raw_posts: DataFrame,
    silver_posts: DataFrame,
    silver_votes: DataFrame,
    scope: Scope = DEFAULT_SCOPE,
) -> DataFrame:
    """Count Silver votes and distinct posts by vote month and outcome: ``counted`` in Gold, or the exclusion reason."""
    invalid_reason = when(col("post_id_clean") == UNKNOWN, "unknown_post").when(
        col("vote_type_id_clean") == UNKNOWN, "unknown_type"
    )
    vote_counts = silver_votes.groupBy(
        col("post_id_clean").alias("post_id"),
        *year_and_month(col("creation_ts")),
        invalid_reason.alias("defect"),
    ).count()
    post_status_df = (
        raw_posts.select(col("id").alias("post_id"), lit(False).alias("in_silver"))
        .union(silver_posts.select("Id", lit(True)))
        .groupBy("post_id")
        .agg(bool_or("in_silver").alias("in_silver"))
    )

    in_gold_years = (
        lit(True) if scope.gold_years is None else col("year").isin(*scope.gold_years)
    )
    outcome = (
        when(isnotnull("defect"), col("defect"))
        .when(isnull("in_silver"), "post_never_delivered")
        .when(~col("in_silver"), "post_not_in_silver")
        .when(~in_gold_years, "other_year")
        .otherwise("counted")
    )
    return (
        vote_counts.join(post_status_df, "post_id", "left")
        .groupBy("year", "month", outcome.alias("outcome"))
        .agg(F.sum("count").alias("vote_count"), count("*").alias("post_count"))
    )
