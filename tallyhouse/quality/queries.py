"""Entry points for the data quality reports. Each takes a SparkSession and a delivery directory."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyhouse.operators.sets import union_all
from tallyhouse.plans import silver, trial
from tallyhouse.plans.current import read_current_posts, read_current_votes
from tallyhouse.quality import audit, consistency, invariants, profile, schemas
from tallyhouse.sources.datasets import DATASETS, POSTS, SOURCE_YEAR, VOTES, Dataset
from tallyhouse.sources.deliveries import (
    all_loads,
    read_first_load,
    read_later_loads,
    read_posts,
    read_votes,
    table_path,
)
from tallyhouse.storage.lakehouse import Lakehouse


def _for_both_datasets(report_fn: Callable[[Dataset], DataFrame]) -> DataFrame:
    return union_all(
        report_fn(dataset).select(lit(dataset.name).alias("dataset"), "*")
        for dataset in DATASETS
    )


def _for_first_load(
    spark: SparkSession,
    data_dir: str,
    report_fn: Callable[[DataFrame, Dataset], DataFrame],
) -> DataFrame:
    return _for_both_datasets(
        lambda dataset: report_fn(read_first_load(spark, data_dir, dataset), dataset)
    )


def vote_row_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw vote rows by outcome: kept in Silver, or the rejection reason."""
    return audit.audit_rows(
        Lakehouse.scratch(spark), read_votes(spark, data_dir), VOTES
    )


def post_row_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw post rows by outcome: kept in Silver, or the rejection reason."""
    return audit.audit_rows(
        Lakehouse.scratch(spark), read_posts(spark, data_dir), POSTS
    )


def monthly_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cleaned posts and votes per source year and creation month, to verify the month filter before merging."""
    return _for_first_load(spark, data_dir, audit.month_distribution).orderBy(
        "dataset", SOURCE_YEAR, "month"
    )


def merge_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each load's input rows and the Silver rows it would insert and update."""
    return _for_both_datasets(
        lambda dataset: audit.merge_preview(
            all_loads(spark, data_dir, [dataset]), dataset
        )
    )


def table_rule_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all loads through Silver and Gold, and count the violations of each table's data quality rules."""
    return invariants.check_tables(trial.build_all_loads_lake(spark, data_dir))


def gold_vote_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count Silver votes by outcome: included in Gold, or the exclusion reason."""
    raw_posts = read_posts(spark, data_dir)
    silver_posts = silver.clean_posts(
        silver.drop_columns_after(raw_posts, "last_activity_date")
    )
    return audit.vote_coverage(
        raw_posts, silver_posts, silver.clean_vote_facts(read_votes(spark, data_dir))
    )


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the null count, distinct count and max length of every raw column, per yearly file."""
    return _for_first_load(spark, data_dir, profile.column_profile)


def layer_schema_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Print the schemas of posts and votes before and after cleaning, and count non-null values per column."""

    def build_report(dataset: Dataset) -> DataFrame:
        stages = schemas.build_stages(
            spark.read.parquet(table_path(data_dir, dataset.first_load_table)), dataset
        )
        schemas.print_schemas(stages, dataset)
        return schemas.count_non_nulls(stages)

    return _for_both_datasets(build_report)


def conflicting_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find post and vote ids with conflicting versions, flagging those whose latest version is ambiguous."""
    return _for_first_load(spark, data_dir, profile.version_conflicts)


def late_vote_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the votes per month that arrived late, in a later year's file or an incremental load."""
    return profile.vote_lateness(
        read_votes(spark, data_dir), read_later_loads(spark, data_dir, VOTES)
    )


def post_reference_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find answers and questions with an invalid parent or accepted answer reference."""
    posts_df = read_current_posts(
        spark,
        data_dir,
        "post_type_id",
        "accepted_answer_id",
        "creation_date",
        "parent_id",
    )
    return consistency.find_broken_links(posts_df)


def post_counter_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find posts whose stored score or answer count does not match the delivered votes and answers."""
    posts_df = read_current_posts(
        spark, data_dir, "post_type_id", "score", "answer_count", "parent_id"
    )
    return consistency.find_counter_mismatches(
        posts_df, read_current_votes(spark, data_dir)
    )
