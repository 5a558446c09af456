"""Ready-to-run layer jobs. Each takes a Spark session and an input directory, and returns a DataFrame.

Jobs that write tables use a new scratch lakehouse, so they can run on any input without affecting a production
lakehouse.
"""

from contextlib import suppress
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallyhouse.operators.sets import union_all
from tallyhouse.plans import (
    bronze,
    gold,
    gold_copy,
    incremental,
    post_changes,
    reports,
    run,
    silver,
    trial,
)
from tallyhouse.plans.catalog_tables import CatalogTables
from tallyhouse.scope import DEFAULT_SCOPE, FULL_YEARS
from tallyhouse.sources.datasets import DATASETS, LOAD_NO, POSTS, SOURCE_YEAR, VOTES
from tallyhouse.sources.deliveries import (
    Load,
    all_loads,
    first_load,
    read_later_loads,
    read_posts,
    read_text_votes,
    read_votes,
)
from tallyhouse.storage.compaction import compact
from tallyhouse.storage.lakehouse import Lakehouse
from tallyhouse.storage.scratch import materialize
from tallyhouse.storage.table import Table

YEARS = DEFAULT_SCOPE.source_years


def _content(table: Table) -> DataFrame:
    return table.read().drop(*gold.LINEAGE_COLUMNS)


def bronze_ingest_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the yearly vote files into Bronze and return the ingested rows."""
    return bronze.read(trial.build_bronze_lake(spark, data_dir, VOTES), VOTES, YEARS)


def bronze_ingest_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the yearly post files into Bronze and return the ingested rows."""
    return bronze.read(trial.build_bronze_lake(spark, data_dir, POSTS), POSTS, YEARS)


def bronze_replace_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Bronze votes after overwriting only the most recent year's partition with its latest load."""
    lake = trial.build_bronze_lake(spark, data_dir, VOTES)
    year = max(YEARS)
    incremental_votes = read_later_loads(spark, data_dir, VOTES).filter(
        col(SOURCE_YEAR) == year
    )
    latest_load_no = incremental_votes.agg(F.max(LOAD_NO)).first()[0]
    if latest_load_no is not None:
        bronze.ingest(
            lake,
            VOTES,
            incremental_votes.filter(col(LOAD_NO) == latest_load_no),
            [year],
        )
    return bronze.read(lake, VOTES, YEARS)


def bounty_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median bounty per source year, used to impute missing bounties in Silver."""
    return silver.bounty_medians(read_votes(spark, data_dir), YEARS)


def cleaned_vote_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and cast each yearly vote file independently, keeping all months, before years are combined."""
    return silver.clean_files(read_votes(spark, data_dir), VOTES)


def cleaned_post_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and cast each yearly post file independently, keeping all months, before years are combined."""
    return silver.clean_files(read_posts(spark, data_dir), POSTS)


def silver_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the Silver votes table from Bronze."""
    lake = trial.build_bronze_lake(spark, data_dir, VOTES)
    silver.merge_load(lake, Load(None, {VOTES.name: bronze.read(lake, VOTES, YEARS)}))
    return _content(lake.silver_votes)


def silver_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the Silver posts table from Bronze."""
    lake = trial.build_bronze_lake(spark, data_dir, POSTS)
    silver.merge_load(lake, Load(None, {POSTS.name: bronze.read(lake, POSTS, YEARS)}))
    return _content(lake.silver_posts)


def silver_votes_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Silver votes after upserting all incremental loads."""
    return _content(trial.build_lake_from_jobs(spark, data_dir, [VOTES]).silver_votes)


def silver_votes_with_text_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Silver votes after casting and upserting the votes delivered as text."""
    lake = Lakehouse.scratch(spark)
    silver.merge_load(lake, first_load(spark, data_dir, [VOTES]))
    run.run_text_votes(lake, read_text_votes(spark, data_dir))
    return _content(lake.silver_votes)


def silver_posts_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Silver posts after upserting all incremental loads."""
    return _content(trial.build_lake_from_jobs(spark, data_dir, [POSTS]).silver_posts)


def silver_votes_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact Silver votes after all merges and return statistics for each monthly partition."""
    lake = trial.build_lake_from_jobs(spark, data_dir, [VOTES])
    compact(lake.silver_votes)
    return reports.vote_folder_report(lake)


def silver_posts_newest_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Silver posts after upserting all incremental loads, rejecting stale versions."""
    return _content(
        trial.build_lake_from_jobs(
            spark, data_dir, [POSTS], later=post_changes.merge_if_newer
        ).silver_posts
    )


def silver_posts_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inserts and updates that each incremental load applies to Silver posts."""
    lake = trial.build_lake_from_jobs(
        spark, data_dir, [POSTS], later=post_changes.merge_with_change_feed
    )
    return post_changes.read_change_feed(lake)


def post_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 history of each post's title, tags, accepted answer and closed date, versioned by load."""
    lake = trial.build_lake_from_jobs(
        spark,
        data_dir,
        [POSTS],
        post_changes.start_history,
        post_changes.record_versions,
    )
    return post_changes.history_table(lake).read()


def monthly_vote_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count Silver votes per post and month, including posts missing from Silver and therefore excluded from Gold."""
    return gold.monthly_votes(silver.clean_vote_facts(read_votes(spark, data_dir)))


def gold_vote_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both Silver tables and build Gold from them: vote statistics per post and month of 2023."""
    return _content(trial.build_first_load_lake(spark, data_dir).vote_stats)


def gold_vote_stats_all_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute vote statistics per post and month for every year in Silver, without writing any tables."""
    load = first_load(spark, data_dir)
    return gold.vote_stats(
        silver.clean_post_counters(load.posts), silver.clean_vote_facts(load.votes)
    )


def posts_with_monthly_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every Silver post with its monthly vote counts, including posts without votes."""
    load = first_load(spark, data_dir)
    return gold.posts_with_votes(
        silver.clean_post_counters(load.posts), silver.clean_vote_facts(load.votes)
    )


def gold_vote_stats_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Gold after fully recomputing and upserting it for each incremental load."""
    return _content(trial.build_all_loads_lake(spark, data_dir).vote_stats)


def gold_stale_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows left in Gold by upserts that can no longer be derived from Silver."""
    return gold.find_stale_rows(trial.build_all_loads_lake(spark, data_dir))


def gold_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Gold, kept consistent with Silver by recomputing only the posts affected by each incremental load."""
    return _content(
        trial.build_lake_from_jobs(
            spark, data_dir, DATASETS, incremental.start, incremental.apply_load
        ).vote_stats
    )


def gold_sql_copy_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build Gold with both the DataFrame job and a single SQL statement, and reconcile the two tables."""
    lake = trial.build_first_load_lake(spark, data_dir)
    gold_copy.create_copy(lake)
    return gold_copy.compare_with_copy(lake)


def gold_full_year_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the January to April tables to backfill all months of every vote year, and return Gold."""
    lake = trial.build_first_load_lake(spark, data_dir)
    run.rebuild(lake, first_load(spark, data_dir), FULL_YEARS)
    return _content(lake.vote_stats)


def lakehouse_full_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the initial load through Bronze, Silver and Gold, and return row and distinct id counts per table."""
    lake = Lakehouse.scratch(spark)
    run.run_load(lake, first_load(spark, data_dir))
    return reports.table_report(lake)


def lakehouse_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate failure recovery: interrupt the last load between its two Silver merges, resume it, and return Gold."""
    lake = Lakehouse.scratch(spark)
    loads = all_loads(spark, data_dir)
    run.run_pending_loads(lake, loads[:-1])
    with suppress(run.RunStopped):
        run.run_pending_loads(
            lake, loads, should_stop=lambda step: step == "silver.votes"
        )
    run.run_pending_loads(lake, loads)
    return _content(lake.vote_stats)


def catalog_tables_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run Silver and Gold on regular catalog tables for each load, and return the table statistics after each run."""
    lake = Lakehouse.scratch(spark)
    silver_db = lake.namespace("silver")
    gold_db = lake.namespace("gold")
    tables = CatalogTables(
        spark,
        f"{silver_db}.posts",
        f"{silver_db}.votes",
        f"{gold_db}.vote_stats_per_post",
    )
    run_reports = []
    for load in all_loads(spark, data_dir):
        run_time = datetime.now(timezone.utc)
        tables.run_silver(load, run_time=run_time)
        tables.run_gold(run_time=run_time)
        report = tables.report(run_time).select(
            lit(load.number or 0).alias(LOAD_NO), "*"
        )
        run_reports.append(materialize(report, "run-report"))
    return union_all(run_reports)
