"""Silver and Gold jobs that run on user-specified catalog tables, without a lakehouse directory."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.errors import UnsupportedOperationException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, count_if, expr, lit

from tallyhouse.functions.votes import count_votes, sum_vote_counts
from tallyhouse.operators.sets import union_all
from tallyhouse.plans import gold, silver
from tallyhouse.scope import DEFAULT_SCOPE, Scope
from tallyhouse.session import run_concurrently
from tallyhouse.sources.datasets import POSTS, VOTES
from tallyhouse.sources.deliveries import Load
from tallyhouse.storage.changes import Changes, stage
from tallyhouse.storage.files import Location
from tallyhouse.storage.layout import Layout
from tallyhouse.storage.outputs import write_output
from tallyhouse.storage.scratch import temporary_folder

log = logging.getLogger(__name__)

OVERWRITE_MODE = "spark.sql.sources.partitionOverwriteMode"


def merge_into_catalog(
    rows: DataFrame,
    name: str,
    keys: Sequence[str],
    table_format: str = "parquet",
    delete_others: bool = False,
) -> None:
    """Upsert ``rows`` into table ``name`` on ``keys``, creating the table and its namespace if needed.

    With ``delete_others``, target rows not matched by the source are deleted. Duplicate keys or a schema mismatch
    raise an error. Formats that support MERGE, such as Iceberg and Delta, are updated in a single transaction. Other
    formats fall back to an append or overwrite, which is not isolated from concurrent readers.
    """
    spark = rows.sparkSession
    namespace, _, table = name.rpartition(".")
    if namespace:
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace}")
    if not spark.catalog.tableExists(name):
        rows.writeTo(name).using(table_format).create()
        return

    target_df = spark.table(name)
    if _column_types(target_df) != _column_types(rows):
        raise ValueError(
            f"{name} has the columns {_column_types(target_df)}, not {_column_types(rows)}"
        )
    with temporary_folder(spark) as folder:
        changes = stage(
            rows.select(target_df.columns), Layout(tuple(keys)), folder / "changes"
        )
        merge_condition = expr(
            " AND ".join(f"incoming.{key} = {table}.{key}" for key in keys)
        )
        merge = changes.rows.alias("incoming").mergeInto(name, merge_condition)
        merge = merge.whenMatched().updateAll().whenNotMatched().insertAll()
        try:
            (
                merge.whenNotMatchedBySource().delete() if delete_others else merge
            ).merge()
        except UnsupportedOperationException as error:
            if "MERGE INTO" not in str(error):
                raise
            _merge_by_rewriting(changes, name, keys, delete_others, folder / "merged")


def _column_types(rows: DataFrame) -> dict[str, str]:
    return {name.lower(): dtype for name, dtype in rows.dtypes}


def _merge_by_rewriting(
    changes: Changes,
    name: str,
    keys: Sequence[str],
    delete_others: bool,
    staging: Location,
) -> None:
    target_df = staging.spark.table(name)
    changed_keys = changes.keys(*keys)
    if delete_others:
        _overwrite(changes.rows, name)
    elif target_df.join(changed_keys, list(keys), "left_semi").isEmpty():
        changes.rows.write.insertInto(name)
    else:
        unchanged_df = target_df.join(changed_keys, list(keys), "left_anti").select(
            target_df.columns
        )
        merged_df = write_output(unchanged_df.union(changes.rows), staging)
        log.info(
            "overwriting %s; should that fail, its rows remain in %s",
            name,
            staging.path,
        )
        _overwrite(merged_df, name)


def _overwrite(rows: DataFrame, name: str) -> None:
    spark = rows.sparkSession
    is_dynamic = spark.conf.get(OVERWRITE_MODE).lower() == "dynamic"
    if is_dynamic and any(
        column.isPartition for column in spark.catalog.listColumns(name)
    ):
        raise ValueError(
            f"set {OVERWRITE_MODE} to static, or partitions of {name} that lose all rows would keep them"
        )
    rows.write.insertInto(name, overwrite=True)


@dataclass(frozen=True)
class CatalogTables:
    """Qualified names of the three target tables. Any that do not exist yet are created in ``table_format``."""

    spark: SparkSession
    posts: str
    votes: str
    vote_stats: str
    table_format: str = "parquet"

    def run_silver(
        self, load: Load, scope: Scope = DEFAULT_SCOPE, run_time: datetime | None = None
    ) -> None:
        """Clean ``load`` and upsert it into the posts and votes tables. Only upserted rows get a new ``load_date``."""
        targets = {POSTS.name: (self.posts, ["Id"]), VOTES.name: (self.votes, ["id"])}
        cleaned_dfs = silver.clean_load(load, scope, run_time).rows
        jobs = [
            partial(merge_into_catalog, df, *targets[name], self.table_format)
            for name, df in cleaned_dfs.items()
        ]
        run_concurrently(self.spark, jobs)

    def run_gold(
        self, scope: Scope = DEFAULT_SCOPE, run_time: datetime | None = None
    ) -> None:
        """Compute vote statistics from the posts and votes tables and upsert them. No rows are deleted."""
        stats = gold.vote_stats(
            self.spark.table(self.posts), self.spark.table(self.votes), scope.gold_years
        )
        merge_into_catalog(
            silver.with_load_date(stats, run_time),
            self.vote_stats,
            gold.KEYS,
            self.table_format,
        )

    def report(self, run_time: datetime) -> DataFrame:
        """Count each table's rows, rows merged at ``run_time``, distinct posts, upvotes and downvotes."""

        def summarize_table(
            label: str, table_name: str, post_id_column: str, *vote_counts: Column
        ) -> DataFrame:
            return self.spark.table(table_name).agg(
                lit(label).alias("table_name"),
                count("*").alias("row_count"),
                count_if(col(silver.LOAD_DATE) == run_time).alias("merged_rows"),
                count_distinct(post_id_column).alias("post_count"),
                *vote_counts,
            )

        summaries = [
            summarize_table("posts", self.posts, "Id"),
            summarize_table(
                "votes", self.votes, "post_id_clean", *count_votes("vote_type_id_clean")
            ),
            summarize_table(
                "vote_stats_per_post", self.vote_stats, "post_id", *sum_vote_counts()
            ).fillna(0),
        ]
        return union_all(summaries).drop("total_votes")
