"""Summary statistics for the lakehouse tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    input_file_name,
    lit,
    xxhash64,
)

from tallyhouse.functions.times import year_and_month
from tallyhouse.operators.sets import union_all
from tallyhouse.plans import bronze
from tallyhouse.scope import DEFAULT_SCOPE, Scope
from tallyhouse.sources.datasets import POSTS, VOTES
from tallyhouse.storage.lakehouse import Lakehouse


def table_report(lake: Lakehouse, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Return the row count and distinct id count for each of the five lakehouse tables."""
    ids_by_table = {
        "bronze.posts": bronze.read(lake, POSTS, scope.source_years).select("id"),
        "bronze.votes": bronze.read(lake, VOTES, scope.source_years).select("id"),
        "silver.posts": lake.silver_posts.read().select("Id"),
        "silver.votes": lake.silver_votes.read().select("id"),
        "gold.vote_stats_per_post": lake.vote_stats.read().select("post_id"),
    }
    counts = [count("*").alias("row_count"), count_distinct("id").alias("id_count")]
    return union_all(
        df.toDF("id").agg(lit(name).alias("table_name"), *counts)
        for name, df in ids_by_table.items()
    )


def vote_folder_report(lake: Lakehouse) -> DataFrame:
    """Return the row count, distinct post count, id range and file count for each monthly Silver votes partition."""
    file_hash = xxhash64(input_file_name()).alias("file")
    votes = lake.silver_votes.read().select(
        "id", "post_id_clean", *year_and_month(col("creation_ts")), file_hash
    )
    return votes.groupBy("year", "month").agg(
        count("*").alias("row_count"),
        count_distinct("post_id_clean").alias("post_count"),
        F.min("id").alias("min_id"),
        F.max("id").alias("max_id"),
        count_distinct("file").alias("file_count"),
    )
