"""Raw data profiling: column statistics, version conflicts and late-arriving data."""

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_set,
    count,
    count_if,
    expr,
    flatten,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    octet_length,
    size,
    struct,
    when,
    year,
)
from pyspark.sql.types import BinaryType, DataType, IntegralType, TimestampNTZType

from tallyhouse.functions.hashing import digest
from tallyhouse.functions.times import year_and_month
from tallyhouse.operators.sets import union_all
from tallyhouse.operators.skew import prefilter
from tallyhouse.session import session_settings
from tallyhouse.sources.datasets import LOAD_NO, SOURCE_YEAR, VOTES, Dataset
from tallyhouse.storage.scratch import materialize, materialize_counted

CELLS_PER_TASK = 4_000_000


def _to_typed_struct(position: int, value: Column, data_type: DataType) -> Column:
    """Wrap a value in a struct with one field per type, so that columns of all types can be counted in one shuffle."""
    null_lit = lit(None)
    is_binary = isinstance(data_type, BinaryType)
    return struct(
        lit(position).alias("position"),
        (value if isinstance(data_type, IntegralType) else null_lit)
        .cast("bigint")
        .alias("number"),
        (value if isinstance(data_type, TimestampNTZType) else null_lit)
        .cast("timestamp_ntz")
        .alias("time"),
        (digest(value) if is_binary else null_lit).cast("binary").alias("bytes"),
        (octet_length(value) if is_binary else null_lit).cast("bigint").alias("length"),
    )


def column_profile(raw: DataFrame, dataset: Dataset) -> DataFrame:
    """Compute row, null and exact distinct counts per source year and column, plus max byte length if binary.

    Each task holds its distinct values in a hash table many times their on-disk size. The profile is therefore
    materialized eagerly, with the partition count scaled to the number of cells.
    """
    cells = array(
        *(
            _to_typed_struct(position, col(name), dtype)
            for position, (name, dtype) in enumerate(dataset.fields)
        )
    )
    values_df = raw.select(SOURCE_YEAR, inline(cells))
    is_null = isnull("number") & isnull("time") & isnull("bytes")
    profile_df = (
        values_df.groupBy(*values_df.columns)
        .count()
        .groupBy(
            SOURCE_YEAR, get(lit(dataset.columns), "position").alias("column_name")
        )
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(when(is_null, col("count")).otherwise(0)).alias("null_count"),
            count_if(~is_null).alias("distinct_count"),
            F.max("length").alias("max_bytes"),
        )
    )
    spark = raw.sparkSession
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        ceil(raw.count() * len(dataset.fields) / CELLS_PER_TASK),
    )
    settings = {
        "spark.sql.files.minPartitionNum": str(num_partitions),
        "spark.sql.shuffle.partitions": str(num_partitions),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        return materialize(profile_df, "profile")


def version_conflicts(raw: DataFrame, dataset: Dataset) -> DataFrame:
    """Find ids with conflicting versions. ``tied`` flags ids with multiple versions at their latest timestamp."""
    content_cols = [
        digest(col(name)).alias(name) if isinstance(dtype, BinaryType) else col(name)
        for name, dtype in dataset.fields
    ]
    df = raw.filter(isnotnull("id"))
    duplicate_ids, duplicate_count = materialize_counted(
        df.groupBy("id").count().filter("count > 1").select("id"), "repeated"
    )
    versions_df = (
        prefilter(df, duplicate_ids, duplicate_count)
        .groupBy(*content_cols)
        .agg(count("*").alias("copies"), collect_set(SOURCE_YEAR).alias("years"))
    )

    # Among the versions at the latest timestamp, the max and min differ if and only if there is a tie.
    version = struct(*dataset.columns[1:])
    version_time = dataset.version_time()
    negated_time = expr("TIMESTAMP_NTZ '1970-01-01'") - version_time
    max_version = F.max(struct(version_time, version.alias("version")))["version"]
    min_version = F.min(
        struct(version_time.isNull(), negated_time, version.alias("version"))
    )["version"]
    return (
        versions_df.groupBy("id")
        .agg(
            F.sum("copies").alias("row_count"),
            count("*").alias("version_count"),
            size(array_distinct(flatten(collect_set("years"))))
            .cast("bigint")
            .alias("file_count"),
            (max_version != min_version).alias("tied"),
        )
        .filter(col("version_count") > 1)
    )


def vote_lateness(raw_votes: DataFrame, later_votes: DataFrame) -> DataFrame:
    """Count vote ids per creation month by first arrival: on time, in a later year's file, or in a later load."""
    # The initial load has a null load number, which sorts before all incremental loads.
    first_arrivals = (
        union_all([raw_votes, later_votes])
        .filter(VOTES.is_usable())
        .groupBy("id")
        .agg(F.min(struct(LOAD_NO, SOURCE_YEAR, "creation_date")).alias("arrival"))
        .select("arrival.*")
    )
    in_later_load = isnotnull(LOAD_NO)
    in_later_file = ~in_later_load & (col(SOURCE_YEAR) > year("creation_date"))
    is_late = in_later_load | in_later_file
    return first_arrivals.groupBy(*year_and_month(col("creation_date"))).agg(
        count_if(~is_late).alias("on_time"),
        count_if(in_later_file).alias("late_file"),
        count_if(in_later_load).alias("late_load"),
        (count_if(is_late) / count("*")).alias("late_share"),
    )
