"""Compact a table fragmented by repeated merges into fewer, evenly sized files."""

import math

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    isnotnull,
    isnull,
    struct,
    zeroifnull,
)

from tallyhouse.functions.hashing import fingerprint
from tallyhouse.storage.layout import Layout
from tallyhouse.storage.table import Table

DEFAULT_FILE_BYTES = 256 << 20


def compact(table: Table, target_file_bytes: int = DEFAULT_FILE_BYTES) -> None:
    """Rewrite ``table`` into one folder per partition, with files of about the target size that are sorted by key.

    The new files are published only if their row count and checksum match the original data. Compaction also
    migrates a table to a new layout.
    """
    snapshot = table.require_snapshot()
    df = table.read_folders(snapshot.folders, snapshot.schema)
    files_df = df.sparkSession.read.load(
        [(table.data / folder).path for folder in snapshot.folders], "binaryFile"
    )
    stored_bytes = files_df.agg(zeroifnull(F.sum("length"))).first()[0]

    folders = table.write_folders(
        _repartition_by_file_size(df, table.layout, stored_bytes / target_file_bytes)
    )
    if _checksum(table.read_folders(folders, snapshot.schema)) != _checksum(df):
        raise RuntimeError(
            f"compaction changed the rows of {table.name}; the table keeps its old files"
        )
    table.publish(snapshot.successor(folders, blocking=table.layout.blocking))


def _repartition_by_file_size(
    df: DataFrame, layout: Layout, estimated_file_count: float
) -> DataFrame:
    """Add the partition columns and repartition so that each task sorts at most about one output file of data.

    A file cannot span table partitions, so each partition that fits in one file gets its own task. Larger ones are
    range-partitioned by key.
    """
    df = layout.with_partitions(df)
    columns = layout.partition_columns
    counts_df = df.groupBy(struct(*columns).alias("_folder")).count()
    row_counts = dict(counts_df.collect())
    files_per_row = estimated_file_count / max(1, sum(row_counts.values()))
    small_parts = [
        part for part, row_count in row_counts.items() if row_count * files_per_row <= 1
    ]
    large_rows = sum(row_counts.values()) - sum(
        row_counts[part] for part in small_parts
    )

    tasks_df = df.sparkSession.createDataFrame(
        [(part, i) for i, part in enumerate(small_parts)], counts_df.schema
    )
    tasks_df = broadcast(tasks_df.toDF("_folder", "_task"))
    assigned_df = (
        df.withColumn("_folder", struct(*columns))
        .join(tasks_df, "_folder", "left")
        .drop("_folder")
    )
    result_df = assigned_df.filter(isnotnull("_task")).repartitionById(
        max(1, len(small_parts)), col("_task").cast("int")
    )
    if large_rows:
        large_df = assigned_df.filter(isnull("_task"))
        result_df = result_df.union(
            large_df.repartitionByRange(
                math.ceil(large_rows * files_per_row), *columns, *layout.keys
            )
        )
    return result_df.drop("_task")


def _checksum(df: DataFrame) -> Row:
    return df.agg(
        count("*"), F.sum(fingerprint(*df.columns).cast("decimal(20,0)"))
    ).first()
