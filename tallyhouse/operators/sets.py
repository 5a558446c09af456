"""Table union and reconciliation."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    inline,
    least,
    lit,
    struct,
    when,
    zeroifnull,
)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def reconcile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compare two or more tables with the same columns, using null-safe equality.

    Returns one row per ``table_name`` with its ``row_count`` and ``unmatched_rows``, the number of its rows that
    are missing from at least one other table.
    """
    columns = next(iter(tables.values())).columns
    count_columns = [f"_copies_{index}" for index in range(len(tables))]
    labelled = union_all(
        df.withColumn("_table", lit(index)) for index, df in enumerate(tables.values())
    )
    counts_per_row = labelled.groupBy(*columns).agg(
        *(
            count_if(col("_table") == index).alias(name)
            for index, name in enumerate(count_columns)
        )
    )

    is_unmatched = least(*count_columns) == 0
    reports = [
        struct(
            lit(table_name).alias("table_name"),
            zeroifnull(F.sum(name)).alias("row_count"),
            zeroifnull(F.sum(when(is_unmatched, col(name)))).alias("unmatched_rows"),
        )
        for table_name, name in zip(tables, count_columns)
    ]
    return counts_per_row.agg(array(*reports).alias("reports")).select(
        inline("reports")
    )
