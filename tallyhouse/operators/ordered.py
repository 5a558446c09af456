"""Running totals and ``lead`` over groups of any size.

A plain window processes each group in a single task. Here the rows are range-partitioned into chunks of similar
size, the window runs within each chunk, and one carry row per chunk boundary propagates the result. Keys must not
be null, and the sort order should be unique within a group, because tied rows land in the same chunk.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    isnotnull,
    lead,
    lit,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from tallyhouse.storage.scratch import materialize


def _with_chunk_id(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add the range partition ID as ``_chunk``. Materialized because the range bounds change on every evaluation."""
    return materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_chunk", spark_partition_id()
        ),
        "chunks",
    )


def _join_carries(
    chunked: DataFrame, carries: DataFrame, keys: Sequence[str]
) -> DataFrame:
    # Safe to broadcast: only a chunk's first and last groups can span chunks, so it has at most two carry rows.
    return chunked.join(
        broadcast(carries.filter(isnotnull("_carry"))), [*keys, "_chunk"], "left"
    )


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    columns: Sequence[str],
) -> DataFrame:
    """Add ``running_<column>``, the group's cumulative sum including the current row, and ``total_<column>``,
    the group total, for each of ``columns``. The columns must not contain nulls.
    """
    if not keys:
        return running_totals(
            df.withColumn("_all", lit(0)), ["_all"], order_by, columns
        ).drop("_all")

    chunked = _with_chunk_id(df, keys, order_by)
    group_window = Window.partitionBy(*keys)
    preceding_chunks_window = group_window.orderBy("_chunk").rowsBetween(
        Window.unboundedPreceding, -1
    )
    chunk_window = Window.partitionBy(*keys, "_chunk")
    running_window = chunk_window.orderBy(*order_by).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )

    local_sums, offsets = {}, []
    for name in columns:
        local_sums[f"running_{name}"] = F.sum(name).over(running_window)
        local_sums[f"total_{name}"] = F.sum(name).over(chunk_window)
        offsets.append(
            F.sum(name).over(preceding_chunks_window).alias(f"running_{name}")
        )
        offsets.append(
            (F.sum(name).over(group_window) - col(name)).alias(f"total_{name}")
        )

    carry = when(count("*").over(group_window) > 1, struct(*offsets))
    chunk_sums = chunked.groupBy(*keys, "_chunk").agg(
        *(F.sum(name).alias(name) for name in columns)
    )
    with_carries = _join_carries(
        chunked, chunk_sums.select(*keys, "_chunk", carry.alias("_carry")), keys
    )
    sums = [
        (value + zeroifnull(f"_carry.{name}")).alias(name)
        for name, value in local_sums.items()
    ]
    return with_carries.select(*df.columns, *sums)


def with_next_row(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add a ``next`` struct holding the group's next row in ascending ``order_by`` order, or null for the last row."""
    chunked = _with_chunk_id(df, keys, order_by)
    row_struct = struct(
        *order_by, *(name for name in df.columns if name not in (*keys, *order_by))
    )
    next_chunk_head = lead("_head").over(Window.partitionBy(*keys).orderBy("_chunk"))
    carries = (
        chunked.groupBy(*keys, "_chunk")
        .agg(F.min(row_struct).alias("_head"))
        .select(*keys, "_chunk", next_chunk_head.alias("_carry"))
    )

    next_in_chunk = lead(row_struct).over(
        Window.partitionBy(*keys, "_chunk").orderBy(*order_by)
    )
    return _join_carries(chunked, carries, keys).select(
        *df.columns, coalesce(next_in_chunk, "_carry").alias("next")
    )
