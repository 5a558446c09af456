"""Size shuffle partitions by row count.

Adaptive query execution sizes tasks by compressed bytes. Narrow rows need many times that much memory in a hash
table or a sort, especially if the task explodes them or passes them through several such operators.
"""

from math import ceil

from pyspark.sql import DataFrame

ROWS_PER_TASK = 500_000


def repartition_by_row_count(rows: DataFrame, row_count: int, *keys: str) -> DataFrame:
    """Repartition ``rows`` by ``keys``, sized for processing ``row_count`` rows in total. Keys must not be skewed."""
    if row_count <= ROWS_PER_TASK:
        return rows.repartition(*keys)
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(max(parallelism, ceil(row_count / ROWS_PER_TASK)), *keys)
