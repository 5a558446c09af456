"""Row-level upsert logic, independent of storage.

As in SQL's MERGE, an update replaces the rows with matching keys regardless of its age, and null keys never match.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, row_number

# Optional tombstone column on updates. When true, the update only deletes the matching rows.
DELETED = "_deleted"


def _has_null(keys: Sequence[str]) -> Column:
    return reduce(or_, map(isnull, keys))


def is_duplicate_key(keys: Sequence[str]) -> Column:
    """Flag all but one row per non-null key. Adds no shuffle if the input comes directly from grouping by the key."""
    return (
        row_number().over(Window.partitionBy(*keys).orderBy(*keys)) > 1
    ) & ~_has_null(keys)


def without_deleted(updates: DataFrame) -> DataFrame:
    """Drop tombstone rows and the ``DELETED`` column, if present."""
    return (
        updates.filter(~col(DELETED)).drop(DELETED)
        if DELETED in updates.columns
        else updates
    )


def upsert(
    target: DataFrame, updates: DataFrame, keys: Sequence[str], spread_by: Sequence[str]
) -> DataFrame:
    """Upsert any number of ``updates`` into ``target`` and return the result partitioned by ``spread_by``.

    The ``spread_by`` columns must be functionally dependent on ``keys``. A single shuffle both matches the rows and
    partitions them for writing, whereas a join would need a second one.
    """
    existing = (
        target.withColumn(DELETED, lit(False)) if DELETED in updates.columns else target
    )
    combined = existing.withColumn("_update", lit(False)).unionByName(
        updates.withColumn("_update", lit(True))
    )
    is_updated = F.max("_update").over(
        Window.partitionBy(*spread_by, *keys)
    ) & ~_has_null(keys)
    flagged = combined.repartition(*spread_by).withColumn(
        "_stays", col("_update") | ~is_updated
    )
    return without_deleted(flagged.filter("_stays")).select(target.columns)
