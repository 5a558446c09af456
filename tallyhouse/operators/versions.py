"""Deduplicate rows, keeping the latest version per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, col, count_if, struct

from tallyhouse.functions.hashing import fingerprint
from tallyhouse.operators.skew import filter_by_keys
from tallyhouse.storage.scratch import materialize, materialize_with


def latest_version(
    df: DataFrame, key: str, timestamp: Column, columns: Sequence[str]
) -> DataFrame:
    """Return ``key`` and ``columns`` from the row with the latest ``timestamp`` for each key.

    Ties are broken by the greatest row, comparing the columns of ``df`` from left to right with nulls lowest.
    Columns after the last requested one cannot affect the result and are pruned. Partial aggregation deduplicates
    each key within a task before the shuffle.
    """
    last_requested_index = max(df.columns.index(name) for name in (key, *columns))
    tiebreak_columns = [
        name for name in df.columns[: last_requested_index + 1] if name != key
    ]
    latest = df.groupBy(key).agg(
        F.max(struct(timestamp.alias("_time"), *tiebreak_columns)).alias("winner")
    )
    return latest.select(key, *(f"winner.{name}" for name in columns))


def latest_version_excluding_column(
    df: DataFrame, key: str, timestamp: Column, columns: Sequence[str], bulky: str
) -> DataFrame:
    """Compute ``latest_version`` when a large, unrequested column (``bulky``) precedes some of the requested ones.

    The large column is read only to resolve keys whose latest rows tie on every column before it and differ in a
    requested column after it. The result is materialized, so it is cheap to reuse.
    """
    leading_columns = [
        name for name in df.columns[: df.columns.index(bulky)] if name != key
    ]
    trailing_columns = [name for name in columns if name not in leading_columns]
    sort_columns = [timestamp.alias("_time"), *leading_columns]
    content_hash = fingerprint(*trailing_columns)

    # Tied rows have identical trailing columns if and only if their maximum and minimum fingerprints are equal.
    extremes = df.groupBy(key).agg(
        F.max(
            struct(*sort_columns, content_hash.alias("_content"), *trailing_columns)
        ).alias("greatest"),
        F.max(struct(*sort_columns, bitwise_not(content_hash).alias("_content"))).alias(
            "least"
        ),
    )
    is_unresolved = col("greatest._content") != bitwise_not("least._content")
    latest = extremes.select(
        key,
        *(f"greatest.{name}" for name in columns),
        is_unresolved.alias("_undecided"),
    )
    latest, unresolved_count = materialize_with(
        latest, "versions", count_if("_undecided")
    )
    if unresolved_count == 0:
        return latest.drop("_undecided")

    unresolved_keys = latest.filter("_undecided").select(key)
    resolved_ties = latest_version(
        filter_by_keys(df, unresolved_keys, unresolved_count), key, timestamp, columns
    )
    return (
        latest.filter("NOT _undecided")
        .drop("_undecided")
        .unionByName(materialize(resolved_ties, "ties"))
    )
