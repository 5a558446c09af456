"""Joins that keep tasks balanced when the join keys are skewed.

Adaptive query execution splits a skewed join only if both inputs come directly from a shuffle and nothing downstream
relies on the join's partitioning. Joins next to a deduplication or an aggregation meet neither condition, so they
are salted here.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    ceil,
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

ROWS_PER_SALT = 200_000
MAX_SALTS = 8_192
MAX_HOT_KEYS = 10_000
MAX_BROADCAST_KEYS = 1_000_000
FILTER_WORDS = 1 << 20


def fits_broadcast(key_count: int) -> bool:
    return key_count <= MAX_BROADCAST_KEYS


def salt_count(row_count: Column) -> Column:
    """Return the number of salt buckets for a key with ``row_count`` rows."""
    return least(ceil(row_count / ROWS_PER_SALT), lit(MAX_SALTS))


def _find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys with too many rows for one task, and the number of salt buckets each needs.

    The result is capped at ``MAX_HOT_KEYS``, so it is safe to broadcast. Any key beyond the cap holds less than
    1 / ``MAX_HOT_KEYS`` of the rows and is joined unsalted.
    """
    return (
        rows.groupBy(*keys)
        .agg(count("*").alias("_rows"))
        .filter(col("_rows") > ROWS_PER_SALT)
        .orderBy(desc("_rows"), *keys)
        .limit(MAX_HOT_KEYS)
        .select(*keys, salt_count(col("_rows")).alias("_salts"))
    )


def salt(salt_count_column: str, *row_columns: Column | str) -> Column:
    """Assign a salt bucket by hashing ``row_columns``, so the salt is deterministic across task retries."""
    return when(
        col(salt_count_column) > 1, pmod(xxhash64(*row_columns), salt_count_column)
    ).otherwise(0)


def explode_salts(salt_count_column: str) -> Column:
    """Replicate a row once for each possible value of ``salt``."""
    return explode(sequence(lit(0), greatest(salt_count_column, lit(1)) - 1))


def _join_with_salts(
    skewed: DataFrame, lookup: DataFrame, keys: list[str], how: str, hot_keys: DataFrame
) -> DataFrame:
    has_null_key = reduce(or_, (isnull(key) for key in keys))
    # Hash the source partition ID too, so duplicate rows from different partitions can get different salts.
    hash_columns = [*skewed.columns, spark_partition_id()]
    row_salt = when(has_null_key, xxhash64(*hash_columns)).otherwise(
        salt("_salts", *hash_columns)
    )
    salted = skewed.join(broadcast(hot_keys), keys, "left").withColumn(
        "_salt", row_salt
    )
    replicated = lookup.join(broadcast(hot_keys), keys, "left").withColumn(
        "_salt", explode_salts("_salts")
    )
    return (
        salted.drop("_salts")
        .join(replicated.drop("_salts"), [*keys, "_salt"], how)
        .drop("_salt")
    )


def _may_have_hot_keys(row_count: int | None) -> bool:
    return row_count is None or row_count > ROWS_PER_SALT


def salted_join(
    skewed: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    row_count: int | None = None,
) -> DataFrame:
    """Compute ``skewed.join(lookup, on, how)``, salting the hot keys of ``skewed`` to spread them across tasks.

    Only the ``lookup`` rows of hot keys are replicated. ``row_count`` is an optional upper bound on the rows per
    key in ``skewed``; if it is too low for any key to be hot, hot key detection is skipped.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"a {how} join would return the replicated lookup rows more than once"
        )
    keys = [on] if isinstance(on, str) else list(on)
    if not _may_have_hot_keys(row_count):
        return skewed.join(lookup, keys, how)
    return _join_with_salts(skewed, lookup, keys, how, _find_hot_keys(skewed, keys))


def salted_lookups(
    skewed: DataFrame, lookups: Mapping[str, DataFrame], row_count: int | None = None
) -> DataFrame:
    """Apply an inner ``salted_join`` on each join key in ``lookups``, such as both endpoints of an edge.

    Hot keys are always detected on the original ``skewed`` input, so no join is computed twice.
    """
    joined = skewed
    for key, lookup in lookups.items():
        if _may_have_hot_keys(row_count):
            joined = _join_with_salts(
                joined, lookup, [key], "inner", _find_hot_keys(skewed, [key])
            )
        else:
            joined = joined.join(lookup, key)
    return joined


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    lookup_count: int,
    on: str | Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``rows`` to a ``lookup`` of at most ``lookup_count`` narrow, fixed-width rows.

    A small lookup is broadcast to avoid shuffling ``rows``. A large one falls back to a salted join.
    """
    if fits_broadcast(lookup_count):
        return rows.join(broadcast(lookup), on, how)
    return salted_join(rows, lookup, on, how)


def filter_by_keys(rows: DataFrame, keys: DataFrame, key_count: int) -> DataFrame:
    """Semi-join ``rows`` to ``keys``, which must have numeric key columns and at most ``key_count`` rows."""
    return lookup_join(rows, keys, key_count, keys.columns, "left_semi").select(
        rows.columns
    )


def bloom_filter_by_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Filter ``rows`` by any number of integer ``keys`` without shuffling ``rows``, allowing false positives.

    The keys are broadcast as a Bloom filter, in which each key sets three bits in one of ``FILTER_WORDS`` words. The
    false positive rate is low up to about ten million keys and rises gradually beyond that.
    """
    hash_sql = f"xxhash64({', '.join(f'bigint(`{name}`)' for name in keys.columns)})"
    word_index = expr(f"pmod({hash_sql}, {FILTER_WORDS})")
    mask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({hash_sql}, {shift}) & 63))"
            for shift in (40, 48, 56)
        )
    )
    bloom_filter = keys.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == col("_word")) & (
        col("_bits").bitwiseAND(mask) == mask
    )
    return rows.join(broadcast(bloom_filter), might_contain, "left_semi")


def prefilter(rows: DataFrame, keys: DataFrame, key_count: int) -> DataFrame:
    """Apply ``filter_by_keys`` if the keys can be broadcast, otherwise ``bloom_filter_by_keys``.

    The caller must discard false positives downstream.
    """
    return (
        filter_by_keys(rows, keys, key_count)
        if fits_broadcast(key_count)
        else bloom_filter_by_keys(rows, keys)
    )
