"""Shared column expressions and join keys for document operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

KEY_COLUMNS = ["key_id", "key_hash"]
# Maximum number of rows (two longs each) in the bitmap that ``split_by_candidate_keys`` broadcasts.
BITMAP_WORDS = 1 << 20


def doc_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def text_or_empty() -> Column:
    return coalesce(col("text"), lit("")).alias("text")


def build_row_key() -> list[Column]:
    """Build the ``KEY_COLUMNS`` expressions. Keys are never null and match only for rows with the same id and text."""
    return [
        coalesce(doc_id(), lit(0)).alias("key_id"),
        xxhash64("text", doc_id()).alias("key_hash"),
    ]


def with_row_key(docs: DataFrame) -> DataFrame:
    """Return ``KEY_COLUMNS`` plus the original columns, nested in a ``row`` struct to avoid name collisions."""
    return docs.select(*build_row_key(), struct("*").alias("row"))


def split_by_candidate_keys(
    df: DataFrame, keys: DataFrame, key_count: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose ``KEY_COLUMNS`` may appear in ``keys`` and rows that definitely do not match.

    Only the candidates need to be shuffled for a join. The split uses a fixed-size bitmap whose false positive rate
    grows as it fills. If ``key_count`` (the row count of ``keys``) would saturate it, the bitmap is skipped and all
    rows are returned as candidates.
    """
    if key_count > 64 * BITMAP_WORDS:
        return df, df.limit(0)
    word_index = pmod(shiftright("key_hash", 6), BITMAP_WORDS)
    bit_mask = expr("shiftleft(1L, int(key_hash & 63))")
    bitmap = broadcast(
        keys.groupBy(word_index.alias("_word")).agg(bit_or(bit_mask).alias("_bits"))
    )
    is_set = (word_index == col("_word")) & (bit_mask.bitwiseAND(col("_bits")) != 0)
    return df.join(bitmap, is_set, "left_semi"), df.join(bitmap, is_set, "left_anti")


def bounded_sample(
    df: DataFrame, row_count: int, max_rows: int, seed: int
) -> DataFrame:
    """Return a deterministic, hash-based sample of at most ``max_rows`` of the ``row_count`` rows in ``df``."""
    sample_key = pmod(xxhash64(lit(seed), *df.columns), lit(max(row_count, 1)))
    return (
        df.filter(sample_key < 2 * max_rows)
        .orderBy(sample_key, *df.columns)
        .limit(max_rows)
    )
