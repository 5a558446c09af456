"""Compact hashes of values that are too large to shuffle."""

from pyspark.sql import Column
from pyspark.sql.functions import isnull, octet_length, sha2, unhex, when, xxhash64

DIGEST_BYTES = 32


def digest(value: Column) -> Column:
    """Return a binary value unchanged if it is shorter than 32 bytes, otherwise its 32-byte SHA-256 hash."""
    return when(octet_length(value) < DIGEST_BYTES, value).otherwise(
        unhex(sha2(value, 256))
    )


def fingerprint(*columns: str) -> Column:
    """Return a 64-bit hash of the columns that, unlike plain ``xxhash64``, is sensitive to the position of nulls."""
    return xxhash64(*columns, *(isnull(column) for column in columns))
