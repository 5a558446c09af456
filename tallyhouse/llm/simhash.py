"""Near-duplicate document detection with SimHash (Charikar, 2002)."""

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, struct
from xxhash import xxh64_intdigest

from tallyhouse.llm.documents import KEY_COLUMNS, doc_id, with_row_key, build_row_key
from tallyhouse.llm.execution import apply_to_texts, reduce_scratch_usage
from tallyhouse.llm.popcount_join import Grids, cluster_fingerprints
from tallyhouse.operators.skew import salted_join
from tallyhouse.storage.scratch import materialize, materialize_counted

HASH_SEED = 42

_BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
    np.float64
)
_BYTE_LANES = np.arange(0, 8 * 256, 256)


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
    byte_counts = np.bincount(
        (hashes.view(np.uint8).reshape(-1, 8) + _BYTE_LANES).ravel(), minlength=8 * 256
    )
    bit_counts = byte_counts.reshape(8, 256) @ _BITS_OF_BYTE
    return np.packbits(2 * bit_counts > len(hashes)).view(np.int64).item()


def fingerprint(text: Column, shingle_words: int = 4) -> Column:
    """Return the text's SimHash as a long. A bit is set if it is set in more than half of the XXH64 shingle hashes.

    Words are split on ASCII whitespace, and only A-Z are lowercased. A text with fewer than ``shingle_words`` words
    is a single shingle, and a text without words has fingerprint 0.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _compute_simhash(text, shingle_words)
                for text in texts.cast(pa.binary()).to_pylist()
            ],
            pa.int64(),
        )

    return apply_to_texts(compute_fingerprints, "long", text)


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (the smallest id in its connected component).

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. Texts without words, including
    null and empty ones, are treated like any other. ``component_id`` is null if every id in the group is null.
    """
    fingerprints, row_count, fingerprint_groups = _compute_fingerprint_groups(
        docs, shingle_words, max_distance
    )
    components = fingerprint_groups.groupBy("group").agg(
        F.min("doc_id").alias("component_id")
    )
    component_lookup = salted_join(
        fingerprint_groups.select("fingerprint", "group"),
        components,
        "group",
        row_count=row_count,
    )
    joined = salted_join(
        fingerprints, component_lookup, "fingerprint", row_count=row_count
    )
    return joined.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row per group from ``find_near_duplicate_groups``, choosing the smallest id (nulls last)."""
    _, _, fingerprint_groups = _compute_fingerprint_groups(
        docs, shingle_words, max_distance
    )
    canonical_keys = (
        fingerprint_groups.groupBy("group")
        .agg(F.min("first_row").alias("first_row"))
        .select("first_row.*")
    )
    return (
        with_row_key(docs)
        .dropDuplicates(KEY_COLUMNS)
        .join(canonical_keys, KEY_COLUMNS)
        .select("row.*")
    )


def _compute_fingerprint_groups(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, int, DataFrame]:
    """Return the per-row fingerprints, the row count, and the deduplicated fingerprints with their ``group``."""
    with reduce_scratch_usage(docs.sparkSession):
        fingerprints = docs.select(
            doc_id(),
            *build_row_key(),
            fingerprint(col("text"), shingle_words).alias("fingerprint")
        )
        fingerprints, row_count = materialize_counted(fingerprints, "fingerprints")
        groups = cluster_fingerprints(fingerprints, Grids(max_distance))
        distinct_fingerprints = fingerprints.groupBy("fingerprint").agg(
            F.min("doc_id").alias("doc_id"),
            F.min(struct(isnull("doc_id").alias("no_id"), *KEY_COLUMNS)).alias(
                "first_row"
            ),
        )
        fingerprint_groups = distinct_fingerprints.join(
            groups, "fingerprint", "left"
        ).withColumn("group", coalesce("group", "fingerprint"))
        return fingerprints, row_count, materialize(fingerprint_groups, "classes")
