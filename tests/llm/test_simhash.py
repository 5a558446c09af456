"""Tests for SimHash fingerprints and near-duplicate groups against brute-force pairwise comparison."""

import re
import string
from itertools import combinations
from random import Random

import pytest
from pyspark.sql.functions import xxhash64
from xxhash import xxh64_intdigest

from tallyhouse.llm import popcount_join, simhash
from tallyhouse.llm.popcount_join import Grids, cluster_fingerprints
from tests.builders import make_dataframe
from tests.comparison import collect_sorted
from tests.llm.corpus import (
    documents,
    sort_rows,
    edge_case_documents,
    generate_text,
    with_clashing_columns,
)


def signed(value):
    return value - (value >> 63 << 64)


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def reference_fingerprint(text):
    lowercased = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingle_starts = range(max(len(words) - 3, 1) if words else 0)
    shingle_hashes = [
        f"{xxh64_intdigest(' '.join(words[start : start + 4]).encode(), 42):064b}"
        for start in shingle_starts
    ]
    return signed(
        sum(
            (2 * bits.count("1") > len(shingle_hashes)) << 63 - position
            for position, bits in enumerate(zip(*shingle_hashes))
        )
    )


def reference_groups(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return components


def brute_force_duplicate_groups(fingerprints, max_distance):
    return reference_groups(
        fingerprints,
        (
            pair
            for pair in combinations(set(fingerprints), 2)
            if hamming_distance(*pair) <= max_distance
        ),
    )


def documents_with_near_duplicates():
    original = generate_text(20, 600)
    variants = [
        (30 + i, f"{original.upper() if i == 3 else original} more {i}")
        for i in range(5)
    ]
    return [
        *edge_case_documents(),
        (20, original),
        (21, original.replace(" ", "\t ")),
        (None, original),
        *variants,
    ]


def test_near_duplicate_groups_match_brute_force(spark):
    rows = [
        (doc_id, reference_fingerprint(text))
        for doc_id, text in documents_with_near_duplicates()
    ]
    groups = brute_force_duplicate_groups([fingerprint for _, fingerprint in rows], 4)
    expected = [
        (
            doc_id,
            fingerprint,
            min(
                (
                    other_id
                    for other_id, other_fingerprint in rows
                    if other_fingerprint in groups[fingerprint] and other_id is not None
                ),
                default=None,
            ),
        )
        for doc_id, fingerprint in rows
    ]
    actual = collect_sorted(
        simhash.find_near_duplicate_groups(
            with_clashing_columns(documents(spark, documents_with_near_duplicates()))
        )
    )
    assert actual == sort_rows(expected)
    assert {doc_id for doc_id, _, group_id in actual if group_id == 20} >= {
        None,
        20,
        21,
        30,
        31,
    }


def test_deduplication_keeps_one_row_per_group_and_preserves_schema(spark, as_if_large):
    docs_df = with_clashing_columns(documents(spark, documents_with_near_duplicates()))
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert [doc_id for (doc_id,) in collect_sorted(deduplicated_df, "doc_id")] == [
        None,
        -(2**63),
        0,
        1,
        2,
        5,
        6,
        7,
        7,
        20,
        33,
        2**63 - 1,
    ]


@pytest.mark.parametrize("grids", [Grids(4), Grids(3, segment_bits=8), Grids(0)])
def test_clusters_match_brute_force_with_skewed_cells(
    spark, as_if_large, monkeypatch, grids
):
    monkeypatch.setattr(popcount_join, "MAX_CELL_SIZE", 10)
    rng = Random(4)
    fingerprints = [rng.getrandbits(64) for _ in range(40)]
    for _ in range(500):
        flipped_bits = rng.sample(
            range(64) if rng.random() < 0.5 else range(14), rng.randrange(7)
        )
        fingerprints.append(
            rng.choice([fingerprints[0], rng.choice(fingerprints)])
            ^ sum(1 << bit for bit in flipped_bits)
        )
    fingerprints = list(map(signed, fingerprints))
    expected = {
        fingerprint: min(group)
        for fingerprint, group in brute_force_duplicate_groups(
            fingerprints, grids.max_distance
        ).items()
        if len(group) > 1
    }
    assert (
        dict(
            collect_sorted(
                cluster_fingerprints(
                    make_dataframe(spark, "fingerprint long", zip(fingerprints)), grids
                )
            )
        )
        == expected
    )


def test_dense_group_is_clustered_without_pairwise_partition_comparison(
    spark, monkeypatch
):
    monkeypatch.setattr(popcount_join, "_strays_with_each_part", None)
    groups_df = cluster_fingerprints(spark.range(2**14).toDF("fingerprint"), Grids(4))
    assert collect_sorted(groups_df.groupBy("group").count()) == [(0, 2**14)]


@pytest.mark.parametrize("bits", [2, 4, 8, 16])
def test_embedding_hamming_distance_equals_popcount_manhattan_distance(spark, bits):
    def get_segment_popcounts(value):
        return [
            (value >> offset & 2**bits - 1).bit_count() for offset in range(0, 64, bits)
        ]

    embeddings_df = (
        spark.range(30)
        .select(xxhash64("id").alias("bits"))
        .select("bits", Grids(3, bits).embed("bits"))
    )
    for (left, left_embedding), (right, right_embedding) in combinations(
        embeddings_df.collect(), 2
    ):
        manhattan_distance = sum(
            abs(a - b)
            for a, b in zip(get_segment_popcounts(left), get_segment_popcounts(right))
        )
        assert (
            hamming_distance(left_embedding, right_embedding)
            == manhattan_distance
            <= hamming_distance(left, right)
        )


@pytest.mark.parametrize(
    ("count", "grid_count"), [(1_000, 5), (10**6, 15), (3 * 10**10, 330)]
)
def test_any_four_bit_difference_is_masked_by_some_grid_at_any_scale(count, grid_count):
    masks, rng = Grids(4).masks(count), Random(1)
    assert len(masks) == grid_count
    for _ in range(500):
        differing_bits = sum(3 << 2 * segment for segment in rng.sample(range(32), 4))
        assert any(mask & differing_bits == 0 for mask in masks)


def test_empty_input_returns_no_groups(no_docs):
    assert simhash.find_near_duplicate_groups(no_docs).collect() == []
