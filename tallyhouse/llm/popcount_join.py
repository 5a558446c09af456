"""Hamming distance similarity join for 64-bit fingerprints, based on per-segment popcounts.

Each fingerprint is embedded as a vector of segment popcounts. Flipping a bit changes one count by one, so the Manhattan
distance between vectors is a lower bound on the Hamming distance. The vectors are range-joined on grids: with the
coordinates partitioned into blocks, two vectors within distance ``d`` differ in at most ``d`` blocks, and so share a
cell in the grid over the remaining blocks. Pairs in a cell that pass the Manhattan distance filter are then verified
by exact Hamming distance.

Large clusters of near-duplicates produce skewed cells. These are salted into buckets and first joined within each
bucket, which connects most of the cluster. Only fingerprints still outside a cell's largest connected component then
need to be compared against its other buckets.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    explode,
    expr,
    lit,
    max_by,
    pmod,
    xxhash64,
)

from tallyhouse.llm.execution import Batches, map_batches, rebatch_by_key
from tallyhouse.operators.graph import connected_components
from tallyhouse.operators.skew import lookup_join
from tallyhouse.storage.scratch import materialize, materialize_counted

MAX_CELL_SIZE = 1_024
# Shuffling one extra replica of a fingerprint costs about as much as comparing it with this many candidates.
CANDIDATES_PER_REPLICA = 64


@dataclass(frozen=True)
class Grids:
    """Grids for finding pairs within Hamming distance ``max_distance``. Shorter segments give more selective cells."""

    max_distance: int
    segment_bits: int = 2

    def __post_init__(self) -> None:
        if (
            self.segment_bits not in (2, 4, 8, 16)
            or not 0 <= self.max_distance < self._segments
        ):
            raise ValueError(
                "segments have 2, 4, 8 or 16 bits, and must outnumber the bits that may differ"
            )

    @property
    def _segments(self) -> int:
        return 64 // self.segment_bits

    def embed(self, fingerprint_col: str) -> Column:
        """Pack the segment popcounts into one long in unary, so that Manhattan distance is the popcount of an XOR."""
        segment_mask = (1 << self.segment_bits) - 1
        unary_exprs = [
            f"shiftleft(shiftleft(1L, bit_count(shiftright({fingerprint_col}, {shift}) & {segment_mask})) - 1, {shift})"
            for shift in range(0, 64, self.segment_bits)
        ]
        return expr(" | ".join(unary_exprs))

    def masks(self, fingerprint_count: int) -> list[int]:
        """Return one bitmask per grid that selects the cell key from an embedding. Larger inputs use more, finer grids."""
        collision_prob = (
            comb(2 * self.segment_bits, self.segment_bits) / 4**self.segment_bits
        )

        def estimate_cost(n_blocks: int) -> float:
            dimensions = self._segments * (n_blocks - self.max_distance) / n_blocks
            expected_candidates = fingerprint_count * collision_prob**dimensions
            return comb(n_blocks, self.max_distance) * (
                CANDIDATES_PER_REPLICA + expected_candidates
            )

        block_count = min(
            range(self.max_distance + 1, self._segments + 1), key=estimate_cost
        )
        segment_masks = [
            (1 << self.segment_bits) - 1 << shift
            for shift in range(0, 64, self.segment_bits)
        ]
        block_masks = [
            sum(segment_masks[start::block_count]) for start in range(block_count)
        ]
        masks = list(
            map(sum, combinations(block_masks, block_count - self.max_distance))
        )
        return np.array(masks, np.uint64).view(np.int64).tolist()


def cluster_fingerprints(fingerprints: DataFrame, grids: Grids) -> DataFrame:
    """Return each distinct ``fingerprint`` that has a match, with its connected component's minimum as ``group``."""
    points = (
        fingerprints.select("fingerprint")
        .distinct()
        .withColumn("counts", grids.embed("fingerprint"))
    )
    points, point_count = materialize_counted(points, "points")
    replicated = points.select(
        "*", explode(lit(grids.masks(point_count)).cast("array<long>")).alias("mask")
    )
    cells = replicated.selectExpr(
        "xxhash64(mask, counts & mask) AS cell", "counts", "fingerprint"
    )
    bucket_counts = cells.groupBy("cell").agg(
        ceil(F.count("*") / MAX_CELL_SIZE).alias("parts")
    )
    skewed_cells, skewed_count = materialize_counted(
        bucket_counts.filter("parts > 1"), "crowded-cells"
    )
    if skewed_count == 0:
        return _find_components(_find_spanning_edges(cells, grids))

    salted = lookup_join(cells, skewed_cells, skewed_count, "cell", "left").withColumn(
        "part", _hash_bucket("parts")
    )
    intra_bucket_edges = _find_spanning_edges(
        salted.withColumn("cell", xxhash64("cell", "part")), grids
    )
    components = materialize(_find_components(intra_bucket_edges), "groups")
    members = salted.filter("parts > 1").join(components, "fingerprint", "left")
    members = materialize(
        members.withColumn("group", coalesce("group", "fingerprint")), "crowded-points"
    )
    unresolved_cells, unresolved_count = materialize_counted(
        _find_multi_component_cells(members), "unsettled-cells"
    )
    if unresolved_count == 0:
        return components
    subcells = _strays_with_each_part(
        lookup_join(members, unresolved_cells, unresolved_count, "cell")
    )
    return _find_components(_find_spanning_edges(subcells, grids).union(components))


def _find_components(edges: DataFrame) -> DataFrame:
    return connected_components(edges.withColumn("weight", lit(1))).selectExpr(
        "node AS fingerprint", "group"
    )


def _hash_bucket(count: str) -> Column:
    return pmod(xxhash64("cell", "fingerprint"), count)


def _find_multi_component_cells(members: DataFrame) -> DataFrame:
    """Return the cells that contain multiple components.

    ``largest`` identifies the largest component, and ``stray_parts`` is the bucket count for the members outside it.
    """
    remaining_count = F.sum("count") - F.max("count")
    return (
        members.groupBy("cell", "group")
        .count()
        .groupBy("cell")
        .agg(
            max_by("group", "count").alias("largest"),
            ceil(remaining_count / MAX_CELL_SIZE).alias("stray_parts"),
        )
        .filter("stray_parts > 0")
    )


def _strays_with_each_part(members: DataFrame) -> DataFrame:
    """Build subcells pairing each bucket of members outside the largest component with each bucket of the full cell."""
    replicated_members = members.withColumn(
        "stray_part", expr("explode(sequence(0, stray_parts - 1))")
    )
    remaining = members.filter("group != largest").withColumn(
        "stray_part", _hash_bucket("stray_parts")
    )
    replicated_remaining = remaining.withColumn(
        "part", expr("explode(sequence(0, parts - 1))")
    )
    return replicated_members.unionByName(replicated_remaining).withColumn(
        "cell", xxhash64("cell", "part", "stray_part")
    )


def _find_spanning_edges(cells: DataFrame, grids: Grids) -> DataFrame:
    """Return (``src``, ``dst``) edges that preserve the connectivity of matches within cells, at most one per row."""

    def join_cells(batches: Batches) -> Batches:
        for batch in rebatch_by_key(batches, "cell"):
            cell_ids, popcounts, fingerprints = (
                column.to_numpy() for column in batch.columns
            )
            unique_fingerprints, node_ids = np.unique(fingerprints, return_inverse=True)
            roots = np.arange(len(unique_fingerprints))
            for left, right in _iter_cell_edges(
                cell_ids,
                popcounts.view(np.uint64),
                fingerprints.view(np.uint64),
                grids.max_distance,
            ):
                roots = _union_components(roots, node_ids[left], node_ids[right])
            non_root = roots != np.arange(len(unique_fingerprints))
            yield pa.record_batch(
                {
                    "src": unique_fingerprints[non_root],
                    "dst": unique_fingerprints[roots[non_root]],
                }
            )

    sorted_cells = (
        cells.select("cell", "counts", "fingerprint")
        .repartition("cell")
        .sortWithinPartitions("cell")
    )
    return map_batches(sorted_cells, join_cells, "src long, dst long")


def _iter_cell_edges(
    cell_ids: np.ndarray,
    popcounts: np.ndarray,
    fingerprints: np.ndarray,
    max_distance: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of matching pairs within each cell, one row offset at a time. Rows must be sorted by cell."""
    cell_ends = np.searchsorted(cell_ids, cell_ids, "right")
    rows, offset = np.arange(len(cell_ids)), 1
    while len(rows := rows[rows + offset < cell_ends[rows]]):
        candidates = rows[
            np.bitwise_count(popcounts[rows] ^ popcounts[rows + offset]) <= max_distance
        ]
        matches = candidates[
            np.bitwise_count(
                fingerprints[candidates] ^ fingerprints[candidates + offset]
            )
            <= max_distance
        ]
        yield matches, matches + offset
        offset += 1


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Union the components of each ``left``/``right`` pair and return each node's root (its component's minimum)."""
    while not np.array_equal(left := roots[left], right := roots[right]):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
