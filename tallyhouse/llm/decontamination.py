"""Detect documents that contain benchmark test items, even if reordered or with different case and punctuation.

Documents and items are joined on seeds: word n-grams of the minimum tile length. Pairs whose shared seeds could reach
the coverage threshold are verified by tiling (see ``tiling``). Each document's candidate items are grouped into
bundles, so a page containing an entire benchmark is neither read once per item nor processed by a single task.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    expr,
    inline,
    isnotnull,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tallyhouse.llm.arrays import lengths_to_offsets, offsets_to_row_indices
from tallyhouse.llm.documents import (
    KEY_COLUMNS,
    doc_id,
    with_row_key,
    build_row_key,
    split_by_candidate_keys,
    text_or_empty,
)
from tallyhouse.llm.execution import (
    Batches,
    reduce_scratch_usage,
    map_batches,
    slice_text_batches,
)
from tallyhouse.llm.hashing import PrefixHashes, top_bits
from tallyhouse.llm.tiling import SeededDocument, Tile
from tallyhouse.llm.words import Words
from tallyhouse.operators.skew import (
    explode_salts,
    fits_broadcast,
    lookup_join,
    salt,
    salted_join,
)
from tallyhouse.storage.scratch import materialize, materialize_counted

# Size of the bitmap that prefilters document seeds before the join: bits per benchmark seed, capped at 32 MB in total.
FILTER_BITS_PER_SEED = 2_048
MAX_FILTER_BITS = 1 << 28
# Approximate total word count of the items tiled against one replica of a document.
BUNDLE_WORDS = 100_000

_TILES_TYPE = pa.list_(pa.struct(dict.fromkeys(Tile._fields, pa.int32())))


@dataclass(frozen=True)
class ContaminationRule:
    """A document matches an item if tiles of at least ``min_tile`` words cover ``min_coverage`` of the item's words.

    Items shorter than one tile, including null and empty ones, are too generic and never match. A seed found in more
    than ``common_seed_items`` items, such as a shared prompt, is joined only if omitting it could miss a match. This
    optimization never changes the result.
    """

    min_tile: int = 4
    min_coverage: float = 0.5
    common_seed_items: int = 8

    def __post_init__(self) -> None:
        if self.min_tile < 1 or not 0 < self.min_coverage <= 1:
            raise ValueError(
                "a tile has at least one word, and the coverage is above 0 and at most 1"
            )


def detect_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Return each row's ``doc_id``, a ``contaminated`` flag and the number of matching items (``n_items``).

    ``item_id``, ``coverage`` and ``tiles`` (in word offsets) describe the item with the highest coverage, with ties
    broken by lowest id. They are null for clean documents. ``benchmark`` must have ``item_id`` and ``text`` columns
    and is deduplicated before matching.
    """
    matches, _ = _find_contaminated_pairs(docs, benchmark, rule)
    match_sort_key = struct(
        (-col("coverage")).alias("lack"), "item_id", "coverage", "tiles"
    )
    match_stats = matches.groupBy(*KEY_COLUMNS).agg(
        count("*").alias("n_items"), F.min(match_sort_key).alias("best")
    )
    doc_keys, doc_count = materialize_counted(
        docs.select(doc_id(), *build_row_key()), "document-keys"
    )
    return salted_join(doc_keys, match_stats, KEY_COLUMNS, "left", doc_count).select(
        "doc_id",
        isnotnull("n_items").alias("contaminated"),
        zeroifnull("n_items").alias("n_items"),
        "best.item_id",
        "best.coverage",
        "best.tiles",
    )


def drop_contaminated_documents(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Drop the rows that ``detect_contamination`` would flag and return the rest unchanged."""
    matches, match_count = _find_contaminated_pairs(docs, benchmark, rule)
    return lookup_join(
        with_row_key(docs),
        matches.select(*KEY_COLUMNS),
        match_count,
        KEY_COLUMNS,
        "left_anti",
    ).select("row.*")


def _find_contaminated_pairs(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule
) -> tuple[DataFrame, int]:
    """Materialize the matching (document ``KEY_COLUMNS``, ``item_id``) pairs and return them with their row count."""
    texts = docs.select(*build_row_key(), text_or_empty())
    items = benchmark.select(col("item_id").cast("long"), text_or_empty()).distinct()
    items = items.withColumn("item", xxhash64("text", "item_id"))

    def compute_tiles(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches):
            item_ids, item_texts = batch["items"].flatten().flatten()
            rows = offsets_to_row_indices(
                lengths_to_offsets(batch["items"].value_lengths().to_numpy())
            )
            seeded_docs = [
                SeededDocument(words, rule.min_tile)
                for words in _hash_words_per_text(batch["text"])
            ]
            item_words = _hash_words_per_text(item_texts)
            tiles = [
                seeded_docs[row].tiles(item) for row, item in zip(rows, item_words)
            ]
            coverage = [
                sum(tile.length for tile in item_tiles) / len(item)
                for item_tiles, item in zip(tiles, item_words)
            ]
            pair_columns = {name: batch[name].take(rows) for name in KEY_COLUMNS} | {
                "item_id": item_ids
            }
            yield pa.record_batch(
                {
                    **pair_columns,
                    "coverage": coverage,
                    "tiles": pa.array(tiles, _TILES_TYPE),
                }
            )

    with reduce_scratch_usage(docs.sparkSession):
        pairs, pair_count = materialize_counted(
            _find_candidate_pairs(texts, items, rule), "leak-candidates"
        )
        scored_pairs = map_batches(
            _bundles(texts, items, pairs, pair_count),
            compute_tiles,
            "key_id long, key_hash long, item_id long, coverage double,"
            " tiles array<struct<item_start: int, doc_start: int, length: int>>",
        )
        return materialize_counted(
            scored_pairs.filter(col("coverage") >= rule.min_coverage), "leaks"
        )


def _bundles(
    texts: DataFrame, items: DataFrame, pairs: DataFrame, pair_count: int
) -> DataFrame:
    """Group materialized ``pairs`` into rows of a document's ``KEY_COLUMNS``, ``text`` and one bundle of ``items``."""
    bundle_counts = pairs.groupBy(*KEY_COLUMNS).agg(
        ceil(F.sum("n_words") / BUNDLE_WORDS).alias("bundles")
    )
    salted_pairs = salted_join(
        pairs, bundle_counts, KEY_COLUMNS, row_count=pair_count
    ).withColumn("bundle", salt("bundles", "item"))
    bundles = (
        salted_join(salted_pairs, items, "item", row_count=pair_count)
        .groupBy(*KEY_COLUMNS, "bundle")
        .agg(collect_list(struct("item_id", "text")).alias("items"))
    )
    candidate_docs, _ = split_by_candidate_keys(texts, pairs, pair_count)
    replicated_docs = (
        candidate_docs.dropDuplicates(KEY_COLUMNS)
        .join(bundle_counts, KEY_COLUMNS)
        .select(*KEY_COLUMNS, "text", explode_salts("bundles").alias("bundle"))
    )
    return replicated_docs.join(bundles, [*KEY_COLUMNS, "bundle"])


def _hash_words_per_text(texts: pa.Array) -> list[np.ndarray]:
    words = Words(texts)
    return np.split(words.hashes(), words.bounds[1:-1])


def _seeds(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all ``size``-word n-grams and each text's word offsets. Some n-grams cross text boundaries."""
    words = Words(texts)
    return PrefixHashes(words.hashes()).of_windows(size), words.bounds


def _find_candidate_pairs(
    texts: DataFrame, items: DataFrame, rule: ContaminationRule
) -> DataFrame:
    """Return the ``KEY_COLUMNS``, ``item`` and item length (``n_words``) of each candidate pair.

    Seed coverage is an upper bound on tile coverage, so no match is missed.
    """
    item_seeds, seed_count = materialize_counted(
        _extract_item_seeds(items, rule), "item-seeds"
    )
    index_bits = (
        min(max(seed_count, 1) * FILTER_BITS_PER_SEED, MAX_FILTER_BITS).bit_length() - 1
    )
    seed_filter = texts.sparkSession.sparkContext.broadcast(
        _build_seed_bitmap(item_seeds, index_bits)
    )

    def extract_candidate_seeds(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches):
            seeds, offsets = _seeds(batch["text"], rule.min_tile)
            slots = top_bits(seeds, index_bits)
            starts = np.flatnonzero(seed_filter.value[slots >> 6] >> (slots & 63) & 1)
            rows = np.searchsorted(offsets, starts, "right") - 1
            in_bounds = starts + rule.min_tile <= offsets[rows + 1]
            rows, unique_seeds = np.unique(
                [rows[in_bounds], seeds[starts[in_bounds]].view(np.int64)], axis=1
            )
            yield pa.record_batch(
                {
                    **{name: batch[name].take(rows) for name in KEY_COLUMNS},
                    "seed": unique_seeds,
                }
            )

    doc_seeds = map_batches(
        texts, extract_candidate_seeds, "key_id long, key_hash long, seed long"
    )
    if not fits_broadcast(seed_count):
        # Materialize this side because a salted join reads it twice.
        doc_seeds = materialize(doc_seeds, "document-seeds")
    max_coverage = expr(
        f"(sum(places) * {rule.min_tile} + max(unjoined_words)) / n_words"
    )
    seeds_by_pair = lookup_join(doc_seeds, item_seeds, seed_count, "seed").groupBy(
        *KEY_COLUMNS, "item", "n_words"
    )
    return (
        seeds_by_pair.agg(max_coverage.alias("reach"))
        .filter(col("reach") >= rule.min_coverage)
        .drop("reach")
    )


def _extract_item_seeds(items: DataFrame, rule: ContaminationRule) -> DataFrame:
    """Return the benchmark seeds to use as join keys, one row per ``seed`` and ``item``.

    ``places`` counts the seed's occurrences in the item, ``n_words`` is the item's length, and ``unjoined_words``
    counts the item's words covered by common seeds that are excluded from the join.
    """

    def extract_seeds(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches):
            seeds, offsets = _seeds(batch["text"], rule.min_tile)
            rows = offsets_to_row_indices(offsets)
            starts = np.flatnonzero(
                np.arange(len(rows)) + rule.min_tile <= offsets[rows + 1]
            )
            rows = rows[starts]
            item_columns = {
                "item": batch["item"].take(rows),
                "n_words": np.diff(offsets)[rows],
            }
            yield pa.record_batch(
                {
                    **item_columns,
                    "start": starts - offsets[rows],
                    "seed": seeds[starts].view(np.int64),
                }
            )

    seeds = map_batches(
        items, extract_seeds, "item long, n_words long, start long, seed long"
    )
    seeds, seed_count = materialize_counted(seeds, "item-seeds")
    common_flags = seeds.groupBy("seed").agg(
        (count("*") > rule.common_seed_items).alias("is_common")
    )
    common_words_sql = f"flatten(collect_list(IF(is_common, sequence(start, start + {rule.min_tile - 1}), NULL)))"
    seeds_by_item = (
        salted_join(seeds, common_flags, "seed", row_count=seed_count)
        .groupBy("item", "n_words")
        .agg(
            expr(f"size(array_distinct({common_words_sql}))").alias("common_words"),
            collect_list(struct("seed", "is_common")).alias("seeds"),
        )
    )
    can_omit_common = col("common_words") / col("n_words") < rule.min_coverage
    return (
        seeds_by_item.withColumn(
            "unjoined_words", when(can_omit_common, col("common_words")).otherwise(0)
        )
        .select("item", "n_words", "unjoined_words", inline("seeds"))
        .filter("unjoined_words = 0 OR NOT is_common")
        .groupBy("item", "n_words", "unjoined_words", "seed")
        .agg(count("*").alias("places"))
    )


def _build_seed_bitmap(seeds: DataFrame, index_bits: int) -> np.ndarray:
    """Build a bitmap of 64-bit words, setting the bit indexed by the top ``index_bits`` bits of each ``seed``."""
    slots = seeds.select(shiftrightunsigned("seed", 64 - index_bits).alias("slot"))
    nonzero_words = (
        slots.groupBy(shiftright("slot", 6))
        .agg(expr("bit_or(shiftleft(1L, int(slot & 63)))"))
        .toArrow()
    )
    bitmap = np.zeros(1 << index_bits - 6, np.int64)
    bitmap[nonzero_words[0].to_numpy()] = nonzero_words[1]
    return bitmap
