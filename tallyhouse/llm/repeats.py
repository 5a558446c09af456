"""Exact substring deduplication using suffix arrays (Lee et al., 2022).

A byte is removed if it lies in a window of ``window_size`` bytes that also occurs elsewhere, in the same document or
another. Windows never span documents. The suffix array is sparse and partitioned into independently sorted groups:

1. The windows of each text are grouped into pieces, each around an anchor (see ``anchors``).
2. Pieces with a unique anchor contain no duplicates. Only the bytes of the other pieces are shuffled, keyed by anchor.
3. Suffixes that start at an anchor are sorted forwards and backwards (see ``suffix_sort``). Two windows are equal if
   and only if their suffixes share a long enough common prefix in both directions.

Hashes are only used to group candidates. Everything that is removed has been compared byte by byte.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    exists,
    least,
    lit,
    octet_length,
    struct,
    substring,
    when,
    xxhash64,
    zeroifnull,
)

from tallyhouse.llm.anchors import choose_anchor_size, find_pieces
from tallyhouse.llm.arrays import get_bytes_and_offsets
from tallyhouse.llm.documents import (
    KEY_COLUMNS,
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
    rebatch_by_key,
)
from tallyhouse.llm.suffix_sort import sort_suffixes
from tallyhouse.operators.sets import union_all
from tallyhouse.operators.skew import salted_join
from tallyhouse.storage.outputs import write_output
from tallyhouse.storage.scratch import (
    materialize,
    materialize_counted,
    materialize_with,
    temporary_folder,
)

MAX_GROUP_PIECES = 2_048
# Pieces in larger groups are split into shorter pieces with longer anchors. Maximum windows per piece in each round:
SPLIT_WINDOWS = (12, 1)

_POSITION_COLUMNS = ("first", "windows", "lead", "copies")
_POSITION_SCHEMA = (
    "key_id long, key_hash long, first int, windows int, lead int, copies int"
)


def remove_duplicate_spans(docs: DataFrame, window_size: int = 200) -> DataFrame:
    """Return each row's ``doc_id``, ``n_bytes``, removed ``spans`` (``start``/``end`` byte offsets) and ``kept`` bytes.

    Every occurrence of a duplicate is removed, so duplicate rows all lose their text. Texts shorter than a window,
    including null and empty ones, are left intact.
    """
    return _strip_duplicate_spans(docs, window_size, whole_characters=False).select(
        col("row.doc_id").cast("long").alias("doc_id"),
        zeroifnull(octet_length("row.text")).cast("long").alias("n_bytes"),
        "spans",
        "kept",
    )


def deduplicate_substrings(docs: DataFrame, window_size: int = 200) -> DataFrame:
    """Remove duplicate spans from ``text`` and drop rows whose text is entirely duplicated.

    A multi-byte character that is partly removed is dropped entirely. Rows without duplicate spans, including those
    with null text, are unchanged.
    """
    text = when(F.size("spans") == 0, col("row.text")).otherwise(
        col("kept").cast("string")
    )
    is_fully_duplicated = exists(
        "spans", lambda span: span.end - span.start == octet_length("row.text")
    )
    remaining = _strip_duplicate_spans(docs, window_size, whole_characters=True).filter(
        ~is_fully_duplicated
    )
    return remaining.select(col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


def _strip_duplicate_spans(
    docs: DataFrame, window_size: int, whole_characters: bool
) -> DataFrame:
    """Return each ``row``, its ``spans`` and ``kept`` bytes. Rows known to have no spans skip the shuffle and UDF."""
    spans, affected_count = _find_duplicate_spans(docs, window_size)
    candidate_docs, clean_docs = split_by_candidate_keys(
        with_row_key(docs), spans, affected_count
    )
    docs_with_spans = candidate_docs.join(spans, KEY_COLUMNS, "left").select(
        "row", coalesce("spans", array()).alias("spans")
    )
    unchanged_docs = clean_docs.select(
        "row", array(), coalesce("row.text", lit("")).cast("binary")
    )
    return docs_with_spans.withColumn(
        "kept", _extract_retained_bytes(whole_characters)
    ).union(unchanged_docs)


def _find_duplicate_spans(docs: DataFrame, window_size: int) -> tuple[DataFrame, int]:
    """Return the materialized ``KEY_COLUMNS`` and ``spans`` of documents with duplicate spans, and the row count.

    The sort reports unique windows rather than duplicated ones. This allows identical pieces to be merged early,
    without propagating results back to each of their occurrences.
    """
    if window_size < 1:
        raise ValueError("a window has at least one byte")
    with reduce_scratch_usage(docs.sparkSession), temporary_folder(
        docs.sparkSession
    ) as temp_dir:
        pieces, has_skew = _find_candidate_pieces(
            docs.select(*build_row_key(), text_or_empty()), window_size
        )
        pieces = write_output(pieces, temp_dir)
        groups = _split_skewed_groups(pieces, window_size) if has_skew else pieces
        candidates = pieces.selectExpr(
            *KEY_COLUMNS, "first", "first + windows * copies AS end", "1 AS sign"
        )
        runs = union_all(
            [
                candidates,
                _find_unique_windows(groups, window_size).withColumn("sign", lit(-1)),
            ]
        )
        runs_by_doc = runs.groupBy(*KEY_COLUMNS).agg(
            collect_set(struct("first", "end", "sign")).alias("runs")
        )
        spans = runs_by_doc.select(
            *KEY_COLUMNS, _merge_covered_spans(window_size).alias("spans")
        )
        has_duplicates = F.size("spans") > 0
        spans, affected_count = materialize_with(
            spans, "spans", count_if(has_duplicates)
        )
    return spans.filter(has_duplicates), affected_count


def _find_candidate_pieces(
    texts: DataFrame, window_size: int
) -> tuple[DataFrame, bool]:
    """Return the pieces with a repeated anchor, including their ``bytes``, and whether any anchor is skewed."""

    def locate_pieces(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches):
            batch_pieces = find_pieces(
                *get_bytes_and_offsets(batch["text"]), window_size
            )
            keys = {name: batch[name].take(batch_pieces.row) for name in KEY_COLUMNS}
            position = {
                name: getattr(batch_pieces, name).astype(np.int32)
                for name in _POSITION_COLUMNS
            }
            yield pa.record_batch({**keys, **position, "anchor": batch_pieces.anchor})

    def extract_piece_bytes(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches):
            data, offsets = get_bytes_and_offsets(batch["text"])
            row_indices = np.repeat(
                np.arange(len(batch)), batch["places"].value_lengths().to_numpy()
            )
            position = dict(
                zip(
                    [*_POSITION_COLUMNS, "crowded"], batch["places"].flatten().flatten()
                )
            )
            starts = offsets[row_indices] + position["first"].to_numpy()
            ends = starts + position["windows"].to_numpy() + window_size - 1
            piece_bytes = map(
                data.tobytes().__getitem__, map(slice, starts.tolist(), ends.tolist())
            )
            keys = {name: batch[name].take(row_indices) for name in KEY_COLUMNS}
            yield pa.record_batch(
                {**keys, **position, "bytes": pa.array(list(piece_bytes), pa.binary())}
            )

    # Most anchors are unique, so free their files and shuffle data before shuffling the texts.
    with temporary_folder(texts.sparkSession) as temp_dir:
        positions = write_output(
            map_batches(texts, locate_pieces, f"{_POSITION_SCHEMA}, anchor long"),
            temp_dir,
        )
        candidate_positions, has_skew = _flag_skewed_anchors(positions, "inner")
        positions_by_text = candidate_positions.groupBy(*KEY_COLUMNS).agg(
            collect_set(struct(*_POSITION_COLUMNS, "crowded")).alias("places")
        )
        positions_by_text, text_count = materialize_counted(
            positions_by_text, "repeated-places"
        )
    candidate_texts, _ = split_by_candidate_keys(texts, positions_by_text, text_count)
    pieces = map_batches(
        candidate_texts.join(positions_by_text, KEY_COLUMNS),
        extract_piece_bytes,
        f"{_POSITION_SCHEMA}, crowded boolean, bytes binary",
    )
    return _with_anchor(pieces, choose_anchor_size(window_size)), has_skew


def _flag_skewed_anchors(pieces: DataFrame, how: str) -> tuple[DataFrame, bool]:
    """Join materialized pieces to repeated anchors and flag skewed ones as ``crowded``. Also return whether any are."""
    anchor_counts = pieces.groupBy("anchor").agg(
        count("*").alias("size"), F.max("copies").alias("most_copies")
    )
    repeated_anchors = anchor_counts.filter("size > 1 OR most_copies > 1").drop(
        "most_copies"
    )
    repeated_anchors, max_group_size = materialize_with(
        repeated_anchors, "repeated-anchors", zeroifnull(F.max("size"))
    )
    joined = salted_join(
        pieces, repeated_anchors, "anchor", how, row_count=max_group_size
    )
    flagged = joined.withColumn("crowded", zeroifnull("size") > MAX_GROUP_PIECES).drop(
        "size"
    )
    return flagged, max_group_size > MAX_GROUP_PIECES


def _with_anchor(pieces: DataFrame, size: int) -> DataFrame:
    return pieces.withColumn(
        "anchor", xxhash64(substring("bytes", col("lead") + 1, size))
    )


def _split_skewed_groups(pieces: DataFrame, window_size: int) -> DataFrame:
    """Split skewed groups until each fits in one task. In the last round each window is its own anchor, ending skew."""
    groups = []
    for max_windows in SPLIT_WINDOWS:
        groups.append(pieces.filter("NOT crowded"))
        skewed_pieces = _merge_duplicate_pieces(pieces.filter("crowded"))
        pieces = _merge_duplicate_pieces(
            _split(skewed_pieces, min(max_windows, window_size), window_size)
        )
        if max_windows == 1:
            break
        pieces = materialize(pieces, "split-pieces")
        flagged, has_skew = _flag_skewed_anchors(pieces, "left")
        if not has_skew:
            break
        pieces = materialize(flagged, "split-pieces")
    return union_all([*groups, pieces])


def _merge_duplicate_pieces(pieces: DataFrame) -> DataFrame:
    return pieces.groupBy("anchor", "bytes", "lead", "windows").agg(
        least(F.sum("copies"), lit(2)).cast("int").alias("copies"),
        # The position only matters for pieces that occur once.
        *(F.min(name).alias(name) for name in (*KEY_COLUMNS, "first")),
    )


def _split(pieces: DataFrame, max_windows: int, window_size: int) -> DataFrame:
    """Split each piece's windows into blocks by distance from the anchor, which is the same for equal windows.

    The bytes shared by all windows in a block become its new anchor.
    """
    blocks_expr = f"sequence(int((lead - windows + 1) DIV {max_windows}), int(lead DIV {max_windows}))"
    exploded = pieces.selectExpr("*", f"explode({blocks_expr}) AS block").selectExpr(
        "*",
        f"greatest(lead - (block + 1) * {max_windows} + 1, 0) AS skipped",
        f"least(lead - block * {max_windows} + 1, windows) AS reached",
    )
    split_pieces = exploded.selectExpr(
        *KEY_COLUMNS,
        "first + skipped AS first",
        "reached - skipped AS windows",
        f"lead - block * {max_windows} - skipped AS lead",
        "copies",
        f"substring(bytes, skipped + 1, reached - skipped + {window_size - 1}) AS bytes",
    )
    return _with_anchor(split_pieces, window_size - max_windows + 1)


def _find_unique_windows(pieces: DataFrame, window_size: int) -> DataFrame:
    """Return runs of windows that occur only once, as [``first``, ``end``) ranges of their start offsets."""

    def find_unique_runs(batches: Batches) -> Batches:
        for batch in rebatch_by_key(batches, "anchor"):
            is_unique = _compute_unique_window_mask(batch, window_size)
            row_indices, boundaries = np.nonzero(
                np.diff(is_unique, prepend=False, append=False)
            )
            boundaries = (boundaries + batch["first"].to_numpy()[row_indices]).astype(
                np.int32
            )
            keys = {name: batch[name].take(row_indices[::2]) for name in KEY_COLUMNS}
            yield pa.record_batch(
                {**keys, "first": boundaries[::2], "end": boundaries[1::2]}
            )

    sorted_pieces = (
        pieces.select("anchor", "bytes", *KEY_COLUMNS, *_POSITION_COLUMNS)
        .repartition("anchor")
        .sortWithinPartitions("anchor")
    )
    return map_batches(
        sorted_pieces,
        find_unique_runs,
        "key_id long, key_hash long, first int, end int",
    )


def _compute_unique_window_mask(pieces: pa.RecordBatch, window_size: int) -> np.ndarray:
    """Return a mask of unique windows with one row per piece. ``pieces`` must contain complete anchor groups."""
    data, offsets = get_bytes_and_offsets(pieces["bytes"])
    groups, windows, lead, copies = (
        pieces[name].to_numpy() for name in ("anchor", "windows", "lead", "copies")
    )
    anchor_offsets = offsets[:-1] + lead
    forward_order = sort_suffixes(data, anchor_offsets, offsets[1:], groups)
    backward_order = sort_suffixes(
        data[::-1], len(data) - anchor_offsets, len(data) - offsets[:-1], groups
    )

    is_unique = np.zeros((len(pieces), windows.max()), bool)
    for prefix_length in range(lead.max() + 1):
        rows = np.flatnonzero(
            (lead >= prefix_length) & (lead - prefix_length < windows)
        )
        class_ids = (
            backward_order.classes(prefix_length)[rows] << 32
            | forward_order.classes(window_size - prefix_length)[rows]
        )
        _, first_indices, counts = np.unique(
            class_ids, return_index=True, return_counts=True
        )
        unique_rows = rows[first_indices[counts == 1]]
        is_unique[unique_rows, lead[unique_rows] - prefix_length] = (
            copies[unique_rows] == 1
        )
    return is_unique


def _merge_covered_spans(window_size: int) -> Column:
    """Merge the candidate windows in ``runs`` (sign 1), excluding unique ones (sign -1), into maximal byte spans."""

    def merge_runs(runs: list[dict]) -> Iterator[tuple[int, int]]:
        events = sorted(
            event
            for run in runs
            for event in ((run["first"], run["sign"]), (run["end"], -run["sign"]))
        )
        depth, span = 0, None
        for (start, delta), (end, _) in pairwise(events):
            depth += delta
            if depth > 0 and start < end:
                if span and start > span[1]:
                    yield span
                    span = None
                span = (span[0] if span else start, end + window_size - 1)
        if span:
            yield span

    @arrow_udf("array<struct<start: long, end: long>>")
    def merge_runs_udf(runs: pa.Array) -> pa.Array:
        span_type = pa.struct({"start": pa.int64(), "end": pa.int64()})
        return pa.array(
            [list(merge_runs(row.as_py())) for row in runs], pa.list_(span_type)
        )

    return merge_runs_udf("runs")


def _extract_retained_bytes(whole_characters: bool) -> Column:
    """Return the bytes of ``row.text`` that fall outside ``spans``."""

    def remove_spans(text: bytes, spans: list[dict]) -> bytes:
        boundaries = [
            0,
            *(offset for span in spans for offset in span.values()),
            len(text),
        ]
        parts = [
            text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
        ]
        if whole_characters and spans:
            parts = [part.decode(errors="ignore").encode() for part in parts]
        return b"".join(parts)

    @arrow_udf("binary")
    def remove_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(
            [
                remove_spans(text.as_py() or b"", row.as_py())
                for text, row in zip(texts, spans)
            ],
            pa.binary(),
        )

    return remove_spans_udf(col("row.text").cast("binary"), "spans")
