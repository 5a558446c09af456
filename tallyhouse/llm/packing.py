"""Pack documents into fixed-capacity training sequences without splitting those that fit (Ding et al., 2024).

Packing is global, which avoids leaving underfilled sequences in every partition. Spark computes a histogram of piece
lengths, ``best_fit`` builds a placement plan from it, and pieces are joined to the plan by length and rank.
"""

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    row_number,
    rpad,
    sort_array,
    struct,
    xxhash64,
)

from tallyhouse.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    offsets_to_row_indices,
)
from tallyhouse.llm.best_fit import Placement, plan_placements
from tallyhouse.llm.documents import doc_id, text_or_empty
from tallyhouse.llm.execution import (
    Batches,
    reduce_scratch_usage,
    map_batches,
    slice_text_batches,
)
from tallyhouse.llm.tokens import BATCH_BYTES, make_encoder_factory
from tallyhouse.storage.scratch import materialize

PIECES_PER_STRIPE = 1_000
TOKEN_ID_DTYPE = np.dtype("<u4")


def tokenize_and_split_documents(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int
) -> DataFrame:
    """Tokenize documents and materialize them as pieces: ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``.

    ``ids`` holds little-endian 32-bit integers. Every document ends with ``end_id``, so null or empty text yields only
    that token. Duplicate rows are retained. Only documents longer than ``capacity`` are split; the first piece holds
    the remainder and the others are full. When rows in a batch share an id, the extra ``origin`` column holds their
    partition id, which ``pack`` uses as a salt to spread a hot id across tasks.
    """
    get_encoder = make_encoder_factory(docs.sparkSession, tokenizer_path)

    def tokenize_and_split(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches, BATCH_BYTES):
            token_ids, token_offsets = get_encoder().encode_documents(
                batch["text"], end_id
            )
            doc_lengths = np.diff(token_offsets)
            piece_offsets = lengths_to_offsets(-(-doc_lengths // capacity))
            doc_indices = offsets_to_row_indices(piece_offsets)
            piece_indices = np.arange(len(doc_indices)) - piece_offsets[doc_indices]
            ends = (
                (doc_lengths[doc_indices] - 1) % capacity + 1 + piece_indices * capacity
            )
            lengths = np.minimum(ends, capacity)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": ends - lengths,
                    "length": lengths,
                    "ids": to_binary_array(
                        token_ids.astype(TOKEN_ID_DTYPE, copy=False),
                        lengths_to_offsets(lengths),
                    ),
                    "origin": _get_duplicate_id_origins(batch["doc_id"]).take(
                        doc_indices
                    ),
                }
            )

    schema = "doc_id long, piece int, start long, length long, ids binary, origin int"
    with reduce_scratch_usage(docs.sparkSession):
        return materialize(
            map_batches(
                docs.select(doc_id(), text_or_empty()), tokenize_and_split, schema
            ),
            "pieces",
        )


def _get_duplicate_id_origins(doc_ids: pa.Array) -> pa.Array:
    """Return the current partition id for each id that is duplicated in ``doc_ids``.

    Unique ids get null so that their placement does not depend on the input partitioning.
    """
    _, inverse, counts = np.unique(
        doc_ids.fill_null(0).to_numpy(), return_inverse=True, return_counts=True
    )
    return pa.array(
        np.full(len(doc_ids), TaskContext.get().partitionId(), np.int32),
        mask=counts[inverse] == 1,
    )


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within it, using global best-fit decreasing bin packing.

    ``pieces`` must have ``doc_id``, ``piece`` and ``length`` columns and is scanned three times. Other columns are
    passed through, except for the optional ``origin`` column from ``tokenize_and_split_documents``.
    """
    length_counts = dict(pieces.groupBy("length").count().limit(capacity + 1).collect())
    placements = np.array(
        list(plan_placements(length_counts, capacity)), np.int64
    ).reshape(-1, len(Placement._fields))
    plan = pieces.sparkSession.createDataFrame(
        pa.table(dict(zip(Placement._fields, placements.T)))
    )

    ranked = _rank_within_length(pieces, max(length_counts.values(), default=0))
    placed = ranked.join(broadcast(plan), "length").filter(
        "rank >= first_rank AND rank < end_rank"
    )
    return placed.selectExpr(
        "row.*",
        "first_bin + (rank - first_rank) DIV per_bin AS sequence_id",
        "first_offset + (rank - first_rank) % per_bin * length AS offset",
    )


def _rank_within_length(pieces: DataFrame, max_group_size: int) -> DataFrame:
    """Rank the pieces of each length from 0. To avoid skew, pieces are salted into stripes that are ranked separately."""
    partition_count = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    stripe_count = min(max_group_size // PIECES_PER_STRIPE + 1, 4 * partition_count)
    piece_hash = xxhash64(
        *(name for name in ("doc_id", "piece", "origin") if name in pieces.columns)
    )
    row = struct("*").dropFields("sequence_id", "offset", "origin")
    salted = pieces.select(
        "length", pmod(piece_hash, stripe_count).alias("stripe"), row.alias("row")
    )
    preceding_count = F.sum("count").over(
        Window.partitionBy("length").orderBy("stripe")
    ) - col("count")
    rank_offsets = (
        salted.groupBy("length", "stripe")
        .count()
        .select("length", "stripe", preceding_count.alias("base"))
    )
    local_rank = row_number().over(
        Window.partitionBy("length", "stripe").orderBy("row.doc_id", "row.piece")
    )
    numbered = salted.withColumn("number", local_rank).join(
        rank_offsets, ["length", "stripe"]
    )
    return numbered.selectExpr("row", "length", "base + number - 1 AS rank")


def assemble_sequences(packed: DataFrame, capacity: int, pad_id: int) -> DataFrame:
    """Return one row per sequence with its padded ``ids``, ``n_tokens``, and the ``doc_ids`` and ``offsets`` of its
    pieces, which a trainer uses to build the attention mask.
    """
    sequences = packed.groupBy("sequence_id").agg(
        sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces"),
        F.sum("length").alias("n_tokens"),
    )
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
    return sequences.select(
        "sequence_id",
        rpad(
            token_ids,
            capacity * TOKEN_ID_DTYPE.itemsize,
            lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes()),
        ).alias("ids"),
        "n_tokens",
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )
