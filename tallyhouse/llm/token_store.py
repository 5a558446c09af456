"""Store a corpus as a single stream of token ids in ascending ``doc_id`` order, compressed per plane.

``chunks/`` holds the stream. Each chunk contains whole documents in the ``planes`` binary format, along with their ids
and lengths. ``index/`` records each chunk's start offset in the stream. Both are written as Parquet by Spark, so they
work on any file system Spark supports and task retries produce no duplicates. The index is written last.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, spark_partition_id, xxhash64

from tallyhouse.llm.arrays import to_binary_array, to_list_array, lengths_to_offsets
from tallyhouse.llm.documents import doc_id, text_or_empty
from tallyhouse.llm.execution import (
    Batches,
    reduce_scratch_usage,
    map_batches,
    slice_text_batches,
)
from tallyhouse.llm.planes import PlaneFormat, decode_chunk
from tallyhouse.llm.tokens import BATCH_BYTES, make_encoder_factory

CHUNK_SCHEMA = "shard int, chunk int, offset long, n_ids long, n_bytes long, doc_ids array<long>, lengths array<long>, data binary"
INDEX_SCHEMA = "shard int, chunk int, start long, n_ids long, n_bytes long, first_doc_id long, last_doc_id long"

# Chunks are already compressed. Small row groups let readers skip to a chunk and bound their memory usage.
_CHUNK_FILE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
}


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    plane_format: PlaneFormat = PlaneFormat(),
    chunk_ids: int = 1 << 19,
) -> None:
    """Tokenize the documents and write them to the new directory ``path`` in chunks of about ``chunk_ids`` tokens.

    ``end_id`` is appended to every document, so a null or empty text produces only that token. Rows with a null
    ``doc_id`` sort first, and rows with the same ``doc_id`` are ordered by a hash of their text.
    """
    spark = docs.sparkSession
    get_encoder = make_encoder_factory(spark, tokenizer_path)

    def iter_chunks(
        batches: Batches,
    ) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        for batch in slice_text_batches(batches, BATCH_BYTES):
            ids, offsets = get_encoder().encode_documents(batch["text"], end_id)
            chunk_starts = np.flatnonzero(
                np.diff(offsets[:-1] // chunk_ids, prepend=-1)
            )
            for start, end in pairwise([*chunk_starts, len(batch)]):
                yield batch["doc_id"][start:end], np.diff(
                    offsets[start : end + 1]
                ), ids[offsets[start] : offsets[end]]

    def encode_shard(batches: Batches) -> Batches:
        offset = 0
        for chunk_index, (doc_ids, lengths, ids) in enumerate(iter_chunks(batches)):
            data = plane_format.encode(ids)
            yield pa.record_batch(
                {
                    "shard": np.int32([TaskContext.get().partitionId()]),
                    "chunk": np.int32([chunk_index]),
                    "offset": [offset],
                    "n_ids": [len(ids)],
                    "n_bytes": [len(data)],
                    "doc_ids": to_list_array(doc_ids, [0, len(doc_ids)]),
                    "lengths": to_list_array(lengths, [0, len(lengths)]),
                    "data": [data],
                }
            )
            offset += len(ids)

    # Salt with the source partition id so that a heavily duplicated row can span several range partitions.
    salted_docs = docs.select(
        doc_id(), text_or_empty(), spark_partition_id().alias("origin")
    )
    sort_keys = ["doc_id", xxhash64("text"), "origin"]
    sorted_docs = salted_docs.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    with reduce_scratch_usage(spark):
        map_batches(sorted_docs, encode_shard, CHUNK_SCHEMA).write.options(
            **_CHUNK_FILE_OPTIONS
        ).parquet(f"{path}/chunks")
        _build_chunk_index(_read_chunks(spark, path)).write.parquet(f"{path}/index")


def _read_chunks(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(CHUNK_SCHEMA).parquet(f"{path}/chunks")


def _build_chunk_index(chunks: DataFrame) -> DataFrame:
    # There is only one shard per write task, so an unpartitioned window and a broadcast join are safe.
    sizes = chunks.groupBy("shard").agg(F.sum("n_ids").alias("size"))
    starts = sizes.select(
        "shard",
        (F.sum("size").over(Window.orderBy("shard")) - col("size")).alias(
            "shard_start"
        ),
    )
    return chunks.join(broadcast(starts), "shard").selectExpr(
        "shard",
        "chunk",
        "shard_start + offset AS start",
        "n_ids",
        "n_bytes",
        "array_min(doc_ids) AS first_doc_id",
        "array_max(doc_ids) AS last_doc_id",
    )


def read_index(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{path}/index")


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` offset in the stream, ``n_tokens`` and ``ids`` without a shuffle.

    ``ids`` holds little-endian 32-bit integers.
    """

    def decode_batches(batches: Batches) -> Batches:
        for batch in batches:
            for start, doc_ids, lengths, data in zip(*batch.columns):
                offsets = lengths_to_offsets(lengths.values.to_numpy())
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids.values,
                        "start": start.as_py() + offsets[:-1],
                        "n_tokens": lengths.values,
                        "ids": to_binary_array(
                            decode_chunk(data.as_py()).astype("<u4", copy=False),
                            offsets,
                        ),
                    }
                )

    shard_starts = read_index(spark, path).filter("chunk = 0").select("shard", "start")
    chunks = _read_chunks(spark, path).join(broadcast(shard_starts), "shard")
    chunks_with_start = chunks.selectExpr(
        "start + offset AS start", "doc_ids", "lengths", "data"
    )
    return map_batches(
        chunks_with_start,
        decode_batches,
        "doc_id long, start long, n_tokens long, ids binary",
    )


def read_range(spark: SparkSession, path: str, start: int, stop: int) -> np.ndarray:
    """Return token ids in ``[start, stop)``, e.g. to inspect a training batch. Only overlapping chunks are read."""
    entries = read_index(spark, path).filter(
        (col("start") < stop) & (expr("start + n_ids") > start)
    )
    parts = [np.zeros(0, np.uint32)]
    for entry in sorted(entries.collect(), key=lambda entry: entry.start):
        chunk = _read_chunks(spark, path).filter(
            f"shard = {entry.shard} AND chunk = {entry.chunk}"
        )
        parts.append(
            decode_chunk(
                chunk.select("data").first().data,
                max(start - entry.start, 0),
                stop - entry.start,
            )
        )
    return np.concatenate(parts)
