"""Helpers for running NumPy code in Spark tasks with bounded memory and keeping intermediate results small."""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager, closing
from functools import lru_cache
from io import BytesIO
from itertools import pairwise
from pathlib import Path
from uuid import uuid4
from zipfile import ZipFile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit

from tallyhouse.session import session_settings
from tallyhouse.storage.scratch import scratch_location

Batches = Iterable[pa.RecordBatch]

ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 3 << 20
SLICE_BYTES = 1 << 18
READER_BATCH_ROWS = 64
ROW_OVERHEAD_BYTES = 64
VECTOR_BLOCK_SIZE = 1_024


def reduce_scratch_usage(spark: SparkSession) -> AbstractContextManager:
    """Temporarily enable zstd compression for materialized results and eager cleanup of their shuffle files."""
    settings = {
        "spark.sql.parquet.compression.codec": "zstd",
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    }
    return session_settings(spark, settings)


def limit_reader_batch_size(spark: SparkSession) -> AbstractContextManager:
    """Temporarily reduce the Parquet and ORC reader batch size. The default is 4,096 rows regardless of text length."""
    settings = {
        f"spark.sql.{fmt}.columnarReaderBatchSize": str(READER_BATCH_ROWS)
        for fmt in ("parquet", "orc")
    }
    return session_settings(spark, settings)


@lru_cache(maxsize=1)
def _ship_package(context: SparkContext) -> None:
    """Distribute this package to the Python workers, unless it was imported from an archive and is already shipped."""
    package_dir = Path(__file__).parents[1]
    zip_buffer = BytesIO()
    if not package_dir.is_dir():
        return
    with ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
        for source in package_dir.rglob("*.py"):
            archive.write(source, source.relative_to(package_dir.parent))
    target = (
        scratch_location(SparkSession.active(), "code")
        / f"tallyhouse-{uuid4().hex}.zip"
    ).absolute()
    file_system, path = target.resolve()
    with closing(file_system.create(path)) as stream:
        stream.write(zip_buffer.getvalue())
    context.addPyFile(target.path)


def _prepare_workers(spark: SparkSession) -> None:
    """Ship the package and cap the Arrow batch size, unless the session already configures a limit.

    Each batch has several off-heap copies, and text batches are tens of megabytes by default. The setting is left on
    the session because Spark reads it only when the caller executes the returned plan.
    """
    _ship_package(spark.sparkContext)
    if spark.conf.get(ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_CONF, str(ARROW_BATCH_BYTES))


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    _prepare_workers(df.sparkSession)
    return df.mapInArrow(func, schema)


def _split_row_ranges(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    cumulative_bytes = np.cumsum(
        pc.binary_length(texts).to_numpy() + ROW_OVERHEAD_BYTES
    )
    split_points = np.flatnonzero(np.diff(cumulative_bytes // max_bytes, prepend=-1))
    return (
        slice(start, stop)
        for start, stop in pairwise([*split_points.tolist(), len(texts)])
    )


def slice_text_batches(
    batches: Batches, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with at most ``max_bytes`` of ``text``, not counting each slice's first row."""
    for batch in batches:
        yield from (
            batch[row_range]
            for row_range in _split_row_ranges(batch["text"], max_bytes)
        )


def apply_to_texts(
    func: Callable[[pa.Array], pa.Array], return_type: str, text: Column
) -> Column:
    """Apply ``func`` to ``text`` as an Arrow UDF, one slice at a time, with nulls replaced by empty strings."""

    def apply_in_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(texts[row_range])
                for row_range in _split_row_ranges(texts, SLICE_BYTES)
            ]
        )

    _prepare_workers(SparkSession.active())
    return arrow_udf(apply_in_slices, return_type)(coalesce(text, lit("")))


def rebatch_by_key(batches: Batches, key: str) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``key`` so that no group spans multiple batches. Group sizes must be bounded."""
    carryover = []
    for batch in filter(len, batches):
        combined = pa.concat_batches([*carryover, batch])
        keys = combined[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        carryover = [combined[last_group_start:]]
        if last_group_start:
            yield combined[:last_group_start]
    yield from carryover


def sum_over_partitions(
    df: DataFrame, partition_func: Callable[[Batches], np.ndarray], size: int
) -> np.ndarray:
    """Return the element-wise sum of the vectors that ``partition_func`` computes for each partition.

    Vectors are summed block by block on the executors, so the driver collects only the ``size`` result values.
    """

    def to_record_batch(blocks: dict[int, np.ndarray]) -> pa.RecordBatch:
        values = pa.array([block.tobytes() for block in blocks.values()], pa.binary())
        return pa.record_batch(
            {"start": pa.array(list(blocks), pa.int64()), "values": values}
        )

    def compute_blocks(batches: Batches) -> Batches:
        vector = partition_func(batches).astype(np.float64)
        yield to_record_batch(
            {
                start: vector[start : start + VECTOR_BLOCK_SIZE]
                for start in range(0, size, VECTOR_BLOCK_SIZE)
            }
        )

    def sum_blocks(batches: Batches) -> Batches:
        sums = defaultdict(float)
        for batch in batches:
            for start, values in zip(*batch.to_pydict().values()):
                sums[start] += np.frombuffer(values)
        yield to_record_batch(sums)

    schema = "start long, values binary"
    blocks = map_batches(df, compute_blocks, schema).repartition("start")
    total = np.zeros(size)
    for start, values in map_batches(blocks, sum_blocks, schema).collect():
        total[start : start + VECTOR_BLOCK_SIZE] = np.frombuffer(values)
    return total
