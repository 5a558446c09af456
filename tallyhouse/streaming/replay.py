"""Replay stored deliveries through a streaming job, to backfill its tables or to test it before deployment."""

import sys
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import pmod, xxhash64
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.session import run_concurrently
from tallyhouse.sources.datasets import Dataset
from tallyhouse.storage.files import Location
from tallyhouse.storage.lakehouse import Lakehouse
from tallyhouse.storage.layout import partition_values
from tallyhouse.streaming.runner import MAX_BATCH_BYTES, read_landing, run_available_now

INPUT_BYTES_PER_STATE_PARTITION = 256 << 20


def assign_random_parts(num_parts: int = 3) -> Column:
    """Assign rows to ``num_parts`` parts by hashing their row index, independent of time, id or duplicates."""
    return pmod(xxhash64("_metadata.row_index"), num_parts)


class Replay:
    """Copies stored tables unchanged to the landing zone one part at a time, restarting the job after each part."""

    def __init__(self, lake: Lakehouse):
        self._lake = lake
        self._tables: dict[str, DataFrame] = {}
        self._input_bytes = 0

    def stream(
        self, path: str, dataset: Dataset, whole_parts: bool = False
    ) -> DataFrame:
        """Register the Parquet table at ``path`` and return the stream that ``run`` will replay it on.

        Files within a part are unordered. Order-sensitive jobs should set ``whole_parts`` to read one part per batch.
        """
        spark = self._lake.spark
        name = f"{dataset.name}-{len(self._tables)}"
        self._tables[name] = spark.read.schema(dataset.schema).parquet(path)
        self._input_bytes += Location(spark, path).size_in_bytes()
        return read_landing(
            self._landing(name),
            dataset,
            sys.maxsize if whole_parts else MAX_BATCH_BYTES,
        )

    def run(self, writer: DataStreamWriter, part_col: Column | None = None) -> None:
        """Land the rows in order of the integer ``part_col``, running ``writer`` to completion after each part."""
        spark = self._lake.spark
        part_col = assign_random_parts() if part_col is None else part_col
        staged_parts = run_concurrently(
            spark, [partial(self._split, name, part_col) for name in self._tables]
        )
        partitions = max(
            spark.sparkContext.defaultParallelism,
            self._input_bytes // INPUT_BYTES_PER_STATE_PARTITION,
        )
        for part_no in sorted(set().union(*staged_parts)):
            for name, folders in zip(self._tables, staged_parts):
                if part_no in folders:
                    folders[part_no].move_to(self._landing(name) / f"part-{part_no}")
            run_available_now(spark, writer, partitions)

    def _landing(self, name: str) -> Location:
        return self._lake.root / "landing" / name

    def _split(self, name: str, part_col: Column) -> dict[int, Location]:
        """Copy a table into one staging folder per part, in a single pass."""
        df = self._tables[name]
        staging_dir = self._lake.root / "waiting" / name
        df.withColumn("part", part_col).write.partitionBy("part").parquet(
            staging_dir.path
        )
        folders = {
            int(partition_values(folder)["part"]): staging_dir / folder
            for folder in staging_dir.glob("part=*")
        }
        if not folders:
            # A job creates its tables in its first batch, so even an empty input must be delivered.
            folders[0] = staging_dir / "empty"
            df.write.parquet(folders[0].path)
        return folders
