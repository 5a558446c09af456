"""Scratch storage for intermediate results that must survive executor loss."""

import atexit
import re
import shutil
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from tallyhouse.storage.files import Location

SCRATCH_DIR_CONFIG_KEY = "spark.checkpoint.dir"


@cache
def _local_folder() -> str:
    temp_dir = tempfile.mkdtemp(prefix="tallyhouse-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return f"file:{temp_dir}"


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get(SCRATCH_DIR_CONFIG_KEY, None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"set {SCRATCH_DIR_CONFIG_KEY} to a folder that every executor can reach"
        )
    return _local_folder()


def scratch_location(spark: SparkSession, label: str) -> Location:
    """An unused place below ``spark.checkpoint.dir``. A local session without that setting gets a temporary one."""
    app_dir = f"tallyhouse-{spark.sparkContext.applicationId}"
    return (
        Location(spark, _shared_folder(spark)) / app_dir / f"{label}-{uuid4().hex[:12]}"
    )


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to scratch Parquet files and read them back, truncating their lineage.

    Unlike a checkpoint, the files support column pruning and give the planner accurate size statistics.
    """
    path = scratch_location(rows.sparkSession, label).path
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_with(
    rows: DataFrame, label: str, measure: Column
) -> tuple[DataFrame, Any]:
    """Materialize ``rows`` and return them with the value of the ``measure`` aggregate, observed during the write."""
    observation = Observation()
    stored_df = materialize(rows.observe(observation, measure.alias("measure")), label)
    return stored_df, observation.get["measure"]


def materialize_counted(rows: DataFrame, label: str) -> tuple[DataFrame, int]:
    return materialize_with(rows, label, count("*"))


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[Location]:
    """Yield a new scratch folder that is deleted on success and kept for recovery on failure."""
    temp_dir = scratch_location(spark, "staged")
    yield temp_dir
    file_system, path = temp_dir.resolve()
    file_system.delete(path, True)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the context. Lost partitions are recomputed from their lineage."""
    if rows.is_cached:
        yield rows
        return
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
