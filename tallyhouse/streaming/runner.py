"""Helpers for reading landing directories as streams and running Structured Streaming jobs."""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallyhouse.session import session_settings
from tallyhouse.sources.datasets import Dataset
from tallyhouse.storage.changes import Changes
from tallyhouse.storage.files import Location
from tallyhouse.storage.lakehouse import Lakehouse
from tallyhouse.storage.table import Table

MAX_BATCH_BYTES = 64 << 30

STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
STATE_CHANGELOG = (
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
)

BatchHandler = Callable[[Changes, int], object]


def read_landing(
    landing: Location, dataset: Dataset, max_batch_bytes: int = MAX_BATCH_BYTES
) -> DataFrame:
    """Recursively read the Parquet files in ``landing`` as a stream, using the dataset's declared schema."""
    landing.make_folder()
    reader = landing.spark.readStream.schema(dataset.schema).option(
        "maxBytesPerTrigger", max_batch_bytes
    )
    return reader.parquet(landing.path, recursiveFileLookup=True)


def job_writer(stream_df: DataFrame, lake: Lakehouse, job: str) -> DataStreamWriter:
    """Return a stream writer that saves to, and resumes from, the checkpoint named ``job``."""
    return stream_df.writeStream.option(
        "checkpointLocation", (lake.stream_progress / job).path
    )


def foreach_batch_writer(
    stream_df: DataFrame,
    lake: Lakehouse,
    job: str,
    tables: Sequence[Table],
    handler: Callable[[DataFrame, int], object],
) -> DataStreamWriter:
    """Return a writer that calls ``handler`` with each micro-batch's new or updated rows and its batch ID.

    The target ``tables`` use the batch ID to detect replayed batches, so they are bound to the stream's checkpoint.
    If the checkpoint is reset and batch IDs restart, the query fails instead of having its batches skipped.
    """

    def validate_and_process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = json.loads((lake.stream_progress / job / "metadata").read_text())[
            "id"
        ]
        for table in tables:
            query_id_file = table.location / "streams" / job
            if not query_id_file.exists():
                query_id_file.create_text(query_id)
            elif query_id_file.read_text() != query_id:
                raise RuntimeError(checkpoint_mismatch_message(lake, job, table.name))
        handler(batch_df, batch_id)

    return (
        job_writer(stream_df, lake, job)
        .outputMode("update")
        .foreachBatch(validate_and_process_batch)
    )


def checkpoint_mismatch_message(lake: Lakehouse, job: str, output: str) -> str:
    checkpoint_path = (lake.stream_progress / job).path
    return f"{output} was written under an earlier progress folder; restore {checkpoint_path} or start with new tables"


def aggregate_update_writer(
    aggregate_df: DataFrame,
    lake: Lakehouse,
    job: str,
    table: Table,
    handler: BatchHandler,
    *other_tables: Table,
) -> DataStreamWriter:
    """Return a writer that passes each micro-batch's updated aggregate rows to ``handler`` as changes to ``table``.

    The rows are staged first, so the state store is updated exactly once no matter how often ``handler`` reads them.
    This also lets its queries use adaptive query execution, which is disabled in a stateful stream's own session.
    """

    def stage_and_process_batch(updates_df: DataFrame, batch_id: int) -> None:
        with table.staged(updates_df) as changes:
            handler(changes, batch_id)

    return foreach_batch_writer(
        aggregate_df, lake, job, [table, *other_tables], stage_and_process_batch
    )


def _start_query(
    spark: SparkSession,
    job: DataStreamWriter,
    state_partitions: int | None,
    changelog: bool,
) -> StreamingQuery:
    """Start ``job`` with the RocksDB state store. ``state_partitions`` cannot be changed after the first run.

    Enabling ``changelog`` checkpointing makes small batches cheap, but a restart must replay the changelog row by row.
    """
    shuffle_settings = (
        {}
        if state_partitions is None
        else {"spark.sql.shuffle.partitions": str(state_partitions)}
    )
    with session_settings(
        spark,
        {**STATE_SETTINGS, STATE_CHANGELOG: str(changelog).lower(), **shuffle_settings},
    ):
        return job.start()


def start_with_interval(
    spark: SparkSession,
    job: DataStreamWriter,
    interval: str,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start ``job`` with a processing-time trigger that fires every ``interval``, such as "1 minute"."""
    return _start_query(
        spark, job.trigger(processingTime=interval), state_partitions, changelog=True
    )


def run_available_now(
    spark: SparkSession, job: DataStreamWriter, state_partitions: int | None = None
) -> None:
    """Process the files that have landed since the job last ran, then stop it."""
    query = _start_query(
        spark, job.trigger(availableNow=True), state_partitions, changelog=False
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
