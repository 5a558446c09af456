"""A partitioned Parquet table that supports upserts by key.

Plain Parquet has no MERGE, and overwriting partitions in place exposes partial writes to readers. So every write
goes to new folders and is committed by adding one small snapshot file that lists the active folders::

    data/write_id=3f2a.../key_block=74/part-....parquet
    snapshots/0000000002.json

A job that fails before the commit leaves the table unchanged. Concurrent writers are not supported.
"""

import logging
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import accumulate
from uuid import uuid4

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import collect_set, count, regexp_extract
from pyspark.sql.types import StructType

from tallyhouse.operators.upsert import DELETED, upsert, without_deleted
from tallyhouse.storage.catalog import publish_folders
from tallyhouse.storage.changes import Changes, stage
from tallyhouse.storage.files import Location
from tallyhouse.storage.layout import BLOCK, STRIPE, YEAR, Layout
from tallyhouse.storage.outputs import empty_dataframe
from tallyhouse.storage.scratch import temporary_folder
from tallyhouse.storage.snapshot import WRITE_ID, Snapshot

log = logging.getLogger(__name__)

# Once a block has folders from this many writes, the next write compacts it.
MAX_WRITES_PER_BLOCK = 32

# For a small change set, rewriting up to this many bytes is faster than finding the folders with changed keys.
SMALL_REWRITE_BYTES = 256 << 20


@dataclass(frozen=True)
class PendingCommit:
    """A table version that is written but not yet visible to readers. A no-op if ``snapshot`` is None."""

    table: "Table"
    snapshot: Snapshot | None = None
    change_count: int = 0

    def publish(self) -> int:
        """Commit the snapshot and return the number of changes applied."""
        if self.snapshot is not None:
            self.table.publish(self.snapshot)
        return self.change_count


@dataclass(frozen=True)
class Table:
    """A stored table with one row per key, registered in the catalog as ``name``.

    Incremental writes take a ``load_no``, which is scoped to one ``feed``. Loads that were already applied are
    skipped, so reruns and retries are idempotent. Each of these writes creates the table if it does not exist.
    """

    name: str
    location: Location
    layout: Layout
    feed: str = "deliveries"

    def fed_by(self, feed: str) -> "Table":
        """Return the same table for a writer with its own load numbering, such as a stream's batch ids."""
        return Table(self.name, self.location, self.layout, feed)

    @property
    def data(self) -> Location:
        return self.location / "data"

    def snapshot(self) -> Snapshot | None:
        """Return the latest snapshot, or None if the table was never written."""
        return Snapshot.newest_in(self.location / "snapshots")

    def require_snapshot(self) -> Snapshot:
        snapshot = self.snapshot()
        if snapshot is None:
            raise FileNotFoundError(
                f"table {self.name} has not been written to {self.location.path}"
            )
        return snapshot

    def exists(self) -> bool:
        return self.snapshot() is not None

    def has_load(self, load_no: int | None) -> bool:
        snapshot = self.snapshot()
        return snapshot is not None and snapshot.has_load(self.feed, load_no)

    def read(self, years: Collection[int] | None = None) -> DataFrame:
        """Read the current snapshot, isolated from later writes. ``years`` prunes a table partitioned by month."""
        snapshot = self.require_snapshot()
        folders = (
            snapshot.folders if years is None else snapshot.folders_with(YEAR, years)
        )
        return self.read_folders(folders, snapshot.schema)

    def read_blocks(self, blocks: Collection[int]) -> DataFrame:
        snapshot = self.require_snapshot()
        return self.read_folders(self._folders_of(snapshot, blocks), snapshot.schema)

    def read_folders(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        spark = self.location.spark
        if not folders:
            return empty_dataframe(spark, schema)
        return spark.read.schema(schema).parquet(
            *((self.data / folder).path for folder in folders)
        )

    def lookup(self, lookup_keys: Changes) -> DataFrame:
        """Return the rows matching ``lookup_keys`` on the key columns it contains. Only its blocks are read."""
        return self._join_keys(
            self.read_blocks(lookup_keys.blocks), lookup_keys, "left_semi"
        )

    @contextmanager
    def staged(self, rows: DataFrame) -> Iterator[Changes]:
        """Materialize ``rows`` as a change set for this table, valid until the context exits."""
        with temporary_folder(self.location.spark) as folder:
            yield stage(rows, self.layout, folder)

    def replace(self, rows: DataFrame, load_no: int | None = None) -> int:
        """Overwrite the table with ``rows``, which must be unique by key, and return the row count.

        This resets the record of previously applied loads.
        """
        return self.draft_replacement(rows, load_no).publish()

    def draft_replacement(
        self, rows: DataFrame, load_no: int | None = None
    ) -> PendingCommit:
        """Prepare a ``replace`` without committing it."""
        return self._draft_whole(self.snapshot(), rows, load_no)

    def merge(self, changes: DataFrame | Changes, load_no: int | None = None) -> int:
        """Upsert ``changes`` by key and return the number of changes.

        A change whose optional ``_deleted`` column is true deletes the matching row. Inserts go to new folders, and
        only folders that contain a changed key are rewritten.
        """
        return self.draft_merge(changes, load_no).publish()

    def draft_merge(
        self, changes: DataFrame | Changes, load_no: int | None = None
    ) -> PendingCommit:
        """Prepare a ``merge`` without committing it, so that several tables can be written concurrently."""
        base = self.snapshot()
        is_staged = isinstance(changes, Changes)
        if base is None:
            return self._draft_whole(
                None, without_deleted(changes.rows if is_staged else changes), load_no
            )
        if base.has_load(self.feed, load_no):
            log.info("%s already holds load %s", self.name, load_no)
            return PendingCommit(self)
        if not is_staged:
            with self.staged(changes) as staged:
                return self.draft_merge(staged, load_no)

        self._check_columns(base, changes.rows.drop(DELETED))
        stale_folders = self._outdated_by(base, changes)
        existing_df = self.read_folders(stale_folders, base.schema)
        if changes.are_few or not stale_folders:
            output_df = self._exchanged(
                existing_df, changes, without_deleted(changes.rows)
            )
        else:
            striped_dfs = map(self.layout.striped, (existing_df, changes.rows))
            output_df = upsert(
                *striped_dfs, self.layout.keys, spread_by=[BLOCK, STRIPE]
            ).drop(STRIPE)
        return PendingCommit(
            self,
            self._rewritten(base, stale_folders, output_df, load_no),
            changes.count,
        )

    def replace_matches(
        self, match_keys: Changes, rows: DataFrame, load_no: int | None = None
    ) -> None:
        """Replace the result of ``lookup(match_keys)`` with ``rows``, all of which must match ``match_keys``."""
        base = self.snapshot()
        if base is None:
            self._draft_whole(None, rows, load_no).publish()
        elif not base.has_load(self.feed, load_no):
            self._check_columns(base, rows)
            stale_folders = self._outdated_by(base, match_keys)
            output_df = self._exchanged(
                self.read_folders(stale_folders, base.schema), match_keys, rows
            )
            self.publish(self._rewritten(base, stale_folders, output_df, load_no))

    def append(self, rows: DataFrame, load_no: int) -> None:
        """Append ``rows`` without checking keys. Only blocks fragmented by too many appends are rewritten."""
        base = self.snapshot()
        if base is None:
            self._draft_whole(None, rows, load_no).publish()
        elif not base.has_load(self.feed, load_no):
            self._check_columns(base, rows)
            fragmented_folders = self._scattered(base)
            output_df = self.layout.rebalanced(
                self.read_folders(fragmented_folders, base.schema).unionByName(rows)
            )
            self.publish(self._rewritten(base, fragmented_folders, output_df, load_no))

    def write_folders(self, partitioned_df: DataFrame) -> list[str]:
        """Write rows that already have their partition columns to new, uncommitted folders."""
        columns = self.layout.partition_columns
        write_dir = f"{WRITE_ID}={uuid4().hex[:16]}"
        sorted_df = partitioned_df.sortWithinPartitions(*columns, *self.layout.keys)
        sorted_df.write.partitionBy(*columns).parquet((self.data / write_dir).path)
        return list(
            self.data.glob(
                "/".join([write_dir, *(f"{column}=*" for column in columns)])
            )
        )

    def publish(self, snapshot: Snapshot) -> None:
        """Commit ``snapshot``. Fails if another writer has already committed the same version."""
        snapshot.save_in(self.location / "snapshots")
        self.register(snapshot)
        log.info("%s is at version %d", self.name, snapshot.version)

    def register(self, snapshot: Snapshot) -> None:
        """Point the table's catalog entry to ``snapshot``."""
        publish_folders(
            self.name, self.data, [WRITE_ID, *self.layout.partition_columns], snapshot
        )

    def unused_folders(self) -> list[str]:
        """List folders left by old snapshots and failed writes, which can be expired once no job uses them."""
        pattern = "/".join(
            f"{column}=*" for column in (WRITE_ID, *self.layout.partition_columns)
        )
        unused = set(self.data.glob(pattern)).difference(
            self.require_snapshot().folders
        )
        return [(self.data / folder).path for folder in sorted(unused)]

    def _draft_whole(
        self, base: Snapshot | None, rows: DataFrame, load_no: int | None
    ) -> PendingCommit:
        self._check_columns(base, rows)
        observation = Observation()
        folders = self.write_folders(
            self.layout.rebalanced(rows).observe(observation, count("*").alias("rows"))
        )
        version = base.version + 1 if base else 1
        schema_json = rows.schema.jsonValue()
        snapshot = Snapshot(
            version, schema_json, self.layout.blocking, sorted(folders), {}
        )
        return PendingCommit(
            self, snapshot.with_load(self.feed, load_no), observation.get["rows"]
        )

    def _folders_of(self, snapshot: Snapshot, blocks: Collection[int]) -> list[str]:
        if snapshot.blocking != self.layout.blocking:
            raise ValueError(
                f"{self.name} was written with other blocks, so keys would be missed; compact it first"
            )
        return snapshot.folders_with(BLOCK, blocks)

    def _scattered(self, base: Snapshot) -> list[str]:
        return self._folders_of(base, base.blocks_with_writes(MAX_WRITES_PER_BLOCK))

    def _outdated_by(self, base: Snapshot, changes: Changes) -> list[str]:
        """Return the folders to rewrite. A key-only semi join prunes those without a match."""
        folders = self._folders_of(base, changes.blocks)
        cumulative_sizes = accumulate(
            (self.data / folder).size_in_bytes() for folder in folders
        )
        if not folders or (
            changes.are_few
            and all(size <= SMALL_REWRITE_BYTES for size in cumulative_sizes)
        ):
            return folders
        folder_col = regexp_extract("file_path", f".*/({WRITE_ID}=.*)/", 1)
        existing_df = self.read_folders(folders, base.schema).select(
            *self.layout.keys, "_metadata.file_path"
        )
        matched_folders = (
            self._join_keys(existing_df, changes, "left_semi")
            .agg(collect_set(folder_col))
            .first()[0]
        )
        return sorted({*matched_folders, *self._scattered(base)})

    def _rewritten(
        self,
        base: Snapshot,
        stale_folders: Sequence[str],
        df: DataFrame,
        load_no: int | None,
    ) -> Snapshot:
        folders = [
            *set(base.folders).difference(stale_folders),
            *self.write_folders(df),
        ]
        return base.successor(folders).with_load(self.feed, load_no)

    def _exchanged(
        self, existing_df: DataFrame, delete_keys: Changes, incoming_df: DataFrame
    ) -> DataFrame:
        """Drop the existing rows that match ``delete_keys`` and add ``incoming_df``, ready for ``write_folders``.

        For a small change set, existing rows are copied without a shuffle and new rows go to separate files,
        which ``compaction`` merges later.
        """
        retained_df = self._join_keys(existing_df, delete_keys, "left_anti")
        if delete_keys.are_few:
            return self.layout.with_partitions(retained_df).unionByName(
                self.layout.rebalanced(incoming_df)
            )
        return self.layout.rebalanced(retained_df.unionByName(incoming_df))

    def _join_keys(
        self, existing_df: DataFrame, changes: Changes, how: str
    ) -> DataFrame:
        leading_key, *other_keys = self.layout.keys
        join_keys = [
            leading_key,
            *(key for key in other_keys if key in changes.rows.columns),
        ]
        return existing_df.join(changes.keys(*join_keys), join_keys, how).select(
            existing_df.columns
        )

    def _check_columns(self, base: Snapshot | None, rows: DataFrame) -> None:
        if base is None:
            return
        expected = {field.name: field.dataType.simpleString() for field in base.schema}
        actual = dict(rows.dtypes)
        if actual != expected:
            raise ValueError(f"{self.name} has the columns {expected}, not {actual}")
