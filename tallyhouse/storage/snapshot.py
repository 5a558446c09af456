"""Snapshot metadata that tracks a table's partition folders."""

import json
from collections import Counter
from collections.abc import Collection, Iterable
from dataclasses import asdict, dataclass, replace

from pyspark.sql.types import StructType

from tallyhouse.storage.files import Location
from tallyhouse.storage.layout import BLOCK, partition_values

WRITE_ID = "write_id"

_last_seen_versions: dict[str, int] = {}


def _snapshot_file(location: Location, version: int) -> Location:
    return location / f"{version:010d}.json"


@dataclass(frozen=True)
class Snapshot:
    """A table version, with its layout's ``blocking`` expression and the ranges of merged ``loads`` for each feed."""

    version: int
    schema_json: dict
    blocking: str
    folders: list[str]
    loads: dict[str, list[list[int]]]

    @classmethod
    def newest_in(cls, location: Location) -> "Snapshot | None":
        """Return the latest snapshot, if any. The first call lists files; later ones resume from the cached version."""
        version = _last_seen_versions.get(location.path)
        if not (version and _snapshot_file(location, version).exists()):
            version = int(next(location.glob("*.json"), "0").removesuffix(".json"))
        while version and _snapshot_file(location, version + 1).exists():
            version += 1
        _last_seen_versions[location.path] = version
        return (
            cls(**json.loads(_snapshot_file(location, version).read_text()))
            if version
            else None
        )

    def save_in(self, location: Location) -> None:
        """Write this snapshot as JSON. Fails if the version already exists."""
        _snapshot_file(location, self.version).create_text(json.dumps(asdict(self)))

    @property
    def schema(self) -> StructType:
        return StructType.fromJson(self.schema_json)

    def has_load(self, feed: str, load_no: int | None) -> bool:
        """Return whether the load has been merged. Raises ``ValueError`` if it has not but a later load has."""
        ranges = (
            []
            if load_no is None
            else [bounds for bounds in self.loads.get(feed, []) if bounds[1] >= load_no]
        )
        if ranges and ranges[0][0] > load_no:
            raise ValueError(
                f"load {load_no} of {feed} comes after load {ranges[-1][1]}, whose rows it would overwrite"
            )
        return bool(ranges)

    def with_load(self, feed: str, load_no: int | None) -> "Snapshot":
        if load_no is None:
            return self
        *ranges, (first, last) = self.loads.get(feed, [[load_no, load_no - 1]])
        ranges += (
            [[first, load_no]]
            if load_no == last + 1
            else [[first, last], [load_no, load_no]]
        )
        return replace(self, loads=self.loads | {feed: ranges})

    def folders_with(self, partition_column: str, values: Collection[int]) -> list[str]:
        value_set = set(values)
        return [
            folder
            for folder in self.folders
            if int(partition_values(folder)[partition_column]) in value_set
        ]

    def blocks_with_writes(self, min_writes: int) -> list[int]:
        """Return the blocks with folders from at least ``min_writes`` distinct writes."""
        writes = {
            (values[BLOCK], values[WRITE_ID])
            for values in map(partition_values, self.folders)
        }
        return [
            int(block)
            for block, count in Counter(block for block, _ in writes).items()
            if count >= min_writes
        ]

    def successor(self, folders: Iterable[str], **overrides) -> "Snapshot":
        return replace(
            self, version=self.version + 1, folders=sorted(folders), **overrides
        )
