"""Incoming table changes, with statistics computed once for partition pruning and join strategy selection."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, collect_set, count_if

from tallyhouse.operators.skew import fits_broadcast
from tallyhouse.operators.upsert import is_duplicate_key
from tallyhouse.storage.files import Location
from tallyhouse.storage.layout import Layout


@dataclass(frozen=True)
class Changes:
    """Changed ``rows`` that are cheap to reread, the ``blocks`` they affect and an upper bound on their ``count``."""

    rows: DataFrame
    blocks: Collection[int]
    count: int

    @property
    def are_few(self) -> bool:
        return fits_broadcast(self.count)

    def keys(self, *columns: str) -> DataFrame:
        """Select the join keys, broadcasting them if small enough to avoid shuffling the other side of the join."""
        return (
            broadcast(self.rows.select(*columns))
            if self.are_few
            else self.rows.select(*columns)
        )

    def narrowed_to(self, rows: DataFrame) -> "Changes":
        """Reuse the blocks and count bound for ``rows``, a subset or different projection of the same records."""
        return Changes(rows, self.blocks, self.count)


def measure(stored_df: DataFrame, layout: Layout) -> Changes:
    """Compute the affected blocks and row count of materialized rows. Only the first key column is read."""
    return Changes(
        stored_df, *stored_df.agg(collect_set(layout.block()), F.count("*")).first()
    )


def stage(rows: DataFrame, layout: Layout, folder: Location) -> Changes:
    """Materialize ``rows`` in a new ``folder``, collecting statistics during the write. Fails on duplicate keys."""
    observation = Observation()
    observed_df = rows.withColumn("_repeat", is_duplicate_key(layout.keys)).observe(
        observation, collect_set(layout.block()), F.count("*"), count_if("_repeat")
    )
    observed_df.drop("_repeat").write.parquet(folder.path)
    blocks, row_count, duplicates = observation.get.values()
    if duplicates:
        raise ValueError(
            f"values of the key {', '.join(layout.keys)} occur more than once, in {duplicates} extra rows"
        )
    return Changes(
        folder.spark.read.schema(rows.schema).parquet(folder.path), blocks, row_count
    )
