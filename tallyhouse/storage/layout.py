"""Partitioning scheme for keyed tables."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, month, pmod, xxhash64, year

BLOCK = "key_block"
YEAR = "part_year"
MONTH = "part_month"
STRIPE = "_stripe"
BLOCK_COUNT = 1_024
STRIPES_PER_BLOCK = 16


@dataclass(frozen=True)
class Layout:
    """A table's key columns and partitioning.

    Each range of ``ids_per_block`` consecutive values of the first key column maps to a block, numbered modulo
    ``BLOCK_COUNT``. Ids increase over time, so a load of recent rows affects few blocks, and those can be determined
    from the load alone. Without ``ids_per_block`` the table has a single block. ``month_of`` names a timestamp column
    used to also partition by year and month. Set ``salted`` for skewed tables, where a single value of the first key
    column may have any number of rows.
    """

    keys: tuple[str, ...]
    ids_per_block: int | None = None
    month_of: str | None = None
    salted: bool = False

    @property
    def blocking(self) -> str:
        """The SQL expression for a row's block number."""
        return f"int(pmod({self._run_of_ids(1)}, {BLOCK_COUNT}))"

    def block(self) -> Column:
        return expr(self.blocking)

    @property
    def partition_columns(self) -> list[str]:
        """The partition column names, outermost first."""
        return [YEAR, MONTH, BLOCK] if self.month_of else [BLOCK]

    def with_partitions(self, df: DataFrame) -> DataFrame:
        date_columns = (
            {YEAR: year(self.month_of), MONTH: month(self.month_of)}
            if self.month_of
            else {}
        )
        return df.withColumns({**date_columns, BLOCK: self.block()})

    def striped(self, df: DataFrame) -> DataFrame:
        """Add the partition columns and a ``STRIPE`` column based on id range, or on key hash if ranges could skew."""
        if self.salted or self.ids_per_block is None:
            return self.with_partitions(df).withColumn(
                STRIPE, pmod(xxhash64(*self.keys), STRIPES_PER_BLOCK)
            )
        return self.with_partitions(df).withColumn(
            STRIPE, expr(self._run_of_ids(STRIPES_PER_BLOCK))
        )

    def rebalanced(self, df: DataFrame) -> DataFrame:
        """Add the partition columns and rebalance to avoid small files. Oversized stripes are split across tasks."""
        return (
            self.striped(df)
            .hint("rebalance", *self.partition_columns, STRIPE)
            .drop(STRIPE)
        )

    def _run_of_ids(self, ranges_per_block: int) -> str:
        if self.ids_per_block is None:
            return "0"
        return f"coalesce({self.keys[0]}, 0) div {max(1, self.ids_per_block // ranges_per_block)}"


def partition_values(folder: str) -> dict[str, str]:
    """Parse the partition values from a relative path such as ``a=1/b=2``."""
    return dict(segment.split("=", 1) for segment in folder.split("/"))
