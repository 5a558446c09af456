"""Readers for a delivery folder, which contains one ``<table>.parquet`` file or folder per input table."""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import Generic, TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import IntegerType

from tallyhouse.operators.sets import union_all
from tallyhouse.sources.datasets import DATASETS, LOAD_NO, POSTS, VOTES, Dataset

Rows = TypeVar("Rows")


@dataclass(frozen=True)
class Load(Generic[Rows]):
    """A batch of rows keyed by dataset name, as raw DataFrames by default. The initial load has no number."""

    number: int | None
    rows: Mapping[str, Rows]

    @property
    def posts(self) -> Rows:
        return self.rows[POSTS.name]

    @property
    def votes(self) -> Rows:
        return self.rows[VOTES.name]


def table_path(data_dir: str, table: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{table}.parquet"


def read_first_load(spark: SparkSession, data_dir: str, dataset: Dataset) -> DataFrame:
    return spark.read.schema(dataset.schema).parquet(
        table_path(data_dir, dataset.first_load_table)
    )


def read_later_loads(spark: SparkSession, data_dir: str, dataset: Dataset) -> DataFrame:
    """Read the rows of all incremental loads, including their ``load_no``."""
    schema = dataset.schema.add(LOAD_NO, IntegerType())
    return spark.read.schema(schema).parquet(
        table_path(data_dir, dataset.later_loads_table)
    )


def read_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_first_load(spark, data_dir, POSTS)


def read_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_first_load(spark, data_dir, VOTES)


def read_text_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the untyped votes without enforcing a schema, so that missing columns can be detected."""
    return spark.read.parquet(table_path(data_dir, "text_votes"))


def read_reversals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``vote_id`` of each entry in the vote feed's reversal log."""
    return spark.read.schema("vote_id bigint").parquet(
        table_path(data_dir, "vote_reversals")
    )


def first_load(
    spark: SparkSession, data_dir: str, datasets: Sequence[Dataset] = DATASETS
) -> Load:
    return Load(
        None,
        {
            dataset.name: read_first_load(spark, data_dir, dataset)
            for dataset in datasets
        },
    )


def later_loads(
    spark: SparkSession, data_dir: str, datasets: Sequence[Dataset] = DATASETS
) -> Iterator[Load]:
    """Yield the incremental loads in arrival order. A dataset absent from a load gets an empty DataFrame."""
    tables = {
        dataset.name: read_later_loads(spark, data_dir, dataset) for dataset in datasets
    }
    load_numbers_df = union_all(df.select(LOAD_NO) for df in tables.values()).distinct()
    for (load_no,) in sorted(load_numbers_df.collect()):
        yield Load(
            load_no,
            {
                name: df.filter(col(LOAD_NO) == load_no).drop(LOAD_NO)
                for name, df in tables.items()
            },
        )


def all_loads(
    spark: SparkSession, data_dir: str, datasets: Sequence[Dataset] = DATASETS
) -> list[Load]:
    return [
        first_load(spark, data_dir, datasets),
        *later_loads(spark, data_dir, datasets),
    ]
