"""Builders for small test deliveries. All posts, votes and names in the tests are synthetic."""

from collections.abc import Iterable
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.sources.datasets import FEED, POSTS, VOTES, Dataset
from tallyhouse.sources.deliveries import Load

LOAD_NO = pa.field("load_no", pa.int32())
SCHEMAS = {
    "raw_votes": to_arrow_schema(VOTES.schema),
    "raw_posts": to_arrow_schema(POSTS.schema),
    "vote_reloads": to_arrow_schema(VOTES.schema).append(LOAD_NO),
    "post_reloads": to_arrow_schema(POSTS.schema).append(LOAD_NO),
    "text_votes": pa.schema(
        [*((name, pa.string()) for name in VOTES.columns), ("source_year", pa.int32())]
    ),
    "vote_feed": to_arrow_schema(FEED.schema[:-1]),
    "vote_reversals": pa.schema([("vote_id", pa.int64())]),
    "bronze_objects": pa.schema(
        [("object_path", pa.string()), ("size_bytes", pa.int64())]
    ),
}


def to_datetime(time: str | datetime | None) -> datetime | None:
    return datetime.fromisoformat(time) if isinstance(time, str) else time


def vote(vote_id, post_id=1, kind=2, time="2023-02-01", year=2023, **other) -> dict:
    time_fields = {"creation_date": to_datetime(time), "source_year": year}
    return (
        {"id": vote_id, "post_id": post_id, "vote_type_id": kind} | time_fields | other
    )


def post(
    post_id, kind=1, created="2023-01-10", active=None, year=2023, **other
) -> dict:
    time_fields = {
        "creation_date": to_datetime(created),
        "last_activity_date": to_datetime(active),
    }
    return (
        {"id": post_id, "post_type_id": kind, "score": 0, "source_year": year}
        | time_fields
        | other
    )


def arrow_table(dataset: Dataset, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), SCHEMAS[dataset.first_load_table])


def votes(spark: SparkSession, *rows: dict) -> DataFrame:
    return spark.createDataFrame(arrow_table(VOTES, rows), VOTES.schema)


def posts(spark: SparkSession, *rows: dict) -> DataFrame:
    return spark.createDataFrame(arrow_table(POSTS, rows), POSTS.schema)


def load(
    spark: SparkSession,
    load_no: int | None,
    post_rows: Iterable[dict],
    vote_rows: Iterable[dict],
) -> Load:
    return Load(
        load_no,
        {POSTS.name: posts(spark, *post_rows), VOTES.name: votes(spark, *vote_rows)},
    )


def make_dataframe(
    spark: SparkSession, schema_ddl: str, rows: Iterable[tuple]
) -> DataFrame:
    schema = StructType.fromDDL(schema_ddl)
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )
    return spark.createDataFrame(table, schema)


def write_file(path: Path, table: pa.Table) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(table, path)
    return str(path)


def write_deliveries(data_dir: Path, **tables: list[dict]) -> str:
    """Write a delivery directory with one Parquet file per table. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        write_file(
            data_dir / f"{name}.parquet",
            pa.Table.from_pylist(tables.get(name, []), schema),
        )
    return str(data_dir)
