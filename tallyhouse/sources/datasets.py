"""Schemas and record versioning rules for the raw posts and votes datasets."""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, unix_micros
from pyspark.sql.types import (
    BinaryType,
    DataType,
    IntegerType,
    LongType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from tallyhouse.codes import ARTIFICIAL_POST_IDS

SOURCE_YEAR = "source_year"
LOAD_NO = "load_no"
ARRIVED_AT = "arrived_at"


@dataclass(frozen=True)
class Dataset:
    """A raw dataset definition. The order of ``fields`` breaks ties between versions with the same timestamp.

    The version timestamp is the first non-null value in ``time_columns``. A row is invalid if a ``required`` column
    is null or its id is in ``excluded_ids``. The ``payload`` columns only break ties between versions that also
    have the same creation date.
    """

    name: str
    fields: tuple[tuple[str, DataType], ...]
    time_columns: tuple[str, ...]
    payload: tuple[str, ...]
    required: tuple[str, ...]
    excluded_ids: tuple[int, ...]
    first_load_table: str
    later_loads_table: str

    @property
    def columns(self) -> list[str]:
        return [name for name, _ in self.fields]

    @property
    def schema(self) -> StructType:
        """The dataset's columns plus ``source_year``, the year of the row's source file."""
        return StructType(
            [
                StructField(*field)
                for field in (*self.fields, (SOURCE_YEAR, IntegerType()))
            ]
        )

    def version_time(self) -> Column:
        return coalesce(*self.time_columns)

    def is_usable(self) -> Column:
        conditions = [f"{name} IS NOT NULL" for name in self.required]
        conditions += [f"id != {excluded_id}" for excluded_id in self.excluded_ids]
        return expr(" AND ".join(conditions))

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the dataset's columns, normalizing name variants such as ``PostTypeId`` and casting their types.

        If the source files use several variants of a column name, those columns are coalesced.
        """
        matches = {
            name: [
                field
                for field in df.schema
                if _normalize_name(field.name) == _normalize_name(name)
            ]
            for name in self.columns
        }
        if missing := [name for name, variants in matches.items() if not variants]:
            raise ValueError(
                f"the {self.name} delivery lacks the columns {', '.join(missing)}"
            )
        values = {
            name: [_cast_column(field, data_type) for field in matches[name]]
            for name, data_type in self.fields
        }
        return df.select(
            *(coalesce(*variants).alias(name) for name, variants in values.items())
        )


def _normalize_name(name: str) -> str:
    return name.replace("_", "").lower()


def _cast_column(source_field: StructField, data_type: DataType) -> Column | str:
    if source_field.dataType == data_type:
        return source_field.name
    value = col(source_field.name)
    if source_field.dataType == TimestampType():
        # Convert to TIMESTAMP_NTZ in UTC, regardless of the session time zone.
        value = expr("TIMESTAMP_NTZ '1970-01-01'") + expr(
            "INTERVAL 1 MICROSECOND"
        ) * unix_micros(value)
    return value.try_cast(data_type)


VOTES = Dataset(
    name="votes",
    fields=(
        ("id", LongType()),
        ("post_id", LongType()),
        ("vote_type_id", IntegerType()),
        ("creation_date", TimestampNTZType()),
        ("user_id", LongType()),
        ("bounty_amount", IntegerType()),
    ),
    time_columns=("creation_date",),
    payload=("post_id", "vote_type_id", "user_id", "bounty_amount"),
    required=("id", "creation_date"),
    excluded_ids=(),
    first_load_table="raw_votes",
    later_loads_table="vote_reloads",
)

POSTS = Dataset(
    name="posts",
    fields=(
        ("id", LongType()),
        ("post_type_id", LongType()),
        ("accepted_answer_id", LongType()),
        ("creation_date", TimestampNTZType()),
        ("last_edit_date", TimestampNTZType()),
        ("last_activity_date", TimestampNTZType()),
        ("closed_date", TimestampNTZType()),
        ("community_owned_date", TimestampNTZType()),
        ("owner_user_id", LongType()),
        ("owner_display_name", BinaryType()),
        ("last_editor_user_id", LongType()),
        ("last_editor_display_name", BinaryType()),
        ("score", LongType()),
        ("view_count", LongType()),
        ("answer_count", LongType()),
        ("comment_count", LongType()),
        ("favorite_count", LongType()),
        ("body", BinaryType()),
        ("title", BinaryType()),
        ("tags", BinaryType()),
        ("content_license", BinaryType()),
        ("parent_id", LongType()),
    ),
    time_columns=("last_activity_date", "creation_date"),
    payload=("body", "title", "tags", "content_license"),
    required=("id",),
    excluded_ids=ARTIFICIAL_POST_IDS,
    first_load_table="raw_posts",
    later_loads_table="post_reloads",
)

DATASETS = (POSTS, VOTES)

# The live vote feed. Its rows have an arrival timestamp instead of a source year.
FEED = replace(
    VOTES,
    name="feed",
    fields=(*VOTES.fields, (ARRIVED_AT, TimestampNTZType())),
    first_load_table="vote_feed",
)
