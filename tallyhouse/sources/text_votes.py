"""Parse votes delivered as text into typed columns. Malformed values become null instead of failing the load."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    isnull,
    lit,
    nullif,
    regexp_extract,
    struct,
    trim,
    when,
)
from pyspark.sql.types import DataType, TimestampNTZType

from tallyhouse.sources.datasets import SOURCE_YEAR, VOTES
from tallyhouse.storage.lakehouse import Lakehouse
from tallyhouse.storage.outputs import write_output

# Spark's casts accept far more than these formats (signs, fractions, time zones, bare years), so the text is matched
# first and only group 1 is cast. The cast then rejects invalid dates and numbers that overflow their type.
INTEGER_PATTERN = r"\A(-?[0-9]+)(?:\.0)?\z"
TIMESTAMP_PATTERN = (
    r"\A((?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"(?:\z|[T ](?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:\.[0-9]{1,6})?))Z?\z"
)


def _parse(text: Column, data_type: DataType) -> Column:
    pattern = TIMESTAMP_PATTERN if data_type == TimestampNTZType() else INTEGER_PATTERN
    matched = regexp_extract(trim(text), pattern, 1)
    # Failed casts are slow and blank values are common, so convert blanks to null first.
    return nullif(matched, lit("")).try_cast(data_type)


def parse_text_votes(raw_df: DataFrame) -> DataFrame:
    """Parse rows into the raw vote schema, adding ``bad_columns`` and, for malformed rows, the ``original`` text."""
    missing = [name for name in VOTES.schema.names if name not in raw_df.columns]
    if missing:
        raise ValueError(f"the text delivery lacks the columns {', '.join(missing)}")

    typed_df = raw_df.select(
        *(_parse(col(name), data_type).alias(name) for name, data_type in VOTES.fields),
        SOURCE_YEAR,
        struct(*VOTES.columns).alias("original"),
    )
    bad_columns = [
        when(isnull(name) & (trim(f"original.{name}") != ""), name)
        for name in VOTES.columns
    ]
    flagged_df = typed_df.withColumn("bad_columns", concat_ws(",", *bad_columns))
    return flagged_df.withColumn(
        "original", when(col("bad_columns") != "", col("original"))
    )


def load_text_votes(lake: Lakehouse, raw_df: DataFrame) -> DataFrame:
    """Write and return all parsed rows, partitioned by source year. Quarantine the raw text of malformed rows."""
    stored_df = write_output(
        parse_text_votes(raw_df), lake.bronze / "text_votes", SOURCE_YEAR
    )
    rejected_df = stored_df.filter(col("bad_columns") != "").select(
        "original.*", SOURCE_YEAR, "bad_columns"
    )
    write_output(rejected_df, lake.quarantine / "text_votes")
    return stored_df.drop("original")
