"""Plain Parquet outputs for results that are never merged: quarantined rows, feeds and reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tallyhouse.storage.files import Location


def write_output(
    df: DataFrame, location: Location, *partition_columns: str
) -> DataFrame:
    """Overwrite the output at ``location`` with ``df`` and return a DataFrame over the written files."""
    _overwrite(df, location, partition_columns, "static")
    return read_output(location, df.schema)


def write_partitions(
    df: DataFrame, location: Location, *partition_columns: str
) -> None:
    """Overwrite only the partitions present in ``df``.

    When partitioned by load number, this is an idempotent append.
    """
    _overwrite(df, location, partition_columns, "dynamic")


def read_output(location: Location, schema: StructType | str) -> DataFrame:
    """Read the output with columns in ``schema`` order, or return an empty DataFrame if it does not exist."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    if not location.exists():
        return empty_dataframe(location.spark, schema)
    return (
        location.spark.read.schema(schema).parquet(location.path).select(schema.names)
    )


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    return (
        spark.range(1)
        .select(*(lit(None).cast(field.dataType).alias(field.name) for field in schema))
        .limit(0)
    )


def _overwrite(
    df: DataFrame, location: Location, partition_columns: tuple[str, ...], mode: str
) -> None:
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", mode)
    writer.partitionBy(*partition_columns).parquet(location.path)
