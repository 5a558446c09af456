"""Query entry points for the source data. Each takes a Spark session and a delivery folder."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.scope import DEFAULT_SCOPE
from tallyhouse.sources import listing
from tallyhouse.sources.deliveries import read_text_votes, table_path
from tallyhouse.sources.text_votes import load_text_votes
from tallyhouse.storage.lakehouse import Lakehouse
from tallyhouse.storage.outputs import write_output


def _read_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema("object_path string, size_bytes bigint").parquet(
        table_path(data_dir, "bronze_objects")
    )


def source_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the Parquet files in every dataset folder of the raw layer."""
    return listing.parquet_files(_read_inventory(spark, data_dir))


def source_files_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the Parquet files to read for each dataset and source year."""
    return listing.files_by_year(
        _read_inventory(spark, data_dir), DEFAULT_SCOPE.source_years
    )


def source_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each dataset folder's status and Parquet file count, and write the file list as a separate output."""
    inventory_df = _read_inventory(spark, data_dir)
    write_output(
        listing.parquet_files(inventory_df),
        Lakehouse.scratch(spark).gold / "source_files",
    )
    return listing.dataset_report(inventory_df)


def conform_text_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the text votes in the raw vote schema, with the names of any columns that failed to parse."""
    return load_text_votes(Lakehouse.scratch(spark), read_text_votes(spark, data_dir))
