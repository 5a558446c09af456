"""File discovery and reporting for the raw layer, based on a listing with ``object_path`` and ``size_bytes``.

The listing can be an object store inventory. Paths start with ``bronze/``, and folder paths end with a slash.
"""

import re
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    count_if,
    explode,
    isnotnull,
    lit,
    regexp_extract,
    substr,
    unix_millis,
    when,
)

from tallyhouse.operators.sets import union_all
from tallyhouse.sources.datasets import DATASETS
from tallyhouse.storage.files import Location

EXPECTED_DATASETS = tuple(dataset.name for dataset in DATASETS)

# Characters that delimit a year in a path.
YEAR_SEPARATORS = r"[_/\\.]"


def year_pattern(year: int) -> str:
    """A regular expression for paths that name ``year``, such as ``votes/_2022/a`` or ``posts_2022.parquet``."""
    return f"{YEAR_SEPARATORS}{year:d}{YEAR_SEPARATORS}"


def as_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def list_underscored_entries(folder: Location) -> Iterator[str]:
    """Recursively yield underscore-prefixed entries in ``folder``, such as ``_2022``, which Spark's listing skips.

    Excludes Spark's marker files and metadata logs, temporary write folders and dot-prefixed entries.
    """
    parent_glob = ""
    while next(folder.glob(f"{parent_glob}*"), None):
        entries = folder.glob(f"{parent_glob}_*")
        yield from (
            path
            for path in entries
            if not re.search(r"(^|/)(\.|_temporary|_spark_metadata|_SUCCESS$)", path)
        )
        parent_glob += "*/"


def list_files(folder: Location) -> DataFrame:
    """List the relative ``path``, ``size_bytes`` and ``modified_millis`` of non-empty files under ``folder``.

    Uses Spark's recursive file listing, passing the folders it would otherwise skip as additional roots.
    """
    folder = folder.absolute()
    roots = (
        [
            (folder / as_glob(path)).path
            for path in ("", *list_underscored_entries(folder))
        ]
        if folder.exists()
        else []
    )
    return folder.spark.read.load(roots, "binaryFile", recursiveFileLookup=True).select(
        substr("path", lit(len((folder / "").path) + 1)).alias("path"),
        col("length").alias("size_bytes"),
        unix_millis("modificationTime").alias("modified_millis"),
    )


def list_objects(bronze: Location) -> DataFrame:
    """List the files and dataset folders in a Bronze folder directly, for stores without an inventory."""
    names_df = bronze.spark.tvf.explode(
        lit(list(bronze.glob("*"))).cast("array<string>")
    ).toDF("path")
    files_df = list_files(bronze)
    folders_df = names_df.subtract(files_df.select("path")).select(
        concat("path", lit("/")), lit(0)
    )
    objects_df = files_df.select("path", "size_bytes").union(folders_df)
    return objects_df.select(
        concat(lit("bronze/"), "path").alias("object_path"), "size_bytes"
    )


def _dataset_objects(listing_df: DataFrame) -> DataFrame:
    dataset = regexp_extract("object_path", r"\Abronze/([^/]+)/", 1)
    return listing_df.select(
        dataset.alias("dataset"), "object_path", "size_bytes"
    ).filter(col("dataset") != "")


def _is_parquet() -> Column:
    return col("object_path").endswith(".parquet")


def parquet_files(listing_df: DataFrame) -> DataFrame:
    """Return the Parquet files in every dataset folder, at any depth."""
    return _dataset_objects(listing_df).filter(_is_parquet())


def files_by_year(listing_df: DataFrame, years: Sequence[int]) -> DataFrame:
    """Return the post and vote Parquet files, with one row for each of ``years`` found in a file's path."""
    matched_years = array(
        *(when(col("object_path").rlike(year_pattern(year)), year) for year in years)
    )
    return (
        parquet_files(listing_df)
        .filter(col("dataset").isin(*EXPECTED_DATASETS))
        .select(
            "dataset", explode(matched_years).alias("year"), "object_path", "size_bytes"
        )
        .filter(isnotnull("year"))
    )


def dataset_report(listing_df: DataFrame) -> DataFrame:
    """Report each dataset folder's Parquet file count, total bytes and status: missing, empty, no_parquet or ok."""
    expected_df = listing_df.sparkSession.tvf.explode(
        lit(list(EXPECTED_DATASETS))
    ).toDF("dataset")
    is_content = col("object_path") != concat(lit("bronze/"), "dataset", lit("/"))
    status = (
        when(count_if(_is_parquet()) > 0, "ok")
        .when(count_if(is_content) > 0, "no_parquet")
        .when(count("object_path") > 0, "empty")
        .otherwise("missing")
    )
    return (
        union_all([_dataset_objects(listing_df), expected_df])
        .groupBy("dataset")
        .agg(
            status.alias("status"),
            count_if(_is_parquet()).alias("parquet_files"),
            F.sum(when(_is_parquet(), col("size_bytes")).otherwise(0)).alias(
                "parquet_bytes"
            ),
        )
    )
