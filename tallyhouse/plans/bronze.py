"""Bronze layer: raw data, partitioned by source year with one directory per dataset."""

import logging
import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat,
    count,
    every,
    lit,
    regexp_replace,
    when,
)

from tallyhouse.operators.sets import union_all
from tallyhouse.sources.datasets import SOURCE_YEAR, Dataset
from tallyhouse.sources.listing import (
    as_glob,
    list_files,
    list_underscored_entries,
    year_pattern,
)
from tallyhouse.storage.files import Location
from tallyhouse.storage.lakehouse import Lakehouse
from tallyhouse.storage.outputs import empty_dataframe, write_output, write_partitions

log = logging.getLogger(__name__)

LOAD_MARKER = ".loaded"


@dataclass(frozen=True)
class _LastLoad:
    """Metadata for a partition's last load, read from a hidden marker file in ``folder``: the write id in the data
    file names, the number of directory entries after the load, and the load timestamp.
    """

    folder: Location
    write_id: str
    entry_count: int
    millis: int

    @staticmethod
    def record(folder: Location) -> None:
        write_id = re.match(r"part-\d+-([0-9a-f-]{36})", next(folder.glob("part-*")))[1]
        (folder / LOAD_MARKER).create_text(f"{write_id} {folder.entry_count() + 1}")

    @classmethod
    def of(cls, folder: Location) -> "_LastLoad | None":
        marker = folder / LOAD_MARKER
        if not marker.exists():
            return None
        write_id, entry_count = marker.read_text().split()
        return cls(folder, write_id, int(entry_count), marker.modified_millis())

    def rows(self, dataset: Dataset) -> DataFrame:
        reader = self.folder.spark.read.schema(dataset.schema).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(
            self.folder.path, pathGlobFilter=f"*{self.write_id}*.parquet"
        )


def ingest(
    lake: Lakehouse, dataset: Dataset, raw: DataFrame, years: Sequence[int]
) -> None:
    """Overwrite the partition for each of ``years`` with the rows of ``raw`` that have that ``source_year``."""
    _ingest_years(
        lake, dataset, years, lambda year: raw.filter(col(SOURCE_YEAR) == year)
    )


def ingest_files(lake: Lakehouse, dataset: Dataset, paths: Mapping[int, str]) -> None:
    """Overwrite the partition for each year in ``paths`` from the corresponding Parquet file or directory."""
    _ingest_years(
        lake, dataset, list(paths), lambda year: lake.spark.read.parquet(paths[year])
    )


def _ingest_years(
    lake: Lakehouse,
    dataset: Dataset,
    years: Sequence[int],
    reader: Callable[[int], DataFrame],
) -> None:
    """Ingest the years in order, stopping at the first failure. The failed year keeps its existing files."""
    folder = lake.bronze / dataset.name
    if _is_streaming_sink(folder):
        raise ValueError(
            f"{folder.path} is written by a stream; its years cannot be replaced"
        )
    for year in years:
        try:
            row_count = _replace_year(folder, dataset.conform(reader(year)), year)
        except Exception:
            log.error("bronze %s: year %d failed", dataset.name, year)
            raise
        log.info(
            "bronze %s: year %d replaced with %d rows", dataset.name, year, row_count
        )


def _replace_year(folder: Location, df: DataFrame, year: int) -> int:
    observation = Observation()
    # Add the partition column last, so the writer sees it as a constant and skips sorting by it.
    observed_df = df.observe(observation, count("*").alias("rows")).withColumn(
        SOURCE_YEAR, lit(year)
    )
    write_partitions(observed_df, folder, SOURCE_YEAR)
    if observation.get["rows"] == 0:
        # Dynamic partition overwrite only replaces partitions that receive rows, so clear the old data explicitly.
        write_output(
            empty_dataframe(folder.spark, df.schema), _year_folder(folder, year)
        )
    _LastLoad.record(_year_folder(folder, year))
    return observation.get["rows"]


def read(lake: Lakehouse, dataset: Dataset, years: Sequence[int]) -> DataFrame:
    """Read the Bronze rows for ``years``. Raises ``FileNotFoundError`` if a year has no files.

    Besides the files written by ``ingest``, this discovers Parquet files uploaded manually or by other tools anywhere
    under the dataset directory, using the year in their path. Their column spelling and types may differ. Ingesting a
    year supersedes its earlier uploads, which stay in place but are no longer read.
    """
    folder = lake.bronze / dataset.name
    if _is_streaming_sink(folder):
        return (
            lake.spark.read.schema(dataset.schema)
            .parquet(folder.path)
            .filter(col(SOURCE_YEAR).isin(*years))
        )

    loads = {year: _LastLoad.of(_year_folder(folder, year)) for year in years}
    upload_patterns = (
        {}
        if _is_unchanged_since_load(folder, loads)
        else _active_upload_patterns(folder, loads)
    )
    yearly_dfs = []
    for year, load in loads.items():
        source_dfs = [load.rows(dataset)] if load else []
        if upload_patterns.get(year):
            source_dfs += _read_conformed_files(folder, upload_patterns[year], dataset)
        if not source_dfs:
            raise FileNotFoundError(f"{folder.path} holds no Parquet files for {year}")
        yearly_dfs.append(union_all(source_dfs).withColumn(SOURCE_YEAR, lit(year)))
    return union_all(yearly_dfs)


def _year_folder(folder: Location, year: int) -> Location:
    return folder / f"{SOURCE_YEAR}={year}"


def _is_streaming_sink(folder: Location) -> bool:
    return (folder / "_spark_metadata").exists()


def _year_path_regex(year: int) -> str:
    """Build a regex matching paths in the year's partition, and paths outside any partition that contain the year."""
    return f"^/{SOURCE_YEAR}={year}/|^(?!/{SOURCE_YEAR}=).*{year_pattern(year)}"


def _is_unchanged_since_load(
    folder: Location, loads: Mapping[int, _LastLoad | None]
) -> bool:
    """Check that nothing was added beside the partitions or inside the loaded ones, to avoid a full file listing."""
    has_only_partitions = all(
        name.startswith((f"{SOURCE_YEAR}=", "_SUCCESS", "."))
        for name in folder.glob("*")
    )
    return has_only_partitions and all(
        load and load.folder.entry_count() == load.entry_count
        for load in loads.values()
    )


def _active_upload_patterns(
    folder: Location, loads: Mapping[int, _LastLoad | None]
) -> dict[int, list[str]]:
    """Return glob patterns by year for the uploads that no load has superseded.

    A directory containing only such uploads is collapsed into a single pattern.
    """
    years = list(loads)
    for path in list_underscored_entries(folder):
        if path.endswith(".parquet") and any(
            re.search(_year_path_regex(year), f"/{path}") for year in years
        ):
            raise ValueError(
                f"Spark cannot read {(folder / path).path}, because its name starts with an underscore"
            )

    def collect_active_paths(year: int) -> Column:
        is_active = concat(lit("/"), "path").rlike(_year_path_regex(year))
        if load := loads[year]:
            is_newer = (col("modified_millis") > load.millis) | col("path").startswith(
                f"{SOURCE_YEAR}="
            )
            is_active &= is_newer & ~col("path").contains(load.write_id)
        return when(every(is_active), array("parent")).otherwise(
            collect_list(when(is_active, col("path")))
        )

    files = list_files(folder).filter(col("path").endswith(".parquet"))
    by_folder = files.withColumn(
        "parent", regexp_replace("path", "[^/]+$", "")
    ).groupBy("parent")
    path_rows = (
        by_folder.agg(*map(collect_active_paths, years)).drop("parent").collect()
    )
    return {
        year: sorted(
            re.sub("(^|/)$", r"\1*.parquet", as_glob(path), count=1)
            for row in path_rows
            for path in row[i]
        )
        for i, year in enumerate(years)
    }


def _read_conformed_files(
    folder: Location, patterns: Sequence[str], dataset: Dataset
) -> list[DataFrame]:
    """Read matching files and conform them to the dataset schema, bisecting the list on schema merge conflicts."""
    try:
        df = folder.spark.read.parquet(
            *((folder / pattern).path for pattern in patterns), mergeSchema=True
        )
    except Py4JJavaError as error:
        globs = (
            patterns
            if len(patterns) > 1
            else list(map(as_glob, folder.glob(patterns[0])))
        )
        if len(globs) == 1 or "CANNOT_MERGE" not in str(error):
            raise
        halves = globs[: len(globs) // 2], globs[len(globs) // 2 :]
        return [
            df for half in halves for df in _read_conformed_files(folder, half, dataset)
        ]
    return [dataset.conform(df)]
