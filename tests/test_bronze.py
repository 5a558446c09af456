"""Tests for Bronze ingestion and file discovery."""

import shutil
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql.functions import lit, raise_error

from tallyhouse.plans import bronze
from tallyhouse.sources import listing
from tallyhouse.sources.datasets import VOTES
from tallyhouse.sources.text_votes import load_text_votes, parse_text_votes
from tallyhouse.storage.lakehouse import Lakehouse
from tests.builders import (
    arrow_table,
    to_datetime,
    make_dataframe,
    vote,
    votes,
    write_file,
)
from tests.comparison import collect_sorted

YEARS = (2022, 2023)


def read_bronze_votes(lake):
    return collect_sorted(bronze.read(lake, VOTES, YEARS), "id", "source_year")


def write_vote_file(path, *vote_ids):
    return write_file(
        path, arrow_table(VOTES, map(vote, vote_ids)).drop_columns("source_year")
    )


def test_reingest_overwrites_instead_of_appending(spark, lake):
    raw_df = votes(
        spark, vote(1, year=2022), vote(1, year=2022), vote(None), vote(3, year=2024)
    )
    for _ in range(2):
        bronze.ingest(lake, VOTES, raw_df, YEARS)
        assert read_bronze_votes(lake) == [(None, 2023), (1, 2022), (1, 2022)]


def test_partition_overwrite_preserves_files_of_other_years(spark, lake):
    bronze.ingest(lake, VOTES, votes(spark, vote(1, year=2022), vote(2)), YEARS)
    files_2022 = bronze.read(lake, VOTES, [2022]).inputFiles()
    bronze.ingest(lake, VOTES, votes(spark, vote(3)), [2023])
    assert read_bronze_votes(lake) == [(1, 2022), (3, 2023)]
    assert bronze.read(lake, VOTES, [2022]).inputFiles() == files_2022


def test_empty_delivery_clears_year_partition(spark, lake):
    bronze.ingest(lake, VOTES, votes(spark, vote(1, year=2022), vote(2)), YEARS)
    bronze.ingest(lake, VOTES, votes(spark), [2023])
    assert read_bronze_votes(lake) == [(1, 2022)]


def test_missing_source_raises_after_ingesting_earlier_years(spark, lake, tmp_path):
    bronze.ingest(lake, VOTES, votes(spark, vote(1, year=2022), vote(2)), YEARS)
    with pytest.raises(AnalysisException):
        bronze.ingest_files(
            lake,
            VOTES,
            {
                2022: write_vote_file(tmp_path / "a.parquet", 5),
                2023: str(tmp_path / "absent"),
            },
        )
    assert read_bronze_votes(lake) == [(2, 2023), (5, 2022)]


def test_failed_partition_write_preserves_existing_files(spark, lake, tmp_path):
    bronze.ingest(lake, VOTES, votes(spark, vote(1, year=2022), vote(2)), YEARS)
    source_df = spark.read.parquet(
        write_vote_file(tmp_path / "a.parquet", 5)
    ).withColumn("source_year", lit(2023))
    with pytest.raises(PySparkException):
        bronze.ingest(
            lake,
            VOTES,
            source_df.withColumn("post_id", raise_error("unreadable").cast("long")),
            [2023],
        )
    assert read_bronze_votes(lake) == [(1, 2022), (2, 2023)]


def test_uploads_are_discovered_recursively_by_year_in_path(spark, tmp_path):
    votes_dir = tmp_path / "lake_2022_" / "bronze" / "votes"
    write_vote_file(votes_dir / "2022" / "2022.parquet", 1)
    write_vote_file(votes_dir / "loads" / "_2023" / "deep" / "a.parquet", 2)
    write_vote_file(votes_dir / "votes_2023.parquet", 3)
    write_vote_file(votes_dir / "202307" / "b.parquet", 4)
    write_vote_file(votes_dir / "2023" / "_temporary" / "0" / "unfinished.parquet", 5)
    assert read_bronze_votes(Lakehouse(spark, str(tmp_path / "lake_2022_"))) == [
        (1, 2022),
        (2, 2023),
        (3, 2023),
    ]


def test_ingesting_year_supersedes_only_its_earlier_uploads(spark, tmp_path):
    lake = Lakehouse(spark, str(tmp_path))
    votes_dir = tmp_path / "bronze" / "votes"
    write_vote_file(votes_dir / "2022" / "a.parquet", 1)
    upload_path = write_vote_file(votes_dir / "2023" / "a.parquet", 2, 3)
    bronze.ingest(lake, VOTES, votes(spark, vote(9)), [2023])
    assert read_bronze_votes(lake) == [(1, 2022), (9, 2023)]

    write_vote_file(votes_dir / "2023" / "b [1].parquet", 4)
    assert (
        read_bronze_votes(lake) == [(1, 2022), (4, 2023), (9, 2023)]
        and Path(upload_path).exists()
    )


def test_reads_underscore_directories_inside_year_partition(spark, tmp_path):
    lake = Lakehouse(spark, str(tmp_path))
    votes_dir = tmp_path / "bronze" / "votes"
    bronze.ingest(lake, VOTES, votes(spark, vote(1)), [2023])
    write_vote_file(
        votes_dir / "source_year=2022" / "_by_hand" / "_2023" / "a.parquet", 2
    )
    assert read_bronze_votes(lake) == [(1, 2023), (2, 2022)]

    write_vote_file(votes_dir / "source_year=2023" / "_late" / "b.parquet", 3)
    write_vote_file(votes_dir / "source_year=2023" / "c.parquet", 4)
    assert read_bronze_votes(lake) == [(1, 2023), (2, 2022), (3, 2023), (4, 2023)]


def test_copied_lakehouse_returns_same_rows_despite_newer_mtimes(spark, tmp_path):
    bronze.ingest(
        Lakehouse(spark, str(tmp_path / "old")),
        VOTES,
        votes(spark, vote(1, year=2022), vote(2)),
        YEARS,
    )
    for file in shutil.copytree(tmp_path / "old", tmp_path / "new").rglob("*.parquet"):
        file.touch()
    assert read_bronze_votes(Lakehouse(spark, str(tmp_path / "new"))) == [
        (1, 2022),
        (2, 2023),
    ]


def test_read_raises_on_underscore_file_that_spark_would_skip(spark, tmp_path):
    write_vote_file(tmp_path / "bronze" / "votes" / "_2022.parquet", 1)
    with pytest.raises(ValueError, match="underscore"):
        read_bronze_votes(Lakehouse(spark, str(tmp_path)))


def test_reads_uploads_with_different_column_names_and_types(spark, tmp_path):
    year_dir = tmp_path / "bronze" / "votes" / "2023"
    standard_table, renamed_table, retyped_table = (
        arrow_table(VOTES, [vote(vote_id, post_id=10 * vote_id)])
        for vote_id in (1, 2, 3)
    )
    write_file(year_dir / "a.parquet", standard_table)
    write_file(
        year_dir / "b.parquet",
        renamed_table.rename_columns({"id": "Id", "post_id": "PostId"}),
    )
    lake = Lakehouse(spark, str(tmp_path))
    assert collect_sorted(bronze.read(lake, VOTES, [2023]), "id", "post_id") == [
        (1, 10),
        (2, 20),
    ]

    write_file(
        year_dir / "c.parquet",
        retyped_table.set_column(
            1, "post_id", retyped_table["post_id"].cast(pa.float64())
        ),
    )
    assert collect_sorted(bronze.read(lake, VOTES, [2023]), "id", "post_id") == [
        (1, 10),
        (2, 20),
        (3, 30),
    ]


def test_ingest_conforms_column_names_and_types_to_schema(lake, tmp_path):
    source_columns = {
        "Id": pa.array([7], pa.uint64()),
        "PostId": pa.array([8], pa.int32()),
        "VoteTypeId": pa.array([2], pa.uint8()),
        "CreationDate": pa.array(
            [to_datetime("2023-11-05 06:30:00.000001")], pa.timestamp("us", "UTC")
        ),
        "UserId": pa.array([9.0]),
        "BountyAmount": pa.array([None], pa.uint8()),
    }
    bronze.ingest_files(
        lake,
        VOTES,
        {2023: write_file(tmp_path / "export.parquet", pa.table(source_columns))},
    )
    assert collect_sorted(bronze.read(lake, VOTES, [2023])) == [
        (7, 8, 2, to_datetime("2023-11-05 06:30:00.000001"), 9, None, 2023)
    ]


def test_ingest_raises_on_missing_column(spark, lake):
    with pytest.raises(ValueError, match="user_id"):
        bronze.ingest(lake, VOTES, votes(spark, vote(1)).drop("user_id"), [2023])


def test_read_raises_on_year_without_files(spark, lake):
    bronze.ingest(lake, VOTES, votes(spark, vote(1)), [2023])
    with pytest.raises(FileNotFoundError, match="2022"):
        read_bronze_votes(lake)


def test_dataset_report_summarizes_directories_on_disk(spark, tmp_path):
    write_vote_file(tmp_path / "bronze" / "votes" / "2022" / "a.parquet", 1)
    (tmp_path / "bronze" / "vacant").mkdir()
    report_df = listing.dataset_report(
        listing.list_objects(Lakehouse(spark, str(tmp_path)).bronze)
    )
    expected = [("posts", "missing", 0), ("vacant", "empty", 0), ("votes", "ok", 1)]
    assert collect_sorted(report_df, "dataset", "status", "parquet_files") == expected


def test_lists_ingested_and_uploaded_files_with_sizes(spark, tmp_path):
    root = tmp_path / "the lake"
    lake = Lakehouse(spark, str(root))
    bronze.ingest(lake, VOTES, votes(spark, vote(1, year=2022), vote(2)), YEARS)
    write_vote_file(root / "bronze" / "votes" / "_2022" / "a.parquet", 3)
    expected = sorted(
        (file.relative_to(root).as_posix(), file.stat().st_size)
        for file in root.rglob("*.parquet")
    )
    assert len(expected) == 3
    assert (
        collect_sorted(
            listing.parquet_files(listing.list_objects(lake.bronze)),
            "object_path",
            "size_bytes",
        )
        == expected
    )


def text_votes(spark, *rows):
    return make_dataframe(
        spark,
        ", ".join(f"{name} string" for name in VOTES.columns) + ", source_year int",
        rows,
    )


def test_malformed_text_votes_are_quarantined(spark, lake):
    # The second row is deliberately malformed.
    valid_row = ("1", "2.0", " 2 ", "2023-01-01", None, "", 2023)
    malformed_row = ("2", "x", "2", "2023-02-30", None, None, 2022)
    parsed_df = load_text_votes(lake, text_votes(spark, valid_row, malformed_row))
    assert collect_sorted(parsed_df, "id", "post_id", "bad_columns") == [
        (1, 2, ""),
        (2, None, "post_id,creation_date"),
    ]
    assert collect_sorted(
        spark.read.parquet((lake.quarantine / "text_votes").path)
    ) == [(*malformed_row, "post_id,creation_date")]


def test_parse_text_votes_raises_on_missing_column(spark):
    with pytest.raises(ValueError, match="post_id"):
        parse_text_votes(text_votes(spark).drop("post_id"))
