"""Tests for the command-line interface."""

import signal

import pytest
from pyspark.sql.functions import input_file_name

from tallyhouse.cli import EXIT_STOPPED, EXIT_VIOLATIONS, main
from tallyhouse.sources.datasets import POSTS, VOTES
from tallyhouse.storage.table import Table
from tests.builders import arrow_table, post, vote, write_deliveries, write_file
from tests.comparison import collect_sorted


def test_layers_can_run_individually(spark, tmp_path, capsys):
    lake_args = ["--lake", str(tmp_path / "lake"), "--namespace-prefix", "stepwise_"]
    scope_args = ["--source-years", "2023", "--months", "1", "2"]
    post_file = write_file(tmp_path / "posts.parquet", arrow_table(POSTS, [post(1)]))
    vote_file = write_file(
        tmp_path / "votes.parquet",
        arrow_table(VOTES, [vote(1), vote(2, time="2023-03-01")]),
    )

    assert main(["bronze", "posts", f"2023={post_file}", *lake_args]) == 0
    assert main(["silver", *lake_args, *scope_args]) == 1
    assert main(["bronze", "votes", f"2023={vote_file}", *lake_args]) == 0
    assert main(["silver", *lake_args, *scope_args]) == 0
    assert main(["gold", *lake_args, *scope_args]) == 0
    assert (
        main(
            [
                "sql",
                "SELECT post_type, total_votes FROM stepwise_gold.vote_stats_per_post",
                *lake_args,
            ]
        )
        == 0
    )
    assert "|Question|1|" in capsys.readouterr().out.replace(" ", "")


def test_full_run_prints_table_report(spark, tmp_path, capsys):
    data_dir = write_deliveries(
        tmp_path, raw_posts=[post(1)], raw_votes=[vote(1), vote(1)]
    )
    assert (
        main(
            [
                "run",
                data_dir,
                "--lake",
                str(tmp_path / "lake"),
                "--namespace-prefix",
                "whole_",
            ]
        )
        == 0
    )
    assert "|bronze.votes|2|1|" in capsys.readouterr().out.replace(" ", "")


def test_sigterm_stops_run_between_steps_and_rerun_completes(
    spark, tmp_path, monkeypatch
):
    data_dir = write_deliveries(tmp_path, raw_posts=[post(1)], raw_votes=[vote(1)])
    command = [
        "run",
        data_dir,
        "--lake",
        str(tmp_path / "lake"),
        "--namespace-prefix",
        "stopped_",
    ]
    original_publish = Table.publish

    def publish_and_terminate(table, snapshot):
        original_publish(table, snapshot)
        signal.raise_signal(signal.SIGTERM)

    with monkeypatch.context() as patch:
        patch.setattr(Table, "publish", publish_and_terminate)
        assert main(command) == EXIT_STOPPED
    assert spark.catalog.tableExists(
        "stopped_silver.posts"
    ) and not spark.catalog.tableExists("stopped_silver.votes")
    assert main(command) == 0
    assert collect_sorted(
        spark.table("stopped_gold.vote_stats_per_post"), "post_id", "total_votes"
    ) == [(1, 1)]


def test_tables_can_be_rebuilt_for_other_months_and_compacted(spark, tmp_path, capsys):
    data_dir = write_deliveries(
        tmp_path, raw_posts=[post(1)], raw_votes=[vote(1), vote(2, time="2022-08-01")]
    )
    lake_args = ["--lake", str(tmp_path / "lake"), "--namespace-prefix", "rebuilt_"]
    assert (
        main(["rebuild", data_dir, "--months", "1", "8", "--gold-years", *lake_args])
        == 0
    )
    assert main(["compact", *lake_args]) == 0
    unused_dirs = capsys.readouterr().out.split()

    stats_df = spark.table("rebuilt_gold.vote_stats_per_post")
    assert collect_sorted(stats_df, "year", "month") == [(2022, 8)]
    active_file = stats_df.select(input_file_name()).first()[0]
    assert len(unused_dirs) == 3 and not any(
        directory.split("/data/")[1] in active_file for directory in unused_dirs
    )


def test_file_report_lists_missing_bronze_datasets(spark, tmp_path, capsys):
    write_file(
        tmp_path / "bronze" / "votes" / "2023" / "a.parquet",
        arrow_table(VOTES, [vote(1)]),
    )
    assert main(["files", "--lake", str(tmp_path)]) == 0
    output = capsys.readouterr().out.replace(" ", "")
    assert "|posts|missing|0|" in output and "|votes|ok|1|" in output


def test_silver_reads_directly_from_custom_bronze_path(spark, tmp_path):
    write_file(
        tmp_path / "raw" / "posts" / "2023" / "2023.parquet",
        arrow_table(POSTS, [post(1)]),
    )
    write_file(
        tmp_path / "raw" / "votes" / "_2023" / "a.parquet",
        arrow_table(VOTES, [vote(7)]),
    )
    lake_args = [
        "--lake",
        str(tmp_path / "lake"),
        "--bronze-path",
        str(tmp_path / "raw"),
        "--namespace-prefix",
        "apart_",
    ]
    assert main(["silver", *lake_args, "--source-years", "2023"]) == 0
    assert main(["export", "shared_", "--format", "parquet", *lake_args]) == 0
    assert collect_sorted(spark.table("shared_silver.votes"), "id") == [(7,)]


@pytest.mark.parametrize(
    ("command", "status"),
    [(["increment"], 0), (["run", "--all-loads"], EXIT_VIOLATIONS)],
)
def test_check_fails_only_if_later_load_leaves_stale_gold_row(
    spark, tmp_path, command, status
):
    reassigned_vote = vote(1, post_id=2, load_no=1)
    data_dir = write_deliveries(
        tmp_path,
        raw_posts=[post(1), post(2)],
        raw_votes=[vote(1)],
        vote_reloads=[reassigned_vote],
    )
    lake_args = [
        "--lake",
        str(tmp_path / "lake"),
        "--namespace-prefix",
        f"checked_{command[0]}_",
    ]
    assert main(["run", data_dir, *lake_args]) == 0
    assert main([*command, data_dir, *lake_args]) == 0
    assert main(["check", *lake_args]) == status


def test_export_propagates_deletes_and_sql_copy_detects_them(spark, tmp_path, capsys):
    reassigned_vote = vote(1, post_id=2, load_no=1)
    data_dir = write_deliveries(
        tmp_path,
        raw_posts=[post(1), post(2)],
        raw_votes=[vote(1)],
        vote_reloads=[reassigned_vote],
    )
    lake_args = [
        "--lake",
        str(tmp_path / "lake"),
        "--namespace-prefix",
        "mirrored_",
        "--posts-per-block",
        "2",
    ]
    export_command = ["export", "mirror_", "--format", "parquet"]
    for command in (
        ["run", data_dir],
        ["schemas"],
        ["sql-copy"],
        export_command,
        ["increment", data_dir],
        export_command,
    ):
        assert main([*command, *lake_args]) == 0
    assert "2023 cleaned post_id_clean: 1 rows" in capsys.readouterr().out
    assert collect_sorted(
        spark.table("mirror_gold.vote_stats_per_post"), "post_id"
    ) == [(2,)]
    assert main(["sql-copy", *lake_args]) == EXIT_VIOLATIONS


def test_loads_can_be_merged_into_named_catalog_tables(spark, tmp_path):
    data_dir = write_deliveries(
        tmp_path,
        raw_posts=[post(1)],
        raw_votes=[vote(1)],
        vote_reloads=[vote(2, load_no=4)],
    )
    command = [
        "catalog",
        "--posts",
        "mine.p",
        "--votes",
        "mine.v",
        "--gold",
        "ours.g",
        "--deliveries",
        data_dir,
    ]
    assert [
        main([*command, *load_args])
        for load_args in ([], ["--load", "4"], ["--load", "5"])
    ] == [0, 0, 1]
    assert collect_sorted(spark.table("ours.g"), "post_id", "total_votes") == [(1, 2)]


def test_text_votes_are_upserted_into_silver(spark, tmp_path):
    text_vote = {
        "id": "1.0",
        "post_id": " 2",
        "vote_type_id": "3",
        "creation_date": "2023-01-05",
        "source_year": 2023,
    }
    data_dir = write_deliveries(
        tmp_path,
        raw_posts=[post(1)],
        raw_votes=[vote(1), vote(2)],
        text_votes=[text_vote],
    )
    lake_args = ["--lake", str(tmp_path / "lake"), "--namespace-prefix", "typed_"]
    assert main(["run", data_dir, *lake_args]) == 0
    assert main(["text-votes", f"{data_dir}/text_votes.parquet", *lake_args]) == 0
    assert collect_sorted(spark.table("typed_silver.votes"), "id", "post_id_clean") == [
        (1, 2),
        (2, 1),
    ]


def test_audit_prints_rejection_reasons(spark, tmp_path, capsys):
    data_dir = write_deliveries(
        tmp_path, raw_posts=[post(1000000001)], raw_votes=[vote(None)]
    )
    assert main(["audit", data_dir, "--lake", str(tmp_path / "lake")]) == 0
    output = capsys.readouterr().out.replace(" ", "")
    assert "|2023|artificial|1|" in output and "|2023|null_id|1|" in output


def test_stream_ingests_files_from_landing_directory(spark, tmp_path):
    write_file(
        tmp_path / "landing" / "votes" / "monday" / "a.parquet",
        arrow_table(VOTES, [vote(7)]),
    )
    assert (
        main(
            [
                "stream",
                "bronze-votes",
                str(tmp_path / "landing"),
                "--lake",
                str(tmp_path / "lake"),
            ]
        )
        == 0
    )
    assert collect_sorted(
        spark.read.parquet(str(tmp_path / "lake" / "bronze" / "votes")),
        "id",
        "source_year",
    ) == [(7, 2023)]


def test_query_writes_result_to_parquet(spark, empty_dir, tmp_path):
    assert (
        main(
            ["query", "bounty_median", empty_dir, "--output", str(tmp_path / "result")]
        )
        == 0
    )
    assert collect_sorted(spark.read.parquet(str(tmp_path / "result"))) == [
        (2022, 0, 0.0),
        (2023, 0, 0.0),
    ]


@pytest.mark.parametrize(
    "arguments",
    [["query", "unheard_of", "."], ["bronze", "votes", "a.parquet", "--lake", "."]],
)
def test_rejects_invalid_arguments(arguments):
    with pytest.raises(SystemExit):
        main(arguments)
