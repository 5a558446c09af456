"""Test pipeline runs end to end: step ordering, retries, and table state after failures."""

from datetime import datetime, timezone

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, lit, unix_seconds

from tallyhouse.operators import skew
from tallyhouse.plans import (
    bronze,
    gold,
    gold_copy,
    incremental,
    post_changes,
    queries,
    reports,
    run,
    silver,
)
from tallyhouse.quality import audit, invariants
from tallyhouse.scope import FULL_YEARS
from tallyhouse.sources.datasets import POSTS, VOTES
from tallyhouse.sources.deliveries import read_votes
from tallyhouse.storage.lakehouse import Lakehouse
from tests.builders import load, post, vote, write_deliveries
from tests.comparison import assert_matches_reference, collect_sorted
from tests.faults import inject_merge_failures


@pytest.fixture
def first(spark):
    return load(
        spark,
        None,
        [post(1), post(2)],
        [vote(1, post_id=1), vote(2, post_id=3), vote(3, time="2023-08-01")],
    )


@pytest.fixture
def second(spark):
    """Return a load that reassigns post 1's only vote to post 2 and adds post 3, which arrives after its vote."""
    return load(spark, 1, [post(3)], [vote(1, post_id=2)])


@pytest.fixture
def built(lake, first):
    silver.merge_load(lake, first)
    gold.refresh(lake)
    return lake


def read_gold_totals(lake):
    return collect_sorted(lake.vote_stats.read(), "post_id", "total_votes")


def test_run_load_is_idempotent(lake, first):
    run.run_load(lake, first)
    report = collect_sorted(reports.table_report(lake))
    run.run_load(lake, first)
    assert collect_sorted(reports.table_report(lake)) == report
    assert ("silver.votes", 2, 2) in report


def test_failed_layer_is_retried_once(lake, first, monkeypatch):
    inject_merge_failures(monkeypatch, "silver.votes", times=1)
    run.run_load(lake, first)
    assert read_gold_totals(lake) == [(1, 1)]


def test_gold_does_not_start_after_silver_fails_twice(lake, first, monkeypatch):
    inject_merge_failures(monkeypatch, "silver.votes", times=2)
    with pytest.raises(OSError):
        run.run_load(lake, first)
    assert lake.silver_posts.exists() and not lake.vote_stats.exists()


def test_silver_writes_nothing_if_one_dataset_has_no_files(lake, first):
    bronze.ingest(lake, POSTS, first.posts, (2022, 2023))
    with pytest.raises(FileNotFoundError, match="votes"):
        run.run_silver(lake)
    assert lake.stored_tables() == []


def test_stopped_run_resumes_from_storage_without_reprocessing(
    spark, built, first, second
):
    with pytest.raises(run.RunStopped):
        run.run_pending_loads(
            built, [first, second], should_stop=lambda step: step == "silver.votes"
        )
    assert [table.snapshot().version for table in built.stored_tables()] == [2, 1, 1]

    reopened_lake = Lakehouse(spark, built.root.path, "reopened_")
    run.run_pending_loads(reopened_lake, [first, second])
    assert [table.snapshot().version for table in reopened_lake.stored_tables()] == [
        2,
        2,
        2,
    ]
    assert read_gold_totals(reopened_lake) == [(1, 1), (2, 1), (3, 1)]
    assert collect_sorted(
        gold.find_stale_rows(reopened_lake), "post_id", "last_load"
    ) == [(1, 0)]


def test_load_date_is_updated_on_merged_rows_only(lake, first, second):
    silver.merge_load(lake, first, run_time=datetime.fromtimestamp(1_000, timezone.utc))
    silver.merge_load(
        lake, second, run_time=datetime.fromtimestamp(2_000, timezone.utc)
    )
    assert collect_sorted(
        lake.silver_votes.read().select("id", unix_seconds("load_date"))
    ) == [(1, 2_000), (2, 1_000)]


def test_incremental_refresh_deletes_stale_row_after_failed_gold_merge(
    built, second, monkeypatch
):
    inject_merge_failures(monkeypatch, "vote_stats_per_post", times=1)
    with pytest.raises(OSError):
        incremental.apply_pending_loads(built, [second])
    for _ in range(2):
        incremental.apply_pending_loads(built, [second])
        assert read_gold_totals(built) == [(2, 1), (3, 1)]


def test_incremental_refresh_resumes_full_run_stopped_before_gold(built, second):
    with pytest.raises(run.RunStopped):
        run.run_load(built, second, should_stop=lambda step: step == "gold")
    incremental.apply_pending_loads(built, [second])
    assert read_gold_totals(built) == [(2, 1), (3, 1)]


def test_incremental_refresh_updates_only_affected_posts(spark, built):
    incremental.apply_pending_loads(built, [load(spark, 1, [], [vote(9, post_id=2)])])
    assert collect_sorted(built.vote_stats.read(), "post_id", "load_no") == [
        (1, 0),
        (2, 1),
    ]


def test_large_incremental_refresh_aggregates_only_changed_votes(
    spark, lake, monkeypatch
):
    incremental.start(
        lake,
        load(
            spark, None, map(post, range(1, 6)), [vote(n, n % 5 + 1) for n in range(50)]
        ),
    )
    original_monthly_votes = gold.monthly_votes
    aggregated_ids = []

    def spy_monthly_votes(votes_df, years=None):
        aggregated_ids.extend(collect_sorted(votes_df, "id"))
        return original_monthly_votes(votes_df, years)

    monkeypatch.setattr(skew, "MAX_BROADCAST_KEYS", 1)
    monkeypatch.setattr(gold, "monthly_votes", spy_monthly_votes)
    incremental.apply_pending_loads(
        lake,
        [load(spark, 1, [post(3, score=7)], [vote(0, post_id=2), vote(99, post_id=2)])],
    )
    assert sorted(aggregated_ids) == [(0,), (0,), (99,)]
    expected = [(1, 9, 1), (2, 12, 1), (3, 17, 1), (4, 10, 0), (5, 10, 0)]
    assert (
        collect_sorted(lake.vote_stats.read(), "post_id", "score", "load_no")
        == expected
    )


def test_incremental_refresh_recomputes_after_another_job_changes_silver(
    spark, lake, first
):
    incremental.start(lake, first)
    silver.merge_load(lake, load(spark, None, [], [vote(8, post_id=2)]))
    incremental.apply_pending_loads(lake, [load(spark, 1, [], [vote(9, post_id=2)])])
    assert read_gold_totals(lake) == [(1, 1), (2, 2)]


def test_applying_staged_load_is_idempotent(built, second):
    with silver.staged_loads(built, [second]) as (staged_load,):
        for _ in range(2):
            incremental.apply_load(built, staged_load)
            assert [table.snapshot().version for table in built.stored_tables()] == [
                2,
                2,
                2,
            ]


def test_invariant_checks_detect_corrupted_rows(built):
    second_vote_df = built.silver_votes.read().filter("id = 2")
    built.silver_votes.append(
        second_vote_df.withColumn("bounty_amount_clean", lit(5.0)), load_no=1
    )
    built.vote_stats.merge(
        built.vote_stats.read().withColumn("downvotes", col("downvotes") + 1)
    )
    assert collect_sorted(invariants.check_tables(built).filter("violations > 0")) == [
        ("gold.vote_stats_per_post", "counts_add_up", 1, 1),
        ("gold.vote_stats_per_post", "follows_from_silver", 1, 1),
        ("silver.votes", "bounty_fits_type", 3, 1),
        ("silver.votes", "unique_key", 3, 1),
    ]


def test_rebuild_discards_existing_rows_and_load_history(built, first, second):
    silver.merge_load(built, second)
    gold.refresh(built, load_no=second.number)
    run.rebuild(built, first, FULL_YEARS)
    assert collect_sorted(built.vote_stats.read(), "post_id", "month") == [
        (1, 2),
        (1, 8),
    ]
    assert not built.vote_stats.has_load(second.number)


def test_sql_copy_is_created_only_once_and_comparison_detects_drift(built, second):
    gold_copy.create_copy(built)
    with pytest.raises(AnalysisException, match="ALREADY_EXISTS"):
        gold_copy.create_copy(built)
    incremental.apply_pending_loads(built, [second])
    expected = [("vote_stats_per_post", 2, 2), ("vote_stats_per_post_sql", 1, 1)]
    assert collect_sorted(gold_copy.compare_with_copy(built)) == expected


def test_stale_posts_are_quarantined_with_load_number(spark, lake):
    silver.merge_load(
        lake, load(spark, None, [post(n, active="2023-03-01") for n in (1, 2, 3)], [])
    )
    incoming_posts = [
        post(1, active="2023-02-01", score=5),
        post(2, score=5),
        post(3, active="2023-03-01", score=5),
    ]
    with silver.staged_loads(lake, [load(spark, 4, incoming_posts, [])]) as (
        staged_load,
    ):
        post_changes.merge_if_newer(lake, staged_load)
    assert collect_sorted(lake.silver_posts.read(), "Id", "Score") == [
        (1, 0),
        (2, 0),
        (3, 5),
    ]
    assert collect_sorted(
        spark.read.parquet((lake.quarantine / "stale_posts").path), "Id", "load_no"
    ) == [(1, 4), (2, 4)]


def test_change_feed_records_each_change_once_when_merge_is_retried(
    spark, built, monkeypatch
):
    inject_merge_failures(monkeypatch, "silver.posts", times=1)
    with silver.staged_loads(
        built, [load(spark, 1, [post(1, title=b"new"), post(2)], [])]
    ) as (staged_load,):
        with pytest.raises(OSError):
            post_changes.merge_with_change_feed(built, staged_load)
        for _ in range(2):
            post_changes.merge_with_change_feed(built, staged_load)
    change_feed_df = spark.read.parquet((built.silver / "post_changes").path)
    assert collect_sorted(
        change_feed_df, "post_id", "changed_columns", "new_row.Title"
    ) == [(1, "Title", "new")]


def test_audit_keeps_one_row_and_quarantines_its_duplicates(spark, lake, tmp_path):
    data_dir = write_deliveries(
        tmp_path, raw_votes=[vote(1)] * 3 + [vote(2, time=None)]
    )
    counts_df = audit.audit_rows(lake, read_votes(spark, data_dir), VOTES)
    assert collect_sorted(counts_df, "fate", "row_count") == [
        ("kept", 1),
        ("null_date", 1),
        ("superseded_in_year", 2),
    ]
    quarantined_df = spark.read.parquet((lake.quarantine / "votes").path)
    assert collect_sorted(quarantined_df, "source_row", "id") == [
        (0, 1),
        (1, 1),
        (3, 2),
    ]


def test_compacted_votes_have_one_file_per_month(spark, sample_dir):
    report_df = queries.silver_votes_compaction(spark, sample_dir)
    assert_matches_reference(
        report_df.drop("file_count"), "silver_vote_months", sample_dir
    )
    assert set(collect_sorted(report_df, "file_count")) == {(1,)}


def test_stopped_merge_writes_no_files(lake, first, second):
    run.run_load(lake, first)
    original_paths = set(lake.silver_votes.data.glob("*"))
    with pytest.raises(run.RunStopped, match="silver.votes"):
        run.run_load(lake, second, should_stop=lambda step: step == "silver.votes")
    assert lake.silver_posts.has_load(1) and not lake.silver_votes.has_load(1)
    assert set(lake.silver_votes.data.glob("*")) == original_paths
