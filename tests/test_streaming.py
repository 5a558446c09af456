"""Micro-batch tests for streaming jobs: corrections, late data, restarts and failure recovery."""

import os
from functools import partial
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse.cli import main
from tallyhouse.plans import bronze, silver
from tallyhouse.sources.datasets import FEED, POSTS, VOTES
from tallyhouse.sources.deliveries import Load
from tallyhouse.storage.files import Location
from tallyhouse.storage.lakehouse import Lakehouse
from tallyhouse.storage.table import Table
from tallyhouse.streaming import activity, closing, events, first_day, layers, runner
from tests.builders import (
    arrow_table,
    to_datetime,
    post,
    posts,
    vote,
    votes,
    write_file,
)
from tests.comparison import collect_sorted
from tests.faults import inject_merge_failures


class StreamHarness:
    """A landing directory and the streaming DataFrame that reads it."""

    def __init__(self, spark, landing_dir, dataset, **options):
        self.stream = runner.read_landing(
            Location(spark, str(landing_dir)), dataset, **options
        )
        self._files = (landing_dir / f"{index}.parquet" for index in count())
        self._dataset = dataset

    def land(self, *rows):
        write_file(next(self._files), arrow_table(self._dataset, rows))


@pytest.fixture
def landing(spark, tmp_path):
    return StreamHarness(spark, tmp_path / "votes", VOTES)


@pytest.fixture
def deliver(spark, landing):
    """Return a helper that writes any given votes to the landing directory and runs a job on all available data."""

    def land_and_run(job, *rows):
        if rows:
            landing.land(*rows)
        runner.run_available_now(spark, job, state_partitions=2)

    return land_and_run


def test_bronze_ingests_exactly_once_and_is_readable_by_silver(
    spark, lake, landing, deliver
):
    job = layers.ingest_bronze(lake, landing.stream, VOTES)
    deliver(job, vote(1), vote(1))
    deliver(job)
    deliver(job, vote(2, year=2031))
    assert collect_sorted(
        bronze.read(lake, VOTES, [2023, 2031]), "id", "source_year"
    ) == [(1, 2023), (1, 2023), (2, 2031)]
    with pytest.raises(ValueError, match="written by a stream"):
        bronze.ingest(lake, VOTES, votes(spark, vote(3)), [2023])


def test_correction_deletes_silver_vote_and_stale_version_does_not_restore_it(
    lake, landing, deliver
):
    job = layers.maintain_silver_votes(lake, landing.stream)
    deliver(
        job,
        vote(1, post_id=10),
        vote(2, post_id=20),
        vote(2, post_id=21, time="2022-01-05", year=2022),
    )
    assert collect_sorted(lake.silver_votes.read(), "id", "post_id_clean") == [
        (1, 10),
        (2, 20),
    ]
    deliver(job, vote(1, time="2023-06-01"), vote(2, time="2023-06-01"))
    deliver(job, vote(1, time="2023-03-01"))
    assert collect_sorted(lake.silver_votes.read(), "id", "post_id_clean") == [(2, 21)]


def test_gold_batch_retry_is_idempotent_after_failure_between_merges(
    spark, lake, landing, deliver, monkeypatch
):
    silver.merge_load(lake, Load(None, {POSTS.name: posts(spark, post(1), post(2))}))
    job = layers.maintain_gold(lake, landing.stream)
    deliver(job, vote(1, post_id=1), vote(2, post_id=2))

    inject_merge_failures(monkeypatch, "silver.votes", times=1)
    with pytest.raises(StreamingQueryException):
        deliver(job, vote(1, post_id=2, kind=3, time="2023-02-02"), vote(2, post_id=2))
    deliver(job)
    assert collect_sorted(
        lake.vote_stats.read(), "post_id", "upvotes", "downvotes"
    ) == [(2, 1, 1)]
    assert collect_sorted(lake.silver_votes.read(), "id", "post_id_clean") == [
        (1, 2),
        (2, 2),
    ]


def test_gold_rejects_silver_votes_maintained_by_another_stream(lake, landing, deliver):
    deliver(layers.maintain_silver_votes(lake, landing.stream), vote(1))
    with pytest.raises(StreamingQueryException, match="another stream"):
        deliver(layers.maintain_gold(lake, landing.stream))


def test_vote_arriving_before_its_post_is_matched_once(
    spark, lake, landing, deliver, tmp_path
):
    post_landing = StreamHarness(spark, tmp_path / "posts", POSTS)
    job = first_day.match_first_day_votes(lake, post_landing.stream, landing.stream)
    in_window_vote = vote(1, time="2023-01-11 11:59:59.999999")
    deliver(
        job,
        in_window_vote,
        vote(2, time="2023-01-11 12:00"),
        vote(3, time="2023-01-10"),
    )
    assert collect_sorted(first_day.matches_table(lake).read()) == []

    post_landing.land(
        post(1, created="2023-01-10 12:00"),
        post(1, created="2023-01-10 12:00", score=5),
    )
    deliver(job, in_window_vote)
    assert collect_sorted(
        first_day.matches_table(lake).read(), "vote_id", "delay_seconds"
    ) == [(1, 86_399)]


def test_interval_triggered_job_can_resume_with_available_now(
    spark, lake, landing, deliver
):
    job = activity.count_hourly_votes(lake, landing.stream)
    landing.land(vote(1), vote(1))
    query = runner.start_with_interval(
        spark, job, "100 milliseconds", state_partitions=2
    )
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    deliver(job, vote(1), vote(2, kind=3, time="2023-02-01 00:59:59"))
    assert collect_sorted(activity.hourly_table(lake).read()) == [
        (to_datetime("2023-02-01"), 1, 1, 2)
    ]


def test_trending_batch_retry_is_idempotent_after_failed_ranking_merge(
    lake, landing, deliver, monkeypatch
):
    job = activity.list_trending_posts(lake, landing.stream, count=1, window_days=2)
    deliver(job, vote(1, post_id=1), vote(2, post_id=2))

    inject_merge_failures(monkeypatch, "trending_posts", times=1)
    with pytest.raises(StreamingQueryException):
        deliver(job, vote(1, post_id=1), vote(3, post_id=2, time="2023-02-02"))
    deliver(job)
    expected = [
        (to_datetime("2023-01-31"), 1, 1, 1),
        (to_datetime("2023-02-01"), 1, 2, 2),
        (to_datetime("2023-02-02"), 1, 2, 1),
    ]
    assert collect_sorted(activity.trending_table(lake).read()) == expected


def test_late_vote_moves_milestone_earlier(lake, landing, deliver):
    job = activity.track_milestones(lake, landing.stream, milestones=(2, 3))
    deliver(job, *(vote(day, time=f"2023-02-{day}") for day in (11, 12, 13, 14)))
    assert collect_sorted(activity.read_milestones(lake)) == [
        (1, 2, to_datetime("2023-02-12")),
        (1, 3, to_datetime("2023-02-13")),
    ]
    deliver(
        job,
        vote(14, time="2023-02-01"),
        vote(11, time="2023-02-02"),
        vote(12, time="2023-02-20"),
    )
    assert collect_sorted(activity.read_milestones(lake)) == [
        (1, 2, to_datetime("2023-02-02")),
        (1, 3, to_datetime("2023-02-12")),
    ]


def read_ledger(lake):
    rows = collect_sorted(
        closing.daily_vote_report(lake),
        "vote_day",
        "status",
        "total_votes",
        "late_votes",
    )
    return {str(day): tuple(values) for day, *values in rows}


def test_closed_day_is_immutable_and_duplicates_are_not_counted_as_late(
    spark, lake, landing, deliver
):
    job = closing.close_vote_days(lake, landing.stream, allowance_days=2)
    deliver(
        job,
        vote(1, time="2023-02-01"),
        vote(2, time="2023-12-30"),
        vote(9, time="2099-01-01"),
    )
    deliver(job, vote(1, time="2023-02-01"), vote(3, post_id=None, time="2023-02-01"))
    assert read_ledger(lake)["2023-02-01"] == ("open", 2, 0)

    deliver(job, vote(4, time="2024-01-01", year=2024))
    duplicate_vote = vote(3, post_id=None, time="2023-02-01", year=2024)
    deliver(
        job,
        duplicate_vote,
        vote(5, time="2023-02-01", year=2024),
        vote(6, time="2023-12-30", year=2024),
    )
    assert (read_ledger(lake)["2023-02-01"], read_ledger(lake)["2023-12-30"]) == (
        ("final", 2, 1),
        ("open", 2, 0),
    )
    assert spark.read.parquet((lake.gold / closing.FINAL_DAYS).path).count() == 1
    assert collect_sorted(
        spark.read.parquet((lake.quarantine / closing.LATE_VOTES).path), "id"
    ) == [(5,)]


@pytest.mark.parametrize("max_batch_bytes", [1, 1 << 30])
def test_ledger_is_independent_of_batch_size(spark, lake, tmp_path, max_batch_bytes):
    vote_landing = StreamHarness(
        spark, tmp_path, VOTES, max_batch_bytes=max_batch_bytes
    )
    job = closing.close_vote_days(lake, vote_landing.stream)
    for year, days in (
        (2022, ("2022-12-31", "2022-03-01")),
        (2023, ("2022-03-01", "2022-12-31")),
    ):
        for day in days:
            vote_landing.land(vote(year, time=day, year=year))
        runner.run_available_now(spark, job)
    assert read_ledger(lake) == {
        "2022-03-01": ("final", 1, 1),
        "2022-12-31": ("open", 2, 0),
    }


@pytest.mark.parametrize(
    "job, dataset", [("close-feed-days", FEED), ("close-days", VOTES)]
)
def test_out_of_order_backlog_exceeding_batch_size_produces_no_late_votes(
    spark, tmp_path, monkeypatch, job, dataset
):
    monkeypatch.setattr(
        runner, "read_landing", partial(runner.read_landing, max_batch_bytes=1)
    )
    for index, year in enumerate((2023, 2022)):
        row = vote(
            year,
            time=f"{year}-03-01",
            year=year,
            arrived_at=to_datetime(f"{year}-03-02"),
        )
        path = write_file(
            tmp_path / dataset.name / f"{index}.parquet", arrow_table(dataset, [row])
        )
        os.utime(path, (os.path.getmtime(path) - 60 + 10 * index,) * 2)
    root = str(tmp_path / "lake")
    prefix = f"backlog_{dataset.name}_"
    assert (
        main(
            ["stream", job, str(tmp_path), "--lake", root, "--namespace-prefix", prefix]
        )
        == 0
    )
    assert read_ledger(Lakehouse(spark, root, prefix)) == {
        "2022-03-01": ("final", 1, 0),
        "2023-03-01": ("open", 1, 0),
    }


def test_closing_batch_retry_publishes_days_once_after_failed_final_merge(
    lake, landing, deliver, monkeypatch
):
    job = closing.close_vote_days(lake, landing.stream)
    deliver(job, vote(1))
    inject_merge_failures(monkeypatch, "first_open_day", times=1)
    with pytest.raises(StreamingQueryException):
        deliver(job, vote(2, year=2024))
    deliver(job)
    assert read_ledger(lake) == {"2023-02-01": ("final", 1, 1)}


def test_stream_rejects_existing_tables_after_checkpoint_loss(lake, landing, deliver):
    deliver(layers.maintain_silver_votes(lake, landing.stream), vote(1))
    deliver(layers.ingest_bronze(lake, landing.stream, VOTES))
    lake.stream_progress = lake.root / "new_progress"
    with pytest.raises(StreamingQueryException, match="earlier progress folder"):
        deliver(layers.maintain_silver_votes(lake, landing.stream), vote(2))
    with pytest.raises(RuntimeError, match="earlier progress folder"):
        layers.ingest_bronze(lake, landing.stream, VOTES)


def test_first_day_batch_does_not_scan_existing_matches_or_other_months(
    spark, lake, landing, deliver, tmp_path, monkeypatch
):
    post_landing = StreamHarness(spark, tmp_path / "posts", POSTS)
    job = first_day.match_first_day_votes(lake, post_landing.stream, landing.stream)
    post_landing.land(post(1, created="2023-01-10"), post(2, created="2023-08-10"))
    deliver(job, vote(1, 1, time="2023-01-10"), vote(2, 2, time="2023-08-10"))

    original_read_folders = Table.read_folders
    scanned_folders = set()
    with monkeypatch.context() as patch:
        patch.setattr(
            Table,
            "read_folders",
            lambda *args: scanned_folders.update(args[1])
            or original_read_folders(*args),
        )
        deliver(job, vote(2, 2, time="2023-08-10"), vote(3, 2, time="2023-08-10"))
    assert collect_sorted(first_day.matches_table(lake).read(), "vote_id") == [
        (1,),
        (2,),
        (3,),
    ]
    assert len(scanned_folders) == 1 and scanned_folders.isdisjoint(
        first_day.matches_table(lake).snapshot().folders
    )


def test_post_versions_are_deduplicated_to_one_merge_key(
    spark, lake, tmp_path, monkeypatch
):
    post_landing = StreamHarness(spark, tmp_path, POSTS)
    key_counts = []
    post_landing.land(*(post(1, score=score) for score in range(50)))
    monkeypatch.setattr(
        Table,
        "replace_matches",
        lambda table, keys, *args: key_counts.append(keys.rows.count()),
    )
    runner.run_available_now(
        spark, layers.maintain_current_posts(lake, post_landing.stream)
    )
    assert key_counts == [1]


def test_duplicate_events_are_partially_aggregated_in_jvm_before_shuffle(
    landing, capsys
):
    events.vote_events(landing.stream).explain()
    plan = capsys.readouterr().out
    assert "partial_min" in plan.split("Exchange ")[1] and "Arrow" not in plan
