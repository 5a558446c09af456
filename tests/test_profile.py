"""Test the parallelism of column profiling."""

from tallyhouse.quality import profile
from tallyhouse.sources.datasets import VOTES
from tests.builders import arrow_table, vote, write_file
from tests.comparison import collect_sorted


def test_scan_and_aggregation_parallelism_scales_with_cell_count(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(profile, "CELLS_PER_TASK", 60)
    for file_idx in range(40):
        write_file(
            tmp_path / f"{file_idx}.parquet",
            arrow_table(
                VOTES, (vote(file_idx * 10 + row_idx) for row_idx in range(10))
            ),
        )
    raw_df = spark.read.parquet(str(tmp_path))
    tracker = spark.sparkContext.statusTracker()
    original_settings = spark.conf.getAll
    previous_job_ids = set(tracker.getJobIdsForGroup())

    actual = collect_sorted(
        profile.column_profile(raw_df, VOTES),
        "column_name",
        "row_count",
        "null_count",
        "distinct_count",
    )
    assert {
        ("id", 400, 0, 400),
        ("post_id", 400, 0, 1),
        ("user_id", 400, 400, 0),
    } < set(actual)
    jobs = [
        tracker.getJobInfo(job_id)
        for job_id in set(tracker.getJobIdsForGroup()) - previous_job_ids
    ]
    stages_per_job = [
        list(filter(None, map(tracker.getStageInfo, job.stageIds))) for job in jobs
    ]
    assert any(
        len(stages) > 1 and all(stage.numTasks >= 40 for stage in stages)
        for stages in stages_per_job
    )
    assert spark.conf.getAll == original_settings
