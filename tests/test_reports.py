"""Test reports end to end on small inputs with hand-computed expected results."""

from datetime import date

import pyarrow as pa
import pytest

from tallyhouse.analytics import queries as analytics
from tallyhouse.plans import queries as plans
from tallyhouse.quality import queries as quality
from tallyhouse.sources.datasets import VOTES
from tests.builders import arrow_table, post, vote, write_deliveries, write_file
from tests.comparison import collect_sorted


@pytest.fixture
def report(spark, tmp_path):
    return lambda query, **tables: query(spark, write_deliveries(tmp_path, **tables))


def test_version_history_tracks_title_reverts_and_ignores_score_changes(report):
    titles = {1: b"a", 2: b"A", 4: b"a"}
    reloads = [
        post(2, load_no=2),
        *(
            post(1, load_no=load_no, title=titles[load_no], score=load_no)
            for load_no in titles
        ),
    ]
    history_df = report(
        plans.post_version_history,
        raw_posts=[post(1, title=b"a")],
        post_reloads=reloads,
    )
    assert collect_sorted(
        history_df, "post_id", "version_no", "Title", "from_load", "to_load"
    ) == [
        (1, 1, "a", 0, 2),
        (1, 2, "A", 2, 4),
        (1, 3, "a", 4, None),
        (2, 1, None, 2, None),
    ]


def test_rollup_counts_distinct_posts_across_months(report):
    votes = [
        vote(1),
        vote(2, kind=3, time="2023-03-01"),
        vote(3, time="2022-03-01"),
        vote(4, post_id=2, kind=5),
    ]
    rollup_df = report(
        analytics.gold_rollup, raw_posts=[post(1), post(2, kind=2)], raw_votes=votes
    )
    assert collect_sorted(rollup_df.filter("post_type = 'All' OR year = 0")) == [
        ("All", 0, 0, 2, 2, 1, 4, 0.5),
        ("All", 2022, 0, 1, 1, 0, 1, 1.0),
        ("All", 2022, 3, 1, 1, 0, 1, 1.0),
        ("All", 2023, 0, 2, 1, 1, 3, 1 / 3),
        ("All", 2023, 2, 2, 1, 0, 2, 0.5),
        ("All", 2023, 3, 1, 0, 1, 1, 0.0),
        ("Answer", 0, 0, 1, 0, 0, 1, 0.0),
        ("Question", 0, 0, 1, 2, 1, 3, 2 / 3),
    ]


def test_approval_rank_accounts_for_sample_size_and_ranks_ties_equally(report):
    vote_specs = [(1, 2)] * 9 + [(1, 3), (2, 2), (3, 2), (4, 3), (5, 5)]
    ranked_df = report(
        analytics.post_approval_rank,
        raw_posts=list(map(post, range(1, 6))),
        raw_votes=[
            vote(vote_id, post_id, vote_type)
            for vote_id, (post_id, vote_type) in enumerate(vote_specs)
        ],
    )
    expected = [
        (1, 9, 1, 0.5958, 1),
        (2, 1, 0, 0.2065, 2),
        (3, 1, 0, 0.2065, 2),
        (4, 0, 1, 0, 4),
    ]
    assert collect_sorted(ranked_df) == [
        pytest.approx(row, abs=1e-4) for row in expected
    ]


def test_daily_trend_fills_missing_dates_and_uses_seven_day_lookback(report):
    votes = [
        vote(1),
        vote(2, kind=3),
        vote(3, kind=None),
        vote(4, time="2023-02-08 23:59"),
    ]
    trend = collect_sorted(report(analytics.daily_vote_trend, raw_votes=votes))
    assert trend == [
        (date(2023, 2, 1), 1, 1, 3, 3.0, None),
        *((date(2023, 2, day), 0, 0, 0, 3 / day, None) for day in range(2, 8)),
        (date(2023, 2, 8), 1, 0, 1, 1 / 7, -2),
    ]


def test_answer_times_ignore_answers_that_precede_their_question(report):
    answer_specs = [
        (1, "2023-01-10 00:00:10.9"),
        (1, "2023-01-11"),
        (2, "2023-01-10 00:01"),
        (3, "2023-01-09"),
    ]
    answers = [
        post(10 + n, 2, created_at, parent_id=parent_id)
        for n, (parent_id, created_at) in enumerate(answer_specs)
    ]
    questions = [post(1, tags=b"|a|"), post(2, tags=b"<A>"), post(3, tags=b"|a|b|")]
    answer_times_df = report(analytics.tag_answer_times, raw_posts=questions + answers)
    assert collect_sorted(answer_times_df) == [
        ("a", 3, 2, 10, 60),
        ("b", 1, 0, None, None),
    ]


def test_conflicting_versions_detects_content_differences_and_timestamp_ties(report):
    votes = [
        vote(1),
        vote(1, year=2022),
        vote(2),
        vote(2, kind=3),
        vote(2),
        vote(3),
        vote(3, time=None, year=2022),
    ]
    conflicts_df = report(
        quality.conflicting_versions,
        raw_posts=[post(1), post(1, body=b"")],
        raw_votes=votes,
    )
    expected = [
        ("posts", 1, 2, 2, 1, True),
        ("votes", 2, 3, 2, 1, True),
        ("votes", 3, 2, 2, 2, False),
    ]
    assert collect_sorted(conflicts_df) == expected


def test_reference_check_reports_first_violation_per_reference(report):
    questions = [
        post(post_id, accepted_answer_id=answer_id)
        for post_id, answer_id in ((1, 11), (2, 99), (3, 1), (4, 11))
    ]
    answers = [
        post(post_id, kind=2, parent_id=parent_id)
        for post_id, parent_id in ((11, 1), (12, None), (13, 99), (14, 11))
    ]
    answer_before_parent = post(15, kind=2, created="2023-01-09", parent_id=1)
    violations_df = report(
        quality.post_reference_check,
        raw_posts=[*questions, *answers, answer_before_parent],
    )
    assert collect_sorted(violations_df) == [
        (2, "accepted_missing", 99),
        (3, "accepted_not_answer", 1),
        (4, "accepted_elsewhere", 11),
        (12, "parent_null", None),
        (13, "parent_missing", 99),
        (14, "parent_not_question", 11),
        (15, "before_parent", 1),
    ]


def test_merge_preview_distinguishes_inserts_updates_and_dropped_rows(report):
    reloads = [
        vote(1, load_no=1),
        vote(2, load_no=1),
        vote(3, time="2023-09-01", load_no=1),
        vote(2, load_no=2),
    ]
    preview_df = report(
        quality.merge_preview, raw_votes=[vote(1), vote(1)], vote_reloads=reloads
    )
    assert collect_sorted(preview_df) == [
        ("votes", 0, 2, 1, 0),
        ("votes", 1, 3, 1, 1),
        ("votes", 2, 1, 0, 1),
    ]


def test_schema_report_lists_raw_and_cleaned_columns(spark, tmp_path, capsys):
    data_dir = write_deliveries(
        tmp_path, raw_posts=[post(1, created=None, title=b"")] * 2
    )
    votes_table = arrow_table(
        VOTES, [vote(1, post_id=None), vote(1, post_id=None), vote(2, year=2024)]
    )
    write_file(
        tmp_path / "raw_votes.parquet",
        votes_table.append_column("Note", pa.array(["x", None, "y"])),
    )
    report_rows = collect_sorted(quality.layer_schema_report(spark, data_dir))

    assert len(report_rows) == 2 * (22 + 24 + 7 + 8)
    assert set(report_rows) >= {
        ("posts", 2022, "raw", 1, "id", "bigint", 0),
        ("posts", 2023, "raw", 19, "title", "binary", 2),
        ("posts", 2023, "cleaned", 19, "Title", "string", 1),
        ("posts", 2023, "cleaned", 4, "CreationDate", "timestamp_ntz", 0),
        ("votes", 2023, "raw", 2, "post_id", "bigint", 0),
        ("votes", 2023, "raw", 7, "Note", "string", 1),
        ("votes", 2023, "cleaned", 2, "post_id_clean", "bigint", 1),
    }
    assert capsys.readouterr().out.count("root\n") == 4
