"""Boundary tests for the analytics functions, with hand-computed expected results."""

from datetime import date, timedelta

from pyspark.sql.functions import col

from tallyhouse.analytics import bounties, reputation, tags, threads
from tallyhouse.analytics.votes import detect_vote_bursts
from tallyhouse.functions.posts import word_set
from tests.builders import to_datetime, make_dataframe, post, posts, vote, votes
from tests.comparison import collect_sorted


def test_vote_burst_allows_gaps_of_at_most_thirty_minutes(spark):
    times = [
        to_datetime("2023-02-01 22:10") + timedelta(minutes=30 * step)
        for step in range(5)
    ]
    too_late = times[-1] + timedelta(minutes=30, microseconds=1)
    result_df = detect_vote_bursts(
        votes(
            spark,
            *(
                vote(vote_id, time=time)
                for vote_id, time in enumerate([*times, too_late])
            ),
        )
    )
    assert collect_sorted(result_df) == [(1, times[0], times[-1], 5, 0, 5)]


def test_bounty_is_closed_only_by_next_bounty_vote(spark):
    vote_types = [9, 8, 8, 9, 9, 8]
    result_df = bounties.get_bounty_lifecycles(
        votes(
            spark,
            *(
                vote(vote_id, kind=vote_type)
                for vote_id, vote_type in enumerate(vote_types)
            ),
        )
    )
    assert collect_sorted(result_df, "start_id", "close_id") == [
        (1, None),
        (2, 3),
        (5, None),
    ]


def test_bounty_effect_windows_include_start_and_exclude_end(spark):
    upvotes = [
        vote(day, time=to_datetime("2023-02-08") + timedelta(day))
        for day in (-8, -7, 0, 6, 7)
    ]
    answers_df = posts(
        spark,
        post(2, kind=2, created="2023-02-08", parent_id=1),
        post(3, 2, created=None, parent_id=1),
    )
    result_df = bounties.compute_bounty_effects(
        answers_df, votes(spark, vote(99, kind=8, time="2023-02-08"), *upvotes)
    )
    assert collect_sorted(result_df) == [(99, 1, to_datetime("2023-02-08"), 1, 2, 0, 1)]


def test_question_leaves_backlog_when_first_answered_or_closed(spark):
    posts_df = posts(
        spark,
        post(1, created="2023-01-01"),
        post(2, created="2023-01-01", closed_date=to_datetime("2023-01-02")),
        post(3, created="2023-01-02", closed_date=to_datetime("2023-01-05")),
        post(4, created="2023-01-05"),
        post(20, kind=2, created="2023-01-03", parent_id=2),
        post(30, kind=2, created="2023-01-05", parent_id=3),
        post(40, kind=2, created="2022-12-01", parent_id=4),
    )
    assert collect_sorted(threads.compute_daily_backlog(posts_df)) == [
        (date(2023, 1, 1), 2, 0, 0, 2),
        (date(2023, 1, 2), 1, 0, 1, 2),
        (date(2023, 1, 5), 1, 2, 0, 1),
    ]


def test_daily_reputation_cap_is_per_user_and_exempts_acceptances_and_bounties(spark):
    posts_df = posts(
        spark,
        post(1, owner_user_id=7, accepted_answer_id=2),
        post(2, kind=2, owner_user_id=8, parent_id=1),
        post(3, owner_user_id=8, accepted_answer_id=4),
        post(4, kind=2, owner_user_id=8, parent_id=3),
    )
    votes_df = votes(
        spark,
        *(vote(vote_id, post_id=2 + vote_id % 2) for vote_id in range(23)),
        vote(100, post_id=2, kind=3),
        vote(101, post_id=2, time="2023-02-02"),
        vote(102, post_id=1, kind=8, user_id=7, bounty_amount=50),
        vote(103, post_id=2, kind=9, bounty_amount=50),
    )
    assert collect_sorted(reputation.reputation(posts_df, votes_df)) == [
        (7, 0, 0, 0, -50, -50),
        (8, 208, 30, 15, 50, 273),
    ]


def test_tags_are_only_lowercased_trimmed_and_deduplicated(spark):
    result_df = tags.explode_question_tags(
        posts(spark, post(1, tags="< C# ><.NET>| |c#|É t|\tx".encode()))
    )
    assert collect_sorted(result_df, "tag_position", "tag") == [
        (1, "c#"),
        (2, ".net"),
        (3, "é t"),
        (4, "\tx"),
    ]


def test_word_set_strips_markup_and_tokenizes_full_text(spark):
    texts_df = make_dataframe(
        spark,
        "text string",
        [('<p class="a">Köln &amp; köln</p>' + " x" * 50_000 + " 1<2 end_",), (None,)],
    )
    assert collect_sorted(texts_df.select(word_set(col("text")))) == [
        ([],),
        (["köln", "x", "1", "2", "end_"],),
    ]
