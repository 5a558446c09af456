"""Test silver cleaning rules and gold vote statistics against hand-computed expected results."""

import pytest

from tallyhouse.plans import gold, silver
from tallyhouse.scope import Scope
from tests.builders import to_datetime, post, posts, vote, votes
from tests.comparison import collect_sorted


def test_month_filter_applies_between_per_file_and_cross_file_deduplication(spark):
    raw_df = votes(
        spark,
        vote(1, post_id=10, time="2022-03-01", year=2022),
        vote(1, post_id=11, time="2023-02-01"),
        vote(1, post_id=12, time="2023-05-01"),
        vote(2, time="2023-04-30 23:59:59.999999"),
        vote(3, time="2023-04-01"),
        vote(3, time="2023-05-01"),
        vote(4, time=None),
        vote(None),
        vote(5, year=2024),
    )
    assert collect_sorted(silver.clean_votes(raw_df), "id", "post_id_clean") == [
        (1, 10),
        (2, 1),
    ]


def test_ties_resolve_to_max_row_within_file_and_latest_file_across_files(spark):
    raw_df = votes(
        spark, vote(1, None), vote(1, 4), vote(1, 3), vote(2, 9, year=2022), vote(2, 5)
    )
    assert collect_sorted(silver.clean_votes(raw_df), "id", "post_id_clean") == [
        (1, 4),
        (2, 5),
    ]


def test_user_id_and_bounty_are_kept_only_for_applicable_vote_types(spark):
    vote_types = [2, 5, 8, 9, None]
    raw_df = votes(
        spark,
        *(
            vote(n, None, vote_type, user_id=7, bounty_amount=50)
            for n, vote_type in enumerate(vote_types)
        ),
    )
    columns = (
        "vote_type_id_clean",
        "post_id_clean",
        "user_id_clean",
        "bounty_amount_clean",
    )
    actual = collect_sorted(silver.clean_votes(raw_df), *columns)
    assert actual == [
        (-1, -1, -1, None),
        (2, -1, -1, None),
        (5, -1, 7, None),
        (8, -1, 7, 50.0),
        (9, -1, -1, 50.0),
    ]


def test_missing_bounties_are_imputed_with_raw_file_median_or_zero(spark):
    bounty_votes = [
        vote(None, kind=8, bounty_amount=amount) for amount in (50, 100, 500)
    ]
    raw_df = votes(
        spark,
        *bounty_votes,
        vote(9, bounty_amount=999),
        vote(1, kind=9),
        vote(2, kind=8, year=2022),
    )
    assert collect_sorted(silver.clean_votes(raw_df), "id", "bounty_amount_clean") == [
        (1, 100.0),
        (2, 0.0),
        (9, None),
    ]


def test_clean_posts_casts_types_and_decodes_text(spark):
    raw_df = posts(
        spark,
        post(1, kind=2**31, owner_user_id=17, body=" é\n🙂 ".encode(), title=b""),
        post(1000000001),
        post(1000000010),
        post(None),
        post(2, created=None),
    )
    columns = (
        "Id",
        "PostTypeId",
        "OwnerUserId_clean",
        "Body",
        "Title",
        "Tags",
        "creation_date_str",
        "year",
    )
    assert collect_sorted(silver.clean_posts(raw_df), *columns) == [
        (1, None, "17", " é\n🙂 ", "", None, "2023-01-10", 2023)
    ]


def test_activity_date_falls_back_to_creation_date_only_within_file(spark):
    no_activity = {"created": "2023-03-01", "active": None, "score": 1}
    with_activity = {"created": "2023-01-01", "active": "2023-02-01", "score": 2}
    raw_df = posts(
        spark,
        post(1, **no_activity),
        post(1, **with_activity),
        post(2, **no_activity),
        post(2, year=2022, **with_activity),
    )
    assert collect_sorted(silver.clean_posts(raw_df), "Id", "Score") == [(1, 1), (2, 2)]


def test_scope_supports_custom_years_and_months(spark):
    raw_df = votes(
        spark,
        *(
            vote(1, year, time=f"{year}-07-01", year=year)
            for year in (2019, 2020, 2021)
        ),
    )
    assert collect_sorted(
        silver.clean_votes(raw_df, Scope((2021, 2019, 2020), (7,))), "creation_ts"
    ) == [(to_datetime("2021-07-01"),)]
    assert collect_sorted(
        silver.clean_votes(raw_df, Scope((2020,), (7,))), "creation_ts"
    ) == [(to_datetime("2020-07-01"),)]


@pytest.mark.parametrize(
    "arguments",
    [
        {"source_years": ()},
        {"source_years": (2022, 2022)},
        {"months": (0, 1)},
        {"gold_years": ()},
    ],
)
def test_scope_rejects_invalid_arguments(arguments):
    with pytest.raises(ValueError):
        Scope(**arguments)


def test_vote_statistics(spark):
    january_votes = [
        vote(n, kind=vote_type, time="2023-01-20")
        for n, vote_type in enumerate([2] * 12 + [3] + [5] * 3 + [None])
    ]
    other_votes = [
        vote(100, kind=33),
        vote(101, time="2022-02-01"),
        vote(102, post_id=2),
        vote(103, post_id=99),
    ]
    silver_posts_df = silver.clean_posts(
        posts(spark, post(1, score=10), post(2, kind=11, score=None), post(3))
    )
    stats_df = gold.vote_stats(
        silver_posts_df,
        silver.clean_votes(votes(spark, *january_votes, *other_votes)),
        years=[2023],
    )
    assert collect_sorted(stats_df.drop(*gold.POST_COUNTERS)) == [
        (1, "Question", 2023, 1, 12, 1, 16, 21, 0.75, 0.063),
        (1, "Question", 2023, 2, 0, 1, 1, 9, 0.0, 1.0),
        (2, "Other", 2023, 2, 1, 0, 1, None, 1.0, 0.0),
    ]
