"""Test that every query with a SQL definition returns exactly the same columns and rows as that definition.

Scheduling overhead dominates small Spark jobs, so the queries for each input dataset run concurrently.
"""

import os
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tallyhouse.definitions import list_definition_names
from tallyhouse.operators import overlap, skew
from tallyhouse.registry import all_queries
from tallyhouse.storage import lakehouse, table
from tests.comparison import assert_matches_reference

QUERY_NAMES = [name for name in all_queries() if name in list_definition_names()]
MERGE_QUERIES = [
    *(
        "silver_votes_upsert",
        "silver_posts_newest_wins",
        "silver_posts_change_feed",
        "post_version_history",
    ),
    *(
        "gold_vote_stats_upsert",
        "gold_incremental_refresh",
        "stream_gold_vote_stats",
        "stream_current_posts",
    ),
    *("stream_trending_posts", "stream_first_day_votes", "stream_post_milestones"),
]

# Force the plans used for large inputs: shuffle joins, and groups split across partitions.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def _compare_selected(
    request, spark, data_dir: str, settings: dict[str, str]
) -> dict[str, Future]:
    def check_query(name: str) -> None:
        session = spark.newSession()
        for key, value in settings.items():
            session.conf.set(key, value)
        assert_matches_reference(all_queries()[name](session, data_dir), name, data_dir)

    selected_tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    with ThreadPoolExecutor(min(os.cpu_count(), 6)) as pool:
        return {
            name: pool.submit(check_query, name)
            for name in (item.callspec.params["name"] for item in selected_tests)
        }


@pytest.fixture(scope="module")
def sample_outcomes(request, spark, sample_dir):
    return _compare_selected(request, spark, sample_dir, {})


@pytest.fixture(scope="module")
def messy_outcomes(request, spark, messy_dir):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(skew, "ROWS_PER_SALT", 4)
        patch.setattr(skew, "MAX_BROADCAST_KEYS", 2)
        patch.setattr(overlap, "BUSY_MEMBER_ITEMS", 3)
        return _compare_selected(request, spark, messy_dir, LARGE_DATA_CONF)


@pytest.fixture(scope="module")
def small_change_outcomes(request, spark, messy_dir):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(table, "SMALL_REWRITE_BYTES", 0)
        patch.setattr(table, "MAX_WRITES_PER_BLOCK", 3)
        patch.setattr(lakehouse, "POST_IDS_PER_BLOCK", 32)
        patch.setattr(lakehouse, "VOTE_IDS_PER_BLOCK", 2**29)
        return _compare_selected(request, spark, messy_dir, {})


@pytest.fixture(scope="module")
def empty_outcomes(request, spark, empty_dir):
    return _compare_selected(request, spark, empty_dir, {})


@pytest.mark.parametrize("name", QUERY_NAMES)
def test_matches_reference_on_sample_data(sample_outcomes, name):
    sample_outcomes[name].result()


@pytest.mark.parametrize("name", QUERY_NAMES)
def test_matches_reference_on_messy_data_with_large_data_plans(messy_outcomes, name):
    messy_outcomes[name].result()


@pytest.mark.parametrize("name", MERGE_QUERIES)
def test_matches_reference_with_plans_for_small_merges_into_large_tables(
    small_change_outcomes, name
):
    small_change_outcomes[name].result()


@pytest.mark.parametrize("name", QUERY_NAMES)
def test_matches_reference_on_empty_data(empty_outcomes, name):
    empty_outcomes[name].result()
