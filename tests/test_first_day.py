"""Tests for the input size of the first-day vote join when there are too many posts to broadcast."""

from tallyhouse.operators import skew
from tallyhouse.streaming import first_day, queries
from tests.builders import post, vote, write_deliveries
from tests.comparison import assert_matches_reference


def test_each_batch_joins_once_with_votes_prefiltered_by_post_date(
    spark, tmp_path, monkeypatch
):
    join_input_counts = []

    def spy_lookup_join(votes_df, *args):
        join_input_counts.append(votes_df.count())
        return skew.lookup_join(votes_df, *args)

    monkeypatch.setattr(skew, "MAX_BROADCAST_KEYS", 0)
    monkeypatch.setattr(first_day, "lookup_join", spy_lookup_join)
    first_day_votes = [
        vote(vote_id, post_id=vote_id, time="2023-01-10 05:00") for vote_id in range(20)
    ]
    later_votes = [
        vote(vote_id, post_id=vote_id % 20, time="2023-01-14")
        for vote_id in range(20, 300)
    ]
    data_dir = write_deliveries(
        tmp_path,
        raw_posts=list(map(post, range(20))) * 2,
        raw_votes=(first_day_votes + later_votes) * 2,
    )
    assert_matches_reference(
        queries.stream_first_day_votes(spark, data_dir),
        "stream_first_day_votes",
        data_dir,
    )
    assert len(join_input_counts) == 3 and max(join_input_counts) == 20
