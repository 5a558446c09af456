"""Tests for audit row outcomes when duplicate posts differ only in their text columns."""

import pytest

from tallyhouse.operators import skew
from tallyhouse.quality.audit import with_row_outcomes
from tallyhouse.sources.datasets import POSTS
from tallyhouse.sources.deliveries import read_posts
from tests.builders import post, write_deliveries
from tests.comparison import collect_sorted

EXPECTED_OUTCOMES = [
    *(
        (post(1, body=body), "superseded_in_year")
        for body in (None, b"", b"a", b"b", b"c", b"d")
    ),
    (post(1, body=b"e"), "kept"),
    (post(1, body=b"f", year=2022), "superseded_across_years"),
    (post(2, body=b"a", title=b"z"), "kept"),
    (post(2, body=b"a", title=b"y"), "superseded_in_year"),
    (post(3, body=b"a", score=1), "kept"),
    (post(3, body=b"z", score=0), "superseded_in_year"),
    (post(4, body=b"a"), "superseded_in_year"),
    (post(4, body=b"a"), "kept"),
    (post(5, body=b"a"), "kept"),
    (post(None, body=b"a"), "null_id"),
    (post(None, body=b"b"), "null_id"),
]


@pytest.mark.parametrize("max_broadcast_keys", [0, skew.MAX_BROADCAST_KEYS])
def test_text_tiebreakers_match_silver_deduplication(
    spark, tmp_path, monkeypatch, max_broadcast_keys
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_KEYS", max_broadcast_keys)
    data_dir = write_deliveries(
        tmp_path, raw_posts=[row for row, _ in EXPECTED_OUTCOMES]
    )
    audited_df = with_row_outcomes(read_posts(spark, data_dir), POSTS)
    assert collect_sorted(audited_df, "source_row", "fate") == [
        (row_index, outcome) for row_index, (_, outcome) in enumerate(EXPECTED_OUTCOMES)
    ]
