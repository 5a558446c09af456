"""Test prefiltering rows by a key set that is too large to broadcast."""

import pytest
from pyspark.sql.functions import col

from tallyhouse.operators import skew
from tallyhouse.quality.queries import conflicting_versions
from tests.comparison import assert_matches_reference


@pytest.fixture(autouse=True)
def too_many_keys(monkeypatch):
    monkeypatch.setattr(skew, "MAX_BROADCAST_KEYS", 0)


def test_prefilter_keeps_all_matches_with_few_false_positives(spark):
    keys_df = spark.range(-10_000, 10_000, 20).select(col("id").cast("int"))
    candidate_ids = [
        row.id
        for row in skew.prefilter(
            spark.range(-10_000, 10_000), keys_df.union(keys_df), 2_000
        ).collect()
    ]
    assert set(candidate_ids) >= set(range(-10_000, 10_000, 20))
    assert len(candidate_ids) == len(set(candidate_ids)) < 1_050


def test_saturated_filter_does_not_affect_conflicting_versions(
    spark, messy_dir, monkeypatch
):
    monkeypatch.setattr(skew, "FILTER_WORDS", 1)
    assert_matches_reference(
        conflicting_versions(spark, messy_dir), "conflicting_versions", messy_dir
    )
