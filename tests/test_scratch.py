"""Test scratch storage and caching of intermediate results."""

from types import SimpleNamespace

import pytest

from tallyhouse.storage.scratch import (
    cached,
    materialize,
    scratch_location,
    temporary_folder,
)


def test_materialize_writes_to_checkpoint_dir(spark):
    df = materialize(spark.range(5), "numbers")
    assert df.count() == 5
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path for path in df.inputFiles()
    )


def test_scratch_location_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(
        master="yarn", applicationId="app-1", getCheckpointDir=lambda: None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_location(
            SimpleNamespace(sparkContext=spark_context, conf={}), "anything"
        )


def test_temporary_folder_is_deleted_without_affecting_other_scratch_data(spark):
    materialized_df = materialize(spark.range(5), "numbers")
    with temporary_folder(spark) as folder:
        materialized_df.write.parquet(folder.path)
        assert folder.exists()
    assert not folder.exists() and materialized_df.count() == 5


def test_nested_cached_context_does_not_unpersist_outer_cache(spark):
    with cached(spark.range(7)) as df:
        with cached(df):
            pass
        assert df.is_cached
    assert not df.is_cached
