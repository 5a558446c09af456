"""Tests for running the Silver and Gold jobs against tables in the user's catalog."""

from datetime import datetime, timezone

import pytest
from pyspark.sql.functions import unix_seconds

from tallyhouse.plans import silver
from tallyhouse.plans.catalog_tables import CatalogTables, merge_into_catalog
from tests.builders import make_dataframe, load, post, vote
from tests.comparison import collect_sorted

EARLIER, LATER = (
    datetime.fromtimestamp(seconds, timezone.utc) for seconds in (1_000, 2_000)
)


@pytest.fixture
def things(spark):
    return lambda *rows: make_dataframe(spark, "id bigint, value string", rows)


def test_merges_into_user_created_tables_and_builds_gold(spark, lake):
    initial_load = silver.clean_load(
        load(spark, None, [post(1), post(2)], [vote(1), vote(2, kind=3)]),
        run_time=EARLIER,
    )
    namespace = lake.namespace("silver")
    initial_load.posts.select(*reversed(initial_load.posts.columns)).write.format(
        "orc"
    ).saveAsTable(f"{namespace}.questions")
    initial_load.votes.write.partitionBy("vote_type_id_clean").saveAsTable(
        f"{namespace}.ballots"
    )
    tables = CatalogTables(
        spark, f"{namespace}.questions", f"{namespace}.ballots", "made_on_demand.stats"
    )
    tables.run_gold(run_time=EARLIER)

    tables.run_silver(load(spark, 1, [post(3)], [vote(2, post_id=2)]), run_time=LATER)
    tables.run_gold(run_time=LATER)
    assert collect_sorted(
        spark.table(tables.votes).select("id", unix_seconds("load_date"))
    ) == [(1, 1_000), (2, 2_000)]
    assert collect_sorted(tables.report(LATER)) == [
        ("posts", 3, 1, 3, None, None),
        ("vote_stats_per_post", 2, 2, 2, 2, 0),
        ("votes", 2, 1, 2, 2, 0),
    ]


def test_insert_only_merge_does_not_rewrite_files(spark, things):
    merge_into_catalog(things((1, "a")), "appended.things", ["id"])
    files_before = set(spark.table("appended.things").inputFiles())
    merge_into_catalog(things((2, "b")), "appended.things", ["id"])
    assert files_before < set(spark.table("appended.things").inputFiles())


def test_invalid_merge_raises_and_leaves_table_unchanged(spark, things):
    merge_into_catalog(things((1, "a")), "guarded.things", ["id"])
    with pytest.raises(ValueError, match="more than once"):
        merge_into_catalog(things((1, "b"), (1, "c")), "guarded.things", ["id"])
    with pytest.raises(ValueError, match="has the columns"):
        merge_into_catalog(things((1, "b")).drop("value"), "guarded.things", ["id"])
    assert collect_sorted(spark.table("guarded.things")) == [(1, "a")]
