"""Tests for table merges, overwrites and compaction."""

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import day, expr, isnull, lit, xxhash64

from tallyhouse.operators import skew
from tallyhouse.storage import compaction
from tallyhouse.storage.changes import measure
from tallyhouse.storage.lakehouse import Lakehouse
from tallyhouse.storage.layout import Layout
from tallyhouse.storage.table import Table
from tests.builders import to_datetime, make_dataframe
from tests.comparison import collect_sorted


@pytest.fixture
def table(lake):
    return lake.table("silver", "things", Layout(("id",), ids_per_block=10))


@pytest.fixture
def things(spark):
    return lambda *rows: make_dataframe(spark, "id bigint, value string", rows)


@pytest.fixture(params=["few", "many"])
def any_size(request, monkeypatch):
    """Run a test with both the broadcast plan for small change sets and the plan for larger ones."""
    if request.param == "many":
        monkeypatch.setattr(skew, "MAX_BROADCAST_KEYS", 0)


def test_merge_creates_table_then_upserts(table, things, any_size):
    assert not table.exists()
    assert table.merge(things((1, "a"), (2, "b"))) == 2
    assert table.merge(things((2, None), (-30, "c"))) == 2
    assert collect_sorted(table.read()) == [(-30, "c"), (1, "a"), (2, None)]


def test_reading_missing_table_raises_error_with_table_name(table):
    with pytest.raises(FileNotFoundError, match="things"):
        table.read()


def test_empty_table_preserves_columns_and_accepts_merges(spark, table, things):
    table.merge(things())
    assert table.read().columns == spark.table(table.name).columns == ["id", "value"]
    table.merge(things((1, "a")))
    table.merge(things())
    assert collect_sorted(table.read()) == [(1, "a")]


def test_merge_rewrites_only_blocks_with_changed_keys(table, things):
    table.merge(things((1, "a"), (11, "b"), (21, "c")))
    original_files = set(table.read().inputFiles())
    table.merge(things((12, "d")))
    assert len(original_files & set(table.read().inputFiles())) == 2
    assert len(table.unused_folders()) == 1


def test_merge_into_large_blocks_rewrites_only_folders_with_changed_keys(
    table, things, monkeypatch
):
    monkeypatch.setattr("tallyhouse.storage.table.SMALL_REWRITE_BYTES", 0)
    table.merge(things((1, "a"), (2, "b")))
    original_files = set(table.read().inputFiles())
    table.merge(things((3, "c"), (4, "d")))
    assert table.unused_folders() == []

    table.merge(things((3, "e"), (5, "f")))
    assert (
        original_files < set(table.read().inputFiles())
        and len(table.unused_folders()) == 1
    )
    assert collect_sorted(table.read()) == [
        (1, "a"),
        (2, "b"),
        (3, "e"),
        (4, "d"),
        (5, "f"),
    ]


def test_large_merge_appends_inserts_and_rewrites_only_updated_month_partition(
    spark, lake, monkeypatch
):
    def make_timestamped_df(*rows):
        return make_dataframe(
            spark,
            "id bigint, time timestamp_ntz",
            [(key, to_datetime(time)) for key, time in rows],
        )

    monkeypatch.setattr(skew, "MAX_BROADCAST_KEYS", 0)
    table = lake.table(
        "silver", "dated", Layout(("id",), ids_per_block=10, month_of="time")
    )
    table.merge(make_timestamped_df((1, "2023-01-05"), (2, "2023-02-05")))
    table.merge(make_timestamped_df((3, "2023-01-06"), (4, "2023-02-06")))
    assert table.unused_folders() == []

    table.merge(make_timestamped_df((2, "2023-02-07")))
    (rewritten_folder,) = table.unused_folders()
    assert "part_month=2" in rewritten_folder
    assert collect_sorted(table.read().select("id", day("time"))) == [
        (1, 5),
        (2, 7),
        (3, 6),
        (4, 6),
    ]


def test_lookup_scans_only_blocks_with_requested_keys(table, things):
    table.merge(things((1, "a"), (2, "b"), (21, "c")))
    matched_df = table.lookup(
        measure(things((2, "x"), (2, "y"), (3, "z")), table.layout)
    )
    assert collect_sorted(matched_df) == [(2, "b")]
    assert len(matched_df.inputFiles()) == 1


def test_null_keys_never_match(table, things, any_size):
    table.merge(things((None, "a")))
    table.merge(things((None, "b"), (None, "c")))
    assert collect_sorted(table.read()) == [(None, "a"), (None, "b"), (None, "c")]


def test_merge_rejects_duplicate_keys(table, things):
    table.merge(things((1, "a")))
    with pytest.raises(ValueError, match="more than once"):
        table.merge(things((1, "b"), (1, "c")))
    assert collect_sorted(table.read()) == [(1, "a")]


def test_merge_rejects_schema_mismatch(table, things):
    table.merge(things((1, "a")))
    with pytest.raises(ValueError, match="has the columns"):
        table.merge(things((1, "b")).withColumn("value", lit(3)))


def test_merge_skips_already_applied_load(table, things):
    table.merge(things((1, "first")), load_no=1)
    table.merge(things((1, "second")), load_no=2)
    assert table.merge(things((1, "first")), load_no=1) == 0
    assert collect_sorted(table.read()) == [(1, "second")]


def test_merge_rejects_out_of_order_load(table, things):
    for load_no in (1, 3, 4):
        table.merge(things((load_no, "a")), load_no=load_no)
    with pytest.raises(ValueError, match="load 2 of deliveries comes after load 4"):
        table.merge(things((2, "a")), load_no=2)
    assert [table.has_load(load_no) for load_no in (1, 3, 4, 5)] == [
        True,
        True,
        True,
        False,
    ]


def test_load_numbers_are_tracked_per_feed(table, things):
    table.merge(things((1, "delivered")), load_no=5)
    table.fed_by("stream").merge(things((1, "streamed")), load_no=0)
    assert collect_sorted(table.read()) == [(1, "streamed")]
    assert table.has_load(5) and not table.fed_by("stream").has_load(1)


def test_merge_removes_rows_flagged_as_deleted(table, things, any_size):
    table.merge(things((1, "a"), (2, "b"), (11, "c")))
    table.merge(
        things((1, None), (2, "d"), (3, None), (11, None)).withColumn(
            "_deleted", isnull("value")
        )
    )
    assert collect_sorted(table.read()) == [(2, "d")]


def test_replace_matches_replaces_or_deletes_entire_groups(spark, lake, any_size):
    table = lake.table("gold", "months", Layout(("id", "month"), ids_per_block=10))
    table.merge(
        make_dataframe(spark, "id bigint, month int", [(1, 1), (1, 2), (2, 1), (3, 1)])
    )
    table.replace_matches(
        measure(spark.range(1, 3), table.layout),
        make_dataframe(spark, "id bigint, month int", [(1, 3)]),
    )
    assert collect_sorted(table.read()) == [(1, 3), (3, 1)]


def test_append_is_idempotent_and_limits_folder_count(table, things, monkeypatch):
    monkeypatch.setattr("tallyhouse.storage.table.MAX_WRITES_PER_BLOCK", 2)
    table.append(things((0, "a"), (10, "a")), 0)
    for load_no in (1, 1, 2):
        table.append(things((load_no, "a")), load_no)
    assert collect_sorted(table.read(), "id") == [(0,), (1,), (2,), (10,)]
    assert len(table.snapshot().folders) == 2


def test_merge_leaves_table_unchanged_when_publish_fails(
    spark, table, things, monkeypatch
):
    table.merge(things((1, "a")))

    def fail_publish(*args):
        raise OSError("the store is unreachable")

    monkeypatch.setattr(Table, "publish", fail_publish)
    with pytest.raises(OSError):
        table.merge(things((1, "b")), load_no=1)
    assert (
        collect_sorted(table.read())
        == collect_sorted(spark.table(table.name))
        == [(1, "a")]
    )
    assert not table.has_load(1)


def test_readers_have_snapshot_isolation(spark, table, things):
    table.merge(things((1, "a"), (11, "b")))
    snapshot_df = table.read()
    table.replace(things((2, "c")))
    assert collect_sorted(snapshot_df) == [(1, "a"), (11, "b")]
    assert (
        collect_sorted(table.read())
        == collect_sorted(spark.table(table.name))
        == [(2, "c")]
    )


def test_publish_fails_after_concurrent_write(table, things):
    table.merge(things((1, "a")))
    stale_draft = table.draft_replacement(things())
    table.merge(things((2, "b")))
    with pytest.raises(FileExistsError):
        stale_draft.publish()
    assert table.read().count() == 2


def test_draft_is_not_visible_until_published(spark, table, things):
    table.merge(things((1, "a")))
    draft = table.draft_merge(things((1, "b")))
    assert (
        collect_sorted(table.read())
        == collect_sorted(spark.table(table.name))
        == [(1, "a")]
    )
    assert draft.publish() == 1
    assert (
        collect_sorted(table.read())
        == collect_sorted(spark.table(table.name))
        == [(1, "b")]
    )


def test_stale_partitions_are_dropped_from_catalog(spark, lake, table, things):
    for value in "abcde":
        table.merge(things((1, value), (11, value)))
    rows_by_slot = [
        collect_sorted(
            spark.table(f"{lake.namespace('silver')}_files.things_{slot}"), "value"
        )
        for slot in (0, 1)
    ]
    assert rows_by_slot == [[("d",), ("d",)], [("e",), ("e",)]]
    assert [
        entry.name for entry in spark.catalog.listTables(lake.namespace("silver"))
    ] == ["things"]


def test_lakehouse_path_supports_spaces_and_quotes(spark, things, tmp_path):
    lake = Lakehouse(spark, str(tmp_path / "the team's lake"), "quoted_")
    table = lake.table("silver", "things", Layout(("id",), ids_per_block=10))
    table.merge(things((1, "a")))
    table.merge(things((1, "b")))
    assert (
        collect_sorted(spark.table("quoted_silver.things"))
        == collect_sorted(table.read())
        == [(1, "b")]
    )


def test_compaction_preserves_rows_and_respects_target_file_size(spark, lake):
    table = lake.table("silver", "numbers", Layout(("id",)))
    table.merge(spark.range(40_000).withColumn("noise", xxhash64("id")), load_no=3)
    original_rows = collect_sorted(table.read())

    compaction.compact(table, target_file_bytes=100_000)
    file_sizes = [
        Path(urlparse(file).path).stat().st_size for file in table.read().inputFiles()
    ]
    assert len(file_sizes) > 3 and all(50_000 < size < 150_000 for size in file_sizes)

    compaction.compact(table)
    assert len(table.read().inputFiles()) == 1
    assert collect_sorted(table.read()) == original_rows and table.has_load(3)


def test_merge_rejects_layout_change_until_table_is_compacted(lake, table, things):
    table.merge(things((1, "a"), (25, "b")))
    large_block_table = lake.table(
        "silver", "things", Layout(("id",), ids_per_block=100)
    )
    with pytest.raises(ValueError, match="compact it first"):
        large_block_table.merge(things((25, "c")))
    compaction.compact(large_block_table)
    large_block_table.merge(things((25, "c")))
    assert collect_sorted(large_block_table.read()) == [(1, "a"), (25, "c")]


def test_compaction_is_not_published_if_rows_change(table, things, monkeypatch):
    table.merge(things((1, "a"), (2, "b")))
    original_write_folders = Table.write_folders
    monkeypatch.setattr(
        Table,
        "write_folders",
        lambda self, df: original_write_folders(self, df.replace("b", "B")),
    )
    with pytest.raises(RuntimeError, match="changed the rows"):
        compaction.compact(table)
    assert collect_sorted(table.read()) == [(1, "a"), (2, "b")]


@pytest.mark.parametrize("target_file_bytes", [100_000, compaction.DEFAULT_FILE_BYTES])
def test_compaction_sorts_each_small_partition_in_separate_task(
    spark, lake, target_file_bytes
):
    table = lake.table("silver", "dated", Layout(("id",), month_of="time"))
    timestamp_col = expr(
        "make_timestamp_ntz(2023, nullif(least(id div 100, 4), 0), 1, 0, 0, 0)"
    )
    table.merge(
        spark.range(40_000).withColumns(
            {"time": timestamp_col, "noise": xxhash64("id")}
        )
    )
    original_rows = collect_sorted(table.read())

    compaction.compact(table, target_file_bytes)
    task_ids = [Path(file).name.split("-")[1] for file in table.read().inputFiles()]
    assert len(task_ids) == len(set(task_ids))
    assert len(task_ids) > 7 if target_file_bytes == 100_000 else len(task_ids) == 5
    assert collect_sorted(table.read()) == original_rows
