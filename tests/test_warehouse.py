"""Tests for warehouse releases, table write modes, and scratch directories."""

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from hirescope.session import run_in_parallel, session_settings
from hirescope.sources.schemas import TableSpec
from hirescope.sources.scratch import CHECKPOINT_SETTING, materialize, scratch_scope
from hirescope.sources.warehouse import MAX_FOLDERS, MAX_LAYERS, ConcurrentUpdateError
from tests.builders import day, make_df, collect_sorted_rows

NOTES = TableSpec("notes", {"id": "int", "text": "string"}, key=("id",))
OTHER_TABLE = TableSpec("other", NOTES.columns, key=("id",))
SORTED_TABLE = TableSpec("sorted", NOTES.columns, key=("id",), sorted_by=("id",))
DAILY_TABLE = TableSpec(
    "daily", {"dt": "date", "text": "string"}, key=("dt",), daily=True
)


def test_unwritten_table_reads_as_empty(warehouse):
    assert warehouse.read(DAILY_TABLE).dtypes == list(DAILY_TABLE.columns.items())
    assert warehouse.read(DAILY_TABLE).isEmpty()


def test_small_appends_are_compacted_without_rewriting_large_base(spark, warehouse):
    warehouse.replace(NOTES, spark.range(1000, 9000).withColumn("text", F.lit("old")))
    (base_folder,) = warehouse.release().folders(NOTES)
    for row_id in range(50):
        with warehouse.update() as update:
            update.append(NOTES, make_df(spark, NOTES, [(row_id, "new")]))
    folders = warehouse.release().folders(NOTES)
    assert len(folders) <= MAX_FOLDERS and folders[0] == base_folder
    assert collect_sorted_rows(warehouse.read(NOTES), "id") == [
        (n,) for n in (*range(50), *range(1000, 9000))
    ]


def test_key_lookup_skips_rows_outside_key_range(spark, warehouse):
    text_col = F.sha2(F.col("id").cast("string"), 512)
    warehouse.replace(
        SORTED_TABLE,
        spark.range(100_000).withColumn("text", text_col).repartition(1, "text"),
    )
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        keys_df = make_df(spark, "id int", [(50_001,), (50_007,), (None,)])
        matched_df = warehouse.release().read_matching(SORTED_TABLE, keys_df)
        assert sorted(row.id for row in matched_df.collect()) == [50_001, 50_007]
        assert (
            warehouse.release().read_matching(SORTED_TABLE, keys_df.limit(0)).isEmpty()
        )
    scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert 2 <= scan.metrics().apply("numOutputRows").value() <= 20_000
    assert warehouse.release().read_matching(SORTED_TABLE, keys_df).count() == 2


def test_multi_table_update_commits_atomically(spark, warehouse):
    with warehouse.update() as update:
        update.append(NOTES, make_df(spark, NOTES, [(1, "a")]))
        update.append(OTHER_TABLE, make_df(spark, OTHER_TABLE, [(2, "b")]))
        assert collect_sorted_rows(update.read(NOTES)) == [(1, "a")]
        assert not warehouse.release().holds(NOTES)
    assert collect_sorted_rows(warehouse.read(NOTES)) + collect_sorted_rows(
        warehouse.read(OTHER_TABLE)
    ) == [(1, "a"), (2, "b")]


def test_failed_update_is_not_committed(spark, warehouse):
    warehouse.replace(NOTES, make_df(spark, NOTES, [(1, "old")]))
    with pytest.raises(KeyboardInterrupt), warehouse.update() as update:
        update.replace(NOTES, make_df(spark, NOTES, [(1, "new")]))
        raise KeyboardInterrupt
    assert collect_sorted_rows(warehouse.read(NOTES)) == [(1, "old")]


def test_old_release_remains_readable_after_overwrite(spark, warehouse):
    warehouse.replace(NOTES, make_df(spark, NOTES, [(1, "old")]))
    old_release = warehouse.release()
    warehouse.replace(NOTES, make_df(spark, NOTES, [(1, "new")]))
    assert collect_sorted_rows(old_release.read(NOTES)) == [(1, "old")]


def test_concurrent_updates_to_same_table_fail_on_second_commit(spark, warehouse):
    with pytest.raises(ConcurrentUpdateError), warehouse.update() as slow_update:
        slow_update.replace(NOTES, make_df(spark, NOTES, [(1, "slow")]))
        warehouse.replace(NOTES, make_df(spark, NOTES, [(1, "fast")]))
    assert collect_sorted_rows(warehouse.read(NOTES)) == [(1, "fast")]


def test_apply_retries_on_write_conflict(spark, warehouse):
    conflicting_writes = [
        lambda: warehouse.replace(NOTES, make_df(spark, NOTES, [(1, "other job")]))
    ]

    def upsert_with_conflict(update):
        update.upsert(NOTES, make_df(spark, NOTES, [(2, "this job")]))
        if conflicting_writes:
            conflicting_writes.pop()()

    warehouse.apply(upsert_with_conflict)
    assert collect_sorted_rows(warehouse.read(NOTES)) == [
        (1, "other job"),
        (2, "this job"),
    ]


def test_concurrent_updates_to_different_tables_all_commit(spark, warehouse, tmp_path):
    tables = [TableSpec(f"table_{i}", NOTES.columns, key=("id",)) for i in range(12)]

    def make_adopt_task(table):
        def adopt():
            with warehouse.update() as update:
                update.adopt(table, str(tmp_path / table.name))

        return adopt

    run_in_parallel(spark, *map(make_adopt_task, tables))
    assert warehouse.release().number == len(tables)
    assert all(map(warehouse.release().holds, tables))


def test_upserts_replace_by_key_and_compact_past_max_layers(spark, warehouse):
    expected = {}
    for step in range(MAX_LAYERS + 2):
        rows = {step % 3: f"step {step}", 10 + step: "once"}
        expected |= rows
        with warehouse.update() as update:
            update.upsert(NOTES, make_df(spark, NOTES, rows.items()))
    assert collect_sorted_rows(warehouse.read(NOTES)) == sorted(expected.items())
    assert len(warehouse.release().layout[NOTES.name]) == 2


def test_small_upserts_do_not_rewrite_large_base(spark, warehouse):
    large_df = spark.range(20_000).selectExpr("id", "md5(string(id)) as text")
    warehouse.replace(NOTES, large_df)
    (base_folder,) = warehouse.release().folders(NOTES)
    with warehouse.update() as update:
        for step in range(MAX_LAYERS):
            update.upsert(NOTES, make_df(spark, NOTES, [(step % 2, f"step {step}")]))
    release = warehouse.release()
    assert release.folders(NOTES)[0] == base_folder and len(release.folders(NOTES)) == 2
    assert release.read(NOTES).count() == 20_000
    matched_df = release.read_matching(
        NOTES, make_df(spark, "id int", [(0,), (1,), (1,), (-5,)])
    )
    assert collect_sorted_rows(matched_df) == [(0, "step 6"), (1, "step 7")]


def test_compaction_can_be_limited_to_latest_appends(spark, warehouse):
    with warehouse.update() as update:
        for step in range(4):
            update.append(NOTES, make_df(spark, NOTES, [(step, "text")]))
        oldest_folder = update.folders(NOTES)[0]
        update.compact(NOTES, newest=3)
    assert warehouse.release().folders(NOTES)[:-1] == [oldest_folder]
    assert collect_sorted_rows(warehouse.read(NOTES), "id") == [(0,), (1,), (2,), (3,)]


def test_replace_days_overwrites_full_range_and_preserves_other_partitions(
    spark, warehouse
):
    warehouse.replace(
        DAILY_TABLE,
        make_df(spark, DAILY_TABLE, [(day(n), "old") for n in (1, 2, 3, 4)]),
    )
    with warehouse.update() as update:
        update.replace_days(
            DAILY_TABLE, make_df(spark, DAILY_TABLE, [(day(2), "new")]), day(2), day(3)
        )
    assert collect_sorted_rows(warehouse.read(DAILY_TABLE)) == [
        (day(1), "old"),
        (day(2), "new"),
        (day(4), "old"),
    ]
    obsolete_folders = warehouse.obsolete_folders(keep_releases=1)
    assert [folder.rpartition("/")[2] for folder in obsolete_folders] == [
        "dt=2026-02-02",
        "dt=2026-02-03",
    ]
    assert warehouse.obsolete_folders(keep_releases=2) == []


def test_replace_days_rejects_rows_outside_date_range(spark, warehouse):
    with pytest.raises(ValueError, match="outside"), warehouse.update() as update:
        update.replace_days(
            DAILY_TABLE,
            make_df(spark, DAILY_TABLE, [(day(5), "stray")]),
            day(2),
            day(3),
        )


def test_scratch_uses_checkpoint_dir_and_scope_deletes_only_its_own_files(
    spark, tmp_path
):
    def get_first_input_file(df):
        return Path(urlparse(df.inputFiles()[0]).path)

    allow_core_conf_overrides = {
        "spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"
    }
    with session_settings(
        spark, {**allow_core_conf_overrides, CHECKPOINT_SETTING: str(tmp_path)}
    ):
        unscoped_path = get_first_input_file(materialize(spark.range(3)))
        with scratch_scope(spark):
            scoped_path = get_first_input_file(materialize(spark.range(3)))
            assert scoped_path.exists()
    assert tmp_path in unscoped_path.parents
    assert unscoped_path.exists() and not scoped_path.exists()
