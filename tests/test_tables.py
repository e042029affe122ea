from pathlib import Path
from types import SimpleNamespace

import pytest

from postwharf.operators.merging import append_missing
from postwharf.plans.layout import STAGING
from postwharf.plans.staging import compact, landing_compaction
from postwharf.schemas import INT, STRING, struct
from postwharf.session import overriding
from postwharf.sources import files
from postwharf.sources.inputs import SEARCH_PAGES
from postwharf.sources.scratch import (
    ScratchSpace,
    materialize,
    get_shared_folder,
    temporary_results,
)
from postwharf.sources.tables import TableSpec, Warehouse, run_concurrently
from tests.compare import assert_matches_reference_query, collect_sorted_rows
from tests.failures import Outage, failing_write
from tests.made_up import make_df

NOTES = TableSpec("notes", struct(note=STRING), struct(day=INT))


def notes(spark, *rows):
    return make_df(spark, list(rows), "note string, day int")


def test_redeclared_table_recovers_existing_data(spark, tmp_path):
    root = tmp_path / "it's a folder"
    Warehouse(spark, root, "first_catalog").table(NOTES).append(
        notes(spark, ("a", 1), ("b", None))
    )
    for database in ("first_catalog", "second_catalog"):
        Warehouse(spark, root, database).table(NOTES)
        assert collect_sorted_rows(spark.table(f"{database}.notes")) == [
            ("a", 1),
            ("b", None),
        ]


def test_delivered_files_are_visible_in_catalog_after_sync(spark, warehouse):
    table = warehouse.table(NOTES)
    table.deliver(notes(spark, ("a", 1)))
    assert spark.table(table.name).count() == 0
    table.sync()
    assert spark.table(table.name).count() == 1


@pytest.mark.parametrize("session_mode", ["static", "dynamic"])
def test_overwrites_ignore_session_partition_overwrite_mode(
    spark, warehouse, session_mode
):
    table = warehouse.table(NOTES)
    with overriding(spark, {"spark.sql.sources.partitionOverwriteMode": session_mode}):
        table.append(notes(spark, ("kept", 1), ("old", 2), ("gone", 3), ("old", None)))
        table.replace_partitions(
            notes(spark, ("new", 2), ("new", None)), {(2,), (None,)}, emptied={(3,)}
        )
        assert (
            collect_sorted_rows(spark.table(table.name))
            == collect_sorted_rows(table.read())
            == [("kept", 1), ("new", None), ("new", 2)]
        )
        table.replace(notes(spark, ("only", 4)))
        assert (
            collect_sorted_rows(spark.table(table.name))
            == collect_sorted_rows(table.read())
            == [("only", 4)]
        )


@pytest.mark.parametrize(
    "spec",
    [NOTES, TableSpec("notes", struct(note=STRING, day=INT))],
    ids=["by day", "whole"],
)
def test_failed_overwrite_leaves_complete_table_version(spark, warehouse, spec):
    table = warehouse.table(spec)
    table.replace(notes(spark, ("old", 1)))
    with pytest.raises(Exception, match="outage"):
        table.replace(
            spark.range(9).selectExpr(
                "if(id < 8, 'new', raise_error('outage')) AS note", "2 AS day"
            )
        )
    assert (
        collect_sorted_rows(spark.table(table.name))
        == collect_sorted_rows(table.read())
        == [("old", 1)]
    )

    with failing_write(spec), pytest.raises(Outage):
        table.replace(notes(spark, ("new", 2)))
    assert collect_sorted_rows(table.read()) == [("new", 2)]
    table.append(notes(spark, ("more", 3)))
    assert (
        collect_sorted_rows(spark.table(table.name))
        == collect_sorted_rows(table.read())
        == [("more", 3), ("new", 2)]
    )


def test_dropping_null_partition_fails_before_any_write(spark, warehouse):
    table = warehouse.table(NOTES)
    table.append(notes(spark, ("old", 2), ("old", None)))
    with pytest.raises(ValueError, match="null value"):
        table.replace_partitions(notes(spark, ("new", 2)), {(2,)}, emptied={(None,)})
    assert collect_sorted_rows(table.read()) == [("old", None), ("old", 2)]


def test_rejects_table_registered_at_different_location(spark, warehouse, tmp_path):
    warehouse.table(NOTES)
    with pytest.raises(ValueError, match="lies in"):
        Warehouse(spark, tmp_path, warehouse.database).table(NOTES)


def test_read_lists_only_requested_partitions(spark, warehouse):
    table = warehouse.table(NOTES)
    table.append(notes(spark, ("a", 1), ("b", 2), ("c", None)))
    pruned_df = table.read({(1,), (None,), (9,)})
    assert collect_sorted_rows(pruned_df) == [("a", 1), ("c", None)]
    assert len(pruned_df.inputFiles()) == 2
    assert table.read(set()).isEmpty()


def test_append_missing_treats_nulls_as_equal(spark, warehouse):
    table = warehouse.table(NOTES)
    append_missing(table, notes(spark, ("a", 1), ("a", 1), (None, None)))
    append_missing(table, notes(spark, ("a", 1), ("a", 2), (None, None)))
    assert collect_sorted_rows(table.read()) == [(None, None), ("a", 1), ("a", 2)]


def test_compaction_preserves_distinct_records_and_source_files(
    spark, odd_folder, warehouse
):
    first_run_df = landing_compaction(spark, odd_folder, warehouse)
    assert {row.files_after for row in first_run_df.collect()} == {1}
    staging_files = set(warehouse.table(STAGING).read().inputFiles())
    assert len(staging_files) > first_run_df.count()

    second_run_df = landing_compaction(spark, odd_folder, warehouse)
    assert_matches_reference_query(
        second_run_df.drop("files_after"), "compacted_row_counts", odd_folder
    )
    assert set(warehouse.table(STAGING).read().inputFiles()) == staging_files


def test_compaction_splits_only_partitions_above_target_size(spark, warehouse):
    source = warehouse.table(NOTES)
    target = warehouse.table(TableSpec("compacted", NOTES.columns, NOTES.partition_by))
    source.append(
        spark.range(40_000).selectExpr(
            "md5(string(id)) AS note", "if(id < 100, 1, 2) AS day"
        )
    )
    compact(source, target, target_file_bytes=400_000)
    assert len(target.read({(1,)}).inputFiles()) == 1
    assert len(target.read({(2,)}).inputFiles()) > 2
    assert target.read().count() == 40_000


def test_reads_json_lines_input(spark, odd_folder, tmp_path):
    pages_df = SEARCH_PAGES.read(spark, odd_folder)
    pages_df.write.json(str(tmp_path / "search_pages.json"))
    json_df = SEARCH_PAGES.read(spark, str(tmp_path))
    assert json_df.count() == pages_df.count()
    assert json_df.exceptAll(pages_df).isEmpty()


def test_scratch_space_cleans_up_only_its_own_tables(spark):
    unscoped_df = materialize(spark.range(3))
    with ScratchSpace(spark) as scratch:
        scratch_file = scratch.keep(spark.range(3)).inputFiles()[0]
        assert Path(get_shared_folder(spark)).name in scratch_file
    assert not files.exists(spark, scratch_file)
    assert unscoped_df.count() == 3


def test_cleanup_removes_only_temporary_results(spark, warehouse):
    warehouse.table(NOTES).append(notes(spark, ("stays", 1)))
    initial_listing = files.names(spark, get_shared_folder(spark))
    with temporary_results(spark):
        temp_warehouse = Warehouse.fresh(spark)
        temp_warehouse.table(NOTES).append(materialize(warehouse.table(NOTES).read()))
    assert files.names(spark, get_shared_folder(spark)) == initial_listing
    assert not spark.catalog.databaseExists(temp_warehouse.database)
    assert warehouse.table(NOTES).read().count() == 1


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
    assert (
        get_shared_folder(
            SimpleNamespace(
                sparkContext=context, conf={"spark.checkpoint.dir": "/shared"}
            )
        )
        == "/shared"
    )


def test_concurrent_writes_preserve_session_config(spark, warehouse):
    tables = [
        warehouse.table(TableSpec(name, NOTES.columns, NOTES.partition_by))
        for name in ("one", "two")
    ]
    initial_conf = spark.conf.getAll
    run_concurrently(
        spark,
        *(lambda table=table: table.append(notes(spark, ("a", 1))) for table in tables),
    )
    assert spark.conf.getAll == initial_conf
