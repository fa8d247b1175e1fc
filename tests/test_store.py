from __future__ import annotations

import os
import uuid
from itertools import count

import pytest

from chicane.plans.parallel import run_parallel
from chicane.sources import files
from chicane.sources.csv_files import read_status_groups
from chicane.sources.store import TableStore
from tests.builders import collect_sorted


@pytest.fixture(params=["folders", "catalog", "both"])
def store(spark, tmp_path, request):
    root = None if request.param == "catalog" else str(tmp_path / "a store")
    return TableStore(
        spark, root, None if request.param == "folders" else f"n{uuid.uuid4().hex}"
    )


def seasons(spark, *rows):
    return spark.createDataFrame(list(rows), "season long, name string")


def test_replace_partitions_preserves_other_partitions(spark, store):
    store.replace("t", seasons(spark, (1, "a"), (2, "b")), ["season"])
    assert store.read("t").count() == 2
    store.replace_partitions("t", seasons(spark, (2, "c"), (3, "d")), ["season"])
    store.replace_partitions("t", seasons(spark), ["season"])
    assert store.read("t").dtypes == [("season", "bigint"), ("name", "string")]
    assert collect_sorted(store.read("t")) == [(1, "a"), (2, "c"), (3, "d")]
    assert collect_sorted(store.keep("t", seasons(spark, (9, "z")), ["season"])) == [
        (9, "z")
    ]


def test_replace_unless_empty_preserves_existing_rows_on_empty_input(spark, store):
    store.replace_unless_empty("t", seasons(spark), ["season"])
    assert collect_sorted(store.read("t")) == []
    store.replace_unless_empty("t", seasons(spark, (1, "a")), ["season"])
    store.replace_unless_empty("t", seasons(spark), ["season"])
    assert collect_sorted(store.read("t")) == [(1, "a")]


def test_failed_write_leaves_table_unchanged(spark, store):
    failing_df = spark.range(3).selectExpr("string(raise_error('stopped')) AS name")
    with pytest.raises(Exception, match="stopped"):
        store.replace("t", failing_df)
    with pytest.raises(FileNotFoundError):
        store.read("t")
    store.replace("t", spark.range(3))
    with pytest.raises(Exception, match="stopped"):
        store.replace("t", failing_df)
    assert collect_sorted(store.keep("t", store.read("t").filter("id > 0"))) == [
        (1,),
        (2,),
    ]


@pytest.mark.parametrize("failing_move", [1, 4])
def test_failed_publish_rolls_back_all_tables(
    spark, tmp_path, monkeypatch, failing_move
):
    store = TableStore(spark, str(tmp_path))
    move_counter = count()
    original_rename = files.rename
    for name in "ab":
        store.replace(name, spark.range(1))
        store.draft(name, spark.range(2))

    def flaky_rename(*args):
        if next(move_counter) == failing_move:
            raise OSError("stopped")
        original_rename(*args)

    monkeypatch.setattr(files, "rename", flaky_rename)
    with pytest.raises(OSError):
        store.publish("a", "b")
    assert [store.read(name).count() for name in "ab"] == [1, 1]
    store.publish("a", "b")
    assert [store.read(name).count() for name in "ab"] == [2, 2]


def test_scratch_catalog_drops_namespace_but_keeps_files(spark):
    with TableStore.scratch_catalog(spark, "passing") as store:
        store.replace("t", spark.range(3))
        assert spark.table(f"{store.namespace}.t").count() == 3
    assert not spark.catalog.databaseExists(store.namespace)
    assert TableStore(spark, store.root).read("t").count() == 3


def test_short_lived_scratch_deletes_only_folders_created_in_its_scope(spark):
    outer_dir = files.create_scratch_folder(spark, "test")
    with files.short_lived_scratch(spark):
        (inner_dir,) = run_parallel(
            spark, lambda: files.create_scratch_folder(spark, "test")
        )
    assert (files.exists(spark, outer_dir), files.exists(spark, inner_dir)) == (
        True,
        False,
    )


def test_new_catalog_registers_tables_from_existing_folders(spark, tmp_path):
    TableStore(spark, str(tmp_path)).replace("t", seasons(spark, (1, "a")), ["season"])
    assert collect_sorted(TableStore(spark, str(tmp_path), "learning").read("t")) == [
        (1, "a")
    ]
    assert collect_sorted(
        spark.sql("SELECT name FROM learning.t WHERE season = 1")
    ) == [("a",)]


def test_catalog_resolves_relative_root_to_the_same_folder(spark, tmp_path):
    TableStore(spark, os.path.relpath(tmp_path), "relative").replace(
        "t", spark.range(3)
    )
    assert TableStore(spark, str(tmp_path)).read("t").count() == 3


def test_externally_written_tables_are_readable_and_not_clobbered(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    seasons(spark, (1, "a")).write.parquet(store.path("flat"))
    seasons(spark, (1, "a")).write.partitionBy("season").parquet(store.path("split"))
    store.replace_unless_empty("flat", seasons(spark))
    with pytest.raises(ValueError, match="not partitioned"):
        store.replace_partitions("flat", seasons(spark, (2, "b")), ["season"])
    store.replace_partitions("split", seasons(spark, (2, "b")), ["season"])
    assert collect_sorted(store.read("flat")) == [(1, "a")]
    assert collect_sorted(store.read("split"), "season", "name") == [(1, "a"), (2, "b")]


def test_replace_partitions_rejects_unpartitioned_table(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.replace("t", seasons(spark, (1, "a")))
    with pytest.raises(ValueError, match="not partitioned"):
        store.replace_partitions("t", seasons(spark, (2, "b")), ["season"])


@pytest.mark.parametrize("name", ["", "..", "a/b", "a.b"])
def test_table_name_validation_prevents_path_traversal(spark, tmp_path, name):
    with pytest.raises(ValueError, match="plain"):
        TableStore(spark, str(tmp_path)).replace(name, spark.range(1))


def test_scratch_folders_are_unique_and_under_the_checkpoint_dir(spark):
    first, second = (files.create_scratch_folder(spark, "test") for _ in range(2))
    assert first != second
    assert first.startswith(spark.sparkContext.getCheckpointDir())


def test_status_groups_load_from_csv(spark, tmp_path):
    path = tmp_path / "groups.csv"
    path.write_text('status,status_group\n"Oil, leak",Mechanical\n107,\n Spun ,""\n')
    groups = collect_sorted(read_status_groups(spark, str(path)))
    assert groups == [(" Spun ", ""), ("107", None), ("Oil, leak", "Mechanical")]
