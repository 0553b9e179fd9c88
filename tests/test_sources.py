"""Tests for feed schemas, stored tables and scratch space."""

from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.support import to_multiset, final_plan, table
from tillhouse import Warehouse
from tillhouse.sources import tables
from tillhouse.sources.feeds import OFFLINE, ONLINE
from tillhouse.sources.parquet import is_scan
from tillhouse.sources.scratch import materialize, scratch_scope, get_scratch_root
from tillhouse.sources.tables import TableSpec

UNPARTITIONED_SPEC = TableSpec(
    name="things", columns={"id": "bigint", "month": "string"}
)
PARTITIONED_SPEC = replace(UNPARTITIONED_SPEC, partition_by="month")
KEYED_SPEC = replace(UNPARTITIONED_SPEC, key=["id"])


def make_df(spark, *rows):
    return table(spark, "id bigint; month string", rows)


def reopen_table(warehouse, spec):
    return Warehouse(warehouse.spark, warehouse.folder.path).table(spec)


def test_feed_schemas():
    assert (len(OFFLINE.cells), len(ONLINE.cells)) == (49, 39)
    assert len(OFFLINE.cell_types) + len(ONLINE.cell_types) == 19


def test_new_table_contains_only_default_member(warehouse):
    assert warehouse.table(UNPARTITIONED_SPEC).read().collect() == []
    seeded_spec = replace(
        UNPARTITIONED_SPEC, name="seeded", default_member={"id": -1, "month": "n.a."}
    )
    assert to_multiset(warehouse.table(seeded_spec).read()) == to_multiset(
        [(-1, "n.a.")]
    )
    warehouse.table(seeded_spec).create()
    assert reopen_table(warehouse, seeded_spec).exists
    assert to_multiset(reopen_table(warehouse, seeded_spec).read()) == to_multiset(
        [(-1, "n.a.")]
    )


def test_rows_and_watermarks_are_committed_atomically(spark, warehouse):
    target = warehouse.table(UNPARTITIONED_SPEC)
    assert target.append(make_df(spark, (1, "a")), {"upto": 1}) == 1
    assert target.append(make_df(spark), {"upto": 2}) == 0
    with pytest.raises(ZeroDivisionError), target.draft(make_df(spark, (2, "a"))):
        raise ZeroDivisionError
    assert reopen_table(warehouse, UNPARTITIONED_SPEC).marks == {"upto": 1}
    assert target.unused_folders() == []

    target.append(make_df(spark, (3, "a")), {"upto": 3})
    assert to_multiset(
        reopen_table(warehouse, UNPARTITIONED_SPEC).read(), "id"
    ) == to_multiset([(1,), (3,)])
    assert to_multiset(target.read_after(1), "id") == to_multiset([(3,)])
    assert to_multiset(
        warehouse.marks(), "table_name", "load_no", "row_count", "value"
    ) == to_multiset([("things", 1, 1, "1"), ("things", 2, 1, "3")])


def test_upserts_are_merged_on_read(spark, warehouse):
    target = warehouse.table(KEYED_SPEC)

    def upsert(*rows):
        return target.upsert(
            table(spark, "id bigint; month string; action string", rows),
            {"rows": len(rows)},
        )

    assert upsert((1, "a", "I"), (2, "a", "I"), (None, "a", "I")) == (3, 0)
    snapshot_df = target.read()
    assert upsert((1, "b", "U"), (None, "b", "U"), (3, "b", "I")) == (1, 2)
    assert [upsert((1, None, "U")), upsert((4, "d", "I")), upsert()] == [
        (0, 1),
        (1, 0),
        (0, 0),
    ]
    assert (target.version, target.marks, len(target.receipt.patches)) == (
        4,
        {"rows": 0},
        2,
    )
    assert to_multiset(reopen_table(warehouse, KEYED_SPEC).read()) == to_multiset(
        [(1, None), (2, "a"), (None, "b"), (3, "b"), (4, "d")]
    )
    assert to_multiset(target.read_after(2)) == to_multiset(
        [(1, None), (4, "d")]
    ) and to_multiset(snapshot_df, "month") == {("a",): 3}
    assert is_scan(target.read()) and "Exchange hashpartitioning" not in final_plan(
        target.read()
    )


def test_orphan_files_from_crashed_write_are_ignored(spark, warehouse):
    target = warehouse.table(PARTITIONED_SPEC)
    target.append(make_df(spark, (1, "a")))
    orphan_path = f"{target.folder.path}/load=000002_crashed"
    make_df(spark, (9, "a")).write.parquet(orphan_path, partitionBy="month")
    target.append(make_df(spark, (2, "a")))
    assert to_multiset(
        reopen_table(warehouse, PARTITIONED_SPEC).read(), "id"
    ) == to_multiset([(1,), (2,)])
    assert target.unused_folders() == [orphan_path]


def test_replace_overwrites_only_partitions_in_input(spark, warehouse):
    target = warehouse.table(PARTITIONED_SPEC)
    target.append(make_df(spark, (1, "2024_01"), (2, "2024_02")))
    january_files = target.read(["2024_01"]).inputFiles()
    target.replace(make_df(spark, (3, "2024_02")))
    assert to_multiset(target.read()) == to_multiset([(1, "2024_01"), (3, "2024_02")])
    assert target.read(["2024_01"]).inputFiles() == january_files


def test_writer_deletes_only_its_own_superseded_loads(spark, warehouse, monkeypatch):
    monkeypatch.setattr(tables, "KEPT_STATES", 2)
    warehouse.table(UNPARTITIONED_SPEC).replace(make_df(spark, (0, "a")))
    writer = reopen_table(warehouse, UNPARTITIONED_SPEC)
    for row_id in range(1, 5):
        writer.replace(make_df(spark, (row_id, "a")))
    assert [Path(path).name[:11] for path in writer.unused_folders()] == [
        "load=000001",
        "load=000004",
    ]


def test_conflicting_write_is_rejected(spark, warehouse):
    first_writer = warehouse.table(UNPARTITIONED_SPEC)
    second_writer = reopen_table(warehouse, UNPARTITIONED_SPEC)
    first_writer.append(make_df(spark, (1, "a")))
    with pytest.raises(FileExistsError):
        second_writer.append(make_df(spark, (2, "a")))
    assert to_multiset(
        reopen_table(warehouse, UNPARTITIONED_SPEC).read(), "id"
    ) == to_multiset([(1,)])


def test_external_table_files_are_not_modified(spark, warehouse, tmp_path):
    external_path = str(tmp_path / "elsewhere")
    make_df(spark, (1, "a")).drop("month").write.parquet(external_path)
    target = warehouse.table(UNPARTITIONED_SPEC)
    target.adopt(external_path)
    assert to_multiset(target.read()) == to_multiset([(1, None)])
    target.replace(make_df(spark, (2, "b")))
    assert target.adopted
    assert to_multiset(spark.read.parquet(external_path)) == to_multiset([(1,)])


def test_scratch_files_use_shared_root_and_are_deleted_on_scope_exit(spark):
    with scratch_scope():
        (file,) = materialize(make_df(spark, (1, "a"))).inputFiles()
        path = Path(file.removeprefix("file://"))
        assert path.exists() and path.is_relative_to(
            get_scratch_root(spark).removeprefix("file:")
        )
    assert not path.parent.exists()


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(conf={}, sparkContext=context))


def test_small_partitions_do_not_reduce_read_parallelism_of_large_ones(
    spark, warehouse
):
    target = warehouse.table(PARTITIONED_SPEC)
    month_expr = "string(if(id < 12 * spark_cores, id + 2, id % 2)) AS month"
    df = spark.range(0, 800_000, 1, 1).selectExpr(
        "id", f"{spark.sparkContext.defaultParallelism} AS spark_cores"
    )
    target.append(df.selectExpr(month_expr, "xxhash64(id) AS id"))
    partition_ids_df = (
        target.read().selectExpr("month", "spark_partition_id() AS task").distinct()
    )
    assert (
        len({task for month, task in partition_ids_df.collect() if month in ("0", "1")})
        >= 2
    )
