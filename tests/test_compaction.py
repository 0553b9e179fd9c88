"""Tests that compaction changes only the file layout."""

from dataclasses import replace

import pyarrow.parquet as pq
import pytest

from tests.support import assert_matches_sql, to_multiset, final_plan, table
from tillhouse import Warehouse
from tillhouse.queries import star, star_sql
from tillhouse.sources.compaction import (
    UNPARTITIONED,
    compact,
    get_partition_file_stats,
)
from tillhouse.sources.tables import TableSpec
from tillhouse.streaming import batches

COLUMNS = {"id": "bigint", "day": "int", "note": "string", "month": "string"}
PARTITIONED_SPEC = TableSpec(
    name="sales", columns=COLUMNS, partition_by="month", order_by="day"
)
KEYED_SPEC = replace(
    PARTITIONED_SPEC, partition_by=None, key=["id"], order_by=TableSpec.order_by
)


def batch(spark, batch_id, size=20, month_expr="if(id = 0, 'quiet', 'busy')"):
    """Build a skewed batch in which every third row has day 7 and some rows have a null day."""
    day_expr = (
        "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 50 != 1 THEN int(id * 7 % 30) END AS day"
    )
    df = spark.range(batch_id * size, (batch_id + 1) * size, 1, 1)
    return df.selectExpr(
        "id", day_expr, "md5(string(id)) AS note", f"{month_expr} AS month"
    )


def read_days_by_file(stored_table, month):
    paths = sorted(
        path.removeprefix("file://") for path in stored_table.read([month]).inputFiles()
    )
    return [
        pq.ParquetFile(path).read()["day"].fill_null(-1).to_pylist() for path in paths
    ]


def test_compacts_batches_into_one_file_preserving_rows_loads_and_watermarks(
    spark, warehouse
):
    stored_table = warehouse.table(PARTITIONED_SPEC)
    for batch_id in range(100):
        stored_table.append(batch(spark, batch_id), {"batch": batch_id})
    rows_before = to_multiset(stored_table.read())
    watermarks_before = to_multiset(warehouse.marks())
    quiet_files = stored_table.read(["quiet"]).inputFiles()
    assert (
        get_partition_file_stats(stored_table)["busy"].files == 100
        and compact(stored_table) == {"busy"}
        and compact(stored_table) == set()
    )

    stored_table = Warehouse(spark, warehouse.folder.path).table(PARTITIONED_SPEC)
    (days,) = read_days_by_file(stored_table, "busy")
    assert (
        days == sorted(days)
        and len(stored_table.receipt.folders) == 2
        and stored_table.read(["quiet"]).inputFiles() == quiet_files
    )
    assert (
        to_multiset(stored_table.read()),
        to_multiset(warehouse.marks()),
        stored_table.version,
    ) == (rows_before, watermarks_before, 100)
    stored_table.append(batch(spark, 100))
    for load_no in (1, 63, 100):
        assert to_multiset(stored_table.read_after(load_no), "id") == to_multiset(
            [(row_id,) for row_id in range(20 * load_no, 2020)]
        )


def test_compacted_files_are_balanced_and_sorted_despite_day_skew(
    spark, warehouse, as_on_large_data
):
    stored_table = warehouse.table(PARTITIONED_SPEC)
    stored_table.append(
        batch(spark, 0, 12_000, "if(id % 4 = 0, 'small', 'large')").repartition(24)
    )
    rows_before = to_multiset(stored_table.read())
    assert (
        compact(stored_table, file_bytes=60_000) == {"small", "large"}
        and to_multiset(stored_table.read()) == rows_before
    )
    for month, stats in get_partition_file_stats(stored_table).items():
        days_by_file = read_days_by_file(stored_table, month)
        assert 30_000 < stats.bytes / stats.files < 60_000 and sum(
            days_by_file, []
        ) == sorted(sum(days_by_file, []))
        assert max(map(len, days_by_file)) < 1.15 * min(map(len, days_by_file))


def test_interrupted_compaction_leaves_table_unchanged(spark, warehouse):
    def interrupt(name, df):
        assert to_multiset(
            Warehouse(spark, warehouse.folder.path).table(PARTITIONED_SPEC).read()
        ) == to_multiset(stored_table.read())
        raise InterruptedError

    stored_table = warehouse.table(PARTITIONED_SPEC)
    stored_table.append(batch(spark, 0).repartition(3))
    with pytest.raises(InterruptedError):
        compact(
            Warehouse(spark, warehouse.folder.path, interrupt).table(PARTITIONED_SPEC)
        )
    assert (
        Warehouse(spark, warehouse.folder.path).table(PARTITIONED_SPEC).receipt
        == stored_table.receipt
    )
    assert (
        stored_table.unused_folders() == []
        and compact(warehouse.table(replace(PARTITIONED_SPEC, name="new"))) == set()
    )


def test_compaction_merges_upserts_into_externally_loaded_table(
    spark, warehouse, tmp_path
):
    batch(spark, 0).write.parquet(str(tmp_path / "elsewhere"))
    stored_table = warehouse.table(KEYED_SPEC)
    stored_table.adopt(str(tmp_path / "elsewhere"))
    for changed_ids in ([1, 2], [2]):
        updates = [
            (row_id, 0, f"one of {len(changed_ids)}", None, "U")
            for row_id in changed_ids
        ]
        stored_table.upsert(
            table(
                spark,
                "id bigint; day int; note string; month string; action string",
                updates,
            )
        )
    changes_before = [
        to_multiset(stored_table.read_after(load_no)) for load_no in range(4)
    ]
    assert compact(stored_table) == {UNPARTITIONED} and "Join" not in final_plan(
        stored_table.read()
    )
    assert [
        to_multiset(stored_table.read_after(load_no)) for load_no in range(4)
    ] == changes_before
    assert [rows.total() for rows in changes_before] == [20, 2, 1, 0]


def test_stream_compacts_its_output_table(spark, warehouse, tmp_path, monkeypatch):
    monkeypatch.setattr(batches, "BATCHES_PER_COMPACTION", 3)
    source_df = batch(spark, 1)
    source_df.repartition(4).write.parquet(str(tmp_path / "arrivals"))
    stream_df = (
        spark.readStream.schema(source_df.schema)
        .option("maxFilesPerTrigger", 1)
        .parquet(str(tmp_path / "arrivals"))
    )

    def append_batch(target_warehouse, micro_batch):
        target_warehouse.table(PARTITIONED_SPEC).append(
            micro_batch.rows, micro_batch.marks
        )

    batches.start_stream(
        stream_df,
        warehouse,
        "test",
        append_batch,
        [PARTITIONED_SPEC],
        batches.AVAILABLE_NOW,
    ).awaitTermination()
    assert get_partition_file_stats(warehouse.table(PARTITIONED_SPEC))[
        "busy"
    ].files == 2 and to_multiset(
        warehouse.table(PARTITIONED_SPEC).read()
    ) == to_multiset(
        source_df
    )


def test_fact_compaction_preserves_original_load_of_each_row(spark, data_dir, duck):
    rows = star.compact_sales_fact(spark, data_dir).collect()
    assert_matches_sql(rows, duck, star_sql.TOTALS_BY_FIRST_LOAD)
    assert all(row.files_after == 1 and row.bytes_after > 0 for row in rows)
    assert (
        min(row.files_before for row in rows) == 1
        and max(row.files_before for row in rows) > 2
    )
