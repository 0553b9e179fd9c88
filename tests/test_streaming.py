"""Streaming tests: two deliveries with a restart between them, then a replay of the last micro-batch."""

import shutil
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest

from tests.feed_lines import cells, write_feed_csv
from tests.support import to_multiset, table
from tillhouse import Warehouse
from tillhouse.conventions import OPEN_END_DATE
from tillhouse.plans.fact import FACT, FactLookups, initial_load_window
from tillhouse.plans.reports import monthly_layer_counts
from tillhouse.plans.sales import SALE_COLUMNS, SALES
from tillhouse.plans.staging import staged_table, undated_table
from tillhouse.sources.feeds import (
    FEEDS,
    OFFLINE,
    ONLINE,
    stream_feed,
    stream_files,
    union_feeds,
)
from tillhouse.sources.literals import create_literal_df
from tillhouse.streaming.customers import CURRENT_CUSTOMERS, start_customer_upsert
from tillhouse.streaming.fact import start_sales_fact
from tillhouse.streaming.load import start_warehouse_load
from tillhouse.streaming.product_versions import (
    read_listing_versions,
    start_product_versions,
)
from tillhouse.streaming.repeats import distinct_lines_table_spec, start_deduplication
from tillhouse.streaming.staging import start_staging
from tillhouse.streaming.store_totals import STORE_TOTALS, start_store_totals

DAYS = (date(2024, 4, 1), date(2024, 7, 1))
LAYERS = ("year_month", "staged_lines", "core_rows", "fact_rows")


def copy_with_uncommitted_batch(warehouse):
    """Copy the warehouse without each stream's last checkpoint commit, simulating a crash after the batch write."""

    def ignore_last_commit(directory, names):
        if Path(directory).name != "commits":
            return []
        last_batch_id = max(filter(str.isdigit, names), key=int)
        return [last_batch_id, f".{last_batch_id}.crc"]

    return Warehouse(
        warehouse.spark,
        shutil.copytree(
            warehouse.folder.path,
            f"{warehouse.folder.path}-copy",
            ignore=ignore_last_commit,
        ),
    )


@pytest.fixture
def play(spark, tmp_path):
    """Run a stream after each delivery and after a simulated crash, returning the warehouse state after each run."""

    def run(feed, start_query, *deliveries, by_file=False):
        def read_stream():
            return (
                stream_files(spark, input_dir)
                if by_file
                else stream_feed(spark, feed, input_dir)
            )

        states = []
        for day, lines in zip(DAYS, deliveries, strict=True):
            input_dir = write_feed_csv(tmp_path, feed, day, lines)
            states.append(Warehouse(spark, str(tmp_path / "warehouse")))
            start_query(read_stream(), states[-1]).awaitTermination()
        states.append(copy_with_uncommitted_batch(states[-1]))
        replay_query = start_query(read_stream(), states[-1])
        replay_query.awaitTermination()
        assert [progress.batchId for progress in replay_query.recentProgress][:1] == [1]
        return states

    return run


def test_staging_ingests_late_and_duplicate_lines_exactly_once(play):
    *_, warehouse = play(
        OFFLINE,
        lambda files, target: start_staging(files, OFFLINE, target),
        [{}, {}, {"sale_date": None}],
        [{"sale_date": "2022-01-01"}, {"sale_date": None}],
        by_file=True,
    )
    staged = warehouse.table(staged_table(OFFLINE))
    assert to_multiset(staged.read(), "delivered_on", "sale_day") == {
        (DAYS[0], "2024-03-05"): 2,
        (DAYS[1], "2022-01-01"): 1,
    }
    assert to_multiset(warehouse.table(undated_table(OFFLINE)).read(), "copies") == {
        (1,): 2
    }
    batch_watermarks = warehouse.marks().filter("mark = 'load_event_time'")
    assert to_multiset(batch_watermarks, "row_count", "value") == to_multiset(
        [(2, "2024-03-05 10:00:00"), (1, "2022-01-01 10:00:00")]
    )
    assert staged.marks["event_time"] == "2024-03-05 10:00:00"


def test_deduplicates_across_restart(play):
    *_, warehouse = play(
        OFFLINE,
        lambda lines, target: start_deduplication(lines, OFFLINE, target),
        [{}] * 50 + [{"receipt": None}],
        [{}, {"receipt": None}, {"receipt": ""}],
    )
    assert to_multiset(
        warehouse.table(distinct_lines_table_spec(OFFLINE)).read(), "invoice"
    ) == to_multiset([("R1",), (None,), ("",)])


def test_late_line_updates_only_totals_for_its_sale_date(play):
    january_line = {"sale_date": "2024-01-02", "amount": "free", "quantity": "some"}
    first_state, second_state, warehouse = play(
        OFFLINE,
        start_store_totals,
        [{}, {}, january_line],
        [
            {},
            {"quantity": "-1", "amount": "-4.00"},
            {"sale_date": "soon"},
        ],
    )
    assert to_multiset(
        warehouse.table(STORE_TOTALS).read().drop("year_month")
    ) == to_multiset(
        [
            (date(2024, 1, 2), "3", 1, 1, None),
            (date(2024, 3, 5), "3", 2, 1, Decimal("4.00")),
        ]
    )
    files_before, files_after = (
        state.table(STORE_TOTALS).read(["2024_01"]).inputFiles()
        for state in (first_state, second_state)
    )
    assert files_before == files_after


def test_late_line_does_not_overwrite_newer_customer_record(play):
    other_customer = {"customer_src_id": "41"}
    first_state, _, warehouse = play(
        ONLINE,
        start_customer_upsert,
        [{}, {**other_customer, "sale_date": None}],
        [
            {"sale_date": "2023-01-01", "customer_name": "zed late"},
            {**other_customer, "customer_name": None},
            {"customer_src_id": None},
        ],
    )
    customers = warehouse.table(CURRENT_CUSTOMERS).read()
    sold_at = datetime(2024, 3, 5, 10)
    assert to_multiset(
        customers, "customer_key", "last_name", "last_event_time"
    ) == to_multiset(
        [
            ("40", "Ek", sold_at),
            ("41", "n.a.", sold_at),
            ("bo@inbox.example", "Ek", sold_at),
        ]
    )
    ids = to_multiset(customers, "customer_key", "customer_id")
    assert (
        to_multiset(
            first_state.table(CURRENT_CUSTOMERS).read(), "customer_key", "customer_id"
        )
        < ids
    )
    assert len({customer_id for _, customer_id in ids}) == 3


def test_late_line_restores_superseded_product_version(play):
    first_state, _, warehouse = play(
        OFFLINE,
        lambda lines, target: start_product_versions(
            union_feeds({OFFLINE: lines}), target
        ),
        [
            {"product_name": "a"},
            {"product_name": "b"},
            {"product_src_id": "2", "product_name": "c"},
        ],
        [
            {"product_name": "A", "sale_date": "2024-01-01"},
            {"product_name": "b", "sale_date": "2024-06-01"},
        ],
    )
    assert to_multiset(
        read_listing_versions(first_state), "product_name"
    ) == to_multiset([("B",), ("C",)])
    assert to_multiset(
        read_listing_versions(warehouse),
        "product_name",
        "start_dt",
        "end_dt",
        "is_active",
    ) == to_multiset(
        [
            ("A", date(2024, 1, 1), date(2024, 3, 4), "N"),
            ("B", date(2024, 3, 5), OPEN_END_DATE, "Y"),
            ("C", date(2024, 3, 5), OPEN_END_DATE, "Y"),
        ]
    )


def test_fact_stream_deduplicates_redelivered_sales(spark, warehouse, tmp_path):
    window = initial_load_window(DAYS[0])
    input_dir = str(tmp_path / "sales")
    versions = [
        (1, 10, "2022-01-01", OPEN_END_DATE),
        (1, 11, "2024-03-01", OPEN_END_DATE),
    ]
    lookups = FactLookups.of_tables(
        table(
            spark,
            "product_id bigint; product_surr_id bigint; start_dt date; end_dt date",
            versions,
        ),
        table(spark, "customer_id bigint", []),
        table(spark, "promo_id bigint; promo_discount int", [(1, 100)]),
        window,
    )

    def run_stream(target):
        sales = spark.readStream.schema(spark.read.parquet(input_dir).schema).parquet(
            input_dir
        )
        start_sales_fact(sales, target, lookups, window, DAYS[0]).awaitTermination()

    for days in (
        ["2024-03-05", "2024-03-05", "2042-01-01"],
        ["2024-03-05", "2022-02-02", "2021-12-31"],
    ):
        sales = [
            dict.fromkeys(SALE_COLUMNS, 1) | {"event_dt": day, "sales_time": "00:00:09"}
            for day in days
        ]
        create_literal_df(spark, sales, SALE_COLUMNS).write.parquet(
            input_dir, mode="append"
        )
        run_stream(warehouse)
    crashed = copy_with_uncommitted_batch(warehouse)
    run_stream(crashed)
    assert to_multiset(
        FACT.read(crashed),
        "year_month",
        "time_day_id",
        "product_surr_id",
        "customer_id",
        "discount_amount",
    ) == to_multiset(
        [
            ("2024_03", 20240305, 11, -1, None),
            ("2022_02", 20220202, 10, -1, None),
            ("2021_12", 19000101, -1, -1, None),
        ]
    )


def test_streaming_load_ingests_late_lines_and_drops_duplicates(spark, tmp_path):
    future_line = {"sale_date": "2024-06-30"}
    late_line = {"sale_date": "2014-02-02"}
    # The online feed's product has no name, and therefore no dimension member, until the second delivery.
    unnamed_line = {"product_name": None}
    named_line = {"sale_date": "2024-03-01"}
    deliveries = (
        {OFFLINE: [{}, future_line], ONLINE: [unnamed_line]},
        {OFFLINE: [{}, late_line], ONLINE: [unnamed_line, named_line]},
    )
    fact_day_ids, layer_counts = [], []
    for day, delivery in zip(DAYS, deliveries):
        feeds = {
            feed: stream_files(
                spark, write_feed_csv(tmp_path, feed, day, delivery[feed])
            )
            for feed in FEEDS
        }
        warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
        start_warehouse_load(feeds, warehouse, day).awaitTermination()
        fact_day_ids.append(to_multiset(FACT.read(warehouse), "time_day_id"))
        layer_counts.append(
            to_multiset(
                monthly_layer_counts(warehouse).filter("channel = 'offline'"), *LAYERS
            )
        )
    assert layer_counts[0] == to_multiset([("2024_03", 1, 1, 1), ("2024_06", 1, 1, 0)])
    assert layer_counts[1] == to_multiset(
        [("2024_03", 2, 1, 1), ("2024_06", 1, 1, 1), ("2014_02", 1, 1, 1)]
    )
    assert fact_day_ids == [
        {(20240305,): 2},
        {(20240305,): 2, (20240630,): 1, (19000101,): 1, (20240301,): 1},
    ]
    assert to_multiset(
        FACT.read(warehouse).filter("product_surr_id = -1"), "time_day_id"
    ) == {(20240305,): 1}

    crashed = copy_with_uncommitted_batch(warehouse)
    start_warehouse_load(feeds, crashed, day).awaitTermination()
    assert to_multiset(FACT.read(crashed), "time_day_id") == fact_day_ids[-1]
    assert SALES.read(crashed).count() == 5
    assert to_multiset(
        crashed.log().filter("run_no = 3"), "rows_inserted", "error_flag"
    ) == {(0, "N"): 40}


def test_staging_splits_multiline_csv_across_tasks(spark, tmp_path, warehouse):
    # The product names deliberately embed quotes and newlines so that their lines resemble separate CSV records.
    lines = [
        {"receipt": str(number), "product_name": f'"é",{number}\n,"\r\n' * (number % 4)}
        for number in range(400)
    ]
    input_dir = write_feed_csv(tmp_path, OFFLINE, DAYS[0], lines)
    start_staging(
        stream_files(spark, input_dir), OFFLINE, warehouse, piece_bytes=20_000
    ).awaitTermination()
    staged = warehouse.table(staged_table(OFFLINE)).read()
    expected = [
        tuple(cells(OFFLINE, line)[name] for name in OFFLINE.cells) for line in lines
    ]
    assert (
        to_multiset(staged, *OFFLINE.cells) == to_multiset(expected)
        and len(staged.inputFiles()) >= 4
    )


def test_empty_files_do_not_block_stream(spark, tmp_path, warehouse):
    input_dir = write_feed_csv(tmp_path, OFFLINE, DAYS[0], [])
    (Path(input_dir) / f"delivered_on={DAYS[0]}" / "empty.csv").touch()
    write_feed_csv(tmp_path, OFFLINE, DAYS[1], [{}])
    start_staging(
        stream_files(spark, input_dir, files_per_batch=1), OFFLINE, warehouse
    ).awaitTermination()
    assert to_multiset(
        warehouse.table(staged_table(OFFLINE)).read(), "delivered_on"
    ) == {(DAYS[1],): 1}
