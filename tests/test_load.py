"""End-to-end tests of the warehouse load across several runs on a small dataset."""

import shutil
from datetime import date
from decimal import Decimal
from types import SimpleNamespace

import pytest

from tests.feed_lines import write_feed_csv, make_unified_lines
from tests.support import to_multiset
from tillhouse import StepFailed, Warehouse, load_warehouse
from tillhouse.cli import main
from tillhouse.conventions import OPEN_END_DATE
from tillhouse.plans import dimensions, entities, maps
from tillhouse.plans.audit import audit_warehouse, check_warehouse, summarise_load_log
from tillhouse.plans.checks import register_checks
from tillhouse.plans.fact import FACT
from tillhouse.plans.reports import denormalised_facts, store_months
from tillhouse.plans.run import Changes, DirectLineSource, LoadRun
from tillhouse.plans.sales import SALES
from tillhouse.plans.staging import StagedLines, FeedStager, staged_table, undated_table
from tillhouse.sources import feeds
from tillhouse.sources.feeds import OFFLINE, ONLINE

APRIL, JUNE = date(2024, 4, 1), date(2024, 6, 1)
RENAMED_PRODUCT = {"product_name": "kelmir plus 40mg tablet 10 pcs", "discount": "50"}
MERGE_TARGETS = (*maps.ALL, *entities.ALL, *dimensions.ALL)


def make_failing_validator(target):
    def validate(table_name, df):
        if table_name == target.name and not df.isEmpty():
            raise ValueError("refused by the test")

    return validate


def files(directory):
    return {path for path in directory.rglob("*") if "load_log" not in path.parts}


@pytest.fixture(scope="module")
def story(spark, tmp_path_factory):
    """Run four loads: one that fails in the sales step, its restart, an incremental load, and a rerun of that load."""
    root = tmp_path_factory.mktemp("story")
    path = str(root / "warehouse")
    feed_paths = (
        write_feed_csv(
            root,
            OFFLINE,
            APRIL,
            [
                {},
                {"receipt": "copy"},
                {"sale_date": "2023-01-10"},
                {"sale_date": "pending"},
            ],
        ),
        write_feed_csv(
            root,
            ONLINE,
            APRIL,
            [
                {
                    "sale_date": "2024-02-01",
                    "product_src_id": "77",
                    "brand_name": "NORVA",
                }
            ],
        ),
    )
    with pytest.raises(StepFailed, match="core_sales"):
        load_warehouse(
            Warehouse(spark, path, make_failing_validator(SALES)), *feed_paths, APRIL
        )
    files_after_failure = files(root / "warehouse")
    restart_run = load_warehouse(Warehouse(spark, path), *feed_paths, APRIL)

    late_arriving = {"sale_date": "2024-03-04"}
    at_watermark = {"amount": "1.00"}
    changed = {
        "sale_date": "2024-05-02",
        "job_title": "Manager",
        "employee_name": "ada other",
        **RENAMED_PRODUCT,
    }
    write_feed_csv(root, OFFLINE, JUNE, [late_arriving, at_watermark, changed])
    write_feed_csv(
        root,
        ONLINE,
        JUNE,
        [
            {
                "sale_date": "2024-02-20",
                "product_src_id": "77",
                "customer_phone": "555-111-2222",
            }
        ],
    )
    incremental_run = load_warehouse(Warehouse(spark, path), *feed_paths, JUNE)
    files_before_rerun = files(root / "warehouse")
    rerun = load_warehouse(Warehouse(spark, path), *feed_paths, JUNE)
    return SimpleNamespace(
        path=path,
        feeds=feed_paths,
        after_failure=files_after_failure,
        restart=restart_run,
        second=incremental_run,
        repeat=rerun,
        files_changed_by_repeat=files_before_rerun ^ files(root / "warehouse"),
        warehouse=rerun.warehouse,
    )


def test_failed_step_is_rolled_back_logged_and_aborts_run(story):
    assert not [
        path
        for path in story.after_failure
        if path.parent.name in (SALES.name, dimensions.PRODUCTS.name)
    ]
    log_df = story.warehouse.log().filter("run_no = 1")
    assert log_df.count() == 2 + 12 + 16 + 1
    failed_steps = to_multiset(
        log_df.filter("error_flag = 'Y'"),
        "procedure_name",
        "error_code",
        "error_msg",
        "rows_inserted",
    )
    assert failed_steps == to_multiset(
        [("load_core_sales", "ValueError", "refused by the test", 0)]
    )


def test_restart_loads_only_pending_targets(story):
    changed_tables = {
        name for name, changes in story.restart.changes.items() if changes != Changes()
    }
    assert changed_tables == {target.name for target in (SALES, *dimensions.ALL, FACT)}
    assert story.restart.changes[FACT.name] == Changes(inserted=3)


def test_staging_uses_per_feed_watermarks(story):
    staged_counts = {
        feed: to_multiset(story.warehouse.table(staged_table(feed)).read(), "run_no")
        for feed in (OFFLINE, ONLINE)
    }
    assert staged_counts == {OFFLINE: {(1,): 3, (3,): 1}, ONLINE: {(1,): 1, (3,): 1}}
    assert to_multiset(
        story.warehouse.table(undated_table(OFFLINE)).read(), "sale_day", "copies"
    ) == to_multiset([("pending", 1)])
    watermarks = SALES.table(story.warehouse).marks
    assert (watermarks["offline"], watermarks["online"]) == (
        "2024-05-02 10:00:00",
        "2024-02-20 10:00:00",
    )


def test_product_rename_creates_scd2_version_with_same_id(story):
    versions_df = dimensions.PRODUCTS.read(story.warehouse).filter("product_id > 0")
    assert versions_df.select("product_id").distinct().count() == 1
    assert to_multiset(
        versions_df, "product_name", "start_dt", "end_dt", "is_active"
    ) == to_multiset(
        [
            ("KELMIR 40MG TABLET 10 PCS", date(2023, 1, 10), date(2024, 5, 1), "N"),
            ("KELMIR PLUS 40MG TABLET 10 PCS", date(2024, 5, 2), OPEN_END_DATE, "Y"),
        ]
    )


def test_upsert_overwrites_only_tracked_attributes_and_preserves_ids(story):
    employees_df = dimensions.EMPLOYEES.read(story.warehouse).filter("employee_id > 0")
    assert to_multiset(
        employees_df, "employee_last_name", "job_title", "ta_insert_dt", "ta_update_dt"
    ) == to_multiset([("Lind", "manager", APRIL, JUNE)])
    customers_df = dimensions.CUSTOMERS.read(story.warehouse).filter("customer_id > 0")
    assert to_multiset(
        customers_df, "customer_phone_num", "address_descr", "city_name", "state_name"
    ) == to_multiset([("5551112222", "ELM STREET", "San Diego", "California")])
    assert to_multiset(
        dimensions.CUSTOMERS.read(story.restart.warehouse), "customer_id"
    ) == to_multiset(dimensions.CUSTOMERS.read(story.warehouse), "customer_id")


def test_discount_change_does_not_duplicate_existing_sales(story):
    assert story.second.changes[entities.PROMOTIONS.name] == Changes(updated=1)
    facts = to_multiset(
        denormalised_facts(story.warehouse),
        "time_day_id",
        "channel",
        "customer_key",
        "brand_name",
        "discount_amount",
    )
    assert facts == to_multiset(
        [
            (20230110, "offline", "n.a.", "Norva", Decimal("2.00")),
            (20240305, "offline", "n.a.", "Norva", Decimal("2.00")),
            (20240201, "online", "40", "Norva", Decimal("2.00")),
            (20240220, "online", "40", "Norva", Decimal("8.00")),
            (20240502, "offline", "n.a.", "Norva", Decimal("8.00")),
        ]
    )


def test_rerun_changes_only_load_log(story):
    assert not story.files_changed_by_repeat
    assert list(story.repeat.changes.values()) == [Changes()] * 40


def test_merging_all_staged_lines_is_idempotent(spark, story):
    lines_df = StagedLines(story.warehouse).all()
    run = LoadRun(Warehouse(spark, story.path), JUNE, DirectLineSource(lines_df)).load(
        *MERGE_TARGETS, SALES
    )
    assert set(run.changes.values()) == {Changes()}


def test_audit_passes_on_valid_warehouse(story, tmp_path):
    results = audit_warehouse(story.warehouse, str(tmp_path / "findings")).collect()
    assert len(results) == 23
    assert {(kind, subject): result for kind, subject, result in results if result} == {
        ("rows", "staged"): 6,
        ("rows", "sales"): 5,
        ("rows", "fact"): 5,
    }


def test_registered_checks_pass_on_valid_warehouse(story):
    register_checks(
        story.warehouse,
        {"brand_spellings": "SELECT count(DISTINCT src_name) FROM brand_map"},
    )
    results = dict(check_warehouse(story.warehouse).collect())
    assert len(results) == 9
    counts = {name: result for name, result in results.items() if result}
    # The second online delivery uses the offline feed's brand spelling, and the key map keeps only the latest name.
    assert counts == {
        "feed_rows": 6,
        "core_rows": 5,
        "fact_rows": 5,
        "brand_spellings": 1,
    }


def test_store_months(story):
    store_attributes = ("Corner Chemist", "San Diego", "California", Decimal("80.50"))
    expected = [
        ("3", month, *store_attributes, 1, 1, 8, 2, 8, Decimal("0.10"), 1)
        for month in ("2023_01", "2024_03", "2024_05")
    ]
    assert to_multiset(store_months(story.warehouse)) == to_multiset(expected)


def test_status_command_lists_every_step(story, capsys):
    assert main(["status", "--warehouse", story.path]) == 0
    assert capsys.readouterr().out.count("load_") == 40


def test_load_after_compaction_is_noop(spark, story, tmp_path, capsys):
    copy_path = shutil.copytree(story.path, str(tmp_path / "copy"))
    assert main(["compact", "--warehouse", copy_path]) == 0
    assert "fact_sales: rewritten 2024_02\n" in capsys.readouterr().out
    compacted_files = files(tmp_path / "copy")
    warehouse = load_warehouse(
        Warehouse(spark, copy_path), *story.feeds, JUNE
    ).warehouse
    assert files(tmp_path / "copy") == compacted_files
    for target in (FACT, SALES, dimensions.CUSTOMERS, entities.PRODUCTS):
        assert to_multiset(target.read(warehouse)) == to_multiset(
            target.read(story.warehouse)
        )


def test_keep_going_runs_remaining_steps_after_failure(spark, tmp_path):
    feed_paths = write_feed_csv(tmp_path, OFFLINE, APRIL, []), write_feed_csv(
        tmp_path, ONLINE, APRIL, [{}, {"customer_src_id": "41"}]
    )
    warehouse = Warehouse(
        spark, str(tmp_path / "warehouse"), make_failing_validator(entities.CUSTOMERS)
    )
    assert (
        len(load_warehouse(warehouse, *feed_paths, APRIL, keep_going=True).failures)
        == 1
    )
    assert (
        to_multiset(entities.CUSTOMERS.read(warehouse), "customer_id")
        == to_multiset(FACT.read(warehouse), "customer_id")
        == {(-1,): 1}
    )
    assert to_multiset(
        summarise_load_log(warehouse.log(), "layer_name"),
        "layer_name",
        "step_count",
        "failed_steps",
    ) == to_multiset(
        [
            ("staging", 2, 0),
            ("maps", 12, 0),
            ("entities", 16, 1),
            ("sales", 1, 0),
            ("dimensions", 8, 0),
            ("fact", 1, 0),
        ]
    )


def test_conformed_ids_are_stable_unless_renamed_to_none_discount(spark, warehouse):
    # Expected conformed ids for source ids 1 to 9 after both runs. Categories with a null name are not mapped.
    expected = {
        ("brand", maps.BRANDS): [1, 5, 4, 3, 2, 1, 5, 6, 5],
        ("supplier", maps.SUPPLIERS): [1, 5, 4, 3, 2, 1, 5, 6, 5],
        ("promo", maps.PROMOTIONS): [1, 5, 4, 3, 2, 1, 5, 6, 5],
        ("promo_channel", maps.PROMO_CHANNELS): [1, 3, 5, 4, 2, 1, 3, 6, 3],
        ("category", maps.CATEGORIES): [1, 6, 4, 3, 2, 1, 6, 5],
        ("promo_category", maps.PROMO_CATEGORIES): [1, 4, 4, 4, 4, 1, 4, 5, 4],
    }
    initial_names = {
        "1": "bb",
        "2": None,
        "3": "zero discount",
        "4": "none discount",
        "5": "cc",
    }
    updated_names = {
        "1": "zero discount",
        "2": "dd",
        "5": "none discount",
        "6": "bb",
        "7": "dd",
        "8": "aa",
        "9": None,
    }
    for run_date, names in ((APRIL, initial_names), (JUNE, updated_names)):
        lines = [
            {"sale_date": str(run_date)}
            | {f"{prefix}_src_id": src_id for prefix, _ in expected}
            | {f"{prefix}_name": name for prefix, _ in expected}
            for src_id, name in names.items()
        ]
        LoadRun(
            warehouse, run_date, DirectLineSource(make_unified_lines(spark, lines))
        ).load(*[key_map for _, key_map in expected])
    for (_, key_map), expected_ids in expected.items():
        rows = key_map.read(warehouse).orderBy("src_id").collect()
        assert [row.conformed_id for row in rows] == expected_ids
        assert [row.src_name for row in rows[:8]] == [
            (initial_names | updated_names)[row.src_id] for row in rows[:8]
        ]
    assert to_multiset(
        maps.PROMO_CHANNELS.read(warehouse).filter("src_id = '9'"), "src_name"
    ) == {("n.a.",): 1}


def test_deferred_line_does_not_advance_watermark_and_its_file_is_reread(
    warehouse, tmp_path, monkeypatch
):
    paths_per_read = []
    original_read_csv = feeds.read_csv
    monkeypatch.setattr(
        feeds,
        "read_csv",
        lambda *args, **kwargs: paths_per_read.append(args[1])
        or original_read_csv(*args, **kwargs),
    )
    august = date(2024, 8, 1)
    deliveries = {
        APRIL: [{}, {"sale_date": "2024-05-05"}],
        JUNE: [{"sale_date": "2024-04-20"}],
        august: [],
    }
    for run_date, lines in deliveries.items():
        stager = FeedStager(
            ONLINE,
            write_feed_csv(tmp_path / "in box", ONLINE, run_date, lines),
            last_day=run_date,
        )
        LoadRun(warehouse, run_date).load(stager)
    LoadRun(warehouse, august).load(stager)
    assert list(map(len, paths_per_read)) == [1, 2, 1]
    assert to_multiset(
        stager.read(warehouse), "sale_date", "delivered_on", "run_no"
    ) == to_multiset(
        [("2024-03-05", APRIL, 1), ("2024-05-05", APRIL, 2), ("2024-04-20", JUNE, 2)]
    )
