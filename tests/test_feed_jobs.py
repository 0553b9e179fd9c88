"""Test jobs on small feed and catalogue inputs against hand-computed results. All input is synthetic."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.feed_lines import write_parquet_tables
from tests.support import to_multiset, table
from tillhouse.queries import entities, maps, operations, reports, synthetic

LATER_DELIVERY = {"delivered_on": "2024-08-01", "sale_date": "2024-07-20"}
WEEKLY_DELIVERY_DATES = [date(2024, 4, day) for day in (1, 8, 15)]
SENTINEL_TIMESTAMP = datetime(1900, 1, 1)


def with_delivery_week(week_index, *lines):
    return [
        line | {"delivered_on": str(WEEKLY_DELIVERY_DATES[week_index])}
        for line in lines
    ]


def march_timestamp(day):
    return datetime(2024, 3, day, 10)


def make_product_line(src_id, name, **overrides):
    return {"product_src_id": src_id, "product_name": name, **overrides}


def make_brand_line(src_id, name, **overrides):
    return {"brand_src_id": src_id, "brand_name": name, **overrides}


def test_monthly_sales_by_brand(spark, tmp_path):
    offline = [
        {},
        {},
        {"sale_date": None},
        make_brand_line(
            "1", "norva labs", sale_date="2024-04-02", quantity="two", unit_cost=None
        ),
        make_brand_line(None, "Norva Labs", quantity="-1", amount="-4.00"),
        make_brand_line(None, None, amount="free"),
        make_brand_line(None, ""),
    ]
    assert to_multiset(
        reports.monthly_sales_by_brand(
            spark, write_parquet_tables(tmp_path, offline, [make_brand_line("9", None)])
        )
    ) == to_multiset(
        [
            ("2024_03", "offline", "Norva Labs", 2, 1, 4, 1),
            ("2024_04", "offline", "Norva Labs", 1, 1, 8, None),
            ("2024_03", "offline", "n.a.", 1, 2, None, None),
            ("2024_03", "offline", "", 1, 2, 8, 2),
            ("2024_03", "online", "n.a.", 1, 2, 8, 2),
        ]
    )


def test_top_products_across_channels(spark, tmp_path):
    renamed = make_product_line("1", "b", sale_date="2024-04-02")
    excluded = [make_product_line(None, "d"), make_product_line("3", "e", amount="")]
    offline = [
        make_product_line("1", "a"),
        make_product_line("1", "a"),
        make_product_line("2", "c", amount="16"),
        renamed,
        *excluded,
    ]
    assert to_multiset(
        reports.top_products_across_channels(
            spark,
            write_parquet_tables(tmp_path, offline, [make_product_line("7", "A")]),
        )
    ) == to_multiset(
        [
            ("2024_03", 1, 1, "A", "B", 8, 8, 16),
            ("2024_03", 2, 2, "C", "C", 16, 0, 16),
            ("2024_04", 1, 1, "B", "B", 8, 0, 8),
        ]
    )


@pytest.fixture
def deliveries(tmp_path):
    march_20_sale = {"sale_date": "2024-03-20"}
    offline = with_delivery_week(0, {}, {"sale_date": ""}) + with_delivery_week(
        1, {}, march_20_sale, march_20_sale
    )
    online = with_delivery_week(
        2,
        {"sale_date": "2024-03-10"},
        march_20_sale | {"amount": "x"},
        {"sale_date": "2024-03-21"},
    )
    return write_parquet_tables(tmp_path, offline, online)


def test_feed_mark_history(spark, deliveries):
    assert to_multiset(operations.feed_mark_history(spark, deliveries)) == to_multiset(
        [
            (
                "offline",
                WEEKLY_DELIVERY_DATES[0],
                SENTINEL_TIMESTAMP,
                march_timestamp(5),
                1,
                0,
                1,
            ),
            (
                "offline",
                WEEKLY_DELIVERY_DATES[1],
                march_timestamp(5),
                march_timestamp(20),
                2,
                1,
                0,
            ),
            (
                "online",
                WEEKLY_DELIVERY_DATES[2],
                SENTINEL_TIMESTAMP,
                march_timestamp(21),
                3,
                0,
                0,
            ),
        ]
    )


def test_shared_mark_losses(spark, deliveries):
    expected = [
        ("offline", WEEKLY_DELIVERY_DATES[0], SENTINEL_TIMESTAMP, 0, 0),
        ("offline", WEEKLY_DELIVERY_DATES[1], march_timestamp(5), 0, 0),
    ]
    expected.append(("online", WEEKLY_DELIVERY_DATES[2], march_timestamp(20), 2, 8))
    assert to_multiset(operations.shared_mark_losses(spark, deliveries)) == to_multiset(
        expected
    )


def test_count_repeated_lines(spark, deliveries):
    assert to_multiset(
        operations.count_repeated_lines(spark, deliveries)
    ) == to_multiset(
        [
            ("offline", WEEKLY_DELIVERY_DATES[0], 2, 2, 0, 0),
            ("offline", WEEKLY_DELIVERY_DATES[1], 3, 1, 1, 1),
            ("online", WEEKLY_DELIVERY_DATES[2], 3, 3, 0, 0),
        ]
    )


def test_audit_customer_merges(spark, tmp_path):
    other_customer = {"customer_src_id": "41"}
    missing_keys = {"customer_src_id": None, "customer_email": None}
    online = [
        *with_delivery_week(0, {}, {}, other_customer),
        *with_delivery_week(
            1,
            {},
            {"customer_phone": "999"},
            other_customer | {"customer_gender": None},
            missing_keys,
        ),
        *with_delivery_week(2, {}, {"customer_src_id": None}),
    ]
    assert to_multiset(
        operations.audit_customer_merges(
            spark, write_parquet_tables(tmp_path, online=online)
        )
    ) == to_multiset(
        [
            (WEEKLY_DELIVERY_DATES[0], 2, 0, 0, 2),
            (WEEKLY_DELIVERY_DATES[1], 0, 1, 1, 2),
            (WEEKLY_DELIVERY_DATES[2], 1, 1, 0, 3),
        ]
    )


def test_link_customer_keys(spark, tmp_path):
    linked = [("9", "A@x"), ("9", "b@x"), ("10", "B@X"), (None, "a@x"), (None, "a@x")]
    unlinked = [("5", ""), ("6", ""), ("7", None), ("8", " a@x")]
    online = [
        {"customer_src_id": src_id, "customer_email": email}
        for src_id, email in linked + unlinked
    ]
    expected = [(key, "10", 3, 5) for key in ("9", "10", "a@x")] + [
        (key, key, 1, 1) for key, _ in unlinked
    ]
    assert to_multiset(
        entities.link_customer_keys(
            spark, write_parquet_tables(tmp_path, online=online)
        )
    ) == to_multiset(expected)


def test_map_addresses_incremental(spark, tmp_path):
    changed_street = LATER_DELIVERY | {"street": "oak str."}
    null_street = {"address_src_id": "6", "street": None}
    offline = [
        {},
        changed_street,
        null_street,
        null_street | LATER_DELIVERY | {"street": "ash"},
    ]
    merged_df = maps.map_addresses_incremental(
        spark,
        write_parquet_tables(
            tmp_path,
            offline,
            [LATER_DELIVERY, changed_street | {"address_src_id": "7"}],
        ),
    )
    assert to_multiset(merged_df) == to_multiset(
        [
            ("offline", "5", 1, "OAK STREET", "San Diego", "92101", "U"),
            ("offline", "6", 2, None, "San Diego", "92101", "N"),
            ("online", "5", 1, "ELM STREET", "San Diego", "92101", "I"),
            ("online", "7", 3, "OAK STREET", "San Diego", "92101", "I"),
        ]
    )


def test_map_products_incremental(spark, tmp_path):
    late_arriving = make_product_line("1", "b", **LATER_DELIVERY) | {
        "sale_date": "2024-01-01"
    }
    offline = [
        make_product_line("1", "b"),
        make_product_line("2", "c"),
        make_product_line("2", "b", **LATER_DELIVERY),
        late_arriving,
    ]
    online = [
        make_product_line("8", "c", **LATER_DELIVERY),
        make_product_line("9", "", **LATER_DELIVERY),
    ]
    assert to_multiset(
        maps.map_products_incremental(
            spark, write_parquet_tables(tmp_path, offline, online)
        )
    ) == to_multiset(
        [
            ("offline", "1", "B", date(2024, 3, 5), 1, 1),
            ("offline", "2", "C", date(2024, 3, 5), 2, 1),
            ("offline", "2", "B", date(2024, 7, 20), 2, 2),
            ("online", "8", "C", date(2024, 7, 20), 1, 2),
            ("online", "9", "", date(2024, 7, 20), 3, 2),
        ]
    )


def test_load_suppliers(spark, tmp_path):
    unknown_supplier = {"supplier_src_id": None, "supplier_name": None}
    offline = [
        {"supplier_phone": "(555) 9"},
        unknown_supplier,
        unknown_supplier | {"supplier_phone": "tel. 77"},
    ]
    duplicate = {
        "supplier_name": "Delta Supply",
        "supplier_phone": "555-10000",
        "supplier_email": "a@x",
    }
    suppliers_df = entities.load_suppliers(
        spark,
        write_parquet_tables(
            tmp_path, offline, [duplicate, unknown_supplier | {"supplier_src_id": "2"}]
        ),
    )
    assert to_multiset(suppliers_df.drop("member_id")) == to_multiset(
        [
            ("map", "1", "DELTA SUPPLY", "5559", "a@x"),
            ("map", "2", "n.a.", "", ""),
            ("offline", "tel. 77", "n.a.", "77", ""),
            ("manual", "n.a.", "n.a.", "n.a.", "n.a."),
        ]
    )


def test_load_promotions(spark, tmp_path):
    null_promo_fields = dict.fromkeys(
        ["promo_src_id", "discount", "promo_category_src_id", "promo_channel_src_id"]
    )
    offline = [{}, {"discount": "30"}, null_promo_fields | {"promo_name": '"Flash"'}]
    duplicate = {
        "promo_name": "“Spring Days”",
        "sale_date": "2024-03-06",
        "discount": "ten",
        "promo_category_src_id": None,
    }
    promotions_df = entities.load_promotions(
        spark,
        write_parquet_tables(
            tmp_path, offline, [duplicate | {"promo_channel_name": None}]
        ),
    )
    assert to_multiset(promotions_df.drop("member_id")) == to_multiset(
        [
            ("map", "1", "SPRING DAYS", 30, "Seasonal", "NO DISCOUNT"),
            ("offline", '"Flash"', "Flash", -1, "n.a.", "n.a."),
            ("manual", "n.a.", "n.a.", -1, "n.a.", "n.a."),
        ]
    )


def test_upsert_stores(spark, tmp_path):
    reopened = LATER_DELIVERY | {"store_opening_date": "2020-02-02"}
    other_store = {"store_src_id": "4"}
    new_store = LATER_DELIVERY | {
        "store_src_id": None,
        "store_name": "o'neil",
        "store_phone": None,
        "store_opening_date": "soon",
    }
    offline = [
        {},
        other_store,
        reopened | {"store_name": "", "floor_space": "big"},
        reopened | other_store,
        new_store,
    ]
    first_run_date = date(2024, 6, 1)
    second_run_date = date(2024, 9, 1)
    opening_date = date(2010, 1, 1)
    stores_df = entities.upsert_stores(
        spark, write_parquet_tables(tmp_path, offline), first_run_date, second_run_date
    )
    assert to_multiset(
        stores_df.drop("store_id", "address_src_id", "build_num", "email")
    ) == to_multiset(
        [
            ("3", "", "5550000002", opening_date, 0, first_run_date, second_run_date),
            (
                "4",
                "Corner Chemist",
                "5550000002",
                opening_date,
                80.5,
                first_run_date,
                first_run_date,
            ),
            (
                "o'neil",
                "O'Neil",
                "n.a.",
                SENTINEL_TIMESTAMP.date(),
                80.5,
                second_run_date,
                second_run_date,
            ),
        ]
    )


def test_load_entities_incremental(spark, tmp_path):
    followup = [
        make_brand_line("1", "aa", **LATER_DELIVERY),
        make_brand_line("3", None, **LATER_DELIVERY),
        make_brand_line("4", "cc", supplier_phone="5", **LATER_DELIVERY),
    ]
    data_dir = write_parquet_tables(
        tmp_path,
        [make_brand_line("1", "bb"), make_brand_line("2", None)],
        [make_brand_line("1", "BB")],
        followup,
    )
    members = entities.load_entities_incremental(spark, data_dir).collect()
    assert to_multiset(
        [row[3:5] + row[-2:] for row in members if row.origin == "manual"]
    ) == {(-1, "n.a.", 0, "N"): 6}
    assert to_multiset(
        [
            (row.entity, row.src_id, *row[4:])
            for row in members
            if row.origin != "manual"
        ]
    ) == to_multiset(
        [
            ("brands", "1", "Bb", None, None, None, 2, "N"),
            ("brands", "2", "n.a.", None, None, None, 2, "N"),
            ("brands", "3", "Cc", None, None, None, 1, "I"),
            ("suppliers", "1", "DELTA SUPPLY", "5", "", None, 2, "U"),
            ("promotions", "1", "SPRING DAYS", None, None, 20, 2, "N"),
            ("product_categories", "1", "Pain Relief", None, None, None, 2, "N"),
            ("promo_categories", "1", "Seasonal", None, None, None, 2, "N"),
            ("promo_channels", "1", "RADIO", None, None, None, 2, "N"),
        ]
    )


def test_parse_catalog_lists_and_expand_hierarchy(spark, tmp_path):
    catalog_lists = [
        (1, "categories", None, None, '1. "Pain"\n\n3) Kel K7'),
        (2, "subcategories", 1, 1, "1. Gel\n2. Gel"),
        (3, "products", 2, 2, "1. Alpha\n2. Beta.\n3."),
        (4, "price", 3, 1, "about $19.855"),
        (5, "price", 3, 1, "$1"),
        (6, "price", 3, 2, "$5 to $7"),
        (7, "products", 2, 9, "1. Orphan"),
        (8, "subcategories", 1, 3, None),
    ]
    schema = "list_id bigint; list_kind string; parent_list_id bigint; parent_line_no int; body string"
    table(spark, schema, catalog_lists).write.parquet(
        f"{tmp_path}/catalog_lists.parquet"
    )
    entries = [
        (1, 1, "Pain"),
        (1, 3, ") Kel K"),
        (2, 1, "Gel"),
        (2, 2, "Gel"),
        (3, 1, "Alpha"),
        (3, 2, "Beta"),
    ]
    parsed_df = synthetic.parse_catalog_lists(spark, str(tmp_path))
    assert to_multiset(parsed_df, "list_id", "line_no", "entry") == to_multiset(
        [*entries, (7, 1, "Orphan")]
    )
    assert to_multiset(
        synthetic.expand_catalog_hierarchy(spark, str(tmp_path))
    ) == to_multiset(
        [
            (1, 1, "Pain", "Gel", "Alpha", Decimal("19.86")),
            (2, 1, "Pain", "Gel", "Beta", None),
        ]
    )
