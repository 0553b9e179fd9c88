"""DuckDB SQL for the jobs in `quality`."""

from collections.abc import Iterable

from tillhouse.queries.lines_sql import (
    LINES,
    digits_only,
    event_time,
    valid_date,
    valid_integer,
    valid_number,
    valid_time,
    valid_us_date,
)
from tillhouse.queries.maps_sql import MAPS, normalise_street, normalise_subcategory
from tillhouse.queries.star_sql import SALES_FACT


def _union_all(selects: Iterable[str]) -> str:
    return "\nUNION ALL\n".join(selects)


# The start of a WITH clause: one row per cell of both feeds.
_UNPIVOTED_FEEDS = """
WITH feed_cells AS (
    SELECT 'offline' AS feed, column_name, cell
    FROM offline_feed UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (delivered_on))))
    UNION ALL
    SELECT 'online', column_name, cell
    FROM online_feed UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (delivered_on))))
)
"""

NULL_COUNTS = f"""{_UNPIVOTED_FEEDS}
SELECT feed, column_name, count(*) - count(cell) AS null_count, count(*) AS line_count FROM feed_cells GROUP BY ALL
"""

DISTINCT_COUNTS = f"""{_UNPIVOTED_FEEDS}
SELECT feed, column_name, count(cell) AS non_null_count, count(DISTINCT cell) AS exact_distinct
FROM feed_cells GROUP BY ALL
"""

_TYPED_COLUMNS = {
    "offline": {
        "sale_day": ("date", valid_date),
        "empl_date_of_birth": ("date", valid_us_date),
        "registration_date": ("date", valid_date),
        "sale_time": ("time", valid_time),
        **dict.fromkeys(["discount", "quantity"], ("integer", valid_integer)),
        **dict.fromkeys(
            ["floor_space", "unit_cost", "unit_price", "final_sales_amount"],
            ("number", valid_number),
        ),
    },
    "online": {
        **dict.fromkeys(
            ["sale_date", "cust_birthdate", "user_registration"], ("date", valid_date)
        ),
        "sale_time": ("time", valid_time),
        **dict.fromkeys(["promo_discount", "quantity"], ("integer", valid_integer)),
        **dict.fromkeys(
            ["item_cost", "price", "sales_amount"], ("number", valid_number)
        ),
    },
}

TYPE_COUNTS = _union_all(
    f"""SELECT '{feed}' AS feed, '{cell}' AS column_name, '{kind}' AS expected_type,
        count({read(cell)}) AS valid_count, count({cell}) - valid_count AS invalid_count,
        count(*) - count({cell}) AS null_count, min({cell}) FILTER ({read(cell)} IS NULL) AS least_invalid
    FROM {feed}_feed"""
    for feed, cells in _TYPED_COLUMNS.items()
    for cell, (kind, read) in cells.items()
)

INVALID_PHONES = f"""{_UNPIVOTED_FEEDS}
SELECT feed, column_name, cell AS phone, length({digits_only('cell')})::INTEGER AS digit_count, count(*) AS line_count
FROM feed_cells WHERE column_name LIKE '%phone' AND digit_count != 10 GROUP BY ALL
"""

OVERLONG_TEXTS = LINES + _union_all(
    f"""SELECT feed, '{field}' AS field, {cell} AS cell_text, {limit} AS max_length,
        length({cell})::INTEGER AS text_length, count(*) AS line_count
    FROM lines WHERE length({cell}) > {limit} GROUP BY feed, {cell}"""
    for field, cell, limit in (
        ("product", "product_name", 70),
        ("brand", "brand_name", 70),
        ("supplier", "supplier_name", 70),
        ("category", "category_name", 50),
        ("subcategory", "subcategory", 50),
        ("promotion", "promotion_name", 100),
        ("street", "street", 50),
        ("city", "city", 30),
    )
)

INCONSISTENT_KEYS = """
SELECT entity, src_id, attribute, count(DISTINCT cell) AS value_count
FROM (
    SELECT 'customer' AS entity, cust_id AS src_id, attribute, cell
    FROM online_feed UNPIVOT (cell FOR attribute IN (
        cust_full_name, cust_phone, cust_email, cust_gender, cust_birthdate, user_registration, cust_address_id,
        cust_city, cust_state, cust_postal_code, cust_street_num, cust_street_name
    ))
    UNION ALL
    SELECT 'employee', empl_id, attribute,
        if(attribute IN ('empl_full_name', 'empl_gender', 'empl_email'), upper(cell), cell)
    FROM offline_feed UNPIVOT (cell FOR attribute IN (
        empl_full_name, empl_gender, empl_email, empl_date_of_birth, empl_phone, empl_role
    ))
    UNION ALL
    SELECT 'address', address_id, attribute, upper(cell)
    FROM offline_feed UNPIVOT (cell FOR attribute IN (city, state, postal_code, street_num, street))
)
WHERE src_id IS NOT NULL GROUP BY ALL HAVING value_count > 1
"""

ADDRESS_HIERARCHY_VIOLATIONS = f"""{LINES}
, written AS (SELECT DISTINCT address_id, street, city, state, postal_code FROM lines WHERE feed = 'online')
SELECT * FROM (
    SELECT 'street_in_many_cities' AS rule, street AS subject, count(DISTINCT city) AS value_count
    FROM written GROUP BY street
    UNION ALL SELECT 'city_in_many_states', city, count(DISTINCT state) FROM written GROUP BY city
    UNION ALL SELECT 'address_with_many_ids', street, count(address_id)
    FROM written GROUP BY street, city, state, postal_code
    UNION ALL SELECT 'id_with_many_addresses', address_id, count(*) FROM written GROUP BY address_id
) WHERE value_count > 1
"""

PRODUCT_HIERARCHY_VIOLATIONS = LINES + _union_all(
    f"""SELECT '{rule}' AS rule, upper({subject}) AS subject, count(DISTINCT upper({counted})) AS value_count
    FROM lines WHERE {subject} IS NOT NULL GROUP BY subject HAVING value_count > {limit}"""
    for rule, subject, counted, limit in (
        ("subcategory_in_many_categories", "subcategory", "category_name", 1),
        ("name_with_many_ids", "product_name", "product_id", 2),
        ("id_with_many_names", "product_id", "product_name", 2),
        ("id_in_many_subcategories", "product_id", "subcategory", 2),
    )
)

PROFILE_SUMMARY = _union_all(
    f"SELECT '{screen}' AS screen, coalesce(sum({weight}), 0)::BIGINT AS findings, findings = 0 AS passed FROM ({rows})"
    for screen, weight, rows in (
        ("screen_nulls", "null_count", NULL_COUNTS),
        ("screen_types", "invalid_count", TYPE_COUNTS),
        ("screen_phone_lengths", "line_count", INVALID_PHONES),
        ("screen_key_consistency", "1", INCONSISTENT_KEYS),
        ("screen_address_hierarchy", "1", ADDRESS_HIERARCHY_VIOLATIONS),
        ("screen_product_hierarchy", "1", PRODUCT_HIERARCHY_VIOLATIONS),
    )
)

ADDRESS_SPELLINGS = f"""{LINES}
SELECT row_number() OVER (
    ORDER BY {valid_integer('address_id')}, address_id, city, state, postal_code, street_num, street
) AS row_no, *
FROM (SELECT DISTINCT address_id, city, state, postal_code, street_num, street FROM lines)
"""


def _line_validation_query(
    feed: str, receipt: str, day: str, discount: str, cost: str, price: str, amount: str
) -> str:
    excused = {day: "false", "sale_time": "coalesce(sale_time, 'time') = 'time'"}
    faults = ", ".join(
        f"if({read(cell)} IS NOT NULL OR {excused.get(cell, f'{cell} IS NULL')}, NULL, '{cell}')"
        for cell, (_, read) in sorted(_TYPED_COLUMNS[feed].items())
    )
    return f"""
SELECT '{feed}' AS feed, {receipt} AS receipt, bad_columns = '' AS accepted, bad_columns,
    {event_time(day)} AS event_time, {valid_integer('quantity')} AS quantity, {valid_integer(discount)} AS discount,
    {valid_number(cost)} AS unit_cost, {valid_number(price)} AS unit_price, {valid_number(amount)} AS amount
FROM (SELECT *, concat_ws(',', {faults}) AS bad_columns FROM {feed}_feed)"""


LINE_VALIDATION_RESULTS = _union_all(
    [
        _line_validation_query(
            "offline",
            "invoice",
            "sale_day",
            "discount",
            "unit_cost",
            "unit_price",
            "final_sales_amount",
        ),
        _line_validation_query(
            "online",
            "receipt_number",
            "sale_date",
            "promo_discount",
            "item_cost",
            "price",
            "sales_amount",
        ),
    ]
)

FOREIGN_KEY_VIOLATIONS = _union_all(
    f"""SELECT '{key}' AS key_name, {key} AS bad_value, count(*) AS row_count FROM {child} child
    WHERE NOT EXISTS (FROM {parent} parent WHERE parent.{member} = child.{key} AND {covers}) GROUP BY {key}"""
    for child, key, parent, member, covers in (
        (
            "core_sales",
            "product_id",
            "core_products",
            "product_id",
            "event_dt BETWEEN start_dt AND end_dt",
        ),
        ("core_sales", "customer_id", "core_customers", "customer_id", "true"),
        ("core_sales", "promo_id", "core_promotions", "promo_id", "true"),
        (
            "core_customers",
            "customer_address_id",
            "core_addresses",
            "address_id",
            "true",
        ),
        ("core_addresses", "city_id", "core_cities", "city_id", "true"),
        ("core_cities", "state_id", "core_states", "state_id", "true"),
    )
)

DUPLICATE_SALES = """
SELECT * EXCLUDE (ta_insert_dt), count(*) AS copies, count(DISTINCT ta_insert_dt) AS load_days,
    min(ta_insert_dt) AS first_loaded, max(ta_insert_dt) AS last_loaded
FROM core_sales GROUP BY ALL HAVING copies > 1
"""

ADDRESS_MISMATCHES = f"""{LINES}{MAPS}
SELECT lines.feed, address_id AS src_id, {normalise_street('street')} AS street, upper(city_name) AS city_name,
    upper(state_name) AS state_name
FROM lines
JOIN city_spellings ON src_city = city
JOIN state_map ON state_map.feed = lines.feed AND src_state = state
WHERE address_id IS NOT NULL AND lines.street IS NOT NULL
EXCEPT
SELECT source_system[4:], address_src_id, upper(address_descr), upper(city_name), upper(state_name)
FROM (SELECT * FROM core_addresses WHERE source_system IN ('sa_offline', 'sa_online'))
JOIN (SELECT city_id, city_name, state_name FROM core_cities JOIN core_states USING (state_id)) USING (city_id)
"""

PRODUCT_MISMATCHES = f"""{LINES}
SELECT upper(product_name) AS product_name, upper({normalise_subcategory('subcategory')}) AS subcategory_name,
    upper(category_name) AS category_name, upper(brand_name) AS brand_name
FROM lines WHERE subcategory IS NOT NULL
EXCEPT
SELECT upper(product_name), upper(prod_subcategory_name), upper(prod_category_name), upper(brand_name)
FROM star_products
"""

VALIDITY_PERIOD_VIOLATIONS = """
SELECT product_id, start_dt, problem, end_dt, next_start_dt
FROM (
    SELECT product_id, start_dt, end_dt, next_start_dt, end_dt < start_dt AS inverted,
        end_dt >= next_start_dt AS overlap, end_dt + 1 < next_start_dt AS gap,
        next_start_dt IS NULL AND end_dt != DATE '9999-12-31' AS not_open,
        is_active IS DISTINCT FROM if(next_start_dt IS NULL, 'Y', 'N') AS wrong_flag
    FROM (SELECT *, lead(start_dt) OVER (PARTITION BY product_id ORDER BY start_dt) AS next_start_dt FROM core_products)
) UNPIVOT (found FOR problem IN (inverted, overlap, gap, not_open, wrong_flag))
WHERE found
"""

LAYER_MISMATCHES = _union_all(
    f"""SELECT '{key}' AS key_name, {key} AS key_value, '{side}_only' AS side, count(*) AS row_count
    FROM {side}_products ANTI JOIN {other}_products USING ({key}) WHERE {key} != -1 GROUP BY {key}"""
    for key in ("product_id", "prod_subcategory_id", "brand_id")
    for side, other in (("core", "star"), ("star", "core"))
)

CHECK_RESULTS = _union_all(
    f"SELECT '{name}' AS check_name, count(*) AS result FROM ({rows})"
    for name, rows in {
        "feed_rows": "SELECT 1 FROM offline_feed UNION ALL SELECT 1 FROM online_feed",
        "core_rows": "SELECT 1 FROM core_sales",
        "fact_rows": SALES_FACT,
        "core_duplicates": "SELECT *, count(*) AS copies FROM core_sales GROUP BY ALL HAVING copies > 1",
        "fact_duplicates": f"SELECT *, count(*) AS copies FROM ({SALES_FACT}) GROUP BY ALL HAVING copies > 1",
        "address_mismatches": ADDRESS_MISMATCHES,
        "product_mismatches": PRODUCT_MISMATCHES,
        "layer_mismatches": LAYER_MISMATCHES,
    }.items()
)

# With the true number of distinct values, which the job only estimates.
COLUMN_PROFILE = """
SELECT feed, column_name, count(*) - count(cell) AS null_count, count(*) AS line_count, min(cell) AS least,
    max(cell) AS greatest, count(DISTINCT cell) AS distinct_values
FROM (
    SELECT 'offline' AS feed, column_name, cell
    FROM offline_feed UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (delivered_on))))
    UNION ALL
    SELECT 'online', column_name, cell
    FROM online_feed UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (delivered_on))))
)
GROUP BY ALL
"""
