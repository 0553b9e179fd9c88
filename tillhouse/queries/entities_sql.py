"""DuckDB SQL for the jobs in `entities`."""

from tillhouse.queries.lines_sql import (
    FIRST_HALF_LINES,
    LINES,
    digits_only,
    latest_first,
    title,
    valid_date,
    valid_integer,
    valid_number,
    valid_us_date,
)
from tillhouse.queries.maps_sql import MAPS, strip_quotes


def name_part(full_name: str, position: int) -> str:
    return f"if({full_name} IS NULL, 'n.a.', split_part({title(full_name)}, ' ', {position}))"


_UNPREFIXED_PHONE = r"regexp_replace(cust_phone, '\+1-|001-', '', 'g')"
CUSTOMER_CONTACT = f"""{name_part('cust_full_name', 1)} AS first_name, {name_part('cust_full_name', 2)} AS last_name,
    coalesce(left({digits_only(_UNPREFIXED_PHONE)}, 10), 'n.a.') AS phone"""

CUSTOMER_DETAILS = f"""coalesce(lower(cust_email), 'n.a.') AS email, coalesce(lower(cust_gender), 'n.a.') AS gender,
    coalesce({valid_date('cust_birthdate')}, DATE '1900-01-01') AS birth_dt,
    coalesce({valid_date('user_registration')}, DATE '1900-01-01') AS reg_dt"""


def _member_key(conformed_id: str, source_key: str) -> str:
    return f"""CASE WHEN {conformed_id} IS NOT NULL THEN {{origin: 'map', src_id: {conformed_id}::TEXT}}
        WHEN {source_key} IS NOT NULL THEN {{origin: l.feed, src_id: {source_key}}} ELSE {{origin: 'manual', src_id: 'n.a.'}} END"""


def validity_columns(partition_by: str) -> str:
    next_start = f"lead(start_dt) OVER (PARTITION BY {partition_by} ORDER BY start_dt)"
    return f"coalesce({next_start} - 1, DATE '9999-12-31') AS end_dt, if({next_start} IS NULL, 'Y', 'N') AS is_active"


def _description(column: str) -> str:
    return f"coalesce(nullif(string_agg(DISTINCT {column}, '' ORDER BY {column}), ''), 'n.a.') AS description"


def _conformed_entity_query(member_key: str, name: str, *attributes: str) -> str:
    columns = ", ".join(
        [
            f"{member_key}.origin",
            f"{member_key}.src_id",
            f"coalesce(max({name}), 'n.a.') AS name",
            *attributes,
        ]
    )
    return f"(SELECT {columns} FROM resolved WHERE {member_key}.origin != 'manual' GROUP BY ALL)"


def _latest_value(value: str, tiebreaker: str, default: str) -> str:
    return f"coalesce(first({value} ORDER BY {latest_first(tiebreaker)}) FILTER ({tiebreaker} IS NOT NULL), {default})"


_SUPPLIER_ATTRIBUTES = (
    f"max(coalesce({digits_only('supplier_phone')}, '')) AS phone",
    "max(coalesce(supplier_email, '')) AS email",
)
_PROMOTION_ATTRIBUTES = (
    _latest_value("percent_off", "percent_off", "-1") + " AS discount",
    _latest_value("mapped_promo_type", "promo_type_no", "'n.a.'") + " AS category_name",
    _latest_value("mapped_channel", "channel_no", "'n.a.'") + " AS channel_name",
)
_SUBCATEGORY_ATTRIBUTES = (
    _description("subclass_descr"),
    "coalesce(max(mapped_category), 'n.a.') AS category_name",
)

# Continues the WITH clause of `lines_sql.lines`. The entity CTEs exclude default members.
ENTITIES = f"""{MAPS}
, resolved AS MATERIALIZED (
    SELECT l.*, {valid_integer('discount')} AS percent_off,
        {_member_key('b.conformed_id', 'coalesce(brand_id, brand_name)')} AS brand, b.name AS mapped_brand,
        {_member_key('s.conformed_id', 'coalesce(supplier_id, supplier_name, supplier_phone, supplier_email)')} AS supplier,
        s.name AS mapped_supplier,
        {_member_key('c.conformed_id', 'coalesce(l.category_id, category_name, class_descr)')} AS category,
        c.name AS mapped_category,
        {_member_key('sc.conformed_id', 'NULL::TEXT')} AS filing, sc.name AS mapped_subcategory,
        {_member_key('p.conformed_id', 'coalesce(product_id, product_name)')} AS product,
        {_member_key('pr.conformed_id', 'coalesce(promotion_id, promotion_name)')} AS promo, pr.name AS mapped_promo,
        {_member_key('pt.conformed_id', 'coalesce(promo_type_id, promo_type_name)')} AS promo_type,
        pt.name AS mapped_promo_type, pt.conformed_id AS promo_type_no,
        {_member_key('ch.conformed_id', 'coalesce(channel_id, channel_name)')} AS promo_channel,
        ch.name AS mapped_channel, ch.conformed_id AS channel_no,
        {_member_key('st.state_id', 'state')} AS state_member, coalesce(st.state_name, state) AS state_name,
        {_member_key('ci.city_id', 'city')} AS city_member, coalesce(ci.city_name, city) AS city_name,
        coalesce(st.state_name, 'n.a.') AS city_parent,
        {_member_key('a.conformed_id', 'l.street')} AS address, a.street AS mapped_street, a.zip
    FROM lines l
    LEFT JOIN brand_map b ON b.feed = l.feed AND b.src_id = brand_id
    LEFT JOIN supplier_map s ON s.feed = l.feed AND s.src_id = supplier_id
    LEFT JOIN category_map c ON c.feed = l.feed AND c.src_id = l.category_id
    LEFT JOIN subcategory_map sc
        ON sc.feed = l.feed AND sc.src_name = subcategory AND sc.category_src_id IS NOT DISTINCT FROM l.category_id
    LEFT JOIN (SELECT DISTINCT feed, src_id, conformed_id FROM product_map) p
        ON p.feed = l.feed AND p.src_id = product_id
    LEFT JOIN promotion_map pr ON pr.feed = l.feed AND pr.src_id = promotion_id
    LEFT JOIN promo_category_map pt ON pt.feed = l.feed AND pt.src_id = promo_type_id
    LEFT JOIN promo_channel_map ch ON ch.feed = l.feed AND ch.src_id = channel_id
    LEFT JOIN state_map st ON st.feed = l.feed AND st.src_state = state
    LEFT JOIN city_map ci ON ci.feed = l.feed AND ci.src_city = city AND ci.src_state = state
    LEFT JOIN address_map a ON a.feed = l.feed AND a.src_id = address_id
), brands AS {_conformed_entity_query('brand', "if(brand.origin = 'map', mapped_brand, brand_name)")}
, suppliers AS
    {_conformed_entity_query('supplier', "if(supplier.origin = 'map', mapped_supplier, supplier_name)", *_SUPPLIER_ATTRIBUTES)}
, product_categories AS {_conformed_entity_query('category', 'coalesce(mapped_category, category_name)', _description('class_descr'))}
, product_subcategories AS {_conformed_entity_query('filing', 'mapped_subcategory', *_SUBCATEGORY_ATTRIBUTES)}
, promo_categories AS {_conformed_entity_query('promo_type', "if(promo_type.origin = 'map', mapped_promo_type, promo_type_name)")}
, promo_channels AS {_conformed_entity_query('promo_channel', 'coalesce(mapped_channel, channel_name)')}
, promotions AS
    {_conformed_entity_query('promo', f"if(promo.origin = 'map', mapped_promo, {strip_quotes('promotion_name')})", *_PROMOTION_ATTRIBUTES)}
, states AS {_conformed_entity_query('state_member', 'state_name')}
, cities AS {_conformed_entity_query('city_member', 'city_name', 'max(city_parent) AS parent_name')}
, addresses AS (
    SELECT address.origin, address.src_id,
        coalesce(max(if(address.origin = 'map', mapped_street, upper(street))), 'n.a.') AS street,
        coalesce(max(zip), 'n.a.') AS zip,
        coalesce(first([city_name, city_parent] ORDER BY {latest_first('city_name', 'city_parent')})
            FILTER (city IS NOT NULL), ['n.a.', 'n.a.']) AS place
    FROM resolved WHERE address.origin != 'manual' GROUP BY ALL
), first_sales AS (
    SELECT DISTINCT ON (product, name) product.origin, product.src_id, event_time::DATE AS start_dt, filing, brand,
        if(product.origin = 'map', upper(product_name), product_name) AS name
    FROM resolved WHERE product_name IS NOT NULL AND event_time IS NOT NULL
    ORDER BY event_time, filing DESC, brand DESC
), products AS (
    SELECT origin, src_id, start_dt, name AS product_name, {validity_columns('origin, src_id')}, filing, brand
    FROM (SELECT DISTINCT ON (origin, src_id, start_dt) * FROM first_sales ORDER BY name DESC)
), payment_methods AS (
    SELECT DISTINCT feed AS origin, payment_type AS src_id, lower(payment_type) AS name
    FROM lines WHERE payment_type IS NOT NULL
), sales_channels AS (
    SELECT 'manual' AS origin, 'n.a.' AS src_id, unnest(['offline', 'online']) AS name
), customers AS (
    SELECT DISTINCT ON (customer_key) feed AS origin, customer_key AS src_id, {CUSTOMER_CONTACT}
    FROM lines WHERE customer_key IS NOT NULL ORDER BY {latest_first('first_name', 'last_name', 'phone')}
), employees AS (
    SELECT DISTINCT ON (employee_key) feed AS origin, employee_key AS src_id,
        {name_part('empl_full_name', 1)} AS first_name, {name_part('empl_full_name', 2)} AS last_name,
        coalesce({valid_us_date('empl_date_of_birth')}, DATE '1900-01-01') AS birth_dt,
        coalesce(left(ltrim({digits_only('empl_phone')}, '01'), 10), 'n.a.') AS phone,
        if(lower(empl_gender) IN ('male', 'female'), lower(empl_gender), 'n.a.') AS gender,
        coalesce(lower(empl_email), 'n.a.') AS email, coalesce(lower(empl_role), 'n.a.') AS job_title
    FROM lines WHERE employee_key IS NOT NULL
    ORDER BY {latest_first('first_name', 'last_name', 'birth_dt', 'phone', 'gender', 'email', 'job_title')}
), stores AS (
    SELECT DISTINCT ON (src_id) * EXCLUDE (event_time)
    FROM (
        SELECT feed AS origin, store_key AS src_id, event_time, coalesce({title('pharmacy')}, 'n.a.') AS store_name,
            coalesce(address_id, 'n.a.') AS address_src_id, coalesce(build_num, 'n.a.') AS build_num,
            coalesce(pharmacy_email, 'n.a.') AS email,
            coalesce(left({digits_only('pharmacy_phone')}, 10), 'n.a.') AS phone,
            coalesce({valid_date('registration_date')}, DATE '1900-01-01') AS opening_dt,
            coalesce({valid_number('floor_space')}, 0)::DECIMAL(8, 2) AS floor_space, address_id
        FROM lines WHERE store_key IS NOT NULL
    )
    ORDER BY {latest_first('store_name', 'address_src_id', 'build_num', 'email', 'phone', 'opening_dt', 'floor_space')}
), sales AS (
    SELECT DISTINCT event_time::DATE AS event_dt, strftime(event_time, '%H:%M:%S') AS sales_time, feed AS channel,
        coalesce(versioned.origin || ':' || versioned.src_id, 'manual:n.a.') AS product_ref,
        supplier.origin || ':' || supplier.src_id AS supplier_ref, promo.origin || ':' || promo.src_id AS promo_ref,
        coalesce(employee_key, 'n.a.') AS employee_key, coalesce(customer_key, 'n.a.') AS customer_key,
        coalesce(store_key, 'n.a.') AS store_key,
        coalesce(if(feed = 'online', (SELECT src_id FROM payment_methods WHERE src_id = 'card'), payment_type), 'n.a.')
            AS payment_key,
        {valid_number('unit_cost')} AS unit_cost, coalesce({valid_integer('quantity')}, 1) AS quantity,
        {valid_number('amount')} AS amount
    FROM resolved
    LEFT JOIN (SELECT DISTINCT origin, src_id FROM products) versioned
        ON versioned.origin = product.origin AND versioned.src_id = product.src_id
    WHERE event_time > TIMESTAMP '1900-01-01'
)
"""


def _with_default_member(members_sql: str, *defaults: str) -> str:
    return f"{members_sql} UNION ALL SELECT 'manual', 'n.a.', {', '.join(defaults)}"


_UNKNOWN = "'n.a.'"
_BASE_CTES = LINES + ENTITIES

BRANDS = _BASE_CTES + _with_default_member("SELECT * FROM brands", _UNKNOWN)
SUPPLIERS = _BASE_CTES + _with_default_member(
    "SELECT * FROM suppliers", *[_UNKNOWN] * 3
)
CATEGORIES = _BASE_CTES + _with_default_member(
    "SELECT * FROM product_categories", *[_UNKNOWN] * 2
)
SUBCATEGORIES = _BASE_CTES + _with_default_member(
    "SELECT * FROM product_subcategories", *[_UNKNOWN] * 3
)
PROMOTIONS = _BASE_CTES + _with_default_member(
    "SELECT * FROM promotions", _UNKNOWN, "-1", _UNKNOWN, _UNKNOWN
)
ADDRESSES = _BASE_CTES + _with_default_member(
    "SELECT * EXCLUDE (place), place[1] AS city_name, place[2] AS state_name FROM addresses",
    *[_UNKNOWN] * 4,
)
PRODUCT_HISTORY = _BASE_CTES + _with_default_member(
    "SELECT * EXCLUDE (filing, brand) FROM products",
    "DATE '1900-01-01'",
    _UNKNOWN,
    "DATE '9999-12-31'",
    "'Y'",
)

STATES_AND_CITIES = f"""{_BASE_CTES}
SELECT 'states' AS entity, *, NULL AS parent_name FROM ({_with_default_member('SELECT * FROM states', _UNKNOWN)})
UNION ALL
SELECT 'cities', * FROM ({_with_default_member('SELECT * FROM cities', _UNKNOWN, _UNKNOWN)})
"""

PAYMENT_METHODS_AND_CHANNELS = f"""{_BASE_CTES}
SELECT 'payment_methods' AS entity, * FROM ({_with_default_member('SELECT * FROM payment_methods', _UNKNOWN)})
UNION ALL
SELECT 'sales_channels', * FROM ({_with_default_member('SELECT * FROM sales_channels', _UNKNOWN)})
"""

ENTITY_NAMES = (
    "states",
    "cities",
    "addresses",
    "customers",
    "employees",
    "stores",
    "brands",
    "product_categories",
    "product_subcategories",
    "products",
    "promo_categories",
    "promo_channels",
    "promotions",
    "suppliers",
    "payment_methods",
    "sales_channels",
)
ENTITY_SIZES = _BASE_CTES + "\nUNION ALL\n".join(
    f"SELECT '{entity}' AS entity, origin, count(*) AS row_count"
    f" FROM (SELECT origin FROM {entity} UNION ALL SELECT 'manual') GROUP BY origin"
    for entity in ENTITY_NAMES
)

NORMALISED_SALES = f"{_BASE_CTES} SELECT * FROM sales"


def _two_run_upsert_query(
    entity: str, key_alias: str, columns: list[str], update_columns: list[str]
) -> str:
    has_changed = " OR ".join(
        f"old.{column} != new.{column}" for column in update_columns
    )
    select_exprs = [
        (
            f"new.{column}"
            if column in update_columns
            else f"coalesce(old.{column}, new.{column}) AS {column}"
        )
        for column in columns
    ]
    return f"""
SELECT src_id AS {key_alias}, {', '.join(select_exprs)},
    if(old.origin IS NULL, DATE '2025-02-01', DATE '2024-07-01') AS insert_dt,
    if(old.origin IS NULL OR {has_changed}, DATE '2025-02-01', DATE '2024-07-01') AS update_dt
FROM ({_BASE_CTES} SELECT * FROM {entity}) new
LEFT JOIN ({FIRST_HALF_LINES}{ENTITIES} SELECT * FROM {entity}) old USING (src_id)
"""


UPSERTED_EMPLOYEES = _two_run_upsert_query(
    "employees",
    "employee_key",
    ["first_name", "last_name", "birth_dt", "phone", "gender", "email", "job_title"],
    ["phone", "email", "job_title"],
)
UPSERTED_STORES = _two_run_upsert_query(
    "stores",
    "store_key",
    [
        "store_name",
        "address_src_id",
        "build_num",
        "email",
        "phone",
        "opening_dt",
        "floor_space",
    ],
    ["store_name", "address_src_id", "build_num", "email", "phone", "floor_space"],
)

UPSERTED_CUSTOMERS = f"""{LINES}
, latest AS (
    SELECT DISTINCT ON (customer_key) customer_key, {CUSTOMER_CONTACT}, {CUSTOMER_DETAILS}, coalesce((
        SELECT min(stored.address_id) FROM core_addresses stored
        WHERE source_system = 'sa_online' AND address_src_id = lines.address_id
    ), -1) AS address
    FROM lines WHERE customer_key IS NOT NULL
    ORDER BY {latest_first('first_name', 'last_name', 'phone', 'email', 'gender', 'birth_dt', 'reg_dt', 'address')}
)
SELECT customer_id AS stored_id, coalesce(customer_src_id, customer_key) AS customer_src_id,
    coalesce(first_name, customer_first_name) AS first_name, coalesce(last_name, customer_last_name) AS last_name,
    coalesce(phone, customer_phone_num) AS phone, coalesce(customer_email, email) AS email,
    coalesce(customer_gender, gender) AS gender, coalesce(customer_birth_dt, birth_dt) AS birth_dt,
    coalesce(account_reg_dt, reg_dt) AS reg_dt, coalesce(address, customer_address_id) AS address_id,
    CASE WHEN customer_id IS NULL THEN 'I'
        WHEN latest.first_name != customer_first_name OR latest.last_name != customer_last_name
            OR latest.phone != customer_phone_num OR address != customer_address_id THEN 'U'
        ELSE 'N' END AS action
FROM core_customers FULL JOIN latest ON if(source_system = 'sa_online', customer_src_id, NULL) = customer_key
"""

MERGED_PRODUCT_VERSIONS = f"""{LINES}
, candidates AS (
    SELECT product_id AS src_id, upper(product_name) AS name, min(event_time)::DATE AS first_sale, (
        SELECT max(stored.product_id) FROM core_products stored
        WHERE source_system = 'sa_offline' AND product_src_id = lines.product_id
    ) AS stored_id
    FROM lines
    WHERE feed = 'offline' AND product_id IS NOT NULL AND product_name IS NOT NULL AND event_time IS NOT NULL
    GROUP BY product_id, name
), added AS (
    SELECT DISTINCT ON (stored_id, new_product, first_sale) *, if(stored_id IS NULL, src_id, NULL) AS new_product
    FROM candidates
    WHERE NOT EXISTS (
        FROM core_products WHERE product_id = stored_id AND (product_name = name OR start_dt = first_sale)
    )
    ORDER BY name DESC, src_id DESC
), chained AS (
    SELECT *, bool_or(is_new) OVER (PARTITION BY stored_product_id, new_product) AS gained,
        {validity_columns('stored_product_id, new_product')}
    FROM (
        SELECT product_id AS stored_product_id, NULL AS new_product, source_system, product_src_id, product_name,
            start_dt, end_dt AS old_end, is_active AS old_flag, false AS is_new
        FROM core_products
        UNION ALL
        SELECT stored_id, new_product, 'sa_offline', src_id, name, first_sale, NULL, NULL, true FROM added
    )
)
SELECT stored_product_id, source_system, product_src_id, product_name, start_dt,
    if(gained, end_dt, old_end) AS end_dt, if(gained, is_active, old_flag) AS is_active,
    CASE WHEN is_new THEN 'I'
        WHEN gained AND (end_dt != old_end OR is_active IS DISTINCT FROM old_flag) THEN 'U'
        ELSE 'N' END AS action
FROM chained
"""

LINKED_CUSTOMERS = f"""{LINES}
, emails AS (
    SELECT DISTINCT customer_key, lower(cust_email) AS email FROM lines WHERE cust_email != ''
), same_person AS MATERIALIZED (
    SELECT DISTINCT one.customer_key, other.customer_key AS partner FROM emails one JOIN emails other USING (email)
), reached AS (
    SELECT customer_key, customer_key AS root FROM lines WHERE customer_key IS NOT NULL
    UNION
    SELECT partner, root FROM reached JOIN same_person USING (customer_key) WHERE root < partner
)
SELECT customer_key, person_key, count(*) OVER person AS key_count, (sum(own_lines) OVER person)::BIGINT AS person_lines
FROM (SELECT customer_key, min(root) AS person_key FROM reached GROUP BY ALL)
JOIN (SELECT customer_key, count(*) AS own_lines FROM lines GROUP BY ALL) USING (customer_key)
WINDOW person AS (PARTITION BY person_key)
"""
