"""DuckDB SQL for the jobs in `star`."""

from tillhouse.queries.entities_sql import CUSTOMER_CONTACT, CUSTOMER_DETAILS, ENTITIES
from tillhouse.queries.lines_sql import LINES, event_time, latest_first, valid_time
from tillhouse.queries.maps_sql import normalise_street


def divide_money(dividend: str, divisor: str) -> str:
    """Return SQL that divides a money amount by an integer, rounding half away from zero with integer arithmetic."""
    cents = f"(({dividend}) * 100)::HUGEINT"
    safe_divisor = f"nullif({divisor}, 0)::HUGEINT"
    rounded = f"sign({cents} * {safe_divisor}) * ((2 * abs({cents}) + abs({safe_divisor})) // (2 * abs({safe_divisor})))"
    return f"(({rounded})::DECIMAL(20, 0) * 0.01)::DECIMAL(18, 2)"


# The eight fact measures, derived from unit cost `c`, quantity `q`, sales amount `s` and discount percentage `d`.
MEASURES = f"""c::DECIMAL(18, 2) AS unit_cost,
    {divide_money('s::DECIMAL(20, 2) * 100', 'q::BIGINT * (100 - d)')} AS regular_unit_price,
    {divide_money('s::DECIMAL(20, 2)', 'q')} AS discounted_unit_price, q AS quantity,
    (c::DECIMAL(20, 2) * q)::DECIMAL(18, 2) AS extended_cost,
    ({divide_money('s::DECIMAL(20, 2) * 100', '100 - d')} - s)::DECIMAL(18, 2) AS discount_amount,
    s::DECIMAL(18, 2) AS sales_amount, (s - c::DECIMAL(20, 2) * q)::DECIMAL(18, 2) AS profit"""

DAY_ID = "if(year(event_dt) < 2022, 19000101, strftime(event_dt, '%Y%m%d')::INTEGER)"

# Continues the WITH clause of `lines_sql.lines`. The dimension CTEs exclude default members.
DIMENSIONS = f"""{ENTITIES}
, product_dimension AS (
    SELECT p.origin, p.src_id, start_dt, p.product_name, end_dt, is_active,
        coalesce(form, 'n.a.') AS form, coalesce(unit, 'n.a.') AS unit, coalesce(mass, 0)::DECIMAL(7, 2) AS mass,
        coalesce(units_per_package, 1) AS units_per_package, coalesce(s.name, 'n.a.') AS subcategory_name,
        coalesce(s.category_name, 'n.a.') AS category_name, coalesce(b.name, 'n.a.') AS brand_name
    FROM products p
    LEFT JOIN packages ON packages.product_name = if(p.origin = 'map', p.product_name, NULL)
    LEFT JOIN product_subcategories s ON s.origin = filing.origin AND s.src_id = filing.src_id
    LEFT JOIN brands b ON b.origin = brand.origin AND b.src_id = brand.src_id
), store_dimension AS (
    SELECT s.src_id AS store_key, store_name, build_num, phone, email, opening_dt, floor_space,
        coalesce(a.street, 'n.a.') AS street, coalesce(a.zip, 'n.a.') AS zip,
        coalesce(place[1], 'n.a.') AS city_name, coalesce(place[2], 'n.a.') AS state_name
    FROM stores s
    LEFT JOIN address_map m ON m.feed = s.origin AND m.src_id = s.address_id
    LEFT JOIN addresses a ON a.origin = 'map' AND a.src_id = m.conformed_id::TEXT
), dimension_rows AS (
    SELECT 'products' AS dimension, origin, src_id, product_name AS label, category_name AS parent_label
    FROM product_dimension
    UNION ALL SELECT 'stores', 'offline', store_key, store_name, state_name FROM store_dimension
    UNION ALL SELECT 'promotions', origin, src_id, name, category_name FROM promotions
    UNION ALL SELECT 'customers', origin, src_id, last_name, NULL FROM customers
    UNION ALL SELECT 'employees', origin, src_id, last_name, NULL FROM employees
    UNION ALL SELECT 'suppliers', origin, src_id, name, NULL FROM suppliers
    UNION ALL SELECT 'payment_methods', origin, src_id, name, NULL FROM payment_methods
    UNION ALL SELECT 'sales_channels', origin, src_id, name, NULL FROM sales_channels
)
"""

PRODUCT_DIMENSION = f"{LINES}{DIMENSIONS} SELECT * FROM product_dimension"
STORE_DIMENSION = f"{LINES}{DIMENSIONS} SELECT * FROM store_dimension"
DIMENSION_ROWS = f"{LINES}{DIMENSIONS} SELECT * FROM dimension_rows"

CUSTOMER_DIMENSION = """
SELECT customer_id, customer_first_name AS first_name, customer_last_name AS last_name, customer_phone_num AS phone,
    customer_email AS email, customer_gender AS gender, customer_birth_dt AS birth_dt, account_reg_dt AS reg_dt,
    coalesce(address_id, -1) AS address_id, coalesce(address_descr, 'n.a.') AS address_descr,
    coalesce(zip_code, 'n.a.') AS zip_code, coalesce(c.city_id, -1) AS city_id,
    coalesce(city_name, 'n.a.') AS city_name, coalesce(s.state_id, -1) AS state_id,
    coalesce(state_name, 'n.a.') AS state_name
FROM core_customers
LEFT JOIN core_addresses a ON address_id = customer_address_id
LEFT JOIN core_cities c ON c.city_id = a.city_id
LEFT JOIN core_states s ON s.state_id = c.state_id
WHERE customer_id != -1
UNION ALL
SELECT -1, 'n.a.', 'n.a.', 'n.a.', 'n.a.', 'n.a.', DATE '1900-01-01', DATE '1900-01-01',
    -1, 'n.a.', 'n.a.', -1, 'n.a.', -1, 'n.a.'
"""

# Snapshot the full dimension before the first delivery and after each one, then compare consecutive snapshots.
CUSTOMER_CHANGES = f"""
WITH lines AS MATERIALIZED (
    SELECT *, {event_time('sale_date')} AS event_time, coalesce(cust_id, cust_email) AS customer_key FROM followup_feed
), days AS (
    SELECT delivered_on AS day FROM lines UNION SELECT DATE '-infinity'
), streets AS (
    SELECT DISTINCT ON (delivered_on, cust_address_id) delivered_on, cust_address_id,
        {normalise_street('cust_street_name')} AS street
    FROM lines ORDER BY {latest_first('cust_street_name')}
), addresses AS (
    SELECT day, address_id, zip_code, city_id, coalesce(arg_max(street, delivered_on), address_descr) AS address_descr
    FROM days CROSS JOIN core_addresses
    LEFT JOIN streets ON cust_address_id = if(source_system = 'sa_online', address_src_id, NULL) AND delivered_on <= day
    GROUP BY day, address_id, zip_code, city_id, core_addresses.address_descr
), contacts AS MATERIALIZED (
    SELECT DISTINCT ON (delivered_on, customer_key) delivered_on, customer_key, {CUSTOMER_CONTACT}, {CUSTOMER_DETAILS},
        coalesce((
            SELECT min(address_id) FROM core_addresses
            WHERE source_system = 'sa_online' AND address_src_id = cust_address_id
        ), -1) AS address
    FROM lines WHERE customer_key IS NOT NULL
    ORDER BY {latest_first('first_name', 'last_name', 'phone', 'email', 'gender', 'birth_dt', 'reg_dt', 'address')}
), latest AS (
    SELECT DISTINCT ON (day, customer_key) * FROM days JOIN contacts ON delivered_on <= day ORDER BY delivered_on DESC
), customers AS (
    SELECT day, customer_id AS stored_id, coalesce(customer_src_id, customer_key) AS customer_src_id,
        coalesce(first_name, customer_first_name) AS first_name, coalesce(last_name, customer_last_name) AS last_name,
        coalesce(phone, customer_phone_num) AS phone, coalesce(address, customer_address_id) AS address
    FROM (
        SELECT *, if(source_system = 'sa_online', customer_src_id, NULL) AS customer_key
        FROM days CROSS JOIN core_customers
    )
    FULL JOIN latest USING (day, customer_key)
    WHERE customer_id IS DISTINCT FROM -1
), states AS (
    SELECT c.day, customer_src_id, stored_id,
        struct_pack(first_name, last_name, phone, address_id := coalesce(address_id, -1)) AS own,
        struct_pack(
            address_descr := coalesce(address_descr, 'n.a.'), zip_code := coalesce(zip_code, 'n.a.'),
            city_name := coalesce(city_name, 'n.a.'), state_name := coalesce(state_name, 'n.a.')
        ) AS place
    FROM customers c
    LEFT JOIN addresses a ON a.day = c.day AND address_id = address
    LEFT JOIN core_cities USING (city_id)
    LEFT JOIN core_states USING (state_id)
), compared AS (
    SELECT *, CASE WHEN lag(own) OVER earlier IS NULL THEN 'new' WHEN lag(own) OVER earlier != own THEN 'customer'
        WHEN lag(place) OVER earlier != place THEN 'address' END AS cause
    FROM states WINDOW earlier AS (PARTITION BY customer_src_id, stored_id ORDER BY day)
)
SELECT day AS delivered_on, customer_src_id, stored_id, cause, own.*, place.*
FROM compared WHERE cause IS NOT NULL AND isfinite(day)
"""

SYNCED_PRODUCT_DIMENSION = """
SELECT product_surr_id AS stored_surr_id, product_id, start_dt,
    coalesce(star.product_name, core.product_name) AS product_name,
    coalesce(star.prod_subcategory_id, core.prod_subcategory_id) AS prod_subcategory_id,
    coalesce(star.brand_id, core.brand_id) AS brand_id,
    CASE WHEN product_surr_id IS NULL THEN 'I'
        WHEN star.end_dt != core.end_dt OR star.is_active != flag THEN 'U' ELSE 'N' END AS action,
    if(action = 'N', star.end_dt, core.end_dt) AS end_dt, if(action = 'N', star.is_active, flag) AS is_active
FROM star_products star
FULL JOIN (SELECT *, coalesce(is_active, 'Y') AS flag FROM core_products WHERE product_id != -1) core
    USING (product_id, start_dt)
"""

# Opens a WITH clause: `sale_rows` has every stored sale as a fact row, and `fact` is the result of the initial load.
FACT = f"""
WITH sale_rows AS MATERIALIZED (
    SELECT event_dt, ta_insert_dt, strftime(event_dt, '%Y_%m') AS year_month, {DAY_ID} AS time_day_id,
        coalesce(epoch({valid_time('sales_time')}), 0)::INTEGER + 1 AS time_of_day_id,
        coalesce(version, -1) AS product_surr_id, supplier_id, employee_id,
        if(customer_id IN (SELECT customer_id FROM core_customers), customer_id, -1) AS customer_id,
        store_id, payment_method_id, if(promo_discount IS NULL, -1, promo_id) AS promo_id, sales_channel_id,
        {MEASURES}
    FROM (
        SELECT sale.*, unit_cost_dollar_amount AS c, sales_quantity AS q, sales_dollar_amount AS s, promo_discount,
            if(promo_discount BETWEEN 0 AND 100, promo_discount, 0) AS d, (
                SELECT first(product_surr_id ORDER BY start_dt DESC, product_surr_id DESC) FROM star_products star
                WHERE star.product_id = sale.product_id AND event_dt BETWEEN start_dt AND end_dt
            ) AS version
        FROM core_sales sale LEFT JOIN core_promotions USING (promo_id)
    )
), fact AS (
    SELECT DISTINCT * EXCLUDE (event_dt, ta_insert_dt) FROM sale_rows
    WHERE event_dt BETWEEN DATE '2021-11-01' AND DATE '2024-02-29'
)
"""

SALES_FACT = f"{FACT} SELECT * FROM fact"

# Excludes the file statistics, whose exact values are unspecified.
TOTALS_BY_FIRST_LOAD = f"""{FACT}
SELECT year_month, strftime(first_stored, '%Y_%m') AS load_month, count(*) AS fact_rows,
    sum(quantity)::BIGINT AS quantity, sum(sales_amount) AS sales_amount, sum(profit) AS profit
FROM (
    SELECT * EXCLUDE (event_dt, ta_insert_dt), min(ta_insert_dt) AS first_stored FROM sale_rows
    WHERE event_dt BETWEEN DATE '2021-11-01' AND DATE '2024-02-29' GROUP BY ALL
)
GROUP BY ALL
"""


def _reload_ctes(run_no: int, run_date: str) -> str:
    watermark = f"(SELECT strptime(greatest(max(time_day_id), 20220101)::TEXT, '%Y%m%d') FROM stored_{run_no - 1})"
    return f"""
, months_{run_no} AS (
    SELECT strftime(first_day, '%Y_%m') AS year_month, strftime(first_day, '%Y%m%d')::INTEGER AS from_day_id,
        strftime(first_day + INTERVAL 1 MONTH, '%Y%m%d')::INTEGER AS to_day_id
    FROM (
        SELECT unnest(generate_series(date_trunc('month', {watermark}) - INTERVAL 2 MONTH,
            DATE '{run_date}' + INTERVAL 1 MONTH, INTERVAL 1 MONTH)) AS first_day
    )
), stored_{run_no} AS MATERIALIZED (
    SELECT * FROM stored_{run_no - 1}
    UNION
    SELECT * EXCLUDE (event_dt, ta_insert_dt) FROM sale_rows SEMI JOIN months_{run_no} USING (year_month)
    WHERE ta_insert_dt <= DATE '{run_date}'
), report_{run_no} AS (
    SELECT {run_no} AS run_no, year_month, from_day_id, to_day_id,
        coalesce(after, 0) - coalesce(before, 0) AS rows_added, coalesce(after, 0) AS rows_stored
    FROM months_{run_no}
    LEFT JOIN (SELECT year_month, count(*) AS before FROM stored_{run_no - 1} GROUP BY ALL) USING (year_month)
    LEFT JOIN (SELECT year_month, count(*) AS after FROM stored_{run_no} GROUP BY ALL) USING (year_month)
)"""


RELOADED_MONTHS = f"""{FACT}, stored_0 AS (SELECT * FROM fact WHERE false)
{_reload_ctes(1, '2023-07-01')}{_reload_ctes(2, '2024-01-15')}{_reload_ctes(3, '2024-01-15')}
SELECT * FROM report_1 UNION ALL SELECT * FROM report_2 UNION ALL SELECT * FROM report_3
"""
