"""DuckDB SQL for parsing raw feed values and unifying feed lines, shared by the other `*_sql` modules.

These modules reimplement each job from its business rules and share no logic with the Spark code, so the
tests compare two independent implementations. Surrogate ids are omitted because their values are arbitrary.
"""


def title(text: str) -> str:
    words = rf"regexp_extract_all({text}, '[\p{{L}}\p{{Nd}}]+|[^\p{{L}}\p{{Nd}}]+')"
    return f"if({text} = '', '', array_to_string(list_transform({words}, lambda w: upper(w[1]) || lower(w[2:])), ''))"


def digits_only(text: str) -> str:
    return f"regexp_replace({text}, '[^0-9]', '', 'g')"


def valid_date(cell: str) -> str:
    return rf"if(regexp_full_match({cell}, '\d{{4}}-\d\d-\d\d') AND {cell} >= '0001', try_cast({cell} AS DATE), NULL)"


def valid_us_date(cell: str) -> str:
    iso_date = valid_date(f"({cell}[7:10] || '-' || {cell}[1:2] || '-' || {cell}[4:5])")
    return rf"if(regexp_full_match({cell}, '\d\d/\d\d/\d{{4}}'), {iso_date}, NULL)"


def valid_time(cell: str) -> str:
    return rf"if(regexp_full_match({cell}, '\d\d:[0-5]\d:[0-5]\d') AND {cell} < '24', try_cast({cell} AS TIME), NULL)"


def valid_integer(cell: str) -> str:
    return rf"if(regexp_full_match({cell}, '-?\d{{1,9}}'), try_cast({cell} AS INTEGER), NULL)"


def valid_number(cell: str) -> str:
    return rf"if(regexp_full_match({cell}, '-?\d+(\.\d+)?'), try_cast({cell} AS DECIMAL(8, 2)), NULL)"


def event_time(date_column: str) -> str:
    return f"{valid_date(date_column)} + coalesce({valid_time('sale_time')}, TIME '00:00:00')"


def latest_first(*tie_breakers: str) -> str:
    return ", ".join(
        f"{column} DESC NULLS LAST" for column in ("event_time", *tie_breakers)
    )


def lines(condition: str = "true") -> str:
    """Return the start of a WITH clause defining `lines`, the union of both feeds filtered by `condition`."""
    return f"""
WITH RECURSIVE cells AS (
    SELECT 'offline' AS feed, delivered_on, [*COLUMNS(* EXCLUDE (delivered_on))] AS all_cells,
        invoice AS receipt, sale_day AS sale_date, sale_time,
        coalesce(empl_id, empl_phone, empl_email) AS employee_key,
        empl_full_name, empl_date_of_birth, empl_phone, empl_gender, empl_email, empl_role,
        coalesce(pharmacy_id, pharmacy, pharmacy_phone, pharmacy_email) AS store_key,
        pharmacy, pharmacy_phone, pharmacy_email, registration_date, floor_space, payment_type,
        address_id, city, state, postal_code, street_num, street, build_num,
        promotion_channel_id AS channel_id, promotion_channel AS channel_name,
        promotion_subcategory_id AS promo_type_id, promotion_subcategory AS promo_type_name,
        promotion_id, promotion AS promotion_name, discount,
        prod_id AS product_id, prod_name AS product_name, class_id AS category_id, class_name AS category_name,
        class_descr, subclass AS subcategory, subclass_descr, brand_id, brand_name,
        supplier_id, supplier_name, supplier_phone, supplier_email,
        unit_cost, unit_price, quantity, final_sales_amount AS amount
    FROM offline_feed
    UNION ALL BY NAME
    SELECT 'online' AS feed, delivered_on, [*COLUMNS(* EXCLUDE (delivered_on))] AS all_cells,
        receipt_number AS receipt, sale_date, sale_time,
        coalesce(cust_id, cust_email) AS customer_key,
        cust_full_name, cust_phone, cust_email, cust_gender, cust_birthdate, user_registration,
        cust_address_id AS address_id, cust_city AS city, cust_state AS state, cust_postal_code AS postal_code,
        cust_street_num AS street_num, cust_street_name AS street,
        promo_distr_id AS channel_id, promo_distr AS channel_name, promo_type_id, promo_type AS promo_type_name,
        promo_id AS promotion_id, promo AS promotion_name, promo_discount AS discount,
        medicine_id AS product_id, medicine AS product_name, cat_id AS category_id, category AS category_name,
        subcategory, brand_id, brand AS brand_name, supplier_id, supplier_name, supplier_phone, supplier_email,
        item_cost AS unit_cost, price AS unit_price, quantity, sales_amount AS amount
    FROM online_feed
), lines AS MATERIALIZED (
    SELECT * FROM (SELECT *, {event_time('sale_date')} AS event_time FROM cells) WHERE {condition}
)"""


LINES = lines()
FIRST_HALF_LINES = lines("delivered_on < DATE '2024-07-01'")
