"""DuckDB SQL for the jobs in `maps`."""

from tillhouse.plans.states import STATES
from tillhouse.queries.lines_sql import (
    FIRST_HALF_LINES,
    LINES,
    digits_only,
    latest_first,
    title,
)


def normalise_street(street: str) -> str:
    return f"upper(regexp_replace({street}, 'str[^0-9]*$', 'street'))"


def normalise_subcategory(text: str) -> str:
    return title(f"regexp_replace(trim({text}, ' '), '(-class|class|s)$', '')")


def strip_quotes(name: str) -> str:
    return f"trim({name}, '\"“”')"


def _name_map_query(subject: str, name: str, having: str = "true") -> str:
    return f"""(
    SELECT *, {name} AS name, dense_rank() OVER (ORDER BY {name} NULLS LAST) AS conformed_id
    FROM (
        SELECT feed, {subject}_id AS src_id,
            first({subject}_name ORDER BY {subject}_name IS NULL, {latest_first(f'{subject}_name')}) AS src_name
        FROM lines WHERE {subject}_id IS NOT NULL GROUP BY ALL HAVING {having}
    )
)"""


# Continues the WITH clause of `lines_sql.lines`.
MAPS = rf"""
, city_spellings AS (
    SELECT src_city, {title('fixed')} AS city_name
    FROM (
        SELECT city AS src_city,
            regexp_replace(trim(city, ' '), '[ \t\n\v\f\r]{{2,}}|-|\r| cty | city ', ' ', 'g')
                .regexp_replace(' west$', '')
                .regexp_replace(' (cty|city|cty cty|co|county|city co|city county|cty county)$', ' city')
                .regexp_replace('^s ', 'san ')
                .regexp_replace('^cty ', 'city ')
                .regexp_replace(' (prk|pk)$', ' park')
                .regexp_replace('new york$|nyc', 'new york city', 'g')
                .regexp_replace('^w ', 'west ') AS fixed
        FROM (SELECT DISTINCT city FROM lines WHERE city IS NOT NULL)
    )
), state_map AS (
    SELECT DISTINCT feed, state AS src_state, state_id, state_name
    FROM lines
    JOIN (
        SELECT state_name, row_number() OVER (ORDER BY state_name) AS state_id
        FROM (SELECT unnest({list(STATES)}) AS state_name)
    ) ON lower(state_name) = CASE lower(state)
        WHEN 'ca' THEN 'california' WHEN 'fl' THEN 'florida' WHEN 'il' THEN 'illinois' WHEN 'n.y' THEN 'new york'
        ELSE lower(state) END
), city_map AS (
    SELECT feed, src_city, src_state, dense_rank() OVER (ORDER BY city_name, state_name) AS city_id,
        city_name, state_id, state_name
    FROM (
        SELECT feed, src_city, src_state, city_name, coalesce(state_id, -1) AS state_id,
            coalesce(state_name, {title('src_state')}) AS state_name
        FROM (SELECT DISTINCT feed, city AS src_city, state AS src_state FROM lines WHERE state IS NOT NULL)
        JOIN city_spellings USING (src_city)
        LEFT JOIN state_map USING (feed, src_state)
    )
), address_map AS (
    SELECT feed, src_id, dense_rank() OVER (ORDER BY street NULLS LAST, city_name NULLS LAST, zip) AS conformed_id,
        street, city_name, zip
    FROM (
        SELECT feed, address_id AS src_id, {normalise_street('street')} AS street,
            if(state IS NULL, city, city_name) AS city_name,
            if(length({digits_only('postal_code')}) <= 5, {digits_only('postal_code')}, 'n.a.') AS zip
        FROM (
            SELECT DISTINCT ON (feed, address_id) * FROM lines WHERE address_id IS NOT NULL
            ORDER BY {latest_first('street', 'city', 'state', 'postal_code')}
        )
        LEFT JOIN city_spellings ON city = src_city
    )
), brand_map AS {_name_map_query('brand', title('src_name'))}
, supplier_map AS {_name_map_query('supplier', 'upper(src_name)')}
, promotion_map AS {_name_map_query('promotion', f"upper({strip_quotes('src_name')})")}
, promo_channel_map AS {_name_map_query('channel', "coalesce(upper(src_name), 'NO DISCOUNT')")}
, category_map AS {_name_map_query('category', title('src_name'), having='src_name IS NOT NULL')}
, promo_types AS {_name_map_query('promo_type', title('src_name'))}
, promo_category_map AS (
    SELECT feed, src_id, src_name, coalesce(zero.name, own.name) AS name,
        coalesce(zero.conformed_id, own.conformed_id) AS conformed_id
    FROM promo_types own
    LEFT JOIN (SELECT DISTINCT name, conformed_id FROM promo_types WHERE name = 'Zero Discount') zero
        ON coalesce(own.name, 'None Discount') = 'None Discount'
), subcategory_map AS (
    SELECT *, dense_rank() OVER (ORDER BY name, category_id::TEXT) AS conformed_id
    FROM (
        SELECT pair.feed, pair.subcategory AS src_name, pair.category_id AS category_src_id,
            {normalise_subcategory('pair.subcategory')} AS name, coalesce(conformed_id, -1) AS category_id
        FROM (SELECT DISTINCT feed, subcategory, category_id FROM lines WHERE subcategory IS NOT NULL) pair
        LEFT JOIN category_map ON category_map.feed = pair.feed AND src_id = pair.category_id
    )
), listed AS MATERIALIZED (
    SELECT feed, product_id AS src_id, upper(product_name) AS product_name, min(event_time)::DATE AS start_dt,
        {normalise_subcategory('subcategory')} AS subcategory, upper(category_name) AS category,
        dense_rank() OVER (ORDER BY feed, product_id) AS listing
    FROM lines WHERE product_id IS NOT NULL AND product_name IS NOT NULL
    GROUP BY feed, product_id, lines.product_name, lines.subcategory, category_name
), same_product AS MATERIALIZED (
    SELECT DISTINCT one.listing, other.listing AS partner
    FROM listed one JOIN listed other USING (product_name, subcategory, category)
), reached AS (
    SELECT listing, listing AS root FROM listed
    UNION
    SELECT partner, root FROM reached JOIN same_product USING (listing) WHERE root < partner
), product_map AS (
    SELECT feed, src_id, product_name, start_dt, dense_rank() OVER (ORDER BY least_row) AS conformed_id
    FROM (
        SELECT feed, src_id, product_name, min(start_dt) AS start_dt,
            min([product_name, feed, src_id]) OVER (PARTITION BY root) AS least_row
        FROM listed JOIN (SELECT listing, min(root) AS root FROM reached GROUP BY ALL) USING (listing)
        GROUP BY feed, src_id, product_name, root
    )
), packages AS (
    SELECT product_name, if(found_form = '', 'n.a.', found_form) AS form,
        if(found_unit = '', 'n.a.', found_unit) AS unit,
        if(found_unit = '' OR first_number > 99999, -1, first_number)::DECIMAL(7, 2) AS mass,
        if(length(last_number) BETWEEN 1 AND 9
            AND found_form NOT IN ('CREAM', 'SOLUTION', 'INHALER', 'NASAL SPRAY', 'SUSPENSION'),
            try_cast(last_number AS INTEGER), 1) AS units_per_package
    FROM (
        SELECT product_name,
            regexp_extract(product_name,
                'SOLUTION|TABLET|CAPSULE|INJECTION|CREAM|SUSPENSION|INHALER|NASAL SPRAY|OINTMENT|GEL') AS found_form,
            regexp_extract(product_name, '\d *(MG|ML|G)([^A-Za-z0-9]|$)', 1) AS found_unit,
            try_cast(regexp_extract(product_name, '\d+') AS DOUBLE) AS first_number,
            regexp_extract(rtrim(product_name, ' PCSG|'), '\d+$') AS last_number
        FROM (SELECT DISTINCT upper(product_name) AS product_name FROM lines WHERE product_name IS NOT NULL)
    )
)
"""

CITY_SPELLINGS = f"{LINES}{MAPS} SELECT * FROM city_spellings"
STATE_MAP = f"{LINES}{MAPS} SELECT * FROM state_map"
CITY_MAP = f"{LINES}{MAPS} SELECT * FROM city_map"
ADDRESS_MAP = f"{LINES}{MAPS} SELECT * FROM address_map"
BRAND_MAP = f"{LINES}{MAPS} SELECT * FROM brand_map"
SUPPLIER_MAP = f"{LINES}{MAPS} SELECT * FROM supplier_map"
PROMOTION_MAP = f"{LINES}{MAPS} SELECT * FROM promotion_map"
PROMO_CATEGORY_MAP = f"{LINES}{MAPS} SELECT * FROM promo_category_map"
PROMO_CHANNEL_MAP = f"{LINES}{MAPS} SELECT * REPLACE (coalesce(src_name, 'n.a.') AS src_name) FROM promo_channel_map"
CATEGORY_MAP = f"{LINES}{MAPS} SELECT * FROM category_map"
SUBCATEGORY_MAP = f"{LINES}{MAPS} SELECT * FROM subcategory_map"
PRODUCT_MAP = f"{LINES}{MAPS} SELECT * FROM product_map"
PACKAGE_ATTRIBUTES = f"{LINES}{MAPS} SELECT * FROM packages"

MERGED_ADDRESS_MAP = f"""
WITH stored AS ({FIRST_HALF_LINES}{MAPS} SELECT * FROM address_map), current AS ({ADDRESS_MAP}), arrivals AS (
    SELECT feed, src_id, street, city_name, zip, (
        SELECT min(conformed_id) FROM stored
        WHERE [stored.street, stored.city_name, stored.zip]
            IS NOT DISTINCT FROM [current.street, current.city_name, current.zip]
    ) AS known_id
    FROM current ANTI JOIN stored USING (feed, src_id)
)
SELECT feed, src_id, conformed_id, if(changed, new_street, street) AS street, city_name,
    if(changed, new_zip, zip) AS zip, if(changed, 'U', 'N') AS action
FROM (
    SELECT stored.*, current.street AS new_street, current.zip AS new_zip,
        stored.street != current.street OR stored.zip != current.zip AS changed
    FROM stored JOIN current USING (feed, src_id)
)
UNION ALL
SELECT feed, src_id,
    coalesce(known_id, (SELECT coalesce(max(conformed_id), 0) FROM stored)
        + dense_rank() OVER (PARTITION BY known_id ORDER BY street NULLS LAST, city_name NULLS LAST, zip)),
    street, city_name, zip, 'I'
FROM arrivals
"""

MERGED_PRODUCT_MAP = f"""
WITH stored AS ({FIRST_HALF_LINES}{MAPS} SELECT * FROM product_map), current AS ({PRODUCT_MAP}), inherited AS (
    SELECT current.*, stored.conformed_id IS NULL AS is_new, coalesce(
        min(stored.conformed_id) OVER (PARTITION BY feed, src_id),
        min(stored.conformed_id) OVER (PARTITION BY current.conformed_id)
    ) AS known_id
    FROM current LEFT JOIN stored USING (feed, src_id, product_name)
)
SELECT *, 1 AS run_no FROM stored
UNION ALL
SELECT feed, src_id, product_name, start_dt,
    coalesce(known_id, (SELECT coalesce(max(conformed_id), 0) FROM stored)
        + dense_rank() OVER (PARTITION BY known_id ORDER BY conformed_id)),
    2
FROM inherited WHERE is_new
"""

MAP_MEMBERS = {
    "map_city_spellings": ("city_spellings", "city_name"),
    "map_states": ("state_map", "state_id"),
    "map_cities_by_state": ("city_map", "city_id"),
    "map_addresses": ("address_map", "conformed_id"),
    "map_brands": ("brand_map", "conformed_id"),
    "map_product_categories": ("category_map", "conformed_id"),
    "map_product_subcategories": ("subcategory_map", "conformed_id"),
    "map_products": ("product_map", "conformed_id"),
    "map_promo_categories": ("promo_category_map", "conformed_id"),
    "map_promo_channels": ("promo_channel_map", "conformed_id"),
    "map_promotions": ("promotion_map", "conformed_id"),
    "map_suppliers": ("supplier_map", "conformed_id"),
}
MAP_SIZES = f"{LINES}{MAPS}" + "\nUNION ALL\n".join(
    f"SELECT '{name}' AS map_name, count(*) AS row_count, count(DISTINCT {member_column}) AS member_count,"
    f" 0::BIGINT AS changed_on_rerun FROM {table}"
    for name, (table, member_column) in MAP_MEMBERS.items()
)
