"""DuckDB SQL for the jobs in `reports`. The queries for the two models exclude the predicted columns."""

from tillhouse.queries.entities_sql import ENTITIES
from tillhouse.queries.lines_sql import LINES, title, valid_integer, valid_number
from tillhouse.queries.star_sql import CUSTOMER_DIMENSION, FACT

_DISTINCT_LINES = f"""{LINES}{ENTITIES}
, sold AS (
    SELECT DISTINCT feed, all_cells, brand, product, last_day(event_time) AS month_end,
        coalesce({valid_integer('quantity')}, 1) AS units, {valid_number('amount')} AS paid,
        {valid_number('unit_cost')} AS cost
    FROM resolved WHERE event_time IS NOT NULL
)
"""

MONTHLY_BRAND_SALES = f"""{_DISTINCT_LINES}
SELECT strftime(month_end, '%Y_%m') AS year_month, feed AS channel, coalesce(name, 'n.a.') AS brand_name,
    count(*) AS line_count, sum(units)::BIGINT AS quantity, sum(paid) AS sales_amount,
    sum(paid - cost::DECIMAL(20, 2) * units) AS profit
FROM sold LEFT JOIN brands ON brands.origin = brand.origin AND brands.src_id = brand.src_id GROUP BY ALL
"""

TOP_PRODUCTS = f"""{_DISTINCT_LINES}
, ranked AS (
    SELECT month_end, product.src_id::BIGINT AS conformed_id,
        coalesce(sum(paid) FILTER (feed = 'offline'), 0) AS offline_amount,
        coalesce(sum(paid) FILTER (feed = 'online'), 0) AS online_amount, sum(paid) AS sales_amount,
        row_number() OVER (PARTITION BY month_end ORDER BY sales_amount DESC, conformed_id)::INTEGER AS rank_no
    FROM sold WHERE paid IS NOT NULL AND product.origin = 'map' GROUP BY month_end, conformed_id
), versions AS (SELECT * FROM products WHERE origin = 'map')
SELECT strftime(month_end, '%Y_%m') AS year_month, rank_no, conformed_id,
    coalesce(earlier.product_name, 'n.a.') AS name_then, coalesce(active.product_name, 'n.a.') AS name_now,
    offline_amount, online_amount, sales_amount
FROM ranked
LEFT JOIN versions earlier
    ON earlier.src_id = conformed_id::TEXT AND month_end BETWEEN earlier.start_dt AND earlier.end_dt
LEFT JOIN versions active ON active.src_id = conformed_id::TEXT AND active.is_active = 'Y'
WHERE rank_no <= 10
"""

_CATEGORISED_FACT = f"""{FACT}
, filed AS (
    SELECT fact.*, coalesce(prod_category_id, -1) AS prod_category_id,
        coalesce(prod_category_name, 'n.a.') AS category_name,
        coalesce(prod_subcategory_name, 'n.a.') AS subcategory_name
    FROM fact LEFT JOIN star_products star ON star.product_surr_id = nullif(fact.product_surr_id, -1)
)
"""

HIERARCHY_PROFIT = f"""{_CATEGORISED_FACT}
SELECT CASE grouping(category_name, subcategory_name) WHEN 0 THEN 'subcategory' WHEN 1 THEN 'category' ELSE 'total' END
    AS grain, category_name, subcategory_name, count(*) AS fact_rows, sum(quantity)::BIGINT AS quantity,
    sum(sales_amount) AS sales_amount, sum(extended_cost) AS extended_cost, sum(profit) AS profit
FROM filed GROUP BY ROLLUP (category_name, subcategory_name)
"""

PROMOTION_RESULTS = f"""{FACT}
SELECT fact.promo_id, sales_channel_id, coalesce(promo_name, 'n.a.') AS promo_name,
    coalesce(promo_discount, -1) AS promo_discount, count(*) AS fact_rows, sum(quantity)::BIGINT AS quantity,
    sum(sales_amount) AS sales_amount, sum(discount_amount) AS discount_amount, sum(profit) AS profit,
    count(*) FILTER (quantity > 0 AND profit < 0) AS loss_rows
FROM fact LEFT JOIN core_promotions promo ON promo.promo_id = nullif(fact.promo_id, -1) GROUP BY ALL
"""

CUSTOMER_GEOGRAPHY = f"""{FACT}
SELECT *, sales_amount::DOUBLE / nullif(sum(sales_amount) OVER (PARTITION BY year_month, state_name), 0)::DOUBLE
    AS state_share
FROM (
    SELECT year_month, state_name, city_name, count(DISTINCT customer_id) AS buyers, count(*) AS fact_rows,
        sum(sales_amount) AS sales_amount
    FROM fact JOIN ({CUSTOMER_DIMENSION}) USING (customer_id) WHERE customer_id != -1 GROUP BY ALL
)
"""

WEEKDAY_HOUR_SALES = f"""{FACT}
SELECT sales_channel_id, coalesce(dayofweek(day), -1)::INTEGER AS day_number_in_week,
    (time_of_day_id - 1) // 3600 AS hour_24, coalesce(dayname(day), 'n.a') AS day_name, count(*) AS fact_rows,
    count(DISTINCT time_day_id) AS trading_days, sum(quantity)::BIGINT AS quantity, sum(sales_amount) AS sales_amount
FROM (SELECT *, strptime(nullif(time_day_id, 19000101)::TEXT, '%Y%m%d') AS day FROM fact) GROUP BY ALL
"""

_CALENDAR_TOTALS = """count(quantity) AS fact_rows, coalesce(sum(quantity), 0)::BIGINT AS quantity,
    sum(sales_amount) AS sales_amount, sum(profit) AS profit"""

_ALL_FACTS = f"""{FACT}
, all_facts AS (SELECT * EXCLUDE (event_dt, ta_insert_dt), min(event_dt) AS sale_dt FROM sale_rows GROUP BY ALL)
, span AS (SELECT date_trunc('month', min(event_dt)) AS first_day, last_day(max(event_dt)) AS last_day FROM core_sales)
"""

DAILY_SALES_CALENDAR = f"""{_ALL_FACTS}
, days AS (
    SELECT strftime(day, '%Y%m%d')::INTEGER AS time_day_id, day AS time_day_dt, dayname(day) AS day_name,
        dayofweek(day)::INTEGER AS day_number_in_week, day(day)::INTEGER AS day_number_in_month,
        dayofyear(day)::INTEGER AS day_number_in_year, week(day)::INTEGER AS week_number_in_year,
        isoyear(day)::INTEGER AS year_of_week, max(day) OVER (PARTITION BY yearweek(day)) AS week_ending_dt,
        month(day)::INTEGER AS month_number, monthname(day) AS month_name,
        (count(*) OVER months)::INTEGER AS days_in_month, max(day) OVER months AS month_ending_dt,
        strftime(day, '%Y-%m') AS year_month_descr, quarter(day)::INTEGER AS quarter_number,
        max(day) OVER quarters AS quarter_ending_dt, strftime(min(day) OVER quarters, '%Y-%m') AS quarter_descr,
        year(day)::INTEGER AS year_number, (count(*) OVER years)::INTEGER AS days_in_year,
        max(day) OVER years AS year_ending_dt
    FROM (
        SELECT unnest(range(first_day - INTERVAL 1 YEAR, last_day + INTERVAL 1 YEAR, INTERVAL 1 DAY))::DATE AS day
        FROM span
    )
    WINDOW months AS (PARTITION BY year(day), month(day)), quarters AS (PARTITION BY year(day), quarter(day)),
        years AS (PARTITION BY year(day))
)
SELECT days.*, {_CALENDAR_TOTALS}
FROM days JOIN span ON time_day_dt BETWEEN first_day AND last_day LEFT JOIN all_facts ON sale_dt = time_day_dt
GROUP BY ALL
"""

TIME_OF_DAY_SALES = f"""{_ALL_FACTS}
, seconds AS (
    SELECT row_number() OVER (ORDER BY range)::INTEGER AS time_of_day_id, strftime(range, '%H:%M:%S') AS time_of_day,
        hour(range)::INTEGER AS hour_24, strftime(range, '%I %p') AS hour_12, minute(range)::INTEGER AS minute_of_hour,
        second(range)::INTEGER AS second_of_minute
    FROM range(TIMESTAMP '2000-01-01', TIMESTAMP '2000-01-02', INTERVAL 1 SECOND)
)
SELECT seconds.*, {_CALENDAR_TOTALS} FROM seconds LEFT JOIN all_facts USING (time_of_day_id) GROUP BY ALL
"""

# Opens a WITH clause: every product name, with its category label and whether it is in the training set.
_LABELLED_NAMES = f"""{LINES}
, examples AS (
    SELECT name AS product_name, first(category ORDER BY category IS NULL, votes DESC, category) AS known_category,
        known_category IS NOT NULL AND min(delivered) < DATE '2024-07-01' AS training
    FROM (
        SELECT upper(product_name) AS name, {title('category_name')} AS category, count(*) AS votes,
            min(delivered_on) AS delivered
        FROM lines WHERE product_name IS NOT NULL GROUP BY ALL
    )
    GROUP BY name
)
"""
HELD_OUT_NAMES = f"{_LABELLED_NAMES} SELECT product_name, known_category FROM examples WHERE NOT training"
TRAINING_NAMES = f"{_LABELLED_NAMES} SELECT product_name, known_category FROM examples WHERE training"

HELD_OUT_DEMAND = f"""{_CATEGORISED_FACT}
SELECT prod_category_id, sale_date, (
    SELECT coalesce(sum(quantity), 0)::BIGINT FROM filed
    WHERE filed.prod_category_id = means.prod_category_id AND time_day_id = strftime(sale_date, '%Y%m%d')::INTEGER
) AS actual, baseline
FROM (
    SELECT prod_category_id, sum(quantity) / 699 AS baseline FROM filed
    WHERE time_day_id BETWEEN 20220101 AND 20231130 GROUP BY ALL
) means, (SELECT range::DATE AS sale_date FROM range(DATE '2023-12-01', DATE '2024-01-01', INTERVAL 1 DAY))
"""

AGE_GROUP_SALES = """
SELECT year(event_dt)::INTEGER AS sale_year, coalesce(customer_gender, 'n.a.') AS gender,
    (10 * floor(age / 10))::INTEGER AS age_from, count(*) AS sale_rows, sum(sales_quantity)::BIGINT AS quantity,
    sum(sales_dollar_amount) AS sales_amount
FROM (
    SELECT *, nullif(customer_birth_dt, DATE '1900-01-01') AS born,
        year(event_dt) - year(born) - (strftime(event_dt, '%m%d') < strftime(born, '%m%d'))::INTEGER AS age
    FROM core_sales LEFT JOIN (FROM core_customers WHERE customer_id != -1) USING (customer_id)
)
GROUP BY ALL
"""

MONTHLY_COST_DRIFT = """
WITH daily AS (
    SELECT product_id, event_dt AS booked_on, max(unit_cost_dollar_amount) AS last_cost
    FROM core_sales WHERE unit_cost_dollar_amount IS NOT NULL GROUP BY ALL
), rises AS (
    SELECT event_dt, sales_quantity, unit_cost_dollar_amount::DECIMAL(20, 2) - last_cost AS rise
    FROM core_sales sale ASOF LEFT JOIN daily ON sale.product_id = daily.product_id AND event_dt > booked_on
)
SELECT strftime(event_dt, '%Y_%m') AS year_month, count(*) AS sale_rows, count(rise) AS compared,
    count(*) FILTER (rise > 0) AS dearer, count(*) FILTER (rise < 0) AS cheaper,
    sum(rise * sales_quantity) AS added_cost
FROM rises
GROUP BY ALL
"""
