"""DuckDB SQL for the jobs in `operations`."""

from tillhouse.queries.entities_sql import CUSTOMER_CONTACT
from tillhouse.queries.lines_sql import LINES, latest_first, valid_number

LATEST_STEPS = "SELECT * FROM load_log QUALIFY rank() OVER (PARTITION BY procedure_name ORDER BY start_time DESC) = 1"

STEP_TOTALS = """
SELECT layer_name, procedure_name, count(*) AS step_count, count(*) FILTER (error_flag = 'Y') AS failed_steps,
    sum(rows_inserted)::BIGINT AS rows_inserted, sum(rows_updated)::BIGINT AS rows_updated,
    sum(run_time_sec)::DECIMAL(18, 6) AS run_seconds
FROM load_log GROUP BY ALL
"""

_WATERMARKED_LINES = f"""{LINES}
, deliveries AS (
    SELECT feed, delivered_on, max(event_time) AS latest FROM lines GROUP BY ALL
), marks AS (
    SELECT this.feed, this.delivered_on,
        greatest(max(earlier.latest) FILTER (earlier.feed = this.feed), TIMESTAMP '1900-01-01') AS own_mark,
        greatest(max(earlier.latest), TIMESTAMP '1900-01-01') AS shared_mark
    FROM deliveries this LEFT JOIN deliveries earlier ON earlier.delivered_on < this.delivered_on GROUP BY ALL
), marked AS (SELECT * FROM lines JOIN marks USING (feed, delivered_on))
"""

WATERMARK_HISTORY = f"""{_WATERMARKED_LINES}
SELECT feed, delivered_on, own_mark AS mark_before, greatest(own_mark, max(event_time)) AS mark_after,
    count(*) FILTER (event_time > own_mark) AS staged_lines, count(*) FILTER (event_time <= own_mark) AS late_lines,
    count(*) FILTER (event_time IS NULL) AS undated_lines
FROM marked GROUP BY feed, delivered_on, own_mark
"""

SHARED_WATERMARK_LOSSES = f"""{_WATERMARKED_LINES}
SELECT feed, delivered_on, shared_mark, count(*) FILTER (lost) AS lost_lines,
    coalesce(sum({valid_number('amount')}) FILTER (lost), 0)::DECIMAL(38, 2) AS lost_amount
FROM (SELECT *, event_time > own_mark AND event_time <= shared_mark AS lost FROM marked) GROUP BY ALL
"""

CUSTOMER_MERGE_COUNTS = f"""{LINES}
, sent AS (
    SELECT DISTINCT ON (delivered_on, customer_key) delivered_on, customer_key, {CUSTOMER_CONTACT},
        coalesce(address_id, 'n.a.') AS address
    FROM lines WHERE customer_key IS NOT NULL ORDER BY {latest_first('first_name', 'last_name', 'phone', 'address')}
), compared AS (
    SELECT delivered_on, [first_name, last_name, phone, address] AS now,
        lag(now) OVER (PARTITION BY customer_key ORDER BY delivered_on) AS before
    FROM sent
)
SELECT delivered_on, count(now) - count(before) AS inserted, count(*) FILTER (now != before) AS updated,
    count(*) FILTER (now = before) AS unchanged,
    (SELECT count(DISTINCT customer_key) FROM sent WHERE sent.delivered_on <= days.delivered_on) AS stored_after
FROM (SELECT DISTINCT delivered_on FROM online_feed) days LEFT JOIN compared USING (delivered_on)
GROUP BY days.delivered_on
"""

SORTED_AMOUNTS = f"""{LINES}
SELECT feed, delivered_on, list(value ORDER BY value) AS amounts
FROM (SELECT *, {valid_number('amount')} AS value FROM lines) WHERE value IS NOT NULL GROUP BY ALL
"""

DUPLICATE_LINE_COUNTS = f"""{LINES}
SELECT feed, delivered_on, count(*) AS line_count, count(*) FILTER (in_feed = 1) AS new_lines,
    count(DISTINCT all_cells) - new_lines AS resent_lines, line_count - count(DISTINCT all_cells) AS repeated_lines
FROM (SELECT *, row_number() OVER (PARTITION BY feed, all_cells ORDER BY delivered_on) AS in_feed FROM lines)
GROUP BY feed, delivered_on
"""

UNIFIED_FEED = f"""{LINES}
SELECT feed, receipt, sale_date, sale_time, customer_key, employee_key, store_key,
    if(feed = 'online', 'card', payment_type) AS payment_type, address_id, city, state, postal_code, street,
    promotion_id, promotion_name, discount, product_id, product_name, category_id, category_name, subcategory,
    brand_id, brand_name, supplier_id, supplier_name, unit_cost, unit_price, quantity, amount
FROM lines
"""
