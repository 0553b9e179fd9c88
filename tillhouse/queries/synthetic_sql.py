"""DuckDB SQL for the catalogue jobs in `synthetic`."""

from tillhouse.queries.lines_sql import valid_number

LIST_ENTRIES = """
SELECT list_id, line_no::INTEGER AS line_no, list_kind, trim(line, '0123456789. "') AS entry
FROM (
    SELECT list_id, list_kind, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
    FROM (SELECT *, string_split(body, chr(10)) AS lines FROM catalog_lists WHERE list_kind != 'price')
)
WHERE entry != ''
"""

PRODUCT_CATALOG = f"""
WITH entries AS (
    SELECT *, row_number() OVER (PARTITION BY list_kind ORDER BY list_id, line_no) AS place
    FROM ({LIST_ENTRIES}) JOIN catalog_lists USING (list_id, list_kind)
), prices AS (
    SELECT DISTINCT ON (parent_list_id, parent_line_no) parent_list_id, parent_line_no,
        trim(regexp_replace(body, '[$a-zA-Z]', '', 'g'), ' ') AS figure
    FROM catalog_lists WHERE list_kind = 'price' ORDER BY list_id
)
SELECT row_number() OVER (ORDER BY c.place, s.place, p.place) AS product_id, c.place AS category_id,
    c.entry AS category, s.entry AS subcategory, p.entry AS product, {valid_number('figure')} AS price
FROM entries c
JOIN entries s ON s.parent_list_id = c.list_id AND s.parent_line_no = c.line_no
JOIN entries p ON p.parent_list_id = s.list_id AND p.parent_line_no = s.line_no
LEFT JOIN prices ON prices.parent_list_id = p.list_id AND prices.parent_line_no = p.line_no
WHERE c.list_kind = 'categories' AND s.list_kind = 'subcategories' AND p.list_kind = 'products'
"""
