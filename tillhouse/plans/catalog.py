"""Build a product catalog from nested, numbered free-text lists."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.cells import as_number
from tillhouse.functions.text import strip
from tillhouse.operators.joins import lookup
from tillhouse.operators.keys import with_sequential_ids
from tillhouse.operators.rows import deduplicate_by_max
from tillhouse.sources.scratch import materialize

# Characters to strip from around the name in a line such as '12. "Kelmir"'.
LIST_MARKER_CHARS = '0123456789. "'

# Matches the letters and currency symbol to remove from a price such as 'about $19.85'.
PRICE_STRIP_PATTERN = "[$a-zA-Z]"


def parse_list_entries(lists: DataFrame) -> DataFrame:
    """Return one row per line that is non-empty after stripping list markers; `line_no` counts all lines."""
    return (
        lists.filter("list_kind != 'price'")
        .selectExpr(
            "* EXCEPT (body)", r"posexplode(split(body, '\n')) AS (line_no, entry)"
        )
        .withColumns(
            {
                "line_no": F.expr("line_no + 1"),
                "entry": strip("entry", LIST_MARKER_CHARS),
            }
        )
        .filter("entry != ''")
    )


def build_product_catalog(lists: DataFrame) -> DataFrame:
    """Return one row per complete category, subcategory and product path, with ids assigned in list order."""
    entries = materialize(parse_list_entries(lists))

    def select_level(kind: str, level: str, parent: str | None = None) -> DataFrame:
        parent_key_exprs = (
            [f"parent_list_id AS {parent}_list", f"parent_line_no AS {parent}_line"]
            if parent
            else []
        )
        level_exprs = [
            f"list_id AS {level}_list",
            f"line_no AS {level}_line",
            f"entry AS {level}",
        ]
        return entries.filter(f"list_kind = '{kind}'").selectExpr(
            *level_exprs, *parent_key_exprs
        )

    def get_keys(level: str) -> list[str]:
        return [f"{level}_list", f"{level}_line"]

    # If a product has several prices, use the one with the lowest list id.
    prices = lists.filter("list_kind = 'price'").select(
        F.expr("parent_list_id AS product_list"),
        F.expr("parent_line_no AS product_line"),
        F.expr("~list_id AS precedence"),
        as_number(F.trim(F.regexp_replace("body", PRICE_STRIP_PATTERN, ""))).alias(
            "price"
        ),
    )
    categories = with_sequential_ids(
        select_level("categories", "category"), get_keys("category"), "category_id"
    )
    subcategories = lookup(
        select_level("subcategories", "subcategory", parent="category"),
        categories,
        get_keys("category"),
        "inner",
    )
    products = lookup(
        select_level("products", "product", parent="subcategory"),
        subcategories,
        get_keys("subcategory"),
        "inner",
    )
    products = lookup(
        products,
        deduplicate_by_max(prices, get_keys("product"), ["precedence"]),
        get_keys("product"),
    )
    catalog = with_sequential_ids(
        products,
        [*get_keys("category"), *get_keys("subcategory"), *get_keys("product")],
        "product_id",
    )
    return catalog.select(
        "product_id", "category_id", "category", "subcategory", "product", "price"
    )
