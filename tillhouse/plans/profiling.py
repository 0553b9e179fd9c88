"""Pre-load data quality screens for the raw feeds, and quarantine for rows that would break a load."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.concurrency import map_concurrently
from tillhouse.functions.cells import as_integer
from tillhouse.functions.cleansing import PHONE_DIGITS
from tillhouse.operators import screens
from tillhouse.operators.keys import with_sequential_ids
from tillhouse.operators.rows import union_by_name
from tillhouse.operators.screens import DependencyRule, find_dependency_violations
from tillhouse.sources.feeds import OFFLINE, ONLINE, Feed
from tillhouse.sources.parquet import write_table
from tillhouse.sources.settings import rebind_to_session, with_concurrent_writers

Feeds = Mapping[Feed, DataFrame]

PHONE_COLUMNS = ("employee_phone", "store_phone", "customer_phone", "supplier_phone")

# Field -> (source column, maximum length accepted by downstream systems).
MAX_TEXT_LENGTHS = {
    "product": ("product_name", 70),
    "brand": ("brand_name", 70),
    "supplier": ("supplier_name", 70),
    "category": ("category_name", 50),
    "subcategory": ("subcategory", 50),
    "promotion": ("promo_name", 100),
    "street": ("street", 50),
    "city": ("city", 30),
}

# Entity -> (feed, key column, case-sensitive attributes, case-insensitive attributes).
# Each attribute should be functionally dependent on the key.
KEYED_ATTRIBUTES = {
    "customer": (
        ONLINE,
        "cust_id",
        [
            "cust_full_name",
            "cust_phone",
            "cust_email",
            "cust_gender",
            "cust_birthdate",
            "user_registration",
            "cust_address_id",
            "cust_city",
            "cust_state",
            "cust_postal_code",
            "cust_street_num",
            "cust_street_name",
        ],
        [],
    ),
    "employee": (
        OFFLINE,
        "empl_id",
        ["empl_date_of_birth", "empl_phone", "empl_role"],
        ["empl_full_name", "empl_gender", "empl_email"],
    ),
    "address": (
        OFFLINE,
        "address_id",
        [],
        ["city", "state", "postal_code", "street_num", "street"],
    ),
}

_ADDRESS_ATTRIBUTES = ("street", "city", "state", "postal_code")
ADDRESS_SOURCE_COLUMNS = ("address_src_id", *_ADDRESS_ATTRIBUTES)
ADDRESS_RULES = (
    DependencyRule("street_in_many_cities", ["street"], ["city"]),
    DependencyRule("city_in_many_states", ["city"], ["state"]),
    DependencyRule("address_with_many_ids", _ADDRESS_ATTRIBUTES, ["address_src_id"]),
    DependencyRule("id_with_many_addresses", ["address_src_id"], _ADDRESS_ATTRIBUTES),
)

PRODUCT_SOURCE_COLUMNS = (
    "product_src_id",
    "product_name",
    "subcategory",
    "category_name",
)

# These rules run on the union of both feeds, so a limit of two allows one value per feed.
PRODUCT_RULES = (
    DependencyRule(
        "subcategory_in_many_categories", ["subcategory"], ["category_name"]
    ),
    DependencyRule("name_with_many_ids", ["product_name"], ["product_src_id"], limit=2),
    DependencyRule("id_with_many_names", ["product_src_id"], ["product_name"], limit=2),
    DependencyRule(
        "id_in_many_subcategories", ["product_src_id"], ["subcategory"], limit=2
    ),
)

# Written to the time column by POS terminals that have no clock; treated as midnight.
TIME_PLACEHOLDER = "time"


def _screen_each_feed(
    feeds: Feeds, screen: Callable[[Feed, DataFrame], DataFrame]
) -> DataFrame:
    return union_by_name(
        screen(feed, df).selectExpr(f"'{feed.name}' AS feed", "*")
        for feed, df in feeds.items()
    )


def null_screen(feeds: Feeds) -> DataFrame:
    """Count the nulls in every column of each feed."""
    return _screen_each_feed(
        feeds, lambda feed, df: screens.count_nulls(df, feed.cells)
    )


def cardinality_screen(feeds: Feeds) -> DataFrame:
    """Estimate each column's distinct count, to help identify keys and size dimensions."""
    return _screen_each_feed(
        feeds, lambda feed, df: screens.estimate_distinct_counts(df, feed.cells)
    )


def column_summaries(feeds: Feeds) -> DataFrame:
    """Compute mergeable counts, bounds and sketches for every column of each feed."""
    return _screen_each_feed(
        feeds, lambda feed, df: screens.summarise_columns(df, feed.cells)
    )


def type_screen(feeds: Feeds) -> DataFrame:
    """Count the values in each typed column that can and cannot be parsed as its declared type."""
    return _screen_each_feed(
        feeds, lambda feed, df: screens.count_type_validity(df, feed.cell_types)
    )


def phone_screen(feeds: Feeds) -> DataFrame:
    """Find phone numbers that do not have ten digits."""
    findings = _screen_each_feed(
        feeds,
        lambda feed, df: screens.find_digit_count_mismatches(
            df, feed.cells_for(PHONE_COLUMNS), PHONE_DIGITS
        ),
    )
    return findings.withColumnRenamed("cell_text", "phone")


def text_length_screen(feeds: Feeds) -> DataFrame:
    """Find values that exceed their field's maximum length."""
    field_exprs = [
        f"{column} AS {field}" for field, (column, _) in MAX_TEXT_LENGTHS.items()
    ]
    limits = {field: limit for field, (_, limit) in MAX_TEXT_LENGTHS.items()}
    findings = _screen_each_feed(
        feeds,
        lambda feed, df: screens.find_overlong_values(
            feed.align(df).selectExpr(*field_exprs), limits
        ),
    )
    return findings.withColumnRenamed("column_name", "field")


def key_consistency_screen(feeds: Feeds) -> DataFrame:
    """Find customer, employee and address ids with conflicting attribute values."""
    return find_inconsistent_keys(
        {entity: feeds[feed] for entity, (feed, *_) in KEYED_ATTRIBUTES.items()}
    )


def find_inconsistent_keys(entity_dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Run the `key_consistency_screen` checks on one DataFrame of source columns per entity."""
    findings = []
    for entity, (_, key, case_sensitive, case_insensitive) in KEYED_ATTRIBUTES.items():
        normalised = entity_dfs[entity].selectExpr(
            key,
            *case_sensitive,
            *[f"upper({column}) AS {column}" for column in case_insensitive],
        )
        rules = [
            DependencyRule(column, [key], [column])
            for column in (*case_sensitive, *case_insensitive)
        ]
        violations = find_dependency_violations(
            normalised.filter(f"{key} IS NOT NULL"), rules
        )
        findings.append(
            violations.selectExpr(
                f"'{entity}' AS entity",
                "subject AS src_id",
                "rule AS attribute",
                "value_count",
            )
        )
    return union_by_name(findings)


def address_hierarchy_screen(feeds: Feeds) -> DataFrame:
    """Find streets, cities and address ids in the online feed that have more than one parent."""
    return find_dependency_violations(ONLINE.rename(feeds[ONLINE]), ADDRESS_RULES)


def product_hierarchy_screen(feeds: Feeds) -> DataFrame:
    """Find subcategories, product names and product ids with too many parents, ignoring case."""
    uppercase_exprs = [
        f"upper({column}) AS {column}" for column in PRODUCT_SOURCE_COLUMNS
    ]
    combined = union_by_name(
        feed.rename(df).selectExpr(*uppercase_exprs) for feed, df in feeds.items()
    )
    return find_dependency_violations(combined, PRODUCT_RULES).filter(
        "subject IS NOT NULL"
    )


# Screen name -> (screen function, SQL expression summed to count its findings).
PROFILE_SCREENS = {
    "screen_nulls": (null_screen, "null_count"),
    "screen_types": (type_screen, "invalid_count"),
    "screen_phone_lengths": (phone_screen, "line_count"),
    "screen_key_consistency": (key_consistency_screen, "1"),
    "screen_address_hierarchy": (address_hierarchy_screen, "1"),
    "screen_product_hierarchy": (product_hierarchy_screen, "1"),
}


def profile(feeds: Feeds, output_dir: str) -> DataFrame:
    """Run all `PROFILE_SCREENS`, write findings to `<output_dir>/<screen>`, and return a pass/fail summary."""
    screen_fns = {
        name: partial(screen, feeds) for name, (screen, _) in PROFILE_SCREENS.items()
    }
    return write_screen_findings(feeds[OFFLINE].sparkSession, screen_fns, output_dir)


def write_screen_findings(
    spark: SparkSession,
    screen_fns: Mapping[str, Callable[[], DataFrame]],
    output_dir: str,
) -> DataFrame:
    """Run a subset of `PROFILE_SCREENS` concurrently, write their findings, and return the counts per screen."""

    def run_screen(name: str) -> DataFrame:
        findings, (_, count_expr) = (
            write_table(screen_fns[name](), f"{output_dir}/{name}"),
            PROFILE_SCREENS[name],
        )
        return findings.selectExpr(
            f"'{name}' AS screen", f"coalesce(sum({count_expr}), 0) AS findings"
        )

    totals = map_concurrently(spark, run_screen, screen_fns)
    return union_by_name(totals).selectExpr("*", "findings = 0 AS passed")


def write_address_listings(lines: DataFrame, output_dir: str) -> DataFrame:
    """Write sorted `addresses` and per-feed `cities` listings for review, and return the address listing."""
    columns = ["address_id", "city", "state", "postal_code", "street_num", "street"]

    def write_addresses() -> DataFrame:
        distinct_addresses = (
            lines.withColumnRenamed("address_src_id", "address_id")
            .select(*columns)
            .distinct()
        )
        numbered = with_sequential_ids(
            distinct_addresses, [as_integer("address_id"), *columns], "row_no"
        )
        return write_table(
            numbered.select("row_no", *columns).orderBy("row_no"),
            f"{output_dir}/addresses",
        )

    def write_cities() -> DataFrame:
        cities = lines.select("city", "state", "feed").distinct()
        return write_table(
            cities.orderBy(*map(F.asc_nulls_last, cities.columns)),
            f"{output_dir}/cities",
        )

    return map_concurrently(
        lines.sparkSession, lambda write: write(), [write_addresses, write_cities]
    )[0]


def _invalid_column_names(feed: Feed) -> Column:
    date_column, time_column = feed.cells_for(["sale_date", "sale_time"])
    check_conditions = {
        date_column: "true",
        time_column: f"{time_column} != '{TIME_PLACEHOLDER}'",
    }
    invalid_names = [
        F.when(
            F.expr(check_conditions.get(column, f"{column} IS NOT NULL"))
            & F.isnull(f"typed_{column}"),
            column,
        )
        for column in sorted(feed.cell_types)
    ]
    return F.concat_ws(",", *invalid_names)


def validate(feeds: Feeds, output_dir: str) -> DataFrame:
    """Partition each feed's rows into `<feed>/verdict=accepted` and `<feed>/verdict=quarantine` in one pass.

    Each row is written with its raw columns, their parsed values as `typed_<column>`, and `bad_columns`.
    A value is invalid if it is non-null but cannot be parsed; a missing sale date is also invalid.
    The result contains all rows, with parsed values and the shared column names.
    Tasks write to both partitions as they read, without buffering rows.
    """
    spark = next(iter(feeds.values())).sparkSession
    writer_session = with_concurrent_writers(spark, 2)

    def validate_feed(feed: Feed) -> DataFrame:
        typed_columns = {
            f"typed_{column}": column_type.read(column)
            for column, column_type in feed.cell_types.items()
        }
        validated = (
            rebind_to_session(writer_session, feeds[feed])
            .withColumns({"event_time": feed.event_time(), **typed_columns})
            .withColumn("bad_columns", _invalid_column_names(feed))
            .withColumn(
                "verdict", F.expr("if(bad_columns = '', 'accepted', 'quarantine')")
            )
        )
        written = rebind_to_session(
            spark,
            write_table(validated, f"{output_dir}/{feed.name}", partition_by="verdict"),
        )
        return feed.rename(
            written.drop(*feed.cell_types).withColumnsRenamed(
                dict(zip(typed_columns, feed.cell_types))
            )
        )

    return union_by_name(map_concurrently(spark, validate_feed, feeds))
