"""State, city, address and store member builders."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.conventions import MONEY, UNKNOWN_ID, UNKNOWN_TEXT
from tillhouse.functions.cells import as_date, as_number, coalesce_unknown_date
from tillhouse.functions.cleansing import clean_phone
from tillhouse.functions.text import title_case
from tillhouse.operators.joins import lookup
from tillhouse.operators.rows import deduplicate_by_max
from tillhouse.plans.members.resolution import (
    IS_KNOWN,
    MEMBER_KEY,
    member_key_exprs,
    surviving_value,
    with_conformed_member_id,
    with_member_id,
    resolve_members,
)


def state_members(addresses: DataFrame, state_map: DataFrame) -> DataFrame:
    """Build state members. Unrecognised values are kept as feed-specific members for traceability."""
    source_states = addresses.select("feed", "state").dropna().distinct()
    state_lookup = state_map.selectExpr(
        "feed", "src_state AS state", "state_id", "state_name"
    )
    return (
        lookup(source_states, state_lookup, ["feed", "state"])
        .selectExpr(
            *member_key_exprs("state_id", ["state"]),
            "coalesce(state_name, state) AS state_name",
        )
        .distinct()
    )


def _with_mapped_city(df: DataFrame, city_map: DataFrame) -> DataFrame:
    city_lookup = city_map.selectExpr(
        "feed",
        "src_city AS city",
        "src_state AS state",
        "conformed_id AS mapped_city",
        "city_name",
        "state_id AS mapped_state",
        "state_name",
    )
    return lookup(df, city_lookup, ["feed", "city", "state"])


def city_members(
    addresses: DataFrame, city_map: DataFrame, states: DataFrame
) -> DataFrame:
    """Build city members with their state ids. A city without a state becomes a feed-specific member."""
    cities = _with_mapped_city(
        addresses.select("feed", "city", "state").filter("city IS NOT NULL"), city_map
    ).selectExpr(
        *member_key_exprs("mapped_city", ["city"]),
        "coalesce(city_name, city) AS city_name",
        "mapped_state",
    )
    return with_conformed_member_id(
        deduplicate_by_max(cities, MEMBER_KEY, ["mapped_state"]),
        "mapped_state",
        states,
        "state_id",
    )


def address_members(
    addresses: DataFrame, address_map: DataFrame, city_map: DataFrame, cities: DataFrame
) -> DataFrame:
    """Build address members, using the latest non-null city for each address."""
    resolved = resolve_members(
        addresses,
        address_map,
        ["address_src_id", "street"],
        "street AS mapped_street",
        "zip",
    )
    city_fields_sql = ", ".join(
        [
            "last_seen",
            "coalesce(city_name, city)",
            f"if(mapped_state != {UNKNOWN_ID}, state_name, '{UNKNOWN_TEXT}')",
            *member_key_exprs("mapped_city", ["city"], prefix="city_"),
        ]
    )
    members = (
        _with_mapped_city(resolved.filter(IS_KNOWN), city_map)
        .groupBy(*MEMBER_KEY)
        .agg(
            surviving_value("mapped_street", "upper(street)").alias("address_descr"),
            surviving_value("zip", "NULL").alias("zip_code"),
            F.expr(f"max(if(city IS NULL, NULL, struct({city_fields_sql}))) AS latest"),
        )
        .selectExpr("* EXCEPT (latest)", "latest.city_origin", "latest.city_src_id")
    )
    return with_member_id(members, cities, "city_id", prefix="city_")


def with_address_id(
    df: DataFrame, address_map: DataFrame, addresses: DataFrame
) -> DataFrame:
    """Resolve a feed's `address_src_id` to the stored `address_id` via the address map, or -1 if unmatched."""
    address_lookup = address_map.selectExpr(
        "feed", "src_id AS address_src_id", "conformed_id AS mapped_address"
    )
    joined = lookup(df, address_lookup, ["feed", "address_src_id"])
    return with_conformed_member_id(joined, "mapped_address", addresses, "address_id")


def get_latest_stores(stores: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the latest cleaned record for each store, including that record's `extra_columns`."""
    cleaned = stores.filter("store_key IS NOT NULL").select(
        F.expr("feed AS origin"),
        F.expr("store_key AS src_id"),
        "last_seen",
        title_case("store_name").alias("store_name"),
        "address_src_id",
        "build_num",
        "store_email",
        clean_phone("store_phone").alias("store_phone_num"),
        coalesce_unknown_date(as_date("store_opening_date")).alias("opening_dt"),
        F.coalesce(as_number("floor_space"), F.lit(0).cast(MONEY)).alias("floor_space"),
        *extra_columns,
    )
    return deduplicate_by_max(cleaned.fillna(UNKNOWN_TEXT), MEMBER_KEY, ["last_seen"])


def store_members(
    stores: DataFrame, address_map: DataFrame, addresses: DataFrame
) -> DataFrame:
    """Build store members with their address ids."""
    stores_with_address = with_address_id(stores, address_map, addresses)
    return get_latest_stores(stores_with_address, "address_id").withColumnRenamed(
        "address_id", "store_address_id"
    )
