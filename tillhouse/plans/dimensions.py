"""Star schema dimensions: entities with flattened hierarchies, plus the date and time dimensions.

A dimension with one row per member reuses the entity's surrogate key. A second key would be
redundant and would add one join per dimension to the fact load. Only the product dimension,
which has one row per version, gets its own surrogate key.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.conventions import CORE_SYSTEM, DATE, ID, TEXT, UNKNOWN_ID, UNKNOWN_TEXT
from tillhouse.operators.calendars import (
    DAY_COLUMNS,
    FIRST_CALENDAR_DAY,
    LAST_CALENDAR_DAY,
    TIME_COLUMNS,
    build_date_dimension,
    build_time_dimension,
)
from tillhouse.operators.deltas import ChangeScope, Reference
from tillhouse.operators.joins import lookup
from tillhouse.plans import entities
from tillhouse.plans.entities import Entity
from tillhouse.plans.merged import MergedTable
from tillhouse.plans.run import Changes, LoadRun, Target
from tillhouse.sources.tables import TableSpec

ADDRESS_COLUMNS = {
    "address_descr": TEXT,
    "zip_code": TEXT,
    "city_id": ID,
    "city_name": TEXT,
    "state_id": ID,
    "state_name": TEXT,
}
SUBCATEGORY_COLUMNS = {
    "prod_subcategory_name": TEXT,
    "prod_subcategory_descr": TEXT,
    "prod_category_id": ID,
}
CATEGORY_COLUMNS = {"prod_category_name": TEXT, "prod_category_descr": TEXT}


def with_parent_attributes(
    rows: DataFrame,
    foreign_key: str,
    parents: DataFrame,
    parent_key: str,
    *columns: str,
) -> DataFrame:
    """Join parent `columns` on `foreign_key`. If the parent is missing, the key and columns become null.

    Call `with_defaults` afterwards to fill those nulls with -1 and 'n.a.'. Flatten a hierarchy from
    the top down so that its largest table is joined only once.
    """
    parent_attributes = parents.selectExpr(
        f"{parent_key} AS {foreign_key}", f"{parent_key} AS _found", *columns
    )
    return (
        lookup(rows, parent_attributes, [foreign_key])
        .drop(foreign_key)
        .withColumnRenamed("_found", foreign_key)
    )


def with_defaults(rows: DataFrame) -> DataFrame:
    """Fill nulls with -1 in numeric columns and 'n.a.' in string columns."""
    return rows.fillna(UNKNOWN_ID).fillna(UNKNOWN_TEXT)


def _with_address(
    rows: DataFrame,
    foreign_key: str,
    addresses: DataFrame,
    cities: DataFrame,
    states: DataFrame,
) -> DataFrame:
    cities = with_parent_attributes(
        cities, "state_id", states, "state_id", "state_name"
    )
    addresses = with_parent_attributes(
        addresses, "city_id", cities, "city_id", "city_name", "state_id", "state_name"
    )
    return with_defaults(
        with_parent_attributes(
            rows, foreign_key, addresses, "address_id", *ADDRESS_COLUMNS
        )
    )


def flatten_customers(
    customers: DataFrame, addresses: DataFrame, cities: DataFrame, states: DataFrame
) -> DataFrame:
    """Join customers to their address, city and state."""
    return _with_address(customers, "customer_address_id", addresses, cities, states)


def flatten_stores(
    stores: DataFrame, addresses: DataFrame, cities: DataFrame, states: DataFrame
) -> DataFrame:
    """Join stores to their address, city and state."""
    return _with_address(stores, "store_address_id", addresses, cities, states)


def flatten_products(
    products: DataFrame,
    subcategories: DataFrame,
    categories: DataFrame,
    brands: DataFrame,
) -> DataFrame:
    """Join product versions to their subcategory, category and brand. A null `is_active` defaults to 'Y'."""
    hierarchy = with_parent_attributes(
        subcategories,
        "prod_category_id",
        categories,
        "prod_category_id",
        *CATEGORY_COLUMNS,
    )
    rows = products.fillna("Y", ["is_active"])
    inherited = [*SUBCATEGORY_COLUMNS, *CATEGORY_COLUMNS]
    rows = with_parent_attributes(
        rows, "prod_subcategory_id", hierarchy, "prod_subcategory_id", *inherited
    )
    return with_defaults(
        with_parent_attributes(rows, "brand_id", brands, "brand_id", "brand_name")
    )


def flatten_promotions(
    promotions: DataFrame, categories: DataFrame, channels: DataFrame
) -> DataFrame:
    """Join promotions to their category and channel."""
    rows = with_parent_attributes(
        promotions,
        "promo_category_id",
        categories,
        "promo_category_id",
        "promo_category_name",
    )
    return with_defaults(
        with_parent_attributes(
            rows, "promo_channel_id", channels, "promo_channel_id", "promo_channel_name"
        )
    )


class Dimension(MergedTable):
    """A `star_<entity>` table containing an entity's members and the `inherited` columns of its `parents`.

    `tracked` defaults to the entity's tracked columns. Incremental loads flatten only the members
    that changed or are linked to a changed parent through `references`.
    """

    layer = "dimensions"

    def __init__(
        self,
        entity: Entity,
        *,
        flatten: Callable[..., DataFrame] = with_defaults,
        parents: Sequence[Entity] = (),
        inherited: Mapping[str, str] | None = None,
        keys: Sequence[str] | None = None,
        tracked: Sequence[str] | None = None,
        id_column: str | None = None,
        references: Sequence[Reference] = (),
    ):
        self.entity = entity
        self.key_column = id_column or entity.id_column
        key_schema = {
            self.key_column: ID,
            entity.id_column: ID,
            "origin": TEXT,
            "src_id": TEXT,
        }
        super().__init__(
            f"star_{entity.entity}",
            {**key_schema, **entity.attributes, **(inherited or {})},
            build=flatten,
            inputs=[entity, *parents],
            keys=keys or [entity.id_column],
            tracked=tracked or entity.tracked,
            id_column=id_column,
            with_default_member=True,
            reach=ChangeScope(references=references),
            bucket_by=entity.id_column if entity.spec.bucket_by else None,
        )

    def _storable(self, rows: DataFrame) -> DataFrame:
        return super()._storable(
            rows.filter(f"{self.entity.id_column} != {UNKNOWN_ID}")
        )

    def _derived_columns(self) -> dict[str, Column]:
        return {
            "source_system": F.lit(CORE_SYSTEM),
            "source_table": F.lit(self.entity.name),
        }


def _dimension_with_address(
    entity: Entity,
    flatten: Callable[..., DataFrame],
    address_key: str,
    id_column: str | None = None,
) -> Dimension:
    """Build a dimension that tracks changes to each member's address, city and state through `address_key`."""
    references = [
        Reference(entity, entities.ADDRESSES, {address_key: "address_id"}),
        Reference(entities.ADDRESSES, entities.CITIES, {"city_id": "city_id"}),
        Reference(entities.CITIES, entities.STATES, {"state_id": "state_id"}),
    ]
    return Dimension(
        entity,
        flatten=flatten,
        parents=[reference.parent for reference in references],
        inherited=ADDRESS_COLUMNS,
        tracked=[*entity.tracked, *ADDRESS_COLUMNS],
        id_column=id_column,
        references=references,
    )


def customer_dimension(id_column: str | None = None) -> Dimension:
    """Build the customer dimension. Pass a surrogate `id_column` if another system assigns the customer ids."""
    return _dimension_with_address(
        entities.CUSTOMERS, flatten_customers, "customer_address_id", id_column
    )


CUSTOMERS = customer_dimension()
EMPLOYEES = Dimension(entities.EMPLOYEES)
PAYMENT_METHODS = Dimension(entities.PAYMENT_METHODS)
PRODUCTS = Dimension(
    entities.PRODUCTS,
    flatten=flatten_products,
    parents=[entities.SUBCATEGORIES, entities.CATEGORIES, entities.BRANDS],
    inherited={**SUBCATEGORY_COLUMNS, **CATEGORY_COLUMNS, "brand_name": TEXT},
    keys=["product_id", "start_dt"],
    tracked=["end_dt", "is_active"],
    id_column="product_surr_id",
)
PROMOTIONS = Dimension(
    entities.PROMOTIONS,
    flatten=flatten_promotions,
    parents=[entities.PROMO_CATEGORIES, entities.PROMO_CHANNELS],
    inherited={"promo_category_name": TEXT, "promo_channel_name": TEXT},
)
SALES_CHANNELS = Dimension(entities.SALES_CHANNELS)
STORES = _dimension_with_address(entities.STORES, flatten_stores, "store_address_id")
SUPPLIERS = Dimension(entities.SUPPLIERS)

ALL = (
    CUSTOMERS,
    EMPLOYEES,
    PAYMENT_METHODS,
    PRODUCTS,
    PROMOTIONS,
    SALES_CHANNELS,
    STORES,
    SUPPLIERS,
)


class DateDimension(Target):
    """The date dimension, extended as needed through the end of the year after the run date."""

    def load(self, run: LoadRun) -> Changes:
        table = self.table(run.warehouse)
        last_day = max(LAST_CALENDAR_DAY, date(run.run_date.year + 1, 12, 31))
        if table.marks.get("last_day", "") < last_day.isoformat():
            days = build_date_dimension(
                run.warehouse.spark, FIRST_CALENDAR_DAY, last_day
            )
            table.replace(
                days.withColumn("ta_insert_dt", F.lit(run.run_date)),
                {"last_day": last_day.isoformat()},
            )
        return Changes()


class TimeDimension(Target):
    """The time-of-day dimension, which is written once."""

    def load(self, run: LoadRun) -> Changes:
        table = self.table(run.warehouse)
        if not table.exists:
            table.replace(
                build_time_dimension(run.warehouse.spark).withColumn(
                    "ta_insert_dt", F.lit(run.run_date)
                )
            )
        return Changes()


DAYS = DateDimension(
    TableSpec(name="star_days", columns={**DAY_COLUMNS, "ta_insert_dt": DATE})
)
TIMES = TimeDimension(
    TableSpec(name="star_times", columns={**TIME_COLUMNS, "ta_insert_dt": DATE})
)
CALENDARS = (DAYS, TIMES)
