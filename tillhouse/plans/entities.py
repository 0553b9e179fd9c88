"""Normalised layer: sixteen entity tables with surrogate keys, lineage, foreign keys and default members."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.conventions import DATE, ID, INT, MAPPED, MONEY, TEXT, UNKNOWN_TEXT
from tillhouse.functions.packages import PACKAGE_COLUMNS
from tillhouse.operators.deltas import ChangeScope, Reference
from tillhouse.operators.joins import filter_by_keys
from tillhouse.operators.merge import find_new_rows
from tillhouse.operators.versions import (
    merge_versions,
    build_history,
    find_new_versions,
)
from tillhouse.plans import maps, sightings
from tillhouse.plans.members import people, places, products, trade
from tillhouse.plans.members.resolution import named_members
from tillhouse.plans.merged import (
    PERIOD_COLUMNS,
    MergedTable,
    build_lineage_columns,
    with_origin,
)
from tillhouse.plans.run import LoadRun, Target
from tillhouse.sources.warehouse import Warehouse


class Entity(MergedTable):
    """SCD Type 1 table `core_<entity>`, whose `tracked` attributes are overwritten on change.

    The surrogate key is `<prefix>_id`, and the natural key is the source system plus `<prefix>_src_id`.
    `key_map` is the mapping table that supplies the conformed members. An entity too large to broadcast can be
    `bucketed` by source id, which is the join key for sales.
    """

    layer = "entities"

    def __init__(
        self,
        entity: str,
        prefix: str,
        attributes: Mapping[str, str],
        *,
        build: Callable[..., DataFrame],
        inputs: Sequence[Target] = (),
        tracked: Sequence[str] = (),
        key_map: Target | None = None,
        keys: Sequence[str] | None = None,
        reach: ChangeScope | None = None,
        bucketed: bool = False,
    ):
        self.entity = entity
        self.attributes = attributes
        self.key_map = key_map
        self.src_id_column = f"{prefix}_src_id"
        super().__init__(
            f"core_{entity}",
            {f"{prefix}_id": ID, self.src_id_column: TEXT, **attributes},
            build=build,
            inputs=inputs,
            keys=keys or ["source_system", self.src_id_column],
            tracked=tracked,
            id_column=f"{prefix}_id",
            with_default_member=True,
            reach=reach,
            bucket_by=self.src_id_column if bucketed else None,
        )

    def read(self, warehouse: Warehouse, since: int = 0) -> DataFrame:
        return with_origin(super().read(warehouse, since), self.src_id_column)

    def members(self, warehouse: Warehouse) -> DataFrame:
        """Like `read`, but guaranteed to return one row per id."""
        return self.read(warehouse)

    def _derived_columns(self) -> dict[str, Column]:
        map_name = self.key_map.name if self.key_map else UNKNOWN_TEXT
        return {
            self.src_id_column: F.col("src_id"),
            **build_lineage_columns("origin", map_name),
        }


class StaticEntity(Entity):
    """Entity with fixed members keyed by name. Only new names are inserted, compared case-insensitively."""

    def _build(self, run: LoadRun, inputs: Sequence[DataFrame]) -> DataFrame:
        (name_column,) = self.keys
        stored = self.read(run.warehouse).select(
            F.lower(name_column).alias(name_column)
        )
        return find_new_rows(self.build(run.warehouse.spark), stored, [name_column])


class VersionedProductEntity(Entity):
    """SCD Type 2 product entity. A version is added whenever a product is sold under a new name."""

    @property
    def source_keys(self) -> Sequence[str]:
        return [*self.keys, "product_name"]

    @property
    def row_key(self) -> Sequence[str]:
        return [self.id_column, "start_dt"]

    def members(self, warehouse: Warehouse) -> DataFrame:
        return self.read(warehouse).filter("is_active = 'Y'")

    def _storable(self, df: DataFrame) -> DataFrame:
        return super()._storable(df).drop("end_dt", "is_active")

    def _first_rows(self, source: DataFrame) -> DataFrame:
        return super()._first_rows(build_history(source, self.keys, "product_name"))

    def _counterparts(self, stored: DataFrame, source: DataFrame) -> DataFrame:
        return filter_by_keys(
            stored,
            [self.id_column],
            super()._counterparts(stored, source).select(self.id_column),
        )

    def _needs_id(self) -> Column:
        return F.isnull(self.id_column)

    def _changes(
        self, stored: DataFrame, source: DataFrame, adopted: bool
    ) -> DataFrame:
        return find_new_versions(
            stored, source, self.keys, self.id_column, "product_name"
        )

    def _apply(self, stored: DataFrame, changes: DataFrame, max_id: int) -> DataFrame:
        return merge_versions(
            stored, changes, self.keys, self.id_column, "product_name", max_id
        )


def _named_entity(entity: str, subject: str, source: Target, key_map: Target) -> Entity:
    name_column = f"{subject}_name"
    build = partial(named_members, subject=subject)
    return Entity(
        entity,
        subject,
        {name_column: TEXT},
        build=build,
        inputs=[source, key_map],
        tracked=[name_column],
        key_map=key_map,
    )


def _scope_by_member(
    source: Target, key_map: Target, src_id: str, fallback: str
) -> ChangeScope:
    """Scope a change to all source records with the same conformed id, or the same `fallback` if they have no id."""
    map_ref = Reference(
        source, key_map, {"feed": "feed", src_id: "src_id"}, together_by="conformed_id"
    )
    return ChangeScope(
        ["feed", src_id, f"if({src_id} IS NULL, {fallback}, NULL)"], [map_ref]
    )


def _scope_by_key_and_address(source: Target, key: str) -> ChangeScope:
    """Scope a change to all source records with the same `key`, including when an address they reference changes."""
    map_ref = Reference(
        source, maps.ADDRESSES, {"feed": "feed", "address_src_id": "src_id"}
    )
    entity_ref = Reference(
        maps.ADDRESSES,
        ADDRESSES,
        {f"'{MAPPED}'": "origin", "string(conformed_id)": "src_id"},
    )
    return ChangeScope([key], [map_ref, entity_ref])


STATES = Entity(
    "states",
    "state",
    {"state_name": TEXT},
    build=places.state_members,
    inputs=[sightings.ADDRESSES, maps.STATES],
    tracked=["state_name"],
    key_map=maps.STATES,
)
CITIES = Entity(
    "cities",
    "city",
    {"city_name": TEXT, "state_id": ID},
    build=places.city_members,
    inputs=[sightings.ADDRESSES, maps.CITIES, STATES],
    tracked=["city_name", "state_id"],
    key_map=maps.CITIES,
)
ADDRESSES = Entity(
    "addresses",
    "address",
    {"address_descr": TEXT, "city_id": ID, "zip_code": TEXT},
    build=places.address_members,
    inputs=[sightings.ADDRESSES, maps.ADDRESSES, maps.CITIES, CITIES],
    tracked=["address_descr", "zip_code"],
    key_map=maps.ADDRESSES,
    reach=_scope_by_member(
        sightings.ADDRESSES, maps.ADDRESSES, "address_src_id", "street"
    ),
)
CUSTOMERS = Entity(
    "customers",
    "customer",
    {
        "customer_first_name": TEXT,
        "customer_last_name": TEXT,
        "customer_phone_num": TEXT,
        "customer_email": TEXT,
        "customer_gender": TEXT,
        "customer_birth_dt": DATE,
        "account_reg_dt": DATE,
        "customer_address_id": ID,
    },
    build=people.customer_members,
    inputs=[sightings.CUSTOMERS, maps.ADDRESSES, ADDRESSES],
    tracked=[
        "customer_first_name",
        "customer_last_name",
        "customer_phone_num",
        "customer_address_id",
    ],
    reach=_scope_by_key_and_address(sightings.CUSTOMERS, "customer_key"),
    bucketed=True,
)
EMPLOYEES = Entity(
    "employees",
    "employee",
    {
        "employee_first_name": TEXT,
        "employee_last_name": TEXT,
        "employee_birth_dt": DATE,
        "employee_phone_num": TEXT,
        "employee_gender": TEXT,
        "employee_email": TEXT,
        "job_title": TEXT,
    },
    build=people.employee_members,
    inputs=[sightings.EMPLOYEES],
    tracked=["employee_phone_num", "employee_email", "job_title"],
    reach=ChangeScope(["employee_key"]),
)
STORES = Entity(
    "stores",
    "store",
    {
        "store_name": TEXT,
        "address_src_id": TEXT,
        "store_address_id": ID,
        "build_num": TEXT,
        "store_phone_num": TEXT,
        "store_email": TEXT,
        "opening_dt": DATE,
        "floor_space": MONEY,
    },
    build=places.store_members,
    inputs=[sightings.STORES, maps.ADDRESSES, ADDRESSES],
    tracked=[
        "store_name",
        "address_src_id",
        "store_address_id",
        "build_num",
        "store_phone_num",
        "store_email",
        "floor_space",
    ],
    reach=_scope_by_key_and_address(sightings.STORES, "store_key"),
)
BRANDS = _named_entity("brands", "brand", sightings.BRANDS, maps.BRANDS)
CATEGORIES = Entity(
    "product_categories",
    "prod_category",
    {"prod_category_name": TEXT, "prod_category_descr": TEXT},
    build=products.category_members,
    inputs=[sightings.CATEGORIES, maps.CATEGORIES],
    tracked=["prod_category_name"],
    key_map=maps.CATEGORIES,
)
SUBCATEGORIES = Entity(
    "product_subcategories",
    "prod_subcategory",
    {
        "prod_subcategory_name": TEXT,
        "prod_subcategory_descr": TEXT,
        "prod_category_id": ID,
    },
    build=products.subcategory_members,
    inputs=[sightings.CATEGORIES, maps.SUBCATEGORIES, CATEGORIES],
    tracked=["prod_subcategory_name"],
    key_map=maps.SUBCATEGORIES,
)
PRODUCTS = VersionedProductEntity(
    "products",
    "product",
    {
        "product_name": TEXT,
        **PACKAGE_COLUMNS,
        "prod_subcategory_id": ID,
        "brand_id": ID,
        **PERIOD_COLUMNS,
    },
    build=products.product_versions,
    inputs=[
        sightings.PRODUCTS,
        maps.PRODUCTS,
        maps.SUBCATEGORIES,
        maps.BRANDS,
        SUBCATEGORIES,
        BRANDS,
    ],
    key_map=maps.PRODUCTS,
    reach=_scope_by_member(
        sightings.PRODUCTS, maps.PRODUCTS, *products.PRODUCT_SOURCE_COLUMNS
    ),
)
PROMO_CATEGORIES = _named_entity(
    "promo_categories", "promo_category", sightings.PROMOTIONS, maps.PROMO_CATEGORIES
)
PROMO_CHANNELS = _named_entity(
    "promo_channels", "promo_channel", sightings.PROMOTIONS, maps.PROMO_CHANNELS
)
PROMOTIONS = Entity(
    "promotions",
    "promo",
    {
        "promo_name": TEXT,
        "promo_discount": INT,
        "promo_category_id": ID,
        "promo_channel_id": ID,
    },
    build=trade.promotion_members,
    inputs=[
        sightings.PROMOTIONS,
        maps.PROMOTIONS,
        maps.PROMO_CATEGORIES,
        maps.PROMO_CHANNELS,
        PROMO_CATEGORIES,
        PROMO_CHANNELS,
    ],
    tracked=["promo_name", "promo_discount"],
    key_map=maps.PROMOTIONS,
)
SUPPLIERS = Entity(
    "suppliers",
    "supplier",
    {"supplier_name": TEXT, "supplier_phone_num": TEXT, "supplier_email": TEXT},
    build=trade.supplier_members,
    inputs=[sightings.SUPPLIERS, maps.SUPPLIERS],
    tracked=["supplier_name", "supplier_phone_num", "supplier_email"],
    key_map=maps.SUPPLIERS,
)
PAYMENT_METHODS = Entity(
    "payment_methods",
    "payment_method",
    {"payment_method_name": TEXT},
    build=trade.payment_method_members,
    inputs=[sightings.PAYMENTS],
)
SALES_CHANNELS = StaticEntity(
    "sales_channels",
    "sales_channel",
    {"sales_channel_name": TEXT},
    build=trade.sales_channel_members,
    keys=["sales_channel_name"],
)

ALL = (
    STATES,
    CITIES,
    ADDRESSES,
    CUSTOMERS,
    EMPLOYEES,
    STORES,
    BRANDS,
    CATEGORIES,
    SUBCATEGORIES,
    PRODUCTS,
    PROMO_CATEGORIES,
    PROMO_CHANNELS,
    PROMOTIONS,
    SUPPLIERS,
    PAYMENT_METHODS,
    SALES_CHANNELS,
)
