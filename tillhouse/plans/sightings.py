"""Observed values (sightings): distinct attribute combinations per feed, with first- and last-seen timestamps.

Maps and entities must reflect all lines ever staged, but they only need the distinct values and which
came first or last. These dimension-sized tables provide that and can be merged incrementally,
so a load reads only its new lines, once per subject, and never rescans the staged history.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.conventions import TEXT, TIMESTAMP
from tillhouse.operators.joins import fits_broadcast, lookup
from tillhouse.plans.run import Changes, LineSource, LoadRun, Target
from tillhouse.sources.feeds import OFFLINE, ONLINE, Feed
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import TableSpec
from tillhouse.sources.warehouse import Warehouse

# For each timestamp column: the aggregate that computes it and the function that merges it with the stored value.
_TIMESTAMP_AGGREGATES = {
    "first_seen": ("min", "least"),
    "last_seen": ("max", "greatest"),
}


class ObservedValues(Target):
    """The distinct values of selected columns per feed. The `times` columns are null if no matching line is dated.

    A load upserts only rows that are new or whose timestamps have changed. If there are none,
    downstream loads are skipped.
    """

    joins_peers = True

    def __init__(
        self,
        subject: str,
        attributes: Sequence[str],
        only: Feed | None = None,
        times: Sequence[str] = tuple(_TIMESTAMP_AGGREGATES),
    ):
        self.cells = ["feed", *attributes]
        self.only = only
        self.times = times
        columns = {**dict.fromkeys(self.cells, TEXT), **dict.fromkeys(times, TIMESTAMP)}
        super().__init__(
            TableSpec(name=f"seen_{subject}", columns=columns, key=self.cells)
        )

    def of(self, lines: DataFrame) -> DataFrame:
        """Aggregate unified lines into distinct observed values and their timestamps."""
        if self.only:
            lines = lines.filter(f"feed = '{self.only.name}'")
        aggregates = [
            F.expr(f"{_TIMESTAMP_AGGREGATES[name][0]}(event_time) AS {name}")
            for name in self.times
        ]
        return lines.groupBy(*self.cells).agg(*aggregates)

    def is_behind(self, warehouse: Warehouse, source: LineSource) -> bool:
        return source.unread(self.table(warehouse).marks)[0] is not None

    def load(self, run: LoadRun) -> Changes:
        table = self.table(run.warehouse)
        lines, watermarks = run.source.unread(table.marks)
        if lines is None:
            return Changes()
        observed = self.of(lines)
        upserts = (
            self._news(observed, table.read())
            if table.exists
            else observed.selectExpr("*", "'I' AS action")
        )
        return Changes(*table.upsert(upserts, watermarks))

    def _news(self, observed: DataFrame, stored: DataFrame) -> DataFrame:
        stored_times = stored.selectExpr(
            *self.cells, f"struct({', '.join(self.times)}) AS known"
        )
        merged_times = [
            f"{_TIMESTAMP_AGGREGATES[name][1]}({name}, known.{name}) AS {name}"
            for name in self.times
        ]
        return (
            lookup(
                observed if fits_broadcast(stored_times) else materialize(observed),
                stored_times,
                self.cells,
                nulls_match=True,
            )
            .selectExpr(
                *self.cells,
                *merged_times,
                "known",
                "if(known IS NULL, 'I', 'U') AS action",
            )
            .filter(f"known IS DISTINCT FROM struct({', '.join(self.times)})")
        )


ADDRESSES = ObservedValues(
    "addresses", ["address_src_id", "street", "city", "state", "postal_code"]
)
BRANDS = ObservedValues("brands", ["brand_src_id", "brand_name"])
CATEGORIES = ObservedValues(
    "categories",
    [
        "category_src_id",
        "category_name",
        "category_descr",
        "subcategory",
        "subcategory_descr",
    ],
)
PRODUCTS = ObservedValues(
    "products",
    [
        "product_src_id",
        "product_name",
        "subcategory",
        "category_src_id",
        "category_name",
        "brand_src_id",
        "brand_name",
    ],
    times=["first_seen"],
)
PROMOTIONS = ObservedValues(
    "promotions",
    [
        "promo_src_id",
        "promo_name",
        "discount",
        "promo_category_src_id",
        "promo_category_name",
        "promo_channel_src_id",
        "promo_channel_name",
    ],
)
SUPPLIERS = ObservedValues(
    "suppliers",
    ["supplier_src_id", "supplier_name", "supplier_phone", "supplier_email"],
)
CUSTOMERS = ObservedValues(
    "customers",
    [
        "customer_key",
        "customer_name",
        "customer_phone",
        "customer_email",
        "customer_gender",
        "customer_birth_date",
        "customer_signup_date",
        "address_src_id",
    ],
    only=ONLINE,
)
EMPLOYEES = ObservedValues(
    "employees",
    [
        "employee_key",
        "employee_name",
        "employee_birth_date",
        "employee_phone",
        "employee_gender",
        "employee_email",
        "job_title",
    ],
    only=OFFLINE,
)
STORES = ObservedValues(
    "stores",
    [
        "store_key",
        "store_name",
        "address_src_id",
        "build_num",
        "store_email",
        "store_phone",
        "store_opening_date",
        "floor_space",
    ],
    only=OFFLINE,
)
PAYMENTS = ObservedValues(
    "payments", ["payment_type"], only=OFFLINE, times=["first_seen"]
)
