"""Sales fact table: ten dimension keys and eight measures per sale, partitioned by month."""

from collections.abc import Callable, Mapping
from datetime import date
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.conventions import DATE, ID, INT, TEXT, UNKNOWN_DAY_ID, UNKNOWN_ID
from tillhouse.functions.dates import (
    day_from_id,
    day_id,
    month_label,
    time_of_day_id,
    year_month,
)
from tillhouse.functions.measures import (
    MEASURE_COLUMNS,
    effective_discount,
    compute_sale_measures,
)
from tillhouse.operators.calendars import FIRST_CALENDAR_DAY, MonthWindow
from tillhouse.operators.joins import Lookup, join_on, lookup_all
from tillhouse.operators.merge import find_new_rows
from tillhouse.operators.versions import BinnedVersions, resolve_overlapping_periods
from tillhouse.plans import dimensions, entities
from tillhouse.plans.run import Changes, LoadRun, Target
from tillhouse.plans.sales import SALES
from tillhouse.sources.day_ranges import DAY_RANGE, aggregate_by_day
from tillhouse.sources.scratch import materialize, materialize_with_metrics
from tillhouse.sources.tables import Table, TableSpec, cluster_by_day
from tillhouse.sources.warehouse import Warehouse

# Lookback for late-arriving sales, in months before the latest stored sale.
ROLLING_MONTHS = 2

KEY_COLUMNS = {
    "time_day_id": INT,
    "time_of_day_id": INT,
    "product_surr_id": ID,
    "supplier_id": ID,
    "employee_id": ID,
    "customer_id": ID,
    "store_id": ID,
    "payment_method_id": ID,
    "promo_id": ID,
    "sales_channel_id": ID,
}
FACT_COLUMNS = {"year_month": TEXT, **KEY_COLUMNS, **MEASURE_COLUMNS}

# The fact also stores the durable product id, which is stable across product versions, and
# the sale date, since all dates before the start of the calendar share one day id.
FACT_TABLE = TableSpec(
    name="fact_sales",
    columns={
        **FACT_COLUMNS,
        "product_id": ID,
        "sale_dt": DATE,
        "ta_insert_dt": DATE,
        "insert_run_no": INT,
    },
    partition_by="year_month",
    order_by="time_day_id",
)

# Columns that identify a sale, apart from its product. None depends on a discount or a product version.
_STABLE_KEYS = [name for name in KEY_COLUMNS if name != "product_surr_id"]
_SALE_MATCH_COLUMNS = [
    "year_month",
    *_STABLE_KEYS,
    "unit_cost",
    "quantity",
    "sales_amount",
]


class FactLookups:
    """Lookup tables used to build fact rows from normalised sales.

    `product_periods` must not overlap. If `customers` is omitted, customer ids are not validated.
    With `by_day`, sales are first counted per day, so that the deduplication shuffle also determines the file layout.
    Deduplication then runs before measures are derived, which requires cent precision and one discount per promotion.
    """

    def __init__(
        self,
        product_periods: DataFrame,
        promotions: DataFrame,
        customers: DataFrame | None = None,
        by_day: bool = False,
    ):
        periods = product_periods.select(
            "product_id", "start_dt", "end_dt", "product_surr_id"
        )
        self.product_versions = BinnedVersions(periods, ["product_id"])
        self.promotions = promotions
        self.customers = customers
        self.by_day = by_day

    @classmethod
    def of_warehouse(cls, warehouse: Warehouse) -> "FactLookups":
        """Build lookups for sales loaded by this library, whose foreign keys and versions are valid by construction."""
        return cls(
            dimensions.PRODUCTS.read(warehouse),
            entities.PROMOTIONS.read(warehouse),
            by_day=True,
        )

    @classmethod
    def of_tables(
        cls,
        product_versions: DataFrame,
        customers: DataFrame,
        promotions: DataFrame,
        window: MonthWindow,
    ) -> "FactLookups":
        """Build lookups from external tables, which may have overlapping versions and orphaned foreign keys."""
        periods = resolve_overlapping_periods(
            product_versions,
            "product_id",
            "product_surr_id",
            window.first_day,
            window.last_day,
        )
        return cls(materialize(periods), promotions, customers)


def fact_rows(sales: DataFrame, lookups: FactLookups, window: MonthWindow) -> DataFrame:
    """Return deduplicated fact rows for the sales dated within the window. Unmatched keys default to -1."""
    window_sales = sales.filter(
        f"event_dt BETWEEN DATE '{window.first_day}' AND DATE '{window.last_day}'"
    )
    binned_sales, version_lookup = lookups.product_versions.lookup_for(
        window_sales, "event_dt"
    )
    joins = [
        version_lookup,
        Lookup(
            lookups.promotions.selectExpr(
                "promo_id", "promo_id AS known_promo", "promo_discount"
            ),
            ["promo_id"],
        ),
    ]
    lookup_columns = {"product_surr_id": "product_surr_id", "promo_id": "known_promo"}
    if lookups.customers is not None:
        customers = lookups.customers.selectExpr(
            "customer_id", "customer_id AS known_customer"
        )
        joins.append(Lookup(customers, ["customer_id"]))
        lookup_columns["customer_id"] = "known_customer"

    # Before the calendar starts, rows with different dates can be duplicates, so truncate those dates to the month.
    day = F.expr(
        f"if(event_dt >= DATE '{FIRST_CALENDAR_DAY}', event_dt, trunc(event_dt, 'month'))"
    )
    keyed_sales = lookup_all(binned_sales, joins).withColumns(
        {
            "day": day,
            "time_of_day_id": time_of_day_id("sales_time"),
            **{
                key: F.expr(f"coalesce({column}, {UNKNOWN_ID})")
                for key, column in lookup_columns.items()
            },
            "promo_discount": effective_discount(F.col("promo_discount")),
            "sale_dt": F.col("event_dt"),
        }
    )
    measure_inputs = [
        "unit_cost_dollar_amount",
        "sales_quantity",
        "sales_dollar_amount",
        "promo_discount",
    ]
    derived_columns = {
        "year_month": year_month("day"),
        "time_day_id": F.when(
            F.expr(f"day >= DATE '{FIRST_CALENDAR_DAY}'"), day_id("day")
        ).otherwise(UNKNOWN_DAY_ID),
        **compute_sale_measures(*map(F.col, measure_inputs)),
    }
    min_columns = ["product_id", "sale_dt"]
    if not lookups.by_day:
        return (
            keyed_sales.withColumns(derived_columns)
            .groupBy(*FACT_COLUMNS)
            .agg(*[F.min(name).alias(name) for name in min_columns])
        )
    sale_hours = window_sales.select(day, F.substring("sales_time", 1, 2))
    group_keys = [name for name in KEY_COLUMNS if name not in derived_columns]
    deduplicated = aggregate_by_day(
        keyed_sales, "day", sale_hours, [*group_keys, *measure_inputs], min_columns
    )
    return deduplicated.withColumns(derived_columns).select(
        DAY_RANGE, *FACT_COLUMNS, *min_columns
    )


def unstored_rows(facts: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the fact rows that match no stored row on all keys and measures."""
    return find_new_rows(facts.drop(DAY_RANGE), stored, list(FACT_COLUMNS))


def unstored_sales(facts: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the fact rows for sales not yet stored, ignoring differences in discount or product version."""
    stored_sales = stored.selectExpr(
        *_SALE_MATCH_COLUMNS, "struct(product_surr_id, product_id, sale_dt) AS known"
    )
    same_product_day = (
        "product_id = known.product_id AND sale_dt = coalesce(known.sale_dt, sale_dt)"
    )
    join_condition = f"product_surr_id = known.product_surr_id OR {same_product_day}"
    return join_on(
        facts,
        stored_sales,
        _SALE_MATCH_COLUMNS,
        "anti",
        nulls_match=True,
        condition=join_condition,
    )


def append_facts(run: LoadRun, facts: DataFrame, marks: Mapping[str, Any]) -> Changes:
    """Append fact rows, writing only the months that have any. The default day does not count as a sale date."""
    table = run.warehouse.table(FACT_TABLE)
    with_audit_columns = facts.selectExpr(
        "*", f"DATE '{run.run_date}' AS ta_insert_dt", f"{run.run_no} AS insert_run_no"
    )
    last_day = day_from_id(F.max("time_day_id")).cast(TEXT)
    with table.draft(
        cluster_by_day(with_audit_columns, "time_day_id"), last_day=last_day
    ) as draft:
        if draft.row_count:
            watermark = max(
                draft.measures["last_day"],
                table.marks.get("last_sale_dt", str(FIRST_CALENDAR_DAY)),
            )
            draft.append({**marks, "last_sale_dt": watermark})
        else:
            table.move_marks(marks)
    return Changes(draft.row_count)


def append_new_facts(
    run: LoadRun,
    facts: DataFrame,
    find_new: Callable[[DataFrame, DataFrame], DataFrame],
    marks: Mapping[str, Any],
) -> Changes:
    """Append the fact rows selected by `find_new`, comparing only against stored rows for the same days."""
    table = run.warehouse.table(FACT_TABLE)
    stored = table.read([])
    if table.partitions:
        date_aggs = {
            "months": F.collect_set("year_month"),
            "days": F.collect_set("time_day_id"),
        }
        facts, metrics = materialize_with_metrics(facts.drop(DAY_RANGE), **date_aggs)
        stored = table.read(metrics["months"]).filter(
            f"time_day_id IN ({', '.join(map(str, metrics['days'])) or 'NULL'})"
        )
    return append_facts(run, find_new(facts, stored), marks)


def rolling_window(
    table: Table, run_date: date, months_back: int = ROLLING_MONTHS
) -> MonthWindow:
    """Return the window of months to refresh, starting `months_back` months before the latest stored sale."""
    watermark = table.marks.get("last_sale_dt")
    return MonthWindow.rolling(
        date.fromisoformat(watermark) if watermark else FIRST_CALENDAR_DAY,
        run_date,
        months_back,
    )


def initial_load_window(run_date: date) -> MonthWindow:
    """Return the window of months covered by the initial load of a fact table."""
    return MonthWindow.rolling(FIRST_CALENDAR_DAY, run_date, ROLLING_MONTHS)


class SalesFact(Target):
    """Loads the append-only fact table over a rolling window of months.

    Watermarks record the sales version and window that the previous run processed. For months in that window,
    only sales added since are read, so a run with no new sales and no new months reads nothing.
    """

    layer = "fact"

    def __init__(self, months_back: int = ROLLING_MONTHS):
        super().__init__(FACT_TABLE, [SALES, *dimensions.ALL, *dimensions.CALENDARS])
        self.months_back = months_back

    def load(self, run: LoadRun) -> Changes:
        sales = SALES.table(run.warehouse)
        marks = self.table(run.warehouse).marks
        window = self._window(run)
        first_month = month_label(window.first_day)
        last_month = month_label(window.last_day)
        processed_version = marks.get("sales_load", 0)
        months = {
            month for month in sales.partitions if first_month <= month <= last_month
        }
        incremental_months = {
            month
            for month in months
            if processed_version
            and marks["first_month"] <= month <= marks["last_month"]
        }
        if incremental_months == months and processed_version == sales.version:
            return Changes()
        pending_sales = sales.read_after(
            processed_version, incremental_months
        ).unionByName(sales.read(months - incremental_months))
        new_marks = {
            "sales_load": sales.version,
            "first_month": first_month,
            "last_month": last_month,
        }
        return append_new_facts(
            run,
            fact_rows(pending_sales, self._lookups(run.warehouse), window),
            unstored_sales,
            new_marks,
        )

    def _window(self, run: LoadRun) -> MonthWindow:
        return rolling_window(self.table(run.warehouse), run.run_date, self.months_back)

    def _lookups(self, warehouse: Warehouse) -> FactLookups:
        return FactLookups.of_warehouse(warehouse)

    def refresh(
        self, run: LoadRun, build_facts: Callable[[MonthWindow], DataFrame]
    ) -> MonthWindow:
        """Append the rolling window's missing rows from external sales as a step of the run, and return the window."""
        table = self.table(run.warehouse)
        window = rolling_window(table, run.run_date, self.months_back)
        run.step(
            self,
            lambda: append_facts(
                run, unstored_rows(build_facts(window), table.read(window.labels)), {}
            ),
        )
        return window

    def add(
        self, run: LoadRun, facts: DataFrame, marks: Mapping[str, Any] | None = None
    ) -> Changes:
        """Append external fact rows that are not yet stored, however late they arrive, as a step of the run."""
        return run.step(
            self, lambda: append_new_facts(run, facts, unstored_rows, marks or {})
        )


FACT = SalesFact()
