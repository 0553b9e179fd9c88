"""Incremental data profiling that reads each line only once.

Each load appends a summary of its new lines: counts, min and max values and a HyperLogLog sketch
per column, plus any new value combinations for the screens that ignore duplicates. Summaries are
mergeable, so the findings derived from them exactly match those of a full rescan.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.conventions import DATE, ID, INT, TEXT
from tillhouse.operators.joins import lookup
from tillhouse.operators.screens import merge_column_summaries
from tillhouse.plans import profiling
from tillhouse.plans.profiling import Feeds
from tillhouse.plans.run import Changes, LoadRun, Target
from tillhouse.sources.feeds import FEEDS, ONLINE, Feed, split_by_feed
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import TableSpec
from tillhouse.sources.warehouse import Warehouse


class ProfileSummary(Target):
    """The `profile_<subject>` table. Each load applies `summarise` to its new lines and appends the result."""

    layer = "profile"

    def __init__(
        self,
        subject: str,
        columns: Mapping[str, str],
        summarise: Callable[[Feeds], DataFrame],
    ):
        super().__init__(
            TableSpec(
                name=f"profile_{subject}", columns={**columns, "profiled_on": DATE}
            )
        )
        self.summarise = summarise

    def load(self, run: LoadRun) -> Changes:
        table = self.table(run.warehouse)
        lines, watermarks = run.source.unread(table.marks)
        if lines is None:
            return Changes()
        new_rows = self._unknown(self.summarise(split_by_feed(lines)), run.warehouse)
        inserts = new_rows.selectExpr(
            "*", f"DATE '{run.run_date}' AS profiled_on", "'I' AS action"
        )
        return Changes(*table.upsert(inserts, watermarks))

    def _unknown(self, summary: DataFrame, warehouse: Warehouse) -> DataFrame:
        return summary


class DistinctCombinations(ProfileSummary):
    """The distinct value combinations of selected columns in a feed."""

    def __init__(self, subject: str, feed: Feed, columns: Sequence[str]):
        super().__init__(
            subject,
            dict.fromkeys(columns, TEXT),
            lambda feeds: feeds[feed].select(*columns).distinct(),
        )
        self.cells = columns

    def _unknown(self, summary: DataFrame, warehouse: Warehouse) -> DataFrame:
        if not self.table(warehouse).exists:
            return summary
        return lookup(
            materialize(summary),
            self.read(warehouse),
            self.cells,
            "anti",
            nulls_match=True,
        )


_COLUMN_KEY_SCHEMA = {"feed": TEXT, "column_name": TEXT}
_TYPE_COUNT_COLUMNS = ("valid_count", "invalid_count", "null_count")

COLUMNS = ProfileSummary(
    "columns",
    {
        **_COLUMN_KEY_SCHEMA,
        "null_count": ID,
        "line_count": ID,
        "least": TEXT,
        "greatest": TEXT,
        "sketch": "binary",
    },
    profiling.column_summaries,
)
TYPES = ProfileSummary(
    "types",
    {
        **_COLUMN_KEY_SCHEMA,
        "expected_type": TEXT,
        **dict.fromkeys(_TYPE_COUNT_COLUMNS, ID),
        "least_invalid": TEXT,
    },
    profiling.type_screen,
)
PHONES = ProfileSummary(
    "phones",
    {**_COLUMN_KEY_SCHEMA, "phone": TEXT, "digit_count": INT, "line_count": ID},
    profiling.phone_screen,
)
KEY_COMBINATIONS = {
    entity: DistinctCombinations(
        f"{entity}_keys", feed, [key, *case_sensitive, *case_insensitive]
    )
    for entity, (
        feed,
        key,
        case_sensitive,
        case_insensitive,
    ) in profiling.KEYED_ATTRIBUTES.items()
}
WEB_ADDRESSES = DistinctCombinations(
    "web_addresses", ONLINE, ONLINE.cells_for(profiling.ADDRESS_SOURCE_COLUMNS)
)
PRODUCTS = {
    feed: DistinctCombinations(
        f"{feed.name}_products", feed, feed.cells_for(profiling.PRODUCT_SOURCE_COLUMNS)
    )
    for feed in FEEDS
}

ALL = (
    COLUMNS,
    TYPES,
    PHONES,
    *KEY_COMBINATIONS.values(),
    WEB_ADDRESSES,
    *PRODUCTS.values(),
)


def column_profile(warehouse: Warehouse) -> DataFrame:
    """Return each column's cumulative line and null counts, min and max strings, and approximate distinct count."""
    return merge_column_summaries(COLUMNS.read(warehouse), list(_COLUMN_KEY_SCHEMA))


def _null_findings(warehouse: Warehouse) -> DataFrame:
    return column_profile(warehouse).select(
        *_COLUMN_KEY_SCHEMA, "null_count", "line_count"
    )


def _type_findings(warehouse: Warehouse) -> DataFrame:
    aggregates = [
        *[F.sum(name).alias(name) for name in _TYPE_COUNT_COLUMNS],
        F.expr("min(least_invalid) AS least_invalid"),
    ]
    return (
        TYPES.read(warehouse)
        .groupBy(*_COLUMN_KEY_SCHEMA, "expected_type")
        .agg(*aggregates)
    )


def _phone_findings(warehouse: Warehouse) -> DataFrame:
    return (
        PHONES.read(warehouse)
        .groupBy(*_COLUMN_KEY_SCHEMA, "phone", "digit_count")
        .agg(F.expr("sum(line_count) AS line_count"))
    )


def _key_findings(warehouse: Warehouse) -> DataFrame:
    return profiling.find_inconsistent_keys(
        {
            entity: summary.read(warehouse)
            for entity, summary in KEY_COMBINATIONS.items()
        }
    )


def _address_findings(warehouse: Warehouse) -> DataFrame:
    return profiling.address_hierarchy_screen({ONLINE: WEB_ADDRESSES.read(warehouse)})


def _products(warehouse: Warehouse) -> DataFrame:
    return profiling.product_hierarchy_screen(
        {feed: summary.read(warehouse) for feed, summary in PRODUCTS.items()}
    )


# Maps each screen in `profiling.PROFILE_SCREENS` to a function that derives its findings from the summaries.
FINDINGS_BY_SCREEN = {
    "screen_nulls": _null_findings,
    "screen_types": _type_findings,
    "screen_phone_lengths": _phone_findings,
    "screen_key_consistency": _key_findings,
    "screen_address_hierarchy": _address_findings,
    "screen_product_hierarchy": _products,
}


def write_cumulative_profile(warehouse: Warehouse, output_dir: str) -> DataFrame:
    """Write and return the same results as `profiling.profile` for all lines summarised so far."""
    screens = {
        name: partial(get_findings, warehouse)
        for name, get_findings in FINDINGS_BY_SCREEN.items()
    }
    return profiling.write_screen_findings(warehouse.spark, screens, output_dir)
