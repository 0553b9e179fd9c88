"""Warehouse audits, data quality checks and load log summaries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.conventions import ID, TEXT, UNKNOWN_ID
from tillhouse.operators.integrity import (
    find_unmatched_keys,
    find_orphan_keys,
    find_keys_without_version,
)
from tillhouse.operators.joins import lookup, filter_to_max_per_key
from tillhouse.operators.rows import union_by_name
from tillhouse.plans import checks, dimensions, entities, maps
from tillhouse.plans.fact import FACT
from tillhouse.plans.load import STORED_LAYERS
from tillhouse.plans.members.resolution import IS_MAPPED, MEMBER_KEY
from tillhouse.plans.sales import REFERENCED_ENTITIES, SALES
from tillhouse.plans.staging import StagedLines, FeedStager, staged_table
from tillhouse.sources.feeds import FEEDS
from tillhouse.sources.literals import create_literal_df
from tillhouse.sources.parquet import write_table
from tillhouse.sources.warehouse import Warehouse

# Maps each reconciled entity to the dimension that contains its ids.
DIMENSION_BY_ENTITY = {
    **{dimension.entity: dimension for dimension in dimensions.ALL},
    entities.CATEGORIES: dimensions.PRODUCTS,
    entities.SUBCATEGORIES: dimensions.PRODUCTS,
    entities.PROMO_CATEGORIES: dimensions.PROMOTIONS,
    entities.PROMO_CHANNELS: dimensions.PROMOTIONS,
}


def find_key_violations(warehouse: Warehouse) -> DataFrame:
    """Find sales foreign keys with no matching entity ('orphans') and ids present in only one layer ('unmatched')."""
    sales = SALES.read(warehouse)
    tables = {
        target: target.read(warehouse)
        for target in (*DIMENSION_BY_ENTITY, *dimensions.ALL)
    }
    core_ids = {
        entity.id_column: tables[entity].select(entity.id_column)
        for entity in DIMENSION_BY_ENTITY
    }
    star_ids = {
        entity.id_column: tables[dimension].select(entity.id_column)
        for entity, dimension in DIMENSION_BY_ENTITY.items()
    }
    unversioned_keys = [
        entity.id_column
        for entity in REFERENCED_ENTITIES
        if entity is not entities.PRODUCTS
    ]
    orphan_keys = union_by_name(
        [
            find_orphan_keys(sales, {key: core_ids[key] for key in unversioned_keys}),
            find_keys_without_version(
                sales, "product_id", "event_dt", tables[entities.PRODUCTS]
            ),
        ]
    ).selectExpr(
        "'orphans' AS check_kind",
        "key_name",
        "bad_value AS key_value",
        "'sales_only' AS side",
        "row_count",
    )
    unmatched_keys = find_unmatched_keys(core_ids, star_ids).selectExpr(
        "'unmatched' AS check_kind", "*"
    )
    subject_map_sql = ", ".join(
        f"'{entity.id_column}', '{entity.entity}'" for entity in DIMENSION_BY_ENTITY
    )
    return union_by_name([orphan_keys, unmatched_keys]).selectExpr(
        "check_kind",
        f"map({subject_map_sql})[key_name] AS subject",
        "* EXCEPT (check_kind)",
    )


def _count_with_labels(df: DataFrame, *label_exprs: str) -> DataFrame:
    """Return one row with the SQL `label_exprs` and `row_count`. Counting first avoids materializing rows."""
    return df.agg(F.expr("count(*) AS row_count")).selectExpr(*label_exprs, "row_count")


def audit_warehouse(warehouse: Warehouse, findings_path: str) -> DataFrame:
    """Write key violations to `findings_path` and return the `result` of every check, including zero counts."""
    findings = write_table(find_key_violations(warehouse), findings_path)
    layers = [
        *[("staged", warehouse.table(staged_table(feed)).read()) for feed in FEEDS],
        ("sales", SALES.read(warehouse)),
        ("fact", FACT.read(warehouse)),
    ]
    check_keys = [
        *[("orphans", entity.entity) for entity in REFERENCED_ENTITIES],
        *[("unmatched", entity.entity) for entity in DIMENSION_BY_ENTITY],
        *[("rows", layer) for layer, _ in layers],
    ]
    zero_counts = [
        {"check_kind": kind, "subject": subject, "row_count": 0}
        for kind, subject in check_keys
    ]
    results = [
        create_literal_df(
            warehouse.spark,
            zero_counts,
            {"check_kind": TEXT, "subject": TEXT, "row_count": ID},
        ),
        findings.selectExpr(
            "check_kind",
            "subject",
            "if(check_kind = 'orphans', row_count, 1) AS row_count",
        ),
        *[
            _count_with_labels(df, "'rows' AS check_kind", f"'{layer}' AS subject")
            for layer, df in layers
        ],
    ]
    return (
        union_by_name(results)
        .groupBy("check_kind", "subject")
        .agg(F.expr("sum(row_count) AS result"))
    )


def count_rows_by_layer(warehouse: Warehouse) -> DataFrame:
    """Return the current `rows_stored` per `layer`, excluding default members, calendars and quarantined lines."""
    specs_by_layer = {FeedStager.layer: [staged_table(feed) for feed in FEEDS]}
    specs_by_layer |= {
        layer: [target.spec for target in targets]
        for layer, targets in STORED_LAYERS.items()
    }
    zero_counts = [{"layer": layer, "row_count": 0} for layer in specs_by_layer]
    counts = [
        create_literal_df(
            warehouse.spark, zero_counts, {"layer": TEXT, "row_count": ID}
        )
    ]
    for layer, specs in specs_by_layer.items():
        for table in filter(lambda table: table.exists, map(warehouse.table, specs)):
            non_default_filter = (
                f"insert_run_no != {UNKNOWN_ID}"
                if table.spec.default_member
                else "true"
            )
            df = table.read().filter(non_default_filter)
            label_expr = f"'{layer}' AS layer"
            # Only partitioned tables, which have one row per feed line, justify a separate aggregation stage.
            is_partitioned = table.spec.partition_by is not None
            counts.append(
                _count_with_labels(df, label_expr)
                if is_partitioned
                else df.selectExpr(label_expr, "1L AS row_count")
            )
    return (
        union_by_name(counts)
        .groupBy("layer")
        .agg(F.expr("sum(row_count) AS rows_stored"))
    )


def check_warehouse(warehouse: Warehouse) -> DataFrame:
    """Run the standard checks and any other registered checks. Checks can query any table by name."""
    targets = (
        *maps.ALL,
        *entities.ALL,
        SALES,
        *dimensions.ALL,
        *dimensions.CALENDARS,
        FACT,
    )
    tables = {target.name: target.read(warehouse) for target in targets}
    tables |= {feed.table: warehouse.table(staged_table(feed)).read() for feed in FEEDS}

    address_map = tables["address_map"].selectExpr(
        "feed AS origin", "src_id", "string(conformed_id) AS address_src_id"
    )
    conformed_addresses = tables["core_addresses"].filter(IS_MAPPED).drop(*MEMBER_KEY)
    addresses = lookup(address_map, conformed_addresses, ["address_src_id"], "inner")
    lines = StagedLines(warehouse).all()
    findings = {
        "address_mismatches": checks.find_address_mismatches(
            lines, addresses, tables["core_cities"], tables["core_states"]
        ),
        "product_mismatches": checks.find_product_mismatches(
            lines, tables["star_products"]
        ),
        "layer_mismatches": checks.find_layer_mismatches(
            tables["core_products"], tables["star_products"]
        ),
    }
    checks.register_checks(warehouse, checks.STANDARD_CHECKS)
    return checks.run_checks(warehouse, tables | findings)


def get_latest_steps(log: DataFrame) -> DataFrame:
    """Return the log rows from the latest run of each step."""
    return filter_to_max_per_key(log, ["procedure_name"], "start_time")


def summarise_load_log(log: DataFrame, *group_columns: str) -> DataFrame:
    """Aggregate step counts, failures, changed rows and run time in seconds by `group_columns`."""
    return log.groupBy(*group_columns).agg(
        F.expr("count(*) AS step_count"),
        F.expr("count_if(error_flag = 'Y') AS failed_steps"),
        F.expr("sum(rows_inserted) AS rows_inserted"),
        F.expr("sum(rows_updated) AS rows_updated"),
        F.expr("CAST(sum(run_time_sec) AS decimal(18,6)) AS run_seconds"),
    )
