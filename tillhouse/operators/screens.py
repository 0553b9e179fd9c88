"""Profiling and data quality checks for raw text tables. Each scans its input once and returns a DataFrame."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.conventions import ID, TEXT
from tillhouse.functions.cells import CellType
from tillhouse.functions.text import format_column_list, extract_digits, quoted
from tillhouse.operators.rows import union_by_name
from tillhouse.sources.literals import create_literal_df

# 2^14 registers give a standard error of 0.8%. Values are hashed first because the sketch ignores empty strings.
_HLL_SKETCH_SQL = "hll_sketch_agg(if({0} IS NULL, NULL, xxhash64({0})), 14)"


def _sql_string_literal(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _aggregate_per_column(
    rows: DataFrame, columns: Sequence[str], **aggregates: str
) -> DataFrame:
    """Return one row per column with the given SQL aggregates, where {0} is a placeholder for the column."""

    def build_stats_struct(column: str) -> str:
        fields = ", ".join(
            f"{sql.format(quoted(column))} AS {name}"
            for name, sql in aggregates.items()
        )
        return f"struct({_sql_string_literal(column)} AS column_name, {fields})"

    return rows.selectExpr(
        f"array({', '.join(map(build_stats_struct, columns))}) AS figures"
    ).selectExpr("inline(figures)")


def count_nulls(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the null count and total row count for each column."""
    return _aggregate_per_column(
        rows, columns, null_count="count(*) - count({0})", line_count="count(*)"
    )


def estimate_distinct_counts(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the non-null count and a HyperLogLog estimate of the distinct count for each column."""
    return _aggregate_per_column(
        rows,
        columns,
        non_null_count="count({0})",
        approx_distinct=f"hll_sketch_estimate({_HLL_SKETCH_SQL})",
    )


def summarise_columns(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return mergeable statistics for each column: counts, min, max and a HyperLogLog sketch."""
    counts = {"null_count": "count(*) - count({0})", "line_count": "count(*)"}
    return _aggregate_per_column(
        rows,
        columns,
        **counts,
        least="min({0})",
        greatest="max({0})",
        sketch=_HLL_SKETCH_SQL,
    )


def merge_column_summaries(summaries: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge `summarise_columns` results by `keys`, replacing the sketches with an approximate distinct count."""
    return summaries.groupBy(*keys).agg(
        F.expr("sum(null_count) AS null_count"),
        F.expr("sum(line_count) AS line_count"),
        F.expr("min(least) AS least"),
        F.expr("max(greatest) AS greatest"),
        F.expr("hll_sketch_estimate(hll_union_agg(sketch)) AS approx_distinct"),
    )


def _unpivot_columns(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    return rows.unpivot([], list(columns), "column_name", "cell_text")


def count_values(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the rows for each distinct value of each column, so that checks evaluate a value only once."""
    return (
        _unpivot_columns(rows, columns)
        .groupBy("column_name", "cell_text")
        .agg(F.expr("count(*) AS line_count"))
    )


def count_type_validity(
    rows: DataFrame, column_types: Mapping[str, CellType]
) -> DataFrame:
    """Count valid, invalid and null values against each column's expected type, and report the minimum invalid value."""
    status = F.when(F.isnull("cell_text"), "null")
    for cell_type in dict.fromkeys(column_types.values()):
        has_type = F.col("column_name").isin(
            [name for name in column_types if column_types[name] == cell_type]
        )
        status = status.when(
            has_type & cell_type.read("cell_text").isNotNull(), "valid"
        )
    zero_counts = [
        {"column_name": name, "expected_type": cell_type.name, "line_count": 0}
        for name, cell_type in column_types.items()
    ]
    count_dfs = [
        count_values(rows, list(column_types)).withColumn(
            "verdict", status.otherwise("invalid")
        ),
        create_literal_df(
            rows.sparkSession,
            zero_counts,
            {"column_name": TEXT, "expected_type": TEXT, "line_count": ID},
        ),
    ]
    return (
        union_by_name(count_dfs)
        .groupBy("column_name")
        .agg(
            F.expr("max(expected_type) AS expected_type"),
            F.expr("sum(if(verdict = 'valid', line_count, 0)) AS valid_count"),
            F.expr("sum(if(verdict = 'invalid', line_count, 0)) AS invalid_count"),
            F.expr("sum(if(verdict = 'null', line_count, 0)) AS null_count"),
            F.expr("min(if(verdict = 'invalid', cell_text, NULL)) AS least_invalid"),
        )
    )


def find_digit_count_mismatches(
    rows: DataFrame, columns: Sequence[str], expected_digits: int
) -> DataFrame:
    """Return the distinct values whose digit count differs from `expected_digits`, with their row counts."""
    return (
        count_values(rows, columns)
        .select(
            "column_name",
            "cell_text",
            F.length(extract_digits("cell_text")).alias("digit_count"),
            "line_count",
        )
        .filter(F.col("digit_count") != expected_digits)
    )


def find_overlong_values(rows: DataFrame, max_lengths: Mapping[str, int]) -> DataFrame:
    """Return the distinct values that exceed their column's maximum length, with their row counts."""
    map_entries = ", ".join(
        f"{_sql_string_literal(name)}, {limit}" for name, limit in max_lengths.items()
    )
    return (
        _unpivot_columns(rows, list(max_lengths))
        .selectExpr(
            "*",
            f"map({map_entries})[column_name] AS max_length",
            "length(cell_text) AS text_length",
        )
        .filter("text_length > max_length")
        .groupBy("column_name", "cell_text", "max_length", "text_length")
        .agg(F.expr("count(*) AS line_count"))
    )


@dataclass(frozen=True)
class DependencyRule:
    """A functional dependency rule: each `determinant` value maps to at most `limit` distinct `dependent` values.

    A null determinant is treated as a regular value. With a single dependent column, only non-null
    values are counted; with several, distinct combinations are counted using null-safe comparison.
    """

    name: str
    determinant: Sequence[str]
    dependent: Sequence[str]
    limit: int = 1


def find_dependency_violations(
    rows: DataFrame, rules: Sequence[DependencyRule]
) -> DataFrame:
    """Return one row per rule and violating determinant value; `subject` is the determinant's first column.

    The string columns involved are deduplicated before being exploded per rule. Distinct values are
    counted in two stages, so no single task collects all the values of one subject.
    """
    columns = dict.fromkeys(
        name for rule in rules for name in (*rule.determinant, *rule.dependent)
    )
    rule_structs = ", ".join(
        f"struct({_sql_string_literal(rule.name)} AS rule, {rule.limit} AS allowed,"
        f" array({format_column_list(rule.determinant)}) AS determinant, array({format_column_list(rule.dependent)}) AS dependent)"
        for rule in rules
    )
    return (
        rows.select(*columns)
        .distinct()
        .selectExpr(f"inline(array({rule_structs}))")
        .filter("size(dependent) > 1 OR dependent[0] IS NOT NULL")
        .distinct()
        .groupBy("rule", "allowed", "determinant")
        .agg(F.expr("count(*) AS value_count"))
        .filter("value_count > allowed")
        .selectExpr("rule", "determinant[0] AS subject", "value_count")
    )
