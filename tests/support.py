"""Helpers for building small tables and comparing results."""

from collections import Counter
from contextlib import contextmanager
from pathlib import Path

import duckdb
from pyspark.sql import DataFrameWriter

from tillhouse.sources.literals import create_literal_df


def table(spark, schema, rows):
    """Create a DataFrame from tuples and a schema string such as 'id bigint; name string'."""
    columns = dict(column.split() for column in schema.split(";"))
    return create_literal_df(
        spark, [dict(zip(columns, row, strict=True)) for row in rows], columns
    )


def to_multiset(rows, *columns):
    """Convert a DataFrame or list of tuples to a multiset, so comparisons ignore order but count duplicates."""
    if not isinstance(rows, list):
        rows = (rows.select(*columns) if columns else rows).collect()
    return Counter(
        tuple(round(value, 9) if isinstance(value, float) else value for value in row)
        for row in rows
    )


def evaluate_column_function(spark, column_fn, values):
    """Apply a column function to each string and return a dict mapping inputs to results."""
    df = table(spark, "value string", [(value,) for value in values]).select(
        "value", column_fn("value")
    )
    return dict(df.collect())


def connect_duckdb(data_dir):
    """Open an in-process DuckDB connection with a view for each Parquet table in the directory."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
    return connection


def assert_matches_sql(rows, connection, sql):
    """Assert that collected rows match a DuckDB query result, comparing only the columns the query returns."""
    relation = connection.sql(sql)
    actual = to_multiset([[row[name] for name in relation.columns] for row in rows])
    expected = to_multiset(relation.fetchall())
    assert (actual - expected, expected - actual) == (Counter(), Counter())


def final_plan(rows):
    """Execute the DataFrame and return its final physical plan."""
    rows.collect()
    return (
        rows._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def capture_write_plans(monkeypatch):
    """Return a list that records the path and the DataFrame's physical plan for each subsequent Parquet write."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, path, *args, **kwargs):
        plans.append((path, writer._df._jdf.queryExecution().executedPlan().toString()))
        original_parquet(writer, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return plans


def capture_max_concurrent_writers(monkeypatch):
    """Return a list that records the concurrent writer limit for each subsequent partitioned write.

    The limit is the number of open partition directories at which a task falls back to sorting.
    """
    limits = []
    original_partition_by = DataFrameWriter.partitionBy

    def partition_by_spy(writer, *columns):
        limits.append(
            int(
                writer._df.sparkSession.conf.get(
                    "spark.sql.maxConcurrentOutputFileWriters"
                )
            )
        )
        return original_partition_by(writer, *columns)

    monkeypatch.setattr(DataFrameWriter, "partitionBy", partition_by_spy)
    return limits


@contextmanager
def session_settings(spark, settings):
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)
