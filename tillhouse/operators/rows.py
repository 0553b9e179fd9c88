"""Union and deduplication helpers."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.text import format_column_list, quoted


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def deduplicate_by_max(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the row with the highest `order_by` values per key. Other columns break ties, and nulls sort lowest.

    Uses an aggregate rather than a window, so partial aggregation emits one row per key from each
    task and hot keys cause no skew.
    """
    sort_columns = [
        *order_by,
        *[name for name in df.columns if name not in keys and name not in order_by],
    ]
    max_per_key = df.groupBy(*keys).agg(
        F.expr(f"max(struct({format_column_list(sort_columns)})) AS _greatest")
    )
    return max_per_key.selectExpr(*map(quoted, keys), "_greatest.*")
