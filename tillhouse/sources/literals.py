"""Build DataFrames from static rows, such as default dimension members and lookup lists."""

import json
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def create_literal_df(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]], schema: Mapping[str, str]
) -> DataFrame:
    """Embed rows as a literal in the query plan. Unlike `createDataFrame`, reading it starts no Python worker."""
    fields = ", ".join(f"{name}: {dtype}" for name, dtype in schema.items())
    values = F.from_json(
        F.lit(json.dumps(list(rows), default=str)), f"array<struct<{fields}>>"
    )
    return spark.range(0, 1, 1, 1).select(F.inline(values))
