"""Deterministic sampling based only on the data and a seed, so that a retried task selects the same rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def uniform_from_seeds(*seeds: Column | str) -> Column:
    """Hash `seeds` to a uniformly distributed number in the open interval (0, 1)."""
    return (F.shiftrightunsigned(F.xxhash64(*seeds), 12) + 0.5) / float(1 << 52)


def bounded_sample(df: DataFrame, key: str, max_rows: int, salt: str) -> DataFrame:
    """Sample at most `max_rows` rows uniformly by their unique `key`. Different salts give independent samples.

    Most rows are filtered out during the scan, so only about twice `max_rows` reach the final sort and limit.
    """
    random_value = uniform_from_seeds(F.lit(salt), key)
    return (
        df.filter(random_value < 2 * max_rows / max(df.count(), 1))
        .orderBy(random_value, key)
        .limit(max_rows)
    )
