"""Deterministic pseudo-random values that depend only on a seed and the row.

`rand(seed)` depends on row order and partitioning, so a task retry or a different cluster size
would change the result. Here `seed` is a column, normally a seeded `row_hash`.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.conventions import INT


def random_integer(seed: Column | str, salt: str, low: int, high: int) -> Column:
    """Sample an integer uniformly from `low` to `high` inclusive. Different salts give independent samples."""
    if low > high:
        raise ValueError(f"cannot draw from the empty range {low} to {high}")
    return (F.pmod(F.xxhash64(seed, F.lit(salt)), F.lit(high - low + 1)) + low).cast(
        INT
    )


def random_date(
    seed: Column | str, salt: str, start_date: date, end_date: date
) -> Column:
    """Sample a date uniformly from `start_date` to `end_date` inclusive."""
    return F.date_add(
        F.lit(start_date), random_integer(seed, salt, 0, (end_date - start_date).days)
    )


def random_subset(seed: Column | str, size: Column, population: int) -> Column:
    """Sample an array of `size` distinct integers from 1 to `population`, in random order.

    Floyd's algorithm makes every subset equally likely in `size` steps, regardless of the
    population size. `size` must be between 1 and `population`.
    """

    def sample_next(acc: Column, upper_bound: Column) -> Column:
        candidate = (
            F.pmod(F.xxhash64(seed, F.lit("subset"), upper_bound), upper_bound) + 1
        )
        return F.array_append(
            acc,
            F.when(F.array_contains(acc, candidate), upper_bound).otherwise(candidate),
        )

    max_value = F.lit(population).cast("bigint")
    subset = F.aggregate(
        F.sequence(max_value - size + 1, max_value),
        F.array().cast("array<bigint>"),
        sample_next,
    )
    with_sort_keys = F.transform(
        subset, lambda x: F.struct(F.xxhash64(seed, F.lit("order"), x), x.alias("n"))
    )
    return F.sort_array(with_sort_keys)["n"]
