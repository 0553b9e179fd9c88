"""Helpers for building small test corpora from synthetic words."""

import random

import pyarrow as pa

SYLLABLES = ("ka", "lo", "mi", "ne", "su", "tra", "vel", "é", "ßo", "qui", "do", "ran")


def words(count, seed):
    rng = random.Random(seed)
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def prose(count, seed):
    """Generate `count` words of text, with ten words per sentence and three sentences per line."""
    tokens = words(count, seed)
    sentences = [
        " ".join(tokens[start : start + 10]).capitalize() + "."
        for start in range(0, count, 10)
    ]
    return "\n".join(
        " ".join(sentences[start : start + 3]) for start in range(0, len(sentences), 3)
    )


def documents(spark, rows, clashing=()):
    """Build a DataFrame from (doc_id, text[, source]) rows, adding the `clashing` columns to test name collisions."""
    schema = pa.schema(
        {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
    )
    df = spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )
    return df.selectExpr("*", *[f"'mine' AS `{name}`" for name in clashing])


def assert_jvm_only(df):
    """Assert that the physical plan runs entirely in the JVM."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not any(
        marker in plan for marker in ("Python", "Pandas", "Arrow", "ExistingRDD")
    )
