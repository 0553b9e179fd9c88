"""Predefined jobs with the signature `job(spark, data_dir) -> DataFrame`.

`data_dir` contains Parquet tables named `<table>.parquet`: the archived feeds, and the `core_*`,
`star_products` and `load_log` tables of an existing warehouse. It is treated as read-only. A job that
loads tables writes them to a new warehouse in the shared scratch directory and returns the stored rows.

Each module has a companion `<module>_sql.py` with equivalent DuckDB SQL, used as a reference in tests.
"""
