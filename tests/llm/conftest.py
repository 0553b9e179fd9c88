import pytest

from tests.llm.corpus import assert_jvm_only
from tillhouse.sources import parquet, scratch


@pytest.fixture
def only_native(monkeypatch):
    """Assert that every intermediate table is computed entirely in the JVM."""
    original_write = parquet.write_table

    def check_and_write(df, path):
        assert_jvm_only(df)
        return original_write(df, path)

    for module in (parquet, scratch):
        monkeypatch.setattr(module, "write_table", check_and_write)
