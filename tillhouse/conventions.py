"""Constants and column types shared by all warehouse layers."""

from datetime import date

# Sentinels for missing values, so that foreign keys and attributes are never null.
UNKNOWN_ID = -1
UNKNOWN_TEXT = "n.a."
UNKNOWN_DATE = date(1900, 1, 1)
UNKNOWN_DAY_ID = 19000101

# The end date of a current SCD Type 2 version.
OPEN_END_DATE = date(9999, 12, 31)

# The high-water mark of a feed that has never been loaded.
INITIAL_WATERMARK = "1900-01-01 00:00:00"

# Origins of dimension members not sourced directly from a feed: a key mapping table, or the warehouse itself.
MAPPED = "map"
MANUAL = "manual"

# Source system names recorded as lineage for each origin, and for rows sourced from the normalised layer.
SOURCE_SYSTEMS = {
    "offline": "sa_offline",
    "online": "sa_online",
    MAPPED: "bl_cl",
    MANUAL: "manual",
}
CORE_SYSTEM = "bl_3nf"

TEXT = "string"
ID = "bigint"
INT = "int"
DATE = "date"
TIMESTAMP = "timestamp_ntz"
MONEY = "decimal(8,2)"
MEASURE = "decimal(18,2)"
TOTAL = "decimal(38,2)"
