"""Schemas, CSV I/O and canonical column names for the two sales feeds."""

import re
from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.conventions import DATE, TEXT
from tillhouse.functions.cells import (
    DATE_CELL,
    INTEGER_CELL,
    NUMBER_CELL,
    TIME_CELL,
    US_DATE_CELL,
    CellType,
    event_time,
)
from tillhouse.functions.text import format_column_list, fingerprint
from tillhouse.sources.csv_records import NEEDS_RECORD_ASSEMBLY, assemble_records
from tillhouse.sources.parquet import read_table
from tillhouse.sources.settings import (
    SMALL_SPLITS_PER_CORE,
    rebind_to_session,
    with_fixed_splits,
)

# Types of the non-text columns, keyed by canonical name.
COLUMN_TYPES = {
    "sale_date": DATE_CELL,
    "sale_time": TIME_CELL,
    "employee_birth_date": US_DATE_CELL,
    "store_opening_date": DATE_CELL,
    "floor_space": NUMBER_CELL,
    "customer_birth_date": DATE_CELL,
    "customer_signup_date": DATE_CELL,
    "discount": INTEGER_CELL,
    "unit_cost": NUMBER_CELL,
    "unit_price": NUMBER_CELL,
    "quantity": INTEGER_CELL,
    "amount": NUMBER_CELL,
}

# Each natural key is the first non-null value among its columns.
KEY_COLUMNS = {
    "customer_key": ("customer_src_id", "customer_email"),
    "employee_key": ("employee_src_id", "employee_phone", "employee_email"),
    "store_key": ("store_src_id", "store_name", "store_phone", "store_email"),
}

# The online feed has no payment method column because the web shop accepts only one method.
ONLINE_PAYMENT = "card"


@dataclass(frozen=True, eq=False)
class Feed:
    """A feed's schema: its source columns in file order, each mapped to its canonical name."""

    name: str
    meanings: Mapping[str, str]

    @property
    def table(self) -> str:
        return f"{self.name}_feed"

    @property
    def cells(self) -> list[str]:
        return list(self.meanings)

    @property
    def delivered_schema(self) -> str:
        """The DDL schema of the source columns plus the file's delivery date."""
        return f"{_build_string_schema(self.cells)}, delivered_on {DATE}"

    @property
    def cell_types(self) -> dict[str, CellType]:
        return {
            source: COLUMN_TYPES[canonical]
            for source, canonical in self.meanings.items()
            if canonical in COLUMN_TYPES
        }

    def cells_for(self, canonical_names: Iterable[str]) -> list[str]:
        """Map canonical names to this feed's source columns, skipping any that the feed lacks."""
        source_names = {
            canonical: source for source, canonical in self.meanings.items()
        }
        return [
            source_names[canonical]
            for canonical in canonical_names
            if canonical in source_names
        ]

    def event_time(self) -> Column:
        return event_time(*self.cells_for(["sale_date", "sale_time"]))

    def rename(self, df: DataFrame) -> DataFrame:
        """Rename source columns to their canonical names and add the `feed` column."""
        names = [self.meanings.get(name, name) for name in df.columns]
        return df.toDF(*names).withColumn("feed", F.lit(self.name))

    def align(self, df: DataFrame) -> DataFrame:
        """Apply the canonical column names and add the feed, event time, natural keys and `line_hash`.

        Rows with the same `line_hash` are equal in every source column. Spark prunes the hash
        from plans that do not use it, so it adds no cost there.
        """
        canonical_names = set(self.meanings.values())
        derived_cols = {"line_hash": fingerprint(self.meanings.values())}
        for key, cols in KEY_COLUMNS.items():
            derived_cols[key] = F.expr(
                f"coalesce({format_column_list(cols)})"
                if cols[0] in canonical_names
                else "string(NULL)"
            )
        if "event_time" not in df.columns:
            derived_cols["event_time"] = event_time("sale_date", "sale_time")
        return self.rename(df).withColumns(derived_cols)


OFFLINE = Feed(
    "offline",
    {
        "invoice": "receipt",
        "sale_day": "sale_date",
        "sale_time": "sale_time",
        "empl_id": "employee_src_id",
        "empl_full_name": "employee_name",
        "empl_date_of_birth": "employee_birth_date",
        "empl_phone": "employee_phone",
        "empl_gender": "employee_gender",
        "empl_email": "employee_email",
        "empl_role": "job_title",
        "pharmacy_id": "store_src_id",
        "pharmacy": "store_name",
        "address_id": "address_src_id",
        "city": "city",
        "state": "state",
        "postal_code": "postal_code",
        "street_num": "street_num",
        "street": "street",
        "build_num": "build_num",
        "pharmacy_phone": "store_phone",
        "pharmacy_email": "store_email",
        "registration_date": "store_opening_date",
        "floor_space": "floor_space",
        "payment_type": "payment_type",
        "promotion_channel_id": "promo_channel_src_id",
        "promotion_channel": "promo_channel_name",
        "promotion_subcategory_id": "promo_category_src_id",
        "promotion_subcategory": "promo_category_name",
        "promotion_id": "promo_src_id",
        "promotion": "promo_name",
        "discount": "discount",
        "prod_id": "product_src_id",
        "prod_name": "product_name",
        "prod_descr": "product_descr",
        "class_id": "category_src_id",
        "class_name": "category_name",
        "class_descr": "category_descr",
        "subclass": "subcategory",
        "subclass_descr": "subcategory_descr",
        "brand_id": "brand_src_id",
        "brand_name": "brand_name",
        "supplier_id": "supplier_src_id",
        "supplier_name": "supplier_name",
        "supplier_phone": "supplier_phone",
        "supplier_email": "supplier_email",
        "unit_cost": "unit_cost",
        "unit_price": "unit_price",
        "quantity": "quantity",
        "final_sales_amount": "amount",
    },
)

ONLINE = Feed(
    "online",
    {
        "receipt_number": "receipt",
        "sale_date": "sale_date",
        "sale_time": "sale_time",
        "cust_id": "customer_src_id",
        "cust_full_name": "customer_name",
        "cust_phone": "customer_phone",
        "cust_email": "customer_email",
        "cust_gender": "customer_gender",
        "cust_birthdate": "customer_birth_date",
        "user_registration": "customer_signup_date",
        "cust_address_id": "address_src_id",
        "cust_city": "city",
        "cust_state": "state",
        "cust_postal_code": "postal_code",
        "cust_street_num": "street_num",
        "cust_street_name": "street",
        "cust_build_num": "build_num",
        "promo_distr_id": "promo_channel_src_id",
        "promo_distr": "promo_channel_name",
        "promo_type_id": "promo_category_src_id",
        "promo_type": "promo_category_name",
        "promo_id": "promo_src_id",
        "promo": "promo_name",
        "promo_discount": "discount",
        "medicine_id": "product_src_id",
        "medicine": "product_name",
        "cat_id": "category_src_id",
        "category": "category_name",
        "subcategory": "subcategory",
        "brand_id": "brand_src_id",
        "brand": "brand_name",
        "supplier_id": "supplier_src_id",
        "supplier_name": "supplier_name",
        "supplier_phone": "supplier_phone",
        "supplier_email": "supplier_email",
        "item_cost": "unit_cost",
        "price": "unit_price",
        "quantity": "quantity",
        "sales_amount": "amount",
    },
)

FEEDS = (OFFLINE, ONLINE)

# Standard CSV in which an empty field is null and "" is an empty string. Spark reads both as null
# unless `nullValue` is overridden, so use a sentinel longer than any valid field.
_CSV_OPTIONS = {"header": "true", "escape": '"', "charToEscapeQuoteEscaping": '"'}
_CSV_READ_OPTIONS = {**_CSV_OPTIONS, "nullValue": "\0" * 256, "mode": "PERMISSIVE"}
_CSV_WRITE_OPTIONS = {
    **_CSV_OPTIONS,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def _build_string_schema(columns: Iterable[str]) -> str:
    return ", ".join(f"{name} {TEXT}" for name in columns)


def _get_read_options(line_per_record: bool) -> dict[str, str]:
    # Set the line separator explicitly so that a carriage return inside a field does not end the record.
    return _CSV_READ_OPTIONS | (
        {"lineSep": "\n"} if line_per_record else {"multiLine": "true"}
    )


def read_csv(
    spark: SparkSession,
    path: str | list[str],
    columns: Collection[str],
    piece_bytes: int | None = None,
    with_file: bool = False,
) -> DataFrame:
    """Read CSV files with a header, loading all columns as strings so that malformed values cannot fail the read.

    Files of any size are read in splits of up to `piece_bytes` (default: the session's split size). A pre-scan
    selects Spark's native reader if every line is a complete record, and falls back to `csv_records` otherwise.
    `with_file` adds a `file` column with each record's source path.
    """
    scan_session = with_fixed_splits(spark, piece_bytes, SMALL_SPLITS_PER_CORE)
    schema = _build_string_schema(columns)
    metadata_exprs = [
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS start",
    ]
    lines_df = scan_session.read.text(path, lineSep="\n").selectExpr(
        *metadata_exprs, "value AS line"
    )
    if lines_df.filter(NEEDS_RECORD_ASSEMBLY).isEmpty():
        csv_df = (
            scan_session.read.schema(schema)
            .options(**_get_read_options(line_per_record=True))
            .csv(path)
        )
        # Once `_metadata` is referenced, Spark adds the whole struct to every row, even if it goes unused.
        records_df = rebind_to_session(
            spark,
            csv_df.selectExpr(*columns, metadata_exprs[0]) if with_file else csv_df,
        )
    else:
        parsed = F.from_csv(
            "record", schema, _CSV_READ_OPTIONS | {"header": "false"}
        ).alias("cells")
        records_df = (
            assemble_records(rebind_to_session(spark, lines_df))
            .select(parsed, "file")
            .select("cells.*", "file")
        )
    return records_df if with_file else records_df.drop("file")


def read_feed_files(
    spark: SparkSession,
    feed: Feed,
    paths: Iterable[str],
    piece_bytes: int | None = None,
    with_file: bool = True,
) -> DataFrame:
    """Read the given feed files, taking `delivered_on` from the partition directory when present.

    Adding the `file` column copies every field of each row, so disable `with_file` when it is not needed.
    """
    escaped_paths = [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path) for path in paths]
    if not with_file and not any("/delivered_on=" in path for path in escaped_paths):
        return read_csv(spark, escaped_paths, feed.cells, piece_bytes).selectExpr(
            "*", "date(NULL) AS delivered_on"
        )
    delivered_on_expr = "try_cast(regexp_extract(file, '/delivered_on=([^/]+)/') AS date) AS delivered_on"
    df = read_csv(
        spark, escaped_paths, feed.cells, piece_bytes, with_file=True
    ).selectExpr("*", delivered_on_expr)
    return df if with_file else df.drop("file")


def write_csv(
    rows: DataFrame,
    path: str,
    mode: str = "errorifexists",
    partition_by: str | None = None,
    **options: str | int,
) -> None:
    """Write CSV files whose string values round-trip unchanged through `read_csv`.

    `options`, such as `compression` and `maxRecordsPerFile`, are passed to Spark's writer.
    """
    rows.write.options(**_CSV_WRITE_OPTIONS, **options).save(
        path, "csv", mode, partition_by
    )


def stream_files(
    spark: SparkSession, inbox: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream the `path` of each file that arrives under `inbox`, without opening the files.

    Spark tracks the processed files, and each micro-batch can read its own in splits with `read_feed_files`.
    """
    reader = spark.readStream.schema(
        "path string, modificationTime timestamp, length bigint, content binary"
    )
    return reader.load(
        inbox,
        "binaryFile",
        maxFilesPerTrigger=files_per_batch,
        recursiveFileLookup=True,
    ).select("path")


def stream_feed(
    spark: SparkSession,
    feed: Feed,
    inbox: str,
    files_per_batch: int = 1000,
    line_per_record: bool = False,
) -> DataFrame:
    """The lines of the CSV files that arrive in `<inbox>/delivered_on=<date>/`, as a stream.

    Spark splits a file among tasks only if `line_per_record` declares that no cell holds a line feed.
    Staging needs no such promise, since it goes by `stream_files`.
    """
    reader = spark.readStream.schema(feed.delivered_schema)
    return reader.options(
        **_get_read_options(line_per_record), maxFilesPerTrigger=files_per_batch
    ).csv(inbox)


def read_feeds(
    spark: SparkSession, data_dir: str, feeds: Iterable[Feed] = FEEDS
) -> dict[Feed, DataFrame]:
    """Read feeds archived as Parquet tables, including each row's delivery date."""
    return {
        feed: read_table(spark, data_dir, feed.table, feed.delivered_schema)
        for feed in feeds
    }


def union_feeds(feeds: Mapping[Feed, DataFrame]) -> DataFrame:
    """Align feeds to the canonical schema and union them, filling missing columns with null."""
    aligned_dfs = [feed.align(df) for feed, df in feeds.items()]
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        aligned_dfs,
    )


def split_by_feed(df: DataFrame) -> dict[Feed, DataFrame]:
    """Split unified sales lines by feed and restore each feed's source column names."""
    return {
        feed: df.filter(f"feed = '{feed.name}'")
        .select(*feed.meanings.values())
        .toDF(*feed.cells)
        for feed in FEEDS
    }


def read_lines(
    spark: SparkSession, data_dir: str, feeds: Iterable[Feed] = FEEDS
) -> DataFrame:
    """Read archived feeds into a single DataFrame of sales lines with the canonical schema."""
    return union_feeds(read_feeds(spark, data_dir, feeds))
