"""Parquet-backed warehouse tables, loaded with the write-audit-publish pattern.

A load writes a new directory and then commits a manifest that lists the table's current directories
and progress markers (`marks`). Readers use the latest manifest, so data and markers are committed
atomically, failed loads are never visible, and no file is overwritten while it is being read:

    <table>/load=000002_<random>/[<partition>=<value>/]part-*.parquet
    <table>/receipts/000002.json

Each row is stored with its load number. Updates are merge-on-read: a load writes a new row with the same
key, and readers filter out the superseded row until `compaction` removes it. A load therefore writes
only the rows it changes. Each table supports a single writer at a time.
"""

from collections import deque
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from datetime import date, datetime, timezone
from functools import lru_cache
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_label
from tillhouse.operators.joins import fits_broadcast, join_on
from tillhouse.sources.bucketed import read_buckets, write_buckets
from tillhouse.sources.day_ranges import DAY_RANGE
from tillhouse.sources.files import Folder, UniqueDirectory
from tillhouse.sources.literals import create_literal_df
from tillhouse.sources.parquet import estimate_size_bytes, observe_metrics
from tillhouse.sources.settings import rebind_to_session, with_fixed_splits

# Called with the table name and the written rows before publishing. Raises to reject the write.
WriteValidator = Callable[[str, DataFrame], None]

# Number of recent snapshots a writer retains for readers that may still be using them.
KEPT_STATES = 10

# Stored column that identifies the load that wrote each row. Adopted rows belong to load 1.
LOAD_NO_COLUMN = "load_no"


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, as stored in manifests and the load log."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def cluster_by_day(rows: DataFrame, day: str) -> DataFrame:
    """Rebalance by `year_month` for evenly sized files, and sort by day to enable data skipping.

    Input that still has the DAY_RANGE column is assumed to be repartitioned already.
    """
    partitioned_df = (
        rows if DAY_RANGE in rows.columns else rows.hint("rebalance", "year_month")
    )
    return partitioned_df.sortWithinPartitions("year_month", day)


@dataclass(frozen=True, kw_only=True, eq=False)
class TableSpec:
    """A table's schema and storage layout. `default_member` is an optional row the table is seeded with.

    A table can be partitioned by `partition_by` or have a `key` for upserts, but not both.
    Compaction either sorts by `order_by`, which must be a low-cardinality column such as a date,
    or buckets by `bucket_by`, the key used in joins with large tables. The bucket column must be
    non-null and immutable. `write_options` are passed to Spark's Parquet writer. `pieces_per_core` sets
    the number of input splits per core when scanning a partitioned table.
    """

    name: str
    columns: Mapping[str, str]
    partition_by: str | None = None
    key: Sequence[str] = ()
    order_by: str = LOAD_NO_COLUMN
    bucket_by: str | None = None
    default_member: Mapping[str, Any] | None = None
    write_options: Mapping[str, str] = field(default_factory=dict)
    pieces_per_core: int = 1


@dataclass(frozen=True)
class Manifest:
    """A snapshot of a table's state after a load.

    `patches` is the subset of `folders` containing updated rows, and `version` is the last load that changed data.
    If `buckets` is nonzero, it is the first directory's bucket count. `row_count` is the number of rows
    this load wrote, and `rows_so_far` is the cumulative count including this load.
    """

    load_no: int = 0
    version: int = 0
    folders: list[str] = field(default_factory=list)
    patches: list[str] = field(default_factory=list)
    buckets: int = 0
    marks: dict[str, Any] = field(default_factory=dict)
    row_count: int | None = None
    rows_so_far: int = 0
    loaded_at: str | None = None


def _manifest_filename(load_no: int) -> str:
    return f"{load_no:012d}.json"


def _parse_partition_value(folder: str) -> str:
    return folder.rpartition("=")[2]


def _is_managed_dir(folder: str) -> bool:
    return folder.startswith("load=")


def _is_partition_dir(folder: str) -> bool:
    return _is_managed_dir(folder) and "/" in folder


def _parse_load_no(folder: str) -> int:
    return (
        int(folder.removeprefix("load=").partition("_")[0])
        if _is_managed_dir(folder)
        else 1
    )


def _get_load_dirs(manifests: Iterable[Manifest]) -> set[str]:
    return {
        folder.partition("/")[0]
        for manifest in manifests
        for folder in manifest.folders
    }


class Table:
    """A Parquet table whose state is tracked by manifests."""

    def __init__(
        self, folder: Folder, spec: TableSpec, validator: WriteValidator | None = None
    ):
        self.folder = folder
        self.spec = spec
        self._columns = {**spec.columns, LOAD_NO_COLUMN: "int"}
        self._schema = ", ".join(
            f"{name} {data_type}" for name, data_type in self._columns.items()
        )
        self._gate = validator
        self._receipts = folder / "receipts"
        filenames = self._receipts.names()
        self.receipt = (
            Manifest(**self._receipts.read_record(filenames[-1]))
            if filenames
            else Manifest()
        )
        self._recent = deque([self.receipt], maxlen=KEPT_STATES)
        self._written: list[UniqueDirectory] = []
        # Load directories are immutable, so their file listings can be cached.
        self._open = lru_cache(maxsize=4)(self._read_paths)

    @property
    def exists(self) -> bool:
        return self.receipt.load_no > 0

    @property
    def marks(self) -> Mapping[str, Any]:
        return self.receipt.marks

    @property
    def version(self) -> int:
        """The data version. Increases when rows change, but not on marker updates or compaction."""
        return self.receipt.version

    @property
    def adopted(self) -> bool:
        """Whether the table was initialised from external data, whose source keys are unknown."""
        return "adopted_from" in self.marks

    @property
    def is_bucketed(self) -> bool:
        """Whether `read` returns rows partitioned by the spec's `bucket_by`, as it does after compaction."""
        return self.receipt.buckets > 0

    @property
    def partitions(self) -> set[str]:
        return {
            _parse_partition_value(name)
            for name in self.receipt.folders
            if _is_partition_dir(name)
        }

    @property
    def stored_bytes(self) -> int:
        """The size of the table's files, including superseded rows."""
        return (
            estimate_size_bytes(self._open(*self.paths(self.receipt.folders)))
            if self.receipt.folders
            else 0
        )

    def share_written_after(self, load_no: int) -> float:
        """Return the fraction of all written rows that came after `load_no`, or 0 if adopted data makes it unknown."""
        if self.adopted or load_no >= self.version or not self.receipt.rows_so_far:
            return 0.0
        baseline = (
            Manifest(**self._receipts.read_record(_manifest_filename(load_no)))
            if load_no
            else Manifest()
        )
        return 1 - baseline.rows_so_far / self.receipt.rows_so_far

    def paths(
        self, folders: Iterable[str], partitions: Collection[str] | None = None
    ) -> list[str]:
        """Resolve published or unpublished directories to full paths, optionally filtered by partition."""
        selected = [
            name
            for name in folders
            if partitions is None or _parse_partition_value(name) in partitions
        ]
        return [
            f"{self.folder.path}/{name}" if _is_managed_dir(name) else name
            for name in selected
        ]

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the published rows. If `partitions` is given, all others are pruned before file listing."""
        return self.read_after(0, partitions)

    def read_days(self, date_column: str, days: Collection[date]) -> DataFrame:
        """Read the rows for the given days from a table partitioned by month."""
        date_literals = ", ".join([f"DATE '{day}'" for day in days] or ["NULL"])
        return self.read({month_label(day) for day in days}).filter(
            f"{date_column} IN ({date_literals})"
        )

    def read_after(
        self, load_no: int, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read the current version of each row inserted or updated after `load_no`."""
        if not self.exists and self.spec.default_member:
            return create_literal_df(
                self.folder.spark, [self.spec.default_member], self.spec.columns
            )
        return self.read_with_loads(load_no, partitions).drop(LOAD_NO_COLUMN)

    def read_with_loads(
        self, after: int = 0, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Like `read_after`, but include LOAD_NO_COLUMN."""
        folders = [
            name for name in self.receipt.folders if _parse_load_no(name) > after
        ]
        if self.is_bucketed and not after:
            df = self._in_buckets(*self.paths(folders))
        else:
            df = self._open(*self.paths(folders, partitions))
        if patches := [
            name for name in self.receipt.patches if _parse_load_no(name) > after
        ]:
            df = self._without_superseded(df, self._open(*self.paths(patches)))
        return df.filter(f"{LOAD_NO_COLUMN} > {after}") if after else df

    def _without_superseded(self, rows: DataFrame, patches_df: DataFrame) -> DataFrame:
        join_keys = self.spec.key
        is_stale = f"changed_in > {LOAD_NO_COLUMN}"
        updates_df = patches_df.selectExpr(
            *join_keys, f"{LOAD_NO_COLUMN} AS changed_in"
        )
        if self.is_bucketed:
            # A bucketed join needs the bucket column as its only equi-join key, so match row keys with array_contains.
            key_expr = f"struct({', '.join(join_keys)})"
            join_keys = [self.spec.bucket_by]
            is_stale = f"{is_stale} AND array_contains(changed_key, {key_expr})"
            updates_df = patches_df.selectExpr(
                *join_keys,
                f"{LOAD_NO_COLUMN} AS changed_in",
                f"array({key_expr}) AS changed_key",
            )
        updates_df = (
            F.broadcast(updates_df) if fits_broadcast(updates_df) else updates_df
        )
        return join_on(
            rows,
            updates_df,
            join_keys,
            "anti",
            nulls_match=not self.is_bucketed,
            condition=is_stale,
        )

    def _read_paths(self, *paths: str) -> DataFrame:
        spark, columns = self.folder.spark, self._columns
        if not paths:
            return create_literal_df(spark, [], columns).filter("false")
        if self.spec.partition_by:
            # The default 4 MB open cost overweights tiny files, so sparse months would push full ones into a few tasks.
            session = with_fixed_splits(spark, per_core=self.spec.pieces_per_core)
            reader = session.read.schema(self._schema).option(
                "basePath", self.folder.path
            )
            return rebind_to_session(spark, reader.parquet(*paths).selectExpr(*columns))
        reader = spark.read.schema(self._schema)
        return (
            reader.parquet(*paths).fillna(1, [LOAD_NO_COLUMN])
            if self.adopted
            else reader.parquet(*paths)
        )

    def _in_buckets(self, bucketed_path: str, *incremental_paths: str) -> DataFrame:
        """Read a bucketed table, shuffling only the rows written since the last compaction."""
        bucket_column = self.spec.bucket_by
        buckets = self.receipt.buckets
        df = read_buckets(
            Folder(self.folder.spark, bucketed_path),
            self._schema,
            bucket_column,
            buckets,
        )
        return (
            df.union(self._open(*incremental_paths).repartition(buckets, bucket_column))
            if incremental_paths
            else df
        )

    def create(self) -> None:
        """Create the table if it does not exist, seeded with its default member if it has one."""
        if not self.exists:
            unvalidated_table = Table(self.folder, self.spec)
            unvalidated_table.replace(self.read())
            self.receipt = unvalidated_table.receipt

    def adopt(self, path: str) -> None:
        """Initialise the table from external Parquet data, which is never modified. Missing columns read as null."""
        if self.exists or self.spec.partition_by:
            raise ValueError(
                f"{self.spec.name} must be new and unpartitioned to adopt {path}"
            )
        self.publish({"adopted_from": path}, 0, folders=[path], version=1)

    def publish(
        self, marks: Mapping[str, Any] | None, row_count: int | None, **changes: Any
    ) -> None:
        """Commit a new manifest by applying `changes` to the latest one. Omitted markers keep their values."""
        manifest = replace(
            self.receipt,
            load_no=self.receipt.load_no + 1,
            marks={**self.marks, **(marks or {})},
            row_count=row_count,
            rows_so_far=self.receipt.rows_so_far + (row_count or 0),
            loaded_at=utc_now().isoformat(),
            **changes,
        )
        self._receipts.write_record(
            _manifest_filename(manifest.load_no), asdict(manifest)
        )
        self.receipt = manifest
        self._recent.append(manifest)

    def move_marks(self, marks: Mapping[str, Any] | None) -> None:
        """Commit the given progress markers, if any, without changing data."""
        if marks:
            self.publish(marks, 0)

    def unused_folders(self) -> list[str]:
        """Return the paths of superseded and orphaned loads, for cleanup by an external retention job."""
        unused = set(self.folder.names()) - _get_load_dirs([self.receipt])
        return [
            (self.folder / name).path
            for name in sorted(unused)
            if _is_managed_dir(name)
        ]

    def _drop_own_superseded(self) -> None:
        """Delete this instance's loads that no retained snapshot uses, so long-running streams don't fill the disk."""
        in_use = _get_load_dirs(self._recent)
        for folder in [folder for folder in self._written if folder.name not in in_use]:
            folder.remove()
            self._written.remove(folder)

    @contextmanager
    def draft(
        self, rows: DataFrame, buckets: int = 0, **metrics: Column
    ) -> Iterator["Draft"]:
        """Write rows as an unpublished draft, which is deleted on exit unless the block publishes it.

        If the input already has LOAD_NO_COLUMN, its values are preserved.
        """
        spec = self.spec
        load_no = self.receipt.load_no + 1
        draft = Draft(
            self, UniqueDirectory(self.folder, f"load={load_no:06d}"), buckets
        )
        try:
            cast_exprs = [
                f"CAST({name} AS {data_type}) AS {name}"
                for name, data_type in spec.columns.items()
            ]
            # Add the load number before observing, so input that matches the stored schema needs no extra projection.
            tagged_df = (
                rows
                if LOAD_NO_COLUMN in rows.columns
                else rows.selectExpr("*", f"{load_no} AS {LOAD_NO_COLUMN}")
            )
            observed_df, observation = observe_metrics(tagged_df, **metrics)
            output_df = observed_df.selectExpr(*cast_exprs, LOAD_NO_COLUMN)
            if buckets:
                write_buckets(output_df, draft.folder, spec.bucket_by, buckets)
            else:
                output_df.write.options(**spec.write_options).parquet(
                    draft.folder.path, partitionBy=spec.partition_by
                )
            draft.measures = observation.get
            if self._gate:
                self._gate(spec.name, draft.read())
            yield draft
        finally:
            if not draft.offered:
                draft.folder.remove()
        if draft.offered:
            self._written.append(draft.folder)
            self._drop_own_superseded()

    def append(self, rows: DataFrame, marks: Mapping[str, Any] | None = None) -> int:
        """Append rows and return the row count. Empty input leaves the table and its markers unchanged."""
        with self.draft(rows) as draft:
            if draft.row_count:
                draft.append(marks)
            return draft.row_count

    def upsert(
        self, rows: DataFrame, marks: Mapping[str, Any] | None = None
    ) -> tuple[int, int]:
        """Upsert rows whose `action` is 'I' (new key) or 'U' (existing key), and return (inserted, updated) counts.

        Progress markers are committed even if the input is empty.
        """
        action_counts = {
            action: F.expr(f"count_if(action = '{action}')") for action in "IU"
        }
        with self.draft(rows, **action_counts) as draft:
            if draft.row_count or not self.exists:
                draft.append(marks, as_patch=draft.measures["U"] > 0)
            else:
                self.move_marks(marks)
            return draft.measures["I"], draft.measures["U"]

    def replace(self, rows: DataFrame, marks: Mapping[str, Any] | None = None) -> int:
        """Overwrite the table or, if it is partitioned, only the partitions present in `rows`."""
        with self.draft(rows) as draft:
            draft.replace(marks)
            return draft.row_count


@dataclass
class Draft:
    """Written but unpublished data, with the metrics observed during the write."""

    table: Table
    folder: UniqueDirectory
    buckets: int
    measures: dict[str, Any] = field(default_factory=dict)
    # Set before writing the manifest, since a partially failed commit may still reference the files.
    offered: bool = False

    @property
    def row_count(self) -> int:
        return self.measures["rows"]

    def _folders(self) -> list[str]:
        if self.table.spec.partition_by:
            return [
                f"{self.folder.name}/{partition}" for partition in self.folder.names()
            ]
        return [self.folder.name]

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        return self.table._open(*self.table.paths(self._folders(), partitions)).drop(
            LOAD_NO_COLUMN
        )

    def append(
        self, marks: Mapping[str, Any] | None = None, as_patch: bool = False
    ) -> None:
        manifest = self.table.receipt
        new_dirs = self._folders()
        patches = manifest.patches + new_dirs if as_patch else manifest.patches
        self._publish(
            marks, self.row_count, folders=manifest.folders + new_dirs, patches=patches
        )

    def append_partition(
        self, partition: str, row_count: int, marks: Mapping[str, Any] | None = None
    ) -> None:
        """Publish one partition of the draft, leaving the others unpublished."""
        new_dirs = [
            name
            for name in self._folders()
            if _parse_partition_value(name) == partition
        ]
        self._publish(marks, row_count, folders=self.table.receipt.folders + new_dirs)

    def replace(self, marks: Mapping[str, Any] | None = None) -> None:
        self._publish(marks, self.row_count, **self._in_place_of_stored())

    def repack(self) -> None:
        """Like `replace`, but for compaction: keep the version and markers, and add no load history entry."""
        self.offered = True
        self.table.publish(None, None, **self._in_place_of_stored())

    def _in_place_of_stored(self) -> dict[str, Any]:
        new_dirs = self._folders()
        existing_dirs = self.table.receipt.folders
        replaced = set(map(_parse_partition_value, new_dirs))
        retained_dirs = [
            name
            for name in existing_dirs
            if _is_partition_dir(name) and _parse_partition_value(name) not in replaced
        ]
        return {
            "folders": retained_dirs + new_dirs,
            "patches": [],
            "buckets": self.buckets,
        }

    def _publish(
        self, marks: Mapping[str, Any] | None, row_count: int, **changes: Any
    ) -> None:
        self.offered = True
        self.table.publish(
            marks, row_count, version=self.table.receipt.load_no + 1, **changes
        )
