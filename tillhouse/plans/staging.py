"""Staging layer: raw feed lines stored with their columns unchanged, plus their event time."""

from collections.abc import Callable, Mapping
from datetime import date
from functools import partial
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.conventions import DATE, INITIAL_WATERMARK, ID, INT, TEXT, TIMESTAMP
from tillhouse.operators.merge import find_new_rows
from tillhouse.operators.rows import union_by_name
from tillhouse.plans.run import Changes, LoadRun, Target
from tillhouse.sources.feeds import FEEDS, Feed, read_feed_files, union_feeds
from tillhouse.sources.parquet import observe_metrics
from tillhouse.sources.settings import with_concurrent_writers
from tillhouse.sources.tables import LOAD_NO_COLUMN, Table, TableSpec
from tillhouse.sources.warehouse import Warehouse

# Dictionary encoding costs more than parsing the values, and light compression handles the same repetition.
# The raw columns are unsorted, so their min/max statistics would not let readers skip any pages.
_FAST_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.enable.dictionary": "false",
    "parquet.column.statistics.enabled": "false",
    "parquet.size.statistics.enabled": "false",
    **{
        f"parquet.column.statistics.enabled#{name}": "true"
        for name in ("run_no", "event_time", "delivered_on", LOAD_NO_COLUMN)
    },
}


def staged_table(feed: Feed) -> TableSpec:
    """Return the spec of a feed's staging table. Only the 'dated' partition of a load is ever committed."""
    columns = {
        "run_no": INT,
        "event_time": TIMESTAMP,
        **dict.fromkeys(feed.cells, TEXT),
        "delivered_on": DATE,
    }
    columns["part"] = TEXT
    return TableSpec(
        name=f"staged_{feed.name}",
        columns=columns,
        partition_by="part",
        write_options=_FAST_WRITE_OPTIONS,
    )


def undated_table(feed: Feed) -> TableSpec:
    """Return the quarantine table spec: lines with no event time after INITIAL_WATERMARK, with occurrence counts."""
    return TableSpec(
        name=f"undated_{feed.name}",
        columns={**dict.fromkeys(feed.cells, TEXT), "copies": ID},
    )


def finished_files_table(feed: Feed) -> TableSpec:
    """Return the table spec for fully processed files, with their size and modification time when processed."""
    return TableSpec(
        name=f"finished_{feed.name}_files",
        columns={"file": TEXT, "bytes": ID, "modified": ID},
    )


def read_lines_for_staging(
    warehouse: Warehouse,
    feed: Feed,
    paths: list[str],
    piece_bytes: int | None,
    with_file: bool = False,
) -> DataFrame:
    """Read feed files and add `event_time`, in a session that writes dated and undated partitions without a sort."""
    spark = with_concurrent_writers(warehouse.spark, 2)
    return read_feed_files(spark, feed, paths, piece_bytes, with_file).withColumn(
        "event_time", feed.event_time()
    )


def stage_lines(
    table: Table,
    lines: DataFrame,
    run_no: int,
    quarantine: Callable[[DataFrame], None],
    watermarks: Mapping[str, Any],
) -> int:
    """Stage the lines that have an `event_time` and return their count, passing the rest to `quarantine` first.

    Dated and undated lines are partitioned on write, so the CSV text is parsed only once.
    """
    tagged_df = lines.selectExpr(
        "*", f"{run_no} AS run_no", "if(event_time IS NULL, 'undated', 'dated') AS part"
    )
    output_df = tagged_df.selectExpr(*table.spec.columns)
    with table.draft(
        output_df, dated=F.count("event_time"), last=F.expr("string(max(event_time))")
    ) as draft:
        staged_count = draft.measures["dated"]
        max_event_time = draft.measures["last"]
        if staged_count < draft.row_count:
            quarantine(draft.read(["undated"]))
        if staged_count:
            watermark = max(
                max_event_time, table.marks.get("event_time", INITIAL_WATERMARK)
            )
            draft.append_partition(
                "dated",
                staged_count,
                {
                    **watermarks,
                    "event_time": watermark,
                    "load_event_time": max_event_time,
                },
            )
    return staged_count


class FeedStager(Target):
    """Stages a feed from CSV files, loading only the lines strictly after the feed's watermark.

    The watermark is the latest event time staged so far. Files may therefore contain previously staged
    lines, but late-arriving lines are dropped; `streaming.staging` tracks progress by file instead. Lines
    dated after `last_day` are deferred, so that a mistyped year cannot push the watermark into the future.

    Only new or changed files and those with deferred lines are parsed. Files are recorded as finished
    after their lines are committed; if that fails, they are reread and the watermark filters out their lines.
    """

    layer = "staging"

    def __init__(
        self,
        feed: Feed,
        path: str,
        last_day: date = date.max,
        piece_bytes: int | None = None,
    ):
        super().__init__(staged_table(feed))
        self.feed = feed
        self.path = path
        self.last_day = last_day
        self.piece_bytes = piece_bytes

    def load(self, run: LoadRun) -> Changes:
        finished_files = run.warehouse.table(finished_files_table(self.feed))
        source_files = (
            run.warehouse.spark.read.format("binaryFile")
            .load(self.path)
            .selectExpr(
                "path",
                "_metadata.file_path AS file",
                "length AS bytes",
                "unix_millis(modificationTime) AS modified",
            )
        )
        pending_files = find_new_rows(
            source_files, finished_files.read(), list(finished_files.spec.columns)
        )
        paths = [path for (path,) in pending_files.select("path").collect()]
        if not paths:
            return Changes()

        table = self.table(run.warehouse)
        # Without a watermark or a cutoff date, there is nothing to filter out.
        needs_filter = "event_time" in table.marks or self.last_day < date.max
        lines = self._read(run, paths, with_file=needs_filter)
        observation = None
        if needs_filter:
            is_new = f"event_time > TIMESTAMP_NTZ '{table.marks.get('event_time', INITIAL_WATERMARK)}'"
            is_deferred = f"event_time > TIMESTAMP_NTZ '{self.last_day} 23:59:59'"
            observed_lines, observation = observe_metrics(
                lines, held=F.expr(f"collect_set(if({is_deferred}, file, NULL))")
            )
            lines = observed_lines.filter(
                f"coalesce({is_new} AND NOT {is_deferred}, true)"
            )
        staged_count = stage_lines(
            table, lines, run.run_no, partial(self._set_aside, run.warehouse), {}
        )
        finished_files.append(
            pending_files.filter(~F.col("file").isin(observation.get["held"]))
            if observation
            else pending_files
        )
        return Changes(staged_count)

    def _read(self, run: LoadRun, paths: list[str], with_file: bool) -> DataFrame:
        """Read lines with their event time and the delivery date from their folder name, defaulting to the run date."""
        return (
            read_lines_for_staging(
                run.warehouse, self.feed, paths, self.piece_bytes, with_file
            )
            .withColumn("delivered_on", F.coalesce("delivered_on", F.lit(run.run_date)))
            .withColumn(
                "event_time",
                F.expr(
                    f"if(event_time > TIMESTAMP_NTZ '{INITIAL_WATERMARK}', event_time, NULL)"
                ),
            )
        )

    def _set_aside(self, warehouse: Warehouse, undated_df: DataFrame) -> None:
        """Quarantine only the occurrences beyond those already stored, so that rereading a file is idempotent."""
        table = warehouse.table(undated_table(self.feed))
        raw_columns = self.feed.cells
        existing_df = table.read().selectExpr(*raw_columns, "-copies AS copies")
        count_deltas = union_by_name(
            [undated_df.selectExpr(*raw_columns, "1L AS copies"), existing_df]
        )
        table.append(
            count_deltas.groupBy(*raw_columns)
            .agg(F.expr("sum(copies) AS copies"))
            .filter("copies > 0")
        )


def read_received_lines(warehouse: Warehouse, feed: Feed) -> DataFrame:
    """Return every staged or quarantined line of a feed, with its `event_time` and a `staged` flag."""
    staged_df = (
        warehouse.table(staged_table(feed))
        .read()
        .selectExpr("event_time", "true AS staged", *feed.cells)
    )
    quarantined_df = (
        warehouse.table(undated_table(feed))
        .read()
        .selectExpr("*", "explode(sequence(1, copies))")
    )
    return staged_df.union(
        quarantined_df.select(feed.event_time(), F.lit(False), *feed.cells)
    )


class StagedLines:
    """Reads the staged lines of both feeds incrementally by load, so that no table processes a line twice."""

    def __init__(self, warehouse: Warehouse):
        self._tables = {feed: warehouse.table(staged_table(feed)) for feed in FEEDS}

    def all(self) -> DataFrame:
        return union_feeds({feed: table.read() for feed, table in self._tables.items()})

    def unread(
        self, watermarks: Mapping[str, Any]
    ) -> tuple[DataFrame | None, dict[str, Any]]:
        lines_by_feed, new_watermarks = {}, {}
        for feed, table in self._tables.items():
            watermark_key = f"{table.spec.name}_load"
            lines_by_feed[feed] = table.read_after(watermarks.get(watermark_key, 0))
            if watermarks.get(watermark_key, 0) < table.version:
                new_watermarks[watermark_key] = table.version
        return (union_feeds(lines_by_feed) if new_watermarks else None), new_watermarks
