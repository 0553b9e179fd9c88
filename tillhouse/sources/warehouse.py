"""The warehouse: a root directory containing all tables, their progress markers and the load log."""

from collections.abc import Mapping
from threading import Lock
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.conventions import ID, INT, TEXT, TIMESTAMP
from tillhouse.sources.files import Folder
from tillhouse.sources.scratch import new_scratch_path
from tillhouse.sources.tables import WriteValidator, Table, TableSpec

LOG_COLUMNS = {
    "date_time": TIMESTAMP,
    "layer_name": TEXT,
    "procedure_name": TEXT,
    "start_time": TIMESTAMP,
    "end_time": TIMESTAMP,
    "run_time_sec": "decimal(18,6)",
    "rows_inserted": ID,
    "rows_updated": ID,
    "error_flag": TEXT,
    "error_code": TEXT,
    "error_msg": TEXT,
    "user_name": TEXT,
    "run_no": INT,
}


class Warehouse:
    """The tables under `root`, each at the snapshot this instance first opened or last committed.

    `validator`, if given, checks every load after it is written and before it is published.
    """

    def __init__(
        self, spark: SparkSession, root: str, validator: WriteValidator | None = None
    ):
        self.spark = spark
        self.folder = Folder(spark, root)
        self._gate = validator
        self._log = self.folder / "load_log"
        self._tables: dict[str, Table] = {}
        self._opening = Lock()

    @classmethod
    def in_scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the shared scratch directory."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    def table(self, spec: TableSpec) -> Table:
        with self._opening:
            if spec.name not in self._tables:
                self._tables[spec.name] = Table(
                    self.folder / spec.name, spec, self._gate
                )
            return self._tables[spec.name]

    def stream_checkpoint(self, stream_name: str) -> str:
        """Return a stream's checkpoint location, kept alongside the tables because they must stay in sync."""
        return (self.folder / "streams" / stream_name).path

    def open_run(self) -> int:
        """Allocate and return the next run number."""
        run_no = 1 + max(
            (int(name.removeprefix("run_no=")) for name in self._log.names()), default=0
        )
        (self._log / f"run_no={run_no}").create()
        return run_no

    def write_log(self, run_no: int, entry: Mapping[str, Any]) -> None:
        """Append a step's entry to the load log. Runs no Spark job, so it works even when jobs are failing."""
        (self._log / f"run_no={run_no}").write_record(
            f"{entry['procedure_name']}.json", entry
        )

    def log(self) -> DataFrame:
        """Return the load log, with one row per run and step."""
        schema = ", ".join(
            f"{name} {data_type}" for name, data_type in LOG_COLUMNS.items()
        )
        return self.spark.read.schema(schema).json(self._log.path)

    def marks(self) -> DataFrame:
        """Return the progress marker history: one row per table, load and marker, with the load's row count."""
        schema = f"load_no {ID}, loaded_at {TIMESTAMP}, row_count {ID}, marks map<string,string>"
        return (
            self.spark.read.schema(schema)
            .json(f"{self.folder.path}/*/receipts")
            .filter("row_count IS NOT NULL")
            .select(
                F.regexp_extract(
                    "_metadata.file_path", r"([^/]+)/receipts/[^/]+$", 1
                ).alias("table_name"),
                "load_no",
                "loaded_at",
                "row_count",
                F.explode("marks").alias("mark", "value"),
            )
        )
