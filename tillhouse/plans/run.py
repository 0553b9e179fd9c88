"""Orchestration of a warehouse load run: target tables, dependency order and run logging."""

import time
from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor, wait
from dataclasses import dataclass
from datetime import date, timedelta
from typing import Any, ClassVar, Protocol

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

from tillhouse.concurrency import submit
from tillhouse.operators.joins import among_peers
from tillhouse.sources.scratch import scratch_scope
from tillhouse.sources.tables import Table, TableSpec, utc_now
from tillhouse.sources.warehouse import Warehouse

# Use more threads than there are tables, so loads waiting for their inputs cannot starve the pool.
_MAX_THREADS = 64


@dataclass(frozen=True)
class Changes:
    """Counts of the rows a step inserted and updated."""

    inserted: int = 0
    updated: int = 0


class StepFailed(RuntimeError):
    """Raised when a step fails. Its table is unchanged, and the error is recorded in the run log."""


class Target(ABC):
    """A warehouse table and the logic that loads it from its `inputs`.

    Each load is logged as a step of its `layer`. Helper tables have no layer and no log entry; if one
    fails to load, its error propagates to the dependent steps. Set `joins_peers` when a load joins nothing much
    larger than its own table and inputs, so that it only broadcasts data that is small relative to them.
    """

    layer: ClassVar[str | None] = None
    joins_peers: ClassVar[bool] = False

    def __init__(self, spec: TableSpec, inputs: Sequence["Target"] = ()):
        self.spec = spec
        self.name = spec.name
        self.inputs = inputs

    def table(self, warehouse: Warehouse) -> Table:
        return warehouse.table(self.spec)

    def read(self, warehouse: Warehouse, since: int = 0) -> DataFrame:
        """Read all rows, or only those inserted or updated after table version `since`."""
        return self.table(warehouse).read_after(since)

    def read_inputs(self, warehouse: Warehouse) -> list[DataFrame]:
        return [source.read(warehouse) for source in self.inputs]

    def input_versions(self, warehouse: Warehouse) -> dict[str, int]:
        """Return watermarks recording the current version of each input."""
        return {
            f"{source.name}_version": source.table(warehouse).version
            for source in self.inputs
        }

    def seen_version(self, warehouse: Warehouse, source: "Target") -> int:
        """Return the last version of `source` processed into this table."""
        return self.table(warehouse).marks.get(f"{source.name}_version", 0)

    def input_changes(self, warehouse: Warehouse) -> dict["Target", DataFrame]:
        """Return the inserted or updated rows of each input that has advanced past its `input_versions` watermark."""
        processed_versions = {
            source: self.seen_version(warehouse, source) for source in self.inputs
        }
        changed = [
            source
            for source in self.inputs
            if source.table(warehouse).version > processed_versions[source]
        ]
        return {
            source: source.read(warehouse, processed_versions[source])
            for source in changed
        }

    def is_behind(self, warehouse: Warehouse, source: "LineSource") -> bool:
        """Return whether the inputs (or `source`, for targets that read feed lines) have unprocessed data."""
        table = self.table(warehouse)
        return not (
            table.exists
            and self.input_versions(warehouse).items() <= table.marks.items()
        )

    @abstractmethod
    def load(self, run: "LoadRun") -> Changes:
        """Bring the table up to date with its inputs."""


def resolve_dependencies(targets: Sequence[Target]) -> list[Target]:
    """Return the targets and their transitive dependencies, deduplicated and in topological order."""
    return list(
        dict.fromkeys(
            node
            for target in targets
            for node in [*resolve_dependencies(target.inputs), target]
        )
    )


class LineSource(Protocol):
    """A source of unified feed lines for a run."""

    def unread(
        self, watermarks: Mapping[str, Any]
    ) -> tuple[DataFrame | None, dict[str, Any]]:
        """Return the unprocessed lines after `watermarks`, if any, and the watermarks to commit after loading them."""


@dataclass(frozen=True)
class DirectLineSource:
    """Unified lines passed directly to a run, bypassing staging. Every run reads all of them."""

    lines: DataFrame | None = None

    def unread(
        self, watermarks: Mapping[str, Any]
    ) -> tuple[DataFrame | None, dict[str, Any]]:
        return self.lines, {}


class LoadRun:
    """Loads warehouse tables, each at most once, under one run number and run date.

    A failed step leaves its table unchanged and aborts the run with `StepFailed`. With
    `keep_going`, the failure is only logged and the remaining steps use the existing data.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        run_date: date,
        source: LineSource = DirectLineSource(),
        keep_going: bool = False,
    ):
        self.warehouse = warehouse
        self.run_date = run_date
        self.source = source
        self.keep_going = keep_going
        self.run_no = warehouse.open_run()
        self.started = utc_now()
        self.changes: dict[str, Changes] = {}
        self.failures: list[StepFailed] = []
        self._loads: dict[str, Future] = {}

    def load(self, *targets: Target, only_layer: str | None = None) -> "LoadRun":
        """Load the targets and their dependencies, running independent loads concurrently.

        With `only_layer`, dependencies in other layers are read without being reloaded.
        """
        with ThreadPoolExecutor(_MAX_THREADS) as pool:

            def schedule(target: Target) -> Future:
                if target.name not in self._loads:
                    deps = [
                        source
                        for source in target.inputs
                        if not only_layer or source.layer in (only_layer, None)
                    ]
                    inputs = [schedule(source) for source in deps]
                    self._loads[target.name] = submit(
                        pool, self.warehouse.spark, self._load_after, target, inputs
                    )
                return self._loads[target.name]

            futures = [schedule(target) for target in targets]
        self._stop_if_failed()
        for future in futures:
            future.result()
        return self

    def step(self, target: Target, operation: Callable[[], Changes]) -> Changes:
        """Execute `operation` for a target as a logged step of this run."""
        self._stop_if_failed()
        start_time = utc_now()
        start_monotonic = time.monotonic()
        changes, outcome = Changes(), {"error_flag": "N"}
        try:
            with scratch_scope():
                changes = operation()
        except Exception as error:
            condition = (
                error.getCondition() if isinstance(error, PySparkException) else None
            )
            outcome = {
                "error_flag": "Y",
                "error_code": condition or type(error).__name__,
                "error_msg": str(error),
            }
            failure = StepFailed(f"loading {target.name} failed: {error}")
            failure.__cause__ = error
            self.failures.append(failure)
        elapsed_seconds = round(time.monotonic() - start_monotonic, 6)
        log_entry = {
            "date_time": self.started.isoformat(),
            "layer_name": target.layer,
            "procedure_name": f"load_{target.name}",
            "start_time": start_time.isoformat(),
            "end_time": (start_time + timedelta(seconds=elapsed_seconds)).isoformat(),
            "run_time_sec": elapsed_seconds,
            "rows_inserted": changes.inserted,
            "rows_updated": changes.updated,
            "user_name": self.warehouse.spark.sparkContext.sparkUser(),
        }
        self.warehouse.write_log(self.run_no, log_entry | outcome)
        self.changes[target.name] = changes
        self._stop_if_failed()
        return changes

    def _load_after(self, target: Target, inputs: Sequence[Future]) -> None:
        def load_target() -> Changes:
            for future in inputs:
                future.result()
            if not target.joins_peers:
                return target.load(self)
            with among_peers(
                max(
                    peer.table(self.warehouse).stored_bytes
                    for peer in (target, *target.inputs)
                )
            ):
                return target.load(self)

        wait(inputs)
        if target.layer:
            self.step(target, load_target)
        else:
            with scratch_scope():
                load_target()

    def _stop_if_failed(self) -> None:
        if self.failures and not self.keep_going:
            raise self.failures[0]
