"""Tables maintained by merge (upsert): maps, entities and dimensions."""

from collections.abc import Callable, Mapping, Sequence
from copy import copy
from typing import Any, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.conventions import (
    DATE,
    INT,
    MANUAL,
    MAPPED,
    OPEN_END_DATE,
    SOURCE_SYSTEMS,
    TEXT,
    UNKNOWN_DATE,
    UNKNOWN_ID,
    UNKNOWN_TEXT,
)
from tillhouse.operators.deltas import ChangeScope
from tillhouse.operators.joins import fits_broadcast, filter_by_keys
from tillhouse.operators.keys import get_max_id, with_surrogate_ids
from tillhouse.operators.merge import apply_changes, require_unique_keys, detect_changes
from tillhouse.plans.run import Changes, LoadRun, Target
from tillhouse.sources.scratch import materialize, materialize_with_metrics
from tillhouse.sources.tables import TableSpec

LINEAGE_COLUMNS = {"source_system": TEXT, "source_table": TEXT}
AUDIT_COLUMNS = {
    "ta_insert_dt": DATE,
    "ta_update_dt": DATE,
    "insert_run_no": INT,
    "update_run_no": INT,
}
PERIOD_COLUMNS = {"start_dt": DATE, "end_dt": DATE, "is_active": TEXT}

# Default member values are looked up by column name, then by data type, falling back to -1.
_DEFAULTS_BY_NAME = {
    "source_system": MANUAL,
    "source_table": MANUAL,
    "origin": MANUAL,
    "end_dt": OPEN_END_DATE,
    "is_active": "Y",
}
_DEFAULTS_BY_TYPE = {TEXT: UNKNOWN_TEXT, DATE: UNKNOWN_DATE}


def default_member(columns: Mapping[str, str]) -> dict[str, Any]:
    """Return the default member row that unresolved foreign keys reference."""
    return {
        name: _DEFAULTS_BY_NAME.get(name, _DEFAULTS_BY_TYPE.get(dtype, UNKNOWN_ID))
        for name, dtype in columns.items()
    }


def build_lineage_columns(
    origin_column: str, map_name: str = UNKNOWN_TEXT
) -> dict[str, Column]:
    """Derive `source_system` and `source_table` from `origin_column`."""
    system_cases = " ".join(
        f"WHEN '{name}' THEN '{system}'" for name, system in SOURCE_SYSTEMS.items()
    )
    table_cases = f"WHEN '{MAPPED}' THEN '{map_name}' WHEN '{MANUAL}' THEN '{MANUAL}' ELSE {origin_column} || '_feed'"
    return {
        "source_system": F.expr(f"CASE {origin_column} {system_cases} END"),
        "source_table": F.expr(f"CASE {origin_column} {table_cases} END"),
    }


def with_origin(members: DataFrame, src_id_column: str) -> DataFrame:
    """Add the `origin` and `src_id` columns that builders use to identify stored members."""
    origin_cases = " ".join(
        f"WHEN '{system}' THEN '{name}'" for name, system in SOURCE_SYSTEMS.items()
    )
    return members.selectExpr(
        "*",
        f"CASE source_system {origin_cases} END AS origin",
        f"{src_id_column} AS src_id",
    )


def merge_action_sql(run: LoadRun) -> str:
    """Return SQL for a stored row's merge action in `run`: 'I' (inserted), 'U' (updated) or 'N' (unchanged)."""
    return f"CASE {run.run_no} WHEN insert_run_no THEN 'I' WHEN update_run_no THEN 'U' ELSE 'N' END"


class MergedTable(Target):
    """A table loaded by upserting the rows that `build` produces from its inputs.

    Rows are matched on `keys`. Unmatched rows are inserted, with a surrogate id if `id_column` is set.
    Matched rows have their `tracked` columns updated if any differ. Each row records its lineage and
    the date and run of its insert and last update. Duplicate source keys fail the step.

    Only inserted and updated rows are written. If a change scope is given in `reach`, later loads are
    incremental and build only the affected rows, unless a large share of the first input is new.
    """

    joins_peers = True

    def __init__(
        self,
        name: str,
        columns: Mapping[str, str],
        *,
        build: Callable[..., DataFrame],
        inputs: Sequence[Target],
        keys: Sequence[str],
        tracked: Sequence[str] = (),
        id_column: str | None = None,
        with_default_member: bool = False,
        nulls_differ: bool = False,
        reach: ChangeScope | None = None,
        bucket_by: str | None = None,
    ):
        columns = {**columns, **LINEAGE_COLUMNS, **AUDIT_COLUMNS}
        default_row = default_member(columns) if with_default_member else None
        self.build = build
        self.keys = keys
        self.tracked = tracked
        self.id_column = id_column
        self.nulls_differ = nulls_differ
        self.reach = reach
        spec = TableSpec(
            name=name,
            columns=columns,
            key=self.row_key,
            bucket_by=bucket_by,
            default_member=default_row,
        )
        super().__init__(spec, inputs)

    @property
    def row_key(self) -> Sequence[str]:
        """The primary key columns of the stored table."""
        return [self.id_column] if self.id_column else self.keys

    @property
    def source_keys(self) -> Sequence[str]:
        """The columns that must uniquely identify a source row."""
        return self.keys

    def load(self, run: LoadRun) -> Changes:
        """Run the merge unless the inputs are unchanged since the last load, so restarts skip completed steps."""
        warehouse = run.warehouse
        table = self.table(run.warehouse)
        if self.inputs and not self.is_behind(warehouse, run.source):
            return Changes()
        versions = self.input_versions(warehouse)
        inputs = dict(zip(self.inputs, self.read_inputs(warehouse)))
        if self.reach and versions.keys() <= table.marks.keys():
            primary_input = self.inputs[0]
            if self.reach.pays_off(
                primary_input.table(warehouse).share_written_after(
                    self.seen_version(warehouse, primary_input)
                )
            ):
                inputs = self.reach.narrow(inputs, self.input_changes(warehouse))
        if inputs is None:
            table.move_marks(versions)
            return Changes()
        return self._merge(
            run, self._storable(self._build(run, list(inputs.values()))), versions
        )

    def tracking(self, *columns: str) -> Self:
        """Return a copy of this table definition whose merges update only `columns`."""
        table_copy = copy(self)
        table_copy.tracked = columns
        return table_copy

    def merge(self, run: LoadRun, df: DataFrame) -> Changes:
        """Merge rows built from other inputs as a step of `run`. `df` must match the output schema of `build`."""
        return run.step(self, lambda: self._merge(run, self._storable(df), {}))

    def _build(self, run: LoadRun, inputs: Sequence[DataFrame]) -> DataFrame:
        return self.build(*inputs)

    def _derived_columns(self) -> dict[str, Column]:
        """Return the stored columns derived from the output of `build`, such as lineage columns."""
        return {}

    def _storable(self, df: DataFrame) -> DataFrame:
        """Align `df` to the table schema, filling missing attribute columns from the default member."""
        derived = self._derived_columns()
        target_columns = [
            name
            for name in self.spec.columns
            if name != self.id_column and name not in AUDIT_COLUMNS
        ]
        for name in set(target_columns).difference(derived, df.columns):
            derived[name] = F.lit(self.spec.default_member[name]).cast(
                self.spec.columns[name]
            )
        return df.withColumns(derived).selectExpr(*target_columns)

    def _merge(
        self, run: LoadRun, source: DataFrame, watermarks: Mapping[str, int]
    ) -> Changes:
        table = self.table(run.warehouse)
        target = table.read()
        source = require_unique_keys(source, self.source_keys)
        if not table.exists:
            initial_rows = self._first_rows(source).selectExpr("*", "'I' AS action")
            upserts = initial_rows.unionByName(
                target.selectExpr("*", "'N' AS action"), allowMissingColumns=True
            )
        else:
            if not fits_broadcast(target):
                # Filter the target to the relevant rows in one scan, so later steps scale with the source size.
                source = materialize(source)
                target = materialize(self._counterparts(target, source))
            changes, metrics = materialize_with_metrics(
                self._changes(target, source, table.adopted),
                needing_ids=F.count_if(self._needs_id()),
            )
            if not metrics["rows"]:
                table.move_marks(watermarks)
                return Changes()
            max_id = (
                get_max_id(table.read(), self.id_column)
                if self.id_column and metrics["needing_ids"]
                else 0
            )
            upserts = self._apply(target, changes, max_id).filter("action != 'N'")

        run_date_sql = f"DATE '{run.run_date}'"
        upserts_with_audit = upserts.selectExpr(
            f"* EXCEPT ({', '.join(AUDIT_COLUMNS)})",
            f"if(action = 'I', {run_date_sql}, ta_insert_dt) AS ta_insert_dt",
            f"if(action = 'N', ta_update_dt, {run_date_sql}) AS ta_update_dt",
            f"if(action = 'I', {run.run_no}, insert_run_no) AS insert_run_no",
            f"if(action = 'N', update_run_no, {run.run_no}) AS update_run_no",
        )
        return Changes(*table.upsert(upserts_with_audit, watermarks))

    def _counterparts(self, target: DataFrame, source: DataFrame) -> DataFrame:
        return filter_by_keys(target, self.keys, source.select(*self.keys))

    def _needs_id(self) -> Column:
        return F.expr("action = 'I'")

    def _first_rows(self, source: DataFrame) -> DataFrame:
        return (
            with_surrogate_ids(source, self.keys, self.id_column)
            if self.id_column
            else source
        )

    def _changes(
        self, target: DataFrame, source: DataFrame, adopted: bool
    ) -> DataFrame:
        return detect_changes(
            target, source, self.keys, self.tracked, not adopted, self.nulls_differ
        )

    def _apply(self, target: DataFrame, changes: DataFrame, max_id: int) -> DataFrame:
        return apply_changes(
            target,
            changes,
            self.keys,
            self.tracked,
            self.id_column,
            max_id,
            self.nulls_differ,
        )
