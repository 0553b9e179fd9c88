"""Assemble CSV records from file splits in parallel, even when quoted fields contain newlines.

Spark can split a text file on line boundaries, but a task cannot tell whether its split starts inside
a quoted field. The first pass therefore parses each split under both assumptions, recording its final
quote state, its first record and any incomplete last record. A prefix scan over the splits resolves the
actual states, the fragments are joined across split boundaries, and a second pass yields the remaining
records. Only the fragments are shuffled, and the driver holds two bits per split.

As in Spark's own reader, a quote opens a quoted field only at the start of a field, so stray quotes are harmless.
"""

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillhouse.sources.scratch import materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maximum record size. A longer record indicates an unclosed quote and fails the read.
RECORD_BYTES = 1 << 20

# Patterns matching a line that ends inside a quoted field, given that it starts outside or inside one respectively.
_QUOTED_CONTENT = '(?:[^"]|"")*'
_QUOTED_FIELD_END = f'{_QUOTED_CONTENT}"(?:[^",][^,]*)?,'
_QUOTED_FIELD_START = f'(?:"{_QUOTED_FIELD_END}|[^",][^,]*,|,)*"'
_ENDS_IN_QUOTES_PATTERNS = (
    rf"\A{_QUOTED_FIELD_START}{_QUOTED_CONTENT}\z",
    rf"\A(?:{_QUOTED_FIELD_END}{_QUOTED_FIELD_START})?{_QUOTED_CONTENT}\z",
)

# A line cannot end inside a quoted field if its last run of one or three quotes follows other text in that field.
# The four bytes up to the last quote suffice. Search for it only once, since filters do not reuse subexpressions.
_UP_TO_LAST_QUOTE = """string(substring(binary(line), -4 - octet_length(substring_index(line, '"', -1)), 4))"""
MAY_END_IN_QUOTES = rf"""{_UP_TO_LAST_QUOTE} RLIKE r'(?<![^",])(?<![^",]"")"\z'"""

# Matches lines that Spark's single-line CSV reader would mishandle. These JVM regexes must not backtrack.
# Each regex is guarded by a byte-level check, so most lines are never decoded.
NEEDS_RECORD_ASSEMBLY = (
    rf"""endswith(line, '\r') OR line < '!' AND line RLIKE r'\A[\x00-\x20]+\z' OR ({MAY_END_IN_QUOTES})"""
    r""" AND line RLIKE r'\A(?:(?:"(?:[^"]++|"")*+"|(?!"))[^,]*+,)*+"(?:[^"]++|"")*+\z'"""
)

_SPLIT_BOUNDARY_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "start": pa.int64(),
        "starts_inside": pa.bool_(),
        "ends_inside": pa.bool_(),
        "head": pa.binary(),
        "tail": pa.binary(),
    }
)

# One split's lines within a batch, and whether each ends in quotes when it starts outside or inside them.
LineChunk = tuple[pa.Array, np.ndarray, np.ndarray]


def compute_quote_states(
    starts_inside: bool, from_outside: np.ndarray, from_inside: np.ndarray
) -> np.ndarray:
    """Return whether each transition in a sequence ends inside a quoted field.

    A transition preserves, toggles or resets the state, so the state is a running parity since the last reset.
    """
    toggles = np.append(starts_inside, from_outside).astype(np.int64)
    total = np.cumsum(toggles)
    before_reset = np.maximum.accumulate(
        np.where(np.append(True, from_outside == from_inside), total - toggles, 0)
    )
    return (total - before_reset)[1:] % 2 == 1


@dataclass
class _SplitParser:
    """Parser state for one split. `head` is its first record (possibly partial); `tail` is an incomplete last one."""

    inside: bool
    head: bytes | None = None
    tail: bytes | None = None

    def further_records(self, chunk: LineChunk) -> pa.Array:
        """Parse the next chunk and return the records it completes, excluding the head and blank lines."""
        lines, *transitions = chunk
        states = compute_quote_states(self.inside, *transitions)
        if self.tail is not None:
            lines = pa.concat_arrays([pa.array([self.tail], lines.type), lines])
            states = np.append(True, states)
        offsets = np.concatenate([[0], np.flatnonzero(~states) + 1, [len(lines)]])
        joined = pc.binary_join(
            pa.ListArray.from_arrays(offsets, lines), pa.scalar(b"\n", lines.type)
        )
        self.inside = bool(states[-1])
        self.tail = joined[-1].as_py()[: RECORD_BYTES + 1] if self.inside else None
        records = joined[:-1].filter(
            pc.invert(pc.is_in(joined[:-1], pa.array([b"", b"\r"], lines.type)))
        )
        if self.head is None and len(records):
            self.head, records = records[0].as_py()[: RECORD_BYTES + 1], records[1:]
        return records


def _iter_splits(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple[str, int], Iterator[LineChunk]]]:
    """Group a task's input by split, yielding each split's (file, start offset) and its line chunks."""

    def iter_chunks() -> Iterator[tuple[tuple[str, int], LineChunk]]:
        for batch in filter(len, batches):
            files, starts, lines = batch.columns
            transitions = [
                np.asarray(pc.match_substring_regex(lines, pattern))
                for pattern in _ENDS_IN_QUOTES_PATTERNS
            ]
            is_new_split = np.asarray(pc.not_equal(files[1:], files[:-1])) | (
                np.diff(starts) != 0
            )
            for first, end in pairwise(
                [0, *np.flatnonzero(is_new_split) + 1, len(batch)]
            ):
                split_key = files[first].as_py(), starts[first].as_py()
                yield split_key, (
                    lines[first:end],
                    transitions[0][first:end],
                    transitions[1][first:end],
                )

    return (
        (split_key, map(itemgetter(1), group))
        for split_key, group in groupby(iter_chunks(), itemgetter(0))
    )


def _find_split_boundaries(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for split_key, chunks in _iter_splits(batches):
        parsers = {in_quotes: _SplitParser(in_quotes) for in_quotes in (False, True)}
        for chunk in chunks:
            for parser in parsers.values():
                parser.further_records(chunk)
        rows = [
            (*split_key, in_quotes, parser.inside, parser.head, parser.tail)
            for in_quotes, parser in parsers.items()
        ]
        yield pa.record_batch(
            list(map(list, zip(*rows))), schema=_SPLIT_BOUNDARY_SCHEMA
        )


def _find_splits_starting_in_quotes(boundaries_df: DataFrame) -> dict[str, set[int]]:
    """Return, for each file, the start offsets of the splits that begin inside a quoted field."""
    end_states = [
        F.expr(f"bool_or(ends_inside AND starts_inside = {in_quotes})")
        for in_quotes in ("false", "true")
    ]
    starts_by_file = {}
    for file, splits in groupby(
        sorted(boundaries_df.groupBy("file", "start").agg(*end_states).collect()),
        itemgetter(0),
    ):
        _, starts, *transitions = map(np.array, zip(*splits))
        starts_by_file[file] = set(
            starts[1:][compute_quote_states(False, *transitions)[:-1]].tolist()
        )
    return starts_by_file


def assemble_records(lines_df: DataFrame) -> DataFrame:
    """Assemble (`file`, split `start`, `line`) rows into (`file`, `record`) rows, dropping the headers.

    The input must come directly from a scan with deterministic splits.
    """
    raw_df = lines_df.selectExpr("file", "start", "binary(line) AS line")
    boundaries_df = materialize(
        raw_df.mapInArrow(
            _find_split_boundaries, from_arrow_schema(_SPLIT_BOUNDARY_SCHEMA)
        )
    )
    quoted_starts = _find_splits_starting_in_quotes(boundaries_df)

    def read_interior_records(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for (file, start), chunks in _iter_splits(batches):
            for records in map(
                _SplitParser(start in quoted_starts[file]).further_records, chunks
            ):
                yield pa.record_batch(
                    {"file": pa.repeat(file, len(records)), "record": records}
                )

    def filter_by_resolved_state(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            candidates = zip(
                *batch.select(["file", "start", "starts_inside"]).to_pydict().values()
            )
            yield batch.filter(
                [
                    (start in quoted_starts[file]) == in_quotes
                    for file, start, in_quotes in candidates
                ]
            )

    completed_count_expr = (
        "count_if(NOT is_tail) OVER (PARTITION BY file ORDER BY start, is_tail)"
    )
    boundary_records_df = (
        boundaries_df.mapInArrow(filter_by_resolved_state, boundaries_df.schema)
        .selectExpr(
            "file",
            "start",
            "stack(2, false, string(head), true, string(tail)) AS (is_tail, fragment)",
        )
        .where("fragment IS NOT NULL")
        .selectExpr("*", f"{completed_count_expr} - int(NOT is_tail) AS record_no")
        .where("record_no > 0")
        .groupBy("file", "record_no")
        .agg(
            F.expr(
                r"listagg(fragment, '\n') WITHIN GROUP (ORDER BY start, is_tail) AS record"
            )
        )
    )
    interior_df = raw_df.mapInArrow(
        read_interior_records, "file string, record binary"
    ).selectExpr("file", "string(record) AS record")
    error_expr = f"raise_error('a record of over {RECORD_BYTES} bytes, or an unclosed quote, in ' || file)"
    strip_cr_expr = (
        r"if(endswith(record, '\r'), left(record, length(record) - 1), record)"
    )
    validated_expr = f"if(octet_length(record) > {RECORD_BYTES}, {error_expr}, {strip_cr_expr}) AS record"
    return interior_df.union(boundary_records_df.drop("record_no")).selectExpr(
        "file", validated_expr
    )
