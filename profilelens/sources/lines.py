"""Assemble CSV lines into records, with each file split across any number of tasks.

A record is one line, unless that line ends inside a quoted field. It then extends to the line that
closes the field. If invalid quoting or the end of the file comes first, the first line becomes an
invalid record on its own and parsing resumes at the next line, so an unmatched quote never
consumes subsequent records.

Each task resolves all of its lines except those at chunk boundaries, which depend on adjacent
chunks. These unresolved segments ("stretches") carry a quote state summary in the `loose` column.
The summaries determine which segments a record spans, and only those are grouped together.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.streaming import DataStreamReader

from profilelens.functions.csv_fields import FIELD_PATTERN, QUOTED_TEXT_PATTERN
from profilelens.workspace import store

# Transitions for a line that starts inside quotes: still open, record closed, or invalid quoting.
_STAYS, _CLOSES, _BREAKS = 0, 1, 2

# A worker holds several copies of a chunk at once and retains that memory after its task ends.
_CHUNK_BYTES = 2 << 20
_STRETCH_LINES = 4_096

_PLACE = [("file_name", pa.string()), ("block", pa.int64()), ("line_no", pa.int64())]
_RECORDS = pa.schema([*_PLACE, ("text", pa.binary())])
_SUMMARY = [("effect", pa.int32()), ("opens", pa.bool_()), ("leaves_open", pa.bool_())]
_PIECES = pa.schema([*_RECORDS, ("loose", pa.struct(_SUMMARY))])
_GROUPS = pa.schema([*_PLACE, ("group", pa.int64())])


def read_lines(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Read each `line` with its `file_name` and the start offset of its file split (`block`)."""
    return reader.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"),
        F.col("value").cast("binary").alias("line"),
    )


def assemble_records(lines: DataFrame) -> DataFrame:
    """Assemble a batch from `read_lines` into one row per `raw_record`.

    Each row has its first line's position: `file_name`, `block` and `line_no` (0-based per block).
    """
    partial_results = store(lines.mapInArrow(_pieces, from_arrow_schema(_PIECES)))
    records = partial_results.where(F.isnull("loose.effect")).drop("loose")
    unresolved = partial_results.where(F.isnotnull("loose.effect"))
    position_cols = _RECORDS.names[:-1]
    if not unresolved.isEmpty():
        summaries = unresolved.drop("text").groupBy("file_name")
        groups = summaries.applyInArrow(
            _assign_record_groups, from_arrow_schema(_GROUPS)
        )
        grouped_segments = unresolved.join(groups, position_cols).groupBy(
            "file_name", "group"
        )
        resolved = store(
            grouped_segments.applyInArrow(_settled, from_arrow_schema(_RECORDS))
        )
        records = records.unionByName(resolved)
    text = F.make_valid_utf8(F.col("text").cast("string"))
    without_trailing_cr = F.when(text.endswith("\r"), F.left(text, F.length(text) - 1))
    return records.select(
        *position_cols, without_trailing_cr.otherwise(text).alias("raw_record")
    )


class _Lines(NamedTuple):
    """Consecutive lines, with whether each `opens` a quoted field and its transition (`effects`)."""

    rows: pa.Table
    opens: np.ndarray
    effects: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table) -> "_Lines":
        def matches(pattern: str) -> np.ndarray:
            # Arrow's regex engine never backtracks, so it has no possessive quantifiers.
            anchored_pattern = rf"\A{pattern}\z".replace("*+", "*")
            return pc.match_substring_regex(rows["text"], anchored_pattern).to_numpy()

        opening_pattern = rf'(?:{FIELD_PATTERN},)*"{QUOTED_TEXT_PATTERN}'
        stays_open = matches(rf'{QUOTED_TEXT_PATTERN}(?:",{opening_pattern})?')
        closes = matches(rf'{QUOTED_TEXT_PATTERN}"(?:,{FIELD_PATTERN})*\r?')
        return cls(
            rows,
            matches(opening_pattern),
            np.select([stays_open, closes], [_STAYS, _CLOSES], _BREAKS),
        )

    def between(self, start: int, end: int) -> "_Lines":
        return _Lines(*(values[start:end] for values in self))

    def follow(self, is_open: bool = False) -> tuple[np.ndarray, int | None]:
        """Return a mask of record starts and the start index of any record left open at the end."""
        is_record_start = np.ones(len(self.rows), bool)
        opened_at = -1 if is_open else None
        for index, (opens, effect) in enumerate(
            zip(self.opens.tolist(), self.effects.tolist())
        ):
            if opened_at is None or effect == _BREAKS:
                opened_at = index if opens else None
            elif effect == _CLOSES:
                is_record_start[opened_at + 1 : index + 1], opened_at = False, None
        return is_record_start, opened_at

    def records(self) -> pa.Table:
        """Assemble these lines into records, treating them as a complete file."""
        starts = np.flatnonzero(self.follow()[0])
        offsets = np.append(starts, len(self.rows)).astype(np.int32)
        record_lines = pa.ListArray.from_arrays(
            offsets, self.rows["text"].combine_chunks()
        )
        positions = self.rows.drop_columns("text").take(starts)
        return positions.append_column("text", pc.binary_join(record_lines, b"\n"))

    def stretches(self) -> Iterator[dict]:
        """Yield the lines as unresolved segments, each summarised for both initial quote states.

        After each fixed-size split, the first line that can end an open field also ends its
        segment. A record that spans the split therefore ends on a segment boundary and never
        pulls the next segment into its group.
        """
        n_lines = len(self.rows)
        fixed_starts = np.arange(0, n_lines, _STRETCH_LINES)
        ends = np.append(np.flatnonzero(self.effects != _STAYS) + 1, n_lines)
        boundaries = sorted(
            {
                *fixed_starts.tolist(),
                *ends[ends.searchsorted(fixed_starts + 1)].tolist(),
                n_lines,
            }
        )
        for start, end in zip(boundaries, boundaries[1:]):
            segment = self.between(start, end)
            summary = {
                "effect": next(filter(None, segment.effects.tolist()), _STAYS),
                "opens": segment.follow()[1] is not None,
                "leaves_open": segment.follow(is_open=True)[1] is not None,
            }
            text = b"\n".join(segment.rows["text"].to_pylist())
            yield {**segment.rows[:1].to_pylist()[0], "text": text, "loose": summary}


def _chunk_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Number the lines and yield them in chunks of bounded size, each from a single block."""
    buffer, current_block, n_lines = [], None, 0
    for batch in filter(len, batches):
        file_names = batch["file_name"]
        blocks = batch["block"]
        block_changes = pc.or_(
            pc.not_equal(file_names[1:], file_names[:-1]),
            pc.not_equal(blocks[1:], blocks[:-1]),
        )
        # Spark sizes batches by row count, so a batch of long lines can span many chunks.
        size_splits = np.diff(
            np.cumsum(pc.binary_length(batch["line"]), dtype=np.int64) // _CHUNK_BYTES
        )
        boundaries = [
            0,
            *(np.flatnonzero(np.logical_or(block_changes, size_splits)) + 1).tolist(),
            len(batch),
        ]
        for start, end in zip(boundaries, boundaries[1:]):
            slice_block = file_names[start].as_py(), blocks[start].as_py()
            if buffer and (
                slice_block != current_block
                or sum(part.nbytes for part in buffer) > _CHUNK_BYTES
            ):
                yield pa.Table.from_batches(buffer)
                buffer = []
            first_line_no = n_lines if slice_block == current_block else 0
            current_block = slice_block
            n_lines = first_line_no + end - start
            *position_cols, text = batch[start:end].columns
            buffer.append(
                pa.record_batch(
                    [*position_cols, np.arange(first_line_no, n_lines), text], _RECORDS
                )
            )
    if buffer:
        yield pa.Table.from_batches(buffer)


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the records that a task can resolve locally and the unresolved boundary segments."""
    for chunk in _chunk_lines(batches):
        lines, n_lines = _Lines.of(chunk), len(chunk)
        # No quoted field is open after these lines, regardless of the preceding quote state.
        sync_points = np.flatnonzero(~lines.opens & (lines.effects != _STAYS))
        starts_file = chunk["block"][0].as_py() == chunk["line_no"][0].as_py() == 0
        start = 0 if starts_file else int(sync_points.min(initial=n_lines - 1)) + 1
        opened_at = lines.between(start, n_lines).follow()[1]
        end = n_lines if opened_at is None else start + opened_at

        resolved = lines.between(start, end).records()
        null_summaries = pa.nulls(len(resolved), _PIECES.field("loose").type)
        yield from resolved.append_column("loose", null_summaries).to_batches()
        unresolved = [
            *lines.between(0, start).stretches(),
            *lines.between(end, n_lines).stretches(),
        ]
        yield pa.RecordBatch.from_pylist(unresolved, _PIECES)


def _sort_by_position(segments: pa.Table) -> pa.Table:
    return segments.sort_by([("block", "ascending"), ("line_no", "ascending")])


def _assign_record_groups(stretches: pa.Table) -> pa.Table:
    """Number a file's segments so that those spanned by the same record share a `group`."""
    stretches = _sort_by_position(stretches)
    is_group_start = np.ones(len(stretches), bool)
    is_open = False
    pending_indices = []
    for index, summary in enumerate(stretches["loose"].to_pylist()):
        if is_open:
            pending_indices.append(index)
        if summary["effect"] != _STAYS:
            is_group_start[pending_indices], pending_indices = (
                summary["effect"] == _BREAKS,
                [],
            )
        is_open = summary["leaves_open" if is_open else "opens"]
    return stretches.select(_GROUPS.names[:-1]).append_column(
        "group", [np.cumsum(is_group_start)]
    )


def _settled(stretches: pa.Table) -> pa.Table:
    stretches = _sort_by_position(stretches)
    segment_lines = pc.split_pattern(stretches["text"].combine_chunks(), b"\n")
    segment_indices = pc.list_parent_indices(segment_lines).to_numpy()
    line_offsets = (
        stretches["line_no"].to_numpy() - segment_lines.offsets.to_numpy()[:-1]
    )
    line_numbers = line_offsets[segment_indices] + np.arange(len(segment_indices))
    position_cols = (
        stretches.select(["file_name", "block"]).take(segment_indices).columns
    )
    return _Lines.of(
        pa.table(
            [*position_cols, line_numbers, segment_lines.flatten()], _RECORDS.names
        )
    ).records()
