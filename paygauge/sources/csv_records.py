"""Split CSV files of any size into records in parallel.

Quoted fields may contain line breaks, so whether a line starts a record depends on the preceding quotes. Only
odd-length runs of quotes affect the quote state. Where a field could start, such a run *flips* the state between
outside and inside quotes. Anywhere else it *resets* the state to outside: it either closes a field or is a literal,
like the inch sign in ``5" disk``. A position is thus inside quotes if the number of flips since the last reset is odd.

Spark's text source splits a file into line-aligned byte ranges. A first pass summarizes each range's final quote state
and the number of records ending in it, for both possible initial states. A prefix scan over these summaries resolves
each range's actual initial state, after which the ranges are split into numbered records independently. Only the few
records that span a range boundary are shuffled.
"""

from __future__ import annotations

import codecs
import logging
import tempfile
from collections.abc import Callable, Collection, Iterator
from dataclasses import asdict, dataclass, field
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from paygauge.cluster import (
    checkpoint,
    collect_bounded,
    freeze_plan,
    configure_executors,
)

# The initial state of every range is broadcast to all tasks. At this limit that is 70 MB, covering 500 TB of CSV.
MAX_RANGES = 4_000_000
# The first pass buffers each range's head and tail up to this size. A second pass runs if a longer one is needed.
KEPT_END_BYTES = 256 << 10

_QUOTE, _COMMA, _RETURN, _LINE_FEED = b'",\r\n'
_BLANK_LINES = pa.array([b"\n", b"\r\n"], pa.large_binary())
_RANGE_SCAN_TYPE = pa.struct(
    {
        "ends_inside": pa.bool_(),
        "records": pa.int64(),
        "sound": pa.bool_(),
        "tail": pa.binary(),
    }
)
_RANGE_SUMMARY_SCHEMA = pa.schema(
    [
        *(
            (name, pa.int64())
            for name in ("range", "file", "file_size", "start", "size")
        ),
        *((name, pa.binary()) for name in ("first_line", "head")),
        *((name, _RANGE_SCAN_TYPE) for name in ("if_outside", "if_inside")),
    ]
)
_RECORD_SCHEMA = pa.schema({"number": pa.int64(), "record": pa.binary()})

log = logging.getLogger(__name__)


class IrregularCsvError(ValueError):
    """Raised when record boundaries are ambiguous or no single header describes all the files' columns."""


def read_records(
    spark: SparkSession, path: str, allow_damage: bool = False
) -> DataFrame:
    """Read a file or directory as raw ``record`` strings, with a per-file ``record_no`` from 0 after the header.

    A record ends at an LF or CRLF outside quotes. Blank lines outside quotes are skipped. In an unquoted field, quotes
    and bare carriage returns are literals. Raises ``IrregularCsvError`` for CR-only line endings and for malformed
    quoting. With ``allow_damage``, malformed quoting only logs a warning: text after a closing quote continues as an
    unquoted field, and an unterminated field runs to the end of the file.
    """
    configure_executors(spark)
    lines = _read_lines(spark, path)
    summaries = _summarize_ranges(lines)
    ranges = _resolve_range_starts(summaries)
    flag_columns = ["inside", "ends_inside", "sound", "lacks_feeds", "is_clipped"]
    states_df = ranges.select("range", "start", "first_record", "header", *flag_columns)
    states = collect_bounded(
        states_df,
        MAX_RANGES,
        f"byte ranges in {path}; raise spark.sql.files.maxPartitionBytes",
    )
    if pc.any(states["lacks_feeds"]).as_py():
        raise IrregularCsvError(f"{path} has no line feed after its header")
    if malformed_offsets := states.filter(pc.invert(states["sound"]))[
        "start"
    ].to_pylist():
        message = f"{path} has a quote that is closed badly or never, after byte {min(malformed_offsets)}"
        if not allow_damage:
            raise IrregularCsvError(message)
        log.warning(message)
    if len(states["header"].drop_null().unique()) > 1:
        raise IrregularCsvError(f"the files in {path} differ in their headers")
    if truncated_ranges := set(
        states.filter(states["is_clipped"])["range"].to_pylist()
    ):
        summaries = _summarize_ranges(lines, keep_whole=truncated_ranges)

    states_bc = spark.sparkContext.broadcast(
        states.select(["range", "inside", "first_record"]).combine_chunks()
    )
    records = _map_in_arrow_with_spill(
        lines,
        lambda batches: _extract_interior_records(batches, states_bc.value),
        _RECORD_SCHEMA,
    )
    if pc.any(states["ends_inside"]).as_py():
        records = records.union(_stitch_boundary_records(ranges, summaries))
    record_expr = "string(substring(record, 1, length(record) - IF(endswith(record, X'0D0A'), 2, 1))) AS record"
    return records.where("number > 0").selectExpr(
        "number - 1 AS record_no", record_expr
    )


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines with their trailing line feeds and byte range metadata.

    Spark sizes ranges by the cores available at the time, so the plan is frozen to keep them stable across passes.
    """
    text_df = spark.read.text(path, lineSep="\n")
    if len(text_df.columns) > 1:
        raise IrregularCsvError(f"{path} has columns in the names of its subfolders")
    lines = text_df.selectExpr(
        "xxhash64(_metadata.file_path, _metadata.file_block_start) AS range",
        "xxhash64(_metadata.file_path) AS file",
        "_metadata.file_size",
        "_metadata.file_block_start AS start",
        "concat(binary(value), X'0A') AS line",
    )
    return freeze_plan(lines)


def _map_in_arrow_with_spill(
    lines: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: pa.Schema,
) -> DataFrame:
    """Run ``mapInArrow``, spilling results to the worker's disk until the task has consumed all its input.

    Spark sends input faster than it reads results. A worker that emits results while reading therefore fills the socket
    buffers in both directions, and a dropped packet at that point can deadlock both sides.
    """

    def run_with_spill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with tempfile.TemporaryFile() as spill_file:
            with pa.ipc.new_stream(spill_file, schema) as writer:
                for batch in func(batches):
                    writer.write_batch(batch)
            spill_file.seek(0)
            yield from pa.ipc.open_stream(spill_file)

    return lines.mapInArrow(run_with_spill, from_arrow_schema(schema))


def _summarize_ranges(lines: DataFrame, keep_whole: Collection[int] = ()) -> DataFrame:
    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for key, range_batches in _group_by_range(batches):
            summary = _RangeSummary(
                np.inf if key["range"] in keep_whole else KEPT_END_BYTES
            )
            for batch in range_batches:
                summary.add(_LineBuffer(batch["line"]))
            yield pa.RecordBatch.from_pylist(
                [key | summary.as_row()], _RANGE_SUMMARY_SCHEMA
            )

    return checkpoint(
        _map_in_arrow_with_spill(
            lines, summarize_partition, _RANGE_SUMMARY_SCHEMA
        ).repartition("range")
    )


def _resolve_range_starts(summaries: DataFrame) -> DataFrame:
    """Resolve whether each range starts ``inside`` quotes, and the number of the first record that ends in it.

    This is a prefix scan over the summaries. A range whose final quote state is independent of its initial state acts
    as a reset, followed by a flip if it ends inside quotes.
    """
    file_window = Window.partitionBy("file").orderBy("start")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    header_hash_expr = r"""IF(start = 0, xxhash64(translate(string(first_line), '"\r', '')), NULL) AS header"""
    bare_cr_expr = (
        r"start = 0 AND (string(first_line) RLIKE '\r[^\n]') IS TRUE AS lacks_feeds"
    )
    scan_template = "struct({0}.ends_inside, {0}.records, {0}.sound, {0}.tail IS NULL AS lacks_tail)"
    # Line sizes sum to the file size, minus any BOM, plus one byte if the file has no trailing line feed.
    has_trailing_newline = (F.col("file_size") - F.sum("size").over(file_window)).isin(
        0, len(codecs.BOM_UTF8)
    )
    return (
        summaries.selectExpr(
            "*", header_hash_expr, bare_cr_expr, "head IS NULL AS lacks_head"
        )
        .withColumns(
            {
                name: F.expr(scan_template.format(name))
                for name in ("if_outside", "if_inside")
            }
        )
        .drop("first_line", "head")
        .withColumn(
            "flips", F.count_if("if_outside.ends_inside").over(preceding_window)
        )
        .withColumn(
            "forgotten",
            F.expr("IF(if_outside.ends_inside = if_inside.ends_inside, flips, 0)"),
        )
        .withColumn(
            "inside",
            (F.col("flips") - F.zeroifnull(F.max("forgotten").over(preceding_window)))
            % 2
            == 1,
        )
        .withColumn("is_last", F.lead("start").over(file_window).isNull())
        .withColumn("reading", F.expr("IF(inside, if_inside, if_outside)"))
        .select("*", "reading.*")
        .withColumn(
            "first_record", F.zeroifnull(F.sum("records").over(preceding_window))
        )
        .withColumn(
            "lacks_ending", F.expr("is_last AND ends_inside") & has_trailing_newline
        )
        .withColumn("has_tail", F.expr("ends_inside AND (records > 0 OR NOT inside)"))
        .withColumn("file_records", F.sum("records").over(Window.partitionBy("file")))
        .withColumn(
            "sound",
            F.expr(
                "sound AND NOT (has_tail AND first_record + records = file_records)"
            ),
        )
        .withColumn(
            "is_clipped", F.expr("inside AND lacks_head OR has_tail AND lacks_tail")
        )
    )


def _stitch_boundary_records(ranges: DataFrame, summaries: DataFrame) -> DataFrame:
    """Reassemble records that span range boundaries from their head and tail fragments.

    A trailing line feed in an unterminated field is data, so a second one is appended as the record terminator.
    """
    boundaries = summaries.selectExpr(
        "range", "head", "array(if_outside.tail, if_inside.tail) AS tails"
    )
    head = "first_record, start, IF(inside, head, NULL)"
    tail = "first_record + records, start, IF(has_tail, tails[int(inside)], NULL)"
    eol = "first_record + records, file_size, IF(lacks_ending, X'0A', NULL)"
    parts = ranges.join(boundaries, "range").selectExpr(
        "file", f"stack(3, {head}, {tail}, {eol}) (number, start, part)"
    )
    sorted_parts = F.expr(
        "sort_array(collect_list(struct(start, string(part) AS part))).part"
    )
    records = (
        parts.where("part IS NOT NULL")
        .groupBy("file", "number")
        .agg(F.array_join(sorted_parts, "").alias("record"))
    )
    return records.selectExpr("number", "binary(record) AS record")


def _extract_interior_records(
    batches: Iterator[pa.RecordBatch], states: pa.Table
) -> Iterator[pa.RecordBatch]:
    """Yield the records contained entirely in one range by re-slicing the line bytes at record boundaries."""
    for key, range_batches in _group_by_range(batches):
        (state,) = states.filter(pc.equal(states["range"], key["range"])).to_pylist()
        in_quotes = state["inside"]
        record_no = state["first_record"]
        pending_chunks = []
        first_complete_no = record_no + in_quotes
        for batch in range_batches:
            lines = _LineBuffer(batch["line"])
            ends_in_quotes = lines.end_inside(in_quotes)
            record_ends = lines.offsets[1:][~ends_in_quotes]
            in_quotes = ends_in_quotes[-1]
            pending_chunks.append(lines.content)
            if not len(record_ends):
                continue
            content = np.concatenate(pending_chunks)
            offsets = np.append(0, record_ends + len(content) - len(lines.content))
            buffers = [None, pa.py_buffer(offsets), pa.py_buffer(content)]
            records = pa.Array.from_buffers(
                pa.large_binary(), len(record_ends), buffers
            )
            records = records.filter(pc.invert(pc.is_in(records, _BLANK_LINES))).cast(
                pa.binary()
            )
            record_numbers = np.arange(record_no, record_no + len(records))
            yield pa.record_batch({"number": record_numbers, "record": records})[
                int(record_no < first_complete_no) :
            ]
            record_no = record_no + len(records)
            pending_chunks = [content[offsets[-1] :]]


def _group_by_range(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[dict, Iterator[pa.RecordBatch]]]:
    """Group batches by byte range, since a task may read several ranges in sequence."""

    def split_by_range(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        boundaries = np.flatnonzero(np.diff(batch["range"].to_numpy())) + 1
        return (
            batch[start:stop] for start, stop in pairwise([0, *boundaries, len(batch)])
        )

    chunks = (chunk for batch in batches for chunk in split_by_range(batch))
    return groupby(chunks, lambda chunk: chunk.drop_columns("line")[:1].to_pylist()[0])


class _LineBuffer:
    """Consecutive lines as one byte array. Methods take the first line's initial state as ``starts_in_quotes``."""

    def __init__(self, lines: pa.Array) -> None:
        self.values = lines.cast(pa.large_binary())
        _, offsets, content = self.values.buffers()
        bounds = np.frombuffer(offsets, np.int64)[self.values.offset :][
            : len(lines) + 1
        ]
        self.content = np.frombuffer(content, np.uint8)[bounds[0] : bounds[-1]]
        self.offsets = bounds - bounds[0]

        quotes = np.flatnonzero(self.content == _QUOTE)
        # Index -1 wraps around to the trailing line feed, so the first byte is treated as following a line feed.
        starts = quotes[self.content[quotes - 1] != _QUOTE]
        self._stops = quotes[self.content[quotes + 1] != _QUOTE] + 1
        self._may_open, odd = (
            np.isin(self.content[starts - 1], [_COMMA, _LINE_FEED]),
            (self._stops - starts) % 2 == 1,
        )
        flips = np.append(0, np.cumsum(odd & self._may_open))
        resets = np.append(False, odd & ~self._may_open)
        self._flipped = (flips - np.maximum.accumulate(flips * resets)) % 2 == 1
        self._never_reset = ~np.logical_or.accumulate(resets)

    def end_inside(self, starts_in_quotes: bool) -> np.ndarray:
        """Return a boolean mask of the lines that end inside quotes."""
        return self._between_runs(starts_in_quotes)[
            np.searchsorted(self._stops, self.offsets[1:])
        ]

    def is_sound(self, starts_in_quotes: bool) -> bool:
        """Return whether every closing quote is followed by a comma or a line ending."""
        states = self._between_runs(starts_in_quotes)
        after_close = self._stops[(states[:-1] | self._may_open) & ~states[1:]]
        at_line_end = (
            self.content[after_close + (self.content[after_close] == _RETURN)]
            == _LINE_FEED
        )
        return bool((at_line_end | (self.content[after_close] == _COMMA)).all())

    def _between_runs(self, starts_in_quotes: bool) -> np.ndarray:
        """Return the quote state (True if inside) before the first run of quotes and after each run."""
        return self._flipped ^ (self._never_reset & starts_in_quotes)


@dataclass
class _RangeScan:
    """Result of scanning a range from one assumed quote state. ``tail`` holds the bytes after its last record."""

    ends_inside: bool
    records: int = 0
    sound: bool = True
    tail: bytearray | None = field(default_factory=bytearray)


@dataclass
class _RangeSummary:
    """Summary of a byte range for both possible initial quote states.

    ``head`` holds the bytes that would complete a record started in an earlier range. Like a tail, it becomes None
    once it exceeds ``max_bytes``.
    """

    max_bytes: float
    size: int = 0
    first_line: bytes | None = None
    head: bytearray | None = field(default_factory=bytearray)
    if_outside: _RangeScan = field(default_factory=lambda: _RangeScan(False))
    if_inside: _RangeScan = field(default_factory=lambda: _RangeScan(True))

    def add(self, lines: _LineBuffer) -> None:
        self.size += len(lines.content)
        non_blank = ~pc.is_in(lines.values, _BLANK_LINES).to_numpy(zero_copy_only=False)
        if self.first_line is None and non_blank.any():
            self.first_line = lines.values[non_blank.argmax()].as_py()
        for scan in (self.if_outside, self.if_inside):
            ends_in_quotes = lines.end_inside(scan.ends_inside)
            record_ends = lines.offsets[1:][~ends_in_quotes]
            if scan is self.if_inside and not scan.records:
                self.head = self._extend(
                    self.head,
                    lines.content[: record_ends[0] if len(record_ends) else None],
                )
            if len(record_ends):
                scan.tail = self._extend(bytearray(), lines.content[record_ends[-1] :])
            else:
                scan.tail = self._extend(scan.tail, lines.content)
            scan.records += int((non_blank & ~ends_in_quotes).sum())
            scan.sound = scan.sound and lines.is_sound(scan.ends_inside)
            scan.ends_inside = bool(ends_in_quotes[-1])

    def as_row(self) -> dict[str, object]:
        return {
            name: value
            for name, value in asdict(self).items()
            if name in _RANGE_SUMMARY_SCHEMA.names
        }

    def _extend(self, kept: bytearray | None, chunk: np.ndarray) -> bytearray | None:
        if kept is None or len(kept) + len(chunk) > self.max_bytes:
            return None
        kept += chunk.data
        return kept
