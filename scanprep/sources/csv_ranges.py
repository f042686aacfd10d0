"""Read large CSV files in parallel byte ranges, with support for line breaks in quoted values.

Whether a line starts a record depends on every preceding quote. However, a byte range can affect the quote
state in only two ways: reset it to "outside quotes", or toggle it. Tasks therefore summarize their ranges
first, a prefix scan over the summaries gives each range's initial state, and each range is then split into records.

Only odd-length runs of quotes matter, since a pair is an escaped quote or an empty value. At the start of a
field, such a run toggles the state. Anywhere else it either closes a value or is a literal quote in an unquoted
value, and both cases reset the state to "outside quotes".
"""

from __future__ import annotations

import bz2
import csv
import gzip
from collections.abc import Iterator, Sequence
from contextlib import contextmanager, nullcontext
from functools import partial
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scanprep import storage
from scanprep.functions.numbers import floor_div
from scanprep.session import materialize
from scanprep.tasks import flat_map_rows

CHUNK_BYTES = 4 * 1024 * 1024
TAIL_BYTES = 64 * 1024
MAX_RECORD_BYTES = 256 * 1024 * 1024
DECOMPRESSORS = {"gz": gzip.open, "bz2": bz2.open}

_QUOTE, _LINE_FEED = b'"\n'
_END_OF_FILE = 1 << 62


def read_records(
    files: DataFrame,
    range_bytes: int,
    expected_columns: Sequence[str],
    separator: str = ",",
) -> DataFrame:
    """Return each data ``record``, including its line ending, with its ``byte`` offset, ``part`` and ``source``.

    ``files`` has each file's ``location``, ``size_bytes``, ``part`` number, ``source`` and ``bytes_before`` (the
    total size of the preceding files). Each task covers ``range_bytes``, so large files are split and small ones
    combined; a compressed file is a single range. Records are never shuffled. The job fails if a header differs
    from ``expected_columns`` or a record exceeds ``MAX_RECORD_BYTES``.
    """
    start = F.col("start")
    is_compressed = F.substring_index("location", ".", -1).isin(*DECOMPRESSORS)
    last_start = F.when(is_compressed, 0).otherwise(F.col("size_bytes") - 1)
    ranges = files.withColumn(
        "start", F.explode(F.sequence(F.lit(0), last_start, F.lit(range_bytes)))
    )
    stop = F.when(start + range_bytes > last_start, _END_OF_FILE).otherwise(
        start + range_bytes
    )
    task_id = floor_div(F.col("bytes_before") + start, F.lit(range_bytes)).cast("int")
    ranges = ranges.withColumns({"stop": stop, "task": task_id})
    n_tasks, has_split_files = ranges.agg(F.max("task") + 1, F.max(start) > 0).first()
    range_states = ranges.withColumn("in_quotes", F.lit(False)).repartitionById(
        n_tasks, "task"
    )
    if has_split_files:
        summarize = partial(_summarize_quote_state, separator=separator)
        summaries = flat_map_rows(
            range_states,
            summarize,
            ["location", "start", "stop"],
            "resets boolean, flips int",
        )
        range_states = materialize(with_initial_quote_state(summaries)).repartitionById(
            n_tasks, "task"
        )

    def read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split in (row for batch in batches for row in batch.to_pylist()):
            chunks = _read_range_records(
                split["location"],
                split["start"],
                split["stop"],
                split["in_quotes"],
                separator,
            )
            for chunk_index, records in enumerate(chunks):
                if split["start"] == chunk_index == 0:
                    validate_header(
                        records["record"][0].as_py(),
                        expected_columns,
                        separator,
                        split["location"],
                    )
                    records = records[1:]
                file_columns = [
                    pa.repeat(split[name], len(records)) for name in ("part", "source")
                ]
                yield pa.record_batch(
                    records.columns + file_columns,
                    names=["record", "byte", "part", "source"],
                )

    records = range_states.mapInArrow(
        read_ranges, "record binary, byte bigint, part bigint, source string"
    )
    return records.withColumn("record", F.col("record").cast("string"))


@contextmanager
def open_text(location: str) -> Iterator[BinaryIO]:
    """Open a text file as a binary stream, decompressing it if its extension is in ``DECOMPRESSORS``."""
    decompress = DECOMPRESSORS.get(location.rpartition(".")[2], nullcontext)
    with storage.open_file(location) as raw_stream, decompress(raw_stream) as stream:
        yield stream


def with_initial_quote_state(summaries: DataFrame) -> DataFrame:
    """Add ``in_quotes``: a range starts inside quotes if the state toggled an odd number of times since the last reset."""
    file_window = Window.partitionBy("location").orderBy("start")
    reset_window = Window.partitionBy("location", "n_resets").orderBy("start")
    end_states = summaries.withColumn(
        "n_resets", F.count_if("resets").over(file_window)
    )
    end_states = end_states.withColumn(
        "ends_in_quotes", F.sum("flips").over(reset_window) % 2 == 1
    )
    return end_states.withColumn(
        "in_quotes", F.lag("ends_in_quotes", default=False).over(file_window)
    )


def get_quote_transition(
    lines: bytes, in_quotes: bool, separator: str
) -> tuple[bool, bool]:
    """Return whether a chunk of complete lines resets the quote state, and whether it ends inside quotes."""
    toggles = _find_odd_quote_runs(lines, separator)[1]
    return not toggles.all(), bool(_compute_quote_states(toggles, in_quotes)[-1])


def find_record_ends(
    lines: bytes, in_quotes: bool, separator: str
) -> tuple[np.ndarray, bool]:
    """Return the exclusive record end offsets in a chunk of complete lines, and whether it ends inside quotes."""
    run_offsets, toggles = _find_odd_quote_runs(lines, separator)
    states = _compute_quote_states(toggles, in_quotes)
    line_feeds = np.flatnonzero(np.frombuffer(lines, np.uint8) == _LINE_FEED)
    return line_feeds[~states[run_offsets.searchsorted(line_feeds)]] + 1, bool(
        states[-1]
    )


def slice_records(text: bytes, bounds: np.ndarray) -> pa.RecordBatch:
    """Split ``text``, which starts at offset ``bounds[0]``, at ``bounds`` into rows of ``record`` and ``byte`` offset."""
    buffers = [
        None,
        pa.py_buffer((bounds - bounds[0]).astype(np.int32)),
        pa.py_buffer(text),
    ]
    records = pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)
    return pa.record_batch({"record": records, "byte": bounds[:-1]})


def validate_header(
    header: bytes, expected_columns: Sequence[str], separator: str, location: str
) -> None:
    actual_columns = next(
        csv.reader([header.decode("utf-8-sig", "replace")], delimiter=separator)
    )
    if [name.lower() for name in actual_columns] != [
        name.lower() for name in expected_columns
    ]:
        raise ValueError(
            f"{location} has the headings {actual_columns}, unlike the other parts of its table."
        )


def _summarize_quote_state(
    location: str, start: int, stop: int, separator: str = ","
) -> Iterator[tuple[bool, int]]:
    """Yield whether the lines starting in a range reset the quote state, and the toggle parity since the last reset.

    The tail is scanned first; if it contains a reset, the rest of the range is skipped.
    """
    if stop == _END_OF_FILE:
        # This is the file's last range, so no other range depends on its end state.
        yield False, 0
        return
    with storage.open_file(location) as stream:
        for scan_start in sorted({max(stop - TAIL_BYTES, start), start}, reverse=True):
            has_reset, in_quotes = False, False
            _seek_line(stream, scan_start)
            while chunk := _read_line_chunk(stream, stop):
                chunk_has_reset, in_quotes = get_quote_transition(
                    chunk, in_quotes, separator
                )
                has_reset |= chunk_has_reset
            if has_reset:
                break
    yield has_reset, int(in_quotes)


def _read_range_records(
    location: str, start: int, stop: int, in_quotes: bool, separator: str = ","
) -> Iterator[pa.RecordBatch]:
    """Yield batches of ``record`` and ``byte`` offset for the records that start in a range.

    The last record is read in full, even if it extends past ``stop``.
    """
    skip_first_record = in_quotes
    pending_chunks = []
    record_start = start
    with open_text(location) as stream:
        _seek_line(stream, start)
        while chunk := _read_line_chunk(stream, stop) or (
            stream.readline() if pending_chunks else b""
        ):
            chunk_start = stream.tell() - len(chunk)
            record_start = record_start if pending_chunks else chunk_start
            if chunk_start - record_start > MAX_RECORD_BYTES:
                raise ValueError(
                    f"The record at byte {record_start} of {location} seems to open a quote that never closes."
                )
            ends, in_quotes = find_record_ends(chunk, in_quotes, separator)
            if len(ends):
                bounds = np.append(record_start, chunk_start + ends)
                yield slice_records(b"".join([*pending_chunks, chunk]), bounds)[
                    int(skip_first_record) :
                ]
                chunk, skip_first_record, pending_chunks, record_start = (
                    chunk[ends[-1] :],
                    False,
                    [],
                    bounds.item(-1),
                )
            if chunk and not skip_first_record:
                pending_chunks.append(chunk)
    if pending_chunks:
        yield pa.record_batch(
            {"record": [b"".join(pending_chunks)], "byte": [record_start]}
        )


def _find_odd_quote_runs(lines: bytes, separator: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the offset of each odd-length run of quotes, and whether it toggles rather than resets the state."""
    data = np.frombuffer(lines, np.uint8)
    quote_offsets = np.flatnonzero(data == _QUOTE)
    run_starts = np.flatnonzero(np.diff(quote_offsets, prepend=-2) > 1)
    run_offsets = quote_offsets[
        run_starts[np.diff(run_starts, append=len(quote_offsets)) % 2 == 1]
    ]
    return run_offsets, (run_offsets == 0) | np.isin(
        data[run_offsets - 1], (ord(separator), _LINE_FEED)
    )


def _compute_quote_states(toggles: np.ndarray, in_quotes: bool) -> np.ndarray:
    """Return whether the text is inside quotes before the first run and after each run."""
    steps = np.append(in_quotes, toggles)
    n_toggles = steps.cumsum()
    return (n_toggles - np.maximum.accumulate(n_toggles * ~steps)) % 2 == 1


def _seek_line(stream: BinaryIO, position: int) -> None:
    """Seek to the first line that starts at or after ``position``."""
    stream.seek(max(position - 1, 0))
    if position:
        stream.readline()


def _read_line_chunk(stream: BinaryIO, stop: int) -> bytes:
    """Read the next chunk of complete lines that start before ``stop``."""
    chunk = stream.read(max(min(CHUNK_BYTES, stop - stream.tell()), 0))
    return chunk if not chunk or chunk.endswith(b"\n") else chunk + stream.readline()
