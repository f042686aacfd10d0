"""Parallel reader for large compressed CSV files, including those with line breaks in quoted values.

Compressed files do not support seeking to an uncompressed offset, so a task cannot read past its range to finish its
last record as in ``csv_ranges``. Instead, each file is decompressed once into checkpointed chunks of complete lines.
The same prefix scan then computes each chunk's start offset and quote state. Records contained in one chunk are
extracted in place; only fragments of records that cross a chunk boundary are shuffled and concatenated.

bzip2 is splittable, so its blocks are decompressed in parallel. A gzip stream must be read from the start, so a
single task decompresses it and the chunks are repartitioned for parsing.
"""

from __future__ import annotations

import codecs
import math
from collections.abc import Iterator, Mapping, Sequence
from functools import partial, reduce
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scanprep import storage
from scanprep.operators.joins import fits_broadcast, join_skewed, join_reports
from scanprep.session import checkpoint, materialize, max_partition_bytes
from scanprep.sources import csv_ranges
from scanprep.tasks import flat_map_rows

_CHUNK_KEY = ["location", "split", "number"]
_CHUNK_SCHEMA = "split bigint, number bigint, lines binary"
_TRANSITION_SCHEMA = "lines binary, resets boolean, flips int, closes boolean"


def read_compressed_records(
    files: DataFrame,
    sizes: Mapping[str, int],
    range_bytes: int,
    headers: Sequence[str],
    separator: str = ",",
) -> DataFrame:
    """Read compressed files like ``csv_ranges.read_records``. ``byte`` is the offset in the decompressed text.

    ``files`` holds the ``location``, ``part`` and ``source`` of each file in ``sizes``. Each task handles roughly
    ``range_bytes`` of compressed input.
    """
    spark = files.sparkSession
    chunk_bytes = min(range_bytes, csv_ranges.CHUNK_BYTES)
    chunk_dfs = []
    bzip2_locations = [location for location in sizes if location.endswith(".bz2")]
    if bzip2_locations:
        chunk_dfs.append(_decompress_splittable(spark, bzip2_locations, chunk_bytes))
    if n_streams := len(sizes) - len(bzip2_locations):
        streams = files.where(~F.col("location").endswith(".bz2")).repartitionByRange(
            n_streams, "part"
        )
        chunk_dfs.append(_decompress_streams(streams, chunk_bytes))
    chunks = reduce(DataFrame.union, chunk_dfs)
    n_tasks = math.ceil(sum(sizes.values()) / range_bytes)
    if n_streams or range_bytes < max_partition_bytes(spark):
        chunks = _repartition_round_robin(chunks, n_tasks).drop("task")
    chunks = checkpoint(
        flat_map_rows(
            chunks,
            partial(_with_state_transition, separator),
            ["lines"],
            _TRANSITION_SCHEMA,
        )
    )
    positions = materialize(
        join_skewed(
            _resolve_chunk_positions(chunks),
            files.select("location", "part", "source"),
            "location",
        )
    )
    # Spark estimates the size of the chunks from the file listing, so by default it would broadcast them.
    if fits_broadcast(positions):
        positioned_chunks = chunks.select(*_CHUNK_KEY, "lines").join(
            F.broadcast(positions), _CHUNK_KEY
        )
    else:
        combined = chunks.select(*_CHUNK_KEY, "lines").unionByName(
            positions, allowMissingColumns=True
        )
        positioned_chunks = join_reports(
            [_repartition_round_robin(combined, n_tasks)], ["task", *_CHUNK_KEY]
        )

    def extract_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (row for batch in batches for row in batch.to_pylist()):
            record_ends = csv_ranges.find_record_ends(
                chunk["lines"], chunk["in_quotes"], separator
            )[0]
            records = csv_ranges.slice_records(
                chunk["lines"], chunk["start"] + np.append(0, record_ends)
            )
            if chunk["start"] == 0:
                csv_ranges.validate_header(
                    chunk["lines"].partition(b"\n")[0],
                    headers,
                    separator,
                    chunk["location"],
                )
            records = records[int(chunk["start"] == 0 or chunk["in_quotes"]) :]
            file_columns = [
                pa.repeat(chunk[name], len(records)) for name in ("part", "source")
            ]
            yield pa.record_batch(
                records.columns + file_columns,
                names=["record", "byte", "part", "source"],
            )

    chunk_records = positioned_chunks.mapInArrow(
        extract_records, "record binary, byte bigint, part bigint, source string"
    )
    return chunk_records.withColumn(
        "record", F.col("record").cast("string")
    ).unionByName(_merge_boundary_records(positioned_chunks, separator))


def _decompress_streams(files: DataFrame, chunk_bytes: int) -> DataFrame:
    """Decompress each ``location`` into chunks of complete ``lines``, ordered by ``split`` and ``number``.

    Each file is limited to a single task, so that task does nothing but decompress.
    """

    def read_chunks(location: str) -> Iterator[tuple[int, int, bytes]]:
        with csv_ranges.open_text(location) as stream:
            for chunk_index, lines in enumerate(
                iter(lambda: stream.read(chunk_bytes) + stream.readline(), b"")
            ):
                yield 0, chunk_index, lines if lines.endswith(b"\n") else lines + b"\n"

    return flat_map_rows(
        files.select("location"), read_chunks, ["location"], _CHUNK_SCHEMA
    )


def _decompress_splittable(
    spark: SparkSession, locations: Sequence[str], chunk_bytes: int
) -> DataFrame:
    """Decompress splittable files with Spark's text source, returning chunks like ``_decompress_streams``."""
    locations_by_path = {storage.get_path(location): location for location in locations}

    def build_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            chunk
            for batch in batches
            for chunk in _iter_line_chunks(batch, chunk_bytes)
        )
        last_location = None
        for chunk_index, (path, split, lines) in enumerate(chunks):
            location = locations_by_path[storage.get_path(unquote(path))]
            if split == 0 and location != last_location:
                lines = _read_byte_order_mark(location) + lines
                last_location = location
            yield pa.record_batch(
                {
                    "location": [location],
                    "split": [split],
                    "number": [chunk_index],
                    "lines": [lines],
                }
            )

    text = spark.read.text(
        list(map(storage.without_wildcards, locations)), lineSep="\n"
    )
    line = F.concat(F.col("value").cast("binary"), F.lit(b"\n")).alias("line")
    lines_with_metadata = text.select(
        "_metadata.file_path", "_metadata.file_block_start", line
    )
    return lines_with_metadata.mapInArrow(
        build_chunks, f"location string, {_CHUNK_SCHEMA}"
    )


def _iter_line_chunks(
    batch: pa.RecordBatch, chunk_bytes: int
) -> Iterator[tuple[str, int, bytes]]:
    """Group a batch's lines into ``(path, split, lines)`` chunks of about ``chunk_bytes`` that never span splits."""
    paths = batch[0]
    splits = batch[1]
    lines = batch[2].cast(pa.binary())
    keys = [
        paths.dictionary_encode().indices,
        splits,
        pc.binary_length(lines).to_numpy().cumsum() // chunk_bytes,
    ]
    starts = np.flatnonzero(np.diff(np.stack(keys), prepend=-1).any(axis=0))
    chunks = pc.binary_join(
        pa.ListArray.from_arrays(np.append(starts, len(lines)).astype(np.int32), lines),
        b"",
    )
    return zip(
        paths.take(starts).to_pylist(),
        splits.take(starts).to_pylist(),
        chunks.to_pylist(),
    )


def _read_byte_order_mark(location: str) -> bytes:
    """Return the file's UTF-8 BOM, if any. Spark strips it, but record offsets must account for it."""
    with csv_ranges.open_text(location) as stream:
        return (
            codecs.BOM_UTF8
            if stream.read(len(codecs.BOM_UTF8)) == codecs.BOM_UTF8
            else b""
        )


def _repartition_round_robin(chunks: DataFrame, n_tasks: int) -> DataFrame:
    """Repartition chunks round-robin, since there may be too few for hash partitioning to distribute evenly."""
    partition_id = F.pmod(
        F.hash("location", "split") + F.col("number"), F.lit(n_tasks)
    ).cast("int")
    return chunks.withColumn("task", partition_id).repartitionById(n_tasks, "task")


def _with_state_transition(
    separator: str, lines: bytes
) -> Iterator[tuple[bytes, bool, int, bool]]:
    """Yield the chunk, its quote state transition, and whether a record continued from earlier would end in it."""
    resets, flips = csv_ranges.get_quote_transition(lines, False, separator)
    yield lines, resets, int(flips), len(
        csv_ranges.find_record_ends(lines, True, separator)[0]
    ) > 0


def _resolve_chunk_positions(chunks: DataFrame) -> DataFrame:
    """Compute each chunk's ``start`` offset and its initial and final quote states.

    For a chunk that starts mid-record, ``seam`` is the offset of the first chunk boundary that the record crosses.
    """
    window = Window.partitionBy("location").orderBy("split", "number")
    chunk_stats = chunks.withColumn("n_bytes", F.octet_length("lines")).drop("lines")
    stop = F.sum("n_bytes").over(window)
    states = csv_ranges.with_initial_quote_state(
        chunk_stats.withColumns({"start": stop - F.col("n_bytes"), "stop": stop})
    )
    opens_record = F.col("ends_in_quotes") & (F.col("closes") | ~F.col("in_quotes"))
    boundary = F.max(F.when(opens_record, F.col("stop"))).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    states = states.withColumn("seam", F.when(F.col("in_quotes"), boundary))
    message = "The record around byte %d of %s seems to open a quote that never closes."
    error = F.raise_error(F.format_string(message, "seam", "location"))
    validated = F.when(
        F.col("start") - F.col("seam") > csv_ranges.MAX_RECORD_BYTES, error
    ).otherwise(F.col("seam"))
    return states.select(
        *_CHUNK_KEY, "start", "in_quotes", "ends_in_quotes", validated.alias("seam")
    )


def _merge_boundary_records(chunks: DataFrame, separator: str) -> DataFrame:
    """Reassemble records that span multiple chunks from their fragments."""
    boundary_chunks = chunks.where(F.col("in_quotes") | F.col("ends_in_quotes"))
    input_cols = ["lines", "start", "in_quotes", "seam"]
    schema = "seam bigint, byte bigint, piece binary"
    fragments = flat_map_rows(
        boundary_chunks,
        partial(_iter_boundary_fragments, separator),
        input_cols,
        schema,
        drop=["lines"],
    )
    sorted_fragments = F.sort_array(
        F.collect_list(F.struct("byte", F.col("piece").cast("string").alias("text")))
    )
    aggregations = F.array_join(sorted_fragments["text"], "").alias("record"), F.min(
        "byte"
    ).alias("byte")
    return (
        fragments.groupBy("part", "source", "seam")
        .agg(*aggregations)
        .where(F.col("byte") > 0)
        .drop("seam")
    )


def _iter_boundary_fragments(
    separator: str, lines: bytes, start: int, in_quotes: bool, seam: int | None
) -> Iterator[tuple[int, int, bytes]]:
    """Yield this chunk's fragments of records that cross a chunk boundary.

    Each tuple holds the first boundary that the record crosses, the fragment's byte offset and its content.
    """
    record_ends, ends_in_quotes = csv_ranges.find_record_ends(
        lines, in_quotes, separator
    )
    record_starts = record_ends.tolist() if in_quotes else [0, *record_ends.tolist()]
    if in_quotes:
        yield seam, start, lines[: record_starts[0]] if record_starts else lines
    if ends_in_quotes and record_starts:
        yield start + len(lines), start + record_starts[-1], lines[record_starts[-1] :]
