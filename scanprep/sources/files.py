"""List and read collections of files as DataFrames.

A *files* DataFrame has ``path``, ``filename`` and ``size_bytes``, plus one of two columns for accessing the data:

- ``location``: the file is stored in a folder tree and opened lazily by a task. Filters and
  joins operate on metadata alone, and only the remaining files are read.
- ``content``: the file is *packed* in a Parquet table, which is cheaper for storing many small files.

Every reader in this package accepts both forms.
"""

from __future__ import annotations

import hashlib
import io
from collections import deque
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial, reduce
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from scanprep import storage
from scanprep.formats import CorruptFileError
from scanprep.functions.names import base_name, is_writable_name
from scanprep.functions.numbers import total
from scanprep.schemas import column_names
from scanprep.session import (
    estimated_bytes,
    materialize,
    qualify_path,
    max_partition_bytes,
)
from scanprep.sources.key_ranges import build_balanced_ranges, list_range
from scanprep.sources.tables import read_latest_version
from scanprep.tasks import flat_map_rows

FOLDERS_PER_LISTING_TASK = 512
ENTRIES_PER_LISTING_TASK = 20_000
BYTES_PER_READ_TASK = 512 * 1024 * 1024
OPEN_COST_BYTES = 128 * 1024
MIN_FILES_PER_READ_TASK = 64
MIN_PACKED_BYTES_PER_TASK = 64 * 1024
SMALLEST_SPLIT_BYTES = 4 * 1024 * 1024
DIGEST_CHUNK_BYTES = 1024 * 1024
OUTPUT_EXISTS = "its output exists"
CANNOT_BE_OPENED = "cannot be opened"

_FILE_STATUS_SCHEMA = "size_bytes bigint, modified_micros bigint"
# Each row is a file or pending listing work: a folder, or the key range after ``path`` through ``up_to``.
_LISTING_SCHEMA = f"path string, is_folder boolean, {_FILE_STATUS_SCHEMA}, up_to string"


def scan_files(
    spark: SparkSession,
    root: str,
    recursive: bool = True,
    with_content: bool = False,
    known: DataFrame | None = None,
) -> DataFrame:
    """Return a snapshot listing of the files under ``root``, with paths relative to it.

    Spark's ``binaryFile`` source skips empty files and names that start with ``.`` or ``_``, and holds
    the whole listing in one process. This function distributes the listing instead. Each task returns the folders
    beyond its limit, which are repartitioned for the next pass. On a mounted filesystem, the walk reads only names;
    sizes and modification times are then fetched in parallel, even for a flat tree. Stores with paginated listing
    are partitioned by key range instead of folder; see ``key_ranges``. For those stores, the ``path`` column of an
    earlier listing, ``known``, saves passes and requests without affecting the result. Non-UTF-8 names are
    preserved as described in ``storage``.
    """
    root = _existing_folder(spark, root)
    folders = spark.range(1, numPartitions=1).selectExpr(
        "'' AS path", "string(NULL) AS up_to"
    )
    if storage.supports_paginated_listing(root):
        list_fn = partial(list_range, root, recursive, ENTRIES_PER_LISTING_TASK)
        input_cols = ["path", "up_to"]
        folders = (
            folders
            if known is None
            else build_balanced_ranges(known, ENTRIES_PER_LISTING_TASK)
        )
    else:
        list_fn = partial(
            _walk, root, recursive, FOLDERS_PER_LISTING_TASK, ENTRIES_PER_LISTING_TASK
        )
        input_cols = ["path"]
    pass_results = []
    n_missing_sizes = 0
    parallelism = spark.sparkContext.defaultParallelism
    is_file = ~F.col("is_folder")
    metrics = [
        F.count_if("is_folder").alias("folders"),
        F.count_if(is_file & F.isnull("size_bytes")).alias("unsized"),
    ]
    while True:
        observation = Observation()
        entries = materialize(
            flat_map_rows(folders, list_fn, input_cols, _LISTING_SCHEMA).observe(
                observation, *metrics
            )
        )
        pass_results.append(entries.where(is_file))
        n_folders = observation.get["folders"]
        n_missing_sizes = n_missing_sizes + observation.get["unsized"]
        if not n_folders:
            break
        n_partitions = max(
            min(n_folders, parallelism), n_folders // FOLDERS_PER_LISTING_TASK
        )
        folders = (
            entries.where("is_folder").select(input_cols).repartition(n_partitions)
        )
    listing = reduce(DataFrame.union, pass_results)
    if n_missing_sizes:
        n_partitions = max(
            min(n_missing_sizes // MIN_FILES_PER_READ_TASK, parallelism),
            n_missing_sizes // ENTRIES_PER_LISTING_TASK,
            1,
        )
        paths = listing.select("path").repartition(n_partitions)
        listing = materialize(
            flat_map_rows(
                paths,
                lambda path: [storage.file_status(root + path)],
                ["path"],
                _FILE_STATUS_SCHEMA,
            )
        )
    files = listing.select(
        "path",
        base_name("path").alias("filename"),
        "size_bytes",
        F.timestamp_micros("modified_micros").alias("modified_at"),
        F.concat(F.lit(root), "path").alias("location"),
    )
    if not with_content:
        return files
    return map_files(files, lambda stream: [(stream.read(),)], "content binary").drop(
        "location", "error"
    )


def scan_manifest(
    manifest: DataFrame, root: str, file_col: str = "filename"
) -> DataFrame:
    """Return the distinct files that a manifest references directly under ``root``, without listing the folder.

    A missing file is reported in ``error`` when it is read.
    """
    filenames = manifest.select(F.col(file_col).alias("filename")).distinct()
    return with_file_location(
        filenames.where(~F.col("filename").contains("/")), root, "filename"
    ).dropna(subset=["path"])


def with_file_location(df: DataFrame, root: str, name_col: str) -> DataFrame:
    """Resolve ``name_col`` to a file location under ``root``, without checking that the file exists.

    Accessing files by name scales across tasks, whereas a flat folder can only be listed by one task.
    ``path`` is null for invalid filenames.
    """
    path = F.when(is_writable_name(F.col(name_col)), F.col(name_col))
    location = F.concat(F.lit(_existing_folder(df.sparkSession, root)), path)
    return df.withColumns(
        {"path": path, "size_bytes": F.lit(None).cast("bigint"), "location": location}
    )


def from_packed_table(table: DataFrame, path_col: str = "path") -> DataFrame:
    """Convert a batch or streaming table of paths and ``content`` bytes to a files DataFrame."""
    derived_cols = {
        "filename": base_name("path"),
        "size_bytes": F.octet_length("content").cast("bigint"),
    }
    return table.withColumnRenamed(path_col, "path").withColumns(derived_cols)


def open_files(
    spark: SparkSession,
    location: str,
    recursive: bool = True,
    known: DataFrame | None = None,
) -> DataFrame:
    """Load a files DataFrame from a folder tree or, if ``location`` ends in ``.parquet``, from a table.

    The table's first string column holds the paths. The table is either packed, or an inventory with
    ``size_bytes`` and ``location``, which avoids listing a very large bucket. See ``scan_files`` for ``known``.
    """
    if not is_table(location):
        return scan_files(spark, location, recursive, known=known)
    table = read_latest_version(spark, location)
    renamed = table.withColumnRenamed(
        next(name for name, dtype in table.dtypes if dtype == "string"), "path"
    )
    files = (
        from_packed_table(renamed)
        if is_packed(renamed)
        else renamed.withColumn("filename", base_name("path"))
    )
    return files if recursive else files.where(~F.col("path").contains("/"))


def is_table(location: str) -> bool:
    return str(location).rstrip("/").endswith(".parquet")


def is_packed(files: DataFrame) -> bool:
    return "content" in files.columns


def map_files(
    files: DataFrame,
    read_fn: Callable[..., Iterable[tuple]],
    schema: str,
    arguments: Sequence[Column | str] = (),
    only: Column | None = None,
    unless_exists: Column | None = None,
    max_read_bytes: int | None = None,
    task_bytes: int = BYTES_PER_READ_TASK,
) -> DataFrame:
    """Open each file in a task and return one row per tuple from ``read_fn(stream, *arguments)``, plus ``error``.

    A corrupt or missing file produces one row of nulls with the reason in ``error``. Any other I/O
    error fails the task so that Spark retries it.

    A file is skipped, producing a row of nulls, if ``only`` is not true for it or if a file exists
    at the location ``unless_exists``; in the latter case ``error`` is ``OUTPUT_EXISTS``. ``max_read_bytes``
    estimates how much of a large file ``read_fn`` reads, and is used only to size partitions to
    about ``task_bytes``.
    """
    nulls = (None,) * len(column_names(schema))

    def process_file(
        source: bytes | str | None, output_path: str | None, *args
    ) -> Iterator[tuple]:
        if source is None:
            yield *nulls, None
        elif output_path is not None and storage.is_file(output_path):
            yield *nulls, OUTPUT_EXISTS
        else:
            try:
                with _open(source) as stream:
                    for result in read_fn(stream, *args):
                        yield *result, None
            except CorruptFileError as error:
                yield *nulls, str(error)

    only = F.lit(True) if only is None else only
    if is_packed(files):
        files, source = _repartition_if_few_splits(files), F.col("content")
    else:
        files, source = _repartition_by_size(
            files, only, max_read_bytes, task_bytes
        ), F.col("location")
    input_cols = [F.when(only, source), F.lit(unless_exists).cast("string"), *arguments]
    return flat_map_rows(
        files, process_file, input_cols, f"{schema}, error string", drop=["content"]
    )


def get_target_task_bytes(files: DataFrame) -> int:
    """Return the target bytes per task: the session's maximum partition size, or less if cores would be idle."""
    spark = files.sparkSession
    n_bytes = files.agg(total(F.zeroifnull("size_bytes") + OPEN_COST_BYTES)).first()[0]
    return min(
        max_partition_bytes(spark),
        max(n_bytes // spark.sparkContext.defaultParallelism, SMALLEST_SPLIT_BYTES),
    )


def with_file_digests(
    files: DataFrame, algorithm: str, only: Column | None = None
) -> DataFrame:
    """Add each file's hex ``digest`` using a ``hashlib`` algorithm, reading the file in chunks."""

    def compute_digest(stream: BinaryIO) -> Iterator[tuple]:
        digest = hashlib.new(algorithm, usedforsecurity=False)
        while chunk := stream.read(DIGEST_CHUNK_BYTES):
            digest.update(chunk)
        yield (digest.hexdigest(),)

    return map_files(files, compute_digest, "digest string", only=only)


def file_exists(location: Column | str) -> Column:
    """Return whether a file exists at each location, checked on the executors. Null locations return false."""

    def check_exists(locations: pa.Array) -> pa.Array:
        return pa.array(
            [
                path is not None and storage.is_file(path)
                for path in locations.to_pylist()
            ],
            pa.bool_(),
        )

    return F.arrow_udf(check_exists, "boolean")(location)


def _existing_folder(spark: SparkSession, location: str) -> str:
    folder = qualify_path(spark, location)
    if not storage.is_folder(folder):
        raise FileNotFoundError(f"{folder} is not a folder.")
    return folder.rstrip("/") + "/"


def _open(source: bytes | str) -> BinaryIO:
    try:
        return (
            storage.open_file(source) if isinstance(source, str) else io.BytesIO(source)
        )
    except (
        FileNotFoundError,
        IsADirectoryError,
        NotADirectoryError,
        PermissionError,
    ) as error:
        raise CorruptFileError(f"{CANNOT_BE_OPENED}: {type(error).__name__}") from error


def _repartition_if_few_splits(files: DataFrame) -> DataFrame:
    """Repartition a packed table that is too small to give every core a split. Larger tables are never shuffled."""
    if files.isStreaming:
        return files
    parallelism = files.sparkSession.sparkContext.defaultParallelism
    n_bytes = estimated_bytes(files)
    n_partitions = min(parallelism, n_bytes // MIN_PACKED_BYTES_PER_TASK)
    return (
        files.repartition(n_partitions, "path")
        if n_partitions > 1 and n_bytes < parallelism * SMALLEST_SPLIT_BYTES
        else files
    )


def _repartition_by_size(
    files: DataFrame, only: Column, max_read_bytes: int | None, task_bytes: int
) -> DataFrame:
    """Repartition by the estimated bytes to read. Spark sees only the paths and would put millions in one task."""
    read_bytes = (
        F.zeroifnull(F.least("size_bytes", F.lit(max_read_bytes))) + OPEN_COST_BYTES
    )
    n_files, n_bytes = files.agg(F.count("*"), total(F.when(only, read_bytes))).first()
    parallelism = files.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(
        min(n_files // MIN_FILES_PER_READ_TASK, parallelism),
        min(n_bytes // task_bytes, n_files),
        1,
    )
    return files.repartition(n_partitions)


def _walk(
    root: str, recursive: bool, max_folders: int, max_entries: int, start: str
) -> Iterator[tuple]:
    """List ``start`` breadth-first up to the folder and entry limits, yielding unvisited folders as folder rows."""
    queue, n_folders, n_entries = deque([start]), 1, 0
    while queue and n_entries < max_entries:
        folder = queue.popleft()
        for entry in storage.list_folder(
            storage.join(root, folder) if folder else root
        ):
            path = f"{folder}/{entry.name}" if folder else entry.name
            n_entries += 1
            if entry.is_folder and recursive and n_folders < max_folders:
                queue.append(path)
                n_folders += 1
            elif recursive or not entry.is_folder:
                yield path, entry.is_folder, entry.size_bytes, entry.modified_micros, None
    for folder in queue:
        yield folder, True, None, None, None
