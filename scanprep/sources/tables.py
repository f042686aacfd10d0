"""Readers for CSV files with headers, dataset split folders and a study's Parquet tables."""

from __future__ import annotations

import re
import uuid
import warnings
from collections import defaultdict
from collections.abc import Collection, Iterable, Iterator, Mapping, Sequence
from functools import reduce
from itertools import accumulate
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructField, StructType

from scanprep import schemas, storage, versions
from scanprep.functions.names import percent_decode
from scanprep.session import (
    broadcast_threshold_bytes,
    with_unknown_size,
    qualify_path,
    max_partition_bytes,
)
from scanprep.sources.csv_compressed import read_compressed_records
from scanprep.sources.csv_layouts import CsvLayout, group_by_layout, read_layout
from scanprep.sources.csv_ranges import DECOMPRESSORS, read_records
from scanprep.storage import without_wildcards

# RFC 4180: quotes are doubled inside quoted fields, and spaces are part of a value.
CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
ORIGIN = "_origin"

_CSV_ENDINGS = (".csv", *(f".csv.{extension}" for extension in DECOMPRESSORS))
_EMPTY_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"
_FILE_FIELDS = "location string, size_bytes bigint, part bigint, source string, bytes_before bigint"
_ORIGIN_FIELDS = "path string, byte bigint, position bigint, malformed string"
_SCHEME_AND_HOST = "^[^/]*(?://[^/]*)?"
_SOURCE = "_source"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load one of the ``schemas.STUDY_TABLES`` from a study's data folder."""
    return spark.read.schema(schemas.STUDY_TABLES[name]).parquet(
        f"{data_dir}/{name}.parquet"
    )


def read_latest_version(
    spark: SparkSession, folder: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read the latest version of a Parquet output."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(without_wildcards(_resolve_current_version(spark, folder)))


def read_input(
    spark: SparkSession, location: str, order_col: str | None = None
) -> DataFrame:
    """Read a job's input table from Parquet, or from CSV using the schema from ``infer_text_schema``.

    If a CSV table lacks ``order_col``, it is added as an ID that increases in row order; see ``read_table_with_origin``.
    """
    version_path = _resolve_current_version(spark, location)
    if not (
        version_path.endswith(_CSV_ENDINGS)
        or _has_glob_match(spark, version_path, f"*{{{','.join(_CSV_ENDINGS)}}}")
    ):
        return read_latest_version(spark, version_path)
    schema = infer_text_schema(spark, version_path)
    if order_col is None or order_col in schemas.column_names(schema):
        return read_table(spark, version_path, schema, keep_empty=True)
    with_origin = read_table_with_origin(spark, version_path, schema, keep_empty=True)
    return with_origin.select(F.col(f"{ORIGIN}.position").alias(order_col), "*").drop(
        ORIGIN
    )


def infer_text_schema(spark: SparkSession, path: str, mixed: bool = False) -> str:
    """Infer a DDL schema from a CSV header: bigint for ``schemas.ORDER_COLUMNS``, string for all other columns.

    An unnamed index column is skipped. A ``mixed`` table gets the columns of all its part files, in first-seen order.
    """
    location = _resolve_current_version(spark, path)
    layouts = (
        list(group_by_layout(spark, dict(_list_parts(location))))
        if mixed
        else [_read_first_layout(location)]
    )
    if not any(layouts):
        raise FileNotFoundError(f"{path} is missing or has no header.")
    names = dict.fromkeys(
        name for layout in layouts for name in _resolve_column_names(layout)
    )
    return ", ".join(
        f"`{name}` {'bigint' if name in schemas.ORDER_COLUMNS else 'string'}"
        for name in names
        if name
    )


def read_table(
    spark: SparkSession,
    path: str,
    schema: str,
    index_col: str | None = None,
    required: Sequence[str] | None = None,
    keep_empty: bool = False,
    range_bytes: int | None = None,
    mixed: bool = False,
) -> DataFrame:
    """Read a CSV file with a header, a folder of such part files, or the latest version written by ``write_table``.

    Columns are matched by header name, and those not in ``schema`` are dropped. ``index_col`` names the
    schema column that maps to the file's unnamed first column. A missing ``required`` column (by default,
    all are required) raises an error; other missing columns are null. Empty strings are read as null,
    unless they are quoted and ``keep_empty`` is set.

    Files larger than ``range_bytes`` (by default, the session's maximum partition size) are split across tasks,
    regardless of their content; see ``csv_ranges``, and ``csv_compressed`` for ``.gz`` and ``.bz2`` files.

    The delimiter (comma, semicolon or tab) is detected from the header; see ``csv_layouts``. A header mismatch between
    part files fails the job unless ``mixed`` is set. In that case each file is read using its own header, and columns
    it lacks, including the index, are null. By default, each column then only needs to exist in one file.
    """
    location = versions.current(qualify_path(spark, path))
    return _read_parts(
        spark, [location], schema, index_col, required, keep_empty, range_bytes, mixed
    ).drop(_SOURCE)


def read_table_with_origin(
    spark: SparkSession, path: str, schema: str, **options
) -> DataFrame:
    """Read a CSV table with row-level lineage in an ``ORIGIN`` struct. Accepts the ``options`` of ``read_table``.

    ``path``       the source file
    ``byte``       the record's byte offset in the uncompressed file
    ``position``   a non-consecutive ID that increases in row order, with part files in natural sort order
    ``malformed``  the raw record if it has the wrong number of fields or a type mismatch, otherwise null

    The position depends only on the part index and byte offset, so it is independent of how the table is split into
    ranges and requires neither a row count nor a shuffle.
    """
    df = _read_parts(
        spark,
        [versions.current(qualify_path(spark, path))],
        schema,
        traced=True,
        **options,
    )
    return df.withColumnRenamed(_SOURCE, ORIGIN)


def read_splits(
    spark: SparkSession,
    folder: str,
    schema: str = schemas.SPLIT_FILE,
    names: Sequence[str] | None = None,
    label_col: str = "label",
    keep_empty: bool = False,
) -> DataFrame:
    """Read the splits in a folder as one table with ``split_name`` as its first column.

    ``names`` selects the splits to read; a missing split triggers a warning and is treated as empty. A split
    without the label column raises an error.
    """
    split_locations = find_tables(spark, folder, "split_name")
    for name in names or ():
        if name not in split_locations:
            warnings.warn(
                f"{folder} has no split {name!r}; it counts as empty.", stacklevel=2
            )
    selected = [
        location
        for name, location in split_locations.items()
        if names is None or name in names
    ]
    return read_named_tables(
        spark,
        selected,
        "split_name",
        schema,
        required=[label_col],
        keep_empty=keep_empty,
    )


def find_tables(spark: SparkSession, folder: str, name_col: str) -> dict[str, str]:
    """Map table names to locations: ``<name>.csv`` files or folders, or ``<name_col>=<name>`` partitions."""
    folder = versions.current(qualify_path(spark, folder))
    if not storage.is_folder(folder):
        raise FileNotFoundError(f"{folder} is not a folder.")
    locations = {}
    for child in sorted(
        entry.name
        for entry in storage.list_folder(folder)
        if not _is_hidden(entry.name)
    ):
        if child.startswith(f"{name_col}="):
            locations[_parse_partition_value(child)] = storage.join(folder, child)
        elif child.endswith(_CSV_ENDINGS):
            name = child.rpartition(".csv")[0]
            if name in locations:
                raise ValueError(f"{folder} holds the table {name!r} twice.")
            locations[name] = storage.join(folder, child)
    return locations


def read_named_tables(
    spark: SparkSession, locations: Sequence[str], name_col: str, schema: str, **options
) -> DataFrame:
    """Union the tables located by ``find_tables``, with each row's table name in ``name_col``.

    Uses one scan for all partitions and one per layout for the remaining files, regardless of the number
    of tables. Accepts the ``options`` of ``read_table``.
    """
    if not locations:
        return create_empty_table(
            spark, StructType.fromDDL(f"{name_col} string, {schema}")
        )
    partitions = []
    paths_by_layout = defaultdict(list)
    for location in locations:
        if location.rpartition("/")[2].startswith(f"{name_col}="):
            partitions.append(location)
        else:
            version_path = versions.current(location)
            paths_by_layout[_read_first_layout(version_path)].append(version_path)
    n_parents = re.sub(_SCHEME_AND_HOST, "", locations[0]).count("/") - 1
    stem = percent_decode(
        F.regexp_extract(
            _SOURCE, rf"{_SCHEME_AND_HOST}(?:/[^/]*+){{{n_parents}}}/([^/]*)\.csv", 1
        )
    )
    tables = [
        _read_parts(spark, paths, schema, **options).withColumn(_SOURCE, stem)
        for paths in paths_by_layout.values()
    ]
    if partitions:
        tables.append(
            _read_parts(
                spark, partitions, schema, partition_col=name_col, **options
            ).fillna("", _SOURCE)
        )
    return (
        reduce(DataFrame.union, tables)
        .select(F.col(_SOURCE).alias(name_col), "*")
        .drop(_SOURCE)
    )


def create_small_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from local rows via Arrow, so it needs no Spark task and has a known size."""
    schema = (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    ).toNullable()
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def create_empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimiser recognises as an empty relation."""
    return (
        spark.range(0)
        .select([F.lit(None).cast(f.dataType).alias(f.name) for f in schema])
        .limit(0)
    )


def _resolve_current_version(spark: SparkSession, location: str) -> str:
    """Call ``versions.current`` only for versioned tables, so unversioned ones can use stores only Spark can access."""
    location = qualify_path(spark, location)
    return (
        versions.current(location)
        if _has_glob_match(spark, location, "v[0-9]*")
        else location
    )


def _has_glob_match(spark: SparkSession, folder: str, pattern: str) -> bool:
    path = spark._jvm.org.apache.hadoop.fs.Path(
        f"{without_wildcards(folder)}/{pattern}"
    )
    return bool(path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path))


def _read_parts(
    spark: SparkSession,
    locations: Sequence[str],
    schema: str,
    index_col: str | None = None,
    required: Sequence[str] | None = None,
    keep_empty: bool = False,
    range_bytes: int | None = None,
    mixed: bool = False,
    partition_col: str | None = None,
    traced: bool = False,
) -> DataFrame:
    """Read CSV tables with one scan per layout. ``_SOURCE`` holds the file path, partition value or origin struct."""
    target_schema = StructType.fromDDL(schema)
    max_bytes = range_bytes or max_partition_bytes(spark)
    sizes = dict(part for location in locations for part in _list_parts(location))
    groups = _group_parts_by_layout(spark, sizes, mixed)
    part_indices = {part: i for i, part in enumerate(sizes)}
    if not groups:
        return create_empty_table(
            spark,
            target_schema.add(
                _SOURCE, StructType.fromDDL(_ORIGIN_FIELDS) if traced else "string"
            ),
        )
    tables, seen_cols = [], set()
    for layout, group_sizes in groups.items():
        names, first_part = _resolve_column_names(
            layout, target_schema.names, index_col
        ), next(iter(group_sizes))
        if not mixed and index_col is not None and names[0] != index_col:
            raise ValueError(
                f"{first_part} has no index column: its first heading is {layout.headings[0]!r}."
            )
        _require_columns(required or (), names, first_part)
        seen_cols.update(names)

        types = [
            (
                target_schema[name].dataType
                if name in target_schema.names
                else StringType()
            )
            for name in names
        ]
        file_schema = StructType(
            [
                StructField(heading, dtype)
                for heading, dtype in zip(layout.headings, types)
            ]
        )
        options = _parser_options(layout, keep_empty)
        ranged_files = {
            part: size
            for part, size in group_sizes.items()
            if traced or size > max_bytes
        }
        whole_files = (
            [part for part in group_sizes if part not in ranged_files]
            if ranged_files or len(groups) > 1
            else locations
        )
        scans = (
            [
                _read_whole_files(
                    spark,
                    whole_files,
                    file_schema,
                    options,
                    locations[0],
                    partition_col,
                )
            ]
            if whole_files
            else []
        )
        scans += (
            [
                _read_in_ranges(
                    spark,
                    ranged_files,
                    max_bytes,
                    file_schema,
                    options,
                    partition_col,
                    traced,
                    part_indices,
                )
            ]
            if ranged_files
            else []
        )
        columns = (
            F.col(f"_{names.index(name)}") if name in names else F.lit(None)
            for name in target_schema.names
        )
        typed_cols = [
            column.cast(field.dataType).alias(field.name)
            for column, field in zip(columns, target_schema)
        ]
        tables += [
            scan.toDF(*(f"_{n}" for n in range(len(names))), _SOURCE).select(
                *typed_cols, _SOURCE
            )
            for scan in scans
        ]
    _require_columns(
        target_schema.names if required is None else (), seen_cols, locations[0]
    )
    return reduce(DataFrame.union, tables)


def _group_parts_by_layout(
    spark: SparkSession, sizes: dict[str, int], mixed: bool
) -> dict[CsvLayout, dict[str, int]]:
    """Group part files by layout. Only the first header is inspected if Spark will validate the rest on read."""
    first_layout = next(filter(None, map(read_layout, sizes)), None)
    if first_layout is None:
        return {}
    if not mixed and "" not in first_layout.headings:
        return {first_layout: sizes}
    groups = group_by_layout(spark, sizes)
    for layout, group_sizes in groups.items():
        if not mixed and _resolve_column_names(layout) != _resolve_column_names(
            first_layout
        ):
            raise ValueError(
                f"{next(iter(group_sizes))} has the headings {list(layout.headings)}, unlike its table's first."
            )
    return groups


def _resolve_column_names(
    layout: CsvLayout, schema_cols: Sequence[str] = (), index_col: str | None = None
) -> list[str]:
    """Map header fields to column names. An unnamed first field maps to ``index_col``, if given."""
    names = [
        (
            heading
            if heading in schema_cols
            else schemas.LEGACY_HEADINGS.get(heading, heading)
        )
        for heading in layout.headings
    ]
    return (
        [index_col, *names[1:]]
        if index_col is not None and names[:1] == [""]
        else names
    )


def _require_columns(
    required_cols: Iterable[str], available_cols: Collection[str], location: str
) -> None:
    if missing := [name for name in required_cols if name not in available_cols]:
        raise ValueError(f"{location} lacks the column {', '.join(missing)}.")


def _parser_options(layout: CsvLayout, keep_empty: bool) -> dict[str, str]:
    # With enforceSchema off, Spark validates every file's header, but it cannot validate an empty column name.
    options = {
        **CSV_DIALECT,
        "sep": layout.separator,
        "enforceSchema": str("" in layout.headings),
    }
    # The default is NUL, which the parser then drops next to a quote; U+FFFE never occurs in text.
    options["charToEscapeQuoteEscaping"] = chr(0xFFFE)
    if keep_empty:
        options["nullValue"] = uuid.uuid4().hex
    if not layout.has_windows_line_ends:
        options["lineSep"] = "\n"
    return options


def _read_whole_files(
    spark: SparkSession,
    locations: Sequence[str],
    file_schema: StructType,
    options: Mapping[str, str],
    first_table_path: str,
    partition_col: str | None,
) -> DataFrame:
    """Read files small enough for one task each, appending the file path or partition value as the source column."""
    reader = spark.read.options(**options, multiLine=True)
    paths = list(map(without_wildcards, locations))
    if partition_col is None:
        return reader.csv(paths, file_schema).select("*", "_metadata.file_path")
    partitioned_schema = StructType(
        [*file_schema, StructField(partition_col, StringType())]
    )
    return reader.option("basePath", first_table_path.rpartition("/")[0]).csv(
        paths, partitioned_schema
    )


def _read_in_ranges(
    spark: SparkSession,
    sizes: Mapping[str, int],
    range_bytes: int,
    file_schema: StructType,
    options: Mapping[str, str],
    partition_col: str | None,
    traced: bool,
    part_indices: Mapping[str, int],
) -> DataFrame:
    """Read large or ``traced`` files by byte range, parsing records with ``from_csv`` and appending the source column.

    ``part_indices`` covers every part file of the table, including those read by other scans.
    """

    def get_source(part: str) -> str:
        if partition_col is not None:
            return _parse_partition_value(part.split("/")[-2])
        return part if traced else quote(part, safe="/:")

    def create_files_df(part_sizes: Mapping[str, int]) -> DataFrame:
        rows = zip(
            part_sizes,
            part_sizes.values(),
            map(part_indices.get, part_sizes),
            map(get_source, part_sizes),
            accumulate(part_sizes.values(), initial=0),
        )
        return create_small_table(spark, rows, _FILE_FIELDS)

    header = file_schema.names, options["sep"]
    large_compressed = {
        part: size
        for part, size in sizes.items()
        if size > range_bytes and _is_compressed(part)
    }
    other_parts = {
        part: size for part, size in sizes.items() if part not in large_compressed
    }
    record_dfs = (
        [read_records(create_files_df(other_parts), range_bytes, *header)]
        if other_parts
        else []
    )
    record_dfs += (
        [
            read_compressed_records(
                create_files_df(large_compressed),
                large_compressed,
                range_bytes,
                *header,
            )
        ]
        if large_compressed
        else []
    )
    records = reduce(DataFrame.union, record_dfs)
    if sum(sizes.values()) > broadcast_threshold_bytes(spark):
        records = with_unknown_size(records)
    # Match whole-file reads of CRLF files, where the parser also converts CRLF to LF inside values.
    text = (
        F.col("record")
        if "lineSep" in options
        else F.replace("record", F.lit("\r\n"), F.lit("\n"))
    )
    positional_schema = ", ".join(
        f"_{position} {field.dataType.simpleString()}"
        for position, field in enumerate(file_schema)
    )
    csv_options = {**options, "columnNameOfCorruptRecord": "malformed"}
    fields = F.from_csv(
        F.rtrim(text, F.lit("\n")),
        f"{positional_schema}, malformed string",
        csv_options,
    ).alias("fields")
    parsed = records.where(text != "\n").select(fields, "source", "part", "byte")
    return parsed.select(
        "fields.*", _origin(len(part_indices)) if traced else "source"
    ).drop("malformed")


def _origin(n_parts: int) -> Column:
    """Build the ``_ORIGIN_FIELDS`` struct, packing the part index into as few high bits of the position as needed."""
    position = F.shiftleft("part", 63 - n_parts.bit_length()) + F.col("byte")
    return F.struct(
        F.col("source").alias("path"),
        "byte",
        position.alias("position"),
        "fields.malformed",
    )


def _parse_partition_value(folder_name: str) -> str:
    value = unquote(folder_name.partition("=")[2])
    return "" if value == _EMPTY_PARTITION_VALUE else value


def _list_parts(location: str) -> Iterator[tuple[str, int]]:
    """Yield ``(location, size)`` for a single file, or for each data file of a folder in natural sort order."""
    if not storage.is_folder(location):
        yield location, storage.file_status(location)[0] or 0
        return
    for entry in sorted(
        (
            child
            for child in storage.list_folder(location)
            if not _is_hidden(child.name)
        ),
        key=_part_sort_key,
    ):
        part = storage.join(location, entry.name)
        if size := entry.size_bytes or storage.file_status(part)[0]:
            yield part, size


def _part_sort_key(entry: storage.Entry) -> tuple:
    """Return a natural sort key, so that ``part-9`` sorts before ``part-10``."""
    tokens = re.split("([0-9]+)", entry.name)
    return [
        int(token) if i % 2 else token for i, token in enumerate(tokens)
    ], entry.name


def _is_compressed(part: str) -> bool:
    return part.rpartition(".")[2] in DECOMPRESSORS


def _read_first_layout(location: str) -> CsvLayout | None:
    return next(
        filter(None, (read_layout(part) for part, _ in _list_parts(location))), None
    )


def _is_hidden(name: str) -> bool:
    return name.startswith((".", "_"))
