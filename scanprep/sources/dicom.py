"""Read DICOM headers, tags and pixel data into DataFrames.

Each reader takes a files DataFrame, preserves its columns and adds an ``error`` column with the
reason a file could not be read. Compressed pixel data is treated as undecodable unless the session sets
``spark.scanprep.useCodecs``, which requires pydicom on the executors.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import partial
from typing import BinaryIO

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scanprep.formats.dicom import META_GROUP, KNOWN_TAGS, DicomFile, decode_text
from scanprep.formats.dicom_tags import REPRESENTATIONS, TAGS, get_keyword
from scanprep.pixels import md5_hex, normalize_to_uint8
from scanprep.schemas import column_names
from scanprep.session import materialize
from scanprep.sources.dicom_types import with_inferred_types
from scanprep.sources.files import get_target_task_bytes, is_packed, map_files
from scanprep.storage import READ_AHEAD_BYTES
from scanprep.tasks import flat_map_rows

USE_CODECS = "spark.scanprep.useCodecs"
TYPICAL_FRAME_BYTES = 4 * 1024 * 1024

_TEXT_FIELDS = {
    "patient_name": "PatientName",
    "sop_class_uid": "SOPClassUID",
    "modality": "Modality",
    "laterality": "Laterality",
    "photometric": "PhotometricInterpretation",
}
_SHAPE_SCHEMA = "frames int, height int, width int, samples int"
_FRAME_SCHEMA = "frame_index int, values array<int>"
_HEADER_SCHEMA = ", ".join(
    [
        *(f"{name} string" for name in _TEXT_FIELDS),
        _SHAPE_SCHEMA,
        "has_pixel_array boolean, ndim int",
    ]
)


def read_dicom_catalog(
    files: DataFrame, only: Column | None = None, unless_exists: Column | None = None
) -> DataFrame:
    """Return one row per file with its main header values (null if missing), without reading pixel data.

    ``ndim`` is the rank the pixel array would have: 2, plus 1 for multiple frames, plus 1 for
    colour. It is -1 if the pixel data is missing, truncated, or needs a codec that is not in use.
    ``only`` and ``unless_exists`` skip files as in ``map_files``.
    """
    parse = _make_parser(files)

    def read_header(stream: BinaryIO) -> Iterator[tuple]:
        yield _extract_header(parse(stream))

    return map_files(
        files,
        read_header,
        _HEADER_SCHEMA,
        only=only,
        unless_exists=unless_exists,
        max_read_bytes=READ_AHEAD_BYTES,
    )


def read_dicom_tags(
    files: DataFrame,
    keywords: Sequence[str] | None = None,
    types: DataFrame | None = None,
) -> DataFrame:
    """Add ``tags``, a keyword-to-text map of each file's top-level elements, optionally limited to ``keywords``.

    Elements without a known keyword are keyed by their tag as eight hex digits. In implicit VR files, their VR is
    looked up in ``types``. This defaults to the ``tag_types`` of the input files, which are then read eagerly. The
    text is null if no VR is found, as with streaming input. Sequences and byte strings also have null text.

    Vendors use the same private tags for different purposes and may move them between blocks, so a private
    element's VR is inferred from elements with the same creator and element number, regardless of block.
    """
    requested_tags = {keyword: _tag_number(keyword) for keyword in keywords or ()}
    tags_to_read = (
        None
        if keywords is None
        else KNOWN_TAGS.union(
            requested_tags.values(), map(_creator_tag, requested_tags.values())
        )
    )
    infer_types = types is None

    def read_tags(stream: BinaryIO) -> Iterator[tuple]:
        dicom = DicomFile(stream, tags_to_read)
        elements = {tag: rest for tag, *rest in dicom.elements()}
        tags_by_keyword = (
            {get_keyword(tag): tag for tag in elements}
            if keywords is None
            else requested_tags
        )
        present = [
            (keyword, tag, *elements.get(tag, [None] * 3))
            for keyword, tag in tags_by_keyword.items()
            if tag in dicom.tags
        ]
        unknown_tags = {
            tag: (vr, None if vr else raw)
            for _, tag, vr, raw, _ in present
            if tag not in REPRESENTATIONS
        }
        text_values = [(keyword, value) for keyword, *_, value in present]
        creators = (
            {tag: raw for tag, (_, raw, _) in elements.items()} if infer_types else {}
        )
        yield text_values, [
            (f"{tag:08X}", _type_key(tag, creators), *rest)
            for tag, rest in unknown_tags.items()
        ], dicom.encoding

    element_schema = "struct<key:string,tag:string,vr:string,raw_value:binary>"
    schema = (
        f"tags map<string,string>, _unlisted array<{element_schema}>, _encoding string"
    )
    headers = map_files(files, read_tags, schema, max_read_bytes=READ_AHEAD_BYTES)
    columns = headers.drop("_unlisted", "_encoding").columns
    if files.isStreaming or (
        keywords is not None and set(requested_tags.values()) <= REPRESENTATIONS.keys()
    ):
        return headers.select(columns)
    headers = materialize(headers.withColumn("_file", F.monotonically_increasing_id()))
    decoded = _with_inferred_values(
        headers.select("_file", "_encoding", F.inline("_unlisted")), types
    )
    inferred = decoded.groupBy("_file").agg(
        F.map_from_entries(F.collect_list(F.struct("key", "value"))).alias("_learned")
    )
    tags = F.transform_values(
        "tags",
        lambda key, text: F.coalesce(text, F.try_element_at("_learned", F.upper(key))),
    )
    return (
        headers.join(inferred, "_file", "left").withColumn("tags", tags).select(columns)
    )


def read_dicom_elements(files: DataFrame, types: DataFrame | None = None) -> DataFrame:
    """Return one row per top-level element before the pixel data, excluding the meta group.

    For duplicate tags, the last occurrence is kept. ``raw_value`` holds the stored bytes, except for sequences.
    ``value`` holds the text, with binary numbers formatted as strings; it is null for sequences, byte strings and
    private elements, whose VR is vendor-specific. Missing VRs are inferred as in ``read_dicom_tags``. The files
    are read eagerly.
    """

    def read_elements(stream: BinaryIO) -> Iterator[tuple]:
        dicom = DicomFile(stream, None)
        for tag, vr, raw_value, value in dicom.elements():
            if (group := tag >> 16) % 2:
                vr, value = "UN", None
            if group != META_GROUP:
                yield f"{tag:08X}", get_keyword(
                    tag
                ), raw_value, value, vr, dicom.encoding

    schema = "tag string, keyword string, raw_value binary, value string, vr string, _encoding string"
    elements = materialize(
        map_files(files, read_elements, schema, max_read_bytes=READ_AHEAD_BYTES)
    )
    raw_value = F.when(~F.col("vr").eqNullSafe("SQ"), F.col("raw_value"))
    inferred = _with_inferred_values(elements, types).withColumn("raw_value", raw_value)
    return elements.dropna(subset=["vr"]).unionByName(inferred).drop("vr", "_encoding")


def read_tag_numbers(files: DataFrame) -> DataFrame:
    """Add ``modality`` and ``tag_numbers``, the distinct top-level tags outside the meta group."""

    def read_tags(stream: BinaryIO) -> Iterator[tuple]:
        dicom = DicomFile(stream)
        yield dicom.get("Modality"), [
            tag for tag in set(dicom.tags) if tag >> 16 != META_GROUP
        ]

    return map_files(
        files,
        read_tags,
        "modality string, tag_numbers array<bigint>",
        max_read_bytes=READ_AHEAD_BYTES,
    )


def read_dicom_pixels(files: DataFrame) -> DataFrame:
    """Return one row per frame of each decodable file: its shape, ``frame_index`` and row-major stored ``values``."""

    def read_frames(dicom: DicomFile, frame_indexes: range) -> Iterator[tuple]:
        for index in frame_indexes:
            yield *dicom.shape, index, dicom.frame(index).astype(np.int32)

    return map_frame_ranges(files, read_frames, f"{_SHAPE_SCHEMA}, {_FRAME_SCHEMA}")


def read_frame_stats(files: DataFrame) -> DataFrame:
    """Return one row per frame of each decodable file, with the min, max and mean of its stored values."""

    def compute_stats(dicom: DicomFile, frame_indexes: range) -> Iterator[tuple]:
        for index, frame in zip(frame_indexes, map(dicom.frame, frame_indexes)):
            mean = int(frame.sum(dtype=np.int64)) / len(frame)
            yield index, index == dicom.shape.frames // 2, int(frame.min()), int(
                frame.max()
            ), mean

    schema = "frame_index int, is_middle boolean, min_value int, max_value int, mean_value double"
    return map_frame_ranges(files, compute_stats, schema)


def read_pixel_stats(files: DataFrame, with_middle_frame: bool = False) -> DataFrame:
    """Return the shape and the min and max stored values of each decodable file, computed frame by frame.

    ``with_middle_frame`` adds the middle frame in the format of ``read_dicom_pixels``. Results are shuffled only
    for files that are split across tasks.
    """

    def compute_stats(dicom: DicomFile, frame_indexes: range) -> Iterator[tuple]:
        min_values, max_values = zip(
            *(
                (int(frame.min()), int(frame.max()))
                for frame in map(dicom.frame, frame_indexes)
            )
        )
        frame_fields = ()
        middle_index = dicom.shape.frames // 2
        if with_middle_frame:
            frame_fields = (
                (middle_index, dicom.frame(middle_index).astype(np.int32))
                if middle_index in frame_indexes
                else (None, None)
            )
        yield *dicom.shape, min(min_values), max(max_values), *frame_fields

    schema = f"{_SHAPE_SCHEMA}, min_value int, max_value int" + (
        f", {_FRAME_SCHEMA}" if with_middle_frame else ""
    )
    if is_packed(files):
        return map_frame_ranges(files, compute_stats, schema)
    target_bytes = get_target_task_bytes(files)
    is_split = F.zeroifnull("size_bytes") > target_bytes
    file_stats, range_stats = (
        map_frame_ranges(files.where(condition), compute_stats, schema, target_bytes)
        for condition in (~is_split, is_split)
    )
    aggs = {"min_value": F.min("min_value"), "max_value": F.max("max_value")}
    aggs |= {
        name: F.first(name, ignorenulls=True)
        for name in column_names(_FRAME_SCHEMA)
        if with_middle_frame
    }
    merged_stats = range_stats.groupBy(range_stats.drop(*aggs).columns).agg(
        *(expr.alias(name) for name, expr in aggs.items())
    )
    return file_stats.unionByName(merged_stats)


def map_frame_ranges(
    files: DataFrame,
    read_fn: Callable[[DicomFile, range], Iterable[tuple]],
    schema: str,
    range_bytes: int | None = None,
) -> DataFrame:
    """Return one row per tuple from ``read_fn(dicom, frame_indexes)``, covering each decodable frame once.

    Files larger than ``range_bytes`` (default: ``get_target_task_bytes``) are split into frame ranges, and each
    task reads only the header and its own frames. Ranges are planned from the listed sizes, without opening any
    file. A packed file is a single range, since its content is loaded in full.
    """
    parse = _make_parser(files)

    def read_range(
        stream: BinaryIO, range_index: int, n_ranges: int
    ) -> Iterable[tuple]:
        dicom = parse(stream)
        n_frames = dicom.shape.frames if dicom.decodable else 0
        frame_indexes = range(
            range_index * n_frames // n_ranges, (range_index + 1) * n_frames // n_ranges
        )
        return read_fn(dicom, frame_indexes) if frame_indexes else ()

    if is_packed(files):
        return _drop_error_rows(
            map_files(files, read_range, schema, [F.lit(0), F.lit(1)])
        )
    target_bytes = range_bytes or get_target_task_bytes(files)
    n_ranges = F.greatest(F.ceil(F.col("size_bytes") / target_bytes), F.lit(1))
    ranges = files.withColumn("_range", F.explode(F.sequence(F.lit(0), n_ranges - 1)))
    results = map_files(
        ranges,
        read_range,
        schema,
        ["_range", n_ranges],
        max_read_bytes=target_bytes,
        task_bytes=target_bytes,
    )
    return _drop_error_rows(results).drop("_range")


def read_middle_slices(files: DataFrame) -> DataFrame:
    """Return the middle frame of each decodable greyscale file as ``raw_values`` and ``normalised``."""
    parse = _make_parser(files)

    def read_slice(stream: BinaryIO) -> Iterator[tuple]:
        dicom = parse(stream)
        index, frame = _read_middle_frame(dicom)
        if frame is not None:
            arrays = frame.astype(np.int32), normalize_to_uint8(frame).astype(np.int32)
            yield index, dicom.shape.height, dicom.shape.width, *arrays

    schema = "frame_index int, height int, width int, raw_values array<int>, normalised array<int>"
    return _drop_error_rows(
        map_files(files, read_slice, schema, max_read_bytes=TYPICAL_FRAME_BYTES)
    )


def read_dicom_images(
    files: DataFrame,
    modalities: Sequence[str],
    only: Column | None = None,
    unless_exists: Column | None = None,
) -> DataFrame:
    """Return the ``read_dicom_catalog`` columns, the normalised middle frame as ``grey`` bytes, and its ``rgb_md5``.

    The last two are null unless the file has one of ``modalities`` and decodable greyscale pixel data.
    """
    parse = _make_parser(files)

    def read_image(stream: BinaryIO) -> Iterator[tuple]:
        dicom = parse(stream)
        frame = (
            _read_middle_frame(dicom)[1]
            if dicom.get("Modality") in modalities
            else None
        )
        if frame is None:
            yield *_extract_header(dicom), None, None
        else:
            grey = normalize_to_uint8(frame)
            yield *_extract_header(dicom), grey.tobytes(), md5_hex(
                grey.repeat(3).tobytes()
            )

    schema = f"{_HEADER_SCHEMA}, grey binary, rgb_md5 string"
    return map_files(
        files,
        read_image,
        schema,
        only=only,
        unless_exists=unless_exists,
        max_read_bytes=TYPICAL_FRAME_BYTES,
    )


def _make_parser(files: DataFrame) -> Callable[[BinaryIO], DicomFile]:
    return partial(
        DicomFile,
        use_codecs=files.sparkSession.conf.get(USE_CODECS, "false").lower() == "true",
    )


def _with_inferred_values(elements: DataFrame, types: DataFrame | None) -> DataFrame:
    """Return the elements that lack a VR, with their inferred ``vr`` and decoded ``value``."""

    def decode_value(
        raw: bytes | None, vr: bytes | None, encoding: str
    ) -> Iterator[tuple]:
        yield (None if raw is None else decode_text(raw, vr, encoding),)

    input_cols = ["raw_value", F.col("vr").cast("binary"), "_encoding"]
    return flat_map_rows(
        with_inferred_types(elements, types), decode_value, input_cols, "value string"
    )


def _creator_tag(tag: int) -> int | None:
    """Return the private creator tag (gggg,00bb) of a private element (gggg,bbnn), or None for other tags."""
    return (
        tag & 0xFFFF0000 | tag >> 8 & 0xFF if tag >> 16 & 1 and tag & 0xF000 else None
    )


def _type_key(tag: int, raw_values: Mapping[int, bytes | None]) -> str:
    """Return the join key for VR inference: the tag or, if it has a creator, the block-masked tag and that creator."""
    creator = raw_values.get(_creator_tag(tag))
    name = creator and creator.strip(b" \0").decode("latin-1")
    return f"{tag >> 16:04X}xx{tag & 0xFF:02X} {name}" if name else f"{tag:08X}"


def _extract_header(dicom: DicomFile) -> tuple:
    ndim = (
        2 + (dicom.shape.frames > 1) + (dicom.shape.samples > 1)
        if dicom.decodable
        else -1
    )
    return *map(dicom.get, _TEXT_FIELDS.values()), *dicom.shape, dicom.has_pixels, ndim


def _read_middle_frame(dicom: DicomFile) -> tuple[int | None, np.ndarray | None]:
    if not dicom.decodable or dicom.shape.samples != 1:
        return None, None
    index = dicom.shape.frames // 2
    return index, dicom.frame(index)


def _tag_number(keyword: str) -> int:
    if keyword in TAGS:
        return TAGS[keyword]
    if re.fullmatch("[0-9A-Fa-f]{8}", keyword):
        return int(keyword, 16)
    raise ValueError(
        f"Unknown DICOM keyword {keyword!r}; give its tag as eight hex digits instead."
    )


def _drop_error_rows(df: DataFrame) -> DataFrame:
    return df.where(F.isnull("error")).drop("error")
