"""Tests for listing, opening and writing files."""

import tracemalloc
from collections import Counter

import numpy as np
import pytest
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import functions as F

from scanprep import storage, tasks
from scanprep.functions.names import escape_segment, unescape_segment
from scanprep.session import (
    BYTES_PER_BATCH_CONF,
    materialize,
    scratch_folder,
    small_batches,
)
from scanprep.sources import files
from scanprep.sources.dicom import read_dicom_catalog, read_dicom_tags
from scanprep.sources.tables import create_small_table
from tests.support import awkward, builders
from tests.support.checks import (
    plan_of,
    read_folder,
    collect_rows,
    settings_changed,
    write_folder,
)

TREE = {"top": b"1", ".hidden": b"22", "_a/b/c/d/empty": b"", "ü %41+/[x]:y": b"333"}
TREE |= {f"f{i}/g/h": b"4" for i in range(5)}


def sizes(listing_df):
    return sorted(collect_rows(listing_df.select("path", "size_bytes")))


def test_listing_is_complete_across_multiple_passes(spark, tmp_path, monkeypatch):
    root = write_folder(tmp_path, TREE)
    expected = sorted((path, len(content)) for path, content in TREE.items())
    assert sizes(files.scan_files(spark, root)) == expected
    monkeypatch.setattr(files, "FOLDERS_PER_LISTING_TASK", 3)
    monkeypatch.setattr(files, "ENTRIES_PER_LISTING_TASK", 4)
    assert sizes(files.scan_files(spark, f"file://{root}/")) == expected


def test_file_sizes_in_flat_directory_are_fetched_by_multiple_tasks(
    spark, tmp_path, monkeypatch
):
    root = write_folder(tmp_path, {str(i): b"" for i in range(300)})
    assert {entry.size_bytes for entry in storage.list_folder(root)} == {None}
    monkeypatch.setattr(
        storage, "file_status", lambda _: (TaskContext.get().partitionId(), 0)
    )
    files_per_task = Counter(
        partition_id for _, partition_id in sizes(files.scan_files(spark, root))
    )
    assert files_per_task.total() == 300 and max(files_per_task.values()) < 100


def test_non_recursive_listing_with_content(spark, tmp_path):
    listing_df = files.scan_files(
        spark, write_folder(tmp_path, TREE), recursive=False, with_content=True
    )
    assert dict(collect_rows(listing_df.select("path", "content"))) == {
        "top": b"1",
        ".hidden": b"22",
    }


def test_open_files_accepts_inventory_table(spark, tmp_path):
    root = write_folder(tmp_path / "bucket", {"a/b.dcm": builders.make_dicom()})
    inventory_df = create_small_table(
        spark,
        [("a/b.dcm", 1, f"{root}/a/b.dcm")],
        "key string, size_bytes int, location string",
    )
    inventory_df.write.parquet(f"{tmp_path}/inventory.parquet")
    headers_df = read_dicom_catalog(
        files.open_files(spark, f"{tmp_path}/inventory.parquet")
    )
    assert collect_rows(headers_df.select("filename", "modality")) == [("b.dcm", "OPT")]


def test_missing_directory_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        files.scan_files(spark, str(tmp_path / "absent"))


def test_manifest_scan_prevents_path_traversal(spark, tmp_path):
    write_folder(
        tmp_path,
        {"in/a.dcm": builders.make_dicom(), "outside.dcm": builders.make_dicom()},
    )
    manifest_df = create_small_table(
        spark,
        zip(["a.dcm", "a.dcm", "gone.dcm", "../outside.dcm", None]),
        "filename string",
    )
    headers_df = read_dicom_catalog(
        files.scan_manifest(manifest_df, str(tmp_path / "in"))
    )
    assert sorted(collect_rows(headers_df.select("path", "modality", "error"))) == [
        ("a.dcm", "OPT", None),
        ("gone.dcm", None, "cannot be opened: FileNotFoundError"),
    ]


def test_reads_all_tags_by_default_and_keys_unknown_tags_by_hex_code(spark):
    content = builders.make_dicom(
        extra={0x00091001: ("LO", "private"), 0x00101010: ("AS", "061Y")}
    )
    scans = files.from_packed_table(
        create_small_table(spark, [("a.dcm", content)], "path string, content binary")
    )
    default_keywords = {
        "TransferSyntaxUID",
        "SOPClassUID",
        "Modality",
        "PatientName",
        "Laterality",
    }
    tags = read_dicom_tags(scans).first().tags
    assert tags.keys() == default_keywords | {
        "FileMetaInformationGroupLength",
        "PatientAge",
        "00091001",
    }
    assert (tags["PatientAge"], tags["00091001"]) == ("061Y", "private")
    assert read_dicom_tags(scans, ["00091001"]).first().tags == {"00091001": "private"}
    with pytest.raises(ValueError, match="Modalty"):
        read_dicom_tags(scans, ["Modalty"])


def test_large_packed_table_is_read_without_a_shuffle(spark, sample_study, monkeypatch):
    monkeypatch.setattr(files, "SMALLEST_SPLIT_BYTES", 1)
    headers_df = read_dicom_catalog(
        files.open_files(spark, f"{sample_study}/archive_objects.parquet")
    )
    assert "Exchange" not in plan_of(headers_df)


def test_failed_write_preserves_original_and_leaves_no_partial_file(
    tmp_path, monkeypatch
):
    original_upload = storage._upload

    def fail_after_partial_upload(filesystem, path, content):
        original_upload(filesystem, path, content[:1])
        raise OSError("disk full")

    storage.write_file(f"{tmp_path}/a/image", b"old")
    monkeypatch.setattr(storage, "_upload", fail_after_partial_upload)
    with pytest.raises(OSError, match="disk full"):
        storage.write_file(f"{tmp_path}/a/image", b"new")
    assert read_folder(tmp_path) == {"a/image": b"old"}


def test_remote_storage_uses_pyarrow_filesystem(tmp_path, monkeypatch):
    fake_s3 = fs.SubTreeFileSystem(str(tmp_path), fs.LocalFileSystem())
    monkeypatch.setitem(storage._connections, "s3://bucket", (fake_s3, "bucket"))
    storage.write_file("s3a://bucket/a b/c%20.gz", b"bytes")
    assert read_folder(tmp_path) == {"bucket/a b/c%20.gz": b"bytes"}
    assert storage.read_file("s3a://bucket/a b/c%20.gz") == b"bytes"
    assert [entry[:3] for entry in storage.list_folder("s3a://bucket")] == [
        ("a b", True, None)
    ]
    assert [entry[:3] for entry in storage.list_folder("s3a://bucket/a b")] == [
        ("c%20.gz", False, 5)
    ]


@pytest.mark.parametrize("name", ["../x", "/x", "a//b", "a/./b", ""])
def test_path_join_rejects_unsafe_names(name):
    with pytest.raises(ValueError):
        storage.join("/data", name)


def test_escaped_labels_are_unique_and_round_trip(spark):
    labels = [
        *awkward.LABELS,
        "a%2Fb",
        "%-",
        ".",
        "c:\\d",
        "nul\0",
        "😀" * 99,
        "😀" * 100,
    ]
    escaped_df = create_small_table(spark, zip(labels), "label string").withColumn(
        "name", escape_segment("label")
    )
    rows = escaped_df.withColumn("back", unescape_segment(F.col("name"))).collect()
    assert len({row.name for row in rows}) == len(labels)
    assert all(
        row.name[0] not in "._"
        and "/" not in row.name
        and len(row.name.encode()) <= 255
        for row in rows
    )
    assert [row.back for row in rows[:-2]] == labels[:-2]


def test_scratch_space_uses_session_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert checkpoint_dir in scratch_folder(spark) != scratch_folder(spark)
    assert all(
        checkpoint_dir in path for path in materialize(spark.range(3)).inputFiles()
    )


def test_output_batches_are_flushed_without_losing_rows(spark, monkeypatch):
    monkeypatch.setattr(tasks, "MAX_BATCH_VALUES", 5)
    input_df = spark.range(0, 6, 1, 1)
    result_df = tasks.flat_map_rows(
        input_df, lambda n: [(bytes(i),) for i in range(n)], ["id"], "data binary"
    )
    assert collect_rows(result_df) == [
        (n, bytes(i)) for n in range(6) for i in range(n)
    ]


def test_sums_vectors_with_tree_aggregation(spark, monkeypatch):
    monkeypatch.setattr(tasks, "MAX_SUMS_PER_TASK", 2)
    assert tasks.sum_over_rows(
        spark.range(0, 100, 1, 7), lambda n: np.array([1, n]), 2
    ).tolist() == [100, 4950]


def test_flat_map_rows_does_not_copy_entire_batch(spark):
    n_rows, file_bytes = 32, 256 * 1024

    def measure_memory(row_id, content):
        # Start tracing after the first batch to exclude the module imports of a new worker.
        if row_id == n_rows:
            tracemalloc.start()
        yield tracemalloc.get_traced_memory()[:1]
        if row_id == 3 * n_rows - 1:
            tracemalloc.stop()

    content = F.rpad(F.col("id").cast("string"), file_bytes, "x").cast("binary")
    memory_df = tasks.flat_map_rows(
        spark.range(0, 3 * n_rows, 1, 1),
        measure_memory,
        ["id", content],
        "n_bytes bigint",
    )
    with settings_changed(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": str(n_rows)}
    ):
        assert (
            max(n_bytes for _, n_bytes in memory_df.collect())
            < 1.5 * n_rows * file_bytes
        )


def test_small_batches_restores_session_config(spark):
    with pytest.raises(KeyError), small_batches(spark):
        raise KeyError
    assert spark.conf.get(BYTES_PER_BATCH_CONF, None) is None
    with settings_changed(spark, {BYTES_PER_BATCH_CONF: "1m"}):
        with small_batches(spark):
            assert spark.conf.get(BYTES_PER_BATCH_CONF) == "1m"
        assert spark.conf.get(BYTES_PER_BATCH_CONF) == "1m"
