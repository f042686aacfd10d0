"""Tests for reading volumes in parallel by frame range. Scans are synthetic."""

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from scanprep.plans.catalog import profile_frames
from scanprep.sources.dicom import read_dicom_pixels, read_frame_stats, read_pixel_stats
from scanprep.sources.files import scan_files
from scanprep.sources.tables import read_table
from tests.support import brute_force as brute
from tests.support import builders
from tests.support.checks import (
    assert_same_rows,
    collect_rows,
    settings_changed,
    write_folder,
)

VOLUMES = {
    "large.dcm": builders.make_volume(41, 100, 200, dtype="<i2"),
    "few frames.dcm": builders.make_volume(2, 400, 400, samples=3),
    "small.dcm": builders.make_volume(),
}


@pytest.fixture
def small_splits(spark):
    with settings_changed(spark, {"spark.sql.files.maxPartitionBytes": "300000"}):
        yield


@pytest.fixture
def files(spark, tmp_path):
    valid_files = {
        name: builders.make_dicom(pixels) for name, pixels in VOLUMES.items()
    }
    corrupt_files = {"cut.dcm": valid_files["large.dcm"][:-2], "junk": bytes(10**6)}
    return scan_files(spark, write_folder(tmp_path, valid_files | corrupt_files))


def test_profile_frames_matches_brute_force(spark, study, tmp_path):
    assert_same_rows(
        profile_frames(spark, f"{study}/archive_objects.parquet", str(tmp_path)),
        brute.frame_stats(study),
    )


def test_large_volume_is_split_across_partitions(files, small_splits):
    columns = ["path", "frame_index", "min_value", "max_value", "mean_value"]
    rows = collect_rows(
        read_frame_stats(files).select(F.spark_partition_id(), *columns)
    )
    partitions_by_path = defaultdict(set)
    expected = [
        (name, n, f.min(), f.max(), f.mean())
        for name, pixels in VOLUMES.items()
        for n, f in enumerate(pixels)
    ]
    assert_same_rows([row[1:] for row in rows], expected)
    for partition_id, path, *_ in rows:
        partitions_by_path[path].add(partition_id)
    assert (
        len(partitions_by_path["large.dcm"]) >= 4
        and len(partitions_by_path["small.dcm"]) == 1
    )


def test_single_volume_is_partitioned_evenly_across_cores(spark, tmp_path):
    archive = write_folder(
        tmp_path, {"only.dcm": builders.make_dicom(builders.make_volume(64, 512, 512))}
    )
    partition_sizes_df = (
        read_frame_stats(scan_files(spark, archive))
        .groupBy(F.spark_partition_id())
        .count()
    )
    assert [n for _, n in partition_sizes_df.collect()] == [16] * 4


def test_frame_ranges_combine_into_complete_volumes(files, small_splits):
    stats_df = read_pixel_stats(files, with_middle_frame=True).select(
        "path", "frames", "min_value", "max_value", "values"
    )
    expected = [
        (name, len(p), p.min(), p.max(), p[len(p) // 2].ravel().tolist())
        for name, p in VOLUMES.items()
    ]
    assert sorted(collect_rows(stats_df)) == sorted(expected)
    frames = sorted(
        collect_rows(
            read_dicom_pixels(files.where("path = 'large.dcm'")).select(
                "frame_index", "values"
            )
        )
    )
    assert np.array_equal(
        [values for _, values in frames], VOLUMES["large.dcm"].reshape(41, -1)
    )


def test_blank_and_dark_frames_are_reported(spark, tmp_path):
    pixels = builders.make_volume(5, 8, 8)
    degraded = (
        pixels
        * np.uint8([0, 1, 1, 1, 1])[:, None, None, None]
        // np.uint8([1, 1, 20, 1, 1])[:, None, None, None]
    )
    archive = write_folder(
        tmp_path / "in",
        {
            "good.dcm": builders.make_dicom(pixels),
            "bad.dcm": builders.make_dicom(degraded),
        },
    )
    profile_frames(spark, archive, str(tmp_path))
    schema = (
        "path string, frames int, n_blank int, n_dark int, middle_is_usable boolean"
    )
    assert collect_rows(read_table(spark, f"{tmp_path}/doubtful_volumes", schema)) == [
        ("bad.dcm", 5, 1, 1, False)
    ]
