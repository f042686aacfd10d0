"""Tests for non-UTF-8 filenames and paginated object store listings, using a mock store with synthetic keys."""

import bisect
import hashlib
import os
import tracemalloc
from datetime import datetime, timezone
from types import SimpleNamespace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from scanprep import storage
from scanprep.operators import ordering
from scanprep.plans import catalog, extraction
from scanprep.sources import files
from scanprep.sources.key_ranges import build_balanced_ranges, list_range
from scanprep.sources.tables import create_small_table
from tests.support import builders
from tests.support.checks import collect_rows, written_tables

ROOT = "s3a://bucket/scans/"


def mock_paginated_s3(keys):
    """Return a boto3 mock whose ``list_objects_v2`` paginates over the given keys under ``ROOT``."""
    keys = sorted(["other/key", "scans2", "scans/", *(f"scans/{key}" for key in keys)])
    metadata = {"Size": 3, "LastModified": datetime(2023, 1, 1, tzinfo=timezone.utc)}

    def list_objects_v2(**request):
        start = bisect.bisect_right(
            keys, request.get("ContinuationToken", request["StartAfter"])
        )
        page = keys[start : start + request["MaxKeys"]]
        prefix = request["Prefix"]
        prefix_keys = (key for key in page if key.startswith(prefix))
        listed_keys = (
            key
            for key in prefix_keys
            if request.get("Delimiter", "\0") not in key.removeprefix(prefix)
        )
        return {
            "Contents": [{"Key": key, **metadata} for key in listed_keys],
            "IsTruncated": start + len(page) < len(keys),
            "NextContinuationToken": page and page[-1],
        }

    return SimpleNamespace(
        client=lambda _: SimpleNamespace(list_objects_v2=list_objects_v2)
    )


def list_in_passes(keys, keys_per_task, recursive=True, ranges=(("", None),)):
    """List a mock store until no ranges remain, returning the sorted keys and the number of ranges in each pass."""
    listed_keys, range_counts = [], []
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(storage, "boto3", mock_paginated_s3(keys))
        patch.setattr(storage, "KEYS_PER_PAGE", keys_per_task // 2 + 1)
        while ranges:
            range_counts.append(len(ranges))
            rows = [
                row
                for bounds in ranges
                for row in list_range(ROOT, recursive, keys_per_task, *bounds)
            ]
            listed_keys += [path for path, is_range, *_ in rows if not is_range]
            ranges = [
                (path, upper_bound)
                for path, is_range, *_, upper_bound in rows
                if is_range
            ]
    return sorted(listed_keys), range_counts


@settings(deadline=None, derandomize=True, database=None, max_examples=200)
@given(
    st.sets(st.text("ab0/é😀", min_size=1, max_size=5), max_size=60),
    st.integers(1, 6),
    st.booleans(),
)
def test_arbitrary_keys_are_listed_exactly_once(keys, keys_per_task, recursive):
    expected = sorted(
        key for key in keys if not key.endswith("/") and (recursive or "/" not in key)
    )
    assert list_in_passes(keys, keys_per_task, recursive)[0] == expected


@pytest.mark.parametrize(
    "name",
    [lambda n: f"1.2.276.{n}.dcm", lambda n: hashlib.sha1(b"%d" % n).hexdigest()],
)
def test_flat_prefix_is_listed_in_few_passes(name):
    keys = list(map(name, range(100_000)))
    listed_keys, range_counts = list_in_passes(keys, 200)
    assert (
        listed_keys == sorted(keys)
        and len(range_counts) <= 6
        and sum(range_counts) < 12 * len(keys) / 200
    )


def test_listing_task_memory_is_bounded(monkeypatch):
    def measure_peak_bytes(n_keys):
        monkeypatch.setattr(
            storage, "boto3", mock_paginated_s3(f"{n:07}.dcm" for n in range(n_keys))
        )
        tracemalloc.start()
        sum(1 for _ in list_range(ROOT, True, 2000, "", None))
        peak = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        return peak

    assert measure_peak_bytes(300_000) < 1.5 * measure_peak_bytes(3_000)


def test_flat_prefix_listing_is_distributed_across_tasks(spark, monkeypatch):
    keys = [f"{n}.dcm" for n in range(3000)]
    monkeypatch.setattr(storage, "boto3", mock_paginated_s3(keys))
    monkeypatch.setattr(files, "_existing_folder", lambda _, location: location)
    monkeypatch.setattr(files, "ENTRIES_PER_LISTING_TASK", 300)
    with written_tables() as passes:
        listing = files.scan_files(spark, ROOT)
    assert sorted(collect_rows(listing.select("location", "size_bytes"))) == [
        (ROOT + key, 3) for key in sorted(keys)
    ]
    assert 1 < len(passes) <= 4


@pytest.mark.parametrize("max_rows_for_one_task", [0, 10**6])
def test_ranges_from_previous_listing_are_balanced_and_need_one_pass(
    spark, monkeypatch, max_rows_for_one_task
):
    monkeypatch.setattr(ordering, "MAX_ROWS_FOR_ONE_TASK", max_rows_for_one_task)
    keys = [hashlib.sha1(b"%d" % n).hexdigest() for n in range(33_000)]
    ranges_df = build_balanced_ranges(
        create_small_table(spark, zip(keys[:30_000]), "path string"), 1000
    )
    ranges = collect_rows(ranges_df)
    assert ranges_df.rdd.getNumPartitions() == len(ranges) == 41
    assert sorted(lower_bound for lower_bound, _ in ranges) == [
        "",
        *sorted(keys[:30_000])[749::750],
    ]
    assert list_in_passes(keys, 1000, ranges=ranges) == (sorted(keys), [41])


@pytest.mark.parametrize(
    "known, is_current",
    [
        ([f"{n}.dcm" for n in range(900)], True),
        ([], False),
        (
            [
                None,
                "",
                *["5.dcm"] * 500,
                *(f"{prefix}{n}" for prefix in "é\uffee😀" for n in range(250)),
            ],
            False,
        ),
    ],
    ids=["current", "empty", "foreign"],
)
def test_previous_listing_does_not_change_result(spark, monkeypatch, known, is_current):
    keys = [
        *(f"{n}.dcm" for n in range(20, 950)),
        "!first",
        "é/ü",
        "\uffee9",
        "😀1",
        "😀last",
    ]
    monkeypatch.setattr(storage, "boto3", mock_paginated_s3(keys))
    monkeypatch.setattr(files, "_existing_folder", lambda _, location: location)
    monkeypatch.setattr(files, "ENTRIES_PER_LISTING_TASK", 300)
    with written_tables() as passes:
        listing = files.open_files(
            spark, ROOT, known=create_small_table(spark, zip(known), "path string")
        )
    assert sorted(collect_rows(listing.select("path"))) == sorted(zip(keys))
    assert (len(passes) == 1) == is_current


def test_latin_1_filenames_stay_distinct_and_round_trip(spark, tmp_path):
    names = [
        b"M\xfcller.dcm",
        b"M\xf6ller.dcm",
        "Müller.dcm".encode(),
        "M\U0010fffcller.dcm".encode(),
        b"\xc3.dcm",
    ]
    folder = os.fsencode(tmp_path) + b"/archive/s\xfcd"
    os.makedirs(folder)
    for index, name in enumerate(names):
        with open(os.path.join(folder, name), "wb") as file:
            file.write(builders.make_dicom(builders.make_volume(), name=f"P{index}"))

    rows = catalog.catalog_archive(
        spark, f"{tmp_path}/archive", f"{tmp_path}/out"
    ).collect()
    assert sorted(row.patient_id for row in rows) == [
        f"P{index}" for index in range(len(names))
    ]
    assert len({row.filename for row in rows}) == len(names) and "Müller.dcm" in {
        row.filename for row in rows
    }
    args = (
        f"{tmp_path}/out/manifests/opt_image",
        f"{tmp_path}/archive",
        f"{tmp_path}/out",
    )
    for status in ("saved", "already_exists"):
        audit = extraction.extract_manifest(
            spark, *args, image_format="png", trust_index=False
        )
        assert [row.status for row in audit.collect()] == [status] * len(names)
    images = os.listdir(os.fsencode(tmp_path) + b"/out/images")
    assert sorted(images) == sorted(name + b"_middle_slice_rgb.png" for name in names)
