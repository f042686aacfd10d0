"""Tests for writing and indexing images and reconciling a folder with its archive. Failures are simulated."""

import multiprocessing
import os
import signal

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from scanprep import storage
from scanprep.operators.extraction import skip_existing
from scanprep.operators.tree import resolve_images
from scanprep.plans import extraction
from scanprep.plans.image_index import ImageIndex, reconcile_images, repair_images
from scanprep.sinks.images import ImageFolder, save_images
from scanprep.sources.tables import read_table, create_small_table
from scanprep.tasks import flat_map_rows
from tests.support import brute_force as brute
from tests.support import builders
from tests.support.checks import (
    assert_same_rows,
    plan_of,
    read_folder,
    collect_rows,
    shuffled_columns,
    write_folder,
    snapshot_file_metadata,
    written_tables,
)

SUFFIX = "_middle_slice_rgb.png"
IMAGES_SCHEMA = "image_name string, height int, width int, grey binary"


def scans(scan_ids):
    return {
        f"deep/{n}.dcm": builders.make_dicom(builders.make_volume(seed=n))
        for n in scan_ids
    }


def record_image_lookups(monkeypatch, log_path):
    """Patch ``storage.is_file`` to append the name of each PNG it checks to ``log_path``."""
    original_is_file = storage.is_file

    def logging_is_file(location):
        if location.endswith(".png"):
            with open(log_path, "a") as file:
                file.write(location.rpartition("/")[2] + "\n")
        return original_is_file(location)

    monkeypatch.setattr(storage, "is_file", logging_is_file)


def write_until_killed(folder):
    def crash_during_upload(store, path, content):
        original_upload(store, path, content[:1])
        os.kill(os.getpid(), signal.SIGKILL)

    staging = storage.StagingFolder(folder)
    original_upload = storage._upload
    storage.write_file(f"{folder}/0.dcm{SUFFIX}", b"whole", staging)
    storage._upload = crash_during_upload
    storage.write_file(f"{folder}/1.dcm{SUFFIX}", b"never finished", staging)


def test_states_match_brute_force(spark, study, tmp_path):
    images_dir = write_folder(
        tmp_path / "images", brute.read_files_table(study, "slice_images")
    )
    metadata_before = snapshot_file_metadata(images_dir)
    expected = brute.image_states(study)
    states_df = reconcile_images(
        spark,
        f"{study}/archive_objects.parquet",
        images_dir,
        f"{tmp_path}/it's 100% [out]",
        "png",
    )
    assert_same_rows(states_df, expected)
    assert snapshot_file_metadata(images_dir) == metadata_before
    to_extract = [
        (brute.base(key), key)
        for _, key, *_, state in expected
        if key and state != "current"
    ]
    manifest_df = read_table(
        spark, f"{tmp_path}/it's 100% [out]/to_extract", "filename string, path string"
    )
    assert_same_rows(manifest_df, to_extract)


def test_repair_rewrites_only_corrupt_stale_and_missing_images(spark, tmp_path):
    archive = write_folder(tmp_path / "archive", scans(range(6)))
    output_dir = str(tmp_path)
    images_dir = tmp_path / "images"
    extraction.extract_bucket(spark, archive, output_dir, image_format="png")
    originals = {
        name: brute.decode_png(content)
        for name, content in read_folder(images_dir).items()
    }
    modified = [
        b"",
        builders.png(255 - originals[f"1.dcm{SUFFIX}"]),
        builders.png(originals[f"2.dcm{SUFFIX}"].reshape(3, 2, 3)),
    ]
    modified.append(builders.png(originals[f"3.dcm{SUFFIX}"][:, :, :1], filters=(4,)))
    write_folder(
        images_dir,
        {f"{n}.dcm{SUFFIX}": content for n, content in enumerate(modified)}
        | {"mine.png": modified[1]},
    )
    (images_dir / f"4.dcm{SUFFIX}").unlink()

    with written_tables() as tables:
        states = sorted(
            collect_rows(
                reconcile_images(spark, archive, str(images_dir), output_dir, "png")
            )
        )
    assert [
        state for *_, state in states
    ] == "damaged stale stale current missing current no_source".split()
    assert not any({"grey", "rgb"} & shuffled_columns(table) for table in tables)
    unchanged = {
        path: metadata
        for path, metadata in snapshot_file_metadata(images_dir).items()
        if path.name[0] in "35m"
    }
    assert (
        repair_images(spark, archive, str(images_dir), output_dir, "png").count() == 4
    )
    assert unchanged.items() <= snapshot_file_metadata(images_dir).items()
    assert all(
        np.array_equal(brute.decode_png(read_folder(images_dir)[name]), pixels)
        for name, pixels in originals.items()
    )
    assert repair_images(spark, archive, str(images_dir), output_dir, "png").isEmpty()
    assert_same_rows(
        ImageIndex(spark, output_dir).files().select("filename"),
        zip(read_folder(images_dir)),
    )


@pytest.mark.parametrize("kind", ["folder", "packed", "manifests"])
def test_resumed_run_checks_storage_only_for_unindexed_images(
    spark, tmp_path, monkeypatch, kind
):
    def extract(scan_ids):
        archive = write_folder(tmp_path / f"archive{len(scan_ids)}", scans(scan_ids))
        if kind == "manifests":
            lines = "".join(f"{n},{n}.dcm\n" for n in scan_ids)
            manifests = write_folder(
                tmp_path / "manifests", {"all.csv": f",filename\n{lines}".encode()}
            )
            return extraction.extract_manifests(
                spark, manifests, archive, str(tmp_path), image_format="png"
            )
        if kind == "packed":
            archive += ".parquet"
            create_small_table(
                spark, scans(scan_ids).items(), "path string, content binary"
            ).write.parquet(archive)
        return extraction.extract_bucket(
            spark, archive, str(tmp_path), image_format="png"
        )

    extract(range(20))
    write_folder(
        tmp_path / "images" / ("all" * (kind == "manifests")),
        {f"20.dcm{SUFFIX}": b"from elsewhere"},
    )
    record_image_lookups(monkeypatch, str(tmp_path / "probes"))
    statuses_df = extract(range(22)).select("filename", "status")
    assert_same_rows(
        statuses_df,
        [(f"{n}.dcm", "saved" if n == 21 else "already_exists") for n in range(22)],
    )
    assert sorted((tmp_path / "probes").read_text().split()) == [
        f"20.dcm{SUFFIX}",
        f"21.dcm{SUFFIX}",
    ]


def test_index_is_updated_incrementally_and_not_shuffled(spark, tmp_path, no_broadcast):
    index = ImageIndex(spark, str(tmp_path))
    for scan_ids in (range(5), range(9)):
        extraction.extract_bucket(
            spark,
            write_folder(tmp_path / "archive", scans(scan_ids)),
            str(tmp_path),
            None,
            "png",
        )
    rows = [("train", "a", f"{n}.dcm") for n in range(12)]
    splits_df = create_small_table(
        spark, rows, "split_name string, label string, filename string"
    )
    images_df = index.files()
    with written_tables() as tables:
        pending_df = skip_existing(splits_df, images_df, "png")
    resolved_df = resolve_images(splits_df, images_df, "png")
    for plan in (plan_of(tables[0]), plan_of(resolved_df)):
        index_side = plan[plan.index("LocalTableScan") :]
        assert "Bucketed: true" in index_side and "Exchange" not in index_side
    assert_same_rows(pending_df, rows[9:])
    assert (
        resolved_df.where("found").count() == images_df.count() == 9
        and not spark.catalog.listTables()
    )


def test_deleted_images_are_restored_only_when_trust_index_is_false(spark, tmp_path):
    def extract_and_count_saved(**options):
        audit_df = extraction.extract_bucket(
            spark, archive, str(tmp_path), image_format="png", **options
        )
        return audit_df.where("status = 'saved'").count()

    archive = write_folder(tmp_path / "archive", scans(range(3)))
    assert extract_and_count_saved() == 3
    (tmp_path / f"images/1.dcm{SUFFIX}").unlink()
    assert (extract_and_count_saved(), extract_and_count_saved(trust_index=False)) == (
        0,
        1,
    )


def test_ignores_index_built_for_another_folder(spark, tmp_path):
    archive = write_folder(tmp_path / "archive", scans(range(2)))
    output_dir = str(tmp_path / "out")
    reconcile_images(
        spark,
        archive,
        write_folder(tmp_path / "other", {f"0.dcm{SUFFIX}": b""}),
        output_dir,
        "png",
    )
    write_folder(tmp_path / "out/images", {})
    assert {
        row.status
        for row in extraction.extract_bucket(
            spark, archive, output_dir, None, "png"
        ).collect()
    } == {"saved"}


def test_rerun_after_crash_leaves_only_expected_images(spark, tmp_path):
    process = multiprocessing.get_context("spawn").Process(
        target=write_until_killed, args=[f"{tmp_path}/out/images"]
    )
    process.start()
    process.join()
    assert process.exitcode == -signal.SIGKILL
    archive = write_folder(tmp_path / "archive", scans(range(3)))
    extraction.extract_bucket(spark, archive, f"{tmp_path}/out", image_format="png")
    assert sorted(os.listdir(tmp_path / "out/images")) == [
        f"{n}.dcm{SUFFIX}" for n in range(3)
    ]


def test_writer_removes_staging_files_on_commit_and_abort(spark, tmp_path):
    save_images(
        create_small_table(spark, [("a/b.png", 1, 2, b"\1\2")], IMAGES_SCHEMA),
        f"{tmp_path}/images",
        "png",
    )
    with pytest.raises(Exception, match="does not name a file inside"):
        save_images(
            create_small_table(spark, [("../outside.png", 1, 1, b"\1")], IMAGES_SCHEMA),
            f"{tmp_path}/images",
            "png",
        )
    with pytest.raises(Exception, match="never emptied"):
        create_small_table(spark, [], IMAGES_SCHEMA).write.format(
            ImageFolder.name()
        ).mode("overwrite").save(f"{tmp_path}/images")
    assert os.listdir(tmp_path) == ["images"]
    assert {
        name: brute.decode_png(data).tolist()
        for name, data in read_folder(tmp_path).items()
    } == {"images/a/b.png": [[[1] * 3, [2] * 3]]}


@pytest.fixture(scope="module")
def heavy_archive(spark, tmp_path_factory):
    """Write a packed archive of 48 scans of 1 MB each and return its path."""
    archive_path = f"{tmp_path_factory.mktemp('heavy')}/archive.parquet"
    scan = builders.make_dicom(builders.make_volume(4, 512, 512))
    rows = [(f"{n}.dcm", scan) for n in range(48)]
    pq.write_table(pa.table(list(zip(*rows)), names=["path", "content"]), archive_path)
    return archive_path


def record_batch_sizes(monkeypatch, log_path):
    """Patch the file reader to append the byte size of each Arrow batch sent to Python to ``log_path``."""

    def log_batch_sizes(batches):
        for batch in batches:
            with open(log_path, "a") as file:
                file.write(f"{batch.nbytes}\n")
            yield batch

    def logging_flat_map_rows(df, *args, **kwargs):
        return flat_map_rows(df.mapInArrow(log_batch_sizes, df.schema), *args, **kwargs)

    monkeypatch.setattr("scanprep.sources.files.flat_map_rows", logging_flat_map_rows)


def test_reconcile_reads_packed_archive_in_small_batches(
    spark, heavy_archive, tmp_path, monkeypatch
):
    images_dir = write_folder(tmp_path / "images", {f"0.dcm{SUFFIX}": b""})
    record_batch_sizes(monkeypatch, tmp_path / "sizes")
    states_df = reconcile_images(
        spark, heavy_archive, images_dir, f"{tmp_path}/out", "png"
    )
    assert_same_rows(
        states_df.groupBy("state").count(), [("damaged", 1), ("missing", 47)]
    )
    assert 1e6 < np.loadtxt(tmp_path / "sizes").max() < 8e6


def test_repair_reads_packed_archive_in_small_batches(
    spark, heavy_archive, tmp_path, monkeypatch
):
    images_dir = write_folder(tmp_path / "images", {f"0.dcm{SUFFIX}": b""})
    args = spark, heavy_archive, images_dir, f"{tmp_path}/out", "png"
    reconcile_images(*args)
    record_batch_sizes(monkeypatch, tmp_path / "sizes")
    assert_same_rows(repair_images(*args).groupBy("status").count(), [("saved", 48)])
    assert 1e6 < np.loadtxt(tmp_path / "sizes").max() < 8e6
    assert_same_rows(
        reconcile_images(*args).groupBy("state").count(), [("current", 48)]
    )
