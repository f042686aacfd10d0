"""Test that streaming results match batch results despite out-of-order input and a replayed micro-batch."""

import os
from collections import Counter, defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from scanprep.operators.catalog import eye_counts
from scanprep.operators.evaluation import EVALUATION_KEYS, confusion_cells
from scanprep.queries.labels_sql import FIRST_LABELS
from scanprep.sources.files import from_packed_table
from scanprep.sources.tables import load_table
from scanprep.streaming import jobs
from scanprep.streaming.archive import start_catalog_stream, read_audit, read_catalog
from scanprep.streaming.catalog import SCAN_TYPE_COLUMNS
from scanprep.streaming.runner import (
    LARGE_STATE_SETTINGS,
    MAX_FILE_AGE,
    read_inbox,
    start,
)
from tests.support import brute_force as brute
from tests.support import builders
from tests.support.checks import (
    assert_same_rows,
    read_folder,
    run_sql,
    settings_changed,
    write_folder,
)

OLD_TIMESTAMP = 1_000_000_000


@pytest.fixture
def replay(spark, awkward_study, tmp_path):
    """Stream a table as three files in descending key order, simulating a crash before the second micro-batch commits."""

    def run_with_replay(table_name, job, **options):
        table = pq.read_table(f"{awkward_study}/{table_name}.parquet")
        table = table.sort_by([(table.column_names[0], "descending")])
        input_dir = tmp_path / "inbox"
        output_dir = tmp_path / "out"
        row_offsets = [0, len(table) // 2, len(table) - 4, len(table)]
        input_dir.mkdir()

        def write_input_file(index):
            pq.write_table(
                table[row_offsets[index] : row_offsets[index + 1]],
                input_dir / f"{index}.parquet",
            )

        write_input_file(0)
        write_input_file(1)
        job(spark, str(input_dir), str(output_dir), files_per_batch=1, **options)
        for commit_file in ("1", ".1.crc"):
            (output_dir / "_progress/commits" / commit_file).unlink()
        write_input_file(2)
        os.utime(input_dir / "2.parquet", (OLD_TIMESTAMP, OLD_TIMESTAMP))
        return job(spark, str(input_dir), str(output_dir), files_per_batch=1, **options)

    return run_with_replay


def test_catalog_stream_matches_batch(awkward_study, replay):
    assert_same_rows(
        replay("archive_objects", jobs.stream_catalog).drop("error"),
        brute.catalog(awkward_study),
    )


def test_catalog_stream_supports_binary_file_source(spark, tmp_path):
    input_dir = write_folder(tmp_path / "scans", {"a.dcm": builders.make_dicom()})
    schema = "path string, modificationTime timestamp, length bigint, content binary"
    files_df = from_packed_table(
        spark.readStream.format("binaryFile").schema(schema).load(input_dir)
    )
    start_catalog_stream(files_df, f"{tmp_path}/out").awaitTermination()
    assert_same_rows(
        read_catalog(spark, f"{tmp_path}/out").select("filename", "route"),
        [("a.dcm", "opt_image")],
    )


def test_late_arriving_lower_key_overwrites_image(
    spark, awkward_study, replay, tmp_path
):
    manifest_df = replay("archive_objects", jobs.stream_images, image_format="png")
    audit_df = read_audit(spark, f"{tmp_path}/out")
    expected = brute.bucket_audit(awkward_study)
    assert_same_rows(
        audit_df.select("path", "status", "height", "width", "rgb_md5"), expected
    )
    expected_digests = {
        path: md5 for path, status, *_, md5 in expected if status == "saved"
    }
    assert_same_rows(manifest_df.select("path", "rgb_md5"), expected_digests.items())
    actual_digests = [
        brute.md5(brute.decode_png(content))
        for content in read_folder(tmp_path / "out/images").values()
    ]
    assert sorted(actual_digests) == sorted(expected_digests.values())


def test_summary_stream_matches_batch(spark, awkward_study, replay):
    scans_by_type = (
        load_table(spark, awkward_study, "scan_catalog")
        .fillna("Unknown", SCAN_TYPE_COLUMNS)
        .groupBy(SCAN_TYPE_COLUMNS)
    )
    expected_df = scans_by_type.agg(
        F.count("*"), *eye_counts(), F.count_distinct("patient_id")
    )
    assert_same_rows(replay("scan_catalog", jobs.stream_summary), expected_df)
    assert all(spark.conf.get(key, None) is None for key in LARGE_STATE_SETTINGS)


def test_better_match_replaces_stored_label(awkward_study, replay, no_broadcast):
    labelled_df = replay(
        "scan_catalog",
        jobs.stream_labels,
        label_lines=f"{awkward_study}/label_lines.parquet",
    )
    assert_same_rows(
        labelled_df, run_sql(FIRST_LABELS, awkward_study).drop_columns("laterality")
    )


def test_hourly_audit_windows_use_utc_regardless_of_session_time_zone(
    spark, awkward_study, replay
):
    outcome_counts = defaultdict(Counter)
    for record in {
        row["audit_id"]: row for row in brute.table(awkward_study, "audit_rows")
    }.values():
        is_saved = record["has_pixel_array"] and (
            record["modality"],
            record["ndim"],
        ) in (("OPT", 3), ("OP", 2))
        outcome = (
            "skipped"
            if record["filename"] is None
            else "saved" if is_saved else "rejected"
        )
        outcome_counts[record["run_name"], record["logged_at"].replace(minute=0)][
            outcome
        ] += 1
    with settings_changed(spark, {"spark.sql.session.timeZone": "Asia/Kathmandu"}):
        hourly_df = replay("audit_rows", jobs.stream_progress)
    expected = [
        (
            *group_key,
            counts.total(),
            counts["skipped"],
            counts["saved"],
            counts["rejected"],
        )
        for group_key, counts in outcome_counts.items()
    ]
    assert_same_rows(hourly_df, expected)


def test_confusion_matrix_stream_matches_batch(spark, awkward_study, replay):
    confusion_df = confusion_cells(
        load_table(spark, awkward_study, "model_outputs"), 20, EVALUATION_KEYS, ks=()
    )
    expected_df = confusion_df.withColumn("loss_sum", F.col("loss_sum") / F.col("n"))
    assert_same_rows(
        replay("model_outputs", jobs.stream_confusion, num_classes=20), expected_df
    )


@pytest.mark.parametrize(
    "settings, expected", [({}, ["new", "old"]), ({MAX_FILE_AGE: "30d"}, ["new"])]
)
def test_old_files_are_ignored_only_when_max_file_age_is_set(
    spark, tmp_path, settings, expected
):
    input_dir = write_folder(tmp_path / "inbox", {})
    output_dir = str(tmp_path / "out")
    for name, timestamps in (("new", None), ("old", (OLD_TIMESTAMP, OLD_TIMESTAMP))):
        pq.write_table(pa.table({"name": [name]}), f"{input_dir}/{name}.parquet")
        os.utime(f"{input_dir}/{name}.parquet", timestamps)
        with settings_changed(spark, settings):
            writer = read_inbox(spark, input_dir, "name string").writeStream.option(
                "path", f"{output_dir}/rows"
            )
        start(spark, writer, output_dir, interval=None).awaitTermination()
    assert_same_rows(spark.read.parquet(f"{output_dir}/rows"), zip(expected))
