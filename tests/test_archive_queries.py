"""Tests comparing the scan and workbook queries with brute-force reference implementations."""

from collections import Counter

from scanprep.formats.dicom_tags import REPRESENTATIONS, TAGS
from scanprep.operators import volumes
from scanprep.operators.catalog import filter_suffix
from scanprep.plans.catalog import export_headers
from scanprep.queries import archive, labels
from scanprep.sources.dicom import read_dicom_pixels
from scanprep.sources.files import open_files
from scanprep.sources.tables import read_table
from tests.support import brute_force as brute
from tests.support.checks import assert_same_rows


def readable(study):
    return {key: scan for key, scan in brute.scans(study).items() if scan.readable}


def decodable(study):
    return {
        key: scan for key, scan in brute.scans(study).items() if scan.pixels is not None
    }


def test_dicom_tags_match_reference(spark, study):
    expected = [
        (
            key,
            keyword,
            (
                str(scan.number(TAGS[keyword]))
                if keyword in ("Rows", "Columns")
                else scan.text(TAGS[keyword])
            ),
        )
        for key, scan in readable(study).items()
        for keyword in archive.OVERVIEW_KEYWORDS
        if TAGS[keyword] in scan.elements
    ]
    assert_same_rows(archive.read_dicom_tags(spark, study), expected)


def test_exported_headers_match_reference(spark, study, tmp_path):
    def get_element_values(scan, tag):
        if tag in (TAGS["RelatedSeriesSequence"], TAGS["IconImageSequence"]):
            return None, None
        if tag >> 16 & 1:
            return scan.elements[tag], None
        return scan.elements[tag], (
            str(scan.number(tag)) if REPRESENTATIONS[tag] == b"US" else scan.text(tag)
        )

    keywords = {tag: keyword for keyword, tag in TAGS.items()}
    expected = [
        (
            key,
            f"{tag:08X}",
            keywords.get(tag, f"{tag:08X}"),
            *get_element_values(scan, tag),
        )
        for key, scan in readable(study).items()
        for tag in scan.elements
        if tag >> 16 != 2 and tag != brute.PIXEL_DATA_TAG
    ]
    assert_same_rows(
        export_headers(spark, f"{study}/archive_objects.parquet", str(tmp_path)),
        expected,
    )
    unreadable_df = read_table(
        spark, f"{tmp_path}/unreadable", "path string, error string"
    ).dropna()
    assert_same_rows(
        unreadable_df.select("path"),
        zip(brute.scans(study).keys() - readable(study).keys()),
    )


def test_tag_frequencies_match_reference(spark, study):
    scans = [(scan.catalog_fields()[2], scan) for scan in readable(study).values()]
    file_counts = Counter(modality for modality, _ in scans)
    tag_counts = Counter(
        (modality, tag)
        for modality, scan in scans
        for tag in scan.elements
        if tag >> 16 != 2
    )
    expected = [
        (modality, f"{tag:08X}", n, n / file_counts[modality])
        for (modality, tag), n in tag_counts.items()
    ]
    assert_same_rows(archive.dicom_tag_census(spark, study), expected)


def test_pixel_probe_matches_reference(spark, study):
    def get_array_rank(scan):
        return -1 if scan.pixels is None else 2 + (scan.frames > 1) + (scan.samples > 1)

    expected = [
        (
            key,
            scan.modality,
            scan.sop,
            scan.text(0x00280004) or "",
            brute.PIXEL_DATA_TAG in scan.elements,
            get_array_rank(scan),
        )
        for key, scan in readable(study).items()
    ]
    assert_same_rows(archive.probe_pixels(spark, study), expected)


def test_pixel_stats_match_reference(spark, study):
    expected = [
        (key, *s.pixels.shape, s.pixels.min(), s.pixels.max())
        for key, s in decodable(study).items()
    ]
    assert_same_rows(archive.volume_pixel_stats(spark, study), expected)


def test_volumes_are_read_as_one_row_per_frame(spark, awkward_study):
    frames_df = read_dicom_pixels(
        filter_suffix(open_files(spark, f"{awkward_study}/archive_objects.parquet"))
    )
    scans = decodable(awkward_study).items()
    expected = [
        (key, index, frame.ravel().tolist())
        for key, s in scans
        for index, frame in enumerate(s.pixels)
    ]
    assert_same_rows(frames_df.select("path", "frame_index", "values"), expected)
    assert_same_rows(
        volumes.pixel_stats(frames_df),
        [(key, s.pixels.min(), s.pixels.max()) for key, s in scans],
    )
    assert_same_rows(
        volumes.middle_slice(frames_df).select("path", "values"),
        [(key, s.middle()[0]) for key, s in scans],
    )


def test_middle_slices_match_reference(spark, study):
    greyscale_scans = {
        key: scan for key, scan in decodable(study).items() if scan.samples == 1
    }
    expected = [
        (key, s.frames // 2, *s.pixels.shape[1:3], *s.middle())
        for key, s in greyscale_scans.items()
    ]
    assert_same_rows(archive.middle_slices(spark, study), expected)


def test_rgb_slices_from_array_expressions_match_reference(spark, study):
    def get_rgb_values(scan):
        return [value for value in scan.middle()[1] for _ in range(3 // scan.samples)]

    expected = [
        (
            key,
            s.pixels.min(),
            s.pixels.max(),
            s.frames // 2,
            *s.pixels.shape[1:3],
            get_rgb_values(s),
        )
        for key, s in decodable(study).items()
    ]
    assert_same_rows(archive.volume_rgb_slices(spark, study), expected)


def test_bucket_extraction_matches_reference(spark, study):
    assert_same_rows(
        archive.extract_bucket_images(spark, study), brute.bucket_audit(study)
    )


def test_oct_slices_match_reference(spark, study):
    saved_scans = {
        key: brute.scans(study)[key]
        for key in brute.saved_keys(study, ["OPT"]).values()
    }
    expected = [
        (
            brute.base(key),
            key,
            s.sop,
            s.laterality or "",
            s.name or "",
            s.frames // 2,
            *s.picture(),
        )
        for key, s in saved_scans.items()
    ]
    assert_same_rows(archive.extract_oct_slices(spark, study), expected)


def test_catalog_upsert_matches_reference(spark, study):
    history = sorted(tuple(row.values()) for row in brute.table(study, "scan_catalog"))
    existing = {row[1]: row[2:6] for row in history}
    modified_at_by_key = {
        row["object_key"]: row["modified_at"]
        for row in brute.table(study, "archive_objects")
    }
    keys_oldest_first = sorted(reversed(readable(study)), key=modified_at_by_key.get)
    incoming = {
        brute.base(key): brute.scans(study)[key].catalog_fields()
        for key in keys_oldest_first
    }

    def get_upsert_action(name):
        if name in existing and name in incoming:
            return "unchanged" if existing[name] == incoming[name] else "updated"
        return "kept" if name in existing else "inserted"

    expected = [
        (name, *fields, get_upsert_action(name))
        for name, fields in (existing | incoming).items()
    ]
    assert_same_rows(archive.catalog_upsert(spark, study), expected)


def test_label_delivery_merge_matches_reference(spark, study):
    label_lines = sorted(
        brute.table(study, "label_lines"), key=lambda row: row["label_seq"]
    )
    records = [(*brute.parse_record(row["raw"]), "stored") for row in label_lines]
    records += [(*row[4:], "delivered") for row in brute.workbook_records(study)]
    expected, labels_per_patient = {}, Counter()
    for is_valid, patient, label, unit, source in records:
        if is_valid and patient and (patient, label) not in expected:
            labels_per_patient[patient] += 1
            expected[patient, label] = (
                patient,
                label,
                unit,
                source,
                labels_per_patient[patient],
            )
    assert_same_rows(labels.label_delivery_merge(spark, study), expected.values())
