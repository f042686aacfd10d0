"""Tests for the catalog, label, balance and image operators, with hand-computed results. All records are synthetic."""

import itertools
import unicodedata

import numpy as np
import pytest
from pyspark.sql import functions as F

from scanprep import schemas
from scanprep.functions.text import format_count_with_percent
from scanprep.operators import balance, catalog, extraction, images, labels, profiling
from scanprep.queries import archive
from scanprep.sources.files import from_packed_table, scan_files
from scanprep.sources.images import decode_images, label_by_folder
from scanprep.sources.tables import create_small_table
from tests.support import awkward, builders
from tests.support.brute_force import parse_record
from tests.support.checks import assert_same_rows, collect_rows, write_folder

RECORDS = {
    "1,P1,['a', '10 |Alpha (disorder)|'],u": "Alpha",
    "2,P2,['a', '11 |Beta, mild (disorder)|'],u": "Beta, mild",
    "3,P3,['a', '12 |Healthy (finding)|'],u": "Healthy (finding)",
    "4,P4,['a, b', '13 |Gamma’s sign|'],u": "Gamma’s sign",
    "5,P5,a,14 |Delta,u": "Delta",
    "6,P|6,a|b,|Zeta, eta,u|v": "Zeta, eta",
    "7,P7,a,||,u": "",
    "8,P8,['a', 'no bars'],u|v": None,
    "9,P9,15 |Epsilon|,u": None,
    "10": None,
}


@pytest.fixture
def tree(spark):
    files = from_packed_table(
        create_small_table(
            spark, awkward.image_tree().items(), "path string, content binary"
        )
    )
    return label_by_folder(files)


def test_parses_label_records(spark):
    parsed = labels.parse_labels(create_small_table(spark, zip(RECORDS), "raw string"))
    assert dict(collect_rows(parsed.select("raw", "label"))) == RECORDS


def test_parser_matches_reference_for_all_short_delimiter_combinations(spark):
    records = [
        "".join(chars)
        for n in range(10)
        for chars in itertools.product(",|a", repeat=n)
    ]
    parsed = labels.parse_labels(create_small_table(spark, zip(records), "raw string"))
    assert set(collect_rows(parsed)) == {(raw, *parse_record(raw)) for raw in records}


def test_all_unicode_whitespace_is_stripped(spark):
    spaces = "\t\n\v\f\r\x85" + "".join(
        c for c in map(chr, range(0x10000)) if unicodedata.category(c)[0] == "Z"
    )
    lines = create_small_table(
        spark,
        [(builders.record("P", f"{spaces}a b\N{ZERO WIDTH SPACE}{spaces}"),)],
        "raw string",
    )
    assert labels.parse_labels(lines).first().label == "a b\N{ZERO WIDTH SPACE}"


def test_first_label_without_row_ids(spark):
    scans = create_small_table(
        spark,
        [("f", "P", None, None, "R"), ("f", "P", None, None, "L")],
        schemas.CATALOG_FIELDS,
    )
    diagnoses = create_small_table(
        spark, [(2, "P", "Alpha", "u"), (1, "P", "Zeta", "u")], schemas.DIAGNOSES
    )
    assert collect_rows(
        labels.first_label_per_file(scans, diagnoses).select("laterality", "label")
    ) == [("L", "Zeta")]


def test_laterality_counts_value_counts_and_row_lookup(spark):
    df = create_small_table(
        spark, zip(["L", "R", "RL", "B", "B", "", None]), "laterality string"
    )
    assert collect_rows(catalog.laterality_counts(df)) == [(2, 1)]
    assert collect_rows(profiling.value_counts(df, "laterality", dropna=False))[:3] == [
        ("B", 2),
        (None, 1),
        ("", 1),
    ]
    lookup_df = catalog.lookup_rows(df, "laterality", ["B", "B", "X"])
    assert_same_rows(lookup_df, [("B", True), ("B", True), ("X", False)])


def test_suffix_filter_projection_and_skip_existing(spark):
    files = create_small_table(
        spark, zip(["a.dcm", "b.DCM", "cxdcm", "dcm"]), "filename string"
    )
    assert collect_rows(catalog.filter_suffix(files, case_sensitive=True)) == [
        ("a.dcm",)
    ]
    assert collect_rows(catalog.filter_suffix(files, invert=True)) == [
        ("cxdcm",),
        ("dcm",),
    ]
    projected = catalog.project_fields(
        files, ["filename", "modality"], {"modality": "?"}, {"filename": "name"}
    )
    assert projected.first().asDict() == {"name": "a.dcm", "modality": "?"}
    existing = create_small_table(
        spark, [("a.dcm_middle_slice_rgb.png",)], "filename string"
    )
    assert collect_rows(
        extraction.skip_existing(catalog.filter_suffix(files), existing, "png")
    ) == [("b.DCM",)]


def test_name_collisions_match_for_folder_and_table_sources(
    spark, awkward_study, tmp_path
):
    folder_collisions = catalog.find_name_collisions(
        scan_files(spark, write_folder(tmp_path, awkward.archive()))
    )
    assert_same_rows(
        folder_collisions, archive.archive_name_collisions(spark, awkward_study)
    )


def test_caption_percentages_round_half_up_at_any_magnitude(spark):
    counts = create_small_table(
        spark,
        [(1, 16), (29, 100), (0, 0), (10**18, 3 * 10**18)],
        "n bigint, total bigint",
    )
    captions = [
        text
        for (text,) in counts.select(
            format_count_with_percent(F.col("n"), F.col("total"))
        ).collect()
    ]
    assert captions == ["1 (6.3%)", "29 (29.0%)", "0 (0.0%)", f"{10**18} (33.3%)"]


def test_label_distribution_with_missing_split_and_duplicate_short_names(spark):
    df = create_small_table(
        spark,
        [("train", label) for label in [*"bbba", None]],
        "split_name string, label string",
    )
    distribution = balance.label_distribution(
        df, splits=["train", "val"], mapping={"a": "z", "b": "z"}
    )
    expected = [
        ("train", "a", "z", 1, 4, 25.0, 0.0, 12.5, 25.0, "1 (25.0%)"),
        ("train", "b", "z", 3, 4, 75.0, 25.0, 62.5, 100.0, "3 (75.0%)"),
        *(("val", label, "z", 0, 0, 0.0, 0.0, 0.0, 0.0, None) for label in "ab"),
    ]
    assert_same_rows(distribution, expected)


def test_class_rank_is_null_without_train_split(spark):
    df = create_small_table(spark, [("val", "a")], "split_name string, label string")
    ranked = balance.rank_classes(balance.class_split_matrix(df, splits=["val", "x.y"]))
    assert_same_rows(
        balance.unpivot_class_split_matrix(ranked, ["val", "x.y"]),
        [("a", None, "val", 1), ("a", None, "x.y", 0)],
    )


def test_apply_transforms_returns_only_originals_by_default(tree):
    results = images.apply_transforms(tree)
    assert {name for (name,) in results.select("transform").collect()} == {
        "Original",
        None,
    }
    assert_same_rows(results.drop("transform"), decode_images(tree))


def test_in_place_transform_always_receives_unmodified_image(tree):
    def brighten(image, _):
        return np.add(image, 1, out=image)

    variants = images.augment(tree.limit(1), brighten, copies=3)
    assert variants.count() == 3 and variants.select("rgb").distinct().count() == 1
