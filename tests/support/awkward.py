"""A small study dataset of edge cases. All patients, diseases and corrupt files are synthetic."""

import itertools
import random
from datetime import datetime, timedelta, timezone

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from scanprep.schemas import STUDY_TABLES
from tests.support import builders as b

START = datetime(2023, 3, 26, tzinfo=timezone.utc)
LABELS = ["Alpha", "alpha", "Beta, mild", "a/b", "5% + x", "_hidden", '"Q"', ".."]
LABELS += ["É", "E\N{COMBINING ACUTE ACCENT}", "ｚ", "😀", ""]
PATIENTS = ["007", "7", " 7", "NA", "p1", "P1", "#1", "\\", "süd"]
TRUE_CLASSES = [0, 0, 1, 2, 7, 19, -1, 20, None]
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    'a "b", c',
    "line\nbreak",
    "cr\rlf\r\n",
    '\\"',
    "null",
]
CLASSES = sorted(
    [label for label in LABELS if label not in ("a/b", "..", "")]
    + [f"Class {i}" for i in range(10)]
)


def archive():
    """Return file contents by object key, covering every extraction status."""
    valid_dicom = b.make_dicom(b.make_volume())
    nested_elements = b.encode_element(0x00080060, "CS", "OT") + b.encode_element(
        0x7FE00010, "OB", b"\1\2"
    )
    photo_kwargs = {"modality": "OP", "sop": b.PHOTO_SOP}
    files = {
        "top.dcm": valid_dicom,
        "süd, west/deep/er/a+b %20 [1].DCM": b.make_dicom(
            b.make_volume(4, dtype="<i2"), syntax=b.IMPLICIT, laterality="R\\L"
        ),
        "_hidden/.dot.dcm": b.make_dicom(
            b.make_volume(5, 3, 3, dtype="<u2"), name="Müller^^X", laterality="R"
        ),
        "utf8.dcm": b.make_dicom(
            b.make_volume(),
            name="Müller".encode(),
            extra={0x00080005: ("CS", "ISO_IR 192")},
        ),
        "nested.dcm": b.make_dicom(
            b.make_volume(),
            extra={
                0x00081250: b.encode_sequence(
                    0x00081250, b.encode_sequence(0x00400555, nested_elements)
                )
            },
        ),
        "constant.dcm": b.make_dicom(np.full((2, 2, 2, 1), 7, "u1"), laterality=""),
        "bare.dcm": b.make_dicom(b.make_volume(), sop=None, name=None, laterality=None),
        "photo.dcm": b.make_dicom(b.make_volume(1, 3, 3), **photo_kwargs),
        "photo_stack.dcm": b.make_dicom(b.make_volume(2), **photo_kwargs),
        "photo_colour.dcm": b.make_dicom(b.make_volume(1, samples=3), **photo_kwargs),
        "one_frame.dcm": b.make_dicom(b.make_volume(1)),
        "colour_stack.dcm": b.make_dicom(b.make_volume(samples=3)),
        "report.dcm": b.make_dicom(sop="1.2.840.10008.5.1.4.1.1.66"),
        "lower_case.dcm": b.make_dicom(b.make_volume(), modality="opt", laterality="l"),
        "no_modality.dcm": b.make_dicom(b.make_volume(), modality=None),
        "compressed.dcm": b.make_dicom(b.make_volume(), syntax=b.JPEG_2000),
        "cut_pixels.dcm": valid_dicom[:-4],
        "cut_header.dcm": valid_dicom[:201],
        "empty.dcm": b"",
        "._top.dcm": b"\0\5\x16\7",
        "notes.txt": b"not a scan",
        "scan_dcm": valid_dicom,
        "a/shared.dcm": valid_dicom[:-4],
        "b/shared.dcm": b.make_dicom(b.make_volume(seed=1), name="007"),
        "c/shared.dcm": b.make_dicom(b.make_volume(seed=2), name="7"),
        "d/shared.dcm": valid_dicom[:-4],
        "e/shared.dcm": b"",
    }
    return files | {
        f"many/{i}.dcm": b.make_dicom(b.make_volume(seed=i), name=PATIENTS[i % 2])
        for i in range(64)
    }


def workbooks():
    return {
        "b/second.xlsx": b.workbook(
            [b.record("P1", "Alpha"), b.record("7", "Late"), "stray header"]
        ),
        "a first.xlsx": b.workbook(
            [
                b.record("7", "a/b"),
                b.record("", "Nobody"),
                " ",
                b.record("007", "Alpha"),
            ]
        ),
        "süd.xlsx": b.workbook(
            [b.record("Müller", ""), b.record("P1", "Alpha", "other unit")]
        ),
        "header only.xlsx": b.workbook(),
        "cut.xlsx": b.workbook([b.record("P9", "Lost")])[:-40],
    }


def image_tree():
    def make_png(seed, height=9, width=11, channels=3):
        return b.png(
            b.make_volume(1, height, width, channels, seed=seed)[0],
            filters=(seed % 5, 4, 3),
        )

    files = {
        f"{split}/{label}/{i}.png": make_png(31 * i + 7 * label_index + len(split))
        for split in ("train", "val", "test")
        for label_index, label in enumerate(CLASSES[::2])
        for i in range(2)
    }
    return files | {
        "train/Alpha/deeper/grey.PNG": make_png(1, 5, 7, 1),
        "train/to sort/_x.png": make_png(2),
        "review/alpha/one.png": make_png(3, 1, 1),
        "train/loose.png": make_png(4),
        "train/Alpha/copy.png.tmp": make_png(5),
        "train/Alpha/cut.png": make_png(6)[:-5],
        "val/Only broken/empty.png": b"",
    }


def build_table_rows():
    """Build each table's rows, skewed so one patient has a third of the catalog and one file a third of the audit."""
    rng = random.Random(5)
    choice = rng.choice

    def random_timestamp():
        return START + timedelta(minutes=20 * rng.randrange(12))

    def random_filename():
        return f"{rng.randrange(900)}.{choice(['dcm'] * 8 + ['DCM', 'txt'])}"

    def random_modality_and_sop():
        common_pairs = [("OPT", b.OCT_SOP)] * 8 + [("OP", b.PHOTO_SOP)] * 6
        return choice(
            [
                *common_pairs,
                ("OPT", None),
                ("opt", b.OCT_SOP),
                (None, None),
                ("", "Unknown"),
            ]
        )

    def random_laterality():
        return choice(["L", "R", "B", "RL", "R\\L", "l", "Unknown", "", None])

    def random_patient_id():
        return choice(["000", choice(PATIENTS), choice(PATIENTS + EDGE_CASE_TEXTS)])

    def random_logits():
        values = [float(rng.randrange(-2, 3)) for _ in range(20)]
        edge_cases = [
            values[:-1] + [edge_value]
            for edge_value in (
                None,
                float("nan"),
                float("inf"),
                float("-inf"),
                2000.0,
                -3e38,
            )
        ]
        return choice(
            [values] * 20
            + edge_cases
            + [None, [], values[:5], values + [0.0], [-0.0, 0.0] * 10]
        )

    def make_audit_row(row_id):
        name = choice(
            ["7.dcm", random_filename(), choice([random_filename(), None, ""])]
        )
        header_fields = (
            *random_modality_and_sop(),
            random_laterality(),
            choice(["P^D", "P", "007^D^X", "^D", "", None]),
        )
        log_fields = (row_id, choice("ab"), random_timestamp(), None, name, "Saved")
        return (
            *log_fields,
            *header_fields,
            choice([True, True, False, None]),
            choice([2, 3, -1, None]),
        )

    audit_rows = [make_audit_row(row_id) for row_id in range(300)]
    label_lines = [
        b.record("000", "Beta, mild"),
        b.record("007", "Beta, mild"),
        b.record("NA", ""),
    ]
    label_lines += [
        b.record(choice([*PATIENTS, "", "unscanned"]), choice(LABELS))
        for _ in range(60)
    ]
    label_lines += [None, "", ",,,,", "7,P7,1 |Short|,u", "1,x,a,|\t Padded\xa0|,"]
    label_lines += ["1,x,a,b|(dis(disorder)order),u", "1,y,a,\n|Two\nlines,u"]
    split_rows = [
        (
            choice(["train"] * 5 + ["test", "Train", "old.v2"]),
            choice(["", "dir/"]) + f"{rng.randrange(60)}.dcm",
            random_patient_id(),
        )
        + (
            choice([*LABELS, "Alpha", "Alpha", " Alpha", "x" * 300, None]),
            choice(EDGE_CASE_TEXTS),
            *random_modality_and_sop()[::-1],
            random_laterality(),
        )
        for _ in range(200)
    ]
    evaluations = [
        ("a", 0, "val"),
        ("a", 1, "val"),
        ("a", 1, "test"),
        ("b", 0, "train"),
        ("c", 0, "val"),
    ]
    model_outputs = [
        (
            choice(["7.dcm", random_filename(), random_filename()]),
            *evaluation,
            choice(TRUE_CLASSES),
            random_logits(),
            random_timestamp(),
        )
        for evaluation in evaluations
        for _ in range(60)
    ] + [
        ("x", "single", 0, "val", 3, [0.0] * 20, START),
        ("x", "no valid row", 0, "val", None, None, START),
    ]
    manifest_files = [
        "top.dcm",
        "top.dcm",
        "shared.dcm",
        "photo.dcm",
        "cut_header.dcm",
        "cut_header.dcm",
        "notes.txt",
        "7.dcm",
    ]
    manifest_files += [
        "absent.dcm",
        "TOP.dcm",
        " top.dcm",
        "../top.dcm",
        "a/shared.dcm",
        "",
        None,
    ]
    existing_images = {
        f"{i}.dcm": b.png(b.make_volume(1, seed=i)[0]) for i in range(45)
    }
    existing_images |= {"3.dcm": b"", "photo.dcm": b"", "report.dcm": b"x"}
    languages = ["a"] * 60 + ["b"] * 40 + ["c"] * 29 + ["", None] * 35
    return {
        "archive_objects": [
            (key, random_timestamp(), content) for key, content in archive().items()
        ],
        "manifest_rows": [
            (-i, *entry)
            for i, entry in enumerate(itertools.product(("op", "opt"), manifest_files))
        ],
        "scan_catalog": [
            (
                i,
                random_filename(),
                random_patient_id(),
                *random_modality_and_sop()[::-1],
                random_laterality(),
                random_timestamp(),
            )
            for i in range(-5, 1200)
        ],
        "audit_rows": audit_rows + audit_rows[:40] + audit_rows[:1] * 60,
        "label_lines": [(3 * i, raw) for i, raw in enumerate(label_lines)][::-1],
        "label_workbooks": [
            (path, START, content) for path, content in workbooks().items()
        ],
        "label_aliases": [
            ("Alpha", "alpha"),
            ("alpha", "A"),
            ("Beta, mild", "A"),
            ("Unused", "U"),
        ],
        "split_rows": split_rows
        + split_rows[:20]
        + [("unlabelled", "1.dcm", *[None] * 6)],
        "slice_images": [
            (f"{name}_middle_slice_rgb.png", START, content)
            for name, content in existing_images.items()
        ],
        "tree_images": list(image_tree().items()),
        "model_head": [
            (name, rng.random(), [rng.gauss(0, 1) for _ in range(64)])
            for name in CLASSES[::-1]
        ],
        "model_outputs": model_outputs + model_outputs[:30],
        "documents": [(i, "same", lang, None, 4) for i, lang in enumerate(languages)],
    }


def write_study(output_dir, rows_by_table):
    """Write every study table as Parquet; tables missing from ``rows_by_table`` are written empty."""
    for name, ddl in STUDY_TABLES.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        records = [
            dict(zip(schema.names, row, strict=True))
            for row in rows_by_table.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)
