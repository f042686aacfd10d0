"""Brute-force reference implementations that process one file at a time and share no code with the library."""

import hashlib
import io
import math
import struct
import zipfile
import zlib
from collections import Counter
from functools import cache
from xml.dom import minidom

import numpy as np
import pyarrow.parquet as pq

from tests.support.builders import (
    EXPLICIT,
    IMPLICIT,
    OCT_SOP,
    UNDEFINED_LENGTH,
    png_filter_predictor,
)

PIXEL_DATA_TAG = 0x7FE00010


@cache
def table(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def read_files_table(data_dir, name):
    """Read a table of files into a dict of path to content, sorted by path."""
    return dict(
        sorted(
            (next(iter(row.values())), row["content"]) for row in table(data_dir, name)
        )
    )


def base(path):
    return path.rsplit("/", 1)[-1]


def md5(data):
    return hashlib.md5(data if isinstance(data, bytes) else data.tobytes()).hexdigest()


def is_dicom(name):
    return name is not None and name.lower().endswith(".dcm")


class ReferenceDicomFile:
    """A DICOM file parsed by recursive descent."""

    def __init__(self, data):
        self.elements = {}
        try:
            assert data[128:134] == b"DICM\2\0"
            self._parse(data, 132, self.elements)
            self.readable = True
        except (AssertionError, struct.error):
            self.elements, self.readable = {}, False
        self.modality, self.sop = self.text(0x00080060), self.text(0x00080016)
        self.name, self.laterality = self.text(0x00100010), self.text(0x00200060)
        self.patient = (self.name or "").split("^")[0]
        self.frames, self.samples = int(self.text(0x00280008) or 1), self.number(
            0x00280002
        )
        self.pixels = self._pixels()

    def _parse(self, data, offset, elements):
        is_top_level = elements is self.elements
        while not (is_top_level and offset == len(data)):
            group, element_number = struct.unpack_from("<HH", data, offset)
            tag = group << 16 | element_number
            if group == 0xFFFE or (group != 2 and self.text(0x00020010) == IMPLICIT):
                header_format = "<4xI"
            else:
                header_format = (
                    "<8xI"
                    if data[offset + 4 : offset + 6]
                    in (b"OB", b"OW", b"SQ", b"UN", b"UT")
                    else "<6xH"
                )
            (length,), offset = struct.unpack_from(
                header_format, data, offset
            ), offset + struct.calcsize(header_format)
            if tag in (0xFFFEE00D, 0xFFFEE0DD):
                break
            elements[tag] = (
                b"" if length == UNDEFINED_LENGTH else data[offset : offset + length]
            )
            if is_top_level and tag == PIXEL_DATA_TAG:
                break
            offset = (
                self._parse(data, offset, {})
                if length == UNDEFINED_LENGTH
                else offset + length
            )
            assert offset <= len(data)
        return offset

    def text(self, tag):
        encoding = (
            "utf-8" if self.elements.get(0x00080005) == b"ISO_IR 192" else "latin-1"
        )
        return (
            self.elements[tag].decode(encoding).rstrip(" \0")
            if tag in self.elements
            else None
        )

    def number(self, tag):
        return int.from_bytes(self.elements.get(tag, b""), "little")

    def _pixels(self):
        shape = (
            self.frames,
            self.number(0x00280010),
            self.number(0x00280011),
            self.samples,
        )
        bits = self.number(0x00280100)
        pixel_data = self.elements.get(PIXEL_DATA_TAG, b"")
        is_supported = self.text(0x00020010) in (IMPLICIT, EXPLICIT) and bits in (8, 16)
        if is_supported and 0 < math.prod(shape) * bits <= 8 * len(pixel_data):
            return np.ndarray(
                shape, f"<{'ui'[self.number(0x00280103) == 1]}{bits // 8}", pixel_data
            )
        return None

    def middle(self):
        """Return the middle frame's raw pixel values and the same values min-max normalised to 0-255."""
        values = self.pixels[self.frames // 2].ravel().tolist()
        low, high = min(values), max(values)
        return values, [
            math.floor((v - low) / (high - low) * 255) if high > low else 0
            for v in values
        ]

    def picture(self):
        return *self.pixels.shape[1:3], md5(
            bytes(v for v in self.middle()[1] for _ in range(3))
        )

    def status(self, modalities=("OPT", "OP")):
        if not self.readable:
            return "error"
        if self.modality not in modalities:
            return "wrong_modality"
        if PIXEL_DATA_TAG not in self.elements:
            return "no_pixels"
        if self.samples > 1 or (self.modality == "OPT") != (self.frames > 1):
            return "wrong_rank"
        return "error" if self.pixels is None else "saved"

    def catalog_fields(self):
        if not self.readable:
            return (None,) * 4
        values = (self.sop, self.modality, self.laterality)
        return self.patient, *(
            "Unknown" if value is None else value for value in values
        )

    def route(self):
        route_by_modality = {
            "OP": "op",
            "OPT": "opt_image" if self.sop == OCT_SOP else "opt_other",
        }
        return (
            route_by_modality.get(self.modality, "unrouted")
            if self.readable
            else "error"
        )


@cache
def scans(data_dir):
    """Parse the ``.dcm`` objects into a dict keyed and sorted by object key."""
    return {
        key: ReferenceDicomFile(content)
        for key, content in read_files_table(data_dir, "archive_objects").items()
        if is_dicom(key)
    }


def catalog(data_dir):
    return [
        (key, base(key), *scan.catalog_fields(), scan.route())
        for key, scan in scans(data_dir).items()
    ]


def archive_summary(data_dir):
    readable = [scan for scan in scans(data_dir).values() if scan.readable]
    eye_counts = Counter(
        next((side for side in "LR" if side in (scan.laterality or "")), None)
        for scan in readable
    )
    totals = {
        "objects": len(table(data_dir, "archive_objects")),
        "dicom_files": len(scans(data_dir)),
        "unreadable": len(scans(data_dir)) - len(readable),
        "left_eye": eye_counts["L"],
        "right_eye": eye_counts["R"],
        "patients": len({scan.patient for scan in readable}),
    }
    group_counts = Counter()
    for _, sop, modality, _ in map(ReferenceDicomFile.catalog_fields, readable):
        group_counts.update(
            [("modality", modality, None), ("sop_class", modality, sop)]
        )
    return [(metric, None, None, n) for metric, n in totals.items()] + [
        (*key, n) for key, n in group_counts.items()
    ]


def frame_stats(data_dir):
    return [
        (
            key,
            index,
            index == scan.frames // 2,
            frame.min(),
            frame.max(),
            frame.mean(dtype=float),
        )
        for key, scan in scans(data_dir).items()
        for index, frame in enumerate(() if scan.pixels is None else scan.pixels)
    ]


def saved_keys(data_dir, modalities=("OPT", "OP")):
    """Map each basename to its lowest object key with status ``saved``."""
    return {
        base(key): key
        for key, scan in reversed(scans(data_dir).items())
        if scan.status(modalities) == "saved"
    }


def picture_if_saved(scan, status):
    return scan.picture() if status == "saved" else (None, None, None)


def bucket_audit(data_dir):
    rows, saved = [], set()
    for key in read_files_table(data_dir, "archive_objects"):
        scan = scans(data_dir).get(key)
        status = (
            "not_dicom"
            if scan is None
            else "already_exists" if base(key) in saved else scan.status()
        )
        rows.append((key, status, *picture_if_saved(scan, status)))
        if status == "saved":
            saved.add(base(key))
    return rows


def manifest_audit(data_dir):
    min_key_by_name = {
        base(key): key
        for key in reversed(read_files_table(data_dir, "archive_objects"))
    }
    rows, saved = [], set()
    for line_id, manifest, name in sorted(
        tuple(row.values()) for row in table(data_dir, "manifest_rows")
    ):
        scan = scans(data_dir).get(min_key_by_name.get(name))
        status = (
            "not_dicom"
            if not is_dicom(name)
            else "error" if scan is None else scan.status()
        )
        status = "already_exists" if (manifest, name) in saved else status
        rows.append(
            (
                line_id,
                manifest,
                name,
                min_key_by_name.get(name),
                status,
                *picture_if_saved(scan, status),
            )
        )
        if status == "saved":
            saved.add((manifest, name))
    return rows


def resumed_images(data_dir):
    existing_images = read_files_table(data_dir, "slice_images")
    results = {
        name: ("new", scans(data_dir)[key].picture()[2])
        for name, key in saved_keys(data_dir).items()
    }
    for name in map(base, scans(data_dir)):
        if f"{name}_middle_slice_rgb.png" in existing_images:
            results[name] = (
                "kept",
                md5(existing_images[f"{name}_middle_slice_rgb.png"]),
            )
    return [(name, *values) for name, values in results.items()]


def parse_record(raw):
    fields = (raw or "").split(",")
    term = ",".join(fields[3:-1]).replace("(disorder)", "")
    return (
        (True, fields[1], term.split("|")[1].strip(), fields[-1])
        if "|" in term
        else (False, None, None, None)
    )


def workbook_records(data_dir):
    def get_text(node):
        return "".join(
            t.firstChild.data for t in node.getElementsByTagName("t") if t.firstChild
        )

    rows = []
    for path, content in read_files_table(data_dir, "label_workbooks").items():
        if not zipfile.is_zipfile(io.BytesIO(content)):
            continue
        archive = zipfile.ZipFile(io.BytesIO(content))
        parts = {
            base(name): minidom.parseString(archive.read(name)).getElementsByTagName
            for name in archive.namelist()
        }
        targets = {
            r.getAttribute("Id"): r.getAttribute("Target")
            for r in parts["workbook.xml.rels"]("Relationship")
        }
        for cell in parts[
            base(targets[parts["workbook.xml"]("sheet")[0].getAttribute("r:id")])
        ]("c"):
            value = "".join(v.firstChild.data for v in cell.getElementsByTagName("v"))
            is_shared = cell.getAttribute("t") == "s"
            raw = (
                get_text(parts["sharedStrings.xml"]("si")[int(value)])
                if is_shared
                else get_text(cell) or value
            )
            cell_ref = cell.getAttribute("r")
            if raw and cell_ref[0] == "A" and cell_ref != "A1":
                rows.append(
                    (path, int(cell_ref[1:]), len(rows), raw, *parse_record(raw))
                )
    return rows


def quotas(label_counts, ratios=(0.7, 0.15, 0.15)):
    """Return the train, val and test row counts for each label in a stratified split."""

    def allocate(counts, holdout_fraction):
        total = sum(counts.values())
        target_size = total - math.ceil(holdout_fraction * total)
        shares = {
            label: divmod(count * target_size, total or 1)
            for label, count in counts.items()
        }
        n_unallocated = target_size - sum(quotient for quotient, _ in shares.values())
        rounded_up_labels = sorted(
            shares, key=lambda label: (-shares[label][1], label)
        )[:n_unallocated]
        return {
            label: quotient + (label in rounded_up_labels)
            for label, (quotient, _) in shares.items()
        }

    train = allocate(label_counts, 1 - ratios[0])
    val = allocate(
        {label: n - train[label] for label, n in label_counts.items()},
        1 - ratios[1] / (sum(ratios[1:]) or 1),
    )
    return {
        label: (train[label], val[label], n - train[label] - val[label])
        for label, n in label_counts.items()
    }


def tree_summary(data_dir):
    first_label = {
        patient: label
        for *_, patient, label, _ in reversed(workbook_records(data_dir))
        if patient
    }
    oct_scans = {
        base(key): scan
        for key, scan in reversed(scans(data_dir).items())
        if scan.route() == "opt_image"
    }
    labelled = [
        (first_label[scan.patient], scan)
        for scan in oct_scans.values()
        if scan.patient in first_label
    ]
    label_counts = Counter(label for label, _ in labelled)
    image_counts = Counter(
        label for label, scan in labelled if scan.status() == "saved"
    )
    split_sizes = quotas(
        {label: n for label, n in label_counts.items() if label and n >= 30}
    )
    return [
        (
            label,
            n,
            *(
                (*split_sizes[label], image_counts[label], n - image_counts[label])
                if label in split_sizes
                else [0] * 5
            ),
        )
        for label, n in label_counts.items()
    ]


def placed_images(data_dir):
    images = read_files_table(data_dir, "slice_images")
    rows = set()
    for row in table(data_dir, "split_rows"):
        name = f"{base(row['filename'])}_middle_slice_rgb.png"
        status = (
            "no_label"
            if not row["label"]
            else "copied" if name in images else "missing"
        )
        rows.add(
            (
                row["split_name"],
                row["label"],
                name,
                status,
                md5(images[name]) if status == "copied" else None,
            )
        )
    return rows


def decode_png(data):
    """Decode a PNG to a height x width x 3 uint8 array, or return None if its signature or IEND chunk is missing."""
    if not (data.startswith(b"\x89PNG") and data[-8:-4] == b"IEND"):
        return None
    width, height, _, colour_type = struct.unpack_from(">IIBB", data, 16)
    channels = 3 if colour_type == 2 else 1
    compressed = b""
    offset = 8
    while offset < len(data):
        length, chunk_type = struct.unpack_from(">I4s", data, offset)
        compressed += (
            data[offset + 8 : offset + 8 + length] if chunk_type == b"IDAT" else b""
        )
        offset += 12 + length
    scanlines = [[0] * channels * (width + 1)]
    for filter_type, *residuals in (
        np.frombuffer(zlib.decompress(compressed), "u1").reshape(height, -1).tolist()
    ):
        line, prev_line = [0] * channels, scanlines[-1]
        for x, residual in enumerate(residuals):
            predictor = (
                png_filter_predictor(
                    filter_type, line[x], prev_line[x + channels], prev_line[x]
                )
                if filter_type
                else 0
            )
            line.append((residual + predictor) % 256)
        scanlines.append(line)
    return (
        np.array(scanlines, "u1")[1:, channels:]
        .reshape(height, width, channels)
        .repeat(3 // channels, 2)
    )


@cache
def pictures(data_dir):
    """Return the decoded images of the dataset tree keyed by path, skipping invalid files."""
    files = read_files_table(data_dir, "tree_images")
    png_paths = [
        path for path in files if path.count("/") >= 2 and path.lower().endswith(".png")
    ]
    return {
        path: image
        for path in png_paths
        if (image := decode_png(files[path])) is not None
    }


def image_states(data_dir):
    existing_images = read_files_table(data_dir, "slice_images")
    rows = []
    source_keys = {
        f"{name}_middle_slice_rgb.png": key
        for name, key in saved_keys(data_dir).items()
    }
    for name in existing_images.keys() | source_keys.keys():
        content, key = existing_images.get(name), source_keys.get(name)
        image = None if content is None else decode_png(content)
        if image is None:
            rows.append(
                (
                    name,
                    key,
                    *(
                        (None, None, "missing")
                        if content is None
                        else (len(content), None, "damaged")
                    ),
                )
            )
        else:
            matches_source = key and scans(data_dir)[key].picture() == (
                *image.shape[:2],
                md5(image),
            )
            state = "current" if matches_source else "stale" if key else "no_source"
            rows.append((name, key, len(content), md5(image), state))
    return rows


def held_out_paths(data_dir):
    return [path for path in pictures(data_dir) if path.startswith(("val/", "test/"))]


def label_of(path):
    return path.split("/")[1]


def class_indexes(data_dir):
    return {
        label: i
        for i, label in enumerate(sorted(set(map(label_of, pictures(data_dir)))))
    }


def indexed_images(data_dir):
    index_by_label = class_indexes(data_dir)
    return [
        (
            path,
            *path.split("/")[:2],
            index_by_label[label_of(path)],
            *image.shape[:2],
            md5(image),
        )
        for path, image in pictures(data_dir).items()
    ]


@cache
def model_inputs(data_dir):
    def average_pool(image):
        rows, columns = (8 * np.arange(size) // size for size in image.shape[:2])
        patches = [
            image[rows == y][:, columns == x] for y in range(8) for x in range(8)
        ]
        return np.array([patch.mean() / 255 if patch.size else 0 for patch in patches])

    return {path: average_pool(image) for path, image in pictures(data_dir).items()}


def model(data_dir):
    classes, bias, weights = zip(
        *sorted(tuple(row.values()) for row in table(data_dir, "model_head"))
    )
    return list(classes), np.array(bias), np.array(weights)


def cross_entropy(logits, targets):
    return float(
        np.mean(
            np.logaddexp.reduce(logits, axis=1)
            - logits[np.arange(len(targets)), targets]
        )
    )


def load_examples(data_dir, split):
    classes = model(data_dir)[0]
    paths = [
        path
        for path in pictures(data_dir)
        if path.startswith(f"{split}/") and label_of(path) in classes
    ]
    return np.array([model_inputs(data_dir)[p] for p in paths]), np.array(
        [classes.index(label_of(p)) for p in paths]
    )


def softmax(logits):
    return np.exp(logits - np.logaddexp.reduce(logits, axis=-1, keepdims=True))


def metrics(logits, targets):
    """Return loss, top1, top2 and macro-averaged accuracy, sensitivity, specificity, precision, g_mean, f1, mcc, auc."""
    order = np.argsort(-logits, axis=1, kind="stable")
    scores = np.float32(softmax(logits))
    class_metrics = []
    aucs = []
    for k in range(logits.shape[1]):
        confusion = Counter(zip(targets == k, order[:, 0] == k))
        tp = confusion[True, True]
        fp = confusion[False, True]
        fn = confusion[True, False]
        tn = confusion[False, False]
        mcc_denom = math.sqrt((tp + fp) * (tp + fn) * (tn + fp) * (tn + fn))
        ratios = [(tp + tn, len(targets)), (tp, tp + fn), (tn, tn + fp), (tp, tp + fp)]
        ratios += [
            np.sqrt([tp * tn, (tp + fn) * (tn + fp)]),
            (2 * tp, 2 * tp + fp + fn),
            (tp * tn - fp * fn, mcc_denom),
        ]
        class_metrics.append(
            [
                numerator / denominator if denominator else 0
                for numerator, denominator in ratios
            ]
        )
        if (
            pairwise_signs := np.sign(
                scores[targets == k, k, None] - scores[targets != k, k]
            )
        ).size:
            aucs.append((pairwise_signs.mean(dtype=float) + 1) / 2)
    top_k = [(order[:, :k] == targets[:, None]).any(axis=1).mean() for k in (1, 2)]
    return (
        cross_entropy(logits, targets),
        *top_k,
        *np.mean(class_metrics, axis=0),
        np.mean(aucs) if aucs else None,
    )


def split_metrics(data_dir):
    """Return n, loss, top1, top2 and macro-averaged sensitivity, specificity, precision, f1 and mcc for each split."""
    classes, bias, weights = model(data_dir)
    rows = []
    for split in {
        path.split("/")[0] for path in pictures(data_dir) if label_of(path) in classes
    }:
        inputs, targets = load_examples(data_dir, split)
        values = metrics(inputs @ weights.T + bias, targets)
        rows.append((split, len(targets), *values[:3], *values[4:7], *values[8:10]))
    return rows


def resize_image(image):
    rows, columns = (
        [position * size // 224 for position in range(224)] for size in image.shape[:2]
    )
    return image[np.ix_(rows, columns)]


def finetuning_history(data_dir, epochs):
    classes, bias, weights = model(data_dir)
    (train, train_targets), (val, val_targets) = load_examples(
        data_dir, "train"
    ), load_examples(data_dir, "val")
    history = []
    for epoch in range(epochs + 1):
        logits = train @ weights.T + bias
        val_logits = val @ weights.T + bias
        accuracy = float(np.mean(val_logits.argmax(axis=1) == val_targets))
        history.append(
            (
                epoch,
                cross_entropy(logits, train_targets),
                cross_entropy(val_logits, val_targets),
                accuracy,
            )
        )
        errors = softmax(logits) - np.eye(len(classes))[train_targets]
        bias = bias - 0.005 * errors.mean(axis=0)
        weights = weights - 0.005 * (errors.T @ train / len(train) + 0.05 * weights)
    return history
