"""Tests for inference with a user-supplied model and fine-tuning of the pretrained transformer."""

import tracemalloc

import numpy as np
import pytest
from scanprep.plans import classification
from scanprep.sources.tables import read_table
from tests.support import builders
from tests.support import brute_force as brute
from tests.support.checks import assert_same_rows

onnxruntime = pytest.importorskip("onnxruntime")


@pytest.fixture(scope="module")
def pretrained(sample_study):
    return (
        f"{sample_study}/vision_checkpoint.parquet",
        f"{sample_study}/vision_weights.parquet",
    )


@pytest.fixture(scope="module")
def plain_network(sample_study):
    """Return the checkpoint's class names and a function that computes the logits for a single image."""
    [checkpoint] = brute.table(sample_study, "vision_checkpoint")
    session = onnxruntime.InferenceSession(checkpoint["network"])

    def compute_logits(image):
        pixels = np.float32(np.moveaxis(brute.resize_image(image), 2, 0)[None] / 255)
        return np.float64(session.run(["logits"], {"pixels": pixels})[0][0])

    return checkpoint["class_names"], compute_logits


def test_every_object_is_classified_or_skipped_with_reason(
    spark, study, pretrained, plain_network, tmp_path
):
    classes, compute_logits = plain_network
    expected = {}
    for key, scan in reversed(brute.scans(study).items()):
        if scan.status(["OPT"]) == "saved" and scan.sop == builders.OCT_SOP:
            image = np.reshape(scan.middle()[1], (*scan.pixels.shape[1:3], 1)).repeat(
                3, axis=2
            )
            probabilities = brute.softmax(compute_logits(image))
            prediction = (
                probabilities.tolist(),
                classes[probabilities.argmax()],
                probabilities.max(),
            )
            expected[brute.base(key)] = (
                brute.base(key),
                key,
                scan.patient,
                scan.laterality or "",
                *prediction,
            )
    actual = classification.classify_archive(
        spark, f"{study}/archive_objects.parquet", pretrained[0], str(tmp_path)
    )
    assert_same_rows(actual, expected.values(), tolerance=1e-4)
    unscored = read_table(
        spark, f"{tmp_path}/not_scored", "path string, reason string"
    ).dropna()
    assert_same_rows(
        unscored.select("path").union(actual.select("path")),
        zip(brute.read_files_table(study, "archive_objects")),
    )
