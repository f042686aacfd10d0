"""Predict diagnoses directly from raw scan files, without writing intermediate images."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanprep.functions import scans
from scanprep.functions.names import is_dicom_name
from scanprep.models import ImageModel
from scanprep.networks import read_network
from scanprep.operators.evaluation import decode_logits
from scanprep.operators.extraction import UNDECODABLE
from scanprep.operators.ordering import first_per_key
from scanprep.operators.scoring import BATCH_SIZE, score_pictures
from scanprep.session import materialize
from scanprep.sinks.tables import publish, write_tables
from scanprep.sources.dicom import read_dicom_images
from scanprep.sources.files import open_files


def classify_scans(
    spark: SparkSession,
    archive: str,
    model: ImageModel,
    out: str,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Predict a class for every tomography volume in an archive from its normalized middle frame.

    Volumes are deduplicated by base name, keeping the first in path order. Each frame is scored in the task that
    read it, so only logits are shuffled. Writes ``predictions`` as Parquet, with each scan's ``probabilities``,
    ``predicted_label`` and ``confidence``, and lists every skipped file with its reason in the CSV table
    ``not_scored``. Returns the predictions.
    """
    is_dicom = is_dicom_name("filename")
    reason = F.coalesce(
        F.when(~is_dicom, "not_dicom"),
        F.col("error"),
        scans.rejection_reason(
            [scans.TOMOGRAPHY], (F.col("samples") > 1) | (F.col("frames") == 1)
        ),
        F.when(~scans.is_oct_image().eqNullSafe(True), "wrong_sop_class"),
        F.when(F.isnull("grey"), UNDECODABLE),
    )
    images = read_dicom_images(open_files(spark, archive), [scans.TOMOGRAPHY], is_dicom)
    validated = images.withColumn("reason", reason).withColumn(
        "grey", F.when(F.isnull("reason"), F.col("grey"))
    )
    patient_id = scans.name_part("patient_name", 1).alias("patient_id")
    scored = score_pictures(validated, model, batch_size).fillna("", "laterality")
    scored = materialize(
        scored.select("filename", "path", patient_id, "laterality", "logits", "reason")
    )

    decoded = decode_logits(
        first_per_key(scored.where(F.isnull("reason")), ["filename"], ["path"])
    )
    confidence = F.array_max("probs")
    prediction_cols = {
        "probabilities": F.col("probs"),
        "predicted_label": F.get(
            F.lit(list(model.classes)),
            (F.array_position("probs", confidence) - 1).cast("int"),
        ),
        "confidence": confidence,
    }
    columns = ["filename", "path", "patient_id", "laterality", *prediction_cols]
    predictions = publish(
        decoded.withColumns(prediction_cols).select(columns), f"{out}/predictions"
    )
    skipped = scored.select("path", "reason").join(predictions, "path", "left_anti")
    write_tables(out, not_scored=skipped.fillna("a lower path has its name", "reason"))
    return predictions


def classify_archive(
    spark: SparkSession,
    archive: str,
    checkpoint: str,
    out: str,
    weights: str | None = None,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Predict a diagnosis for every tomography scan in an archive using a saved ONNX model.

    See ``read_network`` for the ``checkpoint`` and ``weights`` tables, and ``classify_scans`` for the outputs.
    """
    return classify_scans(
        spark,
        archive,
        read_network(spark, checkpoint, weights).as_model(),
        out,
        batch_size,
    )
