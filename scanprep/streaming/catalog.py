"""Streaming queries over catalog rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from scanprep.functions import scans
from scanprep.operators.catalog import eye_counts
from scanprep.operators.labels import first_diagnoses, join_labels
from scanprep.session import materialize
from scanprep.sinks.keyed import KeyedTable
from scanprep.streaming.distinct import upsert_counts, is_new_group, with_batch_time
from scanprep.streaming.runner import start

SCAN_TYPE_COLUMNS = ["modality", "sop_class_uid"]
SUMMARY_SCHEMA = (
    "modality string, sop_class_uid string, n_rows bigint, n_left bigint, n_right bigint, n_patients bigint, "
    "last_batch bigint"
)
LABELLED_SCANS_SCHEMA = (
    "filename string, row_id bigint, patient_id string, label_seq bigint, label string"
)


def start_summary_stream(
    catalog_df: DataFrame, out: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain row, eye and exact distinct patient counts per modality and SOP class in ``running_summary_table``.

    The state store holds one entry with running totals per scan type, and one per scan type and patient.
    """
    timestamped = with_batch_time(catalog_df.fillna(scans.UNKNOWN, SCAN_TYPE_COLUMNS))
    grouped = timestamped.groupingSets(
        [SCAN_TYPE_COLUMNS, [*SCAN_TYPE_COLUMNS, "patient_id"]],
        *SCAN_TYPE_COLUMNS,
        "patient_id",
    )
    counts = grouped.agg(F.count("*").alias("n_rows"), *eye_counts(), is_new_group())

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        # max() selects the scan type's total, which is at least as large as any of its per-patient counts.
        totals = (F.max(name).alias(name) for name in ("n_rows", "n_left", "n_right"))
        new_patient_count = F.count_if(
            F.col("is_new") & F.isnotnull("patient_id")
        ).alias("n_patients")
        summary = batch_df.groupBy(*SCAN_TYPE_COLUMNS).agg(*totals, new_patient_count)
        upsert_counts(
            running_summary_table(batch_df.sparkSession, out),
            summary,
            ["n_patients"],
            batch_id,
        )

    writer = counts.writeStream.outputMode("update").foreachBatch(upsert_batch)
    return start(catalog_df.sparkSession, writer, out, interval, large_state=True)


def running_summary_table(spark: SparkSession, out: str) -> KeyedTable:
    return KeyedTable(spark, f"{out}/summary", SUMMARY_SCHEMA, SCAN_TYPE_COLUMNS)


def start_labelling_stream(
    catalog_df: DataFrame, diagnoses: DataFrame, out: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert each OCT file's earliest diagnosis into ``labelled_scans_table``; earlier matches take precedence."""
    earliest_diagnoses = materialize(
        first_diagnoses(diagnoses.select("patient_id", "label_seq", "label"))
    )

    def label_batch(batch_df: DataFrame, _: int) -> None:
        labelled_scans_table(batch_df.sparkSession, out).upsert(
            join_labels(batch_df, earliest_diagnoses)
        )

    oct_scans = catalog_df.where(scans.is_oct_image()).select(
        "filename", "row_id", "patient_id"
    )
    return start(
        catalog_df.sparkSession,
        oct_scans.writeStream.foreachBatch(label_batch),
        out,
        interval,
    )


def labelled_scans_table(spark: SparkSession, out: str) -> KeyedTable:
    return KeyedTable(
        spark,
        f"{out}/labelled",
        LABELLED_SCANS_SCHEMA,
        ["filename"],
        prefer=["label_seq", "row_id"],
    )
