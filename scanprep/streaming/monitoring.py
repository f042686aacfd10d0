"""Running counts over audit rows and model outputs. Late rows update the stored aggregate for their group."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from scanprep.operators.audit import hourly_progress, outcome
from scanprep.operators.evaluation import EVALUATION_KEYS, confusion_cells
from scanprep.sinks.keyed import KeyedTable
from scanprep.streaming.distinct import upsert_counts, is_new_group, with_batch_time
from scanprep.streaming.runner import start

HOURLY_COUNT_COLUMNS = ["n_visits", "n_skipped", "n_saved", "n_rejected"]
HOURLY_AUDIT_SCHEMA = f"run_name string, hour_start timestamp, {' bigint, '.join(HOURLY_COUNT_COLUMNS)} bigint, last_batch bigint"
CONFUSION_COUNTS_SCHEMA = "run_name string, epoch int, split_name string, y_true int, y_pred int, n bigint, mean_loss double"


def start_audit_stream(
    audit_df: DataFrame, out: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain visit counts per run and hour in ``hourly_audit_table``, counting each ``audit_id`` once."""
    grouped = with_batch_time(audit_df).groupBy(
        "audit_id", "run_name", "logged_at", outcome().alias("outcome")
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        hourly_counts = hourly_progress(batch_df.where("is_new"))
        upsert_counts(
            hourly_audit_table(batch_df.sparkSession, out),
            hourly_counts,
            HOURLY_COUNT_COLUMNS,
            batch_id,
        )

    writer = (
        grouped.agg(is_new_group())
        .writeStream.outputMode("update")
        .foreachBatch(upsert_batch)
    )
    return start(audit_df.sparkSession, writer, out, interval, large_state=True)


def hourly_audit_table(spark: SparkSession, out: str) -> KeyedTable:
    return KeyedTable(
        spark, f"{out}/hours", HOURLY_AUDIT_SCHEMA, ["run_name", "hour_start"]
    )


def start_predictions_stream(
    predictions_df: DataFrame, num_classes: int, out: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain the count and mean loss per evaluation and confusion matrix cell in ``confusion_counts_table``."""
    cells = confusion_cells(predictions_df, num_classes, EVALUATION_KEYS, ks=())

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        totals = batch_df.withColumn("mean_loss", F.col("loss_sum") / F.col("n"))
        confusion_counts_table(batch_df.sparkSession, out).upsert(totals)

    return start(
        predictions_df.sparkSession,
        cells.writeStream.outputMode("update").foreachBatch(upsert_batch),
        out,
        interval,
    )


def confusion_counts_table(spark: SparkSession, out: str) -> KeyedTable:
    return KeyedTable(
        spark,
        f"{out}/cells",
        CONFUSION_COUNTS_SCHEMA,
        [*EVALUATION_KEYS, "y_true", "y_pred"],
    )
