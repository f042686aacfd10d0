"""Streaming queries over packed scan files; see ``sources.files.from_packed_table``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from scanprep import schemas
from scanprep.formats.pictures import choose_format
from scanprep.operators import extraction
from scanprep.operators.catalog import catalog_files
from scanprep.session import materialize
from scanprep.sinks.keyed import KeyedTable
from scanprep.sources.files import file_exists
from scanprep.streaming.runner import start


def start_catalog_stream(
    files: DataFrame, out: str, interval: str | None = None
) -> StreamingQuery:
    """Start a stream that appends each incoming DICOM file to the catalog exactly once."""
    writer = (
        catalog_files(files)
        .writeStream.format("parquet")
        .option("path", f"{out}/catalog")
    )
    return start(files.sparkSession, writer, out, interval)


def read_catalog(spark: SparkSession, out: str) -> DataFrame:
    """Read the catalog written so far by ``start_catalog_stream``."""
    return spark.read.schema(schemas.CATALOG).parquet(f"{out}/catalog")


def start_extraction_stream(
    files: DataFrame,
    out: str,
    image_format: str | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Extract images to ``out/images``, keeping the lowest eligible path per filename regardless of arrival order.

    Each image is written before its row in ``image_receipts_table``, so a micro-batch replayed after a restart
    writes only the images that have no receipt. A receipt can only exist if its image does, so a micro-batch
    of new filenames reads no receipts.
    """
    images_dir, image_format = f"{out}/images", choose_format(image_format)

    def extract_batch(batch_df: DataFrame, _: int) -> None:
        receipts = image_receipts_table(batch_df.sparkSession, out)
        evaluated = extraction.evaluate_files(batch_df, images_dir, image_format)
        candidates = materialize(
            extraction.select_saved_image_records(evaluated).withColumn(
                "is_taken", file_exists("output_path")
            )
        )
        existing = receipts.read(matching=candidates.where("is_taken")).select(
            "filename", F.col("path").alias("held_by")
        )
        updates = candidates.join(existing, "filename", "left").where(
            F.isnull("held_by") | (F.col("path") < F.col("held_by"))
        )
        extraction.save_eligible_images(evaluated, images_dir, image_format, updates)
        receipts.upsert(updates)
        _verdicts_table(batch_df.sparkSession, out).upsert(evaluated)

    return start(
        files.sparkSession, files.writeStream.foreachBatch(extract_batch), out, interval
    )


def image_receipts_table(spark: SparkSession, out: str) -> KeyedTable:
    """Return the table that records each image saved by ``start_extraction_stream`` and its source scan path."""
    return KeyedTable(
        spark,
        f"{out}/receipts",
        extraction.SAVED_IMAGE_SCHEMA,
        ["filename"],
        prefer=["path"],
    )


def read_audit(spark: SparkSession, out: str) -> DataFrame:
    """Return one audit row per object processed by ``start_extraction_stream``, matching an equivalent batch run."""
    return extraction.build_audit(
        _verdicts_table(spark, out).read(), image_receipts_table(spark, out).read()
    )


def _verdicts_table(spark: SparkSession, out: str) -> KeyedTable:
    return KeyedTable(spark, f"{out}/verdicts", extraction.FILE_STATUS_SCHEMA, ["path"])
