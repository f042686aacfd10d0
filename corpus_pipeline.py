"""Build training shards from raw documents: ``spark-submit corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER``.

Each stage consumes the full output of the previous one, and all but the last preserve the schema. See the
operators' docstrings for how nulls, blank text and duplicate rows are handled. Empty input gives empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from scanprep.llm import settings
from scanprep.llm.decontamination import drop_contaminated
from scanprep.llm.mixing import resample
from scanprep.llm.near_duplicates import drop_near_duplicates
from scanprep.llm.quality import drop_low_quality, fit_quality_model
from scanprep.llm.sharding import assign_shards, write_shards
from scanprep.session import build_session, materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a quality classifier on the documents and drop those it rejects, including null and blank text."""
    return drop_low_quality(docs, fit_quality_model(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest-id row of each near-duplicate cluster. Unrelated texts with a shared or null id are all kept."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain at least half of any benchmark item in ``sf_dir``."""
    return drop_contaminated(docs, settings.load(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the training mix. Upsampled documents appear once per epoch, so ids may repeat downstream."""
    return resample(docs, settings.training_mix())


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``size``, ``shard`` and ``slot`` columns. Each epoch's copy of a document is assigned independently."""
    return assign_shards(docs, settings.shard_dimensions(), settings.N_SHARDS)


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = settings.load(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn a corpus folder's documents into training shards."
    )
    parser.add_argument("corpus_folder")
    parser.add_argument("output_folder")
    arguments = parser.parse_args()
    write_shards(run(build_session(), arguments.corpus_folder), arguments.output_folder)
