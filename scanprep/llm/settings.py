"""Corpus table loading, and the configuration shared by the predefined queries and the pipeline."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scanprep.llm.mixing import MixConfig, weights_by_value

N_SHARDS = 40

URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)

# Unlisted sources default to the web domain.
SOURCES_OF_DOMAIN = {
    "news": ("src8", "src9", "src10", "src11"),
    "forums": ("src12", "src13", "src14", "src15"),
    "books": ("src16", "src17", "src18", "src19"),
}
DOMAIN_WEIGHTS = {"web": 0.45, "news": 0.2, "forums": 0.15, "books": 0.2}
LANGUAGE_WEIGHTS = {"en": 0.5, "de": 0.17, "fr": 0.17, "es": 0.15}
OTHER_LANGUAGE_WEIGHT = 0.01
BUDGET_SHARE = 0.8
MAX_EPOCHS = 2


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def domain() -> Column:
    """Map a document's source to its domain."""
    cases = (
        F.when(F.col("source").isin(*sources), name)
        for name, sources in SOURCES_OF_DOMAIN.items()
    )
    return F.coalesce(*cases, F.lit("web"))


def training_mix() -> MixConfig:
    """Build the mix config: weighted by domain, then by language, then uniformly across sources."""
    levels = [
        (domain(), weights_by_value(domain(), DOMAIN_WEIGHTS)),
        (
            F.col("lang"),
            weights_by_value(F.col("lang"), LANGUAGE_WEIGHTS, OTHER_LANGUAGE_WEIGHT),
        ),
        (F.col("source"), F.lit(1.0)),
    ]
    return MixConfig(levels, budget_share=BUDGET_SHARE, max_epochs=MAX_EPOCHS)


def shard_dimensions() -> list[Column]:
    """Return the dimensions that shards are clustered by: language, source and log length."""
    return [F.col("lang"), F.col("source"), F.log1p("n_chars")]
