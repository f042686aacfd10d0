"""Look up and run built-in queries by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scanprep.queries import (
    archive,
    audit,
    catalog,
    datasets,
    evaluation,
    images,
    labels,
)


def query(spark: SparkSession, name: str, data_dir: str) -> DataFrame:
    """Run a built-in query, such as dataset_funnel, on a study's data directory."""
    registry = {
        member_name: member
        for module in (archive, audit, catalog, datasets, evaluation, images, labels)
        for member_name, member in vars(module).items()
        if getattr(member, "__module__", None) == module.__name__
        and not member_name.startswith("_")
    }
    if name not in registry:
        raise ValueError(
            f"There is no query {name!r}. Choose from: {', '.join(sorted(registry))}."
        )
    return registry[name](spark, data_dir)
