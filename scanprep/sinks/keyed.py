"""Upserts on plain Parquet, with a cost that scales with the size of the change rather than the table."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from scanprep import versions
from scanprep.operators.ordering import first_per_key
from scanprep.session import qualify_path
from scanprep.sinks.tables import write_table
from scanprep.sources.tables import create_empty_table
from scanprep.storage import without_wildcards

COMPACTION_THRESHOLD = 8
MAX_FILTER_KEYS = 1_000


class KeyedTable:
    """A merge-on-read table with one current row per key.

    Each upsert writes its rows as a new part and then commits the list of live parts, so upserts are
    atomic and idempotent. For each key, the row that sorts first by ``prefer`` is kept, with ties going
    to the latest version. Every eight parts of one generation are compacted into a single part of the
    next, which keeps the number of live parts logarithmic in the number of upserts.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        keys: Sequence[str],
        prefer: Sequence[Column | str] = (),
    ):
        self.spark = spark
        self.folder = qualify_path(spark, folder)
        self.keys = list(keys)
        self._stored_schema = StructType.fromDDL(f"{schema}, _version int")
        self._columns = self._stored_schema.names[:-1]
        self._order = [*prefer, -F.col("_version")]

    def upsert(self, df: DataFrame) -> None:
        """Merge ``df`` into the table."""
        parts, to_compact, generation = self._live_parts(), [], 0
        max_parts = COMPACTION_THRESHOLD - 1
        while [g for _, g in parts[-max_parts:]] == [generation] * max_parts:
            parts, to_compact, generation = (
                parts[:-max_parts],
                to_compact + parts[-max_parts:],
                generation + 1,
            )
        version = versions.version_number(versions.next_version(self.folder))
        df = df.select(*self._columns, F.lit(version).alias("_version")).to(
            self._stored_schema
        )
        if to_compact:
            df = df.union(self._scan(to_compact))
        live_parts_json = json.dumps([*parts, (version, generation)])
        new_part = first_per_key(df, self.keys, self._order).sortWithinPartitions(
            *self.keys
        )
        write_table(new_part, self.folder, "parquet", note=live_parts_json)

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Return a snapshot of the current rows, unaffected by later upserts.

        ``matching`` holds values of the first key column and filters rows before deduplication. A small set of
        values is pushed down to Parquet as a predicate, and an empty set skips the scan.
        """
        parts = self._live_parts()
        df = self._scan(parts)
        if matching is not None:
            key = self.keys[0]
            key_values = [
                value for (value,) in matching.select(key).take(MAX_FILTER_KEYS + 1)
            ]
            use_pushdown = len(key_values) <= MAX_FILTER_KEYS
            df = (
                df.where(F.col(key).isin(key_values))
                if use_pushdown
                else df.join(matching, key, "left_semi")
            )
        return (
            first_per_key(df, self.keys, self._order) if len(parts) > 1 else df
        ).select(self._columns)

    def _live_parts(self) -> list[tuple[int, int]]:
        """Return the version number and generation of each live part, oldest first."""
        latest = versions.latest_version(self.folder)
        return json.loads(versions.read_commit_note(latest)) if latest else []

    def _scan(self, parts: Sequence[tuple[int, int]]) -> DataFrame:
        if not parts:
            return create_empty_table(self.spark, self._stored_schema)
        folders = (
            without_wildcards(versions.version_folder(self.folder, version))
            for version, _ in parts
        )
        return self.spark.read.schema(self._stored_schema).parquet(*folders)
