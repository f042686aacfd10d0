"""Crash-safe audit trail of all extraction runs that write to one folder.

Each run persists its full audit as a write-ahead plan before writing its first image, and commits it after the last.
If the next run finds an uncommitted plan, it recovers the audit by checking which images exist.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanprep import storage, versions
from scanprep.operators.extraction import IMAGE_METADATA_COLUMNS, SAVED
from scanprep.session import qualify_path
from scanprep.sinks.tables import write_audit
from scanprep.sources.files import file_exists
from scanprep.sources.tables import read_latest_version

STOPPED = "stopped"


class AuditTrail:
    """Manage ``out/audit``: the Parquet table ``rows`` and the ``write_audit`` CSV tables, versioned per run."""

    def __init__(self, spark: SparkSession, out: str):
        self.spark = spark
        self.folder = qualify_path(spark, f"{out}/audit")
        self._rows, self._plan_mark = (
            f"{self.folder}/rows",
            f"{self.folder}/_LATEST_PLAN",
        )

    def begin(self, audit: DataFrame) -> DataFrame:
        """Recover any interrupted run, then write this run's plan and return the stored copy."""
        self.settle()
        return self._store(audit)

    def settle(self) -> None:
        """Recover an interrupted run, if any, by committing an audit of its partial progress."""
        plan_path = self._latest_plan()
        if plan_path is not None and plan_path != versions.latest_version(self._rows):
            self.finish(
                self._store(
                    _build_partial_audit(read_latest_version(self.spark, plan_path))
                )
            )

    def finish(self, audit: DataFrame) -> DataFrame:
        """Commit the audit returned by ``begin``. Call this after its images have been written."""
        group_cols = [name for name in audit.columns if name == "manifest"]
        write_audit(audit, self.folder, F.col("status") == SAVED, group_cols)
        versions.commit(self._latest_plan())
        return audit

    def last_run(self) -> int:
        """Return the latest committed run number, or 0 if there is none."""
        version = versions.latest_version(self._rows)
        return 0 if version is None else versions.version_number(version)

    def read(self, after: int = 0) -> DataFrame:
        """Read the audits of all committed runs later than ``after``, identified by an increasing ``run`` number."""
        runs = [
            read_latest_version(self.spark, version).withColumn(
                "run", F.lit(versions.version_number(version))
            )
            for version in versions.list_committed_versions(self._rows)
            if versions.version_number(version) > after
        ]
        if not runs:
            raise FileNotFoundError(f"{self.folder} holds no finished extraction.")
        return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), runs)

    def _store(self, audit: DataFrame) -> DataFrame:
        version = versions.next_version(self._rows)
        audit.write.parquet(version)
        storage.write_file(
            self._plan_mark, str(versions.version_number(version)).encode()
        )
        return read_latest_version(self.spark, version, audit.schema)

    def _latest_plan(self) -> str | None:
        if not storage.is_file(self._plan_mark):
            return None
        return versions.version_folder(
            self._rows, int(storage.read_file(self._plan_mark))
        )


def _build_partial_audit(plan: DataFrame) -> DataFrame:
    """Set the status to ``stopped`` for files whose images an interrupted run did not write."""
    is_saved = F.col("status") == SAVED
    is_missing = is_saved & ~file_exists("output_path")
    reconciled = plan.withColumn(
        "status", F.when(is_missing, STOPPED).otherwise(F.col("status"))
    )
    return reconciled.withColumns(
        {name: F.when(is_saved, F.col(name)) for name in IMAGE_METADATA_COLUMNS}
    )
