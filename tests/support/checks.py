"""Test helpers for comparing results and inspecting query plans and directories."""

import contextlib
import math
import re
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter

from scanprep.schemas import STUDY_TABLES


def collect_rows(result):
    """Collect a DataFrame or Arrow table into a list of tuples."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return (
        list(zip(*(column.to_pylist() for column in table.columns)))
        if isinstance(table, pa.Table)
        else list(table)
    )


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that both results have the same rows in any order, comparing floats within ``tolerance``."""
    actual, expected = (
        sorted(map(tuple, collect_rows(result)), key=_sort_key)
        for result in (actual, expected)
    )
    mismatches = [
        (a, e) for a, e in zip(actual, expected) if not _is_close(a, e, tolerance)
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ; first (actual, expected): {mismatches[0]}"
    assert len(actual) == len(expected)


def run_sql(sql, data_dir, tables=STUDY_TABLES):
    with duckdb.connect() as connection:
        for name in tables:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df, sql, data_dir, tables=STUDY_TABLES):
    actual = df.toArrow()
    expected = run_sql(sql, data_dir, tables)
    assert [(f.name, _normalize_type(f.type)) for f in actual.schema] == [
        (f.name, _normalize_type(f.type)) for f in expected.schema
    ]
    assert_same_rows(actual, expected)


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def assert_scalable_plan(df):
    """Assert that the plan has no Cartesian or nested loop join, row-at-a-time Python UDF or unpartitioned window."""
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan_of(df)
    )
    assert not re.search(
        r"Window .*\n(.*Sort .*\n)?.*Exchange SinglePartition", plan_of(df)
    )


def get_shuffle_columns(df):
    """Return the set of input column names for each shuffle in the plan."""
    formatted_plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    exchange_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: \[(.*)\]", formatted_plan
    )
    return [set(re.findall(r"(\w+)#", columns)) for columns in exchange_inputs]


def shuffled_columns(df):
    """Return the names of all columns shuffled anywhere in the plan."""
    return set().union(*get_shuffle_columns(df))


@contextlib.contextmanager
def written_tables():
    """Capture the DataFrames written inside the context so that a job's intermediate plans can be inspected."""
    written_dfs = []

    def spy_on(write_method):
        def wrapper(writer, *args, **kwargs):
            written_dfs.append(writer._df)
            return write_method(writer, *args, **kwargs)

        return wrapper

    patches = {
        name: spy_on(getattr(DataFrameWriter, name)) for name in ("parquet", "save")
    }
    with mock.patch.multiple(DataFrameWriter, **patches):
        yield written_dfs


@contextlib.contextmanager
def settings_changed(spark, settings):
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def write_folder(root, files):
    """Write ``files``, a dict of relative path to bytes, under ``root`` and return the root path."""
    root.mkdir(parents=True, exist_ok=True)
    for path, content in files.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(content)
    return str(root)


def read_folder(root):
    """Read all files under ``root``, including hidden files, into a dict of relative path to bytes."""
    return {
        str(path.relative_to(root)): path.read_bytes()
        for path in Path(root).rglob("*")
        if path.is_file()
    }


def snapshot_file_metadata(root):
    """Return the inode and mtime of each file under ``root``, to detect rewrites even if the content is unchanged."""
    return {
        path: (path.stat().st_ino, path.stat().st_mtime_ns)
        for path in Path(root).rglob("*")
        if path.is_file()
    }


def _normalize_type(arrow_type):
    if pa.types.is_list(arrow_type):
        return f"list of {arrow_type.value_type}"
    return "timestamp" if pa.types.is_timestamp(arrow_type) else str(arrow_type)


def _sort_key(row):
    def format_rounded(value):
        if isinstance(value, (list, tuple)):
            return [format_rounded(item) for item in value]
        return (
            f"{value + 0.0:.5f}".replace("-0.00000", "0.00000")
            if isinstance(value, float)
            else str(value)
        )

    exact_key = [
        (value is None, str(value))
        for value in row
        if not isinstance(value, (float, list))
    ]
    return exact_key, repr(format_rounded(row))


def _is_close(a, b, tolerance):
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and (
            a == b or all(_is_close(x, y, tolerance) for x, y in zip(a, b))
        )
    if isinstance(a, float) and isinstance(b, (int, float)):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
    return a == b
