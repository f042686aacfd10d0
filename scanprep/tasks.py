"""Run Python functions over DataFrame partitions using Arrow, with bounded output batch sizes."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import starmap

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, BinaryType, StructType

MAX_BATCH_ROWS = 10_000
MAX_BATCH_VALUES = 8 * 1024 * 1024
MAX_SUMS_PER_TASK = 256
MAX_SUMMED_VALUES = 32 * 1024 * 1024

PartitionVectorsFn = Callable[[Iterator[tuple]], Iterable[np.ndarray]]


def flat_map_rows(
    df: DataFrame,
    func: Callable[..., Iterable[tuple]],
    input_cols: Sequence[Column | str],
    schema: str,
    drop: Sequence[str] = (),
) -> DataFrame:
    """Call ``func`` with each row's ``input_cols`` values and emit one output row per yielded tuple.

    The tuples populate the columns in ``schema``. All other columns of ``df``, except those in ``drop``, pass
    through without conversion to Python objects. Input values may be entire files, so they are converted one row
    at a time. Output is flushed by size, because one small input row can decode into a large image.
    """
    result_schema = StructType.fromDDL(schema)
    result_types = to_arrow_schema(result_schema).types
    passthrough_cols = [
        name
        for name in df.columns
        if name not in drop and name not in result_schema.names
    ]
    output_cols = passthrough_cols + result_schema.names
    sized_indices = [
        i
        for i, field in enumerate(result_schema)
        if isinstance(field.dataType, (ArrayType, BinaryType))
    ]

    def build_batch(
        batch: pa.RecordBatch, row_indices: list[int], results: list[tuple]
    ) -> pa.RecordBatch:
        indices = pa.array(row_indices)
        passthrough_arrays = [
            column.take(indices) for column in batch.columns[: len(passthrough_cols)]
        ]
        result_arrays = [
            pa.array(values, dtype)
            for values, dtype in zip(zip(*results), result_types, strict=True)
        ]
        return pa.RecordBatch.from_arrays(
            passthrough_arrays + result_arrays, output_cols
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_indices, results, buffered_size = [], [], 0
            for row_index, values in enumerate(
                zip(*batch.columns[len(passthrough_cols) :])
            ):
                for result in func(*[value.as_py() for value in values]):
                    row_indices.append(row_index)
                    results.append(result)
                    for i in sized_indices:
                        buffered_size += 0 if result[i] is None else len(result[i])
                    if (
                        len(results) >= MAX_BATCH_ROWS
                        or buffered_size >= MAX_BATCH_VALUES
                    ):
                        yield build_batch(batch, row_indices, results)
                        row_indices, results, buffered_size = [], [], 0
            if results:
                yield build_batch(batch, row_indices, results)

    inputs = [
        (F.col(c) if isinstance(c, str) else c).alias(f"_argument{i}")
        for i, c in enumerate(input_cols)
    ]
    output_schema = StructType(
        [df.schema[name] for name in passthrough_cols] + result_schema.fields
    ).toNullable()
    return df.select(*passthrough_cols, *inputs).mapInArrow(run, output_schema)


def sum_over_rows(
    df: DataFrame, term: Callable[..., np.ndarray], length: int
) -> np.ndarray:
    """Sum the vectors ``term(*row)`` over all rows; see ``sum_over_tasks``."""
    return sum_over_tasks(df, partial(starmap, term), length)


def sum_over_tasks(
    df: DataFrame, func: PartitionVectorsFn, length: int, n_tasks: int | None = None
) -> np.ndarray:
    """Sum the vectors that ``func`` produces from each partition's rows.

    Uses tree aggregation to bound the number and total size of the partial sums that any process receives.
    Pass ``n_tasks`` if ``df`` involves a shuffle, since asking Spark for the partition count would execute it.
    """

    def compute_partial_sums(
        input_df: DataFrame, vectors_fn: PartitionVectorsFn
    ) -> DataFrame:
        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            rows = (
                row
                for batch in batches
                for row in zip(*(column.to_pylist() for column in batch.columns))
            )
            yield pa.record_batch(
                [[sum(vectors_fn(rows), np.zeros(length)).tobytes()]],
                names=["subtotal"],
            )

        return input_df.mapInArrow(sum_partition, "subtotal binary")

    sums_per_task = max(2, min(MAX_SUMS_PER_TASK, MAX_SUMMED_VALUES // length))
    sums_df, n_sums = (
        compute_partial_sums(df, func),
        n_tasks or df.rdd.getNumPartitions(),
    )
    while n_sums > sums_per_task:
        n_sums = math.ceil(n_sums / sums_per_task)
        sums_df = compute_partial_sums(
            sums_df.repartition(n_sums), partial(starmap, np.frombuffer)
        )
    return sum(
        (np.frombuffer(subtotal) for (subtotal,) in sums_df.collect()), np.zeros(length)
    )
