"""Helpers to bound memory use in Python Spark tasks and disk use in multi-step jobs."""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from itertools import groupby, starmap

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from subtally.storage.scratch import scratch_scope

CHUNK_BYTES = 1024 * 1024

# These settings do not affect results. Arrow batches only need to fit a few chunks, and both the
# executor and its Python worker hold each batch off-heap.
WORKSPACE_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 * CHUNK_BYTES),
}

Chunk = list[tuple]


def _read_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int
) -> Iterator[Chunk]:
    for batch in batches:
        step = max(
            1, math.ceil(batch.num_rows / max(1, round(batch.nbytes / chunk_bytes)))
        )
        for start in range(0, batch.num_rows, step):
            yield list(
                zip(
                    *(column.to_pylist() for column in batch.slice(start, step).columns)
                )
            )


def _map_stream(
    df: DataFrame,
    func: Callable[[Iterator[Chunk]], Iterable[Iterable[tuple]]],
    schema: str,
    chunk_bytes: int,
) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in func(_read_chunks(batches, chunk_bytes)):
            columns = [
                pa.array(values, field.type)
                for values, field in zip(zip(*rows), arrow_schema)
            ]
            if columns:
                yield pa.record_batch(columns, schema=arrow_schema)

    return df.mapInArrow(process_batches, schema)


def map_chunks(
    df: DataFrame,
    func: Callable[[Chunk], Iterable[tuple]],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` to chunks of row tuples, each roughly ``chunk_bytes`` in size."""
    return _map_stream(df, lambda chunks: map(func, chunks), schema, chunk_bytes)


def map_rows(df: DataFrame, func: Callable[..., tuple], schema: str) -> DataFrame:
    """Map each row to one output row, passing its values to ``func`` as positional arguments."""
    return map_chunks(df, lambda chunk: starmap(func, chunk), schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[Chunk], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each group of rows. The caller must ensure that group sizes are bounded.

    Unlike ``applyInPandas``, this sends many small groups to Python in one batch. Groups are range
    partitioned, because hash partitioning could place several of the largest in the same task.
    """
    key_indices = [df.columns.index(key) for key in keys]

    def get_key(row: tuple) -> list:
        return [row[index] for index in key_indices]

    def process_groups(chunks: Iterator[Chunk]) -> Iterator[Iterable[tuple]]:
        pending: Chunk = []
        for chunk in chunks:
            *complete, pending = [
                list(group) for _, group in groupby(pending + chunk, get_key)
            ]
            yield [row for group in complete for row in func(group)]
        if pending:
            yield func(pending)

    sorted_df = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    return _map_stream(sorted_df, process_groups, schema, CHUNK_BYTES)


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Open a :func:`scratch_scope` that deletes each step's shuffle files once it is materialized.

    Later steps read the materialized table, so only one step's shuffle files are on disk at a time.
    """

    def apply_settings(settings: Mapping[str, str]) -> None:
        for name, value in settings.items():
            spark.conf.set(name, value)

    original_settings = {name: spark.conf.get(name) for name in WORKSPACE_SETTINGS}
    apply_settings(WORKSPACE_SETTINGS)
    try:
        with scratch_scope() as persist_result:
            yield persist_result
    finally:
        apply_settings(original_settings)
