"""Spark session setup and concurrent execution of independent Spark actions."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"

# These settings do not affect results. The reader batch size is small because a single delivery
# can be a megabyte. The discovery threshold lets the driver list ten years of monthly partitions,
# which is faster than launching a Spark job to list them.
DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. The master and resource settings are left to ``spark-submit``."""
    builder = SparkSession.builder.appName("subtally")
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


@contextmanager
def splits_of_at_most(spark: SparkSession, size: int) -> Iterator[None]:
    """Temporarily cap the session's input splits at ``size`` bytes."""
    if spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes() <= size:
        yield
        return
    previous_size = spark.conf.get(MAX_PARTITION_BYTES_KEY)
    spark.conf.set(MAX_PARTITION_BYTES_KEY, size)
    try:
        yield
    finally:
        spark.conf.set(MAX_PARTITION_BYTES_KEY, previous_size)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently so that small jobs do not leave the cluster idle.

    Returns results in input order. If an action fails, its error is raised after all have finished.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
