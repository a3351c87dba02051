"""Streaming table reads and exactly-once micro-batch writes."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from subtally.schemas import Table
from subtally.storage.scratch import scratch_scope
from subtally.storage.store import Draft, TableStore


@dataclass(frozen=True)
class StreamJob:
    """The input, output and trigger settings of a streaming job.

    New Parquet files arrive in ``<input_location>/<table name>.parquet``. With an ``interval``
    such as ``"10 minutes"`` the stream keeps running; otherwise it stops once it has caught up.
    A warehouse supports one writer at a time, so concurrent streams each need their own.
    """

    spark: SparkSession
    input_location: str
    warehouse_location: str
    files_per_batch: int = 10_000
    interval: str | None = None

    def warehouse(self) -> TableStore:
        """Open the warehouse at its latest version."""
        return TableStore(self.spark, self.warehouse_location)

    def read_static(self, table: Table) -> DataFrame:
        """Read an input table as a static DataFrame."""
        return TableStore(self.spark, self.input_location).read(table)

    def read(self, table: Table) -> DataFrame:
        """Read an input table as a stream with its declared schema."""
        # Use a glob so that the path can match either a single file or a folder.
        path = f"{self.input_location.rstrip('/')}/{{{table.name}.parquet}}"
        reader = self.spark.readStream.schema(table.schema)
        return reader.option("maxFilesPerTrigger", self.files_per_batch).parquet(path)

    def start(
        self,
        name: str,
        stream_df: DataFrame,
        process_batch: Callable[[Draft, DataFrame], object],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Start a query that passes each micro-batch to ``process_batch``.

        The batch ID is committed atomically with the tables, which makes writes idempotent: a batch
        that Spark replays after a failure is skipped if it was already committed.
        """

        def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
            # The query ID is tied to the checkpoint; a new checkpoint restarts batch IDs at 0.
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            bookmark_key = f"{name}/{query_id}"
            warehouse = self.warehouse()
            if batch_id <= warehouse.bookmarks.get(bookmark_key, -1):
                # A stateful query must still execute the batch to update its state store.
                batch_df.write.format("noop").mode("append").save()
                return
            with scratch_scope(), warehouse.update() as transaction:
                process_batch(transaction, batch_df)
                transaction.bookmarks[bookmark_key] = batch_id

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            stream_df.writeStream.foreachBatch(commit_batch)
            .outputMode(output_mode)
            .option(
                "checkpointLocation", f"{self.warehouse_location}/_checkpoints/{name}"
            )
            .trigger(**trigger)
            .start()
        )
