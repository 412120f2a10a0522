"""Run streaming jobs indefinitely, until available input is processed, or as a replay of historical data."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from quillgauge.operators.ranking import split_by_range
from quillgauge.sources.storage import create_scratch_folder, scratch_scope
from quillgauge.sources.store import Batch, Store, Table


@dataclass(frozen=True)
class StreamJob:
    """A configured streaming job. Each run resumes from the checkpoint in the job's output folder.

    `wind_up` is a finalization callback invoked once the stream has caught up.
    """

    writer: DataStreamWriter
    result: Callable[[], DataFrame]
    wind_up: Callable[[], object] = lambda: None

    def start(self, every: str = "1 minute") -> StreamingQuery:
        """Start the query with the given processing-time trigger interval."""
        return self.writer.trigger(processingTime=every).start()

    def catch_up(self) -> DataFrame:
        """Process all available input, stop, and return the stored result."""
        self.writer.trigger(availableNow=True).start().awaitTermination()
        self.wind_up()
        return self.result()


def create_store_job(
    stream_df: DataFrame,
    output: str,
    tables: list[Table],
    write_batch: Callable[[Batch, DataFrame], object] | None = None,
) -> StreamJob:
    """Create a job that commits each micro-batch to a store exactly once. Its result is the first table.

    Without `write_batch`, the stream's new or updated rows are written to that table unchanged.
    """
    store = Store(stream_df.sparkSession, output, *tables)

    def add_rows(batch: Batch, batch_df: DataFrame) -> None:
        batch.add(tables[0], batch_df)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(store.spark):
            is_new = store.apply(
                f"stream-{batch_id}", write_batch or add_rows, batch_df
            )
        if not is_new:
            # Already committed before a restart. Spark must still execute the batch to update its state store.
            batch_df.write.format("noop").mode("append").save()

    writer = stream_df.writeStream.outputMode("update").option(
        "checkpointLocation", f"{output}/progress"
    )
    return StreamJob(writer.foreachBatch(process_batch), lambda: store.read(tables[0]))


def replay(
    history_df: DataFrame,
    order_col: Column,
    job_factory: Callable[[DataFrame], StreamJob],
    n_batches: int = 3,
) -> DataFrame:
    """Replay a stored table through a streaming job in ascending order of the integer column `order_col`.

    This reproduces what the job would have stored had it been running from the start. For jobs that depend on
    arrival order, streaming the table's files directly would not give that result.
    """
    spark = history_df.sparkSession
    staging_path = create_scratch_folder(spark, "replay")
    job = job_factory(spark.readStream.schema(history_df.schema).parquet(staging_path))
    for batch_df in split_by_range(history_df, order_col, n_batches).values():
        batch_df.write.mode("append").parquet(staging_path)
        job.catch_up()
    return job.result()
