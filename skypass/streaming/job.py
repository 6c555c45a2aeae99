"""Streaming job runner and sinks. Every job checkpoints under its output directory and resumes from there."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from skypass.session import session_settings
from skypass.streaming.batch_log import BatchCounts, BatchLogger, read_batch_log

_FINAL_PROGRESS_TIMEOUT_SECONDS = 60


@dataclass(frozen=True)
class StreamJob:
    """A streaming query with its ``output`` directory and a ``result`` function that reads the output so far.

    Writers that compute their results inside ``foreachBatch`` report row counts to the batch log via ``own_counts``.
    """

    spark: SparkSession
    output: str
    writer: DataStreamWriter
    result: Callable[[], DataFrame]
    settings: Mapping[str, str] = field(default_factory=dict)
    own_counts: BatchCounts = field(default_factory=dict)

    def _start(self, **trigger_options: Any) -> tuple[StreamingQuery, BatchLogger]:
        self.spark.streams.addListener(
            listener := BatchLogger(
                self.spark, f"{self.output}/batch_log", self.own_counts
            )
        )
        try:
            with session_settings(self.spark, self.settings):
                return (
                    self.writer.queryName(listener.query_name)
                    .trigger(**trigger_options)
                    .start(),
                    listener,
                )
        except Exception:
            self.spark.streams.removeListener(listener)
            raise

    def start(self, interval: str = "1 minute") -> StreamingQuery:
        """Start the query with a processing-time trigger of ``interval``. It runs until stopped."""
        return self._start(processingTime=interval)[0]

    def catch_up(self) -> None:
        """Process and log all available input, then stop."""
        query, listener = self._start(availableNow=True)
        try:
            query.awaitTermination()
        finally:
            query.stop()
            listener.ended.wait(_FINAL_PROGRESS_TIMEOUT_SECONDS)

    def batch_log(self) -> DataFrame:
        """Return per-batch metrics across all runs; see :func:`skypass.streaming.batch_log.read_batch_log`."""
        return read_batch_log(self.spark, f"{self.output}/batch_log")


def build_checkpointed_writer(
    stream: DataFrame, output: str, name: str
) -> DataStreamWriter:
    """Build an append-mode writer that checkpoints to ``output/checkpoints/name``."""
    return stream.writeStream.outputMode("append").option(
        "checkpointLocation", f"{output}/checkpoints/{name}"
    )


def append_to_table(stream: DataFrame, output: str, name: str) -> StreamJob:
    """Append every row to the Parquet table ``output/name`` exactly once, and log the count as ``n_written``."""
    spark = stream.sparkSession
    path = f"{output}/{name}"
    observed_stream = stream.observe("results", F.count("*").alias("n_written"))
    writer = (
        build_checkpointed_writer(observed_stream, output, name)
        .format("parquet")
        .option("path", path)
    )
    return StreamJob(
        spark, output, writer, lambda: spark.read.schema(stream.schema).parquet(path)
    )
