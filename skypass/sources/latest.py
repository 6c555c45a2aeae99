"""Maintain the latest row per key across numbered batches without rewriting every key on each batch.

The table is a Fenwick tree of Parquet directories. Every second batch is compacted with the previous one, every fourth
with the previous three, and so on. After n batches, a row has been written at most log2(n) + 1 times, and a read opens
at most that many directories. Nothing is overwritten, so a retried batch sees the same state as its first attempt.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skypass.sources.batches import batch_folder, store_batch, stored_batches


def get_covering_batches(n_batches: int) -> list[int]:
    """Return the batch numbers whose directories together cover the first ``n_batches`` batches without overlap."""
    return [
        (n_batches >> bit << bit) - 1
        for bit in range(n_batches.bit_length())
        if n_batches >> bit & 1
    ]


@dataclass(frozen=True)
class LatestRowsTable:
    """A table of the latest row per key, defined as the maximum when comparing the non-key columns in order.

    Batch numbers must be consecutive and start at 0.
    """

    path: str
    key: str

    def _read(self, batch_nos: list[int], like: DataFrame) -> DataFrame:
        paths = [batch_folder(self.path, batch_no) for batch_no in batch_nos]
        return (
            like.sparkSession.read.schema(like.schema).parquet(*paths)
            if paths
            else like.limit(0)
        )

    def _latest(self, df: DataFrame) -> DataFrame:
        latest_row = F.max(F.struct(*df.drop(self.key).columns)).alias("latest")
        return df.groupBy(self.key).agg(latest_row).select(self.key, "latest.*")

    def n_batches(self, spark: SparkSession) -> int:
        """Return the number of batches added so far, which is also the next batch number."""
        return max(stored_batches(spark, self.path), default=-1) + 1

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the latest row per key, as a snapshot that later batches do not affect."""
        paths = [
            batch_folder(self.path, batch_no)
            for batch_no in get_covering_batches(self.n_batches(spark))
        ]
        if not paths:
            raise FileNotFoundError(f"nothing has been added to {self.path}")
        df = spark.read.parquet(*paths)
        return df if len(paths) == 1 else self._latest(df)

    def superseded_folders(self, spark: SparkSession) -> list[str]:
        """Return directories superseded by compaction, safe to delete once no earlier reader or batch is running."""
        stored_batch_nos = stored_batches(spark, self.path)
        active_batch_nos = get_covering_batches(max(stored_batch_nos, default=-1) + 1)
        return [
            batch_folder(self.path, batch_no)
            for batch_no in stored_batch_nos
            if batch_no not in active_batch_nos
        ]

    def before(self, batch_no: int, like: DataFrame) -> DataFrame:
        """Read the state before ``batch_no`` with the schema of ``like``: a few rows per key, including the latest."""
        return self._read(get_covering_batches(batch_no), like)

    def add(self, df: DataFrame, batch_no: int) -> None:
        """Write a batch, even if it is empty. Does nothing if the batch already exists."""
        batches_to_compact = sorted(
            {*get_covering_batches(batch_no)} - {*get_covering_batches(batch_no + 1)}
        )
        store_batch(
            self._latest(df.union(self._read(batches_to_compact, df))),
            self.path,
            batch_no,
        )
