"""Event-time ordered processing per object, tolerant of out-of-order arrival and key skew.

Rows are buffered in Spark's state store, each under its own key, until the watermark passes them. Each micro-batch
therefore receives a complete time range and can use the skew-aware batch operators in
:mod:`skypass.operators.timeline`. The only data a batch needs from earlier batches is each object's latest row.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skypass.sources.batches import read_batches, store_batch
from skypass.sources.latest import LatestRowsTable
from skypass.sources.scratch import temporary_tables
from skypass.streaming.job import StreamJob, build_checkpointed_writer


@dataclass(frozen=True)
class OrderedTransform:
    """A per-batch transform: ``results`` maps the due rows and their objects' earlier rows to the schema ``fields``.

    Due rows are those the watermark has just passed. The earlier rows include each object's latest row, ordered by
    the ``kept`` columns, and contain only those columns and ``object_id``. Rows with a null in the first ``kept``
    column are never carried over to later batches.
    """

    results: Callable[[DataFrame, DataFrame], DataFrame]
    fields: str
    kept: Sequence[str]


def deduplicate_on_watermark(stream: DataFrame) -> DataFrame:
    """Emit each distinct row, with its ``n_deliveries`` count, in the batch where the watermark passes its ``clock``."""
    return stream.groupBy(*stream.columns).agg(F.count("*").alias("n_deliveries"))


def process_in_clock_order(
    stream: DataFrame, transform: OrderedTransform, output: str, name: str
) -> StreamJob:
    """Apply ``transform`` to the deduplicated rows in ``clock`` order, and append its results to ``output/name``.

    Rows with a null ``object_id`` only advance the watermark. Replaying a batch after a restart is idempotent.
    """
    spark = stream.sparkSession
    table_path = f"{output}/{name}"
    batch_counts = {}
    state_table = LatestRowsTable(f"{output}/checkpoints/{name}-latest", "object_id")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_tables(spark) as materialize_temp:
            due_df = materialize_temp(
                batch_df.where("object_id IS NOT NULL").drop("clock", "n_deliveries"),
                "due-rows",
            )
            state_updates = due_df.select("object_id", *transform.kept).dropna(
                subset=transform.kept[0]
            )
            n_written = 0
            if not due_df.isEmpty():
                object_ids = due_df.select("object_id").distinct()
                previous_state = state_table.before(batch_id, like=state_updates).join(
                    object_ids, "object_id", "left_semi"
                )
                n_written = store_batch(
                    transform.results(due_df, previous_state), table_path, batch_id
                ).count()
            state_table.add(state_updates, batch_id)
        batch_counts[batch_id] = {"n_written": n_written}

    writer = build_checkpointed_writer(
        deduplicate_on_watermark(stream), output, name
    ).foreachBatch(process_batch)
    return StreamJob(
        spark,
        output,
        writer,
        partial(read_batches, spark, table_path, transform.fields),
        own_counts=batch_counts,
    )
