"""Streaming jobs for catalogue files and element sets."""

from pyspark.sql import DataFrame, SparkSession

from skypass.columns import ELEMENT_COLS
from skypass.operators.overflights import overflights
from skypass.operators.partitioning import default_partitions
from skypass.operators.records import records_to_orbits, get_rejected_records
from skypass.operators.timegrid import TimeGrid
from skypass.plans.feed import CatalogStore
from skypass.sources.batches import read_batches, store_batch
from skypass.sources.hits import HIT_FIELDS
from skypass.sources.scratch import materialize
from skypass.sources.text import (
    WHOLE_FILE_BYTES,
    records_of_batch,
    report_hidden_files,
    stream_file_paths,
)
from skypass.streaming.job import StreamJob, build_checkpointed_writer

# By default Spark runs one listing task per file in a batch, and each task's overhead far exceeds the status it returns.
_LISTING_TASKS_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def watch_catalog_folder(
    spark: SparkSession,
    path: str,
    grid: TimeGrid,
    boxes: DataFrame,
    output: str,
    *,
    deep_space: bool = True,
    max_files_per_batch: int = 10_000,
    whole_file_bytes: int = WHOLE_FILE_BYTES,
) -> StreamJob:
    """Search each new text file in a directory for overflights, writing ``output/hits`` and ``output/rejected``.

    The stream contains only file paths. The batch reader opens the files and splits large ones across tasks.
    This caps file listing parallelism for the whole session, because the file source reads that setting from the
    session on every batch.
    """
    spark.conf.set(
        _LISTING_TASKS_SETTING,
        min(int(spark.conf.get(_LISTING_TASKS_SETTING)), default_partitions(spark)),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        report_hidden_files(spark, path)
        records = records_of_batch(batch_df, whole_file_bytes)
        store_batch(get_rejected_records(records), f"{output}/rejected", batch_id)
        orbits = materialize(records_to_orbits(records), "orbits")
        store_batch(
            overflights(orbits, grid, boxes, deep_space=deep_space),
            f"{output}/hits",
            batch_id,
        )

    writer = build_checkpointed_writer(
        stream_file_paths(spark, path, max_files_per_batch), output, "hits"
    ).foreachBatch(process_batch)
    hits_schema = f"source string, rec_no bigint, sat_id int, {HIT_FIELDS}"
    return StreamJob(
        spark,
        output,
        writer,
        lambda: read_batches(spark, f"{output}/hits", hits_schema),
    )


def maintain_catalog(element_sets: DataFrame, output: str) -> StreamJob:
    """Upsert each micro-batch of the element set feed into a table of the latest elements per object.

    The merge is idempotent and handles late element sets, so the query needs no watermark or streaming state.
    """
    catalog = CatalogStore(element_sets.sparkSession, output, ELEMENT_COLS)
    writer = build_checkpointed_writer(
        element_sets.where("set_id IS NOT NULL"), output, "current"
    )
    return StreamJob(
        element_sets.sparkSession,
        output,
        writer.foreachBatch(lambda batch_df, _: catalog.merge(batch_df)),
        lambda: catalog.read().select(
            "object_id", "set_id", "received_at", *ELEMENT_COLS
        ),
    )
