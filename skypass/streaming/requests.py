"""Streaming job that serves users' search requests as they arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skypass.columns import HIT_COLS
from skypass.operators.near_earth import OK
from skypass.plans.requests import (
    OUTCOME_FIELDS,
    REQUEST_HIT_FIELDS,
    Catalog,
    validate_requests,
    summarize_request_outcomes,
    compute_request_samples,
)
from skypass.sources.batches import read_batches, store_batch, store_split_batch
from skypass.sources.scratch import materialize
from skypass.streaming.job import StreamJob, build_checkpointed_writer


def serve_requests(
    requests: DataFrame, files: DataFrame, output: str, deep_space: bool = True
) -> StreamJob:
    """Search the catalogue files for each streamed request, writing ``output/hits`` and ``output/outcomes``.

    The files are parsed once, when the job is created. An invalid request gets an outcome with the rejection reason
    and no hits. Hits and ``output/failures`` are written in a single pass; outcomes are aggregated from them and
    written afterwards. The job's result is the outcomes table.
    """
    catalog = Catalog.of(files).stored()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        validated_requests = materialize(
            validate_requests(batch_df, catalog), "requests"
        )
        samples = compute_request_samples(
            validated_requests, catalog, deep_space
        ).where(f"is_hit OR error != {OK}")
        table_expr = "if(is_hit, 'hits', 'failures') AS table"
        samples = samples.selectExpr(
            "request_id",
            "rec_no",
            "sat_id",
            *HIT_COLS,
            "model",
            "error",
            "is_hit",
            table_expr,
        )
        stored_samples = store_split_batch(
            samples.sortWithinPartitions("request_id"),
            output,
            ["failures", "hits"],
            batch_id,
        )
        store_batch(
            summarize_request_outcomes(validated_requests, stored_samples),
            f"{output}/outcomes",
            batch_id,
        )

    spark = requests.sparkSession
    writer = build_checkpointed_writer(requests, output, "outcomes").foreachBatch(
        process_batch
    )
    return StreamJob(
        spark,
        output,
        writer,
        lambda: read_batches(spark, f"{output}/outcomes", OUTCOME_FIELDS),
    )


def read_served_hits(spark: SparkSession, output: str, request_id: int) -> DataFrame:
    """Read the hits for one request, scanning only the batch partition recorded in its outcome."""
    request_filter = F.col("request_id") == request_id
    outcomes = spark.read.schema(f"{OUTCOME_FIELDS}, batch_no bigint").parquet(
        f"{output}/outcomes"
    )
    outcome = outcomes.where(request_filter).first()
    if outcome is None:
        raise LookupError(f"request {request_id} has not been served")
    return (
        spark.read.schema(REQUEST_HIT_FIELDS)
        .parquet(f"{output}/hits/batch_no={outcome.batch_no}")
        .where(request_filter)
    )
