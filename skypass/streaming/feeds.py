"""Streaming feeds: directories that receive Parquet files in ``received_at`` order.

Watermarks advance only when rows arrive, so an idle feed would never finalise its last results. Its producer
therefore sends a *heartbeat*: a row with only ``received_at`` set, which guarantees that everything received before
that timestamp has been delivered.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skypass.functions.time import MICROS_PER_DAY, MICROS_PER_SECOND, instant
from skypass.operators.fixes import MAX_DELAY_US, fix_status, project_fixes
from skypass.sources.tables import SCHEMAS

# An on-time fix is at most an hour older than the latest fix seen so far. The extra second makes that bound inclusive.
_WATERMARK_DELAY = f"{MAX_DELAY_US // MICROS_PER_SECOND + 1} seconds"

# Spark's initial watermark is 1970 and would drop earlier rows, so event time is shifted until year 1 falls after it.
# The offset is a multiple of all common window durations, which keeps windows aligned.
_CLOCK_OFFSET_US = 720_720 * MICROS_PER_DAY


def read_feed(
    spark: SparkSession, path: str, table: str, max_files_per_batch: int | None = None
) -> DataFrame:
    """Read a directory as a stream, using the declared schema of the standard ``table``."""
    options = {"maxFilesPerTrigger": max_files_per_batch} if max_files_per_batch else {}
    return spark.readStream.schema(SCHEMAS[table]).options(**options).parquet(path)


def send_heartbeat(
    spark: SparkSession, path: str, table: str, complete_until: datetime
) -> None:
    """Append a heartbeat row signalling that everything received before ``complete_until`` has been delivered."""
    null_cols = (
        F.lit(None).cast(field.dataType).alias(field.name)
        for field in StructType.fromDDL(SCHEMAS[table])
    )
    heartbeat = (
        spark.range(0, 1, 1, 1)
        .select(*null_cols)
        .withColumn("received_at", instant(complete_until))
    )
    heartbeat.write.mode("append").parquet(path)


def filter_on_time_or_heartbeat(fixes: DataFrame) -> DataFrame:
    """Keep heartbeats and valid fixes that were received within an hour."""
    return fixes.where(F.col("fix_id").isNull() | (fix_status() == "ok"))


def with_watermark_clock(
    stream: DataFrame, ts: Column | str, watermark_delay: str
) -> DataFrame:
    """Add the event-time column ``clock`` (``ts`` plus a fixed offset) and set a watermark on it."""
    clock = F.timestamp_micros(F.unix_micros(ts) + _CLOCK_OFFSET_US)
    return stream.withColumn("clock", clock).withWatermark("clock", watermark_delay)


def clock_to_timestamp(clock_us: Column) -> Column:
    """Convert a ``clock`` value in microseconds back to the original timestamp."""
    return F.timestamp_micros(clock_us - _CLOCK_OFFSET_US)


def watermark_by_event_time(fixes: DataFrame) -> DataFrame:
    """Project on-time fixes and heartbeats, adding a ``clock`` on ``ts`` whose watermark never drops an on-time fix."""
    on_time_df = filter_on_time_or_heartbeat(fixes).withColumn(
        "ts", F.coalesce("ts", "received_at")
    )
    return with_watermark_clock(project_fixes(on_time_df), "ts", _WATERMARK_DELAY)


def deduplicate_on_time_fixes(fixes: DataFrame) -> DataFrame:
    """Deduplicate valid, on-time fixes, emitting each as soon as it first arrives."""
    return (
        watermark_by_event_time(fixes)
        .dropDuplicates(["fix_id", "clock"])
        .where("fix_id IS NOT NULL")
    )
