"""Streaming jobs for the position feed. Input streams come from :func:`skypass.streaming.feeds.read_feed`."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skypass.columns import ELEMENT_COLS
from skypass.functions import tle
from skypass.functions.time import utc_day
from skypass.operators.ephemeris import states_at
from skypass.operators.fixes import (
    MEASURED,
    normalize_frame,
    fix_status,
    to_inertial_frame,
    miss_km,
    project_fixes,
    with_subpoint,
)
from skypass.operators.geodesy import with_geodetic
from skypass.operators.partitioning import repartition_by_key
from skypass.operators.regions import join_regions, with_inside_flag
from skypass.operators.timeline import with_adjacent_rows
from skypass.operators.versions import VERSION_ORDER, with_known_version
from skypass.sources.daily import append_new_rows, read_daily_table
from skypass.streaming.feeds import (
    watermark_by_event_time,
    clock_to_timestamp,
    deduplicate_on_time_fixes,
    filter_on_time_or_heartbeat,
    with_watermark_clock,
)
from skypass.streaming.job import StreamJob, append_to_table, build_checkpointed_writer
from skypass.streaming.ordering import OrderedTransform, process_in_clock_order

# Pre-aggregate each task's fixes into partial sessions before shuffling by object.
_LOCAL_SESSION_MERGE_SETTINGS = {
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
}

_EVENT_FIELDS = (
    "fix_id bigint, object_id bigint, ts timestamp, event string, prev_ts timestamp"
)
_ALERT_FIELDS = (
    "fix_id bigint, object_id bigint, ts timestamp, set_id bigint, miss_km double"
)
_VERSION_COLS = tuple(dict.fromkeys([*VERSION_ORDER, *ELEMENT_COLS]))


def ingest_fixes(fixes: DataFrame, output: str) -> StreamJob:
    """Write each fix once: valid ones with their subpoint to ``output/fixes``, the rest to ``output/quarantine``.

    Fixes are deduplicated against their target day partition, so there is no watermark and late fixes are not dropped.
    The job's result is the row count by day and status across both tables.
    """
    spark = fixes.sparkSession
    table_paths = (f"{output}/fixes", f"{output}/quarantine")
    fixes_with_status = fixes.where("fix_id IS NOT NULL").withColumn(
        "status", fix_status()
    )

    def write_batch(batch_df: DataFrame, _: int) -> None:
        valid_df = with_geodetic(
            batch_df.where("status = 'ok'").withColumn("frame", normalize_frame()),
            F.col("frame"),
        )
        append_new_rows(valid_df, table_paths[0], "fix_id", utc_day("ts"))
        append_new_rows(
            batch_df.where("status != 'ok'"),
            table_paths[1],
            "fix_id",
            utc_day("received_at"),
        )

    def count_by_day_and_status() -> DataFrame:
        valid_df, quarantined_df = (
            read_daily_table(spark, path, fixes_with_status.schema)
            for path in table_paths
        )
        grouped = valid_df.union(quarantined_df).groupBy(
            utc_day("received_at").alias("day"), "status"
        )
        return grouped.agg(F.count("*").alias("n_fixes"))

    return StreamJob(
        spark,
        output,
        build_checkpointed_writer(fixes_with_status, output, "fixes").foreachBatch(
            write_batch
        ),
        count_by_day_and_status,
    )


def monitor_regions(
    fixes: DataFrame,
    boxes: DataFrame,
    output: str,
    window_duration: str = "1 hour",
    slide_duration: str = "15 minutes",
) -> StreamJob:
    """Append fix count, distinct object count and minimum altitude per region and sliding window to ``output/windows``.

    Aggregating per object first makes the distinct count exact and spreads a hot region's state over many keys.
    """
    per_object = (
        join_regions(with_subpoint(deduplicate_on_time_fixes(fixes)), boxes)
        .groupBy(
            F.window("clock", window_duration, slide_duration), "region_id", "object_id"
        )
        .agg(F.count("*").alias("n"), F.min("alt_km").alias("lowest"))
    )
    per_region = per_object.groupBy("window", "region_id").agg(
        F.sum("n").alias("n_fixes"),
        F.count("*").alias("n_objects"),
        F.min("lowest").alias("min_alt_km"),
    )
    window_start = clock_to_timestamp(F.unix_micros("window.start")).alias(
        "window_start"
    )
    windows = per_region.select(
        "region_id", window_start, "n_fixes", "n_objects", "min_alt_km"
    )
    return append_to_table(windows, output, "windows")


def sessionize_arcs(
    fixes: DataFrame, output: str, gap_duration: str = "300 seconds"
) -> StreamJob:
    """Append each object's tracking arcs to ``output/arcs``. A gap longer than ``gap_duration`` ends an arc."""
    arcs = (
        with_subpoint(deduplicate_on_time_fixes(fixes))
        .groupBy("object_id", F.session_window("clock", gap_duration))
        .agg(
            F.min("ts").alias("start_ts"),
            F.max("ts").alias("end_ts"),
            F.count("*").alias("n_fixes"),
            F.min("alt_km").alias("min_alt_km"),
            F.max("alt_km").alias("max_alt_km"),
        )
    )
    return replace(
        append_to_table(arcs.drop("session_window"), output, "arcs"),
        settings=_LOCAL_SESSION_MERGE_SETTINGS,
    )


def _find_crossing_events(due: DataFrame, earlier: DataFrame) -> DataFrame:
    fixes = due.withColumn("is_due", F.lit(True)).unionByName(
        earlier, allowMissingColumns=True
    )
    return (
        with_adjacent_rows(fixes, "object_id", ["ts", "fix_id"], ["inside"])
        .where("is_due AND inside != coalesce(previous.inside, false)")
        .selectExpr(
            "fix_id",
            "object_id",
            "ts",
            "if(inside, 'enter', 'exit') AS event",
            "previous.ts AS prev_ts",
        )
    )


def detect_crossings(fixes: DataFrame, boxes: DataFrame, output: str) -> StreamJob:
    """Append an event to ``output/events`` whenever an object enters or exits the boxes. Objects start outside.

    A fix is processed once the watermark passes it. State consists of each object's latest fix and the buffered fixes.
    To avoid skew, a hot object's fixes are buffered across all tasks and compared within short time buckets.
    """
    flagged_fixes = with_inside_flag(
        with_subpoint(watermark_by_event_time(fixes)), boxes
    )
    transform = OrderedTransform(
        _find_crossing_events, _EVENT_FIELDS, kept=("ts", "fix_id", "inside")
    )
    return process_in_clock_order(
        flagged_fixes.select("object_id", "clock", *transform.kept),
        transform,
        output,
        "events",
    )


def _union_by_arrival_time(fixes: DataFrame, element_sets: DataFrame) -> DataFrame:
    """Union on-time fixes (in the inertial frame) and parsed element sets, with a ``clock`` on ``received_at``."""
    inertial_fixes = to_inertial_frame(
        project_fixes(filter_on_time_or_heartbeat(fixes), "received_at")
    )

    # Null out malformed sets instead of dropping them, so that they still advance the watermark like heartbeats.
    masked_sets = element_sets.withColumns(
        {
            name: F.when(tle.is_well_formed(), F.col(name))
            for name in ("object_id", *tle.LINE_COLS)
        }
    )
    parsed_sets = masked_sets.select(
        "object_id", "received_at", "set_id", *map(tle.field, ELEMENT_COLS)
    )
    inertial_fixes, parsed_sets = (
        with_watermark_clock(feed, "received_at", "1 second")
        for feed in (inertial_fixes, parsed_sets)
    )
    return inertial_fixes.unionByName(parsed_sets, allowMissingColumns=True)


def _find_large_residuals(
    due: DataFrame, earlier: DataFrame, max_miss_km: float
) -> DataFrame:
    fixes = due.where("fix_id IS NOT NULL").select(
        "fix_id", "object_id", "ts", "received_at", *MEASURED
    )
    element_sets = due.where("fix_id IS NULL").select(*earlier.columns).union(earlier)
    predicted = states_at(
        repartition_by_key(
            with_known_version(fixes, element_sets).where("epoch IS NOT NULL"),
            ["fix_id"],
        )
    )
    residuals = predicted.select(
        "fix_id", "object_id", "ts", "set_id", miss_km().alias("miss_km")
    )
    return residuals.where(F.col("miss_km") > max_miss_km)


def alert_on_residuals(
    fixes: DataFrame, element_sets: DataFrame, output: str, max_miss_km: float = 25
) -> StreamJob:
    """Append to ``output/alerts`` each fix whose residual against the orbit known at arrival exceeds ``max_miss_km``.

    A row is processed once both feeds' watermarks pass its ``received_at``, so a lagging feed delays alerts but never
    changes them. After a restart, Spark waits for new rows from both feeds. State consists of each object's current
    element set version and the buffered rows. No single task ever holds all fixes of a hot object.
    """
    transform = OrderedTransform(
        partial(_find_large_residuals, max_miss_km=max_miss_km),
        _ALERT_FIELDS,
        kept=_VERSION_COLS,
    )
    return process_in_clock_order(
        _union_by_arrival_time(fixes, element_sets), transform, output, "alerts"
    )
