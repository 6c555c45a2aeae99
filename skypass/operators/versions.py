"""Deduplication and point-in-time lookup of orbit versions in the element feed.

An object has one *version* per epoch: the most recently received accepted set, with ties broken by the highest
``set_id``. The *current* version has the latest epoch. Deduplication uses an aggregation, so duplicate deliveries and
skewed objects are reduced map-side.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skypass.columns import ELEMENT_COLS
from skypass.functions.time import instant
from skypass.operators.records import decode_records
from skypass.operators.timegrid import SPAN, TimeGrid, with_span
from skypass.operators.timeline import asof_join_max

OBJECT_KEY = ("object_id",)

VERSION_ORDER = ("epoch", "received_at", "set_id")


def version_sort_struct(columns: Sequence[str] = ()) -> Column:
    """Build a struct that carries the given columns and sorts element sets from oldest to newest."""
    return F.struct(*dict.fromkeys([*VERSION_ORDER, *columns]))


def decode_object_sets(sets: DataFrame) -> DataFrame:
    """Return the accepted sets that have an ``object_id``, with ``sat_id`` and the orbital elements decoded."""
    return decode_records(
        sets.where("object_id IS NOT NULL"), ["sat_id", *ELEMENT_COLS]
    )


def get_latest_sets(
    decoded_sets: DataFrame,
    columns: Sequence[str] = ELEMENT_COLS,
    key: Sequence[str] = OBJECT_KEY,
) -> DataFrame:
    """Return ``object_id``, ``epoch``, ``received_at``, ``set_id`` and the given columns of the latest set per key."""
    return (
        decoded_sets.groupBy(*key)
        .agg(F.max(version_sort_struct(columns)).alias("best"))
        .select("object_id", "best.*")
    )


def get_current_versions(
    sets: DataFrame, columns: Sequence[str] = ELEMENT_COLS
) -> DataFrame:
    """Return the current version of each object."""
    return get_latest_sets(decode_object_sets(sets), columns)


def get_versions_as_of(
    sets: DataFrame, as_of: datetime, columns: Sequence[str] = ELEMENT_COLS
) -> DataFrame:
    """Return the current version of each object among the sets received strictly before ``as_of``."""
    return get_current_versions(
        sets.where(F.col("received_at") < instant(as_of)), columns
    )


def get_all_versions(
    sets: DataFrame, columns: Sequence[str] = ELEMENT_COLS
) -> DataFrame:
    """Return all versions, deduplicated to one row per object and epoch."""
    return get_latest_sets(decode_object_sets(sets), columns, ["object_id", "epoch"])


def get_effective_spans(sets: DataFrame, grid: TimeGrid) -> DataFrame:
    """Return each version that is effective at one or more ticks, with the span of those ticks.

    Sets that become effective at the same tick are first deduplicated to the latest one, so the window sorts at most
    one row per tick for each object.
    """
    valid_from = F.greatest(grid.first_tick_from("epoch"), F.lit(0))
    candidates = (
        decode_object_sets(sets)
        .withColumn("takeover", valid_from)
        .where(F.col("takeover") < grid.n_ticks)
    )
    valid_to = F.lead("takeover", default=grid.n_ticks).over(
        Window.partitionBy("object_id").orderBy("takeover")
    )
    versions = get_latest_sets(
        candidates, [*ELEMENT_COLS, "takeover"], ["object_id", "takeover"]
    ).withColumn("handover", valid_to)
    spans = with_span(
        versions, grid.start_us, grid.step_us, F.col("takeover"), F.col("handover")
    )
    return spans.select("object_id", "set_id", *ELEMENT_COLS, *SPAN)


def _asof_join_version(
    df: DataFrame, decoded_sets: DataFrame, row_time: str, set_time: str, strict: bool
) -> DataFrame:
    facts = decoded_sets.select(
        "object_id", set_time, version_sort_struct(ELEMENT_COLS).alias("version")
    )
    matched = asof_join_max(
        df, facts, "object_id", row_time, set_time, "version", strict=strict
    )
    return matched.select(
        *df.columns, *(f"version.{name}" for name in ("set_id", *ELEMENT_COLS))
    )


def with_effective_version(df: DataFrame, decoded_sets: DataFrame) -> DataFrame:
    """Add ``set_id`` and the elements of the object's version with the latest epoch at or before ``ts``, or nulls."""
    return _asof_join_version(df, decoded_sets, "ts", "epoch", strict=False)


def with_known_version(df: DataFrame, decoded_sets: DataFrame) -> DataFrame:
    """Add ``set_id`` and the elements of the object's current version just before the row's ``received_at``, or nulls."""
    return _asof_join_version(
        df, decoded_sets, "received_at", "received_at", strict=True
    )
