"""Overflight search and per-satellite aggregations of its hits.

A *hit* is a successfully propagated sample whose subpoint lies in a bounding box.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skypass.columns import HIT_COLS, POSITION_COLS, RECORD_COLS, RECORD_KEY_COLS
from skypass.functions.time import period_start, utc_day
from skypass.operators.ephemeris import ground_track, filter_successful
from skypass.operators.geodesy import with_geodetic
from skypass.operators.near_earth import NEEDS_DEEP_SPACE_MODEL, OK
from skypass.operators.regions import (
    filter_in_any_region,
    join_regions,
    with_inside_flag,
)
from skypass.operators.skipping import needed_states
from skypass.operators.timegrid import TimeGrid


def select_hit_columns(samples: DataFrame) -> DataFrame:
    """Select the record, time, state and subpoint columns."""
    return samples.select(*RECORD_COLS, *HIT_COLS)


def overflights(
    orbits: DataFrame,
    grid: TimeGrid,
    boxes: DataFrame,
    partitions: int | None = None,
    deep_space: bool = False,
    by_record: bool = False,
) -> DataFrame:
    """Return one row per record and tick that is a hit in at least one box.

    Deep-space orbits are excluded unless ``deep_space`` is set. Set ``by_record`` if the hits will be grouped by
    record, so that in a large search the aggregation needs no shuffle.
    """
    states = needed_states(
        orbits,
        grid,
        boxes,
        partitions,
        deep_space,
        covered_only=True,
        by_record=by_record,
    )
    return select_hit_columns(
        filter_in_any_region(with_geodetic(filter_successful(states)), boxes)
    )


def flag_samples(
    orbits: DataFrame,
    grid: TimeGrid,
    boxes: DataFrame,
    partitions: int | None = None,
    deep_space: bool = False,
    every_hit: bool = True,
) -> DataFrame:
    """Like :func:`overflights`, but cover all samples, flagged with ``error``, ``is_deep_space`` and ``inside``.

    Each row represents ``stands_for`` samples with the same outcome; see
    :func:`skypass.operators.skipping.needed_states`. If ``every_hit`` is false, the rows are only suitable for
    counting and have no velocity.
    """
    states = needed_states(orbits, grid, boxes, partitions, deep_space, every_hit)
    is_deep_space = (
        F.col("model") == "deep_space"
        if deep_space
        else F.col("error") == NEEDS_DEEP_SPACE_MODEL
    )
    return with_inside_flag(
        with_geodetic(states.withColumn("is_deep_space", is_deep_space)), boxes
    )


def count_samples(condition: Column) -> Column:
    """Return an aggregate that counts the samples matching ``condition`` in the output of :func:`flag_samples`."""
    return F.sum(F.when(condition, F.col("stands_for")).otherwise(0))


def count_outcomes(
    orbits: DataFrame,
    grid: TimeGrid,
    boxes: DataFrame,
    partitions: int | None = None,
    deep_space: bool = False,
) -> DataFrame:
    """Return exact ``n_hits`` and ``n_failed`` counts for every record.

    Samples of deep-space orbits count as failed unless ``deep_space`` is set.
    """
    if not grid.n_ticks:
        return orbits.selectExpr(*RECORD_COLS, "0L AS n_hits", "0L AS n_failed")
    samples = flag_samples(orbits, grid, boxes, partitions, deep_space, every_hit=False)
    return samples.groupBy(*RECORD_COLS).agg(
        count_samples(F.col("inside")).alias("n_hits"),
        count_samples(F.col("error") != OK).alias("n_failed"),
    )


def region_hits(
    orbits: DataFrame, grid: TimeGrid, boxes: DataFrame, deep_space: bool = False
) -> DataFrame:
    """Return one row per record, tick and matching box, with the hit's position and subpoint."""
    return join_regions(
        ground_track(orbits, grid, deep_space=deep_space, state=POSITION_COLS), boxes
    )


def with_hit_counts(
    hits: DataFrame, records: DataFrame, *agg_exprs: Column
) -> DataFrame:
    """Add ``n_hits`` and any extra hit aggregates to every record, including records with no hits."""
    hit_counts = hits.groupBy(*RECORD_KEY_COLS).agg(
        F.count("*").alias("n_hits"), *agg_exprs
    )
    return records.join(hit_counts.hint("merge"), list(RECORD_KEY_COLS), "left").fillna(
        {"n_hits": 0}
    )


def _collect_track() -> Column:
    return F.sort_array(F.collect_list(F.struct(*HIT_COLS))).alias("track")


def build_tracks(hits: DataFrame, records: DataFrame) -> DataFrame:
    """Add ``n_hits`` and ``track``, an array of the hits in time order, to every record.

    A track is stored in a single row, at about 100 bytes per hit. Use :func:`build_track_chunks` to bound the row size.
    """
    return with_hit_counts(hits, records, _collect_track()).withColumn(
        "track", F.coalesce("track", F.array())
    )


def build_track_chunks(hits: DataFrame, records: DataFrame, chunk_us: int) -> DataFrame:
    """Like :func:`build_tracks`, but return one row per record and time window that contains hits.

    Each window starts at ``chunk_ts`` and lasts ``chunk_us``. A record with no hits gets one row with a null
    ``chunk_ts`` and an empty track. Finding those records rescans ``hits``, which avoids materializing all tracks.
    """
    chunks = hits.groupBy(
        *RECORD_KEY_COLS, period_start("ts", chunk_us).alias("chunk_ts")
    )
    chunks = chunks.agg(
        F.first("sat_id").alias("sat_id"),
        F.count("*").alias("n_hits"),
        _collect_track(),
    )
    unmatched = records.join(
        hits.select(*RECORD_KEY_COLS).distinct().hint("merge"),
        list(RECORD_KEY_COLS),
        "left_anti",
    )
    chunks = chunks.select(*RECORD_COLS, "chunk_ts", "n_hits", "track")
    return chunks.union(unmatched.selectExpr(*RECORD_COLS, "NULL", "0L", "array()"))


def summarize_fleet(records: DataFrame, metric_col: str) -> DataFrame:
    """Return one row with the sum, min, max and mean of ``metric_col``, and the first record at the min and max."""
    value = F.col(metric_col).cast("double")
    sort_keys = {"min": value, "max": -value}
    summary = records.agg(
        F.count("*").alias("n_records"),
        F.sum(value).alias("total"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
        F.avg(value).alias("mean_value"),
        *(
            F.min(F.when(value.isNotNull(), F.struct(key, *RECORD_COLS))).alias(stat)
            for stat, key in sort_keys.items()
        ),
    )
    min_max_record_cols = (
        F.col(f"{stat}.{name}").alias(f"{stat}_{name}")
        for stat in sort_keys
        for name in RECORD_COLS
    )
    return summary.select("*", *min_max_record_cols).drop(*sort_keys)


def summarize_samples(states: DataFrame) -> DataFrame:
    """Count samples and distinct records per UTC day and error code."""
    per_record = states.groupBy(
        *RECORD_KEY_COLS, utc_day("ts").alias("day"), "error"
    ).count()
    return per_record.groupBy("day", "error").agg(
        F.sum("count").alias("n_samples"), F.count("*").alias("n_records")
    )
